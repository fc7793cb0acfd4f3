"""Schemas of the raw tables, with columns in source file order.

Dates, prices and stock levels arrive as strings and are not parsed here; each job decides how to
handle unparseable values.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()


def _build_schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


# The five order tables follow the TPC-H column layout.
ORDER_LINES = _build_schema(
    l_orderkey=BIGINT,
    l_partkey=BIGINT,
    l_suppkey=BIGINT,
    l_linenumber=INT,
    l_quantity=DOUBLE,
    l_extendedprice=DOUBLE,
    l_discount=DOUBLE,
    l_tax=DOUBLE,
    l_returnflag=TEXT,
    l_linestatus=TEXT,
    l_shipdate=TEXT,
    l_commitdate=TEXT,
    l_receiptdate=TEXT,
    l_shipinstruct=TEXT,
    l_shipmode=TEXT,
    l_comment=TEXT,
)
ORDER_HEADERS = _build_schema(
    o_orderkey=BIGINT,
    o_custkey=BIGINT,
    o_orderstatus=TEXT,
    o_totalprice=DOUBLE,
    o_orderdate=TEXT,
    o_orderpriority=TEXT,
    o_clerk=TEXT,
    o_shippriority=INT,
    o_comment=TEXT,
)
SUPPLIER_ACCOUNTS = _build_schema(
    s_suppkey=BIGINT,
    s_name=TEXT,
    s_address=TEXT,
    s_nationkey=BIGINT,
    s_phone=TEXT,
    s_acctbal=DOUBLE,
    s_comment=TEXT,
)
CUSTOMER_ACCOUNTS = _build_schema(
    c_custkey=BIGINT,
    c_name=TEXT,
    c_address=TEXT,
    c_nationkey=BIGINT,
    c_phone=TEXT,
    c_acctbal=DOUBLE,
    c_mktsegment=TEXT,
    c_comment=TEXT,
)
COUNTRIES = _build_schema(
    n_nationkey=BIGINT, n_name=TEXT, n_regionkey=BIGINT, n_comment=TEXT
)

PRODUCT_CELLS = _build_schema(
    name=TEXT, brand=TEXT, category=TEXT, price=TEXT, stock=TEXT, availability=TEXT
)
PRODUCTS = StructType([*_build_schema(product_id=BIGINT), *PRODUCT_CELLS])
_CHANGE_METADATA = _build_schema(
    update_id=BIGINT,
    product_id=BIGINT,
    changed_at=TimestampType(),
    withdrawn=BooleanType(),
)
PRODUCT_UPDATES = StructType([*_CHANGE_METADATA, *PRODUCT_CELLS])

BLOCK_GROUP_CELLS = _build_schema(
    longitude=DOUBLE,
    latitude=DOUBLE,
    housing_median_age=DOUBLE,
    total_rooms=DOUBLE,
    total_bedrooms=DOUBLE,
    population=DOUBLE,
    households=DOUBLE,
    median_income=DOUBLE,
    median_house_value=DOUBLE,
    ocean_proximity=TEXT,
)
BLOCK_GROUPS = StructType([*_build_schema(block_id=BIGINT), *BLOCK_GROUP_CELLS])

LANDED_LINES = _build_schema(file_name=TEXT, line_no=BIGINT, line_text=TEXT)

TABLES = {
    "order_lines": ORDER_LINES,
    "order_headers": ORDER_HEADERS,
    "supplier_accounts": SUPPLIER_ACCOUNTS,
    "customer_accounts": CUSTOMER_ACCOUNTS,
    "countries": COUNTRIES,
    "products": PRODUCTS,
    "product_updates": PRODUCT_UPDATES,
    "block_groups": BLOCK_GROUPS,
    "landed_lines": LANDED_LINES,
}

# The pipe-delimited source file name for each order table.
ORDER_FILES = {
    "order_lines": "lineitem.tbl",
    "order_headers": "orders.tbl",
    "supplier_accounts": "supplier.tbl",
    "customer_accounts": "customer.tbl",
    "countries": "nation.tbl",
}
