"""Join order lines to their orders, suppliers and customers, and label them late or on time.

Customers are joined to orders and suppliers to lines before the two results are joined, so the
largest table is shuffled at most twice. All four tables grow with the business, so there are no
broadcast hints: Spark broadcasts a side when it is small, and handles skewed keys otherwise.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.numeric import is_missing
from tallymill.functions.parsing import parse_date
from tallymill.operators.projection import with_columns_once
from tallymill.sources.folders import materialize
from tallymill.sources.schemas import ORDER_FILES, TABLES
from tallymill.sources.tables import read_table, get_value_range
from tallymill.sources.text_files import read_pipe_delimited

JOINED_TABLES = (
    "order_lines",
    "order_headers",
    "supplier_accounts",
    "customer_accounts",
)

# Rows of the line table that share this key are duplicates.
LINE_KEY = ("l_orderkey", "l_linenumber")


@dataclass(frozen=True)
class OrderTables:
    """The four source tables for lateness analysis, plus optional precomputed `usable_orders`."""

    lines: DataFrame
    headers: DataFrame
    suppliers: DataFrame
    customers: DataFrame
    stored_orders: DataFrame | None = None

    @classmethod
    def from_parquet(cls, spark: SparkSession, folder: str) -> "OrderTables":
        """Read the tables from their Parquet files in a folder."""
        return cls(*[read_table(spark, folder, name) for name in JOINED_TABLES])

    @classmethod
    def from_tbl(cls, spark: SparkSession, folder: str) -> "OrderTables":
        """Read the tables from `lineitem.tbl`, `orders.tbl`, `supplier.tbl` and `customer.tbl`."""
        return cls(*[read_order_file(spark, folder, name) for name in JOINED_TABLES])

    def with_stored_orders(self) -> "OrderTables":
        """Materialize the order-customer join, sorted by order key, for reuse across batches."""
        orders = self.usable_orders().drop("c_custkey").repartitionByRange("o_orderkey")
        return replace(
            self, stored_orders=materialize(orders.sortWithinPartitions("o_orderkey"))
        )

    def for_batch(self, lines: DataFrame) -> "OrderTables":
        """Return the tables for a batch of lines, pruning orders outside the batch's key range."""
        in_key_range = F.col("o_orderkey").between(
            *get_value_range(lines, "l_orderkey")
        )
        return replace(
            self, lines=lines, stored_orders=self.usable_orders().filter(in_key_range)
        )

    def supplied_lines(self, how: str = "inner") -> DataFrame:
        """Join lines to suppliers, parsing the line dates as `committed` and `received`."""
        parsed_dates = {
            "committed": parse_date(F.col("l_commitdate")),
            "received": parse_date(F.col("l_receiptdate")),
        }
        suppliers = self.suppliers.select("s_suppkey", "s_nationkey")
        join_condition = F.col("l_suppkey") == F.col("s_suppkey")
        return with_columns_once(self.lines, parsed_dates).join(
            suppliers, join_condition, how
        )

    def placed_orders(self, how: str = "inner") -> DataFrame:
        """Join orders to customers, parsing the order date as `ordered`."""
        orders = with_columns_once(
            self.headers, {"ordered": parse_date(F.col("o_orderdate"))}
        )
        customers = self.customers.select("c_custkey", "c_nationkey")
        join_condition = F.col("o_custkey") == F.col("c_custkey")
        return orders.select("o_orderkey", "o_custkey", "ordered").join(
            customers, join_condition, how
        )

    def usable_lines(self, require_receipt: bool = True) -> DataFrame:
        """Return complete `supplied_lines`. A receipt date is needed only if `require_receipt`."""
        return self.supplied_lines().filter(is_usable_line(require_receipt))

    def usable_orders(self) -> DataFrame:
        """Return the `placed_orders` that have all required fields."""
        if self.stored_orders is not None:
            return self.stored_orders
        return self.placed_orders().filter(is_usable_order())


def read_order_file(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read one of the five order tables from its pipe-delimited file, or folder of files."""
    return read_pipe_delimited(spark, f"{folder}/{ORDER_FILES[table]}", TABLES[table])


def is_usable_line(require_receipt: bool = True) -> Column:
    """Whether a row of `supplied_lines` has all line fields required by the features."""
    has_date_and_nation = (
        F.col("committed").isNotNull() & F.col("s_nationkey").isNotNull()
    )
    is_usable = has_date_and_nation & ~is_missing(F.col("l_quantity"))
    return is_usable & F.col("received").isNotNull() if require_receipt else is_usable


def is_usable_order() -> Column:
    """Whether a row of `placed_orders` has all order fields required by the features."""
    return F.col("ordered").isNotNull() & F.col("c_nationkey").isNotNull()


def is_late_line() -> Column:
    """Whether a row of `supplied_lines` was received strictly after its commit date."""
    return F.col("received") > F.col("committed")


def is_open_line() -> Column:
    """Whether a line's status is open (not yet delivered)."""
    return F.col("l_linestatus") == "O"


def is_cross_border() -> Column:
    """Whether supplier and customer are in different countries."""
    return F.col("s_nationkey") != F.col("c_nationkey")


def order_join_condition() -> Column:
    """Return the condition that joins lines to orders."""
    return F.col("l_orderkey") == F.col("o_orderkey")


def delay_days() -> Column:
    """Return days from commit to receipt for a `build_line_features` row; negative if early."""
    return F.datediff("l_receiptdate", "l_commitdate")


def build_line_features(tables: OrderTables) -> DataFrame:
    """Compute lateness, distance and expected lead time for complete lines, keeping duplicates."""
    return (
        tables.usable_lines()
        .join(tables.usable_orders(), order_join_condition())
        .select(
            "o_orderkey",
            "l_linenumber",
            "l_partkey",
            "l_suppkey",
            "o_custkey",
            "s_nationkey",
            "c_nationkey",
            "l_quantity",
            "l_shipmode",
            F.col("ordered").alias("o_orderdate"),
            F.col("committed").alias("l_commitdate"),
            F.col("received").alias("l_receiptdate"),
            is_late_line().cast("int").alias("is_late"),
            is_cross_border().cast("int").alias("logistic_distance"),
            F.datediff("committed", "ordered").alias("expected_lead_time"),
        )
    )


def order_line_features(spark: SparkSession, tables: str) -> DataFrame:
    """Join the order tables, drop incomplete lines and label the rest late or on time."""
    return build_line_features(OrderTables.from_parquet(spark, tables))
