"""DuckDB reference queries over `landed_lines`, used to test the landing results."""

from pyspark.sql.types import StructField

from tallymill.functions.sql import PARSE_DATE_SQL, PARSE_DOUBLE_SQL, PARSE_INTEGER_SQL
from tallymill.plans.housing.sql import HOUSING_FEATURES_SQL
from tallymill.plans.landing import feeds
from tallymill.plans.landing.feeds import Feed
from tallymill.plans.products.sql import category_summary_sql, cleaned_sql

_PARSE_SQL_BY_TYPE = {
    "string": "{text}",
    "int": PARSE_INTEGER_SQL,
    "bigint": PARSE_INTEGER_SQL,
    "double": PARSE_DOUBLE_SQL,
    "date": PARSE_DATE_SQL,
}

_CSV_CELLS_SQL = """
    CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
        if(field[1] = '"', replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] END"""


def _split_lines_sql(feed: Feed) -> str:
    """Build SQL that splits a feed's lines into `cells`, with header `names` and a `shaped` flag."""
    from_clause = f"FROM landed_lines WHERE suffix(file_name, '/{feed.file}')"
    if not feed.is_csv:
        num_columns = len(feed.schema)
        return f"""
        SELECT file_name, line_no, string_split(line_text, '|')[:{num_columns}] AS cells,
               NULL::varchar[] AS names,
               regexp_full_match(line_text, '([^|]*[|]){{{num_columns}}}') AS shaped
        {from_clause} AND trim(line_text, ' ') <> ''"""
    return f"""
        WITH cut AS (SELECT *, {_CSV_CELLS_SQL} AS cells {from_clause})
        SELECT file_name, line.line_no, line.cells, header.cells AS names,
               len(line.cells) = coalesce(len(header.cells), 0) AS shaped
        FROM cut line LEFT JOIN (FROM cut WHERE line_no = 1) header USING (file_name)
        WHERE trim(line.line_text, ' ') <> ''
          AND line.line_text IS DISTINCT FROM header.line_text"""


def _validated_records_sql(feed: Feed) -> str:
    def raw_sql(field: StructField) -> str:
        header_position = f"list_position([lower(n) FOR n IN names], '{field.name}')"
        position = (
            header_position if feed.is_csv else feed.schema.names.index(field.name) + 1
        )
        return f"nullif(cells[{position}], '')"

    def parsed_sql(field: StructField) -> str:
        type_name = field.dataType.simpleString()
        return _PARSE_SQL_BY_TYPE[type_name].format(text=raw_sql(field), type=type_name)

    parsed_columns = ", ".join(
        f"{parsed_sql(field)} AS {field.name}" for field in feed.schema
    )
    parse_failed = " OR ".join(
        f"({c.name} IS NULL AND {raw_sql(c)} IS NOT NULL)" for c in feed.schema
    )
    return f"""
    SELECT *, CASE WHEN cells IS NULL THEN 'bad_quotes' WHEN NOT shaped THEN 'bad_shape'
                   WHEN {parse_failed} THEN 'bad_value' ELSE 'ok' END AS status
    FROM (SELECT *, {parsed_columns} FROM ({_split_lines_sql(feed)}))"""


def _records_sql(feed: Feed) -> str:
    return (
        f"SELECT * EXCLUDE (cells, names, shaped) FROM ({_validated_records_sql(feed)})"
    )


_ALL_RECORDS_SQL = " UNION ALL ".join(
    f"SELECT file_name, line_no, cells, names, status FROM ({_validated_records_sql(feed)})"
    for feed in feeds.FEEDS
)

LINEITEM_RECORDS_SQL = _records_sql(feeds.LINEITEM)
ORDER_RECORDS_SQL = _records_sql(feeds.ORDERS)
PRODUCT_RECORDS_SQL = _records_sql(feeds.PRODUCTS)
HOUSING_RECORDS_SQL = _records_sql(feeds.HOUSING)

DIMENSION_RECORDS_SQL = f"""
    SELECT file_name, line_no, 'supplier' AS feed, s_suppkey AS record_key, s_name AS record_name,
           s_address AS address, s_nationkey AS nationkey, s_phone AS phone, s_acctbal AS acctbal,
           NULL AS mktsegment, NULL AS regionkey, s_comment AS remark, status
    FROM ({_records_sql(feeds.SUPPLIER)})
    UNION ALL
    SELECT file_name, line_no, 'customer', c_custkey, c_name, c_address, c_nationkey, c_phone,
           c_acctbal, c_mktsegment, NULL, c_comment, status
    FROM ({_records_sql(feeds.CUSTOMER)})
    UNION ALL
    SELECT file_name, line_no, 'nation', n_nationkey, n_name, NULL, NULL, NULL,
           NULL, NULL, n_regionkey, n_comment, status
    FROM ({_records_sql(feeds.NATION)})"""

FILE_AUDIT_SQL = f"""
    SELECT file_name, count(*) AS total_lines, count(*) FILTER (status = 'ok') AS ok_lines,
           count(*) FILTER (status = 'bad_quotes') AS bad_quotes_lines,
           count(*) FILTER (status = 'bad_shape') AS bad_shape_lines,
           count(*) FILTER (status = 'bad_value') AS bad_value_lines,
           count(*) FILTER (status IS NULL) AS skipped_lines,
           min(line_no) FILTER (status <> 'ok') AS first_bad_line_no
    FROM landed_lines LEFT JOIN ({_ALL_RECORDS_SQL}) USING (file_name, line_no) GROUP BY file_name"""

FILE_SCHEMAS_SQL = f"""
    WITH cells AS (
        SELECT file_name, names, generate_subscripts(cells, 1)::int AS column_no,
               nullif(unnest(cells), '') AS cell
        FROM ({_ALL_RECORDS_SQL}) WHERE status IN ('ok', 'bad_value'))
    SELECT file_name, column_no, names[column_no] AS column_name,
           CASE count(cell)
               WHEN 0 THEN 'string'
               WHEN count({PARSE_INTEGER_SQL.format(text="cell", type="int")}) THEN 'int'
               WHEN count({PARSE_INTEGER_SQL.format(text="cell", type="bigint")}) THEN 'bigint'
               WHEN count({PARSE_DOUBLE_SQL.format(text="cell")}) THEN 'double'
               WHEN count({PARSE_DATE_SQL.format(text="cell")}) THEN 'date'
               ELSE 'string' END AS inferred_type,
           count(cell) AS filled_cells, count(*) - count(cell) AS empty_cells
    FROM cells GROUP BY file_name, column_no, column_name"""

FEATURES_FROM_FILES_SQL = f"""
    SELECT o_orderkey, sum(l_quantity) AS total_volume,
           avg(l_commitdate - o_orderdate) AS avg_expected_lead_time,
           avg((s_nationkey <> c_nationkey)::int) AS avg_logistic_distance,
           avg((l_receiptdate > l_commitdate)::int) AS late_ratio,
           (late_ratio > 0.5)::int AS is_late, count(*) AS line_count
    FROM ({LINEITEM_RECORDS_SQL}) l
    JOIN ({ORDER_RECORDS_SQL}) o ON l_orderkey = o_orderkey
    JOIN ({_records_sql(feeds.SUPPLIER)}) s ON l_suppkey = s_suppkey
    JOIN ({_records_sql(feeds.CUSTOMER)}) c ON o_custkey = c_custkey
    WHERE 'bad_shape' NOT IN (l.status, o.status, s.status, c.status) AND NOT isnan(l_quantity)
      AND o_orderdate IS NOT NULL AND l_commitdate IS NOT NULL AND l_receiptdate IS NOT NULL
      AND s_nationkey IS NOT NULL AND c_nationkey IS NOT NULL
    GROUP BY o_orderkey"""

PRODUCT_SUMMARY_FROM_FILES_SQL = category_summary_sql(
    cleaned_sql(f"(FROM ({PRODUCT_RECORDS_SQL}) WHERE status = 'ok')")
)

HOUSING_FEATURES_FROM_FILES_SQL = f"""
    WITH block_groups AS (
        SELECT struct_pack(file_name, line_no) AS block_id, *
        FROM ({HOUSING_RECORDS_SQL}) WHERE status = 'ok')
    SELECT block_id.file_name, block_id.line_no, * EXCLUDE (block_id)
    FROM ({HOUSING_FEATURES_SQL})"""

_HEADERS_SQL = f"""
    SELECT *, [n FOR n IN required IF NOT list_contains(folded, n)] AS missing_columns,
           [i FOR i IN range(1, len(fields) + 1)
            IF NOT list_contains(required, folded[i]) OR list_position(folded, folded[i]) < i]
               AS further
    FROM (
        SELECT file_name, regexp_extract(file_name, '/(products|housing)[.]csv$', 1) AS feed,
               if(feed = 'products', {feeds.PRODUCTS.schema.names}, {feeds.HOUSING.schema.names})
                   AS required,
               coalesce(max({_CSV_CELLS_SQL}) FILTER (line_no = 1 AND line_text <> ''), []) AS fields
        FROM landed_lines WHERE feed <> '' GROUP BY file_name),
        LATERAL (SELECT [lower(n) FOR n IN fields] AS folded)"""

HEADER_CHECK_SQL = f"""
    SELECT file_name, feed, missing_columns, list_select(fields, further) AS further_columns,
           len(missing_columns) = 0 AS accepted
    FROM ({_HEADERS_SQL})"""

_ACCEPTED_PRODUCTS_SQL = f"""(
    FROM ({_validated_records_sql(feeds.PRODUCTS)}) JOIN ({_HEADERS_SQL}) USING (file_name)
    WHERE status = 'ok' AND len(missing_columns) = 0)"""

PRODUCTS_WITH_ALL_COLUMNS_SQL = f"""
    SELECT file_name, line_no, name, brand, category, price, stock, availability, inventory_value,
           is_available, list_select(fields, further) AS further_columns,
           list_select(cells, further) AS further_values
    FROM ({cleaned_sql(_ACCEPTED_PRODUCTS_SQL)})"""
