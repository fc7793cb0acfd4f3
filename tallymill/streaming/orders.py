"""Streaming jobs over order lines: per-order features and weekly late-delivery metrics.

Both jobs take `OrderTables` whose `lines` are a stream and whose other tables are static. Each
micro-batch is joined and aggregated by the same code as a full table, then merged into the stored
aggregates. Orders and customers are read once at startup; picking up changes requires a restart.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallymill.plans.orders.features import (
    STORED_COLUMNS,
    sum_aggregates,
    select_feature_table,
    compute_order_sums,
    with_features,
)
from tallymill.plans.orders.lines import (
    LINE_KEY,
    OrderTables,
    delay_days,
    build_line_features,
)
from tallymill.sources.batch_log import BatchLog
from tallymill.sources.folders import Store
from tallymill.sources.versioned import VersionedTable
from tallymill.streaming.plumbing import for_each_batch

# Column pruning inside foreachBatch does not reach the source, so select these on the stream.
_INPUT_COLUMNS = (
    *LINE_KEY,
    "l_partkey",
    "l_suppkey",
    "l_quantity",
    "l_shipmode",
    "l_commitdate",
    "l_receiptdate",
)

_RECEIPT_COLUMNS = """
    o_orderkey bigint, l_linenumber int, week_start date, logistic_distance int, delay_days int
"""
_WEEK_KEY = ["week_start", "logistic_distance"]
_WEEK_COLUMNS = """
    week_start date, logistic_distance int, line_count bigint, late_lines bigint,
    late_ratio double, max_delay_days int
"""


def start_order_features(
    tables: OrderTables, output: str, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update each order's features and label in `<output>/features`."""
    features_table = _open_features(tables.headers.sparkSession, output)
    tables = tables.with_stored_orders()

    def process_batch(batch_df: DataFrame, version: int, store: Store) -> None:
        order_sums_df = store(compute_order_sums(tables.for_batch(batch_df)))
        features_table.merge(version, with_features(order_sums_df), _merge_order_rows)

    return for_each_batch(
        tables.lines.select(*_INPUT_COLUMNS), output, process_batch, interval
    )


def read_order_features(spark: SparkSession, output: str) -> DataFrame:
    """Read the current feature table written by `start_order_features`."""
    return select_feature_table(
        _open_features(spark, output).read(), "line_count", "last_receiptdate"
    )


def start_weekly_lateness(
    tables: OrderTables, output: str, interval: str | None = None
) -> StreamingQuery:
    """Aggregate domestic and cross-border late deliveries by receipt week into `<output>/weeks`.

    Weeks start on Monday. Lines are deduplicated across batches: `<output>/lines` logs every
    processed line, and only newly logged lines contribute to the weekly metrics.
    """
    spark = tables.headers.sparkSession
    receipt_log = BatchLog(
        spark, f"{output}/lines", _RECEIPT_COLUMNS, ["o_orderkey", "l_linenumber"]
    )
    weekly_table = _open_weeks(spark, output)
    tables = tables.with_stored_orders()

    def process_batch(batch_df: DataFrame, version: int, store: Store) -> None:
        receipts_df = store(
            _select_receipts(build_line_features(tables.for_batch(batch_df)))
        )
        line_metrics_df = receipt_log.append(version, receipts_df).select(
            *_WEEK_KEY,
            F.lit(1).alias("line_count"),
            (F.col("delay_days") > 0).cast("int").alias("late_lines"),
            F.col("delay_days").alias("max_delay_days"),
        )
        previous_df = weekly_table.read(before=version).select(*line_metrics_df.columns)
        weekly_table.replace(
            version, _merge_week_rows(previous_df.union(line_metrics_df))
        )

    return for_each_batch(
        tables.lines.select(*_INPUT_COLUMNS), output, process_batch, interval
    )


def read_weekly_lateness(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest weekly metrics written by `start_weekly_lateness`."""
    return _open_weeks(spark, output).read()


def _open_features(spark: SparkSession, output: str) -> VersionedTable:
    schema = f"{STORED_COLUMNS}, last_receiptdate date"
    return VersionedTable(
        spark, f"{output}/features", schema, ["o_orderkey"], bucketed=True
    )


def _open_weeks(spark: SparkSession, output: str) -> VersionedTable:
    return VersionedTable(spark, f"{output}/weeks", _WEEK_COLUMNS, _WEEK_KEY)


def _select_receipts(lines_df: DataFrame) -> DataFrame:
    week_start = F.date_sub("l_receiptdate", F.weekday("l_receiptdate")).alias(
        "week_start"
    )
    delay = delay_days().alias("delay_days")
    return lines_df.select(
        "o_orderkey", "l_linenumber", week_start, "logistic_distance", delay
    )


def _merge_order_rows(rows: DataFrame) -> DataFrame:
    last_receipt = F.max("last_receiptdate").alias("last_receiptdate")
    return with_features(
        rows.groupBy("o_orderkey").agg(*sum_aggregates(), last_receipt)
    )


def _merge_week_rows(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*_WEEK_KEY).agg(
        F.sum("line_count").alias("line_count"),
        F.sum("late_lines").alias("late_lines"),
        (F.sum("late_lines") / F.sum("line_count")).alias("late_ratio"),
        F.max("max_delay_days").alias("max_delay_days"),
    )
