"""Data quality reports on which order lines are excluded from the feature table, and why."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.numeric import is_missing
from tallymill.operators.projection import explode_records
from tallymill.plans.orders.lines import (
    LINE_KEY,
    OrderTables,
    is_usable_line,
    is_usable_order,
    order_join_condition,
)
from tallymill.sources.folders import materialize, resolve_output_folder
from tallymill.sources.sinks import write_parquet


def compute_stage_counts(tables: OrderTables) -> DataFrame:
    """Count the rows and orders remaining after each join and filter, in a single pass."""
    is_usable = is_usable_line()
    order_stats = (
        tables.supplied_lines("left")
        .groupBy("l_orderkey")
        .agg(
            F.count("*").alias("read"),
            F.count("s_suppkey").alias("supplied"),
            F.count_if(is_usable).alias("usable"),
            F.sum(F.when(is_usable, F.col("l_quantity"))).alias("volume"),
        )
        .join(tables.placed_orders("left"), order_join_condition(), "left")
    )
    has_order = F.col("o_orderkey").isNotNull()
    stage_counts = {
        "read": F.col("read"),
        "with_order": F.when(has_order, F.col("read")),
        "with_supplier": F.when(has_order, F.col("supplied")),
        "with_customer": F.when(F.col("c_custkey").isNotNull(), F.col("supplied")),
        "complete": F.when(is_usable_order(), F.col("usable")),
        "per_order": F.when(is_usable_order() & ~is_missing(F.col("volume")), 1),
    }
    totals = order_stats.agg(
        *[
            F.coalesce(F.sum(count), F.lit(0)).alias(f"{stage}_rows")
            for stage, count in stage_counts.items()
        ],
        *[
            F.count_if(count > 0).alias(f"{stage}_orders")
            for stage, count in stage_counts.items()
        ],
    )
    return totals.select(
        explode_records(
            {
                "stage_no": F.lit(stage_no),
                "stage": F.lit(stage),
                "row_count": F.col(f"{stage}_rows"),
                "order_count": F.col(f"{stage}_orders"),
            }
            for stage_no, stage in enumerate(stage_counts, start=1)
        )
    )


def get_rejected_lines(tables: OrderTables) -> DataFrame:
    """Return the key, first matching `reason` and `copies` of lines `build_line_features` drops."""
    return (
        tables.supplied_lines("left")
        .join(tables.placed_orders("left"), order_join_condition(), "left")
        .select(*LINE_KEY, _reject_reason().alias("reason"))
        .filter(F.col("reason").isNotNull())
        .groupBy(*LINE_KEY, "reason")
        .agg(F.count("*").alias("copies"))
    )


def order_stage_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count the lines and orders remaining after each stage of the feature pipeline."""
    return compute_stage_counts(OrderTables.from_parquet(spark, tables))


def order_line_rejects(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Return the rejected order lines and write their raw rows to `<output>/quarantine`.

    Validation uses only the columns it needs. The raw rows of rejected lines are looked up
    afterwards, to avoid shuffling every line's comment column through the joins.
    """
    output = resolve_output_folder(spark, output, "order_line_rejects")
    order_tables = OrderTables.from_parquet(spark, tables)
    rejected = materialize(get_rejected_lines(order_tables))
    raw_rejects = order_tables.lines.join(rejected, list(LINE_KEY)).select(
        *order_tables.lines.columns, "reason"
    )
    write_parquet(raw_rejects, f"{output}/quarantine")
    return rejected


def _reject_reason() -> Column:
    reject_rules = {
        "no_order": F.isnull("o_orderkey"),
        "no_supplier": F.isnull("s_suppkey"),
        "no_customer": F.isnull("c_custkey"),
        "bad_order_date": F.isnull("ordered"),
        "bad_commit_date": F.isnull("committed"),
        "not_received": F.isnull("l_receiptdate"),
        "bad_receipt_date": F.isnull("received"),
        "no_quantity": is_missing(F.col("l_quantity")),
        "no_supplier_nation": F.isnull("s_nationkey"),
        "no_customer_nation": F.isnull("c_nationkey"),
    }
    return F.coalesce(
        *[F.when(condition, reason) for reason, condition in reject_rules.items()]
    )
