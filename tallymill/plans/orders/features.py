"""Order-level feature table with the three model inputs and the lateness label.

All of them are derived from a few sums over the order's lines. Sums are additive, so lines can be
pre-aggregated before the shuffle and stored orders can be updated incrementally.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.plans.orders.lines import (
    OrderTables,
    is_cross_border,
    is_late_line,
    order_join_condition,
)
from tallymill.sources.folders import materialize, resolve_output_folder
from tallymill.sources.sinks import write_csv

# `late_ratio` determines the label, so it is excluded to avoid target leakage.
MODEL_INPUTS = ("total_volume", "avg_expected_lead_time", "avg_logistic_distance")
FEATURE_COLUMNS = ("o_orderkey", *MODEL_INPUTS, "late_ratio", "is_late")

SUM_COLUMNS = (
    "line_count",
    "total_volume",
    "lead_days",
    "cross_border_lines",
    "late_lines",
)
STORED_COLUMNS = """
    o_orderkey bigint, total_volume double, avg_expected_lead_time double,
    avg_logistic_distance double, late_ratio double, is_late int,
    line_count bigint, lead_days bigint, cross_border_lines bigint, late_lines bigint
"""


def compute_order_sums(
    tables: OrderTables, *extra_keys: Column, received: bool = True
) -> DataFrame:
    """Compute `SUM_COLUMNS`, `o_orderdate` and `last_receiptdate` per order and `extra_keys`.

    The join to orders only supplies the order date and the customer's country. Lines are therefore
    pre-aggregated by order and supplier country, so even a large order contributes only a few rows
    to the join. If `received` is False, lines that have not been received yet are included.
    """
    partial_sums = (
        tables.usable_lines(received)
        .groupBy("l_orderkey", "s_nationkey", *extra_keys)
        .agg(
            F.count("*").alias("line_count"),
            F.sum("l_quantity").alias("total_volume"),
            F.sum(F.unix_date("committed")).alias("commit_days"),
            F.count_if(is_late_line()).alias("late_lines"),
            F.max("received").alias("last_receiptdate"),
        )
    )
    line_count = F.col("line_count")
    joined = partial_sums.join(
        tables.usable_orders(), order_join_condition()
    ).withColumns(
        {
            "lead_days": F.col("commit_days") - line_count * F.unix_date("ordered"),
            "cross_border_lines": F.when(is_cross_border(), line_count).otherwise(0),
        }
    )
    return joined.groupBy(
        "o_orderkey", *partial_sums.columns[2 : 2 + len(extra_keys)]
    ).agg(
        *sum_aggregates(),
        F.min("ordered").alias("o_orderdate"),
        F.max("last_receiptdate").alias("last_receiptdate"),
    )


def sum_aggregates() -> list[Column]:
    """Return a sum expression for each column in `SUM_COLUMNS`."""
    return [F.sum(name).alias(name) for name in SUM_COLUMNS]


def with_features(order_sums: DataFrame) -> DataFrame:
    """Derive the averages and label from `SUM_COLUMNS`. Late means over half the lines are late."""
    line_count = F.col("line_count")
    return order_sums.withColumns(
        {
            "avg_expected_lead_time": F.col("lead_days") / line_count,
            "avg_logistic_distance": F.col("cross_border_lines") / line_count,
            "late_ratio": F.col("late_lines") / line_count,
            "is_late": (F.col("late_lines") * 2 > line_count).cast("int"),
        }
    )


def select_feature_table(orders: DataFrame, *extra_cols: str) -> DataFrame:
    """Select `FEATURE_COLUMNS` and `extra_cols`, dropping orders with NaN volume (inf + -inf)."""
    return orders.filter(~F.isnan("total_volume")).select(*FEATURE_COLUMNS, *extra_cols)


def build_feature_table(tables: OrderTables, *extra_cols: str) -> DataFrame:
    """Build the feature table, including `extra_cols` from `compute_order_sums`."""
    return select_feature_table(with_features(compute_order_sums(tables)), *extra_cols)


def read_features(spark: SparkSession, tables: str, *extra_cols: str) -> DataFrame:
    """Build the feature table from the Parquet tables in a folder, without exporting it."""
    return build_feature_table(OrderTables.from_parquet(spark, tables), *extra_cols)


def order_features(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    files: int | None = None,
) -> DataFrame:
    """Build the per-order feature table with its label, and export it to `<output>/features`."""
    output = resolve_output_folder(spark, output, "order_features")
    features = materialize(read_features(spark, tables))
    write_csv(features, f"{output}/features", files)
    return features
