"""Ranks, running totals and exact quantiles for groups of any size.

A plain window sorts each group in one task, which fails on large tables with skewed groups. These
operators distribute the rows evenly across tasks instead.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.sources.folders import materialize


def running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    sum_cols: Sequence[str],
) -> DataFrame:
    """Add `<col>_before`, the sum over the group's preceding rows, and `<col>_total`.

    `order_by` must be unique within a group. Rows are range-partitioned, then each partition is
    summed independently and offset by the totals of the preceding partitions. Range boundaries
    are sampled, so the partitions are materialized before anything depends on them.
    """
    partitioned = materialize(
        df.repartitionByRange(*group_by, *order_by).withColumns(
            {"_group": _group_key(group_by), "_slice": F.spark_partition_id()}
        )
    )
    group_window = Window.partitionBy("_group")
    offset_window = group_window.orderBy("_slice")
    running_window = (
        Window.partitionBy("_group", "_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    offsets = (
        partitioned.groupBy("_group", "_slice")
        .agg(*[F.sum(name).alias(name) for name in sum_cols])
        .select(
            "_group",
            "_slice",
            *[
                (F.sum(n).over(offset_window) - F.col(n)).alias(f"{n}_before")
                for n in sum_cols
            ],
            *[F.sum(n).over(group_window).alias(f"{n}_total") for n in sum_cols],
        )
    )
    prefix_sums = {
        f"{name}_before": F.col(f"{name}_before")
        + F.sum(name).over(running_window)
        - F.col(name)
        for name in sum_cols
    }
    return (
        partitioned.join(offsets, ["_group", "_slice"])
        .withColumns(prefix_sums)
        .drop("_group", "_slice")
    )


def rank_descending(
    df: DataFrame, group_by: Sequence[str], score_col: str, rank_col: str
) -> DataFrame:
    """Add `rank_col`, the rank by descending score within each group, with ties as in SQL RANK."""
    df = materialize(df)
    score_counts = df.groupBy(*group_by, score_col).agg(F.count("*").alias("ties"))
    join_key = _group_key([*group_by, score_col])
    ranks = running_totals(
        score_counts, group_by, [F.desc(score_col)], ["ties"]
    ).select(
        join_key.alias("_level"), (F.col("ties_before") + 1).cast("int").alias(rank_col)
    )
    return df.withColumn("_level", join_key).join(ranks, "_level").drop("_level")


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Keep each group's first `n` rows, numbered from 1 in `rank_col`.

    Spark applies the limit before the shuffle as well, so a task sends at most `n` rows of
    even the largest group.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def value_at(value_col: str, count_col: str, position: Column) -> Column:
    """Aggregate the `running_totals` of value counts to the value at a 1-based position."""
    preceding = F.col(f"{count_col}_before")
    return F.max(
        F.when(
            (preceding < position) & (position <= preceding + F.col(count_col)),
            F.col(value_col),
        )
    )


def median(value_col: str, count_col: str) -> Column:
    """Aggregate the `running_totals` of value counts to their exact median."""
    midpoint = (F.col(f"{count_col}_total") + 1) / 2
    lower, upper = (
        value_at(value_col, count_col, round_fn(midpoint))
        for round_fn in (F.floor, F.ceil)
    )
    return lower / 2 + upper / 2


def percentile(value_col: str, count_col: str, percent: int) -> Column:
    """Aggregate the `running_totals` of value counts to their nearest-rank percentile."""
    return value_at(
        value_col, count_col, F.ceil(F.col(f"{count_col}_total") * percent / 100)
    )


def _group_key(columns: Sequence[str]) -> Column:
    """Build a null-safe join key. Structs compare null fields as equal, as grouping does."""
    return F.struct(*columns) if columns else F.lit(0)
