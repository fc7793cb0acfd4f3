"""Build the per-order feature table directly from raw pipe-delimited files.

Any record may be duplicated, and every matching combination of line item, order, supplier and
customer records counts towards the result. A direct join would fan out on the duplicates, so each
table is pre-aggregated and the totals over all combinations are products of those aggregates.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.operators.projection import with_columns_once
from tallymill.plans.landing.feeds import (
    BAD_SHAPE,
    CUSTOMER,
    LINEITEM,
    ORDERS,
    SUPPLIER,
    Feed,
    split_lines,
)
from tallymill.plans.orders.features import select_feature_table, with_features
from tallymill.plans.orders.lines import is_late_line
from tallymill.sources.folders import materialize, resolve_output_folder, scratch_space
from tallymill.sources.sinks import write_csv, write_parquet
from tallymill.sources.tables import read_table

_REQUIRED_COLUMNS = {
    LINEITEM: (
        "l_orderkey",
        "l_suppkey",
        "l_quantity",
        "l_commitdate",
        "l_receiptdate",
    ),
    ORDERS: ("o_orderkey", "o_custkey", "o_orderdate"),
    SUPPLIER: ("s_suppkey", "s_nationkey"),
    CUSTOMER: ("c_custkey", "c_nationkey"),
}
_LINE_SUMS = ("lines", "volume", "commit_days", "late")
_ORDER_SUMS = ("orders", "order_days")


def order_features_from_files(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    files: int | None = None,
) -> DataFrame:
    """Build the order feature table from all landed files and export it to `<output>/features`.

    Lines with the wrong number of fields are excluded and written to `<output>/quarantine`.
    """
    output = resolve_output_folder(spark, output, "order_features_from_files")
    with scratch_space(spark) as materialize_temp:
        records_df = materialize_temp(
            _parse_records(read_table(spark, tables, "landed_lines"))
        )
        malformed_df = records_df.filter(F.col("misshapen").isNotNull()).select(
            "misshapen.*"
        )
        write_parquet(
            malformed_df.withColumn("status", F.lit(BAD_SHAPE)), f"{output}/quarantine"
        )
        features_df = materialize(_build_features(records_df))
    write_csv(features_df, f"{output}/features", files)
    return features_df


def _parse_records(lines: DataFrame) -> DataFrame:
    """Parse each line's `_REQUIRED_COLUMNS` in one pass, keeping malformed lines in `misshapen`."""
    records_df = split_lines(lines, list(_REQUIRED_COLUMNS)).filter(~F.col("skipped"))
    for feed, columns in _REQUIRED_COLUMNS.items():
        should_parse = F.col("well_shaped") & feed.owns_line()
        records_df = with_columns_once(
            records_df, {n: F.when(should_parse, feed.value(n)) for n in columns}
        )
    malformed_line = F.when(~F.col("well_shaped"), F.struct(*lines.columns)).alias(
        "misshapen"
    )
    return records_df.select(
        *[name for columns in _REQUIRED_COLUMNS.values() for name in columns],
        malformed_line,
    )


def _build_features(records_df: DataFrame) -> DataFrame:
    """Build the feature table, with each order's number of record combinations as `line_count`.

    An order's combinations are the Cartesian product of its line side and its order side, so a sum
    on one side is multiplied by the row count of the other. A combination is domestic if its
    supplier and customer are in the same nation.
    """
    combined_df = _aggregate_line_side(records_df).unionByName(
        _aggregate_order_side(records_df), allowMissingColumns=True
    )
    nation_totals_df = combined_df.groupBy("o_orderkey", "nation").agg(
        *[
            F.coalesce(F.sum(name), F.lit(0)).alias(name)
            for name in _LINE_SUMS + _ORDER_SUMS
        ]
    )
    line_count = F.sum("lines")
    order_count = F.sum("orders")
    domestic_count = F.sum(F.col("lines") * F.col("orders"))
    totals_df = nation_totals_df.groupBy("o_orderkey").agg(
        (line_count * order_count).alias("line_count"),
        (F.sum("volume") * order_count).alias("total_volume"),
        (F.sum("commit_days") * order_count - F.sum("order_days") * line_count).alias(
            "lead_days"
        ),
        (line_count * order_count - domestic_count).alias("cross_border_lines"),
        (F.sum("late") * order_count).alias("late_lines"),
    )
    return select_feature_table(
        with_features(totals_df.filter(F.col("line_count") > 0)), "line_count"
    )


def _aggregate_line_side(records_df: DataFrame) -> DataFrame:
    """Compute partial `_LINE_SUMS` over line items joined to suppliers, by order and nation."""
    totals_df = (
        _filter_complete_records(records_df, LINEITEM)
        .toDF("o_orderkey", "party", "quantity", "committed", "received")
        .groupBy("o_orderkey", "party")
        .agg(
            F.count("*").alias("lines"),
            F.sum("quantity").alias("volume"),
            _sum_day_numbers("committed").alias("commit_days"),
            F.count_if(is_late_line()).alias("late"),
        )
    )
    return _join_party_counts(
        totals_df, _filter_complete_records(records_df, SUPPLIER), _LINE_SUMS
    )


def _aggregate_order_side(records_df: DataFrame) -> DataFrame:
    """Compute partial `_ORDER_SUMS` over orders joined to customers, by order and nation."""
    totals_df = (
        _filter_complete_records(records_df, ORDERS)
        .groupBy("o_orderkey", F.col("o_custkey").alias("party"))
        .agg(
            F.count("*").alias("orders"),
            _sum_day_numbers("o_orderdate").alias("order_days"),
        )
    )
    return _join_party_counts(
        totals_df, _filter_complete_records(records_df, CUSTOMER), _ORDER_SUMS
    )


def _filter_complete_records(records_df: DataFrame, feed: Feed) -> DataFrame:
    """Select a feed's `_REQUIRED_COLUMNS`, dropping rows where any of them is null or NaN."""
    return records_df.select(*_REQUIRED_COLUMNS[feed]).dropna()


def _join_party_counts(
    totals_df: DataFrame, parties_df: DataFrame, sum_columns: tuple[str, ...]
) -> DataFrame:
    group_keys = ("party", "nation")
    counts_df = (
        parties_df.toDF(*group_keys)
        .groupBy(*group_keys)
        .agg(F.count("*").alias("copies"))
    )
    weighted_sums = [
        (F.col(name) * F.col("copies")).alias(name) for name in sum_columns
    ]
    return totals_df.join(counts_df, "party").select(
        "o_orderkey", "nation", *weighted_sums
    )


def _sum_day_numbers(date_column: str) -> Column:
    """Sum days since the Unix epoch, as a double so products with large counts cannot overflow."""
    return F.sum(F.unix_date(date_column)).cast("double")
