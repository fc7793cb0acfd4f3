"""Incrementally update the stored feature table from loads of received lines."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.plans.orders.features import (
    STORED_COLUMNS,
    sum_aggregates,
    select_feature_table,
    compute_order_sums,
    with_features,
)
from tallymill.plans.orders.lines import OrderTables
from tallymill.sources.folders import materialize, resolve_output_folder
from tallymill.sources.versioned import VersionedTable

# Receipt dates on which the second, third and fourth loads start.
LOAD_START_DATES = (date(2024, 1, 1), date(2024, 7, 1), date(2024, 10, 1))


def open_feature_store(spark: SparkSession, folder: str) -> VersionedTable:
    """Open the versioned table that stores the features and the sums they are derived from."""
    schema = f"{STORED_COLUMNS}, first_load int, last_load int"
    return VersionedTable(spark, folder, schema, ["o_orderkey"], bucketed=True)


def merge_load(store: VersionedTable, load_id: int, order_sums: DataFrame) -> None:
    """Add a load's `compute_order_sums` output to the store. Replaying a load is a no-op."""
    updates = order_sums.withColumns(
        {"first_load": F.lit(load_id), "last_load": F.lit(load_id)}
    )
    store.merge(load_id, with_features(updates), _merge_order_rows)


def order_features_upsert(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    load_starts: Sequence[date] = LOAD_START_DATES,
) -> DataFrame:
    """Merge the order lines, load by load, into the feature table in `<output>/features`.

    Lines are assigned to loads by receipt date. Loads that were already merged are skipped.
    """
    output = resolve_output_folder(spark, output, "order_features_upsert")
    store = open_feature_store(spark, f"{output}/features")
    pending_loads = range(max(store.versions(), default=0) + 1, len(load_starts) + 2)
    if pending_loads:
        start_flags = [
            (F.col("received") >= start).cast("int") for start in load_starts
        ]
        load_col = sum(start_flags, F.lit(1)).alias("load")
        order_sums = compute_order_sums(
            OrderTables.from_parquet(spark, tables), load_col
        )
        sums_by_load = materialize(order_sums.sortWithinPartitions("load"))
        for load_id in pending_loads:
            merge_load(store, load_id, sums_by_load.filter(F.col("load") == load_id))
    return select_feature_table(store.read(), "line_count", "first_load", "last_load")


def _merge_order_rows(rows: DataFrame) -> DataFrame:
    load_aggs = [
        F.min("first_load").alias("first_load"),
        F.max("last_load").alias("last_load"),
    ]
    return with_features(rows.groupBy("o_orderkey").agg(*sum_aggregates(), *load_aggs))
