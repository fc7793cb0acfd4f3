"""Streaming jobs over product updates: a cleaned change log and an incremental category summary."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallymill.plans.products.catalog import (
    CHANGE_COLUMNS,
    clean_changes,
    get_latest_changes,
    filter_active_products,
    open_catalog,
)
from tallymill.plans.products.summary import (
    SUMMARY_COLUMNS,
    TOTALS_KEY,
    compute_category_means,
    compute_category_deltas,
    aggregate_category_totals,
)
from tallymill.sources.batch_log import BatchLog
from tallymill.sources.folders import Store
from tallymill.sources.tables import create_small_dataframe
from tallymill.sources.versioned import VersionedTable
from tallymill.streaming.plumbing import for_each_batch


def start_change_log(
    updates_df: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Clean incoming product updates and append each exactly once to `<output>/changes`."""
    change_log = _open_log(updates_df.sparkSession, output)

    def process_batch(batch_df: DataFrame, batch_number: int, _: Store) -> None:
        change_log.append(batch_number, clean_changes(batch_df))

    return for_each_batch(updates_df, output, process_batch, interval)


def read_change_log(spark: SparkSession, output: str) -> DataFrame:
    """Read the changes written so far by `start_change_log`."""
    return _open_log(spark, output).read()


def start_category_summary(
    updates_df: DataFrame,
    products_df: DataFrame,
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain `<output>/catalog` and `<output>/summary`, initialized from the raw `products_df`.

    Each batch subtracts the affected products' old rows from `<output>/totals` and adds their
    new rows, so the rest of the catalog is neither shuffled nor re-aggregated.
    """
    spark = products_df.sparkSession
    catalog = open_catalog(products_df, f"{output}/catalog")
    totals_table = _open_totals(spark, output)
    summary_table = _open_summary(spark, output)

    def update_summary(version: int, partial_totals_df: DataFrame) -> None:
        totals_table.replace(version, aggregate_category_totals(partial_totals_df))
        summary_table.replace(
            version, compute_category_means(totals_table.read(before=version + 1))
        )

    def process_batch(batch_df: DataFrame, version: int, store: Store) -> None:
        # Read the state before this version: on a retry, a table may have committed it already.
        old_df = store(catalog.read(before=version, keys=batch_df))
        new_df = store(get_latest_changes(old_df.unionByName(clean_changes(batch_df))))
        catalog.upsert(version, new_df)
        deltas_df = compute_category_deltas(
            filter_active_products(old_df), sign=-1
        ).union(compute_category_deltas(filter_active_products(new_df)))
        update_summary(
            version, totals_table.read(before=version).unionByName(deltas_df)
        )

    update_summary(
        0, compute_category_deltas(filter_active_products(catalog.read(before=1)))
    )
    return for_each_batch(updates_df, output, process_batch, interval)


def read_category_summary(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest summary written by `start_category_summary`."""
    return _open_summary(spark, output).read()


def _open_log(spark: SparkSession, output: str) -> BatchLog:
    return BatchLog(spark, f"{output}/changes", CHANGE_COLUMNS, ["update_id"])


def _open_totals(spark: SparkSession, output: str) -> VersionedTable:
    empty_totals_df = aggregate_category_totals(
        compute_category_deltas(create_small_dataframe(spark, [], CHANGE_COLUMNS))
    )
    return VersionedTable(
        spark,
        f"{output}/totals",
        empty_totals_df.schema.toNullable().toDDL(),
        TOTALS_KEY,
    )


def _open_summary(spark: SparkSession, output: str) -> VersionedTable:
    return VersionedTable(spark, f"{output}/summary", SUMMARY_COLUMNS, ["category"])
