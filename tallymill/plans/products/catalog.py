"""Product catalogue storage and upserts.

Each row stores the timestamp and ID of its update, and withdrawn products remain as tombstones.
This makes merges idempotent and order-independent: a stale or duplicate change never overrides
the stored row, even if that row is a tombstone. A merge therefore writes only the batch's latest
changes, without reading the catalogue; conflicts are resolved at read time (merge-on-read).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.operators.ranking import top_n_per_group
from tallymill.plans.products.cleaning import CLEAN_CELLS, clean_products
from tallymill.sources.folders import resolve_output_folder
from tallymill.sources.tables import read_table, get_value_range
from tallymill.sources.versioned import VersionedTable

CHANGE_COLUMNS = """
    update_id bigint, product_id bigint, changed_at timestamp, withdrawn boolean,
    name string, brand string, category string, price double, stock int, availability string,
    inventory_value double, is_available boolean
"""

_CHANGE_ORDER = ("changed_at", "update_id")


def clean_changes(updates: DataFrame) -> DataFrame:
    """Clean the product attributes in each update, setting them to null for withdrawals."""
    null_if_withdrawn = {
        name: F.when(~F.col("withdrawn"), F.col(name)) for name in CLEAN_CELLS
    }
    return clean_products(updates).withColumns(null_if_withdrawn)


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change per product by `changed_at`, with ties to the highest update ID."""
    newest_first = [F.desc_nulls_last(name) for name in _CHANGE_ORDER]
    return top_n_per_group(changes, ["product_id"], newest_first, 1, "place").drop(
        "place"
    )


def open_catalog(products: DataFrame, path: str) -> VersionedTable:
    """Open the catalogue at `path`. If it is new, clean `products` and load them as version 0."""
    spark = products.sparkSession
    catalog = VersionedTable(
        spark,
        path,
        CHANGE_COLUMNS,
        ["product_id"],
        newest_by=_CHANGE_ORDER,
        bucketed=True,
    )
    defaults = {
        "update_id": F.lit(None),
        "changed_at": F.lit(None),
        "withdrawn": F.lit(False),
    }
    if not catalog.versions():
        catalog.replace(0, clean_products(products).withColumns(defaults))
    return catalog


def merge_updates(catalog: VersionedTable, updates: DataFrame, label: str = "") -> None:
    """Upsert a batch of raw product updates into the catalogue as its next version."""
    catalog.upsert(
        catalog.versions()[-1] + 1, get_latest_changes(clean_changes(updates)), label
    )


def filter_active_products(catalog_df: DataFrame) -> DataFrame:
    """Return the catalogue rows for products that are not withdrawn."""
    return catalog_df.filter(~F.col("withdrawn")).select(
        "product_id", *CLEAN_CELLS, "update_id"
    )


def product_catalog_upsert(
    spark: SparkSession, tables: str, output: str | None = None, batches: int = 3
) -> DataFrame:
    """Upsert all product updates into `<output>/catalog` and return the active products.

    Updates are processed in `batches` contiguous ranges of `update_id`, which is arrival order.
    Batches that have already been merged are skipped.
    """
    output = resolve_output_folder(spark, output, "product_catalog_upsert")
    catalog = open_catalog(read_table(spark, tables, "products"), f"{output}/catalog")
    updates = read_table(spark, tables, "product_updates")
    merged_labels = catalog.labels()
    for label, batch in _split_update_batches(updates, batches).items():
        if label not in merged_labels:
            merge_updates(catalog, batch, label)
    return filter_active_products(catalog.read())


def _split_update_batches(updates: DataFrame, batches: int) -> dict[str, DataFrame]:
    """Split updates into batches, each keyed by the range and checksum of its update IDs."""
    update_id = F.col("update_id")
    min_id, max_id = get_value_range(updates, "update_id")
    step = max((max_id - min_id) // batches + 1, 1)
    batch_stats = updates.groupBy(
        F.floor((update_id.cast("double") - min_id) / float(step))
    ).agg(
        F.min(update_id),
        F.max(update_id),
        F.sum(F.hash(update_id).cast("decimal(10,0)")),
    )
    return {
        f"{low}_{high}_{checksum}": updates.filter(update_id.between(low, high))
        for _, low, high, checksum in sorted(batch_stats.collect())
    }
