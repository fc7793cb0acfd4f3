"""Registry of the streaming jobs exposed by the CLI, wired to their input and output folders."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallymill.plans.orders.lines import JOINED_TABLES, OrderTables
from tallymill.sources.tables import read_table
from tallymill.streaming import housing, orders, products
from tallymill.streaming.plumbing import FILES_PER_BATCH, read_parquet_stream


@dataclass(frozen=True)
class StreamSetup:
    """Landing folder, static table folder, output folder and trigger settings for a stream."""

    spark: SparkSession
    arrivals: str
    tables: str
    output: str
    interval: str | None = None
    files_per_batch: int = FILES_PER_BATCH

    def stream(self, table_name: str) -> DataFrame:
        """Read the landing folder as a stream with the given raw table's schema."""
        return read_parquet_stream(
            self.spark, self.arrivals, table_name, self.files_per_batch
        )

    def static(self, table_name: str) -> DataFrame:
        """Read a static raw table."""
        return read_table(self.spark, self.tables, table_name)

    def order_tables(self) -> OrderTables:
        """Return the order tables, with order lines streamed from the landing folder."""
        lines_table, *static_tables = JOINED_TABLES
        return OrderTables(self.stream(lines_table), *map(self.static, static_tables))


def product_changes(setup: StreamSetup) -> StreamingQuery:
    """Clean product updates and append each exactly once to a change log."""
    return products.start_change_log(
        setup.stream("product_updates"), setup.output, setup.interval
    )


def category_summary(setup: StreamSetup) -> StreamingQuery:
    """Incrementally update the catalog and its category summary from product updates."""
    updates_df = setup.stream("product_updates")
    products_df = setup.static("products")
    return products.start_category_summary(
        updates_df, products_df, setup.output, setup.interval
    )


def order_features(setup: StreamSetup) -> StreamingQuery:
    """Incrementally update each order's features and label from order lines."""
    return orders.start_order_features(
        setup.order_tables(), setup.output, setup.interval
    )


def weekly_lateness(setup: StreamSetup) -> StreamingQuery:
    """Incrementally update weekly late-delivery metrics from order lines."""
    return orders.start_weekly_lateness(
        setup.order_tables(), setup.output, setup.interval
    )


def value_bands(setup: StreamSetup) -> StreamingQuery:
    """Predict the value band of block groups. The first run trains and saves the forest."""
    model_folder = f"{setup.output}/model"
    housing.save_band_forest(setup.static("block_groups"), model_folder)
    blocks_df = setup.stream("block_groups")
    return housing.start_band_scoring(
        blocks_df, model_folder, setup.output, setup.interval
    )


STREAMS: dict[str, Callable[[StreamSetup], StreamingQuery]] = {
    start_fn.__name__: start_fn
    for start_fn in (
        product_changes,
        category_summary,
        order_features,
        weekly_lateness,
        value_bands,
    )
}
