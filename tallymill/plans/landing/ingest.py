"""Load each feed's valid lines into a typed table, and quarantine the malformed ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.plans.landing import feeds
from tallymill.plans.landing.feeds import OK, Feed, parse_feed
from tallymill.session import run_concurrently
from tallymill.sources.folders import resolve_output_folder
from tallymill.sources.sinks import write_parquet
from tallymill.sources.tables import read_table

# Common column names used to union the three dimension feeds.
_PARTY_COLUMNS = (
    "record_key",
    "record_name",
    "address",
    "nationkey",
    "phone",
    "acctbal",
)
_DIMENSIONS = (
    (feeds.SUPPLIER, (*_PARTY_COLUMNS, "remark")),
    (feeds.CUSTOMER, (*_PARTY_COLUMNS, "mktsegment", "remark")),
    (feeds.NATION, ("record_key", "record_name", "regionkey", "remark")),
)


def ingest(lines: DataFrame, feed: Feed, output: str) -> DataFrame:
    """Load one feed under `<output>/<feed>`, and return all its records with their status.

    The `outcome=loaded` partition holds the valid, typed records. `outcome=quarantined` holds the
    malformed ones, with their raw text. A single write produces both partitions, so each line is
    parsed once and both always come from the same run.
    """
    folder = f"{output}/{feed.name}"
    is_malformed = F.col("status") != OK
    records_df = parse_feed(lines, feed).withColumns(
        {
            "line_text": F.when(is_malformed, F.col("line_text")),
            "outcome": F.when(is_malformed, "quarantined").otherwise("loaded"),
        }
    )
    write_parquet(records_df, folder, partition_by=["outcome"])
    written_df = lines.sparkSession.read.schema(records_df.schema).parquet(folder)
    return written_df.drop("line_text", "outcome")


def ingest_lineitem_files(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Load the pipe-delimited order line files."""
    return _ingest_landed(spark, tables, output, feeds.LINEITEM)


def ingest_orders_files(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Load the pipe-delimited order files."""
    return _ingest_landed(spark, tables, output, feeds.ORDERS)


def ingest_product_files(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Load the product CSV files using each file's header. Values stay strings for cleaning."""
    return _ingest_landed(spark, tables, output, feeds.PRODUCTS)


def ingest_housing_files(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Load the block-group CSV files using each file's header."""
    return _ingest_landed(spark, tables, output, feeds.HOUSING)


def ingest_dimension_files(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Load the supplier, customer and nation files into separate tables and return their union."""
    output = resolve_output_folder(spark, output, "ingest_dimension_files")

    def ingest_dimension(dimension: tuple[Feed, tuple[str, ...]]) -> DataFrame:
        feed, names = dimension
        records_df = _ingest_landed(spark, tables, output, feed)
        renamed_df = records_df.withColumnsRenamed(
            dict(zip(feed.schema.names, names, strict=True))
        )
        return renamed_df.withColumn("feed", F.lit(feed.name))

    suppliers_df, customers_df, nations_df = run_concurrently(
        spark, ingest_dimension, _DIMENSIONS
    )
    columns = ("feed", *_PARTY_COLUMNS, "mktsegment", "regionkey", "remark")
    return (
        suppliers_df.unionByName(customers_df, allowMissingColumns=True)
        .unionByName(nations_df, allowMissingColumns=True)
        .select("file_name", "line_no", *columns, "status")
    )


def _ingest_landed(
    spark: SparkSession, tables: str, output: str | None, feed: Feed
) -> DataFrame:
    output = resolve_output_folder(spark, output, f"ingest_{feed.name}")
    return ingest(read_table(spark, tables, "landed_lines"), feed, output)
