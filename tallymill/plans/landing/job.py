"""Ingestion job that loads a folder of landed files into typed tables and audits the files."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.plans.landing.feeds import FEEDS
from tallymill.plans.landing.ingest import ingest
from tallymill.plans.landing.inspection import audit_files
from tallymill.session import run_concurrently
from tallymill.sources.folders import materialize
from tallymill.sources.sinks import write_csv, write_parquet
from tallymill.sources.tables import read_table
from tallymill.sources.text_files import read_lines


def ingest_drops(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Ingest every known feed under `source`, and return an audit of all files in that folder.

    Writes under `output` one folder per feed, the `audit` as CSV, and the numbered lines as
    `landed_lines.parquet`, which is the input to the other landing reports.
    """
    write_parquet(read_lines(spark, source), f"{output}/landed_lines.parquet")
    lines = read_table(spark, output, "landed_lines")
    run_concurrently(spark, lambda feed: ingest(lines, feed, output), FEEDS)
    audit_df = materialize(audit_files(lines))
    write_csv(audit_df, f"{output}/audit", order=["file_name"])
    return audit_df
