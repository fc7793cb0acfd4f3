"""Validate the headers of landed CSV files, and clean product files, preserving extra columns."""

import logging
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.fields import find_header_positions, unescape
from tallymill.plans.landing.feeds import (
    CSV_FEEDS,
    OK,
    PRODUCTS,
    extract_csv_headers,
    split_lines,
    line_status,
    matches_any_feed,
    dispatch_by_feed,
)
from tallymill.plans.products.cleaning import CLEAN_CELLS, clean_products
from tallymill.sources.folders import materialize, resolve_output_folder
from tallymill.sources.sinks import write_csv, write_parquet
from tallymill.sources.tables import read_table

log = logging.getLogger(__name__)

_RECORD_COLUMNS = ("file_name", "line_no", *CLEAN_CELLS)


def check_headers(lines: DataFrame) -> DataFrame:
    """Validate CSV headers against their feed's schema, returning one row per file.

    `further_positions` holds the zero-based positions of the extra columns in `further_columns`.
    """
    names = F.col("names")
    positions = F.col("positions")
    required_names = dispatch_by_feed(CSV_FEEDS, lambda feed: F.lit(feed.schema.names))
    required_positions = dispatch_by_feed(
        CSV_FEEDS, lambda feed: find_header_positions(names, feed.schema.names)
    )
    extra_positions = F.array_except(
        F.transform(names, lambda _, position: position), positions
    )
    return (
        lines.filter(matches_any_feed(CSV_FEEDS))
        .select("file_name")
        .distinct()
        .join(
            extract_csv_headers(lines).filter(F.col("header") != ""),
            "file_name",
            "left",
        )
        .withColumn("names", F.coalesce(names, F.array()))
        .withColumn("positions", required_positions)
        .withColumn("further_positions", extra_positions)
        .select(
            "file_name",
            dispatch_by_feed(CSV_FEEDS, lambda feed: F.lit(feed.name)).alias("feed"),
            F.filter(required_names, lambda _, index: positions[index] < 0).alias(
                "missing_columns"
            ),
            F.transform("further_positions", lambda pos: names[pos]).alias(
                "further_columns"
            ),
            (F.array_min(positions) >= 0).alias("accepted"),
            "further_positions",
        )
    )


def csv_header_check(spark: SparkSession, tables: str) -> DataFrame:
    """Report the missing required columns and the extra columns of each landed CSV file."""
    return check_headers(read_table(spark, tables, "landed_lines")).drop(
        "further_positions"
    )


def product_all_columns_job(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    files: int | None = None,
) -> DataFrame:
    """Clean the landed product files and export them with all their columns to `<output>/full`.

    Files missing a required column are rejected and listed in `<output>/refused`. Malformed lines
    from accepted files are written to `<output>/quarantine`.
    """
    output = resolve_output_folder(spark, output, "product_all_columns_job")
    lines = read_table(spark, tables, "landed_lines").filter(PRODUCTS.owns_line())
    headers_df = materialize(check_headers(lines))
    _report_rejected_files(headers_df.filter(~F.col("accepted")), f"{output}/refused")

    records_df = materialize(_parse_records(lines, headers_df.filter("accepted")))
    malformed_df = records_df.filter(F.col("status") != OK)
    write_parquet(malformed_df.select(*lines.columns, "status"), f"{output}/quarantine")
    cleaned_df = clean_products(records_df.filter(F.col("status") == OK))
    write_csv(
        _expand_extra_columns(cleaned_df, headers_df.filter("accepted")),
        f"{output}/full",
        files,
    )
    return cleaned_df.select(*_RECORD_COLUMNS, "further_columns", "further_values")


def _report_rejected_files(rejected_df: DataFrame, folder: str) -> None:
    missing_columns = F.array_join("missing_columns", ",").alias("missing_columns")
    write_csv(rejected_df.select("file_name", missing_columns), folder)
    if file_count := rejected_df.count():
        log.warning(
            "%d product files lack required columns; they are named in %s",
            file_count,
            folder,
        )


def _parse_records(lines: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Parse product lines into raw values and a `status`, keeping `line_text` if malformed."""
    status = line_status(F.lit(False))
    extra_values = F.transform(
        "further_positions", lambda pos: unescape(F.get("fields", pos))
    )
    return (
        split_lines(lines, [PRODUCTS])
        .filter(~F.col("skipped"))
        .join(headers_df, "file_name")
        .select(
            "file_name",
            "line_no",
            F.when(status != OK, F.col("line_text")).alias("line_text"),
            status.alias("status"),
            *[PRODUCTS.value(name).alias(name) for name in PRODUCTS.schema.names],
            "further_columns",
            extra_values.alias("further_values"),
        )
    )


def _expand_extra_columns(cleaned_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Flatten the extra columns of all files, adding a numeric suffix on name collisions."""
    used_names, columns = set(_RECORD_COLUMNS), []
    for name, occurrence in sorted(
        headers_df.select(F.inline(_names_with_occurrence_index())).distinct().collect()
    ):
        base_name = name or "unnamed"
        candidates = (
            f"{base_name}_{suffix}" if suffix > 1 else base_name for suffix in count(1)
        )
        alias = next(
            candidate for candidate in candidates if candidate.lower() not in used_names
        )
        used_names.add(alias.lower())
        lookup_key = F.struct(
            F.lit(name).alias("name"), F.lit(occurrence).alias("repeat")
        )
        position = F.array_position("numbered", lookup_key).cast("int") - 1
        columns.append(F.get("further_values", position).alias(alias))
    return cleaned_df.withColumn("numbered", _names_with_occurrence_index()).select(
        *_RECORD_COLUMNS, *columns
    )


def _names_with_occurrence_index() -> Column:
    """Pair each extra column's `name` with its zero-based occurrence index, `repeat`."""

    def add_occurrence_index(name: Column, position: Column) -> Column:
        prior_matches = F.filter(
            F.slice("further_columns", 1, position), lambda other: other == name
        )
        return F.struct(name.alias("name"), F.size(prior_matches).alias("repeat"))

    return F.transform("further_columns", add_occurrence_index)
