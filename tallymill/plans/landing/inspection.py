"""Audit the data quality of landed files and infer their schemas before ingestion."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.parsing import parse_date, parse_double, parse_integer
from tallymill.operators.projection import with_columns_once
from tallymill.plans.landing.feeds import (
    CSV_FEEDS,
    FEEDS,
    OK,
    PIPE_FEEDS,
    STATUSES,
    Feed,
    extract_csv_headers,
    split_lines,
    line_status,
    matches_any_feed,
    get_well_formed_lines,
)
from tallymill.sources.tables import read_table

# Bit flags for a cell's compatible types, narrowest first. A column's mask is the bitwise AND of
# its cells' masks.
_INT, _BIGINT, _DOUBLE, _DATE = 1, 2, 4, 8
_TYPE_NAMES = {_INT: "int", _BIGINT: "bigint", _DOUBLE: "double", _DATE: "date"}


def audit_files(lines: DataFrame) -> DataFrame:
    """Count each file's lines by status, and report its first malformed line number."""
    unmatched_df = lines.filter(~matches_any_feed(FEEDS)).select("file_name", "line_no")
    status_df = _get_line_statuses(lines, PIPE_FEEDS).union(
        _get_line_statuses(lines, CSV_FEEDS)
    )
    status = F.col("status")
    return (
        status_df.unionByName(unmatched_df, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            F.count("*").alias("total_lines"),
            *[F.count_if(status == name).alias(f"{name}_lines") for name in STATUSES],
            F.count_if(status.isNull()).alias("skipped_lines"),
            F.min(F.when(status != OK, F.col("line_no"))).alias("first_bad_line_no"),
        )
    )


def file_schemas(lines: DataFrame) -> DataFrame:
    """Infer the narrowest compatible type for each file's columns from its well-formed lines."""
    pipe_data_fields = F.slice("fields", 1, F.size("fields") - 1)
    pipe_cells_df = _explode_cells(
        get_well_formed_lines(lines, PIPE_FEEDS), pipe_data_fields
    )
    csv_cells_df = _explode_cells(
        get_well_formed_lines(lines, CSV_FEEDS), F.col("fields")
    )
    cell = F.col("cell")
    column_stats_df = (
        pipe_cells_df.union(csv_cells_df)
        .withColumn("whole", parse_integer(cell))
        .groupBy("file_name", "position")
        .agg(
            F.bit_and(
                F.when(cell != "", _compatible_type_mask(cell, F.col("whole")))
            ).alias("types"),
            F.count_if(cell != "").alias("filled_cells"),
            F.count_if(cell == "").alias("empty_cells"),
        )
    )
    candidate_types = [
        F.when(F.col("types").bitwiseAND(bit) > 0, name)
        for bit, name in _TYPE_NAMES.items()
    ]
    return column_stats_df.join(extract_csv_headers(lines), "file_name", "left").select(
        "file_name",
        (F.col("position") + 1).alias("column_no"),
        F.get("names", "position").alias("column_name"),
        F.coalesce(*candidate_types, F.lit("string")).alias("inferred_type"),
        "filled_cells",
        "empty_cells",
    )


def audit_landed_files(spark: SparkSession, tables: str) -> DataFrame:
    """Count the valid, skipped and malformed lines of every landed file."""
    return audit_files(read_table(spark, tables, "landed_lines"))


def infer_file_schemas(spark: SparkSession, tables: str) -> DataFrame:
    """Infer each landed file's column types. One unparseable value widens a column to string."""
    return file_schemas(read_table(spark, tables, "landed_lines"))


def _get_line_statuses(lines: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    flagged_df = split_lines(lines, feeds).withColumn("misfit", F.lit(False))
    for feed in feeds:
        has_type_mismatch = F.col("misfit") | (
            feed.owns_line() & feed.has_misfit(feed.fits)
        )
        flagged_df = with_columns_once(flagged_df, {"misfit": has_type_mismatch})
    status = F.when(~F.col("skipped"), line_status(F.col("misfit"))).alias("status")
    return flagged_df.select("file_name", "line_no", status)


def _explode_cells(lines: DataFrame, fields: Column) -> DataFrame:
    return lines.select("file_name", F.posexplode(fields).alias("position", "cell"))


def _compatible_type_mask(cell: Column, integer_value: Column) -> Column:
    return (
        F.when(integer_value.between(-(2**31), 2**31 - 1), _INT | _BIGINT | _DOUBLE)
        .when(integer_value.isNotNull(), _BIGINT | _DOUBLE)
        .when(parse_double(cell).isNotNull(), _DOUBLE)
        .when(parse_date(cell).isNotNull(), _DATE)
        .otherwise(0)
    )
