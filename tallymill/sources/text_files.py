"""Read CSV, pipe-delimited and plain text files. Large files are split across tasks.

`read_csv` and `read_pipe_delimited` assume well-formed lines and return null for values that cannot
be parsed as their column's type. For input that may contain malformed lines, use `read_lines` and
`tallymill.plans.landing`, which quarantines them.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tallymill.functions.fields import parse_header_names, find_header_positions
from tallymill.functions.parsing import empty_as_null, parse_as
from tallymill.session import run_concurrently
from tallymill.sources.folders import first_filled_line, materialize
from tallymill.sources.schemas import TEXT
from tallymill.sources.tables import create_small_dataframe

# Files have a header row and escape quotes by doubling them. Backslashes are literal.
CSV_DIALECT = {"header": True, "quote": '"', "escape": '"'}
_PIPE_DIALECT = {"header": False, "sep": "|", "quote": ""}

_MAX_CONCURRENT_FILES = 64


class HeaderError(ValueError):
    """Raised when a CSV header cannot be parsed or is missing a required column."""


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    multiline: bool = False,
    required: Sequence[str] = (),
    further_columns: bool = False,
) -> DataFrame:
    """Read CSV files with a declared schema, resolving columns from each file's own header.

    Header case and column order may vary between files. A missing `required` column raises a
    `HeaderError` naming the file before any records are read; other missing columns are null.
    Undeclared columns are ignored, or appended as strings with `further_columns`. `multiline`
    allows line breaks in quoted fields, but limits parallelism to one task per file. Without a
    schema Spark infers one, which is useful for exploring unfamiliar files.
    """
    # Unless charToEscapeQuoteEscaping is set, Spark treats NUL as a second escape character and
    # drops it from quoted fields.
    reader = spark.read.options(
        multiLine=multiline, **CSV_DIALECT, charToEscapeQuoteEscaping='"'
    )
    if schema is None:
        return reader.csv(path, inferSchema=True)

    headers = _read_headers(spark, path, required)
    if further_columns:
        schema = StructType(
            [
                *schema,
                *_build_string_schema(_find_undeclared_columns(headers, schema.names)),
            ]
        )
    max_columns = max(map(len, headers.values()), default=1)
    raw_schema = _build_string_schema(
        [f"field_{position}" for position in range(max_columns)]
    )
    records_df = reader.csv(path, schema=raw_schema).select(
        F.input_file_name().alias("file"), F.array(*raw_schema.names).alias("fields")
    )
    headers_df = create_small_dataframe(
        spark, headers.items(), "file string, names array<string>"
    ).select(
        "file",
        F.transform("names", empty_as_null).alias("header"),
        find_header_positions(F.col("names"), schema.names).alias("positions"),
    )
    is_header_row = F.slice("fields", 1, F.array_size("header")).eqNullSafe(
        F.col("header")
    )
    parsed_cols = [
        parse_as(F.get("fields", F.col("positions")[index]), field.dataType).alias(
            field.name
        )
        for index, field in enumerate(schema)
    ]
    return (
        records_df.join(headers_df, "file").filter(~is_header_row).select(*parsed_cols)
    )


def read_pipe_delimited(
    spark: SparkSession, path: str, schema: StructType, infer_types: bool = False
) -> DataFrame:
    """Read headerless files with `|`-terminated fields, assigning column names by position.

    With `infer_types`, the schema supplies only the names and Spark infers types in an extra pass.
    """
    reader = spark.read.options(**_PIPE_DIALECT)
    column_names = [*schema.names, "after_closing_bar"]
    if infer_types:
        return (
            reader.csv(path, inferSchema=True).toDF(*column_names).select(*schema.names)
        )
    parsed_cols = [
        parse_as(F.col(field.name), field.dataType).alias(field.name)
        for field in schema
    ]
    return reader.csv(path, schema=_build_string_schema(column_names)).select(
        *parsed_cols
    )


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read all files under a folder as rows of `file_name`, `line_no` (1-based) and `line_text`.

    Lines are numbered within each file split and then offset by the line counts of the preceding
    splits, so no file has to be processed by a single task.
    """
    lines_df = materialize(
        spark.read.text(folder, recursiveFileLookup=True).select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("serial"),
            F.col("value").alias("line_text"),
        )
    )
    blocks_df = lines_df.groupBy("file_name", "block").agg(
        F.count("*").alias("size"), F.max("serial").alias("last_serial")
    )
    last_line_no = F.sum("size").over(Window.partitionBy("file_name").orderBy("block"))
    offsets_df = blocks_df.select(
        "file_name", "block", (last_line_no - F.col("last_serial")).alias("by")
    )
    return lines_df.join(materialize(offsets_df), ["file_name", "block"]).select(
        "file_name", (F.col("serial") + F.col("by")).alias("line_no"), "line_text"
    )


def _read_headers(
    spark: SparkSession, path: str, required: Sequence[str]
) -> dict[str, list[str]]:
    """Read and validate the column names of each non-empty file.

    This takes one small read per file, comparable in cost to listing it.
    """
    files = sorted(spark.read.text(path).inputFiles())
    lines = run_concurrently(
        spark, partial(first_filled_line, spark), files, at_once=_MAX_CONCURRENT_FILES
    )
    header_lines_df = create_small_dataframe(
        spark, zip(files, lines), "file string, line string"
    ).dropna()
    headers = dict(
        header_lines_df.select("file", parse_header_names(F.col("line"))).collect()
    )
    for file, names in headers.items():
        if names is None:
            raise HeaderError(f"the header's quoting is broken in {file}")
        present_cols = {name.lower() for name in names}
        if missing_cols := [
            name for name in required if name.lower() not in present_cols
        ]:
            raise HeaderError(
                f"{file} lacks the required columns: {', '.join(missing_cols)}"
            )
    return headers


def _find_undeclared_columns(
    headers: dict[str, list[str]], declared: Sequence[str]
) -> list[str]:
    """Return header names not in `declared`, ignoring case and keeping the first spelling seen."""
    canonical_names = {name.lower(): None for name in ["", *declared]}
    for names in headers.values():
        for name in names:
            canonical_names.setdefault(name.lower(), name)
    return [name for name in canonical_names.values() if name]


def _build_string_schema(names: list[str]) -> StructType:
    return StructType([StructField(name, TEXT) for name in names])
