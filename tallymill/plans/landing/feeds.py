"""Feed definitions, and helpers to split, parse and validate their lines."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from tallymill.functions import fields
from tallymill.functions.parsing import empty_as_null, fits, parse_as
from tallymill.operators.projection import with_columns_once
from tallymill.sources.folders import materialize
from tallymill.sources.schemas import (
    BLOCK_GROUP_CELLS,
    ORDER_FILES,
    PRODUCT_CELLS,
    TABLES,
    TEXT,
)

OK, BAD_QUOTES, BAD_SHAPE, BAD_VALUE = STATUSES = (
    "ok",
    "bad_quotes",
    "bad_shape",
    "bad_value",
)


@dataclass(frozen=True)
class Feed:
    """A source feed, defined by the file name and schema shared by all its deliveries."""

    file: str
    schema: StructType

    @property
    def name(self) -> str:
        """The file name without its extension."""
        return self.file.rpartition(".")[0]

    @property
    def is_csv(self) -> bool:
        """Whether the files are CSV with a header, rather than pipe-delimited without one."""
        return self.file.endswith(".csv")

    def owns_line(self) -> Column:
        """Check whether a line comes from one of the feed's files."""
        return F.col("file_name").endswith(f"/{self.file}")

    def field(self, column: str) -> Column:
        """Return a column's raw field from `split_lines`; null if the line or header lacks it."""
        index = self.schema.names.index(column)
        return F.get("fields", F.get("positions", index) if self.is_csv else index)

    def value(self, column: str) -> Column:
        """Parse a column's `field` as its declared type; null if it is empty or invalid."""
        field = self.field(column)
        data_type = self.schema[column].dataType
        if data_type != TEXT:
            return parse_as(field, data_type)
        return (
            fields.unescape(empty_as_null(field))
            if self.is_csv
            else empty_as_null(field)
        )

    def fits(self, column: str) -> Column:
        """Check whether a column parses as its declared type; cheaper than computing `value`."""
        return fits(self.field(column), self.schema[column].dataType)

    def has_misfit(self, is_parseable: Callable[[str], Column]) -> Column:
        """Check whether any non-string column has a non-empty field that fails to parse."""
        typed_columns = [
            column.name for column in self.schema if column.dataType != TEXT
        ]
        type_mismatches = [
            ~is_parseable(name) & (self.field(name) != "") for name in typed_columns
        ]
        return reduce(or_, type_mismatches, F.lit(False))


def _build_order_feed(table: str) -> Feed:
    schema_fields = [
        StructField(column.name, DateType()) if column.name.endswith("date") else column
        for column in TABLES[table]
    ]
    return Feed(ORDER_FILES[table], StructType(schema_fields))


LINEITEM, ORDERS, SUPPLIER, CUSTOMER, NATION = PIPE_FEEDS = tuple(
    map(_build_order_feed, ORDER_FILES)
)
PRODUCTS, HOUSING = CSV_FEEDS = (
    Feed("products.csv", PRODUCT_CELLS),
    Feed("housing.csv", BLOCK_GROUP_CELLS),
)
FEEDS = PIPE_FEEDS + CSV_FEEDS


def matches_any_feed(feeds: Sequence[Feed]) -> Column:
    """Check whether a line's file belongs to any of the feeds."""
    return reduce(or_, [feed.owns_line() for feed in feeds])


def dispatch_by_feed(
    feeds: Sequence[Feed], build_expr: Callable[[Feed], Column]
) -> Column:
    """Select the expression for each line's feed. Every line must belong to one of `feeds`."""
    *other_feeds, last_feed = feeds
    case_expr = build_expr(last_feed)
    for feed in reversed(other_feeds):
        case_expr = F.when(feed.owns_line(), build_expr(feed)).otherwise(case_expr)
    return case_expr


def split_lines(lines: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Split the lines of same-format feeds, adding `fields`, `skipped` and `well_shaped`.

    Blank lines and headers are marked `skipped`. `fields` is null where quoting is malformed. A
    line is `well_shaped` if its field count matches its schema (pipe-delimited) or header (CSV).
    """
    split_fn = _split_csv_lines if feeds[0].is_csv else _split_pipe_lines
    return split_fn(lines.filter(matches_any_feed(feeds)), feeds)


def line_status(has_type_mismatch: Column) -> Column:
    """Return the most severe of the `STATUSES` that applies to a `split_lines` row."""
    return (
        F.when(F.isnull("fields"), BAD_QUOTES)
        .when(~F.col("well_shaped"), BAD_SHAPE)
        .when(has_type_mismatch, BAD_VALUE)
        .otherwise(OK)
    )


def parse_feed(lines: DataFrame, feed: Feed) -> DataFrame:
    """Parse a feed into records with a `status`. Malformed records keep any values that parse."""
    records_df = split_lines(lines, [feed]).filter(~F.col("skipped"))
    typed_df = records_df.withColumns(
        {name: feed.value(name) for name in feed.schema.names}
    )
    status_df = with_columns_once(
        typed_df, {"status": line_status(feed.has_misfit(F.isnotnull))}
    )
    return status_df.select(
        "file_name", "line_no", "line_text", *feed.schema.names, "status"
    )


def get_well_formed_lines(lines: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Return the data rows from `split_lines` that have the expected field count."""
    return split_lines(lines, feeds).filter(~F.col("skipped") & F.col("well_shaped"))


def extract_csv_headers(lines: DataFrame) -> DataFrame:
    """Return each CSV file's first line as `header`, with its parsed column `names`."""
    header = F.col("line_text")
    return lines.filter((F.col("line_no") == 1) & matches_any_feed(CSV_FEEDS)).select(
        "file_name",
        header.alias("header"),
        fields.parse_header_names(header).alias("names"),
    )


def _split_pipe_lines(lines: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    field_count = dispatch_by_feed(feeds, lambda feed: F.lit(len(feed.schema)))
    return with_columns_once(
        lines, {"fields": fields.split_pipe_fields(F.col("line_text"))}
    ).withColumns(
        {
            "skipped": _is_blank(),
            "well_shaped": fields.has_terminated_fields(F.col("fields"), field_count),
        }
    )


def _split_csv_lines(lines: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    names = F.col("names")
    positions = dispatch_by_feed(
        feeds, lambda feed: fields.find_header_positions(names, feed.schema.names)
    )
    # Materialize the headers so Spark knows their size and can broadcast them if small enough.
    headers_df = materialize(
        extract_csv_headers(lines).select(
            "file_name",
            "header",
            F.array_size(names).alias("width"),
            positions.alias("positions"),
        )
    )
    joined_df = lines.join(headers_df, "file_name", "left")
    return with_columns_once(
        joined_df, {"fields": fields.split_csv_fields(F.col("line_text"))}
    ).withColumns(
        {
            "skipped": _is_blank() | F.col("line_text").eqNullSafe(F.col("header")),
            "well_shaped": F.coalesce(
                F.array_size("fields") == F.col("width"), F.lit(False)
            ),
        }
    )


def _is_blank() -> Column:
    return F.trim("line_text") == ""
