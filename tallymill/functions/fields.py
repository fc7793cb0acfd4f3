"""Split pipe-delimited and CSV lines into fields."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A CSV field is either fully quoted, with embedded quotes doubled, or contains no quotes.
# Possessive quantifiers avoid recursion in Java's regex engine, so lines can be of any length.
_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_CSV_FIELD = rf'(?:"{_QUOTED_TEXT}"|[^",]*+)'
_CSV_LINE = rf"\A{_CSV_FIELD}(?:,{_CSV_FIELD})*+\z"
_TEXT_BEFORE_COMMA = rf'"?+((?<="){_QUOTED_TEXT}|[^",]*+)"?+,'


def split_pipe_fields(line: Column) -> Column:
    """Split a line on pipes, keeping the empty element after a trailing delimiter."""
    return F.split(line, r"\|")


def has_terminated_fields(fields: Column, num_fields: Column) -> Column:
    """Check whether `split_pipe_fields` found exactly `num_fields` pipe-terminated fields."""
    return (F.size(fields) == num_fields + 1) & (F.get(fields, num_fields) == "")


def split_csv_fields(line: Column) -> Column:
    """Split a CSV line into fields, leaving quotes escaped. Return null for malformed quoting."""
    regex_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_TEXT_BEFORE_COMMA)
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_CSV_LINE), regex_fields
    )


def unescape(field: Column) -> Column:
    """Unescape doubled quotes in a field returned by `split_csv_fields`."""
    return F.replace(field, F.lit('""'), F.lit('"'))


def parse_header_names(line: Column) -> Column:
    """Parse a CSV header line into column names. Return null for malformed quoting."""
    return F.transform(split_csv_fields(line), unescape)


def find_header_positions(header_names: Column, columns: Sequence[str]) -> Column:
    """Return each column's first zero-based index in `header_names`, ignoring case.

    Columns missing from the header get -1, for which `get` returns null.
    """
    lowered = F.transform(header_names, lambda name: F.lower(name))
    return F.array(
        *[(F.array_position(lowered, name.lower()) - 1).cast("int") for name in columns]
    )
