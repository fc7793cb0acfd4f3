"""Strict parsers for numeric and date strings. Invalid input yields null.

Spark's casts alone are too lenient for raw input files: they accept `1d` and `0x1p3` as numbers
and `2023` as a date. Each parser validates the format first, then leaves conversion and range
checks to `try_cast`, which behaves the same with ANSI mode on or off.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegralType,
    LongType,
    StringType,
)

# Possessive quantifiers keep matching time linear in the input length.
_INTEGER_PATTERN = r"\A *+[+-]?\d++ *+\z"
_DOUBLE_PATTERN = r"\A *+(?:[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|NaN) *+\z"
_NUMBER_PARTS_PATTERN = r"\A *+([+-]?)(?=\.?\d)(\d*+)\.?(\d*+)(?:[eE]([+-]?\d++))? *+\z"
_DATE_PATTERN = r"\A *+\d{4}-\d\d?-\d\d?(?:[ T]|\z)"

_OVERFLOW_DIGITS = 11


def parse_integer(text: Column, data_type: IntegralType = LongType()) -> Column:
    """Parse an optionally signed integer that fits `data_type`, ignoring surrounding spaces."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))


def parse_double(text: Column) -> Column:
    """Parse a decimal (`-5`, `+5.`, `.5`, `1.2e2`) or `NaN`, ignoring surrounding spaces."""
    return F.when(text.rlike(_DOUBLE_PATTERN), text.try_cast("double"))


def parse_whole_part(text: Column) -> Column:
    """Parse a decimal as a 32-bit integer, truncating toward zero and ignoring surrounding spaces.

    Truncation is done on the string, because a double would round 0.99999999999999999999 up to 1.
    """
    sign, int_part, fraction, exponent = (
        F.regexp_extract(text, _NUMBER_PARTS_PATTERN, n) for n in (1, 2, 3, 4)
    )
    digits = F.ltrim(F.concat(int_part, fraction), F.lit("0"))
    decimal_shift = F.concat(exponent, F.lit(".0")).cast("double")
    int_length = F.greatest(
        F.length(digits) - F.length(fraction) + decimal_shift, F.lit(0)
    )
    int_digits = F.rpad(
        digits, F.least(int_length, F.lit(_OVERFLOW_DIGITS)).cast("int"), "0"
    )
    truncated = F.concat(sign, F.lit("0"), int_digits).try_cast("int")
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("int")).when(
        text.rlike(_NUMBER_PARTS_PATTERN), truncated
    )


def parse_date(text: Column) -> Column:
    """Parse a year-month-day date with optional zero padding, ignoring leading spaces and time."""
    return F.when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse `text` as `data_type`. Strings are returned unchanged."""
    match data_type:
        case StringType():
            return text
        case IntegralType():
            return parse_integer(text, data_type)
        case DoubleType():
            return parse_double(text)
        case DateType():
            return parse_date(text)
    raise ValueError(f"no text reader for columns of type {data_type.simpleString()}")


def fits(text: Column, data_type: DataType) -> Column:
    """Check whether `parse_as` would return a non-null value. Doubles only need a format check."""
    if isinstance(data_type, DoubleType):
        return text.rlike(_DOUBLE_PATTERN)
    return parse_as(text, data_type).isNotNull()


def empty_as_null(text: Column) -> Column:
    """Convert empty strings to null. Whitespace-only strings are preserved."""
    return F.when(text != "", text)
