"""Cleaning rules for raw product records."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.money import extended_price
from tallymill.functions.parsing import empty_as_null, parse_double, parse_whole_part
from tallymill.sources.tables import read_table

# The availability codes under which a product can be ordered.
AVAILABLE_CODES = ("in_stock", "pre_order")

CLEAN_CELLS = (
    "name",
    "brand",
    "category",
    "price",
    "stock",
    "availability",
    "inventory_value",
    "is_available",
)


def trim_text(column: Column) -> Column:
    """Trim surrounding spaces. Empty strings become null; all-space strings become empty."""
    return F.trim(empty_as_null(column))


def normalize_label(column: Column) -> Column:
    """Normalize a brand or category by trimming and uppercasing it."""
    return F.upper(trim_text(column))


def is_available(availability: Column) -> Column:
    """Return whether the code exactly matches one of `AVAILABLE_CODES`. Never null."""
    return F.coalesce(availability.isin(*AVAILABLE_CODES), F.lit(False))


def clean_products(raw_df: DataFrame) -> DataFrame:
    """Clean the six raw string columns and add `inventory_value` and `is_available`.

    A missing price or stock defaults to 0; an unparseable one becomes null so that averages exclude
    it. Stock is truncated to an integer. Other columns pass through unchanged.
    """
    typed_df = raw_df.withColumns(
        {
            "name": trim_text(F.col("name")),
            "brand": normalize_label(F.col("brand")),
            "category": normalize_label(F.col("category")),
            "price": _parse_with_missing_as_zero(parse_double, F.col("price")),
            "stock": _parse_with_missing_as_zero(parse_whole_part, F.col("stock")),
            "availability": empty_as_null(F.col("availability")),
        }
    )
    return typed_df.withColumns(
        {
            "inventory_value": extended_price(F.col("price"), F.col("stock")),
            "is_available": is_available(F.col("availability")),
        }
    )


def read_cleaned_products(spark: SparkSession, tables: str) -> DataFrame:
    """Read and clean the full products table."""
    return clean_products(read_table(spark, tables, "products"))


def _parse_with_missing_as_zero(
    parse: Callable[[Column], Column], column: Column
) -> Column:
    return F.when(column != "", parse(column)).otherwise(0)
