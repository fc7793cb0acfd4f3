"""Product data quality reports: cleaning audit, spelling variants and duplicate listings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.numeric import is_missing
from tallymill.functions.parsing import empty_as_null, parse_double
from tallymill.operators.projection import explode_records, with_columns_once
from tallymill.plans.products.cleaning import (
    clean_products,
    read_cleaned_products,
    is_available,
    normalize_label,
)
from tallymill.sources.folders import materialize, resolve_output_folder
from tallymill.sources.schemas import PRODUCT_CELLS
from tallymill.sources.sinks import write_parquet
from tallymill.sources.tables import read_table


def classify_repairs(raw_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each record as a `raw` struct, plus the cleaning outcome for each of `columns`.

    Each outcome column is named after its source column and holds `missing`, `unreadable`,
    `changed` or `kept`. An availability value that would count as available after normalising its
    case and spacing is a `near_miss`.
    """
    cleaned_df = clean_products(raw_df.withColumn("raw", F.struct(*raw_df.columns)))
    outcomes = {
        column: F.when(
            empty_as_null(F.col(f"raw.{column}")).isNull(), "missing"
        ).otherwise(F.coalesce(_repair_outcome(column), F.lit("kept")))
        for column in columns
    }
    return with_columns_once(cleaned_df, outcomes).select("raw", *columns)


def product_repair_audit(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Count the cleaning outcomes for each product column.

    Raw records with an unparseable price or stock are copied to `<output>/quarantine`.
    """
    output = resolve_output_folder(spark, output, "product_repair_audit")
    products_df = read_table(spark, tables, "products")
    numeric_outcomes_df = classify_repairs(products_df, ["price", "stock"])
    invalid_df = numeric_outcomes_df.filter(
        F.lit("unreadable").isin(F.col("price"), F.col("stock"))
    )
    write_parquet(invalid_df.select("raw.*"), f"{output}/quarantine")

    outcomes = explode_records(
        {"column_name": F.lit(c), "outcome": F.col(c)} for c in PRODUCT_CELLS.names
    )
    return (
        classify_repairs(products_df, PRODUCT_CELLS.names)
        .select("raw.product_id", outcomes)
        .groupBy("column_name", "outcome")
        .agg(
            F.count("*").alias("row_count"),
            F.min("product_id").alias("first_product_id"),
        )
    )


def product_spelling_variants(spark: SparkSession, tables: str) -> DataFrame:
    """Count the raw spellings of each normalised brand and category, and report the most common."""
    spellings_df = (
        read_table(spark, tables, "products")
        .unpivot([], ["brand", "category"], "column_name", "spelling")
        .filter(F.col("spelling") != "")
        .groupBy("column_name", "spelling")
        .agg(F.count("*").alias("uses"))
    )
    frequency_order = F.struct(-F.col("uses"), "spelling")
    clean_value = normalize_label(F.col("spelling")).alias("clean_value")
    return spellings_df.groupBy("column_name", clean_value).agg(
        F.sum("uses").alias("product_count"),
        F.count("*").alias("spelling_count"),
        F.min_by("spelling", frequency_order).alias("top_spelling"),
        F.max("uses").alias("top_spelling_count"),
    )


def product_duplicate_listings(spark: SparkSession, tables: str) -> DataFrame:
    """Return duplicate product listings, which double-count inventory value.

    Listings are duplicates if they have a non-empty name and match on all six cleaned columns. The
    listing with the lowest `product_id` is treated as the original and excluded from the result.
    """
    products_df = materialize(
        read_cleaned_products(spark, tables).filter(F.col("name") != "")
    )
    listings_df = products_df.withColumn("listing", F.struct(*PRODUCT_CELLS.names))
    duplicate_groups_df = materialize(
        listings_df.groupBy("listing")
        .agg(
            F.min("product_id").alias("first_product_id"),
            F.count("*").alias("listing_count"),
        )
        .filter(F.col("listing_count") > 1)
    )
    detail_cols = ("name", "brand", "category", "inventory_value")
    return (
        listings_df.join(duplicate_groups_df, "listing")
        .filter(F.col("product_id") != F.col("first_product_id"))
        .select("product_id", "first_product_id", "listing_count", *detail_cols)
    )


def _repair_outcome(column: str) -> Column:
    """Return the cleaning outcome for a non-empty raw value, or null if it counts as `kept`."""
    raw, clean = F.col(f"raw.{column}"), F.col(column)
    match column:
        case "price":
            return F.when(is_missing(clean), "unreadable")
        case "stock":
            return F.when(clean.isNull(), "unreadable").when(
                clean != parse_double(raw), "changed"
            )
        case "availability":
            normalized = F.translate(F.lower(F.trim(raw)), " ", "_")
            return F.when(
                ~F.col("is_available") & is_available(normalized), "near_miss"
            )
    return F.when(clean != raw, "changed")
