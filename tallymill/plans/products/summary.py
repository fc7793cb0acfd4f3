"""Per-category product summary: product count and mean price, stock and inventory value."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymill.functions.money import RoundedMean
from tallymill.plans.products.cleaning import read_cleaned_products
from tallymill.sources.folders import materialize, resolve_output_folder
from tallymill.sources.sinks import write_csv

SUMMARY_COLUMNS = """
    category string, total_products bigint, avg_price double, avg_stock double,
    avg_inventory_value double
"""

_MEANS = tuple(map(RoundedMean, ("price", "stock", "inventory_value")))

TOTALS_KEY = ("category", *[mean.power for mean in _MEANS])


def compute_category_deltas(products_df: DataFrame, sign: int = 1) -> DataFrame:
    """Return each cleaned product's delta to its category totals. Use `sign=-1` to retract it."""
    deltas = [term for mean in _MEANS for term in mean.terms(sign)]
    return products_df.select(
        "category", F.lit(sign).cast("long").alias("total_products"), *deltas
    )


def aggregate_category_totals(deltas_df: DataFrame) -> DataFrame:
    """Sum `compute_category_deltas` output, or partial totals, into one row per `TOTALS_KEY`."""
    sums = [
        F.sum(name).alias(name) for name in deltas_df.columns if name not in TOTALS_KEY
    ]
    return (
        deltas_df.groupBy(*TOTALS_KEY).agg(*sums).filter(F.col("total_products") != 0)
    )


def compute_category_means(totals_df: DataFrame) -> DataFrame:
    """Compute each category's product count and means from `aggregate_category_totals` output.

    The means ignore nulls but include zeros.
    """
    means = [mean.result("products").alias(f"avg_{mean.column}") for mean in _MEANS]
    by_category = totals_df.withColumnRenamed("total_products", "products").groupBy(
        "category"
    )
    return by_category.agg(F.sum("products").alias("total_products"), *means)


def export_summary(products_df: DataFrame, folder: str) -> DataFrame:
    """Summarise cleaned products, rank categories by product count and write a single CSV file.

    The ranking window is unpartitioned because the single-file write needs one partition anyway.
    """
    size_rank = (
        F.rank().over(Window.orderBy(F.desc("total_products"))).alias("size_rank")
    )
    means_df = compute_category_means(
        aggregate_category_totals(compute_category_deltas(products_df))
    )
    summary_df = materialize(means_df.select("*", size_rank))
    order_by = [F.asc("size_rank"), F.asc_nulls_last("category")]
    write_csv(summary_df, folder, files=1, order=order_by)
    return summary_df.orderBy(*order_by)


def product_category_summary(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Summarise the cleaned catalogue by category, largest first, into `<output>/summary`."""
    output = resolve_output_folder(spark, output, "product_category_summary")
    return export_summary(read_cleaned_products(spark, tables), f"{output}/summary")
