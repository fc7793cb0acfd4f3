"""The CSV-to-CSV product cleaning job."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.plans.products.cleaning import clean_products
from tallymill.plans.products.summary import export_summary
from tallymill.session import run_concurrently
from tallymill.sources.folders import materialize
from tallymill.sources.schemas import PRODUCT_CELLS, PRODUCTS
from tallymill.sources.sinks import write_csv
from tallymill.sources.text_files import read_csv


def clean_product_files(
    spark: SparkSession,
    source: str,
    output: str,
    files: int | None = None,
    multiline: bool = False,
    further_columns: bool = False,
) -> DataFrame:
    """Clean product CSV files into `<output>/full` and write a summary to `<output>/summary`.

    Returns the cleaned DataFrame. The job fails if a file lacks any of the six required product
    columns; `product_id` is optional and null when absent. With `further_columns`, all other input
    columns are passed through as strings.
    """
    raw_df = read_csv(
        spark, source, PRODUCTS, multiline, PRODUCT_CELLS.names, further_columns
    )
    products_df = materialize(clean_products(raw_df))
    exports = (
        lambda: write_csv(products_df, f"{output}/full", files),
        lambda: export_summary(products_df, f"{output}/summary"),
    )
    run_concurrently(spark, lambda export: export(), exports)
    return products_df
