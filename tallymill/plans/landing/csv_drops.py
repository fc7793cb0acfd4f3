"""Build the product category summary and the housing feature table from raw CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.plans.housing.features import build_feature_table
from tallymill.plans.landing.feeds import OK
from tallymill.plans.landing.ingest import ingest_housing_files, ingest_product_files
from tallymill.plans.products.cleaning import clean_products
from tallymill.plans.products.summary import export_summary
from tallymill.sources.folders import resolve_output_folder
from tallymill.sources.sinks import write_csv


def product_summary_from_files(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Clean the valid records of all landed product files and summarise them in `<output>/summary`.

    Also writes the loaded and quarantined records under `<output>/products`.
    """
    output = resolve_output_folder(spark, output, "product_summary_from_files")
    valid_df = ingest_product_files(spark, tables, output).filter(F.col("status") == OK)
    return export_summary(clean_products(valid_df), f"{output}/summary")


def housing_features_from_files(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    files: int | None = None,
) -> DataFrame:
    """Build the housing feature table from all landed files and export it to `<output>/features`.

    Block groups are keyed by file name and line number. Also writes the loaded and quarantined
    records under `<output>/housing`.
    """
    output = resolve_output_folder(spark, output, "housing_features_from_files")
    valid_df = ingest_housing_files(spark, tables, output).filter(F.col("status") == OK)
    blocks_df = valid_df.withColumn("block_id", F.struct("file_name", "line_no"))
    features_df = (
        build_feature_table(blocks_df).select("block_id.*", "*").drop("block_id")
    )
    write_csv(features_df, f"{output}/features", files)
    return features_df
