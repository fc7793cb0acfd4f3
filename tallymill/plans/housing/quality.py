"""Data quality checks for missing and invalid values in the raw block groups."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.numeric import is_finite
from tallymill.plans.housing.features import invalid_column_flags
from tallymill.sources.folders import resolve_output_folder
from tallymill.sources.schemas import BLOCK_GROUP_CELLS, DOUBLE
from tallymill.sources.sinks import write_parquet
from tallymill.sources.tables import read_table

_NUMERIC_COLUMNS = [
    field.name for field in BLOCK_GROUP_CELLS if field.dataType == DOUBLE
]


def housing_row_rejects(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write rejected block groups to `<output>/quarantine` and list their invalid columns."""
    quarantine_path = (
        f"{resolve_output_folder(spark, output, 'housing_row_rejects')}/quarantine"
    )
    invalid_flags = invalid_column_flags()
    error_columns = {
        "missing_columns": F.concat_ws(
            ",", *[F.when(flag, name) for name, flag in invalid_flags.items()]
        ),
        "missing_count": sum(flag.cast("int") for flag in invalid_flags.values()),
    }
    blocks = read_table(spark, tables, "block_groups")
    rejected = blocks.withColumns(error_columns).filter(F.col("missing_count") > 0)
    write_parquet(rejected, quarantine_path)
    return (
        spark.read.schema(rejected.schema)
        .parquet(quarantine_path)
        .select("block_id", *error_columns)
    )


def housing_input_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Profile each numeric column: null and non-finite counts, and statistics of finite values."""
    profiles = F.array(*map(_profile_column, _NUMERIC_COLUMNS)).alias("profiles")
    return (
        read_table(spark, tables, "block_groups")
        .agg(profiles)
        .select(F.inline("profiles"))
    )


def _profile_column(name: str) -> Column:
    value = F.col(name)
    finite_value = F.when(is_finite(value), value)
    return F.struct(
        F.lit(name).alias("column_name"),
        (F.count("*") - F.count(value)).alias("null_count"),
        (F.count(value) - F.count(finite_value)).alias("non_finite_count"),
        F.count(finite_value).alias("finite_count"),
        F.count_if(finite_value <= 0).alias("non_positive_count"),
        F.min(finite_value).alias("min_value"),
        F.max(finite_value).alias("max_value"),
        F.avg(finite_value).alias("mean_value"),
        F.stddev_samp(finite_value).alias("stddev_value"),
    )
