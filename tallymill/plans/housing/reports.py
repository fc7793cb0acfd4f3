"""House values by band, segment and distance, and comparables for block groups missing a value."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.geo import is_valid_coordinate
from tallymill.functions.numeric import is_missing
from tallymill.operators.metrics import class_balance
from tallymill.operators.nearest import nearest_neighbours
from tallymill.operators.ranking import median, running_totals
from tallymill.plans.housing.features import (
    BAND,
    CATEGORICAL_FEATURES,
    VALUE,
    VALUE_BANDS,
    read_features,
)
from tallymill.sources.tables import read_table


def band_distribution(features: DataFrame) -> DataFrame:
    """Return the row count and percentage of each non-empty value band, lowest band first."""
    return class_balance(features, BAND, VALUE_BANDS.names).select(
        BAND,
        F.col("rows").alias("block_count"),
        (F.col("share") * 100).alias("block_percent"),
    )


def housing_band_distribution(spark: SparkSession, tables: str) -> DataFrame:
    """Return the distribution of complete block groups across the value bands."""
    return band_distribution(read_features(spark, tables)).orderBy(BAND)


def housing_segment_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Summarise house values by age band, income band and ocean proximity, with exact medians."""
    segment_columns = list(CATEGORICAL_FEATURES)
    value_counts = (
        read_features(spark, tables)
        .groupBy(*segment_columns, VALUE)
        .agg(F.count("*").alias("blocks"), F.sum("population").alias("population"))
    )
    block_count, value = F.col("blocks"), F.col(VALUE)
    top_band_count = F.when(
        VALUE_BANDS.of(value) == VALUE_BANDS.rest, block_count
    ).otherwise(0)
    return (
        running_totals(value_counts, segment_columns, [VALUE], ["blocks"])
        .groupBy(*segment_columns)
        .agg(
            F.sum(block_count).alias("block_count"),
            F.sum("population").alias("total_population"),
            (F.sum(value * block_count) / F.sum(block_count)).alias("mean_value"),
            median(VALUE, "blocks").alias("median_value"),
            (F.sum(top_band_count) / F.sum(block_count)).alias("top_band_share"),
        )
    )


def housing_distance_rings(
    spark: SparkSession, tables: str, width_km: int = 25
) -> DataFrame:
    """Summarise house values, income and band counts by distance ring around Los Angeles."""
    ring_start = (F.floor(F.col("distancia_la") / width_km) * width_km).cast("int")
    bands = enumerate(VALUE_BANDS.names)
    return (
        read_features(spark, tables)
        .groupBy(ring_start.alias("ring_start_km"))
        .agg(
            F.count("*").alias("block_count"),
            F.avg(VALUE).alias("mean_value"),
            F.avg("median_income").alias("mean_income"),
            *[
                F.count_if(F.col(BAND) == name).alias(f"band_{index}")
                for index, name in bands
            ],
        )
    )


def housing_nearest_comparables(
    spark: SparkSession, tables: str, count: int = 5, radius_m: int = 10_000
) -> DataFrame:
    """Find the nearest block groups with a house value for each block group without one."""
    geolocated = (
        read_table(spark, tables, "block_groups")
        .filter(is_valid_coordinate(F.col("latitude"), F.col("longitude")))
        .select("block_id", "latitude", "longitude", VALUE)
    )
    is_value_missing = is_missing(F.col(VALUE))
    targets = geolocated.filter(is_value_missing).drop(VALUE)
    candidates = geolocated.filter(~is_value_missing).withColumnRenamed(
        "block_id", "neighbour_id"
    )
    return nearest_neighbours(targets, candidates, count, radius_m).select(
        "block_id",
        F.col("neighbour_id").alias("comparable_id"),
        "neighbour_rank",
        "distance_m",
        F.col(VALUE).alias("comparable_value"),
    )
