"""The majority-class baseline that the housing models are compared against.

It predicts the most frequent value band among the block groups with the same income band and ocean
proximity, breaking ties by the lowest band.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymill.operators.metrics import class_scores, weighted_scores
from tallymill.plans.housing.features import BAND, read_features

_LOOKUP_KEY = ("categoria_renda", "ocean_proximity")


def baseline_confusion(features: DataFrame) -> DataFrame:
    """Compute the baseline's confusion matrix from counts, without scoring individual rows."""
    band_counts = features.groupBy(*_LOOKUP_KEY, BAND).agg(F.count("*").alias("rows"))
    frequency_window = Window.partitionBy(*_LOOKUP_KEY).orderBy(F.desc("rows"), BAND)
    return (
        band_counts.withColumn("predicted_band", F.first(BAND).over(frequency_window))
        .groupBy(BAND, "predicted_band")
        .agg(F.sum("rows").alias("rows"))
    )


def housing_baseline_confusion(spark: SparkSession, tables: str) -> DataFrame:
    """Return the baseline's confusion matrix as counts and as shares of each true value band."""
    share = F.col("rows") / F.sum("rows").over(Window.partitionBy(BAND))
    return baseline_confusion(read_features(spark, tables)).select(
        BAND,
        "predicted_band",
        F.col("rows").alias("block_count"),
        share.alias("share_of_band"),
    )


def housing_baseline_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Return the baseline's precision, recall and F1 per value band, plus a `weighted` average."""
    confusion = baseline_confusion(read_features(spark, tables))
    band_scores = class_scores(confusion, BAND, "predicted_band")
    return band_scores.unionByName(
        weighted_scores(band_scores, [F.lit("weighted").alias(BAND)])
    )
