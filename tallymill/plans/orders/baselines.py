"""Lateness statistics and rule-based baselines to compare the models against."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.operators.metrics import (
    binary_metrics,
    class_balance,
    label_counts,
    threshold_sweep,
)
from tallymill.plans.orders.features import MODEL_INPUTS, read_features
from tallymill.sources.tables import create_small_dataframe

RULE_THRESHOLDS = tuple(range(0, 91, 5))


def order_class_balance(spark: SparkSession, tables: str) -> DataFrame:
    """Count the late and the on-time orders."""
    balance = class_balance(read_features(spark, tables), "is_late", (0, 1))
    return balance.toDF("is_late", "order_count", "order_share")


def order_feature_auc(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the exact ROC AUC of each feature as a standalone predictor of lateness."""
    scores = read_features(spark, tables).unpivot(
        "is_late", list(MODEL_INPUTS), "feature", "score"
    )
    metrics = binary_metrics(scores, "score", "is_late", ["feature"])
    feature_names = create_small_dataframe(
        spark, [(name,) for name in MODEL_INPUTS], "feature string"
    )
    return feature_names.join(metrics, "feature", "left").select(
        "feature",
        F.coalesce("positives", F.lit(0)).alias("late_orders"),
        F.coalesce("negatives", F.lit(0)).alias("on_time_orders"),
        "auc",
    )


def order_lead_time_rule_metrics(
    spark: SparkSession, tables: str, thresholds: Sequence[int] = RULE_THRESHOLDS
) -> DataFrame:
    """Evaluate a rule that predicts late when the expected lead time is below a threshold."""
    # Thresholds are whole days, so flooring the lead time does not change the comparison.
    lead_days = F.floor("avg_expected_lead_time").alias("lead_days")
    counts = label_counts(read_features(spark, tables), "is_late", [lead_days])
    metrics = threshold_sweep(
        counts, thresholds, lambda threshold: F.col("lead_days") < threshold
    )
    return metrics.withColumnRenamed("threshold", "threshold_days")
