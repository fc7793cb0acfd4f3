"""Correlations, quantiles and per-band ROC AUC for the numeric housing features."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymill.operators.metrics import area_under_roc
from tallymill.operators.projection import explode_records
from tallymill.operators.quantiles import class_histograms, estimate_quantiles
from tallymill.plans.housing.features import (
    BAND,
    NUMERIC_FEATURES,
    VALUE,
    VALUE_BANDS,
    read_features,
)

_NUMERIC_COLUMNS = [*NUMERIC_FEATURES, VALUE]
_AUC_BUCKETS = 1000


def housing_feature_correlations(spark: SparkSession, tables: str) -> DataFrame:
    """Compute pairwise Pearson correlations of the numeric features and house value in one pass.

    Correlations with a constant column are null. Constant columns are detected by comparing min
    and max, because floating-point error can leave their variance slightly above zero.
    """
    # One group per column keeps the aggregation narrow enough for whole-stage code generation.
    unpivot_expr = explode_records(
        {"column_a": F.lit(name), "a": F.col(name)} for name in _NUMERIC_COLUMNS
    )
    covariance_entries = [
        expr for n in _NUMERIC_COLUMNS for expr in (F.lit(n), F.covar_pop("a", n))
    ]
    covariances_df = (
        read_features(spark, tables)
        .select(*_NUMERIC_COLUMNS, unpivot_expr)
        .groupBy("column_a")
        .agg(
            F.count("*").alias("row_count"),
            F.when(F.min("a") < F.max("a"), F.create_map(*covariance_entries)).alias(
                "with_others"
            ),
        )
    )
    matrix_df = covariances_df.agg(
        F.coalesce(F.max("row_count"), F.lit(0)).alias("row_count"),
        F.map_from_entries(F.collect_list(F.struct("column_a", "with_others"))).alias(
            "covariance"
        ),
    )
    a = F.col("column_a")
    b = F.col("column_b")
    covariance = F.col("covariance")
    raw_corr = F.try_divide(
        covariance[a][b], F.sqrt(covariance[a][a]) * F.sqrt(covariance[b][b])
    )
    correlation = F.when(F.abs(raw_corr) > 1 - 1e-15, F.signum(raw_corr)).otherwise(
        raw_corr
    )
    return (
        matrix_df.withColumn("column_a", F.explode(F.lit(_NUMERIC_COLUMNS)))
        .withColumn("column_b", F.explode(F.lit(_NUMERIC_COLUMNS)))
        .filter(a < b)
        .select(a, b, "row_count", correlation.alias("correlation"))
    )


def approx_housing_quantiles(
    spark: SparkSession, tables: str, step: int = 5
) -> DataFrame:
    """Estimate the quantiles of the numeric features and the house value, `step` percent apart."""
    probabilities = [percent / 100 for percent in range(step, 100, step)]
    percent = ((F.col("position") + 1) * step).alias("quantile_percent")
    return (
        estimate_quantiles(
            read_features(spark, tables), _NUMERIC_COLUMNS, probabilities
        )
        .select("*", F.posexplode("quantiles").alias("position", "quantile_value"))
        .select("column_name", percent, "row_count", "quantile_value")
    )


def approx_housing_feature_auc(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the one-vs-rest ROC AUC of each numeric feature for each value band.

    Values are counted in approximately equal-frequency bins to avoid a full sort. The only error
    comes from treating pairs in the same bin as ties. A bin with multiple distinct values holds
    under 0.2% of the rows, and so under 0.4% of the majority class, which keeps every AUC within
    0.002 of the exact value.
    """
    bands = F.lit(VALUE_BANDS.names)
    labelled_df = read_features(spark, tables).withColumn(
        "label", F.array_position(bands, F.col(BAND)) - 1
    )
    bin_total = F.aggregate(
        "counts", F.lit(0).cast("long"), lambda total, count: total + count
    )
    cumulative_negatives = F.sum("negatives").over(
        Window.partitionBy("feature", BAND).orderBy("bin")
    )
    return (
        class_histograms(
            labelled_df, NUMERIC_FEATURES, len(VALUE_BANDS.names), _AUC_BUCKETS
        )
        .select(
            "*", F.explode(F.map_from_arrays(bands, "counts")).alias(BAND, "positives")
        )
        .withColumns(
            {
                "feature": F.col("column_name"),
                "negatives": bin_total - F.col("positives"),
            }
        )
        .withColumn("negatives_before", cumulative_negatives - F.col("negatives"))
        .groupBy("feature", BAND)
        .agg(
            F.sum("positives").alias("band_rows"),
            F.sum("negatives").alias("other_rows"),
            area_under_roc().alias("auc"),
        )
        .filter(F.col("band_rows") > 0)
    )
