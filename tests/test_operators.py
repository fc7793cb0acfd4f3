"""Tests comparing the generic operators with window functions, Spark ML and brute force."""

import random
import statistics

import numpy as np
import pytest
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallymill.functions.geo import EARTH_RADIUS_M
from tallymill.operators import metrics, ranking, split
from tallymill.operators.nearest import nearest_neighbours
from tallymill.operators.quantiles import class_histograms, estimate_quantiles
from tallymill.sources.tables import create_small_dataframe
from tests.comparison import assert_same_rows


@pytest.fixture
def lopsided(spark, many_tasks):
    """A skewed DataFrame whose hot key spans several tasks. One grouping key is null."""
    rng = random.Random(3)
    groups = rng.choices(["hot", "cold", None], [8, 1, 1], k=600)
    rows = [(row_id, group, rng.randrange(40)) for row_id, group in enumerate(groups)]
    return create_small_dataframe(
        spark, [*rows, (600, "alone", 5)], "id int, team string, score int"
    )


def test_running_totals_match_window_function(lopsided):
    team_window = Window.partitionBy("team")
    expected_df = lopsided.withColumns(
        {
            "score_before": F.sum("score").over(team_window.orderBy(F.desc("id")))
            - F.col("score"),
            "score_total": F.sum("score").over(team_window),
        }
    )
    totals_df = ranking.running_totals(lopsided, ["team"], [F.desc("id")], ["score"])
    assert_same_rows(totals_df.toArrow(), expected_df.toArrow())


def test_ties_share_a_rank(lopsided):
    expected_rank = F.rank().over(Window.partitionBy("team").orderBy(F.desc("score")))
    ranked_df = ranking.rank_descending(lopsided, ["team"], "score", "place")
    assert_same_rows(
        ranked_df.toArrow(), lopsided.withColumn("place", expected_rank).toArrow()
    )


def test_medians_and_percentiles_are_exact(lopsided):
    counts_df = lopsided.groupBy("team", "score").count()
    quantiles_df = (
        ranking.running_totals(counts_df, ["team"], ["score"], ["count"])
        .groupBy("team")
        .agg(ranking.median("score", "count"), ranking.percentile("score", "count", 90))
    )
    rows = lopsided.collect()
    for team, median, p90 in quantiles_df.collect():
        scores = [row.score for row in rows if row.team == team]
        assert median == statistics.median(scores)
        assert p90 == np.percentile(scores, 90, method="inverted_cdf")


def test_quantiles_and_histograms_merge_across_partitions(spark):
    num_rows = 200_000
    df = spark.range(num_rows, numPartitions=6).select(
        F.col("id").cast("double").alias("x"),
        (F.col("id") % 4 == 0).cast("int").alias("label"),
    )
    (estimate,) = estimate_quantiles(df, ["x"], [0.001, 0.5, 0.95]).collect()
    assert estimate.row_count == num_rows
    assert estimate.quantiles == pytest.approx(
        [200, 100_000, 190_000], abs=0.001 * num_rows
    )

    counts = np.array(
        [row.counts for row in class_histograms(df, ["x"], 2, slices=10).collect()]
    )
    assert counts.sum(axis=0).tolist() == [150_000, 50_000]
    assert counts.sum(axis=1).max() <= 0.102 * num_rows


def test_binary_metrics_match_spark_ml(lopsided):
    scored_df = lopsided.select(
        (F.col("score") / 40).alias("chance"),
        (F.col("score") > 20).cast("double").alias("prediction"),
        (F.col("score") + F.col("id") % 30 > 40).cast("double").alias("label"),
    )
    result = metrics.binary_metrics(scored_df, "chance", "label", []).first()
    exact_auc_evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="chance", numBins=0
    )
    assert result.auc == pytest.approx(
        exact_auc_evaluator.evaluate(scored_df), abs=1e-12
    )
    for metric in ("accuracy", "f1"):
        expected = MulticlassClassificationEvaluator(metricName=metric).evaluate(
            scored_df
        )
        assert result[metric] == pytest.approx(expected, abs=1e-12)


def test_auc_is_null_for_single_class(spark):
    scored_df = create_small_dataframe(
        spark, [(0.9, 1), (0.2, 1)], "chance double, label int"
    )
    result = metrics.binary_metrics(scored_df, "chance", "label", []).first()
    assert (result.auc, result.tp, result.fn, result.accuracy) == (None, 1, 1, 0.5)


def test_weighted_scores_match_spark_ml(lopsided):
    # Class 0 is never predicted, and class 4 never appears as a label.
    scored_df = lopsided.select(
        (F.col("score") % 4).cast("double").alias("label"),
        (F.col("id") % 4 + 1).cast("double").alias("prediction"),
    )
    confusion_df = metrics.confusion_matrix(scored_df, "label", "prediction")
    class_scores_df = metrics.class_scores(confusion_df, "label", "prediction")
    result = metrics.weighted_scores(class_scores_df, []).first()
    for metric, spark_metric in zip(
        metrics.CLASS_SCORES, ("weightedPrecision", "weightedRecall", "f1")
    ):
        expected = MulticlassClassificationEvaluator(metricName=spark_metric).evaluate(
            scored_df
        )
        assert result[metric] == pytest.approx(expected, abs=1e-12)


def test_train_test_split_is_independent_of_partitioning(spark):
    df = spark.range(10_000)
    split_by_id = dict(split.split_by_key(df, "id").collect())
    assert dict(split.split_by_key(df.repartition(3), "id").collect()) == split_by_id
    assert dict(split.split_by_key(df, "id", seed=1).collect()) != split_by_id
    assert abs(list(split_by_id.values()).count(split.TRAIN) - 8000) < 200


def test_folds_divide_training_set_evenly(spark):
    train_df = split.filter_split(
        split.split_by_key(spark.range(10_000), "id"), split.TRAIN
    )
    fold_sizes = dict(train_df.groupBy(split.assign_fold("id", 4)).count().collect())
    assert fold_sizes == pytest.approx(dict.fromkeys(range(4), 2000), abs=150)


def _generate_coordinates(rng, count, latitude, longitude, stddev):
    latitudes = np.clip(rng.normal(latitude, stddev, count), -90, 90)
    longitudes = (rng.normal(longitude, stddev, count) + 180) % 360 - 180
    return np.column_stack([latitudes, longitudes])


def _nearest_by_brute_force(targets, candidates, k, radius_m):
    latitudes, longitudes = np.radians(candidates).T
    for target_id, (latitude, longitude) in enumerate(np.radians(targets)):
        longitude_term = (
            np.cos(latitude)
            * np.cos(latitudes)
            * np.sin((longitudes - longitude) / 2) ** 2
        )
        half_angle = np.arcsin(
            np.sqrt(np.sin((latitudes - latitude) / 2) ** 2 + longitude_term)
        )
        distances_m = np.floor(2 * EARTH_RADIUS_M * half_angle + 0.5).astype(int)
        for rank, neighbour_id in enumerate(
            np.argsort(distances_m, kind="stable")[:k], start=1
        ):
            if distances_m[neighbour_id] <= radius_m:
                yield target_id, neighbour_id, rank, distances_m[neighbour_id]


def test_nearest_neighbours_match_brute_force_at_any_density(spark):
    rng = np.random.default_rng(4)
    clusters = {
        "countryside": (400, 36, -120, 0.6),
        "town": (1500, 34, -118, 0.01),
        "one building": (600, 34, -118, 0.00001),
        "default point": (500, 34.001, -118, 0),
        "date line": (200, -17, 180, 0.03),
        "pole": (200, 90, 0, 0.05),
    }
    coordinates = rng.permutation(
        np.vstack([_generate_coordinates(rng, *params) for params in clusters.values()])
    )
    targets = coordinates[:500]
    candidates = coordinates[500:]

    def create_points_df(id_column, points):
        rows = [(point_id, *point) for point_id, point in enumerate(points.tolist())]
        return create_small_dataframe(
            spark, rows, f"{id_column} bigint, latitude double, longitude double"
        )

    input_dfs = create_points_df("target", targets), create_points_df(
        "neighbour_id", candidates
    )
    neighbours_df = nearest_neighbours(*input_dfs, count=5, radius_m=10_000)
    rows = neighbours_df.select(
        "target", "neighbour_id", "neighbour_rank", "distance_m"
    ).collect()
    assert sorted(rows) == sorted(
        _nearest_by_brute_force(targets, candidates, 5, 10_000)
    )
