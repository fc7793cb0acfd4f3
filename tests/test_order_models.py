"""Test the lateness models against a maximum-likelihood fit and metrics computed in NumPy."""

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tallymill.plans.orders import models, sql, validation
from tallymill.plans.orders.features import MODEL_INPUTS
from tallymill.plans.orders.job import predict_late_orders
from tallymill.plans.orders.open_orders import score_open_orders
from tallymill.sources.schemas import ORDER_FILES
from tallymill.sources.tables import create_small_dataframe
from tests.comparison import (
    assert_matches_sql,
    read_csv_folder,
    run_sql,
    run_sql_to_pandas,
)
from tests.records import INFINITY, PARTIES, make_line, make_order, write_tables

INPUTS = list(MODEL_INPUTS)


def build_design_matrix(orders):
    return np.column_stack([np.ones(len(orders)), orders[INPUTS]])


def chances(coefficients, orders):
    return 1 / (1 + np.exp(-build_design_matrix(orders) @ coefficients))


def fit_reference_logistic(orders):
    """Fit logistic regression coefficients using Newton's method."""
    x = build_design_matrix(orders)
    coefficients = np.zeros(4)
    for _ in range(30):
        p = chances(coefficients, orders)
        coefficients += np.linalg.solve(
            (x.T * p * (1 - p)) @ x, x.T @ (orders["is_late"] - p)
        )
    return coefficients


def compute_roc_auc(scores, labels):
    scores = np.asarray(scores)
    is_late = np.asarray(labels) == 1
    return (
        np.sign(np.subtract.outer(scores[is_late], scores[~is_late])).mean() + 1
    ) / 2


def best_single_feature_auc(orders):
    return (
        max(
            abs(compute_roc_auc(orders[name], orders["is_late"]) - 0.5)
            for name in INPUTS
        )
        + 0.5
    )


def index_by_order_key(pdf):
    return pdf.set_index("o_orderkey").sort_index()


@pytest.fixture(scope="module")
def orders(spark, larger_sample):
    """Return the reference SQL features joined with each order's feature vector and split."""
    splits = index_by_order_key(
        models.order_train_test_split(spark, larger_sample).toPandas()
    )
    expected = index_by_order_key(
        run_sql_to_pandas(larger_sample, sql.ORDER_FEATURES_SQL)
    )
    assert splits["is_late"].equals(expected["is_late"])
    return expected.join(splits[["features", "split"]])


@pytest.fixture(scope="module")
def held_out(orders):
    return orders[orders["split"] == "test"]


def test_vectors_match_inputs_and_split_is_stratified_80_20(orders):
    assert np.array_equal(np.vstack(orders["features"]), orders[INPUTS])
    for _, splits in orders.groupby("is_late")["split"]:
        assert (
            abs((splits == "train").sum() - 0.8 * len(splits)) <= 2 * len(splits) ** 0.5
        )


def test_logistic_predictions_match_maximum_likelihood_fit(
    spark, larger_sample, orders, tmp_path
):
    predictions_df = models.order_logistic_predictions(
        spark, larger_sample, str(tmp_path)
    )
    scored = index_by_order_key(predictions_df.toPandas())
    is_train = orders["split"] == "train"
    assert scored["split"].equals(orders["split"])
    assert (
        scored.loc[is_train, ["prediction", "p_on_time", "p_late"]]
        .isna()
        .all(axis=None)
    )

    test_scores = scored[~is_train]
    expected = chances(fit_reference_logistic(orders[is_train]), orders[~is_train])
    assert np.allclose(test_scores["p_late"], expected, atol=1e-3)
    assert np.allclose(test_scores["p_late"] + test_scores["p_on_time"], 1)
    assert (test_scores["prediction"] == (test_scores["p_late"] > 0.5)).all()
    exported = index_by_order_key(
        read_csv_folder(tmp_path / "predictions/logistic_regression")
    )
    assert np.allclose(exported, test_scores[exported.columns])


def test_forest_auc_is_competitive_with_best_single_feature(
    spark, larger_sample, held_out
):
    scored = index_by_order_key(
        models.order_forest_predictions(spark, larger_sample).toPandas()
    ).dropna()
    assert scored.index.equals(held_out.index)
    assert (
        compute_roc_auc(scored["p_late"], scored["is_late"])
        >= best_single_feature_auc(held_out) - 0.02
    )
    assert (
        held_out.join(scored["p_late"]).groupby(INPUTS)["p_late"].nunique().max() == 1
    )


def test_coefficients_match_maximum_likelihood_fit(spark, larger_sample, orders):
    terms = validation.order_logistic_coefficients(spark, larger_sample).toPandas()
    assert terms["term"].tolist() == ["intercept", *INPUTS]
    assert np.allclose(terms["coefficient"], fit_reference_logistic(orders), rtol=1e-7)
    assert np.allclose(terms["odds_ratio"], np.exp(terms["coefficient"]))
    assert set(terms["order_count"]) == {len(orders)}


def test_calibration_bins_cover_test_set(spark, larger_sample, held_out):
    bins = validation.order_model_calibration(spark, larger_sample).toPandas()
    totals = bins.groupby("model")[["order_count", "late_orders"]].sum()
    assert len(bins) == 20
    assert (
        totals.to_numpy().tolist() == [[len(held_out), held_out["is_late"].sum()]] * 2
    )

    nonempty_bins = bins[bins["order_count"] > 0]
    assert (
        (nonempty_bins["mean_p_late"] * 10 - nonempty_bins["probability_bin"])
        .between(0, 1)
        .all()
    )
    large_bins = nonempty_bins[nonempty_bins["order_count"] >= 200]
    assert (large_bins["observed_share"] - large_bins["mean_p_late"]).abs().max() <= 0.1


def test_threshold_sweep_counts_alerts_above_each_threshold(
    spark, larger_sample, held_out
):
    sweep = validation.order_model_thresholds(spark, larger_sample).toPandas()
    assert len(sweep) == 2 * 19
    assert set(sweep["tp"] + sweep["fn"]) == {held_out["is_late"].sum()}

    scored = models.order_logistic_predictions(spark, larger_sample).toPandas().dropna()
    for row in sweep[sweep["model"] == "logistic_regression"].itertuples():
        alerts = scored.loc[scored["p_late"] > row.threshold_percent / 100, "is_late"]
        assert (row.tp, row.tp + row.fp) == (alerts.sum(), len(alerts))
        assert row.precision_score == pytest.approx(alerts.mean() if len(alerts) else 0)
        assert row.recall_score == pytest.approx(alerts.sum() / scored["is_late"].sum())


def test_backtest_trains_only_on_prior_years(spark, larger_sample, orders):
    lines = run_sql_to_pandas(larger_sample, sql.LINE_FEATURES_SQL).groupby(
        "o_orderkey"
    )
    years = lines[["o_orderdate", "l_receiptdate"]].max().map(lambda day: day.year)
    report = validation.order_model_backtest(spark, larger_sample).collect()
    assert sorted(row.test_year for row in report) == [2022, 2023, 2024]
    for row in report:
        train_orders = orders[years.max(axis=1) < row.test_year]
        test_orders = orders[years["o_orderdate"] == row.test_year]
        labels = test_orders["is_late"]
        expected = chances(fit_reference_logistic(train_orders), test_orders)
        assert row[1:4] == (len(train_orders), len(test_orders), labels.sum())
        assert row.auc == pytest.approx(compute_roc_auc(expected, labels), abs=0.002)
        assert row.accuracy == pytest.approx(
            ((expected > 0.5) == labels).mean(), abs=0.002
        )


def test_tuning_evaluates_only_best_depth_on_test_set(
    spark, larger_sample, orders, held_out
):
    trials = validation.order_forest_tuning(spark, larger_sample).collect()
    best = max(trials, key=lambda trial: trial.mean_auc)
    assert [trial.max_depth for trial in trials] == [2, 5, 10]
    assert best.test_auc >= best_single_feature_auc(held_out) - 0.02
    for trial in trials:
        assert trial.is_best == (trial == best) == (trial.test_auc is not None)
        assert trial.min_auc < trial.mean_auc < trial.max_auc
        assert (trial.total_orders, trial.train_rows) == (
            len(orders),
            len(orders) - len(held_out),
        )


def test_open_orders_are_scored_by_model_trained_on_completed_orders(
    spark, larger_sample, orders, tmp_path
):
    scores_df = score_open_orders(spark, larger_sample, str(tmp_path))
    assert_matches_sql(
        scores_df.drop("p_late", "prediction"), larger_sample, sql.OPEN_ORDER_INPUTS_SQL
    )

    open_lines = run_sql_to_pandas(
        larger_sample, "FROM order_lines WHERE l_linestatus = 'O'"
    )
    coefficients = fit_reference_logistic(
        orders[~orders.index.isin(open_lines["l_orderkey"])]
    )
    exported = read_csv_folder(tmp_path / "scores")
    assert len(exported) == scores_df.count()
    assert np.allclose(exported["p_late"], chances(coefficients, exported), atol=1e-3)
    saved_model = PipelineModel.load(f"{tmp_path}/model").stages[-1]
    assert saved_model.intercept == pytest.approx(coefficients[0], abs=1e-3)


def write_order_files(tables, folder):
    for table, filename in ORDER_FILES.items():
        rows = run_sql(tables, f"FROM {table}").to_pylist()
        records = (
            ["" if value is None else str(value) for value in row.values()]
            for row in rows
        )
        (folder / filename).write_text(
            "".join("|".join(record) + "|\n" for record in records)
        )
    return str(folder)


def test_job_metrics_match_exports(spark, larger_sample, orders, held_out, tmp_path):
    metrics_df = predict_late_orders(
        spark, write_order_files(larger_sample, tmp_path), f"{tmp_path}/out"
    )
    features = index_by_order_key(read_csv_folder(tmp_path / "out/features"))
    assert np.allclose(features, orders[features.columns])
    counts = dict(read_csv_folder(tmp_path / "out/counts").to_numpy())
    assert (
        counts["complete_lines"]
        == run_sql(larger_sample, sql.LINE_FEATURES_SQL).num_rows
    )
    assert (counts["countries"], counts["test_rows"]) == (25, len(held_out))

    assert {row.model for row in metrics_df.collect()} == set(models.TRAINERS)
    for row in metrics_df.collect():
        scored = index_by_order_key(
            read_csv_folder(tmp_path / "out/predictions" / row.model)
        )
        assert scored.index.equals(held_out.index)
        assert (row.total_orders, row.late_orders) == (
            len(orders),
            orders["is_late"].sum(),
        )
        assert row.tp + row.fp + row.tn + row.fn == row.test_rows == len(scored)
        assert row.tp == (scored["is_late"] & scored["prediction"]).sum()
        assert row.accuracy == pytest.approx(
            (scored["is_late"] == scored["prediction"]).mean()
        )
        assert row.auc == pytest.approx(
            compute_roc_auc(scored["p_late"], scored["is_late"])
        )


def test_job_returns_null_metrics_for_empty_input(spark, empty, tmp_path):
    metrics = predict_late_orders(
        spark, write_order_files(empty, tmp_path), f"{tmp_path}/out"
    ).collect()
    assert [row[1:] for row in metrics] == [(0,) * 8 + (None,) * 3] * 2


@pytest.fixture(scope="module")
def always_on_time(tmp_path_factory):
    headers = [make_order(key) for key in range(30)]
    lines = [make_line(key, 1, l_quantity=key % 4) for key in range(30)]
    folder = tmp_path_factory.mktemp("on_time")
    return write_tables(folder, **PARTIES, order_headers=headers, order_lines=lines)


@pytest.mark.parametrize(
    "predict", [models.order_logistic_predictions, models.order_forest_predictions]
)
def test_single_class_model_predicts_that_class(spark, always_on_time, predict):
    scored_df = predict(spark, always_on_time).where("split = 'test'")
    assert scored_df.select(
        "prediction", "p_on_time", "p_late"
    ).distinct().collect() == [(0, 1, 0)]


def test_single_class_yields_null_coefficients_and_backtest_metrics(
    spark, always_on_time
):
    terms = validation.order_logistic_coefficients(spark, always_on_time).collect()
    assert {row[1:] for row in terms} == {(None, None, 30)}
    assert sorted(validation.order_model_backtest(spark, always_on_time).collect()) == [
        (2022, 0, 0, 0, None, None, None),
        (2023, 0, 30, 0, None, None, None),
        (2024, 30, 0, 0, None, None, None),
    ]


def make_orders_with_volumes(spark, *outliers):
    """Build 60 orders whose late rate rises with volume, plus any (volume, is_late) outliers."""
    base_orders = [
        (float(volume), int(volume % 7 < volume // 10)) for volume in range(60)
    ]
    indexed_orders = enumerate([*base_orders, *outliers])
    rows = [
        (n, volume, 30.0 + n % 5, n % 3 / 2, is_late)
        for n, (volume, is_late) in indexed_orders
    ]
    return create_small_dataframe(
        spark, rows, f"o_orderkey long, {' double, '.join(INPUTS)} double, is_late int"
    )


@pytest.mark.parametrize("prepare", [models.weighted_cases, models.labelled_orders])
def test_training_data_preserves_all_finite_volumes(spark, prepare, caplog):
    training_data = prepare(
        make_orders_with_volumes(
            spark, (1e39, 0), (-1e300, 1), (INFINITY, 0), (INFINITY, 1)
        )
    )
    assert sorted(row.total_volume for row in training_data.rows.collect()) == [
        -1e300,
        *range(60),
        1e39,
    ]
    assert "2 orders of infinite volume" in caplog.text


@pytest.mark.parametrize("volume", [1e39, 1e300])
def test_logistic_trains_on_extreme_volumes_and_scores_infinite_volumes(spark, volume):
    orders_df = make_orders_with_volumes(
        spark, (volume, 0), (INFINITY, 1), (-INFINITY, 1)
    )
    scored = models.score(models.train_logistic(orders_df), orders_df).collect()
    assert all(0 <= row.p_late <= 1 for row in scored)
    assert [(row.total_volume, row.prediction) for row in scored[-3:]] == [
        (volume, 0),
        (INFINITY, 0),
        (-INFINITY, 1),
    ]


def test_models_use_expected_hyperparameters(spark):
    orders_df = make_orders_with_volumes(spark)
    logistic, forest = (
        train(orders_df).stages[-1] for train in models.TRAINERS.values()
    )
    assert (
        logistic.getMaxIter(),
        logistic.getRegParam(),
        logistic.getFitIntercept(),
    ) == (50, 0, True)
    assert (len(forest.trees), forest.getMaxDepth(), forest.getSeed()) == (20, 10, 42)
    assert logistic.numFeatures == forest.numFeatures == 3


def test_forest_is_deterministic_across_parallelism_levels(
    spark, monkeypatch, configure
):
    def train_and_score(num_cores):
        monkeypatch.setattr(SparkContext, "defaultParallelism", num_cores)
        configure({"spark.sql.shuffle.partitions": num_cores})
        feature_cols = {
            name: F.hash("o_orderkey", F.lit(name)) % 50 / 1 for name in INPUTS
        }
        orders_df = (
            spark.range(45_000, numPartitions=num_cores)
            .toDF("o_orderkey")
            .withColumns(feature_cols)
        )
        orders_df = orders_df.withColumn("is_late", F.col("o_orderkey") % 2)
        model = models.train_forest(orders_df, numTrees=3, maxDepth=4)
        return models.score(model, orders_df.where("o_orderkey < 200")).collect()

    assert train_and_score(2) == train_and_score(4)


def test_no_model_is_trained_or_saved_without_completed_orders(spark, tmp_path):
    lines = [make_line(1, 1, l_linestatus="O", l_receiptdate=None)]
    tables = write_tables(
        tmp_path, **PARTIES, order_headers=[make_order(1)], order_lines=lines
    )
    assert score_open_orders(spark, tables, f"{tmp_path}/out").collect() == [
        (1, 2, 10, 0, 0.5, 0)
    ]
    assert not (tmp_path / "out/model").exists()


@pytest.mark.parametrize("model", models.TRAINERS)
def test_training_requires_at_least_one_order(spark, model):
    train = models.TRAINERS[model]
    orders_df = make_orders_with_volumes(spark)
    assert train(orders_df.limit(0)) is None
    assert (
        models.score(train(orders_df.where("o_orderkey = 59")), orders_df)
        .first()
        .p_late
        == 1
    )
