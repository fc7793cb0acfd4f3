"""Tests for the value-band models. The job uses production settings; the rest use small models."""

import sys
from functools import partial

import pytest
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier

from tallymill.plans.housing import diagnostics, sql
from tallymill.plans.housing.estimates import housing_value_estimates
from tallymill.plans.housing.features import BAND, CATEGORICAL_FEATURES, VALUE
from tallymill.plans.housing.job import predict_value_bands, read_block_groups
from tallymill.sources.sinks import write_csv
from tallymill.sources.tables import read_table
from tests.comparison import read_csv_folder, run_sql_to_pandas
from tests.records import NAN, block, write_tables


def make_two_band_blocks(count):
    """Build block groups in two value bands that are separable by income."""
    return [
        block(
            n, median_income=1 + n % 2 * 7, median_house_value=50_000 + n % 2 * 400_000
        )
        for n in range(count)
    ]


def test_job_returns_null_metrics_for_empty_input(spark, empty, tmp_path):
    write_csv(read_table(spark, empty, "block_groups"), f"{tmp_path}/in")
    metrics = predict_value_bands(spark, f"{tmp_path}/in", str(tmp_path)).collect()
    assert [row[1:] for row in metrics] == [(0,) * 6 + (None,) * 4] * 2


@pytest.fixture
def fits(monkeypatch):
    """Record each tree model Spark ML fits during a test, with its input partition count."""
    recorded_fits = []
    for estimator_cls in (GBTClassifier, RandomForestClassifier):

        def record_fit(self, df, original_fit=estimator_cls._fit):
            recorded_fits.append(
                (model := original_fit(self, df), df.rdd.getNumPartitions())
            )
            return model

        monkeypatch.setattr(estimator_cls, "_fit", record_fit)
    return recorded_fits


def test_duplicate_records_without_ids_get_unique_ids(spark, tmp_path):
    fields = {name: value for name, value in block(0).items() if name != "block_id"}
    header = ",".join(fields)
    record = ",".join(map(str, fields.values()))
    (tmp_path / "a.csv").write_text(
        f"{header}\n{record}\n{record}\n1,,,,,,,,,\n,1,,,,,,,,\n"
    )
    (tmp_path / "b.csv").write_text(f"block_id,{header}\n7,{record}\n,{record}\n")
    ids = [row.block_id for row in read_block_groups(spark, str(tmp_path)).collect()]
    assert len(ids) == len(set(ids) - {None}) == 6 and 7 in ids


def test_importances_rank_all_sixteen_features(spark, larger_sample):
    ranked_df = diagnostics.housing_feature_importance(
        spark, larger_sample, numTrees=8, maxDepth=4
    )
    features, importances, ranks = zip(*ranked_df.collect())
    assert ranks == tuple(range(1, 17))
    assert list(importances) == sorted(importances, reverse=True)
    assert sum(importances) == pytest.approx(1)
    assert "median_income" in features[:3]


def test_boosting_reduces_training_loss(spark, sample):
    curves_pdf = diagnostics.housing_boosting_curve(
        spark, sample, maxIter=3, maxDepth=2
    ).toPandas()
    assert curves_pdf[BAND].nunique() == 6
    for _, curve_pdf in curves_pdf.sort_values("iteration").groupby(BAND):
        assert curve_pdf["iteration"].tolist() == [1, 2, 3]
        assert curve_pdf["train_loss"].is_monotonic_decreasing
        assert curve_pdf.loc[curve_pdf["is_best"], "test_loss"].tolist() == [
            curve_pdf["test_loss"].min()
        ]


def test_value_estimates_beat_segment_median_baseline(spark, larger_sample, tmp_path):
    estimates_pdf = housing_value_estimates(
        spark, larger_sample, str(tmp_path)
    ).toPandas()
    splits = dict(iter(estimates_pdf.set_index("block_id").groupby("split")))
    labelled_pdf = run_sql_to_pandas(larger_sample, sql.HOUSING_FEATURES_SQL).set_index(
        "block_id"
    )
    medians = labelled_pdf.groupby(list(CATEGORICAL_FEATURES))[VALUE].transform(
        "median"
    )
    actuals = splits["test"]["known_value"]
    mae = (splits["test"]["estimated_value"] - actuals).abs().mean()
    assert mae <= 0.8 * (medians[actuals.index] - actuals).abs().mean()
    assert read_csv_folder(tmp_path / "metrics").values[0] == pytest.approx(
        [len(actuals), mae]
    )

    unlabelled_count = (
        run_sql_to_pandas(larger_sample, sql.FEATURE_VECTORS_SQL)["label"].isna().sum()
    )
    assert len(estimates_pdf) == len(labelled_pdf) + unlabelled_count
    assert (
        estimates_pdf["estimated_value"].isna() == (estimates_pdf["split"] == "train")
    ).all()
    assert set(read_csv_folder(tmp_path / "estimates")["block_id"]) == set(
        splits["unvalued"].index
    )


def test_value_estimates_are_null_without_labels(spark, tmp_path):
    tables_dir = write_tables(tmp_path, block_groups=[block(1, median_house_value=NAN)])
    assert housing_value_estimates(spark, tables_dir).collect() == [
        (1, "unvalued", None, None)
    ]
