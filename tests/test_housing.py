"""Tests for housing features, their exports and approximate statistics."""

import random
from itertools import combinations_with_replacement, product

import numpy as np
import pytest

from tallymill.plans.housing import sql
from tallymill.plans.housing.features import (
    BAND,
    LOS_ANGELES,
    VALUE_BANDS,
    housing_derived_columns,
    housing_features,
    read_features,
)
from tallymill.plans.housing.quality import housing_row_rejects
from tallymill.plans.housing.reports import housing_band_distribution
from tallymill.plans.housing.statistics import (
    approx_housing_feature_auc,
    approx_housing_quantiles,
)
from tallymill.sources.tables import read_table
from tests.comparison import (
    assert_matches_sql,
    list_csv_files,
    read_csv_folder,
    run_sql_to_pandas,
)
from tests.records import INFINITY, block, write_tables


@pytest.fixture(scope="module")
def lumpy(tmp_path_factory):
    """Skewed data: a third of the incomes are tied, and a rare band has incomes just above them."""
    rng = random.Random(6)
    blocks = [
        block(n, median_income=rng.uniform(0, 9) if n % 3 else 4.0)
        for n in range(30_000)
    ]
    rare_blocks = [
        block(-n, median_income=4 + n * 1e-9, median_house_value=5e5)
        for n in range(1, 6)
    ]
    return write_tables(
        tmp_path_factory.mktemp("lumpy"), block_groups=blocks + rare_blocks
    )


@pytest.fixture(params=["larger_sample", "awkward", "lumpy"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_derived_columns_for_single_block_group(spark, tmp_path):
    la_block = block(1, latitude=LOS_ANGELES[0], longitude=LOS_ANGELES[1])
    derived_df = housing_derived_columns(
        spark, write_tables(tmp_path, block_groups=[la_block])
    )
    assert derived_df.collect() == [
        (
            1,
            5.0,
            1.25,
            3.0,
            0.25,
            0.0,
            0.6,
            3.0,
            "estabelecido",
            "media_baixa",
            "2_150k_a_200k",
        )
    ]


def test_every_block_group_is_exported_or_quarantined(spark, awkward, tmp_path):
    features_df = housing_features(spark, awkward, str(tmp_path), files=1)
    housing_row_rejects(spark, awkward, str(tmp_path))
    raw_pdf = read_table(spark, awkward, "block_groups").toPandas()
    exported_pdf = read_csv_folder(tmp_path / "features")
    quarantined_pdf = spark.read.parquet(f"{tmp_path}/quarantine").toPandas()
    assert len(list_csv_files(tmp_path / "features")) == 1
    assert list(exported_pdf) == features_df.columns
    assert set(raw_pdf) < set(quarantined_pdf)
    assert sorted([*exported_pdf["block_id"], *quarantined_pdf["block_id"]]) == sorted(
        raw_pdf["block_id"]
    )


def test_infinite_values_do_not_silently_drop_block_groups(spark, tmp_path):
    numeric_columns = [
        name for name, value in block(0).items() if isinstance(value, float)
    ]
    cases = [{"latitude": INFINITY}, {"total_rooms": INFINITY, "households": INFINITY}]
    for column_pair in combinations_with_replacement(numeric_columns, 2):
        cases += [
            dict(zip(column_pair, values))
            for values in product([INFINITY, -INFINITY], repeat=2)
        ]
    tables_dir = write_tables(
        tmp_path,
        block_groups=[block(n, **overrides) for n, overrides in enumerate(cases)],
    )
    features_pdf = read_features(spark, tables_dir).toPandas()
    rejects_df = housing_row_rejects(spark, tables_dir)
    rejected_rows = sorted(rejects_df.collect())
    output_ids = [*features_pdf["block_id"], *(row.block_id for row in rejected_rows)]
    assert sorted(output_ids) == list(range(len(cases)))
    assert features_pdf.notna().all(axis=None)
    assert rejected_rows[:2] == [(0, "latitude", 1), (1, "total_rooms,households", 2)]
    assert_matches_sql(rejects_df, tables_dir, sql.ROW_REJECTS_SQL)


def test_bands_are_sorted_by_ascending_value(spark, sample):
    bands = housing_band_distribution(spark, sample).collect()
    assert [row[BAND] for row in bands] == VALUE_BANDS.names


def test_approx_quantiles_are_within_rank_error(spark, tables):
    features_pdf = run_sql_to_pandas(tables, sql.HOUSING_FEATURES_SQL)
    quantiles = approx_housing_quantiles(spark, tables).collect()
    assert len(quantiles) == 14 * 19
    for feature, percent, row_count, value in quantiles:
        # Round because the two engines may differ in the last digit of a distance.
        diffs = (features_pdf[feature] - value).round(10)
        assert row_count == len(features_pdf)
        assert (diffs == 0).any()
        assert (diffs < 0).mean() <= percent / 100 + 0.002
        assert (diffs <= 0).mean() >= percent / 100 - 0.002


def test_approx_auc_is_close_to_exact_auc(spark, tables):
    key_columns = ["feature", BAND]
    approx_pdf = (
        approx_housing_feature_auc(spark, tables)
        .toPandas()
        .set_index(key_columns)
        .sort_index()
    )
    exact_pdf = (
        run_sql_to_pandas(tables, sql.EXACT_FEATURE_AUC_SQL)
        .set_index(key_columns)
        .sort_index()
    )
    assert approx_pdf.drop(columns="auc").equals(exact_pdf.drop(columns="auc"))
    assert np.allclose(approx_pdf["auc"], exact_pdf["auc"], rtol=0, atol=0.002)


@pytest.mark.parametrize(
    "estimate", [approx_housing_quantiles, approx_housing_feature_auc]
)
def test_approx_statistics_are_empty_for_empty_input(spark, empty, estimate):
    assert estimate(spark, empty).collect() == []
