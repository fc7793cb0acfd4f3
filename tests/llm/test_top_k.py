"""Tests for threshold-based top-k inner product search against a brute-force reference."""

import random

import pytest
from pyspark.sql import functions as F

from tallymill.llm.queries import embedding_neighbours
from tallymill.llm.sql import EMBEDDING_NEIGHBOURS_SQL
from tallymill.llm.top_k import TilingConfig, quantise, top_inner_products
from tallymill.sources.tables import create_small_dataframe
from tests.comparison import assert_same_rows
from tests.llm.corpus import run_sql
from tests.records import INFINITY, NAN, evaluate

COLUMNS = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(rows, k):
    def clamped_inner_product(left, right):
        return max(min(sum(x * y for x, y in zip(left, right)), 2**63 - 1), -(2**63))

    neighbours = []
    for query_id, query in rows:
        scores = sorted(
            (-clamped_inner_product(query, vector), n)
            for n, vector in rows
            if n != query_id
        )
        neighbours += [
            (query_id, rank, n, -s) for rank, (s, n) in enumerate(scores[:k], start=1)
        ]
    return sorted(neighbours)


def collect_top_k(spark, rows, k, tiling=TilingConfig()):
    vectors_df = create_small_dataframe(spark, rows, COLUMNS).withColumns(
        {"cutoff": F.lit(9), "score": F.lit(1)}
    )
    return sorted(top_inner_products(vectors_df, vectors_df, k, tiling).collect())


def test_query_matches_reference_sql(spark, larger_sample):
    expected = run_sql(larger_sample, "embeddings", EMBEDDING_NEIGHBOURS_SQL)
    assert_same_rows(embedding_neighbours(spark, larger_sample).toArrow(), expected)


@pytest.mark.parametrize(
    "tiling", [TilingConfig(), TilingConfig(3, 25, 70), TilingConfig(9, 4, 500)]
)
def test_handles_ties_duplicates_and_negative_scores_across_tilings(spark, tiling):
    rng = random.Random(5)
    vectors = [[rng.randint(0, 3) for _ in range(7)] for _ in range(100)]
    vectors += [[1] * 7] * 50 + [[0] * 7, [-2] * 7, [5, -5, 5, -5, 5, -5, 5]]
    rows = list(zip(rng.sample(range(-500, 500), len(vectors)), vectors))
    assert collect_top_k(spark, rows, 6, tiling) == brute_force_top_k(rows, 6)


@pytest.mark.parametrize("k", [2, 20])
def test_results_are_exact_for_large_values_and_mismatched_dimensions(spark, k):
    vectors = [
        [2**30 + 1, 1],
        [2**30, 2],
        [2**30, 3],
        [2**62, 2**62],
        [-(2**63)],
        [],
        [1, 2, 3],
    ]
    rows = list(enumerate(vectors))
    assert collect_top_k(spark, rows, k, TilingConfig(vectors=3)) == brute_force_top_k(
        rows, k
    )


def test_ignores_nulls_and_deduplicates_ids(spark):
    rows = [(1, [1]), (1, [1]), (2, [2]), (2, [3]), (3, None), (4, [None]), (None, [9])]
    assert collect_top_k(spark, rows, 5) == [(1, 1, 2, 3), (2, 1, 1, 3)]


def test_returns_no_rows_without_candidates(spark):
    assert collect_top_k(spark, [], 3) == collect_top_k(spark, [(1, [1])], 3) == []


def test_quantise_rounds_down_and_maps_non_finite_values_to_null(spark):
    rows = [([0.5, -0.001, NAN, INFINITY, -INFINITY, None],), (None,)]
    actual = evaluate(spark, lambda x: quantise(x, 64), "x array<float>", rows)
    assert actual == [[32, -1, None, None, None, None], None]
