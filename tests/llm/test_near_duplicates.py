"""Tests for near-duplicate grouping against a brute-force reference, and for HyperMinHash sketches."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallymill.llm import hyperminhash
from tallymill.llm.linking import connected_components
from tallymill.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_duplicate_groups,
)
from tallymill.llm.queries import near_duplicate_documents
from tallymill.llm.sql import NEAR_DUPLICATES_SQL
from tallymill.llm.words import build_shingle_sets
from tallymill.sources.folders import materialize
from tallymill.sources.tables import create_small_dataframe
from tests.comparison import assert_same_rows
from tests.llm.corpus import create_documents_df, run_sql, words


def shingles(text):
    tokens = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    return {tuple(tokens[n : n + 5]) for n in range(max(len(tokens) - 4, bool(tokens)))}


def brute_force_groups(texts):
    sets = list(map(shingles, texts))
    group_ids = list(range(len(sets)))
    for i, j in combinations(range(len(sets)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
            low, high = sorted((group_ids[i], group_ids[j]))
            group_ids = [
                low if group_id == high else group_id for group_id in group_ids
            ]
    return {
        (n, len(sets[n]), group_ids[n], n == group_ids[n]) for n in range(len(sets))
    }


def collect_duplicate_groups(spark, texts, likeness=SimilarityConfig()):
    rows = find_duplicate_groups(
        create_documents_df(spark, enumerate(texts)), likeness
    ).collect()
    return {row[:4] for row in rows}


def apply_random_edits(base_words, seed, num_edits):
    edited_words = list(base_words)
    rng = random.Random(seed)
    for index in rng.sample(range(len(base_words)), num_edits):
        edited_words[index] = f"edit{seed}"
    return " ".join(edited_words)


def test_query_matches_reference_sql(spark, larger_sample):
    actual = near_duplicate_documents(spark, larger_sample).toArrow()
    assert_same_rows(actual, run_sql(larger_sample, "documents", NEAR_DUPLICATES_SQL))
    assert not all(actual["kept"].to_pylist())


def test_handles_edge_case_texts_and_threshold_boundary(spark):
    base_words = words("base", 104)
    long_text = words("long", 120_000)
    other_words = words("other", 104)
    texts = [
        None,
        "",
        " \t\n",
        None,
        "one",
        "ONE",
        "one two",
        "É",
        "é",
        "a\xa0b",
        "a b",
        "a\x0bB",
    ]
    texts += ["x " * 5, "x " * 500, " ".join(base_words), " ".join(base_words[:79])]
    texts += [" ".join(other_words), " ".join(other_words[:78])]
    texts += [
        " ".join(long_text),
        apply_random_edits(long_text, 1, 50),
        " ".join(long_text[:60_000]),
    ]
    actual = collect_duplicate_groups(spark, texts)
    assert actual == brute_force_groups(texts)
    assert {(15, 75, 14, False), (17, 74, 17, True)} <= actual


def test_finds_all_duplicates_in_oversized_buckets(spark, many_tasks):
    base_words = words("crowd", 120)
    passage = words("passage", 70)
    sliding_words = words("drift", 400)
    texts = [apply_random_edits(base_words, n, 1 + n % 4) for n in range(90)] + [
        " ".join(base_words)
    ] * 30
    texts += [" ".join(passage + words(n // 2, 14) + [f"end{n}"]) for n in range(60)]
    texts += [" ".join(sliding_words[n : n + 100]) for n in range(0, 300, 10)]
    random.Random(0).shuffle(texts)
    assert collect_duplicate_groups(
        spark, texts, SimilarityConfig(block_documents=8)
    ) == brute_force_groups(texts)


def test_verifies_variants_of_one_document_at_linear_cost(spark):
    docs_compared = spark.sparkContext.accumulator(0)

    class CountingConfig(SimilarityConfig):
        def by_sets(self, sizes, payloads):
            docs_compared.add(len(sizes))
            return SimilarityConfig.by_sets(self, sizes, payloads)

    original = words("original", 150)
    texts = [apply_random_edits(original, n, 0 if n == 300 else 4) for n in range(1500)]
    assert {
        row[2]
        for row in collect_duplicate_groups(
            spark, texts, CountingConfig(block_documents=50)
        )
    } == {0}
    assert docs_compared.value <= 10 * len(texts)


@pytest.mark.parametrize("own_words", [26, 45])
def test_shared_passage_does_not_trigger_all_pairs_comparison(spark, own_words):
    docs_compared = spark.sparkContext.accumulator(0)

    class CountingConfig(SimilarityConfig):
        def by_sketches(self, sizes, payloads):
            docs_compared.add(len(sizes))
            return SimilarityConfig.by_sketches(self, sizes, payloads)

        def by_sets(self, sizes, payloads):
            docs_compared.add(len(sizes))
            return SimilarityConfig.by_sets(self, sizes, payloads)

    passage = words("passage", 70)
    near_duplicates = [
        " ".join(passage + words(n // 2, own_words) + [f"end{n}"]) for n in range(400)
    ]
    short_suffix_texts = [
        " ".join(passage + words(f"short{n}", 3 * n)) for n in range(1, 7)
    ]
    texts = near_duplicates + short_suffix_texts
    assert collect_duplicate_groups(
        spark, texts, CountingConfig(block_documents=4)
    ) == brute_force_groups(texts)
    assert docs_compared.value <= 25 * len(texts)


def test_long_chain_forms_one_connected_component(spark):
    node_ids = random.Random(1).sample(range(200), 200)
    edges_df = create_small_dataframe(
        spark, zip(node_ids, node_ids[1:]), "hub bigint, id bigint"
    )
    components_df = connected_components(edges_df, materialize)
    assert sorted(components_df.collect()) == [(n, 0) for n in range(1, 200)]


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    text = " ".join(words(1, 30))
    other_text = " ".join(words(2, 40))
    rows = [
        (1, text),
        (1, text),
        (2, text),
        (None, text),
        (None, text),
        (3, "x"),
        (3, other_text),
    ]
    extra_columns = {
        name: F.lit(name) for name in ("id", "kept", "key", "row", "size", "a.b")
    }
    docs = create_documents_df(spark, rows).withColumns(extra_columns)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [(1, text), (3, other_text), (None, text), (None, text)]
    assert sorted(deduplicated_df.collect(), key=str) == [
        (*row, *extra_columns) for row in expected
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize("size", [8, 60, 5000])
def test_sketches_find_candidates_and_estimate_jaccard_at_threshold(size):
    hashes = np.random.default_rng(size).integers(0, 2**64, (400, size), np.uint64)
    offset = size // 8
    left = hyperminhash.compute_sketches(np.sort(hashes[:, offset:]))
    right = hyperminhash.compute_sketches(np.sort(hashes[:, :-offset]))
    width = hyperminhash.choose_band_width(0.75, 1e-5)
    band_matches = hyperminhash.compute_band_keys(
        left, width
    ) == hyperminhash.compute_band_keys(right, width)
    assert band_matches.any(axis=1).all()
    sizes = np.full(len(left), size - offset)
    estimates, _ = hyperminhash.estimate_jaccard(left, size - offset, right, sizes)
    assert estimates.mean() == pytest.approx(1 - 2 * offset / size, abs=0.01)


def test_jaccard_estimate_corrects_for_random_collisions():
    hashes = np.random.default_rng(0).integers(0, 2**64, (600, 4000), np.uint64)
    registers = hyperminhash.compute_sketches(np.sort(hashes))
    sizes = np.full(300, 4000)
    collision_rate = np.mean([sketch == registers[300:] for sketch in registers[:300]])
    corrected = [
        hyperminhash.estimate_jaccard(sketch, 4000, registers[300:], sizes)[0]
        for sketch in registers[:300]
    ]
    assert abs(np.mean(corrected)) < collision_rate / 5


def test_shingles_are_independent_of_other_texts_in_batch():
    texts = ["a b", "", "c d e f g h", "i"]
    for text, batched_shingles in zip(texts, build_shingle_sets(pa.array(texts), 5)):
        assert (
            batched_shingles.tolist()
            == build_shingle_sets(pa.array([text]), 5)[0].tolist()
        )
