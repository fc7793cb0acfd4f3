"""Tests for the factorisation machine and for quality scoring of held-out and edge-case documents."""

import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallymill.llm.factorisation import FactorisationMachine, SparseRows, TrainingConfig
from tallymill.llm.quality import drop_low_quality, score_quality, train_quality_model
from tallymill.llm.queries import document_quality
from tallymill.sources.tables import create_small_dataframe
from tests.llm.corpus import (
    create_documents_df,
    get_executed_plan,
    generate_prose,
    read_table_rows,
    words,
)


def generate_spam(seed):
    """Generate repetitive, upper-case synthetic spam."""
    return "$$$ ".join(words(seed, 5) * 12).upper()


@pytest.fixture(scope="module")
def examples(spark):
    docs = create_documents_df(
        spark,
        [(n, generate_prose(n) if n % 2 else generate_spam(n)) for n in range(80)],
    )
    return docs, create_small_dataframe(
        spark, [(n, n % 2) for n in range(80)], "doc_id bigint, quality int"
    )


@pytest.fixture(scope="module")
def model(examples):
    return train_quality_model(*examples)


def test_linear_time_score_matches_pairwise_sum():
    rng = np.random.default_rng(0)
    fm = FactorisationMachine(0.3, rng.normal(size=30), rng.normal(size=(4, 30)))
    rows = SparseRows(
        np.array([1, 12, 7]), rng.permutation(30)[:20], rng.normal(size=20)
    )
    for index, actual in enumerate(fm.log_odds(rows)):
        row = rows.take(np.array([index]))
        pairs = combinations(zip(fm.factors.T[row.features], row.values), 2)
        linear_term = 0.3 + fm.weights[row.features] @ row.values
        assert actual == pytest.approx(
            linear_term + sum(u @ v * x * y for (u, x), (v, y) in pairs)
        )


def test_factorisation_machine_learns_xor():
    rows = SparseRows(np.full(4, 2), np.array([0, 2, 0, 3, 1, 2, 1, 3]), np.ones(8))
    xor_labels = np.array([0, 1, 1, 0])
    fm = FactorisationMachine.fit(rows, xor_labels, 4, TrainingConfig())
    assert fm.chances(rows) == pytest.approx(xor_labels, abs=0.1)


def test_classifies_held_out_documents(spark, larger_sample):
    scored = {
        row.doc_id: row for row in document_quality(spark, larger_sample).collect()
    }
    assert len(scored) == len(read_table_rows(larger_sample, "documents"))
    for doc_id, row in scored.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    held_out_labels = [
        row
        for row in read_table_rows(larger_sample, "labels")
        if scored[row["doc_id"]].held_out
    ]
    for label in (0, 1):
        predicted = [
            scored[row["doc_id"]].predicted
            for row in held_out_labels
            if row["quality"] == label
        ]
        assert predicted.count(label) >= 0.9 * len(predicted) > 0


def test_scores_are_independent_of_held_out_labels_language_and_source(
    spark, sample, tmp_path
):
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    flipped_label = F.when(held_out, 1 - F.col("quality")).otherwise(F.col("quality"))
    blank_metadata = {"lang": F.lit(""), "source": F.lit("")}
    for name, columns in {
        "labels": {"quality": flipped_label},
        "documents": blank_metadata,
    }.items():
        table_df = spark.read.parquet(f"{sample}/{name}.parquet").withColumns(columns)
        table_df.repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    before_df, after_df = (
        document_quality(spark, str(data_dir)) for data_dir in (sample, tmp_path)
    )
    assert sorted(before_df.collect()) == sorted(after_df.collect())


def test_model_learns_from_single_discriminative_word(spark):
    rows = [
        (n, f"{generate_prose(n, 30)} {'fine' if n % 2 else 'vile'}")
        for n in range(600)
    ]
    labels = create_small_dataframe(
        spark, [(n, n % 2) for n in range(500)], "doc_id bigint, quality int"
    )
    docs = create_documents_df(spark, rows)
    scored_df = score_quality(
        docs.filter("doc_id >= 500"), train_quality_model(docs, labels)
    )
    assert (
        np.mean([(row.score > 0.5) == row.doc_id % 2 for row in scored_df.collect()])
        >= 0.95
    )


def test_model_learns_from_metadata_features(spark, examples):
    docs, labels = examples
    same_text_df = docs.withColumns(
        {"text": F.lit("the same words"), "site": F.col("doc_id") % 2}
    )
    scored_df = score_quality(
        same_text_df, train_quality_model(same_text_df, labels, ["site"])
    )
    assert all((row.score > 0.5) == row.doc_id % 2 for row in scored_df.collect())


def test_training_ignores_invalid_labels_and_duplicate_rows(spark, examples, model):
    docs, labels = examples
    invalid_labels = create_small_dataframe(
        spark, [(None, 1), (1, None), (2, 7), (999, 0)], "doc_id bigint, quality int"
    )
    retrained_model = train_quality_model(
        docs.union(docs), labels.union(labels).union(invalid_labels)
    )
    assert np.array_equal(retrained_model.machine.weights, model.machine.weights)


def test_max_examples_limits_training_sample(examples):
    single_example_model = train_quality_model(*examples, max_examples=1)
    assert 0 < np.count_nonzero(single_example_model.machine.weights) <= 60


def test_scores_edge_case_texts_without_truncation_or_shuffle(spark, model):
    text_with_spam_suffix = generate_prose("start", 200) + generate_spam("end") * 2000
    texts = [
        None,
        "",
        " ",
        generate_prose("new"),
        generate_prose("new"),
        generate_spam("new"),
        text_with_spam_suffix,
    ]
    scored_df = score_quality(create_documents_df(spark, enumerate(texts)), model)
    assert "Exchange" not in get_executed_plan(scored_df)
    null, empty, blank, prose, duplicate, spam, long_spam = (
        row[1] for row in sorted(scored_df.collect())
    )
    assert 0 <= null == empty <= 1 and 0 <= blank <= 1
    assert prose == duplicate > 0.9 and max(spam, long_spam) < 0.1


def test_filtering_preserves_existing_score_column(spark, model):
    docs = create_documents_df(
        spark, [(None, generate_prose(1)), (2, generate_spam(2))]
    ).withColumn("score", F.lit(-1))
    assert drop_low_quality(docs, model, 0.3).collect() == [
        (None, generate_prose(1), -1)
    ]


def test_handles_empty_tables(spark, examples, model):
    docs, labels = examples
    untrained_scores_df = score_quality(
        docs, train_quality_model(docs, labels.limit(0))
    )
    assert {row.score for row in untrained_scores_df.collect()} == {0.5}
    assert score_quality(create_documents_df(spark, []), model).collect() == []
