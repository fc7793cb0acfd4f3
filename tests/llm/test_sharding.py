"""Tests for shard assignment against a reference that splits hash buckets recursively."""

import re
from collections import defaultdict

from pyspark.sql import functions as F

from tallymill.llm.queries import document_shards
from tallymill.llm.sharding import (
    HASH_BITS,
    LEVEL_BITS,
    ShardingConfig,
    assign_shards,
    write_shards,
)
from tests.llm.corpus import create_documents_df, get_executed_plan, read_table_rows


def split(rows, max_bytes, prefix=""):
    """Map each document ID to its shard by recursively splitting (ID, hash bits, size) rows."""
    if sum(size for *_, size in rows) <= max_bytes or len(rows) == 1:
        return {doc_id: f"b{prefix}" for doc_id, *_ in rows}
    buckets = {bit: [row for row in rows if row[1][len(prefix)] == bit] for bit in "01"}
    return split(buckets["0"], max_bytes, prefix + "0") | split(
        buckets["1"], max_bytes, prefix + "1"
    )


def make_sized_documents(spark, count):
    text = F.repeat(F.lit("é"), (F.col("id") * 7 % 60).cast("int"))
    return spark.range(count).select(F.col("id").alias("doc_id"), text.alias("text"))


def test_splits_only_oversized_buckets(spark, many_tasks):
    docs = make_sized_documents(spark, 8000)
    config = ShardingConfig(max_bytes=110)
    hashed_rows = docs.select("doc_id", *config.measures()).collect()
    expected = split(
        [(n, format(h, f"0{HASH_BITS}b"), size) for n, h, size in hashed_rows], 110
    )
    sharded_df = assign_shards(docs, config)
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(sharded_df))
    rows = sharded_df.collect()
    assert len(rows) == 8000 and {row.doc_id: row.shard for row in rows} == expected
    assert all(row.local_depth == len(row.shard) - 1 for row in rows)
    assert max(row.local_depth for row in rows) > 2 * LEVEL_BITS


def test_adding_documents_only_splits_existing_shards(spark):
    before, after = (
        dict(
            assign_shards(make_sized_documents(spark, n), ShardingConfig(2000))
            .select("doc_id", "shard")
            .collect()
        )
        for n in (1000, 1050)
    )
    assert all(after[doc_id].startswith(shard) for doc_id, shard in before.items())
    assert 500 < sum(after[doc_id] == shard for doc_id, shard in before.items()) < 1000


def test_hot_keys_overflow_and_oversized_document_gets_own_shard(spark, tmp_path):
    rows = (
        [(7, "x" * 30)] * 40
        + [(None, "y" * n) for n in range(40)]
        + [(8, "z" * 100_000)]
    )
    rows += [(9, None), (10, ""), *[(n, "w" * 20) for n in range(11, 40)]]
    extra_columns = {
        name: F.lit(name) for name in ("hash", "row", "entry", "Shard", "a.b")
    }
    docs = create_documents_df(spark, rows).withColumns(extra_columns)
    written_rows = write_shards(
        docs, f"{tmp_path}/shards", ShardingConfig(100)
    ).collect()
    assert sorted((row[:2] for row in written_rows), key=str) == sorted(rows, key=str)
    assert {row[2:6] for row in written_rows} == {("hash", "row", "entry", "a.b")}
    sizes_by_shard = defaultdict(list)
    for row in written_rows:
        sizes_by_shard[row.shard].append(row.n_bytes)
    assert [sizes for sizes in sizes_by_shard.values() if sum(sizes) > 100] == [
        [100_000]
    ]
    assert len(list(tmp_path.glob("shards/shard=*/*.parquet"))) == len(sizes_by_shard)


def test_overflow_shards_are_independent_of_row_order(spark):
    rows = [(7, f"text {n:05d}") for n in range(60)]
    forward_result, reversed_result = (
        sorted(
            assign_shards(
                create_documents_df(spark, input_rows).coalesce(1), ShardingConfig(100)
            ).collect()
        )
        for input_rows in (rows, rows[::-1])
    )
    assert forward_result == reversed_result


def test_large_document_does_not_cause_underfilled_hot_key_shards(spark):
    rows = [(7, "x" * size) for size in [990, 260, 251, 250, 0, *[10] * 1000]]
    sharded_df = assign_shards(
        create_documents_df(spark, rows).coalesce(1), ShardingConfig(1000)
    )
    sizes = [size for _, size in sharded_df.groupBy("shard").sum("n_bytes").collect()]
    assert sum(sizes) == sum(len(text) for _, text in rows)
    assert max(sizes) <= 1000 and len(sizes) <= 2 * sum(sizes) / 1000


def test_empty_input_produces_no_shards(spark, tmp_path):
    assert (
        write_shards(create_documents_df(spark, []), f"{tmp_path}/shards").collect()
        == []
    )


def test_query_returns_all_documents(spark, sample):
    sizes = {
        row["doc_id"]: len(row["text"].encode())
        for row in read_table_rows(sample, "documents")
    }
    actual_df = document_shards(spark, sample).select("doc_id", "n_bytes")
    assert sorted(actual_df.collect()) == sorted(sizes.items())
