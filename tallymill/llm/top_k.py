"""Exact top-k inner product search using Three-Phase Uniform Threshold (TPUT; Cao and Wang, 2004).

The dimensions are split into m slices. For a query, each slice has a list of partial scores, and a
vector's score is the sum of its entries in the m lists.

1. Select the top entries of each list as candidates. A query's cutoff is its k-th highest candidate
   score. Partial scores can be negative, so candidates are ranked by their full scores.
2. Send the cutoff to all lists, which report entries of at least cutoff / m. Prune vectors that no
   list reports or whose upper bound is below the cutoff, since they cannot reach it.
3. Look up the missing entries of the remaining vectors and rank them by exact score.

A task processes a tile: one query block and one vector block, with all m lists. Only candidates,
cutoffs and scores that reach the cutoff cross the network, at most k per query and block.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.llm.tables import broadcast_if_small
from tallymill.operators.ranking import top_n_per_group
from tallymill.sources.folders import materialize, scratch_space, ship_library

_LOWEST, _HIGHEST = -(2**63), 2**63 - 1
_EXACT_DOUBLE_LIMIT = 2**52
_QUERY_BATCH_SIZE = 64
_SCORE_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)


@dataclass(frozen=True)
class TilingConfig:
    """Number of score lists and the vector and query block sizes. These do not affect results."""

    lists: int = 2
    vectors: int = 16_384
    queries: int = 2_048


def quantise(embedding: Column, scale: int) -> Column:
    """Quantise each component x to floor(scale * x). Non-finite components become null."""
    return F.transform(
        embedding.cast("array<double>"),
        lambda x: F.when(F.abs(x) < math.inf, F.floor(x * scale)),
    )


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    config: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Return up to k highest-scoring vectors per query: `query_id`, `rank`, `vec_id`, `score`.

    Both inputs need a `vec_id` and an integer `vector`; other columns are ignored. Self-matches
    (same id) are excluded, and ties are broken by the lower id. Rows with a null id, vector or
    component are dropped. Rows are deduplicated by id, keeping the lexicographically largest vector.
    Shorter vectors are zero-padded, and scores are clamped to the int64 range. The result is empty
    if either input is empty.
    """
    ship_library(vectors.sparkSession)
    with scratch_space(vectors.sparkSession) as checkpoint:
        queries, vectors = checkpoint(_clean_vectors(queries)), checkpoint(
            _clean_vectors(vectors)
        )
        query_blocks = max(1, math.ceil(queries.count() / config.queries))
        vector_blocks = max(1, math.ceil(vectors.count() / config.vectors))
        run_phase = partial(
            _run_phase_on_tiles, vectors, query_blocks, vector_blocks, config.lists
        )

        # Taking twice each block's share of k keeps the cutoff close to the true k-th score.
        share = min(k, math.ceil(2 * k / vector_blocks))
        candidates_df = run_phase(
            queries, partial(_select_candidates, depth=k, share=share)
        )
        kth_score_df = _rank_top_k(candidates_df, k).filter(F.col("rank") == k)
        cutoffs_df = kth_score_df.select(
            F.col("query_id").alias("vec_id"), F.col("score").alias("cutoff")
        )
        queries_with_cutoff_df = queries.join(
            broadcast_if_small(checkpoint(cutoffs_df)), "vec_id", "left"
        )
        return materialize(
            _rank_top_k(
                run_phase(queries_with_cutoff_df, partial(_report_and_resolve, k=k)), k
            )
        )


@dataclass(frozen=True)
class _ScoreLists:
    """Partial scores of a query batch against a vector block, indexed by (list, query, vector)."""

    queries: pa.Table
    vec_ids: np.ndarray
    partial: np.ndarray

    def entries(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and vector indices selected in any list, excluding self-matches."""
        query_idx, vector_idx = np.nonzero(mask.any(axis=0))
        is_not_self = (
            self.queries["vec_id"].to_numpy()[query_idx] != self.vec_ids[vector_idx]
        )
        return query_idx[is_not_self], vector_idx[is_not_self]

    def scores(self, query_idx: np.ndarray, vector_idx: np.ndarray) -> np.ndarray:
        sums = self.partial[:, query_idx, vector_idx].sum(axis=0)
        return sums.clip(_LOWEST, _HIGHEST).astype(np.int64)

    def best(
        self, query_idx: np.ndarray, vector_idx: np.ndarray, limit: int
    ) -> pa.Table:
        """Return the top `limit` of the given entries for each query, with their exact scores."""
        scores = self.scores(query_idx, vector_idx)
        vec_ids = self.vec_ids[vector_idx]
        order = np.lexsort((vec_ids, ~scores, query_idx))
        top_idx = order[
            np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < limit
        ]
        query_ids = self.queries["vec_id"].to_numpy()[query_idx[top_idx]]
        return pa.table(
            [query_ids, vec_ids[top_idx], scores[top_idx]], schema=_SCORE_SCHEMA
        )


def _select_candidates(lists: _ScoreLists, depth: int, share: int) -> pa.Table:
    """Run phase 1: select the best `share` vectors from those in the top `depth` of any list."""
    depth = min(depth, len(lists.vec_ids))
    top_idx = np.argpartition(lists.partial, -depth, axis=2)[:, :, -depth:]
    is_candidate = np.zeros(lists.partial.shape, bool)
    np.put_along_axis(is_candidate, top_idx, True, axis=2)
    return lists.best(*lists.entries(is_candidate), share)


def _report_and_resolve(lists: _ScoreLists, k: int) -> pa.Table:
    """Run phases 2 and 3: prune, then rank. Queries with fewer than k candidates skip pruning."""
    cutoffs = lists.queries["cutoff"].fill_null(_LOWEST).to_numpy()
    has_no_cutoff = cutoffs == _LOWEST
    thresholds = -(-cutoffs.astype(lists.partial.dtype) // len(lists.partial))
    meets_threshold = (lists.partial >= thresholds[:, None]) | has_no_cutoff[:, None]
    query_idx, vector_idx = lists.entries(meets_threshold)

    is_reported = meets_threshold[:, query_idx, vector_idx]
    upper_bounds = np.where(
        is_reported, lists.partial[:, query_idx, vector_idx], thresholds[query_idx] - 1
    ).sum(axis=0)
    is_candidate = (upper_bounds >= cutoffs[query_idx]) | has_no_cutoff[query_idx]
    query_idx = query_idx[is_candidate]
    vector_idx = vector_idx[is_candidate]

    meets_cutoff = lists.scores(query_idx, vector_idx) >= cutoffs[query_idx]
    return lists.best(query_idx[meets_cutoff], vector_idx[meets_cutoff], k)


def _clean_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.select(
        F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>")
    )
    is_valid = F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    return (
        typed_df.filter(is_valid).groupBy("vec_id").agg(F.max("vector").alias("vector"))
    )


def _rank_top_k(scores_df: DataFrame, k: int) -> DataFrame:
    top_k_df = top_n_per_group(
        scores_df, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return top_k_df.select("query_id", "rank", "vec_id", "score")


def _run_phase_on_tiles(
    vectors: DataFrame,
    query_blocks: int,
    vector_blocks: int,
    lists: int,
    queries: DataFrame,
    phase: Callable[[_ScoreLists], pa.Table],
) -> DataFrame:
    """Run `phase` on every (query block, vector block) pair."""
    num_partitions = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def group_by_tile(
        df: DataFrame,
        block_col: str,
        num_blocks: int,
        replica_col: str,
        num_replicas: int,
    ):
        return (
            df.withColumn(
                block_col, F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks)).cast("int")
            )
            .withColumn(
                replica_col, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
            )
            # Tiles are small but compute-heavy, so prevent AQE from coalescing them by size.
            .repartition(num_partitions, "query_block", "vector_block")
            .groupBy("query_block", "vector_block")
        )

    def process_tile(query_block: pa.Table, vector_block: pa.Table) -> pa.Table:
        results = map(phase, _compute_score_lists(query_block, vector_block, lists))
        return pa.concat_tables([_SCORE_SCHEMA.empty_table(), *results])

    grouped_queries = group_by_tile(
        queries, "query_block", query_blocks, "vector_block", vector_blocks
    )
    grouped_vectors = group_by_tile(
        vectors, "vector_block", vector_blocks, "query_block", query_blocks
    )
    return grouped_queries.cogroup(grouped_vectors).applyInArrow(
        process_tile, "query_id bigint, vec_id bigint, score bigint"
    )


def _compute_score_lists(
    queries: pa.Table, vector_block: pa.Table, lists: int
) -> Iterator[_ScoreLists]:
    if not len(queries) or not len(vector_block):
        return
    left, right = _to_matrix(queries["vector"]), _to_matrix(vector_block["vector"])
    num_dims = min(left.shape[1], right.shape[1])
    max_abs_values = [
        np.abs(matrix.astype(float)).max(initial=0) for matrix in (left, right)
    ]
    exact_dtype = (
        np.float64
        if num_dims * math.prod(max_abs_values) < _EXACT_DOUBLE_LIMIT
        else object
    )
    left, right = (
        np.array_split(matrix[:, :num_dims].astype(exact_dtype), lists, axis=1)
        for matrix in (left, right)
    )
    vec_ids = vector_block["vec_id"].to_numpy()
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        scores = [
            query_slice[batch] @ vector_slice.T
            for query_slice, vector_slice in zip(left, right, strict=True)
        ]
        yield _ScoreLists(queries[batch], vec_ids, np.stack(scores))


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix
