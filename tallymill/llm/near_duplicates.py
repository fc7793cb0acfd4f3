"""Group near-duplicate documents by the Jaccard similarity of their word shingles.

1. Sketch every text with HyperMinHash in a single pass and deduplicate identical shingle sets.
2. Band the compressed registers to assign potentially similar sets to the same LSH buckets.
3. Select candidates within each bucket using the collision-corrected Jaccard estimate.
4. Re-shingle only the candidates and verify their edges against the full shingle sets.
5. Compute connected components over the verified edges.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tallymill.llm import hyperminhash
from tallymill.llm.batches import map_arrow_batches, build_list_array
from tallymill.llm.linking import (
    CandidateFilter,
    Test,
    connected_components,
    link_within_groups,
)
from tallymill.llm.tables import (
    broadcast_if_small,
    semi_join_keys,
    anti_join_keys,
    sanitise_text,
)
from tallymill.llm.words import build_shingle_sets
from tallymill.sources.folders import Store, materialize, scratch_space

# LSH false negative rate for a pair exactly at the threshold. It drops steeply above the threshold.
_MISS_RATE = 1e-5
# Prune a pair only if its estimate is this many standard errors below the threshold.
_MARGIN = 5


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size, similarity threshold and per-task block limits for comparing documents."""

    shingle_words: int = 5
    percent: int = 75
    block_documents: int = 1024
    block_shingles: int = 400_000

    def by_sketches(self, sizes: np.ndarray, payloads: Sequence[bytes]) -> Test:
        """Return a predicate that estimates from sketches which sets may meet the threshold."""
        registers = _decode_registers(payloads)
        threshold = self.percent / 100

        def is_candidate(idx: int, others: np.ndarray) -> np.ndarray:
            estimate, buckets = hyperminhash.estimate_jaccard(
                registers[idx], sizes[idx], registers[others], sizes[others]
            )
            return estimate >= threshold - _MARGIN * np.sqrt(
                threshold * (1 - threshold) / buckets
            )

        return is_candidate

    def by_sets(self, sizes: np.ndarray, payloads: Sequence[bytes]) -> Test:
        """Return a predicate that checks exact Jaccard similarity against the threshold."""
        shingles = np.frombuffer(b"".join(payloads), np.uint64)
        unique_shingles, codes = np.unique(shingles, return_inverse=True)
        offsets = np.concatenate([[0], np.cumsum(sizes)])

        def is_match(idx: int, others: np.ndarray) -> np.ndarray:
            query_mask = np.zeros(len(unique_shingles), bool)
            query_mask[codes[offsets[idx] : offsets[idx + 1]]] = True
            span = offsets[others[0] : others[-1] + 2]
            hits = query_mask[codes[span[0] : span[-1]]]
            overlap = np.add.reduceat(hits, span[:-1] - span[0], dtype=np.int64)[
                others - others[0]
            ]
            return 100 * overlap >= self.percent * (
                sizes[idx] + sizes[others] - overlap
            )

        return is_match


def find_duplicate_groups(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per `doc_id` with `n_shingles`, `component_id`, `kept` and `n_rows`.

    Two documents are linked if the Jaccard similarity of their shingle sets meets the threshold.
    Each connected component is identified by its minimum id, and that document is kept. Texts are
    never truncated, and a null or blank `text` matches nothing.

    Rows with the same id are treated as one document, which can match through any of its texts and
    reports their maximum shingle count. Rows with a null id are excluded from matching and produce
    a single kept row with a null component. Other columns are ignored. Empty input returns an
    empty DataFrame.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("id"), "text")
    with scratch_space(docs.sparkSession) as store:
        sketches = store(_build_sketches(texts, likeness))
        unique_sets, exact_edges = _deduplicate_sets(sketches, store)
        candidate_filter = partial(
            _filter_by_shingle_overlap, texts=texts, likeness=likeness, store=store
        )
        candidates = store(
            _find_candidates(unique_sets, likeness, candidate_filter, store)
        )
        edges = _verify_candidates(candidates, texts, likeness, candidate_filter, store)
        components = connected_components(
            edges.select(*exact_edges.columns).union(exact_edges), store
        )
        return materialize(
            sketches.groupBy("id")
            .agg(F.max("size").alias("n_shingles"), F.count("*").alias("n_rows"))
            .join(components, "id", "left")
            .select(
                F.col("id").alias("doc_id"),
                "n_shingles",
                F.coalesce("component", "id").alias("component_id"),
                F.col("component").isNull().alias("kept"),
                "n_rows",
            )
        )


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that `find_duplicate_groups` marks as kept, with all their columns.

    For duplicate ids, the row with the longest text is kept. All rows with a null id are kept.
    """
    groups = find_duplicate_groups(docs, likeness).filter(F.col("doc_id").isNotNull())
    is_kept = F.col("kept")
    has_duplicate_id = F.col("n_rows") > 1
    unique_docs = anti_join_keys(
        docs, groups.filter(~is_kept | has_duplicate_id), "doc_id"
    )
    if groups.filter(is_kept & has_duplicate_id).isEmpty():
        return unique_docs
    sort_key = F.struct(F.length(sanitise_text()), F.xxhash64(F.to_json(F.struct("*"))))
    deduplicated = (
        semi_join_keys(docs, groups.filter(is_kept & has_duplicate_id), "doc_id")
        .select("doc_id", F.struct("*").alias("row"), sort_key.alias("preference"))
        .groupBy("doc_id")
        .agg(F.max_by("row", "preference").alias("row"))
    )
    return unique_docs.union(deduplicated.select("row.*"))


def _build_sketches(texts: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    def sketch_batch(batch: pa.Array) -> tuple[list, list, list]:
        shingle_sets = build_shingle_sets(batch, likeness.shingle_words)
        return (
            [len(shingles) for shingles in shingle_sets],
            [xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets],
            [
                registers.tobytes()
                for registers in hyperminhash.compute_sketches(shingle_sets)
            ],
        )

    schema = "size bigint, fingerprint binary, payload binary"
    return map_arrow_batches(texts, ["id"], [sanitise_text()], sketch_batch, schema)


def _deduplicate_sets(sketches: DataFrame, store: Store) -> tuple[DataFrame, DataFrame]:
    """Return one sketch per distinct set, keyed by minimum id, and edges to its exact duplicates."""
    valid_sketches = sketches.filter(F.col("id").isNotNull() & (F.col("size") > 0))
    unique_sets = store(
        valid_sketches.groupBy("fingerprint", "size", "payload").agg(
            F.min("id").alias("id"), F.count("*").alias("copies")
        )
    )
    duplicated_sets = unique_sets.filter(F.col("copies") > 1).select(
        "fingerprint", F.col("id").alias("hub")
    )
    return unique_sets, valid_sketches.join(
        broadcast_if_small(duplicated_sets), "fingerprint"
    ).select("hub", "id")


def _find_candidates(
    sketches: DataFrame,
    likeness: SimilarityConfig,
    candidate_filter: CandidateFilter,
    store: Store,
) -> DataFrame:
    """Return the sets that share an LSH bucket and are estimated to be similar, grouped by hub.

    Each bucket's pivot is the member with the largest total size across all its buckets, because
    an original shares more bands with its near duplicates than they do with each other.
    """
    members = _assign_lsh_buckets(sketches, likeness)
    shared_buckets = store(members.groupBy("group").count().filter(F.col("count") > 1))
    ranked = members.join(broadcast_if_small(shared_buckets), "group").select(
        "group",
        "id",
        F.lit(1 / likeness.block_documents).alias("load"),
        F.sum("count").over(Window.partitionBy("id")).alias("company"),
    )
    pivot_id = F.max_by("id", F.struct("company", "id"))
    candidates = link_within_groups(
        store(ranked), pivot_id, sketches, likeness.by_sketches, candidate_filter, store
    )
    return candidates.select("hub", "id", "size").distinct()


def _assign_lsh_buckets(sketches: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    band_width = hyperminhash.choose_band_width(likeness.percent / 100, _MISS_RATE)

    def hash_bands(payloads: pa.Array) -> list[pa.Array]:
        keys = hyperminhash.compute_band_keys(
            _decode_registers(payloads.to_pylist()), band_width
        )
        return [build_list_array(keys.ravel(), np.full(len(keys), keys.shape[1]))]

    banded = map_arrow_batches(
        sketches, ["id"], [F.col("payload")], hash_bands, "keys array<bigint>"
    )
    return banded.select(F.explode("keys").alias("group"), "id")


def _verify_candidates(
    candidates: DataFrame,
    texts: DataFrame,
    likeness: SimilarityConfig,
    candidate_filter: CandidateFilter,
    store: Store,
) -> DataFrame:
    """Return the edges among each hub's candidates that pass the exact Jaccard check."""

    def shingle_batch(batch: pa.Array) -> tuple[list, list]:
        shingle_sets = build_shingle_sets(batch, likeness.shingle_words)
        return [len(shingles) for shingles in shingle_sets], [
            shingles.tobytes() for shingles in shingle_sets
        ]

    candidate_texts = semi_join_keys(texts, candidates, "id").distinct()
    shingled = store(
        map_arrow_batches(
            candidate_texts,
            ["id"],
            [sanitise_text()],
            shingle_batch,
            "size bigint, payload binary",
        )
    )
    load = F.greatest(
        F.col("size") / likeness.block_shingles, F.lit(1 / likeness.block_documents)
    )
    members = candidates.select(
        F.col("hub").alias("group"), "id", F.least(load, F.lit(1.0)).alias("load")
    )
    pivot_id = F.first("group")
    return link_within_groups(
        members,
        pivot_id,
        shingled,
        likeness.by_sets,
        candidate_filter,
        store,
        connect_only=True,
    )


def _filter_by_shingle_overlap(
    families: DataFrame, texts: DataFrame, likeness: SimilarityConfig, store: Store
) -> DataFrame:
    """Return the ids that share enough shingles outside their own `family` to possibly match.

    The intersection of two matching sets covers at least the threshold fraction of each. A single
    shingle count therefore prunes documents that only share a passage with the rest, with no false
    negatives.
    """

    def shingle_batch(batch: pa.Array) -> tuple[list, pa.Array]:
        shingle_sets = build_shingle_sets(batch, likeness.shingle_words)
        sizes = [len(shingles) for shingles in shingle_sets]
        return sizes, build_list_array(
            np.concatenate(shingle_sets).view(np.int64), sizes
        )

    candidate_texts = texts.join(broadcast_if_small(families), "id")
    schema = "size bigint, shingles array<bigint>"
    shingled = store(
        map_arrow_batches(
            candidate_texts, ["id", "family"], [sanitise_text()], shingle_batch, schema
        )
    )
    exploded = shingled.select(
        "id", "family", "size", F.explode("shingles").alias("shingle")
    )
    shingle_flags = exploded.groupBy("shingle").agg(
        (F.min("family") < F.max("family")).alias("widespread")
    )
    return (
        semi_join_keys(exploded, store(shingle_flags.filter("widespread")), "shingle")
        .groupBy("id")
        .agg(F.count("*").alias("shared"), F.min("size").alias("size"))
        .filter(100 * F.col("shared") >= likeness.percent * F.col("size"))
        .select("id")
    )


def _decode_registers(payloads: Sequence[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(payloads), np.uint16).reshape(
        -1, hyperminhash.BUCKETS
    )
