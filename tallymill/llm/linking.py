"""Link similar members within groups of any size, and compute connected components from the links.

Members are compared in tiles of bounded size. Each tile emits one row per linked member rather than
one per pair, and skips comparisons between members it already knows to be connected.
"""

from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallymill.llm.tables import broadcast_if_small, semi_join_keys, anti_join_keys
from tallymill.operators.projection import union_with_label
from tallymill.sources.folders import Store, ship_library

# Returns which candidates are similar to a given member. All are identified by index in the tile.
Test = Callable[[int, np.ndarray], np.ndarray]
# Builds that predicate from the sizes and payloads of a tile's members.
SimilarityMeasure = Callable[[np.ndarray, Sequence[bytes]], Test]
# Filters materialised (`id`, `family`) rows. Must keep every id similar to one in another family.
CandidateFilter = Callable[[DataFrame], DataFrame]

_LINK_SCHEMA = pa.schema(dict.fromkeys(("hub", "id", "size", "company"), pa.int64()))
_ROWS_PER_BATCH = 50_000
# Up to this many unmatched blocks, direct comparison is faster than prefiltering. Links are the same.
_SMALL_GROUP_BLOCKS = 4


def link_within_groups(
    members: DataFrame,
    leader: Column,
    payloads: DataFrame,
    measure: SimilarityMeasure,
    candidate_filter: CandidateFilter,
    store: Store,
    connect_only: bool = False,
) -> DataFrame:
    """Cluster each group's similar members around hubs, returning `hub`, `id`, `size` and `company`.

    `members` has `group`, `id` and `load`, the fraction of a block the member occupies. `payloads`
    has `id`, `size` and `payload`. Two similar members of a group share a hub or, with
    `connect_only`, at least have connected hubs. Every id is connected to its hub by a chain of
    similar members, and each hub belongs to its own cluster. A row is emitted once per tile that
    found it, and `company` is the size of the hub's cluster in that tile.

    Each group is first partitioned into blocks that all include its `leader`, an aggregate of the
    ids. This resolves large sets of near-duplicates in linear time. Only the unmatched members, those
    not connected to the leader, are then compared against all blocks. If there are many of them,
    `candidate_filter` first prunes the members that cannot gain another link.
    """
    ship_library(members.sparkSession)
    groups = store(
        members.groupBy("group")
        .agg(
            leader.alias("leader"),
            F.count("*").alias("count"),
            _count_blocks().alias("blocks"),
        )
        .where(F.col("count") > 1)
        .drop("count")
    )
    members = store(members.join(broadcast_if_small(groups), "group"))
    links = _compare_tiles(_build_leader_tiles(members), payloads, measure)
    multi_block_df = members.where(F.col("blocks") > 1)
    if multi_block_df.count() == 0:
        return links
    links = store(links)
    flagged_df = _flag_settled_members(multi_block_df, links, connect_only, store)
    tiles = _build_unmatched_tiles(
        _prune_candidates(flagged_df, links, candidate_filter, store)
    )
    return links.unionByName(
        _compare_tiles(tiles, semi_join_keys(payloads, multi_block_df, "id"), measure)
    )


def connected_components(links: DataFrame, store: Store) -> DataFrame:
    """Map each non-root `id` in the (`hub`, `id`) links to its `component`, the smallest id in it.

    Large-star and small-star steps (Kiveris et al., 2014) alternate until the graph is a star forest.
    This takes a logarithmic number of steps even for a chain, and the edge count never grows.
    """
    endpoints = links.select(
        F.least("hub", "id").alias("low"), F.greatest("hub", "id").alias("high")
    )
    edges = store(endpoints.where(F.col("low") < F.col("high")).distinct())
    while not _is_star_forest(edges):
        edges = store(_small_star(_large_star(edges)))
    return edges.select(F.col("high").alias("id"), F.col("low").alias("component"))


def _count_blocks(condition: Column | None = None) -> Column:
    load = (
        F.col("load")
        if condition is None
        else F.when(condition, F.col("load")).otherwise(0)
    )
    return F.ceil(F.sum(load))


def _assign_block(block_count_col: str) -> Column:
    return F.pmod(F.xxhash64("id"), F.col(block_count_col))


def _collect_ids(condition: Column) -> Column:
    return F.sort_array(F.collect_set(F.when(condition, F.col("id"))))


def _most_connected_hub() -> Column:
    return F.max_by("hub", F.struct("company", "hub"))


def _build_leader_tiles(members: DataFrame) -> DataFrame:
    return (
        members.groupBy("group", "leader", _assign_block("blocks"))
        .agg(_collect_ids(F.col("id") != F.col("leader")).alias("loose"))
        .select("loose", F.array("leader").alias("settled"), "leader")
    )


def _flag_settled_members(
    members: DataFrame, links: DataFrame, connect_only: bool, store: Store
) -> DataFrame:
    """Flag members linked to their leader or, with `connect_only`, to the leader's largest hub."""
    hub = F.col("hub")
    is_leader_hub = hub == F.col("leader")
    if connect_only:
        largest_hub = _most_connected_hub().alias("outer_hub")
        outer_hubs = (
            links.where(hub != F.col("id"))
            .groupBy(F.col("id").alias("leader"))
            .agg(largest_hub)
        )
        members = members.join(broadcast_if_small(store(outer_hubs)), "leader", "left")
        is_leader_hub |= hub == F.col("outer_hub")
    known_links = broadcast_if_small(links.select(hub, F.col("id").alias("linked")))
    condition = (F.col("id") == F.col("linked")) & is_leader_hub
    settled_df, unmatched_df = (
        members.join(known_links, condition, how) for how in ("left_semi", "left_anti")
    )
    return union_with_label({True: settled_df, False: unmatched_df}, "settled")


def _prune_candidates(
    members: DataFrame,
    links: DataFrame,
    candidate_filter: CandidateFilter,
    store: Store,
) -> DataFrame:
    """In groups with many unmatched members, keep only members that may match outside their cluster."""
    block_counts = members.groupBy("group").agg(
        _count_blocks(~F.col("settled")).alias("loose_blocks")
    )
    large_groups = store(
        block_counts.where(F.col("loose_blocks") > _SMALL_GROUP_BLOCKS)
    )
    if large_groups.isEmpty():
        return members
    candidates = store(semi_join_keys(members, large_groups, "group"))
    hubs = links.groupBy("id").agg(_most_connected_hub().alias("hub"))
    member_hubs = candidates.select("id").distinct().join(hubs, "id", "left")
    retained_ids = store(
        candidate_filter(
            store(member_hubs.select("id", F.coalesce("hub", "id").alias("family")))
        )
    )
    small_group_members = anti_join_keys(members, large_groups, "group")
    return small_group_members.unionByName(
        semi_join_keys(candidates, retained_ids, "id")
    )


def _build_unmatched_tiles(members: DataFrame) -> DataFrame:
    """Pair each unmatched block with every other block. Two settled blocks are never paired."""
    settled, block = F.col("settled"), F.col("block")
    block_counts = _count_blocks(~settled).alias("loose_blocks"), _count_blocks(
        settled
    ).alias("settled_blocks")
    layout = _aggregate_for_skew_join(members, "group", *block_counts).where(
        F.col("loose_blocks") > 0
    )
    settled_block = F.col("loose_blocks") + _assign_block("settled_blocks")
    n_partners = F.col("loose_blocks") + F.when(settled, 0).otherwise(
        F.col("settled_blocks")
    )
    return (
        members.join(layout, "group")
        .withColumn(
            "block",
            F.when(settled, settled_block).otherwise(_assign_block("loose_blocks")),
        )
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_partners - 1)))
        .groupBy(
            "group", "leader", F.least(block, "partner"), F.greatest(block, "partner")
        )
        .agg(
            _collect_ids(~settled).alias("loose"),
            _collect_ids(settled).alias("settled"),
        )
        .select("loose", "settled", "leader")
    )


def _compare_tiles(
    tiles: DataFrame, payloads: DataFrame, measure: SimilarityMeasure
) -> DataFrame:
    """Assign hubs to each tile's `loose` ids. Its `settled` ids already belong to its `leader`.

    Groups often have the same members, so tiles are deduplicated before comparison.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        links = (
            link
            for _, tile in groupby(rows, itemgetter(0))
            for link in _assign_hubs(tile, measure)
        )
        while chunk := list(islice(links, _ROWS_PER_BATCH)):
            yield pa.record_batch(
                list(np.array(chunk, np.int64).T), schema=_LINK_SCHEMA
            )

    hash_cols = ["leader", F.size("loose"), "loose", "settled"]
    tile_members = tiles.distinct().select(
        F.struct("leader", F.xxhash64(*hash_cols).alias("contents")).alias("tile"),
        F.size("loose").alias("loose_count"),
        F.posexplode(F.concat("loose", "settled")).alias("seat", "id"),
    )
    settled = (F.col("seat") >= F.col("loose_count")).alias("settled")
    return (
        tile_members.join(payloads, "id")
        .select("tile", settled, "id", "size", "payload")
        .repartition("tile")
        .sortWithinPartitions("tile", "settled", F.desc("id"))
        .mapInArrow(process_partition, from_arrow_schema(_LINK_SCHEMA))
    )


def _assign_hubs(
    tile: Iterator[tuple], measure: SimilarityMeasure
) -> Iterator[tuple[int, ...]]:
    """Yield each linked member's hub: the leader if connected to it, else its cluster's largest id."""
    keys, settled, ids, sizes, payloads = zip(*tile, strict=True)
    n_unmatched = settled.count(False)
    is_similar = measure(np.array(sizes), payloads)
    # Unmatched members come first. The leader has label -1, so it is the minimum in every merge.
    hubs = np.where(settled, -1, np.arange(len(ids)))
    for i in range(n_unmatched):
        candidates = i + np.flatnonzero(hubs[i:] != hubs[i])
        if len(candidates) and len(matches := candidates[is_similar(i, candidates)]):
            merge_mask = np.isin(hubs, hubs[np.append(matches, i)])
            hubs[merge_mask] = hubs[merge_mask].min()
    leader = keys[0]["leader"]
    cluster_sizes = Counter(hubs.tolist())
    for i, hub in enumerate(hubs.tolist()):
        if cluster_sizes[hub] > 1 and (i < n_unmatched or ids[i] == leader):
            yield leader if hub < 0 else ids[hub], ids[i], sizes[i], cluster_sizes[hub]


def _aggregate_for_skew_join(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Aggregate by `key`, forcing a later join to reshuffle so that Spark can split skewed keys."""
    grouped = df.groupBy(F.col(key).alias("shuffled"))
    return grouped.agg(F.max(key).alias(key), *aggregates).drop("shuffled")


def _find_min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return _aggregate_for_skew_join(edges, "high", F.min("low")).toDF(node_col, "least")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined = edges.join(_find_min_neighbours(edges, "low"), "low", "left")
    return joined.select(F.coalesce("least", "low").alias("low"), "high").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = edges.join(_find_min_neighbours(edges, "high"), "high")
    return joined.select(F.col("least").alias("low"), new_high.alias("high")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("hangs", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("hangs").alias("hangs"), F.count("*").alias("links")
    )
    return nodes.where((F.col("hangs") == 1) & (F.col("links") > 1)).count() == 0
