"""Split rows into size-bounded shards using extendible hashing (Fagin et al., 1979).

A bucket holds the rows whose key hash starts with its prefix. It is split on the next bit only
while it exceeds the size limit, so shards that still fit are unchanged as a corpus grows. The
directory is computed in Spark SQL from hashes and sizes; full rows are shuffled once, on write.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.llm.tables import broadcast_if_small, named, sanitise_text
from tallymill.sources.folders import materialize, scratch_space

HASH_BITS = 60
# Number of successive splits resolved in one pass over the hashes.
LEVEL_BITS = 10

_SHARD_COLUMNS = ("shard", "local_depth", "n_bytes")


@dataclass(frozen=True)
class ShardingConfig:
    """Sharding settings: hash rows by `key`, with at most `max_bytes` of `payload` per shard."""

    max_bytes: int = 64 << 20
    key: Sequence[str] = ("doc_id",)
    payload: str = "text"

    def measures(self) -> list[Column]:
        """Return expressions for a row's key hash (`hash`) and payload size (`n_bytes`)."""
        return [
            F.shiftrightunsigned(F.xxhash64(*self.key), 64 - HASH_BITS).alias("hash"),
            F.octet_length(sanitise_text(self.payload)).cast("bigint").alias("n_bytes"),
        ]


def build_directory(
    df: DataFrame, config: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Return `local_depth`, `prefix`, `n_rows` and `n_bytes` for each non-empty bucket.

    A bucket can exceed the limit only if all its rows share a hash, since it cannot be split.
    """
    with scratch_space(df.sparkSession) as checkpoint:
        pending_df, leaf_dfs = checkpoint(df.select(*config.measures())), []
        for start_depth in range(0, HASH_BITS, LEVEL_BITS):
            buckets_df = checkpoint(
                _build_level_buckets(pending_df, start_depth, config.max_bytes)
            )
            leaf_dfs.append(buckets_df.filter(~F.col("splits")).drop("splits"))
            end_depth = start_depth + LEVEL_BITS
            to_split_df = buckets_df.filter(
                F.col("splits") & (F.col("local_depth") == end_depth)
            )
            if to_split_df.isEmpty():
                break
            prefixes_df = broadcast_if_small(to_split_df.select("prefix"))
            matches_prefix = _hash_prefix("hash", F.lit(end_depth)) == F.col("prefix")
            pending_df = checkpoint(
                pending_df.join(prefixes_df, matches_prefix, "left_semi")
            )
        return materialize(reduce(DataFrame.unionByName, leaf_dfs))


def assign_shards(
    df: DataFrame, config: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Add each row's `shard`, the shard's `local_depth` and the row's payload size, `n_bytes`.

    A shard's name is `b` followed by its prefix bits. Null payloads count as zero bytes, null is a
    valid key, and duplicate rows are retained. If the rows for one key exceed the limit, they go
    to overflow shards with suffixed names. A shard therefore exceeds the limit only if it holds a
    single row, since rows are never split. The new columns overwrite any with the same name. Empty
    input produces empty output.
    """
    directory_df = build_directory(df, config)
    is_overflowing = (F.col("n_bytes") > config.max_bytes) & (F.col("n_rows") > 1)
    entry = F.struct("local_depth", is_overflowing.alias("overflowing"))
    passthrough_cols = [
        named(name) for name in df.columns if name.lower() not in _SHARD_COLUMNS
    ]
    sharded_df = _join_directory(
        df.select(F.struct(*passthrough_cols).alias("row"), *config.measures()),
        directory_df.withColumn("entry", entry),
    )
    prefix_bits = F.left(
        F.lpad(F.bin("hash"), HASH_BITS, "0"), F.col("entry.local_depth")
    )
    sharded_df = sharded_df.withColumn("shard", F.concat(F.lit("b"), prefix_bits))
    if not directory_df.filter(is_overflowing).isEmpty():
        overflow_df = _assign_overflow_shards(
            sharded_df.filter("entry.overflowing"), config.max_bytes
        )
        sharded_df = sharded_df.filter(~F.col("entry.overflowing")).unionByName(
            overflow_df
        )
    return sharded_df.select("row.*", "shard", "entry.local_depth", "n_bytes")


def write_shards(
    df: DataFrame, output_dir: str, config: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Assign shards, write one Parquet file per shard to a new directory, and read them back."""
    sharded_df = assign_shards(df, config)
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned_df = sharded_df.repartitionById(
        num_partitions, _assign_write_partition(num_partitions)
    )
    partitioned_df.write.partitionBy("shard").parquet(output_dir, compression="zstd")
    return df.sparkSession.read.schema(sharded_df.schema).parquet(output_dir)


def _assign_write_partition(num_partitions: int) -> Column:
    """Map shards to partitions by hash range. Ranges are evenly spread, which avoids collisions."""
    prefix_bits = F.substr("shard", F.lit(2), "local_depth")
    range_start = F.conv(F.concat(F.lit("0"), prefix_bits), 2, 10).cast(
        "double"
    ) / F.pow(2.0, "local_depth")
    overflow_salt = F.when(F.col("shard").contains("-"), F.hash("shard")).otherwise(0)
    return F.pmod(
        F.floor(range_start * num_partitions) + overflow_salt, F.lit(num_partitions)
    ).cast("int")


def _hash_prefix(hash_col: str, depth: Column) -> Column:
    return F.call_function("shiftright", F.col(hash_col), HASH_BITS - depth)


def _build_level_buckets(
    pending_df: DataFrame, start_depth: int, max_bytes: int
) -> DataFrame:
    """Build buckets for the `LEVEL_BITS` bits after `start_depth`, each with a `splits` flag."""
    prefix_stats_df = pending_df.groupBy(
        _hash_prefix("hash", F.lit(start_depth + LEVEL_BITS))
    ).agg(
        F.count("*").alias("n_rows"),
        F.sum("n_bytes").alias("n_bytes"),
        F.min("hash").alias("lowest"),
        F.max("hash").alias("highest"),
    )
    depth = F.col("local_depth")
    depths = F.sequence(
        F.lit(start_depth + 1 if start_depth else 0), F.lit(start_depth + LEVEL_BITS)
    )
    buckets_df = (
        prefix_stats_df.withColumn("local_depth", F.explode(depths))
        .groupBy(depth, _hash_prefix("lowest", depth).alias("prefix"))
        .agg(
            *[F.sum(name).alias(name) for name in ("n_rows", "n_bytes")],
            F.min("lowest").alias("lowest"),
            F.max("highest").alias("highest"),
        )
    )

    def should_split(n_bytes: Column, min_hash: Column, max_hash: Column) -> Column:
        return (n_bytes > max_bytes) & (min_hash < max_hash)

    sibling_window = Window.partitionBy(depth, F.shiftright("prefix", 1))
    parent_stats = [
        agg.over(sibling_window)
        for agg in (F.sum("n_bytes"), F.min("lowest"), F.max("highest"))
    ]
    bucket_stats = map(F.col, ("n_bytes", "lowest", "highest"))
    return (
        buckets_df.withColumns(
            {
                "arises": (depth == 0) | should_split(*parent_stats),
                "splits": should_split(*bucket_stats),
            }
        )
        .filter("arises")
        .select("local_depth", "prefix", "n_rows", "n_bytes", "splits")
    )


def _join_directory(df: DataFrame, directory_df: DataFrame) -> DataFrame:
    """Join each row to its bucket's directory `entry`.

    Slots are indexed by as many bits as the deepest bucket needs, so a shallower bucket spans
    several. Each level has its own slots, so one deep bucket does not inflate the whole directory.
    """
    level = F.greatest(F.ceil(F.col("local_depth") / LEVEL_BITS), F.lit(1))
    df = df.withColumn("entry", F.lit(None).cast(directory_df.schema["entry"].dataType))
    for level_number, global_depth in (
        directory_df.groupBy(level).agg(F.max("local_depth")).collect()
    ):
        span = F.call_function(
            "shiftleft", F.lit(1), global_depth - F.col("local_depth")
        )
        slot = F.explode(
            F.sequence(F.col("prefix") * span, (F.col("prefix") + 1) * span - 1)
        )
        slots_df = directory_df.filter(level == level_number).select(
            slot.alias("slot"), F.col("entry").alias("found")
        )
        matches_slot = _hash_prefix("hash", F.lit(global_depth)) == F.col("slot")
        df = df.join(broadcast_if_small(slots_df), matches_slot, "left")
        df = df.withColumn("entry", F.coalesce("entry", "found")).drop("slot", "found")
    return df


def _assign_overflow_shards(df: DataFrame, max_bytes: int) -> DataFrame:
    """Assign overflow shards per input partition to avoid shuffling a hot key to a single task.

    Rows are binned by their cumulative start offset. Each bin is three quarters of the limit, which
    leaves headroom for its last row. A row larger than the headroom gets its own bin. Rows are
    ordered deterministically by content, so a retried task produces the same shards.
    """
    headroom = max_bytes // 4
    row_bytes = F.col("n_bytes")
    bin_bytes = max(max_bytes - headroom, 1)
    allocated_bytes = F.when(row_bytes > headroom, bin_bytes).otherwise(row_bytes)
    cumulative_window = (
        Window.partitionBy("hash", "origin")
        .orderBy(row_bytes.desc(), F.xxhash64(F.to_json("row")))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    bin_index = F.floor(
        (F.sum(allocated_bytes).over(cumulative_window) - allocated_bytes) / bin_bytes
    )
    return (
        df.withColumn("origin", F.spark_partition_id())
        .withColumn("shard", F.concat_ws("-", "shard", "origin", bin_index))
        .drop("origin")
    )
