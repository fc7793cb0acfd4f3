"""Count tokens per document in flat, unindexed token files.

Each file contains only fixed-width token ids, with a separator id after each document. Tasks scan
file blocks for separators. A prefix scan over one summary row per block then gives each block the
number of preceding documents and the end offset of the last one.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymill.sources.folders import materialize, ship_library

_SEPARATOR_SCHEMA = (
    "file string, block bigint, file_tokens bigint, separators array<bigint>"
)


@dataclass(frozen=True)
class TokenFormat:
    """Token file layout: document separator id, NumPy dtype of the ids, and tokens per block."""

    separator: int
    dtype: str = "<u2"
    block_tokens: int = 4 << 20

    @property
    def id_bytes(self) -> int:
        return np.dtype(self.dtype).itemsize

    @property
    def block_bytes(self) -> int:
        return self.block_tokens * self.id_bytes


def count_tokens(spark: SparkSession, path: str, layout: TokenFormat) -> DataFrame:
    """Return one row per document in the token files at `path` (a file, directory or glob).

    The columns are `file`, `doc_index` (zero-based per file), `first_token` (offset in the file),
    `n_tokens` (excluding the separator) and `terminated`. A document may span multiple blocks but
    not multiple files. Consecutive separators produce empty documents. Ids after the last separator
    form an unterminated document, and a truncated final id is ignored. Empty files and directories
    produce no rows.

    If Arrow can open the filesystem, each task reads only its own blocks. Otherwise Spark reads
    each file in full, which requires files under 2 GB.
    """
    ship_library(spark)
    files = (
        spark.read.format("binaryFile")
        .load(path)
        .filter(F.col("length") >= layout.id_bytes)
    )
    blocks_df = materialize(_find_separators(_split_into_blocks(files, layout), layout))
    separators = F.col("separators")
    end = F.col("end")

    is_last_block = (F.col("block") + 1) * layout.block_tokens >= F.col("file_tokens")
    is_terminated = F.array_contains(separators, F.col("file_tokens") - 1)
    ends_with_eof = F.when(
        is_last_block & ~is_terminated, F.array_append(separators, F.col("file_tokens"))
    )
    blocks_df = blocks_df.withColumn("ends", F.coalesce(ends_with_eof, separators))

    previous_end = F.coalesce(F.get("ends", F.col("place") - 1), F.col("end_before"))
    return (
        blocks_df.join(_compute_block_offsets(blocks_df), ["file", "block"])
        .select("*", F.posexplode("ends").alias("place", "end"))
        .select(
            "file",
            (F.col("documents_before") + F.col("place")).alias("doc_index"),
            (previous_end + 1).alias("first_token"),
            (end - previous_end - 1).alias("n_tokens"),
            (end < F.col("file_tokens")).alias("terminated"),
        )
    )


def arrow_location(path: str) -> tuple[FileSystem, str]:
    """Resolve an unescaped URI, as reported by Spark, to an Arrow filesystem and path."""
    return FileSystem.from_uri(quote(path, safe=":/@").replace("s3a://", "s3://", 1))


def _split_into_blocks(files: DataFrame, layout: TokenFormat) -> DataFrame:
    """Return one row per block, with null `content` if the task should read the block itself."""
    block = F.col("block")
    num_tokens = F.floor(F.col("length") / layout.id_bytes)
    block_indices = F.sequence(
        F.lit(0), F.floor((num_tokens - 1) / layout.block_tokens)
    )
    blocks_df = files.withColumn("block", F.explode(block_indices))
    metadata_cols = [
        F.col("path").alias("file"),
        block,
        num_tokens.alias("file_tokens"),
    ]
    first_file = files.select("path").first()
    if first_file and _can_open_with_arrow(first_file.path):
        num_partitions = int(
            files.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        metadata_df = blocks_df.select(
            *metadata_cols, F.lit(None).cast("binary").alias("content")
        )
        return metadata_df.repartition(num_partitions, "file", "block")
    content = F.substr(
        "content", block * layout.block_bytes + 1, F.lit(layout.block_bytes)
    )
    return blocks_df.select(*metadata_cols, content.alias("content"))


def _can_open_with_arrow(uri: str) -> bool:
    """Try a read, since Arrow may support a filesystem but lack Spark's endpoint or credentials."""
    try:
        _read_byte_range(uri, 0, 1)
    except (pa.ArrowException, OSError):
        return False
    return True


def _find_separators(blocks_df: DataFrame, layout: TokenFormat) -> DataFrame:
    """Find each block's `separators`, as token offsets from the start of the file."""

    def scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index in range(len(batch)):
                row = batch.slice(row_index, 1)
                uri, block, _, content = (column[0].as_py() for column in row.columns)
                if content is None:
                    content = _read_byte_range(
                        uri, block * layout.block_bytes, layout.block_bytes
                    )
                ids = np.frombuffer(
                    content, layout.dtype, len(content) // layout.id_bytes
                )
                offsets = (
                    np.flatnonzero(ids == layout.separator)
                    + block * layout.block_tokens
                )
                yield row.drop_columns("content").append_column(
                    "separators", pa.array([offsets])
                )

    return blocks_df.mapInArrow(scan_blocks, _SEPARATOR_SCHEMA)


def _read_byte_range(uri: str, offset: int, size: int) -> bytes:
    filesystem, path = arrow_location(uri)
    with filesystem.open_input_file(path) as input_file:
        return input_file.read_at(size, offset)


def _compute_block_offsets(blocks_df: DataFrame) -> DataFrame:
    """Return the count and last end offset of the documents preceding each block in its file."""
    preceding_window = (
        Window.partitionBy("file")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    summary_df = blocks_df.select(
        "file",
        "block",
        F.size("ends").alias("documents"),
        F.array_max("ends").alias("last_end"),
    )
    return summary_df.select(
        "file",
        "block",
        F.coalesce(F.sum("documents").over(preceding_window), F.lit(0)).alias(
            "documents_before"
        ),
        F.coalesce(F.max("last_end").over(preceding_window), F.lit(-1)).alias(
            "end_before"
        ),
    )
