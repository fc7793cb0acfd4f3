"""Tests for separator-based token counting against a sequential scan of each file."""

import numpy as np
import pytest
from pyarrow.fs import LocalFileSystem

from tallymill.llm import token_counts
from tallymill.llm.token_counts import TokenFormat, count_tokens

EOS_TOKEN_ID = 258
# Adjacent IDs 513 and 257 contain the separator's two bytes, but not aligned to a token boundary.
FILES = {
    "closed.bin": [
        513,
        257,
        3,
        EOS_TOKEN_ID,
        EOS_TOKEN_ID,
        EOS_TOKEN_ID,
        *range(40),
        EOS_TOKEN_ID,
    ],
    "open end %20.bin": [EOS_TOKEN_ID, 1, 2, 3, 4, 5, 6, EOS_TOKEN_ID, 7, 8, 9],
    "no separator.bin": list(range(16)),
    "copy.bin": list(range(16)),
    "only.bin": [EOS_TOKEN_ID],
    "empty.bin": [],
    "random.bin": np.random.default_rng(0).integers(250, 262, 600).tolist(),
}


def reference_token_counts(name, ids):
    rows, start = [], 0
    for offset, token in enumerate(ids):
        if token == EOS_TOKEN_ID:
            rows.append((name, len(rows), start, offset - start, True))
            start = offset + 1
    return rows + [(name, len(rows), start, len(ids) - start, False)] * (
        start < len(ids)
    )


def write(output_dir, dtype):
    for name, ids in FILES.items():
        (output_dir / name).write_bytes(
            np.array(ids, dtype).tobytes() + b"\x02" * (len(ids) % 2)
        )
    return sorted(
        row for name, ids in FILES.items() for row in reference_token_counts(name, ids)
    )


def collect_token_counts(spark, path, token_format):
    rows = count_tokens(spark, str(path), token_format).collect()
    return sorted((row.file.rpartition("/")[2], *row[1:]) for row in rows)


@pytest.mark.parametrize(
    "dtype, block_tokens", [("<u2", 1), ("<u2", 8), (">u4", 7), ("<u2", 9999)]
)
def test_counts_tokens_across_block_boundaries(
    spark, tmp_path, many_tasks, dtype, block_tokens
):
    expected = write(tmp_path, dtype)
    assert (
        collect_token_counts(
            spark, tmp_path, TokenFormat(EOS_TOKEN_ID, dtype, block_tokens)
        )
        == expected
    )


def test_reads_filesystem_supported_only_by_spark(spark, tmp_path, configure):
    expected = write(tmp_path, "<u2")
    configure({"fs.viewfs.mounttable.tokens.link./in": tmp_path.as_uri()})
    assert (
        collect_token_counts(
            spark, "viewfs://tokens/in", TokenFormat(EOS_TOKEN_ID, block_tokens=8)
        )
        == expected
    )


def test_falls_back_to_spark_when_arrow_read_fails(
    spark, tmp_path, configure, monkeypatch
):
    expected = write(tmp_path, "<u2")
    configure({"fs.viewfs.mounttable.guarded.link./in": tmp_path.as_uri()})
    unreadable_location = LocalFileSystem(), f"{tmp_path}/absent"
    monkeypatch.setattr(
        token_counts, "arrow_location", lambda path: unreadable_location
    )
    assert (
        collect_token_counts(
            spark, "viewfs://guarded/in", TokenFormat(EOS_TOKEN_ID, block_tokens=8)
        )
        == expected
    )


def test_empty_directory_returns_no_rows(spark, tmp_path):
    assert collect_token_counts(spark, tmp_path, TokenFormat(EOS_TOKEN_ID)) == []
