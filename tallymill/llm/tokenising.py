"""Encode documents to token ids and decode them using a byte-level BPE tokenizer file.

`WordSplitter` splits the text into words, and `PrefixEncoder` encodes the words as ids. The file is
read once and broadcast, so executors do not need a local copy. No shuffle is required.
"""

import json
import re
from array import array
from collections.abc import Callable, Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallymill.llm.batches import map_arrow_batches, build_list_array
from tallymill.llm.prefix_bpe import PrefixEncoder
from tallymill.llm.tables import sanitise_text
from tallymill.llm.word_splitting import WordSplitter, to_byte_symbols

MAX_FILE_BYTES = 64 << 20

_MAX_CACHE_ENTRIES = 320_000
_MAX_CACHE_KEY_LENGTH = 64
_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def encode_texts(
    docs_df: DataFrame, tokenizer_file: str, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Encode each row's `text`, returning the `keep` columns and `token_ids`.

    No tokens are added, and there is no padding or truncation. Special tokens that appear in the
    text map to their own ids. Null and empty texts produce empty lists, and duplicate rows are
    retained. A `keep` column named `token_ids` is overwritten. Empty input produces empty output.
    """
    definition = _broadcast_tokenizer(docs_df, tokenizer_file)

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        return [_load_codec(definition.value).encode(texts)]

    return map_arrow_batches(
        docs_df, keep, [sanitise_text()], encode_batch, "token_ids array<int>"
    )


def decode_ids(
    df: DataFrame, tokenizer_file: str, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode each row's `token_ids`, returning the `keep` columns and the `decoded` text.

    Special tokens are included in the text. If the file defines no decoder, tokens are joined with
    spaces. Null and unknown ids are skipped, and a null or empty list decodes to an empty string.
    A `keep` column named `decoded` is overwritten. Empty input produces empty output.
    """
    definition = _broadcast_tokenizer(df, tokenizer_file)

    def decode_batch(id_lists: pa.Array) -> list[Sequence[str]]:
        return [_load_codec(definition.value).decode(id_lists)]

    return map_arrow_batches(
        df,
        keep,
        [F.col("token_ids").cast("array<int>")],
        decode_batch,
        "decoded string",
    )


def encode_and_decode(
    docs_df: DataFrame, tokenizer_file: str, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the columns of `encode_texts` then `decode_ids`, using one Python worker per task."""
    definition = _broadcast_tokenizer(docs_df, tokenizer_file)

    def round_trip_batch(texts: pa.Array) -> list[Sequence]:
        codec = _load_codec(definition.value)
        return [ids := codec.encode(texts), codec.decode(ids)]

    return map_arrow_batches(
        docs_df,
        keep,
        [sanitise_text()],
        round_trip_batch,
        "token_ids array<int>, decoded string",
    )


class _BoundedCache(dict):
    """Size-limited cache of a function's results for short strings.

    When full, it evicts the newest half of its entries, since frequent words tend to appear first.
    """

    def __init__(self, compute: Callable[[str], bytes]) -> None:
        self._compute = compute

    def __missing__(self, key: str) -> bytes:
        value = self._compute(key)
        if len(self) >= _MAX_CACHE_ENTRIES:
            while len(self) > _MAX_CACHE_ENTRIES // 2:
                self.popitem()
        if len(key) <= _MAX_CACHE_KEY_LENGTH:
            self[key] = value
        return value


class _Codec:
    """Convert between Arrow arrays of texts and arrays of token id lists."""

    def __init__(self, definition: str) -> None:
        tokenizer = Tokenizer.from_str(definition)
        config = json.loads(tokenizer.to_str())
        model = config["model"]
        encoder = PrefixEncoder(
            model["vocab"], model["merges"], model["end_of_word_suffix"] or ""
        )
        self._splitter = WordSplitter(tokenizer, config["pre_tokenizer"])
        self._word_ids = _BoundedCache(
            lambda word: _pack_ids(encoder.encode(to_byte_symbols(word)))
        )
        self._special_ids = {
            t["content"]: _pack_ids([t["id"]]) for t in config["added_tokens"]
        }
        special_tokens = sorted(self._special_ids, key=len, reverse=True)
        self._at_special = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )
        vocab_tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
        self._spellings = pa.array(vocab_tokens, pa.string())
        self._decoder = tokenizer.decoder

    def encode(self, texts: pa.Array) -> pa.Array:
        id_buffers = list(map(self._text_ids, texts.to_pylist()))
        ids = np.frombuffer(b"".join(id_buffers), np.int32)
        return build_list_array(
            ids, [len(buffer) // ids.itemsize for buffer in id_buffers]
        )

    def decode(self, id_lists: pa.Array) -> Sequence[str]:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        in_vocab = (ids >= 0) & (ids < len(self._spellings))
        counts = np.bincount(
            pc.list_parent_indices(id_lists).to_numpy()[in_vocab],
            minlength=len(id_lists),
        )
        token_lists = build_list_array(self._spellings.take(ids[in_vocab]), counts)
        if self._decoder is None:
            return pc.binary_join(token_lists, " ")
        return [self._decoder.decode(tokens) for tokens in token_lists.to_pylist()]

    def _text_ids(self, text: str) -> bytes:
        return b"".join(
            (
                self._special_ids[segment]
                if index % 2
                else b"".join(
                    map(self._word_ids.__getitem__, self._splitter.words(segment))
                )
            )
            for index, segment in enumerate(self._at_special.split(text))
        )


def _pack_ids(ids: list[int]) -> bytes:
    return array("i", ids).tobytes()


@lru_cache(maxsize=1)
def _load_codec(definition: str) -> _Codec:
    return _Codec(definition)


def _broadcast_tokenizer(df: DataFrame, tokenizer_file: str) -> Broadcast:
    """Broadcast a tokenizer file, raising `ValueError` if it is too large or unsupported."""
    path = Path(tokenizer_file)
    if path.stat().st_size > MAX_FILE_BYTES:
        raise ValueError(f"{path} is larger than {MAX_FILE_BYTES} bytes")
    definition = path.read_text(encoding="utf-8")
    config = json.loads(definition)
    pre_tokenizer_json = json.dumps(config["pre_tokenizer"])
    if config["model"].get("type") != "BPE" or '"ByteLevel"' not in pre_tokenizer_json:
        raise ValueError(f"{path} is not a byte-level BPE tokenizer")
    unsupported = [
        name for name in _UNSUPPORTED_MODEL_OPTIONS if config["model"].get(name)
    ]
    unsupported += [
        name
        for name in _UNSUPPORTED_TOKEN_OPTIONS
        if any(t[name] for t in config["added_tokens"])
    ]
    unsupported += ["add_prefix_space"] * (
        '"add_prefix_space": true' in pre_tokenizer_json
    )
    if unsupported:
        raise ValueError(f"{path} needs unsupported options: {', '.join(unsupported)}")
    return df.sparkSession.sparkContext.broadcast(definition)
