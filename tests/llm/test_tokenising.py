"""Tests for encoding and decoding against the `tokenizers` library, which applies BPE merges pairwise."""

import hashlib
import json
import os
import random
from itertools import product
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import BPE

from tallymill.llm.prefix_bpe import PrefixEncoder
from tallymill.llm.queries import TOKENIZER_NAME, document_tokens
from tallymill.llm.tokenising import decode_ids, encode_texts
from tallymill.sources.tables import create_small_dataframe
from tests.llm.corpus import (
    create_documents_df,
    get_executed_plan,
    generate_prose,
    read_table_rows,
)

TEXT_FRAGMENTS = [
    *" \n\t\x1c\x85\xa0\0'.!1aAsΣİß語😀",
    "  ",
    "'ll",
    "</w>",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]
TEXT_FRAGMENTS += [
    "<|startoftext|>",
    "the",
    "ing",
    *map(chr, (0x301, 0x2000, 0x200B, 0x3000, 0x212B)),
]


def tokenizer_file(name=TOKENIZER_NAME):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_encode_decode(tokenizer, text):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, tokenizer.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("name", [TOKENIZER_NAME, "byte_bpe_50k.json"])
def test_edge_case_texts_match_reference_tokenizer(spark, name):
    rng = random.Random(0)
    tokenizer_path = tokenizer_file(name)
    texts = [
        None,
        "",
        " ",
        "same",
        "same",
        "a" * 50_001,
        "!?" * 9_000,
        generate_prose(1, 50_000),
    ]
    texts += ["".join(rng.choices(TEXT_FRAGMENTS, k=30)) for _ in range(500)]
    texts += [
        "".join(map(chr, rng.sample(range(upper_bound), 40)))
        for upper_bound in (128, 600, 0xD000) * 100
    ]
    docs = create_documents_df(spark, [(None, text) for text in texts]).withColumn(
        "token_ids", F.lit(0)
    )
    encoded_df = encode_texts(docs, tokenizer_path, keep=["doc_id", "token_ids"])
    decoded_df = decode_ids(encoded_df, tokenizer_path, keep=["token_ids"])
    assert "Exchange" not in get_executed_plan(decoded_df)
    tokenizer = Tokenizer.from_file(tokenizer_path)
    assert decoded_df.collect() == [
        reference_encode_decode(tokenizer, text) for text in texts
    ]


@pytest.mark.parametrize("seed", range(20))
def test_prefix_encoder_matches_reference_bpe_on_random_merge_tables(seed):
    rng = random.Random(seed)
    word_suffix = "</w>" * (seed % 2)
    tokens = list(dict.fromkeys(["a", "b", "a" + word_suffix, "b" + word_suffix]))
    merges = []
    while len(merges) < 25:
        left = rng.choice([t for t in tokens if ">" not in t])
        right = rng.choice(tokens)
        if left + right not in tokens and len((left + right).removesuffix("</w>")) < 7:
            merges.append((left, right))
            tokens.append(left + right)
    vocab = {token: token_id for token_id, token in enumerate(tokens)}
    encoder = PrefixEncoder(vocab, merges, word_suffix)
    reference_bpe = BPE(vocab, merges, end_of_word_suffix=word_suffix)
    for word in (
        "".join(letters) for n in range(1, 10) for letters in product("ab", repeat=n)
    ):
        assert encoder.encode(word) == [
            token.id for token in reference_bpe.tokenize(word)
        ]


def test_decoding_skips_null_and_unknown_ids(spark):
    ids_df = create_small_dataframe(
        spark, [(None,), ([],), ([None, -1, 320, 10**6],)], "token_ids array<bigint>"
    )
    assert decode_ids(ids_df, tokenizer_file(), keep=[]).collect() == [
        ("",),
        ("",),
        ("a</w>",),
    ]


def test_empty_input_returns_no_rows(spark):
    encoded_df = encode_texts(create_documents_df(spark, []), tokenizer_file())
    assert decode_ids(encoded_df, tokenizer_file()).collect() == []


def test_unsupported_option_raises_error_with_option_name(spark, tmp_path):
    config = json.loads(Path(tokenizer_file()).read_text(encoding="utf-8"))
    config["model"]["dropout"] = 0.1
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="dropout"):
        encode_texts(create_documents_df(spark, []), str(tmp_path / "other.json"))


def test_query_digests_match_reference_tokenizer(spark, larger_sample):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    expected = []
    for doc in read_table_rows(larger_sample, "documents"):
        ids, decoded = reference_encode_decode(tokenizer, doc["text"])
        texts = " ".join(map(str, ids)), decoded
        digests = [hashlib.sha256(text.encode()).hexdigest() for text in texts]
        expected.append((doc["doc_id"], len(ids), *digests))
    assert sorted(document_tokens(spark, larger_sample).collect()) == sorted(expected)
