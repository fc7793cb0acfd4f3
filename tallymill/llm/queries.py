"""Queries that run the corpus operators on a directory of Parquet tables.

The tables are `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality),
`benchmark` (item_id, text), `embeddings` (vec_id, embedding) and `pages` (page_id, url, html). Long
outputs are reported as SHA-256 digests so that runs can be compared.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.llm.decontamination import flag_contaminated
from tallymill.llm.main_text import extract_main_text
from tallymill.llm.near_duplicates import find_duplicate_groups
from tallymill.llm.quality import QualityModel, score_quality, train_quality_model
from tallymill.llm.secret_scan import scan_secrets
from tallymill.llm.sharding import write_shards
from tallymill.llm.tables import read_corpus
from tallymill.llm.tokenising import encode_and_decode
from tallymill.llm.top_k import quantise, top_inner_products
from tallymill.sources.folders import resolve_output_folder

QUALITY_THRESHOLD = 0.3
TOKENIZER_NAME = "word_bpe_49k.json"

# Secret kinds detected by format alone, without checksum validation.
BASE_SECRETS = ("assign", "access", "hex")


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item, verbatim or re-parameterised."""
    docs, benchmark = (
        read_corpus(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, benchmark)


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every 20th embedding.

    Embeddings are first quantised in steps of 1/64.
    """
    vectors = read_corpus(spark, sf_dir, "embeddings").select(
        "vec_id", quantise(F.col("embedding"), 64).alias("vector")
    )
    return top_inner_products(vectors.filter(F.col("vec_id") % 20 == 0), vectors, k=20)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document and flag the 20% that are held out from training."""
    scores = score_quality(
        read_corpus(spark, sf_dir, "documents"), fit_corpus_quality_model(spark, sf_dir)
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    return scores.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def document_shards(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents to shards of at most 64 MiB of text and return the shard assignments."""
    shard_dir = resolve_output_folder(spark, output_dir, "document_shards")
    shards = write_shards(read_corpus(spark, sf_dir, "documents"), shard_dir)
    return shards.select("doc_id", "shard", "local_depth", "n_bytes")


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents by 5-word shingle Jaccard similarity >= 0.75 and mark one per group kept."""
    return find_duplicate_groups(read_corpus(spark, sf_dir, "documents")).drop("n_rows")


def page_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the main content of each page as plain text, with its character count."""
    texts = extract_main_text(
        read_corpus(spark, sf_dir, "pages"), keep=["page_id", "url"]
    )
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count and list the secrets in every document, each formatted as `kind:start:end`.

    Spans cover the full match, so an assignment's span starts at its keyword.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(
            secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(spans, ",")

    return scan_secrets(
        read_corpus(spark, sf_dir, "documents"), whole_matches=True
    ).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in BASE_SECRETS
        ],
        F.sha2(format_spans(filter_by_kind(*BASE_SECRETS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def document_tokens(
    spark: SparkSession, sf_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of both outputs."""
    return tokenise_documents(
        read_corpus(spark, sf_dir, "documents"), tokenizer_file
    ).drop("token_ids")


def fit_corpus_quality_model(spark: SparkSession, sf_dir: str) -> QualityModel:
    """Fit the quality model on the training split, with the log2 `n_chars` bucket as metadata."""
    train_labels = read_corpus(spark, sf_dir, "labels").filter(~_is_held_out())
    size_bucket = F.floor(F.log2("n_chars"))
    return train_quality_model(
        read_corpus(spark, sf_dir, "documents"), train_labels, [size_bucket]
    )


def tokenise_documents(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Return each document's `token_ids`, token count, and digests of the ids and decoded text.

    Defaults to the word-level tokenizer in the directory given by $TOKENIZER_DIR.
    """
    tokenizer_path = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    ids = F.col("token_ids")
    return encode_and_decode(docs, tokenizer_path).select(
        "doc_id",
        F.size(ids).cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(ids.cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        ids,
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
