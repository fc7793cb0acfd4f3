"""From raw documents to token ids: filter, deduplicate, decontaminate, redact and encode.

Each stage takes a SparkSession, the previous stage's output and the input table directory.
All stages except the last preserve their input columns. See each stage's operator for how it
handles nulls, duplicate rows and empty tables.

    python corpus_pipeline.py TABLES OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.llm.decontamination import drop_contaminated
from tallymill.llm.near_duplicates import drop_near_duplicates
from tallymill.llm.quality import drop_low_quality
from tallymill.llm.queries import (
    QUALITY_THRESHOLD,
    fit_corpus_quality_model,
    tokenise_documents,
)
from tallymill.llm.secret_scan import PLACEHOLDER, redact_secrets
from tallymill.llm.tables import read_corpus
from tallymill.session import create_job_session
from tallymill.sources.folders import materialize, scratch_space


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled data in `sf_dir`."""
    return drop_low_quality(
        docs, fit_corpus_quality_model(spark, sf_dir), QUALITY_THRESHOLD
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the lowest id in each group."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in `sf_dir`."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute `n_chars` for the affected documents."""
    redacted_df = redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    redacted_length = F.when(F.col("text").contains(PLACEHOLDER), F.length("text"))
    return redacted_df.withColumn("n_chars", F.coalesce(redacted_length, "n_chars"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, token count, and digests of the ids and decoded text."""
    return tokenise_documents(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("secret_scan", redact),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet."""
    docs = read_corpus(spark, sf_dir, "documents")
    *preprocessing_stages, (_, final_stage) = STAGES
    with scratch_space(spark) as checkpoint:
        for _, stage in preprocessing_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    args = parser.parse_args()
    run(create_job_session("corpus pipeline"), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
