"""The value-band job: read CSV files, export the feature table, then train and compare models."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.operators.metrics import class_scores, confusion_matrix, weighted_scores
from tallymill.operators.projection import union_with_label
from tallymill.operators.split import split_counts
from tallymill.plans.housing.examples import MAX_TRAINING_ROWS, Examples
from tallymill.plans.housing.features import BAND, build_feature_table
from tallymill.plans.housing.models import TRAINERS, Trainer, predict_held_out
from tallymill.plans.housing.reports import band_distribution
from tallymill.session import run_concurrently
from tallymill.sources.folders import Store, materialize, scratch_space
from tallymill.sources.schemas import BLOCK_GROUP_CELLS, BLOCK_GROUPS
from tallymill.sources.sinks import write_csv
from tallymill.sources.tables import create_small_dataframe
from tallymill.sources.text_files import read_csv

_DUPLICATES_PER_TASK = 100_000
_ROW_COUNT_SCHEMA = """
    model string, input_rows bigint, clean_rows bigint, train_rows bigint, test_rows bigint
"""


def read_block_groups(
    spark: SparkSession,
    source: str,
    multiline: bool = False,
    store: Store = materialize,
) -> DataFrame:
    """Read and materialize block groups from CSV files, which must have all ten data columns.

    A record without a `block_id` gets a surrogate key hashed from its values and its index among
    duplicate records, so the id is unique and independent of row order.
    """
    data_columns = BLOCK_GROUP_CELLS.names
    blocks = store(
        read_csv(spark, source, BLOCK_GROUPS, multiline, required=data_columns)
    )
    blocks_without_id = blocks.filter(F.col("block_id").isNull())
    if blocks_without_id.isEmpty():
        return blocks
    chunk_start = F.col("first")
    duplicate_count = F.col("count")
    with_generated_ids = (
        blocks_without_id.groupBy(*data_columns)
        .count()
        .withColumn(
            "first",
            F.explode(
                F.sequence(F.lit(1), duplicate_count, F.lit(_DUPLICATES_PER_TASK))
            ),
        )
        .repartition(*data_columns, chunk_start)
        .withColumn(
            "last", F.least(chunk_start + _DUPLICATES_PER_TASK - 1, duplicate_count)
        )
        .withColumn("copy", F.explode(F.sequence(chunk_start, "last")))
        .select(
            F.xxhash64(F.to_json(F.struct(*data_columns)), "copy").alias("block_id"),
            *data_columns,
        )
    )
    return store(blocks.dropna(subset="block_id").unionByName(with_generated_ids))


def predict_value_bands(
    spark: SparkSession,
    source: str,
    output: str,
    files: int | None = None,
    multiline: bool = False,
    max_rows: int = MAX_TRAINING_ROWS,
    trainers: Mapping[str, Trainer] = TRAINERS,
) -> DataFrame:
    """Train and evaluate house value band classifiers on block-group CSV files.

    Writes CSV under `output`: the `features`, the `bands` of all rows and of the training rows,
    each model's `confusion` matrix on the test rows, and their `metrics`, which it returns. Both
    models are trained on the same rows, capped at `max_rows`.
    """
    with scratch_space(spark) as store:
        blocks = read_block_groups(spark, source, multiline, store)
        features = build_feature_table(blocks)
        write_csv(features, f"{output}/features", files)

        examples = Examples.of(features, max_rows)
        distributions = {
            "all": band_distribution(features),
            "train": band_distribution(examples.train),
        }
        write_csv(
            union_with_label(distributions, "rows"),
            f"{output}/bands",
            files=1,
            order=["rows", BAND],
        )

        confusion = store(_build_confusion_matrix(spark, examples, trainers))
        write_csv(confusion, f"{output}/confusion", files=1, order=confusion.columns)

        split_sizes = examples.train.union(examples.test).agg(*split_counts()).first()
        row_counts = (blocks.count(), sum(split_sizes), *split_sizes)
        models = create_small_dataframe(
            spark, [(model, *row_counts) for model in trainers], _ROW_COUNT_SCHEMA
        )
        metrics = models.join(_compute_overall_scores(confusion), "model", "left")
        metrics = materialize(metrics.fillna(0, ["scored_rows", "correct_rows"]))
    write_csv(metrics, f"{output}/metrics", files=1, order=["model"])
    return metrics


def _build_confusion_matrix(
    spark: SparkSession, examples: Examples, trainers: Mapping[str, Trainer]
) -> DataFrame:
    predictions = run_concurrently(
        spark, lambda t: predict_held_out(examples, t), trainers.values()
    )
    scored = union_with_label(dict(zip(trainers, predictions)), "model").dropna(
        subset="predicted_band"
    )
    return confusion_matrix(scored, BAND, "predicted_band", ["model"])


def _compute_overall_scores(confusion: DataFrame) -> DataFrame:
    band_scores = class_scores(confusion, BAND, "predicted_band", ["model"])
    return weighted_scores(band_scores, ["model"]).select(
        "model",
        F.col("true_rows").alias("scored_rows"),
        "correct_rows",
        (F.col("correct_rows") / F.col("true_rows")).alias("accuracy"),
        F.col("f1_score").alias("f1"),
        F.col("precision_score").alias("weighted_precision"),
        F.col("recall_score").alias("weighted_recall"),
    )
