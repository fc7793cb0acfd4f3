"""Prepare training data for Spark ML estimators."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.sources.folders import get_checkpoint_folder

# Spark ML's default `maxBins`, the maximum number of bins per feature in a tree.
TREE_BINS = 32

_MAX_ROWS_PER_TASK = 1_000_000


def as_nominal(column: Column, name: str, num_values: int) -> Column:
    """Mark a column as nominal with `num_values` categories, whether or not all of them occur."""
    attribute = {"type": "nominal", "name": name, "num_vals": num_values}
    return column.cast("double").alias(name, metadata={"ml_attr": attribute})


def task_count(row_count: int, fewest: int) -> int:
    """Return the number of tasks to use for training.

    Tree estimators sample per partition, so this must not depend on the cluster. Each task adds its
    own statistics to every pass, so the count exceeds `fewest` only when memory requires it.
    """
    return max(fewest, math.ceil(row_count / _MAX_ROWS_PER_TASK))


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample at most `max_rows` rows by a key hash that is independent of the train/test split."""
    return df.orderBy(F.xxhash64(F.lit("sample"), key), key).limit(max_rows)


def prepare_training_data(
    df: DataFrame, key_cols: Sequence[str], num_partitions: int
) -> DataFrame:
    """Repartition and sort rows by key, and checkpoint them in the shared folder.

    Tree estimators sample by row position, so a reproducible model needs a deterministic layout as
    well as a seed. An estimator caches what it needs and rebuilds it from the checkpoint when an
    executor is lost. Checkpointing also truncates the lineage sent with every task of every pass.
    """
    get_checkpoint_folder(df.sparkSession)
    return (
        df.repartition(num_partitions, *key_cols)
        .sortWithinPartitions(*key_cols)
        .checkpoint()
    )


def argmax(scores: Column) -> Column:
    """Return the 0-based index of an array's highest score, taking the first on ties."""
    return (F.array_position(scores, F.array_max(scores)) - 1).cast("int")
