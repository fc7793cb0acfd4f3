"""Deterministic train/test splits and cross-validation folds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAIN, TEST = "train", "test"
TRAIN_FRACTION = 0.8
SEED = 42

_HASH_BUCKETS = 1_000_000


def split_by_key(
    df: DataFrame, key: str, train_fraction: float = TRAIN_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add `split`, assigning each row to train or test by a seeded hash of the key.

    The assignment is stable when the table is reordered, repartitioned or extended, and across
    task retries.
    """
    bucket = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(_HASH_BUCKETS))
    return df.withColumn(
        "split", F.when(bucket < train_fraction * _HASH_BUCKETS, TRAIN).otherwise(TEST)
    )


def filter_split(df: DataFrame, split_name: str) -> DataFrame:
    """Return the rows in the given split."""
    return df.filter(F.col("split") == split_name)


def split_counts() -> list[Column]:
    """Return aggregates that count the `train_rows` and the `test_rows`."""
    return [
        F.count_if(F.col("split") == name).alias(f"{name}_rows")
        for name in (TRAIN, TEST)
    ]


def assign_fold(key: str, num_folds: int, seed: int = SEED) -> Column:
    """Hash the key to a 0-based fold number that is independent of the train/test split."""
    return F.pmod(F.xxhash64(F.lit("fold"), F.lit(seed), key), F.lit(num_folds))
