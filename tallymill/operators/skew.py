"""Detect hot keys that could skew a shuffle and overload a task."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The fraction of an average shuffle partition that one key may fill.
_PARTITION_SHARE = 0.25

# The minimum support that Spark's `freqItems` accepts.
_MIN_SUPPORT = 1e-4


def is_hot_key(df: DataFrame, key: str) -> Column:
    """Flag rows whose `key` may be too frequent for a single task. False for a null key.

    Flags every key that fills over a quarter of an average shuffle partition and covers over 0.01%
    of the rows. False positives are possible, so the flag should only affect how rows are
    processed, never the result. Scans `df` eagerly and collects at most 10,000 keys.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    support = max(_PARTITION_SHARE / num_partitions, _MIN_SUPPORT)
    is_not_null = F.col(key).isNotNull()
    (hot_keys,) = df.filter(is_not_null).freqItems([key], support).first()
    return is_not_null & F.col(key).isin(hot_keys)
