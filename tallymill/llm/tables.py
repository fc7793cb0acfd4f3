"""Corpus table reader and the column and join helpers shared by operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.session import set_default_conf, enable_skew_join_optimization

# Assumes rows of a few numeric columns, so tens of megabytes in total.
MAX_BROADCAST_ROWS = 1_000_000

# Batches sent to Python have several off-heap copies, so Spark's 64 MB default is expensive.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def read_corpus(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read `<corpus_dir>/<name>.parquet`, enabling skew join handling and small Arrow batches."""
    enable_skew_join_optimization(spark)
    set_default_conf(spark, _SMALL_BATCH_CONF)
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def sanitise_text(name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(name).cast("string")), F.lit(""))


def named(name: str) -> Column:
    """Return the column with this exact name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized DataFrame if it is within the row limit."""
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def semi_join_keys(df: DataFrame, keys_df: DataFrame, name: str) -> DataFrame:
    """Return rows with a null-safe match on column `name` in the materialized `keys_df`."""
    return _null_safe_join(df, keys_df, name, "left_semi")


def anti_join_keys(df: DataFrame, keys_df: DataFrame, name: str) -> DataFrame:
    """Return rows with no match in `keys_df`, the complement of `semi_join_keys`."""
    return _null_safe_join(df, keys_df, name, "left_anti")


def _null_safe_join(
    df: DataFrame, keys_df: DataFrame, name: str, how: str
) -> DataFrame:
    lookup_df = broadcast_if_small(keys_df.select(F.col(name).alias("key")))
    return df.join(lookup_df, df[name].eqNullSafe(lookup_df["key"]), how)
