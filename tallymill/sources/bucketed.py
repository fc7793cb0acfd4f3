"""Read and write Parquet folders that are hash-bucketed by key.

Spark can join bucketed data on its key without a shuffle, but only reads the bucket spec from the
catalog. Each call therefore registers the folder as an external table and drops it before returning.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallymill.sources.folders import qualify_path
from tallymill.sources.sinks import overwrite_writer


def write_bucketed(
    df: DataFrame, folder: str, key: Sequence[str], num_buckets: int
) -> None:
    """Write one sorted file per bucket, followed by a `_SUCCESS` marker."""
    writer = (
        overwrite_writer(df.repartition(num_buckets, *key))
        .bucketBy(num_buckets, *key)
        .sortBy(*key)
    )
    with _temporary_table(df.sparkSession) as table_name:
        writer.saveAsTable(
            table_name, format="parquet", path=qualify_path(df.sparkSession, folder)
        )


def read_bucketed(
    spark: SparkSession,
    folder: str,
    schema_ddl: str,
    key: Sequence[str],
    num_buckets: int,
) -> DataFrame:
    """Read a folder written by `write_bucketed`. `key` and `num_buckets` must match the write."""
    bucket_spec = f"CLUSTERED BY ({', '.join(key)}) SORTED BY ({', '.join(key)}) INTO {num_buckets} BUCKETS"
    with _temporary_table(spark) as table_name:
        create_sql = f"CREATE TABLE {table_name} ({schema_ddl}) USING parquet {bucket_spec} LOCATION {{folder}}"
        spark.sql(create_sql, folder=qualify_path(spark, folder))
        return spark.table(table_name)


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"tallymill_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
