"""Synthetic text and small tables for the corpus operator tests."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallymill.sources.tables import create_small_dataframe

SYLLABLES = "ba do fi gu ka le mo nu pa ri so tu ve wo zi lan mer tin kos dur".split()


def words(seed: object, num_words: int) -> list[str]:
    """Generate synthetic words. Different seeds produce texts with no shared word sequences."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    ]


def generate_prose(seed: object, num_words: int = 60) -> str:
    """Generate synthetic text with ten words per sentence."""
    tokens = words(seed, num_words)
    return " ".join(
        " ".join(tokens[i : i + 10]).capitalize() + "." for i in range(0, num_words, 10)
    )


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_small_dataframe(spark, rows, "doc_id bigint, text string")


def read_table_rows(folder: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def run_sql(folder: str, table_name: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.sql(
            f"CREATE TABLE {table_name} AS FROM read_parquet('{folder}/{table_name}.parquet')"
        )
        return pa.table(connection.sql(sql))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
