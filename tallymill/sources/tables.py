"""Helpers to read raw Parquet tables, create small DataFrames and work with persisted tables."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallymill.session import enable_skew_join_optimization
from tallymill.sources.schemas import TABLES


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read `<folder>/<table_name>.parquet`, a file or a folder, using its declared schema.

    Every report calls this first, so it also enables skew join optimisation on the session.
    """
    enable_skew_join_optimization(spark)
    return spark.read.schema(TABLES[table_name]).parquet(
        f"{folder}/{table_name}.parquet"
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as model coefficients, and a DDL schema."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def conform_to_schema(df: DataFrame, schema_ddl: str) -> DataFrame:
    """Select and cast columns by name so that `df` matches the given DDL schema exactly."""
    return df.to(StructType.fromDDL(schema_ddl))


def get_value_range(df: DataFrame, column: str) -> tuple[int, int]:
    """Return an integer column's min and max, or the empty range `(0, -1)` if it has no values."""
    min_value, max_value = df.agg(F.min(column), F.max(column)).first()
    return (0, -1) if min_value is None else (min_value, max_value)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for `df` is within the broadcast join threshold."""
    plan = df._jdf.queryExecution().optimizedPlan()
    return plan.stats().sizeInBytes() <= plan.conf().autoBroadcastJoinThreshold()
