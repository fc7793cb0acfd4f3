"""Projection helpers that have no built-in Spark equivalent."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Return the columns, each aliased to its key."""
    return [column.alias(name) for name, column in columns.items()]


def explode_records(records: Iterable[Mapping[str, Column]]) -> Column:
    """Return a generator for `select` that expands each input row into one row per record."""
    return F.inline(F.array(*[F.struct(*alias_columns(record)) for record in records]))


def union_with_label(dfs: Mapping[int | str, DataFrame], label_col: str) -> DataFrame:
    """Union the DataFrames, labelling each row with its DataFrame's key in `label_col`."""
    labelled_dfs = [df.withColumn(label_col, F.lit(key)) for key, df in dfs.items()]
    return reduce(DataFrame.unionByName, labelled_dfs)


def with_columns_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like `withColumns`, but stop Spark from inlining expensive expressions.

    Spark pushes a filter below a projection by copying the projected expressions into it, so a
    parsed date would be parsed again for every predicate on it. Filters on a generator's output
    are not pushed down, while filters on the other columns still reach the scan.

    A generator also gets its own method in Spark's generated code. That keeps a row with many
    parsed fields from producing a single method too large for the JVM to compile.
    """
    passthrough_columns = [name for name in df.columns if name not in columns]
    return df.select(*passthrough_columns, explode_records([columns]))
