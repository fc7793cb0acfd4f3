"""Run SQL in DuckDB over a folder of tables, and compare its result with a DataFrame."""

import math
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from tallymill.sources.schemas import TABLES


def run_sql(tables_folder: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in TABLES:
            path = Path(tables_folder, f"{name}.parquet")
            if path.exists() and name in sql:
                connection.sql(f"CREATE TABLE {name} AS FROM read_parquet('{path}')")
        return pa.table(connection.sql(sql))


def run_sql_to_pandas(tables_folder: str, sql: str) -> pd.DataFrame:
    return run_sql(tables_folder, sql).to_pandas()


def assert_matches_sql(actual_df: DataFrame, tables_folder: str, sql: str) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding error."""
    assert_same_rows(actual_df.toArrow(), run_sql(tables_folder, sql))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for got, wanted in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert got == wanted or _is_close(got, wanted), f"{got} is not {wanted}"


def read_csv_folder(folder: Path | str, **options: object) -> pd.DataFrame:
    """Read and concatenate all CSV files in a folder, in filename order."""
    parts = [pd.read_csv(file, **options) for file in list_csv_files(folder)]
    return pd.concat([part for part in parts if len(part)] or parts, ignore_index=True)


def list_csv_files(folder: Path | str) -> list[Path]:
    return sorted(Path(folder).glob("*.csv"))


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(dtype: pa.DataType) -> str:
        return f"list of {dtype.value_type}" if pa.types.is_list(dtype) else str(dtype)

    return [(column.name, format_type(column.type)) for column in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    scalar_columns = [
        column for column in table.schema if not pa.types.is_nested(column.type)
    ]
    sort_keys = [
        column.name
        for column in scalar_columns
        if not pa.types.is_floating(column.type)
    ]
    sorted_table = table.sort_by([(name, "ascending") for name in sort_keys])
    return list(zip(*[column.to_pylist() for column in sorted_table.columns]))


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, tuple | list) and isinstance(wanted, tuple | list):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-11)
    return got == wanted
