"""Factories for valid raw records with per-test overrides, and helpers to write them as tables."""

from collections.abc import Callable, Iterable, Sequence
from datetime import datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tallymill.sources.schemas import TABLES
from tallymill.sources.tables import create_small_dataframe

NAN, INFINITY = float("nan"), float("inf")

# Supplier 1 and customer 1 share a country. Key 2 is foreign, and key 3 has a null nation key.
PARTIES = {
    "supplier_accounts": [
        {"s_suppkey": key, "s_nationkey": nation}
        for key, nation in ((1, 7), (2, 8), (3, None))
    ],
    "customer_accounts": [
        {"c_custkey": key, "c_nationkey": nation}
        for key, nation in ((1, 7), (2, 99), (3, None))
    ],
    "countries": [
        {"n_nationkey": 7, "n_name": "NORTHLAND", "n_regionkey": 0},
        {"n_nationkey": 8, "n_name": "SOUTHLAND", "n_regionkey": 1},
    ],
}


def make_product(product_id: int, **columns: object) -> dict:
    defaults = {
        "name": "Mug",
        "brand": "Acme",
        "category": "Home",
        "price": "2.50",
        "stock": "4",
    }
    return {"product_id": product_id, **defaults, "availability": "in_stock", **columns}


def update(update_id: int, product_id: int, day: int, **columns: object) -> dict:
    return make_withdrawal(update_id, product_id, day) | make_product(
        product_id, withdrawn=False, **columns
    )


def make_withdrawal(update_id: int, product_id: int, day: int) -> dict:
    changed_at = datetime(2025, 1, day, tzinfo=timezone.utc)
    return {
        "update_id": update_id,
        "product_id": product_id,
        "changed_at": changed_at,
        "withdrawn": True,
    }


def make_order(key: int, **columns: object) -> dict:
    return {"o_orderkey": key, "o_custkey": 1, "o_orderdate": "2023-03-01", **columns}


def make_line(
    order_key: int, line_number: int, late: bool = False, **columns: object
) -> dict:
    return {
        "l_orderkey": order_key,
        "l_linenumber": line_number,
        "l_partkey": 1,
        "l_suppkey": 1,
        "l_quantity": 2.0,
        "l_linestatus": "F",
        "l_shipmode": "AIR",
        "l_commitdate": "2023-03-11",
        "l_receiptdate": "2023-03-14" if late else "2023-03-11",
        **columns,
    }


def block(block_id: int, **columns: object) -> dict:
    return {
        "block_id": block_id,
        "longitude": -118.0,
        "latitude": 34.0,
        "housing_median_age": 20.0,
        "total_rooms": 1000.0,
        "total_bedrooms": 250.0,
        "population": 600.0,
        "households": 200.0,
        "median_income": 4.0,
        "median_house_value": 180_000.0,
        "ocean_proximity": "INTERIOR",
        **columns,
    }


def make_landed_lines(
    file_name: str, *texts: str, first_line_no: int = 1
) -> list[dict]:
    numbered_lines = enumerate(texts, start=first_line_no)
    return [
        {"file_name": file_name, "line_no": line_no, "line_text": text}
        for line_no, text in numbered_lines
    ]


def write_rows(path: Path, table_name: str, rows: Iterable[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(list(rows), to_arrow_schema(TABLES[table_name]))
    pq.write_table(arrow_table, path, row_group_size=2000)


def write_tables(folder: Path, **rows: Iterable[dict]) -> str:
    """Write all raw tables to `folder` as Parquet. Unspecified tables are written empty."""
    for table_name in TABLES:
        write_rows(
            folder / f"{table_name}.parquet", table_name, rows.get(table_name, ())
        )
    return str(folder)


def evaluate(
    spark: SparkSession,
    expression: Callable[..., Column],
    columns: str,
    rows: Iterable[Sequence],
) -> list:
    """Evaluate a column expression for each row, using `columns` as the DDL schema."""
    # Over literal rows, Spark would interpret the expression instead of using codegen as for a table.
    df = create_small_dataframe(spark, rows, columns).coalesce(1)
    return [row[0] for row in df.select(expression(*df)).collect()]
