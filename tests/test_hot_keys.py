"""Tests that skew joins split a hot key with a third of the rows, regardless of query order."""

import random
import re

import pytest

from tallymill.plans.housing.reports import housing_nearest_comparables
from tallymill.plans.landing import sql
from tallymill.plans.landing.ingest import ingest_housing_files, ingest_product_files
from tallymill.plans.landing.orders import order_features_from_files
from tallymill.plans.orders.lines import OrderTables
from tallymill.plans.orders.sql import TRACK_RECORD_SQL
from tallymill.plans.orders.track_record import order_track_record_features
from tallymill.session import enable_skew_join_optimization
from tallymill.sources.schemas import PRODUCTS
from tallymill.sources.text_files import read_csv
from tests.comparison import assert_matches_sql
from tests.records import (
    PARTIES,
    block,
    make_landed_lines,
    make_line,
    make_order,
    write_tables,
)

# Spark's partition size and skew thresholds, scaled down to suit the test tables.
SMALL_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.files.maxPartitionBytes": "40k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
}


@pytest.fixture
def fresh(spark):
    """A new Spark session that has not run any queries."""
    session = spark.newSession()
    for key, value in SMALL_SCALE_SETTINGS.items():
        session.conf.set(key, value)
    return session


@pytest.fixture
def split_joins(fresh, monkeypatch, capsys):
    """A function that lists skew joins in the plans of a DataFrame and of all the test's writes."""
    dataframe_cls = type(fresh.range(0))
    get_writer = dataframe_cls.write.fget

    def execute_and_explain(df):
        df.toArrow()
        df.explain()
        return df

    def get_skew_joins(df):
        execute_and_explain(df)
        plan_lines = capsys.readouterr().out.splitlines()
        return " ".join(line for line in plan_lines if "skew=true" in line)

    monkeypatch.setattr(
        dataframe_cls, "write", property(lambda df: get_writer(execute_and_explain(df)))
    )
    return get_skew_joins


def test_creating_order_tables_does_not_change_session_config(fresh):
    original_conf = fresh.conf.getAll
    OrderTables(*[fresh.range(1)] * 4)
    assert fresh.conf.getAll == original_conf


def test_skew_join_on_supplier_and_customer_in_landed_files(
    fresh, split_joins, tmp_path
):
    line_template = "{}|1|{}|1|2|0|0|0|N|F|2023-03-02|2023-03-11|2023-03-14|NONE|AIR||"
    keys = [(n, n * bool(n % 3)) for n in range(12_000)]
    lines = make_landed_lines(
        "a/lineitem.tbl", *[line_template.format(*key) for key in keys]
    )
    lines += make_landed_lines(
        "a/orders.tbl",
        *[f"{n}|{party_key}|F|0|2023-03-01|||0||" for n, party_key in keys],
    )
    lines += make_landed_lines(
        "a/supplier.tbl", *[f"{n}|S|A|7|P|0||" for n in range(50)]
    )
    lines += make_landed_lines(
        "a/customer.tbl", *[f"{n}|C|A|8|P|0|||" for n in range(50)]
    )
    tables_dir = write_tables(tmp_path, landed_lines=lines)
    features_df = order_features_from_files(fresh, tables_dir)
    assert split_joins(features_df).count("(skew=true) [party") == 2
    assert_matches_sql(features_df, tables_dir, sql.FEATURES_FROM_FILES_SQL)


def test_skew_join_on_supplier_and_customer_in_track_records(
    fresh, split_joins, tmp_path
):
    party_by_order = {key: 2 if key % 3 else 1 for key in range(12_000)}
    headers = [
        make_order(key, o_custkey=party_key)
        for key, party_key in party_by_order.items()
    ]
    lines = [
        make_line(key, 1, l_suppkey=party_key)
        for key, party_key in party_by_order.items()
    ]
    tables_dir = write_tables(
        tmp_path, **PARTIES, order_headers=headers, order_lines=lines
    )
    features_df = order_track_record_features(fresh, tables_dir)
    skewed_keys = re.findall(
        r"\(skew=true\) \[(\w+)#\w+, o_orderdate", split_joins(features_df)
    )
    assert skewed_keys == ["l_suppkey", "o_custkey"]
    assert_matches_sql(features_df, tables_dir, TRACK_RECORD_SQL)


@pytest.mark.parametrize(
    "file, ingest",
    [("products.csv", ingest_product_files), ("housing.csv", ingest_housing_files)],
)
def test_skew_join_on_large_landed_csv_file(fresh, split_joins, tmp_path, file, ingest):
    sizes = enumerate([8000] + [100] * 160)
    files = [
        make_landed_lines(f"{n}/{file}", "name", *map(str, range(size)))
        for n, size in sizes
    ]
    records_df = ingest(fresh, write_tables(tmp_path, landed_lines=sum(files, [])))
    assert "(skew=true) [file_name" in split_joins(records_df)
    assert records_df.filter("status = 'ok'").count() == 24_000


def test_skew_join_on_large_csv_file_on_disk(fresh, split_joins, tmp_path):
    for file_index, size in enumerate([40_000, 10, 10]):
        (tmp_path / f"{file_index}.csv").write_text(
            "\n".join(["name", *map(str, range(size))])
        )
    enable_skew_join_optimization(fresh)
    assert "(skew=true) [file" in split_joins(read_csv(fresh, str(tmp_path), PRODUCTS))


def test_skew_join_on_dense_spatial_cluster(fresh, split_joins, tmp_path):
    fresh.conf.set("spark.sql.shuffle.partitions", "48")
    rng = random.Random(4)

    def make_random_block(block_id):
        spread = 3 if block_id % 3 else 0.001
        coordinates = {
            "latitude": 34 + rng.random() * spread,
            "longitude": rng.random() * spread,
        }
        return block(
            block_id, **coordinates, median_house_value=1e5 if block_id < 120 else None
        )

    tables_dir = write_tables(
        tmp_path, block_groups=map(make_random_block, range(6000))
    )
    comparables_df = housing_nearest_comparables(fresh, tables_dir)
    skew_joins = split_joins(comparables_df)
    assert "parent#" in skew_joins and "cube#" in skew_joins
    assert {row.block_id for row in comparables_df.collect()} >= set(
        range(120, 6000, 3)
    )
