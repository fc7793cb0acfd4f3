"""Test the lateness reports' shuffle volume and that hot-key handling does not change results."""

import random
import re
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tallymill.operators.skew import is_hot_key
from tallymill.plans.orders import reports, sql, track_record
from tallymill.plans.orders.lines import order_line_features
from tests.comparison import assert_matches_sql
from tests.records import PARTIES, make_line, make_order, make_product, write_tables

NUM_LINES = 12_000

HOT_KEYS = pytest.mark.parametrize("hot_keys", [[], [1], [2], [1, 2]], ids=str)


def day(number):
    return str(date(2023, 1, 1) + timedelta(number))


@pytest.fixture(scope="module")
def busy(tmp_path_factory):
    """Write four-line orders spread over many days, suppliers, customers and products."""
    randrange = random.Random(7).randrange
    num_keys = 1500
    order_days = [randrange(700) for _ in range(NUM_LINES // 4)]

    def make_random_line(key, number):
        commit_date, receipt_date = (
            day(order_days[key] + randrange(60)) for _ in range(2)
        )
        foreign_keys = {
            "l_suppkey": randrange(num_keys),
            "l_partkey": randrange(num_keys),
        }
        return make_line(
            key,
            number,
            **foreign_keys,
            l_commitdate=commit_date,
            l_receiptdate=receipt_date,
        )

    return write_tables(
        tmp_path_factory.mktemp("busy"),
        supplier_accounts=[
            {"s_suppkey": key, "s_nationkey": 7} for key in range(num_keys)
        ],
        customer_accounts=[
            {"c_custkey": key, "c_nationkey": 7} for key in range(num_keys)
        ],
        order_headers=[
            make_order(key, o_custkey=randrange(num_keys), o_orderdate=day(number))
            for key, number in enumerate(order_days)
        ],
        order_lines=[
            make_random_line(*divmod(number, 4)) for number in range(NUM_LINES)
        ],
        products=[
            make_product(key, category=f"Department {key % 40}")
            for key in range(num_keys)
        ],
    )


@pytest.fixture(scope="module")
def odd(tmp_path_factory):
    """Write edge cases: null and duplicate keys, tied dates, and receipts before the order date."""
    choice = random.Random(3).choice
    # The empty and unparseable dates are synthetic test values.
    days = [*map(day, range(5)), day(90), day(93), "9999-12-31", None, "", "soon"]
    party_keys = [1, 1, 1, 2, 2, 2, 3, 4, None]
    headers = [
        make_order(n % 25, o_custkey=choice(party_keys), o_orderdate=choice(days))
        for n in range(60)
    ]
    lines = [
        make_line(
            n % 30,
            n,
            l_suppkey=choice(party_keys),
            l_commitdate=choice(days),
            l_receiptdate=choice(days),
        )
        for n in range(400)
    ]
    lines = [row | {"l_partkey": choice([*range(8), None])} for row in lines]
    categories = [
        *enumerate(["Home", " home", None, "", " ", "Toys"]),
        (0, "Toys"),
        (None, "Pets"),
    ]
    return write_tables(
        tmp_path_factory.mktemp("odd"),
        **{table: rows + rows[:1] for table, rows in PARTIES.items()},
        order_headers=headers + headers[:10],
        order_lines=lines + lines[:50],
        products=[
            make_product(key, category=name)
            for key, name in categories + categories[:2]
        ],
    )


@pytest.fixture
def shuffled(spark, configure, monkeypatch, capsys):
    """The rows and the bytes that a report shuffles beyond those of its `order_line_features`."""
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    dataframe_cls = type(spark.range(0))
    get_writer = dataframe_cls.write.fget
    stage_pattern = r"ShuffleQueryStage \(\d+\), Statistics\(sizeInBytes=(\S+) (\w+), rowCount=([^)]+)"
    bytes_per_unit = {"B": 1, "KiB": 2**10, "MiB": 2**20}

    def execute_and_explain(df):
        df.toArrow()
        df.explain("formatted")
        return df

    def measure_shuffle(report, tables, reference_sql):
        lines_df = order_line_features(spark, tables).localCheckpoint()
        monkeypatch.setattr(
            f"{report.__module__}.order_line_features", lambda *_: lines_df
        )
        assert_matches_sql(
            execute_and_explain(report(spark, tables)), tables, reference_sql
        )
        stages = re.findall(stage_pattern, capsys.readouterr().out)
        assert stages
        return (
            sum(float(row_count) for *_, row_count in stages),
            sum(float(size) * bytes_per_unit[unit] for size, unit, _ in stages),
        )

    monkeypatch.setattr(
        dataframe_cls, "write", property(lambda df: get_writer(execute_and_explain(df)))
    )
    return measure_shuffle


def test_detects_hot_keys_with_few_false_positives(spark):
    key = F.when(F.col("id") % 20 == 0, -1).when(F.col("id") % 2 == 0, F.col("id"))
    df = spark.range(20_000).select(key.alias("key"))
    is_hot_by_key = dict(df.select("key", is_hot_key(df, "key")).collect())
    assert is_hot_by_key[-1] is True and is_hot_by_key[None] is False
    assert sum(is_hot_by_key.values()) <= 4 * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    assert df.filter(is_hot_key(df.limit(0), "key")).isEmpty()


def test_track_records_shuffle_each_line_once_per_party(shuffled, busy):
    shuffle_rows, _ = shuffled(
        track_record.order_track_record_features, busy, sql.TRACK_RECORD_SQL
    )
    assert shuffle_rows < 3 * NUM_LINES


@HOT_KEYS
def test_track_records_match_sql_on_edge_cases(spark, odd, monkeypatch, hot_keys):
    monkeypatch.setattr(
        track_record, "is_hot_key", lambda _, key: F.col(key).isin(hot_keys)
    )
    features_df = track_record.order_track_record_features(spark, odd)
    assert_matches_sql(features_df, odd, sql.TRACK_RECORD_SQL)


def test_category_lateness_shuffles_narrow_rows(shuffled, busy):
    _, shuffle_bytes = shuffled(
        reports.category_lateness, busy, sql.CATEGORY_LATENESS_SQL
    )
    assert shuffle_bytes < 110 * NUM_LINES


def test_small_catalog_preserves_order_key_partitioning(spark, busy, configure, capsys):
    configure({"spark.sql.autoBroadcastJoinThreshold": "20k"})
    reports.category_lateness(spark, busy).explain()
    keys = re.findall(
        r"Exchange hashpartitioning\((.*), \d+\)", capsys.readouterr().out
    )
    shuffle_keys = {re.sub(r"#\w+", "", key) for key in keys}
    assert shuffle_keys == {"l_orderkey", "o_orderkey", "category_no"}


@pytest.mark.parametrize("broadcast_limit", ["10m", -1])
def test_category_lateness_matches_sql_on_edge_cases(
    spark, odd, configure, many_tasks, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    lateness_df = reports.category_lateness(spark, odd)
    assert_matches_sql(lateness_df, odd, sql.CATEGORY_LATENESS_SQL)
    in_catalog = {(True, name) for name in ("HOME", "TOYS", "", None)}
    assert {row[:2] for row in lateness_df.collect()} == {(False, None), *in_catalog}


def test_rolling_lateness_shuffles_each_line_once(shuffled, busy):
    shuffle_rows, _ = shuffled(
        reports.supplier_rolling_lateness, busy, sql.SUPPLIER_ROLLING_LATENESS_SQL
    )
    assert shuffle_rows < 1.2 * NUM_LINES


def test_rolling_lateness_preaggregates_hot_supplier_by_day(shuffled, tmp_path):
    lines = [
        make_line(1, number, l_receiptdate=day(number % 100))
        for number in range(NUM_LINES)
    ]
    tables = write_tables(
        tmp_path, **PARTIES, order_headers=[make_order(1)], order_lines=lines
    )
    shuffle_rows, _ = shuffled(
        reports.supplier_rolling_lateness, tables, sql.SUPPLIER_ROLLING_LATENESS_SQL
    )
    assert shuffle_rows < NUM_LINES / 10


@HOT_KEYS
def test_rolling_lateness_matches_sql_on_edge_cases(spark, odd, monkeypatch, hot_keys):
    monkeypatch.setattr(reports, "is_hot_key", lambda _, key: F.col(key).isin(hot_keys))
    rolling_df = reports.supplier_rolling_lateness(spark, odd)
    assert_matches_sql(rolling_df, odd, sql.SUPPLIER_ROLLING_LATENESS_SQL)
