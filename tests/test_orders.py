"""Test order features, their exports and incremental loads, and skew join handling."""

from datetime import date

import pytest
from pandas.testing import assert_frame_equal

from tallymill.plans.orders import sql
from tallymill.plans.orders.features import order_features, read_features
from tallymill.plans.orders.lines import order_line_features
from tallymill.plans.orders.loads import order_features_upsert
from tallymill.plans.orders.quality import order_line_rejects
from tallymill.plans.orders.reports import (
    approx_late_customers,
    supplier_rolling_lateness,
)
from tallymill.plans.orders.track_record import order_track_record_features
from tallymill.sources.tables import read_table
from tests.comparison import (
    assert_matches_sql,
    list_csv_files,
    read_csv_folder,
    run_sql,
)
from tests.records import INFINITY, PARTIES, make_line, make_order, write_tables


def order_tables(folder, lines):
    headers = [make_order(key) for key in {row["l_orderkey"] for row in lines}]
    return write_tables(folder, **PARTIES, order_headers=headers, order_lines=lines)


def test_order_is_late_only_when_majority_of_lines_are_late(spark, tmp_path):
    lines = [
        make_line(1, 1, late=True, l_suppkey=2),
        make_line(1, 2, l_commitdate="2023-03-21"),
        make_line(1, 3, late=True, l_quantity=None),
        *[make_line(2, 1, late=True)] * 2,
        make_line(2, 2),
    ]
    assert sorted(order_features(spark, order_tables(tmp_path, lines)).collect()) == [
        (1, 4.0, 15.0, 0.5, 0.5, 0),
        (2, 6.0, 10.0, 0.0, 2 / 3, 1),
    ]


def test_excludes_orders_with_nan_volume(spark, tmp_path):
    lines = [
        make_line(1, 1, l_quantity=INFINITY),
        make_line(1, 2, l_quantity=-INFINITY),
    ]
    assert order_features(spark, order_tables(tmp_path, lines)).isEmpty()


def test_export_matches_returned_rows(spark, sample, tmp_path):
    features_df = order_features(spark, sample, str(tmp_path), files=1)
    exported = read_csv_folder(tmp_path / "features").sort_values(
        "o_orderkey", ignore_index=True
    )
    assert len(list_csv_files(tmp_path / "features")) == 1
    assert_frame_equal(
        exported, features_df.orderBy("o_orderkey").toPandas(), check_dtype=False
    )


def test_every_line_is_valid_or_quarantined(spark, awkward, tmp_path):
    order_line_rejects(spark, awkward, str(tmp_path))
    raw_df = read_table(spark, awkward, "order_lines")
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine")
    assert quarantined_df.columns == [*raw_df.columns, "reason"]
    assert quarantined_df.drop("reason").exceptAll(raw_df).isEmpty()
    assert (
        quarantined_df.count() + order_line_features(spark, awkward).count()
        == raw_df.count()
    )


def test_upsert_resumes_after_interruption_and_is_idempotent(spark, sample, tmp_path):
    order_features_upsert(spark, sample, str(tmp_path))
    for success_marker in sorted(tmp_path.glob("features/*/_SUCCESS"))[2:]:
        success_marker.unlink()
    for _ in range(2):
        stored_df = order_features_upsert(spark, sample, str(tmp_path))
        assert_matches_sql(stored_df, sample, sql.FEATURES_WITH_LOADS_SQL)


def test_trailing_window_spans_90_days(spark, tmp_path):
    days = ("2023-04-01", "2023-06-29", "2023-06-30")
    lines = [make_line(1, number, l_receiptdate=day) for number, day in enumerate(days)]
    rolling_df = supplier_rolling_lateness(spark, order_tables(tmp_path, lines))
    counts = dict(rolling_df.select("l_receiptdate", "trailing_lines").collect())
    assert counts == dict(zip(map(date.fromisoformat, days), (1, 2, 2)))


def test_track_record_includes_only_lines_received_before_order_date(spark, tmp_path):
    headers = [
        make_order(1),
        make_order(2, o_orderdate="2023-03-14"),
        make_order(3, o_orderdate="2023-03-15"),
    ]
    later_dates = {"l_commitdate": "2023-04-01", "l_receiptdate": "2023-04-01"}
    lines = [
        make_line(1, 1),
        make_line(1, 2, late=True),
        make_line(2, 1, **later_dates),
        make_line(3, 1, **later_dates),
    ]
    lines += [make_line(3, 2, l_suppkey=2, **later_dates)]
    tables = write_tables(tmp_path, **PARTIES, order_headers=headers, order_lines=lines)
    assert [
        row[2:] for row in sorted(order_track_record_features(spark, tables).collect())
    ] == [
        (2, 0, None, 0, None, 0),
        (1, 1, 0.0, 1, 0.0, 0),
        (2, 1, 0.5, 2, 0.5, 0),
    ]


def test_approx_distinct_counts_are_within_tolerance_and_ignore_duplicates(
    spark, tmp_path
):
    lines = [
        make_line(key, year, l_suppkey=key % 2 + 1, l_receiptdate=f"{year}-06-01")
        for key in range(40_000)
        for year in (2023, 2024)[: key % 3]
    ]
    tables = order_tables(tmp_path / "once", lines)
    estimates = {
        row[:3]: row[3:] for row in approx_late_customers(spark, tables).collect()
    }
    exact_rows = zip(
        *run_sql(tables, sql.EXACT_LATE_CUSTOMERS_SQL).to_pydict().values()
    )
    assert estimates == {
        row[:3]: pytest.approx(row[3:], rel=0.05) for row in exact_rows
    }

    with_duplicates_df = approx_late_customers(
        spark, order_tables(tmp_path / "twice", lines[::-1] * 2)
    )
    for row in with_duplicates_df.collect():
        late_lines, *distinct_counts = estimates[row[:3]]
        assert row[3:] == (2 * late_lines, *distinct_counts)


def test_scans_prune_unused_columns(spark, sample, configure, capsys):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    read_features(spark, sample).explain("formatted")
    read_schemas = "".join(
        line for line in capsys.readouterr().out.splitlines() if "ReadSchema" in line
    )
    assert "l_receiptdate" in read_schemas
    assert not any(
        unused in read_schemas
        for unused in ("comment", "l_shipdate", "l_partkey", "name")
    )


def test_all_three_joins_split_skewed_partitions(spark, tmp_path, configure, capsys):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.files.maxPartitionBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        }
    )
    lines = [
        make_line(number * (number % 3), number, l_quantity=number)
        for number in range(30_000)
    ]
    tables = order_tables(tmp_path, lines)
    joined_df = order_line_features(spark, tables)
    assert_matches_sql(joined_df, tables, sql.LINE_FEATURES_SQL)
    joined_df.explain()
    assert capsys.readouterr().out.count("(skew=true)") == 3
    assert_matches_sql(read_features(spark, tables), tables, sql.ORDER_FEATURES_SQL)
