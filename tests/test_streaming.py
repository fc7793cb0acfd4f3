"""Test that streaming jobs match the batch results regardless of micro-batching and restarts."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tallymill.sources.tables import read_table
from tallymill.streaming import housing, index, orders, products
from tallymill.streaming.index import StreamSetup
from tallymill.streaming.plumbing import for_each_batch, read_parquet_stream
from tests.records import (
    NAN,
    PARTIES,
    block,
    make_line,
    make_order,
    make_product,
    update,
    make_withdrawal,
    write_rows,
    write_tables,
)

ORDER_TABLES = PARTIES | {"order_headers": [make_order(1), make_order(2)]}


@pytest.fixture
def run_with_a_crash(spark, tmp_path):
    """Provide a function that runs a job over micro-batches and returns its output directory.

    Before the last batch arrives, the latest checkpoint commit is deleted to simulate a crash
    between writing a batch and committing it, so the restarted job replays that batch.
    """

    def run(start_job, table, batches, **static_tables):
        tables_dir = write_tables(tmp_path / "tables", **static_tables)
        input_dir = tmp_path / "arrivals"
        config = StreamSetup(
            spark, str(input_dir), tables_dir, f"{tmp_path}/out", files_per_batch=1
        )
        *initial_batches, last_batch = batches
        for batch_id, rows in enumerate(initial_batches):
            write_rows(input_dir / f"{batch_id}.parquet", table, rows)
        start_job(config).awaitTermination()
        for commit_file in (
            f"{len(initial_batches) - 1}",
            f".{len(initial_batches) - 1}.crc",
        ):
            (tmp_path / "out/checkpoint/commits" / commit_file).unlink()
        write_rows(input_dir / "last.parquet", table, last_batch)
        start_job(config).awaitTermination()
        return config.output

    return run


def test_micro_batches_use_aqe_for_skew_handling(spark, tmp_path, capsys):
    write_rows(tmp_path / "in/a.parquet", "order_lines", [make_line(1, 1)])
    lines_df = read_parquet_stream(spark, f"{tmp_path}/in", "order_lines")

    def explain_batch(batch_df, *_):
        batch_df.distinct().explain()

    for_each_batch(lines_df, f"{tmp_path}/out", explain_batch, None).awaitTermination()
    assert "AdaptiveSparkPlan" in capsys.readouterr().out


def test_change_log_deduplicates_updates(spark, run_with_a_crash):
    first_update = update(1, 1, day=9, brand=" acme ")
    batches = [
        [first_update] * 500,
        [make_withdrawal(2, 1, day=10), first_update],
        [update(3, 1, day=1), first_update],
    ]
    output_dir = run_with_a_crash(index.product_changes, "product_updates", batches)
    change_log_df = products.read_change_log(spark, output_dir)
    assert sorted(
        change_log_df.select("update_id", "brand", "price", "is_available").collect()
    ) == [
        (1, "ACME", 2.5, True),
        (2, None, None, None),
        (3, "ACME", 2.5, True),
    ]


@pytest.mark.parametrize("replaced_price", ["NaN", "1e30"])
def test_replaced_price_does_not_affect_category_summary(
    spark, run_with_a_crash, replaced_price
):
    initial_products = [
        make_product(1, price=replaced_price),
        make_product(2),
        make_product(3, category="toys"),
    ]
    price_update = update(3, 1, day=5, price="1.01")
    batches = [
        [make_withdrawal(1, 3, day=5), update(2, 4, day=5, category=" ")],
        [price_update, update(4, 5, day=5)],
        [
            price_update,
            update(5, 3, day=2, category="toys"),
            update(6, 5, day=6, category=None),
        ],
    ]
    output_dir = run_with_a_crash(
        index.category_summary, "product_updates", batches, products=initial_products
    )
    assert products.read_category_summary(spark, output_dir).orderBy(
        "category"
    ).collect() == [
        (None, 1, 2.5, 4.0, 10.0),
        ("", 1, 2.5, 4.0, 10.0),
        ("HOME", 2, 1.76, 4.0, 7.02),
    ]


def test_lines_in_later_batches_update_order_label(spark, run_with_a_crash):
    late_line = make_line(1, 2, late=True, l_suppkey=2)
    batches = [
        [make_line(1, 1), make_line(2, 1)],
        [late_line, make_line(9, 1)],
        [late_line, make_line(2, 2, l_quantity=NAN)],
    ]
    output_dir = run_with_a_crash(
        index.order_features, "order_lines", batches, **ORDER_TABLES
    )
    assert sorted(orders.read_order_features(spark, output_dir).collect()) == [
        (1, 6.0, 10.0, 2 / 3, 2 / 3, 1, 3, date(2023, 3, 14)),
        (2, 2.0, 10.0, 0.0, 0.0, 0, 1, date(2023, 3, 11)),
    ]


@pytest.mark.parametrize(
    "start, read",
    [
        (index.order_features, orders.read_order_features),
        (index.weekly_lateness, orders.read_weekly_lateness),
    ],
)
def test_micro_batches_do_not_read_order_or_customer_source_tables(
    spark, tmp_path, start, read
):
    tables_dir = write_tables(tmp_path, **ORDER_TABLES, order_lines=[make_line(1, 1)])
    (tmp_path / "in").mkdir()
    query = start(
        StreamSetup(spark, f"{tmp_path}/in", tables_dir, f"{tmp_path}/out", "1 second")
    )
    try:
        for table in ("order_headers", "customer_accounts"):
            # Corrupt the file so that any attempt to read it fails.
            (tmp_path / f"{table}.parquet").write_text("not Parquet")
        (tmp_path / "order_lines.parquet").rename(tmp_path / "in/first.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    assert read(spark, f"{tmp_path}/out").count() == 1


def test_weekly_lateness_counts_each_line_once_by_receipt_week(spark, run_with_a_crash):
    sunday_line, monday_line = (
        make_line(1, day, l_receiptdate=f"2023-03-{day}") for day in (12, 13)
    )
    old_line = make_line(2, 1, l_suppkey=2, l_receiptdate="2023-01-01")
    batches = [
        [monday_line] * 500,
        [sunday_line, make_line(1, 1)],
        [old_line, monday_line, sunday_line],
    ]
    output_dir = run_with_a_crash(
        index.weekly_lateness, "order_lines", batches, **ORDER_TABLES
    )
    assert sorted(orders.read_weekly_lateness(spark, output_dir).collect()) == [
        (date(2022, 12, 26), 1, 1, 0, 0.0, -69),
        (date(2023, 3, 6), 0, 2, 1, 0.5, 1),
        (date(2023, 3, 13), 0, 1, 1, 1.0, 2),
    ]


def test_restarted_stream_scores_with_saved_forest(spark, run_with_a_crash):
    low_income = {"median_income": 1.0, "median_house_value": 50_000.0}
    high_income = {"median_income": 8.0, "median_house_value": 450_000.0}
    train_rows = [
        block(block_id, **(high_income if block_id % 2 else low_income))
        for block_id in range(40)
    ]
    batches = [
        [block(1, **low_income), block(2, median_income=8.0, median_house_value=NAN)],
        [block(3, **high_income, ocean_proximity=None), block(4, total_bedrooms=None)],
    ]
    output_dir = run_with_a_crash(
        index.value_bands, "block_groups", batches, block_groups=train_rows
    )
    assert sorted(housing.read_band_predictions(spark, output_dir).collect()) == [
        (1, "0_ate_100k", "0_ate_100k"),
        (2, None, "5_acima_400k"),
        (3, "5_acima_400k", "5_acima_400k"),
    ]


def test_saved_forest_is_trained_on_all_block_groups(spark, tmp_path):
    single_block_df = read_table(
        spark, write_tables(tmp_path, block_groups=[block(0)]), "block_groups"
    )
    blocks_df = single_block_df.withColumn(
        "block_id", F.explode(F.sequence("block_id", F.lit(59_999)))
    )
    housing.save_band_forest(blocks_df, f"{tmp_path}/model", numTrees=2)
    indexes = spark.read.parquet(f"{tmp_path}/model/indexes").collect()
    assert [row.row_count for row in indexes] == [60_000] * 4


def test_scoring_supports_forest_in_spark_ml_format(spark, tmp_path):
    tables_dir = write_tables(tmp_path, block_groups=map(block, range(9)))
    model_dir = f"{tmp_path}/model"
    train_df = read_table(spark, tables_dir, "block_groups")
    housing.save_band_forest(
        train_df, model_dir, max_rows=8, numTrees=1, impurity="entropy"
    )
    assert (tmp_path / "model/forest/grove-0000").is_dir()
    write_rows(tmp_path / "arrivals/0.parquet", "block_groups", [block(1)])
    stream_df = read_parquet_stream(spark, f"{tmp_path}/arrivals", "block_groups")
    housing.start_band_scoring(
        stream_df, model_dir, f"{tmp_path}/out"
    ).awaitTermination()
    predictions_df = housing.read_band_predictions(spark, f"{tmp_path}/out")
    assert predictions_df.collect() == [(1, "2_150k_a_200k", "2_150k_a_200k")]
