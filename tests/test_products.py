"""Test product cleaning, its exports and the stored catalog."""

import math
import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from tallymill.plans.products import catalog, sql
from tallymill.plans.products.cleaning import read_cleaned_products
from tallymill.plans.products.history import product_version_history
from tallymill.plans.products.inventory import product_inventory_rollup
from tallymill.plans.products.job import clean_product_files
from tallymill.plans.products.quality import product_repair_audit
from tallymill.plans.products.summary import product_category_summary
from tallymill.sources.sinks import write_csv
from tallymill.sources.tables import read_table
from tests.comparison import assert_matches_sql, list_csv_files, read_csv_folder
from tests.records import make_product, update, make_withdrawal, write_tables


def test_missing_numbers_become_zero_and_unparseable_numbers_become_null(
    spark, tmp_path
):
    raw = [
        make_product(
            1,
            name=" Mug ",
            brand=" straße",
            category="\thome ",
            price="1.005",
            stock="3.9",
        ),
        make_product(
            2,
            name="",
            brand="  ",
            category=None,
            price=None,
            stock="",
            availability=None,
        ),
        make_product(3, price="n/a", stock="2147483648", availability="In_Stock"),
    ]
    assert read_cleaned_products(
        spark, write_tables(tmp_path, products=raw)
    ).collect() == [
        (1, "Mug", "STRASSE", "\tHOME", 1.005, 3, "in_stock", 3.02, True),
        (2, None, "", None, 0.0, 0, None, 0.0, False),
        (3, "Mug", "ACME", "HOME", None, None, "In_Stock", None, False),
    ]


def test_mean_prices_match_decimal_arithmetic(spark, tmp_path):
    rng = random.Random(5)
    prices = {
        "HALF": ["0.01", "0.02"],
        "NEGATIVE": ["-1.005"],
        "CLOSE": ["0.009999999999", "0"],
    }
    for category_id in range(300):
        scales = rng.choices([2, 2, 3, 9], k=rng.choice([1, 2, 4]))
        values = [
            Decimal(rng.randrange(-(10**5), 10**12)).scaleb(-scale) for scale in scales
        ]
        prices[str(category_id)] = [str(value) for value in values]
    listings = [
        (category, price) for category, values in prices.items() for price in values
    ]
    raw = [
        make_product(n, category=category, price=p)
        for n, (category, p) in enumerate(listings)
    ]
    summary_df = product_category_summary(spark, write_tables(tmp_path, products=raw))
    means = {
        name: sum(map(Decimal, values)) / len(values) for name, values in prices.items()
    }
    assert dict(summary_df.select("category", "avg_price").collect()) == {
        name: float(mean.quantize(Decimal("0.01"), ROUND_HALF_UP))
        for name, mean in means.items()
    }


def test_means_are_exact_at_any_magnitude(spark, tmp_path):
    prices = {
        "A": ["1e18", "1000000000000.50", "-1e18"],
        "B": ["1e300", "0.045", "-1e300"],
    }
    prices |= {"C": ["0.01", "-1e-300"], "D": ["1.7e308", "1.7e308"]}
    raw = [
        make_product(n, category=name, price=p)
        for name in prices
        for n, p in enumerate(prices[name])
    ]
    summary_df = product_category_summary(spark, write_tables(tmp_path, products=raw))
    means = dict(summary_df.select("category", "avg_price").collect())
    assert means == {"A": 333333333333.5, "B": 0.02, "C": 0.0, "D": 1.7e308}


def test_aggregates_include_extreme_prices_without_failing(spark, tmp_path):
    raw = [
        make_product(1, price="1e40"),
        make_product(2),
        make_product(3, category="x", price="1e999"),
    ]
    tables = write_tables(tmp_path, products=raw)
    means_df = product_category_summary(spark, tables).select("category", "avg_price")
    assert means_df.collect() == [("HOME", 5e39), ("X", math.inf)]
    totals_df = product_inventory_rollup(spark, tables).filter("grain = 'category'")
    assert dict(totals_df.select("category", "total_value").collect()) == {
        "HOME": 4e40,
        "X": math.inf,
    }


def test_job_exports_catalog_and_summary(spark, awkward, tmp_path):
    write_csv(read_table(spark, awkward, "products"), f"{tmp_path}/in", files=3)
    cleaned_df = clean_product_files(spark, f"{tmp_path}/in", str(tmp_path), files=1)
    assert_matches_sql(cleaned_df, awkward, sql.CLEAN_PRODUCTS_SQL)

    assert (
        len(list_csv_files(tmp_path / "full"))
        == len(list_csv_files(tmp_path / "summary"))
        == 1
    )
    full_export = read_csv_folder(tmp_path / "full")
    summary = read_csv_folder(tmp_path / "summary")
    assert list(full_export) == cleaned_df.columns
    assert len(full_export) == summary["total_products"].sum() == cleaned_df.count()
    assert summary["total_products"].is_monotonic_decreasing


def test_unparseable_records_are_quarantined_unchanged(spark, tmp_path):
    raw = [
        make_product(1, price="$3"),
        make_product(2, stock="10+"),
        make_product(3, price=None),
    ]
    product_repair_audit(spark, write_tables(tmp_path, products=raw), f"{tmp_path}/out")
    quarantined = spark.read.parquet(f"{tmp_path}/out/quarantine").collect()
    assert [row.asDict() for row in quarantined] == raw[:2]


def test_catalog_merge_handles_out_of_order_and_duplicate_batches(
    spark, awkward, tmp_path
):
    updates_df = read_table(spark, awkward, "product_updates")
    for batch_filter in (
        "update_id > 7",
        "update_id < 5",
        "update_id > 7",
        "update_id between 5 and 7",
    ):
        catalog_table = catalog.open_catalog(
            read_table(spark, awkward, "products"), str(tmp_path)
        )
        catalog.merge_updates(catalog_table, updates_df.filter(batch_filter))
    assert_matches_sql(
        catalog.filter_active_products(catalog_table.read()),
        awkward,
        sql.MERGED_CATALOG_SQL,
    )


def test_catalog_upsert_resumes_after_interruption(spark, awkward, tmp_path):
    catalog.product_catalog_upsert(spark, awkward, str(tmp_path))
    max(tmp_path.glob("catalog/*/_SUCCESS")).unlink()
    resumed_df = catalog.product_catalog_upsert(spark, awkward, str(tmp_path))
    assert_matches_sql(resumed_df, awkward, sql.MERGED_CATALOG_SQL)


def test_catalog_upsert_rerun_writes_no_new_version(spark, awkward, tmp_path):
    catalog.product_catalog_upsert(spark, awkward, str(tmp_path))
    written_paths = sorted(tmp_path.rglob("*"))
    rerun_df = catalog.product_catalog_upsert(spark, awkward, str(tmp_path))
    assert sorted(tmp_path.rglob("*")) == written_paths
    assert_matches_sql(rerun_df, awkward, sql.MERGED_CATALOG_SQL)


def test_merge_does_not_read_stored_catalog(spark, awkward, tmp_path):
    catalog_table = catalog.open_catalog(
        read_table(spark, awkward, "products"), str(tmp_path)
    )
    for file in tmp_path.glob("*/*.parquet"):
        # Corrupt the file so that any attempt to read it fails.
        file.write_text("not Parquet")
    catalog.merge_updates(catalog_table, read_table(spark, awkward, "product_updates"))
    assert catalog_table.versions() == [0, 1]


def test_key_lookup_does_not_shuffle_catalog(
    spark, sample, tmp_path, configure, capsys
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    catalog_table = catalog.open_catalog(
        read_table(spark, sample, "products"), f"{tmp_path}/it's a store"
    )
    matched_df = catalog_table.read(keys=read_table(spark, sample, "product_updates"))
    matched_df.explain()
    join_subplan = capsys.readouterr().out.partition("LeftSemi")[2]
    catalog_side, _, batch_side = join_subplan.partition("FileScan")
    assert "Exchange" not in catalog_side and "Exchange" in batch_side
    assert 0 < matched_df.count() < catalog_table.read().count()


def test_history_creates_version_only_when_product_changes(spark, tmp_path, many_tasks):
    updates = [
        update(1, 1, day=2, brand=" ACME", price="2.5"),
        update(2, 1, day=4, price="9"),
        update(3, 1, day=4, price="NaN"),
        update(4, 1, day=5, price="NaN"),
        update(5, 1, day=9, price="NaN"),
        make_withdrawal(6, 1, day=7),
        make_withdrawal(7, 2, day=7),
    ]
    tables = write_tables(
        tmp_path, products=[make_product(1)], product_updates=updates * 2
    )
    history_df = product_version_history(spark, tables)
    periods_df = history_df.select(
        "version_no", F.day("valid_from"), F.day("valid_to"), "update_id"
    )
    assert sorted(periods_df.collect()) == [
        (1, None, 4, None),
        (2, 4, 7, 3),
        (3, 9, None, 5),
    ]
