"""Tests for ingesting landed files. The malformed lines are synthetic test data."""

from pathlib import Path

from tallymill.plans.landing.headers import csv_header_check, product_all_columns_job
from tallymill.plans.landing.ingest import ingest_product_files
from tallymill.plans.landing.inspection import infer_file_schemas
from tallymill.plans.landing.job import ingest_drops
from tallymill.plans.landing.orders import order_features_from_files
from tests.comparison import list_csv_files, read_csv_folder
from tests.records import make_landed_lines, write_tables


def test_loads_valid_lines_and_quarantines_malformed_lines(spark, tmp_path):
    lines = make_landed_lines(
        "a/products.csv", "Stock,Name", '3,"Mug, tall"', "4", '5,"Cup', "", "Stock,Name"
    )
    ingest_product_files(
        spark, write_tables(tmp_path, landed_lines=lines), f"{tmp_path}/out"
    )
    loaded_df = spark.read.parquet(f"{tmp_path}/out/products/outcome=loaded")
    assert loaded_df.select("name", "brand", "stock").collect() == [
        ("Mug, tall", None, "3")
    ]
    quarantined_df = spark.read.parquet(f"{tmp_path}/out/products/outcome=quarantined")
    assert sorted(
        quarantined_df.select("file_name", "line_no", "line_text", "status").collect()
    ) == [
        ("a/products.csv", 3, "4", "bad_shape"),
        ("a/products.csv", 4, '5,"Cup', "bad_quotes"),
    ]


def test_exports_extra_columns_and_rejects_files_with_missing_columns(spark, tmp_path):
    header = "name,brand,category,price,stock,availability"
    lines = make_landed_lines(
        "a/products.csv", f"ean,{header},,Name,ean", "007,Mug,x,y,2,3,z,,Cup,8", "cut"
    )
    lines += make_landed_lines("b/products.csv", header.upper(), "Pot,x,y,1,1,z")
    lines += make_landed_lines(
        "c/products.csv", header.replace("price", "cost"), "Pan,x,y,1,1,z"
    )
    tables_dir = write_tables(tmp_path, landed_lines=lines)
    assert sorted(row[2:] for row in csv_header_check(spark, tables_dir).collect()) == [
        ([], [], True),
        ([], ["ean", "", "Name", "ean"], True),
        (["price"], ["cost"], False),
    ]

    cleaned_rows = product_all_columns_job(
        spark, tables_dir, f"{tmp_path}/out", files=1
    ).collect()
    assert [row.further_values for row in sorted(cleaned_rows)] == [
        ["007", "", "Cup", "8"],
        [],
    ]
    output_header, *records = (
        list_csv_files(tmp_path / "out/full")[0].read_text().splitlines()
    )
    assert output_header.endswith(",is_available,unnamed,Name_2,ean,ean_2")
    assert sorted(records) == [
        'a/products.csv,2,Mug,X,Y,2.0,3,z,6.0,false,"",Cup,007,8',
        "b/products.csv,2,Pot,X,Y,1.0,1,z,1.0,false,,,,",
    ]
    assert dict(read_csv_folder(tmp_path / "out/refused").values) == {
        "c/products.csv": "price"
    }
    quarantined_df = spark.read.parquet(f"{tmp_path}/out/quarantine")
    assert quarantined_df.collect() == [("a/products.csv", 3, "cut", "bad_shape")]


def test_single_value_widens_inferred_column_type(spark, tmp_path):
    lines = make_landed_lines(
        "a/products.csv",
        "small,large,mixed,day,spoilt,blank",
        "1,1,1,2023-1-2,1,",
        '" 2",3000000000,2.5,2023-01-03 10:00,n/a,""',
        "cut,short",
    )
    schema_df = infer_file_schemas(spark, write_tables(tmp_path, landed_lines=lines))
    inferred_types = [
        row.inferred_type for row in schema_df.orderBy("column_no").collect()
    ]
    assert inferred_types == ["int", "bigint", "double", "date", "string", "string"]


def test_duplicate_counts_multiply_without_join_explosion(spark, tmp_path):
    num_copies = 2000
    records = {
        "lineitem": "1|1|1|1|2|0|0|0|N|F|2023-03-02|2023-03-11|2023-03-14|NONE|AIR||",
        "orders": "1|1|F|0|2023-03-01|||0||",
        "supplier": "1|S|A|7|P|0||",
        "customer": "1|C|A|8|P|0|||",
    }
    files = [
        make_landed_lines(f"a/{name}.tbl", *[text] * num_copies, "cut|off")
        for name, text in records.items()
    ]
    tables_dir = write_tables(
        tmp_path, landed_lines=[line for file in files for line in file]
    )
    features_df = order_features_from_files(spark, tables_dir, f"{tmp_path}/out")
    assert features_df.collect() == [
        (1, 2.0 * num_copies**4, 10.0, 1.0, 1.0, 1, num_copies**4)
    ]
    assert list(read_csv_folder(tmp_path / "out/features")) == features_df.columns
    quarantined_df = spark.read.parquet(f"{tmp_path}/out/quarantine").select(
        "line_text", "status"
    )
    assert quarantined_df.collect() == [("cut|off", "bad_shape")] * 4


def test_landing_directory_is_ingested_and_audited(spark, tmp_path):
    drop_dir = tmp_path / "in/drop-1"
    drop_dir.mkdir(parents=True)
    (drop_dir / "nation.tbl").write_text("7|NORTHLAND|0||\n\nx|SOUTHLAND|1||\n")
    (drop_dir / "housing.csv").write_text("latitude,longitude\n34,-118\n")
    audit_df = ingest_drops(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert {Path(row.file_name).name: row[1:] for row in audit_df.collect()} == {
        "nation.tbl": (3, 1, 0, 0, 1, 1, 3),
        "housing.csv": (2, 1, 0, 0, 0, 1, None),
    }
    nations_df = spark.read.parquet(f"{tmp_path}/out/nation/outcome=loaded")
    assert nations_df.select("n_nationkey", "n_name").collect() == [(7, "NORTHLAND")]
