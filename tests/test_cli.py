"""Tests for the CLI, run in-process with the test Spark session."""

from pathlib import Path

import pytest

from tallymill.cli import main
from tallymill.plans.index import REPORTS
from tallymill.plans.orders.sql import ORDER_FEATURES_SQL
from tallymill.streaming.products import read_change_log
from tests.comparison import assert_matches_sql, list_csv_files
from tests.records import block, update, write_rows


def test_clean_products_writes_full_and_summary_csv(spark, tmp_path):
    input_file = tmp_path / "products.csv"
    header = "Name,Brand,Category,Price,Stock,Availability"
    input_file.write_text(f"{header}\n Mug,acme,home,2.5,4,in_stock\n")
    main(["clean-products", str(input_file), f"{tmp_path}/out", "--files", "1"])
    (full_csv,), (summary_csv,) = list_csv_files(tmp_path / "out/full"), list_csv_files(
        tmp_path / "out/summary"
    )
    assert full_csv.read_text().splitlines()[1:] == [
        ",Mug,ACME,HOME,2.5,4,in_stock,10.0,true"
    ]
    assert summary_csv.read_text().splitlines()[1:] == ["HOME,1,2.5,4.0,10.0,1"]


def test_clean_products_can_preserve_extra_columns(spark, tmp_path):
    header = "Name,Brand,Category,Price,Stock,Availability"
    record = "Mug,A,B,1,2,x"
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.csv").write_text(f"EAN no.,{header}\n007 ,{record}\n")
    (tmp_path / "in/b.csv").write_text(f"{header},file,ean NO.\n{record},b,008\n")
    main(
        [
            "clean-products",
            f"{tmp_path}/in",
            f"{tmp_path}/out",
            "--files=1",
            "--further-columns",
        ]
    )
    output_header, *records = (
        list_csv_files(tmp_path / "out/full")[0].read_text().splitlines()
    )
    assert output_header.endswith(
        ",availability,EAN no.,file,inventory_value,is_available"
    )
    assert sorted(records) == [
        f",Mug,A,B,1.0,2,x,{extra},2.0,false" for extra in ("007 ,", "008,b")
    ]


@pytest.mark.parametrize(
    "command, header, absent",
    [
        ("clean-products", "Name,Brand,Category,Prize,Stock,Availability", "price"),
        (
            "predict-value-bands",
            ",".join(block(1)).replace("households", "homes"),
            "households",
        ),
    ],
)
def test_missing_column_error_names_file_and_column(
    spark, tmp_path, command, header, absent
):
    (tmp_path / "wrong.csv").write_text(f"{header}\n1,2\n")
    with pytest.raises(
        SystemExit, match=f"wrong.csv lacks the required columns: {absent}$"
    ):
        main([command, f"{tmp_path}/wrong.csv", f"{tmp_path}/out"])
    assert not (tmp_path / "out").exists()


def test_infer_schema_prints_column_types(spark, tmp_path, capsys):
    (tmp_path / "a.csv").write_text("price\n2.5\n")
    (tmp_path / "nation.tbl").write_text("7|NORTHLAND|0||\n")
    main(["infer-schema", f"{tmp_path}/a.csv"])
    main(["infer-schema", f"{tmp_path}/nation.tbl", "--table", "countries"])
    stdout = capsys.readouterr().out
    assert "price: double" in stdout and "n_nationkey: integer" in stdout


def test_training_command_prints_metrics(spark, tmp_path, capsys):
    (tmp_path / "housing.csv").write_text(",".join(block(1)) + "\n")
    main(["predict-value-bands", f"{tmp_path}/housing.csv", f"{tmp_path}/out"])
    stdout = capsys.readouterr().out
    assert "random_forest" in stdout
    assert "weighted_recall" in stdout


def test_report_writes_result_and_exports(spark, sample, tmp_path):
    main(["report", "order_features", sample, str(tmp_path)])
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/result"), sample, ORDER_FEATURES_SQL
    )
    assert list_csv_files(tmp_path / "features")


def test_stream_processes_available_files(spark, empty, tmp_path):
    write_rows(tmp_path / "in/a.parquet", "product_updates", [update(1, 1, day=1)])
    main(["follow", "product_changes", f"{tmp_path}/in", empty, f"{tmp_path}/out"])
    assert read_change_log(spark, f"{tmp_path}/out").count() == 1


def test_help_describes_every_report(capsys):
    with pytest.raises(SystemExit, match="0"):
        main(["report", "--help"])
    assert set(REPORTS) <= set(capsys.readouterr().out.splitlines())


def test_documentation_covers_every_report():
    doc_lines = (Path(__file__).parents[1] / "docs/reports.md").read_text().splitlines()
    assert [line[4:] for line in doc_lines if line.startswith("### ")] == list(REPORTS)


@pytest.mark.parametrize(
    "arguments",
    [["report", "unknown", "in", "out"], ["--conf", "no-value", "ingest", "in", "out"]],
)
def test_invalid_arguments_are_rejected_before_spark_starts(arguments):
    with pytest.raises(SystemExit, match="2"):
        main(arguments)
