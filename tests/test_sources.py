"""Test reading and writing text files, scratch space and stored tables."""

import gzip
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallymill.sources import folders
from tallymill.sources.batch_log import BatchLog
from tallymill.sources.sinks import write_csv
from tallymill.sources.tables import create_small_dataframe
from tallymill.sources.text_files import (
    HeaderError,
    read_csv,
    read_lines,
    read_pipe_delimited,
)
from tallymill.sources.versioned import VersionedTable
from tests.comparison import list_csv_files, read_csv_folder

NOTES_SCHEMA = "id int, note string"
AMOUNTS_SCHEMA = "id int, amount bigint"


def test_csv_round_trip_preserves_values(spark, tmp_path):
    notes = [
        " padded ",
        'a,"b"',
        "back\\slash\\",
        '\\"',
        "two\nlines",
        "#hash",
        "茶",
        None,
    ]
    notes += ["a\rb", "a\r\nb", "\r", "a\0b", "a,\0b", "\0", '"', '""', "\t", "\u2028"]
    df = create_small_dataframe(spark, enumerate(notes), NOTES_SCHEMA)
    write_csv(df, str(tmp_path))
    assert (
        sorted(read_csv(spark, str(tmp_path), df.schema, True).collect())
        == df.collect()
    )


def test_csv_columns_are_matched_by_header_per_file(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,note\n1,x\nid,note\nmany,y\n")
    (tmp_path / "b.csv").write_text('\ufeff"NOTE",extra,Id\r\nz,?,2\r\n')
    (tmp_path / "c c.csv").write_text("id\n3\n")
    (tmp_path / "d.csv").write_text("")
    df = read_csv(spark, str(tmp_path), StructType.fromDDL(NOTES_SCHEMA))
    assert df.orderBy("id").collect() == [(None, "y"), (1, "x"), (2, "z"), (3, None)]


def test_csv_file_can_be_split_across_partitions(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": 500})
    (tmp_path / "a.csv").write_text(
        "note,id\n" + "".join(f"x,{n}\n" for n in range(400))
    )
    df = read_csv(spark, str(tmp_path), StructType.fromDDL(NOTES_SCHEMA))
    assert sorted(df.collect()) == [(n, "x") for n in range(400)]
    assert df.rdd.getNumPartitions() > 1


def test_header_detection_reads_only_start_of_file(spark, tmp_path):
    compressed = gzip.compress(
        ("\n  \nid\n" + "".join(f"{n}\n" for n in range(200_000))).encode()
    )
    # Truncate the file so that reading to the end fails.
    (tmp_path / "a.csv.gz").write_bytes(compressed[: len(compressed) // 2])
    with pytest.raises(HeaderError, match="a.csv.gz lacks the required columns: note$"):
        read_csv(
            spark,
            str(tmp_path),
            StructType.fromDDL(NOTES_SCHEMA),
            required=["id", "note"],
        )


def test_rejects_header_with_malformed_quoting(spark, tmp_path):
    (tmp_path / "a.csv").write_text('id,"note\n')
    with pytest.raises(HeaderError, match="quoting is broken in .*a.csv"):
        read_csv(spark, str(tmp_path), StructType.fromDDL(NOTES_SCHEMA))


def test_csv_types_can_be_inferred(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,price\n1,2.5\n")
    assert read_csv(spark, str(tmp_path)).dtypes == [("id", "int"), ("price", "double")]


@pytest.mark.parametrize("infer_types", [False, True])
def test_drops_field_after_trailing_delimiter(spark, tmp_path, infer_types):
    (tmp_path / "a.tbl").write_text('1|"open quote |\n2||\n')
    df = read_pipe_delimited(
        spark, str(tmp_path), StructType.fromDDL(NOTES_SCHEMA), infer_types
    )
    assert df.dtypes == [("id", "int"), ("note", "string")]
    assert df.collect() == [(1, '"open quote '), (2, None)]


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path, configure):
    configure(
        {"spark.sql.files.maxPartitionBytes": 300, "spark.sql.files.openCostInBytes": 1}
    )
    files = {
        "long.txt": [str(n) * (n % 3) for n in range(400)],
        "short.txt": ["a", "b"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("".join(f"{text}\n" for text in lines))
    actual = [
        (Path(path).name, *rest)
        for path, *rest in read_lines(spark, str(tmp_path)).collect()
    ]
    expected = [
        (name, *line) for name, lines in files.items() for line in enumerate(lines, 1)
    ]
    assert sorted(actual) == expected


def test_export_overwrites_output_of_interrupted_run(spark, tmp_path):
    (tmp_path / "_temporary").mkdir()
    (tmp_path / "part-stale.csv").write_text("id\n-1\n")
    write_csv(
        spark.range(50, numPartitions=4), str(tmp_path), files=1, order=[F.desc("id")]
    )
    assert len(list_csv_files(tmp_path)) == 1
    assert not (tmp_path / "_temporary").exists()
    assert read_csv_folder(tmp_path)["id"].tolist() == list(range(49, -1, -1))


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_exit(spark):
    with folders.scratch_space(spark) as materialize:
        stored_df = materialize(spark.range(3))
        file = Path(urlparse(stored_df.inputFiles()[0]).path)
        assert file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        assert stored_df.count() == 3
    assert not file.exists()


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))


@pytest.fixture
def log(spark, tmp_path):
    return BatchLog(spark, str(tmp_path), "id bigint", ["id"])


def append(log, batch_id, ids):
    appended_df = log.append(
        batch_id,
        create_small_dataframe(log.spark, [(key,) for key in ids], "id bigint"),
    )
    return sorted(row.id for row in appended_df.collect())


def test_batch_log_deduplicates_by_key(log):
    assert log.read().collect() == []
    assert append(log, 1, [-3, 5, 5]) == [-3, 5]
    assert append(log, 2, []) == []
    assert append(log, 3, [5, 9]) == append(log, 3, [5, 9]) == [9]
    assert append(log, 4, [-7, -3]) == [-7]
    assert log.read().count() == 4


def test_uncommitted_append_is_ignored_and_can_be_retried(log, tmp_path):
    append(log, 1, [1, 2])
    next(tmp_path.glob("*/_SUCCESS")).unlink()
    assert log.read().collect() == []
    assert append(log, 1, [1, 2]) == [1, 2]


def test_append_skips_batches_outside_key_range(log, tmp_path):
    append(log, 1, [1, 2])
    for file in tmp_path.glob("*/*.parquet"):
        # Corrupt the file so that any attempt to read it fails.
        file.write_text("not Parquet")
    assert append(log, 2, [3, 4]) == [3, 4]


@pytest.fixture(params=[False, True], ids=["plain", "bucketed"])
def table(spark, tmp_path, request):
    return VersionedTable(
        spark, str(tmp_path), AMOUNTS_SCHEMA, ["id"], 2, bucketed=request.param
    )


def add(table, version, amounts):
    def sum_amounts(df):
        return df.groupBy("id").agg(F.sum("amount").alias("amount"))

    table.merge(
        version,
        create_small_dataframe(table.spark, amounts.items(), AMOUNTS_SCHEMA),
        sum_amounts,
    )


def test_merges_accumulate_across_snapshots(table):
    assert table.read().collect() == []
    for version in range(1, 6):
        add(table, version, {0: 10, version: version})
    assert dict(table.read().collect()) == {0: 50, 1: 1, 2: 2, 3: 3, 4: 4, 5: 5}
    assert dict(table.read(before=4).collect()) == {0: 30, 1: 1, 2: 2, 3: 3}
    assert len(table.superseded_folders()) == 3


def test_merge_is_idempotent_per_version(table):
    for version in (1, 2, 2, 1):
        add(table, version, {0: 10})
    assert table.read().collect() == [(0, 20)]


def test_uncommitted_write_is_ignored_and_can_be_retried(table, tmp_path):
    add(table, 1, {0: 10})
    add(table, 2, {0: 999})
    next(tmp_path.glob("*2-*/_SUCCESS")).unlink()
    assert table.read().collect() == [(0, 10)]
    add(table, 2, {0: 5})
    assert table.read().collect() == [(0, 15)]


def test_merge_rejects_out_of_order_version(table):
    add(table, 2, {0: 10})
    with pytest.raises(ValueError, match="lacks 1"):
        add(table, 1, {0: 10})
