"""Output writers. Each overwrites its whole folder, including partial output from aborted runs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter

from tallymill.sources.text_files import CSV_DIALECT


def write_csv(
    df: DataFrame,
    folder: str,
    files: int | None = None,
    order: Sequence[Column | str] = (),
) -> None:
    """Write CSV with a header, preserving whitespace and distinguishing `""` from null.

    By default each task writes its own file. `files=1` produces a single file and is intended for
    results small enough for one task. `order` sorts the rows within each file.
    """
    if files is not None:
        df = df.repartition(files)
    if order:
        df = df.sortWithinPartitions(*order)
    df.write.csv(
        folder,
        mode="overwrite",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        **CSV_DIALECT,
    )


def write_parquet(df: DataFrame, folder: str, partition_by: Sequence[str] = ()) -> None:
    """Write Parquet using `overwrite_writer`."""
    overwrite_writer(df).parquet(folder, partitionBy=list(partition_by) or None)


def overwrite_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that forces a full overwrite and a `_SUCCESS` marker, overriding defaults."""
    return (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
    )
