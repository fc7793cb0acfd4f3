"""Shared temporary storage, and helpers that materialize DataFrames there to truncate lineage.

All temporary data is stored under `spark.checkpoint.dir`, so materialized results survive the loss
of the executors that computed them.
"""

import io
import logging
import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

# Materializes a DataFrame to a temporary table and returns that table.
Store = Callable[[DataFrame], DataFrame]

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, which must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="tallymill-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_temp_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint folder."""
    return f"{get_checkpoint_folder(spark)}/tallymill/{prefix}-{uuid.uuid4().hex}"


def resolve_output_folder(
    spark: SparkSession, output: str | None, job_name: str
) -> str:
    """Return `output` if given, otherwise a unique path under the checkpoint folder."""
    folder = output or new_temp_folder(spark, job_name)
    log.info("%s writes to %s", job_name, folder)
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame to a temporary table that is deleted when the application exits.

    Unlike a cache, the table survives executor loss and gives Spark accurate size statistics for
    deciding whether to broadcast it.
    """
    spark = rows.sparkSession
    folder = new_temp_folder(spark, "scratch")
    materialized_df = _materialize_to_parquet(spark, rows, folder)
    file_system, path = _get_filesystem_and_path(spark, folder)
    file_system.deleteOnExit(path)
    return materialized_df


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[Store]:
    """Yield a scoped `materialize` for loops and streams. Its tables are deleted on block exit."""
    folder = new_temp_folder(spark, "scratch")
    try:
        yield lambda rows: _materialize_to_parquet(
            spark, rows, f"{folder}/{uuid.uuid4().hex}"
        )
    finally:
        file_system, path = _get_filesystem_and_path(spark, folder)
        file_system.delete(path, True)


def list_committed_folders(spark: SparkSession, parent: str) -> list[str]:
    """List the names of the folders directly under `parent` that have a `_SUCCESS` marker."""
    file_system, pattern = _get_filesystem_and_path(spark, f"{parent}/*/_SUCCESS")
    return [
        marker.getPath().getParent().getName()
        for marker in file_system.globStatus(pattern) or ()
    ]


def qualify_path(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified path, as Spark's readers would resolve it."""
    file_system, path = _get_filesystem_and_path(spark, folder)
    return file_system.makeQualified(path).toString()


def first_filled_line(spark: SparkSession, uri: str) -> str | None:
    """Return a file's first line with a non-space character, without reading the whole file."""
    jvm = spark._jvm
    file_system, path = _get_filesystem_and_path(spark, jvm.java.net.URI(uri))
    codec_factory = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
        file_system.getConf()
    )
    codec = codec_factory.getCodec(path)
    raw_stream = file_system.open(path)
    with closing(
        codec.createInputStream(raw_stream) if codec else raw_stream
    ) as stream:
        reader = jvm.java.io.BufferedReader(
            jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        lines = (
            line.removeprefix(_BYTE_ORDER_MARK) for line in iter(reader.readLine, None)
        )
        return next((line for line in lines if line.strip(" ")), None)


@cache
def ship_library(spark: SparkSession) -> None:
    """Distribute this package as a zip so Python workers can import it without installing it."""
    package_dir = Path(__file__).parents[1]
    zip_buffer = io.BytesIO()
    if not package_dir.is_dir():
        return
    with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    zip_path = f"{new_temp_folder(spark, 'library')}.zip"
    file_system, path = _get_filesystem_and_path(spark, zip_path)
    with closing(file_system.create(path)) as file:
        file.write(zip_buffer.getvalue())
    file_system.deleteOnExit(path)
    spark.sparkContext.addPyFile(zip_path)


def _materialize_to_parquet(
    spark: SparkSession, rows: DataFrame, folder: str
) -> DataFrame:
    rows.write.mode("errorifexists").parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def _get_filesystem_and_path(spark: SparkSession, location: object):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
