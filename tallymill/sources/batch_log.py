"""An append-only Parquet table of numbered batches, deduplicated to the first row per key."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.sources.folders import list_committed_folders
from tallymill.sources.sinks import write_parquet
from tallymill.sources.tables import conform_to_schema, get_value_range


class _Batch(NamedTuple):
    number: int
    lowest: int
    highest: int

    @property
    def name(self) -> str:
        return f"{self.number:010d}_{self.lowest}_{self.highest}"


@dataclass(frozen=True)
class BatchLog:
    """An append-only table with one row per key, stored as one folder per batch under `folder`.

    New rows are deduplicated against the stored data, so duplicates are detected however late they
    arrive and executors hold no state. Each folder name encodes the min and max of the first key
    column, which must be an integer. A new batch is compared only with batches whose key range
    overlaps its own; with monotonically increasing keys, these are the most recent ones.

    Rows with the same key must be identical, and concurrent writers are not supported. `columns`
    is a DDL schema string.
    """

    spark: SparkSession
    folder: str
    columns: str
    key: Sequence[str]

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return self._rows(self._batches())

    def append(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Append the rows with new keys and return them.

        Idempotent: replaying a committed `batch_id` returns the rows it originally appended.
        `df` is evaluated twice, once just for its key range, so materialize it if it is expensive.
        """
        batches = self._batches()
        if committed := [batch for batch in batches if batch.number == batch_id]:
            return self._rows(committed)

        new_batch = _Batch(batch_id, *get_value_range(df, self.key[0]))
        new_df = conform_to_schema(df, self.columns).distinct()
        if overlapping := [
            b
            for b in batches
            if b.lowest <= new_batch.highest and new_batch.lowest <= b.highest
        ]:
            existing_df = self._rows(overlapping).filter(
                F.col(self.key[0]).between(new_batch.lowest, new_batch.highest)
            )
            new_df = new_df.join(existing_df, list(self.key), "left_anti")
        write_parquet(new_df, f"{self.folder}/{new_batch.name}")
        return self._rows([new_batch])

    def _batches(self) -> list[_Batch]:
        names = list_committed_folders(self.spark, self.folder)
        return [_Batch(*map(int, name.split("_"))) for name in names]

    def _rows(self, batches: list[_Batch]) -> DataFrame:
        folders = [f"{self.folder}/{batch.name}" for batch in batches]
        return self.spark.read.schema(self.columns).parquet(*folders)
