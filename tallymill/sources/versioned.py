"""A keyed Parquet table that applies versioned batches of upserts exactly once."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymill.sources.bucketed import read_bucketed, write_bucketed
from tallymill.sources.folders import list_committed_folders
from tallymill.sources.sinks import write_parquet
from tallymill.sources.tables import (
    conform_to_schema,
    create_small_dataframe,
    get_value_range,
)

_SNAPSHOT, _CHANGES = "snapshot", "changes"


class _Folder(NamedTuple):
    """Version metadata encoded in a folder name. `buckets` is 0 for unbucketed files."""

    version: int
    kind: str
    buckets: int
    label: str

    @classmethod
    def called(cls, name: str) -> "_Folder":
        version, kind, buckets, label = [*name.split("-", 3), 0, ""][:4]
        return cls(int(version), kind, int(buckets), label)

    @property
    def name(self) -> str:
        suffix = f"-{self.buckets}-{self.label}" if self.buckets or self.label else ""
        return f"{self.version:010d}-{self.kind}{suffix}"


@dataclass(frozen=True)
class VersionedTable:
    """A merge-on-read table with one row per key and one folder per version under `folder`.

    A delta version stores only the changed rows, so write cost is proportional to batch size.
    After `max_changes` deltas, the next version is compacted into a full snapshot, which bounds
    read amplification. A folder becomes visible once Spark commits it and is immutable afterwards:
    an interrupted write stays invisible and is retried, and replaying a committed one is a no-op.

    For each key, the row from the latest version is current. If `newest_by` is set, the greatest
    values of those columns take precedence and the version breaks ties. Snapshots of a `bucketed`
    table are hash-bucketed by key, so neither reads nor upserts shuffle them.

    Keys must not be null, and concurrent writers are not supported. `columns` is a DDL string.
    """

    spark: SparkSession
    folder: str
    columns: str
    key: Sequence[str]
    max_changes: int = 16
    newest_by: Sequence[str] = ()
    bucketed: bool = False

    def versions(self) -> list[int]:
        """Return the committed versions in ascending order."""
        return [folder.version for folder in self._folders()]

    def labels(self) -> set[str]:
        """Return the labels of the committed versions."""
        return {folder.label for folder in self._folders()}

    def read(
        self, before: int | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the current state, or the state `before` a version, optionally filtered to `keys`.

        Files are sorted by key, so data outside the range of integer `keys` is skipped.
        """
        version_dfs = [self._rows(folder) for folder in self._live(before)]
        if not version_dfs:
            return create_small_dataframe(self.spark, [], self.columns)
        snapshot_df, *change_dfs = version_dfs
        all_changes_df = reduce(DataFrame.union, change_dfs) if change_dfs else None
        if keys is None:
            return self._combined(snapshot_df, all_changes_df)
        in_range = F.col(self.key[0]).between(*get_value_range(keys, self.key[0]))
        distinct_keys_df = keys.select(*self.key).distinct()
        matched_dfs = [
            df.filter(in_range).join(distinct_keys_df, list(self.key), "left_semi")
            for df in (snapshot_df, all_changes_df)
            if df is not None
        ]
        return self._newest(reduce(DataFrame.union, matched_dfs))

    def replace(self, version: int, df: DataFrame) -> None:
        """Replace the table contents with `df`."""
        if self._is_new(version):
            self._write(version, _SNAPSHOT, "", conform_to_schema(df, self.columns))

    def upsert(self, version: int, df: DataFrame, label: str = "") -> None:
        """Upsert `df` (one row per key). `label` tags the version and must be folder-name safe."""
        if not self._is_new(version):
            return
        df = conform_to_schema(df, self.columns)
        live_folders = self._live()
        if len(live_folders) <= self.max_changes:
            self._write(version, _CHANGES if live_folders else _SNAPSHOT, label, df)
        else:
            snapshot_df, *change_dfs = map(self._rows, live_folders)
            all_changes_df = reduce(
                DataFrame.union, change_dfs, df.withColumn("_version", F.lit(version))
            )
            self._write(
                version, _SNAPSHOT, label, self._combined(snapshot_df, all_changes_df)
            )

    def merge(
        self,
        version: int,
        batch_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Reduce a batch and its matching stored rows per key with `merge_fn`, then upsert them.

        The batch is evaluated twice (once just for its keys), so materialize it if it is expensive.
        """
        self.upsert(
            version,
            merge_fn(
                self.read(keys=batch_df).union(
                    conform_to_schema(batch_df, self.columns)
                )
            ),
        )

    def superseded_folders(self) -> list[str]:
        """List folders not needed by the latest version or a retry of it, for a retention job."""
        folders = self._folders()
        retained = (
            self._live(before=folders[-1].version) + folders[-1:] if folders else []
        )
        return [
            f"{self.folder}/{folder.name}"
            for folder in folders
            if folder not in retained
        ]

    def _folders(self) -> list[_Folder]:
        return sorted(
            map(_Folder.called, list_committed_folders(self.spark, self.folder))
        )

    def _live(self, before: int | None = None) -> list[_Folder]:
        folders = [f for f in self._folders() if before is None or f.version < before]
        snapshot_indexes = [
            index for index, folder in enumerate(folders) if folder.kind == _SNAPSHOT
        ]
        return folders[max(snapshot_indexes, default=0) :]

    def _is_new(self, version: int) -> bool:
        committed = self.versions()
        if committed and version < committed[-1] and version not in committed:
            raise ValueError(
                f"{self.folder} is at version {committed[-1]} and lacks {version}"
            )
        return version not in committed

    def _rows(self, folder: _Folder) -> DataFrame:
        path = f"{self.folder}/{folder.name}"
        if folder.buckets:
            df = read_bucketed(self.spark, path, self.columns, self.key, folder.buckets)
        else:
            df = self.spark.read.schema(self.columns).parquet(path)
        return df.withColumn("_version", F.lit(folder.version))

    def _combined(
        self, snapshot_df: DataFrame, changes_df: DataFrame | None
    ) -> DataFrame:
        """Apply changes to a snapshot. Snapshot rows are ranked only if a change conflicts."""
        if changes_df is None:
            return conform_to_schema(snapshot_df, self.columns)
        matched_df, unmatched_df = (
            snapshot_df.join(changes_df, list(self.key), how)
            for how in ("left_semi", "left_anti")
        )
        candidates_df = (
            changes_df.unionByName(matched_df) if self.newest_by else changes_df
        )
        return conform_to_schema(unmatched_df, self.columns).union(
            self._newest(candidates_df)
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        sort_order = [F.desc_nulls_last(name) for name in (*self.newest_by, "_version")]
        row_number = F.row_number().over(
            Window.partitionBy(*self.key).orderBy(*sort_order)
        )
        return conform_to_schema(
            df.withColumn("_place", row_number).filter(F.col("_place") == 1),
            self.columns,
        )

    def _write(self, version: int, kind: str, label: str, df: DataFrame) -> None:
        num_buckets = 0
        if self.bucketed and kind == _SNAPSHOT:
            num_buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        path = f"{self.folder}/{_Folder(version, kind, num_buckets, label).name}"
        if num_buckets:
            write_bucketed(df, path, self.key, num_buckets)
        else:
            write_parquet(df.sortWithinPartitions(*self.key), path)
