"""Single-pass approximate quantiles for many columns, and quantile-binned histograms."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A KLL sketch is exact up to this many values. Beyond that, the rank error is under 0.04% with
# 99% confidence. Sketch compaction is randomised, so results may differ between runs.
_SKETCH_SIZE = 8192

# Per-task sketches are first merged into this many groups, so that no task receives all of them.
_MERGE_GROUPS = 1024


def estimate_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Return `row_count` and approximate `quantiles` at `probabilities` per `column_name`.

    Each quantile is a value that occurs in the column. The columns must be doubles without null or
    NaN. Empty input gives an empty result.
    """
    merge_group = (F.spark_partition_id() % _MERGE_GROUPS).alias("bundle")
    ranks = F.expr(
        f"array({', '.join(f'{probability}D' for probability in probabilities)})"
    )
    return (
        df.groupBy(merge_group)
        .agg(
            *[
                F.kll_sketch_agg_double(name, _SKETCH_SIZE).alias(name)
                for name in columns
            ]
        )
        .unpivot([], list(columns), "column_name", "sketch")
        .groupBy("column_name")
        .agg(F.kll_merge_agg_double("sketch", _SKETCH_SIZE).alias("sketch"))
        .select(
            "column_name",
            F.kll_sketch_get_n_double("sketch").alias("row_count"),
            F.kll_sketch_get_quantile_double("sketch", ranks).alias("quantiles"),
        )
    )


def class_histograms(
    df: DataFrame, columns: Sequence[str], num_classes: int, slices: int
) -> DataFrame:
    """Return row `counts` for each `label` below `num_classes`, per `column_name` and `bin`.

    Each column is split into `slices` ranges of roughly equal frequency, with bins numbered in
    value order. Each cut point gets its own bin, since a single value may dominate a column.
    """
    probabilities = [i / slices for i in range(1, slices)]
    estimates = estimate_quantiles(df, columns, probabilities).collect()
    cut_points = {row.column_name: np.unique(row.quantiles) for row in estimates}

    def count_bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        histograms = {
            name: np.zeros((2 * slices, num_classes), np.int64) for name in cut_points
        }
        for batch in batches:
            labels = batch["label"].to_numpy()
            for name, histogram in histograms.items():
                values = batch[name].to_numpy()
                cut_indices = np.searchsorted(cut_points[name], values)
                is_cut_point = cut_points[name].take(cut_indices, mode="clip") == values
                np.add.at(histogram, (2 * cut_indices + is_cut_point, labels), 1)
        for name, histogram in histograms.items():
            bins = np.flatnonzero(histogram.any(axis=1))
            if len(bins):
                yield pa.record_batch(
                    {
                        "column_name": [name] * len(bins),
                        "bin": bins,
                        "counts": histogram[bins].tolist(),
                    }
                )

    return (
        df.select("label", *columns)
        .mapInArrow(count_bins, "column_name string, bin bigint, counts array<bigint>")
        .groupBy("column_name", "bin")
        .agg(
            F.array(
                *[F.sum(F.col("counts")[label]) for label in range(num_classes)]
            ).alias("counts")
        )
    )
