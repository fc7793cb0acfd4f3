"""Compute new columns in Python over Arrow batches of a few megabytes, without a shuffle."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallymill.llm.tables import named
from tallymill.sources.folders import ship_library

# Target slice size, in text bytes or array elements. Intermediate arrays are a multiple of this.
SLICE_SIZE = 1 << 20


def map_arrow_batches(
    df: DataFrame,
    keep_cols: Sequence[str],
    input_cols: Sequence[Column],
    batch_fn: Callable[..., Sequence],
    result_ddl: str,
) -> DataFrame:
    """Return `keep_cols` followed by the columns computed by `batch_fn`, typed by `result_ddl`.

    `batch_fn` takes one Arrow array per input column and returns one sequence per result column.
    Batches are sliced by the size of the first input column. A result column replaces a passthrough
    column of the same name.
    """
    ship_library(df.sparkSession)
    result_schema = StructType.fromDDL(result_ddl)
    result_types = to_arrow_schema(result_schema).types
    passthrough = [
        name for name in keep_cols if name.lower() not in result_schema.names
    ]
    names = [*passthrough, *result_schema.names]
    projection = [*map(named, passthrough), *input_cols]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _slice_batch(batch, len(passthrough)):
                results = batch_fn(*chunk.columns[len(passthrough) :])
                arrays = [
                    pa.array(*args) for args in zip(results, result_types, strict=True)
                ]
                yield pa.record_batch(
                    [*chunk.columns[: len(passthrough)], *arrays], names=names
                )
        # Python workers are reused, and the next task may need this memory outside Arrow.
        pa.default_memory_pool().release_unused()

    output_schema = StructType(
        [*df.select(*projection[: len(passthrough)]).schema, *result_schema]
    )
    aliased_cols = [
        column.alias(f"c{index}") for index, column in enumerate(projection)
    ]
    return df.select(*aliased_cols).mapInArrow(process_batches, output_schema)


def build_list_array(values: np.ndarray, lengths: Sequence[int]) -> pa.ListArray:
    """Split a flat array into consecutive lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def _slice_batch(batch: pa.RecordBatch, column_index: int) -> Iterator[pa.RecordBatch]:
    values = batch.column(column_index)
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    slice_ids = (
        np.cumsum(length_fn(values).fill_null(0).to_numpy(), dtype=np.int64)
        // SLICE_SIZE
    )
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
    for start, end in pairwise([*starts, len(batch)]):
        yield batch.slice(start, end - start)
