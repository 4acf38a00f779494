"""Helpers for running vectorized Arrow and NumPy code on executors in bounded-size batches."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from pathlib import Path
from typing import Any
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shiftledger.sources import files
from shiftledger.sources.scratch import new_scratch_path

BATCH_TEXT_BYTES = 4 << 20

ColumnBatch = Mapping[str, Any]

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_contexts_with_package: WeakSet = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Zip this package and ship it to the executors, so it doesn't have to be installed there."""
    sc = spark.sparkContext
    # If the package was imported from an archive, spark-submit has already shipped it.
    if sc in _contexts_with_package or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.write(source, source.relative_to(_PACKAGE_DIR.parent))
    path = f"{new_scratch_path(spark, _PACKAGE_DIR.name)}.zip"
    files.write_bytes(spark, path, buffer.getvalue())
    sc.addPyFile(path)
    _contexts_with_package.add(sc)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[ColumnBatch]],
    schema: str,
) -> DataFrame:
    """Run `mapInArrow` with a function that yields mappings of column name to list or array."""
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)
            # Without this, a worker retains its peak memory even while idle.
            pa.default_memory_pool().release_unused()
        release_memory()

    return df.mapInArrow(process_partition, schema)


def release_memory() -> None:
    """Return unused memory to the OS. Arrow and NumPy use separate heaps, so release both."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_text_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], ColumnBatch], schema: str
) -> DataFrame:
    """Apply a function to batches of whole documents, each with a few megabytes of text."""
    return map_partitions(
        df, lambda batches: map(func, rebatch_by_text_size(batches)), schema
    )


def apply_in_groups(
    dfs: Sequence[DataFrame],
    keys: Sequence[str],
    func: Callable[..., ColumnBatch],
    schema: str,
) -> DataFrame:
    """Apply a function to each group of one DataFrame, or each cogroup of two.

    The caller is responsible for bounding group sizes.
    """
    ship_package(dfs[0].sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_groups(*groups: pa.Table) -> pa.Table:
        return pa.Table.from_pydict(func(*groups), arrow_schema)

    grouped, *others = (df.groupBy(*keys) for df in dfs)
    if others:
        return grouped.cogroup(*others).applyInArrow(
            lambda left, right: process_groups(left, right), schema
        )
    return grouped.applyInArrow(lambda group: process_groups(group), schema)


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], n_bytes: int = BATCH_TEXT_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows in order, ending each batch at the row that brings its text size to `n_bytes`."""
    pending: list[pa.RecordBatch] = []
    remaining_bytes = n_bytes
    for batch in batches:
        offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy() + 1)
        start = 0
        while (
            end := np.searchsorted(offsets, offsets[start] + remaining_bytes)
        ) <= len(batch):
            yield pa.concat_batches([*pending, batch[start:end]])
            pending, remaining_bytes, start = [], n_bytes, end
        if start < len(batch):
            pending.append(batch[start:])
            remaining_bytes -= offsets[-1] - offsets[start]
    if pending:
        yield pa.concat_batches(pending)


def rows_to_columns(names: Iterable[str], rows: Iterable[tuple]) -> ColumnBatch:
    """Transpose row tuples into one list per column."""
    rows = list(rows)
    return {name: [row[i] for row in rows] for i, name in enumerate(names)}


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length) into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask that marks the start of each run of equal keys."""
    mask = np.zeros(len(keys[0]), bool)
    mask[:1] = True
    for key in keys:
        mask[1:] |= key[1:] != key[:-1]
    return mask
