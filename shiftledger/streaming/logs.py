"""Append-only streaming outputs, stored as one Parquet partition per micro-batch."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from shiftledger.operators.skew import join_aggregate
from shiftledger.sources import JobRun, files

# Compaction interval: a batch whose id is a multiple of this writes a full snapshot of a keyed log.
FOLD_EVERY = 16
LOG_MARKER = "_log.json"


class BatchLog:
    """Append-only output partitioned by batch id, which makes batch replays idempotent."""

    def __init__(self, run: JobRun, name: str, schema: str | StructType) -> None:
        self._run = run
        self._name = name
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    @property
    def next_batch(self) -> int:
        """The batch id that follows the last committed batch."""
        return _get_next_batch_id(self._run.spark, self._run.path(self._name))

    def append(self, batch: int, df: DataFrame) -> DataFrame:
        """Write a batch unless it is already committed, and return the stored rows."""
        return self._run.write(
            f"{self._name}/batch={batch}", df.select(*self._schema.names)
        )

    def read(self, since: int = 0, before: int | None = None) -> DataFrame:
        """Read all batches, or only those with ids in the range [since, before)."""
        return self.read_numbered(since, before).drop("batch")

    def read_numbered(self, since: int = 0, before: int | None = None) -> DataFrame:
        """Like `read`, but include the `batch` partition column."""
        df = self._run.read(
            self._name, StructType([*self._schema]).add("batch", "long")
        )
        df = df.filter(f"batch >= {since}")
        return df if before is None else df.filter(f"batch < {before}")


class KeyedLog(BatchLog):
    """Merge-on-read keyed state. Each batch appends changed keys; reads use each key's latest batch."""

    def __init__(
        self, run: JobRun, name: str, schema: str, key: str, checkpoint: str
    ) -> None:
        """Open the log in a per-checkpoint folder, since batch ids restart at 0 for each checkpoint."""
        super().__init__(run, f"{name}/{checkpoint}", schema)
        self._key = key
        metadata = {"folder": checkpoint, "schema": schema, "key": key}
        files.write_marker(run.spark, run.path(f"{name}/{LOG_MARKER}"), metadata)

    def latest(
        self, before: int | None = None, of: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest rows per key, optionally before a batch or only for the keys in `of`."""
        before = self.next_batch if before is None else before
        df = self.read_numbered(_get_last_compaction_batch(before), before)
        if of is not None:
            df = join_aggregate(
                df, of.select(self._key).distinct(), [self._key], "left_semi"
            )
        return _get_latest_records(df, self._key)

    def upsert(self, batch: int, df: DataFrame) -> None:
        """Upsert `df`, replacing all existing rows with the same keys. Must be called for every batch."""
        df = df.to(self._schema)
        if batch and batch % FOLD_EVERY == 0:
            changed_keys = df.select(self._key).distinct()
            unchanged = join_aggregate(
                self.latest(batch), changed_keys, [self._key], "left_anti"
            )
            df = df.unionByName(unchanged)
        self.append(batch, df)


def read_latest(spark: SparkSession, folder: str | os.PathLike) -> DataFrame:
    """Read the latest rows per key from the keyed log in `folder`."""
    metadata = files.read_marker(spark, f"{folder}/{LOG_MARKER}")
    if metadata is None:
        raise FileNotFoundError(f"{folder} holds no keyed log.")
    path = f"{folder}/{metadata['folder']}"
    df = spark.read.schema(f"{metadata['schema']}, batch bigint").parquet(path)
    before = _get_next_batch_id(spark, path)
    committed = df.filter(
        col("batch").between(_get_last_compaction_batch(before), before - 1)
    )
    return _get_latest_records(committed, metadata["key"])


def _get_next_batch_id(spark: SparkSession, folder: str) -> int:
    success_markers = files.matching(spark, f"{folder}/batch=*/_SUCCESS")
    batch_ids = (
        int(path.split("/")[-2].removeprefix("batch=")) for path in success_markers
    )
    return max(batch_ids, default=-1) + 1


def _get_last_compaction_batch(before: int) -> int:
    return (before - 1) // FOLD_EVERY * FOLD_EVERY


def _get_latest_records(df: DataFrame, key: str) -> DataFrame:
    latest_batches = df.groupBy(key).agg(F.max("batch").alias("batch"))
    return join_aggregate(df, latest_batches, [key, "batch"], "left_semi").drop("batch")
