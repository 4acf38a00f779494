"""Output management for a single, resumable job run.

A job never modifies its source. It writes appended rows and rewritten tables to its own directory,
then commits a manifest that makes the directory the next database snapshot. Readers see no changes
until the commit. After an interruption, repeating the same call writes only the missing outputs.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from shiftledger.functions.dates import month_start, year_month
from shiftledger.model.tables import TABLES, TIMESHEET_LINE
from shiftledger.sources import files
from shiftledger.sources.concurrency import map_concurrently
from shiftledger.sources.database import (
    MANIFEST,
    MONTH_PARTITION,
    Database,
    Source,
    create_empty_df,
)
from shiftledger.sources.scratch import new_scratch_path

logger = logging.getLogger(__name__)

OWNER_MARKER = "_run.json"

# Resuming requires a `_SUCCESS` file in each completed output, regardless of cluster defaults.
WRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}

# Each month's lines are hashed into this many splits, keeping ranges of timesheet ids together.
SPLITS_PER_MONTH = 8
TIMESHEETS_PER_RUN = 16_384

Output = str | os.PathLike | None


class OutputInUse(ValueError):
    """Raised when the output directory holds anything but an earlier attempt of the same run."""


@dataclass(frozen=True)
class Changes:
    """The outputs of a step: appended rows, replaced tables, and reports such as rejected rows."""

    appended: Mapping[str, DataFrame] = field(default_factory=dict)
    replaced: Mapping[str, DataFrame] = field(default_factory=dict)
    reports: Mapping[str, DataFrame] = field(default_factory=dict)

    def __or__(self, other: Changes) -> Changes:
        """Merge two change sets, which must cover different tables and reports."""
        return Changes(
            dict(**self.appended, **other.appended),
            dict(**self.replaced, **other.replaced),
            dict(**self.reports, **other.reports),
        )


class JobRun:
    """A job's source database and output directory. `db` is updated as changes are written."""

    def __init__(self, db: Database, folder: str) -> None:
        self.spark = db.spark
        self.db = db
        self.folder = folder

    @classmethod
    def start(
        cls,
        spark: SparkSession,
        job: str,
        source: Source,
        output: Output,
        **parameters: object,
    ) -> JobRun:
        """Start a run, or resume one with the same job, source data and parameters.

        If `output` is None, the run uses a new directory under `spark.checkpoint.dir`.
        """
        db = Database.open(spark, source)
        run_metadata = {
            "job": job,
            "parameters": {name: str(value) for name, value in parameters.items()},
        }
        if output is not None:
            run_metadata["source_bytes"] = {
                path: files.size(spark, path) for path in db.paths
            }
        return cls(db, _claim_output_folder(db, output, run_metadata))

    @classmethod
    def standing(
        cls,
        spark: SparkSession,
        job: str,
        source: Source,
        output: Output,
        **fixed_params: int | str,
    ) -> JobRun:
        """Start a run of an incremental job that reuses one output directory as its source changes.

        Raises `OutputInUse` if earlier runs in the directory had different `fixed_params`.
        """
        db = Database.open(spark, source)
        return cls(db, _claim_output_folder(db, output, {"job": job, **fixed_params}))

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.folder}/{name}"

    def is_written(self, name: str) -> bool:
        """Return whether this attempt or an earlier one completed the output."""
        return files.exists(self.spark, self.path(f"{name}/_SUCCESS"))

    def read(self, name: str, schema: str | StructType) -> DataFrame:
        """Read an output, or return an empty DataFrame if it doesn't exist yet."""
        if not files.exists(self.spark, self.path(name)):
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(self.path(name))

    def write(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | list[str] | None = None,
        options: Mapping[str, object] | None = None,
    ) -> DataFrame:
        """Write an output unless an earlier attempt completed it, then read it back.

        This can only overwrite incomplete output from the run being resumed.
        """
        if not self.is_written(name):
            logger.info("Writing %s", self.path(name))
            writer = df.write.options(**WRITE_OPTIONS, **options or {})
            writer.parquet(self.path(name), mode="overwrite", partitionBy=partition_by)
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def write_table(
        self,
        name: str,
        table: str,
        df: DataFrame,
        *partition_cols: str,
        is_spread: bool = False,
    ) -> DataFrame:
        """Like `write`, but apply the table's sort order and partition timesheet lines by month.

        Set `is_spread` to skip the shuffle when the caller has already repartitioned `df`.
        """
        columns = df.columns
        if not is_spread:
            df = repartition_for_write(table, df)
        if table == TIMESHEET_LINE.name:
            df = df.withColumn(MONTH_PARTITION, year_month("work_date"))
            partition_cols = (*partition_cols, MONTH_PARTITION)
        sort_cols = (*partition_cols, *TABLES[table].sort_by)
        sorted_df = df.sortWithinPartitions(*sort_cols) if sort_cols else df
        return self.write(name, sorted_df, list(partition_cols) or None).select(
            *columns
        )

    def write_all(self, outputs: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write several outputs concurrently and return the written DataFrames by name."""
        return map_concurrently(
            self.spark, lambda name: self.write(name, outputs[name]), outputs
        )

    def step(self, name: str, build_df: Callable[[], DataFrame]) -> DataFrame:
        """Like `write`, for DataFrames that are expensive to plan: skip `build_df` if complete."""
        if self.is_written(name):
            return self.spark.read.parquet(self.path(name))
        return self.write(name, build_df())

    def steps(
        self, folder: str, /, **builders: Callable[[], DataFrame]
    ) -> list[DataFrame]:
        """Run independent steps concurrently, writing under `folder`, and return their outputs."""

        def run_step(name: str) -> DataFrame:
            return self.step(f"{folder}/{name}", builders[name])

        return list(map_concurrently(self.spark, run_step, builders).values())

    def stage(self, changes: Changes) -> None:
        """Write changes and make them visible in `db`, without publishing them to other readers.

        An append writes only the new rows, as an additional directory of the table. A run can
        replace each table once and append to it once.
        """
        writes = [partial(self.write, name, df) for name, df in changes.reports.items()]
        table_paths = {}
        for table, df in changes.replaced.items():
            writes.append(
                partial(
                    self.write_table, table, table, _select_stored_columns(table, df)
                )
            )
            table_paths[table] = [self.path(table)]
        for table, df in changes.appended.items():
            name = f"{table}_appended"
            writes.append(
                partial(
                    self.write_table, name, table, _select_stored_columns(table, df)
                )
            )
            existing_paths = self.db.folders[table] if table in self.db else []
            table_paths[table] = [
                *table_paths.get(table, existing_paths),
                self.path(name),
            ]
        map_concurrently(self.spark, lambda write: write(), writes)
        self.relocate(table_paths)

    def relocate(self, table_paths: Mapping[str, Sequence[str]]) -> None:
        """Update `db` to read the given tables from new paths."""
        self.db = Database(self.spark, {**self.db.folders, **table_paths})

    def commit(self, changes: Changes | None = None) -> None:
        """Stage any final changes and write the manifest to publish the output as a database."""
        if changes is not None:
            self.stage(changes)
        files.write_marker(self.spark, self.path(MANIFEST), self.db.folders)
        logger.info("Published the database in %s", self.folder)


def repartition_for_write(table: str, df: DataFrame) -> DataFrame:
    """Rebalance timesheet lines to the advisory partition size; return other tables unchanged.

    Each task sorts everything it writes, and lines compress so well that one input split can hold
    many millions of rows.
    """
    if table != TIMESHEET_LINE.name:
        return df
    split_id = expr(
        f"pmod(hash(timesheet_id div {TIMESHEETS_PER_RUN}), {SPLITS_PER_MONTH})"
    )
    keyed_df = df.withColumn("_share", F.hash(month_start("work_date"), split_id))
    return keyed_df.hint("rebalance", "_share").drop("_share")


def _select_stored_columns(table: str, df: DataFrame) -> DataFrame:
    return df.select(*TABLES[table].columns, *TABLES[table].computed)


def _claim_output_folder(
    db: Database, output: Output, run_metadata: Mapping[str, object]
) -> str:
    """Claim a directory with an ownership marker, so that a job only overwrites its own files."""
    spark = db.spark
    output_path = (
        new_scratch_path(spark, run_metadata["job"])
        if output is None
        else os.fspath(output)
    )
    folder = files.qualify_path(spark, output_path)
    if any(path.startswith(f"{folder}/") for path in db.paths):
        raise OutputInUse(
            f"{folder} holds tables that this run reads; choose another folder."
        )
    marker_path = f"{folder}/{OWNER_MARKER}"
    if files.read_marker(spark, marker_path) != run_metadata:
        if files.size(spark, folder) > 0:
            raise OutputInUse(
                f"{folder} holds other data or another run; choose an empty folder."
            )
        files.write_marker(spark, marker_path, run_metadata)
    logger.info("Running %s in %s", run_metadata["job"], folder)
    return folder
