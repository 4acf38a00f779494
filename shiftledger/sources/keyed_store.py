"""Tables clustered for data skipping, so that key lookups skip most Parquet row groups.

Rows are sorted by their lookup keys, using a Hilbert curve for two independent keys. Min/max
statistics then prune most row groups, and dictionaries or Bloom filters prune the remaining ones
that lack the value. Timesheets and their lines are co-bucketed, so they join without a shuffle.
"""

from __future__ import annotations

import math
import os
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from shiftledger.model.tables import TABLES, TIMESHEET, TIMESHEET_LINE
from shiftledger.operators.clustering import with_hilbert_index
from shiftledger.sources import files
from shiftledger.sources.concurrency import map_concurrently
from shiftledger.sources.job_run import WRITE_OPTIONS, JobRun

LAYOUT_MARKER = "_layout.json"
GROUP_ROWS = 100_000
# A join sorts each bucket in one task, so size buckets by row count rather than compressed bytes.
BUCKET_ROWS = 1_000_000
MIN_BUCKETS, MAX_BUCKETS = 8, 100_000


@dataclass(frozen=True)
class Layout:
    """A table's lookup keys and storage layout.

    Rows are sorted by `keys`, all but the last of which must have low cardinality, then by the
    Hilbert index of the two `curve` columns, or by `period_start` if `has_period` is set.
    """

    keys: tuple[str, ...] = ()
    curve: tuple[str, ...] = ()
    has_period: bool = False
    is_bucketed: bool = False

    @property
    def lookup_keys(self) -> tuple[str, ...]:
        """All columns that support lookups."""
        return *self.keys, *self.curve


LAYOUTS = {
    "employee": Layout(("employee_status_id", "person_id")),
    "client_site": Layout(("client_company_id",)),
    "job_order": Layout(
        ("order_status_id",), curve=("client_company_id", "client_site_id")
    ),
    "job_assignment": Layout(curve=("order_id", "employee_id")),
    "timesheet": Layout(("employee_id",), has_period=True, is_bucketed=True),
    "timesheet_line": Layout(("timesheet_id",), is_bucketed=True),
    "invoice": Layout(("client_company_id",), has_period=True),
    "invoice_line": Layout(("invoice_id",)),
}


class KeyedStore:
    """A directory of tables clustered for key lookups."""

    def __init__(
        self, spark: SparkSession, folder: str, tables: Sequence[str], buckets: int
    ) -> None:
        self.tables = list(tables)
        self._spark = spark
        self._folder = folder
        self._buckets = buckets

    @classmethod
    def open(cls, spark: SparkSession, folder: str | os.PathLike) -> KeyedStore:
        """Open a completed store written by this or an earlier Spark session."""
        root = files.qualify_path(spark, os.fspath(folder))
        metadata = files.read_marker(spark, f"{root}/{LAYOUT_MARKER}")
        if metadata is None:
            raise FileNotFoundError(
                f"{folder} holds no tables that are laid out for lookups."
            )
        return cls(spark, root, **metadata)

    @classmethod
    def write(
        cls,
        run: JobRun,
        tables: Sequence[str],
        group_rows: int = GROUP_ROWS,
        bucket_rows: int = BUCKET_ROWS,
    ) -> KeyedStore:
        """Rewrite tables in their lookup layouts, keeping all rows unchanged, and commit the run."""
        spark = run.spark
        row_count = sum(
            run.db[table].count() for table in tables if LAYOUTS[table].is_bucketed
        )
        buckets = min(max(MIN_BUCKETS, math.ceil(row_count / bucket_rows)), MAX_BUCKETS)
        store = cls(spark, run.folder, tables, buckets)
        pending_tables = [table for table in tables if not run.is_written(table)]
        map_concurrently(
            spark, lambda table: store._write(run, table, group_rows), pending_tables
        )
        files.write_marker(
            spark, run.path(LAYOUT_MARKER), {"tables": tables, "buckets": buckets}
        )
        run.relocate({table: [run.path(table)] for table in tables})
        run.commit()
        return store

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self.tables:
            raise KeyError(f"{self._folder} doesn't hold {table}.")
        if LAYOUTS[table].is_bucketed:
            return self._spark.table(self._registered(table))
        return self._spark.read.schema(TABLES[table].ddl).parquet(
            f"{self._folder}/{table}"
        )

    def lookup(
        self,
        table: str,
        key_col: str,
        value: int,
        period: tuple[date, date] | None = None,
    ) -> DataFrame:
        """Return full rows where `key_col` equals `value` and that overlap `period`, if given."""
        layout = LAYOUTS[table]
        if key_col not in layout.lookup_keys:
            raise ValueError(
                f"{table} can be looked up by {', '.join(layout.lookup_keys)} only."
            )
        df = self[table].filter(col(key_col) == value)
        if period is None:
            return df
        if not layout.has_period:
            raise ValueError(f"{table} has no period to narrow a lookup by.")
        return df.filter(
            (col("period_end") >= period[0]) & (col("period_start") <= period[1])
        )

    def timesheets_with_lines(self, how: str = "inner") -> DataFrame:
        """Bucket-join timesheets to their lines, renaming the lines' `created_at` to `booked_at`."""
        lines_df = self[TIMESHEET_LINE.name].withColumnRenamed(
            "created_at", "booked_at"
        )
        return self[TIMESHEET.name].join(lines_df, TIMESHEET.key, how)

    def _write(self, run: JobRun, table: str, group_rows: int) -> None:
        spec, layout = TABLES[table], LAYOUTS[table]
        df = run.db[table].select(*spec.columns)
        sort_cols = list(layout.keys)
        if layout.curve:
            df = with_hilbert_index(df, *layout.curve, "_place")
            sort_cols += ["_place", *layout.curve]
        if layout.has_period:
            sort_cols.append("period_start")
        options = {"parquet.block.row.count.limit": group_rows}
        for key_col in layout.lookup_keys:
            options[f"parquet.bloom.filter.enabled#{key_col}"] = True
            options[f"parquet.bloom.filter.expected.ndv#{key_col}"] = group_rows
        if layout.is_bucketed:
            # Write one file per bucket, unless a bucket is large enough to be split across tasks.
            keyed_df = df.withColumn(
                "_bucket", pmod(F.hash(TIMESHEET.key), lit(self._buckets))
            )
            writer = keyed_df.hint("rebalance", "_bucket").select(*spec.columns).write
            bucketed_writer = writer.bucketBy(self._buckets, TIMESHEET.key).sortBy(
                *sort_cols, spec.key
            )
            table_writer = bucketed_writer.options(
                path=run.path(table), **WRITE_OPTIONS, **options
            )
            table_writer.saveAsTable(
                self._name(table), format="parquet", mode="overwrite"
            )
        else:
            # Sort by the primary key last, so that range partitioning can split hot keys.
            run.write(
                table,
                df.orderBy(*sort_cols, spec.key).select(*spec.columns),
                options=options,
            )

    def _registered(self, table: str) -> str:
        """Register a bucketed table in the catalog if needed, and return its name.

        Spark can only get bucketing metadata from the catalog.
        """
        location = f"{self._folder}/{table}".replace("\\", "\\\\").replace("'", "\\'")
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._name(table)} ({TABLES[table].ddl}) USING parquet "
            f"CLUSTERED BY ({TIMESHEET.key}) INTO {self._buckets} BUCKETS LOCATION '{location}'"
        )
        return self._name(table)

    def _name(self, table: str) -> str:
        return f"{table}_{sha256(self._folder.encode()).hexdigest()[:16]}"
