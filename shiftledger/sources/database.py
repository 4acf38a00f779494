"""Read access to the declared tables, stored as Parquet."""

from __future__ import annotations

import os
import posixpath
from collections.abc import Iterable, Mapping, Sequence
from copy import copy
from datetime import date
from functools import reduce
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, isnotnull
from pyspark.sql.types import StructType

from shiftledger.functions.dates import month_start, year_month
from shiftledger.functions.document_numbers import max_serial
from shiftledger.model.codes import CODE_LISTS, EDITABLE_CODE_LISTS
from shiftledger.model.spec import TableSpec
from shiftledger.model.tables import TABLES, TIMESHEET_LINE
from shiftledger.operators.skew import SaltedKey
from shiftledger.sources import files
from shiftledger.sources.code_list import MAX_CODES, CodeList
from shiftledger.sources.key_range import KeyRange

MANIFEST = "_tables.json"

# Extra columns that jobs write alongside a table's declared schema.
MONTH_PARTITION = "year_month"
QUARANTINE_REASON = "broken_rules"


class SchemaMismatchError(ValueError):
    """Raised when a table's files don't match its declared columns and types."""


class Database:
    """An immutable snapshot of the tables. `db["job_order"]` returns a table as a DataFrame.

    A database is opened from an export, which holds a file or directory `<table>.parquet` per table,
    or from the output of a job, whose manifest lists the directories that make up each table.
    """

    def __init__(
        self, spark: SparkSession, table_paths: Mapping[str, Sequence[str]]
    ) -> None:
        self.spark = spark
        self.folders = {name: list(paths) for name, paths in table_paths.items()}
        self._extra_rows: dict[str, list[DataFrame]] = {}
        self._frames: dict[str, DataFrame] = {}
        self._key_ranges: dict[str, KeyRange] = {}
        self._serials: dict[str, int] = {}
        self._code_lists: dict[str, CodeList] = {}

    @classmethod
    def open(cls, spark: SparkSession, source: Source) -> Database:
        """Open the database in a directory. An existing `Database` is returned unchanged."""
        if isinstance(source, Database):
            return source
        root = files.qualify_path(spark, os.fspath(source))
        paths = {name: f"{root}/{name}.parquet" for name in TABLES}
        export_paths = {
            name: [path]
            for name, path in paths.items()
            if name not in CODE_LISTS
            or name in EDITABLE_CODE_LISTS
            and files.exists(spark, path)
        }
        return cls(
            spark, files.read_marker(spark, f"{root}/{MANIFEST}") or export_paths
        )

    @property
    def paths(self) -> list[str]:
        """The file and directory paths of all tables."""
        return [path for paths in self.folders.values() for path in paths]

    def __contains__(self, name: str) -> bool:
        if name not in self.folders:
            return name in CODE_LISTS
        paths = self.folders[name]
        return not paths or any(files.exists(self.spark, path) for path in paths)

    def __getitem__(self, name: str) -> DataFrame:
        if name in CODE_LISTS:
            return self.codes(name).to_frame(self.spark)
        if name not in self._frames:
            self._frames[name] = self._read(TABLES[name], self.leaves(name))
        return self._frames[name]

    def stamp(self, *names: str) -> str:
        """Return a fingerprint of the given tables' files, for change detection."""
        paths = (path for name in names for path in self.folders.get(name, ()))
        return files.stamp(self.spark, paths)

    def codes(self, name: str) -> CodeList:
        """Return the code list stored in this database, falling back to its default values."""
        if name not in self.folders:
            return CodeList.starting(name)
        if name not in self._code_lists:
            rows = self._read(TABLES[name], self.folders[name]).take(MAX_CODES + 1)
            self._code_lists[name] = CodeList(name, (row.asDict() for row in rows))
        return self._code_lists[name]

    def leaves(self, name: str) -> list[str]:
        """Return a table's paths, expanding month-partitioned ones into partition directories."""
        if name != TIMESHEET_LINE.name:
            return self.folders[name]
        return [
            leaf_path
            for path in self.folders[name]
            for leaf_path in files.matching(self.spark, f"{path}/{MONTH_PARTITION}=*")
            or [path]
        ]

    def or_empty(self, name: str) -> DataFrame:
        """Return a table, or an empty DataFrame with its schema if it doesn't exist yet."""
        return self[name] if name in self else self._read(TABLES[name], [])

    def lines_worked(self, first_day: date, last_day: date) -> DataFrame:
        """Return the timesheet lines in a date range, without listing files in other partitions."""
        first_month = first_day.isoformat()[:7]
        last_month = last_day.isoformat()[:7]
        leaf_paths = self.leaves(TIMESHEET_LINE.name)
        paths = [
            path
            for path in leaf_paths
            if first_month
            <= (_parse_partition_month(path) or first_month)
            <= last_month
        ]
        return self._read(TIMESHEET_LINE, paths).filter(
            _work_date_predicate(first_day, last_day)
        )

    def lines_around(self, periods_df: DataFrame) -> DataFrame:
        """Return a superset of the timesheet lines in each `period_start` to `period_end` range.

        Lines that fall between periods may be included. Month-partitioned lines are semi-joined to
        the periods' months to trigger dynamic partition pruning. The number of months is bounded
        by the calendar, so they are safe to broadcast.
        """
        valid_periods_df = periods_df.filter("period_start <= period_end")
        first_day, last_day = valid_periods_df.agg(
            F.min("period_start"), F.max("period_end")
        ).first()
        leaf_paths = self.leaves(TIMESHEET_LINE.name)
        lines_df = self._read(
            TIMESHEET_LINE,
            [path for path in leaf_paths if not _parse_partition_month(path)],
        )
        if partitioned_dfs := self._read_months(
            filter(_parse_partition_month, leaf_paths)
        ):
            months_df = broadcast(_get_covered_months(valid_periods_df))
            pruned_df = reduce(DataFrame.union, partitioned_dfs).join(
                months_df, MONTH_PARTITION, "left_semi"
            )
            lines_df = lines_df.unionByName(pruned_df.drop(MONTH_PARTITION))
        return lines_df.filter(
            _work_date_predicate(first_day or date.max, last_day or date.min)
        )

    def highest_id(self, name: str) -> int:
        """Return a table's maximum primary key, or 0 if the table is empty or missing."""
        return self._key_range(name).highest if name in self else 0

    def last_serial(self, name: str, number_col: str) -> int:
        """Return the maximum serial in a document number column.

        The same scan caches the key range used by `highest_id`.
        """
        if name not in self:
            return 0
        if name not in self._serials:
            stats = KeyRange.measure(
                self[name], TABLES[name].key, max_serial(number_col)
            )
            self._key_ranges[name], (self._serials[name],) = stats
        return self._serials[name]

    def attach(self, df: DataFrame, table: str, /, **columns: str) -> DataFrame:
        """Left join columns from `table` on its primary key. Unmatched rows get nulls.

        Keywords are the output aliases: `attach(lines, "job_order", rate="hourly_rate_huf")`.
        """
        join_key = TABLES[table].key
        select_exprs = (f"{column} AS {alias}" for alias, column in columns.items())
        return df.join(
            self[table].selectExpr(join_key, *select_exprs), join_key, "left"
        )

    def mark_stored(self, df: DataFrame, table: str, flag_col: str) -> DataFrame:
        """Add a non-null boolean `flag_col`: whether each row's foreign key exists in `table`."""
        key_range = self._key_range(table)
        return (
            key_range.mark(df, flag_col)
            if key_range.is_dense
            else self._mark_by_join(df, table, flag_col)
        )

    def with_rows(self, name: str, df: DataFrame) -> Database:
        """Return a copy of this database with `df` appended to a table. Nothing is written."""
        extended_db = copy(self)
        extended_db._extra_rows = {
            **self._extra_rows,
            name: [*self._extra_rows.get(name, ()), df],
        }
        extended_db._frames = {
            n: cached_df for n, cached_df in self._frames.items() if n != name
        }
        extended_db._key_ranges = {
            n: key_range for n, key_range in self._key_ranges.items() if n != name
        }
        extended_db._serials = {
            n: serial for n, serial in self._serials.items() if n != name
        }
        return extended_db

    def require_declared_schema(self, name: str) -> None:
        """Raise `SchemaMismatchError` unless a table's files have exactly the declared columns."""
        spec = TABLES[name]
        expected = {(column.name, column.type) for column in spec.fields}
        for path in self.folders[name]:
            # An empty partitioned write leaves no data files to infer a schema from.
            if (
                files.exists(self.spark, f"{path}/_SUCCESS")
                and files.size(self.spark, path) == 0
            ):
                continue
            actual = {
                (column, sql_type)
                for column, sql_type in self.spark.read.parquet(
                    path, mergeSchema=True
                ).dtypes
                if column not in (*spec.computed, MONTH_PARTITION, QUARANTINE_REASON)
            }
            if actual != expected:
                raise SchemaMismatchError(
                    f"{name} in {path}: lacks {sorted(expected - actual)}, "
                    f"has undeclared {sorted(actual - expected)}"
                )

    def _key_range(self, name: str) -> KeyRange:
        if name not in self._key_ranges:
            self._key_ranges[name] = KeyRange.of(self[name], TABLES[name].key)
        return self._key_ranges[name]

    def _mark_by_join(self, df: DataFrame, table: str, flag_col: str) -> DataFrame:
        """Flag existing foreign keys with a join, salted by the first column of `df` (its id).

        Salting handles the skew from parents with very many child rows.
        """
        join_key = TABLES[table].key
        parents_df = self[table].selectExpr(join_key, f"true AS {flag_col}")
        joined_df = SaltedKey(df, join_key, df.columns[0]).join(df, parents_df, "left")
        return joined_df.withColumn(flag_col, isnotnull(flag_col))

    def _read_months(self, partition_paths: Iterable[str]) -> list[DataFrame]:
        """Read timesheet line partitions with their month column, in one scan per base path."""
        schema = f"{TIMESHEET_LINE.ddl}, {MONTH_PARTITION} string"
        return [
            self.spark.read.schema(schema)
            .option("basePath", base_path)
            .parquet(*month_paths)
            for base_path, month_paths in groupby(
                sorted(partition_paths), posixpath.dirname
            )
        ]

    def _read(self, spec: TableSpec, paths: Sequence[str]) -> DataFrame:
        columns = [
            *spec.columns,
            *(f"{sql} AS {name}" for name, sql in spec.computed.items()),
        ]
        dfs = [
            read_parquet_paths(self.spark, paths, spec.ddl),
            *self._extra_rows.get(spec.name, ()),
        ]
        return reduce(DataFrame.unionByName, (df.selectExpr(*columns) for df in dfs))


Source = str | os.PathLike | Database


def read_parquet_paths(
    spark: SparkSession, paths: Sequence[str], schema: str | StructType
) -> DataFrame:
    """Read zero or more Parquet files or directories with an explicit schema."""
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else create_empty_df(spark, schema)
    )


def create_empty_df(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)


def _parse_partition_month(path: str) -> str | None:
    """Return the month in a partition directory's name, or None if it isn't a month partition."""
    partition_col, _, month = posixpath.basename(path).partition("=")
    return month if partition_col == MONTH_PARTITION else None


def _get_covered_months(periods_df: DataFrame) -> DataFrame:
    """Return the distinct months that the periods overlap.

    Only the latest-ending period for each start month is exploded.
    """
    ranges_df = periods_df.groupBy(month_start("period_start").alias("first")).agg(
        F.max("period_end").alias("last")
    )
    months_df = ranges_df.selectExpr(
        "explode(sequence(first, last, INTERVAL 1 MONTH)) AS month"
    )
    return months_df.select(year_month("month")).distinct()


def _work_date_predicate(first_day: date, last_day: date) -> str:
    return f"work_date BETWEEN DATE '{first_day}' AND DATE '{last_day}'"
