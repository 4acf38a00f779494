"""Serve key lookups and timesheet-to-line joins without full table scans."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from shiftledger.functions.amounts import HOURS_TOTAL_TYPE, sum_or_zero
from shiftledger.model.tables import TABLES, TIMESHEET, TIMESHEET_LINE
from shiftledger.operators.unions import union_all
from shiftledger.sources import Database, JobRun, Output, Source, files
from shiftledger.sources.keyed_store import (
    BUCKET_ROWS,
    GROUP_ROWS,
    LAYOUT_MARKER,
    LAYOUTS,
    KeyedStore,
)


def serve_key_lookups(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    group_rows: int = GROUP_ROWS,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Write eight tables optimized for lookups on twelve keys, such as assignments by employee.

    `KeyedStore.open(spark, output).lookup(table, key, value)` then returns full rows, reading only
    the row groups (up to `group_rows` rows each) that contain the value. Other jobs can also use
    the output as their source. Returns the row count and id range per key value in the written data.
    """
    size_options = {"group_rows": group_rows, "bucket_rows": bucket_rows}
    run = JobRun.start(spark, "serve_key_lookups", source, output, **size_options)
    store = KeyedStore.write(run, list(LAYOUTS), **size_options)
    return union_all(
        _value_summary(store[table], table, key)
        for table, layout in LAYOUTS.items()
        for key in layout.lookup_keys
    )


def timesheet_totals(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Summarize each timesheet for approval: line count, total hours and out-of-period lines.

    If the source is the output of `serve_key_lookups` or of this job, nothing is shuffled or
    written. Otherwise both tables are first bucketed into the output folder, with about
    `bucket_rows` headers and lines per bucket.
    """
    if not isinstance(source, Database) and files.exists(
        spark, f"{source}/{LAYOUT_MARKER}"
    ):
        store = KeyedStore.open(spark, source)
    else:
        run = JobRun.start(
            spark, "timesheet_totals", source, output, bucket_rows=bucket_rows
        )
        store = KeyedStore.write(
            run, [TIMESHEET.name, TIMESHEET_LINE.name], bucket_rows=bucket_rows
        )
    header_columns = [TIMESHEET.key, "employee_id", "period_start", "period_end"]
    lines = store.timesheets_with_lines("left")
    return lines.groupBy(*header_columns).agg(
        count(TIMESHEET_LINE.key).alias("line_count"),
        sum_or_zero("hours", HOURS_TOTAL_TYPE).alias("total_hours"),
        expr(
            "count_if(work_date < period_start OR work_date > period_end) AS outside_period"
        ),
        expr("count_if(booked_at > approved_at) AS booked_after_approval"),
    )


def _value_summary(df: DataFrame, table: str, lookup_key: str) -> DataFrame:
    primary_key = TABLES[table].key
    summary = df.groupBy(col(lookup_key).cast("bigint").alias("key_value")).agg(
        count("*").alias("row_count"),
        F.min(primary_key).alias("first_row_id"),
        F.max(primary_key).alias("last_row_id"),
    )
    return summary.selectExpr(
        f"'{table}' AS table_name", f"'{lookup_key}' AS key_column", "*"
    )
