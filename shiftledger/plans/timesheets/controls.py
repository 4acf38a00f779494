"""Data quality checks for bookings that pass all constraints but would be paid or billed wrongly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_distinct, desc, expr

from shiftledger.functions.amounts import HOURS_TOTAL_TYPE, total
from shiftledger.functions.dates import day_bitmap_agg, month_start
from shiftledger.model.tables import TABLES
from shiftledger.operators.findings import collect_findings
from shiftledger.operators.numbering import take_first_rows
from shiftledger.operators.skew import SaltedKey, join_aggregate
from shiftledger.plans.timesheets.lines import join_timesheet_header
from shiftledger.sources import Database, Source, materialize, scratch_table

IS_UNLINKED = "order_id IS NULL OR assignment_id IS NULL"

_PARENT_COLUMNS = {
    "job_order": ["start_date AS order_start", "end_date AS order_end"],
    "timesheet": ["period_start", "period_end", "employee_id"],
    "job_assignment": [
        "start_date AS assigned_start",
        "end_date AS assigned_end",
        "order_id AS assigned_order",
        "employee_id AS assigned_employee",
    ],
}
_CONSISTENCY_CHECKS = {
    "outside_timesheet": "work_date NOT BETWEEN period_start AND period_end",
    "outside_order": "work_date NOT BETWEEN order_start AND order_end",
    "outside_assignment": "work_date NOT BETWEEN assigned_start AND assigned_end",
    "other_order": "order_id != assigned_order",
    "other_employee": "employee_id != assigned_employee",
}


def unlinked_timesheet_lines(
    spark: SparkSession, source: Source, limit: int | None = None
) -> DataFrame:
    """Return lines missing an order or an assignment; with `limit`, only the most recent."""
    db = Database.open(spark, source)
    lines_df = join_timesheet_header(
        db, db["timesheet_line"].filter(IS_UNLINKED), "employee_id"
    ).select(
        "timesheet_line_id",
        "employee_id",
        "work_date",
        "hours",
        "pay_type_id",
        "order_id",
        "assignment_id",
    )
    return take_first_rows(lines_df, [desc("work_date"), "timesheet_line_id"], limit)


def check_line_consistency(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per mismatch between a line and its stored timesheet, order or assignment."""
    db = Database.open(spark, source)
    joined_df = lines_df = db["timesheet_line"]
    for table, columns in _PARENT_COLUMNS.items():
        join_key = TABLES[table].key
        parent_df = db[table].selectExpr(join_key, *columns)
        joined_df = SaltedKey(lines_df, join_key, "timesheet_line_id").join(
            joined_df, parent_df, "left"
        )
    return collect_findings(joined_df, _CONSISTENCY_CHECKS).select(
        "timesheet_line_id", "finding"
    )


def daily_hours_over_cap(
    spark: SparkSession, source: Source, cap: int = 24
) -> DataFrame:
    """Return the days on which an employee's total hours exceed `cap`, the limit for one line."""
    db = Database.open(spark, source)
    return (
        _find_suspect_lines(db, also=f"hours > {cap}")
        .groupBy("employee_id", "work_date")
        .agg(
            total("hours", HOURS_TOTAL_TYPE).alias("total_hours"),
            count("*").alias("line_count"),
            count_distinct("order_id").alias("order_count"),
            F.max("hours").alias("largest_line"),
        )
        .filter(col("total_hours") > cap)
    )


def duplicate_bookings(spark: SparkSession, source: Source) -> DataFrame:
    """Return lines that duplicate an earlier line on employee, date, hours, pay type and order."""
    db = Database.open(spark, source)
    dedup_keys = ["employee_id", "work_date", "hours", "pay_type_id", "order_id"]
    lines_df = materialize(
        _find_suspect_lines(db).select("timesheet_line_id", *dedup_keys)
    )
    duplicate_groups_df = (
        lines_df.groupBy(*dedup_keys)
        .agg(
            F.min("timesheet_line_id").alias("original_line_id"),
            count("*").alias("copies"),
        )
        .filter("copies > 1")
    )
    return (
        join_aggregate(lines_df, duplicate_groups_df, dedup_keys, "inner")
        .filter("timesheet_line_id != original_line_id")
        .select(
            "timesheet_line_id",
            "original_line_id",
            "employee_id",
            "work_date",
            "hours",
            "copies",
        )
    )


def _find_suspect_lines(db: Database, also: str = "false") -> DataFrame:
    """Return all lines, with `employee_id`, for employee-months that have a repeated work date.

    Employee-months with a line matching the SQL predicate `also` are included too. A month has a
    repeated date if and only if it has more lines than distinct dates, which can be derived from
    per-timesheet aggregates. Only the lines in those months then need to be shuffled by employee.
    """
    lines_df = db["timesheet_line"].withColumn("month", month_start("work_date"))
    timesheet_stats_df = lines_df.groupBy("timesheet_id", "month").agg(
        day_bitmap_agg("work_date").alias("days"),
        count("*").alias("lines"),
        bool_or(expr(also)).alias("flagged"),
    )
    timesheets_df = materialize(
        join_timesheet_header(db, timesheet_stats_df, "employee_id")
    )
    suspect_months_df = (
        timesheets_df.groupBy("employee_id", "month")
        .agg(expr("any(flagged) OR sum(lines) > bit_count(bit_or(days)) AS suspect"))
        .filter("suspect")
    )
    suspect_timesheets_df = join_aggregate(
        timesheets_df, suspect_months_df, ["employee_id", "month"], "left_semi"
    )
    suspect_keys_df = scratch_table(
        suspect_timesheets_df.select("timesheet_id", "month", "employee_id")
    )
    salted_key = SaltedKey(lines_df, "timesheet_id", "timesheet_line_id")
    return salted_key.join(lines_df, suspect_keys_df, also_on=["month"])
