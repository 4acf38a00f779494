"""Aggregate hours per employee.

Lines are pre-aggregated per timesheet before the join to their headers. A timesheet's lines are
co-located, so most of the aggregation happens map-side, before any shuffle.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from shiftledger.functions.amounts import (
    HOURS_TOTAL_TYPE,
    WEIGHTED_TOTAL_TYPE,
    total,
    weighted_hours,
)
from shiftledger.functions.dates import (
    day_bitmap_agg,
    get_lookback_period,
    month_start,
    year_month,
)
from shiftledger.model.codes import PayType
from shiftledger.model.context import RUN_DATE
from shiftledger.operators.numbering import rank_top_n
from shiftledger.plans.staffing.roster import get_employees_with_names
from shiftledger.plans.timesheets.lines import join_timesheet_header
from shiftledger.sources import Database, Source

_HOURS_COLUMNS = {pay_type: f"{pay_type.name.lower()}_hours" for pay_type in PayType}


def top_employees_by_hours(
    spark: SparkSession,
    source: Source,
    run_date: date = RUN_DATE,
    days: int = 14,
    limit: int | None = 5,
) -> DataFrame:
    """Return the top employees by weighted hours over the lookback period before `run_date`."""
    db = Database.open(spark, source)
    timesheet_totals_df = (
        db.lines_worked(*get_lookback_period(run_date, days))
        .filter(db.codes("pay_type").is_known())
        .groupBy("timesheet_id")
        .agg(F.sum("hours").alias("hours"), _sum_weighted_hours(db))
    )
    employee_totals_df = (
        join_timesheet_header(db, timesheet_totals_df, "employee_id")
        .groupBy("employee_id")
        .agg(
            total("hours", HOURS_TOTAL_TYPE).alias("raw_hours"),
            total("weighted_hours", WEIGHTED_TOTAL_TYPE).alias("weighted_hours"),
        )
        .join(get_employees_with_names(db), "employee_id")
        .select(
            "employee_id", "employee_number", "full_name", "raw_hours", "weighted_hours"
        )
    )
    return rank_top_n(
        employee_totals_df, [desc("weighted_hours"), "employee_id"], limit
    )


def payroll_hours_monthly(spark: SparkSession, source: Source) -> DataFrame:
    """Return each employee's monthly hours by pay type, plus unsubmitted and unapproved hours.

    Pay types added beyond `PayType` are included in all totals but have no dedicated column.
    """
    db = Database.open(spark, source)
    timesheet_totals_df = (
        db["timesheet_line"]
        .filter(db.codes("pay_type").is_known())
        .groupBy("timesheet_id", month_start("work_date").alias("month"))
        .agg(
            day_bitmap_agg("work_date").alias("days"),
            F.sum("hours").alias("hours"),
            _sum_weighted_hours(db),
            *(
                _sum_hours_where(f"pay_type_id = {pay_type}", name)
                for pay_type, name in _HOURS_COLUMNS.items()
            ),
        )
    )
    return (
        join_timesheet_header(
            db, timesheet_totals_df, "employee_id", "submitted_at", "approved_at"
        )
        .groupBy("employee_id", year_month("month"))
        .agg(
            expr("bit_count(bit_or(days)) AS days_worked"),
            *(
                total(name, HOURS_TOTAL_TYPE).alias(name)
                for name in _HOURS_COLUMNS.values()
            ),
            total("weighted_hours", WEIGHTED_TOTAL_TYPE).alias("weighted_hours"),
            _sum_hours_where("submitted_at IS NULL", "unsubmitted_hours"),
            _sum_hours_where(
                "submitted_at IS NOT NULL AND approved_at IS NULL", "unapproved_hours"
            ),
        )
    )


def _sum_weighted_hours(db: Database) -> Column:
    return F.sum(weighted_hours(db.codes("pay_type").rows)).alias("weighted_hours")


def _sum_hours_where(condition: str, alias: str) -> Column:
    return total(expr(f"IF({condition}, hours, 0.00)"), HOURS_TOTAL_TYPE).alias(alias)
