"""Pre-aggregate booked hours so that very large orders don't skew downstream joins.

Reports round amounts per timesheet line. An order's lines with the same hours and pay type have the
same amount, so they are counted first and priced once per group, which gives identical totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, expr, struct

from shiftledger.functions.amounts import (
    MONEY_TOTAL_TYPE,
    WEIGHTED_TOTAL_TYPE,
    total,
    weighted_hours,
)
from shiftledger.functions.dates import month_start
from shiftledger.operators.intervals import join_days_to_periods
from shiftledger.plans.timesheets.lines import get_countable_lines
from shiftledger.sources import Database, materialize

CLIENT_PERIOD_KEY = ["client_company_id", "period_start", "period_end"]


def count_lines_by_hours(
    db: Database,
    lines: DataFrame,
    *group_columns: Column | str,
    pool_whole_hours: bool = False,
) -> DataFrame:
    """Compute `line_count` by order, `group_columns` and per-line `weighted_hours`.

    With `pool_whole_hours`, `weighted_hours` holds only the fractional part, and the caller must
    add the group's `whole_hours`. This produces fewer rows with no loss of precision: rates have
    two decimal places, so whole hours never affect how an amount is rounded.
    """
    weighted_hours_col = weighted_hours(db.codes("pay_type").rows)
    if pool_whole_hours:
        # The cast truncates toward zero, so both parts of a negative value are negative.
        split_lines = lines.withColumn("hours", weighted_hours_col).withColumn(
            "whole", col("hours").cast("int")
        )
        fractional_hours = expr("CAST(hours - whole AS decimal(5,5))").alias(
            "weighted_hours"
        )
        return split_lines.groupBy("order_id", *group_columns, fractional_hours).agg(
            count("*").alias("line_count"), F.sum("whole").alias("whole_hours")
        )
    grouped = lines.groupBy("order_id", *group_columns, "hours", "pay_type_id")
    line_counts = grouped.agg(count("*").alias("line_count"))
    return line_counts.withColumn("weighted_hours", weighted_hours_col).drop(
        "hours", "pay_type_id"
    )


def monthly_line_counts(
    db: Database, lines: DataFrame, pool_whole_hours: bool = False
) -> DataFrame:
    """Pre-aggregate the countable lines by `month`, the first day of the work date's month."""
    month = month_start("work_date").alias("month")
    return count_lines_by_hours(
        db, get_countable_lines(db, lines), month, pool_whole_hours=pool_whole_hours
    )


def total_hours() -> Column:
    """Return an aggregate expression that sums weighted hours over pre-aggregated lines."""
    return total(expr("weighted_hours * line_count"), WEIGHTED_TOTAL_TYPE)


def total_net(rate_sql: str = "hourly_rate_huf") -> Column:
    """Return an aggregate expression that sums net amounts over pre-aggregated lines.

    Each line's amount is rounded to two decimal places before summing.
    """
    return total(
        expr(f"round(weighted_hours * {rate_sql}, 2) * line_count"), MONEY_TOTAL_TYPE
    )


def get_order_billing_terms(db: Database, *extra_columns: str) -> DataFrame:
    """Return each order's client and hourly rate, plus any `extra_columns`."""
    return db["job_order"].select(
        "order_id", "client_company_id", "hourly_rate_huf", *extra_columns
    )


def hours_per_period(db: Database, periods: DataFrame) -> DataFrame:
    """Compute `worked_hours` per distinct client and period, for each order that has lines.

    Only months that overlap a period are read. Before the range join with the periods, hours are
    pre-aggregated to one row per order and month, holding an array of daily totals.
    """
    valid_periods = periods.select(*CLIENT_PERIOD_KEY).filter(
        "period_start <= period_end"
    )
    monthly_hours = materialize(
        get_countable_lines(db, db.lines_around(valid_periods))
        .groupBy("order_id", "work_date")
        .agg(F.sum("weighted_hours").alias("hours"))
        .groupBy("order_id", month_start("work_date").alias("month"))
        .agg(collect_list(struct("work_date", "hours")).alias("days"))
        .join(db["job_order"].select("order_id", "client_company_id"), "order_id")
    )
    distinct_periods = valid_periods.distinct().withColumn(
        "first_month", month_start("period_start")
    )
    hours_in_period = expr(
        "aggregate(days, CAST(0 AS decimal(18,5)), (hours, day) -> "
        "IF(day.work_date >= period_start AND day.work_date <= period_end, "
        "CAST(hours + day.hours AS decimal(18,5)), hours))"
    )
    join_keys = ["client_company_id"]
    joined = join_days_to_periods(
        monthly_hours, distinct_periods, join_keys, "month", "first_month", "period_end"
    )
    worked_hours = F.sum(hours_in_period).alias("worked_hours")
    return joined.groupBy(*CLIENT_PERIOD_KEY, "order_id").agg(worked_hours)
