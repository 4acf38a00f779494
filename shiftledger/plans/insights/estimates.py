"""Approximate aggregates from sketches: bounded-size summaries built per task and then merged."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
)

from shiftledger.functions.dates import month_start
from shiftledger.plans.timesheets.lines import join_timesheet_header
from shiftledger.sources import Database, Source

# Counts up to 2^13 are exact; above that, the standard error is about 1.1%.
_WORKER_SKETCH_BITS = 13
# The relative rank error of a quantile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000

_PERIOD_LABEL = "coalesce(date_format(month, 'yyyy-MM'), 'all') AS period"


def approx_workers_per_client(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the number of distinct workers for each client, per month and overall.

    A theta sketch keeps the smallest id hashes, so duplicates and row order don't affect the result.
    """
    db = Database.open(spark, source)
    month = month_start("work_date").alias("month")
    line_counts = (
        db["timesheet_line"].groupBy("timesheet_id", "order_id", month).count()
    )
    monthly_sketches = (
        join_timesheet_header(db, line_counts, "employee_id")
        .join(db["job_order"].select("order_id", "client_company_id"), "order_id")
        .groupBy("client_company_id", "month")
        .agg(
            F.sum("count").alias("lines"),
            theta_sketch_agg("employee_id", _WORKER_SKETCH_BITS).alias("workers"),
        )
    )
    worker_count = theta_sketch_estimate(
        theta_union_agg("workers", _WORKER_SKETCH_BITS)
    )
    return (
        monthly_sketches.withColumn("month", expr("explode(array(month, NULL))"))
        .groupBy("client_company_id", "month")
        .agg(F.sum("lines").alias("line_count"), worker_count.alias("approx_workers"))
        .selectExpr("client_company_id", _PERIOD_LABEL, "line_count", "approx_workers")
    )


def approx_booking_delay(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate booking delay quantiles, per month and overall.

    The delay is the number of seconds from the start of a work day to its booking. The quantiles
    show how long to wait before a period can be invoiced without missing hours.
    """
    # Use wall-clock fields so that daylight saving time in the session time zone has no effect.
    delay_seconds = expr(
        "datediff(date(created_at), work_date) * 86400L "
        "+ hour(created_at) * 3600 + minute(created_at) * 60 + second(created_at)"
    )
    lines = Database.open(spark, source)["timesheet_line"]
    return (
        lines.select(
            month_start("work_date").alias("month"), delay_seconds.alias("delay")
        )
        .rollup("month")
        .agg(
            count("*").alias("line_count"),
            percentile_approx("delay", [0.5, 0.9, 0.99], _PERCENTILE_ACCURACY).alias(
                "quantiles"
            ),
            F.max("delay").alias("max_seconds"),
        )
        .selectExpr(
            _PERIOD_LABEL,
            "line_count",
            "quantiles[0] AS p50_seconds",
            "quantiles[1] AS p90_seconds",
            "quantiles[2] AS p99_seconds",
            "max_seconds",
        )
    )


def approx_busiest_orders(
    spark: SparkSession, source: Source, one_in: int = 1000
) -> DataFrame:
    """Find the heavy hitters: orders with more than `1 / one_in` of all bookings.

    Runs in one pass without shuffling by key. The sketch never underestimates, and overestimates
    by less than a third of the threshold.
    """
    lines = Database.open(spark, source)["timesheet_line"].filter(
        "order_id IS NOT NULL"
    )
    return (
        lines.selectExpr(
            f"approx_top_k(order_id, {2 * one_in}, {10 * one_in}) AS busiest",
            "count(*) AS total_lines",
        )
        .selectExpr("inline(busiest) AS (order_id, approx_lines)", "total_lines")
        .filter(f"approx_lines * {one_in} > total_lines")
    )
