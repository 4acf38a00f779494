"""Reports on order fill rates, staffing gaps and recent modifications."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_sub, desc, expr, greatest, lead

from shiftledger.functions.amounts import coalesce_zero, percentage
from shiftledger.functions.codes import lookup_code, is_known, is_active
from shiftledger.model.codes import OrderStatus
from shiftledger.operators.numbering import take_first_rows, rank_top_n
from shiftledger.sources import Database, Source

FILL_RATE_COLUMNS = (
    "order_id",
    "order_number",
    "client_company",
    "headcount_requested",
    "assigned_count",
)


def with_client_name(db: Database, orders: DataFrame) -> DataFrame:
    """Add the client name as `client_company`, dropping orders with no matching client."""
    clients = db["client_company"].selectExpr(
        "client_company_id", "name AS client_company"
    )
    return orders.join(clients, "client_company_id")


def with_assigned_count(db: Database, orders: DataFrame) -> DataFrame:
    """Add `assigned_count`: the number of active assignments, regardless of dates or employee."""
    active_counts = db["job_assignment"].filter(is_active()).groupBy("order_id").count()
    joined = orders.join(active_counts, "order_id", "left")
    return joined.withColumn("assigned_count", coalesce_zero("count")).drop("count")


def get_fully_staffed_orders(
    db: Database, status: OrderStatus = OrderStatus.OPEN
) -> DataFrame:
    """Return orders in the given status whose active assignments meet the requested headcount."""
    orders = db["job_order"].filter(f"order_status_id = {status}")
    return with_assigned_count(db, orders).filter(
        "assigned_count >= headcount_requested"
    )


def order_fill_rate(spark: SparkSession, source: Source) -> DataFrame:
    """Return each order's active assignments as a percentage of its requested headcount."""
    db = Database.open(spark, source)
    orders = with_client_name(db, with_assigned_count(db, db["job_order"]))
    fill_rate = percentage("assigned_count", "headcount_requested")
    return orders.select(*FILL_RATE_COLUMNS, fill_rate.alias("fill_rate"))


def top_fill_rate(
    spark: SparkSession, source: Source, limit: int | None = 10
) -> DataFrame:
    """Return the orders with the highest fill rate."""
    return rank_top_n(
        order_fill_rate(spark, source), [desc("fill_rate"), "order_id"], limit
    )


def fillable_orders(
    spark: SparkSession, source: Source, limit: int | None = None
) -> DataFrame:
    """Return open orders whose active assignments meet their headcount; `limit` keeps the newest."""
    db = Database.open(spark, source)
    orders = with_client_name(db, get_fully_staffed_orders(db)).selectExpr(
        *FILL_RATE_COLUMNS, "1 AS can_be_filled"
    )
    return take_first_rows(orders, [desc("order_id")], limit)


def unstaffed_orders(
    spark: SparkSession,
    source: Source,
    live_only: bool = False,
    limit: int | None = None,
) -> DataFrame:
    """Return orders that have never had an assignment, earliest start date first.

    With `live_only`, ended and cancelled assignments are ignored.
    """
    db = Database.open(spark, source)
    assignments = (
        db["job_assignment"].filter(is_active()) if live_only else db["job_assignment"]
    )
    staffed_order_ids = assignments.select("order_id").distinct()
    orders = db["job_order"].join(staffed_order_ids, "order_id", "left_anti")
    report = with_client_name(db, orders).selectExpr(
        "order_id",
        "order_number",
        "client_company",
        "start_date",
        "end_date",
        "headcount_requested",
        "0L AS assigned_count",
    )
    return rank_top_n(report, ["start_date", "order_id"], limit)


def orders_without_live_assignments(spark: SparkSession, source: Source) -> DataFrame:
    """Return orders with no planned or ongoing assignments, even if they had some before."""
    return unstaffed_orders(spark, source, live_only=True)


def recently_modified_orders(
    spark: SparkSession, source: Source, limit: int | None = 10
) -> DataFrame:
    """Return the most recently modified orders with their status and client."""
    db = Database.open(spark, source)
    orders = with_client_name(
        db, db["job_order"].filter(is_known("order_status"))
    ).select(
        "order_id",
        "order_number",
        lookup_code("order_status").alias("order_status"),
        "headcount_requested",
        "client_company",
        "modified_at",
    )
    return rank_top_n(orders, [desc("modified_at"), "order_id"], limit)


def order_coverage_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Return the date ranges in which an open or filled order has too few active assignments.

    Uses a sweep line: each assignment emits +1 on its start date and -1 on the day after it ends.
    Pre-aggregating these deltas limits each window partition to one row per day of the order.
    """
    db = Database.open(spark, source)
    orders = (
        db["job_order"]
        .filter(f"order_status_id IN ({OrderStatus.OPEN}, {OrderStatus.FILLED})")
        .filter("start_date <= end_date")
        .select("order_id", "start_date", "end_date", "headcount_requested")
    )
    daily_deltas = (
        db["job_assignment"]
        .filter(is_active() & expr("start_date <= end_date"))
        .selectExpr(
            "order_id",
            "stack(2, start_date, 1, date_add(end_date, 1), -1) AS (day, step)",
        )
        .groupBy("order_id", "day")
        .agg(F.sum("step").alias("step"))
    )
    change_points = (
        orders.join(daily_deltas, "order_id")
        .filter("day <= end_date")
        .unionByName(orders.selectExpr("*", "start_date AS day", "0L AS step"))
        .groupBy(*orders.columns, greatest("day", "start_date").alias("gap_start"))
        .agg(F.sum("step").alias("step"))
        .filter("step != 0 OR gap_start = start_date")
    )
    order_window = Window.partitionBy("order_id").orderBy("gap_start")
    assigned_count = F.sum("step").over(order_window)
    return change_points.select(
        "order_id",
        "gap_start",
        coalesce(date_sub(lead("gap_start").over(order_window), 1), "end_date").alias(
            "gap_end"
        ),
        assigned_count.alias("assigned_count"),
        (col("headcount_requested") - assigned_count).alias("shortfall"),
    ).filter("shortfall > 0")
