"""Billable hours and revenue reports, with each timesheet line priced at its order's rate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, desc, expr

from shiftledger.functions.amounts import (
    MONEY_TOTAL_TYPE,
    WEIGHTED_TOTAL_TYPE,
    total,
    sum_or_zero,
)
from shiftledger.functions.dates import month_start, year_month
from shiftledger.functions.images import ORDER_IMAGE_FORMAT
from shiftledger.operators.auditing import filter_log_by_table
from shiftledger.operators.numbering import rank_top_n
from shiftledger.operators.skew import join_aggregate
from shiftledger.operators.timeline import daily_aggregate_as_of
from shiftledger.plans.billing import work
from shiftledger.plans.timesheets.lines import (
    get_countable_lines,
    join_timesheet_header,
)
from shiftledger.sources import Database, Source, materialize, scratch_table


def billable_hours_monthly(spark: SparkSession, source: Source) -> DataFrame:
    """Return weighted hours and net revenue per client name and month.

    Hours with no matching client are grouped under a null name, so the report covers all hours.
    """
    db = Database.open(spark, source)
    return sum_by_client_month(aggregate_client_months(db, db["timesheet_line"]))


def aggregate_client_months(db: Database, lines: DataFrame) -> DataFrame:
    """Aggregate hours and revenue per client and month. Client names may not be unique."""
    by_client = (
        work.monthly_line_counts(db, lines)
        .join(work.get_order_billing_terms(db), "order_id", "left")
        .groupBy("client_company_id", "month")
        .agg(
            work.total_hours().alias("billable_hours"),
            work.total_net().alias("net_huf"),
        )
    )
    with_names = db.attach(by_client, "client_company", client_company="name")
    return with_names.select(
        "client_company", year_month("month"), "billable_hours", "net_huf"
    )


def sum_by_client_month(client_months: DataFrame) -> DataFrame:
    """Sum the output of `aggregate_client_months` by client name and month."""
    return client_months.groupBy("client_company", "year_month").agg(
        total("billable_hours", WEIGHTED_TOTAL_TYPE).alias("billable_hours"),
        total("net_huf", MONEY_TOTAL_TYPE).alias("net_huf"),
    )


def latest_billable_months(
    spark: SparkSession, source: Source, limit: int | None = 10
) -> DataFrame:
    """Return the most recent rows of the monthly billing report.

    With a `limit`, earlier months are aggregated only if the latest month has too few rows.
    """
    db = Database.open(spark, source)
    sort_order = [desc("year_month"), "client_company"]
    (max_work_date,) = db["timesheet_line"].agg(F.max("work_date")).first()
    if limit is not None and max_work_date is not None:
        lines = db.lines_worked(max_work_date.replace(day=1), max_work_date)
        latest_rows = materialize(
            rank_top_n(
                sum_by_client_month(aggregate_client_months(db, lines)),
                sort_order,
                limit,
            )
        )
        if latest_rows.count() == limit:
            return latest_rows
    return rank_top_n(billable_hours_monthly(spark, db), sort_order, limit)


def revenue_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up hours, revenue and distinct workers by client, site and role.

    The result includes subtotals and a grand total.
    """
    db = Database.open(spark, source)
    dimensions = ["client_company_id", "client_site_id", "job_role_id"]
    orders = work.get_order_billing_terms(db, "client_site_id", "job_role_id")
    lines = get_countable_lines(db, db["timesheet_line"])
    level = expr(
        "CASE grouping_id() WHEN 0 THEN 'role' WHEN 1 THEN 'site' WHEN 3 THEN 'client' "
        "ELSE 'total' END"
    )
    amounts = (
        work.count_lines_by_hours(db, lines)
        .join(orders, "order_id")
        .groupBy(*dimensions)
        .agg(work.total_hours().alias("hours"), work.total_net().alias("net"))
        .rollup(*dimensions)
        .agg(
            level.alias("level"),
            total("hours", WEIGHTED_TOTAL_TYPE).alias("billable_hours"),
            total("net", MONEY_TOTAL_TYPE).alias("net_huf"),
        )
    )
    worker_counts = (
        join_timesheet_header(
            db, lines.select("timesheet_id", "order_id").distinct(), "employee_id"
        )
        .select("order_id", "employee_id")
        .distinct()
        .join(orders, "order_id")
        .rollup(*dimensions)
        .agg(count_distinct("employee_id").alias("workers"))
    )
    joined = join_aggregate(amounts, worker_counts, dimensions, "inner")
    return joined.select("level", *dimensions, "billable_hours", "net_huf", "workers")


def billing_rounding_gap(spark: SparkSession, source: Source) -> DataFrame:
    """Compare reported and invoiced revenue per client and month.

    Reports round per timesheet line, whereas invoices round per order.
    """
    db = Database.open(spark, source)
    invoiced_net = expr(
        "IF(hours > 0, round(round(hours, 2) * hourly_rate_huf, 2), NULL)"
    )
    return (
        work.monthly_line_counts(db, db["timesheet_line"])
        .join(work.get_order_billing_terms(db), "order_id")
        .groupBy("order_id", "month", "client_company_id", "hourly_rate_huf")
        .agg(work.total_hours().alias("hours"), work.total_net().alias("reported"))
        .groupBy("client_company_id", year_month("month"))
        .agg(
            total("reported", MONEY_TOTAL_TYPE).alias("report_net_huf"),
            sum_or_zero(invoiced_net, MONEY_TOTAL_TYPE).alias("invoice_net_huf"),
        )
        .withColumn("gap_huf", expr("invoice_net_huf - report_net_huf"))
    )


def reprice_at_logged_rate(spark: SparkSession, source: Source) -> DataFrame:
    """Return the orders and months whose revenue was restated by a later rate change.

    Each line is priced at both the order's current rate and the audit log's rate as of the end of
    its work date. If no rate was logged by then, the current rate is used for both.
    """
    db = Database.open(spark, source)
    rate_history = materialize(_logged_rates(db))
    rate_bounds = rate_history.groupBy("order_id").agg(
        F.min("logged.rate").alias("lowest"), F.max("logged.rate").alias("highest")
    )
    changed_orders = scratch_table(
        db["job_order"]
        .join(rate_bounds, "order_id")
        .filter("lowest != hourly_rate_huf OR highest != hourly_rate_huf")
        .select("order_id", "hourly_rate_huf")
    )
    daily_counts = work.count_lines_by_hours(
        db, get_countable_lines(db, db["timesheet_line"]), "work_date"
    )
    affected_counts = daily_counts.join(changed_orders, "order_id", "left_semi")
    return (
        daily_aggregate_as_of(
            affected_counts, rate_history, ["order_id"], "work_date", logged=F.max
        )
        .join(changed_orders, "order_id")
        .groupBy("order_id", month_start("work_date").alias("month"))
        .agg(
            expr(
                "sum(IF(logged.rate != hourly_rate_huf, line_count, 0)) AS repriced_lines"
            ),
            work.total_net().alias("current_net_huf"),
            work.total_net("coalesce(logged.rate, hourly_rate_huf)").alias(
                "logged_net_huf"
            ),
        )
        .filter("repriced_lines > 0")
        .select(
            "order_id",
            year_month("month"),
            "repriced_lines",
            "current_net_huf",
            "logged_net_huf",
        )
    )


def _logged_rates(db: Database) -> DataFrame:
    """Extract each rate from the audit log, with its order id and change date.

    The rate is wrapped in a struct that sorts by `change_log_id`.
    """
    log_entries = filter_log_by_table(db["change_log"], ORDER_IMAGE_FORMAT)
    return (
        ORDER_IMAGE_FORMAT.parse(log_entries, "new_data", "image", ["hourly_rate_huf"])
        .select(
            ORDER_IMAGE_FORMAT.key_of("key_value").alias("order_id"),
            expr("date(change_at) AS work_date"),
            expr("struct(change_log_id, image.hourly_rate_huf AS rate) AS logged"),
        )
        .filter("order_id IS NOT NULL AND logged.rate IS NOT NULL")
    )
