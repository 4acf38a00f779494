"""Billing coverage checks: unbilled work, quantity mismatches and double billing."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from shiftledger.functions.amounts import total, sum_or_zero
from shiftledger.functions.dates import month_start, year_month
from shiftledger.operators.intervals import find_free_periods, overlapping_pairs
from shiftledger.operators.skew import SaltedKey
from shiftledger.plans.billing import work
from shiftledger.plans.timesheets.lines import get_countable_lines
from shiftledger.sources import Database, Source, materialize, scratch_table

_QUANTITY_TOTAL_TYPE = "decimal(22,2)"


def invoices_against_timesheets(spark: SparkSession, source: Source) -> DataFrame:
    """Return the invoice and order pairs whose billed quantity differs from current timesheet hours."""
    db = Database.open(spark, source)
    invoices_df = db["invoice"].select("invoice_id", *work.CLIENT_PERIOD_KEY)
    worked_df = (
        work.hours_per_period(db, invoices_df)
        .filter("worked_hours > 0")
        .join(invoices_df, work.CLIENT_PERIOD_KEY)
        .selectExpr("invoice_id", "order_id", "round(worked_hours, 2) AS worked")
    )
    billed_df = _billed_orders(db).selectExpr(
        "invoice_id", "order_id", "quantity AS billed"
    )
    return (
        worked_df.unionByName(billed_df, allowMissingColumns=True)
        .groupBy("invoice_id", "order_id")
        .agg(
            sum_or_zero("billed", _QUANTITY_TOTAL_TYPE).alias("billed_quantity"),
            sum_or_zero("worked", _QUANTITY_TOTAL_TYPE).alias("worked_quantity"),
        )
        .withColumn("missing_quantity", expr("worked_quantity - billed_quantity"))
        .filter("missing_quantity != 0")
    )


def unbilled_work(spark: SparkSession, source: Source) -> DataFrame:
    """Return the hours and net value not covered by any of the order's invoices, per order and month."""
    db = Database.open(spark, source)
    uninvoiced_periods_df = scratch_table(_uninvoiced_periods(db))
    lines_df = db["timesheet_line"].filter("order_id IS NOT NULL")
    unbilled_df = (
        SaltedKey(lines_df, "order_id", "timesheet_line_id")
        .join(get_countable_lines(db, lines_df), uninvoiced_periods_df)
        .filter("work_date >= start_date AND work_date <= end_date")
    )
    return (
        work.count_lines_by_hours(
            db, unbilled_df, month_start("work_date").alias("month")
        )
        .join(work.get_order_billing_terms(db), "order_id")
        .groupBy("order_id", year_month("month"), "client_company_id")
        .agg(
            F.sum("line_count").alias("line_count"),
            work.total_hours().alias("weighted_hours"),
            work.total_net().alias("net_huf"),
        )
    )


def double_billed_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Return each pair of invoices that bill the same order for periods overlapping by at least a day."""
    db = Database.open(spark, source)
    billed_df = materialize(_billed_orders(db).filter("start_date <= end_date"))
    return overlapping_pairs(billed_df, ["order_id"], "invoice_id").selectExpr(
        "order_id",
        "invoice_id_1",
        "invoice_id_2",
        "greatest(start_date_1, start_date_2) AS shared_from",
        "least(end_date_1, end_date_2) AS shared_to",
        "quantity_1",
        "quantity_2",
    )


def _uninvoiced_periods(db: Database) -> DataFrame:
    """Return the date ranges before, between and after each order's invoices; usually two per order."""
    full_range_df = db["job_order"].selectExpr(
        "order_id", f"DATE '{date.min}' AS start_date", f"DATE '{date.max}' AS end_date"
    )
    return find_free_periods(
        full_range_df, _billed_orders(db).filter("start_date <= end_date"), "order_id"
    )


def _billed_orders(db: Database) -> DataFrame:
    """Return the billed `quantity` per existing invoice and order, with the invoice's period."""
    periods_df = db["invoice"].selectExpr(
        "invoice_id", "period_start AS start_date", "period_end AS end_date"
    )
    return (
        db["invoice_line"]
        .filter("order_id IS NOT NULL")
        .groupBy("invoice_id", "order_id")
        .agg(total("quantity", _QUANTITY_TOTAL_TYPE).alias("quantity"))
        .join(periods_df, "invoice_id")
    )
