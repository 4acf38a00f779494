"""Expose the database to Spark SQL as temporary views."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shiftledger.functions.dates import overlap_sql
from shiftledger.model.tables import CODE_TABLES, STORED_TABLES
from shiftledger.plans.billing.revenue import billable_hours_monthly
from shiftledger.plans.orders.reports import order_fill_rate
from shiftledger.plans.staffing.roster import active_assignments
from shiftledger.sources import Database, Source

REPORT_VIEWS = (active_assignments, order_fill_rate, billable_hours_monthly)

OVERLAP_FUNCTION_SQL = f"""
CREATE OR REPLACE TEMPORARY FUNCTION periods_overlap(from_1 DATE, to_1 DATE, from_2 DATE, to_2 DATE)
RETURNS BOOLEAN
RETURN {overlap_sql("from_1", "to_1", "from_2", "to_2")}
"""

CLIENT_OVERVIEW_SQL = """
WITH demand AS (
    SELECT client_company,
           count(*) AS order_count,
           sum(headcount_requested) AS headcount_requested,
           sum(assigned_count) AS assigned_count
    FROM order_fill_rate
    GROUP BY client_company
),
roster AS (
    SELECT client_company, count(*) AS active
    FROM active_assignments
    WHERE periods_overlap(start_date, end_date, trunc(:month, 'month'), last_day(:month))
    GROUP BY client_company
),
billing AS (
    SELECT * FROM billable_hours_monthly WHERE year_month = date_format(:month, 'yyyy-MM')
)
SELECT client_company, order_count, headcount_requested, assigned_count,
       coalesce(active, 0) AS active_in_month, billable_hours, net_huf
FROM demand
LEFT JOIN roster USING (client_company)
LEFT JOIN billing USING (client_company)
"""


def register_views(spark: SparkSession, source: Source) -> None:
    """Register the tables and three reports as temp views, and `periods_overlap` as a SQL UDF."""
    db = Database.open(spark, source)
    for spec in (*CODE_TABLES, *STORED_TABLES):
        if spec.name in db:
            db[spec.name].createOrReplaceTempView(spec.name)
    for report in REPORT_VIEWS:
        report(spark, db).createOrReplaceTempView(report.__name__)
    spark.sql(OVERLAP_FUNCTION_SQL)


def sql_client_overview(
    spark: SparkSession, source: Source, month: date = date(2025, 11, 1)
) -> DataFrame:
    """Query the views for each client's demand, plus its active assignments and billing in `month`."""
    register_views(spark, source)
    return spark.sql(CLIENT_OVERVIEW_SQL, args={"month": month})
