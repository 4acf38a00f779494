"""Assignment roster and employee utilization reports."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr

from shiftledger.functions.codes import lookup_code, is_active_or_ended
from shiftledger.functions.dates import year_month
from shiftledger.model.codes import AssignmentStatus
from shiftledger.operators.intervals import find_free_periods
from shiftledger.operators.numbering import rank_top_n
from shiftledger.operators.sampling import sample_per_group
from shiftledger.plans.orders.reports import with_client_name
from shiftledger.sources import Database, Source


def get_employees_with_names(db: Database) -> DataFrame:
    """Return the number and names (family name first) of each employee with a person record."""
    return (
        db["employee"]
        .join(db["person"], "person_id")
        .selectExpr(
            "employee_id",
            "employee_number",
            "family_name",
            "given_name",
            "concat_ws(' ', family_name, given_name) AS full_name",
        )
    )


def active_assignments(spark: SparkSession, source: Source) -> DataFrame:
    """Return each ACTIVE assignment with its employee, order, client, site and role.

    Filters on status, not dates: an assignment past its end date is listed until its status changes.
    """
    db = Database.open(spark, source)
    sites_df = db["client_site"].selectExpr(
        "client_site_id", "site_name AS client_site"
    )
    orders_df = (
        with_client_name(db, db["job_order"].filter(db.codes("job_role").is_known()))
        .join(sites_df, "client_site_id")
        .select(
            "order_id", "order_number", "client_company", "client_site", "job_role_id"
        )
    )
    return (
        db["job_assignment"]
        .filter(f"assignment_status_id = {AssignmentStatus.ACTIVE}")
        .join(get_employees_with_names(db), "employee_id")
        .join(orders_df, "order_id")
        .select(
            "assignment_id",
            "start_date",
            "end_date",
            lookup_code("assignment_status").alias("assignment_status"),
            "employee_number",
            "family_name",
            "given_name",
            "order_number",
            "client_company",
            "client_site",
            db.codes("job_role").value("name_hu").alias("job_role_hu"),
        )
    )


def latest_active_assignments(
    spark: SparkSession, source: Source, limit: int | None = 10
) -> DataFrame:
    """Return the active assignments with the latest start dates."""
    return rank_top_n(
        active_assignments(spark, source), [desc("start_date"), "assignment_id"], limit
    )


def sample_assignment_per_employee(
    spark: SparkSession,
    source: Source,
    group_by: Sequence[str] = ("employee_id",),
    size: int = 1,
    seed: int = 42,
) -> DataFrame:
    """Sample assignments deterministically for spot checks, by default one per employee."""
    columns = ["assignment_id", "order_id"]
    non_group_columns = [name for name in columns if name not in group_by]
    assignments_df = Database.open(spark, source)["job_assignment"].select(
        *group_by, *non_group_columns
    )
    sampled_df = sample_per_group(assignments_df, group_by, "assignment_id", size, seed)
    return sampled_df.select(*group_by, "candidates", *non_group_columns)


def employee_utilization_monthly(
    spark: SparkSession,
    source: Source,
    first_day: date = date(2024, 1, 1),
    last_day: date = date(2025, 11, 30),
) -> DataFrame:
    """Return employed, assigned and idle days and the longest idle run per employee and month.

    Operates on date intervals to avoid exploding to one row per day.
    """
    db = Database.open(spark, source)
    employment_df = (
        db["employee"]
        .selectExpr(
            "employee_id",
            f"greatest(start_date, DATE '{first_day}') AS start_date",
            f"least(end_date, DATE '{last_day}') AS end_date",
        )
        .filter("start_date <= end_date")
    )
    assignments_df = (
        db["job_assignment"]
        .filter(is_active_or_ended())
        .filter("start_date <= end_date")
    )
    idle_df = find_free_periods(employment_df, assignments_df, "employee_id")
    periods_df = employment_df.selectExpr("*", "false AS idle").union(
        idle_df.selectExpr("*", "true")
    )
    months_sql = "explode(sequence(trunc(start_date, 'month'), end_date, INTERVAL 1 MONTH)) AS month"
    days_sql = (
        "datediff(least(end_date, last_day(month)), greatest(start_date, month)) + 1"
    )
    return (
        periods_df.selectExpr("*", months_sql)
        .withColumn("days", expr(days_sql))
        .groupBy("employee_id", "month")
        .agg(
            expr("int(sum(IF(idle, 0, days))) AS employed_days"),
            expr("int(sum(IF(idle, days, 0))) AS idle_days"),
            expr("max(IF(idle, days, 0)) AS longest_idle_run"),
        )
        .select(
            "employee_id",
            year_month("month"),
            "employed_days",
            expr("employed_days - idle_days AS assigned_days"),
            "idle_days",
            "longest_idle_run",
        )
    )
