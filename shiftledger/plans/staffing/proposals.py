"""Propose employees for vacancies on upcoming orders."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from shiftledger.functions.codes import is_active
from shiftledger.functions.dates import timestamp_literal
from shiftledger.model.codes import EmployeeStatus, OrderStatus
from shiftledger.model.context import ACTOR, RUN_TIME, RunContext
from shiftledger.model.requests import ASSIGN
from shiftledger.model.tables import WRITE_REQUEST
from shiftledger.operators.intervals import find_free_periods
from shiftledger.operators.matching import match_periods
from shiftledger.operators.mutations import insert_rows
from shiftledger.plans.orders.reports import with_assigned_count
from shiftledger.sources import Changes, Database, JobRun, Output, Source


def propose_staffing(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    run_time: datetime = RUN_TIME,
    actor: str = ACTOR,
) -> DataFrame:
    """Match active employees to upcoming open orders until no eligible match remains.

    An employee is eligible if employed and available for the order's whole period, so every
    proposal will pass admission. The proposals are appended to the output's request feed as one
    batch of assign requests.
    """
    context = RunContext(run_time, actor)
    run = JobRun.start(spark, "propose_staffing", source, output, context=context)
    proposals_df = run.step(
        "proposals", lambda: _build_proposals(run.db, run_time.date())
    )
    run.commit(
        Changes(
            appended={
                WRITE_REQUEST.name: _to_write_requests(run.db, proposals_df, context)
            }
        )
    )
    return proposals_df


def _build_proposals(db: Database, run_date: date) -> DataFrame:
    upcoming_orders_df = db["job_order"].filter(
        f"order_status_id = {OrderStatus.OPEN} "
        f"AND start_date >= DATE '{run_date}' AND end_date >= start_date"
    )
    vacancies_df = with_assigned_count(db, upcoming_orders_df).withColumn(
        "vacancies", expr("headcount_requested - assigned_count")
    )
    employment_df = (
        db["employee"]
        .filter(f"employee_status_id = {EmployeeStatus.ACTIVE}")
        .selectExpr(
            "employee_id",
            f"greatest(start_date, DATE '{run_date}') AS start_date",
            f"coalesce(end_date, DATE '{date.max}') AS end_date",
        )
    )
    assignments_df = (
        db["job_assignment"]
        .filter(is_active())
        .filter(f"end_date >= DATE '{run_date}'")
    )
    free_periods_df = find_free_periods(employment_df, assignments_df, "employee_id")
    matches_df = match_periods(free_periods_df, "employee_id", vacancies_df, "order_id")
    proposals_df = matches_df.join(upcoming_orders_df, "order_id")
    return proposals_df.select("employee_id", "order_id", "start_date", "end_date")


def _to_write_requests(
    db: Database, proposals_df: DataFrame, context: RunContext
) -> DataFrame:
    last_batch_id = (
        db.or_empty(WRITE_REQUEST.name)
        .selectExpr("coalesce(max(batch_id), 0)")
        .first()[0]
    )
    metadata_columns = {
        "requested_at": timestamp_literal(context.now),
        "requested_by": lit(context.actor),
        "batch_id": lit(last_batch_id + 1),
        "kind": lit(ASSIGN.name),
    }
    return insert_rows(
        db, WRITE_REQUEST, proposals_df.withColumns(metadata_columns), ["employee_id"]
    )
