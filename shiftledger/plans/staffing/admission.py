"""Validate assignment requests and assign employees to orders."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, when

from shiftledger.functions.codes import is_active
from shiftledger.model import verdicts
from shiftledger.model.codes import AssignmentStatus, OrderStatus
from shiftledger.model.context import ACTOR, RUN_TIME, RunContext
from shiftledger.model.requests import ASSIGN
from shiftledger.model.tables import JOB_ASSIGNMENT
from shiftledger.operators.admission import flag_blocked_claims
from shiftledger.operators.gate import is_successful
from shiftledger.plans import requests
from shiftledger.plans.orders.reports import with_assigned_count
from shiftledger.plans.orders.status_refresh import stage_refresh
from shiftledger.sources import Database, JobRun, Output, Source, materialize

# These verdicts take precedence over an overlap; table constraint violations do not.
_ORDER_VERDICTS = (verdicts.UNKNOWN_ORDER, verdicts.OUTSIDE_ORDER)


def admit_assignments(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Insert the requested assignments as PLANNED, in request order; return one row per request.

    Rejects an unknown order (50001), a period outside the order's dates (50002) and an overlap with the
    employee's active or previously accepted assignments (50003). Headcount is not enforced.
    """
    run = JobRun.start(spark, "admit_assignments", source, output)
    decided = _stage_admission(run)
    run.commit()
    return decided.select("request_id", "verdict", "error_code", "assignment_id")


def staffing_cycle(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    run_time: datetime = RUN_TIME,
    actor: str = ACTOR,
) -> DataFrame:
    """Process assignment requests, then mark fully staffed open orders as FILLED.

    Returns each order that gained an assignment or changed status.
    """
    context = RunContext(run_time, actor)
    run = JobRun.start(spark, "staffing_cycle", source, output, context=context)
    orders_before = with_assigned_count(run.db, run.db["job_order"])
    admitted_counts = (
        _stage_admission(run).filter(is_successful()).groupBy("order_id").count()
    )
    filled_orders = stage_refresh(run, context).selectExpr("order_id", "true AS moved")
    run.commit()
    return orders_before.join(
        admitted_counts.join(filled_orders, "order_id", "full"), "order_id"
    ).selectExpr(
        "order_id",
        "assigned_count AS live_before",
        "coalesce(count, 0) AS admitted",
        "greatest(headcount_requested - assigned_count - coalesce(count, 0), 0) AS vacancies",
        "order_status_id AS old_status_id",
        f"IF(moved, smallint({OrderStatus.FILLED}), order_status_id) AS new_status_id",
    )


def screen_assignments(db: Database, wanted: DataFrame) -> DataFrame:
    """Add a preliminary `verdict` to each request, based on every check except the overlap check."""
    enriched = db.attach(
        wanted, "job_order", order_start="start_date", order_end="end_date"
    )
    enriched = db.mark_stored(enriched, "employee", "has_employee")
    verdict = requests.first_matching_verdict(
        (verdicts.UNKNOWN_ORDER, "order_start IS NULL"),
        (verdicts.OUTSIDE_ORDER, "start_date < order_start OR end_date > order_end"),
        (
            verdicts.MISSING_VALUE,
            "employee_id IS NULL OR start_date IS NULL OR end_date IS NULL",
        ),
        (verdicts.BAD_VALUE, "start_date > end_date"),
        (verdicts.UNKNOWN_REFERENCE, "NOT has_employee"),
    )
    return enriched.select(*wanted.columns, verdict.alias("verdict"))


def finalize_assignment_verdicts(flagged: DataFrame) -> DataFrame:
    """Derive the final verdict and error code of screened requests from their `blocked` flag."""
    overlap_condition = f"blocked AND verdict NOT IN {_ORDER_VERDICTS}"
    verdict = requests.override_verdict((verdicts.OVERLAP, overlap_condition))
    status = when(is_successful(), AssignmentStatus.PLANNED)
    decided = flagged.withColumn("verdict", verdict).drop("blocked")
    return decided.withColumns(
        {"error_code": error_code(), "assignment_status_id": status}
    )


def decide_assignments(
    db: Database,
    wanted: DataFrame,
    last_id: int | None = None,
    active_periods: DataFrame | None = None,
) -> DataFrame:
    """Validate requests against the database in request order, and assign ids to the accepted ones.

    Pass the highest id as `last_id` and the employees' `active_periods`, if known, to avoid those scans.
    """
    screened = materialize(screen_assignments(db, wanted))
    if active_periods is None:
        active_periods = db["job_assignment"].filter(is_active())
    flagged = flag_blocked_claims(
        screened, "employee_id", "request_id", active_periods, can_hold=is_successful()
    )
    return requests.assign_ids(
        db, finalize_assignment_verdicts(flagged), JOB_ASSIGNMENT, last_id
    )


def error_code() -> Column:
    """Map a request's `verdict` to its error code, or null if it has none."""
    branches = (
        f"WHEN '{verdict}' THEN {code}"
        for verdict, code in verdicts.ADMISSION_ERRORS.items()
    )
    return expr(f"CASE verdict {' '.join(branches)} END")


def _stage_admission(run: JobRun) -> DataFrame:
    decided = decide_assignments(run.db, requests.get_pending_requests(run.db, ASSIGN))
    run.stage(
        requests.build_insert_changes(decided, JOB_ASSIGNMENT)
        | requests.record_outcomes(decided)
    )
    return decided
