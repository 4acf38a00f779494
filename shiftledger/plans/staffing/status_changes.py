"""Bulk updates of assignment status."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, max_by, when

from shiftledger.functions.codes import is_active
from shiftledger.model import verdicts
from shiftledger.model.requests import SET_STATUS
from shiftledger.model.tables import JOB_ASSIGNMENT
from shiftledger.operators.constraints import validate_rows
from shiftledger.operators.gate import FailureMode, apply_failure_mode, is_successful
from shiftledger.operators.intervals import flag_overlaps_within
from shiftledger.operators.mutations import update_rows
from shiftledger.operators.skew import join_aggregate
from shiftledger.plans import requests
from shiftledger.sources import Changes, Database, JobRun, Output, Source, materialize


def set_assignment_status(
    spark: SparkSession, source: Source, output: Output = None, strict: bool = False
) -> DataFrame:
    """Update statuses as one statement, rechecking for overlaps; return one row per request.

    The latest valid request per assignment takes precedence. It is rejected if, after all updates,
    the assignment would be active and overlap another active one. With `strict`, any such overlap
    aborts all updates.
    """
    run = JobRun.start(spark, "set_assignment_status", source, output, strict=strict)
    assignments_df = run.db[JOB_ASSIGNMENT.name]
    validated_df = materialize(
        validate_status_changes(
            run.db, requests.get_pending_requests(run.db, SET_STATUS)
        )
    )
    outcomes_df = apply_failure_mode(
        materialize(_decide_status_changes(assignments_df, validated_df)),
        FailureMode.ABORT if strict else FailureMode.QUARANTINE,
        fatal=col("verdict") == verdicts.OVERLAP,
    )
    updates_df = outcomes_df.filter(is_successful()).select(
        "assignment_id", "assignment_status_id"
    )
    updated_df = update_rows(assignments_df, JOB_ASSIGNMENT, updates_df).table
    run.commit(
        Changes(replaced={JOB_ASSIGNMENT.name: updated_df})
        | requests.record_outcomes(outcomes_df)
    )
    applied_status_df = updates_df.toDF("assignment_id", "applied_status_id")
    return outcomes_df.join(applied_status_df, "assignment_id", "left").selectExpr(
        "request_id",
        "verdict",
        "old_status_id",
        "coalesce(applied_status_id, old_status_id) AS final_status_id",
    )


def validate_status_changes(db: Database, requests_df: DataFrame) -> DataFrame:
    """Validate each request's arguments and add its assignment's employee, period and status."""
    enriched_df = db.attach(
        validate_rows(db, requests_df, JOB_ASSIGNMENT),
        JOB_ASSIGNMENT.name,
        employee_id="employee_id",
        start_date="start_date",
        end_date="end_date",
        old_status_id="assignment_status_id",
    )
    unknown_verdict = when(
        is_successful() & isnull("old_status_id"), verdicts.UNKNOWN_REFERENCE
    )
    return enriched_df.withColumn("verdict", coalesce(unknown_verdict, "verdict"))


def _decide_status_changes(
    assignments_df: DataFrame, validated_df: DataFrame
) -> DataFrame:
    valid_df = validated_df.filter(is_successful())
    latest_df = valid_df.groupBy("assignment_id").agg(
        F.max("request_id").alias("request_id"),
        max_by("assignment_status_id", "request_id").alias("wanted_status_id"),
    )
    employees_df = valid_df.select("employee_id").distinct()
    active_after_update_df = (
        join_aggregate(assignments_df, employees_df, ["employee_id"], "left_semi")
        .join(latest_df, "assignment_id", "left")
        .filter(is_active("coalesce(wanted_status_id, assignment_status_id)"))
        .select("request_id", "employee_id", "start_date", "end_date")
    )
    overlaps_df = flag_overlaps_within(
        active_after_update_df, ["employee_id"], "clashes"
    ).filter("clashes")
    request_flags_df = latest_df.selectExpr("request_id", "true AS is_last").join(
        overlaps_df.select("request_id", "clashes"), "request_id", "left"
    )
    outcome = requests.first_matching_verdict(
        (verdicts.OVERLAP, "clashes"),
        (verdicts.APPLIED, "is_last"),
        otherwise=verdicts.SUPERSEDED,
    )
    verdict = when(is_successful(), outcome).otherwise(col("verdict"))
    outcomes_df = validated_df.join(request_flags_df, "request_id", "left").withColumn(
        "verdict", verdict
    )
    return outcomes_df.drop("is_last", "clashes")
