"""Create timesheets and book hours on them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count_if, expr, lit, when

from shiftledger.functions.amounts import HOURS_TOTAL_TYPE, sum_or_zero
from shiftledger.model.requests import BOOK_HOURS, SUBMIT_TIMESHEET
from shiftledger.model.tables import TIMESHEET, TIMESHEET_LINE
from shiftledger.operators.constraints import validate_rows
from shiftledger.operators.gate import FailureMode, apply_failure_mode, is_successful
from shiftledger.operators.unions import union_all
from shiftledger.plans import requests
from shiftledger.sources import Database, JobRun, Output, Source, materialize


def submit_timesheets(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Create timesheets, submitted unless a draft is requested; return one row per request."""
    run = JobRun.start(spark, "submit_timesheets", source, output)
    outcomes_df = decide_timesheets(
        run.db, requests.get_pending_requests(run.db, SUBMIT_TIMESHEET)
    )
    run.commit(
        requests.build_insert_changes(outcomes_df, TIMESHEET)
        | requests.record_outcomes(outcomes_df)
    )
    receipt_columns = [
        "timesheet_id",
        "employee_id",
        "period_start",
        "period_end",
        "submitted_at",
    ]
    return requests.build_receipts(
        outcomes_df, **{name: name for name in receipt_columns}
    )


def decide_timesheets(db: Database, wanted: DataFrame) -> DataFrame:
    """Validate timesheet requests and assign ids to the accepted ones."""
    validated_df = validate_rows(db, wanted, TIMESHEET)
    submitted_at = expr("IF(coalesce(submit, true), requested_at, NULL)")
    return requests.assign_ids(db, validated_df, TIMESHEET).withColumn(
        "submitted_at", submitted_at
    )


def book_timesheet_lines(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Book hours, filling a missing order from the assignment; return one row per request."""
    run = JobRun.start(spark, "book_timesheet_lines", source, output)
    outcomes_df = stage_bookings(run)
    run.commit()
    return requests.build_receipts(
        outcomes_df,
        timesheet_line_id="timesheet_line_id",
        order_id="order_id",
        work_date="work_date",
        hours=col("hours").try_cast(TIMESHEET_LINE["hours"].type),
    )


def judge_bookings(db: Database, wanted: DataFrame) -> DataFrame:
    """Fill missing order ids from the referenced assignments, then validate each booking."""
    enriched_df = db.attach(wanted, "job_assignment", assigned_to="order_id")
    linked_df = enriched_df.withColumn("order_id", coalesce("order_id", "assigned_to"))
    return validate_rows(db, linked_df.drop("assigned_to"), TIMESHEET_LINE)


def stage_bookings(run: JobRun) -> DataFrame:
    """Stage accepted bookings and rejected requests; return all requests with their verdicts."""
    validated_df = judge_bookings(
        run.db, requests.get_pending_requests(run.db, BOOK_HOURS)
    )
    outcomes_df = requests.assign_ids(run.db, validated_df, TIMESHEET_LINE)
    run.stage(
        requests.build_insert_changes(outcomes_df, TIMESHEET_LINE)
        | requests.record_outcomes(outcomes_df)
    )
    return outcomes_df


def gate_booking_batches(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Validate booking batches in both failure modes: abort the batch or quarantine invalid rows.

    Writes rows to `<mode>/accepted` and `<mode>/rejected`. Returns counts per batch and mode.
    """
    run = JobRun.start(spark, "gate_booking_batches", source, output)
    validated_df = materialize(
        validate_rows(
            run.db, requests.get_pending_requests(run.db, BOOK_HOURS), TIMESHEET_LINE
        )
    )
    results_by_mode = {
        mode.value: apply_failure_mode(validated_df, mode, batch=["batch_id"])
        for mode in FailureMode
    }
    run.write_all(
        {
            f"{mode}/{name}": df.filter(condition)
            for mode, df in results_by_mode.items()
            for name, condition in (
                ("accepted", is_successful()),
                ("rejected", ~is_successful()),
            )
        }
    )
    combined_df = union_all(
        df.withColumn("mode", lit(mode)) for mode, df in results_by_mode.items()
    )
    return combined_df.groupBy("batch_id", "mode").agg(
        expr("count_if(broken_rules != '')").alias("bad_rows"),
        count_if(is_successful()).alias("accepted_rows"),
        count_if(~is_successful()).alias("rejected_rows"),
        sum_or_zero(when(is_successful(), col("hours")), HOURS_TOTAL_TYPE).alias(
            "accepted_hours"
        ),
    )
