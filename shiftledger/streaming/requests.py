"""Process write requests as they arrive, ordered by micro-batch and then by request id."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit, when

from shiftledger.functions.codes import is_active
from shiftledger.model import verdicts
from shiftledger.model.requests import AMEND_ORDER, ASSIGN, BOOK_HOURS, RequestKind
from shiftledger.model.tables import JOB_ASSIGNMENT, JOB_ORDER, TIMESHEET_LINE
from shiftledger.operators.constraints import validate_rows
from shiftledger.operators.gate import is_successful
from shiftledger.operators.mutations import update_rows
from shiftledger.plans import requests
from shiftledger.plans.orders import amendments
from shiftledger.plans.staffing.admission import decide_assignments
from shiftledger.sources import Database, JobRun, Output, Source, materialize
from shiftledger.streaming.batches import FIRST_CHECKPOINT, consume, read_stream
from shiftledger.streaming.logs import BatchLog, KeyedLog

# Maps each rule name or rule prefix to the violation label reported on quarantined bookings.
_VIOLATIONS = {
    "missing:": "missing_value",
    "overflow:hours": "hours_overflow",
    "check:hours": "hours_range",
    "unknown:timesheet_id": "unknown_timesheet",
    "unknown:pay_type_id": "unknown_pay_type",
    "unknown:order_id": "unknown_order",
    "unknown:assignment_id": "unknown_assignment",
}

_AUDIT_SCHEMA = (
    "request_id bigint, key_value string, action_type string, change_at timestamp_ntz, "
    "change_by string, changed_fields string, old_data string, new_data string"
)


def stream_validate_bookings(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Route incoming bookings to `accepted` or `quarantined` and return all verdicts so far."""
    run = JobRun.standing(spark, "stream_validate_bookings", source, output)
    outcomes = BatchLog(
        run, "outcomes", "request_id bigint, verdict string, violations string"
    )
    violation_exprs = (
        f"IF(contains(broken_rules, '{rule}'), '{label}', NULL)"
        for rule, label in _VIOLATIONS.items()
    )
    outcome_columns = {
        "violations": expr(f"concat_ws(',', {', '.join(violation_exprs)})"),
        "verdict": when(is_successful(), verdicts.ACCEPTED).otherwise("quarantined"),
    }

    def validate_batch(bookings: DataFrame, batch_id: int) -> DataFrame:
        validated = materialize(
            validate_rows(run.db, bookings, TIMESHEET_LINE).withColumns(outcome_columns)
        )
        run.write_all(
            {
                f"accepted/batch={batch_id}": validated.filter(is_successful()).select(
                    *bookings.columns
                ),
                f"quarantined/batch={batch_id}": validated.filter(~is_successful()),
            }
        )
        return validated

    _process_request_stream(run, BOOK_HOURS, validate_batch, outcomes, files_per_batch)
    return outcomes.read()


def stream_admit_assignments(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Route incoming assignments to `accepted` or `rejected` and return all verdicts so far.

    Assignments accepted in earlier batches are treated as stored, even after a restart. Stored
    assignments are aggregated into `busy_periods`, which is recomputed only when they change.
    """
    run = JobRun.standing(spark, "stream_admit_assignments", source, output)
    outcomes = BatchLog(
        run, "outcomes", "request_id bigint, verdict string, error_code int"
    )
    accepted = BatchLog(run, "accepted", JOB_ASSIGNMENT.ddl)
    stored_periods = run.step(
        f"busy_periods/{run.db.stamp(JOB_ASSIGNMENT.name)}",
        lambda: _keep_longest_periods(run.db[JOB_ASSIGNMENT.name].filter(is_active())),
    )
    # Only the first batch after startup scans all assignments for the maximum id.
    last_id = None

    def admit_batch(batch_df: DataFrame, batch_id: int) -> DataFrame:
        nonlocal last_id
        prior_accepted = accepted.read(before=batch_id)
        if last_id is None:
            last_id = run.db.with_rows(JOB_ASSIGNMENT.name, prior_accepted).highest_id(
                JOB_ASSIGNMENT.name
            )
        busy_periods = stored_periods.unionByName(
            prior_accepted.select(*stored_periods.columns)
        )
        decisions = decide_assignments(run.db, batch_df, last_id, busy_periods)
        inserted = accepted.append(
            batch_id, requests.build_insert_rows(decisions, JOB_ASSIGNMENT)
        )
        last_id = inserted.agg(
            greatest(F.max(JOB_ASSIGNMENT.key), lit(last_id))
        ).first()[0]
        run.write(f"rejected/batch={batch_id}", decisions.filter(~is_successful()))
        return decisions

    _process_request_stream(run, ASSIGN, admit_batch, outcomes, files_per_batch)
    return outcomes.read()


def stream_order_audit(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append each valid amendment's before and after images to `audit`; return all entries so far.

    The `amended_orders` log stores each order's latest values as state across batches.
    """
    run = JobRun.standing(spark, "stream_order_audit", source, output)
    outcomes = BatchLog(run, "outcomes", "request_id bigint, verdict string")
    audit = BatchLog(run, "audit", _AUDIT_SCHEMA)
    state_columns = ["order_id", *amendments.AMENDABLE_COLUMNS]
    state_schema = ", ".join(f"{name} {JOB_ORDER[name].type}" for name in state_columns)
    state = KeyedLog(run, "amended_orders", state_schema, "order_id", FIRST_CHECKPOINT)

    def log_amendments(batch_df: DataFrame, batch_id: int) -> DataFrame:
        decisions = materialize(amendments.decide_amendments(run.db, batch_df))
        amended_ids = decisions.filter(is_successful()).select("order_id").distinct()
        orders = _get_current_orders(
            run.db, amended_ids, state.latest(before=batch_id, of=amended_ids)
        )
        images = run.step(
            f"steps/batch={batch_id}",
            lambda: amendments.build_amendment_images(orders, decisions),
        )
        audit.append(batch_id, requests.build_order_log_entries(images))
        state.upsert(
            batch_id, amendments.get_final_order_values(images).select(*state_columns)
        )
        return decisions

    _process_request_stream(run, AMEND_ORDER, log_amendments, outcomes, files_per_batch)
    return audit.read()


def _process_request_stream(
    run: JobRun,
    kind: RequestKind,
    decide: Callable[[DataFrame, int], DataFrame],
    outcomes: BatchLog,
    files_per_batch: int | None,
) -> None:
    """Process each request of the given kind once, deduplicating redeliveries however late they are."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Ids are mostly ascending, so filtering on the batch's id range prunes most outcome files.
        min_id, max_id = batch_df.agg(F.min("request_id"), F.max("request_id")).first()
        processed = outcomes.read(before=batch_id).filter(
            col("request_id").between(min_id, max_id)
        )
        new_requests = requests.filter_undecided(run.db, batch_df).join(
            processed, "request_id", "left_anti"
        )
        outcomes.append(batch_id, decide(materialize(new_requests), batch_id))

    request_stream = read_stream(run.db, "write_request", files_per_batch)
    consume(run, requests.select_requests_of_kind(request_stream, kind), process_batch)


def _get_current_orders(
    db: Database, amended_ids: DataFrame, latest_values: DataFrame
) -> DataFrame:
    """Return the orders that a batch amends, with the updates from earlier batches applied."""
    stored = db[JOB_ORDER.name].join(amended_ids, "order_id", "left_semi")
    return update_rows(stored, JOB_ORDER, latest_values).table


def _keep_longest_periods(df: DataFrame) -> DataFrame:
    """Keep the longest period per employee and start date; shorter ones can't affect overlap checks."""
    return df.groupBy("employee_id", "start_date").agg(
        F.max("end_date").alias("end_date")
    )
