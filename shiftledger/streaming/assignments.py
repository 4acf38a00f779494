"""Prevent double bookings in a stream of assignments, cancellations and reactivations.

Each micro-batch is validated and mapped to employees with joins. A stateful streaming query then
evaluates each employee's requests against the periods in the state store. Hot keys (employees with
too many requests for one task) are evaluated beforehand across multiple tasks, and the state store
receives only their net delta per period.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, when

from shiftledger.model.requests import ASSIGN, SET_STATUS
from shiftledger.model.tables import JOB_ASSIGNMENT
from shiftledger.operators import schedules
from shiftledger.operators.gate import is_successful
from shiftledger.operators.schedules import ASSIGNMENT_KEY, EMPLOYEE_KEY, PERIOD_KEY
from shiftledger.operators.skew import detect_hot_groups
from shiftledger.operators.unions import union_all
from shiftledger.plans import requests
from shiftledger.plans.feed.history import FeedHistory
from shiftledger.plans.staffing import calls
from shiftledger.plans.staffing.admission import screen_assignments
from shiftledger.sources import Database, JobRun, Output, Source, scratch_table
from shiftledger.streaming.batches import sink_to_files, stream_files
from shiftledger.streaming.inbox import deliveries
from shiftledger.streaming.logs import BatchLog
from shiftledger.streaming.schedule_state import decide_by_state

_OUTCOME_SCHEMA = (
    "request_id bigint, kind string, verdict string, "
    "employee_id bigint, old_status_id smallint, new_status_id smallint"
)
_ACCEPTED_SCHEMA = (
    "request_id bigint, kind string, requested_at timestamp_ntz, requested_by string, "
    "assignment bigint, is_new boolean, order_id bigint, employee_id bigint, "
    "start_date date, end_date date, old_status_id smallint, new_status_id smallint"
)
_CALL_COLUMNS = ["request_id", "kind", "requested_at", "requested_by"]
_DECISION_COLUMNS = ["request_id", "verdict", "old_status_id"]


def stream_assignment_lifecycle(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Process new assignments and status changes from both feeds, and return all verdicts so far.

    Ending or cancelling an assignment frees its dates, even across restarts, so reactivating it may
    cause an overlap. A status change references a stored assignment by its id, or a streamed one by
    its request. Requests are written to `accepted` or `rejected`. The stored assignments are the
    initial state, so the stream needs a new output directory if they change.
    """
    db = Database.open(spark, source)
    fingerprint = db.stamp(JOB_ASSIGNMENT.name)
    run = JobRun.standing(
        spark, "stream_assignment_lifecycle", db, output, assignments=fingerprint
    )
    outcome_log = BatchLog(run, "outcomes", _OUTCOME_SCHEMA)
    accepted_log = BatchLog(run, "accepted", _ACCEPTED_SCHEMA)
    for batch_id, batch_df in deliveries(
        run, (ASSIGN, SET_STATUS), outcome_log, files_per_batch
    ):
        decided_df = _decide_batch(
            run, batch_id, batch_df, accepted_log.read_numbered(before=batch_id)
        )
        accepted_log.append(batch_id, decided_df.filter(is_successful()))
        rejected_df = decided_df.filter(~is_successful()).select(
            "request_id", "verdict"
        )
        run.write(
            f"rejected/batch={batch_id}", batch_df.join(rejected_df, "request_id")
        )
        success_only_cols = ("employee_id", "old_status_id", "new_status_id")
        outcome_log.append(
            batch_id,
            decided_df.withColumns(
                {c: when(is_successful(), col(c)) for c in success_only_cols}
            ),
        )
    return outcome_log.read()


def _decide_batch(
    run: JobRun, batch_id: int, batch_df: DataFrame, earlier: DataFrame
) -> DataFrame:
    """Return each request in a micro-batch with its verdict, assignment, and old and new status."""
    db = run.db
    events_name = f"events/batch={batch_id}"
    build_screened = partial(
        screen_assignments, db, requests.select_requests_of_kind(batch_df, ASSIGN)
    )
    screened = run.step(f"screened/batch={batch_id}", build_screened)
    changes = FeedHistory(db, batch_df).calls(SET_STATUS)
    events_df = run.step(
        events_name,
        partial(
            _build_schedule_events,
            db,
            screened,
            changes,
            earlier,
            is_first=batch_id == 0,
        ),
    )
    pending_stream = stream_files(
        run.spark, [run.path(events_name)], events_df.schema
    ).filter("NOT is_decided")
    decision_stream = decide_by_state(pending_stream).withColumn("batch", lit(batch_id))
    stateful_decisions_df = sink_to_files(
        run, decision_stream, "decisions", "batch"
    ).filter(f"batch = {batch_id}")
    decisions_df = stateful_decisions_df.select(*_DECISION_COLUMNS).union(
        events_df.filter("is_decided").select(*_DECISION_COLUMNS)
    )
    fallback_verdicts_df = screened.selectExpr(
        *_CALL_COLUMNS, "verdict AS refusal"
    ).union(changes.select(*_CALL_COLUMNS, calls.unmatched_change_verdict()))
    decided_events_df = events_df.drop("verdict", "old_status_id").join(
        decisions_df, "request_id"
    )
    return scratch_table(
        fallback_verdicts_df.filter("request_id IS NOT NULL")
        .join(decided_events_df, "request_id", "left")
        .withColumn("verdict", coalesce("verdict", "refusal"))
    )


def _build_schedule_events(
    db: Database,
    screened: DataFrame,
    changes: DataFrame,
    earlier: DataFrame,
    is_first: bool,
) -> DataFrame:
    """Return the requests that affect a schedule, plus period deltas to apply directly to state."""
    creations_df = calls.build_creation_calls(screened, "order_id")
    targets_df = _get_current_targets(db, earlier).unionByName(
        calls.get_candidate_targets(creations_df)
    )
    routed_df = union_all(
        [
            creations_df,
            calls.build_status_change_calls(
                calls.with_assignment_key(changes), targets_df
            ),
        ]
    )
    requests_df = scratch_table(routed_df)
    stored_periods_df = schedules.busy_periods(db[JOB_ASSIGNMENT.name])
    deltas_df = stored_periods_df if is_first else stored_periods_df.limit(0)
    decided_dfs = []
    if (is_hot := detect_hot_groups(requests_df, EMPLOYEE_KEY)) is not None:
        busy_periods_df = _sum_period_deltas(
            stored_periods_df.unionByName(_get_period_deltas(earlier)).filter(is_hot)
        )
        hot_decisions_df = schedules.decide_iteratively(
            requests_df.filter(is_hot), scratch_table(busy_periods_df)
        )
        deltas_df = _sum_period_deltas(
            deltas_df.unionByName(
                _get_period_deltas(hot_decisions_df.filter(is_successful()))
            )
        )
        requests_df = requests_df.filter(~is_hot)
        decided_dfs = [hot_decisions_df.withColumn("is_decided", lit(True))]
    pending_df = union_all(
        [requests_df.withColumn("old_status_id", col("first_status_id")), deltas_df]
    )
    return union_all([pending_df.withColumn("is_decided", lit(False)), *decided_dfs])


def _get_current_targets(db: Database, earlier: DataFrame) -> DataFrame:
    """Return stored and streamed assignments with their status after earlier accepted requests."""
    latest_status = max_by("new_status_id", struct("batch", "request_id")).alias(
        "first_status_id"
    )
    updated_df = earlier.groupBy(*ASSIGNMENT_KEY, *PERIOD_KEY).agg(latest_status)
    return (
        calls.get_stored_targets(db)
        .join(updated_df, ASSIGNMENT_KEY, "left_anti")
        .unionByName(updated_df)
    )


def _get_period_deltas(accepted_df: DataFrame) -> DataFrame:
    return accepted_df.select(
        *PERIOD_KEY, schedules.live_count_delta("old_status_id", "new_status_id")
    )


def _sum_period_deltas(deltas_df: DataFrame) -> DataFrame:
    return (
        deltas_df.groupBy(*PERIOD_KEY)
        .agg(F.sum("copies").alias("copies"))
        .filter("copies != 0")
    )
