"""Build the complete order audit trail from a stream of create, amend and delete requests.

Each micro-batch is processed by the batch feed's operators, which assign gapless ids in parallel and
split skewed orders. The before and after images of each request are written to `changes`. A stateless
stream converts them to audit entries, which Spark's file sink appends exactly once.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shiftledger.functions.images import ORDER_IMAGE_FORMAT
from shiftledger.model.requests import AMEND_ORDER, CREATE_ORDER, DELETE_ORDER
from shiftledger.model.tables import CHANGE_LOG, JOB_ORDER, REQUEST_OUTCOME
from shiftledger.operators.gate import is_successful
from shiftledger.operators.unions import union_all
from shiftledger.plans import requests
from shiftledger.plans.feed.history import FeedHistory
from shiftledger.plans.feed.orders import (
    delete_requests,
    find_deletion_candidates,
    order_effects,
)
from shiftledger.plans.orders.amendments import AMENDABLE_COLUMNS, decide_amendments
from shiftledger.plans.orders.intake import decide_new_orders
from shiftledger.sources import Database, JobRun, Output, Source
from shiftledger.streaming.batches import sink_to_files, stream_files
from shiftledger.streaming.inbox import deliveries
from shiftledger.streaming.logs import BatchLog

_KINDS = (CREATE_ORDER, AMEND_ORDER, DELETE_ORDER)
_ORDER_IMAGE_TYPE = f"struct<{', '.join(f'{field.name}: {field.type}' for field in ORDER_IMAGE_FORMAT.fields)}>"
_CHANGE_SCHEMA = (
    "change_log_id bigint, order_id bigint, request_id bigint, requested_at timestamp_ntz, "
    f"requested_by string, before {_ORDER_IMAGE_TYPE}, after {_ORDER_IMAGE_TYPE}"
)
_AUDIT_COLUMNS = (
    "request_id",
    "change_log_id",
    "action_type",
    "key_value",
    "change_at",
    "change_by",
)


def stream_order_lifecycle(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append an entry to `audit` for each accepted order request and return all entries so far.

    Requests from either feed may reference a new order by its id or by the request that created it.
    Rejected requests are written to `rejected`. Ids continue from the stored orders and the stored
    audit trail, so the stream needs a new output folder if either one changes.
    """
    db = Database.open(spark, source)
    input_version = db.stamp(JOB_ORDER.name, CHANGE_LOG.name)
    run = JobRun.standing(
        spark, "stream_order_lifecycle", db, output, orders=input_version
    )
    outcomes = BatchLog(run, "outcomes", REQUEST_OUTCOME.ddl)
    changes = BatchLog(run, "changes", _CHANGE_SCHEMA)
    for batch_id, batch_df in deliveries(run, _KINDS, outcomes, files_per_batch):
        prior_outcomes = outcomes.read(before=batch_id).unionByName(
            db.or_empty(REQUEST_OUTCOME.name)
        )
        decisions, batch_changes = _decide_batch(
            run, batch_id, batch_df, prior_outcomes, changes.read(before=batch_id)
        )
        changes.append(batch_id, batch_changes)
        change_stream = stream_files(
            spark, [run.path(f"changes/batch={batch_id}")], _CHANGE_SCHEMA
        )
        sink_to_files(run, build_audit_entries(change_stream), "audit")
        run.write(f"rejected/batch={batch_id}", decisions.filter(~is_successful()))
        outcomes.append(batch_id, decisions)
    audit = run.read("audit", build_audit_entries(changes.read()).schema)
    return audit.select(*_AUDIT_COLUMNS, *AMENDABLE_COLUMNS, "old_data", "new_data")


def build_audit_entries(changes: DataFrame) -> DataFrame:
    """Convert numbered changes to audit entries with after-image values (before-image for deletes)."""
    value_exprs = (
        f"coalesce(after, before).{name} AS {name}" for name in AMENDABLE_COLUMNS
    )
    return requests.build_order_log_entries(
        changes.selectExpr("*", *value_exprs), CHANGE_LOG.key, *AMENDABLE_COLUMNS
    )


def _decide_batch(
    run: JobRun,
    batch_id: int,
    batch_df: DataFrame,
    outcomes: DataFrame,
    changes: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Return a batch's request outcomes and numbered changes, given those of earlier batches."""
    db, folder = run.db, f"steps/batch={batch_id}"
    n_changes, n_created = changes.selectExpr(
        "count(*)", "count_if(before.order_id IS NULL)"
    ).first()
    base_history = FeedHistory(db, batch_df, outcomes)
    created, _ = run.steps(
        folder,
        created=partial(
            decide_new_orders, db, base_history.calls(CREATE_ORDER), n_created
        ),
        named_orders=partial(_get_referenced_orders, base_history, changes),
    )
    path_overrides = {JOB_ORDER.name: [run.path(f"{folder}/named_orders")]}
    current_db = Database(run.spark, db.folders | path_overrides)
    history = FeedHistory(current_db, batch_df, outcomes).with_inserts(
        JOB_ORDER, created
    )
    deletes = delete_requests(history)
    amendments, deletion_candidates = run.steps(
        folder,
        amendments=lambda: decide_amendments(history, history.calls(AMEND_ORDER)),
        deletions=lambda: find_deletion_candidates(history, deletes),
    )
    last_id = db.highest_id(CHANGE_LOG.name) + n_changes
    effects = order_effects(
        history, created, amendments, deletes, deletion_candidates, last_id
    )
    create_outcomes = created.withColumn("created_id", col("order_id"))
    return (
        union_all([create_outcomes, effects.amendments, effects.deletes]),
        effects.changes,
    )


def _get_referenced_orders(history: FeedHistory, changes: DataFrame) -> DataFrame:
    """Return the orders that a batch references, with the changes from earlier batches applied."""
    references = union_all(
        history.calls(kind).select("order_id") for kind in (AMEND_ORDER, DELETE_ORDER)
    )
    order_ids = references.distinct()
    latest_changes = changes.groupBy("order_id").agg(
        F.max(CHANGE_LOG.key).alias(CHANGE_LOG.key)
    )
    latest_changes = latest_changes.join(order_ids, "order_id", "left_semi")
    changed = changes.join(latest_changes, CHANGE_LOG.key, "left_semi").filter(
        "after IS NOT NULL"
    )
    stored = history.stored[JOB_ORDER.name].join(order_ids, "order_id", "left_semi")
    return union_all(
        [
            stored.join(latest_changes, "order_id", "left_anti"),
            changed.select("after.*"),
        ]
    )
