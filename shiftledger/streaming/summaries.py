"""Incrementally maintained tables whose contents don't depend on arrival order or batch boundaries.

If a job rewrites the source table, the next run rebuilds them from scratch. A change to a joined
table restates the billing report and fully rebuilds the filled orders table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, struct

from shiftledger.functions.codes import is_active
from shiftledger.functions.images import ORDER_IMAGE_FORMAT
from shiftledger.model.codes import OrderStatus
from shiftledger.operators.auditing import filter_log_by_table
from shiftledger.operators.numbering import rank_within_groups
from shiftledger.operators.skew import join_aggregate
from shiftledger.plans.audit.history import get_latest_entries
from shiftledger.sources import JobRun, Output, Source, materialize
from shiftledger.streaming.batches import checkpoint_for, consume, read_stream
from shiftledger.streaming.billable_report import LINE_COLUMNS, BillableReport
from shiftledger.streaming.logs import KeyedLog

_REPLICA_SCHEMA = (
    "key_value string, entries bigint, last_change_id bigint, is_deleted boolean, "
    + ", ".join(f"{field.name} {field.type}" for field in ORDER_IMAGE_FORMAT.fields)
)
_EARLIEST_SCHEMA = (
    "order_id bigint, headcount_requested int, assignment_id bigint, created_at timestamp_ntz, "
    "rank bigint, assigned_count bigint"
)
_FILLED_SCHEMA = (
    "order_id bigint, headcount_requested int, assigned_count bigint, "
    "filling_assignment_id bigint, filled_at timestamp_ntz"
)


def stream_billable_hours(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update the monthly billing report in `billable_hours` as timesheet lines arrive.

    Each batch overwrites only the month partitions of its lines' work dates. When rates, client
    names or multipliers change, or a missing timesheet arrives, the next run restates only the
    affected months without rereading any lines.
    """
    run = JobRun.standing(spark, "stream_billable_hours", source, output)
    lines = read_stream(run.db, "timesheet_line", files_per_batch).select(*LINE_COLUMNS)
    report = BillableReport(run)
    consume(run, lines, report.add, report.checkpoint)
    return report.read()


def stream_order_replica(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain a `replica` of the order table from the audit trail and return its main columns.

    Deleted orders are kept as tombstones so that an older, late-arriving entry can't restore them.
    """
    run = JobRun.standing(spark, "stream_order_replica", source, output)
    checkpoint = checkpoint_for(run, "change_log")
    replica = KeyedLog(run, "replica", _REPLICA_SCHEMA, "key_value", checkpoint)

    def apply_entries(entries: DataFrame, batch_id: int) -> None:
        parsed = materialize(
            ORDER_IMAGE_FORMAT.parse(get_latest_entries(entries), "new_data", "image")
        )
        changes = parsed.selectExpr(
            "key_value",
            "entries",
            "change_log_id AS last_change_id",
            "new_data IS NULL AS is_deleted",
            "image.*",
        )
        current = replica.latest(before=batch_id, of=changes)
        replica.upsert(batch_id, _merge_latest_per_key(current.unionByName(changes)))

    change_stream = filter_log_by_table(
        read_stream(run.db, "change_log", files_per_batch), ORDER_IMAGE_FORMAT
    )
    consume(run, change_stream, apply_entries, checkpoint)
    return replica.latest().select(
        "key_value",
        "entries",
        "last_change_id",
        "is_deleted",
        "order_status_id",
        "headcount_requested",
        "end_date",
        "hourly_rate_huf",
    )


def stream_filled_orders(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain `filled_orders`, which records when and by which assignment each open order was filled.

    The state keeps only the N earliest active assignments per order, where N is its headcount. A
    late arrival can evict one of them, but an evicted assignment can never re-enter the top N.
    """
    run = JobRun.standing(spark, "stream_filled_orders", source, output)
    checkpoint = checkpoint_for(run, "job_assignment", joined=["job_order"])
    earliest = KeyedLog(
        run, "earliest_assignments", _EARLIEST_SCHEMA, "order_id", checkpoint
    )
    filled = KeyedLog(run, "filled_orders", _FILLED_SCHEMA, "order_id", checkpoint)
    open_orders = (
        run.db["job_order"]
        .filter(f"order_status_id = {OrderStatus.OPEN} AND headcount_requested >= 1")
        .select("order_id", "headcount_requested")
    )

    def add_assignments(assignments: DataFrame, batch_id: int) -> None:
        # Represent each new assignment as a single-assignment partial state for its order.
        partial_states = assignments.selectExpr(
            "order_id",
            "assignment_id",
            "created_at",
            "1L AS rank",
            "1L AS assigned_count",
        )
        updates = materialize(partial_states.join(open_orders, "order_id"))
        current = earliest.latest(before=batch_id, of=updates)
        earliest.upsert(batch_id, _keep_earliest(current.unionByName(updates)))
        filling_assignments = earliest.latest(before=batch_id + 1, of=updates).filter(
            "rank = headcount_requested"
        )
        column_mapping = {
            "assignment_id": "filling_assignment_id",
            "created_at": "filled_at",
        }
        # Counts only increase, so this table never needs deletes.
        filled.upsert(batch_id, filling_assignments.withColumnsRenamed(column_mapping))

    active_assignments = read_stream(run.db, "job_assignment", files_per_batch).filter(
        is_active()
    )
    consume(run, active_assignments, add_assignments, checkpoint)
    return filled.latest()


def _merge_latest_per_key(df: DataFrame) -> DataFrame:
    latest = max_by(struct(*df.drop("key_value", "entries").columns), "last_change_id")
    entry_count = F.sum("entries").alias("entries")
    merged = df.groupBy("key_value").agg(entry_count, latest.alias("latest"))
    return merged.select("key_value", "entries", "latest.*")


def _keep_earliest(df: DataFrame) -> DataFrame:
    total_assigned = F.sum("assigned_count").alias("assigned_count")
    counts = df.filter("rank = 1").groupBy("order_id").agg(total_assigned)
    unranked = df.drop("rank", "assigned_count")
    ranked = rank_within_groups(unranked, ["order_id"], ["created_at", "assignment_id"])
    return join_aggregate(
        ranked.filter("rank <= headcount_requested"), counts, ["order_id"]
    )
