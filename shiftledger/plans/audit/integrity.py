"""Check the audit trail for completeness and backfill missing entries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shiftledger.functions.images import ORDER_IMAGE_FORMAT
from shiftledger.model.context import ACTOR, RUN_TIME, RunContext
from shiftledger.model.tables import CHANGE_LOG
from shiftledger.operators.auditing import diff_images, keyed_images
from shiftledger.operators.findings import collect_findings
from shiftledger.operators.mutations import insert_rows
from shiftledger.operators.sequences import NearestValue, scan_groups
from shiftledger.plans.audit.history import get_latest_entries, get_order_log_entries
from shiftledger.sources import Changes, Database, JobRun, Output, Source

_LOG_CHAIN_CHECKS = {
    "no_insert": "previous IS NULL AND action_type != 'INSERT'",
    "broken_chain": "previous IS NOT NULL AND NOT old_data <=> previous.new_data",
    "time_reversed": "change_at < previous.change_at",
    "bad_image": "isnull(old_data) != isnull(before) OR isnull(new_data) != isnull(after)",
    "no_change": "action_type = 'UPDATE' AND old_data = new_data",
}


def audit_chain_check(spark: SparkSession, source: Source) -> DataFrame:
    """Report entries that are inconsistent with the previous entry, malformed, or no-op updates."""
    entries_df = get_order_log_entries(Database.open(spark, source))
    with_previous_df = scan_groups(
        entries_df,
        ["key_value"],
        "change_log_id",
        previous=NearestValue("struct(new_data, change_at)"),
    )
    for json_col, image_col in (("old_data", "before"), ("new_data", "after")):
        with_previous_df = ORDER_IMAGE_FORMAT.parse(
            with_previous_df, json_col, image_col, ["order_number"]
        )
    return collect_findings(with_previous_df, _LOG_CHAIN_CHECKS).select(
        "change_log_id", "finding", "key_value"
    )


def audit_snapshot_diff(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    run_time: datetime = RUN_TIME,
    actor: str = ACTOR,
) -> DataFrame:
    """Diff orders against their last audited state and log the missing inserts, updates and deletes.

    An order whose latest row image is malformed is treated as never audited. Returns the added entries.
    """
    context = RunContext(run_time, actor)
    run = JobRun.start(spark, "audit_snapshot_diff", source, output, context=context)
    latest_df = get_latest_entries(get_order_log_entries(run.db)).selectExpr(
        "key_value", "new_data AS old_data"
    )
    audited_df = ORDER_IMAGE_FORMAT.parse(latest_df, "old_data", "before").filter(
        "before IS NOT NULL"
    )
    current_df = keyed_images(run.db["job_order"], ORDER_IMAGE_FORMAT, "after")
    missing_df = run.write(
        "missing_entries",
        diff_images(audited_df, current_df, ORDER_IMAGE_FORMAT, skip_unchanged=True),
    )
    new_entries_df = insert_rows(run.db, CHANGE_LOG, missing_df, ["key_value"], context)
    run.commit(Changes(appended={CHANGE_LOG.name: new_entries_df}))
    return missing_df.selectExpr(
        "key_value",
        "action_type",
        "IF(action_type = 'UPDATE', changed_fields, NULL) AS changed_fields",
        "old_data",
        "new_data",
    )
