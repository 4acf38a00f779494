"""Order history derived from the audit trail. Entries are ordered by id, not by timestamp."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, max_by

from shiftledger.functions.dates import timestamp_literal
from shiftledger.functions.images import ORDER_IMAGE_FORMAT, to_json_field_name
from shiftledger.operators.auditing import filter_log_by_table
from shiftledger.operators.numbering import rank_top_n
from shiftledger.operators.sequences import NearestValue, OrderedGroups, PrecedingSum
from shiftledger.sources import Database, JobRun, Output, Source

_VERSIONED_COLUMNS = ("order_status_id", "headcount_requested", "hourly_rate_huf")


def get_order_log_entries(db: Database) -> DataFrame:
    """Return the change log entries for the order table."""
    return filter_log_by_table(db["change_log"], ORDER_IMAGE_FORMAT)


def get_latest_entries(entries_df: DataFrame) -> DataFrame:
    """Return the id and `new_data` of each key's latest entry, with the key's entry count in `entries`."""
    return entries_df.groupBy("key_value").agg(
        F.max("change_log_id").alias("change_log_id"),
        max_by("new_data", "change_log_id").alias("new_data"),
        count("*").alias("entries"),
    )


def recent_order_changes(
    spark: SparkSession,
    source: Source,
    schema: str | None = ORDER_IMAGE_FORMAT.table.layer,
    table: str | None = ORDER_IMAGE_FORMAT.logged_name,
    images: bool = True,
    limit: int | None = 20,
) -> DataFrame:
    """Return the latest audit entries: who changed what and when. None disables a filter or the limit."""
    entries_df = Database.open(spark, source)["change_log"]
    for column, filter_value in (("schema_name", schema), ("table_name", table)):
        if filter_value is not None:
            entries_df = entries_df.filter(col(column) == filter_value)
    output_cols = [
        "change_log_id",
        "change_at",
        "change_by",
        "action_type",
        "key_value",
    ]
    if images:
        output_cols += ["old_data", "new_data"]
    return rank_top_n(entries_df.select(*output_cols), [desc("change_log_id")], limit)


def recent_changes(
    spark: SparkSession, source: Source, limit: int | None = 10
) -> DataFrame:
    """Return the latest audit entries across all tables, without their row images."""
    return recent_order_changes(
        spark, source, schema=None, table=None, images=False, limit=limit
    )


def orders_as_of(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    moment: datetime = datetime(2025, 7, 1),
) -> DataFrame:
    """Reconstruct the order table as of `moment` and write it to `restored_orders`.

    Only each order's latest row image is parsed. If it is malformed, the order's fields are null.
    """
    run = JobRun.start(spark, "orders_as_of", source, output, moment=moment)
    entries_df = get_order_log_entries(run.db).filter(
        col("change_at") <= timestamp_literal(moment)
    )
    existing_df = get_latest_entries(entries_df).filter("new_data IS NOT NULL")
    restored_df = ORDER_IMAGE_FORMAT.parse(existing_df, "new_data", "image")
    return run.write(
        "restored_orders", restored_df.select("key_value", "change_log_id", "image.*")
    )


def order_version_history(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Write one row per order version, with its validity period (SCD Type 2), to `order_history`.

    An entry that repeats the previous row image creates no version; a delete closes the last version.
    """
    run = JobRun.start(spark, "order_version_history", source, output)
    return run.step(
        "order_history", lambda: _build_versions(get_order_log_entries(run.db))
    )


def audit_field_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per changed order field, with the user, timestamp, and old and new values."""
    updates_df = get_order_log_entries(Database.open(spark, source)).filter(
        "action_type = 'UPDATE' AND old_data != new_data"
    )
    parsed_df = ORDER_IMAGE_FORMAT.parse(updates_df, "old_data", "before")
    parsed_df = ORDER_IMAGE_FORMAT.parse(parsed_df, "new_data", "after")
    diff_exprs = ", ".join(
        f"IF(before.{name} <=> after.{name}, NULL, "
        f"struct('{to_json_field_name(name)}', string(before.{name}), string(after.{name})))"
        for name in ORDER_IMAGE_FORMAT.columns
    )
    entry_cols = ["key_value", "change_at", "change_by"]
    return (
        parsed_df.filter("before IS NOT NULL AND after IS NOT NULL")
        .selectExpr(
            "*", f"inline(array({diff_exprs})) AS (field_name, old_value, new_value)"
        )
        .filter("field_name IS NOT NULL")
        .select("change_log_id", "field_name", *entry_cols, "old_value", "new_value")
    )


def _build_versions(entries_df: DataFrame) -> DataFrame:
    entries_df = entries_df.select(
        "key_value", "change_log_id", "change_at", "new_data"
    )
    entry_groups = OrderedGroups(entries_df, ["key_value"], "change_log_id")
    changes_df = entry_groups.scan(
        entries_df, previous=NearestValue("struct(new_data)")
    ).filter("previous IS NULL OR NOT new_data <=> previous.new_data")
    parsed_df = ORDER_IMAGE_FORMAT.parse(
        changes_df, "new_data", "image", _VERSIONED_COLUMNS
    ).selectExpr(
        "key_value",
        "change_log_id",
        "change_at",
        "new_data IS NOT NULL AS is_version",
        "image.*",
    )
    versions_df = entry_groups.scan(
        parsed_df,
        earlier=PrecedingSum("int(is_version)"),
        valid_to=NearestValue("change_at", ahead=True),
    )
    return versions_df.filter("is_version").selectExpr(
        "key_value",
        "int(earlier + 1) AS version",
        "change_log_id",
        "change_at AS valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
        *_VERSIONED_COLUMNS,
    )
