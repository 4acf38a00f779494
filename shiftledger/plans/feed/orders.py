"""Order deletions within a feed, and before/after images for all order changes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from shiftledger.functions.images import ORDER_IMAGE_FORMAT
from shiftledger.model import verdicts
from shiftledger.model.requests import DELETE_ORDER
from shiftledger.model.tables import CHANGE_LOG, JOB_ORDER
from shiftledger.operators.gate import is_successful
from shiftledger.operators.mutations import count_references, update_rows
from shiftledger.operators.numbering import add_row_numbers
from shiftledger.operators.unions import union_all
from shiftledger.plans import requests
from shiftledger.plans.feed.history import FeedHistory
from shiftledger.plans.orders.amendments import (
    build_amendment_images,
    get_final_order_values,
)
from shiftledger.sources import materialize, scratch_table
from shiftledger.sources.concurrency import run_concurrently

_REQUEST_COLUMNS = ["order_id", "request_id", "requested_at", "requested_by"]


def delete_requests(history: FeedHistory) -> DataFrame:
    """Return the delete requests, with `found` set if the order was stored or created by then."""
    return history.mark_stored(history.calls(DELETE_ORDER), JOB_ORDER.name, "found")


def find_deletion_candidates(history: FeedHistory, wanted: DataFrame) -> DataFrame:
    """Return the first delete request for each existing order that no stored row references.

    References are never removed, so if that request is blocked, all later ones are too.
    """
    return (
        wanted.filter("found")
        .groupBy("order_id")
        .agg(F.min("request_id").alias("request_id"))
        .join(count_references(history.stored, JOB_ORDER), "order_id", "left_anti")
    )


def with_deletion_deadline(df: DataFrame, deletions: DataFrame) -> DataFrame:
    """Add `deadline`, the id of the request that deletes each row's order, if any."""
    deadlines = deletions.selectExpr("order_id", "request_id AS deadline")
    return df.join(deadlines, "order_id", "left").select(*df.columns, "deadline")


def filter_unreferenced(candidates: DataFrame, references: DataFrame) -> DataFrame:
    """Keep the deletion candidates that precede all the given references to their order."""
    first_references = references.groupBy("order_id").agg(
        F.min("request_id").alias("first_use")
    )
    joined = candidates.join(first_references, "order_id", "left")
    return joined.filter("first_use IS NULL OR request_id < first_use").drop(
        "first_use"
    )


def reject_after_deletion(
    deletions: DataFrame,
    judged: DataFrame,
    verdict: str,
    condition: Column | bool = True,
) -> DataFrame:
    """Set `verdict` on requests that match `condition` and target an already deleted order."""
    new_verdict = when(expr("deadline < request_id") & condition, verdict).otherwise(
        col("verdict")
    )
    return (
        with_deletion_deadline(judged, deletions)
        .withColumn("verdict", new_verdict)
        .drop("deadline")
    )


@dataclass(frozen=True)
class OrderEffects:
    """Request results, the updated order table, and before/after images of each applied change."""

    amendments: DataFrame
    deletes: DataFrame
    table: DataFrame
    changes: DataFrame


def order_effects(
    history: FeedHistory,
    created: DataFrame,
    judged: DataFrame,
    wanted: DataFrame,
    deletions: DataFrame,
    last_id: int,
) -> OrderEffects:
    """Apply the successful inserts (`created`), amendments (`judged`) and deletes (`wanted`).

    Each change has `before` and `after` structs and a `change_log_id` starting at `last_id + 1`.
    """
    amendments = scratch_table(
        reject_after_deletion(deletions, judged, verdicts.NOT_FOUND)
    )
    orders = history.stored[JOB_ORDER.name].unionByName(
        requests.build_insert_rows(created, JOB_ORDER)
    )
    updates, deletes = run_concurrently(
        history.spark,
        lambda: materialize(build_amendment_images(orders, amendments)),
        lambda: scratch_table(_validate_deletions(wanted, deletions)),
    )
    amended = update_rows(
        orders, JOB_ORDER, get_final_order_values(updates).drop("amendments")
    ).table
    after_image = ORDER_IMAGE_FORMAT.of_row().cast(updates.schema["after"].dataType)
    inserts = created.filter(is_successful()).select(
        *_REQUEST_COLUMNS, after_image.alias("after")
    )
    deleted = deletes.filter(is_successful()).select(*_REQUEST_COLUMNS)
    before_images = amended.select(
        "order_id", ORDER_IMAGE_FORMAT.of_row().alias("before")
    )
    changes = union_all([updates, inserts, deleted.join(before_images, "order_id")])
    change_log = add_row_numbers(
        changes, ["request_id"], CHANGE_LOG.key, first=last_id + 1
    )
    return OrderEffects(
        amendments, deletes, amended.join(deleted, "order_id", "left_anti"), change_log
    )


def _validate_deletions(wanted: DataFrame, deletions: DataFrame) -> DataFrame:
    """Add a verdict to each delete request, given the successful `deletions`."""
    verdict = requests.first_matching_verdict(
        (verdicts.NOT_FOUND, "NOT found OR deadline < request_id"),
        (verdicts.DELETED, "deadline = request_id"),
        otherwise=verdicts.BLOCKED,
    )
    with_deadline = with_deletion_deadline(wanted, deletions)
    return with_deadline.withColumn("verdict", verdict).drop("found", "deadline")
