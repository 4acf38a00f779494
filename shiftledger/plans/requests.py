"""Shared helpers for jobs that process write requests.

Each job adds a `verdict` to every pending request of its kind, as if the requests were processed
sequentially in `request_id` order, and derives all of its output from those decided requests.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when

from shiftledger.functions.images import ORDER_IMAGE_FORMAT
from shiftledger.functions.privacy import identifier_hash
from shiftledger.model import verdicts
from shiftledger.model.requests import CREATOR_KIND_BY_ID, ENVELOPE_COLUMNS, RequestKind
from shiftledger.model.spec import RuntimeDefault, TableSpec
from shiftledger.model.tables import CHANGE_LOG, REQUEST_OUTCOME
from shiftledger.operators.auditing import build_change_entries
from shiftledger.operators.gate import is_successful
from shiftledger.operators.mutations import apply_defaults, insert_rows
from shiftledger.operators.numbering import add_row_numbers
from shiftledger.sources import Changes, Database


def select_requests_of_kind(
    feed: DataFrame, kind: RequestKind, *extra_columns: str
) -> DataFrame:
    """Select a feed's requests of one kind, renaming arguments to their target columns.

    A raw identifier is replaced by `identifier_hash` here, before it can reach a shuffle or a file.
    """
    if "raw_identifier" in kind.arguments and "raw_identifier" in feed.columns:
        feed = hash_raw_identifiers(feed)
    arguments = (
        "identifier_hash" if name == "raw_identifier" else name
        for name in kind.arguments
    )
    requests = feed.filter(f"kind = '{kind.name}'").selectExpr(
        *ENVELOPE_COLUMNS, *arguments, *extra_columns
    )
    return requests.withColumnsRenamed(dict(kind.renamed))


def hash_raw_identifiers(requests: DataFrame) -> DataFrame:
    """Replace `raw_identifier` with `identifier_hash`."""
    hashed = requests.withColumn("identifier_hash", identifier_hash("raw_identifier"))
    return hashed.drop("raw_identifier")


def filter_undecided(db: Database, requests: DataFrame) -> DataFrame:
    """Deduplicate redelivered requests and drop those already decided by an earlier job."""
    if REQUEST_OUTCOME.name in db:
        return requests.distinct().join(
            db[REQUEST_OUTCOME.name], "request_id", "left_anti"
        )
    return requests.distinct()


def get_pending_requests(db: Database, kind: RequestKind) -> DataFrame:
    """Return the undecided requests of one kind."""
    return filter_undecided(db, select_requests_of_kind(db["write_request"], kind))


def first_matching_verdict(
    *cases: tuple[str, str], otherwise: str = verdicts.ACCEPTED
) -> Column:
    """Return the verdict of the first matching (verdict, SQL condition) pair, or `otherwise`."""
    return coalesce(_verdict_case_expr(cases), lit(otherwise))


def override_verdict(*cases: tuple[str, str]) -> Column:
    """Like `first_matching_verdict`, but a row that matches no condition keeps its current `verdict`."""
    return coalesce(_verdict_case_expr(cases), "verdict")


def reject_duplicates(db: Database, validated: DataFrame, spec: TableSpec) -> DataFrame:
    """Reject inserts that duplicate the unique key of a stored row or an earlier accepted request.

    If the table has several unique keys, each must functionally determine the others within the requests.
    """
    unique_columns = sorted({name for key in spec.unique for name in key})
    first_per_key = (
        validated.filter(is_successful())
        .groupBy(*unique_columns)
        .agg(F.min("request_id").alias("id"))
    )
    for key in spec.unique:
        first_per_key = first_per_key.join(
            db[spec.name].select(*key).distinct(), list(key), "left_anti"
        )
    first_request_ids = first_per_key.selectExpr("id AS request_id", "true AS is_first")
    is_duplicate = f"verdict = '{verdicts.ACCEPTED}' AND is_first IS NULL"
    flagged = validated.join(first_request_ids, "request_id", "left")
    return flagged.withColumn(
        "verdict", override_verdict((verdicts.DUPLICATE, is_duplicate))
    ).drop("is_first")


def assign_ids(
    db: Database, decided: DataFrame, spec: TableSpec, last_id: int | None = None
) -> DataFrame:
    """Assign the table's next ids to accepted requests in request order. The result is materialized.

    Also adds the 1-based `accepted_rank`. The id and rank are null for rejected requests. Pass the
    table's highest id as `last_id`, if known, to avoid a scan.
    """
    if last_id is None:
        last_id = db.highest_id(spec.name)
    ranked = add_row_numbers(decided, [~is_successful(), "request_id"], "accepted_rank")
    rank = when(is_successful(), col("accepted_rank"))
    return ranked.withColumns({"accepted_rank": rank, spec.key: rank + last_id})


def build_insert_rows(decided: DataFrame, spec: TableSpec) -> DataFrame:
    """Convert accepted requests to rows of the target table, timestamped with `requested_at`."""
    timestamp_columns = {
        f.name: col("requested_at")
        for f in spec.fields
        if f.default is RuntimeDefault.NOW
    }
    return apply_defaults(
        decided.filter(is_successful()).withColumns(timestamp_columns), spec
    )


def build_insert_changes(decided: DataFrame, spec: TableSpec) -> Changes:
    """Build the changes that append accepted requests to their target table."""
    return Changes(appended={spec.name: build_insert_rows(decided, spec)})


def build_order_log_entries(changes: DataFrame, *extra_columns: str) -> DataFrame:
    """Build an audit log entry, without an id, for each request with a `before` or `after` order image."""
    return build_change_entries(changes, ORDER_IMAGE_FORMAT).selectExpr(
        "request_id",
        "requested_at AS change_at",
        "requested_by AS change_by",
        "schema_name",
        "table_name",
        "action_type",
        "key_value",
        "changed_fields",
        "old_data",
        "new_data",
        *extra_columns,
    )


def append_audit_log(db: Database, entries: DataFrame) -> Changes:
    """Append entries from `build_order_log_entries` to the change log in request order."""
    return Changes(
        appended={CHANGE_LOG.name: insert_rows(db, CHANGE_LOG, entries, ["request_id"])}
    )


def record_outcomes(decided: DataFrame) -> Changes:
    """Mark all requests as decided, and report the rejected ones with their arguments."""
    outcomes = decided.withColumn("created_id", _created_id(decided.columns))
    return Changes(
        appended={REQUEST_OUTCOME.name: outcomes},
        reports={"rejected": decided.filter(~is_successful())},
    )


def build_receipts(decided: DataFrame, **results: Column | str) -> DataFrame:
    """Return each request's id and verdict, plus result columns that are null unless it succeeded."""
    result_columns = (
        when(is_successful(), col(value) if isinstance(value, str) else value).alias(
            name
        )
        for name, value in results.items()
    )
    return decided.select("request_id", "verdict", *result_columns)


def _created_id(columns: list[str]) -> Column:
    """Return the id generated by `assign_ids`, which later requests can use to reference the new row."""
    id_columns = (
        [key for key in CREATOR_KIND_BY_ID if key in columns]
        if "accepted_rank" in columns
        else []
    )
    id_exprs = (
        expr(
            f"IF(kind = '{CREATOR_KIND_BY_ID[key].name}' AND accepted_rank IS NOT NULL, {key}, NULL)"
        )
        for key in id_columns
    )
    return coalesce(*id_exprs, lit(None).cast("bigint"))


def _verdict_case_expr(cases: Iterable[tuple[str, str]]) -> Column:
    branches = " ".join(
        f"WHEN {condition} THEN '{verdict}'" for verdict, condition in cases
    )
    return expr(f"CASE {branches} END")
