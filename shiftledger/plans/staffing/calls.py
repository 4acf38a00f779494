"""Convert assignment and status change requests into calls to validate against a schedule."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from shiftledger.functions.codes import is_known
from shiftledger.model import verdicts
from shiftledger.model.codes import AssignmentStatus
from shiftledger.model.requests import UNRESOLVED_ID
from shiftledger.model.tables import JOB_ASSIGNMENT
from shiftledger.operators.gate import is_successful
from shiftledger.operators.schedules import ASSIGNMENT_KEY, PERIOD_KEY
from shiftledger.plans import requests
from shiftledger.sources import Database

# Columns that a status change needs from its target assignment.
TARGET = [*ASSIGNMENT_KEY, *PERIOD_KEY, "first_status_id"]


def requires_overlap_check() -> Column:
    """Return whether a new assignment needs an overlap check. Overlaps override constraint violations."""
    return col("verdict").isin(
        verdicts.ACCEPTED, verdicts.BAD_VALUE, verdicts.UNKNOWN_REFERENCE
    )


def build_creation_calls(screened: DataFrame, *extra_columns: str) -> DataFrame:
    """Build calls for the screened assignment requests whose verdict depends on the schedule."""
    return screened.filter(requires_overlap_check()).selectExpr(
        "request_id",
        *PERIOD_KEY,
        "request_id AS assignment",
        "true AS is_new",
        "verdict",
        "smallint(NULL) AS first_status_id",
        f"smallint({AssignmentStatus.PLANNED}) AS new_status_id",
        *extra_columns,
    )


def with_assignment_key(changes: DataFrame) -> DataFrame:
    """Add `assignment` and `is_new`. An unresolved reference is keyed by the id of the creating request."""
    is_unresolved_ref = (
        f"assignment_ref IS NOT NULL AND assignment_id = {UNRESOLVED_ID}L"
    )
    return changes.selectExpr(
        "*",
        f"IF({is_unresolved_ref}, assignment_ref, assignment_id) AS assignment",
        f"{is_unresolved_ref} AS is_new",
    )


def build_status_change_calls(
    changes: DataFrame, targets: DataFrame, *extra_columns: str
) -> DataFrame:
    """Build calls for the changes to a known status that match a target on `assignment` and `is_new`."""
    valid_changes = changes.filter(is_known("assignment_status")).selectExpr(
        "request_id",
        *ASSIGNMENT_KEY,
        f"'{verdicts.ACCEPTED}' AS verdict",
        "assignment_status_id AS new_status_id",
        *extra_columns,
    )
    return valid_changes.join(targets, ASSIGNMENT_KEY).filter(
        "NOT is_new OR assignment < request_id"
    )


def get_stored_targets(db: Database) -> DataFrame:
    """Return the stored assignments as status change targets."""
    return db[JOB_ASSIGNMENT.name].selectExpr(
        "assignment_id AS assignment",
        "false AS is_new",
        *PERIOD_KEY,
        "assignment_status_id AS first_status_id",
    )


def get_candidate_targets(creation_calls: DataFrame) -> DataFrame:
    """Return the assignments that creation calls may insert, as status change targets."""
    return creation_calls.filter(is_successful()).select(*TARGET)


def unmatched_change_verdict() -> Column:
    """Return the verdict for a status change that `build_status_change_calls` produces no call for."""
    has_missing_value = "assignment_status_id IS NULL OR assignment_id IS NULL AND assignment_ref IS NULL"
    return requests.first_matching_verdict(
        (verdicts.MISSING_VALUE, has_missing_value),
        otherwise=verdicts.UNKNOWN_REFERENCE,
    )
