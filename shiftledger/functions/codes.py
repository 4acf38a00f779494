"""Predicates and lookups for status ids. The code lists are static, so no join is needed."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from shiftledger.model.codes import CODE_LISTS, AssignmentStatus, codes


def is_known(code_list: str) -> Column:
    """Check whether the `<code_list>_id` column contains a valid id for that code list."""
    return expr(
        f"{code_list}_id >= 1 AND {code_list}_id <= {len(CODE_LISTS[code_list])}"
    )


def lookup_code(code_list: str) -> Column:
    """Return the code for the `<code_list>_id` column, or null for an unknown id."""
    cases = (
        f"WHEN {code_id} THEN '{code}'"
        for code_id, code in enumerate(codes(code_list), 1)
    )
    return expr(f"CASE {code_list}_id {' '.join(cases)} END")


def is_active(status_col: str = "assignment_status_id") -> Column:
    """Check whether an assignment is planned or active.

    These assignments make the employee unavailable and count towards the order's headcount.
    """
    return expr(
        f"{status_col} IN ({AssignmentStatus.PLANNED}, {AssignmentStatus.ACTIVE})"
    )


def is_active_or_ended() -> Column:
    """Check whether an assignment is planned, active or ended."""
    return is_active() | expr(f"assignment_status_id = {AssignmentStatus.ENDED}")
