"""Resolve a feed's assignments, status changes and related deletions by fixed-point iteration.

Most requests are invariant ("fixed"): the schedule change they ask for is known up front, even if
they reference an assignment by its request. Two types are contingent on earlier verdicts:

- An assignment request that follows a delete request for its order applies only if that was blocked.
- A status change that references a new assignment by id depends on how many were accepted before.

The first pass processes the invariant requests. Each later pass reprocesses only the employees whose
contingent requests have changed, until those requests converge. A request depends only on earlier
ones, so each pass extends the correct prefix of the feed, and the result is exact.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from shiftledger.functions.codes import is_known, is_active
from shiftledger.model import verdicts
from shiftledger.model.codes import AssignmentStatus
from shiftledger.model.requests import BOOK_HOURS, SET_STATUS
from shiftledger.model.tables import JOB_ASSIGNMENT, TIMESHEET_LINE
from shiftledger.operators.constraints import validate_rows
from shiftledger.operators.gate import is_successful
from shiftledger.operators.intervals import flag_overlaps_with
from shiftledger.operators.numbering import add_row_numbers
from shiftledger.operators.schedules import (
    EMPLOYEE_KEY,
    busy_periods,
    creates,
    decide_sequentially,
)
from shiftledger.operators.skew import join_aggregate
from shiftledger.operators.unions import symmetric_difference, union_all
from shiftledger.plans.feed.history import FeedHistory
from shiftledger.plans.feed.orders import (
    filter_unreferenced,
    reject_after_deletion,
    with_deletion_deadline,
)
from shiftledger.plans.staffing import calls
from shiftledger.sources import JobRun

# After these passes, the next may use an optimistic estimate. A wrong one costs a few extra passes.
_OPTIMISTIC_PASSES = (1, 4, 16, 64, 256)


@dataclass(frozen=True)
class Staffing:
    """Assignment and status change results, and the `order_id` that each `request_id` deletes."""

    assignments: DataFrame
    status_changes: DataFrame
    deletions: DataFrame


class StaffingPasses:
    """Runs the staffing passes over one feed, checkpointing each as steps of the job run."""

    def __init__(
        self,
        run: JobRun,
        history: FeedHistory,
        prevalidated: DataFrame,
        status_changes: DataFrame,
        candidates: DataFrame,
    ) -> None:
        """Run the first pass over the prevalidated assignments and the status changes."""
        self._run = run
        self._history = history
        self._screened = prevalidated
        self._last_id = history.highest_id(JOB_ASSIGNMENT.name)
        self._by_new_id = status_changes.filter(f"assignment_id > {self._last_id}")
        create_requests = calls.build_creation_calls(prevalidated, "order_id")
        creations = with_deletion_deadline(create_requests, candidates)
        self._late = creations.filter("deadline < request_id").drop("deadline")
        self._fixed, self._bookings = run.steps(
            "steps/staffing",
            fixed_calls=lambda: _build_invariant_requests(
                history, creations, status_changes
            ),
            early_bookings=lambda: _find_blocking_bookings(history, candidates),
        )
        get_busy_periods = partial(
            _affected_busy_periods, history, create_requests, self._fixed
        )
        self._busy = run.step("steps/staffing/busy_periods", get_busy_periods)
        self._checks, self._passes = count(1), 0
        self._contingent = self._fixed.limit(0)
        self._record_pass(lambda: decide_sequentially(self._fixed, self._busy))

    def settle(self, candidates: DataFrame) -> Staffing:
        """Iterate until convergence, given the deletion candidates that nothing else blocks."""
        while True:
            folder = f"steps/staffing/check_{next(self._checks)}"
            deletions = self._run.write(
                f"{folder}/deletions", filter_unreferenced(candidates, self._uses())
            )
            build_contingent = partial(
                self._contingent_calls, deletions, self._accepted
            )
            contingent = self._run.step(f"{folder}/implied", build_contingent)
            changed = symmetric_difference(self._contingent, contingent)
            (first_changed_id,) = changed.agg(F.min("request_id")).first()
            if first_changed_id is None:
                return self._conclude(folder, deletions)
            if self._passes in _OPTIMISTIC_PASSES and self._lags_behind_callers(
                contingent
            ):
                build_optimistic = partial(
                    self._hoped_calls, deletions, changed, first_changed_id
                )
                contingent = self._run.step(f"{folder}/hoped", build_optimistic)
            self._record_pass(partial(self._decide_again, contingent))
            self._contingent = contingent

    def _record_pass(self, compute_pass: Callable[[], DataFrame]) -> None:
        self._passes += 1
        self._decided = self._run.step(
            f"steps/staffing/pass_{self._passes}", compute_pass
        )
        self._accepted = self._numbered(
            self._decided.filter(creates() & is_successful())
        )

    def _decide_again(self, contingent: DataFrame) -> DataFrame:
        changed_keys = (
            symmetric_difference(self._contingent, contingent)
            .select(EMPLOYEE_KEY)
            .distinct()
        )
        affected_requests = self._run.write(
            f"steps/staffing/unsettled_{self._passes}",
            join_aggregate(
                self._fixed.unionByName(contingent),
                changed_keys,
                EMPLOYEE_KEY,
                "left_semi",
            ),
        )
        results = decide_sequentially(
            affected_requests, self._busy.join(changed_keys, EMPLOYEE_KEY, "left_semi")
        )
        return join_aggregate(
            self._decided, changed_keys, EMPLOYEE_KEY, "left_anti"
        ).unionByName(results)

    def _numbered(self, creations: DataFrame) -> DataFrame:
        projected = creations.select(*calls.TARGET, "order_id")
        return add_row_numbers(
            projected, ["assignment"], "assignment_id", first=self._last_id + 1
        )

    def _uses(self) -> DataFrame:
        """Return order references from accepted assignments and from pre-deletion bookings.

        A booking that references an assignment counts only if it exists as of that request.
        """
        by_id = self._accepted.select("assignment_id", "assignment")
        by_ref = self._accepted.selectExpr("assignment AS assignment_ref", "assignment")
        matched_bookings = (
            self._bookings.join(lookup, lookup.columns[0]) for lookup in (by_id, by_ref)
        )
        return union_all(
            [
                self._accepted.selectExpr("order_id", "assignment AS request_id"),
                self._bookings.filter("is_stored OR assignment_id IS NULL"),
                *(
                    bookings.filter("assignment < request_id")
                    for bookings in matched_bookings
                ),
            ]
        )

    def _contingent_calls(self, deletions: DataFrame, accepted: DataFrame) -> DataFrame:
        id_mapping = accepted.select("assignment_id", "assignment", "is_new")
        resolved = self._by_new_id.join(id_mapping, "assignment_id")
        status_changes = calls.build_status_change_calls(
            resolved, accepted.select(*calls.TARGET)
        )
        return union_all(
            [self._late.join(deletions, "order_id", "left_anti"), status_changes]
        )

    def _lags_behind_callers(self, contingent: DataFrame) -> bool:
        """Return whether any request deactivates an id that could be issued by then, but isn't."""
        max_possible_id = self._last_id + self._screened.filter(is_successful()).count()
        deactivations = self._by_new_id.filter(
            is_known("assignment_status") & ~is_active()
        )
        in_range = deactivations.filter(f"assignment_id <= {max_possible_id}")
        return not in_range.join(contingent, "request_id", "left_anti").isEmpty()

    def _hoped_calls(
        self, deletions: DataFrame, changed: DataFrame, first_changed_id: int
    ) -> DataFrame:
        """Estimate the contingent requests, assuming cancellations always precede reassignments.

        The assumption applies only to employees that haven't converged. It resolves a whole chain
        of assignments and cancellations by id in one pass, instead of one pass per link.
        """
        creations = self._fixed.filter(
            creates() & is_successful() & (col("request_id") > first_changed_id)
        )
        affected = join_aggregate(
            creations,
            changed.select(EMPLOYEE_KEY).distinct(),
            EMPLOYEE_KEY,
            "left_semi",
        )
        non_overlapping = flag_overlaps_with(
            affected, self._busy, EMPLOYEE_KEY, "is_taken"
        ).filter("NOT is_taken")
        assumed_accepted = (
            union_all([self._accepted, non_overlapping])
            .select(*calls.TARGET, "order_id")
            .distinct()
        )
        return self._contingent_calls(deletions, self._numbered(assumed_accepted))

    def _conclude(self, folder: str, deletions: DataFrame) -> Staffing:
        final_verdicts = self._decided.selectExpr(
            "request_id", "verdict AS final_verdict"
        )
        ids = self._accepted.selectExpr("assignment AS request_id", "assignment_id")
        new_assignments = reject_after_deletion(
            deletions, self._screened, verdicts.UNKNOWN_ORDER
        )
        planned = new_assignments.withColumn(
            "assignment_status_id", lit(AssignmentStatus.PLANNED)
        )

        def apply_final_verdicts(df: DataFrame) -> DataFrame:
            verdict = coalesce("final_verdict", "verdict")
            joined = df.join(final_verdicts, "request_id", "left")
            return joined.withColumn("verdict", verdict).drop("final_verdict")

        with_ids = apply_final_verdicts(planned).join(ids, "request_id", "left")
        assignments = self._run.write(f"{folder}/assignments", with_ids)
        status_requests = self._history.with_inserts(JOB_ASSIGNMENT, assignments).calls(
            SET_STATUS
        )
        with_default_verdict = status_requests.withColumn(
            "verdict", calls.unmatched_change_verdict()
        )
        status_changes = self._run.write(
            f"{folder}/status_changes", apply_final_verdicts(with_default_verdict)
        )
        return Staffing(assignments, status_changes, deletions)


def _build_invariant_requests(
    history: FeedHistory, creations: DataFrame, changes: DataFrame
) -> DataFrame:
    targets = calls.get_stored_targets(history.stored).union(
        calls.get_candidate_targets(creations)
    )
    before_deletion = creations.filter(
        "deadline IS NULL OR request_id < deadline"
    ).drop("deadline")
    return union_all(
        [
            before_deletion,
            calls.build_status_change_calls(
                calls.with_assignment_key(changes), targets
            ),
        ]
    )


def _affected_busy_periods(
    history: FeedHistory, creations: DataFrame, fixed: DataFrame
) -> DataFrame:
    """Return the stored busy periods of employees with an assignment or status change in the feed."""
    stored_assignments = history.stored[JOB_ASSIGNMENT.name]
    employees = (
        creations.select(EMPLOYEE_KEY).union(fixed.select(EMPLOYEE_KEY)).distinct()
    )
    return busy_periods(stored_assignments).join(employees, EMPLOYEE_KEY, "left_semi")


def _find_blocking_bookings(history: FeedHistory, candidates: DataFrame) -> DataFrame:
    """Return the bookings that block a deletion, provided any assignment they reference exists.

    A booking that inherits its order from an assignment can be ignored, because the assignment
    references that order first.
    """
    before_deletion = with_deletion_deadline(
        history.calls(BOOK_HOURS), candidates
    ).filter("request_id < deadline")
    validated = validate_rows(
        history,
        before_deletion.withColumnRenamed("assignment_id", "named_id"),
        TIMESHEET_LINE,
    )
    valid = validated.filter(is_successful()).selectExpr(
        "request_id", "order_id", "assignment_ref", "named_id AS assignment_id"
    )
    return history.stored.mark_stored(valid, JOB_ASSIGNMENT.name, "is_stored")
