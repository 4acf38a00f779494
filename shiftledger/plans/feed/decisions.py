"""Process all requests in the feeds in batches, one dependency level at a time.

A request depends on the requests that create the rows it points to, by reference or by id. Each
foreign key is created by one request kind, so the request graph reduces to a small DAG of steps. Its
levels run in topological order, using the same code as the single-kind jobs, and each passes its
generated ids downstream. The number of levels does not depend on the size of the feeds.

Deletions introduce a cycle: later requests on the order fail, but any earlier reference blocks the
deletion. The request kinds in that cycle are only prevalidated by level, and resolved afterwards.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from graphlib import TopologicalSorter
from itertools import count

from pyspark.sql import DataFrame

from shiftledger.model import requests as kinds
from shiftledger.model import tables, verdicts
from shiftledger.operators.gate import is_successful
from shiftledger.operators.unions import symmetric_difference
from shiftledger.plans import requests
from shiftledger.plans.billing.invoicing import (
    InvoiceDrafts,
    decide_invoices,
    screen_bills,
)
from shiftledger.plans.feed.billing import FeedBilling, judge_added_lines
from shiftledger.plans.feed.history import FeedHistory
from shiftledger.plans.feed.orders import (
    OrderEffects,
    delete_requests,
    find_deletion_candidates,
    order_effects,
    filter_unreferenced,
    reject_after_deletion,
)
from shiftledger.plans.feed.references import referred_keys
from shiftledger.plans.feed.staffing import Staffing, StaffingPasses
from shiftledger.plans.orders.amendments import decide_amendments
from shiftledger.plans.orders.intake import decide_new_orders
from shiftledger.plans.people import registration
from shiftledger.plans.staffing.admission import screen_assignments
from shiftledger.plans.timesheets.booking import decide_timesheets, judge_bookings
from shiftledger.sources import JobRun
from shiftledger.sources.concurrency import run_concurrently


@dataclass(frozen=True, eq=False)
class DecisionStep:
    """The validation logic for one request kind, and whether accepted requests get new ids."""

    name: str
    kind: kinds.RequestKind
    decide: Callable[[FeedHistory, DataFrame], DataFrame]
    creates: bool = False

    def take(self, history: FeedHistory) -> DataFrame:
        """Run this step and return its requests with their verdicts."""
        return self.decide(history, history.calls(self.kind))


STEPS = (
    DecisionStep(
        "clients", kinds.REGISTER_CLIENT, registration.decide_clients, creates=True
    ),
    DecisionStep(
        "new_persons", kinds.SAVE_PERSON, registration.decide_new_persons, creates=True
    ),
    DecisionStep(
        "person_updates", kinds.SAVE_PERSON, registration.decide_person_updates
    ),
    DecisionStep(
        "employees", kinds.ONBOARD, registration.decide_employees, creates=True
    ),
    DecisionStep("orders", kinds.CREATE_ORDER, decide_new_orders, creates=True),
    DecisionStep("timesheets", kinds.SUBMIT_TIMESHEET, decide_timesheets, creates=True),
    # Accepts amendments to deleted orders. They are rejected later, and no request can read them.
    DecisionStep("amendments", kinds.AMEND_ORDER, decide_amendments),
    DecisionStep("bills", kinds.BILL_CLIENT, screen_bills),
)
_BOOKINGS_STEP = DecisionStep("bookings", kinds.BOOK_HOURS, judge_bookings)


@dataclass(frozen=True)
class FeedDecisions:
    """Request results keyed by step name. Lines have no ids yet, as no request references them."""

    calls: dict[str, DataFrame]
    orders: OrderEffects
    invoicing: InvoiceDrafts


def steps_by_dependency_level() -> Iterator[tuple[DecisionStep, ...]]:
    """Yield the steps by topological level. Each level needs only ids generated by earlier ones."""
    creator_by_key = {step.kind.table.key: step for step in STEPS if step.creates}
    sorter = TopologicalSorter(
        {
            step: {creator_by_key[key] for key in referred_keys(step.kind)} - {step}
            for step in STEPS
        }
    )
    sorter.prepare()
    while level := sorter.get_ready():
        yield level
        sorter.done(*level)


def decide_feed(run: JobRun, requests_df: DataFrame) -> FeedDecisions:
    """Process deduplicated requests, checkpointing each step under `steps` so reruns can resume."""
    history, results = FeedHistory(run.db, requests_df), {}
    for level in steps_by_dependency_level():
        level_results = run.steps(
            "steps", **{step.name: partial(step.take, history) for step in level}
        )
        for step, result_df in zip(level, level_results):
            results[step.name] = result_df
            history = (
                history.with_inserts(step.kind.table, result_df)
                if step.creates
                else history
            )
    return _resolve_cyclic_steps(
        run, history.with_amendments(results["amendments"]), results
    )


def _resolve_cyclic_steps(
    run: JobRun, history: FeedHistory, results: dict[str, DataFrame]
) -> FeedDecisions:
    """Process staffing, then bookings, then invoices and the lines added to them.

    An added line blocks the deletion of its order only if its invoice exists, so the first attempt
    assumes that every prevalidated billing request succeeds. If one fails and that unblocks a
    deletion, another attempt runs.
    """
    bills = results["bills"]
    billing = FeedBilling(run.db, bills, results["orders"], results["timesheets"])
    assign_invoice_ids = partial(requests.assign_ids, history, bills, tables.INVOICE)
    deletes = run.step("steps/delete_requests", partial(delete_requests, history))
    prevalidated, status_changes, candidates, lines = run.steps(
        "steps",
        screened_assignments=lambda: screen_assignments(
            history, history.calls(kinds.ASSIGN)
        ),
        status_changes=lambda: history.calls(kinds.SET_STATUS),
        deletion_candidates=lambda: find_deletion_candidates(history, deletes),
        supposed_lines=lambda: judge_added_lines(history, assign_invoice_ids()),
    )
    deletable = filter_unreferenced(candidates, lines.filter(is_successful()))

    def run_staffing() -> tuple[StaffingPasses, Staffing]:
        passes = StaffingPasses(run, history, prevalidated, status_changes, candidates)
        return passes, passes.settle(deletable)

    read_hours = partial(run.step, "steps/stored_hours", billing.stored_hours)
    (passes, staffing), hours = run_concurrently(run.spark, run_staffing, read_hours)
    last_log_id = history.highest_id(tables.CHANGE_LOG.name)

    def run_billing(folder: str) -> tuple[DataFrame, InvoiceDrafts, DataFrame]:
        staffed_history = history.with_inserts(
            tables.JOB_ASSIGNMENT, staffing.assignments
        )
        validate_bookings = partial(
            _BOOKINGS_STEP.take, staffed_history.with_deletions(staffing.deletions)
        )
        bookings = run.step(f"{folder}/bookings", validate_bookings)
        drafts = run.step(
            f"{folder}/drafts", partial(billing.draft_lines, history, hours, bookings)
        )
        invoices = run.step(
            f"{folder}/invoices", partial(decide_invoices, history, bills, drafts)
        )
        new_lines = run.step(
            f"{folder}/added_lines", partial(judge_added_lines, history, invoices)
        )
        return bookings, InvoiceDrafts(invoices, drafts), new_lines

    order_requests = results["orders"], results["amendments"], deletes
    apply_to_orders = partial(order_effects, history, *order_requests)
    for attempt in count(1):
        (bookings, invoicing, lines), orders = run_concurrently(
            run.spark,
            partial(run_billing, f"steps/billing_{attempt}"),
            partial(apply_to_orders, staffing.deletions, last_log_id),
        )
        prev_deletable, deletable = deletable, filter_unreferenced(
            candidates, lines.filter(is_successful())
        )
        if symmetric_difference(prev_deletable, deletable).isEmpty():
            break
        staffing = passes.settle(deletable)
    added_lines = reject_after_deletion(
        staffing.deletions, lines, verdicts.UNKNOWN_REFERENCE, is_successful()
    )
    cyclic_results = {
        "amendments": orders.amendments,
        "deletes": orders.deletes,
        "assignments": staffing.assignments,
        "status_changes": staffing.status_changes,
        "bookings": bookings,
        "bills": invoicing.decided,
        "added_lines": run.write("steps/added_lines", added_lines),
    }
    return FeedDecisions(results | cyclic_results, orders, invoicing)
