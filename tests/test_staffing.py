"""Test the output of the assignment jobs and that none of them double-books an employee."""

from collections import Counter, defaultdict
from datetime import date
from math import sqrt
from statistics import mean

import pytest

from shiftledger.plans.staffing.admission import admit_assignments
from shiftledger.plans.staffing.overlaps import (
    assignment_overlap_guard,
    overlapping_assignments,
    resolve_overlaps,
)
from shiftledger.plans.staffing.proposals import propose_staffing
from shiftledger.plans.staffing.roster import sample_assignment_per_employee
from shiftledger.plans.staffing.status_changes import set_assignment_status
from shiftledger.sources import Database
from tests.support.exports import read_rows
from tests.support.frames import to_multiset, index_by_key, overlap, table


def test_status_changes_introduce_no_overlaps(spark, messy, output):
    applied = index_by_key(
        set_assignment_status(spark, messy, output).filter("verdict = 'applied'")
    )
    expected = table(spark, messy, "job_assignment")
    for request in read_rows(messy / "write_request.parquet"):
        if request["request_id"] in applied:
            expected[request["assignment_id"]]["assignment_status_id"] = request[
                "status_id"
            ]
    assert applied and table(spark, output, "job_assignment") == expected
    before, after = (
        to_multiset(
            overlapping_assignments(spark, path), "assignment_id_1", "assignment_id_2"
        )
        for path in (messy, output)
    )
    assert after <= before


def test_strict_mode_rolls_back_all_changes_on_overlap(spark, messy, output):
    verdicts = to_multiset(
        set_assignment_status(spark, messy, output, strict=True), "verdict"
    )
    assert (
        verdicts["overlap",] and verdicts["rolled_back",] and not verdicts["applied",]
    )
    assert table(spark, output, "job_assignment") == table(
        spark, messy, "job_assignment"
    )


def test_strict_mode_does_not_roll_back_on_other_rejections(spark, export):
    requests = [
        {"kind": "set_status", "assignment_id": key, "status_id": 2} for key in (1, 9)
    ]
    source = export(job_assignment=[{}], write_request=requests)
    result_df = set_assignment_status(spark, source, strict=True)
    assert set(to_multiset(result_df)) == {
        (1, "applied", 1, 2),
        (2, "unknown_reference", None, None),
    }


def test_resolve_overlaps_cancels_only_reported_assignments_and_leaves_no_overlap(
    spark, messy, output
):
    cancelled = index_by_key(resolve_overlaps(spark, messy, output))
    assert cancelled and table(spark, output, "job_assignment") == {
        key: row | {"assignment_status_id": 4} if key in cancelled else row
        for key, row in table(spark, messy, "job_assignment").items()
    }
    assert resolve_overlaps(spark, output).isEmpty()


def test_overlap_guard_writes_conflicts_for_rolled_back_batches(spark, messy, output):
    rolled_back = index_by_key(
        assignment_overlap_guard(spark, messy, output).filter("verdict = 'rolled_back'")
    )
    assert {
        row["batch_id"] for row in read_rows(output / "clashes")
    } == rolled_back.keys()


@pytest.mark.parametrize("database", ["sample", "messy"])
def test_proposals_are_valid_maximal_and_pass_admission(
    spark, samples, messy, output, database
):
    source = samples / "sf0.01" if database == "sample" else messy
    proposals = index_by_key(propose_staffing(spark, source, output))
    assignments = table(spark, source, "job_assignment").values()
    active_assignments = [
        row for row in assignments if row["assignment_status_id"] in (1, 2)
    ]
    headcounts = Counter(
        row["order_id"] for row in (*active_assignments, *proposals.values())
    )
    employees = table(spark, source, "employee")
    orders = table(spark, source, "job_order")
    vacancies = {
        key: order["headcount_requested"] - headcounts[key]
        for key, order in orders.items()
    }

    def is_eligible(employee, order):
        return (
            (order["order_status_id"], employee["employee_status_id"]) == (1, 2)
            and max(date(2025, 12, 1), employee["start_date"]) <= order["start_date"]
            and order["start_date"]
            <= order["end_date"]
            <= (employee["end_date"] or date.max)
            and not any(
                a["employee_id"] == employee["employee_id"] and overlap(a, order)
                for a in active_assignments
            )
        )

    assert proposals
    for key, employee in employees.items():
        if key in proposals:
            order = orders[proposals[key]["order_id"]]
            assert is_eligible(employee, order) and vacancies[order["order_id"]] >= 0
        else:
            unfilled_orders = (
                orders[order_id]
                for order_id, remaining in vacancies.items()
                if remaining > 0
            )
            assert not any(is_eligible(employee, order) for order in unfilled_orders)

    folders = Database.open(spark, output).folders
    proposals_db = Database(
        spark, folders | {"write_request": folders["write_request"][-1:]}
    )
    verdicts = to_multiset(admit_assignments(spark, proposals_db), "verdict")
    assert verdicts == {("accepted",): len(proposals)}


def test_assignment_sampling_is_unbiased(spark, samples):
    by_employee = defaultdict(list)
    for key, row in sorted(table(spark, samples / "sf0.01", "job_assignment").items()):
        by_employee[row["employee_id"]].append((key, row["order_id"]))
    sampled = sample_assignment_per_employee(spark, samples / "sf0.01").collect()
    assert sorted(row[:2] for row in sampled) == sorted(
        (key, len(rows)) for key, rows in by_employee.items()
    )
    relative_ranks = [
        (by_employee[row.employee_id].index(row[2:]) + 0.5) / row.candidates
        for row in sampled
    ]
    assert abs(mean(relative_ranks) - 0.5) < 1.5 / sqrt(len(relative_ranks))
