"""Test that streams assign IDs without gaps or duplicates across micro-batches and restarts."""

from datetime import date

from shiftledger.streaming.requests import stream_admit_assignments
from tests.support.exports import add_file, read_rows


def test_assignment_ids_stay_contiguous_after_rejected_batch_and_restart(
    spark, export, output
):
    source = export(
        employee=[{}],
        job_order=[{"end_date": date(2025, 1, 31)}],
        job_assignment=[{"assignment_id": 2**40}],
    )
    # The existing assignment covers January 1, so the request for that day is rejected.
    for days in ((2, 1, 3), (4,)):
        for day in days:
            period = dict.fromkeys(("start_date", "end_date"), date(2025, 1, day))
            request = {
                "request_id": day,
                "kind": "assign",
                "order_id": 1,
                "employee_id": 1,
            }
            add_file(source, "write_request", [request | period])
        stream_admit_assignments(spark, source, output, files_per_batch=1)
    assert sorted(
        row["assignment_id"] - 2**40 for row in read_rows(output / "accepted")
    ) == [1, 2, 3]


def test_admission_reads_assignments_added_since_last_run(spark, export, output):
    def make_assignment(day):
        period = dict.fromkeys(("start_date", "end_date"), date(2025, 1, day))
        return {"order_id": 1, "employee_id": 1, **period}

    def make_request(request_id, day):
        return {"request_id": request_id, "kind": "assign", **make_assignment(day)}

    order = {"end_date": date(2025, 1, 31)}
    source = export(
        employee=[{}], job_order=[order], write_request=[make_request(1, 2)]
    )
    stream_admit_assignments(spark, source, output)
    add_file(source, "job_assignment", [{"assignment_id": 50, **make_assignment(3)}])
    add_file(
        source,
        "write_request",
        [make_request(2, 2), make_request(3, 3), make_request(4, 4)],
    )
    result = sorted(stream_admit_assignments(spark, source, output).collect())
    assert [row.verdict for row in result] == [
        "accepted",
        "overlap",
        "overlap",
        "accepted",
    ]
