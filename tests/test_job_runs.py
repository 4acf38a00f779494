"""Guarantees shared by all write jobs: output isolation, atomicity and idempotency."""

from datetime import datetime
from unittest.mock import Mock

import pytest

from shiftledger.catalog import JOBS, reference_queries
from shiftledger.model.tables import STORED_TABLES
from shiftledger.sources import Database
from shiftledger.sources.job_run import OutputInUse
from shiftledger.sources.scratch import get_checkpoint_folder
from tests.support.exports import add_file, read_rows
from tests.support.frames import get_added_rows, to_multiset, table
from tests.support.stops import stopped_before


@pytest.mark.parametrize(
    ("job", "target"),
    [
        ("create_orders", "job_order"),
        ("admit_assignments", "job_assignment"),
        ("submit_timesheets", "timesheet"),
        ("book_timesheet_lines", "timesheet_line"),
        ("generate_invoices", "invoice"),
        ("register_clients", "client_company"),
        ("onboard_employees", "employee"),
    ],
)
def test_each_request_is_appended_or_rejected_exactly_once(
    spark, messy, output, job, target
):
    receipts = JOBS[job](spark, messy, output).orderBy("request_id").collect()
    accepted = [row.asDict() for row in receipts if row.verdict == "accepted"]
    added_rows = get_added_rows(spark, messy, output, target)
    assert accepted
    for row, receipt in zip(added_rows, accepted, strict=True):
        for column in row.keys() & receipt.keys():
            stored_value = (
                row[column].hex() if isinstance(row[column], bytes) else row[column]
            )
            assert stored_value == receipt[column]
    rejected = read_rows(output / "rejected")
    assert sorted((row["request_id"], row["verdict"]) for row in rejected) == [
        (row.request_id, row.verdict) for row in receipts if row.verdict != "accepted"
    ]
    assert "raw_identifier" not in rejected[0]
    assert JOBS[job](spark, output).isEmpty()


@pytest.mark.parametrize(
    ("job", "stop"),
    [
        ("staffing_cycle", "change_log_appended"),
        ("close_billing_cycle", "invoice_line_appended"),
    ],
)
def test_interrupted_job_publishes_nothing_and_resumes_on_rerun(
    spark, messy, tmp_path, job, stop
):
    baseline_dir = tmp_path / "smooth"
    resumed_dir = tmp_path / "resumed"
    expected = to_multiset(JOBS[job](spark, messy, baseline_dir))
    with stopped_before(stop):
        JOBS[job](spark, messy, resumed_dir)
    assert "job_order" not in Database.open(spark, resumed_dir)
    completed_files = set(resumed_dir.glob("*/*.parquet"))

    assert to_multiset(JOBS[job](spark, messy, resumed_dir)) == expected
    assert completed_files and completed_files < set(resumed_dir.glob("*/*.parquet"))
    for spec in STORED_TABLES:
        assert table(spark, resumed_dir, spec.name) == table(
            spark, baseline_dir, spec.name
        )


def test_job_rejects_output_folder_it_does_not_own(spark, export, output):
    source = export(person=[{}])
    anonymize = JOBS["anonymize_expired_persons"]
    with pytest.raises(OutputInUse):
        anonymize(spark, source, source)
    anonymize(spark, source, output)
    with pytest.raises(OutputInUse):
        JOBS["mask_person_contacts"](spark, source, output)
    with pytest.raises(OutputInUse):
        anonymize(spark, source, output, run_time=datetime(2030, 1, 1))
    add_file(source, "person", [{"person_id": 2}])
    with pytest.raises(OutputInUse):
        anonymize(spark, source, output)


def test_job_does_not_overwrite_its_input(spark, export, output):
    JOBS["store_lines_by_month"](spark, export(timesheet_line=[{}]), output)
    with pytest.raises(OutputInUse):
        JOBS["store_lines_by_month"](spark, output, output)
    assert len(table(spark, output, "timesheet_line")) == 1


def test_cluster_requires_checkpoint_dir():
    cluster_session = Mock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(cluster_session)
    cluster_session.conf.get.return_value = "hdfs:///shared"
    assert get_checkpoint_folder(cluster_session) == "hdfs:///shared"


@pytest.mark.parametrize("job", sorted(JOBS.keys() - reference_queries().keys()))
def test_jobs_without_reference_sql_handle_empty_database(spark, export, job):
    result = JOBS[job](spark, export())
    count_columns = {
        "report_pack": "row_count",
        "check_stored_columns": "rows_checked",
        "release_database": "rows_written",
    }
    assert (
        result.filter(f"{count_columns[job]} > 0") if job in count_columns else result
    ).isEmpty()
