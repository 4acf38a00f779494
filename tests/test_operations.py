"""Loading, validating, publishing and exporting a whole database, plus the CLI."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shiftledger import cli
from shiftledger.catalog import JOBS, reference_queries
from shiftledger.model.tables import STORED_TABLES
from shiftledger.plans.operations.controls import (
    IncompleteRefreshError,
    control_runbook,
)
from shiftledger.plans.operations.loading import export_database, load_database
from shiftledger.plans.operations.publishing import (
    get_current_release_path,
    publish_role_extracts,
)
from shiftledger.plans.operations.views import register_views
from shiftledger.plans.quality import checks
from shiftledger.sources import Database
from shiftledger.sources.database import SchemaMismatchError
from tests.support.exports import read_rows
from tests.support.frames import to_multiset, index_by_key, table
from tests.support.stops import stopped_before


def test_load_keeps_valid_rows_and_records_quarantine_reasons(spark, messy, output):
    counts = index_by_key(load_database(spark, messy, output))
    assert (
        spark.table("timesheet_line").count()
        == counts["timesheet_line"]["rows_loaded"]
        > 0
    )
    assert checks.check_rules(spark, output).isEmpty()
    assert checks.check_foreign_keys(spark, output).isEmpty()
    for line in read_rows(output / "timesheet_line"):
        reason = {"loaded": "", "broke_check": "check", "lost_parent": "unknown"}[
            line["outcome"]
        ]
        assert line["broken_rules"].partition(":")[0] == reason
    assert [row["multiplier"] for row in read_rows(output / "pay_type")] == [
        1,
        1.25,
        1.5,
        2,
    ]
    assert load_database(spark, output).filter("rows_loaded != rows_read").isEmpty()


@pytest.mark.parametrize(
    "change",
    [
        lambda arrow_table: arrow_table.drop_columns("city"),
        lambda arrow_table: arrow_table.append_column("floor", pa.array([1])),
        lambda arrow_table: arrow_table.set_column(
            0, "client_site_id", pa.array([1], pa.int32())
        ),
    ],
)
def test_load_fails_on_schema_mismatch(spark, export, output, change):
    source = export(client_site=[{}])
    (file,) = source.glob("client_site.parquet/*")
    pq.write_table(change(pq.read_table(file)), file)
    with pytest.raises(SchemaMismatchError, match="client_site"):
        load_database(spark, source, output)
    assert not output.exists()


def test_export_is_self_contained_and_tracks_processed_requests(
    spark, messy, tmp_path, output
):
    JOBS["create_orders"](spark, messy, tmp_path / "ordered")
    export_database(spark, tmp_path / "ordered", output)
    assert all(
        str(output) in path for (path,) in Database.open(spark, output).folders.values()
    )
    for spec in STORED_TABLES:
        assert table(spark, output, spec.name) == table(
            spark, tmp_path / "ordered", spec.name
        )
    kinds = {request["kind"] for request in read_rows(output / "write_request.parquet")}
    assert "assign" in kinds and "create_order" not in kinds
    redelivered_df = Database.open(spark, messy)["write_request"]
    exported_db = Database.open(spark, output).with_rows(
        "write_request", redelivered_df
    )
    assert JOBS["create_orders"](spark, exported_db).isEmpty()


def test_periods_overlap_sql_function_returns_false_on_null(spark, messy):
    register_views(spark, messy)
    day = "DATE '2025-03-10'"
    starts = day, f"{day} + 1", "NULL"
    exprs = [
        f"periods_overlap({day} - 5, {day}, {start}, {day} + 5)" for start in starts
    ]
    assert spark.sql(f"SELECT {', '.join(exprs)}").first() == (True, False, False)


def test_extracts_exclude_contact_columns_and_replace_previous_release(
    spark, messy, export, output
):
    publish_role_extracts(spark, messy, output)
    assert {path.name for path in output.glob("*/*/")} == {
        "readonly",
        "payroll",
        "finance",
    }
    columns = {
        name
        for file in output.rglob("*.parquet")
        for name in pq.read_schema(file).names
    }
    assert not [
        name for name in columns if name in ("email", "phone") or name.endswith("hash")
    ]
    republished_df = publish_role_extracts(spark, export(invoice=[{}]), output)
    assert to_multiset(
        republished_df.filter("row_count > 0"), "dataset", "row_count"
    ) == {("invoice", 1): 1}
    release_path = get_current_release_path(spark, output)
    assert spark.read.parquet(f"{release_path}/finance/invoice").count() == 1
    assert (
        read_rows(f"{release_path}/payroll")
        == read_rows(f"{release_path}/readonly")
        == []
    )


def test_runbook_writes_findings_and_refreshed_orders(spark, messy, output):
    for control, _, finding_count in control_runbook(spark, messy, output).collect():
        assert len(read_rows(output / "findings" / control)) == finding_count
    (counts,) = read_rows(output / "row_counts")
    assert counts["job_order"] == len(table(spark, output, "job_order"))
    assert JOBS["fillable_orders"](spark, output).isEmpty()


def test_runbook_does_not_publish_refresh_with_missing_audit_entries(
    spark, messy, output
):
    with stopped_before("affected"):
        control_runbook(spark, messy, output)
    for file in output.glob("change_log_appended/*.parquet"):
        file.unlink()
    with pytest.raises(IncompleteRefreshError, match="refresh_audited"):
        control_runbook(spark, messy, output)
    assert "job_order" not in Database.open(spark, output)


@pytest.mark.parametrize(
    "ids", [[], [5], [-1, 0, 1, 2], [1, 2, 4, 6], [1, 2, 2**40], [-(2**63), 2**63 - 1]]
)
def test_foreign_key_check_finds_orphans_for_any_id_distribution(spark, export, ids):
    referenced_ids = [-(2**63), *range(-2, 8), 2**40, 2**63 - 1]
    source = export(
        employee=[{"employee_id": key} for key in ids],
        timesheet=[{"employee_id": key} for key in referenced_ids],
    )
    orphans_df = checks.check_foreign_keys(spark, source, ["timesheet"])
    assert index_by_key(orphans_df.select("missing_id")).keys() == set(
        referenced_ids
    ) - set(ids)


def test_exact_unique_key_check_is_case_and_whitespace_sensitive(spark, export):
    source = export(
        client_company=[{"name": name} for name in ("Fő", "FŐ ", " Fő", "Fő")]
    )
    for exact, expected_ids in ((False, {1, 2, 4}), (True, {1, 4})):
        duplicates_df = checks.check_unique_keys(
            spark, source, ["client_company", "pay_type"], exact
        )
        assert index_by_key(duplicates_df.select("row_id")).keys() == expected_ids


def test_stored_columns_are_checked_for_nulls_and_length(spark, export):
    persons = [
        {"given_name": None},
        {"phone": "1" * 31},
        {"phone": "1" * 30},
        {"phone": " " * 31},
    ]
    failures_df = checks.check_stored_columns(spark, export(person=persons)).filter(
        "rows_failing > 0"
    )
    assert set(to_multiset(failures_df)) == {
        ("person", "given_name", "missing", 1, 4),
        ("person", "phone", "too_long", 2, 4),
    }


def test_cli_passes_typed_options(spark, messy, output, capsys):
    options = ["--run-date", "2025-11-20", "--limit", "none", "--save", str(output)]
    cli.main(["top_employees_by_hours", str(messy), *options])
    assert len(read_rows(output)) > 5
    cli.main(["recent_order_changes", str(messy), "--no-images", "--limit", "1"])
    stdout = capsys.readouterr().out
    assert "key_value" in stdout and "new_data" not in stdout


def test_cli_requires_issue_date_for_billing_run(capsys):
    with pytest.raises(SystemExit):
        cli.main(["fortnight_billing_run", "anywhere"])
    assert "required: --issue-date" in capsys.readouterr().err
