"""Tests that applying a mixed feed is equivalent to applying its requests sequentially."""

import json
from datetime import date
from decimal import Decimal

from shiftledger.functions.images import ORDER_IMAGE_FORMAT, to_json_field_name
from shiftledger.model.tables import CHANGE_LOG, STORED_TABLES
from shiftledger.plans.feed.application import apply_request_feed
from shiftledger.plans.feed.decisions import steps_by_dependency_level
from shiftledger.plans.orders.intake import create_orders
from shiftledger.plans.staffing.admission import admit_assignments
from tests.support.exports import EXPORTED_TABLES, add_file, fill_defaults, read_rows
from tests.support.frames import get_added_rows, to_multiset, table
from tests.support.messy import generate_messy_tables, with_followups
from tests.support.one_by_one import SequentialReferenceModel
from tests.support.scans import get_executed_plan, sum_scan_metric, stored_frames
from tests.support.stops import stopped_before

GENERATED_COLUMNS = {"order_number", "invoice_number", "description", "line_net_huf"}
WEEK = {"start_date": date(2025, 3, 3), "end_date": date(2025, 3, 9)}
ORDER_REQUEST = {
    "kind": "create_order",
    "client_site_id": 1,
    "job_role_id": 1,
    "headcount_requested": 1,
}
ORDER_REQUEST |= WEEK
FEE_REQUEST = {
    "kind": "add_invoice_line",
    "description": "fee",
    "quantity": Decimal(1),
    "unit_price_huf": 50,
}
BOOKING_REQUEST = {
    "kind": "book_hours",
    "work_date": date(2025, 3, 4),
    "hours": 8,
    "pay_type_id": 1,
}


def drop_generated_columns(rows):
    return {
        key: {
            name: value for name, value in row.items() if name not in GENERATED_COLUMNS
        }
        for key, row in rows.items()
    }


def expected_image(order):
    if order is None:
        return None
    columns = [name for name in ORDER_IMAGE_FORMAT.columns if name != "order_number"]
    return {
        to_json_field_name(name): str(order[name])
        for name in columns
        if order[name] is not None
    }


def parse_logged_image(text):
    fields = text and json.loads(text, parse_int=str, parse_float=str)
    return text and {
        name: value for name, value in fields.items() if name != "OrderNumber"
    }


def assert_matches_reference(spark, tables, source, output, result):
    for order in (
        tables["job_order"]
        + tables["write_request"]
        + tables.get("followup_request", [])
    ):
        if order["hourly_rate_huf"] is not None:
            order["hourly_rate_huf"] = order["hourly_rate_huf"].quantize(
                Decimal("0.01")
            )
    model = SequentialReferenceModel(tables)
    expected = model.apply_feed()
    assert {
        row.request_id: (row.verdict, row.row_id) for row in result.collect()
    } == expected
    for spec in STORED_TABLES:
        if spec is not CHANGE_LOG:
            actual_rows = table(spark, output, spec.name)
            assert drop_generated_columns(actual_rows) == drop_generated_columns(
                model.tables[spec.name]
            )
    log_entries = get_added_rows(spark, source, output, "change_log")
    for entry, (request, before, after) in zip(
        log_entries, model.order_changes, strict=True
    ):
        assert entry["change_at"] == request["requested_at"]
        assert entry["change_by"] == request["requested_by"]
        assert parse_logged_image(entry["old_data"]) == expected_image(before)
        assert parse_logged_image(entry["new_data"]) == expected_image(after)
    rejected_ids = sorted(
        request_id for request_id, (_, row_id) in expected.items() if row_id is None
    )
    assert (
        sorted(row["request_id"] for row in read_rows(output / "rejected"))
        == rejected_ids
    )
    return expected


def test_messy_feed_matches_reference_after_restart(scattered_session, export, output):
    spark = scattered_session()
    tables = with_followups(generate_messy_tables(seed=2, requests=1500), seed=2)
    source = export(**tables)
    with stopped_before("steps/billing_1/invoices"):
        apply_request_feed(spark, source, output)
    result = apply_request_feed(spark, source, output)
    assert_matches_reference(spark, tables, source, output, result)


def test_dependent_requests_see_earlier_deletes_and_generated_ids(
    spark, export, output
):
    week = {"start_date": date(2025, 3, 3), "end_date": date(2025, 3, 9)}
    booking = {
        "timesheet_id": 1,
        "work_date": date(2025, 3, 4),
        "hours": 8,
        "pay_type_id": 1,
    }
    cases = [
        ("accepted", {"kind": "delete_order", "order_id": 1}),
        ("unknown_order", {"kind": "assign", "order_id": 1, "employee_id": 1, **week}),
        ("accepted", {"kind": "assign", "order_id": 2, "employee_id": 1, **week}),
        ("blocked", {"kind": "delete_order", "order_id": 2}),
        ("overlap", {"kind": "assign", "order_id": 3, "employee_id": 1, **week}),
        ("accepted", {"kind": "set_status", "assignment_id": 1, "status_id": 4}),
        ("accepted", {"kind": "assign", "order_id": 3, "employee_id": 1, **week}),
        ("blocked", {"kind": "delete_order", "order_id": 3}),
        ("overlap", {"kind": "set_status", "assignment_id": 1, "status_id": 2}),
        ("accepted", {"kind": "bill_client", "client_company_id": 1, **week}),
        ("accepted", {"kind": "book_hours", "assignment_id": 2, **booking}),
        ("accepted", {"kind": "bill_client", "client_company_id": 1, **week}),
        (
            "accepted",
            {"kind": "amend_order", "order_id": 3, "hourly_rate_huf": Decimal(5)},
        ),
        ("accepted", {"kind": "bill_client", "client_company_id": 1, **week}),
        ("accepted", {"kind": "submit_timesheet", "employee_id": 1, **week}),
        ("accepted", {"kind": "bill_client", "client_company_id": 1, **week}),
    ]
    rows_by_table = {
        "client_company": [{}],
        "employee": [{}],
        "timesheet": [{}],
        "timesheet_line": [booking | {"timesheet_id": 2, "order_id": 3}],
        "job_order": [week] * 3,
        "write_request": [request for _, request in cases],
    }
    tables = {
        name: fill_defaults(name, rows_by_table.get(name, []))
        for name in EXPORTED_TABLES
    }
    source = export(**tables)
    result = apply_request_feed(spark, source, output)
    outcomes = assert_matches_reference(spark, tables, source, output, result)
    assert [verdict for verdict, _ in outcomes.values()] == [
        verdict for verdict, _ in cases
    ]
    totals = [
        row["total_net_huf"] for row in get_added_rows(spark, source, output, "invoice")
    ]
    assert totals == [0, 8, 40, 80]


def test_assignment_only_feed_matches_admit_assignments(spark, export):
    tables = generate_messy_tables(seed=4)
    feed = [
        request for request in tables["write_request"] if request["kind"] == "assign"
    ]
    source = export(**tables | {"write_request": feed})
    outcomes = to_multiset(
        apply_request_feed(spark, source),
        "request_id",
        "verdict",
        "error_code",
        "row_id",
    )
    assert outcomes == to_multiset(admit_assignments(spark, source))


def test_long_assign_cancel_chain_converges_in_two_passes(spark, export, output):
    week = {"start_date": date(2025, 3, 3), "end_date": date(2025, 3, 9)}
    assign = {"kind": "assign", "order_id": 1, "employee_id": 1, **week}
    inverted_range = assign | {
        "start_date": date(2025, 3, 6),
        "end_date": date(2025, 3, 5),
    }
    cancellations = (
        {"kind": "set_status", "assignment_id": i, "status_id": 4}
        for i in range(1, 201)
    )
    feed = [request for cancel in cancellations for request in (assign, cancel)] + [
        inverted_range,
        assign,
        inverted_range,
    ]
    source = export(employee=[{}], job_order=[week], write_request=feed)
    verdicts = [
        row.verdict
        for row in sorted(apply_request_feed(spark, source, output).collect())
    ]
    assert verdicts == ["accepted"] * 400 + ["bad_value", "accepted", "overlap"]
    assert len(list(output.glob("steps/staffing/pass_*"))) == 2


def make_tables(**rows_by_table):
    return {
        name: fill_defaults(name, rows_by_table.get(name, []))
        for name in [*EXPORTED_TABLES, "followup_request"]
    }


def test_sample_feeds_match_reference(spark, samples, output):
    source = samples / "sf0.001"
    tables = {name: read_rows(source / f"{name}.parquet") for name in make_tables()}
    result = apply_request_feed(spark, source, output)
    assert_matches_reference(spark, tables, source, output, result)
    error_codes = {
        (row.kind, row.error_code)
        for row in result.filter("error_code IS NOT NULL").collect()
    }
    assert error_codes <= {("assign", 50001), ("assign", 50002), ("assign", 50003)}
    assert "raw_identifier" not in read_rows(output / "steps/calls")[0]


def test_steps_are_grouped_by_dependency_level():
    assert [
        sorted(step.name for step in level) for level in steps_by_dependency_level()
    ] == [
        ["clients", "new_persons"],
        ["bills", "employees", "orders", "person_updates"],
        ["amendments", "timesheets"],
    ]


def test_resolves_all_reference_types_from_client_to_invoice_line(
    spark, export, output
):
    overflowing_fee = FEE_REQUEST | {
        "quantity": Decimal(10**6),
        "unit_price_huf": 10**6,
    }
    cases = [
        ("accepted", {"kind": "register_client", "company_name": "Made-up Kft"}),
        (
            "accepted",
            ORDER_REQUEST | {"client_company_ref": 1, "hourly_rate_huf": Decimal(100)},
        ),
        (
            "accepted",
            {"kind": "save_person", "given_name": "Made", "family_name": "Up"},
        ),
        ("accepted", {"kind": "onboard", "person_ref": 3, **WEEK}),
        ("accepted", {"kind": "assign", "order_ref": 2, "employee_ref": 4, **WEEK}),
        ("accepted", {"kind": "submit_timesheet", "employee_ref": 4, **WEEK}),
        (
            "accepted",
            BOOKING_REQUEST
            | {"timesheet_ref": 6, "assignment_ref": 5, "assignment_id": 99},
        ),
        ("accepted", {"kind": "bill_client", "client_company_ref": 1, **WEEK}),
        ("accepted", FEE_REQUEST | {"invoice_ref": 8}),
        ("accepted", overflowing_fee | {"invoice_ref": 8}),
        ("accepted", {"kind": "save_person", "person_ref": 3, "given_name": "Remade"}),
        (
            "unknown_reference",
            {"kind": "save_person", "person_ref": 11, "given_name": "Update"},
        ),
        ("unknown_reference", FEE_REQUEST | {"invoice_ref": 2, "invoice_id": 1}),
        (
            "unknown_reference",
            {"kind": "amend_order", "order_ref": 15, "notes": "too early"},
        ),
        (
            "accepted",
            ORDER_REQUEST | {"client_company_id": 1, "hourly_rate_huf": Decimal(1)},
        ),
        # This bill is rejected only when its hours are priced, so its fee must not block the delete.
        ("bad_value", {"kind": "bill_client", "client_company_id": 1, **WEEK}),
        ("unknown_reference", FEE_REQUEST | {"invoice_ref": 16, "order_ref": 15}),
        ("accepted", {"kind": "delete_order", "order_ref": 15}),
        (
            "unknown_order",
            {"kind": "assign", "order_ref": 15, "employee_ref": 4, **WEEK},
        ),
        (
            "accepted",
            ORDER_REQUEST | {"client_company_id": 1, "hourly_rate_huf": Decimal(1)},
        ),
        ("accepted", FEE_REQUEST | {"invoice_ref": 8, "order_ref": 20}),
        ("blocked", {"kind": "delete_order", "order_ref": 20}),
    ]
    tables = make_tables(
        client_company=[{}],
        client_site=[{}],
        job_order=[{"hourly_rate_huf": Decimal(-1)}],
        timesheet=[{}],
        timesheet_line=[{"order_id": 1, "work_date": BOOKING_REQUEST["work_date"]}],
        followup_request=[request for _, request in cases],
    )
    source = export(**tables)
    result = apply_request_feed(spark, source, output)
    outcomes = assert_matches_reference(spark, tables, source, output, result)
    assert [verdict for verdict, _ in outcomes.values()] == [
        verdict for verdict, _ in cases
    ]
    assert table(spark, output, "invoice")[1]["total_net_huf"] == 850


def test_later_run_resolves_references_and_reprocesses_only_unconverged_requests(
    spark, export, tmp_path
):
    order = ORDER_REQUEST | {"client_company_id": 1, "hourly_rate_huf": Decimal(1)}
    employees = [{"person_id": person_id} for person_id in range(40)]
    source = export(
        client_company=[{}], client_site=[{}], employee=employees, write_request=[order]
    )
    create_orders(spark, source, tmp_path / "opened")
    assign = {"kind": "assign", "order_ref": 1, **WEEK}
    feed = [assign | {"employee_id": 1 + i // 2} for i in range(80)]
    feed += [
        {"kind": "set_status", "assignment_id": 7, "status_id": 4},
        assign | {"employee_id": 7},
    ]
    add_file(
        source,
        "followup_request",
        [r | {"request_id": n} for n, r in enumerate(feed, 2)],
    )
    result = apply_request_feed(spark, tmp_path / "opened", tmp_path / "staffed")
    verdicts = [row.verdict for row in sorted(result.collect())]
    assert verdicts == ["accepted", "overlap"] * 40 + ["accepted", "accepted"]
    (reprocessed_dir,) = tmp_path.glob("staffed/steps/staffing/unsettled_*")
    assert [row["employee_id"] for row in read_rows(reprocessed_dir)] == [7] * 4


def test_step_scans_only_its_requests_and_joins_are_not_recomputed(
    spark, export, output
):
    status_request = {"kind": "set_status", "assignment_id": 1, "status_id": 4}
    bill_request = {"kind": "bill_client", "client_company_id": 1, **WEEK}
    other_requests = [
        BOOKING_REQUEST,
        {"kind": "submit_timesheet"},
        {"kind": "delete_order", "order_id": 1},
    ] * 10
    source = export(
        client_company=[{}],
        job_assignment=[{}],
        write_request=[status_request, bill_request, *other_requests],
    )
    with stored_frames(spark) as captured_dfs:
        apply_request_feed(spark, source, output)

    def find_dfs_by_plan(*substrings):
        return [
            df
            for df in captured_dfs
            if all(text in get_executed_plan(df) for text in substrings)
        ]

    status_changes_df = find_dfs_by_plan("steps/calls]", "= set_status)")[0]
    assert (
        len(status_changes_df.collect())
        == sum_scan_metric(status_changes_df, "numOutputRows")
        == 1
    )
    assert len(find_dfs_by_plan("steps/calls]", "= delete_order)]")) == 1
    assert (
        len(find_dfs_by_plan("timesheet_line.parquet", "GreaterThan(timesheet_id")) == 1
    )
    assert len(find_dfs_by_plan("early_bookings]")) == len(
        list(output.glob("steps/staffing/check_*"))
    )


def test_preserves_unknown_kinds_and_deduplicates_requests(spark, export, output):
    kinds = [
        "",
        " ",
        "ASSIGN",
        "assign ",
        "a/b=c",
        "__HIVE_DEFAULT_PARTITION__",
        "k" * 300,
    ]
    feed = [
        {"request_id": n, "kind": kind}
        for n, kind in enumerate([*kinds, "assign", None])
    ]
    source = export(write_request=[*feed, *feed, {"request_id": None, "kind": "other"}])
    expected = [(n, kind, "unknown_kind") for n, kind in enumerate(kinds)]
    expected.append((len(kinds), "assign", "unknown_order"))
    result = to_multiset(
        apply_request_feed(spark, source, output), "request_id", "kind", "verdict"
    )
    assert result == dict.fromkeys([*expected, (None, "other", "unknown_kind")], 1)
    rejected = read_rows(output / "rejected")
    assert (
        sorted((row["request_id"], row["kind"], row["verdict"]) for row in rejected)
        == expected
    )
    assert "unknown_kind" not in rejected[0]
