"""Test that each exported JSON document contains exactly the rows belonging to its person."""

import json
from datetime import date
from decimal import Decimal

from shiftledger.model.tables import TABLES
from shiftledger.plans.people.records import export_person_records
from tests.support.exports import read_rows
from tests.support.scans import stored_frames

CHILD_TABLES = {
    "person": ["employee"],
    "employee": ["job_assignment", "timesheet"],
    "job_assignment": [],
    "timesheet": ["timesheet_line"],
    "timesheet_line": [],
}


def to_json_value(value):
    if isinstance(value, bytes):
        return value.hex()
    return value.isoformat() if isinstance(value, date) else value


def test_documents_match_recursive_table_traversal(any_session, messy):
    tables = {name: read_rows(messy / f"{name}.parquet") for name in CHILD_TABLES}

    def build_document(table_name, row):
        key = TABLES[table_name].key
        children = {
            child: [
                build_document(child, child_row)
                for child_row in tables[child]
                if child_row[key] == row[key]
            ]
            for child in CHILD_TABLES[table_name]
        }
        return {
            column: to_json_value(value)
            for column, value in row.items()
            if value is not None
        } | children

    records = export_person_records(any_session, messy).orderBy("person_id").collect()
    for record, person in zip(records, tables["person"], strict=True):
        expected = build_document("person", person)
        assert json.loads(record.document, parse_float=Decimal) == expected
        timesheets = [
            timesheet
            for employee in expected["employee"]
            for timesheet in employee["timesheet"]
        ]
        assert record[1:5] == (
            len(expected["employee"]),
            sum(len(employee["job_assignment"]) for employee in expected["employee"]),
            len(timesheets),
            sum(len(timesheet["timesheet_line"]) for timesheet in timesheets),
        )


def test_documents_are_written_once_and_sorted_by_person_id(
    scattered_session, messy, output
):
    spark = scattered_session()
    with stored_frames(spark) as frames:
        export_person_records(spark, messy, output)
    assert len(frames) == 1
    part_files = sorted(output.glob("records/*.parquet"))
    written_ids = [
        row["person_id"] for part_file in part_files for row in read_rows(part_file)
    ]
    assert len(part_files) > 1
    assert written_ids == sorted(
        row["person_id"] for row in read_rows(messy / "person.parquet")
    )


def test_timesheets_are_nested_under_matching_employee(spark, export):
    timesheets = [{"employee_id": employee_id} for employee_id in (2, 1, 2, 9)]
    source = export(person=[{}], employee=[{}, {}, {}], timesheet=timesheets)
    (record,) = export_person_records(spark, source).collect()
    timesheet_groups = (
        employee["timesheet"] for employee in json.loads(record.document)["employee"]
    )
    assert [
        [timesheet["timesheet_id"] for timesheet in group] for group in timesheet_groups
    ] == [[2], [1, 3], []]
