"""Register clients, persons and employees. Identifiers are only ever written as hashes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit

from shiftledger.functions.codes import lookup_code
from shiftledger.functions.document_numbers import employee_number
from shiftledger.functions.privacy import to_hex
from shiftledger.model import verdicts
from shiftledger.model.codes import EmployeeStatus
from shiftledger.model.requests import ONBOARD, REGISTER_CLIENT, SAVE_PERSON
from shiftledger.model.tables import CLIENT_COMPANY, EMPLOYEE, PERSON
from shiftledger.operators.constraints import validate_rows
from shiftledger.operators.gate import is_successful
from shiftledger.plans import requests
from shiftledger.sources import Changes, Database, JobRun, Output, Source, materialize

_EDITABLE_COLUMNS = tuple(name for name in SAVE_PERSON.arguments if name != PERSON.key)


def register_clients(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Register client companies, rejecting exact duplicate names; return one row per request."""
    run = JobRun.start(spark, "register_clients", source, output)
    decided = decide_clients(
        run.db, requests.get_pending_requests(run.db, REGISTER_CLIENT)
    )
    run.commit(
        requests.build_insert_changes(decided, CLIENT_COMPANY)
        | requests.record_outcomes(decided)
    )
    return requests.build_receipts(
        decided,
        client_company_id="client_company_id",
        name="name",
        tax_number_hash=to_hex("tax_number_hash"),
        is_active=lit(CLIENT_COMPANY["is_active"].default),
    )


def decide_clients(db: Database, wanted: DataFrame) -> DataFrame:
    """Validate client registration requests and assign ids to the accepted ones."""
    hashed = wanted.withColumnRenamed("identifier_hash", "tax_number_hash")
    validated = validate_rows(db, hashed, CLIENT_COMPANY)
    decided = requests.reject_duplicates(db, validated, CLIENT_COMPANY)
    return requests.assign_ids(db, decided, CLIENT_COMPANY)


def onboard_employees(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Onboard registered persons as active employees, at most once each; return one row per request."""
    run = JobRun.start(spark, "onboard_employees", source, output)
    decided = decide_employees(run.db, requests.get_pending_requests(run.db, ONBOARD))
    run.commit(
        requests.build_insert_changes(decided, EMPLOYEE)
        | requests.record_outcomes(decided)
    )
    return requests.build_receipts(
        decided,
        employee_id="employee_id",
        employee_number="employee_number",
        employee_status=lookup_code("employee_status"),
        government_id_hash=to_hex("government_id_hash"),
    )


def decide_employees(db: Database, wanted: DataFrame) -> DataFrame:
    """Validate onboarding requests and assign ids to the accepted ones."""
    hashed = wanted.withColumnRenamed("identifier_hash", "government_id_hash")
    validated = validate_rows(db, hashed, EMPLOYEE).withColumns(
        {
            "employee_number": employee_number("person_id"),
            "employee_status_id": lit(EmployeeStatus.ACTIVE),
        }
    )
    return requests.assign_ids(
        db, requests.reject_duplicates(db, validated, EMPLOYEE), EMPLOYEE
    )


def upsert_persons(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Insert persons for requests without an id, update the rest, and return the merged table.

    In an update, a null argument leaves its column unchanged, and the latest non-null value wins.
    """
    run = JobRun.start(spark, "upsert_persons", source, output)
    save_requests = requests.get_pending_requests(run.db, SAVE_PERSON)
    inserts = decide_new_persons(run.db, save_requests)
    updates = materialize(decide_person_updates(run.db, save_requests))
    merged = merge_persons(run.db[PERSON.name], inserts, updates)
    decided = inserts.unionByName(updates, allowMissingColumns=True)
    run.commit(
        Changes(replaced={PERSON.name: merged}) | requests.record_outcomes(decided)
    )
    return merged


def decide_new_persons(db: Database, saves: DataFrame) -> DataFrame:
    """Validate the requests without a `person_id` and assign ids to the accepted ones."""
    consent = coalesce("consent_to_contact", lit(PERSON["consent_to_contact"].default))
    insert_requests = saves.filter("person_id IS NULL").drop("person_id")
    validated = validate_rows(
        db, insert_requests.withColumn("consent_to_contact", consent), PERSON
    )
    return requests.assign_ids(db, validated, PERSON)


def decide_person_updates(db: Database, saves: DataFrame) -> DataFrame:
    """Validate the requests with a `person_id`, rejecting those whose person does not exist."""
    update_requests = saves.filter("person_id IS NOT NULL")
    flagged = db.mark_stored(
        validate_rows(db, update_requests, PERSON, partial=True), PERSON.name, "stored"
    )
    verdict = requests.override_verdict((verdicts.NOT_FOUND, "NOT stored"))
    return flagged.withColumn("verdict", verdict).drop("stored")


def merge_persons(
    persons: DataFrame, inserts: DataFrame, updates: DataFrame
) -> DataFrame:
    """Merge accepted inserts and updates into the person table, recording each row's `action`."""
    new_persons = requests.build_insert_rows(inserts, PERSON).withColumn(
        "action", lit("inserted")
    )
    all_persons = persons.withColumn("action", lit("kept")).unionByName(new_persons)
    update_columns = [*_EDITABLE_COLUMNS, "modified_at", "action"]
    latest_updates = (
        updates.filter(is_successful())
        .withColumns({"modified_at": col("requested_at"), "action": lit("updated")})
        .groupBy("person_id")
        .agg(*(_latest_non_null(name) for name in update_columns))
    )
    merged_values = {name: coalesce(f"new_{name}", name) for name in update_columns}
    return (
        all_persons.join(latest_updates, "person_id", "left")
        .withColumns(merged_values)
        .select(*all_persons.columns)
    )


def _latest_non_null(name: str) -> Column:
    return expr(
        f"max_by({name}, request_id) FILTER (WHERE {name} IS NOT NULL) AS new_{name}"
    )
