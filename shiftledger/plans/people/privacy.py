"""PII masking, hashing and pseudonymization, and data retention enforcement."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr, format_string, get, lit, pmod, when

from shiftledger.functions.dates import timestamp_literal
from shiftledger.functions.privacy import to_hex, mask_email, mask_partial, seeded_hash
from shiftledger.model.context import RUN_DATE, RUN_TIME
from shiftledger.model.tables import PERSON
from shiftledger.operators.numbering import rank_top_n
from shiftledger.operators.skew import join_aggregate
from shiftledger.plans.requests import hash_raw_identifiers
from shiftledger.sources import Changes, Database, JobRun, Output, Source

# Settings for synthetic identities: name pools, an email domain that can't receive mail, the phone
# country code, and the retention period.
GIVEN_NAMES = tuple(
    "Ádám Ágnes Balázs Borbála Dóra Emese Endre Flóra Gergely Hanna "
    "Imre Janka Kristóf Lilla Máté Noémi Orsolya Szabolcs Vilmos Zoltán".split()
)
FAMILY_NAMES = tuple(
    "Almási Bakos Barta Csonka Deák Erdei Fodor Gál Halász Illés "
    "Juhász Kelemen Lengyel Major Nemes Orosz Pintér Somogyi Takács Vincze".split()
)
EMAIL_DOMAIN = "example.invalid"
PHONE_PREFIX = "+36"
SYNTHETIC_RETENTION_DAYS = 365

ANONYMOUS_NAME = "Anonymized"

_CONTACT_COLUMNS = ("person_id", "given_name", "family_name", "email", "phone")


def mask_contact_details(persons: DataFrame) -> DataFrame:
    """Mask the `email` and `phone` columns."""
    return persons.withColumns(
        {"email": mask_email("email"), "phone": mask_partial("phone")}
    )


def recent_persons_masked(
    spark: SparkSession, source: Source, unmask: bool = False, limit: int | None = 10
) -> DataFrame:
    """Return the most recently added persons, with contact details masked unless `unmask` is set."""
    persons = Database.open(spark, source)["person"].select(*_CONTACT_COLUMNS)
    recent_persons = rank_top_n(persons, [desc("person_id")], limit)
    return recent_persons if unmask else mask_contact_details(recent_persons)


def mask_person_contacts(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Write the person table with masked contact details to `masked_person`, for reporting."""
    run = JobRun.start(spark, "mask_person_contacts", source, output)
    return run.write("masked_person", mask_contact_details(run.db["person"])).select(
        *_CONTACT_COLUMNS
    )


def hash_identifiers(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Write the request feed with hashed identifiers to `hashed_requests`, and look up the hashes.

    Returns each request's hash with the number of matching employees and clients.
    """
    run = JobRun.start(spark, "hash_identifiers", source, output)
    feed = run.write("hashed_requests", hash_raw_identifiers(run.db["write_request"]))
    request_hashes = feed.select("request_id", "identifier_hash").dropna().distinct()
    employees = run.db["employee"].selectExpr("government_id_hash", "true")
    clients = run.db["client_company"].selectExpr("tax_number_hash", "false")
    match_counts = (
        employees.union(clients)
        .toDF("identifier_hash", "human")
        .dropna()
        .groupBy("identifier_hash")
        .agg(
            expr("count_if(human) AS employees"), expr("count_if(NOT human) AS clients")
        )
    )
    return join_aggregate(request_hashes, match_counts, ["identifier_hash"]).select(
        "request_id",
        to_hex("identifier_hash").alias("identifier_hash"),
        expr("coalesce(employees, 0) AS employee_matches"),
        expr("coalesce(clients, 0) AS client_matches"),
    )


def pseudonymize_persons(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    run_date: date = RUN_DATE,
    seed: int = 42,
    given_names: Sequence[str] = GIVEN_NAMES,
    family_names: Sequence[str] = FAMILY_NAMES,
) -> DataFrame:
    """Give every person a synthetic identity, for a demo or test copy of the database.

    Identities are derived only from `person_id` and the seed, so they leak no real personal data.
    The copy excludes the request feeds, which contain real names and identifiers.
    """
    name_pools = tuple(given_names), tuple(family_names)
    run = JobRun.start(
        spark,
        "pseudonymize_persons",
        source,
        output,
        run_date=run_date,
        seed=seed,
        pools=name_pools,
    )
    given_slugs, family_slugs = (
        [name.lower().replace(" ", "") for name in pool] for pool in name_pools
    )
    email_parts = (
        _sample_from_pool(given_slugs, seed, "given"),
        _sample_from_pool(family_slugs, seed, "family"),
        "person_id",
    )
    subscriber_number = pmod(seeded_hash("person_id", seed, "phone"), 10**9)
    synthetic_persons = run.db[PERSON.name].withColumns(
        {
            "given_name": _sample_from_pool(given_names, seed, "given"),
            "family_name": _sample_from_pool(family_names, seed, "family"),
            "email": format_string(f"%s.%s%d@{EMAIL_DOMAIN}", *email_parts),
            "phone": format_string(f"{PHONE_PREFIX}%09d", subscriber_number),
            "is_demo_data": lit(True),
            "consent_to_contact": lit(False),
            "data_retention_until": lit(run_date + timedelta(SYNTHETIC_RETENTION_DAYS)),
        }
    )
    run.relocate({"write_request": [], "followup_request": []})
    run.commit(Changes(replaced={PERSON.name: synthetic_persons}))
    return run.db[PERSON.name].drop("created_at", "modified_at")


def anonymize_expired_persons(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Delete persons past their retention date, or anonymize them if an employee row references them.

    Returns every person with the action taken. The original rows remain in the source until it is retired.
    """
    run = JobRun.start(
        spark, "anonymize_expired_persons", source, output, run_time=run_time
    )
    now = timestamp_literal(run_time)
    employed_persons = (
        run.db["employee"].selectExpr("person_id", "true AS employed").distinct()
    )
    is_expired = col("data_retention_until") < now.cast("date")
    action = when(is_expired, expr("IF(employed, 'anonymized', 'deleted')")).otherwise(
        "kept"
    )
    anonymized_values = {
        "given_name": ANONYMOUS_NAME,
        "family_name": ANONYMOUS_NAME,
        "email": None,
        "phone": None,
        "consent_to_contact": False,
        "modified_at": now,
    }
    is_kept = expr("action = 'kept'")
    is_anonymized = expr("action = 'anonymized'")
    updated_columns = {
        name: when(is_kept, col(name)).when(is_anonymized, replacement)
        for name, replacement in anonymized_values.items()
    }
    persons = (
        run.db[PERSON.name]
        .join(employed_persons, "person_id", "left")
        .withColumn("action", action)
        .withColumns(updated_columns)
    )
    run.commit(Changes(replaced={PERSON.name: persons.filter("action != 'deleted'")}))
    return persons.select("person_id", "action", *anonymized_values)


def _sample_from_pool(pool: Sequence[str], seed: int, salt: str) -> Column:
    index = pmod(seeded_hash("person_id", seed, salt), len(pool))
    return get(lit(list(pool)), index.cast("int"))
