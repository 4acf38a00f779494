"""Test the output of the personal data jobs. All contact details and identifiers are synthetic."""

import re
from datetime import date

from shiftledger.plans.people import privacy
from shiftledger.plans.people.registration import upsert_persons
from tests.support.exports import read_rows
from tests.support.frames import to_multiset, index_by_key, table
from tests.support.one_by_one import digest


def test_upsert_writes_merged_persons_and_is_idempotent(spark, messy, output):
    merged = index_by_key(upsert_persons(spark, messy, output).drop("action"))
    assert table(spark, output, "person") == merged
    rejection_reasons = {row["verdict"] for row in read_rows(output / "rejected")}
    assert rejection_reasons == {"missing_value", "bad_value", "not_found"}
    assert to_multiset(upsert_persons(spark, output), "action") == {
        ("kept",): len(merged)
    }


def test_masking_changes_only_contact_columns(spark, messy, output):
    masked = index_by_key(privacy.mask_person_contacts(spark, messy, output))
    written = {row["person_id"]: row for row in read_rows(output / "masked_person")}
    assert written == {
        key: row | masked[key] for key, row in table(spark, messy, "person").items()
    }


def test_contacts_are_unmasked_only_on_request(spark, export):
    source = export(person=[{"email": "😀@example.invalid", "phone": "1234"}])
    assert privacy.recent_persons_masked(spark, source).first()[-2:] == (
        "😀XXX@XXXX.com",
        "XXXXXXX",
    )
    assert (
        privacy.recent_persons_masked(spark, source, unmask=True).first().phone
        == "1234"
    )


def test_hashing_replaces_only_raw_identifiers(spark, messy, output):
    privacy.hash_identifiers(spark, messy, output)
    expected = read_rows(messy / "write_request.parquet")
    for request in expected:
        request["identifier_hash"] = digest(request.pop("raw_identifier"))
    assert read_rows(output / "hashed_requests") == expected


def test_synthetic_identity_depends_only_on_id_and_seed(spark, export, messy):
    baseline = index_by_key(
        privacy.pseudonymize_persons(spark, export(person=[{}] * 1000))
    )
    for key, row in baseline.items():
        local_part = f"{row['given_name']}.{row['family_name']}{key}".lower()
        assert row["email"] == f"{local_part}@example.invalid"
        assert re.fullmatch(r"\+36\d{9}", row["phone"])
        assert row["is_demo_data"] and not row["consent_to_contact"]
        assert row["data_retention_until"] == date(2026, 12, 1)
    for column in ("given_name", "family_name"):
        assert len({row[column] for row in baseline.values()}) == 20
    messy_persons = index_by_key(privacy.pseudonymize_persons(spark, messy))
    assert messy_persons == {key: baseline[key] for key in messy_persons}
    assert messy_persons != index_by_key(
        privacy.pseudonymize_persons(spark, messy, seed=7)
    )


def test_retention_does_not_delete_persons_referenced_by_employees(
    spark, messy, output
):
    result_df = privacy.anonymize_expired_persons(spark, messy, output)
    remaining = index_by_key(result_df.filter("action != 'deleted'").drop("action"))
    before = table(spark, messy, "person")
    after = table(spark, output, "person")
    assert after == {key: before[key] | row for key, row in remaining.items()}
    deleted_ids = before.keys() - after.keys()
    referenced_ids = {
        row["person_id"] for row in table(spark, messy, "employee").values()
    }
    assert deleted_ids and deleted_ids.isdisjoint(referenced_ids)
