"""Defaults, updates, constraints and audit entries for any declared table."""

import json
from datetime import datetime
from decimal import Decimal

import pytest

from shiftledger.functions.images import AuditImageFormat
from shiftledger.model.context import RunContext
from shiftledger.model.spec import Check, Field, RuntimeDefault, TableSpec
from shiftledger.model.tables import CODE_TABLES, MODIFIED_AT, STORED_TABLES
from shiftledger.operators.auditing import diff_images, keyed_images
from shiftledger.operators.constraints import validate_rows
from shiftledger.operators.mutations import apply_defaults, update_rows
from shiftledger.sources import Database
from tests.support.frames import to_multiset, index_by_key

BADGE_SPEC = TableSpec(
    "badge",
    "ops",
    (
        Field("badge_id", "bigint"),
        Field("label", "string", max_length=2),
        Field("deposit", "decimal(4,2)", default=0),
        Field("person_id", "bigint", nullable=True, references="person"),
        Field("issued_by", "string", nullable=True, default=RuntimeDefault.ACTOR),
        MODIFIED_AT,
    ),
    checks=(Check("deposit", ("deposit",), "deposit >= 0"),),
)
MORNING = RunContext(datetime(2025, 3, 15, 8), "desk")
NOON = RunContext(datetime(2025, 3, 15, 12))


def create_badges_df(spark, *rows):
    return apply_defaults(
        spark.createDataFrame(rows, "badge_id int, label string"), BADGE_SPEC, MORNING
    )


def test_all_constraints_are_declared():
    specs = [*CODE_TABLES, *STORED_TABLES]
    assert len(specs) == 16
    assert sum(len(spec.unique) for spec in specs) == 11
    assert sum(len(spec.foreign_keys) for spec in specs) == 18
    assert sum(len(spec.checks) for spec in specs) == 12
    assert (
        sum(field.default is not None for spec in specs for field in spec.fields) == 21
    )


def test_defaults_fill_omitted_columns_but_not_explicit_nulls(spark):
    assert create_badges_df(spark, (1, "a")).collect() == [
        (1, "a", 0, None, "desk", MORNING.now)
    ]
    explicit_null_df = create_badges_df(spark, (1, "a")).selectExpr(
        "badge_id", "label", "NULL AS issued_by"
    )
    assert (
        apply_defaults(explicit_null_df, BADGE_SPEC, MORNING).first().issued_by is None
    )
    with pytest.raises(ValueError, match="label"):
        apply_defaults(explicit_null_df.drop("label"), BADGE_SPEC, MORNING)


def test_validate_rows_reports_every_violated_rule(spark, export):
    cases = {
        ("😀😀", Decimal("99.99"), None): ("accepted", ""),
        (None, Decimal(-1), 2): (
            "missing_value",
            "missing:label,check:deposit,unknown:person_id",
        ),
        ("ab ", Decimal(100), 1): ("bad_value", "too_long:label,overflow:deposit"),
        ("", Decimal(0), 2): ("unknown_reference", "unknown:person_id"),
    }
    input_df = spark.createDataFrame(
        list(cases), "label string, deposit decimal(9,2), person_id long"
    )
    validated_df = validate_rows(
        Database.open(spark, export(person=[{}])), input_df, BADGE_SPEC
    )
    assert {row[:3]: row[3:] for row in validated_df.collect()} == cases


def test_update_sets_modified_at_on_matched_rows_even_if_unchanged(spark):
    changes_df = spark.createDataFrame(
        [(1, "a"), (2, "z"), (9, "z")], "badge_id int, label string"
    )
    update = update_rows(
        create_badges_df(spark, (1, "a"), (2, "b"), (3, "c")),
        BADGE_SPEC,
        changes_df,
        NOON,
    )
    assert set(to_multiset(update.table, "label", "modified_at")) == {
        ("a", NOON.now),
        ("z", NOON.now),
        ("c", MORNING.now),
    }
    assert set(to_multiset(update.touched, "before.label", "after.label")) == {
        ("a", "a"),
        ("b", "z"),
    }


def test_update_rejects_duplicate_keys(spark):
    changes_df = spark.createDataFrame(
        [(1, "x"), (1, "y")], "badge_id int, label string"
    )
    with pytest.raises(Exception, match="Several changes for badge_id 1"):
        update_rows(
            create_badges_df(spark, (1, "a")), BADGE_SPEC, changes_df
        ).table.collect()


@pytest.mark.parametrize("skip_unchanged", [False, True])
def test_snapshot_diff_yields_inserts_updates_and_deletes(spark, skip_unchanged):
    image_format = AuditImageFormat(BADGE_SPEC, "Badge")
    before_df = keyed_images(
        create_badges_df(spark, (1, "a"), (2, "b"), (3, "c")), image_format, "before"
    )
    after_df = keyed_images(
        create_badges_df(spark, (2, "b"), (3, '"'), (4, "d")), image_format, "after"
    )
    entries = index_by_key(
        diff_images(before_df, after_df, image_format, skip_unchanged)
    )
    unchanged = {} if skip_unchanged else {"BadgeId=2": "UPDATE"}
    changed = {"BadgeId=1": "DELETE", "BadgeId=3": "UPDATE", "BadgeId=4": "INSERT"}
    assert {
        key: entry["action_type"] for key, entry in entries.items()
    } == changed | unchanged
    assert entries["BadgeId=1"]["new_data"] is entries["BadgeId=4"]["old_data"] is None
    assert entries["BadgeId=3"]["changed_fields"] == "Label"
    expected = {"BadgeId": 3, "Label": '"', "Deposit": 0, "IssuedBy": "desk"}
    assert json.loads(entries["BadgeId=3"]["new_data"]) == expected
