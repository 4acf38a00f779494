"""Validate any table's declared constraints with column expressions, as Parquet enforces none."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, split

from shiftledger.model import verdicts
from shiftledger.model.codes import CODE_LISTS
from shiftledger.model.spec import Check, Field, TableSpec
from shiftledger.operators.findings import collect_findings
from shiftledger.sources import Database

MISSING = "missing"
TOO_LONG = "too_long"
OVERFLOW = "overflow"
CHECK = "check"
UNKNOWN = "unknown"

# The verdict for each failure type. A row gets the verdict of the first rule it violates.
_VERDICT_BY_FAILURE = {
    MISSING: verdicts.MISSING_VALUE,
    TOO_LONG: verdicts.BAD_VALUE,
    OVERFLOW: verdicts.BAD_VALUE,
    CHECK: verdicts.BAD_VALUE,
    UNKNOWN: verdicts.UNKNOWN_REFERENCE,
}


@dataclass(frozen=True)
class Rule:
    """A row-level validation rule.

    `subject` is a column or check name. `broken` is a SQL predicate that is true on violation.
    """

    failure: str
    subject: str
    broken: str

    @property
    def name(self) -> str:
        """The rule name reported on rejected rows, such as missing:hours."""
        return f"{self.failure}:{self.subject}"


def not_null_rules(fields: Iterable[Field]) -> list[Rule]:
    """Build a rule for each non-nullable column."""
    return [
        Rule(MISSING, f.name, f"{f.name} IS NULL") for f in fields if not f.nullable
    ]


def size_rules(fields: Iterable[Field]) -> list[Rule]:
    """Build the maximum length and decimal overflow rules for the given fields."""
    rules = []
    for field in fields:
        name = field.name
        if field.max_length is not None:
            rules.append(Rule(TOO_LONG, name, f"length({name}) > {field.max_length}"))
        if field.type.startswith("decimal"):
            overflow_sql = (
                f"{name} IS NOT NULL AND try_cast({name} AS {field.type}) IS NULL"
            )
            rules.append(Rule(OVERFLOW, name, overflow_sql))
    return rules


def check_constraint_rules(checks: Iterable[Check]) -> list[Rule]:
    """Build a rule for each check constraint."""
    return [Rule(CHECK, check.name, f"NOT ({check.predicate})") for check in checks]


def row_rules(
    spec: TableSpec, columns: Sequence[str], partial: bool = False
) -> list[Rule]:
    """Return the rules that can be evaluated from `columns` alone.

    With `partial`, null means unset, so not-null rules are skipped.
    """
    fields = [field for field in spec.fields if field.name in columns]
    checks = [check for check in spec.checks if set(check.columns) <= set(columns)]
    return [
        *([] if partial else not_null_rules(fields)),
        *size_rules(fields),
        *check_constraint_rules(checks),
    ]


def broken_rules(rules: Sequence[Rule]) -> Column:
    """Return the comma-separated names of the rules a row violates, or an empty string."""
    name_args = "".join(f", IF({rule.broken}, '{rule.name}', NULL)" for rule in rules)
    return expr(f"concat_ws(','{name_args})")


def find_violations(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per input row and violated rule, with `failure` and `subject`, in one pass."""
    predicates_by_name: dict[str, list[str]] = {}
    for rule in dict.fromkeys(rules):
        predicates_by_name.setdefault(rule.name, []).append(f"({rule.broken})")
    findings_df = collect_findings(
        df, {name: " OR ".join(exprs) for name, exprs in predicates_by_name.items()}
    )
    parts = split("finding", ":")
    return findings_df.withColumns({"failure": parts[0], "subject": parts[1]}).drop(
        "finding"
    )


def validate_rows(
    db: Database, df: DataFrame, spec: TableSpec, partial: bool = False
) -> DataFrame:
    """Validate rows against the table's row-level and foreign key rules for the columns present.

    Adds `verdict` and `broken_rules`, the comma-separated names of all violated rules.
    """
    columns = df.columns
    df, reference_rules = resolve_references(db, df, spec)
    rules = [*row_rules(spec, columns, partial), *reference_rules]
    cases = " ".join(
        f"WHEN {rule.broken} THEN '{_VERDICT_BY_FAILURE[rule.failure]}'"
        for rule in rules
    )
    verdict = expr(f"CASE {cases} ELSE '{verdicts.ACCEPTED}' END")
    validated_df = df.withColumns(
        {"verdict": verdict, "broken_rules": broken_rules(rules)}
    )
    return validated_df.selectExpr(*columns, "verdict", "broken_rules")


def resolve_references(
    db: Database, df: DataFrame, spec: TableSpec
) -> tuple[DataFrame, list[Rule]]:
    """Return the rows with foreign key existence flags, and the referential integrity rules."""
    rules = []
    for field in (field for field in spec.foreign_keys if field.name in df.columns):
        name = field.name
        if field.references in CODE_LISTS:
            is_unknown_sql = f"NOT {db.codes(field.references).is_known_sql()}"
        else:
            df = db.mark_stored(df, field.references, f"_stored_{name}")
            is_unknown_sql = f"{name} IS NOT NULL AND NOT _stored_{name}"
        rules.append(Rule(UNKNOWN, name, is_unknown_sql))
    return df, rules
