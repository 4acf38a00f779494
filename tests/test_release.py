"""Test that the quality gate counts rule violations on write and publishes nothing on failure."""

import pytest
from pyspark.sql.functions import udf

from shiftledger.model.codes import CODE_LISTS
from shiftledger.model.tables import STORED_TABLES
from shiftledger.operators.constraints import Rule
from shiftledger.operators.measured_write import write_with_metrics
from shiftledger.plans.operations.release import QualityGateError, release_database
from shiftledger.sources import Database
from tests.support.exports import read_rows, run_sql
from tests.support.frames import to_multiset, table
from tests.support.stops import stopped_before


def find_failing_rows(source):
    """Yield (table, rule, total rows, failing rows) per violated check or foreign key rule."""
    for spec in STORED_TABLES:
        predicates = {
            f"check:{check.name}": f"NOT ({check.predicate})" for check in spec.checks
        }
        for key in spec.foreign_keys:
            parent_query = f"SELECT {key.name} FROM {key.references}"
            if key.references in CODE_LISTS:
                parent_query = f"FROM range(1, {len(CODE_LISTS[key.references]) + 1})"
            predicates[f"unknown:{key.name}"] = f"{key.name} NOT IN ({parent_query})"
        count_exprs = "".join(
            f", count(*) FILTER ({predicate})" for predicate in predicates.values()
        )
        ((n_rows, *failure_counts),) = run_sql(
            source, f"SELECT count(*){count_exprs} FROM {spec.name}"
        )[1]
        yield from (
            (spec.name, rule, n_rows, n)
            for rule, n in zip(predicates, failure_counts)
            if n
        )


def test_write_with_metrics_uses_single_scan(spark, output):
    rows_scanned = spark.sparkContext.accumulator(0)
    df = spark.range(100).filter(
        udf(lambda _: rows_scanned.add(1) or True, "boolean")("id")
    )
    rules = [Rule("check", "small", "id >= 10"), Rule("check", "unknown", "NULL > id")]
    metrics = write_with_metrics(
        df, rules, lambda observed_df: observed_df.write.parquet(str(output))
    )
    assert (metrics.rows, metrics.failing) == (
        100,
        {"check:small": 90, "check:unknown": 0},
    )
    assert rows_scanned.value == len(read_rows(output)) == 100
    assert metrics.breaches(0.89) == ["check:small"] and not metrics.breaches(0.9)


def test_failed_quality_gate_counts_all_violations_and_publishes_nothing(
    scattered_session, messy, output
):
    spark = scattered_session()
    report_df = release_database(spark, messy, output)
    violations = to_multiset(
        report_df.filter("rows_failing > 0").drop("passed", "published")
    )
    assert set(violations) == set(find_failing_rows(messy))
    assert set(to_multiset(report_df, "passed", "published")) == {
        (True, False),
        (False, False),
    }
    assert not any(spec.name in Database.open(spark, output) for spec in STORED_TABLES)
    with pytest.raises(QualityGateError, match="timesheet_line check:hours"):
        release_database(spark, messy, output, strict=True)


def test_passed_quality_gate_publishes_all_rows_after_interrupted_run(
    spark, messy, output
):
    with stopped_before("staged/invoice"):
        release_database(spark, messy, output, max_bad_share=0.5)
    report_df = release_database(spark, messy, output, max_bad_share=0.5, strict=True)
    violations = to_multiset(
        report_df.filter("rows_failing > 0").drop("passed", "published")
    )
    assert set(violations) == set(find_failing_rows(messy))
    for spec in STORED_TABLES:
        assert table(spark, output, spec.name) == table(spark, messy, spec.name)


def test_empty_tables_pass_quality_gate(spark, export):
    report_df = release_database(spark, export(), max_bad_share=0.0, grace_rows=0)
    assert set(to_multiset(report_df, "rows_written", "rows_failing", "published")) == {
        (0, 0, True)
    }
