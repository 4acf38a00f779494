"""Evaluate multiple named predicates in a single pass."""

from collections.abc import Mapping

from pyspark.sql import DataFrame


def collect_findings(df: DataFrame, predicates: Mapping[str, str]) -> DataFrame:
    """Return one row per input row and matching SQL predicate, with its name in `finding`."""
    any_match_sql = (
        " OR ".join(f"({predicate})" for predicate in predicates.values()) or "false"
    )
    names_sql = ", ".join(
        f"IF({predicate}, '{name}', NULL)" for name, predicate in predicates.items()
    )
    finding_sql = f"explode(CAST(array({names_sql}) AS array<string>)) AS finding"
    findings_df = df.filter(any_match_sql).selectExpr("*", finding_sql)
    return findings_df.filter("finding IS NOT NULL")
