"""Collect rule violation counts in the same scan that writes the rows.

A separate check before or after the write reads the data twice, and may see different rows from
those written.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr

from shiftledger.operators.constraints import Rule


@dataclass(frozen=True)
class WriteMetrics:
    """The total row count and the violation count for each rule name."""

    rows: int
    failing: dict[str, int]

    def breaches(self, max_failure_rate: float, grace_rows: int = 0) -> list[str]:
        """Return the rules whose violations exceed both `max_failure_rate` and `grace_rows`."""
        threshold = max(max_failure_rate * self.rows, grace_rows)
        return [rule for rule, count in self.failing.items() if count > threshold]


def write_with_metrics(
    df: DataFrame, rules: Sequence[Rule], write_fn: Callable[[DataFrame], object]
) -> WriteMetrics:
    """Write the rows once with `write_fn` and return the metrics observed during the write.

    `write_fn` must not shuffle, because retried tasks are counted exactly once only in a job's
    final stage.
    """
    observation = Observation()
    write_fn(df.observe(observation, *_metric_columns(rules)))
    return _parse_metrics(observation.get)


def measure(df: DataFrame, rules: Sequence[Rule]) -> WriteMetrics:
    """Compute the same metrics in a separate scan, for rows that are already written."""
    return _parse_metrics(df.agg(*_metric_columns(rules)).first().asDict())


def _metric_columns(rules: Sequence[Rule]) -> list[Column]:
    violation_counts = (count_if(expr(rule.broken)).alias(rule.name) for rule in rules)
    return [F.count("*").alias("rows"), *violation_counts]


def _parse_metrics(counts: dict[str, int]) -> WriteMetrics:
    return WriteMetrics(counts.pop("rows"), counts)
