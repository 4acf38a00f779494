"""An incrementally maintained summary table of hours and revenue per client and month."""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, broadcast, col, expr, isnull, lit

from shiftledger.functions.amounts import MONEY_TOTAL_TYPE, WEIGHTED_TOTAL_TYPE
from shiftledger.functions.dates import timestamp_literal, year_month
from shiftledger.operators.unions import union_all
from shiftledger.plans.billing import work
from shiftledger.plans.timesheets.lines import get_countable_lines
from shiftledger.sources import JobRun, Output, Source, materialize, scratch_table
from shiftledger.sources.live_table import LiveTable, Partitioning

# Broadcasting this many bitmap blocks takes tens of megabytes.
MAX_BROADCAST_BLOCKS = 500_000

_SUMMARY_KEY = ["client_company_id", "year_month"]
_SUM_COLUMNS = ("line_count", "hours", "net")
_SCHEMA = (
    f"client_company_id bigint, year_month string, line_count bigint, hours {WEIGHTED_TOTAL_TYPE}, "
    f"net {MONEY_TOTAL_TYPE}"
)
_BITMAP_BLOCK_SQL = "shiftright(timesheet_line_id, 6) AS block"
_BITMAP_BIT_SQL = "shiftleft(1L, int(timesheet_line_id & 63))"


def merge_late_hours(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    first_built_at: datetime = datetime(2025, 11, 1),
) -> DataFrame:
    """Merge newly booked hours, including late-arriving ones of any age, into the monthly summary.

    If the output has no summary, one is bootstrapped from the lines booked before `first_built_at`.
    Later runs against the same output merge only new lines and recompute the clients whose rates
    or multipliers have changed. Returns the changed rows.
    """
    run = JobRun.standing(spark, "merge_late_hours", source, output)
    summary = BillingSummary(run)
    lines = run.db["timesheet_line"]
    if summary.read().isEmpty():
        summary.merge(
            lines.filter(col("created_at") < timestamp_literal(first_built_at))
        )
        is_late = col("created_at") >= timestamp_literal(first_built_at)
        return summary.merge(lines, may_be_new=is_late | isnull("created_at"))
    return summary.merge(lines)


class BillingSummary:
    """The summary table in a run's output, partitioned by month.

    Each version references a ledger: a bitmap of the merged lines, with one bit per line id. This
    ensures that every line is merged exactly once, regardless of its id or booking time, as soon as
    its order and timesheet exist. A snapshot of the billing terms used to price those lines is
    stored alongside the ledger.
    """

    def __init__(self, run: JobRun) -> None:
        self._run = run
        self._db = run.db
        partitioning = Partitioning(
            "month", col("year_month"), sort_by=("client_company_id",)
        )
        self._table = LiveTable(run, "summary", _SCHEMA, partitioning)
        self._opening_basis = self._table.basis

    def read(self) -> DataFrame:
        """Read the summary table."""
        return self._table.read()

    def merge(self, lines: DataFrame, may_be_new: Column | None = None) -> DataFrame:
        """Merge unprocessed lines and return the affected rows with their before and after values.

        If `may_be_new` is given, only matching lines are added to the ledger; all other lines must
        already be merged.
        """
        ledger_name = f"ledgers/{uuid.uuid4().hex}"
        candidates = lines if may_be_new is None else lines.filter(may_be_new)
        ledger = self._run.write(ledger_name, self._next_ledger(candidates))
        # On the initial load every line is new, so skip the join with the ledger.
        deltas = self._summarize(
            _filter_new_lines(lines, ledger) if self._table.exists else lines
        )
        repriced_clients = self._repriced_clients(
            self._run.write(f"{ledger_name}_terms", self._terms())
        )
        if repriced_clients is not None:
            other_client_deltas = deltas.join(
                repriced_clients, "client_company_id", "left_anti"
            )
            deltas = other_client_deltas.unionByName(
                self._restatement(lines, repriced_clients)
            )
        deltas = materialize(deltas)
        report = _build_merge_report(self.read(), deltas)
        self._table.merge(deltas, self._combine, basis=ledger_name)
        return report

    def _combine(self, rows: DataFrame) -> DataFrame:
        # On the initial load the rows are already unique per client and month.
        return (
            _sum_by_key(rows).filter("line_count > 0") if self._table.exists else rows
        )

    def _terms(self) -> DataFrame:
        pay_types = self._db.codes("pay_type").rows
        multipliers = ",".join(
            f"{key}:{row['multiplier']:.3f}" for key, row in pay_types.items()
        )
        return work.get_order_billing_terms(self._db).withColumn(
            "multipliers", lit(multipliers)
        )

    def _repriced_clients(self, terms: DataFrame) -> DataFrame | None:
        """Return the current and former clients of orders whose billing terms have changed.

        Compares `terms` with the summary's snapshot. Returns None if no client is affected.
        """
        if not self._table.exists:
            return None
        # A snapshot written by this run is up to date, so skip the comparison unless the terms
        # contain nulls: those rows never match in the join and always count as changed.
        has_null = " OR ".join(f"{name} IS NULL" for name in terms.columns)
        if (
            self._table.basis != self._opening_basis
            and terms.filter(has_null).isEmpty()
        ):
            return None
        snapshot_name = f"{self._table.basis}_terms"
        if self._run.is_written(snapshot_name):
            stale_terms = self._run.read(snapshot_name, terms.schema).join(
                terms, terms.columns, "left_anti"
            )
            affected = stale_terms.unionByName(
                terms.join(stale_terms, "order_id", "left_semi")
            )
        else:
            affected = union_all([self.read(), terms])
        clients = scratch_table(affected.select("client_company_id").distinct())
        return None if clients.isEmpty() else clients

    def _restatement(self, lines: DataFrame, clients: DataFrame) -> DataFrame:
        """Return the deltas between the given clients' fully recomputed and stored totals."""
        orders = self._db["job_order"].join(clients, "client_company_id", "left_semi")
        recomputed = self._summarize(lines.join(orders, "order_id", "left_semi"))
        stored = self.read().join(clients, "client_company_id", "left_semi")
        negated = stored.withColumns({name: -col(name) for name in _SUM_COLUMNS})
        is_nonzero = " OR ".join(f"{name} != 0" for name in _SUM_COLUMNS)
        return _sum_by_key(recomputed.unionByName(negated)).filter(is_nonzero)

    def _next_ledger(self, lines: DataFrame) -> DataFrame:
        """Build the next ledger, with one row per block of 64 line ids.

        `bits` marks all merged or billable lines, and `new_bits` marks those not yet merged.
        """
        if self._table.exists and self._table.basis is None:
            raise ValueError(
                f"The summary in {self._run.folder} has no ledger; build a new one."
            )
        previous_ledger = self._run.read(
            self._table.basis or "ledgers/none", "block bigint, bits bigint"
        )
        countable_lines = self._db.mark_stored(
            get_countable_lines(self._db, lines), "job_order", "has_order"
        )
        return (
            countable_lines.filter("has_order")
            .selectExpr(
                _BITMAP_BLOCK_SQL, f"{_BITMAP_BIT_SQL} AS bits", "0L AS old_bits"
            )
            .union(previous_ledger.select("block", "bits", "bits"))
            .groupBy("block")
            .agg(bit_or("bits").alias("bits"), bit_or("old_bits").alias("old_bits"))
            .selectExpr("block", "bits", "bits & ~old_bits AS new_bits")
        )

    def _summarize(self, lines: DataFrame) -> DataFrame:
        hours = work.total_hours() + F.sum("whole_hours")
        net = work.total_net() + expr("sum(whole_hours * hourly_rate_huf)")
        return (
            work.monthly_line_counts(self._db, lines, pool_whole_hours=True)
            .join(work.get_order_billing_terms(self._db), "order_id")
            .groupBy("client_company_id", "month")
            .agg(
                F.sum("line_count").alias("line_count"),
                hours.cast(WEIGHTED_TOTAL_TYPE).alias("hours"),
                net.cast(MONEY_TOTAL_TYPE).alias("net"),
            )
            .select(
                "client_company_id", year_month("month"), "line_count", "hours", "net"
            )
        )


def _filter_new_lines(lines: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the lines that the ledger marks as new.

    Broadcasts the blocks with new lines to avoid a shuffle, up to `MAX_BROADCAST_BLOCKS`.
    """
    new_blocks = scratch_table(
        ledger.filter("new_bits != 0").select("block", "new_bits")
    )
    min_line_id, block_count = new_blocks.selectExpr(
        "shiftleft(coalesce(min(block), 0), 6)", "count(*)"
    ).first()
    blocks = (
        broadcast(new_blocks) if block_count <= MAX_BROADCAST_BLOCKS else new_blocks
    )
    # Ids are mostly increasing, so pushing down this lower bound skips most Parquet files.
    candidates = lines.filter(col("timesheet_line_id") >= min_line_id).selectExpr(
        "*", _BITMAP_BLOCK_SQL
    )
    return (
        candidates.join(blocks, "block")
        .filter(f"new_bits & {_BITMAP_BIT_SQL} != 0")
        .select(*lines.columns)
    )


def _sum_by_key(rows: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in _SUM_COLUMNS)
    return rows.groupBy(*_SUMMARY_KEY).agg(*sums)


def _build_merge_report(summary: DataFrame, deltas: DataFrame) -> DataFrame:
    previous_totals = summary.selectExpr(
        *_SUMMARY_KEY, "hours AS hours_before", "net AS net_before"
    )
    return deltas.join(previous_totals, _SUMMARY_KEY, "left").selectExpr(
        *_SUMMARY_KEY,
        "IF(hours_before IS NULL, 'inserted', 'updated') AS action",
        "line_count AS new_lines",
        "hours_before",
        f"CAST(coalesce(hours_before, 0) + hours AS {WEIGHTED_TOTAL_TYPE}) AS hours_after",
        "net_before",
        f"CAST(coalesce(net_before, 0) + net AS {MONEY_TOTAL_TYPE}) AS net_after",
    )
