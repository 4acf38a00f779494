"""Streaming monthly billing report that picks up rate changes without rereading old lines.

Each micro-batch of lines is stored as a pre-aggregate without prices. When orders, clients, pay
types or timesheets change between two runs, only the affected months are recomputed from those
aggregates. A new order or timesheet that no earlier line references affects no months.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from shiftledger.functions.amounts import (
    MONEY_TOTAL_TYPE,
    WEIGHTED_TOTAL_TYPE,
    weighted_hours,
)
from shiftledger.functions.dates import year_month
from shiftledger.operators.unions import symmetric_difference, union_all
from shiftledger.plans.billing import work
from shiftledger.plans.billing.revenue import sum_by_client_month
from shiftledger.plans.timesheets.lines import join_timesheet_header
from shiftledger.sources import JobRun, files
from shiftledger.sources.live_table import LiveTable, Partitioning
from shiftledger.streaming.batches import checkpoint_for
from shiftledger.streaming.logs import BatchLog

LINE_COLUMNS = ("timesheet_id", "order_id", "work_date", "hours", "pay_type_id")

_REPORT_SCHEMA = (
    "client_company string, year_month string, "
    f"billable_hours {WEIGHTED_TOTAL_TYPE}, net_huf {MONEY_TOTAL_TYPE}"
)
# Aggregates keep timesheet_id only for lines whose timesheet header had not arrived yet.
_AGGREGATE_KEY = [
    "order_id",
    "year_month",
    "hours",
    "pay_type_id",
    "is_waiting",
    "timesheet_id",
]
_AGGREGATE_SCHEMA = (
    "order_id bigint, year_month string, hours decimal(5,2), pay_type_id smallint, "
    "is_waiting boolean, timesheet_id bigint, line_count bigint"
)
_ORDER_SCHEMA = "order_id bigint, hourly_rate_huf decimal(12,2), client_company string"
_BITMAP_BLOCK_EXPR = "shiftright(timesheet_id, 6) AS block"
_BITMAP_MASK_EXPR = "shiftleft(1L, int(timesheet_id & 63))"
_MULTIPLIER_MARKER = "_multipliers.json"


class BillableReport:
    """Maintains a run's `billable_hours` table and exposes the `checkpoint` of its input stream."""

    def __init__(self, run: JobRun) -> None:
        """Bring the rows written by earlier runs up to date with the run's database.

        A deleted timesheet's lines can't be subtracted from the aggregates, so it forces a rebuild.
        """
        self._db = run.db
        partitioning = Partitioning(
            "month", col("year_month"), sort_by=("client_company",)
        )
        self._table = LiveTable(run, "billable_hours", _REPORT_SCHEMA, partitioning)
        previous_checkpoint, _, previous_stamp = (self._table.basis or "").partition(
            "/"
        )
        previous_snapshot = _BillingSnapshot.read(run, previous_stamp)
        self._terms = _BillingSnapshot.record(run)
        needs_rebuild = previous_snapshot is None or self._terms.lacks_headers_of(
            previous_snapshot
        )
        self.checkpoint = checkpoint_for(run, "timesheet_line", anew=needs_rebuild)
        self._tallies = BatchLog(run, f"tallies/{self.checkpoint}", _AGGREGATE_SCHEMA)
        input_version = f"{self.checkpoint}/{self._terms.stamp}"
        if self.checkpoint != previous_checkpoint:
            self._table.start_from(input_version)
        elif self._terms.stamp != previous_stamp:
            self._restate(previous_snapshot, input_version)

    def read(self) -> DataFrame:
        """Return the current report."""
        return self._table.read()

    def add(self, lines: DataFrame, batch_id: int) -> None:
        """Merge a batch of lines into the month partitions of their work dates, skipping replays."""
        if batch_id == self._table.batch:
            return
        aggregates = self._tallies.append(batch_id, self._tally(lines))
        months = self._table.partitions_of(aggregates)
        subtotals = self._table.read(months).unionByName(self._priced(aggregates))
        self._table.replace(sum_by_client_month(subtotals), months, batch_id)

    def _restate(self, previous_snapshot: _BillingSnapshot, input_version: str) -> None:
        # An interrupted batch may have left aggregates that aren't in the table. Its replay adds them.
        batch_id = self._table.batch
        aggregates = self._tallies.read(before=0 if batch_id is None else batch_id + 1)
        months = self._table.partitions_of(
            self._terms.affected_since(previous_snapshot, aggregates)
        )
        grouped = aggregates.filter(col("year_month").isin(sorted(months))).groupBy(
            *_AGGREGATE_KEY
        )
        line_counts = grouped.agg(F.sum("line_count").alias("line_count"))
        self._table.replace(self._priced(line_counts), months, batch_id, input_version)

    def _tally(self, lines: DataFrame) -> DataFrame:
        flagged = self._db.mark_stored(lines, "timesheet", "has_header").withColumns(
            {
                "year_month": year_month("work_date"),
                "is_waiting": ~col("has_header"),
                "timesheet_id": expr("IF(has_header, NULL, timesheet_id)"),
            }
        )
        aggregates = flagged.groupBy(*_AGGREGATE_KEY).agg(
            count("*").alias("line_count")
        )
        return aggregates.sortWithinPartitions("year_month")

    def _priced(self, aggregates: DataFrame) -> DataFrame:
        pay_types = self._db.codes("pay_type")
        valid = aggregates.filter(pay_types.is_known())
        return (
            valid.filter("NOT is_waiting")
            .unionByName(join_timesheet_header(self._db, valid.filter("is_waiting")))
            .withColumn("weighted_hours", weighted_hours(pay_types.rows))
            .join(self._terms.orders, "order_id", "left")
            .groupBy("client_company", "year_month")
            .agg(
                work.total_hours().alias("billable_hours"),
                work.total_net().alias("net_huf"),
            )
        )


@dataclass(frozen=True)
class _BillingSnapshot:
    """Persisted snapshot of all inputs used to price a line, versioned by the source tables' `stamp`.

    `orders` holds each order's rate and client name. `headers` is a bitmap of stored timesheet ids.
    """

    stamp: str
    orders: DataFrame
    headers: DataFrame
    multipliers: dict[str, str]

    @classmethod
    def read(cls, run: JobRun, stamp: str) -> _BillingSnapshot | None:
        """Load the snapshot for `stamp`, or return None if it is missing or incomplete."""
        multipliers = files.read_marker(
            run.spark, run.path(f"terms/{stamp}/{_MULTIPLIER_MARKER}")
        )
        if multipliers is None:
            return None
        orders = run.read(f"terms/{stamp}/orders", _ORDER_SCHEMA)
        headers = run.read(f"terms/{stamp}/headers", "block bigint, bits bigint")
        return cls(stamp, orders, headers, multipliers)

    @classmethod
    def record(cls, run: JobRun) -> _BillingSnapshot:
        """Return a snapshot of the run's database, writing it unless an earlier run already did."""
        db = run.db
        stamp = db.stamp("pay_type", "job_order", "client_company", "timesheet")
        order_terms = db.attach(
            work.get_order_billing_terms(db), "client_company", client_company="name"
        )
        bitmap = (
            db["timesheet"]
            .groupBy(expr(_BITMAP_BLOCK_EXPR))
            .agg(expr(f"bit_or({_BITMAP_MASK_EXPR}) AS bits"))
        )
        orders, headers = run.write_all(
            {
                f"terms/{stamp}/orders": order_terms.drop("client_company_id"),
                f"terms/{stamp}/headers": bitmap,
            }
        ).values()
        pay_types = db.codes("pay_type").rows
        multipliers = {
            str(key): f"{row['multiplier']:.3f}" for key, row in pay_types.items()
        }
        files.write_marker(
            run.spark, run.path(f"terms/{stamp}/{_MULTIPLIER_MARKER}"), multipliers
        )
        return cls(stamp, orders, headers, multipliers)

    def lacks_headers_of(self, previous: _BillingSnapshot) -> bool:
        """Return whether any timesheet in the previous snapshot has since been deleted."""
        return (
            self.stamp != previous.stamp
            and not _subtract_bitmaps(previous.headers, self.headers).isEmpty()
        )

    def affected_since(
        self, previous: _BillingSnapshot, aggregates: DataFrame
    ) -> DataFrame:
        """Return the aggregates whose order or pay type changed, or whose missing timesheet arrived."""
        changed_orders = symmetric_difference(previous.orders, self.orders)
        changed_pay_types = [
            int(key)
            for key, _ in previous.multipliers.items() ^ self.multipliers.items()
        ]
        pending = aggregates.filter("is_waiting").selectExpr("*", _BITMAP_BLOCK_EXPR)
        new_headers = _subtract_bitmaps(self.headers, previous.headers)
        return union_all(
            [
                aggregates.join(changed_orders, "order_id", "left_semi"),
                aggregates.filter(col("pay_type_id").isin(changed_pay_types)),
                pending.join(new_headers, "block").filter(
                    f"bits & {_BITMAP_MASK_EXPR} != 0"
                ),
            ]
        )


def _subtract_bitmaps(left: DataFrame, right: DataFrame) -> DataFrame:
    joined = left.join(right.selectExpr("block", "bits AS other_bits"), "block", "left")
    return joined.selectExpr(
        "block", "bits & ~coalesce(other_bits, 0L) AS bits"
    ).filter("bits != 0")
