"""Point-in-time invoicing within a feed: an invoice sees only earlier bookings and rate changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, max_by

from shiftledger.functions.amounts import coalesce_zero, weighted_hours
from shiftledger.model.requests import ADD_INVOICE_LINE
from shiftledger.model.tables import INVOICE, INVOICE_LINE, JOB_ORDER
from shiftledger.operators.constraints import validate_rows
from shiftledger.operators.gate import is_successful
from shiftledger.operators.intervals import join_days_to_periods
from shiftledger.operators.mutations import apply_defaults, update_rows
from shiftledger.operators.numbering import add_row_numbers
from shiftledger.operators.sequences import PrecedingSum, scan_groups
from shiftledger.operators.skew import join_aggregate
from shiftledger.operators.unions import union_all
from shiftledger.plans import requests
from shiftledger.plans.billing import work
from shiftledger.plans.billing.invoicing import InvoiceDrafts, draft_lines
from shiftledger.plans.feed.history import FeedHistory
from shiftledger.sources import Changes, Database, materialize, scratch_table


class FeedBilling:
    """Drafts invoice lines for a feed's prevalidated billing requests.

    Takes into account the orders and timesheets created by accepted requests in the same feed.
    """

    def __init__(
        self,
        stored_db: Database,
        bills: DataFrame,
        orders: DataFrame,
        timesheets: DataFrame,
    ) -> None:
        self._db = stored_db.with_rows(
            JOB_ORDER.name, requests.build_insert_rows(orders, JOB_ORDER)
        )
        self._billable = bills.filter(is_successful()).select(
            "request_id", *work.CLIENT_PERIOD_KEY
        )
        self._opened = timesheets.filter(is_successful()).select(
            "timesheet_id", "request_id"
        )

    def stored_hours(self) -> DataFrame:
        """Return `worked_hours` per billing request and order as of the start of the feed."""
        period_hours = work.hours_per_period(self._db, self._billable)
        request_hours = period_hours.join(self._billable, work.CLIENT_PERIOD_KEY)
        return request_hours.select("request_id", "order_id", "worked_hours")

    def draft_lines(
        self, history: FeedHistory, stored_hours: DataFrame, bookings: DataFrame
    ) -> DataFrame:
        """Build invoice lines from the hours and rates as of each request's position in the feed."""
        range_columns = "work_date", "period_start", "period_end"
        added_hours = scratch_table(self._added_hours(bookings))
        added_in_period = join_days_to_periods(
            added_hours, self._billable, ["client_company_id"], *range_columns
        )
        order_hours = (
            union_all(
                [stored_hours, added_in_period.filter("counts_from < request_id")]
            )
            .groupBy("request_id", "order_id")
            .agg(F.sum("worked_hours").alias("worked_hours"))
        )
        return draft_lines(history, materialize(order_hours))

    def _added_hours(self, bookings: DataFrame) -> DataFrame:
        """Return the hours that become billable during the feed.

        These come from new bookings and from stored orphan lines, which become billable once the
        feed creates a timesheet with the id they reference.
        """
        db = self._db
        orphan_lines = db["timesheet_line"].filter(
            f"timesheet_id > {db.highest_id('timesheet')}"
        )
        return (
            union_all(
                [
                    bookings.filter(is_successful()),
                    orphan_lines.join(self._opened, "timesheet_id"),
                ]
            )
            .join(
                db[JOB_ORDER.name].select("order_id", "client_company_id"), "order_id"
            )
            .select(
                "client_company_id",
                "order_id",
                "work_date",
                weighted_hours(db.codes("pay_type").rows).alias("worked_hours"),
                col("request_id").alias("counts_from"),
            )
        )


def judge_added_lines(history: FeedHistory, invoices: DataFrame) -> DataFrame:
    """Validate manual invoice lines and add their verdicts, given the decided billing requests."""
    history_with_invoices = history.with_inserts(INVOICE, invoices)
    return validate_rows(
        history_with_invoices,
        history_with_invoices.calls(ADD_INVOICE_LINE),
        INVOICE_LINE,
    )


def billing_changes(
    db: Database, invoicing: InvoiceDrafts, added_lines: DataFrame
) -> tuple[Changes, DataFrame]:
    """Build the changes that append new lines in request order and set the final invoice totals.

    Also returns the validated manual lines with their ids, which are assigned from the same
    sequence as those of the generated lines.
    """
    computed_columns = {name: expr(sql) for name, sql in INVOICE_LINE.computed.items()}
    manual_lines = added_lines.filter(is_successful()).withColumns(computed_columns)
    generated_lines = invoicing.accepted_lines()
    columns = ["request_id", *INVOICE_LINE.columns[1:]]
    new_lines = generated_lines.select(*columns).union(manual_lines.select(*columns))
    first_id = db.highest_id(INVOICE_LINE.name) + 1
    lines_with_ids = add_row_numbers(
        new_lines, ["request_id", "order_id"], INVOICE_LINE.key, first_id
    )
    headers = db[INVOICE.name].unionByName(
        requests.build_insert_rows(invoicing.decided, INVOICE)
    )
    totals = _latest_invoice_totals(
        union_all([db[INVOICE_LINE.name], generated_lines]), manual_lines
    )
    changes = Changes(
        appended={INVOICE_LINE.name: apply_defaults(lines_with_ids, INVOICE_LINE)},
        replaced={INVOICE.name: update_rows(headers, INVOICE, totals).table},
    )
    line_ids = lines_with_ids.select("request_id", INVOICE_LINE.key)
    return changes, added_lines.join(line_ids, "request_id", "left")


def _latest_invoice_totals(
    existing_lines: DataFrame, manual_lines: DataFrame
) -> DataFrame:
    """Return the latest running total of each invoice that received manual lines.

    The total is recomputed after each manual line; values that overflow the column are skipped.
    """
    existing_totals = existing_lines.groupBy("invoice_id").agg(
        F.sum("line_net_huf").alias("earlier")
    )
    amounts = manual_lines.select("invoice_id", "request_id", "line_net_huf")
    preceding_sums = scan_groups(
        amounts, ["invoice_id"], "request_id", before=PrecedingSum("line_net_huf")
    )
    running_total = coalesce_zero("earlier") + col("before") + col("line_net_huf")
    return (
        join_aggregate(preceding_sums, existing_totals, ["invoice_id"])
        .withColumn(
            "total_net_huf", running_total.try_cast(INVOICE["total_net_huf"].type)
        )
        .filter("total_net_huf IS NOT NULL")
        .groupBy("invoice_id")
        .agg(max_by("total_net_huf", "request_id").alias("total_net_huf"))
    )
