"""Generate invoices from booked hours.

An invoice has one line per order with positive weighted hours in its period. Invoicing is not
idempotent: hours are not marked as billed, so billing a period again bills it twice.
`double_billed_orders` detects these duplicates.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, expr, lit, when

from shiftledger.functions.amounts import coalesce_zero
from shiftledger.functions.dates import get_lookback_period
from shiftledger.functions.document_numbers import (
    INVOICE_PREFIX,
    format_document_number,
)
from shiftledger.model import verdicts
from shiftledger.model.context import RUN_DATE
from shiftledger.model.requests import BILL_CLIENT
from shiftledger.model.tables import INVOICE, INVOICE_LINE
from shiftledger.operators.constraints import broken_rules, row_rules
from shiftledger.operators.gate import is_successful
from shiftledger.operators.mutations import insert_rows
from shiftledger.plans import requests
from shiftledger.plans.billing import work
from shiftledger.plans.billing.invoices import reconcile_invoice_totals
from shiftledger.plans.timesheets.booking import stage_bookings
from shiftledger.plans.timesheets.lines import get_countable_lines
from shiftledger.sources import Changes, Database, JobRun, Output, Source, materialize

# Default payment term in days, and the prefix of the order number in an invoice line description.
DUE_DAYS = 15
LINE_DESCRIPTION = "Szolgáltatás (óra) - "


class UnbalancedInvoiceError(RuntimeError):
    """Raised when a written invoice's total differs from the sum of its written lines."""


@dataclass(frozen=True)
class InvoiceDrafts:
    """Billing requests with their verdicts and draft invoice lines, joinable on `request_id`."""

    decided: DataFrame
    drafts: DataFrame

    def accepted_lines(self, *header_columns: str) -> DataFrame:
        """Return the lines of accepted requests with `invoice_id` and the given header columns."""
        accepted = self.decided.filter(is_successful())
        headers = accepted.select("request_id", "invoice_id", *header_columns)
        return self.drafts.join(headers, "request_id")

    def changes(self, db: Database) -> Changes:
        """Build the changes that append the accepted invoice headers and their lines."""
        lines = insert_rows(
            db, INVOICE_LINE, self.accepted_lines(), ["invoice_id", "order_id"]
        )
        headers = requests.build_insert_rows(self.decided, INVOICE)
        return Changes(appended={INVOICE.name: headers, INVOICE_LINE.name: lines})


def generate_invoices(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Write one invoice per accepted billing request, even if it has no lines.

    A single invalid line, such as one with a negative rate, causes the whole invoice to be
    rejected. Returns one row per request.
    """
    run = JobRun.start(spark, "generate_invoices", source, output)
    db = run.db
    bills = materialize(
        screen_bills(db, requests.get_pending_requests(db, BILL_CLIENT))
    )
    billable = bills.filter(is_successful()).select(
        "request_id", *work.CLIENT_PERIOD_KEY
    )
    order_hours = work.hours_per_period(db, billable).join(
        billable, work.CLIENT_PERIOD_KEY
    )
    invoicing = draft_invoices(
        db, bills, order_hours.select("request_id", "order_id", "worked_hours")
    )
    run.commit(invoicing.changes(db) | requests.record_outcomes(invoicing.decided))
    receipt_columns = [
        "invoice_id",
        "issue_date",
        "due_date",
        "line_count",
        "total_net_huf",
    ]
    return requests.build_receipts(
        invoicing.decided, **{name: name for name in receipt_columns}
    )


def fortnight_billing_run(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    issue_date: date = RUN_DATE,
    due_days: int = DUE_DAYS,
) -> DataFrame:
    """Invoice every client for the 14 days before the issue date and return the invoice lines.

    Clients that can't be billed are written to the `rejected_clients` report.
    """
    run = JobRun.start(
        spark,
        "fortnight_billing_run",
        source,
        output,
        issue_date=issue_date,
        due_days=due_days,
    )
    invoicing = _bill_all_clients(run, issue_date, due_days, period_days=14)
    run.commit()
    header_columns = ["client_company_id", "invoice_number", "due_date"]
    line_columns = [
        "order_id",
        "description",
        "quantity",
        "unit_price_huf",
        "line_net_huf",
    ]
    lines = invoicing.accepted_lines(*header_columns, "total_net_huf")
    return lines.select(*header_columns, *line_columns, "total_net_huf")


def close_billing_cycle(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    issue_date: date = RUN_DATE,
    due_days: int = DUE_DAYS,
) -> DataFrame:
    """Close the four-week billing cycle before the issue date and return one row per client.

    Books pending hours, invoices all clients and reconciles the totals. Nothing is committed unless
    every new invoice's written total equals the sum of its written lines.
    """
    run = JobRun.start(
        spark,
        "close_billing_cycle",
        source,
        output,
        issue_date=issue_date,
        due_days=due_days,
    )
    period_days = 28
    last_invoice_id = run.db.highest_id(INVOICE.name)
    booking_counts = (
        stage_bookings(run)
        .filter(
            is_successful()
            & col("work_date").between(*get_lookback_period(issue_date, period_days))
        )
        .groupBy("order_id")
        .count()
    )
    invoicing = _bill_all_clients(run, issue_date, due_days, period_days)
    _require_balanced(run.db, after_id=last_invoice_id)
    run.commit()

    new_bookings = (
        invoicing.drafts.join(booking_counts, "order_id")
        .groupBy("request_id")
        .agg(F.sum("count").alias("new_bookings"))
    )
    metrics = {
        "line_count": col("line_count"),
        "new_bookings": coalesce_zero("new_bookings"),
        "quantity": col("total_quantity").cast("decimal(22,2)"),
        "total_net_huf": col("total_net_huf"),
    }
    return invoicing.decided.join(new_bookings, "request_id", "left").select(
        "client_company_id",
        when(is_successful(), "billed").otherwise("rejected").alias("verdict"),
        *(when(is_successful(), value).alias(name) for name, value in metrics.items()),
    )


def screen_bills(db: Database, bills: DataFrame) -> DataFrame:
    """Derive issue and due dates, and run the request validations that don't depend on hours."""
    with_defaults = bills.withColumns(
        {
            "issue_date": expr("coalesce(requested_issue_date, date(requested_at))"),
            "due_days": expr(f"coalesce(due_days, {DUE_DAYS})"),
        }
    )
    is_valid_term = (
        f"due_days >= 0 AND due_days <= datediff(DATE '{date.max}', issue_date)"
    )
    verdict = requests.first_matching_verdict(
        (
            verdicts.MISSING_VALUE,
            " OR ".join(f"{name} IS NULL" for name in work.CLIENT_PERIOD_KEY),
        ),
        (verdicts.UNKNOWN_REFERENCE, "NOT has_client"),
        (verdicts.BAD_VALUE, "period_start > period_end OR due_date IS NULL"),
    )
    return (
        db.mark_stored(with_defaults, "client_company", "has_client")
        .withColumn(
            "due_date",
            expr(f"IF({is_valid_term}, date_add(issue_date, due_days), NULL)"),
        )
        .withColumn("verdict", verdict)
        .drop("has_client", "requested_issue_date")
    )


def draft_invoices(
    db: Database, bills: DataFrame, order_hours: DataFrame
) -> InvoiceDrafts:
    """Price `worked_hours` per request and order, then finalize the prevalidated requests."""
    drafts = materialize(draft_lines(db, order_hours))
    return InvoiceDrafts(decide_invoices(db, bills, drafts), drafts)


def draft_lines(db: Database, order_hours: DataFrame) -> DataFrame:
    """Build an invoice line per request and order with positive hours, listing rule violations."""
    with_rates = db.attach(
        order_hours.filter("worked_hours > 0"),
        "job_order",
        order_number="order_number",
        unit_price_huf="hourly_rate_huf",
    )
    lines = with_rates.select(
        "request_id",
        "order_id",
        concat(lit(LINE_DESCRIPTION), "order_number").alias("description"),
        F.round("worked_hours", 2).alias("quantity"),
        "unit_price_huf",
    ).filter("unit_price_huf IS NOT NULL")
    return (
        lines.withColumn(
            "broken_rules", broken_rules(row_rules(INVOICE_LINE, lines.columns))
        )
        .withColumn("quantity", col("quantity").try_cast(INVOICE_LINE["quantity"].type))
        .withColumns({name: expr(sql) for name, sql in INVOICE_LINE.computed.items()})
    )


def decide_invoices(db: Database, bills: DataFrame, drafts: DataFrame) -> DataFrame:
    """Compute totals per request and reject requests with an invalid line or total.

    Accepted requests are assigned an invoice id and an invoice number.
    """
    totals = drafts.groupBy("request_id").agg(
        count("*").alias("line_count"),
        F.sum("quantity").alias("total_quantity"),
        F.sum("line_net_huf").alias("total_net_huf"),
        expr("nullif(max(broken_rules), '') AS broken_line_rules"),
    )
    total_columns = ["line_count", "total_quantity", "total_net_huf"]
    violations = coalesce(
        "broken_line_rules", broken_rules(row_rules(INVOICE, ["total_net_huf"]))
    )
    validated = (
        bills.join(totals, "request_id", "left")
        .withColumns({name: coalesce_zero(name) for name in total_columns})
        .withColumn("broken_rules", violations)
        .withColumn(
            "verdict",
            requests.override_verdict((verdicts.BAD_VALUE, "broken_rules != ''")),
        )
        .withColumn(
            "total_net_huf",
            col("total_net_huf").try_cast(INVOICE["total_net_huf"].type),
        )
        .drop("broken_line_rules")
    )
    last_serial = db.last_serial(INVOICE.name, "invoice_number")
    invoice_number = format_document_number(
        INVOICE_PREFIX, "requested_at", col("accepted_rank") + last_serial
    )
    return requests.assign_ids(db, validated, INVOICE).withColumn(
        "invoice_number", invoice_number
    )


def _bill_all_clients(
    run: JobRun, issue_date: date, due_days: int, period_days: int
) -> InvoiceDrafts:
    """Stage an invoice for every client, using the client id as a synthetic request id."""
    if due_days < 0:
        raise ValueError(
            f"An invoice can't be due {-due_days} days before it is issued."
        )
    db = run.db
    period_start, period_end = get_lookback_period(issue_date, period_days)
    bills = db["client_company"].selectExpr(
        "client_company_id",
        "client_company_id AS request_id",
        f"TIMESTAMP_NTZ '{issue_date}' AS requested_at",
        f"DATE '{period_start}' AS period_start",
        f"DATE '{period_end}' AS period_end",
        f"DATE '{issue_date}' AS issue_date",
        f"DATE '{issue_date + timedelta(days=due_days)}' AS due_date",
        f"'{verdicts.ACCEPTED}' AS verdict",
    )
    order_hours = (
        get_countable_lines(db, db.lines_worked(period_start, period_end))
        .groupBy("order_id")
        .agg(F.sum("weighted_hours").alias("worked_hours"))
        .join(
            db["job_order"].selectExpr("order_id", "client_company_id AS request_id"),
            "order_id",
        )
    )
    invoicing = draft_invoices(db, bills, order_hours)
    rejection_report = Changes(
        reports={"rejected_clients": invoicing.decided.filter(~is_successful())}
    )
    run.stage(invoicing.changes(db) | rejection_report)
    return invoicing


def _require_balanced(db: Database, after_id: int) -> None:
    is_new = f"invoice_id > {after_id}"
    reconciled = reconcile_invoice_totals(
        db[INVOICE.name].filter(is_new), db[INVOICE_LINE.name].filter(is_new)
    )
    unbalanced = reconciled.filter("diff != 0").first()
    if unbalanced is not None:
        raise UnbalancedInvoiceError(
            f"{unbalanced.invoice_number} is off by {unbalanced.diff}."
        )
