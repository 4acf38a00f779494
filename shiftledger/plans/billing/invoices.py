"""Reports on issued invoices, and reconciliation of their totals against their lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc

from shiftledger.model.tables import INVOICE, INVOICE_LINE
from shiftledger.operators.mutations import update_rows
from shiftledger.operators.numbering import add_row_numbers, rank_top_n
from shiftledger.sources import Changes, Database, JobRun, Output, Source, materialize


def recent_invoices(
    spark: SparkSession, source: Source, limit: int | None = 10
) -> DataFrame:
    """Return the latest invoices with their stored totals and due dates."""
    invoices_df = Database.open(spark, source)["invoice"].select(
        "invoice_id", "invoice_number", "total_net_huf", "issue_date", "due_date"
    )
    return rank_top_n(invoices_df, [desc("invoice_id")], limit)


def latest_invoice_detail(
    spark: SparkSession, source: Source, invoice_id: int | None = None
) -> DataFrame:
    """Return the lines of the given invoice (default: the latest) with their net amounts."""
    header_df, lines_df = _get_invoice_with_lines(
        Database.open(spark, source), invoice_id
    )
    # Safe to broadcast: the header is filtered by primary key, so it has at most one row.
    invoice_number_df = broadcast(header_df.select("invoice_id", "invoice_number"))
    return add_row_numbers(
        lines_df.join(invoice_number_df, "invoice_id"), ["invoice_line_id"]
    ).selectExpr(
        "int(position) AS position",
        "invoice_number",
        "invoice_line_id",
        "description",
        "quantity",
        "unit_price_huf",
        "line_net_huf",
    )


def reconcile_invoices(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each invoice's stored total with the sum of its lines."""
    db = Database.open(spark, source)
    return reconcile_invoice_totals(db["invoice"], db["invoice_line"]).drop(
        "line_count"
    )


def reconcile_latest_invoice(
    spark: SparkSession, source: Source, invoice_id: int | None = None
) -> DataFrame:
    """Compare the stored total of the given invoice (default: the latest) with the sum of its lines."""
    return reconcile_invoice_totals(
        *_get_invoice_with_lines(Database.open(spark, source), invoice_id)
    ).drop("line_count")


def reconcile_invoice_totals(invoices_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Return each invoice's stored total, the sum of its lines, their difference and the line count."""
    line_totals_df = lines_df.groupBy("invoice_id").agg(
        F.sum("line_net_huf").alias("net"), count("*").alias("lines")
    )
    return invoices_df.join(line_totals_df, "invoice_id", "left").selectExpr(
        "invoice_id",
        "invoice_number",
        "total_net_huf AS stored_total",
        "coalesce(net, 0) AS calculated_total",
        "total_net_huf - coalesce(net, 0) AS diff",
        "coalesce(lines, 0) AS line_count",
    )


def recompute_invoice_totals(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Set each invoice's total to the sum of its lines and return one row per corrected invoice.

    If the sum overflows the column type, the invoice is left unchanged and reported in `overflowing`.
    """
    run = JobRun.start(spark, "recompute_invoice_totals", source, output)
    invoices_df = run.db[INVOICE.name]
    lines_df = run.db[INVOICE_LINE.name]
    new_total = col("calculated_total").try_cast(INVOICE["total_net_huf"].type)
    mismatched_df = materialize(
        reconcile_invoice_totals(invoices_df, lines_df)
        .filter("diff != 0")
        .withColumn("total_net_huf", new_total)
    )
    corrected_df = mismatched_df.filter("total_net_huf IS NOT NULL")
    updated_df = update_rows(
        invoices_df, INVOICE, corrected_df.select("invoice_id", "total_net_huf")
    ).table
    run.commit(
        Changes(
            replaced={INVOICE.name: updated_df, INVOICE_LINE.name: lines_df},
            reports={
                "overflowing": mismatched_df.filter("total_net_huf IS NULL").drop(
                    "total_net_huf"
                )
            },
        )
    )
    return corrected_df.selectExpr(
        "invoice_id",
        "invoice_number",
        "stored_total AS old_total_huf",
        "total_net_huf AS new_total_huf",
        "line_count",
    )


def _get_invoice_with_lines(
    db: Database, invoice_id: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return one invoice's header and lines (default: the latest). The filter is pushed down to both scans."""
    invoice_filter = col("invoice_id") == (
        db.highest_id("invoice") if invoice_id is None else invoice_id
    )
    return db["invoice"].filter(invoice_filter), db["invoice_line"].filter(
        invoice_filter
    )
