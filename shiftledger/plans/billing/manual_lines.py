"""Add manually entered lines, such as fees, to issued invoices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr

from shiftledger.model.requests import ADD_INVOICE_LINE
from shiftledger.model.tables import FOLLOWUP_REQUEST, INVOICE, INVOICE_LINE
from shiftledger.operators.constraints import validate_rows
from shiftledger.operators.mutations import update_rows
from shiftledger.operators.skew import join_aggregate
from shiftledger.plans import requests
from shiftledger.sources import Changes, JobRun, Output, Source, scratch_table


def add_invoice_lines(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Append the requested lines to their invoices and update the invoice totals.

    Each total is recomputed from the invoice's existing and new lines. If it overflows the column
    type, the lines are still added, the stored total is left unchanged, and the invoice is written
    to the `overflowing` report. Returns one row per request.
    """
    run = JobRun.start(spark, "add_invoice_lines", source, output)
    db = run.db
    feed = db.or_empty(FOLLOWUP_REQUEST.name)
    pending = requests.filter_undecided(
        db, requests.select_requests_of_kind(feed, ADD_INVOICE_LINE)
    )
    decided = requests.assign_ids(
        db, validate_rows(db, pending, INVOICE_LINE), INVOICE_LINE
    )
    new_lines = requests.build_insert_rows(decided, INVOICE_LINE)

    affected_invoice_ids = new_lines.select("invoice_id").distinct()
    existing_lines = join_aggregate(
        db[INVOICE_LINE.name], affected_invoice_ids, ["invoice_id"], "left_semi"
    )
    line_sums = (
        existing_lines.unionByName(new_lines)
        .groupBy("invoice_id")
        .agg(F.sum("line_net_huf").alias("net"))
    )
    total_or_null = col("net").try_cast(INVOICE["total_net_huf"].type)
    totals = scratch_table(
        line_sums.join(db[INVOICE.name], "invoice_id").select(
            "invoice_id",
            "invoice_number",
            col("net").alias("calculated_total"),
            coalesce(total_or_null, "total_net_huf").alias("total_net_huf"),
        )
    )
    new_totals = totals.select("invoice_id", "total_net_huf")
    changes = Changes(
        appended={INVOICE_LINE.name: new_lines},
        replaced={
            INVOICE.name: update_rows(db[INVOICE.name], INVOICE, new_totals).table
        },
        reports={"overflowing": totals.filter("calculated_total != total_net_huf")},
    )
    run.commit(changes | requests.record_outcomes(decided))
    return requests.build_receipts(
        decided.join(new_totals, "invoice_id", "left"),
        invoice_id="invoice_id",
        invoice_line_id="invoice_line_id",
        line_net_huf=expr(INVOICE_LINE.computed["line_net_huf"]),
        total_net_huf="total_net_huf",
    )
