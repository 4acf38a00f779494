"""Maintain the pay type and job role lookup tables."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from shiftledger.functions.amounts import MONEY_TOTAL_TYPE, total, weighted_hours
from shiftledger.functions.dates import month_start, year_month
from shiftledger.plans.billing import work
from shiftledger.plans.timesheets.lines import get_countable_lines
from shiftledger.sources import Changes, Database, JobRun, Output, Source
from shiftledger.sources.code_list import CodeList


def revise_code_lists(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    pay_types: Sequence[str] = ("2:NIGHT:1.325", "9:STANDBY:0.5"),
    job_roles: Sequence[str] = ("77:CLEANER",),
) -> DataFrame:
    """Upsert pay types and job roles, and report the resulting revenue restatement.

    Pay types are given as `id:CODE:multiplier` and roles as `id:CODE`; new entries use their code
    as the label. Negative multipliers and duplicate codes are rejected before anything is written.
    Downstream jobs that read the output use the revised lists. Returns the hours and the old and
    new revenue per month, role and pay type; a new pay type has no old revenue.
    """
    source_db = Database.open(spark, source)
    revised_lists = {
        "pay_type": _apply_code_revisions(
            source_db.codes("pay_type"), pay_types, "code", "multiplier"
        ),
        "job_role": _apply_code_revisions(
            source_db.codes("job_role"), job_roles, "code"
        ),
    }
    run = JobRun.start(
        spark,
        "revise_code_lists",
        source_db,
        output,
        pay_types=pay_types,
        job_roles=job_roles,
    )
    tables = {
        name: codes.to_frame(spark).coalesce(1) for name, codes in revised_lists.items()
    }
    run.commit(Changes(replaced=tables))

    db = run.db
    old_net = F.round(
        weighted_hours(source_db.codes("pay_type").rows) * col("hourly_rate_huf"), 2
    )
    return (
        get_countable_lines(db, db["timesheet_line"])
        .groupBy(
            "order_id", month_start("work_date").alias("month"), "hours", "pay_type_id"
        )
        .agg(count("*").alias("line_count"))
        .withColumn("weighted_hours", weighted_hours(db.codes("pay_type").rows))
        .join(work.get_order_billing_terms(db, "job_role_id"), "order_id")
        .groupBy(
            year_month("month"),
            *(
                db.codes(name).value("code").alias(name)
                for name in ("job_role", "pay_type")
            ),
        )
        .agg(
            F.sum("line_count").alias("line_count"),
            work.total_hours().alias("billable_hours"),
            total(old_net * col("line_count"), MONEY_TOTAL_TYPE).alias("old_net_huf"),
            work.total_net().alias("new_net_huf"),
        )
    )


def _apply_code_revisions(
    codes: CodeList, entries: Sequence[str], *columns: str
) -> CodeList:
    spec, rows = codes.spec, dict(codes.rows)
    for entry in entries:
        key, *raw_values = entry.split(":")
        values = {spec.key: int(key), **dict(zip(columns, raw_values, strict=True))}
        if not 0 < len(values["code"]) <= spec["code"].max_length:
            raise ValueError(
                f"{entry}: a code has 1 to {spec['code'].max_length} characters."
            )
        if "multiplier" in values:
            multiplier = values["multiplier"] = Decimal(values["multiplier"])
            if not 0 <= multiplier < 1000 or multiplier != round(multiplier, 3):
                raise ValueError(
                    f"{entry}: a multiplier is 0 to 999.999, to three places."
                )
        default_row = {
            field.name: field.default or values["code"] for field in spec.fields
        }
        rows[int(key)] = rows.get(int(key), default_row) | values
    ((code, id_count),) = Counter(
        row["code"].upper() for row in rows.values()
    ).most_common(1)
    if id_count > 1:
        raise ValueError(
            f"{spec.name} would have the code {code} under {id_count} ids."
        )
    return CodeList(spec.name, rows.values())
