"""Partition `timesheet_line`, the largest table, by work month."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from shiftledger.functions.amounts import HOURS_TOTAL_TYPE, total
from shiftledger.functions.dates import get_month_bounds, year_month
from shiftledger.model.tables import TIMESHEET_LINE
from shiftledger.sources import JobRun, Output, Source
from shiftledger.sources.database import MONTH_PARTITION
from shiftledger.sources.live_table import LiveTable, Partitioning


def store_lines_by_month(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    months: Sequence[str] = (),
) -> DataFrame:
    """Write timesheet lines partitioned by work month and return a summary of each partition.

    Period reports and billing that use the output as their source benefit from partition pruning.
    If `months` (yyyy-MM) is given, only those partitions are overwritten. This requires a prior
    full load, since downstream jobs would otherwise miss the remaining months.
    """
    run = JobRun.standing(spark, "store_lines_by_month", source, output)
    spec = TIMESHEET_LINE
    work_month = year_month("work_date")
    partitioning = Partitioning(
        MONTH_PARTITION, work_month, sort_by=(*spec.sort_by, spec.key)
    )
    table = LiveTable(run, spec.name, spec.ddl, partitioning)
    if months and not table.exists:
        raise ValueError(f"{run.folder} holds no lines yet; store all months first.")
    if months:
        bounds = [day for month in months for day in get_month_bounds(month)]
        table.replace(
            run.db.lines_worked(min(bounds), max(bounds)).filter(
                work_month.isin(*months)
            ),
            months,
        )
    else:
        table.replace(run.db[spec.name])
    run.relocate({spec.name: table.folders})
    run.commit()
    return (
        table.read()
        .groupBy(work_month)
        .agg(
            count("*").alias("line_count"),
            total("hours", HOURS_TOTAL_TYPE).alias("total_hours"),
            count_distinct("timesheet_id").alias("timesheet_count"),
            F.min("timesheet_line_id").alias("first_line_id"),
            F.max("timesheet_line_id").alias("last_line_id"),
        )
    )
