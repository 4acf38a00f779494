"""Export personal data for data subject access requests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    flatten,
    inline,
    lower,
    size,
    sort_array,
    struct,
    to_json,
    transform,
)

from shiftledger.model.tables import TABLES
from shiftledger.operators.unions import union_all
from shiftledger.sources import Database, JobRun, Output, Source

_JSON_OPTIONS = {
    "ignoreNullFields": "true",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss",
}


def export_person_records(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Export all stored data for each person as one JSON `document`, along with row counts.

    The document nests the person's employments, assignments, timesheets and timesheet lines, all
    unmasked and ordered by id. `records` is sorted by person, so a filter on `person_id` reads one file.
    """
    run = JobRun.start(spark, "export_person_records", source, output)
    return run.write(
        "records", _build_json_documents(run.db), options={"compression": "zstd"}
    )


def _build_json_documents(db: Database) -> DataFrame:
    """Build one JSON document per person. JSON is far larger than the rows, so serialize in the write task."""
    employee_to_person = db["employee"].select("employee_id", "person_id").distinct()
    timesheet_headers = db["timesheet"].join(employee_to_person, "employee_id")
    timesheets = _nest_children(
        timesheet_headers, db["timesheet_line"], "timesheet_line", "timesheet"
    )
    employees = db["employee"].withColumn(
        "government_id_hash", lower(F.hex("government_id_hash"))
    )
    employees = _nest_children(
        employees, db["job_assignment"], "job_assignment", "employee"
    )
    persons = _build_nested_persons(db["person"], employees, timesheets)
    all_timesheets = flatten("employee.timesheet")
    return persons.select(
        "person_id",
        _array_size(col("employee"), "employments"),
        _array_size(flatten("employee.job_assignment"), "assignments"),
        _array_size(all_timesheets, "timesheets"),
        _array_size(flatten(all_timesheets["timesheet_line"]), "timesheet_lines"),
        to_json(struct("*"), _JSON_OPTIONS).alias("document"),
    )


def _build_nested_persons(
    persons: DataFrame, employees: DataFrame, timesheets: DataFrame
) -> DataFrame:
    """Return persons sorted by id, each with an `employee` array whose elements nest a `timesheet` array.

    Range partitioning on `person_id` co-locates a person's rows and orders the files in a single shuffle.
    """
    inputs = {
        "person": (persons, persons.columns),
        "employee": (employees, employees.columns),
        "timesheet": (timesheets, timesheets.drop("person_id").columns),
    }
    struct_rows = union_all(
        df.select("person_id", struct(*columns).alias(name))
        for name, (df, columns) in inputs.items()
    )

    def with_timesheets(employee: Column) -> Column:
        employee_timesheets = F.filter(
            "timesheet",
            lambda timesheet: timesheet["employee_id"] == employee["employee_id"],
        )
        return employee.withField("timesheet", employee_timesheets)

    return (
        struct_rows.filter("person_id IS NOT NULL OR person IS NOT NULL")
        .repartitionByRange("person_id")
        .groupBy("person_id")
        .agg(*(sort_array(collect_list(name)).alias(name) for name in inputs))
        .select(
            inline("person"), transform("employee", with_timesheets).alias("employee")
        )
        .sortWithinPartitions("person_id")
    )


def _nest_children(
    parents: DataFrame, children: DataFrame, column_name: str, parent_table: str
) -> DataFrame:
    """Nest each parent's child rows in an array column. They sort by id, as it is their first field."""
    join_key = TABLES[parent_table].key
    child_arrays = children.groupBy(join_key).agg(
        sort_array(collect_list(struct("*"))).alias(column_name)
    )
    empty_array = array().cast(child_arrays.schema[column_name].dataType)
    return parents.join(child_arrays, join_key, "left").withColumn(
        column_name, coalesce(column_name, empty_array)
    )


def _array_size(array_col: Column, alias: str) -> Column:
    return size(array_col).cast("bigint").alias(alias)
