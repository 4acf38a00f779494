"""Test that physical plans have the properties required to scale to large datasets."""

import inspect

import pytest

from shiftledger.catalog import JOBS
from shiftledger.operators.skew import SaltedKey, join_aggregate, get_shuffle_partitions

REPORTS = [
    name
    for name, job in JOBS.items()
    if "output" not in inspect.signature(job).parameters
]


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", REPORTS)
def test_reports_use_equi_joins_and_no_python_udfs(spark, samples, plan_of, name):
    plan = plan_of(JOBS[name](spark, samples / "sf0.001"))
    assert not [
        operator
        for operator in ("Cartesian", "NestedLoop", "Python", "Arrow")
        if operator in plan
    ]


def test_period_report_uses_predicate_pushdown_and_column_pruning(
    spark, samples, plan_of
):
    plan = plan_of(JOBS["top_employees_by_hours"](spark, samples / "sf0.001"))
    assert "GreaterThanOrEqual(work_date,2025-11-17)" in plan
    assert "TakeOrderedAndProject" in plan
    assert "created_at" not in plan


def test_foreign_key_check_on_largest_table_avoids_shuffle(spark, export, plan_of):
    source = export(
        timesheet=[{}], job_order=[{}], job_assignment=[{}], timesheet_line=[{}]
    )
    assert "Exchange" not in plan_of(
        JOBS["check_foreign_keys"](spark, source, ["timesheet_line"])
    )


def test_salting_spreads_hot_key_across_all_partitions(scattered_session):
    spark = scattered_session()
    df = spark.range(900).selectExpr("id", "IF(id % 3 = 0, 0, id) AS key")
    joined_df = SaltedKey(df, "key", "id").join(df, spark.range(900).toDF("key"))
    key_partitions = joined_df.selectExpr("key", "spark_partition_id()").collect()
    assert len(key_partitions) == 900
    assert len(
        {partition for key, partition in key_partitions if key == 0}
    ) == get_shuffle_partitions(spark)


def test_join_aggregate_splits_hot_key_with_aqe_skew_join(scattered_session, plan_of):
    spark = scattered_session()
    spark.conf.set("spark.sql.shuffle.partitions", 32)
    spark.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    df = spark.range(90_000, numPartitions=8).selectExpr(
        "id", "IF(id % 3 = 0, 0, id) AS key"
    )
    joined_df = join_aggregate(df, df.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == 90_000
    assert "skew=true" in plan_of(joined_df)
