"""Helpers for inspecting file scan metrics of collected DataFrames and query plans of writes."""

from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import DataFrameWriter


def get_executed_plan(df):
    """Return the physical plan as untruncated text."""
    return df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def sum_scan_metric(df, metric_name):
    """Sum a metric, such as numFiles or numOutputRows, over all file scans."""

    def sum_subtree(node):
        node_type = node.getClass().getSimpleName()
        if node_type == "FileSourceScanExec":
            return node.metrics().apply(metric_name).value()
        if node_type == "AdaptiveSparkPlanExec":
            return sum_subtree(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return sum_subtree(node.plan())
        return sum(
            sum_subtree(node.children().apply(i)) for i in range(node.children().size())
        )

    return sum_subtree(df._jdf.queryExecution().executedPlan())


@contextmanager
def stored_frames(spark):
    """Capture the DataFrames that are written or checkpointed within the context."""
    captured_dfs, df_class = [], type(spark.range(0))

    def with_capture(method):
        def wrapper(instance, *args, **kwargs):
            captured_dfs.append(
                instance if isinstance(instance, df_class) else instance._df
            )
            # Force planning now so that the cached plan reflects the job's own Spark config.
            get_executed_plan(captured_dfs[-1])
            return method(instance, *args, **kwargs)

        return wrapper

    with (
        patch.object(DataFrameWriter, "parquet", with_capture(DataFrameWriter.parquet)),
        patch.object(df_class, "checkpoint", with_capture(df_class.checkpoint)),
    ):
        yield captured_dfs
