"""Intermediate results in the shared folder that the cluster names in `spark.checkpoint.dir`."""

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local mode falls back to a temp directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not re.fullmatch(r"local(-cluster)?(\[.*\])?", sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="shiftledger-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly compute a DataFrame into a reliable checkpoint, which survives executor loss."""
    get_checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def scratch_table(df: DataFrame) -> DataFrame:
    """Like `materialize`, but write Parquet so that Spark has accurate size statistics.

    A checkpoint inherits its plan's size estimate, which every join multiplies. The inflated
    estimate prevents broadcast joins of small DataFrames, and in a loop it grows until query
    planning stalls.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "scratch")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
