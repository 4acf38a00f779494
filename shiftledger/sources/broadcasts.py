"""Prevent automatic broadcast joins on tables whose size Spark underestimates.

Spark estimates broadcast size from a table's file size, scaled by the fraction of columns that the
join reads. For a few id columns of a wide, compressed table, the estimate is far below the actual
size, and a job with hundreds of joins collects that data to the driver again for each join.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

BROADCAST_SETTING = "spark.sql.autoBroadcastJoinThreshold"
SMALL_TABLE_BYTES = 256 << 10


@contextmanager
def small_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the broadcast threshold at `SMALL_TABLE_BYTES`, unless it is already lower."""
    original_threshold = spark.conf.get(BROADCAST_SETTING, None)
    threshold = min(spark._jconf.autoBroadcastJoinThreshold(), SMALL_TABLE_BYTES)
    spark.conf.set(BROADCAST_SETTING, threshold)
    try:
        yield
    finally:
        if original_threshold is None:
            spark.conf.unset(BROADCAST_SETTING)
        else:
            spark.conf.set(BROADCAST_SETTING, original_threshold)
