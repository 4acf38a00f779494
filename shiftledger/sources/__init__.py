"""Read databases and write job output on any file system that Spark supports."""

from shiftledger.sources.database import Database, Source
from shiftledger.sources.job_run import Changes, JobRun, Output
from shiftledger.sources.scratch import materialize, scratch_table

__all__ = [
    "Changes",
    "Database",
    "JobRun",
    "Output",
    "Source",
    "materialize",
    "scratch_table",
]
