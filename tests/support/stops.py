"""Fault injection for interrupting a job mid-run."""

from contextlib import contextmanager
from fnmatch import fnmatch
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from shiftledger.sources import files


@contextmanager
def stopped_before(name):
    """Fail the write of the named output or marker and assert that the enclosed job raises."""

    def inject_failure(write_fn):
        def wrapper(writer_or_session, path, *args, **kwargs):
            if fnmatch(path, f"*/{name}"):
                raise OSError("stopped by the test")
            write_fn(writer_or_session, path, *args, **kwargs)

        return wrapper

    with (
        patch.object(
            DataFrameWriter, "parquet", inject_failure(DataFrameWriter.parquet)
        ),
        patch.object(files, "write_marker", inject_failure(files.write_marker)),
        pytest.raises(Exception, match="stopped by the test"),
    ):
        yield
