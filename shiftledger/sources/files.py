"""Path and marker file helpers, built on the same Hadoop FileSystem API that Spark uses."""

from __future__ import annotations

import json
from collections.abc import Iterable
from hashlib import sha256
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path: absolute and including its scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or directory in bytes, or 0 if it doesn't exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return 0
    return fs.getContentSummary(hadoop_path).getLength()


def stamp(spark: SparkSession, paths: Iterable[str]) -> str:
    """Hash the paths with their file counts, sizes and modification times, for change detection."""
    metadata = []
    for path in paths:
        fs, hadoop_path = _get_fs_and_path(spark, path)
        summary = fs.getContentSummary(hadoop_path)
        modified_at = fs.getFileStatus(hadoop_path).getModificationTime()
        metadata.append(
            (path, summary.getFileCount(), summary.getLength(), modified_at)
        )
    return sha256(json.dumps(metadata).encode()).hexdigest()


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, overwriting any existing one."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_marker(spark: SparkSession, path: str, content: Any) -> None:
    """Write a value as a JSON file."""
    write_bytes(spark, path, json.dumps(content, indent=2).encode())


def read_marker(spark: SparkSession, path: str) -> Any:
    """Parse a JSON file. Return None if it is missing or was left empty by an interrupted write."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        content = getattr(spark._jvm, "org.apache.commons.io.IOUtils").toString(
            stream, "UTF-8"
        )
    finally:
        stream.close()
    return json.loads(content) if content else None
