"""Directory and marker file utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from urllib.parse import quote

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_directory(spark: SparkSession, path: str) -> list[str]:
    """Return the names of a directory's immediate children, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return [child.getPath().getName() for child in file_system.listStatus(hadoop_path)]


def get_max_numeric_name(spark: SparkSession, path: str) -> int:
    """Return the largest numeric entry name in a directory, or 0 if there is none."""
    return max(
        (int(name) for name in list_directory(spark, path) if name.isdigit()), default=0
    )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, failing if it already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.create(hadoop_path, False).close()


def create_temp_dir(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named subdirectory of `parent`. Only that subdirectory is deleted on application exit."""
    path = f"{parent}/scratch-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def to_arrow_uri(spark: SparkSession, path: str) -> str:
    """Convert a path to a `pyarrow.fs` URI, so tasks can access shared mounts, HDFS, S3 and GCS."""
    return quote(qualify_path(spark, path), safe="/:@").replace("s3a:", "s3:", 1)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
