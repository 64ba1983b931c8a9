"""Read-only path utilities backed by the same Hadoop file systems that Spark reads from."""

from __future__ import annotations

from pyspark.sql import SparkSession

COMMIT_MARKER = "_SUCCESS"


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme. The catalog and file I/O resolve relative paths differently."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_committed(spark: SparkSession, directory: str) -> bool:
    """Return whether the directory contains the `_SUCCESS` marker of a completed Spark write."""
    return exists(spark, f"{directory}/{COMMIT_MARKER}")


def list_directory(spark: SparkSession, directory: str) -> list[str]:
    """Return the names of a directory's entries, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, directory)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return [status.getPath().getName() for status in statuses]


def get_path_signature(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the total size and modification time of a file or directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return (
        fs.getContentSummary(hadoop_path).getLength(),
        fs.getFileStatus(hadoop_path).getModificationTime(),
    )
