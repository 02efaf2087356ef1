"""Path and directory helpers for the Hadoop file system configured in the Spark session."""

import re

from pyspark.sql import SparkSession


def _locate(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, so that it resolves the same on every node."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def escape_glob(path: str) -> str:
    """Escape glob characters in ``path``, since Spark's readers treat every path as a pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file and its parent directories, unless the file already exists."""
    fs, hadoop_path = _locate(spark, path)
    fs.createNewFile(hadoop_path)


def has_glob_match(spark: SparkSession, folder: str, pattern: str) -> bool:
    fs, hadoop_path = _locate(spark, f"{escape_glob(folder)}/{pattern}")
    return bool(fs.globStatus(hadoop_path))


def glob_relative_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern in ``folder``, relative to that folder."""
    fs, hadoop_path = _locate(spark, f"{escape_glob(folder)}/{pattern}")
    matches = [
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    ]
    depth = pattern.count("/") + 1
    return sorted("/".join(path.split("/")[-depth:]) for path in matches)
