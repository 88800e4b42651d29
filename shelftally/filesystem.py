"""Metadata operations on any file system Spark can read: local, HDFS or an object store."""

import re

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path``, which must exist, is a file rather than a directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).isFile()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def matches(spark: SparkSession, path: str, pattern: str) -> list[tuple[str, str]]:
    """Return ``(parent name, name)`` for each entry under ``path`` that matches a glob pattern."""
    fs, glob_path = _get_filesystem_and_path(spark, f"{escape_glob(path)}/{pattern}")
    matched_paths = (
        status.getPath().toString() for status in fs.globStatus(glob_path) or ()
    )
    return [tuple(matched_path.split("/")[-2:]) for matched_path in matched_paths]


def get_partition_dir_name(spark: SparkSession, column: str, value: object) -> str:
    """Return the directory name Spark uses for a partition value."""
    catalog_utils = getattr(
        spark._jvm, "org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils"
    )
    return catalog_utils.getPartitionPathString(
        column, None if value is None else str(value)
    )


def delete_on_exit(spark: SparkSession, path: str) -> None:
    """Register a temporary directory this session just created for deletion on application exit."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.deleteOnExit(hadoop_path)


def delete_now(spark: SparkSession, path: str) -> None:
    """Delete a temporary directory early. No-op unless registered with :func:`delete_on_exit`."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.cancelDeleteOnExit(hadoop_path):
        fs.delete(hadoop_path, True)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` fully qualified with its scheme, matching how Spark reports input files."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()
