"""Paths on whatever file system the session's tables lie in."""

from __future__ import annotations

from pyspark.sql import SparkSession


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path as that system knows it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return (hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()),
            hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = file_system(spark, path)
    return bool(fs.exists(p))


def any_match(spark: SparkSession, pattern: str) -> bool:
    """Whether some path fits a pattern with ``*``."""
    fs, p = file_system(spark, pattern)
    return bool(fs.globStatus(p))


def remove(spark: SparkSession, path: str) -> None:
    """Delete a file or folder; callers pass only what they made themselves."""
    fs, p = file_system(spark, path)
    fs.delete(p, True)
