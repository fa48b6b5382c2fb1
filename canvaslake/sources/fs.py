"""Files on any file system: local, HDFS, object stores.

On the driver, the session's Hadoop configuration resolves paths exactly as
Spark's own readers and writers do.  Tasks written in Python use ``open_store``,
which takes the same URIs.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = file_system(spark, path)
    return bool(fs.exists(jpath))


def is_committed(spark: SparkSession, folder: str) -> bool:
    """True when a Spark write into ``folder`` finished (its ``_SUCCESS`` marker exists)."""
    return exists(spark, f"{folder.rstrip('/')}/_SUCCESS")


def children(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of a folder; none if it does not exist."""
    fs, jpath = file_system(spark, folder)
    return sorted(entry.getPath().getName() for entry in fs.listStatus(jpath)) if fs.exists(jpath) else []


def open_store(uri: str):
    """The file system of a URI or local path, and the path inside it, for use in a task.

    Credentials come from the task's environment.  An unknown scheme is an error.
    """
    from pyarrow import fs

    scheme, colon, rest = uri.partition(":")
    if not colon or "/" in scheme:
        return fs.LocalFileSystem(), uri
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(f"s3:{rest}" if scheme in ("s3a", "s3n") else uri)
