"""Folder operations on any Hadoop-compatible file system."""

import re

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def get_local_path(spark: SparkSession, path: str) -> str | None:
    """Return the local file system path, or None if the path is on remote storage."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    uri = file_system.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def path_exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or folder exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def has_data(spark: SparkSession, path: str) -> bool:
    """Check whether a path is a file or a non-empty folder.

    Entries starting with ``_`` or ``.`` are ignored, since a failed write can leave them behind.
    """
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return False
    entries = file_system.listStatusIterator(hadoop_path)
    while entries.hasNext():
        if not entries.next().getPath().getName().startswith(("_", ".")):
            return True
    return False


def list_paths_with_prefix(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    """List a folder's entries whose names start with a prefix; empty if the folder is missing."""
    escaped_folder = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", folder)
    file_system, pattern = resolve_hadoop_path(spark, f"{escaped_folder}/{prefix}*")
    return [
        entry.getPath().toString() for entry in file_system.globStatus(pattern) or ()
    ]


def remove_temp_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder. Only for uniquely named folders the caller made in this run."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.delete(hadoop_path, True)
    file_system.cancelDeleteOnExit(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Move a folder within a file system. The target path must not already exist."""
    file_system, source_path = resolve_hadoop_path(spark, source)
    if not file_system.rename(source_path, resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"Could not move {source} to {target}.")
