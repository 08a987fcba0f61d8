"""Hadoop FileSystem helpers that work on any storage Spark can access."""

import re
from collections.abc import Iterator
from uuid import uuid4

from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    jvm_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with its scheme and no trailing slash."""
    fs, jvm_path = hadoop_path(spark, path)
    return fs.makeQualified(jvm_path).toString()


def as_uri(spark: SparkSession, path: str) -> str:
    """URI-encode a qualified path to match Spark's file metadata, escaping characters such as spaces."""
    return (
        path
        if re.fullmatch(r"[\w/:.=-]*", path, re.ASCII)
        else hadoop_path(spark, path)[1].toUri().toString()
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path)


def exists(spark: SparkSession, path: str) -> bool:
    fs, jvm_path = hadoop_path(spark, path)
    return fs.exists(jvm_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it does not exist."""
    fs, jvm_path = hadoop_path(spark, folder)
    if not fs.exists(jvm_path):
        return []
    return sorted(
        path.rpartition("/")[2]
        for path in _paths_from_statuses(spark, fs.listStatus(jvm_path))
    )


def glob(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under a folder that match a pattern, using a single ``globStatus`` call."""
    fs, jvm_path = hadoop_path(spark, f"{escape_glob(folder)}/{pattern}")
    statuses = fs.globStatus(jvm_path)
    return [] if statuses is None else sorted(_paths_from_statuses(spark, statuses))


def list_files_recursive(spark: SparkSession, path: str) -> Iterator[tuple[str, int]]:
    """Recursively yield the path and size of every file under a folder, including hidden files."""
    fs, jvm_path = hadoop_path(spark, path)
    pending_dirs = [jvm_path]
    while pending_dirs:
        statuses = fs.listStatus(pending_dirs.pop())
        for entry_path, status in zip(_paths_from_statuses(spark, statuses), statuses):
            if status.isDirectory():
                pending_dirs.append(status.getPath())
            else:
                yield entry_path, status.getLen()


def modification_time(spark: SparkSession, path: str) -> float:
    """Return a file's modification time in seconds since the Unix epoch."""
    fs, jvm_path = hadoop_path(spark, path)
    return fs.getFileStatus(jvm_path).getModificationTime() / 1000


def make_folder(spark: SparkSession, path: str) -> None:
    fs, jvm_path = hadoop_path(spark, path)
    if not fs.mkdirs(jvm_path):
        raise OSError(f"cannot create {path}")


def make_empty_file(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not already exist."""
    fs, jvm_path = hadoop_path(spark, path)
    fs.createNewFile(jvm_path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder, raising ``OSError`` if the file system rejects the rename."""
    fs, jvm_path = hadoop_path(spark, source)
    if not fs.rename(jvm_path, hadoop_path(spark, target)[1]):
        raise OSError(f"cannot rename {source} to {target}")


def copy_file_atomic(spark: SparkSession, source: str, target: str) -> None:
    """Copy a small file to ``target`` atomically by writing a temporary file and renaming it."""
    temp_path = f"{target}.{uuid4().hex}.draft"
    file_util = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil")
    file_util.copy(
        *hadoop_path(spark, source),
        *hadoop_path(spark, temp_path),
        False,
        spark._jsc.hadoopConfiguration(),
    )
    rename(spark, temp_path, target)


def _paths_from_statuses(spark: SparkSession, statuses) -> list[str]:
    """Fetch a listing's paths from the JVM as one string, avoiding several Py4J calls per path."""
    jvm_paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        statuses
    )
    joined_paths = (
        getattr(spark._jvm, "scala.Predef").genericWrapArray(jvm_paths).mkString("\0")
    )
    return joined_paths.split("\0") if joined_paths else []
