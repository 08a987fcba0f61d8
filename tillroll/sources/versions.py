"""Versioned Parquet writes and cleanup of superseded versions.

Spark's overwrite mode deletes before it writes, so a job that fails in between loses the table. Each write goes
to a new numbered subfolder instead, and is considered committed once Spark has written its success marker.
"""

import re
import time
from collections.abc import Iterator, Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.folders import exists, hadoop_path, make_folder, list_names

SUCCESS_MARKER = "_SUCCESS"
# Suffix for a version that replaces only the partition folders it contains.
PARTIAL_SUFFIX = "-partial"

_written_here: set[str] = set()


def version_path(folder: str, number: int) -> str:
    return f"{folder}/v{number:08d}"


def ensure_initial_version(spark: SparkSession, folder: str) -> str:
    """Return the path of version 0, creating an empty folder if it does not exist."""
    path = version_path(folder, 0)
    if not exists(spark, path):
        make_folder(spark, path)
        _written_here.add(path)
    return path


def write_version(
    df: DataFrame, folder: str, partition_by: str | None = None, suffix: str = ""
) -> str:
    """Write a DataFrame as the folder's next version and return its path."""
    latest = next(iter(list_versions(df.sparkSession, folder)), version_path(folder, 0))
    path = (
        version_path(
            folder, int(latest.removesuffix(PARTIAL_SUFFIX).rpartition("/v")[2]) + 1
        )
        + suffix
    )
    df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
        path, partitionBy=partition_by
    )
    _written_here.add(path)
    return path


def list_versions(spark: SparkSession, folder: str) -> list[str]:
    """Return the paths of all versions, including incomplete ones, newest first."""
    names = reversed(list_names(spark, folder))
    return [
        f"{folder}/{name}"
        for name in names
        if re.fullmatch(rf"v\d{{8}}({PARTIAL_SUFFIX})?", name)
    ]


def iter_complete_versions(spark: SparkSession, folder: str) -> Iterator[str]:
    """Iterate over the paths of versions that have a success marker, newest first."""
    return (
        path
        for path in list_versions(spark, folder)
        if exists(spark, f"{path}/{SUCCESS_MARKER}")
    )


def expire_versions(
    spark: SparkSession, superseded: Mapping[str, float], grace: timedelta
) -> dict[str, bool]:
    """Expire folders superseded at least ``grace`` ago, and return whether each expired path was deleted.

    Only folders written by this process are deleted. Those from earlier runs are reported and left for the storage
    owner to clean up.
    """
    cutoff = time.time() - grace.total_seconds()
    expired = {}
    for path, replaced_at in superseded.items():
        if replaced_at <= cutoff:
            expired[path] = (
                path in _written_here or path.rpartition("/")[0] in _written_here
            )
            if expired[path]:
                file_system, location = hadoop_path(spark, path)
                if not file_system.delete(location, True) and file_system.exists(
                    location
                ):
                    raise OSError(f"cannot delete {path}")
                _written_here.discard(path)
    return expired
