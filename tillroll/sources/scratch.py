"""Working space for intermediate tables, in the shared folder that ``spark.checkpoint.dir`` names."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.folders import hadoop_path

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

_created_folders: list[str] = []
_created_namespaces: list[str] = []
_scope: ContextVar[list[str]] = ContextVar("scope")


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path accessible to all executors, and register it for cleanup."""
    folder = f"{_shared_root(spark).rstrip('/')}/tillroll-{label}-{uuid4().hex}"
    _scope.get(_created_folders).append(folder)
    return folder


def scratch_namespace(label: str) -> str:
    """Return a unique catalog namespace name, and register it for cleanup."""
    name = f"tillroll_{label}_{uuid4().hex}"
    _created_namespaces.append(name)
    return name


def materialise(rows: DataFrame, label: str) -> DataFrame:
    """Write rows to scratch storage and read them back.

    This keeps the result stable even if executors are lost. It also gives Spark accurate size statistics, so a join
    broadcasts the rows only if they are below ``spark.sql.autoBroadcastJoinThreshold`` and shuffles them otherwise.
    """
    return write_and_read(rows, scratch_folder(rows.sparkSession, label))


def write_and_read(rows: DataFrame, folder: str) -> DataFrame:
    """Write rows as Parquet and read them back. The folder must not already exist."""
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def clear_scratch(spark: SparkSession) -> None:
    """Delete this process's scratch folders and namespaces, invalidating any DataFrames that read from them."""
    while _created_namespaces:
        spark.sql(f"DROP NAMESPACE IF EXISTS {_created_namespaces.pop()} CASCADE")
    _delete_folders(spark, _created_folders)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch folders on exit, so they do not accumulate in long-running jobs."""
    scoped_folders: list[str] = []
    token = _scope.set(scoped_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        _delete_folders(spark, scoped_folders)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, where all tasks share the same disk and memory."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def _delete_folders(spark: SparkSession, folders: list[str]) -> None:
    while folders:
        fs, jvm_path = hadoop_path(spark, folders.pop())
        fs.delete(jvm_path, True)


def _shared_root(spark: SparkSession) -> str:
    if (
        root := spark.conf.get(CHECKPOINT_DIR_CONF, None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return root
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-"))
    return spark.sparkContext.getCheckpointDir()
