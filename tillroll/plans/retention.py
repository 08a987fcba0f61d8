"""Data retention: reclaims storage used by table versions that later loads have superseded."""

from datetime import timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import SparkSession

from tillroll.session import run_concurrently
from tillroll.sources.dated_tables import DatePartitionedTable
from tillroll.sources.tables import Table
from tillroll.sources.versions import expire_versions
from tillroll.warehouse.store import Warehouse


class ExpiredFolder(NamedTuple):
    table_name: str
    path: str
    deleted: bool


def expire_superseded_data(
    spark: SparkSession,
    normalised_namespace: str,
    star_namespace: str,
    grace_period: timedelta,
    location: str | None = None,
) -> list[ExpiredFolder]:
    """Find versions superseded at least ``grace_period`` ago, and delete those written by this process.

    Versions from earlier runs are returned with ``deleted`` false: they are unused, and their owner may remove them.
    Current versions and in-progress writes are never returned, regardless of age. An interrupted run is safe to retry.
    """
    tables = (
        Warehouse.named(spark, normalised_namespace, star_namespace, location)
        .create()
        .tables
    )

    def expire_table(name: str) -> list[ExpiredFolder]:
        return [
            ExpiredFolder(name, *result)
            for result in expire_versions(
                spark, tables[name].superseded(), grace_period
            ).items()
        ]

    return [
        folder
        for folders in run_concurrently(
            spark, (partial(expire_table, name) for name in tables)
        )
        for folder in folders
    ]


def count_superseded_rows(table: Table | DatePartitionedTable) -> int:
    """Count the rows still stored in a table's superseded versions."""
    folders = table.superseded()
    reader = table.spark.read.schema(table.spec.schema)
    return reader.parquet(*folders, recursiveFileLookup=True).count() if folders else 0
