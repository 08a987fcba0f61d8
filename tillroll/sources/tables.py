"""Versioned Parquet tables that can be overwritten safely, even by a query that reads from them.

Concurrent writers are not supported. Superseded versions are retained because in-flight readers still need them.
``superseded()`` lists their paths for :func:`~tillroll.sources.versions.expire_versions`.
"""

from collections.abc import Callable, Collection
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tillroll.schema import TableSpec
from tillroll.session import configure_listing_parallelism, repartition_small_scan
from tillroll.sources.folders import (
    glob,
    make_empty_file,
    modification_time,
    list_names,
)
from tillroll.sources.periods import PERIOD_COLUMN, laid_out, parse_period
from tillroll.sources.scratch import scratch_folder, scratch_namespace
from tillroll.sources.versions import (
    list_versions,
    iter_complete_versions,
    ensure_initial_version,
    write_version,
)

# Written when a version is published to the catalog. Its modification time is when earlier versions were superseded.
_PUBLISHED_MARKER = "_PUBLISHED"


class Namespace:
    """A catalog namespace. Uses the catalog's default location unless ``location`` is given."""

    def __init__(self, spark: SparkSession, name: str, location: str | None = None):
        configure_listing_parallelism(spark)
        self.spark = spark
        self.name = name
        self._location = location

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> "Namespace":
        """Return a uniquely named namespace in shared scratch storage."""
        return cls(spark, scratch_namespace(label), scratch_folder(spark, label))

    def create(self) -> "Namespace":
        """Create the namespace if it does not exist."""
        statement = "CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(:name)"
        if self._location:
            self.spark.sql(
                f"{statement} LOCATION :location",
                {"name": self.name, "location": self._location},
            )
        else:
            self.spark.sql(statement, {"name": self.name})
        return self

    @cached_property
    def folder(self) -> str:
        """The location URI recorded in the catalog. The namespace must already exist."""
        return self.spark.catalog.getDatabase(self.name).locationUri

    def table_names(self) -> list[str]:
        """Return the unqualified names of the tables in this namespace."""
        tables_df = self.spark.sql(
            "SHOW TABLES IN IDENTIFIER(:name)", {"name": self.name}
        )
        return [
            table.tableName for table in tables_df.collect() if not table.isTemporary
        ]


class Table:
    """A catalog table that is overwritten by writing a new version and atomically switching the table location.

    If the spec has a ``stored_by`` date, every write is sorted and partitioned by period.
    """

    def __init__(self, namespace: Namespace, spec: TableSpec):
        self.spark = namespace.spark
        self.namespace = namespace
        self.spec = spec
        self.name = f"{namespace.name}.{spec.name}"

    @classmethod
    def working_copy(cls, spec: TableSpec, df: DataFrame) -> "Table":
        """Create a table in shared scratch storage and populate it with ``df``."""
        table = cls(Namespace.scratch(df.sparkSession, "work").create(), spec).create()
        table.append(df if spec.stored_by else repartition_small_scan(df))
        return table

    def create(self) -> "Table":
        """Create the table if it is not in the catalog, recovering any data written under a previous catalog."""
        if not self.spark.catalog.tableExists(self.name):
            location = next(
                iter_complete_versions(self.spark, self.folder), None
            ) or ensure_initial_version(self.spark, self.folder)
            storage_clause = (
                "USING parquet OPTIONS (recursiveFileLookup true) LOCATION :location"
            )
            self._run(
                f"CREATE TABLE IDENTIFIER(:name) ({self.spec.ddl}) {storage_clause}",
                location,
            )
        return self

    def read(self) -> DataFrame:
        """Refresh and read the table, so that writes from other sessions are visible."""
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def read_periods(self, periods: Collection[int]) -> DataFrame:
        """Read the given period partitions and any unpartitioned files. All other partitions are pruned."""
        location = self._location()
        names = [
            name
            for name in list_names(self.spark, location)
            if not name.startswith(("_", "."))
        ]
        paths = [
            f"{location}/{name}"
            for name in names
            if parse_period(name) in (None, *periods)
        ]
        return (
            self.spark.read.schema(self.spec.schema).parquet(*paths)
            if paths
            else self.spec.empty(self.spark)
        )

    def append(self, df: DataFrame) -> None:
        """Append rows, matching columns by name, without rewriting existing data."""
        if self.spec.stored_by:
            laid_out(self.spec.conform(df), self.spec).write.parquet(
                self._location(), "append", PERIOD_COLUMN
            )
            self.spark.catalog.refreshTable(self.name)
        else:
            self.spec.conform(df).write.saveAsTable(self.name, "parquet", "append")

    def replace(
        self,
        df: DataFrame,
        partition_fn: Callable[[DataFrame, TableSpec], DataFrame] = laid_out,
    ) -> None:
        """Overwrite the entire table. Readers see the previous version until the new one is complete.

        ``partition_fn`` prepares the rows of a date-partitioned table; see :mod:`~tillroll.sources.periods`.
        """
        if self.spec.stored_by:
            location = write_version(
                partition_fn(self.spec.conform(df), self.spec),
                self.folder,
                PERIOD_COLUMN,
            )
        else:
            location = write_version(self.spec.conform(df), self.folder)
        self._run("ALTER TABLE IDENTIFIER(:name) SET LOCATION :location", location)
        make_empty_file(self.spark, f"{location}/{_PUBLISHED_MARKER}")

    def highest_key(self, lower_bound_hint: int | None = None) -> int:
        """Return the maximum value of the numeric primary key, or 0 if the table is empty.

        If the maximum exceeds ``lower_bound_hint``, Parquet statistics let the scan skip nearly all of a large table.
        """
        key, df = col(self.spec.key), self.read()
        max_key = (
            None
            if lower_bound_hint is None
            else df.filter(key > lower_bound_hint).agg(F.max(key)).first()[0]
        )
        return (
            df.agg(coalesce(F.max(key), lit(0))).first()[0]
            if max_key is None
            else max_key
        )

    def superseded(self) -> dict[str, float]:
        """Map the path of each superseded version to the time it was replaced."""
        published = {
            path.rsplit("/", 2)[1]
            for path in glob(self.spark, self.folder, f"v*/{_PUBLISHED_MARKER}")
        }
        current_version = self._location().rpartition("/")[2]
        superseded_versions = {}
        replaced_at = None
        for path in list_versions(self.spark, self.folder):
            version = path.rpartition("/")[2]
            if (
                replaced_at is not None
                and version < current_version
                and list_names(self.spark, path)
            ):
                superseded_versions[path] = replaced_at
            if version in published:
                replaced_at = modification_time(
                    self.spark, f"{path}/{_PUBLISHED_MARKER}"
                )
        return superseded_versions

    @property
    def folder(self) -> str:
        """The table's root folder, which contains all versions."""
        return f"{self.namespace.folder}/{self.spec.name}"

    def _location(self) -> str:
        metadata_df = self.spark.sql(
            "DESCRIBE TABLE EXTENDED IDENTIFIER(:name)", {"name": self.name}
        )
        return metadata_df.filter("col_name = 'Location'").first().data_type

    def _run(self, statement: str, location: str) -> None:
        self.spark.sql(statement, {"name": self.name, "location": location})
