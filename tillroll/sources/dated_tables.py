"""Keyed, date-partitioned tables whose merge cost scales with the affected partitions rather than the full history."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.joins import can_broadcast, join_null_safe
from tillroll.schema import TableSpec
from tillroll.session import configure_listing_parallelism
from tillroll.sources import periods
from tillroll.sources.folders import escape_glob, glob, modification_time
from tillroll.sources.scratch import materialise
from tillroll.sources.tables import Namespace
from tillroll.sources.versions import (
    PARTIAL_SUFFIX,
    SUCCESS_MARKER,
    list_versions,
    write_version,
)

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


class DatePartitionedTable:
    """A path-based table whose key includes the partition date in ``spec.stored_by``.

    A merge writes the affected partitions as a partial version, and each partition is read from the latest version
    that contains it. Merges are therefore atomic across partitions, and data files are immutable.
    """

    def __init__(self, spark: SparkSession, folder: str, spec: TableSpec):
        configure_listing_parallelism(spark)
        self.spark = spark
        self.folder = folder
        self.spec = spec

    def read(self) -> DataFrame:
        """Read the current snapshot."""
        return self._read(self._replay()[0].values())

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table."""
        self._write(periods.laid_out(self.spec.conform(df), self.spec))

    def merge(
        self,
        batch_df: DataFrame,
        keys: Sequence[str],
        merge_fn: MergeFunction | None = None,
    ) -> DataFrame:
        """Upsert a batch with one row per key and return the materialised batch.

        Only the affected partitions are read and rewritten. Rows with matching keys are replaced by the batch, or by
        ``merge_fn(matched_df, batch_df)`` if given. If the batch can be broadcast, unmatched rows are not shuffled.
        """
        batch_df = materialise(self.spec.conform(batch_df), "batch")
        if not (batch_periods := periods.affected_periods(batch_df, self.spec)):
            return batch_df
        snapshot, _ = self._replay()
        target_df = self._read(
            path for period, path in snapshot.items() if period in batch_periods
        )
        split_months = {
            periods.month_of(period)
            for period in snapshot
            if period != periods.month_of(period)
        }
        split_months |= periods.find_oversized_months(
            target_df.union(batch_df), self.spec
        )

        use_broadcast = can_broadcast(batch_df)
        sort_cols = periods.storage_order(self.spec)
        batch_keys = batch_df.select(*keys).hint(
            "broadcast" if use_broadcast else "merge"
        )
        matched_df, unmatched_df = (
            join_null_safe(target_df, batch_keys, keys, how)
            for how in ("left_semi", "left_anti")
        )
        upsert_df = (
            self.spec.conform(merge_fn(matched_df, batch_df)) if merge_fn else batch_df
        )
        unmatched_df, upsert_df = (
            periods.with_period(df, self.spec, split_months)
            for df in (unmatched_df, upsert_df)
        )
        if use_broadcast:
            self._write(
                unmatched_df.union(
                    upsert_df.repartition(periods.PERIOD_COLUMN)
                ).sortWithinPartitions(*sort_cols),
                PARTIAL_SUFFIX,
            )
        else:
            self._write(
                unmatched_df.union(upsert_df).orderBy(*sort_cols), PARTIAL_SUFFIX
            )
        return batch_df

    def superseded(self) -> dict[str, float]:
        """Map the path of each superseded partition or version to the time it was replaced."""
        _, replaced_by = self._replay()
        commit_times = {
            version: modification_time(self.spark, f"{version}/{SUCCESS_MARKER}")
            for version in {*replaced_by.values()}
        }
        return {
            path: commit_times[version]
            for path, version in replaced_by.items()
            if path.rpartition("/")[0] not in replaced_by
        }

    def _write(self, df: DataFrame, suffix: str = "") -> None:
        write_version(df, self.folder, periods.PERIOD_COLUMN, suffix)

    def _read(self, folders: Iterable[str]) -> DataFrame:
        paths = list(folders)
        return (
            self.spark.read.schema(self.spec.schema).parquet(*paths)
            if paths
            else self.spec.empty(self.spark)
        )

    def _replay(self) -> tuple[dict[int, str], dict[str, str]]:
        """Replay the version history to get each partition's current path and the version replacing each old path."""
        version_entries = defaultdict(list)
        for path in glob(self.spark, self.folder, "v*/*"):
            _, version, name = path.rsplit("/", 2)
            version_entries[f"{self.folder}/{version}"].append(name)

        snapshot, replaced_by, live_versions, base_version = {}, {}, set(), None
        for version in reversed(list_versions(self.spark, self.folder)):
            if SUCCESS_MARKER in version_entries[version]:
                written = {
                    periods.parse_period(name): f"{version}/{name}"
                    for name in version_entries[version]
                }
                del written[None]
                # When a month is split, its daily partitions supersede the monthly one.
                overwritten = (
                    {*written, *map(periods.month_of, written)}
                    if version.endswith(PARTIAL_SUFFIX)
                    else {*snapshot}
                )
                replaced_by |= {
                    snapshot.pop(period): version
                    for period in overwritten & {*snapshot}
                }
                snapshot |= written
                base_version = (
                    base_version if version.endswith(PARTIAL_SUFFIX) else version
                )
                unreferenced = live_versions - {
                    base_version,
                    *(path.rpartition("/")[0] for path in snapshot.values()),
                }
                replaced_by |= dict.fromkeys(unreferenced, version)
                live_versions -= unreferenced
            live_versions.add(version)
        return snapshot, replaced_by


class CataloguedDatedTable(DatePartitionedTable):
    """A date-partitioned table registered in the catalog.

    A catalog table has a single location, so this registers a view over the current partitions and updates it after
    each write.
    """

    def __init__(self, namespace: Namespace, spec: TableSpec):
        self.spark = namespace.spark
        self.namespace = namespace
        self.spec = spec
        self.name = f"{namespace.name}.{spec.name}"

    @property
    def folder(self) -> str:
        return f"{self.namespace.folder}/{self.spec.name}"

    def create(self) -> "CataloguedDatedTable":
        """Register the table if it is not in the catalog, recovering any data written under a previous catalog."""
        if not self.spark.catalog.tableExists(self.name):
            self._publish()
        return self

    def superseded(self) -> dict[str, float]:
        # A job may have stopped before updating the view, and paths the view still reads must not count as superseded.
        self._publish()
        return super().superseded()

    def _write(self, df: DataFrame, suffix: str = "") -> None:
        super()._write(df, suffix)
        self._publish()

    def _publish(self) -> None:
        if relative_paths := [
            path.removeprefix(f"{self.folder}/") for path in self._replay()[0].values()
        ]:
            pattern = (
                f"{escape_glob(self.folder)}/{{{','.join(relative_paths)}}}".replace(
                    "`", "``"
                )
            )
            query = f"SELECT {', '.join(f'`{name}`' for name in self.spec.columns)} FROM parquet.`{pattern}`"
        else:
            null_cols = (
                f"CAST(NULL AS {dtype.simpleString()}) AS `{name}`"
                for name, dtype in self.spec.columns.items()
            )
            query = f"SELECT {', '.join(null_cols)} WHERE false"
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name} AS {query}")
