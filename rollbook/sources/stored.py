"""Versioned merge-on-read tables on plain Parquet.

Each merge adds a ``changes/version=<n>`` directory containing only the changed rows, so its cost is
independent of table size. A version is committed once Spark writes its ``_SUCCESS`` marker: a partial
write is invisible to readers and is replaced by the next write. Concurrent writers are not supported.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.rows import aggregate, create_literal_df, select_columns
from rollbook.sources import files

# Tombstone column: a change row with this set to true deletes its key from the table.
DELETED = "deleted"

_CHANGES, _SNAPSHOTS = "changes", "snapshots"
_VERSION_PREFIX = "version="


@dataclass(frozen=True)
class StoredTable:
    """A versioned Parquet table stored as snapshots and change sets under one directory.

    Attributes:
        schema: The table schema as a DDL string. Extra columns written stay in the files as an audit trail.
        key: The primary key columns. Without a key, the table is append-only.
        partitions: Low-cardinality partition columns. They must be part of the key if there is one.
        max_change_sets: The number of writes after which the table is compacted into a snapshot to keep
            reads cheap. Versions older than a snapshot may be archived once a newer version follows it.
    """

    spark: SparkSession
    folder: str
    schema: str
    key: Sequence[str] = ()
    partitions: Sequence[str] = ()
    max_change_sets: int = 50

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._latest_version() >= 0

    def read(
        self, before: int | None = None, within: Column | str = "true"
    ) -> DataFrame:
        """Read the current table, or the table as it was before version ``before`` was written.

        Args:
            within: A partition filter, such as one from ``build_partition_filter``. Other partitions are pruned.
        """
        empty_df = create_literal_df(self.spark, [], self.schema)
        snapshot_version = next(self._finished(_SNAPSHOTS, before), -1)
        change_versions = sorted(
            takewhile(
                lambda version: version > snapshot_version,
                self._finished(_CHANGES, before),
            )
        )
        if snapshot_version < 0 and not change_versions:
            return empty_df
        df = (
            self._scan(_SNAPSHOTS, [snapshot_version])
            if snapshot_version >= 0
            else self._scan(_CHANGES, [change_versions.pop(0)])
        )
        df = df.filter(within)
        if change_versions:
            df = self._apply(df, self._scan(_CHANGES, change_versions).filter(within))
        return select_columns(df.filter(f"{DELETED} IS NOT TRUE"), *empty_df.columns)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table by writing ``rows`` as a new snapshot."""
        self._write(rows, _SNAPSHOTS, self._latest_version() + 1)

    def merge(self, changes: DataFrame, version: int | None = None) -> DataFrame:
        """Upsert or delete rows and return the changes as written. Expects at most one row per key.

        Args:
            version: The version to write. Streams pass their batch ID so that replays are idempotent.
        """
        latest_version = self._latest_version()
        if version is None:
            version = latest_version + 1
        if version < latest_version:
            raise ValueError(
                f"{self.folder} is at version {latest_version}, so version {version} can no longer be written"
            )
        self._write(changes, _CHANGES, version)
        if self._needs_snapshot(version):
            self._write(self.read(), _SNAPSHOTS, version)
        return (
            self.spark.read.schema(changes.schema)
            .parquet(self._path(_CHANGES, version))
            .select(changes.columns)
        )

    def _needs_snapshot(self, version: int) -> bool:
        return version - next(self._finished(_SNAPSHOTS), -1) >= self.max_change_sets

    def _apply(self, base: DataFrame, changes: DataFrame) -> DataFrame:
        """Apply change sets to the base. Only the changes are aggregated; the much larger base is just anti-joined."""
        if not self.key:
            return base.unionByName(changes)
        value_struct = F.struct(
            *(name for name in changes.columns if name not in self.key)
        )
        latest_changes = aggregate(
            changes, self.key, latest=F.max_by(value_struct, "version")
        ).select(*self.key, "latest.*")
        return base.join(changes, list(self.key), "left_anti").unionByName(
            latest_changes
        )

    def _finished(self, kind: str, before: int | None = None) -> Iterator[int]:
        """Yield committed snapshot or change set versions, newest first."""
        names = files.list_names(self.spark, files.join(self.folder, kind))
        versions = [
            int(name.removeprefix(_VERSION_PREFIX))
            for name in names
            if name.startswith(_VERSION_PREFIX)
        ]
        for version in sorted(versions, reverse=True):
            success_marker = files.join(self._path(kind, version), "_SUCCESS")
            if (before is None or version < before) and files.exists(
                self.spark, success_marker
            ):
                yield version

    def _latest_version(self) -> int:
        return max(next(self._finished(kind), -1) for kind in (_SNAPSHOTS, _CHANGES))

    def _path(self, kind: str, version: int) -> str:
        return files.join(self.folder, kind, f"{_VERSION_PREFIX}{version}")

    def _scan(self, kind: str, versions: Sequence[int]) -> DataFrame:
        reader = self.spark.read.schema(
            f"{self.schema}, {DELETED} boolean, version bigint"
        )
        paths = [self._path(kind, version) for version in versions]
        return reader.option("basePath", files.join(self.folder, kind)).parquet(*paths)

    def _write(self, rows: DataFrame, kind: str, version: int) -> None:
        output_df = (
            rows.hint("rebalance", *self.partitions) if self.partitions else rows
        )
        writer = output_df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer = writer.option("partitionOverwriteMode", "static").partitionBy(
            *self.partitions
        )
        writer.parquet(self._path(kind, version), mode="overwrite")


def build_partition_filter(rows: DataFrame, partition_cols: Sequence[str]) -> Column:
    """Build a filter matching the partitions present in ``rows``, which should already be materialized."""
    partition_key = F.concat_ws("/", *partition_cols)
    return partition_key.isin(
        [value for (value,) in rows.select(partition_key).distinct().collect()]
    )
