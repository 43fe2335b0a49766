"""Crash-safe Parquet tables in the Spark catalog.

Appends add files. All other writes put the affected partitions in a new version directory and then
update their catalog locations, so each partition is replaced atomically and running queries can still
read their files. A table supports concurrent readers but only one writer at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from hashlib import sha256
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from skyledger import folders
from skyledger.functions.sql import literal, is_in
from skyledger.schemas import OBSERVATION_SCHEMA, require_columns
from skyledger.scratch import scratch_folder, staged
from skyledger.session import temporary_settings

DEFAULT_NAMESPACE = "weather"
OBSERVATIONS_TABLE = "hourly_observations"

_IDENTITY_PROPERTY = "skyledger.identity"
_APPLIED_VERSION_PROPERTY = "skyledger.edition"

# Only Spark's V2 Parquet reader can push counts down to footers, and only for files read by path.
_AGGREGATE_PUSHDOWN_CONFIG = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


def _column_definition(field: StructField) -> str:
    description = field.metadata.get("comment")
    comment = f" COMMENT {literal(description)}" if description else ""
    return f"`{field.name}` {field.dataType.simpleString()}{comment}"


def _superseded_folders(spark: SparkSession, root: str) -> list[str]:
    """List the partition or unpartitioned-table directories superseded by a later committed version."""
    paths = [
        folders.version_path(root, version)
        for version in (0, *folders.list_committed_versions(spark, root))
    ]
    entries = (
        (name, path) for path in paths for name in folders.suffixes(spark, path, "")
    )
    partitions = [(name, f"{path}/{name}") for name, path in entries if "=" in name]
    if partitions:
        current = set(dict(partitions).values())
        return [folder for _, folder in partitions if folder not in current]
    return [path for path in paths[:-1] if folders.suffixes(spark, path, "part-")]


@dataclass(frozen=True)
class Table:
    """A table with a declared schema, optionally partitioned by a non-null date or bucket number."""

    spark: SparkSession
    name: str
    root: str
    schema: StructType
    partition_by: str | None = None

    def open(self, for_writing: bool = True) -> Table:
        """Create the table if it is not in the catalog, registering any existing data files.

        A writer also recovers a rewrite that was interrupted during the catalog update. A reader
        must not, because that rewrite may still be in progress.
        """
        if not self.spark.catalog.tableExists(self.name):
            self._create()
            self._catch_up()
        elif self._properties().get(_IDENTITY_PROPERTY) != self._identity:
            raise ValueError(
                f"{self.name} already exists, with another folder or schema"
            )
        elif for_writing:
            self._catch_up()
        return self

    @property
    def base_folder(self) -> str:
        """The version 0 directory, which holds rows that have never been rewritten."""
        return folders.version_path(self.root, 0)

    def read(self) -> DataFrame:
        """Read the table with its columns in schema order."""
        return self.spark.table(self.name).select(*self.schema.names)

    def snapshot(self, since: date | None = None) -> DataFrame:
        """Return a snapshot unaffected by later writes, optionally limited to partitions on or after ``since``.

        Spark lists the partition directories eagerly and reuses that file listing.
        """
        locations = [
            folder
            for value, folder in self._locations().items()
            if not since or value >= since.isoformat()
        ]
        if not locations:
            return self.read().filter("false")
        reader = self.spark.read.schema(self.schema).option("basePath", self.root)
        return reader.parquet(*locations).select(*self.schema.names)

    def row_count(self) -> int:
        """Count rows using the Parquet footers of the files in the current ``snapshot``."""
        try:
            with temporary_settings(self.spark, _AGGREGATE_PUSHDOWN_CONFIG):
                return self.snapshot().count()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            # Catalog reads treat a partition whose directory was deleted as empty.
            return self.read().count()

    def partitions_of(self, rows: DataFrame) -> list[date | int]:
        """Collect the distinct partition values in ``rows``, bounded by the number of dates or buckets."""
        return [
            value for (value,) in rows.select(self.partition_by).distinct().collect()
        ]

    def read_partitions(self, partitions: Iterable[date | int]) -> DataFrame:
        """Read the given partitions. Partition pruning avoids listing or scanning the rest."""
        return self.read().filter(is_in(self.partition_by, partitions))

    def append(self, rows: DataFrame, gathered: bool = False) -> None:
        """Append rows without modifying existing files. Raises if the write fails.

        Set ``gathered`` to skip the shuffle when ``rows`` is already distributed by the partition column.
        """
        self._catch_up()
        self._arranged(rows, gathered).select(
            *self.spark.table(self.name).columns
        ).write.insertInto(self.name)
        self.spark.catalog.refreshTable(self.name)

    def replace(self, rows: DataFrame, gathered: bool = False) -> None:
        """Overwrite the partitions present in ``rows``, or the whole table if it is unpartitioned.

        ``rows`` may be derived from this table. See ``append`` for ``gathered``.
        """
        version = self._catch_up() + 1
        writer = self._arranged(rows, gathered).write.options(
            **folders.SUCCESS_MARKER_OPTIONS
        )
        writer.parquet(
            folders.version_path(self.root, version), partitionBy=self.partition_by
        )
        self._switch_to([version])

    def upsert(self, changes: DataFrame, key: Sequence[str]) -> None:
        """Upsert ``changes`` by ``key``. Rewrites the whole table, so it is intended for small tables."""
        with staged(changes) as staged_changes:
            self.replace(
                self.read()
                .join(staged_changes, list(key), "left_anti")
                .unionByName(staged_changes)
            )

    def superseded_folders(self) -> list[str]:
        """List directories superseded by rewrites. A retention job may delete them once older queries finish."""
        return _superseded_folders(self.spark, self.root)

    @property
    def _identity(self) -> str:
        return sha256(
            f"{self.root} {self.schema.simpleString()} {self.partition_by}".encode()
        ).hexdigest()

    def _properties(self) -> dict[str, str]:
        return dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect())

    def _locations(self) -> dict[str | None, str]:
        """Map each partition value to its catalog location. An unpartitioned table uses the key None."""
        state = self.spark._jsparkSession.sessionState()
        catalog = state.catalog()
        name = state.sqlParser().parseTableIdentifier(self.name)
        if not self.partition_by:
            return {
                None: folders.uri_to_path(
                    catalog.getTableMetadata(name).location().toString()
                )
            }
        partitions = catalog.listPartitions(
            name, self.spark._jvm.scala.Option.empty()
        ).toIndexedSeq()
        paths = (
            folders.uri_to_path(partitions.apply(i).location().toString()).rstrip("/")
            for i in range(partitions.size())
        )
        return {folder.rpartition("=")[2]: folder for folder in paths}

    def _catch_up(self) -> int:
        """Apply pending committed versions to the catalog. Return the latest version, committed or not."""
        applied = int(self._properties().get(_APPLIED_VERSION_PROPERTY, 0))
        pending = folders.list_versions_after(self.spark, self.root, applied)
        self._switch_to(
            [
                version
                for version in pending
                if folders.is_version_committed(self.spark, self.root, version)
            ]
        )
        return max(pending, default=applied)

    def _create(self) -> None:
        base_existed = folders.exists(self.spark, self.base_folder)
        folders.make_dirs(self.spark, self.base_folder)
        columns = ", ".join(map(_column_definition, self.schema))
        partitioning = (
            f"PARTITIONED BY ({self.partition_by})" if self.partition_by else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({columns}) USING parquet {partitioning}"
            f" LOCATION {literal(self.base_folder)} TBLPROPERTIES ('{_IDENTITY_PROPERTY}' = '{self._identity}')"
        )
        if base_existed and self.partition_by:
            self._alter("RECOVER PARTITIONS")

    def _arranged(self, rows: DataFrame, gathered: bool) -> DataFrame:
        """Cast to the table schema and, unless ``gathered``, rebalance partitions to avoid small files and skew."""
        require_columns(rows, self.schema.names)
        typed = rows.to(self.schema.toNullable())
        return (
            typed.hint("rebalance", self.partition_by)
            if self.partition_by and not gathered
            else typed
        )

    def _folders_of(self, versions: Iterable[int]) -> list[tuple[str | None, str]]:
        """List the (partition value, directory) pairs in ``versions``, preserving version order."""
        paths = [folders.version_path(self.root, version) for version in versions]
        if not self.partition_by:
            return [(None, path) for path in paths]
        prefix = f"{self.partition_by}="
        return [
            (v, f"{path}/{prefix}{v}")
            for path in paths
            for v in folders.suffixes(self.spark, path, prefix)
        ]

    def _switch_to(self, versions: Sequence[int]) -> None:
        if not versions:
            return
        latest_locations = dict(self._folders_of(versions))
        if self.partition_by:
            self._point_partitions(latest_locations)
        else:
            self._alter(f"SET LOCATION {literal(latest_locations[None])}")
        self._alter(
            f"SET TBLPROPERTIES ('{_APPLIED_VERSION_PROPERTY}' = '{versions[-1]}')"
        )
        self.spark.catalog.refreshTable(self.name)

    def _point_partitions(self, locations: dict[str, str]) -> None:
        existing = {
            partition
            for (partition,) in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        }
        additions = []
        for value, folder in locations.items():
            partition = f"PARTITION ({self.partition_by} = {literal(value)})"
            if f"{self.partition_by}={value}" in existing:
                self._alter(f"{partition} SET LOCATION {literal(folder)}")
            else:
                additions.append(f"{partition} LOCATION {literal(folder)}")
        if additions:
            self._alter(f"ADD {' '.join(additions)}")

    def _alter(self, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.name} {clause}")


@dataclass(frozen=True)
class Warehouse:
    """A catalog namespace and the root directory of its tables. Both are created lazily."""

    spark: SparkSession
    location: str
    namespace: str = DEFAULT_NAMESPACE
    main_table: str = OBSERVATIONS_TABLE

    @classmethod
    def trial(cls, spark: SparkSession) -> Warehouse:
        """Return an empty warehouse in scratch space, for running a job without modifying production tables."""
        return cls(
            spark, scratch_folder(spark, "warehouse"), f"skyledger_trial_{uuid4().hex}"
        )

    def table(
        self,
        name: str,
        schema: StructType,
        partition_by: str | None = None,
        for_writing: bool = True,
    ) -> Table:
        """Open a table, creating it and the namespace if they do not exist. Idempotent."""
        location = folders.qualify_path(self.spark, self.location)
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.namespace}` LOCATION {literal(location)}"
        )
        table = Table(
            self.spark,
            f"`{self.namespace}`.`{name}`",
            f"{location}/{name}",
            schema,
            partition_by,
        )
        return table.open(for_writing)

    def observations(self, name: str | None = None, for_writing: bool = True) -> Table:
        """Open a date-partitioned table of hourly observations, defaulting to the main ingestion table."""
        return self.table(
            name or self.main_table, OBSERVATION_SCHEMA, "date", for_writing
        )

    def superseded_folders(self) -> list[str]:
        """List the superseded directories of every table in the warehouse. See ``Table.superseded_folders``."""
        location = folders.qualify_path(self.spark, self.location)
        roots = (
            f"{location}/{name}" for name in folders.suffixes(self.spark, location, "")
        )
        return [
            folder for root in roots for folder in _superseded_folders(self.spark, root)
        ]

    def publish(self, name: str, rows: DataFrame) -> Table:
        """Create or overwrite a table with ``rows``."""
        table = self.table(name, rows.schema)
        table.replace(rows)
        return table

    def record(self, name: str, rows: DataFrame) -> Table:
        """Append ``rows`` to a log table with the same schema."""
        table = self.table(name, rows.schema)
        table.append(rows)
        return table

    def quarantine(self, name: str, rejected: DataFrame) -> Table:
        """Append rejected rows to ``quarantined_<name>``, rebalancing to avoid a small file per task."""
        return self.record(f"quarantined_{name}", rejected.hint("rebalance"))
