"""Versioned Parquet tables with atomic writes.

A lake is a directory of tables. Each is either delivered externally as ``<name>.parquet`` or
maintained by jobs as ``<name>/version=<n>``, where the highest version is current. Writes go to a
hidden staging directory that is then renamed, so readers never see partial writes and a job can read
the table it overwrites. Versions are never deleted; :meth:`Table.superseded` lists paths safe to expire.

Each table supports one writer at a time. To migrate to a table format with MERGE, replace this module.
"""

import math
from collections.abc import Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from remitlake import schemas, tracing
from remitlake.functions.measures import is_true
from remitlake.operators.pick import last_per_key
from remitlake.session import new_scratch_path, apply_default_settings
from remitlake.sources import catalog
from remitlake.sources.removal import DeletionManager
from remitlake.sources.versions import VersionStore

# The legacy INT96 encoding has no statistics, so timestamp filters could not skip row groups.
_WRITE_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

# By default Spark lists files with one task per partition directory; one per core is enough.
_LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# Minimum file split size per task. Tasks always read whole row groups.
_MIN_SPLIT_BYTES = 4 * 2**20

# Version metadata keys. A CARRIED_OVER version adds no new rows, so streams can skip its initial files.
# BASED_ON holds ``[lake, condition]``: the version also includes matching rows from that lake's table.
CARRIED_OVER = "carried_over"
BASED_ON = "based_on"


class Table(VersionStore):
    """A versioned table written by full overwrite."""

    _BASE_FOLDER = ""

    def __init__(
        self,
        spark: SparkSession,
        lake_path: str,
        name: str,
        schema: StructType | None = None,
        partition_by: Sequence[str] = (),
    ):
        super().__init__(spark, lake_path, name)
        self.schema = schema or schemas.TABLES.get(name)
        self.partition_by = list(partition_by)
        apply_default_settings(spark, _WRITE_SETTINGS)

    def location(self) -> str:
        """Return the current data path, or the first version's path if the table does not exist yet."""
        versions = self.versions()
        external_path = f"{self.root}.parquet"
        if not versions and self.folders.exists(external_path):
            return external_path
        return self.version_folder(max(versions, default=0))

    def exists(self) -> bool:
        return self.folders.exists(self.location())

    def superseded(self) -> list[str]:
        """List superseded data paths, which no new reader will open."""
        current_path = self.location()
        paths = [f"{self.root}.parquet", *map(self.version_folder, self.versions())]
        paths += self.removals().superseded()
        return [
            path for path in paths if path != current_path and self.folders.exists(path)
        ]

    def stray_files(self) -> list[str]:
        """List orphan data files: superseded files and staging files left by killed jobs."""
        search_paths = filter(
            self.folders.exists,
            [*self.superseded(), self.drafts, self.removals().drafts],
        )
        return [
            path
            for search_path in search_paths
            for path in self.folders.parquet_paths(search_path)
        ]

    def is_laid_out(self, location: str | None = None) -> bool:
        """Check whether a version (default: current) has a subdirectory layout that supports appends."""
        location = location or self.location()
        if location.endswith(".parquet") or not self.folders.exists(location):
            return False
        return not any(
            name.endswith(".parquet") for name in self.folders.names(location)
        )

    def notes(self, location: str | None = None) -> dict[str, Any]:
        """Return the metadata stored with a version (default: current)."""
        location = location or self.location()
        return (
            {}
            if location.endswith(".parquet")
            else self.folders.read_note(f"{location}/_notes") or {}
        )

    def read(self) -> DataFrame:
        rows = self._scan()
        rows = rows.select(self.schema.names) if self.schema else rows
        if base := self.notes().get(BASED_ON):
            rows = rows.unionByName(
                read_table(self.spark, base[0], self.name).filter(base[1])
            )
        return rows

    def empty(self) -> DataFrame:
        """Return an empty DataFrame with the table's declared schema."""
        null_columns = [
            F.lit(None).cast(field.dataType).alias(field.name) for field in self.schema
        ]
        return self.spark.range(0).select(null_columns).limit(0)

    def read_or_empty(self) -> DataFrame:
        return self.read() if self.exists() else self.empty()

    def replace(
        self, rows: DataFrame, version: int | None = None, **notes: Any
    ) -> None:
        """Overwrite the table with ``rows``, storing the JSON-serializable ``notes`` as version metadata.

        Writing the same ``version`` again is a no-op.
        """
        next_version = self.next_version()
        if version is None or version >= next_version:
            self._commit(
                rows,
                self.version_folder(version or next_version),
                self._BASE_FOLDER,
                notes,
            )

    def take_over(self, rows: DataFrame) -> None:
        """Like :meth:`replace`, but mark the version as carried over; ``rows`` must contain no new rows."""
        self.replace(rows, **{CARRIED_OVER: True})

    def removals(self) -> DeletionManager:
        return DeletionManager(self.spark, self.root, "_removals")

    def remove(self, criteria: Column | DataFrame, source: str) -> None:
        """Delete rows matching ``criteria``, either a predicate or a DataFrame of join keys.

        An existing table is unchanged if no rows match. With an appendable layout, only affected files
        are rewritten. A table that does not exist yet is initialized from ``source``.
        """

        def filter_rows(rows: DataFrame, matching: bool) -> DataFrame:
            if isinstance(criteria, Column):
                return rows.filter(criteria if matching else ~is_true(criteria))
            join_type = "left_semi" if matching else "left_anti"
            return rows.join(criteria, criteria.columns, join_type).select(rows.columns)

        self.removals().finish()
        if self.exists() and self.is_laid_out() and BASED_ON not in self.notes():
            rows_with_path = self._files().withColumn(
                "_file", F.col("_metadata.file_path")
            )
            if affected_files := [
                uri
                for (uri,) in filter_rows(rows_with_path, True)
                .select("_file")
                .distinct()
                .collect()
            ]:
                self.removals().rewrite(
                    affected_files, partial(filter_rows, matching=False)
                )
                tracing.record_write(self.name, filter_rows(self.read(), False))
                self._changed()
        elif not self.exists() or not filter_rows(self.read(), True).isEmpty():
            self.take_over(filter_rows(read_target_or_source(self, source), False))

    def declare(self) -> str:
        """Register the table in the session catalog and return its name. Later writes refresh the entry."""
        return self._declare_files(
            catalog.get_qualified_name(self.spark, self.lake, self.name)
        )

    def _declare_files(self, qualified_name: str) -> str:
        partition_by = self.partition_by if self.is_laid_out() else []
        catalog.register_external_table(
            self.spark,
            qualified_name,
            self.folders.absolute(self.location()),
            self._ddl(),
            *partition_by,
        )
        return qualified_name

    def _ddl(self) -> str:
        return f"({self.schema.toDDL()}) USING parquet"

    def _changed(self) -> None:
        """Refresh the table's catalog entry, if it has one."""
        qualified_name = catalog.get_qualified_name(self.spark, self.lake, self.name)
        if self.name in schemas.TABLES and self.spark.catalog.tableExists(
            qualified_name
        ):
            self.declare()

    def reserve_keys(self, max_key: int) -> None:
        """Reserve surrogate keys up to ``max_key`` so they are not reused, even after rows are deleted."""
        self.folders.create(f"{self.root}/_keys/reserved={max_key}")

    def highest_reserved_key(self) -> int:
        return max(self.folders.numbers(f"{self.root}/_keys", "reserved"), default=0)

    def spread(self, rows: DataFrame) -> DataFrame:
        """Repartition ``rows`` across all cores if the table scan would leave most of them idle.

        The shuffle is only worthwhile before expensive per-row work, such as parsing or regex matching.
        """
        cores = self.spark.sparkContext.defaultParallelism
        scan_tasks = 0
        for file_size, row_groups in self.folders.parquet_files(self.location()):
            scan_tasks += min(row_groups, math.ceil(file_size / _MIN_SPLIT_BYTES))
            if 2 * scan_tasks >= cores:
                return rows
        return rows.repartition(cores)

    def _files(self, *subdirs: str) -> DataFrame:
        apply_default_settings(
            self.spark,
            {_LISTING_TASKS_SETTING: str(self.spark.sparkContext.defaultParallelism)},
        )
        reader = self.spark.read
        location = self.location()
        reader = reader.schema(self.schema) if self.schema else reader
        if subdirs and self.partition_by:
            reader = reader.option("basePath", location)
        return reader.parquet(*[f"{location}/{subdir}" for subdir in subdirs or [""]])

    def _scan(self, *subdirs: str) -> DataFrame:
        return tracing.read(self.name, self._files(*subdirs))

    def _commit(
        self, rows: DataFrame, path: str, subdir: str = "", notes: Mapping | None = None
    ) -> None:
        def write_to_staging(staging_dir: str) -> None:
            self._write(rows, f"{staging_dir}/{subdir}")
            if notes:
                self.folders.write_note(f"{staging_dir}/_notes", notes)

        tracing.record_write(self.name, rows)
        self.publish(write_to_staging, path)
        self.schema = self.schema or rows.schema
        self._changed()

    def _write(self, rows: DataFrame, path: str) -> None:
        rows.write.parquet(path, partitionBy=self.partition_by or None)


class BatchTable(Table):
    """A table with idempotent appends keyed by batch ID. Writing the same batch again is a no-op."""

    # Batch ID of a version's initial rows, which precede all appended batches.
    BASE = -1
    _BASE_FOLDER = f"batch={BASE}"

    def batches(self) -> list[int]:
        return self.folders.numbers(self.location(), "batch")

    def read(self) -> DataFrame:
        return self.read_batches().drop("batch")

    def read_batches(self) -> DataFrame:
        """Read all rows with their ``batch`` ID. The result is empty if nothing has been written yet."""
        rows = self.empty() if self.schema and not self.exists() else self._scan()
        return (
            rows
            if "batch" in rows.columns
            else rows.withColumn("batch", F.lit(self.BASE))
        )

    def read_batch(self, *batch_ids: int) -> DataFrame:
        return self._scan(*[f"batch={batch_id}" for batch_id in batch_ids])

    def next_batch(self) -> int:
        """Return the last written batch ID plus one, even if that batch was compacted into a new version."""
        for version in reversed(self.versions()):
            last_batch_id = max(
                self.folders.numbers(self.version_folder(version), "batch"),
                default=self.BASE,
            )
            if last_batch_id > self.BASE:
                return last_batch_id + 1
        return 0

    def batch_folder(self, batch_id: int) -> str:
        return f"{self.location()}/batch={batch_id}"

    def append(self, rows: DataFrame, batch_id: int, **notes: Any) -> None:
        """Append ``rows`` as the given batch, first migrating an externally delivered table to a version."""
        if not self.versions() and self.exists():
            self.take_over(self.read())
        batch_dir = self.batch_folder(batch_id)
        # Skip the directory listing in the common case where this batch directly follows the last one.
        is_sequential = (
            self.folders.exists(self.batch_folder(batch_id - 1)) and batch_id > 0
        )
        if not self.folders.exists(batch_dir) and (
            is_sequential or batch_id >= self.next_batch()
        ):
            self._commit(rows, batch_dir, notes=notes)


class UpsertTable(BatchTable):
    """A merge-on-read table that returns the row from the latest batch for each key.

    An upsert writes only the changed rows. Batches are periodically compacted into a new version
    to limit read amplification.
    """

    FOLD_AFTER = 50

    def __init__(
        self,
        spark: SparkSession,
        lake_path: str,
        name: str,
        schema: StructType,
        key: Sequence[str],
    ):
        super().__init__(spark, lake_path, name, schema)
        self.key = list(key)

    def read(self) -> DataFrame:
        rows = self.read_batches()
        if len(self.batches()) > 1:
            rows = last_per_key(rows, self.key, ["batch"])
        return rows.drop("batch")

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        if len(self.batches()) >= self.FOLD_AFTER:
            self.replace(self.read())
        self.append(rows, batch_id)


def read_table(
    spark: SparkSession, lake_path: str, name: str, *, spread: bool = False
) -> DataFrame:
    """Read the current version of a table; see :meth:`Table.spread` for ``spread``."""
    table = Table(spark, lake_path, name)
    return table.spread(table.read()) if spread else table.read()


def resolve_target_folder(spark: SparkSession, target: str | None) -> str:
    """Return a job's output directory, or a new scratch directory for a trial run if ``target`` is None."""
    return new_scratch_path(spark) if target is None else str(target).rstrip("/")


def read_target_or_source(table: Table, source: str) -> DataFrame:
    """Read ``table`` if it exists, otherwise the table of the same name in ``source``."""
    return (
        table.read() if table.exists() else read_table(table.spark, source, table.name)
    )


def register_views(spark: SparkSession, lake_path: str) -> list[str]:
    """Register a temporary view for each declared table present in the lake and return their names."""
    tables = [Table(spark, lake_path, name) for name in schemas.TABLES]
    existing_tables = [table for table in tables if table.exists()]
    for table in existing_tables:
        table.read().createOrReplaceTempView(table.name)
    return [table.name for table in existing_tables]
