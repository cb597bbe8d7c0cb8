"""The curated fact table: DDL, storage layout and append logic."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitlake import tracing
from remitlake.functions import utc
from remitlake.operators.keys import highest_key
from remitlake.operators.ordered import find_hot_keys
from remitlake.session import run_concurrently, get_shuffle_partitions
from remitlake.sources import catalog
from remitlake.sources.tables import BASED_ON, CARRIED_OVER, Table

REQUIRED_COLUMNS = (
    "transaction_sk",
    "customer_sk",
    "date_sk",
    "tax_period_sk",
    "transaction_id",
    "amount_eur",
    "amount_brl",
    "fx_rate",
)
LOAD_TIME_COLUMNS = ("ingestion_timestamp", "last_updated_timestamp")
CLUSTERING_COLUMNS = ("customer_sk", "transaction_sk")

# Table comment and properties shown in the catalog.
DESCRIPTION = "Cross-border transfers, one immutable row for each that was loaded"
LABELS = {"domain": "finance", "sla": "high", "pii": "false"}

# History uses stronger compression than appends. Streams also use the codec in the file name to tell them apart.
_HISTORY_CODEC = "zstd"
APPEND_CODEC = "snappy"


class FactTable(Table):
    """Fact table partitioned by business day and sorted by customer, enabling data skipping on both.

    ``date_sk`` may differ from the date of ``ingestion_timestamp``, so an index in ``_days`` maps each
    partition to its ingestion dates. Add rows only through this class, which maintains the index.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, "transaction_fact", partition_by=["date_sk"])

    def read_days(self, start_date: date, end_date: date = date.max) -> DataFrame:
        """Read rows by inclusive ``ingestion_timestamp`` date range, without listing files in other partitions."""
        in_range = utc.in_date_range("ingestion_timestamp", start_date, end_date)
        if not self.is_laid_out():
            return self.read().filter(in_range)
        day_range = range(utc.epoch_day(start_date), utc.epoch_day(end_date) + 1)
        index = self._day_index(self.location())
        partition_keys = self.folders.numbers(self.location(), "date_sk")
        keys = [
            key
            for key in partition_keys
            if key not in index or any(day in day_range for day in index[key])
        ]
        df = self._scan(*[f"date_sk={key}" for key in keys]) if keys else self.empty()
        df = df.filter(F.col("date_sk").isin(keys) & in_range).select(self.schema.names)
        if base := self.notes().get(BASED_ON):
            df = df.unionByName(
                FactTable(self.spark, base[0])
                .read_days(start_date, end_date)
                .filter(base[1])
            )
        return df

    def highest_key(self) -> int:
        """Return the highest ``transaction_sk`` ever assigned. No scan is needed once the table is partitioned."""
        max_reserved_key = self.highest_reserved_key()
        if max_reserved_key and self.is_laid_out():
            return max_reserved_key
        return max(highest_key(self.read(), "transaction_sk"), max_reserved_key)

    def continue_from(self, source: str) -> None:
        """Reserve all keys used here or in ``source``. A missing table starts as a shallow clone of the source."""
        source_table = FactTable(self.spark, source)
        max_key = source_table.highest_key()
        self.reserve_keys(max_key)
        if not self.exists():
            self._start_empty(
                {
                    BASED_ON: [
                        source_table.folders.absolute(source),
                        f"transaction_sk <= {max_key}",
                    ]
                }
            )
        elif self.root != source_table.root:
            self.reserve_keys(self.highest_key())

    def create_if_missing(self) -> str:
        """Ensure the table exists and is partitioned, register it in the catalog, and return its qualified name."""
        self._lay_out()
        return self.declare()

    def declare(self) -> str:
        """Register the table in the catalog, as a union view if it is based on another lake's table."""
        if not (base := self.notes().get(BASED_ON)):
            return super().declare()
        name = catalog.get_qualified_name(self.spark, self.lake, self.name)
        base_relation = f"{FactTable(self.spark, base[0]).declare()} WHERE {base[1]}"
        catalog.create_union_view(
            self.spark,
            name,
            self.schema.names,
            self._declare_files(f"{name}_added"),
            base_relation,
        )
        return name

    def insert(self, df: DataFrame) -> None:
        """Append ``df``, matching columns by name. ``df`` is evaluated more than once.

        A null in a required column fails the whole insert. Missing timestamp columns default to the load time
        and other missing columns to null. For idempotent reruns, callers must exclude rows already loaded.
        """
        self._lay_out()
        defaults = dict.fromkeys(LOAD_TIME_COLUMNS, datetime.now(UTC))
        missing_fields = [
            field for field in self.schema if field.name not in df.columns
        ]
        default_columns = {
            field.name: F.lit(defaults.get(field.name)).cast(field.dataType)
            for field in missing_fields
        }
        df = df.withColumns(default_columns).to(self.schema)
        tracing.record_write(self.name, df)
        self._add(df, self.location(), APPEND_CODEC)
        self._changed()

    def take_over(self, df: DataFrame) -> None:
        """Write ``df`` as is to a new version, deferring the partitioning shuffle until the first insert."""

        def write(staging_folder: str) -> None:
            df.write.parquet(staging_folder)
            self.folders.write_note(f"{staging_folder}/_notes", {CARRIED_OVER: True})

        tracing.record_write(self.name, df)
        self.publish(write, self.version_folder(self.next_version()))
        self._changed()

    def _lay_out(self) -> None:
        if not self.exists():
            self._start_empty({})
        elif not self.is_laid_out():
            super().take_over(self.read())

    def _start_empty(self, metadata: dict) -> None:
        self.publish(
            lambda folder: self.folders.write_note(f"{folder}/_notes", metadata),
            self.version_folder(0),
        )

    def _ddl(self) -> str:
        columns = ", ".join(
            f"{field.name} {field.dataType.simpleString()}"
            + " NOT NULL" * (field.name in REQUIRED_COLUMNS)
            + " DEFAULT current_timestamp()" * (field.name in LOAD_TIME_COLUMNS)
            for field in self.schema
        )
        properties = ", ".join(f"'{key}' = '{value}'" for key, value in LABELS.items())
        return f"({columns}) USING parquet COMMENT '{DESCRIPTION}' TBLPROPERTIES ({properties})"

    def _write(self, df: DataFrame, folder: str) -> None:
        self._add(df, folder.rstrip("/"), _HISTORY_CODEC)

    def _add(self, df: DataFrame, folder: str, codec: str) -> None:
        """Append to a version. Keys and days are recorded first, so a failure can only leave extra entries."""
        day = utc.time_bucket("ingestion_timestamp", utc.DAY_SECONDS)
        keyed_df = df.dropna(subset=["date_sk", "transaction_sk"])
        stats_df = keyed_df.groupBy("date_sk").agg(
            F.collect_set(day), F.max("transaction_sk")
        )
        partition_stats, sorted_df = run_concurrently(
            self.spark, stats_df.collect, lambda: _repartition_and_sort(df)
        )
        self.reserve_keys(max([0, *(max_key for *_, max_key in partition_stats)]))
        index = self._day_index(folder)
        updated_index = index | {
            key: sorted({*days, *index.get(key, [])})
            for key, days, _ in partition_stats
        }
        if updated_index != index:
            self.folders.write_note(
                self._index_file(folder, later=1), list(updated_index.items())
            )
        sorted_df.write.parquet(
            folder, mode="append", partitionBy=self.partition_by, compression=codec
        )

    def _day_index(self, folder: str) -> dict[int, list[int]]:
        return dict(self.folders.read_note(self._index_file(folder)) or [])

    def _index_file(self, folder: str, later: int = 0) -> str:
        latest_version = max(
            self.folders.numbers(f"{folder}/_days", "edition"), default=0
        )
        return f"{folder}/_days/edition={latest_version + later}"


def _repartition_and_sort(df: DataFrame) -> DataFrame:
    # Spark does not enforce NOT NULL on Parquet tables.
    validated_df = df.withColumns(
        {
            name: F.coalesce(name, F.raise_error(f"{name} must not be null"))
            for name in REQUIRED_COLUMNS
        }
    )
    # Each day is written by a single task, except skewed days, which are split by customer range.
    hot_keys = find_hot_keys(df, ["date_sk"], CLUSTERING_COLUMNS)
    split_df = (
        hot_keys.cut(validated_df)
        if hot_keys
        else validated_df.withColumn("_piece", F.lit(0))
    )
    return (
        split_df.repartition(
            get_shuffle_partitions(df.sparkSession), "date_sk", "_piece"
        )
        .drop("_piece")
        .sortWithinPartitions("date_sk", *CLUSTERING_COLUMNS)
    )
