"""Streaming sources, trigger configuration and micro-batch execution."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter
from pyspark.sql.types import StructType

from remitlake import schemas, tracing
from remitlake.folders import HadoopFileSystem
from remitlake.operators.joins import union_all
from remitlake.session import cached, overriding, apply_default_settings
from remitlake.sources.fact_table import APPEND_CODEC
from remitlake.sources.tables import BASED_ON, CARRIED_OVER, Table
from remitlake.sources.versions import literal_path

# Externally delivered tables that jobs append to, with globs matching the appended files in a version.
_APPENDED_FILE_GLOBS = {
    "kyc_profiles": "batch=[0-9]*",
    "transaction_fact": f"date_sk=*/*.{APPEND_CODEC}.parquet",
}

_MESSAGES_PER_CORE = 250_000

# Streams that accept arbitrarily late data retain state indefinitely, so it must be stored off-heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Stateful streams disable adaptive execution, but joins within a micro-batch need it to handle
# skewed keys. Batches are cached too briefly to benefit from compression.
_BATCH_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Triggers a micro-batch at the ``every`` interval (e.g. "5 minutes"), or uses ``availableNow`` if unset.

    Each batch is limited to ``files_per_batch`` files if set, otherwise to ``bytes_per_core`` per
    cluster core, so cache size and recovery time do not grow with the backlog.
    """

    every: str | None = None
    files_per_batch: int | None = None
    bytes_per_core: int | None = 128 * 2**20

    def reader(self, spark: SparkSession, schema: StructType) -> DataStreamReader:
        reader = spark.readStream.schema(schema)
        if self.files_per_batch:
            return reader.option("maxFilesPerTrigger", self.files_per_batch)
        if self.bytes_per_core:
            cores = spark.sparkContext.defaultParallelism
            return reader.option("maxBytesPerTrigger", self.bytes_per_core * cores)
        return reader

    def run(self, writer: DataStreamWriter, checkpoint_location: str) -> None:
        """Run a streaming query until it terminates, resuming from ``checkpoint_location``."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        query = (
            writer.option("checkpointLocation", checkpoint_location)
            .trigger(**trigger)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()


AVAILABLE_NOW = TriggerConfig()


def get_checkpoint_location(target: str, job_name: str) -> str:
    """Return a stream's checkpoint path, stored with the tables because their batch IDs depend on it."""
    return f"{target}/checkpoints/{job_name}"


def read_table_stream(
    spark: SparkSession,
    source: str,
    name: str,
    target: str,
    trigger: TriggerConfig = AVAILABLE_NOW,
    *,
    spread: bool = False,
    queue: str | None = None,
) -> DataFrame:
    """Read a table's existing and newly added files as a stream.

    The starting version is recorded under ``target`` and stays valid across loads, erasures and purges.
    Any other table rewrite raises ``RuntimeError``, because every row would be counted again.

    If ``queue`` is given as ``<servers>/<topic>``, messages are read from Kafka instead of the table.
    """
    if queue:
        return tracing.read(
            name,
            parse_kafka_records(_read_kafka_stream(spark, queue), schemas.TABLES[name]),
        )
    table = Table(spark, source, name)
    start_path, later_versions = _resolve_stream_start(
        table, get_checkpoint_location(target, f"following_{name}")
    )
    base = table.notes(start_path).get(BASED_ON)
    # A table without an appendable layout will be migrated to a new version, which receives later appends.
    needs_migration = bool(base) or not table.is_laid_out(start_path)
    if not all(
        needs_migration and CARRIED_OVER in table.notes(version)
        for version in later_versions
    ):
        raise RuntimeError(
            f"{name} was rewritten since {target} began to follow it; use a new target"
        )
    # The file source accepts a single file only as a glob pattern, hence the brackets.
    patterns = [f"{literal_path(start_path)[:-1]}[{start_path[-1]}]"]
    if needs_migration and name in _APPENDED_FILE_GLOBS:
        patterns.append(
            f"{literal_path(table.root)}/version=*/{_APPENDED_FILE_GLOBS[name]}"
        )
    if base:
        # This version contains only appended files, which the last pattern already matches.
        del patterns[0]
    schema = table.schema or table.read().drop("batch").schema

    def read_file_stream(pattern: str) -> DataFrame:
        df = (
            trigger.reader(spark, schema)
            .option("recursiveFileLookup", True)
            .parquet(pattern)
        )
        if "date_sk" not in df.columns:
            return df
        partition_date_sk = F.regexp_extract(
            "_metadata.file_path", r"/date_sk=(-?\d+)/", 1
        ).try_cast("bigint")
        return df.withColumn("date_sk", F.coalesce("date_sk", partition_date_sk))

    stream_df = tracing.read(name, union_all(map(read_file_stream, patterns)))
    if base:
        base_df = read_table_stream(
            spark, base[0], name, get_checkpoint_location(target, "base"), trigger
        )
        stream_df = stream_df.unionByName(base_df.filter(base[1]))
    return table.spread(stream_df) if spread else stream_df


def _resolve_stream_start(table: Table, marker_dir: str) -> tuple[str, list[str]]:
    """Return the stream's starting table path, recorded on the first run, and the paths of later versions."""
    fs = HadoopFileSystem(table.spark, marker_dir)
    [start_name] = fs.names(marker_dir) or [table.location().rpartition("/")[2]]
    fs.create(f"{marker_dir}/{start_name}")
    start_version = int(start_name.partition("=")[2] or -1)
    later_versions = [
        table.version_folder(version)
        for version in table.versions()
        if version > start_version
    ]
    return (
        f"{table.lake if start_version < 0 else table.root}/{start_name}",
        later_versions,
    )


def _read_kafka_stream(spark: SparkSession, queue: str) -> DataFrame:
    servers, _, topic = queue.rpartition("/")
    options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        "includeHeaders": True,
        "maxOffsetsPerTrigger": _MESSAGES_PER_CORE
        * spark.sparkContext.defaultParallelism,
    }
    return spark.readStream.format("kafka").options(**options).load()


def parse_kafka_records(records: DataFrame, schema: StructType) -> DataFrame:
    """Map Kafka records, read with headers, to the ``kyc_messages`` or ``remit_messages`` schema.

    Both schemas consist of an ID, a timestamp, one attribute taken from a header, and the payload.
    """
    id_field, timestamp_field, header_field, payload_field = schema.fields
    header = F.get(
        F.filter("headers", lambda item: item["key"] == header_field.name), 0
    )
    return records.select(
        (F.shiftleft(F.col("partition").cast("bigint"), 48) + F.col("offset")).alias(
            id_field.name
        ),
        F.col("timestamp").alias(timestamp_field.name),
        header["value"].cast("string").alias(header_field.name),
        F.col("value").cast(payload_field.dataType).alias(payload_field.name),
    )


def run_stateless_batches(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    checkpoint_location: str,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> None:
    """Like :func:`run_batches` but without caching, for stateless streams whose batches are read once."""
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, batch_id: write_batch(
            tracing.record_copy(stream_df, batch_df), batch_id
        )
    )
    trigger.run(writer, checkpoint_location)


def run_batches(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    checkpoint_location: str,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> None:
    """Call ``write_batch`` with each micro-batch's new or updated rows and its batch ID.

    On restart, Spark replays the unfinished batch with the same ID, so a ``write_batch`` that
    skips previously written IDs provides exactly-once delivery.
    """

    def materialize_and_write(batch_df: DataFrame, batch_id: int) -> None:
        # State advances only when a batch is fully materialized, even if it was already written.
        with overriding(batch_df.sparkSession, _BATCH_SETTINGS), cached(batch_df):
            write_batch(tracing.record_copy(stream_df, batch_df), batch_id)

    apply_default_settings(stream_df.sparkSession, _STATE_SETTINGS)
    trigger.run(
        stream_df.writeStream.outputMode("update").foreachBatch(materialize_and_write),
        checkpoint_location,
    )
