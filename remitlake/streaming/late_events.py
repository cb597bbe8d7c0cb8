"""Watermarked event-time window counts with late-event tracking."""

import math
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitlake import tracing
from remitlake.functions import utc
from remitlake.schemas import BIGINT, TIMESTAMP, build_struct
from remitlake.session import run_concurrently, get_shuffle_partitions, stage_as_parquet
from remitlake.sources import transfers
from remitlake.sources.streams import (
    AVAILABLE_NOW,
    TriggerConfig,
    get_checkpoint_location,
    run_batches,
    run_stateless_batches,
    read_table_stream,
)
from remitlake.sources.tables import BatchTable, resolve_target_folder

WINDOW_MINUTES = 5

# Bounds the size of a backlog micro-batch, which reads at most one file per core.
EVENTS_PER_FILE = 500_000

_COUNTS_SCHEMA = build_struct(
    window_start=TIMESTAMP,
    messages=BIGINT,
    overdue=BIGINT,
    counted=BIGINT,
    dropped=BIGINT,
)


def filter_valid_events(messages_df: DataFrame) -> DataFrame:
    """Return valid messages with their ``event_time``.

    Future-dated events are excluded because they would advance the watermark and close every open window.
    """
    return (
        transfers.parse(messages_df)
        .filter(transfers.is_sound() & (F.col("event_time") <= F.col("arrived_at")))
        .select(*messages_df.columns, "event_time")
    )


def count_with_watermark(
    events_df: DataFrame,
    target: str,
    allowance_minutes: int = 15,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Count streaming events per window, and write events for closed windows to ``late_messages``.

    Spark drops late rows silently, so the raw events are unioned with the aggregate. An event is
    identified as dropped when its micro-batch contains no update for its window.
    """
    spark = events_df.sparkSession
    counts_table = BatchTable(spark, target, "window_counts", _COUNTS_SCHEMA)
    late_table = BatchTable(spark, target, "late_messages", events_df.schema)
    window_updates_df = (
        events_df.withWatermark("event_time", f"{allowance_minutes} minutes")
        .groupBy(F.window("event_time", f"{WINDOW_MINUTES} minutes"))
        .count()
        .select(
            F.col("window.start").alias("window_start"),
            F.col("count").alias("open_count"),
        )
    )
    windowed_df = events_df.withColumn(
        "window_start", utc.time_bucket_start("event_time", WINDOW_MINUTES * 60)
    )
    is_open = F.col("open_count").isNotNull()
    delay = F.col("arrived_at") - F.col("event_time")
    is_overdue = delay > timedelta(minutes=allowance_minutes)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_events_df = batch_df.filter(~is_open).select(windowed_df.columns)
        open_windows_df = batch_df.filter(is_open).select(window_updates_df.columns)
        accepted_count = F.when(is_open, F.col("messages")).otherwise(0)
        counts_df = (
            batch_df.groupBy("window_start")
            .agg(
                F.count("event_time").alias("messages"),
                F.count_if(is_overdue).alias("overdue"),
                F.max("open_count").alias("open_count"),
            )
            .withColumns(
                {
                    "counted": accepted_count,
                    "dropped": F.col("messages") - accepted_count,
                }
            )
            .drop("open_count")
        )
        dropped_df = batch_events_df.join(
            open_windows_df, "window_start", "left_anti"
        ).select(events_df.columns)
        run_concurrently(
            spark,
            partial(counts_table.append, counts_df, batch_id),
            partial(late_table.append, dropped_df, batch_id),
        )

    combined_df = windowed_df.unionByName(window_updates_df, allowMissingColumns=True)
    run_batches(
        combined_df,
        write_batch,
        get_checkpoint_location(target, counts_table.name),
        pace,
    )
    sum_exprs = [F.sum(name).alias(name) for name in _COUNTS_SCHEMA.names[1:]]
    return counts_table.read().groupBy("window_start").agg(*sum_exprs)


class _EventBacklog(BatchTable):
    """Event table written so that a file stream, which sorts by modification time, reads in arrival order."""

    def _write(self, df: DataFrame, folder: str) -> None:
        num_partitions = get_shuffle_partitions(self.spark)
        # Range partitioning scans its input twice, so stage it first to avoid parsing it twice.
        partitioned_df = stage_as_parquet(df).repartitionByRange(
            num_partitions, *transfers.ARRIVAL_ORDER
        )
        sorted_df = partitioned_df.sortWithinPartitions(*transfers.ARRIVAL_ORDER)
        sorted_df.write.option("maxRecordsPerFile", EVENTS_PER_FILE).parquet(folder)
        self.folders.date_in_name_order(folder)


def late_event_stream(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    allowance_minutes: int = 15,
    batches: int = 4,
) -> DataFrame:
    """Replay stored transfer messages in arrival order, count them per window and track late events.

    Stored messages are unordered, and a watermark is only meaningful on ordered input. All new messages
    are therefore sorted into a backlog in one batch, since a later batch could hold an earlier message.
    The backlog is streamed in roughly ``batches`` or more micro-batches of bounded size. A live topic is
    already ordered and can be passed directly to :func:`count_with_watermark`.
    """
    target = resolve_target_folder(spark, target)
    single_batch_trigger = TriggerConfig(bytes_per_core=None)
    messages_df = read_table_stream(
        spark, source, "remit_messages", target, single_batch_trigger, spread=True
    )
    events_df = filter_valid_events(messages_df)
    backlog = _EventBacklog(spark, target, "event_backlog", events_df.schema)
    run_stateless_batches(
        events_df, backlog.append, get_checkpoint_location(target, backlog.name)
    )

    num_cores = spark.sparkContext.defaultParallelism
    trigger = TriggerConfig(
        files_per_batch=min(
            math.ceil(get_shuffle_partitions(spark) / batches), num_cores
        )
    )
    ordered_df = (
        trigger.reader(spark, backlog.schema)
        .parquet(backlog.location())
        .select(events_df.columns)
    )
    return count_with_watermark(
        tracing.read(backlog.name, ordered_df), target, allowance_minutes, trigger
    )
