"""Velocity checks that flag customers who exceed the hourly transfer limit.

A sliding-window aggregate without a watermark would retain twelve state rows per transfer
indefinitely. Instead, a table stores one row per customer and five-minute slot. Each micro-batch merges
its transfers into the affected hours and recomputes their windows, so its cost scales with the data in
those hours rather than the number of previous batches.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from remitlake import policy
from remitlake.functions import utc
from remitlake.functions.measures import money_sum
from remitlake.schemas import BIGINT, BOOLEAN, MONEY_TOTAL, TIMESTAMP, build_struct
from remitlake.session import cached
from remitlake.sources.streams import (
    AVAILABLE_NOW,
    TriggerConfig,
    get_checkpoint_location,
    run_stateless_batches,
    read_table_stream,
)
from remitlake.sources.tables import BatchTable, UpsertTable, resolve_target_folder

SLIDE_SECONDS = 300

# ``hour`` is hours since the epoch. ``fresh`` is true if the batch that wrote the slot added transfers to it.
_SLOTS_SCHEMA = build_struct(
    hour=BIGINT,
    customer_sk=BIGINT,
    slot_start=TIMESTAMP,
    tx_count=BIGINT,
    amount_eur=MONEY_TOTAL,
    fresh=BOOLEAN,
)
_WINDOWS_SCHEMA = build_struct(
    customer_sk=BIGINT,
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
    tx_count=BIGINT,
    amount_eur=MONEY_TOTAL,
)


def _find_windows_over_limit(slots_df: DataFrame, limit: int) -> DataFrame:
    """Return the windows that exceed ``limit`` and contain at least one ``fresh`` slot.

    Only the few slots that exceed the limit within an hour on either side are exploded into their
    twelve windows. Rows are partitioned by customer and day, with an hour of overlap on each side.
    """
    slot_seconds = F.unix_seconds("slot_start")
    max_offset = utc.HOUR_SECONDS - SLIDE_SECONDS
    overlapping_days = F.sequence(
        *[
            F.floor((slot_seconds + offset) / utc.DAY_SECONDS)
            for offset in (-max_offset, max_offset)
        ]
    )
    range_window = (
        Window.partitionBy("customer_sk", "near_day")
        .orderBy(slot_seconds)
        .rangeBetween(-max_offset, max_offset)
    )
    start_seconds = F.col("start")
    return (
        slots_df.withColumn("near_day", F.explode(overlapping_days))
        .withColumn("nearby", F.sum("tx_count").over(range_window))
        .filter(
            (F.col("near_day") == utc.time_bucket("slot_start", utc.DAY_SECONDS))
            & (F.col("nearby") > limit)
        )
        .withColumn(
            "start",
            F.explode(
                F.sequence(
                    slot_seconds - max_offset, slot_seconds, F.lit(SLIDE_SECONDS)
                )
            ),
        )
        .groupBy(
            "customer_sk",
            F.timestamp_seconds(start_seconds).alias("window_start"),
            F.timestamp_seconds(start_seconds + utc.HOUR_SECONDS).alias("window_end"),
        )
        .agg(
            F.sum("tx_count").alias("tx_count"),
            money_sum("amount_eur").alias("amount_eur"),
            F.bool_or("fresh").alias("fresh"),
        )
        .filter(F.col("fresh") & (F.col("tx_count") > limit))
        .drop("fresh")
    )


def _read_latest_slots(
    slots_table: BatchTable, latest_batch_by_hour: Mapping[int, int], hours: set[int]
) -> DataFrame:
    """Read the slots for each of ``hours`` from the latest batch that wrote that hour."""
    batch_by_hour = {
        hour: latest_batch_by_hour[hour]
        for hour in hours
        if hour in latest_batch_by_hour
    }
    if not batch_by_hour:
        return slots_table.empty()
    batch_id_col = F.regexp_extract("_metadata.file_path", r"/batch=(\d+)/[^/]*$", 1)
    hour_batch_pairs = ", ".join(
        f"'{hour} {batch_id}'" for hour, batch_id in batch_by_hour.items()
    )
    return (
        slots_table.read_batch(*set(batch_by_hour.values()))
        .withColumn("pair", F.concat_ws(" ", "hour", batch_id_col))
        .filter(
            f"hour IN ({', '.join(map(str, batch_by_hour))}) AND pair IN ({hour_batch_pairs})"
        )
        .drop("pair")
    )


def velocity_stream(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    limit: int = policy.VELOCITY_LIMIT,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert and return the one-hour windows (five-minute slide) in which a customer exceeds ``limit``."""
    target = resolve_target_folder(spark, target)
    slots_table = BatchTable(spark, target, "velocity_slots", _SLOTS_SCHEMA)
    windows_table = UpsertTable(
        spark,
        target,
        "velocity_windows",
        _WINDOWS_SCHEMA,
        ["customer_sk", "window_start"],
    )
    transfers_df = (
        read_table_stream(spark, source, "transaction_fact", target, pace)
        .dropna(subset="ingestion_timestamp")
        .withColumn(
            "slot_start", utc.time_bucket_start("ingestion_timestamp", SLIDE_SECONDS)
        )
        .withColumns(
            {
                "hour": utc.time_bucket("slot_start", utc.HOUR_SECONDS),
                "tx_count": F.lit(1),
            }
        )
        .select(_SLOTS_SCHEMA.names[:-1])
    )

    def aggregate_slots(df: DataFrame) -> DataFrame:
        return df.groupBy("hour", "customer_sk", "slot_start").agg(
            F.sum("tx_count").alias("tx_count"),
            money_sum("amount_eur").alias("amount_eur"),
            F.bool_or("fresh").alias("fresh"),
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            aggregate_slots(batch_df.withColumn("fresh", F.lit(True)))
        ) as new_slots_df:
            update_slots_and_windows(new_slots_df, batch_id)

    def update_slots_and_windows(new_slots_df: DataFrame, batch_id: int) -> None:
        affected_hours = {
            hour for (hour,) in new_slots_df.select("hour").distinct().collect()
        }
        latest_batch_by_hour = dict(
            slots_table.notes(slots_table.batch_folder(batch_id - 1)).get("holders", [])
        )

        def read_existing_slots(hours: set[int]) -> DataFrame:
            return _read_latest_slots(
                slots_table, latest_batch_by_hour, hours
            ).withColumn("fresh", F.lit(False))

        merged_df = aggregate_slots(
            new_slots_df.unionByName(read_existing_slots(affected_hours))
        ).sortWithinPartitions("hour")
        slots_table.append(
            merged_df,
            batch_id,
            holders=list(
                (latest_batch_by_hour | dict.fromkeys(affected_hours, batch_id)).items()
            ),
        )
        adjacent_df = read_existing_slots(
            {hour + offset for hour in affected_hours for offset in (-1, 1)}
            - affected_hours
        )
        windows_table.upsert(
            _find_windows_over_limit(
                slots_table.read_batch(batch_id).unionByName(adjacent_df), limit
            ),
            batch_id,
        )

    run_stateless_batches(
        transfers_df,
        write_batch,
        get_checkpoint_location(target, windows_table.name),
        pace,
    )
    return windows_table.read()
