"""Freshness and availability metrics for transfer ingestion."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from remitlake import clock
from remitlake.functions import utc
from remitlake.functions.measures import is_true, ratio
from remitlake.sources import star

SLOT_MINUTES = 5


def data_freshness(
    spark: SparkSession,
    source: str,
    *,
    now: datetime | None = None,
    max_lag_seconds: int = 900
) -> DataFrame:
    """Report the age of each source system's latest transfer, excluding future-dated rows from the lag."""
    now = now or clock.now(spark)
    ingestion_time = F.col("ingestion_timestamp")
    latest_ingestion = F.max(F.when(ingestion_time <= now, ingestion_time))
    lag_seconds = (F.unix_micros(F.lit(now)) - F.unix_micros(latest_ingestion)) / 1e6
    return (
        star.read_facts(spark, source)
        .groupBy("source_system")
        .agg(
            latest_ingestion.alias("latest_ingestion"),
            lag_seconds.alias("lag_seconds"),
            F.count_if(ingestion_time > now).alias("future_rows"),
            is_true(lag_seconds < max_lag_seconds).alias("is_fresh"),
        )
    )


def ingest_availability(
    spark: SparkSession,
    source: str,
    *,
    now: datetime | None = None,
    target_ratio: float = 0.999
) -> DataFrame:
    """Report monthly ingestion availability and outages for the year to date.

    A five-minute slot is up if it contains at least one transfer. Outages are derived from the gaps
    between these active slots, so empty slots are never materialized.
    """
    now = now or clock.now(spark)
    slot_seconds = SLOT_MINUTES * 60
    year_start = utc.date_of(now).replace(month=1, day=1)

    def get_first_slot(day: Column) -> Column:
        return F.unix_date(day).cast("bigint") * (utc.DAY_SECONDS // slot_seconds)

    month = F.col("month_start")
    month_end_slot = F.least(
        get_first_slot(F.add_months(month, 1)),
        F.ceil(F.unix_seconds(F.lit(now)) / slot_seconds),
    )
    # A sentinel row just past each month's end closes its last gap and retains months with no transfers.
    month_end_sentinels = (
        spark.range(utc.date_of(now).month, numPartitions=1)
        .select(
            F.add_months(F.lit(year_start), F.col("id").cast("int")).alias(
                "month_start"
            )
        )
        .withColumn("slot", month_end_slot)
    )
    ingestion_time = F.col("ingestion_timestamp")
    active_slots = (
        star.read_facts(spark, source)
        .filter(
            (ingestion_time >= utc.start_of_day(year_start)) & (ingestion_time < now)
        )
        .select(utc.time_bucket(ingestion_time, slot_seconds).alias("slot"))
        .distinct()
        .withColumn(
            "month_start", utc.month(F.timestamp_seconds(F.col("slot") * slot_seconds))
        )
    )
    expected_slot = F.lag("slot").over(Window.partitionBy(month).orderBy("slot")) + 1
    slot_count = F.max("slot") - get_first_slot(month)
    active_slot_count = F.count("*") - 1
    return (
        active_slots.unionByName(month_end_sentinels)
        .withColumn(
            "gap", F.col("slot") - F.coalesce(expected_slot, get_first_slot(month))
        )
        .groupBy(month)
        .agg(
            slot_count.alias("slots"),
            active_slot_count.alias("slots_up"),
            ratio(active_slot_count, slot_count).alias("availability"),
            is_true(ratio(active_slot_count, slot_count) >= target_ratio).alias(
                "sla_met"
            ),
            F.count_if(F.col("gap") > 0).alias("outages"),
            (F.max("gap") * SLOT_MINUTES).alias("longest_outage_minutes"),
        )
    )
