"""Streaming jobs that maintain dashboard tables. Late-arriving data is never dropped."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from remitlake import policy
from remitlake.functions import risk, utc
from remitlake.functions.measures import money_sum, ratio
from remitlake.schemas import BIGINT, DATE, STRING, build_struct
from remitlake.sources.streams import (
    AVAILABLE_NOW,
    TriggerConfig,
    get_checkpoint_location,
    run_batches,
    read_table_stream,
)
from remitlake.sources.tables import Table, UpsertTable, resolve_target_folder
from remitlake.streaming.first_seen import Batch, FirstSeenTable, run_first_seen

_SIGNUPS_SCHEMA = build_struct(customer_id=STRING, signup_date=DATE, channel=STRING)
_GROWTH_SCHEMA = build_struct(
    signup_date=DATE, channel=STRING, new_kyc_count=BIGINT, cumulative_count=BIGINT
)


def _upsert_streaming_aggregate(
    aggregate_df: DataFrame,
    target: str,
    name: str,
    key_columns: list[str],
    pace: TriggerConfig,
) -> DataFrame:
    """Upsert the updated groups of a streaming aggregate. State grows only with the number of time windows."""
    table = UpsertTable(
        aggregate_df.sparkSession, target, name, aggregate_df.schema, key_columns
    )
    run_batches(aggregate_df, table.upsert, get_checkpoint_location(target, name), pace)
    return table.read()


def fraud_rate_stream(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    threshold: float = policy.ALERT_SCORE,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the fraud rate per five-minute window and origin country. Late rows update their window."""
    target = resolve_target_folder(spark, target)
    is_alert = risk.is_alert(threshold)
    key_columns = ["window_start", "origin_country"]
    fraud_rates = (
        read_table_stream(spark, source, "transaction_fact", target, pace)
        .dropna(subset="ingestion_timestamp")
        .withColumn(
            "window_start", utc.time_bucket_start("ingestion_timestamp", seconds=300)
        )
        .groupBy(key_columns)
        .agg(
            F.count("*").alias("transactions"),
            F.count_if(is_alert).alias("alerts"),
            ratio(F.count_if(is_alert), F.count("*")).alias("fraud_rate"),
            money_sum("amount_eur", is_alert).alias("flagged_eur"),
        )
    )
    return _upsert_streaming_aggregate(
        fraud_rates, target, "live_fraud_rate", key_columns, pace
    )


def sla_latency_stream(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    target_ms: int = policy.LATENCY_TARGET_MS,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain hourly p99 latency and SLA status. State holds one quantile sketch per hour."""
    target = resolve_target_folder(spark, target)
    latency_column = "processing_latency_ms"
    p99 = F.percentile_approx(latency_column, 0.99)
    hourly_latency = (
        read_table_stream(spark, source, "transaction_fact", target, pace)
        .dropna(subset=["ingestion_timestamp", latency_column])
        .groupBy(
            utc.time_bucket_start("ingestion_timestamp", utc.HOUR_SECONDS).alias(
                "hour_start"
            )
        )
        .agg(
            F.count("*").alias("measured"),
            F.count_if(F.col(latency_column) >= target_ms).alias("slow_transactions"),
            p99.alias("p99_latency_ms"),
            risk.sla_status(p99, target_ms).alias("sla_status"),
        )
    )
    return _upsert_streaming_aggregate(
        hourly_latency, target, "live_latency", ["hour_start"], pace
    )


def client_growth_stream(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain new customer counts per day and acquisition channel, with running totals.

    Customers are counted at their earliest KYC submission. Each batch adds its new customers to the
    dashboard and reattributes existing customers if an earlier submission arrives late.
    """
    target = resolve_target_folder(spark, target)
    submissions = read_table_stream(spark, source, "kyc_profiles", target, pace).select(
        "customer_id",
        "ingestion_timestamp",
        F.col("channel").isNull().alias("channel_unknown"),
        "channel",
        utc.day("ingestion_timestamp").alias("signup_date"),
    )
    signups_table = FirstSeenTable(
        spark, target, "signups", _SIGNUPS_SCHEMA, "customer_id"
    )
    growth_table = Table(spark, target, "client_growth", _GROWTH_SCHEMA)

    def to_count_deltas(df: DataFrame, delta: int) -> DataFrame:
        return df.select("signup_date", "channel", F.lit(delta).alias("new_kyc_count"))

    def write_batch(batch: Batch) -> None:
        signups_table.append(batch.earliest.distinct(), batch)
        existing_df = growth_table.read_or_empty()
        running_total = F.sum("new_kyc_count").over(
            Window.partitionBy("channel").orderBy("signup_date")
        )
        growth_df = (
            to_count_deltas(signups_table.rows.read_batch(batch.number), 1)
            .unionByName(to_count_deltas(signups_table.overtaken_by(batch), -1))
            .unionByName(existing_df.drop("cumulative_count"))
            .groupBy("signup_date", "channel")
            .agg(F.sum("new_kyc_count").alias("new_kyc_count"))
            .filter(F.col("new_kyc_count") > 0)
            .withColumn("cumulative_count", running_total)
        )
        growth_table.replace(growth_df, version=batch.number)

    order_by = ["ingestion_timestamp", "channel_unknown", "channel"]
    checkpoint_location = get_checkpoint_location(target, growth_table.name)
    run_first_seen(
        submissions, "customer_id", order_by, write_batch, checkpoint_location, pace
    )
    return growth_table.read_or_empty()
