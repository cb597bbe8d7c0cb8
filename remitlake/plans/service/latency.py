"""Processing latency metrics and SLA checks."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitlake import clock, policy
from remitlake.functions import risk, utc
from remitlake.operators.statistics import exact_quantile
from remitlake.plans.warehouse.rollup import DailySummary
from remitlake.sources import star
from remitlake.sources.tables import Table, read_table, resolve_target_folder

QUANTILES = {"p50_latency_ms": 0.5, "p95_latency_ms": 0.95, "p99_latency_ms": 0.99}
PERIOD_TYPES = ("month", "quarter", "year")

# A KLL sketch of this size has a rank error below 0.05%, regardless of the number of merges.
_SKETCH_SIZE = 8_192


def sla_latency_daily(
    spark: SparkSession,
    source: str,
    *,
    today: date | None = None,
    days: int = 7,
    target_ms: int = policy.LATENCY_TARGET_MS,
) -> DataFrame:
    """Return approximate daily latency quantiles (rank error 1/10,000) and the p99 SLA status."""
    today = today or clock.today(spark)
    quantiles = F.percentile_approx("processing_latency_ms", list(QUANTILES.values()))
    p50, p95, p99 = (
        quantiles[index].alias(name) for index, name in enumerate(QUANTILES)
    )
    return (
        star.read_recent_facts(spark, source, today, days)
        .groupBy(utc.day("ingestion_timestamp").alias("query_date"))
        .agg(
            p99,
            p95,
            p50,
            risk.sla_status(p99, target_ms).alias("sla_status"),
            F.count("*").alias("total_transactions"),
        )
        .orderBy(F.desc("query_date"))
    )


def p99_latency_today(
    spark: SparkSession,
    source: str,
    *,
    today: date | None = None,
    target_ms: int = policy.LATENCY_TARGET_MS,
) -> DataFrame:
    """Return one day's p99 latency and SLA status as a single row for a monitor to poll."""
    today = today or clock.today(spark)
    p99 = F.percentile_approx("processing_latency_ms", 0.99)
    return star.read_recent_facts(spark, source, today, days=0, last=today).agg(
        p99.alias("p99_latency_ms"), risk.sla_status(p99, target_ms).alias("sla_status")
    )


def kyc_latency_sla(
    spark: SparkSession, source: str, *, target_seconds: int = 300
) -> DataFrame:
    """Check the exact daily p95 of KYC publish-to-ingestion latency against the SLA."""
    delay_seconds = (
        F.unix_micros("ingestion_timestamp") - F.unix_micros("publish_time")
    ) / 1e6
    delays = (
        read_table(spark, source, "kyc_profiles")
        .select(
            utc.day("ingestion_timestamp").alias("ingest_date"),
            delay_seconds.alias("delay"),
        )
        .filter(F.col("delay") >= 0)
    )
    return exact_quantile(delays, ["ingest_date"], "delay", 0.95).select(
        "ingest_date",
        F.col("n").alias("profiles"),
        F.col("quantile").alias("p95_delay_s"),
        F.col("maximum").alias("max_delay_s"),
        (F.col("quantile") < target_seconds).alias("sla_met"),
    )


def daily_latency_summaries(fact: DataFrame) -> DataFrame:
    """Aggregate latencies per day into a count, a maximum and a bounded-size, mergeable KLL sketch."""
    latency_column = "processing_latency_ms"
    return (
        fact.filter(
            F.col("ingestion_timestamp").isNotNull() & F.col(latency_column).isNotNull()
        )
        .groupBy(utc.day("ingestion_timestamp").alias("transaction_date"))
        .agg(
            F.count("*").alias("measured"),
            F.max(latency_column).alias("max_latency_ms"),
            F.kll_sketch_agg_bigint(latency_column, _SKETCH_SIZE).alias("sketch"),
        )
    )


def compute_period_latency_quantiles(summaries: DataFrame) -> DataFrame:
    """Compute monthly, quarterly and yearly latency quantiles using only the daily summaries."""
    periods = [
        F.struct(
            F.lit(period_type).alias("period_type"),
            F.trunc("transaction_date", period_type).alias("period_start"),
        )
        for period_type in PERIOD_TYPES
    ]
    merged_sketch = F.kll_merge_agg_bigint("sketch", _SKETCH_SIZE)
    return (
        summaries.select("*", F.inline(F.array(*periods)))
        .groupBy("period_type", "period_start")
        .agg(
            F.sum("measured").alias("measured"),
            F.max("max_latency_ms").alias("max_latency_ms"),
            *[
                F.kll_sketch_get_quantile_bigint(merged_sketch, F.lit(quantile)).alias(
                    name
                )
                for name, quantile in QUANTILES.items()
            ],
        )
    )


def latency_quantile_rollup(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    today: date | None = None,
) -> DataFrame:
    """Maintain daily summaries in ``daily_latency`` and roll them up by month, quarter and year.

    Runs after the first are incremental: only days with new rows since the previous run are reread.
    """
    today = today or clock.today(spark)
    fact = star.read_facts(spark, source)
    table = Table(spark, resolve_target_folder(spark, target), "daily_latency")
    summaries = DailySummary(table, daily_latency_summaries)
    if table.exists():
        summaries.refresh(fact, today)
    else:
        summaries.build(fact, today)
    return compute_period_latency_quantiles(table.read())
