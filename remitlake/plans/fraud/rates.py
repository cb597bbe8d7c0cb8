"""Fraud rates and customer activity for the dashboards."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitlake import clock, policy
from remitlake.functions import utc
from remitlake.functions.measures import (
    distinct_sketch,
    money_sum,
    percent,
    ratio,
    rounded_mean,
)
from remitlake.functions.risk import is_alert
from remitlake.sources import star

CORRIDOR_COLUMNS = ("origin_country", "destination_country")


def _read_recent_facts(
    spark: SparkSession, source: str, today: date, days: int
) -> DataFrame:
    recent_facts = star.read_recent_facts(spark, source, today, days)
    return recent_facts.withColumn("transaction_date", utc.day("ingestion_timestamp"))


def fraud_rate_by_corridor(
    spark: SparkSession,
    source: str,
    *,
    today: date | None = None,
    days: int = 30,
    threshold: float = policy.ALERT_SCORE,
    min_transactions: int = 10,
) -> DataFrame:
    """Compute daily volume, fraud rate, latency and KYC verification rate per corridor.

    Groups with fewer than ``min_transactions`` transactions are excluded.
    """
    today = today or clock.today(spark)
    alert_count = F.count_if(is_alert(threshold))
    return (
        _read_recent_facts(spark, source, today, days)
        .groupBy("transaction_date", *CORRIDOR_COLUMNS)
        .agg(
            F.count("*").alias("total_transactions"),
            F.count_distinct("customer_sk").alias("unique_customers"),
            alert_count.alias("high_risk_count"),
            percent(alert_count, F.count("*")).alias("fraud_rate_pct"),
            money_sum("amount_eur").alias("total_volume_eur"),
            money_sum("amount_eur", is_alert(threshold)).alias("flagged_volume_eur"),
            rounded_mean("fraud_score", 3).alias("avg_fraud_score"),
            F.round(F.avg("processing_latency_ms")).alias("avg_latency_ms"),
            percent(F.count_if("kyc_verified"), F.count("*")).alias("kyc_verified_pct"),
        )
        .filter(F.col("total_transactions") >= min_transactions)
        .orderBy(
            F.desc("transaction_date"), F.desc("fraud_rate_pct"), *CORRIDOR_COLUMNS
        )
    )


def daily_fraud_rate_by_country(
    spark: SparkSession,
    source: str,
    *,
    today: date | None = None,
    days: int = 30,
    threshold: float = policy.ALERT_SCORE,
) -> DataFrame:
    """Compute the daily alert rate per origin country, with no minimum transaction count."""
    today = today or clock.today(spark)
    return (
        _read_recent_facts(spark, source, today, days)
        .groupBy("transaction_date", "origin_country")
        .agg(
            F.count("*").alias("total_transactions"),
            F.count_if(is_alert(threshold)).alias("high_risk_count"),
        )
        .withColumn("fraud_rate_pct", percent("high_risk_count", "total_transactions"))
        .orderBy(F.desc("transaction_date"), F.desc("fraud_rate_pct"), "origin_country")
    )


def fraud_rate_by_residency_hour(
    spark: SparkSession,
    source: str,
    *,
    today: date | None = None,
    threshold: float = policy.ALERT_SCORE,
) -> DataFrame:
    """Compute a business day's fraud rate by residency and hour. The threshold is inclusive here."""
    today = today or clock.today(spark)
    return (
        star.read_facts_for_business_day(spark, source, today)
        .groupBy("customer_sk", utc.hour("ingestion_timestamp").alias("hour_of_day"))
        .agg(
            F.count("*").alias("transfers"),
            F.count_if(F.col("fraud_score") >= threshold).alias("flagged"),
        )
        .join(star.read_customers(spark, source).rows, "customer_sk")
        .groupBy("residency_cd", "hour_of_day")
        .agg(
            F.sum("transfers").alias("total_transactions"),
            F.sum("flagged").alias("flagged_transactions"),
        )
        .withColumn("fraud_rate", ratio("flagged_transactions", "total_transactions"))
        .orderBy(F.desc("fraud_rate"), "residency_cd", "hour_of_day")
    )


def fraud_rate_kpi(
    spark: SparkSession, source: str, *, threshold: float = policy.ALERT_SCORE
) -> DataFrame:
    """Compute the overall fraud rate: the fraction of all transfers that raised an alert."""
    totals = star.read_facts(spark, source).agg(
        F.count("*").alias("total_transactions"),
        F.count_if(is_alert(threshold)).alias("alerts"),
        F.count_if(F.col("fraud_score").isNull()).alias("unscored"),
    )
    return totals.withColumn("fraud_rate", ratio("alerts", "total_transactions"))


def active_customers_rolling(spark: SparkSession, source: str) -> DataFrame:
    """Compute rolling 30-day transfer counts and approximate distinct customers per corridor.

    Each day is pre-aggregated into a HyperLogLog sketch. The sketches are then exploded across the
    30 windows they belong to and merged, which avoids exploding individual transfers.
    """
    daily_sketches = (
        star.read_timestamped_facts(spark, source)
        .groupBy(utc.day("ingestion_timestamp").alias("day"), *CORRIDOR_COLUMNS)
        .agg(
            F.count("*").alias("transfers"),
            distinct_sketch("customer_sk").alias("customers"),
        )
    )
    return (
        daily_sketches.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(29))))
        .groupBy(F.date_add("day", "age").alias("activity_date"), *CORRIDOR_COLUMNS)
        .agg(
            F.sum("transfers").alias("transactions_30d"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "active_customers_30d"
            ),
            F.min("age").alias("days_idle"),
        )
        .filter(F.col("days_idle") == 0)
        .drop("days_idle")
    )
