"""Detect signs of money laundering in weekend transactions."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from remitlake import policy
from remitlake.functions import utc
from remitlake.functions.measures import is_true, money_sum, coalesce_zero, ratio
from remitlake.functions.risk import is_alert
from remitlake.sources import star


def weekend_spikes(
    spark: SparkSession,
    source: str,
    *,
    baseline_weeks: int = 4,
    spike_z_score: float = 3.0,
    threshold: float = policy.ALERT_SCORE,
) -> DataFrame:
    """Compare each weekend day's transaction count and alert rate with a trailing weekday baseline.

    A weekday without transfers counts as 0. The window runs over one row per calendar day.
    """
    daily_totals = (
        star.read_timestamped_facts(spark, source)
        .groupBy(utc.day("ingestion_timestamp").alias("day"))
        .agg(
            F.count("*").alias("transactions"),
            money_sum("amount_eur").alias("volume_eur"),
            F.count_if(is_alert(threshold)).alias("alerts"),
        )
    )
    baseline_window = Window.orderBy(F.unix_date("day")).rangeBetween(
        -7 * baseline_weeks, -1
    )
    n_weekdays = 5 * baseline_weeks

    def baseline_sum(value: Column) -> Column:
        return coalesce_zero(
            F.sum(F.when(~utc.is_weekend("day"), value)).over(baseline_window)
        )

    # Use exact decimal arithmetic so that equal counts give a variance of exactly 0.
    count = F.col("transactions").cast("decimal(13,0)")
    total = baseline_sum(count)
    sum_sq = baseline_sum(count * count)
    variance = (n_weekdays * sum_sq - total * total).cast("double") / (
        n_weekdays * (n_weekdays - 1)
    )
    mean = total.cast("double") / n_weekdays
    return (
        daily_totals.select(
            F.col("day").alias("spike_date"),
            "transactions",
            "volume_eur",
            ratio("alerts", "transactions").alias("alert_rate"),
            mean.alias("baseline_mean"),
            ratio(baseline_sum(F.col("alerts")), total).alias("baseline_alert_rate"),
            ratio(F.col("transactions") - mean, F.sqrt(variance)).alias("z_score"),
        )
        .filter(utc.is_weekend("spike_date"))
        .withColumn("is_spike", is_true(F.col("z_score") > spike_z_score))
    )


def weekend_laundering_suspects(
    spark: SparkSession,
    source: str,
    *,
    limit_eur: int = policy.LARGE_AMOUNT_EUR,
    threshold: float = policy.ALERT_SCORE,
) -> DataFrame:
    """Find customers suspected of structuring transfers over a weekend.

    A customer is flagged when their transfers of at most ``limit_eur`` sum to more than that limit.
    """
    day = utc.day("ingestion_timestamp")
    amount = F.col("amount_eur")
    transfers = star.deduplicate_transactions(
        star.read_facts(spark, source),
        "customer_sk",
        "amount_eur",
        "fraud_score",
        "ingestion_timestamp",
    )
    return (
        transfers.filter(utc.is_weekend(day) & (amount > 0) & (amount <= limit_eur))
        .join(star.read_customers(spark, source).rows, "customer_sk")
        .groupBy(
            "customer_id",
            F.next_day(F.date_sub(day, 2), "Saturday").alias("weekend_start"),
        )
        .agg(
            F.count("*").alias("transfers"),
            money_sum(amount).alias("total_eur"),
            F.max(amount).alias("largest_eur"),
            F.count_if(is_alert(threshold)).alias("alerts"),
        )
        .filter(F.col("total_eur") > limit_eur)
    )
