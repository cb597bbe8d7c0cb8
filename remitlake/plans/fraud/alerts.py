"""Fraud alerts for manual review, and customer velocity history for each transfer."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from remitlake import clock, policy
from remitlake.functions import risk, utc
from remitlake.operators.ordered import (
    find_hot_keys,
    with_bounded_window,
    with_totals_as_of,
)
from remitlake.session import stage_as_parquet
from remitlake.sources import star

VELOCITY_SPAN = timedelta(hours=1)
RECENT_TRANSFERS = 30

_TIME_ORDER = ["ingestion_timestamp", "transaction_sk"]


def high_risk_transactions(
    spark: SparkSession,
    source: str,
    *,
    today: date | None = None,
    threshold: float = policy.ALERT_SCORE,
    velocity_limit: int = policy.VELOCITY_LIMIT,
    large_amount_eur: int = policy.LARGE_AMOUNT_EUR,
    top: int = 100,
) -> DataFrame:
    """Return the day's riskiest transfers by current customers, with risk, velocity and amount flags.

    Alerts are limited to ``top`` rows before velocity is computed, so only that day and the
    preceding hour are read, and only partial counts are shuffled.
    """
    today = today or clock.today(spark)
    fact_df = star.read_recent_facts(spark, source, today, days=1, last=today)
    ingested_at = F.col("ingestion_timestamp")
    risk_order = [F.desc("fraud_score"), ingested_at.desc(), "transaction_sk"]
    output_cols = [
        "transaction_sk",
        "transaction_id",
        "customer_sk",
        "cpf_token",
        "current_residency_cd",
        "amount_eur",
        "fraud_score",
        "fraud_reason",
    ]
    alerts_df = (
        fact_df.filter(
            risk.is_alert(threshold) & utc.on_days("ingestion_timestamp", [today])
        )
        .join(star.read_customers(spark, source).open(), "customer_sk")
        .select(*output_cols, ingested_at)
        .orderBy(*risk_order)
        .limit(top)
    )
    day_start = utc.start_of_day(today)
    hour_bucket = utc.time_bucket(ingested_at, utc.HOUR_SECONDS)
    recent_df = fact_df.filter(
        (ingested_at >= day_start - VELOCITY_SPAN)
        & (ingested_at < day_start + timedelta(days=1))
    ).select("customer_sk", hour_bucket.alias("hour"), ingested_at.alias("other_time"))
    # The one-hour lookback spans two hourly buckets, so join each alert to those buckets only.
    alert_buckets_df = alerts_df.withColumn(
        "hour", F.explode(F.array(hour_bucket - 1, hour_bucket))
    )
    return (
        recent_df.join(alert_buckets_df, ["customer_sk", "hour"])
        .filter(F.col("other_time").between(ingested_at - VELOCITY_SPAN, ingested_at))
        .groupBy(*output_cols, ingested_at)
        .agg(F.count("*").alias("tx_count_last_hour"))
        .select(
            *output_cols,
            "tx_count_last_hour",
            risk.risk_level().alias("risk_level"),
            risk.velocity_flag("tx_count_last_hour", velocity_limit).alias(
                "velocity_flag"
            ),
            risk.amount_flag(large_amount_eur).alias("amount_flag"),
            ingested_at,
        )
        .orderBy(*risk_order)
    )


def customer_velocity_history(
    spark: SparkSession, source: str, *, velocity_limit: int = policy.VELOCITY_LIMIT
) -> DataFrame:
    """Return each transfer with its customer's trailing one-hour count and rolling mean fraud score.

    ``avg_fraud_score_30d`` covers the previous 30 transfers, not 30 days; the name is kept because
    analysts know it. Regular customers need a single shuffle. Customers too large for one task use
    a more expensive path that splits them across tasks.
    """
    transfers_df = star.read_timestamped_facts(spark, source).select(
        "customer_sk", *_TIME_ORDER, "fraud_score"
    )
    hot_keys = find_hot_keys(transfers_df, ["customer_sk"], _TIME_ORDER)
    if hot_keys is None:
        history_df = _velocity_history_unsplit(transfers_df)
    else:
        history_df = _velocity_history_unsplit(
            hot_keys.rows_of_other_keys(transfers_df)
        ).unionByName(
            _velocity_history_skewed(
                stage_as_parquet(hot_keys.rows_of_hot_keys(transfers_df))
            )
        )
    return history_df.select(
        "transaction_sk",
        "customer_sk",
        "tx_count_last_hour",
        risk.velocity_flag("tx_count_last_hour", velocity_limit).alias("velocity_flag"),
        "avg_fraud_score_30d",
    )


def _recent_mean_score(in_order: WindowSpec) -> dict[str, Column]:
    trailing_window = in_order.rowsBetween(-RECENT_TRANSFERS, -1)
    return {"avg_fraud_score_30d": F.avg("fraud_score").over(trailing_window)}


def _velocity_history_unsplit(transfers_df: DataFrame) -> DataFrame:
    customer_window = Window.partitionBy("customer_sk")
    time_window = customer_window.orderBy("micros")

    def count_until(offset: int) -> Column:
        return F.count("*").over(
            time_window.rangeBetween(Window.unboundedPreceding, offset)
        )

    # Spark recomputes a sliding frame for every row; subtracting two cumulative counts stays
    # linear during bursts.
    last_hour_count = count_until(0) - count_until(-utc.micros(VELOCITY_SPAN) - 1)
    return (
        transfers_df.withColumn("micros", F.unix_micros("ingestion_timestamp"))
        .withColumns(
            _recent_mean_score(customer_window.orderBy("micros", "transaction_sk"))
        )
        .withColumn("tx_count_last_hour", last_hour_count)
        .drop("micros")
    )


def _velocity_history_skewed(transfers_df: DataFrame) -> DataFrame:
    scored_df = with_bounded_window(
        transfers_df,
        ["customer_sk"],
        _TIME_ORDER,
        _recent_mean_score,
        before=RECENT_TRANSFERS,
    )
    # Each transfer emits +1 at its timestamp and -1 one microsecond after its hour has elapsed.
    ingested_micros = F.unix_micros("ingestion_timestamp")
    deltas_df = transfers_df.withColumn("step", F.explode(F.lit([1, -1])))
    return with_totals_as_of(
        stage_as_parquet(scored_df),
        deltas_df,
        "customer_sk",
        row_time=ingested_micros,
        event_time=F.when(F.col("step") > 0, ingested_micros).otherwise(
            ingested_micros + utc.micros(VELOCITY_SPAN) + 1
        ),
        sums={"tx_count_last_hour": F.col("step")},
    )
