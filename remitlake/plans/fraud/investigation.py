"""Fraud investigation reports by customer residency period."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from remitlake import clock, policy
from remitlake.functions import utc
from remitlake.functions.measures import coalesce_zero, percent, rounded_mean
from remitlake.functions.risk import fraud_label, is_alert
from remitlake.operators.joins import skew_lookup_join
from remitlake.operators.ordered import with_totals_as_of
from remitlake.plans.tax.residency import with_residency_changes
from remitlake.session import stage_as_parquet
from remitlake.sources import star

NORMAL_PATTERN = "Normal pattern"

# A period is flagged if it has an alert and at most LOW_ACTIVITY_THRESHOLD transfers, or if its
# alert percentage exceeds HIGH_FRAUD_PCT.
LOW_ACTIVITY_THRESHOLD = 5
HIGH_FRAUD_PCT = 30


def summarize_period_activity(
    versions_df: DataFrame,
    fact_df: DataFrame,
    now: datetime,
    threshold: float = policy.ALERT_SCORE,
) -> DataFrame:
    """Aggregate transfers within each customer version's validity period and add investigation notes.

    Both period bounds are inclusive, and an open period ends at ``now``. A period without transfers
    has a ``tx_count`` of 0.
    """
    ingested_at = F.col("ingestion_timestamp")
    period_end = F.coalesce("valid_to", F.lit(now))
    # The range predicate is part of the grouping key, not a filter: aggregating on the join key
    # alone would run in the join's stage and prevent Spark from splitting a skewed customer.
    period_key = F.when(
        ingested_at.between(F.col("valid_from"), period_end), F.col("customer_sk")
    )
    activity_df = (
        fact_df.join(versions_df, "customer_sk")
        .groupBy(period_key.alias("customer_sk"))
        .agg(
            F.count("*").alias("tx_count"),
            F.sum("amount_eur").alias("total_volume_eur"),
            rounded_mean("fraud_score", 3).alias("avg_fraud_score"),
            F.count_if(is_alert(threshold)).alias("high_risk_tx_count"),
            F.min(ingested_at).alias("first_tx_timestamp"),
            F.max(ingested_at).alias("last_tx_timestamp"),
        )
    )
    tx_count = F.col("tx_count")
    alert_count = F.col("high_risk_tx_count")
    notes = (
        F.when(
            (alert_count > 0) & (tx_count <= LOW_ACTIVITY_THRESHOLD),
            "Immediate fraud after onboarding",
        )
        .when(F.col("fraud_tx_pct") > HIGH_FRAUD_PCT, "High fraud rate")
        .when(
            F.col("valid_to").isNotNull() & (tx_count == 0),
            "Residency change without transactions",
        )
        .otherwise(NORMAL_PATTERN)
    )
    return (
        versions_df.join(activity_df, "customer_sk", "left")
        .withColumns(
            {
                "tx_count": coalesce_zero(tx_count),
                "high_risk_tx_count": coalesce_zero(alert_count),
                "fraud_tx_pct": percent(alert_count, tx_count),
                "residency_duration_days": F.datediff(
                    utc.day(period_end), utc.day("valid_from")
                ),
            }
        )
        .withColumn("investigation_notes", notes)
    )


def customer_fraud_history(
    spark: SparkSession,
    source: str,
    *,
    cpf_token: str | None = None,
    now: datetime | None = None,
    threshold: float = policy.ALERT_SCORE,
) -> DataFrame:
    """Return activity, alerts and investigation notes for each residency period of a CPF token.

    Defaults to the token with the most customer versions, where investigations usually start.
    """
    now = now or clock.now(spark)
    versions_df = star.read_customers(spark, source).rows
    if cpf_token is None:
        token_counts_df = (
            versions_df.dropna(subset="cpf_token").groupBy("cpf_token").count()
        )
        top_token_row = token_counts_df.orderBy(F.desc("count"), "cpf_token").first()
        cpf_token = top_token_row.cpf_token if top_token_row else None
    # Staging gives Spark accurate size statistics, so it can broadcast a small set of versions
    # instead of shuffling the fact table.
    token_versions_df = stage_as_parquet(
        versions_df.filter(F.col("cpf_token") == F.lit(cpf_token))
    )
    return (
        summarize_period_activity(
            token_versions_df, star.read_facts(spark, source), now, threshold
        )
        .select(
            "customer_sk",
            "cpf_token",
            "residency_cd",
            F.col("valid_from").alias("residency_start"),
            F.col("valid_to").alias("residency_end"),
            "tx_count",
            "total_volume_eur",
            "avg_fraud_score",
            "high_risk_tx_count",
            "fraud_tx_pct",
            "first_tx_timestamp",
            "last_tx_timestamp",
            "residency_duration_days",
            "investigation_notes",
        )
        .orderBy(F.desc("residency_start"), "customer_sk")
    )


def residency_red_flags(
    spark: SparkSession,
    source: str,
    *,
    now: datetime | None = None,
    threshold: float = policy.ALERT_SCORE,
) -> DataFrame:
    """Return the flagged residency periods across all customers."""
    now = now or clock.now(spark)
    versions_df = star.read_customers(spark, source).rows
    return (
        summarize_period_activity(
            versions_df, star.read_facts(spark, source), now, threshold
        )
        .filter(F.col("investigation_notes") != NORMAL_PATTERN)
        .select(
            "customer_sk",
            "customer_id",
            "residency_cd",
            "tx_count",
            "high_risk_tx_count",
            "fraud_tx_pct",
            "investigation_notes",
        )
    )


def fraud_around_residency_moves(
    spark: SparkSession,
    source: str,
    *,
    days: int = 30,
    threshold: float = policy.ALERT_SCORE,
) -> DataFrame:
    """Count a customer's transfers and alerts in the ``days`` before and after each residency change.

    Counts are differences between the customer's running totals at the window start, the move and
    the window end, which avoids a range join between moves and transfers.
    """
    customer_dim = star.read_customers(spark, source)
    moves_df = stage_as_parquet(
        with_residency_changes(customer_dim)
        .filter("moved")
        .select(
            "customer_sk",
            "customer_id",
            F.col("valid_from").alias("moved_at"),
            F.col("previous_residency_cd").alias("from_cd"),
            F.col("residency_cd").alias("to_cd"),
        )
    )
    mover_versions_df = skew_lookup_join(
        customer_dim.rows, moves_df.select("customer_id").distinct(), ["customer_id"]
    )
    transfers_df = stage_as_parquet(
        star.read_timestamped_facts(spark, source)
        .join(mover_versions_df, "customer_sk")
        .select("customer_id", "transaction_sk", "ingestion_timestamp", "fraud_score")
    )
    boundary_totals_df = with_totals_as_of(
        moves_df.withColumn("edge", F.explode(F.lit([-1, 0, 1]))),
        transfers_df,
        "customer_id",
        row_time=F.unix_micros("moved_at")
        + F.col("edge") * utc.micros(timedelta(days=days))
        - 1,
        event_time=F.unix_micros("ingestion_timestamp"),
        sums={"tx": F.lit(1), "alerts": fraud_label(threshold)},
    )

    def get_total_at(metric: str, boundary: int) -> Column:
        return F.max(F.when(F.col("edge") == boundary, F.col(metric)))

    return boundary_totals_df.groupBy(moves_df.columns).agg(
        *[
            (get_total_at(metric, boundary) - get_total_at(metric, boundary - 1)).alias(
                f"{metric}_{period}"
            )
            for period, boundary in (("before", 0), ("after", 1))
            for metric in ("tx", "alerts")
        ]
    )
