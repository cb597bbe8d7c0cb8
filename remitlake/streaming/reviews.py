"""Tracking of the manual alert review backlog from the transfer and review streams."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from remitlake import policy
from remitlake.functions import risk, utc
from remitlake.functions.measures import to_money
from remitlake.sources.streams import (
    AVAILABLE_NOW,
    TriggerConfig,
    get_checkpoint_location,
    run_batches,
    read_table_stream,
)
from remitlake.sources.tables import UpsertTable, resolve_target_folder


def compute_daily_backlog(alerts_df: DataFrame) -> DataFrame:
    """Summarize raised, decided and open alerts and average time to decision per day and risk level."""

    def build_queue_event(timestamp_col: str, delta: int) -> Column:
        return F.struct(
            utc.day(timestamp_col).alias("queue_date"), F.lit(delta).alias("change")
        )

    delta = F.col("change")
    running_window = Window.partitionBy("risk_level").orderBy("queue_date")
    wait_hours = (F.unix_micros("decided_at") - F.unix_micros("raised_at")) / (
        1e6 * utc.HOUR_SECONDS
    )
    return (
        alerts_df.select(
            "*",
            F.inline(
                F.array(
                    build_queue_event("raised_at", 1),
                    build_queue_event("decided_at", -1),
                )
            ),
        )
        .dropna(subset="queue_date")
        .groupBy("queue_date", "risk_level")
        .agg(
            F.count_if(delta > 0).alias("raised"),
            F.count_if(delta < 0).alias("decided"),
            F.sum(F.sum(delta)).over(running_window).alias("backlog"),
            to_money(
                F.sum(F.sum(delta * F.col("amount_eur"))).over(running_window)
            ).alias("backlog_eur"),
            F.avg(F.when(delta < 0, wait_hours)).alias("avg_wait_hours"),
        )
    )


def review_backlog_stream(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    threshold: float = policy.ALERT_SCORE,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert open and decided alerts into ``review_states``, and return the daily backlog.

    An alert is decided at its first ``FRAUD`` or ``LEGIT`` review, but no earlier than it was raised.
    Both streams feed one aggregate per transfer, so records can arrive in either order with any delay.
    """
    target = resolve_target_folder(spark, target)
    alerts_df = (
        read_table_stream(spark, source, "transaction_fact", target, pace)
        .filter(risk.is_alert(threshold))
        .withColumnRenamed("ingestion_timestamp", "raised_at")
        .select("transaction_sk", "fraud_score", "amount_eur", "raised_at")
    )
    decisions_df = (
        read_table_stream(spark, source, "fraud_reviews", target, pace)
        .filter(F.col("verdict").isin("FRAUD", "LEGIT"))
        .select("transaction_sk", "reviewed_at")
    )
    events_df = alerts_df.unionByName(decisions_df, allowMissingColumns=True)
    states_df = (
        events_df.groupBy("transaction_sk")
        .agg(*[F.min(name).alias(name) for name in events_df.columns[1:]])
        .dropna(subset="raised_at")
        .select(
            "transaction_sk",
            risk.risk_level().alias("risk_level"),
            "amount_eur",
            "raised_at",
            F.when(
                F.isnotnull("reviewed_at"), F.greatest("raised_at", "reviewed_at")
            ).alias("decided_at"),
        )
    )
    states_table = UpsertTable(
        spark, target, "review_states", states_df.schema, ["transaction_sk"]
    )
    run_batches(
        states_df,
        states_table.upsert,
        get_checkpoint_location(target, states_table.name),
        pace,
    )
    return compute_daily_backlog(states_table.read())
