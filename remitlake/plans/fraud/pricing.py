"""Risk-based transfer pricing using each corridor's live fraud rate."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitlake import clock, policy
from remitlake.functions.measures import to_money, money_sum, coalesce_zero, ratio
from remitlake.functions.risk import is_alert
from remitlake.operators.pick import last_per_key
from remitlake.plans.fraud.rates import CORRIDOR_COLUMNS
from remitlake.session import checkpoint
from remitlake.sources import star, transfers
from remitlake.sources.tables import Table, read_table

_BASIS_POINTS = 10_000
_DEFAULT_LOSS_RATE = 0.1


def get_current_fees(fees_df: DataFrame, now: datetime) -> DataFrame:
    """Return each corridor's latest ``base_fee_bps`` and ``max_fee_bps`` effective as of ``now``."""
    effective_df = fees_df.dropna(subset=[*CORRIDOR_COLUMNS, "base_fee_bps"]).filter(
        F.col("effective_from") <= now
    )
    return last_per_key(
        effective_df, CORRIDOR_COLUMNS, ["effective_from", "fee_id"]
    ).drop("effective_from", "fee_id")


def _realized_loss_rate(
    fact_df: DataFrame, losses_df: DataFrame, now: datetime, threshold: float
) -> float:
    """Return the transfers' write-offs, net of recoveries, per euro of alerted volume."""
    losses_by_tx = (
        losses_df.filter(F.col("booked_at") <= now).distinct().groupBy("transaction_sk")
    )
    loss_rate = (
        fact_df.join(
            losses_by_tx.agg(F.sum("loss_eur").alias("loss_eur")),
            "transaction_sk",
            "left",
        )
        .agg(ratio(F.sum("loss_eur"), money_sum("amount_eur", is_alert(threshold))))
        .first()[0]
    )
    return _DEFAULT_LOSS_RATE if loss_rate is None else max(loss_rate, 0.0)


def corridor_risk_pricing(
    spark: SparkSession,
    source: str,
    *,
    now: datetime | None = None,
    live_hours: int = 24,
    baseline_days: int = 90,
    prior_transfers: int = 200,
    base_fee_bps: int = 100,
    max_fee_bps: int = 300,
    loss_per_alert: float | None = None,
    threshold: float = policy.ALERT_SCORE,
) -> DataFrame:
    """Compute a fee for each corridor that covers the expected losses at its live fraud rate.

    The live rate is computed from the topic's accepted records in the last ``live_hours``. To keep
    a few alerts from repricing a low-volume corridor, it is smoothed toward the corridor's baseline
    from the fact table, which is in turn smoothed toward the global rate. At each step the prior
    has the weight of ``prior_transfers`` transfers. The fee is the base fee plus the smoothed rate
    times ``loss_per_alert`` (the fraction of a flagged amount that is lost), capped at the maximum.

    Base and maximum fees come from ``corridor_fees``, falling back to the parameters for unlisted
    corridors. ``loss_per_alert`` defaults to the baseline period's realized loss rate from
    ``fraud_losses``, or 10% if no losses are booked.
    """
    now = now or clock.now(spark)
    live_start = now - timedelta(hours=live_hours)
    baseline_start = live_start - timedelta(days=baseline_days)
    input_cols = [*CORRIDOR_COLUMNS, "fraud_score", "amount_eur"]
    ingested_at = F.col("ingestion_timestamp")
    event_time = F.col("event_time")
    baseline_df = star.read_facts(spark, source).filter(
        (ingested_at > baseline_start) & (ingested_at <= live_start)
    )
    messages_df = read_table(spark, source, "remit_messages", spread=True)
    live_df = transfers.accepted_records(messages_df, [*input_cols, "event_time"])
    live_df = live_df.filter((event_time > live_start) & (event_time <= now))

    if loss_per_alert is None:
        losses_df = Table(spark, source, "fraud_losses").read_or_empty()
        loss_per_alert = _realized_loss_rate(baseline_df, losses_df, now, threshold)
    current_fees_df = get_current_fees(
        Table(spark, source, "corridor_fees").read_or_empty(), now
    )
    is_unlisted = F.isnull("base_fee_bps")
    default_fees = {"base_fee_bps": base_fee_bps, "max_fee_bps": max_fee_bps}

    is_live = F.col("live")
    is_flagged = is_alert(threshold)
    corridors_df = checkpoint(
        baseline_df.select(*input_cols, F.lit(False).alias("live"))
        .unionByName(live_df.select(*input_cols, F.lit(True).alias("live")))
        .groupBy(*CORRIDOR_COLUMNS)
        .agg(
            F.count_if(~is_live).alias("baseline_transactions"),
            F.count_if(~is_live & is_flagged).alias("baseline_alerts"),
            F.count_if(is_live).alias("live_transactions"),
            F.count_if(is_live & is_flagged).alias("live_alerts"),
            money_sum("amount_eur", is_live).alias("live_volume_eur"),
        )
        .join(current_fees_df, list(CORRIDOR_COLUMNS), "left")
        .withColumns(
            {
                name: F.when(is_unlisted, fee).otherwise(F.col(name))
                for name, fee in default_fees.items()
            }
        )
    )
    global_rate = ratio(F.sum("baseline_alerts"), F.sum("baseline_transactions"))
    rate = F.lit(corridors_df.agg(coalesce_zero(global_rate)).first()[0])
    pricing_exprs = {}
    for period in ("baseline", "live"):
        total_weight = F.col(f"{period}_transactions") + prior_transfers
        rate = F.coalesce(
            ratio(F.col(f"{period}_alerts") + prior_transfers * rate, total_weight),
            rate,
        )
        pricing_exprs[f"{period}_fraud_rate"] = rate
        surcharge = F.round(rate * loss_per_alert * _BASIS_POINTS).cast("int")
        pricing_exprs[f"{period}_fee_bps"] = F.least(
            surcharge + F.col("base_fee_bps"), "max_fee_bps"
        )

    fee_change_bps = F.col("live_fee_bps") - F.col("baseline_fee_bps")
    return corridors_df.withColumns(pricing_exprs).withColumns(
        {
            "action": F.when(fee_change_bps > 0, "RAISE")
            .when(fee_change_bps < 0, "LOWER")
            .otherwise("HOLD"),
            "fee_change_eur": to_money(
                F.col("live_volume_eur") * fee_change_bps / _BASIS_POINTS
            ),
        }
    )
