"""Transfer risk and latency SLA labels shared by batch reports and streaming jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from remitlake import policy


def is_alert(threshold: float = policy.ALERT_SCORE) -> Column:
    """Return whether ``fraud_score`` is strictly above the threshold, or null for unscored rows."""
    return F.col("fraud_score") > threshold


def fraud_label(threshold: float = policy.ALERT_SCORE) -> Column:
    """Return 1 for alerts and 0 for all other rows, including unscored ones."""
    return F.when(is_alert(threshold), 1).otherwise(0)


def risk_level() -> Column:
    """Classify an alert's severity by its ``fraud_score``."""
    return (
        F.when(is_alert(policy.CRITICAL_SCORE), "CRITICAL")
        .when(is_alert(policy.HIGH_SCORE), "HIGH")
        .otherwise("ELEVATED")
    )


def velocity_flag(
    transfers_last_hour: str, limit: int = policy.VELOCITY_LIMIT
) -> Column:
    """Flag customers who made more than ``limit`` transfers within an hour."""
    return F.when(F.col(transfers_last_hour) > limit, "VELOCITY_ANOMALY").otherwise(
        "NORMAL"
    )


def amount_flag(limit_eur: int = policy.LARGE_AMOUNT_EUR) -> Column:
    """Flag rows whose ``amount_eur`` exceeds the limit."""
    return F.when(F.col("amount_eur") > limit_eur, "LARGE_AMOUNT").otherwise("STANDARD")


def sla_status(p99_ms: Column, target_ms: int = policy.LATENCY_TARGET_MS) -> Column:
    """Label the SLA as met if p99 latency is below the target. A null latency counts as a breach."""
    return F.when(p99_ms < target_ms, "SLA_MET").otherwise("SLA_BREACH")
