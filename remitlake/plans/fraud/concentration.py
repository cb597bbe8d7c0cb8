"""Pareto analysis of how fraud alerts are concentrated among customers.

Cumulative shares are computed from a histogram of customers per alert count to avoid a global sort
of all customers. With n alerts there are fewer than sqrt(2n) + 1 distinct counts, so the histogram
fits in one task at any scale.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from remitlake import policy
from remitlake.functions.measures import (
    to_money,
    money_sum,
    coalesce_zero,
    percent,
    ratio,
    rounded_mean,
)
from remitlake.functions.risk import is_alert
from remitlake.session import checkpoint
from remitlake.sources import star


def top_fraud_customers(
    spark: SparkSession,
    source: str,
    *,
    threshold: float = policy.ALERT_SCORE,
    top: int = 50,
) -> DataFrame:
    """Return the customer versions with the most all-time alerts. The threshold is inclusive here."""
    measures = {
        "total_transactions": F.count("*"),
        "fraud_alerts": F.count_if(F.col("fraud_score") >= threshold),
        "avg_fraud_score": rounded_mean("fraud_score", 4),
    }
    return (
        star.read_facts(spark, source)
        .groupBy("customer_sk")
        .agg(*[measure.alias(name) for name, measure in measures.items()])
        .join(star.read_customers(spark, source).rows, "customer_sk")
        .select("customer_sk", "residency_cd", *measures)
        .orderBy(F.desc("fraud_alerts"), "customer_sk")
        .limit(top)
    )


def fraud_pareto(
    spark: SparkSession,
    source: str,
    *,
    threshold: float = policy.ALERT_SCORE,
    priority_share: float = 0.8,
    top: int = 100,
) -> DataFrame:
    """Rank current customers by alert count and flag those within the cumulative ``priority_share``.

    Customers with the same alert count have the same cumulative share, and so the same priority.
    """
    customer_alerts_df = checkpoint(
        star.read_facts(spark, source)
        .groupBy("customer_sk")
        .agg(
            F.count("*").alias("total_tx"),
            F.count_if(is_alert(threshold)).alias("fraud_alerts"),
            money_sum("amount_eur").alias("lifetime_volume_eur"),
        )
        .filter(F.col("fraud_alerts") > 0)
        .join(
            star.read_customers(spark, source)
            .open()
            .select("customer_sk", "cpf_token", "current_residency_cd"),
            "customer_sk",
        )
    )
    cumulative_window = Window.orderBy(F.desc("fraud_alerts"))
    global_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    alert_sum = F.sum(F.col("fraud_alerts") * F.col("count"))
    histogram_df = (
        customer_alerts_df.groupBy("fraud_alerts")
        .count()
        .select(
            "fraud_alerts",
            alert_sum.over(cumulative_window).alias("cumulative_alerts"),
            alert_sum.over(global_window).alias("all_alerts"),
            F.sum("count").over(global_window).alias("all_customers"),
        )
    )
    rank_order = [F.desc("fraud_alerts"), "customer_sk"]
    rank = F.row_number().over(Window.orderBy(*rank_order)).cast("bigint")
    top_customers_df = (
        customer_alerts_df.orderBy(*rank_order)
        .limit(top)
        .withColumn("customer_rank", rank)
    )
    value_per_alert = F.round(F.col("lifetime_volume_eur") / F.col("fraud_alerts"), 2)
    is_high_priority = ratio("cumulative_alerts", "all_alerts") <= priority_share
    return (
        top_customers_df.join(histogram_df, "fraud_alerts")
        .select(
            "customer_rank",
            "customer_sk",
            "cpf_token",
            "current_residency_cd",
            "total_tx",
            "fraud_alerts",
            "lifetime_volume_eur",
            percent("fraud_alerts", "all_alerts").alias("pct_of_total_alerts"),
            percent("cumulative_alerts", "all_alerts").alias("cumulative_pct"),
            percent("customer_rank", "all_customers", places=1).alias(
                "customer_percentile"
            ),
            to_money(value_per_alert).alias("eur_value_per_alert"),
            F.when(is_high_priority, "TOP 20% (High Priority)")
            .otherwise("Lower Priority")
            .alias("intervention_priority"),
        )
        .orderBy("customer_rank")
    )


def alert_concentration(
    spark: SparkSession, source: str, *, threshold: float = policy.ALERT_SCORE
) -> DataFrame:
    """Compute the fewest customers covering 80% of alerts and the top decile's share, per residency."""
    customer_dim = star.read_customers(spark, source)
    version_alerts_df = (
        star.read_facts(spark, source)
        .filter(is_alert(threshold))
        .groupBy("customer_sk")
        .count()
    )
    histogram_df = (
        customer_dim.rows.join(version_alerts_df, "customer_sk", "left")
        .groupBy("customer_id")
        .agg(
            F.max_by("residency_cd", F.struct(*customer_dim.order)).alias(
                "residency_cd"
            ),
            coalesce_zero(F.sum("count")).alias("alerts_each"),
        )
        .groupBy("residency_cd", "alerts_each")
        .agg(F.count("*").alias("customers"), F.sum("alerts_each").alias("alerts"))
    )
    country_window = Window.partitionBy("residency_cd")
    preceding_window = country_window.orderBy(F.desc("alerts_each")).rowsBetween(
        Window.unboundedPreceding, -1
    )

    def clamp_to_bucket_size(required: Column) -> Column:
        """Round ``required`` up and clamp it between 0 and the histogram bucket's customer count."""
        return F.least(F.col("customers"), F.greatest(F.ceil(required), F.lit(0)))

    # Scale alert counts by 5 so that the 80% target is an integer.
    scaled_shortfall = 4 * F.sum("alerts").over(country_window) - 5 * coalesce_zero(
        F.sum("alerts").over(preceding_window)
    )
    decile_remaining = F.sum("customers").over(country_window) / 10 - coalesce_zero(
        F.sum("customers").over(preceding_window)
    )
    return (
        histogram_df.withColumns(
            {
                "needed": clamp_to_bucket_size(
                    ratio(scaled_shortfall, 5 * F.col("alerts_each"))
                ),
                "top_decile_alerts": clamp_to_bucket_size(decile_remaining)
                * F.col("alerts_each"),
            }
        )
        .groupBy("residency_cd")
        .agg(
            F.sum("customers").alias("customers"),
            F.sum("alerts").alias("alerts"),
            F.sum("needed").alias("customers_for_80_pct"),
            ratio(F.sum("needed"), F.sum("customers")).alias("customer_share"),
            ratio(F.sum("top_decile_alerts"), F.sum("alerts")).alias(
                "top_decile_alert_share"
            ),
        )
    )
