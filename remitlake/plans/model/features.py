"""Training sets for the fraud model."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from remitlake import clock, policy
from remitlake.functions import utc
from remitlake.functions.measures import coalesce_zero, ratio
from remitlake.functions.risk import fraud_label, is_alert
from remitlake.operators.ordered import find_hot_keys, with_totals_as_of
from remitlake.session import stage_as_parquet
from remitlake.sources import catalog, star
from remitlake.sources.fact_table import FactTable
from remitlake.sources.tables import Table

TRAINING_DAYS = 90
HISTORY_LAG = timedelta(days=7)

# Days and hours are derived from epoch seconds to be independent of the session time zone. The
# REBALANCE hint lets Spark split a skewed customer key in the final join.
TRAINING_VIEW_SQL = """
WITH history AS (
  SELECT customer_sk, count(*) AS transfers, avg(fraud_score) AS score,
    count_if(fraud_score > {alert}D) AS alerts
  FROM {fact}
  WHERE ingestion_timestamp < timestamp_micros(unix_micros({now}) - {lag_micros})
  GROUP BY customer_sk
), customers AS (
  SELECT /*+ REBALANCE */ * FROM {customers} LEFT JOIN history USING (customer_sk) WHERE valid_to IS NULL
)
SELECT transaction_sk, if(fraud_score > {alert}D, 1, 0) AS fraud_label, amount_eur, amount_brl, fx_rate,
  int(pmod(floor(unix_seconds(ingestion_timestamp) / 3600), 24)) AS hour_of_day,
  dayofweek(date_from_unix_date(int(floor(unix_seconds(ingestion_timestamp) / 86400)))) AS day_of_week,
  origin_country, destination_country,
  if(origin_country = destination_country, 1, 0) AS domestic_flag,
  current_residency_cd,
  int(floor(unix_seconds({now}) / 86400) - floor(unix_seconds(valid_from) / 86400))
    AS days_since_residency_change,
  coalesce(transfers, 0) AS customer_historical_tx_count,
  coalesce(score, 0) AS customer_avg_fraud_score,
  coalesce(alerts, 0) AS customer_prior_fraud_count,
  kyc_verified, pci_compliant
FROM {fact} JOIN customers USING (customer_sk)
WHERE ingestion_timestamp >= timestamp_seconds((floor(unix_seconds({now}) / 86400) - {days}) * 86400)
"""


def with_history(
    customer_versions: DataFrame, fact: DataFrame, **cutoffs: datetime
) -> DataFrame:
    """Add each customer version's transfer count, mean score and alert count before each cutoff.

    Missing values default to 0. Each cutoff's keyword is used as its column prefix, as in
    ``history_tx_count``. All cutoffs are aggregated in a single scan.
    """
    timestamp = F.col("ingestion_timestamp")
    agg_exprs = {}
    for prefix, cutoff in cutoffs.items():
        agg_exprs[f"{prefix}_tx_count"] = F.count_if(timestamp < cutoff)
        agg_exprs[f"{prefix}_avg_score"] = F.avg(
            F.when(timestamp < cutoff, F.col("fraud_score"))
        )
        agg_exprs[f"{prefix}_fraud_count"] = F.count_if(
            (timestamp < cutoff) & is_alert()
        )
    history = (
        fact.filter(timestamp < max(cutoffs.values()))
        .groupBy("customer_sk")
        .agg(*[expr.alias(name) for name, expr in agg_exprs.items()])
    )
    zero_filled_columns = {name: coalesce_zero(name) for name in agg_exprs}
    return customer_versions.join(history, "customer_sk", "left").withColumns(
        zero_filled_columns
    )


def fraud_model_features(
    spark: SparkSession,
    source: str,
    *,
    now: datetime | None = None,
    days: int = TRAINING_DAYS,
    view: str = "fraud_model_features",
) -> DataFrame:
    """Create and return the training view of current customers' recent transfers.

    The view is persisted in the lake's database and reflects later loads. Unless ``now`` is given or
    set on the session, its time window is relative to query time.

    Customer history is a single snapshot taken a week before ``now``, so older rows have target
    leakage from their own and later scores. Measure accuracy on
    :func:`fraud_features_point_in_time`, which has no leakage.
    """
    now = now or clock.get_frozen_time(spark)
    query = TRAINING_VIEW_SQL.format(
        fact=FactTable(spark, source).declare(),
        customers=Table(spark, source, "customer_dim").declare(),
        now=f"TIMESTAMP '{now.isoformat()}'" if now else "current_timestamp()",
        lag_micros=utc.micros(HISTORY_LAG),
        days=int(days),
        alert=policy.ALERT_SCORE,
    )
    qualified_name = catalog.get_qualified_name(spark, source, view)
    spark.sql(f"CREATE OR REPLACE VIEW {qualified_name} AS {query}")
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {view} AS TABLE {qualified_name}")
    return spark.table(qualified_name)


def with_lagged_history(transfers: DataFrame, lag: timedelta) -> DataFrame:
    """Add aggregates over the customer's transfers that are more than ``lag`` older than each row."""
    score = F.col("fraud_score")
    sums = {
        "history_tx_count": F.lit(1),
        "history_fraud_count": fraud_label(),
        "history_scored": score.isNotNull().cast("int"),
        "history_score_sum": score,
    }
    maxima = {"history_max_score": score}
    event_micros = F.unix_micros("ingestion_timestamp")
    offset_micros = -utc.micros(lag) - 1

    window = Window.partitionBy("customer_sk").orderBy("micros")
    window = window.rangeBetween(Window.unboundedPreceding, offset_micros)
    agg_exprs = {
        name: coalesce_zero(F.sum(value).over(window)) for name, value in sums.items()
    }
    agg_exprs |= {name: F.max(value).over(window) for name, value in maxima.items()}

    hot_keys = find_hot_keys(
        transfers, ["customer_sk"], ["ingestion_timestamp", "transaction_sk"]
    )
    non_skewed_df = (
        transfers if hot_keys is None else hot_keys.rows_of_other_keys(transfers)
    )
    history = (
        non_skewed_df.withColumn("micros", event_micros)
        .withColumns(agg_exprs)
        .drop("micros")
    )
    if hot_keys is None:
        return history
    skewed_df = stage_as_parquet(hot_keys.rows_of_hot_keys(transfers))
    return history.unionByName(
        with_totals_as_of(
            skewed_df,
            skewed_df,
            "customer_sk",
            row_time=event_micros + offset_micros,
            event_time=event_micros,
            sums=sums,
            maxima=maxima,
        )
    )


def fraud_features_point_in_time(spark: SparkSession, source: str) -> DataFrame:
    """Build leakage-free features using only history more than a week older than each transfer."""
    transfers = star.read_timestamped_facts(spark, source).select(
        "transaction_sk", "customer_sk", "ingestion_timestamp", "fraud_score"
    )
    days_in_version = F.datediff(utc.day("ingestion_timestamp"), utc.day("valid_from"))
    return (
        with_lagged_history(transfers, HISTORY_LAG)
        .join(star.read_customers(spark, source).rows, "customer_sk")
        .select(
            "transaction_sk",
            fraud_label().alias("fraud_label"),
            "residency_cd",
            days_in_version.alias("days_in_version"),
            "history_tx_count",
            "history_fraud_count",
            coalesce_zero(ratio("history_score_sum", "history_scored")).alias(
                "history_avg_score"
            ),
            coalesce_zero("history_max_score").alias("history_max_score"),
        )
    )
