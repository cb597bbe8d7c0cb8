"""Monitor the live fraud score's performance against investigator labels, and its feature drift."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from remitlake import policy
from remitlake.functions import utc
from remitlake.functions.measures import is_true, to_money, coalesce_zero, ratio
from remitlake.operators.statistics import classifier_metrics
from remitlake.sources import star

# Bin edges for the numeric features. A value equal to an edge falls in the lower bin.
DRIFT_BIN_EDGES = {
    "amount_eur": (100, 500, 1_000, 5_000, 10_000),
    "fraud_score": (0.2, 0.4, 0.6, 0.8),
}


def fraud_score_monitor(
    spark: SparkSession,
    source: str,
    *,
    threshold: float = policy.ALERT_SCORE,
    auc_target: float = policy.AUC_TARGET,
) -> DataFrame:
    """Compute the live score's monthly AUC, precision and recall, flagging AUC below the target."""
    labeled_df = (
        star.judged_facts(spark, source)
        .filter(
            F.col("fraud_score").isNotNull() & F.col("ingestion_timestamp").isNotNull()
        )
        .withColumn("month_start", utc.month("ingestion_timestamp"))
    )
    metrics = classifier_metrics(
        labeled_df, "confirmed_fraud", "fraud_score", threshold, ["month_start"]
    )
    return metrics.select(
        "month_start",
        F.col("examples").alias("reviewed"),
        F.col("positives").alias("frauds"),
        "auc",
        "precision",
        "recall",
        is_true(F.col("auc") < auc_target).alias("alert"),
    )


def fraud_threshold_curve(spark: SparkSession, source: str) -> DataFrame:
    """Compute precision, recall and detected fraud volume at each threshold from 0 to 100 percent.

    Each transfer is bucketed by the highest threshold that flags it, or -1 if none does. The curve
    is computed from cumulative sums over those 102 buckets.
    """
    score = F.col("fraud_score")
    is_fraud = F.col("confirmed_fraud") == 1
    nearest_pct = F.rint(F.least(F.greatest(score, F.lit(0)), F.lit(1)) * 100).cast(
        "int"
    )
    threshold_bucket = F.when(score > nearest_pct / 100, nearest_pct).otherwise(
        nearest_pct - 1
    )
    labeled_df = (
        star.judged_facts(spark, source)
        .filter(score.isNotNull())
        .select(
            threshold_bucket.alias("threshold_pct"), "confirmed_fraud", "amount_eur"
        )
    )
    all_thresholds = spark.range(101, numPartitions=1).select(
        F.col("id").cast("int").alias("threshold_pct")
    )
    window = Window.orderBy(F.desc("threshold_pct"))
    true_positives = F.sum("frauds").over(window)
    false_positives = F.sum("legitimate").over(window)
    false_negatives = coalesce_zero(
        F.sum("frauds").over(window.rowsBetween(1, Window.unboundedFollowing))
    )
    return (
        labeled_df.unionByName(all_thresholds, allowMissingColumns=True)
        .groupBy("threshold_pct")
        .agg(
            F.count_if(is_fraud).alias("frauds"),
            F.count_if(~is_fraud).alias("legitimate"),
            F.sum(F.when(is_fraud, F.col("amount_eur"))).alias("fraud_eur"),
        )
        .select(
            "threshold_pct",
            true_positives.alias("true_positives"),
            false_positives.alias("false_positives"),
            false_negatives.alias("false_negatives"),
            ratio(true_positives, true_positives + false_positives).alias("precision"),
            ratio(true_positives, true_positives + false_negatives).alias("recall"),
            to_money(F.sum("fraud_eur").over(window)).alias("caught_eur"),
        )
        .filter(F.col("threshold_pct") >= 0)
    )


def _bin_index(feature: str) -> Column:
    return sum((F.col(feature) > edge).cast("int") for edge in DRIFT_BIN_EDGES[feature])


def fraud_feature_drift(spark: SparkSession, source: str) -> DataFrame:
    """Compute the month-over-month population stability index (PSI) of each feature.

    Additive smoothing of 0.5 per bin keeps the PSI finite when a bin is empty in either month.
    """
    bins = {feature: _bin_index(feature) for feature in DRIFT_BIN_EDGES} | {
        "hour_of_day": utc.hour("ingestion_timestamp"),
        "origin_country": F.col("origin_country"),
    }
    bin_counts = (
        star.read_timestamped_facts(spark, source)
        .groupBy(
            utc.month("ingestion_timestamp").alias("month"),
            *[expr.alias(feature) for feature, expr in bins.items()],
        )
        .count()
        .unpivot(
            ["month", "count"],
            [F.col(name).cast("string") for name in bins],
            "feature",
            "bin",
        )
    )

    def sum_counts(months_ago: int) -> Column:
        return coalesce_zero(
            F.sum(F.when(F.col("months_ago") == months_ago, F.col("count")))
        )

    paired_counts = (
        bin_counts.withColumn("months_ago", F.explode(F.lit([0, 1])))
        .groupBy(
            "feature", F.add_months("month", "months_ago").alias("month_start"), "bin"
        )
        .agg(sum_counts(0).alias("current"), sum_counts(1).alias("previous"))
    )
    feature_month_window = Window.partitionBy("feature", "month_start")
    shares = {
        f"{name}_share": (F.col(name) + 0.5)
        / F.sum(F.col(name) + 0.5).over(feature_month_window)
        for name in ("current", "previous")
    }
    current_share, previous_share = map(F.col, shares)
    return (
        paired_counts.withColumns(shares)
        .groupBy("feature", "month_start")
        .agg(
            F.sum("current").alias("row_count"),
            F.count("*").cast("int").alias("bins"),
            F.sum(
                (current_share - previous_share) * F.log(current_share / previous_share)
            ).alias("psi"),
            F.sum("previous").alias("previous_rows"),
        )
        .filter((F.col("row_count") > 0) & (F.col("previous_rows") > 0))
        .drop("previous_rows")
    )
