"""Exact order statistics, computed from histograms to avoid sorting a whole group in one task."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitlake.functions.measures import coalesce_zero, ratio
from remitlake.operators.ordered import with_running_totals
from remitlake.session import stage_as_parquet


def exact_quantile(
    df: DataFrame, keys: Sequence[str], value_col: str, probability: float
) -> DataFrame:
    """Compute the non-null count ``n``, ``maximum`` and exact ``quantile`` of ``value_col`` per key.

    The quantile is the value at ascending rank ceil(probability * n), without interpolation.
    """
    fraction = Fraction(str(probability))
    histogram_df = (
        df.filter(F.col(value_col).isNotNull()).groupBy(*keys, value_col).count()
    )
    histogram_df = stage_as_parquet(histogram_df)
    group_sizes_df = histogram_df.groupBy(F.struct(*keys).alias("_key")).agg(
        F.sum("count").alias("n")
    )
    cumulative_df = with_running_totals(histogram_df, keys, [value_col], sums=["count"])
    return (
        cumulative_df.withColumn("_key", F.struct(*keys))
        .join(group_sizes_df.hint("rebalance"), "_key")
        .filter(
            F.col("count") * fraction.denominator >= F.col("n") * fraction.numerator
        )
        .groupBy(*keys, "n")
        .agg(F.min(value_col).alias("quantile"), F.max(value_col).alias("maximum"))
    )


def classifier_metrics(
    df: DataFrame,
    label_col: str,
    score_col: str,
    threshold: float,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Compute counts, precision, recall and exact AUC for a 0/1 label, per key or overall.

    A row is predicted positive if its score exceeds ``threshold``. The AUC is the fraction of
    (positive, negative) pairs that the score ranks correctly, with ties counting as half. It is
    derived from the cumulative count of negatives at each score, which avoids a cross join.
    """
    histogram_df = stage_as_parquet(
        df.groupBy(*keys, score_col).agg(
            F.count_if(F.col(label_col) == 1).alias("positives"),
            F.count_if(F.col(label_col) == 0).alias("negatives"),
            F.lit(0).alias("_all"),
        )
    )
    cumulative_df = with_running_totals(
        histogram_df.withColumn("negatives_so_far", F.col("negatives")),
        keys or ["_all"],
        [score_col],
        sums=["negatives_so_far"],
    )
    positives = F.col("positives")
    negatives = F.col("negatives")
    predicted_positive = F.col(score_col) > threshold
    totals_df = cumulative_df.groupBy(*keys).agg(
        coalesce_zero(F.sum(positives)).alias("positives"),
        coalesce_zero(F.sum(negatives)).alias("negatives"),
        coalesce_zero(F.sum(F.when(predicted_positive, positives))).alias(
            "true_positives"
        ),
        coalesce_zero(F.sum(F.when(predicted_positive, negatives))).alias(
            "false_positives"
        ),
        F.sum(positives * (F.col("negatives_so_far") - negatives / 2)).alias(
            "ordered_pairs"
        ),
    )
    return totals_df.select(
        *keys,
        (positives + negatives).alias("examples"),
        "positives",
        "true_positives",
        "false_positives",
        ratio(
            "true_positives", F.col("true_positives") + F.col("false_positives")
        ).alias("precision"),
        ratio("true_positives", positives).alias("recall"),
        ratio("ordered_pairs", positives.cast("double") * negatives).alias("auc"),
    )
