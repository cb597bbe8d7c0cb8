"""Row-level security for transfers.

A grant specifies a residency and a channel, either of which may be the wildcard ``*``. Only four such
patterns can match a row, so access is checked by equality, avoiding a cross join of rows and grants.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from remitlake import clock
from remitlake.functions.measures import to_money, coalesce_zero
from remitlake.session import get_setting
from remitlake.sources import star
from remitlake.sources.tables import read_table

WILDCARD = "*"
VIEWER_SETTING = "spark.remitlake.viewer"


def _is_active(now: datetime) -> Column:
    return F.col("expires_at").isNull() | (F.col("expires_at") > now)


def _pattern(residency: Column | str, channel: Column | str) -> Column:
    return F.named_struct(F.lit("residency_cd"), residency, F.lit("channel"), channel)


def _covering_patterns() -> Column:
    residencies = (F.col("residency_cd"), F.lit(WILDCARD))
    channels = (F.col("channel"), F.lit(WILDCARD))
    return F.array(
        *[
            _pattern(residency, channel)
            for residency in residencies
            for channel in channels
        ]
    )


def _active_grant_patterns(grants: DataFrame, now: datetime) -> DataFrame:
    """Return ``(viewer, pattern)`` for active grants with a non-null viewer, residency and channel."""
    valid_grants = grants.filter(_is_active(now)).dropna(
        subset=["viewer", "residency_cd", "channel"]
    )
    return valid_grants.select(
        "viewer", _pattern("residency_cd", "channel").alias("pattern")
    )


def _read_residencies(spark: SparkSession, source: str) -> DataFrame:
    return star.read_customers(spark, source).rows.select("customer_sk", "residency_cd")


def row_level_view(
    spark: SparkSession,
    source: str,
    *,
    viewer: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Return the transfers visible under a viewer's active grants.

    Overlapping grants do not duplicate rows. The viewer must be passed in or set in the session config.
    """
    viewer = get_setting(spark, VIEWER_SETTING) if viewer is None else viewer
    if viewer is None:
        raise ValueError(f"Name a viewer or set {VIEWER_SETTING}")
    now = now or clock.now(spark)
    grants = _active_grant_patterns(read_table(spark, source, "access_grants"), now)
    granted_patterns = (
        grants.filter(F.col("viewer") == viewer).agg(F.collect_set("pattern")).scalar()
    )
    return (
        star.read_facts(spark, source)
        .join(_read_residencies(spark, source), "customer_sk", "left")
        .filter(F.arrays_overlap(granted_patterns, _covering_patterns()))
        .select(
            "transaction_sk",
            "customer_sk",
            "residency_cd",
            "channel",
            "amount_eur",
            "ingestion_timestamp",
        )
    )


def access_review(
    spark: SparkSession, source: str, *, now: datetime | None = None
) -> DataFrame:
    """Compute the transfer count, customer count and EUR volume visible to each viewer.

    Customers with the same residency who used the same granted channels have identical visibility.
    They are pre-aggregated into cohorts before the join to grants, which keeps distinct counts exact
    without producing a row per viewer and customer.
    """
    now = now or clock.now(spark)
    grants = read_table(spark, source, "access_grants")
    patterns = _active_grant_patterns(grants, now)
    granted_channels = patterns.agg(F.collect_set("pattern.channel")).scalar()
    channel = F.when(
        F.array_contains(granted_channels, F.col("channel")), F.col("channel")
    )
    agg_exprs = [F.sum("transfers").alias("transfers"), F.sum("eur").alias("eur")]
    cohort_totals = (
        star.read_facts(spark, source)
        .withColumn("channel", channel)
        .groupBy("customer_sk", "channel")
        .agg(F.count("*").alias("transfers"), F.sum("amount_eur").alias("eur"))
        .withColumn(
            "channels_used",
            F.sort_array(
                F.collect_list(F.struct("channel")).over(
                    Window.partitionBy("customer_sk")
                )
            ),
        )
        .join(_read_residencies(spark, source), "customer_sk", "left")
        .groupBy("residency_cd", "channels_used", "channel")
        .agg(*agg_exprs, F.count("*").alias("customers"))
    )
    viewer_totals = (
        cohort_totals.withColumn("pattern", F.explode(_covering_patterns()))
        .join(patterns, "pattern")
        .drop("pattern")
        .distinct()
        .groupBy("viewer", "residency_cd", "channels_used", "customers")
        .agg(*agg_exprs)
        .groupBy("viewer")
        .agg(*agg_exprs, F.sum("customers").alias("customers"))
    )
    return (
        grants.dropna(subset="viewer")
        .groupBy("viewer")
        .agg(F.count_if(_is_active(now)).alias("live_grants"))
        .join(viewer_totals, "viewer", "left")
        .select(
            "viewer",
            "live_grants",
            coalesce_zero("transfers").alias("visible_rows"),
            coalesce_zero("customers").alias("visible_customers"),
            to_money("eur").alias("visible_eur"),
        )
    )
