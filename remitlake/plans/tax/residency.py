"""Customer residency history and the correlation between residency changes and treaty claims."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from remitlake import clock, policy
from remitlake.functions import parsing, utc
from remitlake.functions.measures import is_true, coalesce_zero
from remitlake.operators.ordered import with_bounded_window
from remitlake.operators.scd import Scd2Dimension
from remitlake.sources import star
from remitlake.sources.tables import read_table


def with_residency_changes(customers: Scd2Dimension) -> DataFrame:
    """Add ``previous_residency_cd`` and a ``moved`` flag to each customer version.

    ``moved`` is false if either the previous or the current residency is null.
    """
    versions = with_bounded_window(
        customers.rows,
        [customers.key],
        customers.order,
        lambda window: {"previous_residency_cd": F.lag("residency_cd").over(window)},
        before=1,
    )
    residency_changed = F.col("previous_residency_cd") != F.col("residency_cd")
    return versions.withColumn("moved", is_true(residency_changed))


def residency_periods_rebuild(spark: SparkSession, source: str) -> DataFrame:
    """Rebuild each customer's contiguous residency periods from the dates in all KYC submissions.

    Conflicts on a start date resolve to the latest submission, with ties going to IE. Declarations are
    deduplicated per customer and date first, so window partition size is bounded by the number of dates.
    """
    declarations = (
        read_table(spark, source, "kyc_profiles")
        .select("customer_id", "ingestion_timestamp", F.inline("residency"))
        .withColumn("period_start", parsing.parse_strict_date(F.col("startDate")))
        .filter(
            F.col("country").isin(*policy.COUNTRIES) & F.col("period_start").isNotNull()
        )
        .groupBy("customer_id", "period_start")
        .agg(
            F.max(F.struct("ingestion_timestamp", "country"))["country"].alias(
                "residency_cd"
            )
        )
    )
    customer_window = Window.partitionBy("customer_id").orderBy("period_start")
    return (
        declarations.withColumn("before", F.lag("residency_cd").over(customer_window))
        .filter(~F.col("residency_cd").eqNullSafe(F.col("before")))
        .select(
            "customer_id",
            F.row_number().over(customer_window).alias("period_no"),
            "residency_cd",
            "period_start",
            F.lead("period_start").over(customer_window).alias("period_end"),
        )
    )


def residency_days_by_year(
    spark: SparkSession, source: str, *, today: date | None = None
) -> DataFrame:
    """Count each customer's days of residency per country and tax year, through ``today``.

    Each day is attributed to the version in effect at 00:00 UTC. Residency periods are measured as
    date ranges split at year boundaries, without exploding them into one row per day.
    """
    today = today or clock.today(spark)
    effective_date = F.date_add(utc.day(F.timestamp_micros(F.unix_micros("at") - 1)), 1)
    customer_window = Window.partitionBy("customer_id").orderBy("stay_from")
    residency_periods = (
        star.read_customers(spark, source)
        .timeline(["residency_cd"])
        .groupBy("customer_id", effective_date.alias("stay_from"))
        .agg(F.max_by("version", "at").alias("version"))
        .filter(F.col("stay_from") <= today)
        .withColumn(
            "stay_through",
            F.coalesce(
                F.date_sub(F.lead("stay_from").over(customer_window), 1), F.lit(today)
            ),
        )
        .filter(F.col("version").isNotNull())
    )
    first_day = F.greatest("stay_from", F.make_date("tax_year", F.lit(1), F.lit(1)))
    last_day = F.least("stay_through", F.make_date("tax_year", F.lit(12), F.lit(31)))
    return (
        residency_periods.withColumn(
            "tax_year",
            F.explode(F.sequence(F.year("stay_from"), F.year("stay_through"))),
        )
        .groupBy("customer_id", "tax_year", "version.residency_cd")
        .agg(
            F.sum(F.datediff(last_day, first_day) + 1).cast("int").alias("days"),
            F.min(first_day).alias("first_day"),
            F.max(last_day).alias("last_day"),
        )
    )


def residency_moves_vs_claims(spark: SparkSession, source: str) -> DataFrame:
    """Correlate the number of residency changes per customer with treaty claim counts and amounts."""
    move_counts = (
        with_residency_changes(star.read_customers(spark, source))
        .groupBy("customer_id")
        .agg(F.count_if("moved").alias("moves"))
    )
    claim_totals = (
        read_table(spark, source, "treaty_claims")
        .groupBy("customer_id")
        .agg(F.count("*").alias("claims"), F.sum("claimed_eur").alias("claimed_eur"))
    )
    has_moved = F.col("moves") > 0
    return move_counts.join(claim_totals, "customer_id", "left").agg(
        F.count("*").alias("customers"),
        F.count_if(has_moved).alias("movers"),
        F.avg(F.when(has_moved, coalesce_zero("claims"))).alias("avg_claims_movers"),
        F.avg(F.when(~has_moved, coalesce_zero("claims"))).alias("avg_claims_stayers"),
        _safe_corr(F.col("moves"), coalesce_zero("claims")).alias("corr_moves_claims"),
        _safe_corr(F.col("moves"), coalesce_zero("claimed_eur")).alias(
            "corr_moves_amount"
        ),
    )


def _safe_corr(x: Column, y: Column) -> Column:
    """Return Pearson's r, or null if either column is constant (where ``F.corr`` raises in ANSI mode)."""
    return F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
