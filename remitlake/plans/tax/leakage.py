"""Reconcile tax withheld with tax due."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitlake import policy
from remitlake.functions.measures import to_money, coalesce_zero, ratio, apply_rate
from remitlake.operators.joins import skew_lookup_join
from remitlake.schemas import MONEY_TOTAL
from remitlake.sources import bulletins, star
from remitlake.sources.tables import read_table


def tax_leakage_quarterly(spark: SparkSession, source: str) -> DataFrame:
    """Report tax withheld, tax due and the uncollected share by fiscal quarter and residency.

    Facts are pre-aggregated by customer and quarter before joining customers, the only large dimension.
    """
    quarter_key = ["fiscal_year_ie", "quarter"]
    return (
        star.read_facts(spark, source)
        .join(read_table(spark, source, "date_dim"), "date_sk")
        .join(read_table(spark, source, "taxrate_dim"), "tax_period_sk")
        .groupBy("customer_sk", *quarter_key)
        .agg(
            F.sum("tax_withheld_eur").alias("withheld"),
            F.sum(F.col("amount_eur") * F.col("rate_pct")).alias("due"),
        )
        .join(star.read_customers(spark, source).rows, "customer_sk")
        .groupBy(*quarter_key, F.col("residency_cd").alias("country"))
        .agg(
            F.sum("withheld").cast(MONEY_TOTAL).alias("total_tax_withheld"),
            F.sum("due").cast("decimal(31,6)").alias("expected_tax"),
        )
        .withColumn(
            "leakage_pct",
            ratio(F.col("expected_tax") - F.col("total_tax_withheld"), "expected_tax"),
        )
        .orderBy(F.desc("leakage_pct"), "fiscal_year_ie", "quarter", "country")
    )


def tax_leakage_kpi(spark: SparkSession, source: str) -> DataFrame:
    """Report the tax gap (withheld minus due) as a share of volume, per business day and overall.

    The grand total row has a null ``date_sk``. A negative gap indicates under-withholding.
    """
    tax_gap = F.col("tax_withheld_eur") - F.col("amount_eur") * F.col("rate_pct")
    daily_totals = (
        star.read_facts(spark, source)
        .join(read_table(spark, source, "taxrate_dim"), "tax_period_sk")
        .groupBy("date_sk")
        .agg(
            F.sum(tax_gap).alias("tax_gap_eur"),
            F.sum("amount_eur").alias("total_amount_eur"),
        )
    )
    total_exprs = [
        F.sum(field.name).cast(field.dataType).alias(field.name)
        for field in daily_totals.schema[1:]
    ]
    all_totals = daily_totals.unionByName(
        daily_totals.agg(*total_exprs), allowMissingColumns=True
    )
    return all_totals.withColumn(
        "leakage_pct", ratio("tax_gap_eur", "total_amount_eur")
    )


def tax_under_withholding(spark: SparkSession, source: str) -> DataFrame:
    """Return under-withheld transfers, flagging those that a treaty claim may explain."""
    rates = read_table(spark, source, "taxrate_dim").withColumn(
        "tax_year", F.year("effective_date")
    )
    tax_due = apply_rate("amount_eur", "rate_pct").cast("decimal(16,2)")
    under_withheld = (
        star.read_facts(spark, source)
        .filter(F.col("amount_eur") > 0)
        .join(rates, "tax_period_sk")
        .withColumns(
            {
                "due_eur": tax_due,
                "shortfall_eur": tax_due - coalesce_zero("tax_withheld_eur"),
            }
        )
        .filter(F.col("shortfall_eur") > policy.ROUNDING_TOLERANCE)
        .join(star.read_customers(spark, source).rows, "customer_sk", "left")
    )
    claim_key = ["customer_id", "tax_year", "country_cd"]
    distinct_claims = (
        read_table(spark, source, "treaty_claims").select(claim_key).distinct()
    )
    return skew_lookup_join(
        under_withheld,
        distinct_claims.withColumn("claimed", F.lit(True)),
        claim_key,
        "left",
    ).select(
        "transaction_sk",
        "customer_id",
        "due_eur",
        "shortfall_eur",
        F.col("claimed").isNotNull().alias("has_claim"),
    )


def tax_rate_restatement(spark: SparkSession, source: str) -> DataFrame:
    """Report how each rate correction in the bulletins would change the tax due. Nothing is written."""
    feeds = read_table(spark, source, "regulatory_feeds", spread=True)
    latest_rates = bulletins.get_latest_rates(bulletins.parse_rate_entries(feeds))
    volumes = (
        star.read_facts(spark, source)
        .groupBy("tax_period_sk")
        .agg(
            F.count("*").alias("transactions"), F.sum("amount_eur").alias("amount_eur")
        )
    )
    old_rate = F.col("old_rate")
    new_rate = F.col("new_rate")
    return (
        read_table(spark, source, "taxrate_dim")
        .withColumnRenamed("rate_pct", "old_rate")
        .join(
            latest_rates.withColumnRenamed("rate_pct", "new_rate"),
            list(bulletins.RATE_KEY),
        )
        .filter(~old_rate.eqNullSafe(new_rate))
        .join(volumes, "tax_period_sk", "left")
        .select(
            "tax_period_sk",
            *bulletins.RATE_KEY,
            old_rate,
            new_rate,
            coalesce_zero("transactions").alias("transactions"),
            to_money("amount_eur").alias("amount_eur"),
            (to_money("amount_eur") * (new_rate - old_rate)).alias("tax_change_eur"),
        )
    )
