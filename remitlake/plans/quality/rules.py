"""Data quality expectations for the fact table: reporting, row-level quarantine and daily gates."""

from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitlake import clock, policy
from remitlake.functions.measures import is_true, ratio
from remitlake.operators import expectations
from remitlake.operators.expectations import Expectation
from remitlake.operators.scd import Scd2Dimension
from remitlake.session import run_concurrently
from remitlake.sources import star
from remitlake.sources.tables import Table, resolve_target_folder


def _build_value_expectations() -> list[Expectation]:
    score = F.col("fraud_score")
    return [
        Expectation("transaction_id_not_null", F.col("transaction_id").isNotNull()),
        Expectation(
            "fraud_score_range", score.between(0, 1), applies=score.isNotNull()
        ),
        Expectation("amount_eur_positive", F.col("amount_eur") > 0, threshold=0.999),
    ]


def _build_customer_fk_expectation() -> Expectation:
    return Expectation("customer_sk_foreign_key", F.col("customer_known"))


def build_fact_expectations() -> list[Expectation]:
    """Return all fact table expectations. Apply :func:`with_customer_check` before evaluating them."""
    return [*_build_value_expectations(), _build_customer_fk_expectation()]


def with_customer_check(df: DataFrame, customers: Scd2Dimension) -> DataFrame:
    """Add ``customer_known``: true if ``customer_sk`` exists in the dimension, otherwise null."""
    customer_keys = customers.rows.select(
        "customer_sk", F.lit(True).alias("customer_known")
    )
    return df.join(customer_keys, "customer_sk", "left").select(
        *df.columns, "customer_known"
    )


def dq_expectation_report(spark: SparkSession, source: str) -> DataFrame:
    """Evaluate each fact table expectation against its threshold.

    Outcomes are counted per customer in a single scan; only those counts are joined to the dimension.
    """
    outcomes = [rule.outcome for rule in _build_value_expectations()]
    outcome_counts = (
        star.read_facts(spark, source).groupBy("customer_sk", *outcomes).count()
    )
    checked_counts = with_customer_check(
        outcome_counts, star.read_customers(spark, source)
    )
    return expectations.build_expectation_report(
        checked_counts.select("*", _build_customer_fk_expectation().outcome),
        build_fact_expectations(),
    )


def dq_quarantine_split(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Split the fact table into clean and quarantined rows, and return the quarantined rows.

    ``clean_facts`` holds valid rows unchanged; ``quarantined_facts`` holds the rest with ``failed_rules``.
    Scanning twice costs less than sorting or caching every row to route it in one pass.
    """
    target = resolve_target_folder(spark, target)
    rules = build_fact_expectations()
    checked_facts = with_customer_check(
        star.read_facts(spark, source), star.read_customers(spark, source)
    )
    is_valid = expectations.all_expectations_met(rules)
    invalid_facts = checked_facts.filter(~is_valid).withColumn(
        "failed_rules", expectations.failed_expectations(rules)
    )
    clean_table = Table(spark, target, "clean_facts")
    quarantine_table = Table(spark, target, "quarantined_facts")
    run_concurrently(
        spark,
        lambda: clean_table.replace(
            checked_facts.filter(is_valid).drop("customer_known")
        ),
        lambda: quarantine_table.replace(invalid_facts.drop("customer_known")),
    )
    return quarantine_table.read().select(
        "transaction_sk",
        "transaction_id",
        "customer_sk",
        "amount_eur",
        "fraud_score",
        "failed_rules",
    )


def dq_completeness_daily(
    spark: SparkSession,
    source: str,
    *,
    today: date | None = None,
    expected_rows: int = 55_000,
    target_ratio: float = policy.COMPLETENESS_TARGET,
) -> DataFrame:
    """Check whether a business day's ratio of loaded to expected rows exceeds ``target_ratio``."""
    today = today or clock.today(spark)
    completeness = ratio(F.count("*"), F.lit(expected_rows))
    return star.read_facts_for_business_day(spark, source, today).agg(
        F.count("*").alias("transaction_count"),
        completeness.alias("completeness_ratio"),
        is_true(completeness > target_ratio).alias("passes_check"),
    )


def dq_daily_gates(
    spark: SparkSession,
    source: str,
    *,
    completeness_target: float = policy.COMPLETENESS_TARGET,
    validity_target: float = policy.VALIDITY_TARGET,
) -> DataFrame:
    """Check completeness and validity per business day to find the days that degrade overall quality.

    A row is complete if every column the dashboards group or score by is non-null, and valid if it
    meets all expectations.
    """
    required_columns = [
        "ingestion_timestamp",
        "origin_country",
        "destination_country",
        "fraud_score",
    ]
    is_complete = reduce(and_, [F.col(name).isNotNull() for name in required_columns])
    is_valid = expectations.all_expectations_met(build_fact_expectations())
    return (
        with_customer_check(
            star.read_facts(spark, source), star.read_customers(spark, source)
        )
        .groupBy("date_sk")
        .agg(
            F.count("*").alias("transactions"),
            ratio(F.count_if(is_complete), F.count("*")).alias("completeness"),
            ratio(F.count_if(is_valid), F.count("*")).alias("validity"),
        )
        .withColumn(
            "passed",
            (F.col("completeness") > completeness_target)
            & (F.col("validity") > validity_target),
        )
    )
