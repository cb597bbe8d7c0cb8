"""Star schema readers used by the reports."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitlake.operators.scd import Scd2Dimension
from remitlake.sources.fact_table import FactTable
from remitlake.sources.tables import read_table


def read_facts(spark: SparkSession, source: str) -> DataFrame:
    """Read the fact table, which has one row per loaded transfer, including replays."""
    return read_table(spark, source, "transaction_fact")


def read_recent_facts(
    spark: SparkSession, source: str, as_of_date: date, days: int, last: date = date.max
) -> DataFrame:
    """Read facts timestamped from ``days`` before ``as_of_date`` onwards, using partition pruning."""
    return FactTable(spark, source).read_days(as_of_date - timedelta(days=days), last)


def read_timestamped_facts(spark: SparkSession, source: str) -> DataFrame:
    """Read facts with a non-null ``ingestion_timestamp``."""
    return read_facts(spark, source).filter(F.col("ingestion_timestamp").isNotNull())


def read_facts_for_business_day(
    spark: SparkSession, source: str, business_date: date
) -> DataFrame:
    """Read facts booked on ``business_date``. Looking up the date key first enables partition pruning."""
    date_dim = read_table(spark, source, "date_dim").filter(
        F.col("calendar_date") == business_date
    )
    date_keys = [row.date_sk for row in date_dim.select("date_sk").collect()]
    return read_facts(spark, source).filter(F.col("date_sk").isin(date_keys))


def deduplicate_transactions(fact_df: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` from the first loaded row for each ``transaction_id``.

    One aggregate per column keeps this a hash aggregation; selecting a whole row would require a sort.
    """
    first_values = [F.min_by(name, "transaction_sk").alias(name) for name in columns]
    return fact_df.groupBy("transaction_id").agg(*first_values).drop("transaction_id")


def as_customer_scd2(df: DataFrame) -> Scd2Dimension:
    """Wrap customer dimension rows as an SCD Type 2 dimension."""
    return Scd2Dimension(df, key="customer_id", surrogate_key="customer_sk")


def read_customers(spark: SparkSession, source: str) -> Scd2Dimension:
    """Read the customer dimension, which has one row per customer version."""
    return as_customer_scd2(read_table(spark, source, "customer_dim"))


def judged_facts(spark: SparkSession, source: str) -> DataFrame:
    """Read facts with a conclusive review, setting ``confirmed_fraud`` to 1 or 0 from the latest one."""
    labels = (
        read_table(spark, source, "fraud_reviews")
        .filter(F.col("verdict").isin("FRAUD", "LEGIT"))
        .groupBy("transaction_sk")
        .agg(F.max_by("verdict", F.struct("reviewed_at", "review_id")).alias("verdict"))
        .select(
            "transaction_sk",
            (F.col("verdict") == "FRAUD").cast("int").alias("confirmed_fraud"),
        )
    )
    return read_facts(spark, source).join(labels, "transaction_sk")
