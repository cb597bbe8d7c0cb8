"""Internal consistency, referential integrity and source reconciliation checks."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from remitlake import policy
from remitlake.functions import utc
from remitlake.functions.measures import is_true, to_money, money_sum, apply_rate
from remitlake.operators.joins import skew_lookup_join, union_all
from remitlake.operators.ordered import with_bounded_window
from remitlake.session import stage_as_parquet
from remitlake.sources import star, transfers
from remitlake.sources.tables import read_table

# Maps each foreign key in the fact table to the dimension it references.
FOREIGN_KEYS = {
    "customer_sk": "customer_dim",
    "date_sk": "date_dim",
    "tax_period_sk": "taxrate_dim",
}


def dq_orphan_keys(spark: SparkSession, source: str) -> DataFrame:
    """Find foreign keys with no dimension row, and the amounts missing from reports as a result.

    The fact table is scanned once and aggregated to one row per key before any dimension is joined.
    """
    fact_keys = (
        star.read_facts(spark, source)
        .unpivot(
            ["amount_eur", "ingestion_timestamp"],
            list(FOREIGN_KEYS),
            "key_column",
            "missing_key",
        )
        .groupBy("key_column", "missing_key")
        .agg(
            F.count("*").alias("row_count"),
            money_sum("amount_eur").alias("amount_eur"),
            F.min("ingestion_timestamp").alias("first_seen"),
        )
    )
    dimension_keys = union_all(
        read_table(spark, source, dimension)
        .select(F.lit(key), key)
        .toDF("key_column", "missing_key")
        for key, dimension in FOREIGN_KEYS.items()
    )
    return fact_keys.join(dimension_keys, ["key_column", "missing_key"], "left_anti")


def dq_duplicate_transactions(spark: SparkSession, source: str) -> DataFrame:
    """Report duplicate transfers, the overstated amount, and whether the duplicates conflict."""

    def has_conflict(name: str) -> Column:
        partly_null = (F.count(name) > 0) & (F.count(name) < F.count("*"))
        return is_true(F.min(name) != F.max(name)) | partly_null

    return (
        star.read_facts(spark, source)
        .groupBy("transaction_id")
        .agg(
            F.count("*").alias("copies"),
            F.min("transaction_sk").alias("kept_sk"),
            to_money(
                F.sum("amount_eur") - F.min_by("amount_eur", "transaction_sk")
            ).alias("excess_eur"),
            (
                has_conflict("customer_sk")
                | has_conflict("amount_eur")
                | has_conflict("ingestion_timestamp")
            ).alias("conflicting"),
        )
        .filter(F.col("copies") > 1)
    )


def dq_currency_consistency(spark: SparkSession, source: str) -> DataFrame:
    """Find BRL amounts and taxes that do not match their EUR value at the stored exchange rate."""
    measures = [
        F.struct(
            F.lit(measure).alias("measure"),
            F.col(f"{measure}_brl").alias("stored_brl"),
            apply_rate(f"{measure}_eur", "fx_rate")
            .cast("decimal(20,2)")
            .alias("expected_brl"),
        )
        for measure in ("amount", "tax_withheld")
    ]
    stored = F.col("stored_brl")
    expected = F.col("expected_brl")
    exceeds_tolerance = F.abs("difference_brl") > policy.ROUNDING_TOLERANCE
    return (
        star.read_facts(spark, source)
        .select("transaction_sk", F.inline(F.array(*measures)))
        .withColumn("difference_brl", stored - expected)
        .filter(exceeds_tolerance | (stored.isNull() != expected.isNull()))
    )


def customer_dim_integrity(spark: SparkSession, source: str) -> DataFrame:
    """Find customer versions with an empty validity range, an overlap, a gap or a stale current residency."""
    customers = star.read_customers(spark, source)
    versions = with_bounded_window(
        customers.rows,
        [customers.key],
        customers.order,
        lambda window: {"next_valid_from": F.lead("valid_from").over(window)},
        after=1,
    )
    latest_residency = customers.rows.groupBy("customer_id").agg(
        F.max_by("residency_cd", F.struct(*customers.order)).alias(
            "latest_residency_cd"
        )
    )
    start = F.col("valid_from")
    end = F.col("valid_to")
    next_start = F.col("next_valid_from")
    checks = {
        "EMPTY_RANGE": end <= start,
        "OVERLAP": next_start.isNotNull() & (end.isNull() | (end > next_start)),
        "GAP": end < next_start,
        "STALE_CURRENT": ~F.col("current_residency_cd").eqNullSafe(
            F.col("latest_residency_cd")
        ),
    }
    issue = F.explode(
        F.array(*[F.when(condition, name) for name, condition in checks.items()])
    )
    return (
        skew_lookup_join(versions, latest_residency, ["customer_id"])
        .select(
            "customer_sk", issue.alias("issue"), "customer_id", start, end, next_start
        )
        .filter(F.col("issue").isNotNull())
    )


def fact_customer_rekey(spark: SparkSession, source: str) -> DataFrame:
    """Find fact rows that reference the wrong customer version, along with the correct point-in-time version."""
    customers = star.read_customers(spark, source)
    versions = with_bounded_window(
        customers.rows,
        [customers.key],
        customers.order,
        lambda window: {
            "undisputed_until": F.least("valid_to", F.lead("valid_from").over(window))
        },
        after=1,
    )
    # A version is unambiguously valid until it ends or the next one starts. Filtering on that range
    # eliminates nearly every row before the as-of join.
    timestamp = F.col("ingestion_timestamp")
    candidates = (
        star.read_facts(spark, source)
        .join(stage_as_parquet(versions.drop("cpf_token", "pps_token")), "customer_sk")
        .filter(
            (timestamp < F.col("valid_from")) | (timestamp >= F.col("undisputed_until"))
        )
        .select(
            "transaction_sk",
            "customer_id",
            timestamp,
            F.col("customer_sk").alias("booked_sk"),
            F.col("residency_cd").alias("booked_residency_cd"),
        )
    )
    return (
        customers.as_of(candidates, "ingestion_timestamp", ["residency_cd"])
        .filter(~F.col("booked_sk").eqNullSafe(F.col("customer_sk")))
        .select(
            "transaction_sk",
            "customer_id",
            "booked_sk",
            F.col("customer_sk").alias("correct_sk"),
            "booked_residency_cd",
            F.col("residency_cd").alias("correct_residency_cd"),
        )
    )


def remit_fact_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile the topic's transfers with the facts by day: matched, missing, duplicated or amount mismatch."""
    messages = read_table(spark, source, "remit_messages", spread=True)
    # The topic spans days while the fact table spans years. Staging gives Spark the topic's size, so
    # if it is small it can be broadcast and the facts filtered without a shuffle.
    records = stage_as_parquet(
        transfers.accepted_records(messages, ["event_time", "amount_eur"])
    )
    loaded = (
        star.read_facts(spark, source)
        .join(records, "transaction_id", "left_semi")
        .hint("rebalance")
        .groupBy("transaction_id")
        .agg(F.count("*").alias("copies"), F.sum("amount_eur").alias("loaded_eur"))
    )
    outcome = (
        F.when(F.col("copies").isNull(), "NOT_LOADED")
        .when(F.col("copies") > 1, "LOADED_REPEATEDLY")
        .when(F.col("loaded_eur") != F.col("amount_eur"), "AMOUNT_DIFFERS")
        .otherwise("MATCHED")
    )
    return (
        records.join(loaded, "transaction_id", "left")
        .groupBy(utc.day("event_time").alias("event_date"), outcome.alias("outcome"))
        .agg(
            F.count("*").alias("transactions"),
            money_sum("amount_eur").alias("source_eur"),
            money_sum("loaded_eur").alias("fact_eur"),
        )
    )
