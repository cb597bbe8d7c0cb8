"""Column completeness checks for the fact table and KYC profiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitlake import policy
from remitlake.functions import utc
from remitlake.functions.measures import distinct_sketch, is_true, ratio
from remitlake.sources import kyc
from remitlake.sources.tables import read_table


def profile_columns(
    df: DataFrame, target_ratio: float = policy.COMPLETENESS_TARGET
) -> DataFrame:
    """Compute each column's null count, completeness and approximate distinct count in a single scan."""
    profiles = []
    for name in df.columns:
        # HLL sketches support few types and ignore empty strings; hashing avoids both limitations.
        hashed = F.when(F.col(name).isNotNull(), F.xxhash64(name))
        profiles.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.count(name).alias("filled"),
                F.hll_sketch_estimate(distinct_sketch(hashed)).alias("approx_distinct"),
            )
        )
    completeness = ratio("filled", "row_count")
    return (
        df.agg(F.count("*").alias("row_count"), F.array(*profiles).alias("profiles"))
        .select("row_count", F.inline("profiles"))
        .select(
            "column_name",
            "row_count",
            (F.col("row_count") - F.col("filled")).alias("null_count"),
            completeness.alias("completeness"),
            is_true(completeness > target_ratio).alias("passes_check"),
            "approx_distinct",
        )
    )


def dq_column_profile(
    spark: SparkSession,
    source: str,
    *,
    target_ratio: float = policy.COMPLETENESS_TARGET
) -> DataFrame:
    """Check each fact column's completeness against the target and estimate its cardinality."""
    return profile_columns(
        read_table(spark, source, "transaction_fact", spread=True), target_ratio
    )


def kyc_completeness_report(
    spark: SparkSession,
    source: str,
    *,
    target_ratio: float = policy.COMPLETENESS_TARGET
) -> DataFrame:
    """Report the completeness of each KYC profile field by month."""
    return (
        read_table(spark, source, "kyc_profiles")
        .groupBy(utc.month("ingestion_timestamp").alias("month_start"))
        .agg(
            F.count("*").alias("profiles"),
            *[
                F.count_if(kyc.is_populated(field)).alias(field)
                for field in kyc.PROFILE_FIELDS
            ],
        )
        .unpivot(
            ["month_start", "profiles"],
            list(kyc.PROFILE_FIELDS),
            "field_name",
            "populated",
        )
        .select("month_start", "field_name", "profiles", "populated")
        .withColumn("completeness", ratio("populated", "profiles"))
        .withColumn("passes_check", F.col("completeness") > target_ratio)
    )
