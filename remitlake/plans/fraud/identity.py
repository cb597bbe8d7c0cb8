"""Identity graph analysis of accounts linked by a shared CPF, PPS or passport token."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitlake.operators import graph
from remitlake.operators.joins import skew_lookup_join
from remitlake.session import stage_as_parquet
from remitlake.sources import kyc, star
from remitlake.sources.tables import read_table


def _customer_identifier_edges(profiles_df: DataFrame) -> DataFrame:
    identifier = F.concat_ws(":", F.length("type"), "type", "value_token")
    return kyc.explode_identifiers(profiles_df).select(
        F.col("customer_id").alias("member"), identifier.alias("shared")
    )


def linked_identity_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Cluster customers by shared identifiers to detect duplicate accounts and fraud rings.

    The cluster ID is its smallest ``customer_id``; an unlinked customer forms a singleton cluster.
    """
    profiles_df = read_table(spark, source, "kyc_profiles")
    components_df = stage_as_parquet(
        graph.connected_components(_customer_identifier_edges(profiles_df))
    )
    clusters_df = components_df.groupBy("component").agg(
        F.min("member").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    members_df = skew_lookup_join(
        components_df, clusters_df, ["component"]
    ).withColumnRenamed("member", "customer_id")
    return (
        profiles_df.select("customer_id")
        .distinct()
        .join(members_df, "customer_id", "left")
        .select(
            "customer_id",
            F.coalesce("cluster_id", "customer_id").alias("cluster_id"),
            F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
        )
    )


def fraud_link_distance(spark: SparkSession, source: str) -> DataFrame:
    """Return customers linked to a confirmed fraudster by shared identifiers, with their hop count."""
    confirmed_fraud_df = (
        star.judged_facts(spark, source)
        .filter(F.col("confirmed_fraud") == 1)
        .join(star.read_customers(spark, source).rows, "customer_sk")
        .select(F.col("customer_id").alias("member"))
        .distinct()
    )
    distances_df = graph.find_nearest_seed(
        _customer_identifier_edges(read_table(spark, source, "kyc_profiles")),
        confirmed_fraud_df,
    )
    return distances_df.toDF("customer_id", "hops", "nearest_confirmed_id")
