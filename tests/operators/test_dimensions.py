"""Tests for SCD Type 2 as-of lookups and surrogate key generation."""

from pyspark.sql import functions as F

from remitlake.operators.keys import highest_key, with_surrogate_keys
from remitlake.operators.scd import MAX_LISTED_VERSIONS
from remitlake.sources import star
from remitlake.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    read_source_rows,
    group_by_key,
    index_by_key,
    collect_rows,
)


def test_as_of_returns_effective_version_for_short_and_long_histories(
    spark, hostile_lake
):
    versions = group_by_key(
        read_source_rows(hostile_lake, "customer_dim"), lambda row: row["customer_id"]
    )
    assert len(versions["C0"]) > MAX_LISTED_VERSIONS > len(versions["C1"])

    def with_effective_version(event):
        event_time = event["ingestion_timestamp"]
        valid_versions = [
            (version["valid_from"], version["customer_sk"], version["residency_cd"])
            for version in versions[event["customer_id"]]
            if version["valid_from"] <= event_time
            and (version["valid_to"] is None or event_time < version["valid_to"])
        ]
        _, key, residency = max(valid_versions, default=(None, None, None))
        return event | {"customer_sk": key, "residency_cd": residency}

    profiles_df = read_table(spark, hostile_lake, "kyc_profiles")
    events_df = profiles_df.select("customer_id", "ingestion_timestamp")
    customers = star.read_customers(spark, hostile_lake)
    result_df = customers.as_of(events_df, "ingestion_timestamp", ["residency_cd"])
    assert_same_rows(
        result_df, [with_effective_version(event) for event in collect_rows(events_df)]
    )


def test_surrogate_keys_are_contiguous_and_independent_of_partitioning(spark):
    names_df = spark.range(40_000).select(F.col("id").cast("string").alias("name"))
    keys, repartitioned_keys = (
        index_by_key(with_surrogate_keys(df, "key", ["name"], after=100), "name", "key")
        for df in (names_df, names_df.repartition(3))
    )
    assert sorted(keys.values()) == list(range(101, 40_101))
    assert keys == repartitioned_keys


def test_highest_key_is_zero_for_empty_table_or_negative_keys(spark):
    assert (
        highest_key(spark.range(0), "id") == highest_key(spark.range(-5, -1), "id") == 0
    )
