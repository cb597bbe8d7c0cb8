"""Scalability tests for predicate pushdown, column and partition pruning, and skew joins."""

import re

import pytest

from remitlake.jobs import JOBS
from remitlake.operators.intervals import max_over_covering_intervals
from remitlake.session import overriding
from remitlake.sources.fact_table import FactTable
from tests import rows as make
from tests.support import (
    assert_same_rows,
    read_source_rows,
    make_df,
    get_query_plan,
    write_lake,
)

# Disable automatic broadcast joins and lower AQE thresholds so Spark plans as it would for large tables.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


def find_fact_scans(plan: str) -> list[str]:
    return [
        node
        for node in plan.split("\n\n")
        if re.search("Location: .*transaction_fact", node)
    ]


@pytest.mark.parametrize(
    "name",
    [
        "high_risk_transactions",
        "fraud_rate_by_corridor",
        "daily_fraud_rate_by_country",
        "fraud_model_features",
        "sla_latency_daily",
        "ingest_availability",
    ],
)
def test_pushes_down_time_filters_and_prunes_unused_columns(spark, sample_lake, name):
    scans = find_fact_scans(get_query_plan(JOBS[name](spark, sample_lake)))
    assert scans
    for scan in scans:
        assert re.search(r"(GreaterThanOrEqual|LessThan)\(ingestion_timestamp", scan)
        assert "remit_reference" not in scan


@pytest.mark.parametrize(
    "name", ["dq_completeness_daily", "fraud_rate_by_residency_hour"]
)
def test_business_day_filter_prunes_to_one_partition(spark, source, name):
    FactTable(spark, source).insert(make_df(spark, "transaction_fact", [make.fact(1)]))
    today = make.calendar_day(make.NOW.date())
    write_lake(source, date_dim=[today], customer_dim=[make.customer_version(1)])
    [scan] = find_fact_scans(get_query_plan(JOBS[name](spark, source)))
    assert re.search(r"PartitionFilters: .*date_sk#\d+L = 20251231", scan)


@pytest.fixture(scope="module")
def partitioned_lakes(spark, tmp_path_factory) -> tuple[str, str]:
    """Build unpartitioned and partitioned lakes with the same rows. Today's rows have a backdated `date_sk`."""
    today_facts = [
        make.fact(key, date_sk=20200101, fraud_score=0.9, processing_latency_ms=5)
        for key in range(12)
    ]
    old_fact = make.fact(
        99, date_sk=20251231, ingestion_timestamp=make.parse_utc("2024-01-01")
    )
    unpartitioned_lake, partitioned_lake = (
        write_lake(
            tmp_path_factory.mktemp(name),
            transaction_fact=facts,
            customer_dim=[make.customer_version(1)],
        )
        for name, facts in (
            ("plain", [old_fact, *today_facts]),
            ("laid_out", [old_fact]),
        )
    )
    FactTable(spark, partitioned_lake).insert(
        make_df(spark, "transaction_fact", today_facts)
    )
    return unpartitioned_lake, partitioned_lake


@pytest.mark.parametrize(
    "name",
    [
        "high_risk_transactions",
        "fraud_rate_by_corridor",
        "daily_fraud_rate_by_country",
        "sla_latency_daily",
        "p99_latency_today",
    ],
)
def test_polled_reports_prune_partitions_by_ingestion_date(
    spark, partitioned_lakes, name
):
    unpartitioned_df, pruned_df = (
        JOBS[name](spark, lake) for lake in partitioned_lakes
    )
    assert re.search(
        r"PartitionFilters: .*date_sk#\d+L = 20200101", get_query_plan(pruned_df)
    )
    assert not any("date_sk=20251231" in file for file in pruned_df.inputFiles())
    assert not unpartitioned_df.isEmpty()
    assert_same_rows(pruned_df, unpartitioned_df)


def test_interval_join_splits_skewed_partitions(spark):
    def make_skewed_df(num_rows: int, *exprs: str):
        return spark.range(num_rows, numPartitions=8).selectExpr(
            "if(id % 3 = 0, 0, id) AS key", *exprs
        )

    points_df = make_skewed_df(6_000, "timestamp_seconds(id) AS at")
    intervals_df = make_skewed_df(
        30, "timestamp_seconds(-1) AS start", "timestamp(NULL) AS end", "id AS value"
    )
    with overriding(spark, LARGE_SCALE_SETTINGS):
        result_df = max_over_covering_intervals(points_df, intervals_df, "key")
        assert {row.value for row in result_df.collect() if row.key == 0} == {27}
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"SortMergeJoin\(skew=true\) \[key#\d+L, level", plan)


@pytest.fixture(scope="module")
def skewed_lake(sample_lake, tmp_path_factory):
    """Build a multi-file lake from the sample data, assigning a third of the transfers to one customer."""
    lake_dir = tmp_path_factory.mktemp("skewed")
    facts = read_source_rows(sample_lake, "transaction_fact")
    facts = [
        row | {"customer_sk": 1} if index % 3 == 0 else row
        for index, row in enumerate(facts)
    ]
    for part in range(8):
        write_lake(lake_dir, transaction_fact=facts[part::8])
    other_tables = (
        "customer_dim",
        "date_dim",
        "taxrate_dim",
        "treaty_claims",
        "access_grants",
    )
    return write_lake(
        lake_dir, **{name: read_source_rows(sample_lake, name) for name in other_tables}
    )


@pytest.mark.parametrize(
    "name",
    [
        "residency_red_flags",
        "fraud_model_features",
        "tax_under_withholding",
        "row_level_view",
    ],
)
def test_uses_skew_join_for_hot_customer_key_when_broadcast_is_disabled(
    spark, skewed_lake, name
):
    with overriding(spark, LARGE_SCALE_SETTINGS):
        result_df = JOBS[name](spark, skewed_lake)
        result_df.collect()
        plan = get_query_plan(result_df)
    assert "skew=true" in plan and "BroadcastExchange" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "top_fraud_customers",
        "tax_leakage_quarterly",
        "dq_expectation_report",
        "access_review",
    ],
)
def test_partially_aggregates_facts_by_customer_before_shuffle(
    spark, skewed_lake, name
):
    plan = get_query_plan(JOBS[name](spark, skewed_lake))
    assert re.search(
        r"Keys \[\d\]: \[customer_sk.*\nFunctions \[\d\]: \[partial_", plan
    )
