"""Tests for data quality expectation thresholds and the quarantine output tables."""

from decimal import Decimal

from remitlake.plans.quality import rules
from remitlake.sources.tables import read_table
from tests import rows as make
from tests.support import assert_same_rows, read_source_rows, index_by_key, write_lake


def test_rule_passes_at_exact_threshold_and_skips_inapplicable_rows(spark, source):
    edge_cases = [
        {"amount_eur": Decimal(0)},
        {"fraud_score": None},
        {"fraud_score": float("nan")},
    ]
    facts = [
        make.fact(key, **overrides)
        for key, overrides in enumerate([*edge_cases, *[{}] * 997])
    ]
    write_lake(source, transaction_fact=facts, customer_dim=[make.customer_version(1)])
    report = index_by_key(rules.dq_expectation_report(spark, source), "check_name")
    assert {
        name: (row["total"], row["failed"], row["passed"])
        for name, row in report.items()
    } == {
        "transaction_id_not_null": (1_000, 0, True),
        "fraud_score_range": (999, 1, False),
        "amount_eur_positive": (1_000, 1, True),
        "customer_sk_foreign_key": (1_000, 0, True),
    }


def test_union_of_clean_and_quarantined_rows_equals_input(spark, hostile_lake, target):
    rules.dq_quarantine_split(spark, hostile_lake, target)
    quarantined_df = read_table(spark, target, "quarantined_facts").drop("failed_rules")
    combined_df = read_table(spark, target, "clean_facts").unionByName(quarantined_df)
    assert_same_rows(combined_df, read_source_rows(hostile_lake, "transaction_fact"))
