"""Tests for tax reports, using small inputs whose results can be verified by hand."""

from datetime import date
from decimal import Decimal

from remitlake.plans.tax import leakage, residency, statements
from tests import rows as make
from tests.support import index_by_key, write_lake


def test_statements_preserve_raw_country_codes_and_are_overwritten_on_rerun(
    spark, source, target
):
    countries = ["IE", "BR ", "", "a/b"]
    write_lake(
        source,
        transaction_fact=[make.fact(key, transaction_id="replayed") for key in (1, 2)],
        customer_dim=[make.customer_version(1)],
        date_dim=[make.calendar_day(date(2025, 12, 31))],
        treaty_claims=[
            make.claim(key, "C1", tax_year=2025, country_cd=country)
            for key, country in enumerate([*countries, None])
        ],
    )
    for _ in range(2):
        statements_df = statements.fiscal_statements(spark, source, target)
        assert index_by_key(statements_df, "country_cd", "transfers") == dict.fromkeys(
            countries, 0
        ) | {"IE": 1}


def test_under_withholding_rounds_half_up_and_tolerates_one_cent_shortfall(
    spark, source
):
    facts = [
        make.fact(
            key,
            amount_eur=Decimal("100.02"),
            tax_withheld_eur=withheld and Decimal(withheld),
        )
        for key, withheld in enumerate(["25.00", "24.99", None])
    ]
    rates = [make.tax_rate(1, "IE", date(2025, 1, 1), "0.25")]
    write_lake(
        source,
        transaction_fact=facts,
        taxrate_dim=rates,
        customer_dim=[],
        treaty_claims=[],
    )
    shortfalls = index_by_key(
        leakage.tax_under_withholding(spark, source), "transaction_sk", "shortfall_eur"
    )
    assert shortfalls == {1: Decimal("0.02"), 2: Decimal("25.01")}


def test_leakage_kpi_returns_grand_total_row_for_empty_input(spark, source):
    write_lake(source, transaction_fact=[], taxrate_dim=[])
    assert leakage.tax_leakage_kpi(spark, source).collect() == [
        (None, None, None, None)
    ]


def test_earlier_residency_resumes_after_overlapping_residency_ends(spark, source):
    overlap_period = {
        "valid_from": make.parse_utc("2024-02-28 12:00"),
        "valid_to": make.parse_utc("2024-03-02"),
    }
    versions = [
        make.customer_version(1, valid_from=make.parse_utc("2024-01-01")),
        make.customer_version(2, customer_id="C1", residency_cd="BR", **overlap_period),
    ]
    write_lake(source, customer_dim=versions)
    residency_days_df = residency.residency_days_by_year(
        spark, source, today=date(2024, 12, 31)
    )
    assert index_by_key(residency_days_df, "residency_cd", "days") == {
        "BR": 2,
        "IE": 364,
    }
