"""Tests for corridor fee pricing based on fraud risk."""

from decimal import Decimal

import pytest

from remitlake.plans.fraud.pricing import corridor_risk_pricing
from tests import rows as make
from tests.support import index_by_key, write_lake


def test_fees_track_live_fraud_rate_weighted_by_sample_size(spark, source):
    history = [
        make.fact(
            key,
            origin_country=("IE", "BR")[key % 2],
            destination_country="BR",
            fraud_score=0.9 if key < 20 else None,
            ingestion_timestamp=make.parse_utc("2025-11-01"),
        )
        for key in range(200)
    ]
    live_transfers = [("IE", "0.9")] * 200 + [("BR", "0.8")] * 200 + [(None, "0.9")] * 2
    messages = [
        make.transfer_message(
            key, transaction_id=f"T{key}", origin_country=origin, fraud_score=score
        )
        for key, (origin, score) in enumerate(live_transfers)
    ]
    ignored_messages = [
        make.transfer_message(900, transaction_id="T0"),
        make.transfer_message(
            901, transaction_id="old", event_time="2025-12-30T23:00:00Z"
        ),
        make.transfer_message(902, transaction_id="unsound", amount_eur="0"),
    ]
    write_lake(
        source, transaction_fact=history, remit_messages=messages + ignored_messages
    )

    prices = index_by_key(corridor_risk_pricing(spark, source), "origin_country")
    assert {row["baseline_fee_bps"] for row in prices.values()} == {200}
    columns = [
        "live_transactions",
        "live_fraud_rate",
        "live_fee_bps",
        "action",
        "fee_change_eur",
    ]
    assert {
        origin: [row[name] for name in columns] for origin, row in prices.items()
    } == {
        "IE": [200, pytest.approx(0.55), 300, "RAISE", Decimal("200")],
        "BR": [200, pytest.approx(0.05), 150, "LOWER", Decimal("-100")],
        None: [2, pytest.approx(22 / 202), 209, "RAISE", Decimal("0.18")],
    }


def test_fee_schedule_and_realized_losses_override_defaults(spark, source):
    corridor = {"origin_country": "IE", "destination_country": "BR"}
    history = [
        make.fact(
            key,
            fraud_score=0.9 * (key == 0),
            ingestion_timestamp=make.parse_utc("2025-11-01"),
            **corridor,
        )
        for key in range(10)
    ]
    fees = [
        (1, "2025-01-01", 10),
        (2, "2025-01-01", 40),
        (3, "2025-06-01", None),
        (4, "2026-01-01", 99),
    ]
    losses = [(1, 0, "80"), (1, 0, "80"), (2, 0, "-30"), (3, 404, "999")]
    write_lake(
        source,
        transaction_fact=history,
        remit_messages=[],
        corridor_fees=[
            make.fee(key, make.parse_utc(valid_from), bps)
            for key, valid_from, bps in fees
        ],
        fraud_losses=[make.loss(*entry) for entry in losses],
    )
    # 10% of transfers raise alerts, and 50% of the alerted amount is lost.
    assert index_by_key(
        corridor_risk_pricing(spark, source), "base_fee_bps", "live_fee_bps"
    ) == {40: 540}
