"""Tests that synthetic transfers preserve source distributions without identifying a real transfer."""

from collections import Counter
from decimal import Decimal

import numpy as np

from remitlake.plans.privacy.synthetic import COLUMN_GROUPS, synthetic_test_transfers
from tests import rows as make
from tests.support import (
    assert_same_rows,
    read_source_rows,
    index_by_key,
    collect_rows,
    write_lake,
)


def count_by_columns(rows: list[dict], *columns: str) -> Counter:
    return Counter(tuple(row[column] for column in columns) for row in rows)


def test_preserves_distributions_without_leaking_unique_timestamp_amount_pairs(
    spark, lake
):
    real = read_source_rows(lake, "transaction_fact")
    synthetic = collect_rows(synthetic_test_transfers(spark, lake))
    assert sorted(index_by_key(synthetic, "synthetic_id")) == list(
        range(1, len(real) + 1)
    )
    for columns in [*COLUMN_GROUPS[2:], ["fraud_score"]]:
        assert count_by_columns(synthetic, *columns) == count_by_columns(real, *columns)
    for column in ("ingestion_timestamp", "amount_eur"):
        synthetic_values, real_values = (
            sorted(r[column] for r in rows if r[column] is not None)
            for rows in (synthetic, real)
        )
        rank_diffs = np.searchsorted(
            synthetic_values, real_values, "right"
        ) - np.searchsorted(real_values, real_values, "right")
        assert abs(rank_diffs).max() < 0.05 * len(real)
    synthetic_counts, real_counts = (
        count_by_columns(rows, "ingestion_timestamp", "amount_eur")
        for rows in (synthetic, real)
    )
    assert not any(
        real_counts[timestamp, amount] == 1
        for timestamp, amount in synthetic_counts
        if timestamp
    )


def test_output_is_deterministic_per_seed_and_preserves_shared_timestamp(spark, source):
    facts = [
        make.fact(key, amount_eur=Decimal(key), channel=str(key)) for key in range(40)
    ]
    write_lake(source, transaction_fact=facts)
    synthetic = collect_rows(synthetic_test_transfers(spark, source))
    assert count_by_columns(synthetic, "ingestion_timestamp") == count_by_columns(
        facts, "ingestion_timestamp"
    )
    assert_same_rows(synthetic_test_transfers(spark, source), synthetic)
    reseeded = collect_rows(synthetic_test_transfers(spark, source, seed=1))
    assert count_by_columns(reseeded, "amount_eur", "channel") != count_by_columns(
        synthetic, "amount_eur", "channel"
    )
