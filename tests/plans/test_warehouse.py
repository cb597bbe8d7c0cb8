"""Tests for the star schema maintenance jobs: correctness, idempotency and failure recovery."""

from datetime import date
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from remitlake.plans.service import latency
from remitlake.plans.warehouse import customers, dates, facts, rollup, tax_rates, zones
from remitlake.sources.tables import Table, read_table
from tests import rows as make
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    read_source_rows,
    group_by_key,
    index_by_key,
    collect_rows,
    stopped_before,
    write_lake,
)


def reference_scd2_merge(lake: str) -> list[dict]:
    """Return the expected dimension after the SCD2 merge. New surrogate keys start at 1,000,000."""

    def get_tracked_values(row):
        return [
            (row[column] is not None, row[column])
            for column in customers.TRACKED_COLUMNS
        ]

    dimension = group_by_key(
        read_source_rows(lake, "customer_dim"), lambda row: row["customer_id"]
    )
    changes = [
        row
        for row in collect_rows(run_reference_sql(lake, "kyc_submissions"))
        if row["residency_cd"]
    ]
    grouped_changes = group_by_key(
        changes, lambda row: (row["ingestion_timestamp"], row["customer_id"])
    )
    surrogate_keys = count(1_000_000)
    for (timestamp, customer_id), candidates in sorted(grouped_changes.items()):
        versions, change = dimension[customer_id], max(
            candidates, key=get_tracked_values
        )
        if any(
            timestamp <= max(old["valid_from"], old["valid_to"] or old["valid_from"])
            for old in versions
        ):
            continue
        open_versions = [old for old in versions if old["valid_to"] is None]
        open_versions.sort(key=lambda old: (old["valid_from"], old["customer_sk"]))
        if open_versions and get_tracked_values(
            open_versions[-1]
        ) == get_tracked_values(change):
            continue
        for old in open_versions:
            old["valid_to"] = timestamp
        attributes = {
            column: change[column]
            for column in ("cpf_token", "pps_token", "residency_cd")
        }
        validity = {
            "current_residency_cd": None,
            "valid_from": timestamp,
            "valid_to": None,
        }
        versions.append(
            {"customer_sk": next(surrogate_keys), "customer_id": customer_id}
            | attributes
            | validity
        )
        for version in versions:
            version["current_residency_cd"] = change["residency_cd"]
    return [version for versions in dimension.values() for version in versions]


def test_scd2_merge_matches_sequential_reference(spark, lake, target):
    existing = index_by_key(read_source_rows(lake, "customer_dim"), "customer_sk")

    def normalize_new_keys(rows):
        return [
            row | {"customer_sk": 0} if row["customer_sk"] not in existing else row
            for row in rows
        ]

    merged = list(
        index_by_key(
            customers.customer_dim_scd2_merge(spark, lake, target), "customer_sk"
        ).values()
    )
    assert len(merged) > len(existing)
    assert_same_rows(
        normalize_new_keys(merged), normalize_new_keys(reference_scd2_merge(lake))
    )
    assert_same_rows(customers.customer_dim_scd2_merge(spark, lake, target), merged)


def test_assigned_customer_keys_are_stable_across_runs(spark, source, target):
    versions = [make.customer_version(key, customer_id="old") for key in (9, 4)]
    profiles = [make.profile(name) for name in ("old", "new", "new", "New")]
    write_lake(source, customer_dim=versions, kyc_profiles=profiles)
    first_run_rows = collect_rows(customers.customer_key_assign(spark, source, target))
    assert index_by_key(first_run_rows, "customer_id", "existing_key") == {
        "old": 4,
        "new": None,
        "New": None,
    }
    assert index_by_key(first_run_rows, "customer_id", "is_new") == {
        "old": False,
        "new": True,
        "New": True,
    }
    initial_key_map = index_by_key(first_run_rows, "customer_key", "customer_id")
    assert initial_key_map[4] == "old" and 9 not in initial_key_map

    new_profiles = [make.profile(f"later{i}") for i in range(20)]
    write_lake(
        source,
        customer_dim=[make.customer_version(10, customer_id="new")],
        kyc_profiles=new_profiles,
    )
    updated_key_map = index_by_key(
        customers.customer_key_assign(spark, source, target),
        "customer_key",
        "customer_id",
    )
    assert (
        len(updated_key_map) == 23
        and updated_key_map.items() >= initial_key_map.items()
    )


def test_deleted_customer_is_dropped_from_key_map_without_key_reuse(
    spark, tmp_path, target
):
    def assign_keys(name: str) -> dict:
        lake = write_lake(
            tmp_path / name,
            customer_dim=[make.customer_version(4, customer_id=f"{name} known")],
            kyc_profiles=[make.profile(f"{name} new")],
        )
        return index_by_key(
            customers.customer_key_assign(spark, lake, target),
            "customer_key",
            "customer_id",
        )

    key_maps = {name: assign_keys(name) for name in "abc"}
    assert all(
        set(key_map.values()) == {f"{name} known", f"{name} new"}
        for name, key_map in key_maps.items()
    )
    assert len({key for key_map in key_maps.values() for key in key_map}) == 6


def test_current_profiles_are_independent_of_submission_batching(
    spark, hostile_lake, tmp_path
):
    submissions = read_source_rows(hostile_lake, "kyc_profiles")
    for batch_id in (1, 0, 1):
        source = write_lake(
            tmp_path / str(batch_id), kyc_profiles=submissions[batch_id::2]
        )
        current_df = customers.kyc_current_profiles(
            spark, source, str(tmp_path / "target")
        )
    assert_same_rows(
        current_df, run_reference_sql(hostile_lake, "kyc_current_profiles")
    )


def test_date_dim_extension_is_idempotent(spark, sample_lake, target):
    added_count = dates.date_dim_extend(spark, sample_lake, target).count()
    assert dates.date_dim_extend(spark, sample_lake, target).isEmpty()
    initial_count = len(read_source_rows(sample_lake, "date_dim"))
    assert (
        len(index_by_key(read_table(spark, target, "date_dim"), "calendar_date"))
        == initial_count + added_count
    )


def test_rate_sync_upserts_idempotently_and_quarantines_invalid_entries(
    spark, lake, target
):
    synced_df = tax_rates.regulatory_rate_sync(spark, lake, target)
    existing_key = F.when(F.col("action") != "INSERTED", F.col("tax_period_sk"))
    assert_same_rows(
        synced_df.withColumn("tax_period_sk", existing_key),
        run_reference_sql(lake, "synced_rates"),
    )
    assert set(index_by_key(synced_df, "tax_period_sk", "action").values()) == {
        "KEPT",
        "UPDATED",
        "INSERTED",
    }
    invalid_entries = [
        row
        for row in collect_rows(run_reference_sql(lake, "bulletin_entries"))
        if row["status"] != "OK"
    ]
    assert_same_rows(read_table(spark, target, "taxrate_dim_errors"), invalid_entries)
    rerun_df = tax_rates.regulatory_rate_sync(spark, lake, target)
    assert_same_rows(rerun_df, synced_df.withColumn("action", F.lit("KEPT")))


def test_fact_table_creation_is_idempotent(spark, hostile_folder, target):
    for _ in range(2):
        facts.transaction_fact_create(spark, hostile_folder, target)
    fact_df = read_table(spark, target, "transaction_fact")
    assert_same_rows(fact_df, read_source_rows(hostile_folder, "transaction_fact"))


def test_new_transfers_are_loaded_exactly_once_or_held(spark, lake, target):
    appended_df = facts.transaction_fact_load(spark, lake, target)
    expected = run_reference_sql(lake, "loadable_transfers").drop_columns("arrived_at")
    assert_same_rows(appended_df.drop("transaction_sk"), expected)
    existing_rows = read_source_rows(lake, "transaction_fact")
    assert (
        not index_by_key(appended_df, "transaction_sk").keys()
        & index_by_key(existing_rows, "transaction_sk").keys()
    )

    hold_reasons = index_by_key(
        read_table(spark, target, "held_transfers"), "transaction_id", "held_because"
    )
    accepted_ids = index_by_key(
        run_reference_sql(lake, "accepted_transfers"), "transaction_id"
    ).keys()
    loaded_ids = {
        row["transaction_id"] for row in existing_rows + collect_rows(expected)
    }
    assert (
        hold_reasons.keys() == accepted_ids - loaded_ids
        and "NO_CUSTOMER_VERSION" in hold_reasons.values()
    )

    assert facts.transaction_fact_load(spark, lake, target).isEmpty()
    assert (
        read_table(spark, target, "transaction_fact").count()
        == len(existing_rows) + expected.num_rows
    )


def test_incremental_refresh_recomputes_only_affected_dates(spark, source, target):
    march = make.parse_utc("2025-03-01")
    april = make.parse_utc("2025-04-01")
    updated_at = make.parse_utc("2025-12-30")
    initial_rows = [
        make.fact(key, ingestion_timestamp=timestamp)
        for key, timestamp in enumerate([march, april, None])
    ]
    rollup.daily_rollup_refresh(
        spark, write_lake(source, transaction_fact=initial_rows), target
    )
    late_rows = [
        make.fact(3, ingestion_timestamp=march, last_updated_timestamp=updated_at),
        make.fact(4, ingestion_timestamp=None, last_updated_timestamp=updated_at),
        # The update timestamp is backdated, so this row is counted only if April is needlessly recomputed.
        make.fact(5, ingestion_timestamp=april, last_updated_timestamp=april),
    ]
    write_lake(source, transaction_fact=late_rows)
    for _ in range(2):
        refreshed_df = rollup.daily_rollup_refresh(spark, source, target)
        counts = index_by_key(refreshed_df, "transaction_date", "transactions")
        assert counts == {date(2025, 3, 1): 2, date(2025, 4, 1): 1, None: 2}


@pytest.mark.parametrize(
    "job, table, counted",
    [
        (rollup.daily_rollup_refresh, "daily_rollup", "transactions"),
        (latency.latency_quantile_rollup, "daily_latency", "measured"),
    ],
)
def test_rollup_catches_up_after_missed_and_interrupted_runs(
    spark, source, target, job, table, counted
):
    def append_fact(month: int, updated_at: str) -> None:
        timestamps = {
            "ingestion_timestamp": f"2025-{month:02}-01",
            "last_updated_timestamp": updated_at,
        }
        row = make.fact(
            month,
            processing_latency_ms=1,
            **{column: make.parse_utc(value) for column, value in timestamps.items()},
        )
        write_lake(source, transaction_fact=[row])

    append_fact(1, "2025-12-19")
    append_fact(2, "2031-01-01")
    job(spark, source, target, today=date(2025, 12, 20))
    for month, updated_at in enumerate(
        ["2025-12-20 18:00", "2025-12-27", "2025-12-31"], start=3
    ):
        append_fact(month, updated_at)
    with stopped_before(table, write=2):
        job(spark, source, target)
    job(spark, source, target)
    counts = index_by_key(read_table(spark, target, table), "transaction_date", counted)
    assert counts == {date(2025, month, 1): 1 for month in range(1, 6)}


@pytest.mark.parametrize(
    "job, table",
    [
        (customers.customer_dim_scd2_merge, "customer_dim"),
        (tax_rates.regulatory_rate_sync, "taxrate_dim"),
    ],
)
def test_restarted_dimension_load_matches_uninterrupted_run(
    spark, hostile_folder, target, job, table
):
    with stopped_before(table):
        job(spark, hostile_folder, target)
    assert_same_rows(job(spark, hostile_folder, target), job(spark, hostile_folder))


def test_raw_zone_lands_unmodified_records_exactly_once(spark, hostile_lake, target):
    for _ in range(2):
        zones.raw_zone_landing(spark, hostile_lake, target)
    # Simulate a crash between writing a batch and committing it to the checkpoint.
    for commit_file in Path(target, "checkpoints/raw_kyc_messages/commits").iterdir():
        commit_file.unlink()
    zones.raw_zone_landing(spark, hostile_lake, target)
    for name in zones.RAW_SOURCES:
        landed_df = spark.read.parquet(f"{target}/raw/source={name}").drop(
            "arrival_date"
        )
        assert_same_rows(landed_df, read_source_rows(hostile_lake, name))
