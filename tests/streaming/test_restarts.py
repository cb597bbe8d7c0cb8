"""Tests that streaming output is independent of arrival order, micro-batch boundaries and restarts."""

import random

import pytest
from pyspark.sql import functions as F

from remitlake.jobs import JOBS
from remitlake.sources.fact_table import FactTable
from remitlake.sources.streams import TriggerConfig
from remitlake.sources.tables import BatchTable
from tests import rows as make
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    read_source_rows,
    make_df,
    stopped_before,
    write_lake,
)

ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)


@pytest.mark.parametrize(
    "streamed, last_written, jobs",
    [
        (
            "kyc_messages",
            "kyc_profiles_errors",
            ["kyc_ingest_stream", "kyc_dead_letters"],
        ),
        ("fraud_reviews", "review_states", ["review_backlog_stream"]),
        ("transaction_fact", "review_states", ["review_backlog_stream"]),
        ("kyc_profiles", "client_growth", ["client_growth_stream"]),
        ("transaction_fact", "live_fraud_rate", ["fraud_rate_stream"]),
        ("transaction_fact", "velocity_windows", ["velocity_stream"]),
    ],
)
def test_mid_batch_failure_does_not_lose_or_duplicate_rows(
    spark, hostile_folder, source, target, streamed, last_written, jobs
):
    rows = read_source_rows(hostile_folder, streamed)
    random.Random(3).shuffle(rows)
    other_tables = {
        "customer_dim",
        "kyc_profiles",
        "transaction_fact",
        "fraud_reviews",
    } - {streamed}
    write_lake(
        source,
        **{name: read_source_rows(hostile_folder, name) for name in other_tables}
    )
    for part in (0, 1):
        write_lake(source, **{streamed: rows[part::3]})
    with stopped_before(last_written, write=2):
        JOBS[jobs[0]](spark, source, target, pace=ONE_FILE_PER_BATCH)

    write_lake(source, **{streamed: rows[2::3]})
    for name in jobs:
        result_df = JOBS[name](spark, source, target, pace=ONE_FILE_PER_BATCH)
        assert_same_rows(result_df, run_reference_sql(hostile_folder, name))


@pytest.mark.parametrize(
    "streamed, last_written, name",
    [
        ("transaction_fact", "live_latency", "sla_latency_stream"),
    ],
)
def test_restarted_stream_matches_single_batch_result(
    spark, hostile_folder, source, target, streamed, last_written, name
):
    required_tables = ("customer_dim", "transaction_fact", streamed)
    tables = {
        table: read_source_rows(hostile_folder, table) for table in required_tables
    }
    rows = tables.pop(streamed)
    for part in range(3):
        write_lake(source, **{streamed: rows[part::3]})
    write_lake(source, **tables)
    with stopped_before(last_written, write=2):
        JOBS[name](spark, source, target, pace=ONE_FILE_PER_BATCH)
    assert_same_rows(
        JOBS[name](spark, source, target, pace=ONE_FILE_PER_BATCH),
        JOBS[name](spark, source),
    )


def test_stream_reads_each_row_of_bootstrapped_fact_table_once(spark, source, target):
    table = FactTable(spark, target)
    job = JOBS["fraud_rate_stream"]
    table.continue_from(write_lake(source, transaction_fact=[make.fact(1)]))
    for key in (2, 3):
        table.insert(make_df(spark, "transaction_fact", [make.fact(key)]))
        assert [row.transactions for row in job(spark, target, target).collect()] == [
            key
        ]
        table.remove(F.col("transaction_sk") == 1, source)


def test_velocity_batch_read_size_does_not_grow_with_history(
    spark, source, target, monkeypatch
):
    original_read_batch = BatchTable.read_batch
    row_counts = []

    def read_batch_spy(table, *batches):
        row_counts.append(original_read_batch(table, *batches).count())
        return original_read_batch(table, *batches)

    monkeypatch.setattr(BatchTable, "read_batch", read_batch_spy)
    for _ in range(4):
        write_lake(source, transaction_fact=[make.fact(1)] * 3)
    flagged_df = JOBS["velocity_stream"](spark, source, target, pace=ONE_FILE_PER_BATCH)
    assert {row.tx_count for row in flagged_df.collect()} == {12} and set(
        row_counts
    ) == {1}


def test_stream_reads_appends_but_fails_on_rewritten_table(spark, source, target):
    table = FactTable(spark, source)
    job = JOBS["fraud_rate_stream"]
    for key in (1, 2):
        table.insert(
            make_df(spark, "transaction_fact", [make.fact(key, date_sk=20251229 + key)])
        )
        assert [row.transactions for row in job(spark, source, target).collect()] == [
            key
        ]
    table.replace(table.read())
    with pytest.raises(RuntimeError, match="was rewritten"):
        job(spark, source, target)


def test_late_transfer_flags_velocity_window_spanning_midnight(spark, source, target):
    before_midnight = make.parse_utc("2025-03-01 23:05")
    after_midnight = make.parse_utc("2025-03-02 00:04:59")
    for timestamps in (
        [after_midnight] * 10,
        [make.parse_utc("2025-12-31")],
        [before_midnight],
    ):
        write_lake(
            source,
            transaction_fact=[
                make.fact(1, ingestion_timestamp=ts) for ts in timestamps
            ],
        )
    flagged_df = JOBS["velocity_stream"](spark, source, target, pace=ONE_FILE_PER_BATCH)
    assert_same_rows(
        flagged_df.select("window_start", "tx_count"),
        [{"window_start": before_midnight, "tx_count": 11}],
    )
