"""Tests for watermark-based window eviction and reconciliation of dropped late messages."""

from remitlake.sources.streams import TriggerConfig, read_table_stream
from remitlake.sources.tables import read_table
from remitlake.streaming import late_events
from tests import rows as make
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    index_by_key,
    collect_rows,
    stopped_before,
    write_lake,
)


def test_replay_message_counts_reconcile_after_restart(spark, lake, target):
    with stopped_before("window_counts", write=3):
        late_events.late_event_stream(spark, lake, target)
    result_df = late_events.late_event_stream(spark, lake, target)
    assert_same_rows(
        result_df.drop("counted", "dropped"),
        run_reference_sql(lake, "overdue_messages"),
    )
    windows = collect_rows(result_df)
    for window in windows:
        assert window["counted"] + window["dropped"] == window["messages"]
        assert 0 <= window["dropped"] <= window["overdue"]
    late_messages = index_by_key(
        read_table(spark, target, "late_messages"), "message_id"
    )
    assert len(late_messages) == sum(window["dropped"] for window in windows) > 0


def test_watermark_evicts_window_fifteen_minutes_after_window_end(
    spark, source, target
):
    batches = [
        {1: "12:00:00", 2: "12:20:00"},
        {3: "12:19:00"},
        {4: "12:04:59", 5: "12:05:00"},
    ]
    for batch in batches:
        messages = [
            make.transfer_message(message_id, event_time=f"2025-12-31T{time_of_day}Z")
            for message_id, time_of_day in batch.items()
        ]
        write_lake(source, remit_messages=messages)
    trigger = TriggerConfig(files_per_batch=1)
    events_df = late_events.filter_valid_events(
        read_table_stream(spark, source, "remit_messages", target, trigger)
    )
    windows = index_by_key(
        late_events.count_with_watermark(events_df, target, pace=trigger),
        "window_start",
    )

    first_window = make.parse_utc("2025-12-31 12:00")
    next_window = make.parse_utc("2025-12-31 12:05")
    assert (windows[first_window]["counted"], windows[first_window]["dropped"]) == (
        1,
        1,
    )
    assert (windows[next_window]["counted"], windows[next_window]["dropped"]) == (1, 0)
    assert index_by_key(
        read_table(spark, target, "late_messages"), "message_id"
    ).keys() == {4}
    state_df = spark.read.format("statestore").load(
        f"{target}/checkpoints/window_counts"
    )
    assert index_by_key(
        state_df.select("key.window.start"), "start"
    ).keys() == windows.keys() - {first_window}
