"""Tests that windows over hot keys split into range buckets match standard per-key windows."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from remitlake.operators import ordered
from remitlake.session import overriding, stage_as_parquet
from tests.support import assert_same_rows, get_query_plan, collect_rows

ORDER_COLUMNS = ["time", "id"]

pytestmark = pytest.mark.usefixtures("small_hot_keys")


def reference_window():
    return Window.partitionBy("key").orderBy(*ORDER_COLUMNS)


@pytest.fixture(scope="module")
def rows(spark):
    """Skewed data with two hot keys (one null), half of whose rows share a single timestamp."""
    return stage_as_parquet(
        spark.range(3_000).selectExpr(
            "id",
            """CASE id % 3 WHEN 0 THEN 'h"ot' WHEN 1 THEN string(id % 50) END AS key""",
            "timestamp_micros(if(id % 2 = 0, 500, pmod(hash(id), 1000))) AS time",
            "nullif(pmod(hash(id, 1), 7), 0) AS value",
        )
    )


def test_only_hot_keys_are_split_into_balanced_buckets(rows):
    hot_keys = ordered.find_hot_keys(rows, ["key"], ORDER_COLUMNS)
    buckets = collect_rows(hot_keys.cut(rows).groupBy("key", "_piece").count())
    non_hot_keys = [
        bucket["key"] for bucket in buckets if bucket["key"] not in ('h"ot', None)
    ]
    assert len(non_hot_keys) == len(set(non_hot_keys)) == 50
    assert max(bucket["count"] for bucket in buckets) < 3_000 / 8
    assert hot_keys.rows_of_hot_keys(rows).count() == 2_000
    assert hot_keys.rows_of_other_keys(rows).count() == 1_000


def test_bucket_boundaries_are_not_parsed_per_row(rows):
    assert "from_json" not in get_query_plan(
        ordered.find_hot_keys(rows, ["key"], ORDER_COLUMNS).cut(rows)
    )


def test_uniform_or_empty_tables_have_no_hot_keys(rows):
    assert ordered.find_hot_keys(rows, ["id"], ["time"]) is None
    assert ordered.find_hot_keys(rows.limit(0), ["key"], ORDER_COLUMNS) is None


def test_bounded_window_spans_bucket_boundaries(rows):
    def build_columns(window):
        return {"around": F.collect_list("id").over(window.rowsBetween(-32, 2))}

    result_df = ordered.with_bounded_window(
        rows, ["key"], ORDER_COLUMNS, build_columns, before=32, after=2
    )
    assert_same_rows(result_df, rows.withColumns(build_columns(reference_window())))


def test_bounded_window_rejects_oversized_frame(rows):
    with pytest.raises(ValueError, match="at most 32"):
        ordered.with_bounded_window(
            rows, ["key"], ORDER_COLUMNS, lambda window: {}, before=33
        )


@pytest.mark.parametrize("partitions", ["8", "50"])
def test_running_totals_accumulate_across_buckets(spark, rows, partitions):
    input_df = rows.withColumn("greatest", F.hash("id"))
    expected_df = input_df.withColumns(
        {
            "value": F.coalesce(F.sum("value").over(reference_window()), F.lit(0)),
            "greatest": F.max("greatest").over(reference_window()),
        }
    )
    with overriding(spark, {"spark.sql.shuffle.partitions": partitions}):
        result_df = ordered.with_running_totals(
            input_df, ["key"], ORDER_COLUMNS, sums=["value"], maxima=["greatest"]
        )
        assert_same_rows(result_df, expected_df)


def test_totals_as_of_include_all_events_with_equal_timestamp(rows):
    query_df = rows.filter("id % 7 = 0").drop("value")
    time_col = F.col("time")
    result_df = ordered.with_totals_as_of(
        query_df,
        rows,
        "key",
        row_time=time_col,
        event_time=time_col,
        sums={"total": F.col("value")},
    )
    events = collect_rows(rows)

    def compute_expected_total(row):
        key_events = (event for event in events if event["key"] == row["key"])
        return sum(
            event["value"] or 0 for event in key_events if event["time"] <= row["time"]
        )

    assert_same_rows(
        result_df,
        [
            row | {"total": compute_expected_total(row)}
            for row in collect_rows(query_df)
        ],
    )
