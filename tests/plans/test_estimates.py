"""Tests that approximate reports match exact results within their documented error bounds."""

import math
from datetime import date

from remitlake.plans.fraud.rates import active_customers_rolling
from remitlake.plans.quality.completeness import dq_column_profile
from remitlake.plans.service import latency
from remitlake.streaming.dashboards import sla_latency_stream
from tests import rows as make
from tests.rows import TODAY
from tests.support import (
    run_reference_sql,
    read_source_rows,
    group_by_key,
    index_by_key,
    collect_rows,
    write_lake,
)


def assert_approx_equal(estimate: int, exact: int) -> None:
    assert abs(estimate - exact) <= max(0.05 * exact, 2)


def assert_quantile(value: int, sorted_values: list[int], quantile: float) -> None:
    ranks = [rank for rank, other in enumerate(sorted_values, 1) if other == value]
    assert (
        min(abs(rank - quantile * len(sorted_values)) for rank in ranks)
        <= 0.001 * len(sorted_values) + 1
    )


def group_latencies_by_period(lake: str, to_period) -> dict[object, list[int]]:
    timestamped_rows = [
        row
        for row in read_source_rows(lake, "transaction_fact")
        if row["ingestion_timestamp"]
    ]
    latency_rows = [
        row for row in timestamped_rows if row["processing_latency_ms"] is not None
    ]
    groups = group_by_key(
        latency_rows, lambda row: to_period(row["ingestion_timestamp"])
    )
    return {
        key: sorted(row["processing_latency_ms"] for row in groups[key])
        for key in groups
    }


def test_active_customers(spark, lake):
    estimated, exact = (
        {tuple(row.values())[:3]: row for row in collect_rows(result)}
        for result in (
            active_customers_rolling(spark, lake),
            run_reference_sql(lake, "exact_active_customers"),
        )
    )
    assert estimated.keys() == exact.keys()
    for key, row in estimated.items():
        assert row["transactions_30d"] == exact[key]["transactions_30d"]
        assert_approx_equal(
            row["active_customers_30d"], exact[key]["active_customers_30d"]
        )


def test_column_profile(spark, lake):
    facts = read_source_rows(lake, "transaction_fact")
    profile = index_by_key(dq_column_profile(spark, lake), "column_name")
    assert profile.keys() == facts[0].keys()
    for name, row in profile.items():
        values = [fact[name] for fact in facts if fact[name] is not None]
        assert (row["row_count"], row["null_count"]) == (
            len(facts),
            len(facts) - len(values),
        )
        assert row["completeness"] == len(values) / len(facts)
        assert row["passes_check"] == (row["completeness"] > 0.98)
        assert_approx_equal(row["approx_distinct"], len(set(values)))


def test_daily_latency(spark, lake):
    by_day = group_latencies_by_period(lake, lambda ts: ts.date())
    report = index_by_key(latency.sla_latency_daily(spark, lake), "query_date")
    assert report.keys() == {day for day in by_day if day >= date(2025, 12, 24)}
    for day, row in report.items():
        for name, quantile in latency.QUANTILES.items():
            assert_quantile(row[name], by_day[day], quantile)
        assert (row["sla_status"] == "SLA_MET") == (row["p99_latency_ms"] < 1_000)
    [today_row] = collect_rows(latency.p99_latency_today(spark, lake))
    assert_quantile(today_row["p99_latency_ms"], by_day[TODAY], 0.99)


def test_streaming_hourly_latency(spark, lake):
    by_hour = group_latencies_by_period(
        lake, lambda ts: ts.replace(minute=0, second=0, microsecond=0)
    )
    report = index_by_key(sla_latency_stream(spark, lake), "hour_start")
    assert report.keys() == by_hour.keys()
    for hour, row in report.items():
        assert row["measured"] == len(by_hour[hour])
        assert row["slow_transactions"] == sum(
            value >= 1_000 for value in by_hour[hour]
        )
        assert_quantile(row["p99_latency_ms"], by_hour[hour], 0.99)


def test_latency_rollup_from_daily_summaries(spark, lake):
    report = group_by_key(
        collect_rows(latency.latency_quantile_rollup(spark, lake)),
        lambda row: row["period_type"],
    )
    for period_type, months in {"month": 1, "quarter": 3, "year": 12}.items():
        by_period = group_latencies_by_period(
            lake, lambda ts: date(ts.year, ts.month - (ts.month - 1) % months, 1)
        )
        assert (
            index_by_key(report[period_type], "period_start").keys() == by_period.keys()
        )
        for row in report[period_type]:
            values = by_period[row["period_start"]]
            assert (row["measured"], row["max_latency_ms"]) == (len(values), values[-1])
            for name, quantile in latency.QUANTILES.items():
                min_rank = max(math.floor((quantile - 0.005) * len(values)), 1)
                max_rank = math.ceil((quantile + 0.005) * len(values))
                assert values[min_rank - 1] <= row[name] <= values[max_rank - 1]


def test_incremental_rollup_reuses_stored_summaries(spark, tmp_path, target):
    march_fact = make.fact(
        1, ingestion_timestamp=make.parse_utc("2025-03-01"), processing_latency_ms=900
    )
    today_fact = make.fact(
        2, last_updated_timestamp=make.NOW, processing_latency_ms=100
    )
    for name, row in {"then": march_fact, "now": today_fact}.items():
        source = write_lake(tmp_path / name, transaction_fact=[row])
        report_df = latency.latency_quantile_rollup(spark, source, target)
    [year_row] = report_df.filter("period_type = 'year'").collect()
    assert (year_row.measured, year_row.p50_latency_ms, year_row.p99_latency_ms) == (
        2,
        100,
        900,
    )
