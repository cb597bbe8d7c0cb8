"""End-to-end tests of multi-day loads into one lake, from synthetic messages to reporting and erasure."""

import hashlib
from datetime import UTC, datetime, timedelta
from decimal import Decimal

from remitlake import schemas
from remitlake.clock import NOW_SETTING
from remitlake.jobs import JOBS
from remitlake.session import DEMO_SALT, overriding
from remitlake.sources import catalog
from remitlake.sources.tables import read_table
from tests import rows as make
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    read_source_rows,
    index_by_key,
    collect_rows,
    stopped_before,
    write_lake,
)


def compute_token(value: str) -> str:
    return hashlib.sha256(f"{DEMO_SALT}{value}".encode()).hexdigest()


def test_reports_include_new_customers_and_transfers(spark, source):
    # Profiles get wall-clock timestamps, so transfers must be later to join to their customer.
    sent_at = datetime.now(UTC) + timedelta(days=1)
    rate_bulletin = make.bulletin(1, "xml", "BR", [("2020-01-01", "0.25")])
    write_lake(
        source,
        **dict.fromkeys(schemas.TABLES, []) | {"regulatory_feeds": [rate_bulletin]},
    )
    JOBS["regulatory_rate_sync"](spark, source, source)
    JOBS["date_dim_extend"](spark, source, source, today=sent_at.date())

    for day in (1, 2):
        identifiers = [{"type": "CPF", "value": f"cpf{day}"}]
        payload = make.kyc_payload(customerId=f"C{day}", identifiers=identifiers)
        transfer = make.transfer_message(
            day,
            arrived_at=sent_at + timedelta(days=day),
            transaction_id=f"T{day}",
            customer_id=f"C{day}",
            event_time=f"{sent_at:%Y-%m-%dT%H:%M:%SZ}",
            fraud_score="0.99",
        )
        write_lake(
            source,
            kyc_messages=[make.kyc_message(day, payload)],
            remit_messages=[transfer],
        )
        for job in ("kyc_ingest_stream", "customer_dim_scd2_merge"):
            JOBS[job](spark, source, source)
        promotion_df = JOBS["zone_promotion_run"](
            spark, source, source, since=transfer["arrived_at"].date()
        )
        assert [row.curated_rows for row in promotion_df.collect()] == [1] * day
        growth_df = JOBS["client_growth_stream"](spark, source, source)
        assert max(row.cumulative_count for row in growth_df.collect()) == day

    alerts_df = JOBS["high_risk_transactions"](spark, source, today=sent_at.date())
    assert index_by_key(alerts_df, "transaction_id", "transaction_sk") == {
        "T1": 1,
        "T2": 2,
    }
    [leakage] = JOBS["tax_leakage_quarterly"](spark, source).collect()
    assert (leakage.total_tax_withheld, leakage.expected_tax) == (
        Decimal(40),
        Decimal(50),
    )

    write_lake(
        source, erasure_requests=[make.erasure_request(1, "CPF", compute_token("cpf1"))]
    )
    assert index_by_key(
        JOBS["subject_erasure"](spark, source, source), "customer_id", "fact_rows_kept"
    ) == {"C1": 1}
    assert index_by_key(
        read_table(spark, source, "kyc_profiles"), "customer_id"
    ).keys() == {"C2"}


def test_streams_stay_consistent_across_daily_loads_erasures_and_purges(spark, source):
    expiring_facts = [
        make.fact(day, ingestion_timestamp=make.parse_utc(f"2019-01-0{day}"))
        for day in (1, 2, 3)
    ]
    write_lake(source, **dict.fromkeys(schemas.TABLES, []))
    write_lake(
        source,
        transaction_fact=expiring_facts,
        kyc_profiles=[make.profile("C0", compute_token("cpf0"))],
        regulatory_feeds=[make.bulletin(1, "xml", "BR", [("2020-01-01", "0.25")])],
    )

    def run_streams_and_get_totals() -> tuple[int, int]:
        growth_rows = JOBS["client_growth_stream"](spark, source, source).collect()
        fraud_rate_rows = JOBS["fraud_rate_stream"](spark, source, source).collect()
        return sum(row.new_kyc_count for row in growth_rows), sum(
            row.transactions for row in fraud_rate_rows
        )

    assert run_streams_and_get_totals() == (1, 3)
    for day in (1, 2, 3):
        payload = make.kyc_payload(
            customerId=f"C{day}", identifiers=[{"type": "CPF", "value": f"cpf{day}"}]
        )
        transfer_fields = {
            "customer_id": f"C{day}",
            "event_time": f"2026-01-0{day}T09:00:00Z",
            "fraud_score": "0.9",
        }
        write_lake(
            source,
            kyc_messages=[make.kyc_message(day, payload)],
            remit_messages=[
                make.transfer_message(day, transaction_id=f"T{day}", **transfer_fields)
            ],
            erasure_requests=[
                make.erasure_request(day, "CPF", compute_token(f"cpf{day - 1}"))
            ],
        )
        with overriding(spark, {NOW_SETTING: f"2026-01-0{day}T23:00"}):
            report_df = JOBS["warehouse_daily_run"](spark, source, source)
            assert sum(row.loaded for row in report_df.collect()) == day
            for (
                job
            ) in "customer_key_assign high_risk_alert_stream subject_erasure retention_purge".split():
                JOBS[job](spark, source, source)
        assert run_streams_and_get_totals() == (1 + day, 3 + day)

    for table in ("kyc_profiles", "customer_dim", "customer_keys", "signups"):
        assert index_by_key(read_table(spark, source, table), "customer_id").keys() == {
            "C3"
        }
    assert index_by_key(
        read_table(spark, source, "review_queue"), "cpf_token"
    ).keys() == {compute_token("cpf3")}
    catalog_facts_df = spark.table(
        catalog.get_qualified_name(spark, source, "transaction_fact")
    )
    assert index_by_key(catalog_facts_df, "transaction_id").keys() == {
        "F3",
        "T1",
        "T2",
        "T3",
    }
    assert (
        spark.table(
            catalog.get_qualified_name(spark, source, "fraud_model_features")
        ).count()
        == 1
    )


def test_restarted_daily_run_reports_all_source_and_newly_loaded_rows(
    spark, hostile_folder, target
):
    with stopped_before("held_transfers"):
        JOBS["warehouse_daily_run"](spark, hostile_folder, target)
    report_rows = collect_rows(
        JOBS["warehouse_daily_run"](spark, hostile_folder, target)
    )
    assert_same_rows(
        JOBS["warehouse_daily_run"](spark, hostile_folder, target), report_rows
    )

    table_names = ("transaction_fact", "customer_dim", "taxrate_dim", "date_dim")
    tables = {
        name: collect_rows(read_table(spark, target, name)) for name in table_names
    }
    source_facts = read_source_rows(hostile_folder, "transaction_fact")
    for name, key in (
        ("customer_dim", "customer_sk"),
        ("taxrate_dim", "tax_period_sk"),
    ):
        new_keys = (
            index_by_key(tables[name], key).keys()
            - index_by_key(read_source_rows(hostile_folder, name), key).keys()
        )
        assert new_keys and not new_keys & {row[key] for row in source_facts}
    assert (
        sum(row.pop("loaded") for row in report_rows)
        == len(tables["transaction_fact"]) - len(source_facts)
        > 0
    )
    assert_same_rows(
        report_rows,
        run_reference_sql(write_lake(f"{target}/copy", **tables), "quarterly_totals"),
    )
