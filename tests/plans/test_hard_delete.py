"""Tests that hard deletes remove erased and expired rows from data files. All personal data is synthetic."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from remitlake.plans.privacy.hard_delete import lake_hard_delete, find_subject_messages
from remitlake.sources.tables import BatchTable
from tests import rows as make
from tests.support import (
    assert_same_rows,
    make_df,
    index_by_key,
    stopped_before,
    write_lake,
)


@pytest.fixture
def small_lake(source) -> str:
    return write_lake(
        source,
        transaction_fact=[
            make.fact(1),
            make.fact(2, tax_period_sk=2, ingestion_timestamp=make.LONG_AGO),
        ],
        taxrate_dim=[make.tax_rate(key, "IE", make.LONG_AGO.date()) for key in (1, 2)],
        customer_dim=[
            make.customer_version(1, cpf_token="a", valid_to=make.LONG_AGO),
            make.customer_version(2, cpf_token="b"),
        ],
        kyc_profiles=[make.profile("C1"), make.profile("C2")],
        treaty_claims=[make.claim(1, "C1"), make.claim(2, "C2")],
        kyc_messages=[
            make.kyc_message(key, make.kyc_payload(customerId=f"C{key}"))
            for key in (1, 2)
        ],
        erasure_requests=[make.erasure_request(1, "CPF", "a")],
    )


def test_subject_messages_match_only_exact_quoted_id(spark):
    matching = ['{"id":"Cé"}'.encode(), b'\xff"C\xc3\xa9"\xc3', '"a"Cé"b"'.encode()]
    non_matching = [
        text.encode() for text in ('"Cé', 'Cé"', '"Cé "', '"cé"', json.dumps("Cé"), "")
    ]
    non_matching.append('"Cé"'.encode("latin-1"))
    messages_df = make_df(
        spark,
        "kyc_messages",
        [make.kyc_message(*args) for args in enumerate(matching + non_matching)],
    )
    matched_df = find_subject_messages(
        messages_df, spark.createDataFrame([("Cé",)], "customer_id string")
    )
    assert index_by_key(matched_df, "message_id").keys() == {0, 1, 2}


def test_interrupted_run_resumes_and_leaves_no_deleted_rows_in_files(
    spark, small_lake, target
):
    with stopped_before("kyc_messages"):
        lake_hard_delete(spark, small_lake, target)
    for pending_tables in ({"kyc_messages"}, set()):
        report = index_by_key(lake_hard_delete(spark, small_lake, target), "table_name")
        assert len(report) == 6
        assert {
            name for name, row in report.items() if row["rows_before"] > 1
        } == pending_tables
        for name, row in report.items():
            files = Path(target, name).rglob("*.parquet")
            [stored_record] = [
                record
                for file in files
                for record in pq.ParquetFile(file).read().to_pylist()
            ]
            assert row["rows_live"] == row["rows_in_storage"] == 1 and "C1" not in str(
                stored_record
            )


def test_audit_reports_superseded_files(spark, small_lake, target):
    lake_hard_delete(spark, small_lake, target)
    previous_files = {
        f"file:{file}" for file in Path(target, "treaty_claims").rglob("*.parquet")
    }
    write_lake(small_lake, erasure_requests=[make.erasure_request(2, "CPF", "b")])
    lake_hard_delete(spark, small_lake, target)
    audit_df = (
        BatchTable(spark, target, "hard_delete_audit")
        .read_batch(1)
        .filter("table_name = 'treaty_claims'")
    )
    expected_counts = {
        "rows_erased": 1,
        "rows_live": 0,
        "rows_in_storage": 1,
        "rows_overdue": 1,
    }
    assert_same_rows(audit_df.select(*expected_counts), [expected_counts])
    assert set(audit_df.first().files_to_expire) == previous_files


def test_rejects_source_as_target(spark, small_lake):
    with pytest.raises(ValueError, match="another lake"):
        lake_hard_delete(spark, small_lake, f"{small_lake}/")
