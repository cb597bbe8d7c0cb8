"""Tests for masking, encryption, erasure and retention. All PII and keys here are synthetic."""

import re
from pathlib import Path

import pytest

from remitlake.plans.privacy import access, audit, lifecycle, masking
from remitlake.plans.warehouse.customers import customer_dim_scd2_merge
from remitlake.sources.fact_table import FactTable
from remitlake.sources.tables import read_table
from tests import rows as make
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    read_source_rows,
    make_df,
    index_by_key,
    collect_rows,
    stopped_before,
    write_lake,
)

WORD_BOUNDARY_TEMPLATE = "(?<![A-Za-z0-9])(?:%s)(?![A-Za-z0-9])"
REFERENCE_PATTERNS = {
    "EMAIL": r"[A-Za-z0-9._+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "CARD": WORD_BOUNDARY_TEMPLATE % r"[0-9]{4}(?:[ -]?[0-9]{4}){3}",
    "CPF": WORD_BOUNDARY_TEMPLATE % r"[0-9]{3}\.[0-9]{3}\.[0-9]{3}-[0-9]{2}",
    "PPS": WORD_BOUNDARY_TEMPLATE % r"[0-9]{7}[A-Z]{1,2}",
    "PHONE": WORD_BOUNDARY_TEMPLATE % r"\+[0-9]{8,15}",
}
ENCRYPTION_KEY = b"0123456789abcdef"
PII_TABLES = ("customer_dim", "kyc_profiles", "treaty_claims")


def passes_luhn_check(card_number: str) -> bool:
    digits = [int(digit) for digit in card_number if digit.isdigit()]
    doubled = [sum(divmod(2 * digit, 10)) for digit in digits[::2]]
    return sum(doubled + digits[1::2]) % 10 == 0


def test_pii_scan_matches_regex_reference(spark, lake):
    expected = []
    for table, column in masking.FREE_TEXT_COLUMNS.items():
        texts = [
            row[column]
            for row in read_source_rows(lake, table)
            if row[column] is not None
        ]
        for pii_type, pattern in REFERENCE_PATTERNS.items():
            match_counts = [
                sum(
                    pii_type != "CARD" or passes_luhn_check(match)
                    for match in re.findall(pattern, text)
                )
                for text in texts
            ]
            rows_with_pii = sum(count > 0 for count in match_counts)
            expected.append(
                (
                    f"{table}.{column}",
                    pii_type,
                    len(texts),
                    rows_with_pii,
                    sum(match_counts),
                )
            )
    assert sorted(map(tuple, masking.pii_scan(spark, lake).collect())) == sorted(
        expected
    )


def test_redaction_matches_regex_reference(spark, lake):
    def redact_claim(claim):
        text, total = claim["statement"], 0
        for pii_type, pattern in REFERENCE_PATTERNS.items() if text else ():
            text, count = re.subn(pattern, f"[{pii_type}]", text)
            total += count
        return {
            "claim_id": claim["claim_id"],
            "statement_redacted": text,
            "replacements": total,
        }

    expected = [
        redact_claim(claim) for claim in read_source_rows(lake, "treaty_claims")
    ]
    assert_same_rows(masking.pii_redact(spark, lake), expected)


def test_long_text_is_fully_redacted(spark, source):
    filler = "a" * 1_000_000
    statement = f"{filler} x@y{'.z' * 50_000} 1234567A"
    write_lake(source, treaty_claims=[make.claim(1, "C1", statement=statement)])
    [row] = collect_rows(masking.pii_redact(spark, source))
    assert row["statement_redacted"] == f"{filler} [EMAIL] [PPS]"


def test_encrypted_columns_decrypt_only_with_correct_key(spark, hostile_lake, target):
    columns = masking.CLAIM_IDENTIFIERS
    result_df = masking.pii_encrypt_columns(
        spark, hostile_lake, target, key=ENCRYPTION_KEY
    )
    claims_df = read_table(spark, hostile_lake, "treaty_claims")
    assert_same_rows(
        result_df.select("claim_id", *columns), claims_df.select("claim_id", *columns)
    )
    for row in collect_rows(result_df):
        assert (row["cpf"] is None) == (row["cpf_cipher"] is None)
        assert not row["cpf"] or row["cpf"].encode() not in row["cpf_cipher"]

    encrypted_df = read_table(spark, target, "treaty_claims_encrypted")
    assert not set(columns) & set(encrypted_df.columns)
    with pytest.raises(Exception, match="AES_CRYPTO_ERROR"):
        masking.decrypt_columns(
            encrypted_df, columns, "claim_id", ENCRYPTION_KEY[::-1]
        ).collect()


def test_persisting_encrypted_table_requires_explicit_key(spark, hostile_lake, target):
    with pytest.raises(ValueError, match="Pass a key"):
        masking.pii_encrypt_columns(spark, hostile_lake, target)


def test_export_with_identifier_is_rejected(spark, hostile_lake):
    with pytest.raises(ValueError, match="remit_reference"):
        masking.require_no_identifiers(
            read_table(spark, hostile_lake, "transaction_fact")
        )


def test_row_level_view_counts_match_access_review(spark, hostile_lake):
    expected_counts = index_by_key(
        run_reference_sql(hostile_lake, "access_review"), "viewer", "visible_rows"
    )
    for viewer in ("viewer_02", "viewer_03", "nobody' OR 1=1"):
        visible_df = access.row_level_view(spark, hostile_lake, viewer=viewer)
        assert visible_df.count() == expected_counts.get(viewer, 0)


def test_interrupted_erasure_resumes_after_tokens_are_deleted(
    spark, hostile_lake, target
):
    masking.pii_encrypt_columns(spark, hostile_lake, target, key=ENCRYPTION_KEY)
    with stopped_before("treaty_claims"):
        lifecycle.subject_erasure(spark, hostile_lake, target)
    erasure_log = collect_rows(lifecycle.subject_erasure(spark, hostile_lake, target))
    assert_same_rows(erasure_log, run_reference_sql(hostile_lake, "subject_erasure"))

    erased = index_by_key(erasure_log, "customer_id")
    for name in PII_TABLES:
        retained_rows = [
            row
            for row in read_source_rows(hostile_lake, name)
            if row["customer_id"] not in erased
        ]
        assert_same_rows(read_table(spark, target, name), retained_rows)
    encrypted_rows = collect_rows(read_table(spark, target, "treaty_claims_encrypted"))
    assert encrypted_rows and not any(
        row["customer_id"] in erased for row in encrypted_rows
    )
    assert lifecycle.subject_erasure(spark, hostile_lake, target).isEmpty()


@pytest.mark.parametrize(
    "remove", [lifecycle.subject_erasure, lifecycle.retention_purge]
)
def test_surrogate_key_of_deleted_version_is_not_reused(spark, source, remove):
    write_lake(
        source,
        customer_dim=[
            make.customer_version(1),
            make.customer_version(
                2, cpf_token="t", valid_to=make.parse_utc("2020-01-01")
            ),
        ],
        transaction_fact=[make.fact(1, customer_sk=2)],
        erasure_requests=[make.erasure_request(1, "CPF", "t")],
        kyc_profiles=[make.profile("newcomer")],
        treaty_claims=[],
        taxrate_dim=[],
    )
    remove(spark, source, source)
    merged_df = customer_dim_scd2_merge(spark, source, source)
    assert index_by_key(merged_df, "customer_sk", "customer_id") == {
        1: "C1",
        3: "newcomer",
    }


def test_retention_purge_cuts_off_at_midnight_and_keeps_referenced_rates(spark, source):
    ingestion_times = [
        make.parse_utc("2018-12-30 23:59:59.999999"),
        make.parse_utc("2018-12-31"),
        None,
    ]
    end_times = [
        make.parse_utc("2023-12-30 23:59:59.999999"),
        make.parse_utc("2023-12-31"),
        None,
    ]
    write_lake(
        source,
        transaction_fact=[
            make.fact(key, tax_period_sk=key, ingestion_timestamp=timestamp)
            for key, timestamp in enumerate(ingestion_times)
        ],
        customer_dim=[
            make.customer_version(key, valid_to=end_time)
            for key, end_time in enumerate(end_times)
        ],
        taxrate_dim=[
            make.tax_rate(key, "IE", make.LONG_AGO.date()) for key in range(3)
        ],
    )
    lifecycle.retention_purge(spark, source, source)
    for name in ("transaction_fact", "customer_dim", "taxrate_dim"):
        assert_same_rows(
            read_table(spark, source, name), read_source_rows(source, name)[1:]
        )

    table = FactTable(spark, source)
    table.insert(make_df(spark, "transaction_fact", [make.fact(3)]))
    assert (
        lifecycle.retention_purge(spark, source, source)
        .filter("rows_purged > 0")
        .isEmpty()
    )
    assert table.is_laid_out() and index_by_key(
        table.read(), "transaction_sk"
    ).keys() == {1, 2, 3}


def test_audit_trail_is_append_only(spark, hostile_lake, target):
    first_run_rows = collect_rows(
        audit.processing_audit_trail(spark, hostile_lake, target)
    )
    file_contents = {
        file: file.read_bytes() for file in Path(target).rglob("*.parquet")
    }
    assert_same_rows(
        audit.processing_audit_trail(spark, hostile_lake, target), first_run_rows
    )
    runs_df = (
        read_table(spark, target, "processing_audit")
        .groupBy("run_id", "run_at")
        .count()
    )
    assert [run["count"] for run in runs_df.collect()] == [len(first_run_rows)] * 2
    assert all(file.read_bytes() == content for file, content in file_contents.items())
