"""Tests for KYC message validation and transformation. All PII and malformed payloads are synthetic."""

import hashlib

import pytest

from remitlake.sources import kyc
from tests.rows import kyc_message, kyc_payload
from tests.support import (
    assert_same_rows,
    fuzz_samples,
    make_df,
    index_by_key,
    collect_rows,
)

VALID_PAYLOAD = kyc_payload()

ERROR_CASES = {
    "valid": (VALID_PAYLOAD, None),
    "padded": (b" \n" + VALID_PAYLOAD + b"\t\r\n", None),
    "no identifiers": (kyc_payload(identifiers=[]), None),
    "null date counts as present": (kyc_payload(onboardingDate=None), None),
    "last of a repeated key is good": (b'{"residency": 1, ' + VALID_PAYLOAD[1:], None),
    "long unknown member": (kyc_payload(scan="x" * 200_000), None),
    "not UTF-8": (VALID_PAYLOAD.replace(b"Ada", b"\xe1da"), "Processing error"),
    "empty": (b"", "Invalid JSON"),
    "blank": (b"  ", "Invalid JSON"),
    "cut": (VALID_PAYLOAD[:-1], "Invalid JSON"),
    "trailing text": (VALID_PAYLOAD + b" x", "Invalid JSON"),
    "two values": (VALID_PAYLOAD + b"," + VALID_PAYLOAD, "Invalid JSON"),
    "closes the envelope": (VALID_PAYLOAD + b",1]", "Invalid JSON"),
    "trailing comma": (VALID_PAYLOAD[:-1] + b",}", "Invalid JSON"),
    "single quotes": (VALID_PAYLOAD.replace(b'"', b"'"), "Invalid JSON"),
    "NaN": (kyc_payload(extra=float("nan")), "Invalid JSON"),
    "byte order mark": (b"\xef\xbb\xbf" + VALID_PAYLOAD, "Invalid JSON"),
    "number": (b"12", "Processing error"),
    "boolean": (b"true", "Processing error"),
    "null": (b"null", "Processing error"),
    "array": (b'["customerId"]', "Missing required field: customerId"),
    "string": (b'"customerId"', "Missing required field: customerId"),
    "first absent key": (
        b'{"customerId": "C1"}',
        "Missing required field: identifiers",
    ),
    "absent date": (
        kyc_payload("onboardingDate"),
        "Missing required field: onboardingDate",
    ),
    "null identifiers": (kyc_payload(identifiers=None), "Identifiers must be a list"),
    "list as text": (kyc_payload(identifiers="[]"), "Identifiers must be a list"),
    "identifier is no object": (
        kyc_payload(identifiers=["CPF", {}]),
        "Processing error",
    ),
    "absent type": (
        kyc_payload(identifiers=[{}, "CPF"]),
        "Invalid identifier type: None",
    ),
    "type in lower case": (
        kyc_payload(identifiers=[{"type": "cpf"}]),
        "Invalid identifier type: cpf",
    ),
    "no residency": (
        kyc_payload(residency=[]),
        "At least one residency record required",
    ),
    "last of a repeated key is bad": (
        VALID_PAYLOAD[:-1] + b', "residency": 1}',
        "At least one residency record required",
    ),
    "null residency record": (kyc_payload(residency=[None]), "Processing error"),
    "padded country": (
        kyc_payload(residency=[{"country": "BR "}]),
        "Invalid country: BR ",
    ),
    "null customer": (
        kyc_payload(customerId=None),
        "Missing required field: customerId",
    ),
    "null customer comes last": (
        kyc_payload(customerId=None, residency=[{}]),
        "Invalid country: None",
    ),
}


def validate_payloads(spark, *payloads: bytes):
    messages = [
        kyc_message(message_id, payload) for message_id, payload in enumerate(payloads)
    ]
    return kyc.validate(make_df(spark, "kyc_messages", messages))


def token(value: str) -> str:
    return hashlib.sha256(f"pepper{value}".encode()).hexdigest()


@pytest.fixture(scope="module")
def errors(spark):
    validated_df = validate_payloads(
        spark, *[payload for payload, _ in ERROR_CASES.values()]
    )
    error_by_id = index_by_key(
        validated_df.select("message_id", "error"), "message_id", "error"
    )
    return {
        case: error_by_id[message_id] for message_id, case in enumerate(ERROR_CASES)
    }


@pytest.mark.parametrize("case", ERROR_CASES)
def test_reports_first_validation_error(errors, case):
    assert errors[case] == ERROR_CASES[case][1]


def test_fast_path_matches_full_validation(spark):
    samples = [
        VALID_PAYLOAD,
        kyc_payload(
            status="", identifiers=[{"type": "PPS"}, {"type": "CPF", "value": ["1"]}]
        ),
        VALID_PAYLOAD[:-1]
        + b', "identifiers": [], "residency": [{"country": "x", "country": "IE"}]}',
        VALID_PAYLOAD[:-1] + b', "identifiers": ""}',
    ]
    fuzzed_texts = fuzz_samples(
        [sample.decode() for sample in samples], '{}[]",:\\ \n0é'
    )
    validated_df = validate_payloads(
        spark, *[text.encode() for text in fuzzed_texts]
    ).repartition(8)
    assert validated_df.filter(kyc._validate_fast_path().isNotNull()).count() > 500
    expected_df = validated_df.select(
        "message_id", kyc._validate_full().alias("verdict")
    )
    assert_same_rows(
        validated_df.select("message_id", "error", "declaration"),
        expected_df.select("message_id", "verdict.*"),
    )


def test_identifier_values_are_replaced_with_tokens(spark):
    tokens_by_json = {
        '" Aé1 "': token(" Aé1 "),
        '"0"': token("0"),
        "12345678901": token("12345678901"),
        "1.50": token("1.50"),
        "true": token("true"),
        **dict.fromkeys(['""', "0", "0.0", "false", "null"]),
    }
    identifiers = [f'{{"type": "PPS", "value": {value}}}' for value in tokens_by_json]
    identifiers_json = ", ".join([*identifiers, '{"type": "PPS"}'])
    payload = kyc_payload(identifiers=["here"]).replace(
        b'"here"', identifiers_json.encode()
    )
    [profile] = collect_rows(
        kyc.build_profiles(validate_payloads(spark, payload), "pepper")
    )
    expected = [
        {"type": "PPS", "value_token": value}
        for value in [*tokens_by_json.values(), None]
    ]
    assert profile["identifiers"] == expected


def test_serialized_value_and_token_are_independent_of_other_fields(spark):
    values = [
        "[1.5,2.0]",
        '{"value":12}',
        '{"z":"1:","a":[":",null,1E2]}',
        '{"z":"é\\"","a":[]}',
        '["1"]',
    ]
    template = kyc_payload(
        status="here", identifiers=[{"type": "CPF", "value": "here"}]
    )
    payloads = [
        template.replace(b'"here"', value.encode()) for value in [*values, "0.0"]
    ]
    payloads_with_age = [payload[:-1] + b', "age": 3}' for payload in payloads]
    profiles = kyc.build_profiles(
        validate_payloads(spark, *payloads, *payloads_with_age), "pepper"
    ).collect()
    expected = [*((value, token(value)) for value in values), ("0.0", None)]
    assert [
        (row.kyc_status, row.identifiers[0].value_token) for row in profiles
    ] == expected * 2


def test_validation_leaves_session_config_unchanged(spark):
    original_conf = spark.conf.getAll
    validate_payloads(spark, VALID_PAYLOAD).collect()
    assert (
        spark.conf.getAll == original_conf
        and "spark.sql.variant.allowDuplicateKeys" not in original_conf
    )


def test_defaults_apply_to_missing_keys_but_not_nulls(spark):
    sparse_payload = kyc_payload(
        customerId=2, status=None, verificationLevel="", identifiers=[]
    )
    profiles_df = kyc.build_profiles(
        validate_payloads(spark, VALID_PAYLOAD, sparse_payload), "pepper"
    )
    columns = [
        "customer_id",
        "kyc_status",
        "verification_level",
        "dq_completeness_score",
    ]
    assert sorted(map(tuple, profiles_df.select(columns).collect())) == [
        ("2", None, "", 0.429),
        ("C1", "PENDING", "BASIC", 0.857),
    ]


def test_redacted_dead_letters_contain_no_pii(spark):
    payload = kyc_payload(identifiers=[{"type": "RG", "value": "ZZ99"}])
    [dead_letter] = collect_rows(
        kyc.build_dead_letters(validate_payloads(spark, payload), redact=True)
    )
    assert not any(
        plaintext in dead_letter["raw_data"]
        for plaintext in ("ZZ99", "Exemplo", "ada@")
    )
    assert dead_letter["payload_sha256"] == hashlib.sha256(payload).hexdigest()
