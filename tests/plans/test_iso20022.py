"""Tests for KYC message conformance to the ISO 20022 pacs.008 party block. All messages are synthetic."""

from remitlake.plans.quality.iso20022 import kyc_iso20022_conformance
from tests.rows import kyc_message, kyc_payload
from tests.support import assert_same_rows, write_lake

ALL_ELEMENTS = ["Nm", "Id", "SchmeNm", "CtryOfRes", "EmailAdr"]

# Each case is (payload, passes ingestion validation, elements that cannot be populated).
CASES = [
    (kyc_payload(), True, []),
    (
        kyc_payload(
            fullName="🎂" * 140, identifiers=[{"type": "PPS", "value": "1" * 35}]
        ),
        True,
        [],
    ),
    (kyc_payload(residency=[{"country": "PT"}, {"country": "IE"}]), False, []),
    (kyc_payload(fullName="x" * 141), True, ["Nm"]),
    (kyc_payload()[:-1] + b', "fullName": 7}', True, ["Nm"]),
    (kyc_payload("fullName", email=""), True, ["Nm", "EmailAdr"]),
    (kyc_payload("email"), True, ["EmailAdr"]),
    (kyc_payload(identifiers=[]), True, ["Id", "SchmeNm"]),
    (kyc_payload(identifiers=[{"type": "PPS"}]), True, ["Id"]),
    (kyc_payload(identifiers=[{"type": "PPS", "value": 12}]), True, ["Id"]),
    (kyc_payload(identifiers=[{"type": "PPS", "value": "1" * 36}]), True, ["Id"]),
    (kyc_payload(identifiers=[{"value": "1"}]), False, ["SchmeNm"]),
    (
        kyc_payload(identifiers=['{"type": "PPS", "value": "1"}']),
        False,
        ["Id", "SchmeNm"],
    ),
    (kyc_payload(residency=[]), False, ["CtryOfRes"]),
    (kyc_payload(residency=[{"country": "ie"}]), False, ["CtryOfRes"]),
    (b"\xff", False, ALL_ELEMENTS),
    (b"{", False, ALL_ELEMENTS),
    (b"[]", False, ALL_ELEMENTS),
]


def test_each_message_is_reported_once_with_all_its_violations(spark, source):
    messages = [kyc_message(key, payload) for key, (payload, _, _) in enumerate(CASES)]
    report_df = kyc_iso20022_conformance(
        spark, write_lake(source, kyc_messages=messages * 2)
    )
    expected = [
        {
            "message_id": key,
            "is_valid": is_valid,
            "unfilled": violations,
            "conforms": is_valid and not violations,
        }
        for key, (_, is_valid, violations) in enumerate(CASES)
    ]
    assert_same_rows(report_df, expected)
