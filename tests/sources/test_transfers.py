"""Tests for parsing transfer messages, using synthetic valid and malformed records."""

import pytest

from remitlake import schemas
from remitlake.sources.streams import parse_kafka_records
from tests.rows import (
    NOW,
    DEFAULT_TRANSFER,
    parse_utc,
    raw_message,
    transfer_message,
    transfer_payload,
)
from tests.support import collect_rows

CSV = transfer_payload("csv")
JSON = transfer_payload("json")

UNREADABLE = [
    ("csv", None),
    ("csv", ""),
    ("csv", CSV + ",extra"),
    ("csv", CSV.removesuffix(",rent")),
    ("csv", CSV + "\n" + CSV),
    ("csv", CSV.replace("rent", '"open')),
    ("csv", CSV.replace("rent", 'stray"quote')),
    ("csv", JSON),
    ("json", None),
    ("json", ""),
    ("json", "null"),
    ("json", JSON[:-1]),
    ("json", JSON + "x"),
    ("json", JSON + JSON),
    ("json", f"[{JSON}]"),
    ("json", JSON.replace('"', "'")),
    ("json", JSON.replace('"0.1"', "NaN")),
    ("JSON", JSON),
    (None, CSV),
]

VALIDATION_CASES = [
    ({}, None, None),
    ({"fraud_score": "1", "tax_withheld_eur": "-0.5"}, None, None),
    ({"fraud_score": "", "tax_withheld_eur": None}, None, None),
    ({"customer_id": "", "fx_rate": ""}, "MISSING_FIELD", "customer_id"),
    ({"event_time": "soon", "fx_rate": None}, "MISSING_FIELD", "fx_rate"),
    ({name: name for name in DEFAULT_TRANSFER}, "BAD_VALUE", "event_time"),
    ({"event_time": "2025-02-30T00:00:00Z"}, "BAD_VALUE", "event_time"),
    ({"event_time": "2025-12-31T24:00:00Z"}, "BAD_VALUE", "event_time"),
    ({"event_time": "2025-12-31T12:00:00"}, "BAD_VALUE", "event_time"),
    ({"amount_eur": " 1"}, "BAD_VALUE", "amount_eur"),
    ({"amount_eur": "1\n"}, "BAD_VALUE", "amount_eur"),
    ({"amount_eur": "1.234"}, "BAD_VALUE", "amount_eur"),
    ({"amount_eur": "１"}, "BAD_VALUE", "amount_eur"),
    ({"amount_eur": "0", "fx_rate": "-6"}, "BAD_VALUE", "fx_rate"),
    ({"fraud_score": "1e-3"}, "BAD_VALUE", "fraud_score"),
    ({"amount_eur": "0.00", "fraud_score": "2"}, "AMOUNT_NOT_POSITIVE", None),
    ({"fraud_score": "1.0001"}, "SCORE_OUT_OF_RANGE", None),
    ({"fraud_score": "-0.1"}, "SCORE_OUT_OF_RANGE", None),
]


def test_parses_kafka_records_into_messages(spark):
    kafka_df = spark.createDataFrame(
        [(CSV.encode(), 1, 7, NOW, [("trace", b"x"), ("content_type", b"csv")])],
        "value binary, partition int, offset long, timestamp timestamp, "
        "headers array<struct<key: string, value: binary>>",
    )
    messages_df = parse_kafka_records(kafka_df, schemas.TABLES["remit_messages"])
    assert collect_rows(messages_df) == [raw_message(2**48 + 7, "csv", CSV)]
