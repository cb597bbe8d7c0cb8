"""Row factories for small test lakes. Rows are valid by default, and all data is synthetic."""

import csv
import io
import json
from datetime import UTC, date, datetime
from decimal import Decimal

NOW = datetime(2025, 12, 31, 23, tzinfo=UTC)
TODAY = NOW.date()
LONG_AGO = datetime(2017, 1, 1, tzinfo=UTC)

DEFAULT_TRANSFER = {
    "transaction_id": "T1",
    "customer_id": "C1",
    "event_time": "2025-12-31T12:00:00Z",
    "amount_eur": "100.00",
    "fx_rate": "6.123455",
    "tax_withheld_eur": "20",
    "fraud_score": "0.1",
    "transaction_type": "REMITTANCE",
    "channel": "WEB",
    "origin_country": "IE",
    "destination_country": "BR",
    "remit_reference": "rent",
}


def parse_utc(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC timestamp."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def fact(key: int, **overrides) -> dict:
    return {
        "transaction_sk": key,
        "customer_sk": 1,
        "date_sk": 20251231,
        "tax_period_sk": 1,
        "transaction_id": f"F{key}",
        "amount_eur": Decimal("100.00"),
        "amount_brl": Decimal("600.00"),
        "fx_rate": Decimal("6"),
        "fraud_score": 0.1,
        "ingestion_timestamp": parse_utc("2025-12-31 12:00"),
    } | overrides


def customer_version(key: int, **overrides) -> dict:
    return {
        "customer_sk": key,
        "customer_id": f"C{key}",
        "residency_cd": "IE",
        "current_residency_cd": "IE",
        "valid_from": LONG_AGO,
    } | overrides


def profile(
    customer_id: str, *cpf_tokens: str, country: str = "IE", **overrides
) -> dict:
    return {
        "customer_id": customer_id,
        "identifiers": [{"type": "CPF", "value_token": token} for token in cpf_tokens],
        "residency": [{"country": country, "startDate": "2020-01-01"}],
        "ingestion_timestamp": NOW,
    } | overrides


def tax_rate(
    key: int, country: str, effective_date: date, rate: str | None = "0.2"
) -> dict:
    return {
        "tax_period_sk": key,
        "country_cd": country,
        "rate_pct": rate and Decimal(rate),
        "effective_date": effective_date,
    }


def calendar_day(day: date) -> dict:
    return {
        "date_sk": int(f"{day:%Y%m%d}"),
        "calendar_date": day,
        "fiscal_year_ie": day.year,
        "quarter": (day.month + 2) // 3,
    }


def claim(key: int, customer_id: str, **overrides) -> dict:
    return {"claim_id": key, "customer_id": customer_id, "filed_at": NOW} | overrides


def erasure_request(key: int, kind: str | None, token: str | None) -> dict:
    return {"request_id": key, "requested_at": NOW, "id_type": kind, "id_token": token}


def grant(
    key: int, viewer, residency, channel, expires_at: datetime | None = None
) -> dict:
    return {
        "grant_id": key,
        "viewer": viewer,
        "residency_cd": residency,
        "channel": channel,
        "expires_at": expires_at,
    }


def fee(key: int, effective_from: datetime, base_fee_bps: int | None) -> dict:
    corridor = {"origin_country": "IE", "destination_country": "BR"}
    return {
        "fee_id": key,
        "effective_from": effective_from,
        "base_fee_bps": base_fee_bps,
    } | corridor


def loss(key: int, transaction_sk: int, amount: str) -> dict:
    return {
        "loss_id": key,
        "transaction_sk": transaction_sk,
        "booked_at": NOW,
        "loss_eur": Decimal(amount),
    }


def kyc_payload(omit_field: str | None = None, **overrides) -> bytes:
    document = {
        "customerId": "C1",
        "fullName": "Ada Exemplo",
        "email": "ada@mail.example",
        "identifiers": [{"type": "CPF", "value": "111.222.333-44"}],
        "residency": [{"country": "BR", "startDate": "2020-01-01"}],
        "onboardingDate": "2025-12-01",
    } | overrides
    document.pop(omit_field, None)
    return json.dumps(document, ensure_ascii=False).encode()


def kyc_message(key: int, payload: bytes, **overrides) -> dict:
    return {
        "message_id": key,
        "publish_time": NOW,
        "channel": "WEB",
        "payload": payload,
    } | overrides


def transfer_payload(kind: str, **overrides) -> str:
    fields = DEFAULT_TRANSFER | overrides
    if kind == "json":
        return json.dumps(fields, ensure_ascii=False)
    buffer = io.StringIO()
    csv.writer(buffer).writerow(fields.values())
    return buffer.getvalue().removesuffix("\r\n")


def raw_message(
    key: int, kind: str | None, payload: str | None, arrived_at: datetime = NOW
) -> dict:
    return {
        "message_id": key,
        "arrived_at": arrived_at,
        "content_type": kind,
        "payload": payload,
    }


def transfer_message(
    key: int, kind: str = "csv", arrived_at: datetime = NOW, **overrides
) -> dict:
    return raw_message(key, kind, transfer_payload(kind, **overrides), arrived_at)


def feed(
    key: int, kind: str | None, body: str | None, received_at: datetime = NOW
) -> dict:
    return {
        "feed_id": key,
        "received_at": received_at,
        "content_type": kind,
        "body": body,
    }


def bulletin(
    key: int, kind: str, country: str, rates: list, received_at: datetime = NOW
) -> dict:
    """Build a feed row with a JSON or XML bulletin of ``rates``, given as (effective date, value) pairs."""
    if kind == "json":
        entries = [{"effective": day, "value": value} for day, value in rates]
        body = json.dumps({"country": country, "notice": "a & b", "rates": entries})
    else:
        tags = "".join(
            f'<rate effective="{day}" value="{value}"/>' for day, value in rates
        )
        body = (
            f'<bulletin country="{country}"><notice>a &amp; b</notice>{tags}</bulletin>'
        )
    return feed(key, kind, body, received_at)
