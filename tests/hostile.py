"""Generator for a small lake of edge-case data that still satisfies the table constraints.

Values are drawn from short lists, so ties and exact boundary values are common. Keys are skewed: one
customer, one token and one transaction each account for a third of their tables. All people, numbers
and errors are synthetic.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from tests import rows as make
from tests.rows import NOW
from tests.support import write_lake

CHANNELS = ["WEB", "WEB", "API", "web", "*", "", None]
COUNTRIES = ["IE", "IE", "IE", "BR", "BR", "BR", "ie", None]
SCORES = [
    0.0,
    0.125,
    0.125,
    0.2,
    0.375,
    0.5,
    0.625,
    0.8,
    0.875,
    0.9,
    0.95,
    1.0,
    1.5,
    -0.25,
    None,
]
AMOUNTS = [
    "0.00",
    "-5.00",
    "0.05",
    "100.00",
    "100.01",
    "4999.99",
    "10000.00",
    "10000.01",
]
DATES = [
    "2024-02-29",
    "2025-01-01",
    "2025-06-30",
    "2025-02-30",
    "2025-1-1",
    "30/06/2025",
    "",
    None,
]
TEXTS = [
    None,
    "",
    ' two "quoted",\nlines ',
    "a@b.example,c.d@e.f.example@g.example",
    "4242 4242 4242 4242 but not 4242-4242-4242-4243 or x4242424242424242",
    "111.222.333-44é1234567AB 1234567ABC +35312345678 +1234567",
    "[1234567A@x.example] +4242424242424242",
]


class RandomDataGenerator(random.Random):
    def skewed(self, values: range) -> int:
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def customer(self) -> str:
        return f"C{self.skewed(range(150))}"

    def token(self) -> str | None:
        return self.choice(
            [None, f"t{self.skewed(range(400))}", f"t{self.randrange(400)}"]
        )

    def instant(self) -> datetime:
        """Return a random timestamp.

        Values are often an hour, a week or a month apart, either exactly or off by one microsecond.
        """
        return NOW - timedelta(
            days=self.choice(
                [-1, 0, 0, 0, 1, 3, 4, 7, 7, 14, 30, 31, 37, 90, 91, 731, 732, 2558]
            ),
            hours=self.choice([0, 0, 1, 23]),
            minutes=self.choice([0, 0, 0, 5, 59]),
            microseconds=self.choice([0, 0, 0, 1, -1]),
        )

    def sometimes(self, value, probability: float = 0.9):
        return value if self.random() < probability else None


def _random_fact(rng: RandomDataGenerator, key: int) -> dict:
    timestamp = rng.instant()
    amount = Decimal(rng.choice(AMOUNTS))
    return make.fact(
        key,
        customer_sk=rng.skewed(range(1, 640)),
        date_sk=int(f"{timestamp:%Y%m%d}"),
        tax_period_sk=rng.randrange(9),
        transaction_id=f"T{rng.skewed(range(3_000))}",
        remit_reference=rng.choice(TEXTS),
        amount_eur=amount,
        amount_brl=amount * 6 + Decimal(rng.choice(["0", "0", "0.01", "-0.02"])),
        tax_withheld_eur=rng.sometimes(
            Decimal(rng.choice(["0.00", "19.98", "19.99", "20.00"]))
        ),
        tax_withheld_brl=rng.sometimes(Decimal("120.00")),
        fraud_score=rng.choice(SCORES),
        processing_latency_ms=rng.sometimes(
            rng.choice([0, 999, 1_000, rng.randrange(900)])
        ),
        channel=rng.choice(CHANNELS),
        origin_country=rng.choice(COUNTRIES),
        destination_country=rng.choice(COUNTRIES),
        kyc_verified=rng.choice([True, False, None]),
        ingestion_timestamp=rng.sometimes(timestamp, 0.97),
        last_updated_timestamp=rng.sometimes(rng.instant()),
        source_system=rng.choice(["legacy-erp", "gateway", None]),
    )


def _random_customer_version(rng: RandomDataGenerator, key: int) -> dict:
    return make.customer_version(
        key,
        customer_id=rng.customer(),
        cpf_token=rng.token(),
        pps_token=rng.token(),
        residency_cd=rng.choice(COUNTRIES),
        current_residency_cd=rng.choice(COUNTRIES),
        valid_from=rng.instant(),
        valid_to=rng.sometimes(rng.instant(), 0.6),
    )


def _random_profile(rng: RandomDataGenerator) -> dict:
    timestamp = rng.instant()
    identifiers = [
        rng.sometimes(
            {
                "type": rng.choice(["CPF", "PPS", "cpf", None]),
                "value_token": rng.token(),
            }
        )
        for _ in range(rng.choice([0, 0, 1, 3]))
    ]
    residencies = [
        rng.sometimes(
            {"country": rng.choice(COUNTRIES), "startDate": rng.choice(DATES)}
        )
        for _ in range(rng.randrange(4))
    ]
    return make.profile(
        rng.customer(),
        identifiers=identifiers,
        residency=residencies,
        onboarding_date=rng.choice(DATES),
        kyc_status=rng.choice(["VERIFIED", "PENDING", " ", "", None]),
        verification_level=rng.choice(["BASIC", None]),
        ingestion_timestamp=timestamp,
        channel=rng.choice(CHANNELS),
        publish_time=rng.sometimes(
            timestamp - timedelta(seconds=rng.choice([-1, 0, 0.5, 299, 300]))
        ),
    )


def _random_kyc_message(rng: RandomDataGenerator, key: int) -> dict:
    overrides = [
        {},
        {"status": None},
        {"customerId": rng.choice([None, 7, "", "C" * 36])},
        {"identifiers": rng.choice([[], None, "[]", [None], [{}], [{"type": "RG"}]])},
        {
            "identifiers": [
                {"type": "PPS", "value": rng.choice([0, "0", "", None, False, 12])}
            ]
        },
        {
            "residency": rng.choice(
                [[], {}, ["IE"], [{"country": "IE"}, {"country": "ie"}]]
            )
        },
        {"onboardingDate": rng.choice(DATES)},
    ]
    payload = make.kyc_payload(**rng.choice(overrides) | rng.choice(overrides))
    malformed_payloads = [
        b"",
        b"\xff",
        b"7",
        b"null",
        b"[]",
        b'"x"',
        b"{}",
        payload[:-9],
        payload + b"x",
    ]
    return make.kyc_message(
        key, rng.choice([payload] * 20 + malformed_payloads), publish_time=rng.instant()
    )


def _random_transfer_message(rng: RandomDataGenerator, key: int) -> dict:
    arrived_at = rng.instant()
    fields = {
        "transaction_id": f"T{rng.skewed(range(3_400, 2_800, -1))}",
        "customer_id": rng.choice([rng.customer()] * 9 + ["unknown"]),
        "event_time": f"{rng.choice([arrived_at, rng.instant()]):%Y-%m-%dT%H:%M:%SZ}",
        "amount_eur": rng.choice(AMOUNTS[2:]),
        "fraud_score": rng.choice(["0", "0.8", "0.85", "0.9", "0.95", "1", ""]),
        "origin_country": rng.choice(COUNTRIES),
        "remit_reference": rng.choice(TEXTS),
    }
    # Inject invalid values only in the last two days, so that earlier days pass the quality gate.
    if arrived_at > NOW - timedelta(days=2) and rng.random() < 0.4:
        fields[rng.choice(list(fields))] = rng.choice(["", "-1", "1.5", "x"])
    return make.transfer_message(key, rng.choice(["csv", "json"]), arrived_at, **fields)


def _random_bulletin(rng: RandomDataGenerator, key: int) -> dict:
    rate_values = ["0", "0.2", "0.2250", "0.12345", "20%", ""]
    rates = [
        (rng.choice(DATES[:-1]), rng.choice(rate_values))
        for _ in range(rng.randrange(4))
    ]
    feed_format = rng.choice(["xml", "json"])
    country = rng.choice(COUNTRIES[:-1])
    feed = make.bulletin(key, feed_format, country, rates, received_at=rng.instant())
    return feed | {
        "body": rng.choice([feed["body"]] * 12 + [None, "", feed["body"][:-4]])
    }


def write(folder: Path, seed: int = 1) -> str:
    """Generate all tables, write them to ``folder`` and return its path."""
    rng = RandomDataGenerator(seed)
    kyc_messages = [_random_kyc_message(rng, key) for key in range(300)]
    days = sorted({rng.instant().date() for _ in range(500)} - {date(2025, 12, 17)})
    periods = [
        (country, date(year, 1, 1)) for country in ("IE", "BR") for year in (2018, 2025)
    ]
    reviews = [
        {
            "review_id": key,
            "transaction_sk": rng.skewed(range(2_100)),
            "reviewed_at": rng.instant(),
            "verdict": rng.choice(
                ["FRAUD", *["LEGIT"] * 5, "INCONCLUSIVE", "fraud", None]
            ),
            "note": rng.choice(TEXTS),
        }
        for key in range(500)
    ]
    return write_lake(
        folder,
        transaction_fact=[_random_fact(rng, key) for key in range(2_000)],
        customer_dim=[
            make.customer_version(1, customer_id="C0"),
            *(_random_customer_version(rng, k) for k in range(2, 620)),
        ],
        taxrate_dim=[
            make.tax_rate(key, *period, rate=None if key == 2 else "0.2")
            for key, period in enumerate([*periods, *periods, periods[0], periods[0]])
            if key != 8
        ],
        date_dim=[
            *map(make.calendar_day, days),
            make.calendar_day(NOW.date()) | {"date_sk": 20251217},
        ],
        kyc_messages=kyc_messages + kyc_messages[:40],
        kyc_profiles=[_random_profile(rng) for _ in range(700)]
        + [_random_profile(rng)] * 30,
        remit_messages=[_random_transfer_message(rng, key) for key in range(1_200)],
        regulatory_feeds=[_random_bulletin(rng, key) for key in range(150)],
        fraud_reviews=reviews + reviews[:40],
        treaty_claims=[
            make.claim(
                key,
                rng.customer(),
                tax_year=rng.choice([2018, 2025, None]),
                country_cd=rng.choice(COUNTRIES),
                claimed_eur=rng.sometimes(Decimal(rng.choice(AMOUNTS))),
                **{
                    name: rng.choice(TEXTS)
                    for name in ("cpf", "pps", "email", "statement")
                },
            )
            for key in range(200)
        ],
        erasure_requests=[
            make.erasure_request(key, rng.choice(["CPF", "PPS", None]), rng.token())
            for key in range(60)
        ],
        corridor_fees=[make.fee(1, NOW, 80), make.fee(2, NOW, None)],
        fraud_losses=[make.loss(key, key % 40, AMOUNTS[key % 5]) for key in range(90)]
        * 2,
        access_grants=[
            make.grant(
                key,
                rng.sometimes(f"viewer_{rng.randrange(12):02}"),
                rng.choice([*COUNTRIES, "*", "*"]),
                rng.choice(CHANNELS),
                rng.choice([None, None, NOW, NOW + timedelta(microseconds=1)]),
            )
            for key in range(70)
        ],
    )
