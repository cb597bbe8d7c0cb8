"""Tests for tax bulletin parsing. All bulletins, including the malformed ones, are synthetic."""

import json
from datetime import date
from decimal import Decimal

import pytest

from remitlake.sources import bulletins
from tests.rows import bulletin, feed
from tests.support import make_df, index_by_key

XML_RATE = '<rate effective="2025-01-01" value="0.2"/>'
XML_BULLETIN = f'<bulletin country="IE">{XML_RATE}</bulletin>'
JSON_ENTRY = '{"effective": "2025-01-01", "value": "0.2"}'
JSON = f'{{"country": "IE", "rates": [{JSON_ENTRY}]}}'

STATUS_CASES = {
    "declaration": (
        "xml",
        f'<?xml version="1.0"?>\n<!-- note -->{XML_BULLETIN}\n',
        "OK",
    ),
    "single quotes": ("xml", XML_BULLETIN.replace('"', "'"), "OK"),
    "closing tag": ("xml", XML_BULLETIN.replace("/>", "></rate>"), "OK"),
    "character reference": ("xml", XML_BULLETIN.replace("IE", "I&#69;"), "OK"),
    "rate in CDATA": (
        "xml",
        XML_BULLETIN.replace(
            XML_RATE, f"<notice><![CDATA[{XML_BULLETIN}]]></notice>{XML_RATE}"
        ),
        "OK",
    ),
    "rate in comment": (
        "xml",
        XML_BULLETIN.replace(XML_RATE, f"<!-- {XML_RATE} -->{XML_RATE}"),
        "OK",
    ),
    "no entries": ("xml", '<bulletin country="IE"/>', None),
    "empty entry": ("xml", XML_BULLETIN.replace(XML_RATE, "<rate/>"), "BAD_DATE"),
    "no country": ("xml", XML_BULLETIN.replace(' country="IE"', ""), "BAD_COUNTRY"),
    "bare ampersand": (
        "xml",
        XML_BULLETIN.replace(XML_RATE, f"<notice>a & b</notice>{XML_RATE}"),
        "UNREADABLE",
    ),
    "cut": ("xml", XML_BULLETIN[:-3], "UNREADABLE"),
    "unclosed": ("xml", XML_BULLETIN.removesuffix("</bulletin>"), "UNREADABLE"),
    "two roots": ("xml", XML_BULLETIN * 2, "UNREADABLE"),
    "other root": ("xml", f"<feed>{XML_BULLETIN}</feed>", "UNREADABLE"),
    "trailing text": ("xml", XML_BULLETIN + "x", "UNREADABLE"),
    "JSON sent as XML": ("xml", JSON, "UNREADABLE"),
    "null body": ("xml", None, "UNREADABLE"),
    "rate as a number": ("json", JSON.replace('"0.2"', "0.0005"), "OK"),
    "no list": ("json", '{"country": "IE"}', None),
    "entry is no object": ("json", '{"country": "IE", "rates": [7]}', "BAD_DATE"),
    "list within a string": (
        "json",
        json.dumps({"country": "IE", "rates": f"[{JSON_ENTRY}]"}),
        None,
    ),
    "entry within a string": (
        "json",
        json.dumps({"country": "IE", "rates": [JSON_ENTRY]}),
        "BAD_DATE",
    ),
    "declared entity": (
        "xml",
        f'<!DOCTYPE bulletin [<!ENTITY x "y">]>{XML_BULLETIN}',
        "UNREADABLE",
    ),
    "list at the top": ("json", f"[{JSON}]", "UNREADABLE"),
    "trailing brace": ("json", JSON + "}", "UNREADABLE"),
    "empty body": ("json", "", "UNREADABLE"),
    "no content type": (None, JSON, "UNREADABLE"),
}


@pytest.fixture(scope="module")
def statuses(spark):
    feeds = [
        feed(feed_id, kind, body)
        for feed_id, (kind, body, _) in enumerate(STATUS_CASES.values())
    ]
    status_by_id = index_by_key(
        bulletins.parse_rate_entries(make_df(spark, "regulatory_feeds", feeds)),
        "feed_id",
        "status",
    )
    return {
        case: status_by_id.get(feed_id) for feed_id, case in enumerate(STATUS_CASES)
    }


@pytest.mark.parametrize("case", STATUS_CASES)
def test_only_well_formed_bulletins_are_parsed(statuses, case):
    assert statuses[case] == STATUS_CASES[case][2]


@pytest.mark.parametrize("kind", ["xml", "json"])
def test_entries_are_numbered_and_cast_without_trimming(spark, kind):
    rates = [
        ("2024-02-29", "0"),
        ("2025-02-29", "0.2250"),
        ("2025-01-01", " 0.2"),
        (" ", "1"),
    ]
    entries_df = bulletins.parse_rate_entries(
        make_df(spark, "regulatory_feeds", [bulletin(1, kind, "BR", rates)])
    )
    assert entries_df.select(
        "entry_no", "effective_date", "rate_pct", "status"
    ).collect() == [
        (1, date(2024, 2, 29), Decimal(0), "OK"),
        (2, None, Decimal("0.225"), "BAD_DATE"),
        (3, date(2025, 1, 1), None, "BAD_RATE"),
        (4, None, None, "BAD_DATE"),
    ]
