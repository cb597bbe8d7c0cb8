"""Parse the tax authorities' XML and JSON rate bulletins."""

from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from remitlake import policy
from remitlake.functions import parsing
from remitlake.operators.pick import last_per_key
from remitlake.schemas import STRING, TAX_RATE, build_struct

RATE_KEY = ("country_cd", "effective_date")
RATE_PATTERN = r"0(?:\.[0-9]{1,4})?"

_ENTRY_SCHEMA = build_struct(effective=STRING, value=STRING)
_BULLETIN_SCHEMA = build_struct(country=STRING, rates=ArrayType(_ENTRY_SCHEMA))
_XML_BULLETIN_SCHEMA = build_struct(
    attr_country=STRING,
    rate=ArrayType(build_struct(attr_effective=STRING, attr_value=STRING)),
)


def _parse_json_bulletin(body: Column) -> Column:
    def parse_fields(bulletin: Column) -> Column:
        # Parse entries individually so that one with the wrong type does not invalidate the others.
        items = parsing.json_items(bulletin["rates"])
        rates = F.transform(
            items, lambda item: parsing.json_texts(item, _ENTRY_SCHEMA.names)
        )
        parsed = F.struct(parsing.json_text(bulletin["country"]), rates)
        return F.when(bulletin.isNotNull(), parsed.cast(_BULLETIN_SCHEMA))

    members = parsing.bind(
        parsing.parse_json_value(body),
        partial(parsing.json_members, keys=_BULLETIN_SCHEMA.names),
    )
    return parsing.bind(members, parse_fields)


@cache
def _parse_bulletin() -> Column:
    body = F.col("body")
    content_type = F.col("content_type")
    xml_bulletin = parsing.parse_xml_record(
        body, "bulletin", _XML_BULLETIN_SCHEMA
    ).cast(_BULLETIN_SCHEMA)
    return F.when(content_type == "xml", xml_bulletin).when(
        content_type == "json", _parse_json_bulletin(body)
    )


def parse_rate_entries(feeds: DataFrame) -> DataFrame:
    """Return one typed row per rate entry, with ``status`` set to ``OK`` or the first validation error.

    A malformed bulletin produces a single row with ``entry_no`` 0 and status ``UNREADABLE``.
    """
    country = F.col("bulletin.country")
    status = (
        F.when(F.col("entry_no") == 0, "UNREADABLE")
        .when(F.col("country_cd").isNull(), "BAD_COUNTRY")
        .when(F.col("effective_date").isNull(), "BAD_DATE")
        .when(F.col("rate_pct").isNull(), "BAD_RATE")
        .otherwise("OK")
    )
    return (
        feeds.select(
            "feed_id",
            "received_at",
            parsing.evaluate_once(_parse_bulletin()).alias("bulletin"),
        )
        .select("*", F.posexplode_outer("bulletin.rates").alias("position", "entry"))
        .filter(F.col("bulletin").isNull() | F.col("position").isNotNull())
        .select(
            "feed_id",
            "received_at",
            F.coalesce(F.col("position") + 1, F.lit(0)).alias("entry_no"),
            F.when(country.isin(*policy.COUNTRIES), country).alias("country_cd"),
            parsing.parse_strict_date(F.col("entry.effective")).alias("effective_date"),
            parsing.full_match_or_null(F.col("entry.value"), RATE_PATTERN)
            .cast(TAX_RATE)
            .alias("rate_pct"),
        )
        .withColumn("status", status)
    )


def is_sound() -> Column:
    """Return a predicate matching entries that passed validation."""
    return F.col("status") == "OK"


def get_latest_rates(rate_entries: DataFrame) -> DataFrame:
    """Return the most recently announced valid ``rate_pct`` for each country and effective date."""
    order_by = ["received_at", "feed_id", "entry_no"]
    latest_rates = last_per_key(rate_entries.filter(is_sound()), RATE_KEY, order_by)
    return latest_rates.select(*RATE_KEY, "rate_pct")
