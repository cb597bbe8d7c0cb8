"""Check whether KYC messages can populate the party block of an ISO 20022 pacs.008 credit transfer.

A KYC message is not a payment, so conformance applies to its customer data, which must fit the
``Dbtr`` or ``Cdtr`` block (PartyIdentification135) of that customer's future transfers. Ingestion
accepts many values that a bank would later reject, such as an identifier without a value.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from remitlake import policy
from remitlake.functions.measures import is_true
from remitlake.functions.parsing import bind, json_items, json_members, json_string
from remitlake.sources import kyc
from remitlake.sources.tables import read_table


def _is_valid_text(value: Column, max_length: int) -> Column:
    return F.length(json_string(value)).between(1, max_length)


def _get_json_field(item: Column, key: str) -> Column:
    return json_members(item, [key])[key]


def _find_missing_elements(party: Column) -> Column:
    """Return the party elements that are missing or invalid in a message, in ISO 20022 order."""
    identifiers = json_items(party["identifiers"])
    has_identifiers = F.size(identifiers) > 0
    last_residency = F.try_element_at(json_items(party["residency"]), F.lit(-1))

    def has_valid_scheme(item: Column) -> Column:
        return json_string(_get_json_field(item, "type")).isin(*policy.IDENTIFIER_TYPES)

    element_checks = {
        "Nm": _is_valid_text(party["fullName"], 140),
        "Id": has_identifiers
        & F.forall(
            identifiers, lambda item: _is_valid_text(_get_json_field(item, "value"), 35)
        ),
        "SchmeNm": has_identifiers & F.forall(identifiers, has_valid_scheme),
        "CtryOfRes": json_string(_get_json_field(last_residency, "country")).isin(
            *policy.COUNTRIES
        ),
        "EmailAdr": _is_valid_text(party["email"], 2_048),
    }
    return F.array_compact(
        F.array(
            *[F.when(~is_true(check), name) for name, check in element_checks.items()]
        )
    )


def kyc_iso20022_conformance(spark: SparkSession, source: str) -> DataFrame:
    """Report each KYC message's validity and the pacs.008 party elements it cannot populate.

    A payload that is not a JSON object is missing every element. A message conforms if it is valid
    and has no missing elements. The report contains no PII, and redelivered messages are deduplicated.
    """
    keys = ["fullName", "identifiers", "residency", "email"]
    party = bind(kyc.document(), lambda value: json_members(value, keys))
    return (
        kyc.validate(read_table(spark, source, "kyc_messages", spread=True))
        .select(
            "message_id",
            F.isnull("error").alias("is_valid"),
            bind(party, _find_missing_elements).alias("unfilled"),
        )
        .distinct()
        .withColumn("conforms", F.col("is_valid") & (F.size("unfilled") == 0))
    )
