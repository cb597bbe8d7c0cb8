"""Validate KYC messages from the mobile app and transform them into tokenized profiles.

All transformations are row-level and support both batch and streaming DataFrames.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from remitlake import policy
from remitlake.functions import parsing, pii
from remitlake.functions.measures import is_true
from remitlake.functions.parsing import json_items, json_members, json_text, json_texts
from remitlake.schemas import STRING, build_struct

# Required message keys, in validation order.
REQUIRED_KEYS = ("customerId", "identifiers", "residency", "onboardingDate")

# The profile fields that count towards completeness. The published score divides by seven.
PROFILE_FIELDS = (
    "customer_id",
    "identifiers",
    "residency",
    "onboarding_date",
    "kyc_status",
    "verification_level",
)
SCORED_FIELD_COUNT = 7

# Metadata added to each profile, and defaults for optional message keys.
SOURCE_SYSTEM = "mobile-app-api"
PIPELINE_VERSION = "1.0.0"
DEFAULTS = {"status": "PENDING", "verificationLevel": "BASIC"}

PROCESSING_ERROR = "Processing error"

# Matches the tagged JSON values zero and false, which are treated as a missing identifier.
_FALSY_VALUE_PATTERN = r"\A(?:-?0(?:\.0+)?(?:[eE].*)?|false):\z"

# Schema of a valid payload, with all leaf values as strings.
_DECLARATION_SCHEMA = build_struct(
    customerId=STRING,
    identifiers=ArrayType(build_struct(type=STRING, value=STRING)),
    residency=ArrayType(build_struct(country=STRING, startDate=STRING)),
    onboardingDate=STRING,
    status=STRING,
    verificationLevel=STRING,
)


def validate(messages: DataFrame) -> DataFrame:
    """Validate each ``payload``, adding the first ``error`` found or the parsed ``declaration``."""
    return messages.select(
        "*", F.inline(F.array(F.coalesce(_validate_fast_path(), _validate_full())))
    )


@cache
def document() -> Column:
    """Parse ``payload`` as a tagged value, or return null if it is not a single strict UTF-8 JSON value."""
    return F.when(
        F.is_valid_utf8(_payload_text()), parsing.parse_json_value(_payload_text())
    )


def _payload_text() -> Column:
    return F.col("payload").cast("string")


def _build_validation_result(error: Column, fields: dict[str, Column]) -> Column:
    declaration = F.struct(
        *[fields[name].alias(name) for name in _DECLARATION_SCHEMA.names]
    )
    return F.struct(error.alias("error"), declaration.alias("declaration"))


@cache
def _validate_fast_path() -> Column:
    """Return the validation result for a valid message without nulls, numbers or booleans, else null.

    This covers nearly all messages. Null can then only mean a missing key, so schema-based parsing
    is sufficient and much cheaper than traversing a tagged value.
    """

    def build_result_if_valid(record: Column) -> Column:
        is_valid = (
            record["customerId"].isNotNull()
            & record["onboardingDate"].isNotNull()
            & F.forall(
                record["identifiers"],
                lambda item: item["type"].isin(*policy.IDENTIFIER_TYPES),
            )
            & F.forall(
                record["residency"],
                lambda item: item["country"].isin(*policy.COUNTRIES),
            )
            & (F.size(record["residency"]) > 0)
        )
        fields = {name: record[name] for name in _DECLARATION_SCHEMA.names}
        fields |= {
            key: F.coalesce(record[key], F.lit(default))
            for key, default in DEFAULTS.items()
        }
        return F.when(
            is_valid, _build_validation_result(F.lit(None).cast("string"), fields)
        )

    use_fast_path = F.is_valid_utf8(_payload_text()) & parsing.has_only_strings(
        _payload_text()
    )
    return F.when(
        use_fast_path,
        parsing.bind(
            parsing.parse_json_record(_payload_text(), _DECLARATION_SCHEMA),
            build_result_if_valid,
        ),
    )


@cache
def _validate_full() -> Column:
    def validate_document(value: Column) -> Column:
        members = json_members(value, _DECLARATION_SCHEMA.names)
        return parsing.bind(
            members,
            lambda record: _build_validation_result(
                _find_first_error(value, record), _fields(record)
            ),
        )

    return parsing.bind(document(), validate_document)


def _find_first_error(value: Column, record: Column) -> Column:
    identifiers = json_items(record["identifiers"])
    residency = json_items(record["residency"])
    return F.coalesce(
        F.when(~F.is_valid_utf8(_payload_text()), PROCESSING_ERROR),
        F.when(value.isNull(), "Invalid JSON"),
        # Required-key checks apply only to objects, arrays and strings.
        F.when(~F.left(value, F.lit(1)).isin("{", "[", ":"), PROCESSING_ERROR),
        *[
            F.when(record[key].isNull(), f"Missing required field: {key}")
            for key in REQUIRED_KEYS
        ],
        F.when(identifiers.isNull(), "Identifiers must be a list"),
        _find_first_item_error(
            identifiers, "type", policy.IDENTIFIER_TYPES, "Invalid identifier type: "
        ),
        F.when(
            ~is_true(F.size(residency) > 0), "At least one residency record required"
        ),
        _find_first_item_error(
            residency, "country", policy.COUNTRIES, "Invalid country: "
        ),
        F.when(
            json_text(record["customerId"]).isNull(),
            "Missing required field: customerId",
        ),
    )


def _find_first_item_error(
    items: Column, key: str, allowed: Sequence[str], error_prefix: str
) -> Column:
    def get_item_error(item: Column) -> Column:
        return (
            F.when(item[key].isin(*allowed), F.lit(None))
            .when(item.isNull(), PROCESSING_ERROR)
            .otherwise(
                F.concat(F.lit(error_prefix), F.coalesce(item[key], F.lit("None")))
            )
        )

    errors = F.transform(
        items, lambda item: parsing.bind(json_texts(item, [key]), get_item_error)
    )
    return F.get(F.array_compact(errors), 0)


def _fields(record: Column) -> dict[str, Column]:
    def parse_identifier(item: Column) -> Column:
        value = F.when(
            ~item["value"].rlike(_FALSY_VALUE_PATTERN), json_text(item["value"])
        )
        return F.struct(json_text(item["type"]).alias("type"), value.alias("value"))

    identifiers = json_items(record["identifiers"])
    residency = json_items(record["residency"])
    identifiers = F.transform(
        identifiers, lambda item: json_members(item, ["type", "value"])
    )
    optional_fields = {
        key: F.when(record[key].isNull(), default).otherwise(json_text(record[key]))
        for key, default in DEFAULTS.items()
    }
    return optional_fields | {
        "customerId": json_text(record["customerId"]),
        "identifiers": F.transform(identifiers, parse_identifier),
        "residency": F.transform(
            residency, lambda item: json_texts(item, ["country", "startDate"])
        ),
        "onboardingDate": json_text(record["onboardingDate"]),
    }


def build_profiles(
    validated_df: DataFrame, salt: str, scored_field_count: int = SCORED_FIELD_COUNT
) -> DataFrame:
    """Build profiles from valid messages, replacing identifier values with tokens."""

    def tokenize_identifier(item: Column) -> Column:
        return F.struct(
            item["type"].alias("type"),
            pii.token(item["value"], salt).alias("value_token"),
        )

    profiles = (
        validated_df.filter(F.col("error").isNull())
        .select("declaration.*", "channel", "publish_time")
        .withColumnsRenamed(dict(zip(_DECLARATION_SCHEMA.names, PROFILE_FIELDS)))
        .withColumn("identifiers", F.transform("identifiers", tokenize_identifier))
    )
    populated_count = sum(is_populated(name).cast("int") for name in PROFILE_FIELDS)
    return profiles.select(
        *PROFILE_FIELDS,
        F.current_timestamp().alias("ingestion_timestamp"),
        F.round(populated_count / scored_field_count, 3).alias("dq_completeness_score"),
        F.lit(SOURCE_SYSTEM).alias("source_system"),
        F.lit(PIPELINE_VERSION).alias("pipeline_version"),
        "channel",
        "publish_time",
    )


def build_dead_letters(validated_df: DataFrame, redact: bool = False) -> DataFrame:
    """Return invalid messages with their error and raw payload (omitted for processing errors).

    The payload keeps PII in plaintext so that it can be repaired and replayed. With ``redact``
    the PII is masked, and ``payload_sha256`` identifies the original message in the raw zone.
    """
    raw_data = F.when(F.col("error") != PROCESSING_ERROR, _payload_text())
    if redact:
        pii_pattern = r"""(["'](?:value|fullName)["']\s*:\s*)(?:"(?:[^"\\]++|\\.)*+"?|[^,}\]]*+)"""
        raw_data = pii.redact(F.regexp_replace(raw_data, pii_pattern, '$1"[MASKED]"'))
    return validated_df.filter(F.col("error").isNotNull()).select(
        "message_id",
        "error",
        raw_data.alias("raw_data"),
        F.sha2("payload", 256).alias("payload_sha256"),
        F.current_timestamp().alias("processed_at"),
    )


def is_populated(field: str) -> Column:
    """Check that a profile field is not null, an empty string or an empty array."""
    size_fn = F.size if field in ("identifiers", "residency") else F.octet_length
    return is_true(size_fn(field) > 0)


def declared_residency() -> Column:
    """Return the customer's current country of residence, taken from the last residency entry."""
    return F.try_element_at("residency", F.lit(-1))["country"]


def identifier_token(identifier_type: str) -> Column:
    """Return the token of a profile's first identifier of the given type."""
    return F.get(
        F.filter("identifiers", lambda item: item["type"] == identifier_type), 0
    )["value_token"]


def explode_identifiers(profiles: DataFrame) -> DataFrame:
    """Explode identifiers into ``(customer_id, type, value_token)`` rows, dropping rows with nulls."""
    return profiles.select("customer_id", F.inline("identifiers")).dropna()
