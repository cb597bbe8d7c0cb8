"""PII tokenization, encryption, detection and masking."""

import secrets
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from remitlake.functions import pii, utc
from remitlake.functions.measures import coalesce_zero
from remitlake.operators.joins import skew_lookup_join, union_all
from remitlake.session import resolve_token_salt
from remitlake.sources import star
from remitlake.sources.tables import Table, read_table, resolve_target_folder

ENCRYPTION_KEY_SETTING = "spark.remitlake.secret.columnKey"

# Treaty claim identifier columns that arrive in plaintext.
CLAIM_IDENTIFIERS = ("cpf", "pps", "email")

# User-entered free-text columns, by table.
FREE_TEXT_COLUMNS = {
    "transaction_fact": "remit_reference",
    "fraud_reviews": "note",
    "treaty_claims": "statement",
}

# Columns that can identify a person and so must not be exported from the lake.
IDENTIFYING_COLUMNS = frozenset(
    {"customer_id", "transaction_id", "cpf_token", "pps_token", "email_token"}
    | {*CLAIM_IDENTIFIERS, *FREE_TEXT_COLUMNS.values()}
)


def pii_tokenize(
    spark: SparkSession, source: str, *, salt: str | None = None
) -> DataFrame:
    """Return treaty claims with CPF, PPS and email replaced by tokens that are consistent across tables."""
    salt = resolve_token_salt(spark, salt)
    tokens = [
        pii.token(F.col(name), salt).alias(f"{name}_token")
        for name in CLAIM_IDENTIFIERS
    ]
    return read_table(spark, source, "treaty_claims").select(
        "claim_id", "customer_id", *tokens
    )


def _build_cell_aad(row_key: str, column: str) -> Column:
    return F.concat_ws("/", F.lit(column), row_key)


def encrypt_columns(
    df: DataFrame, columns: Sequence[str], row_key: str, key: bytes
) -> DataFrame:
    """Replace text columns with ``<name>_cipher``, using AES-GCM with a fresh nonce per value.

    The AAD binds each value to its row and column, so ciphertext copied elsewhere fails to decrypt.
    """
    ciphertexts = {
        f"{name}_cipher": F.aes_encrypt(
            name, F.lit(key), aad=_build_cell_aad(row_key, name)
        )
        for name in columns
    }
    return df.withColumns(ciphertexts).drop(*columns)


def decrypt_columns(
    df: DataFrame, columns: Sequence[str], row_key: str, key: bytes
) -> DataFrame:
    """Restore the columns that :func:`encrypt_columns` replaced. A wrong key fails the query."""
    return df.withColumns(
        {
            name: F.aes_decrypt(
                f"{name}_cipher", F.lit(key), aad=_build_cell_aad(row_key, name)
            ).cast("string")
            for name in columns
        }
    )


def pii_encrypt_columns(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    key: bytes | None = None,
) -> DataFrame:
    """Write treaty claims with CPF, PPS and email encrypted, then read them back and decrypt them.

    The key must be 16, 24 or 32 bytes and can also be set as hex in the session config. It is never
    persisted. Only a dry run (no ``target``) may omit it, in which case an ephemeral key is used.
    """
    key = key or bytes.fromhex(spark.conf.get(ENCRYPTION_KEY_SETTING, ""))
    if not key:
        if target is not None:
            raise ValueError(f"Pass a key or set {ENCRYPTION_KEY_SETTING}")
        key = secrets.token_bytes(32)
    claims = read_table(spark, source, "treaty_claims")
    table = Table(
        spark, resolve_target_folder(spark, target), "treaty_claims_encrypted"
    )
    table.replace(encrypt_columns(claims, CLAIM_IDENTIFIERS, "claim_id", key))
    return decrypt_columns(table.read(), CLAIM_IDENTIFIERS, "claim_id", key).select(
        "claim_id",
        *[f"{name}_cipher" for name in CLAIM_IDENTIFIERS],
        *CLAIM_IDENTIFIERS,
    )


def find_pii_matches(
    spark: SparkSession, source: str, columns: Sequence[str]
) -> DataFrame:
    """Return each ``text`` value in the given ``table.column`` names, with its match count per PII type.

    Each ``column_name`` also gets one row with null text, so that empty columns still appear in aggregates.
    """

    def read_text_column(name: str) -> DataFrame:
        table, column = name.split(".")
        text = F.col(column).cast("string").alias("text")
        return read_table(spark, source, table, spread=True).select(
            F.lit(name).alias("column_name"), text
        )

    placeholders = spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(columns))).alias("column_name")
    )
    texts = union_all(map(read_text_column, columns)).unionByName(
        placeholders, allowMissingColumns=True
    )
    return texts.withColumns(
        {
            pii_type: pii.count_matches(F.col("text"), pii_type)
            for pii_type in pii.PATTERNS
        }
    )


def pii_scan(spark: SparkSession, source: str) -> DataFrame:
    """Count PII matches by type in each free-text column."""
    findings = [
        F.struct(
            F.lit(pii_type).alias("kind"),
            F.count("text").alias("rows_scanned"),
            F.count_if(F.col(pii_type) > 0).alias("rows_with_match"),
            coalesce_zero(F.sum(pii_type)).alias("matches"),
        )
        for pii_type in pii.PATTERNS
    ]
    return (
        find_pii_matches(
            spark,
            source,
            [f"{table}.{column}" for table, column in FREE_TEXT_COLUMNS.items()],
        )
        .groupBy("column_name")
        .agg(F.array(*findings).alias("findings"))
        .select("column_name", F.inline("findings"))
    )


def pii_redact(spark: SparkSession, source: str) -> DataFrame:
    """Return claim statements with PII redacted for analyst access."""
    statement = F.col("statement")
    redacted = F.col("statement_redacted")
    return (
        read_table(spark, source, "treaty_claims", spread=True)
        .withColumn("statement_redacted", pii.redact(statement))
        .select(
            "claim_id",
            redacted,
            coalesce_zero(pii.count_redactions(statement, redacted)).alias(
                "replacements"
            ),
        )
    )


def require_no_identifiers(df: DataFrame) -> DataFrame:
    """Return ``df`` unchanged, or raise ``ValueError`` if it has identifying columns."""
    if forbidden_columns := IDENTIFYING_COLUMNS.intersection(df.columns):
        raise ValueError(
            f"Identifying columns must not be exported: {sorted(forbidden_columns)}"
        )
    return df


def pseudonymized_export(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Export the transfers with one surrogate ``subject_key`` per person and no other identifier."""
    versions = star.read_customers(spark, source).rows
    subjects = versions.groupBy("customer_id").agg(
        F.min("customer_sk").alias("subject_key")
    )
    export = (
        star.read_facts(spark, source)
        .join(
            skew_lookup_join(versions, subjects, ["customer_id"]), "customer_sk", "left"
        )
        .select(
            "transaction_sk",
            "subject_key",
            "residency_cd",
            utc.day("ingestion_timestamp").alias("transaction_date"),
            "amount_eur",
            "origin_country",
            "destination_country",
            "fraud_score",
        )
    )
    table = Table(spark, resolve_target_folder(spark, target), "analyst_export")
    table.replace(require_no_identifiers(export))
    # Infer the schema, so that the check runs against the columns actually in the files.
    return require_no_identifiers(spark.read.parquet(table.location()))
