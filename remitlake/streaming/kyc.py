"""Ingestion of the mobile app's KYC messages."""

from pyspark.sql import DataFrame, SparkSession

from remitlake import schemas
from remitlake.session import run_concurrently, resolve_token_salt
from remitlake.sources import kyc
from remitlake.sources.streams import (
    AVAILABLE_NOW,
    TriggerConfig,
    get_checkpoint_location,
    run_batches,
    read_table_stream,
)
from remitlake.sources.tables import BatchTable, resolve_target_folder


def ingest_kyc(
    messages_df: DataFrame,
    target: str,
    *,
    table: str = "kyc_profiles",
    salt: str | None = None,
    redact_errors: bool = False,
    dated_by_message: bool = False,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> tuple[BatchTable, BatchTable]:
    """Route each message in a stream to either ``table`` or the dead-letter table ``<table>_errors``.

    If ``dated_by_message`` is set, profiles use the publish time as their ingestion timestamp, so that
    a replay produces the same history.
    """
    spark = messages_df.sparkSession
    salt = resolve_token_salt(spark, salt, lasting=True)
    validated_df = kyc.validate(messages_df)
    profiles_table = BatchTable(spark, target, table, schemas.KYC_PROFILES)
    errors_table = BatchTable(
        spark, target, f"{table}_errors", kyc.build_dead_letters(validated_df).schema
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        profiles_df = kyc.build_profiles(batch_df, salt)
        if dated_by_message:
            profiles_df = profiles_df.withColumn(
                "ingestion_timestamp", profiles_df["publish_time"]
            )
        run_concurrently(
            spark,
            lambda: profiles_table.append(profiles_df, batch_id),
            lambda: errors_table.append(
                kyc.build_dead_letters(batch_df, redact_errors), batch_id
            ),
        )

    run_batches(validated_df, write_batch, get_checkpoint_location(target, table), pace)
    return profiles_table, errors_table


def kyc_ingest_stream(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    table: str = "kyc_profiles",
    salt: str | None = None,
    redact_errors: bool = False,
    queue: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Stream KYC messages through validation and tokenization, and return the refined profiles.

    If ``queue`` is given as ``<servers>/<topic>``, the messages are read from Kafka.
    """
    salt = resolve_token_salt(spark, salt, lasting=target is not None)
    target = resolve_target_folder(spark, target)
    messages_df = read_table_stream(
        spark, source, "kyc_messages", target, pace, spread=True, queue=queue
    )
    profiles_table, _ = ingest_kyc(
        messages_df,
        target,
        table=table,
        salt=salt,
        redact_errors=redact_errors,
        pace=pace,
    )
    return profiles_table.read().drop("ingestion_timestamp")


def kyc_dead_letters(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    salt: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Run the KYC ingestion and return each rejected message with the first validation rule it fails."""
    salt = resolve_token_salt(spark, salt, lasting=target is not None)
    target = resolve_target_folder(spark, target)
    messages_df = read_table_stream(
        spark, source, "kyc_messages", target, pace, spread=True
    )
    _, errors_table = ingest_kyc(messages_df, target, salt=salt, pace=pace)
    return errors_table.read().select("message_id", "error", "raw_data")
