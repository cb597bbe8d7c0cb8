"""Audit trail of processing activities, as required by data protection law."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from remitlake.functions import utc
from remitlake.operators.joins import union_all
from remitlake.sources import bulletins, kyc, transfers
from remitlake.sources.tables import BatchTable, read_table, resolve_target_folder


def append_run_record(table: BatchTable, metrics: DataFrame) -> DataFrame:
    """Append ``metrics`` with a new ``run_id`` and ``run_at``; return the batch without those columns."""
    batch = table.next_batch()
    run_metadata = {"run_id": F.lit(str(uuid.uuid4())), "run_at": F.current_timestamp()}
    table.append(metrics.withColumns(run_metadata), batch)
    return table.read_batch(batch).drop(*run_metadata)


def _daily_counts(
    df: DataFrame, message_count: Column, is_valid: Column, is_accepted: Column
) -> DataFrame:
    """Count input, output, rejected and duplicate messages per arrival date.

    Each row represents ``message_count`` messages, one of which counts as output if ``is_accepted``.
    """
    rows_in = F.sum(message_count)
    rows_out = F.count_if(is_accepted)
    rows_rejected = F.sum(F.when(is_valid, 0).otherwise(message_count))
    return df.groupBy("arrival_date").agg(
        rows_in.alias("rows_in"),
        rows_out.alias("rows_out"),
        rows_rejected.alias("rows_rejected"),
        (rows_in - rows_out - rows_rejected).alias("rows_duplicate"),
    )


def _kyc_counts(messages: DataFrame) -> DataFrame:
    validated_df = kyc.validate(messages).withColumn(
        "arrival_date", utc.day("publish_time")
    )
    is_valid = F.col("error").isNull()
    return _daily_counts(validated_df, F.lit(1), is_valid, is_valid)


def _transfer_counts(messages: DataFrame) -> DataFrame:
    # A transaction is accepted on the day its first valid message arrives. Invalid messages are grouped
    # under a null key, so each window partition has at most one row per day.
    transaction_key = F.when(transfers.is_sound(), F.col("transaction_id"))
    message_counts = (
        transfers.parse(messages)
        .groupBy(
            transaction_key.alias("transaction"),
            utc.day("arrived_at").alias("arrival_date"),
        )
        .count()
        .withColumn(
            "first_day", F.min("arrival_date").over(Window.partitionBy("transaction"))
        )
    )
    is_valid = F.col("transaction").isNotNull()
    is_accepted = is_valid & (F.col("arrival_date") == F.col("first_day"))
    return _daily_counts(message_counts, F.col("count"), is_valid, is_accepted)


def _bulletin_counts(feeds: DataFrame) -> DataFrame:
    valid_feeds = (
        bulletins.parse_rate_entries(feeds)
        .filter(bulletins.is_sound())
        .groupBy("feed_id")
        .count()
    )
    validated_df = feeds.select(
        "feed_id", utc.day("received_at").alias("arrival_date")
    ).join(valid_feeds, "feed_id", "left")
    is_valid = F.col("count").isNotNull()
    return _daily_counts(validated_df, F.lit(1), is_valid, is_valid)


def processing_audit_trail(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Record daily input, output, rejected and duplicate row counts for each ingestion.

    Each run writes to ``processing_audit``, an append-only table that holds only counts.
    """
    ingestions = [
        ("kyc_messages", "kyc_profiles", _kyc_counts),
        ("remit_messages", "refined_transfers", _transfer_counts),
        ("regulatory_feeds", "taxrate_dim", _bulletin_counts),
    ]
    metrics = union_all(
        count_fn(read_table(spark, source, source_table, spread=True)).select(
            F.lit(source_table).alias("source"),
            "*",
            F.lit(target_table).alias("target_table"),
        )
        for source_table, target_table, count_fn in ingestions
    )
    audit_table = BatchTable(
        spark, resolve_target_folder(spark, target), "processing_audit"
    )
    return append_run_record(audit_table, metrics).drop("target_table")
