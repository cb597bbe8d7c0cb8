"""Promote data through the raw, refined, curated and consumption zones."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructField, StructType

from remitlake import policy, schemas, tracing
from remitlake.functions import utc
from remitlake.functions.measures import to_money, coalesce_zero, ratio
from remitlake.functions.risk import is_alert
from remitlake.operators.joins import union_all
from remitlake.plans.privacy.audit import append_run_record
from remitlake.plans.warehouse.facts import load_records
from remitlake.session import run_concurrently, get_shuffle_partitions, stage_as_parquet
from remitlake.sources.fact_table import FactTable
from remitlake.sources.streams import (
    AVAILABLE_NOW,
    get_checkpoint_location,
    read_table_stream,
)
from remitlake.sources.tables import BatchTable, Table, resolve_target_folder
from remitlake.streaming.transfers import ingest_transfers

# The ``source_system`` value that distinguishes promoted rows from those that bypassed the quality gate.
PROMOTED_SOURCE = "remit-topic-promoted"

# Maps each source to its ID, arrival time and payload columns.
RAW_SOURCES = {
    "kyc_messages": ("message_id", "publish_time", "payload"),
    "remit_messages": ("message_id", "arrived_at", "payload"),
    "regulatory_feeds": ("feed_id", "received_at", "body"),
}


def _build_raw_schema(name: str) -> StructType:
    return StructType(
        [*schemas.TABLES[name], StructField("arrival_date", schemas.DATE)]
    )


def _read_raw(
    reader: DataFrameReader | DataStreamReader, folder: str, name: str
) -> DataFrame:
    return tracing.read(
        f"raw_{name}", reader.schema(_build_raw_schema(name)).parquet(folder)
    )


def ingest_raw(spark: SparkSession, source: str, target: str, name: str) -> str:
    """Copy new source data unchanged into the raw zone, partitioned by arrival date, and return its folder.

    The streaming file sink is append-only and logs each batch, so every row is written exactly once.
    """
    id_col, arrival_col, _ = RAW_SOURCES[name]
    folder = f"{target}/raw/source={name}"
    stream_df = (
        read_table_stream(spark, source, name, target)
        .repartitionByRange(get_shuffle_partitions(spark), arrival_col, id_col)
        .withColumn("arrival_date", utc.day(arrival_col))
    )
    tracing.record_write(f"raw_{name}", stream_df)
    writer = (
        stream_df.writeStream.format("parquet")
        .partitionBy("arrival_date")
        .option("path", folder)
    )
    AVAILABLE_NOW.run(writer, get_checkpoint_location(target, f"raw_{name}"))
    return folder


def raw_zone_landing(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Ingest all three sources into the immutable raw zone and return daily statistics for each."""
    target = resolve_target_folder(spark, target)

    def ingest_and_summarize(name: str) -> DataFrame:
        id_col, _, payload_col = RAW_SOURCES[name]
        payload_size = coalesce_zero(F.octet_length(payload_col))
        return (
            _read_raw(spark.read, ingest_raw(spark, source, target, name), name)
            .groupBy(F.lit(name).alias("source"), "arrival_date")
            .agg(
                F.count("*").alias("row_count"),
                F.count_distinct(id_col).alias("distinct_ids"),
                F.sum(payload_size).alias("payload_bytes"),
                F.count_if(payload_size == 0).alias("empty_payloads"),
            )
        )

    return union_all(
        run_concurrently(
            spark, *[partial(ingest_and_summarize, name) for name in RAW_SOURCES]
        )
    )


def _evaluate_daily_quality_gate(
    raw_df: DataFrame,
    refined_df: DataFrame,
    errors_df: DataFrame,
    validity_target: float,
) -> DataFrame:
    duplicates_df = errors_df.filter(F.col("reason") == "DUPLICATE")
    zone = F.col("zone")
    return (
        union_all(
            df.select(
                utc.day("arrived_at").alias("arrival_date"), F.lit(name).alias("zone")
            )
            for name, df in (
                ("raw", raw_df),
                ("refined", refined_df),
                ("repeated", duplicates_df),
            )
        )
        .groupBy("arrival_date")
        .agg(
            F.count_if(zone == "raw").alias("raw_rows"),
            F.count_if(zone != "raw").alias("sound_rows"),
            F.count_if(zone == "refined").alias("refined_rows"),
        )
        .withColumn("gate_passed", ratio("sound_rows", "raw_rows") > validity_target)
    )


def _count_rows_by_zone(report_df: DataFrame) -> DataFrame:
    row_counts = {
        zone: coalesce_zero(F.sum(f"{zone}_rows"))
        for zone in ("raw", "refined", "curated")
    }
    row_counts["consumption"] = F.count("*")
    zone_metrics = [
        F.struct(
            F.lit(zone).alias("zone"),
            rows_in.alias("rows_in"),
            rows_out.alias("rows_out"),
        )
        for (zone, rows_out), rows_in in zip(
            row_counts.items(), [row_counts["raw"], *row_counts.values()]
        )
    ]
    return report_df.agg(F.array(*zone_metrics).alias("steps")).select(
        F.inline("steps")
    )


def zone_promotion_run(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    validity_target: float = policy.VALIDITY_TARGET,
    since: date | None = None,
) -> DataFrame:
    """Promote transfer messages through every zone, then publish and return the daily metrics.

    A day whose fraction of valid messages does not exceed ``validity_target`` stays in the refined zone.
    Each step skips completed work, so an interrupted run can be resumed by rerunning it.
    Arrival dates before ``since`` are treated as final: they are reported but not loaded.
    """
    target = resolve_target_folder(spark, target)
    topic = "remit_messages"
    raw_folder = ingest_raw(spark, source, target, topic)

    stream_df = _read_raw(
        AVAILABLE_NOW.reader(spark, _build_raw_schema(topic)), raw_folder, topic
    ).drop("arrival_date")
    refined_table, errors_table = ingest_transfers(stream_df, f"{target}/refined")
    refined_df = refined_table.read().withColumn("arrival_date", utc.day("arrived_at"))

    raw_df = _read_raw(spark.read, raw_folder, topic)
    gate_df = stage_as_parquet(
        _evaluate_daily_quality_gate(
            raw_df, refined_df, errors_table.read(), validity_target
        )
    )
    candidates_df = (
        refined_df.filter(F.col("arrived_at") >= utc.start_of_day(since))
        if since
        else refined_df
    )
    promoted_df = candidates_df.join(
        gate_df.filter("gate_passed"), "arrival_date", "left_semi"
    )
    load_records(spark, source, target, promoted_df, PROMOTED_SOURCE)

    curated_metrics = (
        FactTable(spark, target)
        .read()
        .filter(F.col("source_system") == PROMOTED_SOURCE)
        .join(refined_df.select("transaction_id", "arrival_date"), "transaction_id")
        .groupBy("arrival_date")
        .agg(
            F.count("*").alias("curated_rows"),
            F.sum("amount_eur").alias("curated_eur"),
            F.count_if(is_alert()).alias("curated_alerts"),
        )
    )
    report_table = Table(spark, target, "daily_intake")
    report_table.replace(
        gate_df.join(curated_metrics, "arrival_date", "left")
        .fillna(0)
        .withColumn("curated_eur", to_money("curated_eur"))
    )
    append_run_record(
        BatchTable(spark, target, "zone_audit"),
        _count_rows_by_zone(report_table.read()),
    )
    return report_table.read()
