"""Create the fact table and load transfers into it."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from remitlake.functions import utc
from remitlake.functions.measures import money_sum, apply_rate
from remitlake.functions.risk import is_alert
from remitlake.operators.joins import filter_new_records, union_all
from remitlake.operators.keys import with_surrogate_keys
from remitlake.operators.pick import first_per_key
from remitlake.operators.scd import Scd2Dimension
from remitlake.schemas import MONEY, TRANSACTION_FACT
from remitlake.session import run_concurrently, stage_as_parquet
from remitlake.sources import star, transfers
from remitlake.sources.fact_table import FactTable
from remitlake.sources.tables import (
    BatchTable,
    Table,
    read_table,
    resolve_target_folder,
)

# The ``source_system`` value for rows loaded from the transfer topic.
TOPIC_SOURCE = "remit-topic"

_LOADED_FIELDS = [*transfers.RECORD.names, "arrived_at"]


def transaction_fact_create(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Create the curated fact table, insert any missing source rows, and return daily aggregates."""
    source_df = star.read_facts(spark, source)
    table = FactTable(spark, resolve_target_folder(spark, target))
    if table.exists():
        source_df = stage_as_parquet(
            source_df.join(table.read(), "transaction_sk", "left_anti")
        )
    table.insert(source_df)
    table.create_if_missing()
    return (
        table.read()
        .groupBy("date_sk")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("customer_sk").alias("customers"),
            F.min("customer_sk").alias("min_customer_sk"),
            F.max("customer_sk").alias("max_customer_sk"),
            money_sum("amount_eur").alias("total_amount_eur"),
            money_sum("amount_brl").alias("total_amount_brl"),
            F.min("ingestion_timestamp").alias("first_ingestion"),
            F.max("ingestion_timestamp").alias("last_ingestion"),
        )
    )


def with_operational_columns(records: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add latency, KYC status at event time, a fraud flag and a quality score to accepted records.

    ``kyc_verified`` uses the customer's latest ``profiles`` as of the event, all of which must be
    ``VERIFIED``. ``data_quality_score`` is the fraction of the record's fields that are non-null.
    """
    kyc_history = profiles.select(
        "customer_id",
        F.col("ingestion_timestamp").alias("valid_from"),
        F.lit(None).cast("timestamp").alias("valid_to"),
        F.col("ingestion_timestamp").alias("kyc_as_of"),
        (~F.col("kyc_status").eqNullSafe("VERIFIED")).alias("doubted"),
    )
    # Timestamp ties resolve to the greatest value, so an unverified profile takes precedence.
    records_with_kyc = Scd2Dimension(kyc_history, "customer_id", "doubted").as_of(
        records, "event_time", ["kyc_as_of"]
    )
    latency_micros = F.unix_micros("arrived_at") - F.unix_micros("event_time")
    non_null_count = sum(
        F.isnotnull(name).cast("int") for name in transfers.RECORD.names
    )
    return records_with_kyc.withColumns(
        {
            "processing_latency_ms": F.when(
                latency_micros >= 0,
                F.call_function("div", latency_micros, F.lit(1_000)),
            ),
            "kyc_verified": F.col("doubted").eqNullSafe(False),
            "fraud_flag": is_alert(),
            "data_quality_score": F.round(non_null_count / len(transfers.RECORD), 3),
        }
    ).drop("doubted")


def conform(
    records: DataFrame, customers: Scd2Dimension, dates: DataFrame, rates: DataFrame
) -> DataFrame:
    """Look up each transfer's customer, date and tax keys as of the event, and add BRL amounts.

    ``held_because`` gives the first failed lookup, if any, which excludes the record from the fact table.
    """
    date_keys = dates.groupBy(F.col("calendar_date").alias("event_date")).agg(
        F.min("date_sk").alias("date_sk")
    )
    country_window = Window.partitionBy("country_cd").orderBy(
        "effective_date", "tax_period_sk"
    )
    tax_periods = rates.withColumn(
        "superseded_on", F.lead("effective_date").over(country_window)
    )
    event_date = F.col("event_date")
    in_tax_period = (
        (F.col("residency_cd") == F.col("country_cd"))
        & (event_date >= F.col("effective_date"))
        & (F.col("superseded_on").isNull() | (event_date < F.col("superseded_on")))
    )
    hold_reason = (
        F.when(F.col("customer_sk").isNull(), "NO_CUSTOMER_VERSION")
        .when(F.col("date_sk").isNull(), "NO_CALENDAR_DAY")
        .when(F.col("tax_period_sk").isNull(), "NO_TAX_PERIOD")
    )
    return (
        customers.as_of(records, "event_time", ["residency_cd"])
        .withColumn("event_date", utc.day("event_time"))
        .join(date_keys, "event_date", "left")
        .join(tax_periods, in_tax_period, "left")
        .select(
            *records.columns,
            "customer_sk",
            "date_sk",
            "tax_period_sk",
            F.col("rate_pct").alias("expected_tax_rate"),
            apply_rate("amount_eur", "fx_rate").cast(MONEY).alias("amount_brl"),
            apply_rate("tax_withheld_eur", "fx_rate")
            .cast(MONEY)
            .alias("tax_withheld_brl"),
            F.col("event_time").alias("ingestion_timestamp"),
            hold_reason.alias("held_because"),
        )
    )


def load_records(
    spark: SparkSession,
    source: str,
    target: str,
    records: DataFrame,
    source_system: str = TOPIC_SOURCE,
) -> DataFrame:
    """Append accepted ``records`` to the target fact table, skipping those already in the source or target.

    Returns the appended rows. A missing target table is created with the source fact table as its base.
    Records missing a dimension key are written to ``held_transfers`` and retried on the next run, to
    allow for late-arriving dimensions. ``records`` is read twice.
    """
    table = FactTable(spark, target)
    table.removals().finish()
    existing_df = star.read_facts(spark, source)
    if table.exists() and table.root != FactTable(spark, source).root:
        existing_df = existing_df.unionByName(table.read())
    dimensions = [
        read_table(spark, source, name) for name in ("date_dim", "taxrate_dim")
    ]
    profiles = Table(spark, source, "kyc_profiles").read_or_empty()

    def stage_new_records() -> DataFrame:
        pending_df = filter_new_records(
            existing_df, records.select(_LOADED_FIELDS), "transaction_id"
        )
        enriched_df = with_operational_columns(pending_df, profiles)
        conformed_df = conform(
            enriched_df, star.read_customers(spark, source), *dimensions
        )
        return stage_as_parquet(
            conformed_df.withColumn("source_system", F.lit(source_system))
        )

    new_df, _ = run_concurrently(
        spark, stage_new_records, lambda: table.continue_from(source)
    )
    last_key = table.highest_reserved_key()
    is_ready = F.col("held_because").isNull()
    ready_df = new_df.filter(is_ready).select(
        [name for name in new_df.columns if name in TRANSACTION_FACT.names]
    )
    held_df = new_df.filter(~is_ready).select(*_LOADED_FIELDS, "held_because")
    keyed_df, _ = run_concurrently(
        spark,
        lambda: stage_as_parquet(
            with_surrogate_keys(
                ready_df, "transaction_sk", ["transaction_id"], after=last_key
            )
        ),
        lambda: Table(spark, target, "held_transfers").replace(held_df),
    )
    table.insert(keyed_df)
    return keyed_df


def _load_refined_batches(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Incrementally load new refined batches and retry the records held by the previous load.

    A completed load stores its last batch ID as a high-water mark next to the held records. If it is missing,
    e.g. after an interruption or another kind of load, all batches are reprocessed: slower, but still correct.
    """
    refined = BatchTable(spark, source, "refined_transfers")
    held = Table(spark, target, "held_transfers")
    if not (batches := refined.batches()):
        raise ValueError(
            f"{source} has no refined_transfers; run remit_ingest_stream first"
        )
    refined_path = refined.folders.absolute(refined.location())
    last_loaded = held.folders.read_note(f"{held.location()}/_loaded") or {}
    new_batches = [
        batch
        for batch in batches
        if refined_path not in last_loaded or batch > last_loaded[refined_path]
    ]
    input_dfs = (
        [refined.read_batch(*new_batches).select(*_LOADED_FIELDS, "message_id")]
        if new_batches
        else []
    )
    if refined_path in last_loaded:
        # A transaction is only refined again if an earlier message is found, so held records sort last on ties.
        input_dfs.append(
            held.read().select(*_LOADED_FIELDS, F.lit(2**63 - 1).alias("message_id"))
        )
    records = first_per_key(
        union_all(input_dfs), ["transaction_id"], transfers.ARRIVAL_ORDER
    )
    appended_df = load_records(spark, source, target, stage_as_parquet(records))
    held.folders.write_note(f"{held.location()}/_loaded", {refined_path: batches[-1]})
    return appended_df


def transaction_fact_load(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    from_refined: bool = False,
) -> DataFrame:
    """Append the topic's new transfers to the fact table and return them. The load is idempotent.

    If ``remit_ingest_stream`` writes to the source, set ``from_refined`` to read only the batches it has
    added since the last load, instead of parsing the whole topic.
    """
    target = resolve_target_folder(spark, target)
    if from_refined:
        appended_df = _load_refined_batches(spark, source, target)
    else:
        records = transfers.accepted_records(
            read_table(spark, source, "remit_messages", spread=True)
        )
        appended_df = load_records(spark, source, target, stage_as_parquet(records))
    return appended_df.select(
        "transaction_id",
        "transaction_sk",
        "customer_sk",
        "date_sk",
        "tax_period_sk",
        "amount_eur",
        "amount_brl",
        "fx_rate",
        "tax_withheld_eur",
        "tax_withheld_brl",
        "expected_tax_rate",
        "fraud_score",
        "ingestion_timestamp",
    )
