"""Orchestrate the daily pipeline, from the three sources to the tax report and the training view."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitlake import clock
from remitlake.functions import utc
from remitlake.functions.measures import to_money, coalesce_zero
from remitlake.operators.pick import first_per_key
from remitlake.plans.model.features import fraud_model_features
from remitlake.plans.warehouse.customers import customer_dim_scd2_merge
from remitlake.plans.warehouse.dates import date_dim_extend
from remitlake.plans.warehouse.facts import load_records
from remitlake.plans.warehouse.tax_rates import regulatory_rate_sync
from remitlake.session import run_concurrently, stage_as_parquet, resolve_token_salt
from remitlake.sources import star, transfers
from remitlake.sources.fact_table import FactTable
from remitlake.sources.streams import read_table_stream
from remitlake.sources.tables import (
    BatchTable,
    Table,
    read_table,
    resolve_target_folder,
)
from remitlake.streaming.kyc import ingest_kyc


def _initialize_lake(spark: SparkSession, source: str, lake: str) -> int:
    """Bootstrap the lake from the source tables on the first run; return its initial maximum fact key."""
    fact_table = FactTable(spark, lake)
    marker_path = f"{fact_table.root}/_opening_key"
    if not fact_table.folders.exists(marker_path):
        max_key_exprs = [
            coalesce_zero(F.max(name))
            for name in ("transaction_sk", "customer_sk", "tax_period_sk")
        ]
        max_fact_key, max_customer_key, max_tax_key = (
            star.read_facts(spark, source).agg(*max_key_exprs).first()
        )
        # Reserve referenced keys so that orphaned facts cannot match new dimension rows.
        Table(spark, lake, "customer_dim").reserve_keys(max_customer_key)
        Table(spark, lake, "taxrate_dim").reserve_keys(max_tax_key)
        for table in (
            BatchTable(spark, lake, "kyc_profiles"),
            Table(spark, lake, "customer_dim"),
        ):
            if not table.exists():
                table.take_over(read_table(spark, source, table.name))
        fact_table.continue_from(source)
        fact_table.folders.write_note(marker_path, max_fact_key)
    return fact_table.folders.read_note(marker_path)


def _build_quarterly_report(
    spark: SparkSession, lake: str, training_data: DataFrame, initial_max_key: int
) -> DataFrame:
    training_flags = training_data.select(
        "transaction_sk", F.lit(1).alias("in_training")
    )
    count_exprs = {
        "transactions": F.count("*"),
        "loaded": F.count_if(F.col("transaction_sk") > initial_max_key),
        "training_rows": F.count("in_training"),
    }
    quarter_key = ["fiscal_year_ie", "quarter"]
    # Deduplicate on date_sk: a newly added date may share its key with an existing invalid row.
    date_dim = first_per_key(
        read_table(spark, lake, "date_dim"), ["date_sk"], ["calendar_date"]
    )
    return (
        star.read_facts(spark, lake)
        .join(training_flags, "transaction_sk", "left")
        .join(date_dim, "date_sk", "left")
        .join(read_table(spark, lake, "taxrate_dim"), "tax_period_sk", "left")
        .groupBy(*quarter_key, "customer_sk")
        .agg(
            *[expr.alias(name) for name, expr in count_exprs.items()],
            F.sum("amount_eur").alias("amount"),
            F.sum("tax_withheld_eur").alias("withheld"),
            F.sum(F.col("amount_eur") * F.col("rate_pct")).alias("due"),
        )
        .join(star.read_customers(spark, lake).rows, "customer_sk", "left")
        .groupBy(*quarter_key, F.col("residency_cd").alias("country"))
        .agg(
            *[F.sum(name).alias(name) for name in count_exprs],
            F.count_distinct("customer_id").alias("customers"),
            to_money(F.sum("amount")).alias("amount_eur"),
            to_money(F.sum("withheld")).alias("withheld_eur"),
            coalesce_zero(F.sum("due")).cast("decimal(31,6)").alias("expected_tax"),
        )
    )


def warehouse_daily_run(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    today: date | None = None,
    salt: str | None = None,
) -> DataFrame:
    """Load dates, tax rates, profiles, customers and transfers into one lake; return a quarterly report.

    The report covers the whole fact table by country of residence, and ``loaded`` counts the rows added
    since the lake was initialized. Each step skips completed work, so rerunning resumes an interrupted
    run. On completion, the fact table and the training view are available in the lake's database.
    """
    salt = resolve_token_salt(spark, salt, lasting=target is not None)
    lake = resolve_target_folder(spark, target)
    initial_max_key = _initialize_lake(spark, source, lake)

    def update_customers() -> None:
        submissions = read_table_stream(
            spark, source, "kyc_messages", lake, spread=True
        )
        ingest_kyc(submissions, lake, salt=salt, dated_by_message=True)
        customer_dim_scd2_merge(spark, lake, lake)

    records, *_ = run_concurrently(
        spark,
        lambda: stage_as_parquet(
            transfers.accepted_records(
                read_table(spark, source, "remit_messages", spread=True)
            )
        ),
        update_customers,
        lambda: date_dim_extend(spark, source, lake, today=today),
        lambda: regulatory_rate_sync(spark, source, lake),
    )
    load_records(spark, lake, lake, records)
    # If the run date is not the current date, build the training view as of the end of that day.
    is_current_date = today in (None, clock.today(spark))
    as_of = (
        None
        if is_current_date
        else utc.start_of_day(today) + timedelta(days=1, microseconds=-1)
    )
    return _build_quarterly_report(
        spark, lake, fraud_model_features(spark, lake, now=as_of), initial_max_key
    )
