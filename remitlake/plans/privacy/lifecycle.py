"""Data subject erasure and retention purging.

Both jobs rewrite only the data containing affected rows, and streams on the tables can continue afterwards.
Superseded files are logged and still contain the removed rows until storage expires them.
"""

import logging
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from remitlake import clock
from remitlake.functions import utc
from remitlake.functions.measures import coalesce_zero
from remitlake.operators.joins import skew_lookup_join, allow_skew_split, union_all
from remitlake.operators.keys import highest_key
from remitlake.plans.privacy import lineage
from remitlake.session import checkpoint, run_concurrently, stage_as_parquet
from remitlake.sources import kyc
from remitlake.sources.fact_table import FactTable
from remitlake.sources.tables import (
    BatchTable,
    Table,
    read_target_or_source,
    read_table,
    resolve_target_folder,
)

log = logging.getLogger(__name__)

# Maps each table containing PII to the audit column that counts its erased rows.
_ERASURE_COUNT_COLUMNS = {
    "customer_dim": "versions_deleted",
    "kyc_profiles": "profiles_deleted",
    "treaty_claims": "claims_deleted",
}

# Surrogate keys that other tables reference and that must never be reused.
_PERMANENT_KEYS = {"customer_dim": "customer_sk", "transaction_fact": "transaction_sk"}

# Tables that retain an erased customer's ID: legally required financial and tax records,
# and the erasure audit trail. Erasure applies to every other table with customer IDs or tokens.
RETAINED_TABLES = frozenset(
    {"refined_transfers", "enriched_transfers", "held_transfers", "fiscal_statements"}
    | {"erasure_orders", "erasure_audit"}
)


def resolve_erasure_subjects(
    requests: DataFrame, versions: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Return customers whose tokens match a request, with their request count and earliest request time.

    Requests are aggregated per token before the join, to avoid fan-out on tokens that are both widely
    shared and frequently requested.
    """
    join_keys = ["type", "value_token"]
    token_requests = requests.groupBy(
        F.col("id_type").alias("type"), F.col("id_token").alias("value_token")
    ).agg(
        F.count("*").alias("requests"),
        F.min("requested_at").alias("first_requested_at"),
    )
    version_tokens = versions.unpivot(
        "customer_id",
        [F.col("cpf_token").alias("CPF"), F.col("pps_token").alias("PPS")],
        *join_keys,
    )
    return (
        allow_skew_split(
            skew_lookup_join(
                version_tokens.unionByName(kyc.explode_identifiers(profiles)),
                token_requests,
                join_keys,
            )
        )
        .distinct()
        .groupBy("customer_id")
        .agg(
            F.sum("requests").alias("requests"),
            F.min("first_requested_at").alias("first_requested_at"),
        )
    )


def _build_erasure_plan(
    requests: DataFrame, table_dfs: dict[str, DataFrame], fact: DataFrame
) -> DataFrame:
    subjects = stage_as_parquet(
        resolve_erasure_subjects(
            requests, table_dfs["customer_dim"], table_dfs["kyc_profiles"]
        )
    )
    subject_dfs = {
        name: table_dfs[name].join(subjects, "customer_id", "left_semi")
        for name in _ERASURE_COUNT_COLUMNS
    }
    metric_dfs = {
        _ERASURE_COUNT_COLUMNS[name]: df.withColumn("count", F.lit(1))
        for name, df in subject_dfs.items()
    }
    subject_facts = fact.select("customer_sk").join(
        subject_dfs["customer_dim"], "customer_sk"
    )
    metric_dfs["fact_rows_kept"] = subject_facts.withColumn("count", F.lit(1))
    counts = union_all(
        df.select("customer_id", F.lit(name).alias("tally"), "count")
        for name, df in metric_dfs.items()
    )
    totals = [
        F.sum(F.when(F.col("tally") == name, F.col("count")).otherwise(0)).alias(name)
        for name in metric_dfs
    ]
    return subjects.join(counts.groupBy("customer_id").agg(*totals), "customer_id")


def _find_derived_tables(spark: SparkSession, lake: str) -> dict[Table, str]:
    """Map each existing derived table that contains customer IDs or tokens to its customer key column."""
    derived_tables = {}
    for name, columns in lineage.get_written_columns().items():
        pii_columns = columns & {"customer_id", "cpf_token", "pps_token"}
        if pii_columns and name not in {*RETAINED_TABLES, *_ERASURE_COUNT_COLUMNS}:
            derived_tables[Table(spark, lake, name)] = (
                "customer_id" if "customer_id" in columns else "customer_sk"
            )
    return {table: key for table, key in derived_tables.items() if table.exists()}


def subject_erasure(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Erase the requested customers from all PII tables and return the audit records.

    ``RETAINED_TABLES`` and the transfers are exempt. Erasure destroys the tokens that identify the
    subjects, so the subjects are first saved to ``erasure_orders``. An order with no matching record in
    ``erasure_audit`` is incomplete, and the next run finishes it before processing new requests.
    """
    target = resolve_target_folder(spark, target)
    tables = [
        Table(spark, target, "customer_dim"),
        BatchTable(spark, target, "kyc_profiles"),
        Table(spark, target, "treaty_claims"),
    ]
    table_dfs = {table.name: read_target_or_source(table, source) for table in tables}
    orders = BatchTable(spark, target, "erasure_orders")
    audit = BatchTable(spark, target, "erasure_audit")
    batch_id = audit.next_batch()
    if batch_id not in orders.batches():
        requests = read_table(spark, source, "erasure_requests")
        fact = read_target_or_source(FactTable(spark, target), source)
        orders.append(_build_erasure_plan(requests, table_dfs, fact), batch_id)
    erasure_plan = orders.read_batch(batch_id)
    subjects = erasure_plan.select("customer_id")
    subject_keys = {
        "customer_id": subjects,
        "customer_sk": table_dfs["customer_dim"]
        .join(subjects, "customer_id")
        .select("customer_sk"),
    }

    def erase_subjects(table: Table, key: str = "customer_id") -> None:
        _delete_rows(table, subject_keys[key], source)
        if not table.read().join(subject_keys[key], key, "left_semi").isEmpty():
            raise RuntimeError(f"Erased customers remain in {table.location()}")

    # Erase from derived tables first, while the dimension still has the subjects' surrogate keys.
    run_concurrently(
        spark,
        *[
            partial(erase_subjects, *entry)
            for entry in _find_derived_tables(spark, target).items()
        ],
    )
    run_concurrently(spark, *[partial(erase_subjects, table) for table in tables])
    audit.append(erasure_plan.withColumn("erased_at", F.current_timestamp()), batch_id)
    return audit.read_batch(batch_id).drop("erased_at")


@dataclass(frozen=True)
class RetentionPolicy:
    """Expiry rules as of ``today``, with one period for transfers and tax rates and another for customer data."""

    today: date
    financial_years: int
    personal_years: int

    def transfer_expired(self) -> Column:
        return self._older_than("ingestion_timestamp", self.financial_years)

    def version_expired(self) -> Column:
        return self._older_than("valid_to", self.personal_years)

    def expired_rates(self, rates: DataFrame, retained_facts: DataFrame) -> DataFrame:
        """Return the ``tax_period_sk`` of rates past retention that no retained transfer references."""
        old_rates = rates.filter(
            F.col("effective_date") < self._oldest_kept(self.financial_years)
        )
        return old_rates.select("tax_period_sk").subtract(
            retained_facts.select("tax_period_sk").distinct()
        )

    def _oldest_kept(self, years: int) -> Column:
        return F.add_months(F.lit(self.today), -12 * years)

    def _older_than(self, timestamp_col: str, years: int) -> Column:
        cutoff_day = F.unix_date(self._oldest_kept(years)).cast("bigint")
        return F.col(timestamp_col) < F.timestamp_seconds(cutoff_day * utc.DAY_SECONDS)


def retention_purge(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    today: date | None = None,
    financial_years: int = 7,
    personal_years: int = 2,
) -> DataFrame:
    """Purge expired transfers, customer versions and tax rates, and return row counts by table and year.

    Rows with a null retention date are kept, as are tax rates that a retained transfer references.
    """
    retention = RetentionPolicy(
        today or clock.today(spark), financial_years, personal_years
    )
    target = resolve_target_folder(spark, target)
    fact, customers, rates = tables = [
        FactTable(spark, target),
        Table(spark, target, "customer_dim"),
        Table(spark, target, "taxrate_dim"),
    ]
    retention_dates = {
        fact: utc.day("ingestion_timestamp"),
        customers: utc.day("valid_to"),
        rates: F.col("effective_date"),
    }

    def count_by_year(table: Table, count_col: str) -> DataFrame:
        year = F.year(retention_dates[table]).alias("record_year")
        df = read_target_or_source(table, source)
        return df.groupBy(F.lit(table.name).alias("table_name"), year).agg(
            F.count("*").alias(count_col)
        )

    fact.removals().finish()
    counts_before = checkpoint(
        union_all(count_by_year(table, "rows_before") for table in tables)
    )
    run_concurrently(
        spark,
        lambda: _delete_rows(fact, retention.transfer_expired(), source),
        lambda: _delete_rows(customers, retention.version_expired(), source),
    )
    _delete_rows(
        rates,
        checkpoint(
            retention.expired_rates(read_target_or_source(rates, source), fact.read())
        ),
        source,
    )

    counts_after = union_all(count_by_year(table, "rows_kept") for table in tables)
    rows_kept = coalesce_zero("rows_kept")
    return (
        counts_before.unionByName(counts_after, allowMissingColumns=True)
        .groupBy("table_name", "record_year")
        .agg(
            F.sum(coalesce_zero("rows_before") - rows_kept).alias("rows_purged"),
            F.sum(rows_kept).alias("rows_kept"),
        )
    )


def reserve_permanent_keys(table: Table, source: str) -> None:
    """Prevent a table's surrogate keys from being reused after their rows are deleted."""
    if key := _PERMANENT_KEYS.get(table.name):
        table.reserve_keys(highest_key(read_target_or_source(table, source), key))


def _delete_rows(
    table: Table, condition_or_keys: Column | DataFrame, source: str
) -> None:
    reserve_permanent_keys(table, source)
    table.remove(condition_or_keys, source)
    for path in table.superseded():
        log.warning("%s may still hold removed rows and should be expired", path)
