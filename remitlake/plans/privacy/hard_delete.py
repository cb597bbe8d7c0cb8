"""Hard-delete erased and expired rows by rewriting the lake, and audit the result.

In-place erasure and purging leave superseded files behind. This job writes a separate lake that never
receives the removed rows, so that readers can migrate to it and the old lake can be decommissioned.
"""

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitlake import clock
from remitlake.functions.measures import is_true
from remitlake.operators.joins import union_all
from remitlake.plans.privacy.lifecycle import (
    RetentionPolicy,
    resolve_erasure_subjects,
    reserve_permanent_keys,
)
from remitlake.session import run_concurrently, stage_as_parquet
from remitlake.sources.fact_table import FactTable
from remitlake.sources.tables import (
    BatchTable,
    Table,
    read_target_or_source,
    read_table,
    resolve_target_folder,
)
from remitlake.sources.versions import literal_path

_ERASED = "erased"
_EXPIRED = "expired"
_KEPT = "kept"
_COUNTS = ["rows_before", "rows_erased", "rows_expired", "rows_live", "rows_in_storage"]


def find_subject_messages(messages: DataFrame, subjects: DataFrame) -> DataFrame:
    """Return the ``message_id`` of each payload containing a subject's exact ``customer_id`` in double quotes.

    Matching is byte-wise, so it also covers payloads that are malformed JSON or invalid UTF-8.
    """
    # Latin-1 maps every byte to one character, so decoding is lossless.
    parts = F.split(F.decode("payload", "ISO-8859-1"), '"')
    quoted = F.array_distinct(
        F.slice(parts, 2, F.greatest(F.size(parts) - 2, F.lit(0)))
    )
    subject_ids = subjects.select(
        F.decode(F.col("customer_id").cast("binary"), "ISO-8859-1").alias("quoted")
    )
    candidates = messages.select("message_id", F.explode(quoted).alias("quoted"))
    return (
        candidates.join(subject_ids, "quoted", "left_semi")
        .select("message_id")
        .distinct()
    )


class _DeletionClassifier:
    """Classifies the rows of the six purged tables as erased, expired or kept."""

    def __init__(
        self,
        table_dfs: Mapping[str, DataFrame],
        subjects: DataFrame,
        retention: RetentionPolicy,
    ):
        self._expired = {
            "transaction_fact": retention.transfer_expired(),
            "customer_dim": retention.version_expired(),
        }
        retained_facts = table_dfs["transaction_fact"].filter(
            ~is_true(retention.transfer_expired())
        )
        self._listed = {
            **dict.fromkeys(
                ("customer_dim", "kyc_profiles", "treaty_claims"), (subjects, _ERASED)
            ),
            "kyc_messages": (
                stage_as_parquet(
                    find_subject_messages(table_dfs["kyc_messages"], subjects)
                ),
                _ERASED,
            ),
            "taxrate_dim": (
                stage_as_parquet(
                    retention.expired_rates(table_dfs["taxrate_dim"], retained_facts)
                ),
                _EXPIRED,
            ),
        }

    def of(self, table: Table, df: DataFrame) -> DataFrame:
        """Add each row's deletion status as a ``fate`` column. Erasure takes precedence over expiry."""
        expiry_status = F.when(
            self._expired.get(table.name, F.lit(False)), _EXPIRED
        ).otherwise(_KEPT)
        if table.name not in self._listed:
            return df.withColumn("fate", expiry_status)
        keys, matched_status = self._listed[table.name]
        joined = df.join(
            keys.withColumn("fate", F.lit(matched_status)), keys.columns, "left"
        )
        return joined.select(
            *df.columns, F.coalesce("fate", expiry_status).alias("fate")
        )


def _load_erasure_subjects(
    spark: SparkSession, source: str, table_dfs: Mapping[str, DataFrame]
) -> DataFrame:
    # After an interrupted run, only the source still has the tokens of partially erased subjects.
    versions, profiles = (
        read_table(spark, source, name).unionByName(table_dfs[name])
        for name in ("customer_dim", "kyc_profiles")
    )
    requests = read_table(spark, source, "erasure_requests")
    return stage_as_parquet(
        resolve_erasure_subjects(requests, versions, profiles).select("customer_id")
    )


def _purge_table(table: Table, source: str, fates: _DeletionClassifier) -> DataFrame:
    """Write a table's retained rows and return audit counts covering all of its files."""
    classified = fates.of(table, read_target_or_source(table, source))
    is_kept = F.col("fate") == _KEPT
    counts = dict(classified.groupBy("fate").count().collect())
    if not table.exists() or counts.keys() - {_KEPT}:
        reserve_permanent_keys(table, source)
        table.take_over(classified.filter(is_kept).drop("fate"))

    stored = table.read().withColumn("live", F.lit(True))
    orphan_files = table.stray_files()
    if orphan_files:
        # A killed writer leaves its last file corrupt. Its rows cannot be counted, but the file is still listed.
        reader = table.spark.read.schema(table.schema).option(
            "ignoreCorruptFiles", True
        )
        stored = stored.unionByName(
            reader.parquet(*map(literal_path, orphan_files)), allowMissingColumns=True
        )
    return fates.of(table, stored).select(
        F.lit(table.name).alias("table_name"),
        F.lit(sum(counts.values())).cast("bigint").alias("rows_before"),
        *[
            F.lit(counts.get(status, 0)).cast("bigint").alias(f"rows_{status}")
            for status in (_ERASED, _EXPIRED)
        ],
        F.count("live").alias("rows_live"),
        F.count("*").alias("rows_in_storage"),
        F.count_if(~is_kept).alias("rows_overdue"),
        F.lit(orphan_files).cast("array<string>").alias("files_to_expire"),
    )


def lake_hard_delete(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    today: date | None = None,
    financial_years: int = 7,
    personal_years: int = 2,
) -> DataFrame:
    """Maintain a lake without erased or expired rows, including raw KYC messages, and return audit counts.

    Applies the rules of ``subject_erasure`` and ``retention_purge``. A rerun completes an interrupted run and
    does not rewrite tables that are already purged. Each run appends its counts to ``hard_delete_audit``.

    Files from earlier runs are never deleted. If a later run supersedes files or a killed run orphans them,
    ``rows_in_storage`` exceeds ``rows_live``; the audit then lists them as ``files_to_expire`` and counts
    the erased and expired rows in them as ``rows_overdue``.
    """
    lake = resolve_target_folder(spark, target)
    tables = [
        FactTable(spark, lake),
        BatchTable(spark, lake, "kyc_profiles"),
        Table(spark, lake, "customer_dim"),
        Table(spark, lake, "taxrate_dim"),
        Table(spark, lake, "treaty_claims"),
        Table(spark, lake, "kyc_messages"),
    ]
    audit = BatchTable(spark, lake, "hard_delete_audit")
    if audit.folders.absolute(lake) == Table(
        spark, source, audit.name
    ).folders.absolute(source):
        raise ValueError(
            "The target must be another lake than the source, whose files keep all rows"
        )

    table_dfs = {table.name: read_target_or_source(table, source) for table in tables}
    retention = RetentionPolicy(
        today or clock.today(spark), financial_years, personal_years
    )
    classifier = _DeletionClassifier(
        table_dfs, _load_erasure_subjects(spark, source, table_dfs), retention
    )
    reports = run_concurrently(
        spark, *[partial(_purge_table, table, source, classifier) for table in tables]
    )
    batch_id = audit.next_batch()
    audit.append(
        union_all(reports).withColumn("checked_at", F.current_timestamp()), batch_id
    )
    return audit.read_batch(batch_id).select("table_name", *_COUNTS)
