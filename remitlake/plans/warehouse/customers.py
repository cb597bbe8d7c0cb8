"""Customer tables built from the KYC submissions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitlake.operators.joins import skew_lookup_join
from remitlake.operators.keys import highest_key, with_surrogate_keys
from remitlake.schemas import BIGINT, BOOLEAN, STRING, build_struct
from remitlake.session import stage_as_parquet
from remitlake.sources import kyc, star
from remitlake.sources.tables import (
    BatchTable,
    Table,
    read_target_or_source,
    read_table,
    resolve_target_folder,
)

# A change in any of these columns creates a new SCD2 version of the customer.
TRACKED_COLUMNS = ("residency_cd", "cpf_token", "pps_token")

# Keys for customers not yet in the dimension start here, far above any version's surrogate key.
FIRST_FREE_CUSTOMER_KEY = 10**15

_KEY_MAP_SCHEMA = build_struct(
    customer_id=STRING, customer_key=BIGINT, existing_key=BIGINT, is_new=BOOLEAN
)


def _read_kyc_submissions(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "kyc_profiles").withColumns(
        {
            "residency_cd": kyc.declared_residency(),
            "cpf_token": kyc.identifier_token("CPF"),
            "pps_token": kyc.identifier_token("PPS"),
        }
    )


def customer_dim_scd2_merge(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Merge KYC submissions into ``customer_dim``, closing changed versions and inserting new ones.

    Only submissions newer than all of a customer's recorded history are applied, so history is never
    rewritten and the merge is idempotent.
    """
    table = Table(spark, resolve_target_folder(spark, target), "customer_dim")
    customers = star.as_customer_scd2(read_target_or_source(table, source))
    changes = (
        _read_kyc_submissions(spark, source)
        .dropna(subset="residency_cd")
        .select(
            "customer_id",
            F.col("ingestion_timestamp").alias("valid_from"),
            *TRACKED_COLUMNS,
        )
    )
    # Facts still reference erased and purged versions, so their surrogate keys must never be reused.
    max_key = max(
        highest_key(customers.rows, "customer_sk"), table.highest_reserved_key()
    )
    new_versions = customers.new_versions(changes, TRACKED_COLUMNS, max_key)
    current_residencies = new_versions.filter(F.col("valid_to").isNull()).select(
        "customer_id", F.col("residency_cd").alias("new_residency_cd")
    )
    table.replace(
        skew_lookup_join(
            customers.extended_by(new_versions),
            current_residencies,
            ["customer_id"],
            "left",
        )
        .withColumn(
            "current_residency_cd",
            F.coalesce("new_residency_cd", "current_residency_cd"),
        )
        .select(table.schema.names)
    )
    return table.read()


def customer_key_assign(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Assign each customer an immutable integer key in ``customer_keys``.

    Customers in the dimension get their lowest surrogate key if it is available; all others get a new key.
    Deleted customers are dropped from the mapping, but ``issued_customer_keys`` retains their keys,
    without customer IDs, to prevent reuse.
    """
    target = resolve_target_folder(spark, target)
    table = Table(spark, target, "customer_keys", _KEY_MAP_SCHEMA)
    issued_keys_table = BatchTable(
        spark, target, "issued_customer_keys", build_struct(customer_key=BIGINT)
    )
    existing_mapping = table.read_or_empty().select("customer_id", "customer_key")
    reserved_keys = (
        issued_keys_table.read()
        .union(existing_mapping.select("customer_key"))
        .toDF("existing_key")
        .distinct()
    )
    versions = star.read_customers(spark, source).rows.select(
        "customer_id", "customer_sk"
    )
    source_customers = (
        read_table(spark, source, "kyc_profiles")
        .select("customer_id")
        .unionByName(versions, allowMissingColumns=True)
        .groupBy("customer_id")
        .agg(
            F.min("customer_sk").alias("existing_key"),
            F.max("customer_sk").alias("highest"),
        )
        .join(existing_mapping, "customer_id", "left")
    )
    available_key = F.when(F.isnull("taken"), F.col("existing_key"))
    customers = stage_as_parquet(
        skew_lookup_join(
            source_customers,
            reserved_keys.withColumn("taken", F.lit(True)),
            ["existing_key"],
            "left",
        ).withColumns(
            {
                "customer_key": F.coalesce("customer_key", available_key),
                "is_new": F.isnull("existing_key"),
            }
        )
    )
    used_keys = customers.select("highest").union(reserved_keys)
    key_offset = max(highest_key(used_keys, "highest"), FIRST_FREE_CUSTOMER_KEY - 1)
    needs_key = F.col("customer_key").isNull()
    new_assignments = with_surrogate_keys(
        customers.filter(needs_key), "customer_key", ["customer_id"], key_offset
    )
    table.replace(
        customers.filter(~needs_key)
        .unionByName(new_assignments)
        .select(_KEY_MAP_SCHEMA.names)
    )
    assigned_keys = (
        table.read()
        .select("customer_key")
        .union(existing_mapping.select("customer_key"))
    )
    issued_keys_table.append(
        assigned_keys.subtract(issued_keys_table.read()), issued_keys_table.next_batch()
    )
    return table.read()


def kyc_current_profiles(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert KYC submissions into ``current_profiles``, keeping the latest profile per customer.

    Existing and incoming rows are compared under the same total ordering, so the upsert is idempotent
    and independent of batching and arrival order. An older submission never overwrites a newer one.
    """
    table = Table(spark, resolve_target_folder(spark, target), "current_profiles")
    profile_columns = ["kyc_status", "verification_level", "residency_cd", "cpf_token"]
    ingestion_time = F.col("ingestion_timestamp")
    profiles = _read_kyc_submissions(spark, source).select(
        "customer_id",
        *profile_columns,
        ingestion_time.alias("first_seen"),
        ingestion_time.alias("last_seen"),
    )
    if table.exists():
        profiles = profiles.unionByName(table.read())
    latest_profile = F.max(F.struct("last_seen", *profile_columns))
    table.replace(
        profiles.groupBy("customer_id").agg(
            *[latest_profile[name].alias(name) for name in profile_columns],
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )
    return table.read()
