"""Synthetic transfers for test environments that preserve the real data's distributions."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitlake import policy
from remitlake.operators.keys import with_surrogate_keys
from remitlake.schemas import MONEY
from remitlake.session import run_concurrently, stage_as_parquet
from remitlake.sources import star
from remitlake.sources.tables import Table, resolve_target_folder

# Columns within a group keep their joint distribution. Each group is permuted independently.
COLUMN_GROUPS = (
    ("ingestion_timestamp",),
    ("amount_eur", "fraud_score"),
    ("transaction_type", "channel"),
    ("origin_country", "destination_country"),
)
_QUASI_IDENTIFIERS = ["ingestion_timestamp", "amount_eur"]

# A timestamp is hot if it has more than 1/N of all rows, which bounds the number of hot timestamps by N.
_MAX_HOT_TIMESTAMPS = 200


def _shuffle_column_group(
    fact: DataFrame, columns: tuple[str, ...], seed: int
) -> DataFrame:
    sort_key = F.xxhash64(F.lit(f"{seed} {columns[0]}"), "transaction_sk")
    hashed = fact.select("transaction_sk", *columns, sort_key.alias("draw"))
    numbered = with_surrogate_keys(
        hashed, "synthetic_id", ["draw", "transaction_sk"], after=0
    )
    return numbered.select("synthetic_id", *columns)


def synthetic_test_transfers(
    spark: SparkSession, source: str, target: str | None = None, *, seed: int = 42
) -> DataFrame:
    """Generate ``synthetic_transfers`` with the same row count as the fact table.

    Each row takes its timestamp, amount, type and corridor from four independently sampled real rows, without
    source keys or free text. A row matching exactly one real transfer on timestamp and amount is shifted by
    microseconds. On hot timestamps, a one-cent change is tried first to preserve the timestamp's frequency.
    """
    fact = star.read_facts(spark, source)
    timestamp, amount = map(F.col, _QUASI_IDENTIFIERS)
    groups = [_shuffle_column_group(fact, columns, seed) for columns in COLUMN_GROUPS]
    shuffled = reduce(lambda left, right: left.join(right, "synthetic_id"), groups)
    pair_counts = fact.groupBy(_QUASI_IDENTIFIERS).count()
    timestamp_counts = fact.groupBy(F.unix_micros(timestamp)).count().dropna()
    df, unique_pairs, hot_timestamps = run_concurrently(
        spark,
        lambda: stage_as_parquet(shuffled),
        lambda: stage_as_parquet(pair_counts.filter(F.col("count") == 1)),
        lambda: timestamp_counts.filter(
            F.col("count") > fact.count() / _MAX_HOT_TIMESTAMPS
        ).collect(),
    )

    def has_identifiable_rows(synthetic_df: DataFrame) -> bool:
        return not synthetic_df.join(
            unique_pairs, _QUASI_IDENTIFIERS, "left_semi"
        ).isEmpty()

    perturb_amount = F.unix_micros(timestamp).isin(
        [micros for micros, _ in hot_timestamps]
    )
    offset_micros = 1
    shifted_amount = (
        F.when(amount > 0, amount - policy.CENT)
        .otherwise(amount + policy.CENT)
        .cast(MONEY)
    )
    while has_identifiable_rows(df):
        is_match = F.isnotnull("count")
        shifted_timestamp = F.timestamp_micros(F.unix_micros(timestamp) + offset_micros)
        updates = {
            "ingestion_timestamp": F.when(
                is_match & ~perturb_amount, shifted_timestamp
            ).otherwise(timestamp),
            "amount_eur": F.when(is_match & perturb_amount, shifted_amount).otherwise(
                amount
            ),
        }
        df = stage_as_parquet(
            df.join(unique_pairs, _QUASI_IDENTIFIERS, "left")
            .withColumns(updates)
            .select(df.columns)
        )
        perturb_amount = F.lit(False)
        offset_micros = 2 * offset_micros

    table = Table(spark, resolve_target_folder(spark, target), "synthetic_transfers")
    table.replace(df)
    if has_identifiable_rows(table.read()):
        raise RuntimeError(f"A real transfer can be singled out in {table.location()}")
    return table.read()
