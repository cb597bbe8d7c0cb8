"""Join and union helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from remitlake.session import stage_as_parquet


def skew_lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, which may be skewed, to a ``lookup_df`` that was aggregated on the join keys.

    AQE splits a skewed partition only when both sides come directly from a shuffle. An aggregate on
    the join keys would reuse its partitioning and leave the hot key in one task, so it is rebalanced
    first. Spark decides whether to broadcast it based on its runtime size.
    """
    return df.join(lookup_df.hint("rebalance"), list(keys), how)


def allow_skew_split(joined_df: DataFrame) -> DataFrame:
    """Rebalance the result of a skewed join before aggregating on columns that include the join keys.

    Otherwise Spark would run the aggregate in the join's stage and not split the skewed partition.
    """
    return joined_df.hint("rebalance")


def filter_new_records(
    history_df: DataFrame, incoming_df: DataFrame, key: str
) -> DataFrame:
    """Return the rows of ``incoming_df`` whose key is not in the much larger ``history_df``.

    A plain anti join would shuffle the entire history. Semi-joining it to the incoming keys first
    needs only a scan, provided Spark finds those keys small enough to broadcast.
    """
    existing_keys = stage_as_parquet(
        history_df.select(key).join(incoming_df, key, "left_semi")
    )
    return skew_lookup_join(incoming_df, existing_keys.distinct(), [key], "left_anti")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all ``dfs``, matching columns by name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)
