"""Surrogate key generation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from remitlake.functions.measures import coalesce_zero

# Fixed so that keys do not depend on cluster size or input partitioning.
_BUCKETS = 16_384


def highest_key(df: DataFrame, key_col: str) -> int:
    """Return the maximum key in ``key_col``, or 0 if there are no positive keys."""
    return max(df.agg(F.max(key_col)).first()[0] or 0, 0)


def with_surrogate_keys(
    df: DataFrame, key_col: str, natural_key: Sequence[str], after: int
) -> DataFrame:
    """Assign consecutive surrogate keys starting at ``after + 1``. Rows must be unique on ``natural_key``.

    Rows are numbered within hash buckets and offset by the total size of the preceding buckets.
    The result depends only on the set of natural keys, so a retried task assigns the same keys.
    """
    bucketed_df = df.withColumn(
        "_bucket", F.pmod(F.xxhash64(*natural_key), F.lit(_BUCKETS))
    )
    preceding_buckets = Window.orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        bucketed_df.groupBy("_bucket")
        .count()
        .select(
            "_bucket",
            coalesce_zero(F.sum("count").over(preceding_buckets)).alias("_offset"),
        )
    )
    row_num = F.row_number().over(Window.partitionBy("_bucket").orderBy(*natural_key))
    return (
        bucketed_df.join(F.broadcast(offsets), "_bucket")
        .withColumn(key_col, F.col("_offset") + row_num + after)
        .drop("_bucket", "_offset")
    )
