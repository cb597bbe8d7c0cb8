"""Range join of timestamps to overlapping intervals, without a per-key cross join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitlake.operators.joins import skew_lookup_join, allow_skew_split
from remitlake.session import stage_as_parquet

# Microseconds since the epoch fit in 58 bits for every four-digit year.
_TOP_LEVEL = 58


def max_over_covering_intervals(
    points: DataFrame, intervals: DataFrame, key: str
) -> DataFrame:
    """Return, for each point ``(key, at)``, the maximum ``value`` of the intervals that contain it.

    Intervals are ``(key, start, end, value)`` with an inclusive start and an exclusive end; a null
    end is unbounded. ``value`` is null for a point that no interval contains.

    Each interval is decomposed into aligned power-of-two blocks (dyadic intervals), at most two per
    length, and a point falls in exactly one block of each length. The range join thus becomes an
    equi-join on the block, after the intervals are aggregated to one value per block.
    """
    level = F.explode(F.sequence(F.lit(0), F.lit(_TOP_LEVEL))).alias("level")
    bounds = allow_skew_split(
        skew_lookup_join(intervals, points.select(key).distinct(), [key], "left_semi")
    ).select(
        key,
        "value",
        F.unix_micros("start").alias("start"),
        F.coalesce(F.unix_micros("end"), F.lit(2**_TOP_LEVEL)).alias("end"),
        level,
    )
    start_block = -F.expr("shiftright(-start, level)")
    end_block = F.expr("shiftright(`end`, level)")
    # Only the first and last blocks can lack a sibling; all others are covered by a higher-level block.
    unpaired_blocks = F.array(
        F.when(start_block.bitwiseAND(1) == 1, start_block),
        F.when(end_block.bitwiseAND(1) == 1, end_block - 1),
    )
    blocks = stage_as_parquet(
        bounds.filter(start_block < end_block)
        .select(key, "level", F.explode(unpaired_blocks).alias("block"), "value")
        .filter(F.col("block").isNotNull())
        .groupBy(key, "level", "block")
        .agg(F.max("value").alias("value"))
    )
    levels_by_key = blocks.groupBy(key).agg(F.collect_set("level").alias("levels"))
    return (
        skew_lookup_join(points.select(key, "at"), levels_by_key, [key], "left")
        .select(key, "at", F.explode_outer("levels").alias("level"))
        .withColumn("block", F.expr("shiftright(unix_micros(at), level)"))
        .join(blocks, [key, "level", "block"], "left")
        .groupBy(key, "at")
        .agg(F.max("value").alias("value"))
    )
