"""Skew-tolerant window functions that stay parallel when one key holds a large share of the rows.

A standard window sorts each key in a single task, and adaptive query execution cannot split it.
These operators range-partition the rows of a hot key into splits. The window runs per split, using
boundary rows or running totals carried over from the other splits. Results are identical to those
of a standard window, which is used directly when there are no hot keys.

The input is scanned more than once, so materialize it if it is expensive to compute. Rows with
equal sort keys stay in the same split; end the ordering with a unique tie-breaker column.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from remitlake.functions.measures import coalesce_zero
from remitlake.functions.parsing import bind
from remitlake.session import get_shuffle_partitions

# Minimum row count for a key to be worth splitting, regardless of table size.
MIN_HOT_ROWS_SETTING = "spark.remitlake.window.minHotRows"
DEFAULT_MIN_HOT_ROWS = 20_000

# Number of splits for a key right at the hot-key threshold.
SPLITS_PER_PARTITION = 4

# Beyond this cap, splits grow in size rather than number, which bounds the size of all broadcasts.
MAX_SPLITS = 32_768

# Rows are sampled by hash, and every 32nd sample of a key becomes a split boundary. This balances
# the splits and guarantees at least that many rows between two boundaries.
SAMPLES_PER_SPLIT = 32

# Split boundaries are embedded in the plan as a JSON literal, which must keep timestamp precision.
_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


@dataclass(frozen=True)
class HotKeys:
    """Keys with too many rows for one task, and their split boundaries in ascending order."""

    key: Column
    position: Column
    hot: DataFrame
    cuts: Column
    cut_count: int

    def rows_of_hot_keys(self, df: DataFrame) -> DataFrame:
        return df.join(F.broadcast(self.hot), self.key == F.col("_key"), "left_semi")

    def rows_of_other_keys(self, df: DataFrame) -> DataFrame:
        return df.join(F.broadcast(self.hot), self.key == F.col("_key"), "left_anti")

    def cut(self, df: DataFrame) -> DataFrame:
        """Add the split index ``_piece``: the number of boundaries at or before each row.

        The index is found by binary search. Positions sort by key first, so all rows of a key
        without boundaries get the same index.
        """
        steps = F.lit(
            [2**power for power in reversed(range(self.cut_count.bit_length()))]
        )

        def binary_search(position: Column) -> Column:
            def advance(index: Column, step: Column) -> Column:
                boundary_reached = F.try_element_at(self.cuts, index + step) <= position
                return F.when(boundary_reached, index + step).otherwise(index)

            return F.aggregate(steps, F.lit(0), advance)

        return df.withColumn("_piece", bind(self.position, binary_search))


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> HotKeys | None:
    """Find keys that would each exceed an average shuffle partition, or return None if none do."""
    spark = df.sparkSession
    num_partitions = min(
        get_shuffle_partitions(spark), MAX_SPLITS // SPLITS_PER_PARTITION
    )
    row_count = df.count()
    min_hot_rows = int(spark.conf.get(MIN_HOT_ROWS_SETTING, str(DEFAULT_MIN_HOT_ROWS)))
    sample_threshold = SPLITS_PER_PARTITION * SAMPLES_PER_SPLIT
    row_threshold = max(min_hot_rows, sample_threshold, row_count // num_partitions)
    if row_count <= row_threshold:
        return None

    key = F.struct(*keys)
    position = F.struct(*keys, *order_by)
    hash_fraction = F.xxhash64(*keys, *order_by) / 2.0**64 + 0.5
    boundaries_df = (
        df.filter(hash_fraction <= sample_threshold / row_threshold)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_set(position)).alias("marks"))
        .filter(F.size("marks") > sample_threshold)
        .select(F.posexplode("marks").alias("place", "cut"))
        .filter((F.col("place") > 0) & (F.col("place") % SAMPLES_PER_SPLIT == 0))
    )
    boundaries = [
        value
        for (value,) in boundaries_df.select(
            F.to_json("cut", _LOSSLESS_JSON_OPTIONS)
        ).collect()
    ]
    if not boundaries:
        return None
    json_array = F.lit(f"[{','.join(boundaries)}]")
    schema = ArrayType(boundaries_df.schema["cut"].dataType)
    sorted_boundaries = F.sort_array(
        F.from_json(json_array, schema, _LOSSLESS_JSON_OPTIONS)
    )
    hot_keys_df = (
        spark.range(1, numPartitions=1)
        .select(F.inline(sorted_boundaries))
        .select(key.alias("_key"))
    )
    return HotKeys(key, position, hot_keys_df, sorted_boundaries, len(boundaries))


def with_bounded_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    *,
    before: int = 0,
    after: int = 0,
) -> DataFrame:
    """Add window columns that use at most ``before`` preceding and ``after`` following rows."""
    if max(before, after) > SAMPLES_PER_SPLIT:
        raise ValueError(
            f"A row can see at most {SAMPLES_PER_SPLIT} neighbours on each side"
        )
    hot_keys = find_hot_keys(df, keys, order_by)
    if hot_keys is None:
        return df.withColumns(
            dict(build_columns(Window.partitionBy(*keys).orderBy(*order_by)))
        )

    split_window = Window.partitionBy(*keys, "_piece")
    padded_df = hot_keys.cut(df).withColumn("_borrowed", F.lit(False))
    for overlap_rows, split_offset, sort_fn in (
        (before, 1, F.desc),
        (after, -1, F.asc),
    ):
        if overlap_rows:
            overlap_df = (
                hot_keys.cut(hot_keys.rows_of_hot_keys(df))
                .withColumn(
                    "_depth",
                    F.row_number().over(split_window.orderBy(*map(sort_fn, order_by))),
                )
                .filter(F.col("_depth") <= overlap_rows)
                .withColumns(
                    {"_piece": F.col("_piece") + split_offset, "_borrowed": F.lit(True)}
                )
            )
            padded_df = padded_df.unionByName(overlap_df.drop("_depth"))
    return (
        padded_df.withColumns(dict(build_columns(split_window.orderBy(*order_by))))
        .filter(~F.col("_borrowed"))
        .drop("_piece", "_borrowed")
    )


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    sums: Sequence[str] = (),
    maxima: Sequence[str] = (),
) -> DataFrame:
    """Replace columns with their running sum or maximum per key, including the current row.

    With no non-null values, a sum is 0 and a maximum is null.
    """

    def build_running_aggs(window: WindowSpec) -> dict[str, Column]:
        sum_exprs = {name: coalesce_zero(F.sum(name).over(window)) for name in sums}
        return sum_exprs | {name: F.max(name).over(window) for name in maxima}

    hot_keys = find_hot_keys(df, keys, order_by)
    if hot_keys is None:
        return df.withColumns(
            build_running_aggs(Window.partitionBy(*keys).orderBy(*order_by))
        )

    carryover_df = (
        hot_keys.cut(hot_keys.rows_of_hot_keys(df))
        .groupBy(*keys, (F.col("_piece") + 1).alias("_into"))
        .agg(*[F.sum(n).alias(n) for n in sums], *[F.max(n).alias(n) for n in maxima])
        .withColumns(build_running_aggs(Window.partitionBy(*keys).orderBy("_into")))
        .select(
            hot_keys.key.alias("_key"),
            "_into",
            F.struct(*sums, *maxima).alias("_carried"),
        )
    )
    join_condition = (hot_keys.key == F.col("_key")) & (
        F.col("_piece") == F.col("_into")
    )
    return (
        hot_keys.cut(df)
        .withColumns(
            build_running_aggs(Window.partitionBy(*keys, "_piece").orderBy(*order_by))
        )
        .join(F.broadcast(carryover_df), join_condition, "left")
        .withColumns(
            {name: F.col(name) + coalesce_zero(f"_carried.{name}") for name in sums}
        )
        .withColumns({name: F.greatest(name, f"_carried.{name}") for name in maxima})
        .select(df.columns)
    )


def with_totals_as_of(
    df: DataFrame,
    events_df: DataFrame,
    key: str,
    *,
    row_time: Column,
    event_time: Column,
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add point-in-time aggregates over events with the same key and ``event_time <= row_time``.

    Rows and events are unioned and sorted instead of joined, so the cost is linear however many of
    each a key has. Include a unique column in both inputs so that many rows sharing a timestamp
    can still be split.
    """
    sums, maxima = sums or {}, maxima or {}
    query_rows_df = df.withColumns(
        {"_time": row_time, "_asks": F.lit(True), "_tie": F.xxhash64(*df.columns)}
    )
    event_rows_df = events_df.select(
        key,
        event_time.alias("_time"),
        F.lit(False).alias("_asks"),
        F.xxhash64(*events_df.columns).alias("_tie"),
        *[value.alias(name) for name, value in {**sums, **maxima}.items()],
    )
    running_totals_df = with_running_totals(
        query_rows_df.unionByName(event_rows_df, allowMissingColumns=True),
        [key],
        ["_time", "_asks", "_tie"],
        sums=list(sums),
        maxima=list(maxima),
    )
    return running_totals_df.filter("_asks").drop("_time", "_asks", "_tie")
