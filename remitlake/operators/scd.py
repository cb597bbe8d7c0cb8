"""Slowly changing dimensions: in-place updates (SCD type 1) and versioned history (SCD type 2).

A version is valid from ``valid_from``, inclusive, to ``valid_to``, exclusive, and is open while
``valid_to`` is null. Where versions overlap, the one with the latest ``valid_from`` is effective,
with ties broken by the highest surrogate key.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitlake.functions.measures import is_true
from remitlake.operators.intervals import max_over_covering_intervals
from remitlake.operators.joins import skew_lookup_join
from remitlake.operators.keys import highest_key, with_surrogate_keys
from remitlake.operators.ordered import with_bounded_window, with_totals_as_of
from remitlake.operators.pick import last_per_key
from remitlake.session import stage_as_parquet

# Maximum number of versions per key to collect into an array.
MAX_LISTED_VERSIONS = 64


def upsert_scd1(
    dim_df: DataFrame,
    updates_df: DataFrame,
    natural_key: Sequence[str],
    surrogate_key: str,
    after_key: int = 0,
) -> DataFrame:
    """Apply an SCD type 1 upsert and add an ``action`` column. Expects one update per natural key.

    A row is ``UPDATED`` if a value changed, ``INSERTED`` with a surrogate key above ``after_key`` if
    its natural key is new, and ``KEPT`` otherwise.
    """
    natural_key = list(natural_key)
    value_cols = [name for name in updates_df.columns if name not in natural_key]
    joined_df = dim_df.join(
        updates_df.select(*natural_key, F.struct(*value_cols).alias("_new")),
        natural_key,
        "left",
    )
    has_changed = F.col("_new") != F.struct(*value_cols)
    existing_df = joined_df.withColumns(
        {
            name: F.when(has_changed, F.col("_new")[name]).otherwise(F.col(name))
            for name in value_cols
        }
        | {"action": F.when(has_changed, "UPDATED").otherwise("KEPT")}
    ).drop("_new")
    inserted_df = with_surrogate_keys(
        updates_df.join(dim_df, natural_key, "left_anti"),
        surrogate_key,
        natural_key,
        after=max(highest_key(dim_df, surrogate_key), after_key),
    )
    return existing_df.unionByName(inserted_df.withColumn("action", F.lit("INSERTED")))


@dataclass(frozen=True)
class Scd2Dimension:
    """An SCD type 2 dimension: its rows and its natural and surrogate key column names."""

    rows: DataFrame
    key: str
    surrogate_key: str

    @property
    def order(self) -> list[str]:
        """The columns that order a key's versions from oldest to newest."""
        return ["valid_from", self.surrogate_key]

    def open(self) -> DataFrame:
        """Return all open versions. An inconsistent dimension may have several for a key, or none."""
        return self.rows.filter(F.col("valid_to").isNull())

    def current(self) -> DataFrame:
        """Return the latest open version for each key."""
        return last_per_key(self.open(), [self.key], self.order)

    def timeline(self, attributes: Sequence[str]) -> DataFrame:
        """Return each version start or end time (``at``) with the ``version`` effective at that time.

        ``version`` is a struct with the surrogate key and ``attributes``, or null during a gap.
        """
        intervals_df = self.rows.filter(
            F.col("valid_to").isNull() | (F.col("valid_from") < F.col("valid_to"))
        ).select(
            self.key,
            F.col("valid_from").alias("start"),
            F.col("valid_to").alias("end"),
            F.struct(*self.order, *attributes).alias("value"),
        )
        boundaries_df = stage_as_parquet(
            intervals_df.select("*", F.explode(F.array("start", "end")).alias("at"))
            .filter(F.col("at").isNotNull())
            .groupBy(self.key, "at")
            .agg(
                F.max(F.when(F.col("at") == F.col("start"), F.col("value"))).alias(
                    "value"
                )
            )
        )
        # A new version takes effect immediately. An older, overlapping version can only become
        # effective again when a version ends without a successor.
        starts_df = boundaries_df.filter(F.col("value").isNotNull())
        unmatched_ends_df = boundaries_df.filter(F.col("value").isNull()).drop("value")
        resumed_df = max_over_covering_intervals(
            unmatched_ends_df, intervals_df, self.key
        )
        return starts_df.unionByName(resumed_df).withColumnRenamed("value", "version")

    def as_of(
        self, df: DataFrame, time_col: str, attributes: Sequence[str]
    ) -> DataFrame:
        """Add the surrogate key and ``attributes`` of the version effective at each row's ``time_col``.

        The added columns are null if no version matches. Keys with few versions use an array
        lookup; the rest use an as-of join against the key's timeline.
        """
        hot_keys_df = (
            self.rows.groupBy(self.key)
            .count()
            .filter(F.col("count") > MAX_LISTED_VERSIONS)
        )
        if hot_keys_df.isEmpty():
            matched_df = self._from_list(df, time_col, attributes)
        else:
            df, hot_keys_df = stage_as_parquet(df), stage_as_parquet(hot_keys_df)
            regular_dim, hot_dim = (
                replace(self, rows=self.rows.join(hot_keys_df, self.key, how))
                for how in ("left_anti", "left_semi")
            )
            regular_df = regular_dim._from_list(
                df.join(hot_keys_df, self.key, "left_anti"), time_col, attributes
            )
            matched_df = regular_df.unionByName(
                hot_dim._from_timeline(
                    df.join(hot_keys_df, self.key, "left_semi"), time_col, attributes
                )
            )
        version_cols = [
            f"_version.{name}" for name in (self.surrogate_key, *attributes)
        ]
        return matched_df.select(*df.columns, *version_cols)

    def _from_list(
        self, df: DataFrame, time_col: str, attributes: Sequence[str]
    ) -> DataFrame:
        entry = F.struct(
            F.struct(*self.order, *attributes).alias("version"), "valid_to"
        )
        version_lists_df = self.rows.groupBy(self.key).agg(
            F.collect_list(entry).alias("_versions")
        )

        def is_valid_at_time(entry: Column) -> Column:
            has_started = entry["version"]["valid_from"] <= F.col(time_col)
            return has_started & ~is_true(entry["valid_to"] <= F.col(time_col))

        effective_version = F.array_max(F.filter("_versions", is_valid_at_time))[
            "version"
        ].alias("_version")
        return skew_lookup_join(df, version_lists_df, [self.key], "left").select(
            *df.columns, effective_version
        )

    def _from_timeline(
        self, df: DataFrame, time_col: str, attributes: Sequence[str]
    ) -> DataFrame:
        return with_totals_as_of(
            stage_as_parquet(df),
            stage_as_parquet(self.timeline(attributes)),
            self.key,
            row_time=F.col(time_col),
            event_time=F.col("at"),
            maxima={"_latest": F.struct("at", "version")},
        ).select(*df.columns, F.col("_latest.version").alias("_version"))

    def new_versions(
        self, changes_df: DataFrame, tracked_cols: Sequence[str], after_key: int
    ) -> DataFrame:
        """Build new versions from change records containing the key, ``valid_from`` and ``tracked_cols``.

        A change is applied only if it is later than all recorded history for its key and differs
        from the previous state. Timestamp ties are broken by the greatest ``tracked_cols`` values.
        """
        state = F.struct(*tracked_cols)
        recorded_state_df = self.rows.groupBy(self.key).agg(
            F.max(F.greatest("valid_from", "valid_to")).alias("_recorded_until"),
            F.max_by(
                state, F.when(F.col("valid_to").isNull(), F.struct(*self.order))
            ).alias("_open"),
        )
        deduplicated_df = changes_df.groupBy(self.key, "valid_from").agg(
            F.max(state).alias("_state")
        )
        new_changes_df = skew_lookup_join(
            deduplicated_df, recorded_state_df, [self.key], "left"
        ).filter(
            F.col("_recorded_until").isNull()
            | (F.col("valid_from") > F.col("_recorded_until"))
        )
        state_changes_df = with_bounded_window(
            stage_as_parquet(new_changes_df),
            [self.key],
            ["valid_from"],
            lambda window: {
                "_before": F.coalesce(F.lag("_state").over(window), "_open")
            },
            before=1,
        ).filter(~F.col("_state").eqNullSafe(F.col("_before")))
        versions_df = with_bounded_window(
            stage_as_parquet(
                state_changes_df.select(self.key, "valid_from", "_state.*")
            ),
            [self.key],
            ["valid_from"],
            lambda window: {"valid_to": F.lead("valid_from").over(window)},
            after=1,
        )
        return stage_as_parquet(
            with_surrogate_keys(
                versions_df, self.surrogate_key, [self.key, "valid_from"], after_key
            )
        )

    def extended_by(self, versions_df: DataFrame) -> DataFrame:
        """Append ``versions_df``, closing each key's open versions at its earliest new ``valid_from``."""
        close_times_df = versions_df.groupBy(self.key).agg(
            F.min("valid_from").alias("_succeeded_at")
        )
        existing_df = (
            skew_lookup_join(self.rows, close_times_df, [self.key], "left")
            .withColumn("valid_to", F.coalesce("valid_to", "_succeeded_at"))
            .select(self.rows.columns)
        )
        return existing_df.unionByName(versions_df, allowMissingColumns=True)
