"""A materialized daily rollup for dashboards, refreshed incrementally for the affected days."""

from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitlake import clock
from remitlake.functions import utc
from remitlake.functions.measures import is_true, money_sum
from remitlake.functions.risk import is_alert
from remitlake.sources import star
from remitlake.sources.tables import Table, resolve_target_folder


def daily_rollup(fact: DataFrame) -> DataFrame:
    """Aggregate transfers, customers, alerts, volume and mean latency by day and corridor."""
    transaction_date = utc.day("ingestion_timestamp").alias("transaction_date")
    return fact.groupBy(transaction_date, "origin_country", "destination_country").agg(
        F.count("*").alias("transactions"),
        F.count_distinct("customer_sk").alias("unique_customers"),
        F.count_if(is_alert()).alias("alerts"),
        money_sum("amount_eur").alias("volume_eur"),
        F.avg("processing_latency_ms").alias("avg_latency_ms"),
    )


@dataclass(frozen=True)
class DailySummary:
    """A ``table`` of facts aggregated per ``transaction_date`` by ``summarize``.

    Affected days are fully recomputed: distinct counts are not additive, and recomputing is idempotent.
    Each version stores a watermark, the latest load date (from ``last_updated_timestamp``) it has processed.
    A refresh resumes from the watermark, however old. Future-dated rows never advance it beyond today.
    """

    table: Table
    summarize: Callable[[DataFrame], DataFrame]

    def build(self, fact: DataFrame, today: date) -> None:
        latest_load_date = fact.agg(utc.day(F.max("last_updated_timestamp"))).first()[0]
        self.table.replace(
            self.summarize(fact),
            loaded_through=str(min(latest_load_date or today, today)),
        )

    def refresh(self, fact: DataFrame, today: date) -> None:
        """Recompute the days affected by new rows, publishing one version per load date."""
        watermark = date.fromisoformat(
            self.table.notes().get("loaded_through", "1970-01-01")
        )
        capped_load_date = F.least(utc.day("last_updated_timestamp"), F.lit(today))
        affected_dates = (
            fact.filter(utc.in_date_range("last_updated_timestamp", watermark))
            .select(capped_load_date, utc.day("ingestion_timestamp"))
            .distinct()
            .collect()
        )
        for load_date in sorted({loaded_on for loaded_on, _ in affected_dates}):
            self._refresh_days(
                fact,
                {day for loaded_on, day in affected_dates if loaded_on == load_date},
                load_date,
            )

    def _refresh_days(
        self, fact: DataFrame, days: Collection[date | None], load_date: date
    ) -> None:
        """Recompute the given days and leave all others unchanged."""
        matches_days = F.unix_date("transaction_date").isin(
            [utc.epoch_day(day) for day in days if day]
        )
        is_stale = F.when(F.isnull("transaction_date"), None in days).otherwise(
            matches_days
        )
        recomputed_df = self.summarize(
            fact.filter(utc.on_days("ingestion_timestamp", days))
        )
        self.table.replace(
            self.table.read().filter(~is_stale).unionByName(recomputed_df),
            loaded_through=str(load_date),
        )


def daily_rollup_refresh(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    today: date | None = None,
    replay_days: int = 2,
) -> DataFrame:
    """Update ``daily_rollup`` with the rows written since its last refresh.

    A missing rollup is first built from the rows written more than ``replay_days`` before today. Each
    day's load is then applied and published separately, with no age limit on late-arriving rows.
    """
    today = today or clock.today(spark)
    fact = star.read_facts(spark, source)
    rollup = DailySummary(
        Table(spark, resolve_target_folder(spark, target), "daily_rollup"), daily_rollup
    )
    if not rollup.table.exists():
        cutoff_date = today - timedelta(days=replay_days)
        rollup.build(
            fact.filter(
                ~is_true(utc.in_date_range("last_updated_timestamp", cutoff_date))
            ),
            cutoff_date,
        )
    rollup.refresh(fact, today)
    return rollup.table.read()
