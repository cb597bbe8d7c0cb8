"""Maintain the tax-rate dimension from regulatory bulletins."""

from pyspark.sql import DataFrame, SparkSession

from remitlake.operators.scd import upsert_scd1
from remitlake.session import checkpoint
from remitlake.sources import bulletins
from remitlake.sources.tables import (
    Table,
    read_target_or_source,
    read_table,
    resolve_target_folder,
)


def regulatory_feed_parse(spark: SparkSession, source: str) -> DataFrame:
    """Parse all XML and JSON bulletins into typed rate entries with a validation status."""
    feeds = read_table(spark, source, "regulatory_feeds", spread=True)
    return bulletins.parse_rate_entries(feeds).drop("received_at")


def regulatory_rate_sync(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Run the daily upsert of announced rates into ``taxrate_dim`` and return each row's ``action``.

    Malformed bulletins and invalid entries are quarantined in ``taxrate_dim_errors``.
    """
    target = resolve_target_folder(spark, target)
    entries = checkpoint(
        bulletins.parse_rate_entries(
            read_table(spark, source, "regulatory_feeds", spread=True)
        )
    )
    Table(spark, target, "taxrate_dim_errors").replace(
        entries.filter(~bulletins.is_sound())
    )

    table = Table(spark, target, "taxrate_dim")
    latest_rates = checkpoint(bulletins.get_latest_rates(entries))
    existing_rates = read_target_or_source(table, source)
    max_reserved_key = table.highest_reserved_key()
    rates = checkpoint(
        upsert_scd1(
            existing_rates,
            latest_rates,
            bulletins.RATE_KEY,
            "tax_period_sk",
            max_reserved_key,
        )
    )
    table.replace(rates.select(table.schema.names))
    return rates.select("tax_period_sk", *bulletins.RATE_KEY, "rate_pct", "action")
