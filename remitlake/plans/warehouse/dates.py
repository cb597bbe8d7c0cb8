"""Build and extend the date dimension."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitlake import clock
from remitlake.functions import utc
from remitlake.sources import star
from remitlake.sources.tables import Table, read_target_or_source, resolve_target_folder


def build_date_dim(spark: SparkSession, start_date: date, end_date: date) -> DataFrame:
    """Build date dimension rows for an inclusive date range. The Irish fiscal year is the calendar year."""
    calendar_date = F.date_add(F.lit(start_date), F.col("id").cast("int"))
    return spark.range((end_date - start_date).days + 1, numPartitions=1).select(
        calendar_date.alias("calendar_date"),
        utc.date_key(calendar_date).alias("date_sk"),
        F.year(calendar_date).alias("fiscal_year_ie"),
        F.quarter(calendar_date).alias("quarter"),
    )


def date_dim_extend(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    today: date | None = None
) -> DataFrame:
    """Fill ``date_dim`` from the earliest date in use through the end of next year; return the new rows."""
    today = today or clock.today(spark)
    table = Table(spark, resolve_target_folder(spark, target), "date_dim")
    existing_dates = read_target_or_source(table, source)
    first_transfer_date = star.read_facts(spark, source).agg(
        utc.day(F.min("ingestion_timestamp"))
    )
    start_date = (
        existing_dates.select("calendar_date")
        .union(first_transfer_date)
        .agg(F.min("calendar_date"))
        .first()[0]
    )
    required_dates = build_date_dim(
        spark, start_date or today, date(today.year + 1, 12, 31)
    )
    new_dates = required_dates.join(existing_dates, "calendar_date", "left_anti")
    table.replace(existing_dates.unionByName(new_dates))
    return new_dates
