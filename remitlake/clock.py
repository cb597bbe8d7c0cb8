"""Reference time for jobs: an explicit argument, then the session config, then the system clock."""

from datetime import UTC, date, datetime

from pyspark.sql import SparkSession

from remitlake.functions import utc
from remitlake.session import get_setting

# Set to an ISO 8601 timestamp to freeze the clock for all jobs in a session, for backfills and reruns.
NOW_SETTING = "spark.remitlake.now"


def parse_instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no time zone."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def get_frozen_time(spark: SparkSession) -> datetime | None:
    """Return the session's frozen time, or None if it is not configured."""
    setting = get_setting(spark, NOW_SETTING)
    return parse_instant(setting) if setting else None


def now(spark: SparkSession) -> datetime:
    return get_frozen_time(spark) or datetime.now(UTC)


def today(spark: SparkSession) -> date:
    return utc.date_of(now(spark))
