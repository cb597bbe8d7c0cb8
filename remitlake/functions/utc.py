"""Date and time arithmetic in UTC, independent of the session time zone."""

from collections.abc import Iterable
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400


def start_of_day(day: date) -> datetime:
    """Return midnight UTC at the start of the given date."""
    return datetime.combine(day, time.min, UTC)


def date_of(timestamp: datetime) -> date:
    """Return the UTC date of a datetime."""
    return timestamp.astimezone(UTC).date()


def epoch_day(day: date) -> int:
    """Return the number of days since 1970-01-01."""
    return (day - date(1970, 1, 1)).days


def month_start(day: date, month_offset: int = 0) -> date:
    """Return the first day of the month ``month_offset`` months after the month of ``day``."""
    year, month_index = divmod(day.year * 12 + day.month - 1 + month_offset, 12)
    return date(year, month_index + 1, 1)


def micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def time_bucket(timestamp: Column | str, seconds: int) -> Column:
    """Return the index of the epoch-aligned bucket of the given length that contains a timestamp."""
    return F.floor(F.unix_seconds(timestamp) / seconds)


def time_bucket_start(timestamp: Column | str, seconds: int) -> Column:
    """Truncate a timestamp to the start of its :func:`time_bucket`."""
    return F.timestamp_seconds(time_bucket(timestamp, seconds) * seconds)


def day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket(timestamp, DAY_SECONDS).cast("int"))


def month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(day(timestamp), "month")


def hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return F.pmod(time_bucket(timestamp, HOUR_SECONDS), F.lit(24)).cast("int")


def is_weekend(calendar_date: Column | str) -> Column:
    """Check whether a date is a Saturday or a Sunday."""
    return F.weekday(calendar_date) >= 5


def date_key(calendar_date: Column | str) -> Column:
    """Convert a date to an integer key in yyyymmdd format."""
    key = (
        F.year(calendar_date) * 10_000
        + F.month(calendar_date) * 100
        + F.day(calendar_date)
    )
    return key.cast("bigint")


def in_date_range(timestamp_col: str, start: date, end: date = date.max) -> Column:
    """Check whether a timestamp's UTC date is between ``start`` and ``end``, inclusive."""
    start_filter = F.col(timestamp_col) >= start_of_day(start)
    return (
        start_filter
        if end == date.max
        else start_filter
        & (F.col(timestamp_col) < start_of_day(end + timedelta(days=1)))
    )


def on_days(timestamp_col: str, days: Iterable[date | None]) -> Column:
    """Check whether a timestamp falls on one of ``days``. A ``None`` entry matches null timestamps.

    Consecutive days are merged into one range predicate on the raw column, which can be pushed down
    to Parquet row-group statistics.
    """
    days = set(days)
    epoch_days = {epoch_day(day) for day in days if day}
    starts = sorted(
        day_number for day_number in epoch_days if day_number - 1 not in epoch_days
    )
    ends = sorted(
        day_number + 1 for day_number in epoch_days if day_number + 1 not in epoch_days
    )
    column = F.col(timestamp_col)

    def to_timestamp(day_number: int) -> Column:
        return F.timestamp_seconds(F.lit(day_number * DAY_SECONDS))

    predicates = [
        (column >= to_timestamp(start)) & (column < to_timestamp(end))
        for start, end in zip(starts, ends)
    ]
    if None in days:
        predicates.append(column.isNull())
    return _any_of(predicates)


def _any_of(predicates: list[Column]) -> Column:
    """Combine predicates in a balanced OR tree; chaining thousands would overflow the analyzer's stack."""
    if len(predicates) <= 1:
        return predicates[0] if predicates else F.lit(False)
    middle = len(predicates) // 2
    return _any_of(predicates[:middle]) | _any_of(predicates[middle:])
