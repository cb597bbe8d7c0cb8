"""Ratios, percentages and monetary sums that follow the reports' null-handling and rounding rules."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from remitlake.schemas import MONEY_TOTAL


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded ratio, or null if ``denominator`` is 0."""
    return F.try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def percent(
    numerator: Column | str, denominator: Column | str, places: int = 2
) -> Column:
    """Return one count as a percentage of another. Decimal division keeps ties exact for rounding."""
    percentage = F.try_divide(
        (_to_column(numerator) * 100).cast("decimal(18,0)"),
        _to_column(denominator).cast("decimal(18,0)"),
    )
    return F.round(percentage, places).cast("double")


def rounded_mean(value: Column | str, places: int) -> Column:
    """Aggregate doubles into their mean, rounded half away from zero.

    Floating-point summation error is rounded off first so that ties do not depend on row order.
    """
    return F.round(F.round(F.avg(value), 12), places)


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def to_money(value: Column | str) -> Column:
    """Cast a total to the reports' money type, replacing null with 0."""
    return coalesce_zero(value).cast(MONEY_TOTAL)


def money_sum(value: Column | str, where: Column | None = None) -> Column:
    """Sum an amount over the rows matching ``where``, returning 0 if there are none."""
    return to_money(F.sum(value if where is None else F.when(where, _to_column(value))))


def apply_rate(amount: Column | str, rate: Column | str) -> Column:
    """Multiply an amount by an exchange or tax rate, rounding half away from zero to cents."""
    return F.round(_to_column(amount) * _to_column(rate), 2)


def distinct_sketch(value: Column | str) -> Column:
    """Aggregate values into a mergeable HyperLogLog sketch with a standard error of 0.8%."""
    return F.hll_sketch_agg(value, lgConfigK=14)


def is_true(condition: Column) -> Column:
    """Evaluate a condition, treating null as false."""
    return F.coalesce(condition, F.lit(False))
