"""Declarative row-level data quality checks, reported in a single pass or used to tag failing rows."""

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitlake.functions.measures import is_true, coalesce_zero, ratio


@dataclass(frozen=True)
class Expectation:
    """A rule that at least a ``threshold`` fraction of the rows matching ``applies`` satisfy ``holds``."""

    name: str
    holds: Column
    threshold: float = 1.0
    applies: Column | None = None

    @property
    def tested(self) -> Column:
        return F.lit(True) if self.applies is None else is_true(self.applies)

    @property
    def broken(self) -> Column:
        return self.tested & ~is_true(self.holds)

    @property
    def outcome(self) -> Column:
        """A boolean pass/fail column named after the rule; null where the rule does not apply."""
        return F.when(self.tested, is_true(self.holds)).alias(self.name)


def all_expectations_met(expectations: Sequence[Expectation]) -> Column:
    """Return a predicate that is true for rows that fail none of the expectations."""
    return reduce(and_, [~rule.broken for rule in expectations])


def failed_expectations(expectations: Sequence[Expectation]) -> Column:
    """Return the names of the expectations that a row fails, in alphabetical order."""
    sorted_rules = sorted(expectations, key=lambda rule: rule.name)
    return F.array_compact(
        F.array(*[F.when(rule.broken, rule.name) for rule in sorted_rules])
    )


def build_expectation_report(
    outcomes: DataFrame, expectations: Sequence[Expectation]
) -> DataFrame:
    """Return one row per expectation with its row counts and pass/fail status.

    ``outcomes`` holds each expectation's :attr:`~Expectation.outcome` and a row ``count`` for each
    combination, so rows can be pre-aggregated before applying a rule that needs a join.
    """

    def count_rows_where(condition: Column) -> Column:
        return coalesce_zero(F.sum(F.when(condition, F.col("count"))))

    results = [
        F.struct(
            F.lit(rule.name).alias("check_name"),
            count_rows_where(F.col(rule.name).isNotNull()).alias("total"),
            count_rows_where(~F.col(rule.name)).alias("failed"),
            F.lit(Decimal(str(rule.threshold)))
            .cast("decimal(10,9)")
            .alias("threshold"),
        )
        for rule in expectations
    ]
    passed_count = F.col("total") - F.col("failed")
    return (
        outcomes.agg(F.array(*results).alias("results"))
        .select(F.inline("results"))
        .select(
            "check_name",
            "total",
            "failed",
            ratio(passed_count, "total").alias("pass_ratio"),
            F.col("threshold").cast("double"),
            (passed_count >= F.col("threshold") * F.col("total")).alias("passed"),
        )
    )
