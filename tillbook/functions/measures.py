"""Aggregates and ratios shared across reports."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.schemas import AMOUNT_TYPE


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def zero_if_null(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def total(count: Column | str) -> Column:
    """Sum a count column, returning 0 if there are no non-null values."""
    return zero_if_null(F.sum(count))


def total_amount(amount: Column | str) -> Column:
    """Sum monetary amounts exactly, returning 0 if there are no non-null values."""
    return total(amount).cast(AMOUNT_TYPE)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles without rounding, returning null if the denominator is 0."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def top_by(value: Column | str, weight: Column | str) -> Column:
    """Return the value with the highest weight, breaking ties by smallest value. Null weights are ignored."""
    weight = as_column(weight)
    sort_key = F.struct((-weight).alias("weight"), as_column(value).alias("value"))
    return F.min(F.when(weight.isNotNull(), sort_key))["value"]


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def first_matching_label(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first true condition, or ``otherwise`` if none match."""
    labels = [F.when(condition, label) for label, condition in conditions.items()]
    return F.coalesce(*labels, F.lit(otherwise).cast("string"))
