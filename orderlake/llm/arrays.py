"""Column expressions over the words of a text, evaluated inside Spark."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it many times, also inside other lambdas."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def positions(count: Column) -> Column:
    """0, 1, ... count - 1; no position if the count is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>"))


def neighbours(array: Column, length: int, combine: Callable[..., Column]) -> Column:
    """Combine every run of ``length`` neighbours of an array into one value."""
    runs = F.transform(array, lambda x, i: combine(x, *[F.get(array, i + k) for k in range(1, length)]))
    return F.slice(runs, 1, F.greatest(F.size(array) - (length - 1), F.lit(0)))


def covered(starts: Column, length: int) -> Column:
    """How many positions lie in at least one run of ``length`` from the given starts."""
    return let(
        F.array_sort(starts),
        lambda s: F.aggregate(
            F.transform(s, lambda x, k: F.least(F.lit(length), F.coalesce(F.get(s, k + 1) - x, F.lit(length)))),
            F.lit(0),
            lambda total, x: total + x,
        ),
    )
