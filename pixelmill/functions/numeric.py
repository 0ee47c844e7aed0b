"""Small expression helpers that behave the same with and without ANSI mode."""

import math
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column) -> Column:
    """Return false for NaN and infinities, and null for null. Spark sorts NaN above infinity."""
    return F.abs(value) < math.inf


def finite(value: Column | str) -> Column:
    """Return the value if it is finite, otherwise null."""
    value = F.col(value) if isinstance(value, str) else value
    return F.when(is_finite(value), value)


def all_between(values: Column, low: float, high: float) -> Column:
    """Check that every element is strictly between the bounds; never true with a null element.

    Unlike ``forall``, these functions support code generation. ``array_contains`` detects nulls:
    it returns null when the value is not found and the array contains a null.
    """
    in_range = (F.array_min(values) > low) & (F.array_max(values) < high)
    return in_range & ~F.array_contains(values, low)


def all_finite(values: Column) -> Column:
    """Check that no element is null, NaN or infinite."""
    return all_between(values, -math.inf, math.inf)


def weighted_mean(value: Column, weight: Column) -> Column:
    """Aggregate rows with a non-null value and weight to their weighted mean, or null if none."""
    return F.try_divide(F.sum(value * weight), F.sum(F.when(value.isNotNull(), weight)))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Compute ``value`` once per row, even if ``body`` uses it inside an array lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def array_literal(values: np.ndarray) -> Column:
    """Convert a weight vector or matrix to an array literal of doubles."""

    def to_sql(item):
        return (
            f"array({', '.join(map(to_sql, item))})"
            if np.ndim(item)
            else f"double('{item}')"
        )

    return F.expr(to_sql(np.asarray(values, float).tolist()))
