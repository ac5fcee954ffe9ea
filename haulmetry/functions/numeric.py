"""Numeric expressions with well-defined results for null, NaN, infinite and constant input."""

from __future__ import annotations

import math
import operator
import sys
from collections.abc import Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    covar_pop,
    floor,
    greatest,
    isnan,
    least,
    lit,
    log2,
    rint,
    sqrt,
    stddev_pop,
    try_divide,
    when,
)

from haulmetry.functions.columns import ColumnOrName, all_of, as_column, over


def is_finite(*values: ColumnOrName) -> Column:
    """Return true where all values are finite; false for NaN or infinity, and null for null input."""
    return all_of(F.abs(value) < math.inf for value in values)


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinity with null."""
    return when(is_finite(value), as_column(value))


def round_half_even(value: ColumnOrName, decimals: int = 2) -> Column:
    """Round to ``decimals`` places like ``numpy.round``: scale, round half to even, then scale back."""
    scale = 10.0**decimals
    return rint(as_column(value) * scale) / scale


def interpolate(value: ColumnOrName, knots: Sequence[tuple[float, float]]) -> Column:
    """Interpolate linearly between ``(x, y)`` knots sorted by ascending x, clamping to the end values outside them."""
    x = as_column(value)
    curve = when(x < knots[0][0], float(knots[0][1]))
    for (x0, y0), (x1, y1) in pairwise(knots):
        curve = curve.when(x < x1, (x - x0) * ((y1 - y0) / (x1 - x0)) + y0)
    return curve.when(isnan(x), x).when(x.isNotNull(), float(knots[-1][1]))


def vector_length(*components: ColumnOrName) -> Column:
    """Return the Euclidean norm, or null if any component is null."""
    return sqrt(
        reduce(
            operator.add,
            (component * component for component in map(as_column, components)),
        )
    )


def power_of_two_scale(value: ColumnOrName, window: WindowSpec | None = None) -> Column:
    """Return a power of two near the maximum absolute value in the group or ``window``. Dividing by it is exact."""
    exponent = floor(log2(over(F.max(F.abs(value)), window)))
    return F.pow(
        2.0, least(coalesce(exponent, lit(0)), lit(sys.float_info.max_exp - 1))
    )


def pearson(
    x: ColumnOrName, y: ColumnOrName, window: WindowSpec | None = None
) -> Column:
    """Return the Pearson correlation of two non-null columns over the group or ``window``.

    The result is null, rather than an error or rounding noise, when either column is constant. It is also null if
    the squares overflow; divide each column by its ``power_of_two_scale`` first to prevent this.
    """
    stddev_product = over(stddev_pop(x), window) * over(stddev_pop(y), window)
    both_vary = all_of(
        over(F.min(value), window) < over(F.max(value), window) for value in (x, y)
    )
    corr = try_divide(over(covar_pop(x, y), window), stddev_product)
    return when(
        both_vary & is_finite(stddev_product, corr),
        greatest(least(corr, lit(1.0)), lit(-1.0)),
    )
