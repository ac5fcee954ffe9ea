"""Small helpers for composing column expressions."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, WindowSpec
from pyspark.sql.functions import array, coalesce, col, explode, expr, lit, when

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, returning an existing ``Column`` unchanged."""
    return col(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND."""
    return reduce(operator.and_, conditions)


def all_not_null(*col_names: str) -> Column:
    """Return true where all named columns are non-null. Unlike ``dropna``, this is pushed down to the file scan."""
    return expr(" AND ".join(f"`{name}` IS NOT NULL" for name in col_names))


def over(aggregate: Column, window: WindowSpec | None) -> Column:
    """Apply an aggregate over ``window``, or leave it as a group aggregate if ``window`` is ``None``."""
    return aggregate if window is None else aggregate.over(window)


def first_matching_label(rules: Mapping[str, Column], otherwise: str) -> Column:
    """Return the label of the first matching rule, or ``otherwise`` if none matches."""
    return coalesce(
        *(when(condition, label) for label, condition in rules.items()), lit(otherwise)
    )


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive expression so that it is evaluated once per row.

    Spark inlines a projected expression into every filter that references it. Generator output is not
    inlined, and exploding a single-element array produces exactly one row.
    """
    return explode(array(value))
