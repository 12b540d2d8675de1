"""Multi-column predicates and value bucketing."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from martwright.functions import ColumnOrName, as_column


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND. Returns true if there are none."""
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR. Returns false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def all_present(*columns: ColumnOrName) -> Column:
    """Check that all the columns are non-null."""
    return all_of(as_column(column).isNotNull() for column in columns)


def is_true(condition: Column) -> Column:
    """Evaluate the condition, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def bucketize(
    value: ColumnOrName, upper_bounds: Sequence[float], labels: Sequence[str]
) -> Column:
    """Return the label of the first bucket whose exclusive upper bound exceeds the value.

    ``labels`` needs one more element than ``upper_bounds``. The last label is the default for
    all remaining values, including null.
    """
    if len(labels) != len(upper_bounds) + 1:
        raise ValueError("band needs exactly one label more than it has bounds")
    cases = [
        F.when(as_column(value) < bound, label)
        for bound, label in zip(upper_bounds, labels)
    ]
    return F.coalesce(*cases, F.lit(labels[-1]))
