"""Predicates over multiple columns."""

from collections.abc import Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND."""
    return reduce(and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR."""
    return reduce(or_, conditions)


def all_not_null(columns: Iterable[str]) -> Column:
    """Return whether all ``columns`` are non-null. A join key that fails this check never matches."""
    return all_of(map(F.isnotnull, columns))
