"""Merge expressions that never overwrite an existing value with a missing one.

*Empty* means null or ``''``. Zero and ``' '`` are not empty.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_value(column: Column) -> Column:
    """Return whether a column of any type is non-empty."""
    # typeof is constant-folded at planning time, so numbers and dates are never cast to string.
    return F.isnotnull(column) & (
        (F.typeof(column) != "string") | (column.cast("string") != "")
    )


def keep_on_null(new: Column, old: Column) -> Column:
    """Return ``new``, falling back to ``old`` when ``new`` is null."""
    return F.coalesce(new, old)


def keep_on_empty(new: Column, old: Column) -> Column:
    """Return ``new``, falling back to ``old`` when ``new`` is empty."""
    return F.when(has_value(new), new).otherwise(old)


def last_non_null(col_name: str, order_by: Column) -> Column:
    """Aggregate to the non-null value with the highest ``order_by``, or null if none. Preserves the column name."""
    return F.max_by(col_name, F.when(F.isnotnull(col_name), order_by)).alias(col_name)


def last_non_empty(col_name: str, order_by: Column) -> Column:
    """Aggregate like ``last_non_null``, but also skip ``''``."""
    return F.max_by(col_name, F.when(has_value(F.col(col_name)), order_by)).alias(
        col_name
    )


def update_position() -> Column:
    """Encode ``(batch_id, row_no)`` as a single numeric sort key with the same ordering.

    A numeric key lets Spark use hash aggregation, whereas a struct forces sort-based aggregation.
    """
    return F.col("batch_id").cast("decimal(19, 0)") * 2**32 + F.col("row_no")
