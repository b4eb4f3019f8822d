"""Generate surrogate ids without moving all rows to a single partition."""

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebook.workspace import materialize

_ID_LIMIT = 2**63
# Below this threshold ids are plentiful, so gaps are cheaper than the extra write needed for consecutive ids.
DENSE_ID_THRESHOLD = _ID_LIMIT // 2
# monotonically_increasing_id() stores the row index within a partition in this many low-order bits.
_ROW_BITS = 33


def with_new_ids(
    df: DataFrame, id_column: str, min_id: int | None, max_id: int | None
) -> DataFrame:
    """Fill nulls in ``id_column`` with increasing ids outside the range ``min_id`` to ``max_id``.

    New ids may have gaps until half of the id space is used. After that they are consecutive, to avoid exhausting it.
    """
    if (max_id or 0) < DENSE_ID_THRESHOLD:
        return df.withColumn(
            id_column,
            F.coalesce(
                id_column, F.monotonically_increasing_id() + ((max_id or 0) + 1)
            ),
        )
    new_rows, count = _add_row_index(df.filter(F.isnull(id_column)), id_column)
    new_id = F.col(id_column) + first_free_id(min_id, max_id, count)
    return df.filter(F.isnotnull(id_column)).union(
        new_rows.withColumn(id_column, new_id)
    )


def _add_row_index(df: DataFrame, column: str) -> tuple[DataFrame, int]:
    """Return ``df`` with a consecutive zero-based row index in ``column``, along with the row count.

    The rows are materialized first so that a task retry cannot assign different indexes.
    """
    indexed = materialize(
        df.withColumn(column, F.monotonically_increasing_id()), "numbered"
    )
    partition_expr = f"int(shiftright({column}, {_ROW_BITS}))"
    sizes = dict(indexed.groupBy(F.expr(partition_expr)).count().collect())
    offsets = list(
        accumulate(
            (sizes.get(partition, 0) for partition in range(max(sizes, default=0) + 1)),
            initial=0,
        )
    )
    index_expr = f"array({', '.join(map(str, offsets))})[{partition_expr}] + {column} % {1 << _ROW_BITS}"
    return indexed.withColumn(column, F.expr(index_expr)), offsets[-1]


def first_free_id(min_id: int | None, max_id: int | None, count: int) -> int:
    """Return the first of ``count`` new ids: above ``max_id``, or below ``min_id`` if that would overflow 64 bits."""
    for start_id in ((max_id or 0) + 1, min(min_id or 0, 0) - count):
        if -_ID_LIMIT <= start_id < _ID_LIMIT - count:
            return start_id
    raise OverflowError(
        f"There is no room for {count} more ids beside those from {min_id} to {max_id}."
    )
