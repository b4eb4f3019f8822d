"""A many-to-one join that tolerates skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebook.functions.columns import all_of, all_not_null


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``df`` to a ``lookup`` that has at most one row per key; the columns of ``df`` come first.

    Adaptive query execution splits a skewed partition across tasks, but only if both sides of the join
    come directly from a shuffle. A lookup is usually an aggregate that is already partitioned by the join
    key, so a plain join would reuse that partitioning and process the hot key in one task. Null-safe
    equality forces another shuffle of the lookup, which enables the skew join optimization. Spark still
    broadcasts the lookup if runtime statistics show that it is small.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    if not nulls_match:
        lookup = lookup.filter(all_not_null(keys))
    join_condition = all_of(F.equal_null(key, alias) for key, alias in aliases.items())
    return df.join(lookup.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )
