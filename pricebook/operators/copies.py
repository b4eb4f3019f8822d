"""Deduplicate rows by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def deduplicate_by_rank(df: DataFrame, keys: Sequence[str], rank: Column) -> DataFrame:
    """Return the row with the highest ``rank`` for each key, with the key's row count in ``copies``.

    Null keys compare equal. Unlike a window, this aggregation reduces large groups before the shuffle.
    """
    value_aggs = [
        F.max_by(name, "_rank").alias(name) for name in df.columns if name not in keys
    ]
    deduplicated = (
        df.withColumn("_rank", rank)
        .groupBy(*keys)
        .agg(*value_aggs, F.count("*").alias("copies"))
    )
    return deduplicated.select(*df.columns, "copies")


def deduplication_metrics() -> dict[str, Column]:
    """Return the metrics to collect while writing the result of ``deduplicate_by_rank``."""
    return {"kept": F.count("*"), "removed": F.zeroifnull(F.sum(F.col("copies") - 1))}
