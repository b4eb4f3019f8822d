"""Running aggregates and ranks per key that tolerate data skew.

A window partitioned by key sorts all rows of a hot key on one core. Here a hot key is split into blocks of
consecutive rows. Windows run within each block, and one summary row per block propagates state to later blocks.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pricebook.functions.columns import all_not_null
from pricebook.operators.joins import lookup_join
from pricebook.workspace import materialize

# Keys with more rows than this are split into blocks of about this size, or larger to stay within MAX_BLOCKS.
BLOCK_ROWS_SETTING = "spark.pricebook.scan.blockRows"
DEFAULT_BLOCK_ROWS = 50_000
MAX_BLOCKS = 16_384


class RunningAggregate(NamedTuple):
    """Specification of one ``with_preceding`` output column.

    ``running`` is the window function and ``summary`` is the aggregate over a whole block. ``combine`` merges
    the result from the current block with the result from the preceding blocks, in that argument order.
    """

    column: str
    running: Callable[[str], Column]
    summary: Column
    combine: Callable[[Column, Column], Column]


def first_non_null(column: str) -> RunningAggregate:
    """Define a running aggregate for the first non-null value in the preceding rows."""
    summary = F.min_by(column, F.when(F.isnotnull(column), F.col("_position")))
    return RunningAggregate(
        column,
        partial(F.first, ignorenulls=True),
        summary,
        lambda curr, prev: F.coalesce(prev, curr),
    )


def last_non_null(column: str) -> RunningAggregate:
    """Define a running aggregate for the last non-null value in the preceding rows."""
    summary = F.max_by(column, F.when(F.isnotnull(column), F.col("_position")))
    return RunningAggregate(
        column, partial(F.last, ignorenulls=True), summary, F.coalesce
    )


def largest(column: str) -> RunningAggregate:
    """Define a running aggregate for the maximum value in the preceding rows."""
    return RunningAggregate(column, F.max, F.max(column), F.greatest)


def with_preceding(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **aggs: RunningAggregate
) -> DataFrame:
    """Add one column per running aggregate, computed over the preceding rows of the same key, sorted by ``order``.

    Keys must not be null and ``order`` must be unique within a key. ``rows`` is counted eagerly and
    read more than once, so it should be a plain scan or a materialized table.
    """
    block_size = int(
        rows.sparkSession.conf.get(BLOCK_ROWS_SETTING, str(DEFAULT_BLOCK_ROWS))
    )
    skewed_keys = rows.groupBy(*keys).count().filter(F.col("count") > block_size)
    skewed_row_count = skewed_keys.agg(F.sum("count")).first()[0]
    row_window = _preceding_window(keys, order)
    window_columns = {
        name: agg.running(agg.column).over(row_window) for name, agg in aggs.items()
    }
    if not skewed_row_count:
        return rows.withColumns(window_columns)

    skewed_keys = materialize(skewed_keys.drop("count"), "long-keys")
    # Spark resamples range partition boundaries in every query, so materialize the blocks to keep them stable.
    blocks = materialize(
        lookup_join(rows, skewed_keys, keys, "left_semi")
        .repartitionByRange(
            min(skewed_row_count // block_size + 1, MAX_BLOCKS), *keys, *order
        )
        .withColumn("_block", F.spark_partition_id()),
        "blocks",
    )
    non_skewed_rows = lookup_join(rows, skewed_keys, keys, "left_anti")
    return non_skewed_rows.withColumns(window_columns).unionByName(
        _carry_across_blocks(blocks, keys, order, aggs)
    )


def _carry_across_blocks(
    blocks: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggs: Mapping[str, RunningAggregate],
) -> DataFrame:
    block_key = [*keys, "_block"]
    block_window = _preceding_window(keys, ["_block"])
    row_window = _preceding_window(block_key, order)
    summaries, prefix_aggs, results = [], [], []
    for name, agg in aggs.items():
        summaries.append(agg.summary.alias(name))
        prefix_aggs.append(agg.running(name).over(block_window).alias(f"_far_{name}"))
        within_block = agg.running(agg.column).over(row_window)
        results.append(agg.combine(within_block, F.col(f"_far_{name}")).alias(name))
    per_block = (
        blocks.withColumn("_position", F.struct(*order))
        .groupBy(*block_key)
        .agg(*summaries)
    )
    joined = blocks.join(per_block.select(*block_key, *prefix_aggs), block_key)
    return joined.select(*blocks.columns, *results).drop("_block")


def _preceding_window(keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def rank_amounts(rows: DataFrame, keys: Sequence[str], amount: str) -> DataFrame:
    """Compute the exact distribution of ``amount`` per key, for medians and ranks. Null keys and amounts are dropped.

    Returns one row per key and distinct amount, with the number of rows ``below`` it, ``equal`` to it and in
    ``total``. Each block spans one whole unit, so it holds at most 100,000 distinct amounts at five decimal places.
    """
    block_key = [*keys, "_block"]
    amount_counts = (
        rows.withColumn("_block", F.floor(amount))
        .filter(all_not_null([*block_key, amount]))
        .groupBy(*block_key, amount)
        .agg(F.count("*").alias("equal"))
    )
    block_counts = (
        amount_counts.groupBy(*block_key)
        .agg(F.sum("equal").alias("equal"))
        .select(
            *block_key,
            F.sum("equal")
            .over(_preceding_window(keys, ["_block"]))
            .alias("in_lower_blocks"),
            F.sum("equal").over(Window.partitionBy(*keys)).alias("total"),
        )
    )
    below = F.zeroifnull("in_lower_blocks") + F.zeroifnull(
        F.sum("equal").over(_preceding_window(block_key, [amount]))
    )
    return amount_counts.join(block_counts, block_key).select(
        *keys, amount, below.alias("below"), "equal", "total"
    )


def get_median_bounds(rows: DataFrame, keys: Sequence[str], amount: str) -> DataFrame:
    """Return each key's ``total`` row count and exact lower and upper medians, ``lower_middle`` and ``upper_middle``.

    The two are equal when the row count is odd.
    """
    return (
        rank_amounts(rows, keys, amount)
        .filter("2 * below <= total AND total <= 2 * (below + equal)")
        .groupBy(*keys, "total")
        .agg(F.min(amount).alias("lower_middle"), F.max(amount).alias("upper_middle"))
    )
