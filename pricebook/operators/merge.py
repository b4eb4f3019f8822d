"""Single-pass keyed upserts, equivalent to applying any number of update files sequentially.

Updates are aggregated to one row per key, with partial aggregation before the shuffle, and then joined to
the target table. All target rows that share a key are updated. A key with a null column never matches,
so its rows are always inserted. Rows are never deleted.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricebook.functions.columns import all_not_null
from pricebook.functions.values import (
    has_value,
    keep_on_empty,
    keep_on_null,
    last_non_null,
    update_position,
)
from pricebook.operators.joins import lookup_join
from pricebook.schemas import (
    CATALOG_VALUES,
    LEGACY_OFFER_KEY,
    LEGACY_OFFER_NAMES,
    OFFER_KEY,
    OFFER_VALUES,
    PRODUCT_KEY,
)
from pricebook.workspace import materialize

# Resolves a (new, existing) pair of values to the merged value.
Choice = Callable[[Column, Column], Column]


class MergeRule(NamedTuple):
    """The merge key columns and the value columns that an update overwrites.

    Updates also have ``batch_id`` and ``row_no`` columns, which identify and order them.
    """

    keys: Sequence[str]
    values: Sequence[str]


CATALOG_RULE = MergeRule(PRODUCT_KEY, CATALOG_VALUES)
OFFER_RULE = MergeRule(OFFER_KEY, OFFER_VALUES)
LEGACY_OFFER_RULE = MergeRule(LEGACY_OFFER_KEY, tuple(LEGACY_OFFER_NAMES.values()))


def action_counts(
    actions: Sequence[str] = ("inserted", "updated", "untouched")
) -> dict[str, Column]:
    """Return the metrics to collect while writing a merged table: row counts by ``action``."""
    return {action: F.count_if(F.col("action") == action) for action in actions}


def with_pre_merge_ids(merged: DataFrame, id_column: str) -> DataFrame:
    """Restore a merged table's pre-merge ids by setting ``id_column`` to null for inserted rows."""
    return merged.withColumn(
        id_column, F.when(F.col("action") != "inserted", F.col(id_column))
    )


def collapse_updates(updates: DataFrame, rule: MergeRule) -> DataFrame:
    """Collapse each key's updates into one equivalent row. Updates with a null key column stay separate.

    Each column takes its last non-empty value. A string that is empty in every update keeps the first
    update's value, ``''`` or null, because that is the row a new key would be inserted with. This is a
    single aggregation, so it also works on streaming DataFrames.
    """
    ranked_updates = updates.selectExpr(
        "*",
        "struct(true AS filled, batch_id, row_no) AS latest_wins",
        "struct(false AS filled, ~batch_id AS batch_id, ~row_no AS row_no) AS earliest_wins",
    )
    latest_wins = F.col("latest_wins")
    earliest_wins = F.col("earliest_wins")
    value_aggs = [
        F.max_by(
            name, F.when(has_value(F.col(name)), latest_wins).otherwise(earliest_wins)
        ).alias(name)
        for name in rule.values
    ]
    null_key_row_id = F.when(~all_not_null(rule.keys), update_position())
    return (
        ranked_updates.groupBy(*rule.keys, null_key_row_id.alias("on_its_own"))
        .agg(*value_aggs)
        .drop("on_its_own")
    )


def upsert_collapsed(
    target: DataFrame,
    collapsed: DataFrame,
    rule: MergeRule,
    resolve: Choice = keep_on_empty,
) -> DataFrame:
    """Upsert the result of ``collapse_updates``. Returns the full table with an ``action`` column."""
    return _union_with_inserts(
        _apply_changes(target, collapsed, rule, resolve),
        missing_rows(target, collapsed, rule.keys),
    )


def upsert_rows(target: DataFrame, updates: DataFrame, rule: MergeRule) -> DataFrame:
    """Upsert in row order; empty values never overwrite. Returns the full table with an ``action`` column.

    Later updates match rows inserted by earlier ones, so each new key produces one row.
    """
    return upsert_collapsed(
        target, materialize(collapse_updates(updates, rule), "folded-updates"), rule
    )


def upsert_batches(target: DataFrame, updates: DataFrame, rule: MergeRule) -> DataFrame:
    """Upsert in batch order; nulls never overwrite. Returns the full table with an ``action`` column.

    Each batch first updates existing rows using its last row for each key. It then inserts
    all its unmatched rows, including duplicates.
    """
    batch_id = F.col("batch_id")
    batch_rule = rule._replace(keys=[*rule.keys, "batch_id"])
    collapsed = (
        _get_last_updates(updates, batch_rule, F.col("row_no"))
        .groupBy(*rule.keys)
        .agg(
            F.min(batch_id).alias("batch_id"),
            *[last_non_null(name, batch_id) for name in rule.values],
            *[
                F.max(F.when(F.isnotnull(name), batch_id)).alias(f"{name}_set_by")
                for name in rule.values
            ],
        )
    )
    # A new key is inserted by its first batch and overwritten only by values from later batches.
    later_values = new_keys(target, collapsed, rule.keys).withColumns(
        {
            name: F.when(F.col(f"{name}_set_by") > batch_id, F.col(name))
            for name in rule.values
        }
    )
    inserts = (
        _apply_changes(updates, later_values, batch_rule, keep_on_null)
        .filter(F.col("matched") | ~all_not_null(rule.keys))
        .select(*rule.keys, *rule.values)
    )
    return _union_with_inserts(
        _apply_changes(target, collapsed, rule, keep_on_null), inserts
    )


def count_batch_changes(
    target: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return per-batch row counts for ``upsert_batches``: ``batch_id, parsed, inserted, updated``.

    ``updated`` counts the table rows that the batch matches, whether or not a value changes.
    """
    per_batch = updates.groupBy(*keys, "batch_id").agg(F.count("*").alias("copies"))
    # A key's row count comes from the target table or, for a new key, from the inserts of its first batch.
    per_key = (
        per_batch.unionByName(target.select(*keys), allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            F.count_if(F.isnull("batch_id")).alias("stored"),
            F.min("batch_id").alias("first_batch"),
            F.min_by("copies", "batch_id").alias("added"),
        )
        .filter("first_batch IS NOT NULL")
    )
    is_insert = F.expr("first_batch IS NULL OR (stored = 0 AND batch_id = first_batch)")
    matched_row_count = F.coalesce(F.nullifzero("stored"), "added")
    return (
        lookup_join(per_batch, per_key, keys)
        .groupBy("batch_id")
        .agg(
            F.sum("copies").alias("parsed"),
            F.sum(F.when(is_insert, F.col("copies")).otherwise(0)).alias("inserted"),
            F.sum(F.when(is_insert, 0).otherwise(matched_row_count)).alias("updated"),
        )
    )


def update_matched(target: DataFrame, updates: DataFrame, rule: MergeRule) -> DataFrame:
    """Overwrite target rows with the non-null values of their key's last update, and add a ``matched`` flag."""
    return _apply_changes(
        target, _get_last_updates(updates, rule, update_position()), rule, keep_on_null
    )


def touched_rows(
    target: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Materialize the target rows whose key appears in ``updates``, using a single scan.

    A merge needs only these rows, so its remaining steps scale with the updates rather than the table size.
    """
    return materialize(
        lookup_join(target, updates.select(*keys).distinct(), keys, "left_semi"),
        "touched-rows",
    )


def missing_rows(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``source`` rows with no match in ``target``, including duplicates and rows with null keys."""
    return lookup_join(source, target.select(*keys).distinct(), keys, "left_anti")


def new_keys(
    target: DataFrame, aggregated: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return ``missing_rows`` for input aggregated by key, which has no skew and can reuse its partitioning."""
    return aggregated.join(target.select(*keys).distinct(), list(keys), "left_anti")


def _get_last_updates(
    updates: DataFrame, rule: MergeRule, position: Column
) -> DataFrame:
    return (
        updates.filter(all_not_null(rule.keys))
        .withColumn("position", position)
        .groupBy(*rule.keys)
        .agg(*[F.max_by(name, "position").alias(name) for name in rule.values])
    )


def _apply_changes(
    target: DataFrame, changes: DataFrame, rule: MergeRule, resolve: Choice
) -> DataFrame:
    """Apply ``changes`` (at most one per key) to the matching ``target`` rows, and add a ``matched`` flag."""
    new_values = changes.select(*rule.keys, F.struct(*rule.values).alias("_new"))
    resolved = {
        name: resolve(F.col(f"_new.{name}"), F.col(name)) for name in rule.values
    }
    return (
        lookup_join(target, new_values, rule.keys)
        .withColumns({**resolved, "matched": F.isnotnull("_new")})
        .drop("_new")
    )


def _union_with_inserts(target: DataFrame, inserts: DataFrame) -> DataFrame:
    existing = target.withColumn(
        "action", F.when(F.col("matched"), "updated").otherwise("untouched")
    ).drop("matched")
    return existing.unionByName(
        inserts.withColumn("action", F.lit("inserted")), allowMissingColumns=True
    )
