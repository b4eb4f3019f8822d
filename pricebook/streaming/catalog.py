"""Incrementally merge price updates, which may arrive out of order, into the catalog."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebook.functions.columns import all_not_null
from pricebook.functions.values import has_value, keep_on_empty
from pricebook.operators.merge import (
    CATALOG_RULE,
    collapse_updates,
    touched_rows,
    upsert_collapsed,
)
from pricebook.schemas import ID, PRODUCT_KEY, schema_of
from pricebook.sources.tables import JobTables
from pricebook.streaming.batches import process_available_batches
from pricebook.workspace import materialize


def stream_catalog_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert incoming price updates into the stored catalog and return the full catalog.

    The streaming state aggregates each product's updates in update order rather than arrival order, so a late
    batch never overwrites a newer value. Rows with an incomplete key are inserted immediately and need no state.
    Each batch writes only the affected products. Rows inserted since the stream started have an ID in the stored
    table, but a null ID in the returned DataFrame.
    """
    tables = JobTables(spark, data_dir, output_dir)
    is_inserted = _added_since_start(tables)

    def resolve_value(new: Column, old: Column) -> Column:
        # A late batch may contain a product's original insert, which determines whether an empty value is '' or null.
        return F.when(is_inserted & ~has_value(old), new).otherwise(
            keep_on_empty(new, old)
        )

    def merge_batch(batch_df: DataFrame, label: str) -> None:
        batch_df = materialize(batch_df, "folded-updates")
        catalog = tables.stored_copy("price_catalog")
        if not catalog.has(label):
            merged_df = upsert_collapsed(
                touched_rows(catalog.read(), batch_df, PRODUCT_KEY),
                batch_df,
                CATALOG_RULE,
                resolve_value,
            )
            catalog.upsert(
                catalog.numbered(merged_df), [catalog.id_column], label=label
            )

    updates = tables.stream("price_updates", files_per_batch)
    has_key = all_not_null(PRODUCT_KEY)
    collapsed_df = collapse_updates(updates.filter(has_key), CATALOG_RULE)
    process_available_batches(
        collapsed_df.union(updates.filter(~has_key).select(*collapsed_df.columns)),
        tables,
        "catalog-merge",
        merge_batch,
        "update",
    )
    return (
        tables.stored_copy("price_catalog")
        .read()
        .withColumn("catalog_id", F.when(~is_inserted, F.col("catalog_id")))
    )


def _added_since_start(tables: JobTables) -> Column:
    """Return a predicate for rows outside the stream's initial ID range, which is stored to survive restarts."""
    id_bounds_table = tables.stored(
        "catalog_stream_start", schema_of(lowest=ID, highest=ID)
    )
    if not id_bounds_table.is_written():
        catalog = tables.stored_copy("price_catalog")
        catalog.store_initial()
        id_bounds_table.replace(
            catalog.read().selectExpr(
                "min(catalog_id) AS lowest", "max(catalog_id) AS highest"
            )
        )
    return ~F.coalesce(
        F.col("catalog_id").between(*id_bounds_table.read().first()), F.lit(False)
    )
