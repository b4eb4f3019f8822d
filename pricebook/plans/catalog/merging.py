"""Merge typed price batches into the catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebook.functions.columns import all_not_null
from pricebook.functions.values import last_non_empty
from pricebook.operators.merge import (
    CATALOG_RULE,
    action_counts,
    upsert_rows,
    with_pre_merge_ids,
)
from pricebook.schemas import CATALOG, CATALOG_VALUES, PRODUCT_KEY, UPDATE_ORDER
from pricebook.sources.tables import JobTables
from pricebook.workspace import run_concurrently


def merge_price_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert all price batches into the catalog at once, with the same result as loading them sequentially.

    Returns the full catalog. ``action`` indicates whether a row was 'inserted', 'updated' or left 'untouched'.
    Inserted rows have an id only in the stored table.
    """
    tables = JobTables(spark, data_dir, output_dir)
    catalog = tables.stored_copy("price_catalog")
    merged = upsert_rows(catalog.read(), tables.read("price_updates"), CATALOG_RULE)
    return with_pre_merge_ids(
        catalog.replace(catalog.numbered(merged), counts=action_counts()).rows,
        "catalog_id",
    )


def merge_by_price_date(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge price batches in list date order, so that a late-arriving file cannot roll prices back.

    The result has one row per product; rows without a complete key are written to the ``keyless_rows`` table.
    """
    tables = JobTables(spark, data_dir, output_dir)
    catalog = tables.read("price_catalog")
    updates = tables.read("price_updates")
    keyless = catalog.unionByName(updates, allowMissingColumns=True).filter(
        ~all_not_null(PRODUCT_KEY)
    )
    merged, _ = run_concurrently(
        spark,
        lambda: tables.publish("dated_catalog", merge_in_date_order(catalog, updates)),
        lambda: tables.publish("keyless_rows", keyless),
    )
    return merged


def merge_in_date_order(catalog: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the latest non-empty values for each product. An older list can only fill in missing values."""
    return (
        catalog.unionByName(updates, allowMissingColumns=True)
        .filter(all_not_null(PRODUCT_KEY))
        # Catalog rows have a null batch and nulls sort first, so they precede updates with the same date.
        .withColumn("position", F.struct("price_date", *UPDATE_ORDER, "catalog_id"))
        .groupBy(*PRODUCT_KEY)
        .agg(
            *[last_non_empty(name, F.col("position")) for name in CATALOG_VALUES],
            F.max_by("lto", "catalog_id").alias("lto"),
        )
        .select(*CATALOG.names)
    )
