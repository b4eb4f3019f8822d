"""Catalog maintenance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebook.functions.columns import all_not_null
from pricebook.operators.copies import deduplication_metrics, deduplicate_by_rank
from pricebook.schemas import PRODUCT_KEY
from pricebook.sources.tables import JobTables

# Rows without a complete key are duplicates of the same price list line if these columns are equal.
KEYLESS_DEDUP_KEY = (
    *PRODUCT_KEY,
    "description",
    "size_id",
    "multiple",
    "supplier",
    "province",
)


def compact_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rewrite the catalog, deduplicating rows that are missing an item number or barcode.

    These rows never match on the merge key, so every load inserts them again.
    """
    catalog = JobTables(spark, data_dir, output_dir).stored_copy("price_catalog")
    return catalog.replace(
        deduplicate_keyless_rows(catalog.read()), counts=deduplication_metrics()
    ).rows


def deduplicate_keyless_rows(catalog: DataFrame) -> DataFrame:
    """Keep all rows with a complete key and deduplicate the rest, preferring the row from the latest list.

    Ties go to the row loaded last. ``copies`` is the number of rows in each duplicate group.
    """
    has_key = all_not_null(PRODUCT_KEY)
    deduplicated = deduplicate_by_rank(
        catalog.filter(~has_key),
        KEYLESS_DEDUP_KEY,
        F.struct("price_date", "catalog_id"),
    )
    return (
        catalog.filter(has_key).withColumn("copies", F.lit(1)).unionByName(deduplicated)
    )
