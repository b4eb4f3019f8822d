"""Preview the effect of pending price batches on the catalog.

If a product has several catalog rows, these audits use the one with the lowest ``catalog_id``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebook.functions.columns import all_not_null, any_of
from pricebook.functions.values import has_value
from pricebook.operators.scans import first_non_null, last_non_null, with_preceding
from pricebook.schemas import CATALOG_VALUES, PRICE_VALUES, PRODUCT_KEY, UPDATE_ORDER
from pricebook.sources.tables import read_table


def _read_catalog_and_updates(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "price_catalog"), read_table(
        spark, data_dir, "price_updates"
    )


def replay_updates(
    catalog: DataFrame, updates: DataFrame, fields: Sequence[str] = CATALOG_VALUES
) -> DataFrame:
    """Return each update that has a complete key, adding its product's prior ``fields`` as ``old_<field>``.

    Empty values in the update are converted to null. ``inserts`` flags the update that creates a product.
    """
    # Catalog rows sort before all updates, and a product's first row provides its initial state. If that row
    # is an update, the state needs only its empty values, since the others are forward-filled anyway.
    existing = catalog.select(
        *PRODUCT_KEY, "catalog_id", F.struct(*fields).alias("state")
    )
    empty_values = F.struct(
        *[F.when(~has_value(F.col(name)), F.col(name)).alias(name) for name in fields]
    )
    incoming = updates.select(
        *PRODUCT_KEY, *UPDATE_ORDER, *fields, empty_values.alias("state")
    )
    combined = incoming.replace("", None, list(fields)).unionByName(
        existing, allowMissingColumns=True
    )
    with_prior_state = with_preceding(
        combined.filter(all_not_null(PRODUCT_KEY)),
        PRODUCT_KEY,
        [*UPDATE_ORDER, "catalog_id"],
        start=first_non_null("state"),
        **{f"set_{name}": last_non_null(name) for name in fields},
    )
    return with_prior_state.filter("batch_id IS NOT NULL").select(
        *UPDATE_ORDER,
        *PRODUCT_KEY,
        F.isnull("start").alias("inserts"),
        *fields,
        *[
            F.coalesce(f"set_{name}", f"start.{name}").alias(f"old_{name}")
            for name in fields
        ],
    )


def _is_changed(field: str) -> Column:
    return F.isnotnull(field) & ~F.equal_null(field, f"old_{field}")


def catalog_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an audit trail of every field the pending updates would change, with its old and new values."""
    return list_field_changes(*_read_catalog_and_updates(spark, data_dir))


def list_field_changes(catalog: DataFrame, updates: DataFrame) -> DataFrame:
    """Return one row per update and changed field, with old and new values as strings. Inserts are excluded."""

    def build_change_struct(field: str) -> Column:
        old = F.col(f"old_{field}").cast("string")
        new = F.col(field).cast("string")
        return F.struct(
            F.lit(field).alias("field_name"),
            old.alias("old_value"),
            new.alias("new_value"),
        )

    changes = F.array(
        *[
            F.when(_is_changed(field), build_change_struct(field))
            for field in CATALOG_VALUES
        ]
    )
    return (
        replay_updates(catalog, updates)
        .filter("NOT inserts")
        .select(*UPDATE_ORDER, *PRODUCT_KEY, F.inline(changes))
        .filter("field_name IS NOT NULL")
        .select(*UPDATE_ORDER, "field_name", *PRODUCT_KEY, "old_value", "new_value")
    )


def catalog_batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each price batch that lack a key, insert a product, update one or change nothing."""
    return count_batch_effects(*_read_catalog_and_updates(spark, data_dir))


def count_batch_effects(catalog: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each batch's ``row_count``, split into ``keyless``, ``inserted``, ``changed`` and ``unchanged``."""
    has_changes = any_of(map(_is_changed, CATALOG_VALUES))
    effect = (
        F.when(F.col("inserts"), "inserted")
        .when(has_changes, "changed")
        .otherwise("unchanged")
    )
    keyed = replay_updates(catalog, updates).select("batch_id", effect.alias("effect"))
    keyless = updates.filter(~all_not_null(PRODUCT_KEY)).select(
        "batch_id", F.lit("keyless").alias("effect")
    )
    counts = [
        F.count_if(F.col("effect") == name).alias(name)
        for name in ("keyless", "inserted", "changed", "unchanged")
    ]
    return (
        keyed.union(keyless)
        .groupBy("batch_id")
        .agg(F.count("*").alias("row_count"), *counts)
    )


def catalog_rollbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the updates that would overwrite a newer list's price with one from an older list.

    Loads apply files in the order given, so a late-arriving list silently reverts prices.
    """
    return find_rollbacks(*_read_catalog_and_updates(spark, data_dir))


def find_rollbacks(catalog: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the updates that change a non-null ``wholesale`` price set by a newer list.

    An update without a price changes its product's ``price_date`` but not its price, so each price is
    tracked in a struct with its own date.
    """
    dated_price = F.when(F.isnotnull("wholesale"), F.struct("price_date", "wholesale"))
    return (
        replay_updates(
            catalog.withColumn("price", dated_price),
            updates.withColumn("price", dated_price),
            ["price"],
        )
        .selectExpr(
            *UPDATE_ORDER,
            *PRODUCT_KEY,
            "old_price.price_date AS old_price_date",
            "price.price_date",
            "old_price.wholesale AS old_wholesale",
            "price.wholesale",
        )
        .filter("price_date < old_price_date AND wholesale <> old_wholesale")
    )


def catalog_retained_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the values that a merge retains only because the product's last update left them empty."""
    return find_retained_values(*_read_catalog_and_updates(spark, data_dir))


def find_retained_values(catalog: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each product's retained fields with their source: the last update that set them, or the catalog row."""
    fields = [name for name in PRICE_VALUES if name != "price_date"]
    combined = updates.unionByName(catalog, allowMissingColumns=True).select(
        *PRODUCT_KEY,
        "catalog_id",
        F.when(F.isnotnull("batch_id"), F.struct(*UPDATE_ORDER, "price_date")).alias(
            "update"
        ),
        F.struct(
            "price_date", *[has_value(F.col(name)).alias(name) for name in fields]
        ).alias("has"),
    )
    products = (
        combined.filter(all_not_null(PRODUCT_KEY))
        .groupBy(*PRODUCT_KEY)
        .agg(
            F.max("update").alias("last_update"),
            F.min_by("has", "catalog_id").alias("stored"),
            *[
                F.max(F.when(F.col(f"has.{name}"), F.col("update"))).alias(name)
                for name in fields
            ],
        )
    )
    field_sources = [
        F.struct(
            F.lit(name).alias("field_name"),
            F.col(name).alias("source"),
            F.col(f"stored.{name}").alias("kept"),
        )
        for name in fields
    ]
    return (
        products.filter("last_update IS NOT NULL")
        .select(
            *PRODUCT_KEY, "last_update", "stored", F.inline(F.array(*field_sources))
        )
        .filter("coalesce(source < last_update, kept)")
        .selectExpr(
            *PRODUCT_KEY,
            "field_name",
            "source.batch_id AS source_batch_id",
            "source.row_no AS source_row_no",
            "if(source IS NULL, stored.price_date, source.price_date) AS source_date",
        )
    )
