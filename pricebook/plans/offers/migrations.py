"""One-off offer table migrations: schema evolution, legacy backfill and test data cleanup."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebook.functions.columns import all_not_null, any_of
from pricebook.operators.joins import lookup_join
from pricebook.operators.merge import action_counts, missing_rows, with_pre_merge_ids
from pricebook.schemas import (
    DATE,
    HOME_PROVINCE,
    LEGACY_OFFER_KEY,
    LEGACY_OFFER_NAMES,
    OFFER_COLUMNS,
    OFFER_KEY,
    OFFER_VALUES,
    TEXT,
    schema_of,
)
from pricebook.sources.stored import StoredTable
from pricebook.sources.tables import JobTables
from pricebook.workspace import run_concurrently

# Item number prefix of the rows left behind by tests run against the production table.
TEST_ITEM_PREFIX = "TEST_UPSERT_"


def migrate_offer_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add date and province columns to the undated offer table, append new offers and return the table.

    Existing files are not rewritten, so their rows read as null in the new columns. The migration is
    idempotent: a rerun skips completed steps.
    """
    tables = JobTables(spark, data_dir, output_dir)
    undated = tables.read("undated_offers")
    table = tables.stored("undated_offers", undated.schema)
    if not table.has("created"):
        table.replace(undated, label="created")
    if not table.has("widened"):
        table.add_columns(
            schema_of(date_from=DATE, date_to=DATE, province=TEXT), label="widened"
        )
    table = StoredTable.open(spark, table.path)
    if not table.has("appended"):
        table.append(
            tables.read("offer_updates").select(*OFFER_COLUMNS), label="appended"
        )
    return table.read().select(*OFFER_COLUMNS)


def migrate_legacy_offers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    province: str = HOME_PROVINCE,
) -> DataFrame:
    """Merge the legacy offer table into the current one without overwriting existing amounts.

    Returns the full table; ``action`` is 'inserted', 'filled' or 'untouched', and inserted rows have an ID
    only in the stored table. Legacy rows with a null item or date go to the ``unmigrated_offers`` table.
    """
    tables = JobTables(spark, data_dir, output_dir)
    offers = tables.stored_copy("offers")
    legacy = tables.read("legacy_offers")
    merged = offers.numbered(merge_legacy_offers(offers.read(), legacy, province))
    write_result, _ = run_concurrently(
        spark,
        lambda: offers.replace(merged, counts=action_counts(["inserted", "filled"])),
        lambda: tables.publish(
            "unmigrated_offers", legacy.filter(~all_not_null(LEGACY_OFFER_KEY))
        ),
    )
    return with_pre_merge_ids(write_result.rows, "offer_id")


def merge_legacy_offers(
    offers: DataFrame, legacy: DataFrame, province: str
) -> DataFrame:
    """Backfill null amounts and insert missing keys into ``offers`` using the latest legacy row per key."""
    amounts = [
        F.max_by(legacy_name, "legacy_id").alias(name)
        for name, legacy_name in LEGACY_OFFER_NAMES.items()
    ]
    latest = (
        legacy.filter(all_not_null(LEGACY_OFFER_KEY))
        .groupBy(*LEGACY_OFFER_KEY)
        .agg(F.lit(province).alias("province"), F.struct(*amounts).alias("former"))
    )
    can_backfill = any_of(
        F.isnull(name) & F.isnotnull(f"former.{name}") for name in OFFER_VALUES
    )
    existing = (
        lookup_join(offers, latest, OFFER_KEY)
        .withColumn("action", F.when(can_backfill, "filled").otherwise("untouched"))
        .withColumns(
            {name: F.coalesce(name, f"former.{name}") for name in OFFER_VALUES}
        )
        .drop("former")
    )
    inserted = missing_rows(offers, latest, OFFER_KEY).select(
        *OFFER_KEY, "former.*", F.lit("inserted").alias("action")
    )
    return existing.unionByName(inserted, allowMissingColumns=True)


def delete_offers_by_prefix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    prefix: str = TEST_ITEM_PREFIX,
) -> DataFrame:
    """Delete legacy offers whose item number starts with ``prefix`` and return the remaining rows."""
    legacy = JobTables(spark, data_dir, output_dir).stored_copy("legacy_offers")
    return legacy.replace(
        without_item_prefix(legacy.read(), prefix), counts={"remaining": F.count("*")}
    ).rows


def without_item_prefix(offers: DataFrame, prefix: str) -> DataFrame:
    """Filter out offers whose item number starts with ``prefix``, keeping rows with a null item number.

    The prefix is a SQL LIKE pattern, so ``_`` matches any single character.
    """
    item = F.col("cspcid")
    return offers.filter(item.isNull() | ~item.like(f"{prefix}%"))
