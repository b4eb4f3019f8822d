"""Jobs that merge typed offer batches into the offer table and look up offers by key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebook.operators.joins import lookup_join
from pricebook.operators.merge import (
    OFFER_RULE,
    action_counts,
    count_batch_changes,
    missing_rows,
    update_matched,
    upsert_batches,
    with_pre_merge_ids,
)
from pricebook.schemas import OFFER_KEY, OFFER_VALUES
from pricebook.sources.tables import JobTables, read_table


def merge_offer_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert all offer batches into the offer table at once, with the same result as loading them sequentially.

    Returns the full table, with ``action`` set to 'inserted', 'updated' or 'untouched' for each row.
    Inserted rows have an ID only in the stored table.
    """
    tables = JobTables(spark, data_dir, output_dir)
    offers = tables.stored_copy("offers")
    merged = upsert_batches(offers.read(), tables.read("offer_updates"), OFFER_RULE)
    return with_pre_merge_ids(
        offers.replace(offers.numbered(merged), counts=action_counts()).rows, "offer_id"
    )


def update_matched_offers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply staged updates to existing offers without inserting new ones, and return the full table."""
    tables = JobTables(spark, data_dir, output_dir)
    offers = tables.stored_copy("offers")
    updated = update_matched(offers.read(), tables.read("offer_updates"), OFFER_RULE)
    return offers.replace(updated, counts={"matched": F.count_if("matched")}).rows


def insert_missing_offers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append staged offers with new keys and return the inserted rows. Existing offers are unchanged."""
    tables = JobTables(spark, data_dir, output_dir)
    offers = tables.stored_copy("offers")
    new_offers = missing_rows(
        offers.read(), tables.read("offer_updates").drop("arrived_at"), OFFER_KEY
    )
    return offers.append(
        offers.numbered(new_offers), counts={"inserted": F.count("*")}
    ).rows.drop("offer_id")


def offer_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, inserts and updates in each offer batch, assuming the batches are loaded in order."""
    updates = read_table(spark, data_dir, "offer_updates")
    return count_batch_changes(
        read_table(spark, data_dir, "offers"), updates, OFFER_KEY
    )


def offer_key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of exact key matches for each lookup, with the amounts of the oldest matching offer."""
    return look_up_offers(
        read_table(spark, data_dir, "lookups"), read_table(spark, data_dir, "offers")
    )


def look_up_offers(lookups: DataFrame, offers: DataFrame) -> DataFrame:
    """Return one row per ``lookup_id``, deduplicating retries, with its oldest match (lowest ``offer_id``)."""
    offers_by_key = offers.groupBy(*OFFER_KEY).agg(
        F.count("*").alias("matches"),
        F.min("offer_id").alias("offer_id"),
        *[F.min_by(name, "offer_id").alias(name) for name in OFFER_VALUES],
    )
    return lookup_join(
        lookups.select("lookup_id", *OFFER_KEY).distinct(), offers_by_key, OFFER_KEY
    ).select(
        "lookup_id",
        F.zeroifnull("matches").alias("match_count"),
        "offer_id",
        *OFFER_VALUES,
    )
