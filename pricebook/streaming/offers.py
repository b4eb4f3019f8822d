"""Streaming jobs that keep offers and savings up to date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricebook.functions.columns import all_not_null
from pricebook.functions.values import last_non_null, update_position
from pricebook.operators.joins import lookup_join
from pricebook.operators.offers import apply_offer_savings, with_winning_offer
from pricebook.schemas import (
    AMOUNT,
    ID,
    ITEM_KEY,
    OFFER_COLUMNS,
    OFFER_KEY,
    OFFER_VALUES,
    PRODUCT_KEY,
    UPDATE_ORDER,
    schema_of,
)
from pricebook.sources.tables import JobTables
from pricebook.streaming.batches import (
    append_stream,
    process_available_batches,
    upsert_stream_aggregate,
)
from pricebook.workspace import run_concurrently


def current_offers(updates: DataFrame) -> DataFrame:
    """Return one row per non-null offer key, with its last non-null amounts in update order and its row count."""
    return (
        updates.filter(all_not_null(OFFER_KEY))
        .withColumn("position", update_position())
        .groupBy(*OFFER_KEY)
        .agg(
            *[last_non_null(name, F.col("position")) for name in OFFER_VALUES],
            F.count("*").alias("row_count"),
            F.min("arrived_at").alias("first_arrival"),
            F.max("arrived_at").alias("last_arrival"),
        )
        .select(*OFFER_COLUMNS, "row_count", "first_arrival", "last_arrival")
    )


def stream_offer_state(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert a stream of new and updated offers into one row per offer, holding its last non-null amounts.

    Rows with a missing item or date are written to the ``incomplete_offers`` table.
    """
    tables = JobTables(spark, data_dir, output_dir)
    updates = tables.stream("offer_updates", files_per_batch)
    offers = current_offers(updates)
    incomplete_offers = updates.filter(~all_not_null(OFFER_KEY))
    offers_table = tables.stored("current_offers", offers.schema)
    quarantine_table = tables.stored("incomplete_offers", updates.schema)
    run_concurrently(
        spark,
        lambda: upsert_stream_aggregate(
            offers, tables, "offer-state", offers_table, OFFER_KEY
        ),
        lambda: append_stream(
            incomplete_offers, tables, "incomplete-offers", quarantine_table
        ),
    )
    return offers_table.read()


def stream_offer_stamp(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Enrich each incoming price row with the offer valid on its list date and append it to a stored table."""
    tables = JobTables(spark, data_dir, output_dir)
    columns = [*UPDATE_ORDER, "province", *PRODUCT_KEY, "price_date", "wholesale"]
    prices = tables.stream("price_updates", files_per_batch).select(*columns)
    offers = tables.read("offers")
    target_table = tables.stored(
        "stamped_prices",
        StructType([*prices.schema, *schema_of(offer_id=ID, lto=AMOUNT)]),
    )

    def enrich_batch(batch_df: DataFrame) -> DataFrame:
        enriched_df = with_winning_offer(
            batch_df, _filter_to_batch_items(offers, batch_df), "price_date"
        )
        return enriched_df.select(*columns, "offer_id", F.col("savings").alias("lto"))

    append_stream(prices, tables, "offer-stamp", target_table, enrich_batch)
    return target_table.read()


def stream_restamp_catalog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update the catalog's savings incrementally, applying streamed offer updates on top of the stored offers.

    Each offer uses its latest streamed savings, falling back to the maximum stored value. The full catalog is
    recomputed when the stream starts, or resumes after another job's write. Each micro-batch upserts only the
    rows for the items it contains.
    """
    tables = JobTables(spark, data_dir, output_dir)
    stored_offers = tables.read("offers").select(*OFFER_KEY, "price_diff")
    updates = current_offers(tables.stream("offer_updates", files_per_batch))
    updates = updates.select(*OFFER_KEY, F.col("price_diff").alias("streamed"))
    streamed_offers = tables.stored("streamed_offers", updates.schema)

    def read_all_offers() -> DataFrame:
        return stored_offers.unionByName(
            streamed_offers.read(), allowMissingColumns=True
        )

    base_catalog = tables.stored_copy("price_catalog")
    if not base_catalog.newest_label().startswith("restamp-catalog"):
        base_catalog.replace(
            apply_offer_savings(
                base_catalog.read(), _current_savings(read_all_offers())
            ),
            label="restamp-catalog-start",
        )
    catalog = tables.stored(
        "price_catalog", StructType(list(base_catalog.schema)).add("matched", "boolean")
    )

    def upsert_batch(batch_df: DataFrame, label: str) -> None:
        batch_df = streamed_offers.upsert(batch_df, OFFER_KEY, label=label).rows
        table = catalog.pinned()
        updated_df = apply_offer_savings(
            _filter_to_batch_items(table.read(), batch_df),
            _current_savings(_filter_to_batch_items(read_all_offers(), batch_df)),
        )
        table.upsert(updated_df, [table.id_column], label=label)

    process_available_batches(
        updates, tables, "restamp-catalog", upsert_batch, "update"
    )
    return catalog.read().select(
        "catalog_id", "province", *PRODUCT_KEY, "price_date", "lto", "matched"
    )


def _filter_to_batch_items(df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Semi-join ``df`` to the item keys in ``batch_df`` to limit the shuffle for small batches."""
    return lookup_join(df, batch_df.select(*ITEM_KEY).distinct(), ITEM_KEY, "left_semi")


def _current_savings(offers: DataFrame) -> DataFrame:
    return offers.groupBy(*OFFER_KEY).agg(
        F.coalesce(F.max("streamed"), F.max("price_diff")).alias("price_diff")
    )
