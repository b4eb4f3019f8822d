"""Jobs that join offers to the catalog to report unmatched offers and discounts by supplier."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebook.functions.columns import all_not_null
from pricebook.operators.intervals import as_of_join, look_ahead
from pricebook.operators.joins import lookup_join
from pricebook.schemas import ITEM_KEY, OFFER_KEY
from pricebook.sources.tables import read_table


def unmatched_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return offers that match no catalog row, each with the first applicable reason."""
    return explain_unmatched(
        read_table(spark, data_dir, "offers"),
        read_table(spark, data_dir, "price_catalog"),
    )


def explain_unmatched(offers: DataFrame, catalog: DataFrame) -> DataFrame:
    """Assign a reason code to each offer with no catalog match.

    An offer matches if its item's first price date on or after ``date_from`` is no later than ``date_to``.
    """
    catalog = catalog.select(*ITEM_KEY, "price_date")
    next_date = look_ahead(F.min("price_date"))
    unmatched = as_of_join(
        offers,
        catalog,
        ITEM_KEY,
        day="date_from",
        fact_day="price_date",
        next_date=next_date,
    )
    unmatched = unmatched.filter("(next_date <= date_to) IS NOT TRUE")
    for join_keys, flag in ((ITEM_KEY, "known_here"), (["cspcid"], "known_anywhere")):
        unmatched = lookup_join(
            unmatched,
            catalog.select(*join_keys, F.lit(True).alias(flag)).distinct(),
            join_keys,
        )
    reason = (
        F.when(~all_not_null(OFFER_KEY), "null_key")
        .when(F.col("date_from") > F.col("date_to"), "reversed")
        .when(F.isnull("known_anywhere"), "unknown_item")
        .when(F.isnull("known_here"), "other_province")
        .otherwise("out_of_range")
    )
    return unmatched.select("offer_id", "province", "cspcid", reason.alias("reason"))


def supplier_offer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report discount frequency and size per supplier and quarter."""
    return summarise_by_supplier(
        read_table(spark, data_dir, "offers"),
        read_table(spark, data_dir, "price_catalog"),
    )


def summarise_by_supplier(offers: DataFrame, catalog: DataFrame) -> DataFrame:
    """Aggregate offers by supplier and start quarter.

    Each item is attributed to its latest non-empty supplier in the catalog, or to ``''`` if it has none.
    """
    suppliers = (
        catalog.filter("supplier <> ''")
        .groupBy("cspcid")
        .agg(
            F.max_by("supplier", F.struct("price_date", "catalog_id")).alias("supplier")
        )
    )
    quarterly_item_stats = (
        offers.filter(all_not_null(["cspcid", "date_from"]))
        .groupBy("cspcid", F.trunc("date_from", "quarter").alias("quarter_start"))
        .agg(
            F.count("*").alias("offers"),
            F.count("price_diff").alias("known"),
            F.sum("price_diff").alias("total"),
            F.max("price_diff").alias("largest"),
        )
    )
    return (
        quarterly_item_stats.join(suppliers, "cspcid", "left")
        .fillna("", ["supplier"])
        .groupBy("supplier", "quarter_start")
        .agg(
            F.sum("offers").alias("offer_count"),
            F.count("*").alias("item_count"),
            F.try_divide(F.sum("total").cast("double"), F.sum("known")).alias(
                "mean_savings"
            ),
            F.max("largest").alias("max_savings"),
        )
    )
