"""Offer date range analysis: overlaps, effective periods, contiguous runs and daily totals.

Offers are never joined pairwise or exploded into days. Rows are reduced to one per key and day before any
window function runs, so partitions stay small even under skew, such as one item with a third of all offers.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricebook.operators.joins import lookup_join
from pricebook.operators.offers import usable_offers, winning_offers
from pricebook.schemas import ITEM_KEY
from pricebook.sources.tables import read_table
from pricebook.workspace import materialize


def offer_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offers that overlap others for the same item, and count the overlaps with conflicting savings."""
    return count_overlaps(read_table(spark, data_dir, "offers"))


def count_overlaps(offers: DataFrame) -> DataFrame:
    """Return overlapping offers with their ``overlap_count`` and ``conflict_count``.

    The number of offers overlapping a range is the number started by its end date minus the number ended
    before its start date. This is computed for all of the item's offers and for those with the same savings.
    """
    offers = usable_offers(offers)
    savings_key = [*ITEM_KEY, "price_diff"]
    events = offers.selectExpr(
        *savings_key,
        "stack(2, date_from, 1, 0, date_to, 0, 1) AS (day, starting, ending)",
    )
    totals = lookup_join(
        _running_totals(events, savings_key, "alike"),
        _running_totals(events, ITEM_KEY, "all"),
        [*ITEM_KEY, "day"],
    )
    totals = materialize(totals, "offer-totals")
    for date_column, metric in (("date_from", "ended"), ("date_to", "started")):
        date_totals = totals.select(
            *savings_key,
            F.col("day").alias(date_column),
            f"all_{metric}",
            f"alike_{metric}",
        )
        offers = lookup_join(
            offers, date_totals, [*savings_key, date_column], nulls_match=True
        )
    return offers.selectExpr(
        "offer_id",
        "province",
        "cspcid",
        "date_from",
        "date_to",
        "all_started - all_ended - 1 AS overlap_count",
        "(all_started - all_ended) - (alike_started - alike_ended) AS conflict_count",
    ).filter("overlap_count > 0")


def _running_totals(events: DataFrame, keys: Sequence[str], prefix: str) -> DataFrame:
    """Count offers per key started by each day (``<prefix>_started``) and ended before it (``<prefix>_ended``)."""
    running_window = Window.partitionBy(*keys).orderBy("day")
    return events.groupBy(*keys, "day").agg(
        F.sum(F.sum("starting")).over(running_window).alias(f"{prefix}_started"),
        (F.sum(F.sum("ending")).over(running_window) - F.sum("ending")).alias(
            f"{prefix}_ended"
        ),
    )


def offer_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten offers into non-overlapping periods, each with a single effective offer."""
    return flatten_offers(read_table(spark, data_dir, "offers"))


def flatten_offers(offers: DataFrame) -> DataFrame:
    """Return the maximal date ranges with the same effective offer, per province and item.

    The effective offer can only change on an offer's start date or on the day after an offer ends.
    """
    offers = usable_offers(offers)
    boundary_dates = offers.select(
        *ITEM_KEY,
        F.explode(F.array("date_from", F.date_add("date_to", 1))).alias("day"),
    )
    day_window = Window.partitionBy(*ITEM_KEY).orderBy("day")
    return (
        winning_offers(boundary_dates, offers, "day")
        .withColumn(
            "takes_over", ~F.equal_null("offer_id", F.lag("offer_id").over(day_window))
        )
        .filter("takes_over")
        .withColumn(
            "valid_to",
            F.least("offer_end", F.date_sub(F.lead("day").over(day_window), 1)),
        )
        .selectExpr(
            "province",
            "cspcid",
            "day AS valid_from",
            "valid_to",
            "offer_id",
            "savings AS price_diff",
        )
    )


def offer_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge back-to-back offers into contiguous runs to identify items that are almost always discounted."""
    return merge_contiguous_offers(read_table(spark, data_dir, "offers"))


def merge_contiguous_offers(offers: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent offer date ranges per province and item (gaps and islands)."""
    start_window = Window.partitionBy(*ITEM_KEY).orderBy("date_from")
    is_run_start = F.expr("covered_until IS NULL OR date_from > covered_until + 1")
    return (
        usable_offers(offers)
        .groupBy(*ITEM_KEY, "date_from")
        .agg(
            F.max("date_to").alias("date_to"),
            F.count("*").alias("offers"),
            F.max("price_diff").alias("savings"),
        )
        .withColumn(
            "covered_until",
            F.max("date_to").over(
                start_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .withColumn(
            "run_from",
            F.max(F.when(is_run_start, F.col("date_from"))).over(start_window),
        )
        .groupBy("province", "cspcid", "run_from")
        .agg(
            F.max("date_to").alias("run_to"),
            (F.datediff(F.max("date_to"), "run_from") + 1).alias("day_count"),
            F.sum("offers").alias("offer_count"),
            F.max("savings").alias("max_savings"),
        )
    )


def daily_active_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active items and active, starting and ending offers per province and day."""
    return offer_calendar(read_table(spark, data_dir, "offers"))


def offer_calendar(offers: DataFrame) -> DataFrame:
    """Return daily counts from each province's first to last offer start date, including days without offers."""
    offer_deltas = usable_offers(offers).selectExpr(
        "province",
        "stack(3, date_from, 1, 1, 0, date_to, 0, 0, 1, date_to + 1, -1, 0, 0) AS (day, offers, starting, ending)",
    )
    # An item's runs never overlap, so the number of active runs equals the number of distinct active items.
    item_deltas = merge_contiguous_offers(offers).selectExpr(
        "province", "stack(2, run_from, 1, run_to + 1, -1) AS (day, items)"
    )
    daily_deltas = (
        offer_deltas.unionByName(item_deltas, allowMissingColumns=True)
        .groupBy("province", "day")
        .agg(
            *[
                F.zeroifnull(F.sum(name)).alias(name)
                for name in ("offers", "items", "starting", "ending")
            ]
        )
    )
    province_window = Window.partitionBy("province")
    day_window = province_window.orderBy("day")
    window_columns = {
        "active_offers": F.sum("offers").over(day_window),
        "active_items": F.sum("items").over(day_window),
        "unchanged_until": F.date_sub(F.lead("day").over(day_window), 1),
        "last_start": F.max(F.when(F.col("starting") > 0, F.col("day"))).over(
            province_window
        ),
    }
    return (
        daily_deltas.withColumns(window_columns)
        .filter("day <= last_start")
        .selectExpr(
            "*",
            "explode(sequence(0, datediff(least(unchanged_until, last_start), day))) AS days_later",
        )
        .selectExpr(
            "province",
            "day + days_later AS offer_day",
            "active_offers",
            "active_items",
            "if(days_later = 0, starting, 0) AS starting",
            "if(days_later = 0, ending, 0) AS ending",
        )
    )
