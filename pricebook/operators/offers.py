"""Determine which offer applies to an item on a given day.

An offer covers a day if province and item match exactly and ``date_from <= day <= date_to``; the
barcode is ignored. Overlapping offers are ranked by latest start, then earliest end, then
largest savings (nulls last), then lowest ``offer_id``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricebook.functions.columns import all_not_null
from pricebook.operators.intervals import covered_days
from pricebook.operators.joins import lookup_join
from pricebook.schemas import ITEM_KEY


def _precedence(*tie_breakers: Column) -> Column:
    # The largest struct takes precedence. Bitwise NOT reverses integer order without risk of overflow.
    reversed_end = F.bitwise_not(F.unix_date("date_to")).alias("reversed_end")
    return F.struct("date_from", reversed_end, "price_diff", *tie_breakers)


def usable_offers(offers: DataFrame) -> DataFrame:
    """Return the offers with a non-null province and item and a valid date range."""
    return offers.filter(all_not_null(ITEM_KEY)).filter("date_from <= date_to")


def winning_offers(df: DataFrame, offers: DataFrame, day: str) -> DataFrame:
    """Return the top-ranked offer for each covered province, item and ``day`` in ``df``.

    Each row has the number of matching offers, ``offer_count``, and the selected offer's ``offer_id``,
    ``savings`` and ``offer_end``.
    """
    precedence = _precedence(F.bitwise_not("offer_id").alias("reversed_id"))
    return covered_days(df, offers, ITEM_KEY, day, precedence).select(
        *ITEM_KEY,
        day,
        F.col("cover_count").alias("offer_count"),
        F.bitwise_not("best.reversed_id").alias("offer_id"),
        F.col("best.price_diff").alias("savings"),
        F.date_from_unix_date(F.bitwise_not("best.reversed_end")).alias("offer_end"),
    )


def with_winning_offer(df: DataFrame, offers: DataFrame, day: str) -> DataFrame:
    """Left join ``df`` to ``winning_offers``. The added columns are null where no offer covers the day."""
    return lookup_join(df, winning_offers(df, offers, day), [*ITEM_KEY, day])


def apply_offer_savings(catalog: DataFrame, offers: DataFrame) -> DataFrame:
    """Set ``lto`` to the savings of the top-ranked offer on each row's ``price_date``, and add a ``matched`` flag.

    If that offer's savings are null, ``lto`` is set to null. A row with no matching offer keeps its
    ``lto``, even if it has expired.
    """
    best_offers = covered_days(
        catalog, offers, ITEM_KEY, "price_date", _precedence()
    ).selectExpr(
        *ITEM_KEY, "price_date", "best.price_diff AS savings", "true AS covered"
    )
    matched = F.isnotnull("covered")
    return (
        lookup_join(catalog, best_offers, [*ITEM_KEY, "price_date"])
        .withColumns(
            {
                "lto": F.when(matched, F.col("savings")).otherwise(F.col("lto")),
                "matched": matched,
            }
        )
        .drop("savings", "covered")
    )
