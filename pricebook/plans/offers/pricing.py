"""Jobs that join offers to historical list prices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebook.functions.columns import all_not_null
from pricebook.operators.intervals import as_of_join, look_back
from pricebook.operators.joins import lookup_join
from pricebook.operators.offers import winning_offers, with_winning_offer
from pricebook.schemas import AMOUNT, HOME_PROVINCE, ITEM_KEY, PRODUCT_KEY
from pricebook.sources.tables import read_table


def _read_province_offers(
    spark: SparkSession, data_dir: str, province: str
) -> DataFrame:
    return read_table(spark, data_dir, "offers").filter(F.col("province") == province)


def history_with_offers(
    spark: SparkSession, data_dir: str, province: str = HOME_PROVINCE
) -> DataFrame:
    """Enrich each history row with the offer effective on its list date, assuming it belongs to ``province``."""
    history = read_table(spark, data_dir, "price_history").withColumn(
        "province", F.lit(province)
    )
    return with_winning_offer(
        history, _read_province_offers(spark, data_dir, province), "price_date"
    ).select(
        "history_id",
        *PRODUCT_KEY,
        "price_date",
        "wholesale",
        F.zeroifnull("offer_count").alias("offer_count"),
        "offer_id",
        F.col("savings").alias("lto"),
    )


def quote_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product's list price and the item's savings as of each lookup's start date."""
    lookups = read_table(spark, data_dir, "lookups").withColumnRenamed(
        "date_from", "day"
    )
    return quote(
        lookups,
        read_table(spark, data_dir, "price_history"),
        read_table(spark, data_dir, "offers"),
    )


def quote(lookups: DataFrame, history: DataFrame, offers: DataFrame) -> DataFrame:
    """Return one row per ``lookup_id`` with the latest price on or before ``day`` and that day's effective offer.

    If a list has multiple prices, the last one loaded is used. The price and offer are looked up independently.
    """
    lookups = lookups.select("lookup_id", "province", *PRODUCT_KEY, "day")
    price = F.struct(
        F.max("price_date").alias("list_date"),
        F.max_by("wholesale", "history_id").alias("wholesale"),
    )
    with_prices = as_of_join(
        lookups.distinct(),
        history.filter("wholesale IS NOT NULL"),
        PRODUCT_KEY,
        day="day",
        fact_day="price_date",
        selective=True,
        listed=look_back(price),
    )
    best_offers = winning_offers(lookups, offers, "day")
    return lookup_join(with_prices, best_offers, [*ITEM_KEY, "day"]).select(
        "lookup_id", "listed.*", "offer_id", "savings"
    )


def offer_price_check(
    spark: SparkSession, data_dir: str, province: str = HOME_PROVINCE
) -> DataFrame:
    """Infer whether each offer's quoted price is before or after savings, since the sheets do not specify this."""
    return find_quote_basis(
        _read_province_offers(spark, data_dir, province),
        read_table(spark, data_dir, "price_history"),
    )


def find_quote_basis(offers: DataFrame, history: DataFrame) -> DataFrame:
    """Compare each quoted price with the item's list prices, across all barcodes, as of the offer's start date."""
    prices = (
        history.selectExpr("cspcid", "price_date AS list_date", "wholesale")
        .filter(all_not_null(["cspcid", "list_date", "wholesale"]))
        .distinct()
    )
    price_range = F.struct(
        F.max("list_date").alias("list_date"),
        F.min("wholesale").alias("min_wholesale"),
        F.max("wholesale").alias("max_wholesale"),
    )
    quotes = offers.filter(all_not_null(["cspcid", "date_from", "new_price"]))
    quotes = as_of_join(
        quotes,
        prices,
        ["cspcid"],
        "date_from",
        fact_day="list_date",
        listed=look_back(price_range),
    )
    candidates = {
        "as_quoted": F.col("new_price"),
        "plus_savings": F.try_add("new_price", "price_diff").try_cast(AMOUNT),
    }
    quotes = quotes.withColumns(candidates).select(
        "offer_id", "cspcid", "listed.*", *candidates
    )
    for candidate in candidates:
        price_lookup = prices.withColumnRenamed("wholesale", candidate).withColumn(
            f"listed_{candidate}", F.lit(True)
        )
        quotes = lookup_join(quotes, price_lookup, ["cspcid", "list_date", candidate])
    basis = (
        F.when(F.isnull("list_date"), "no_list")
        .when(F.col("listed_as_quoted"), "before_savings")
        .when(F.col("listed_plus_savings"), "after_savings")
        .otherwise("differs")
    )
    return quotes.select(
        "offer_id", "list_date", "min_wholesale", "max_wholesale", basis.alias("basis")
    )


def price_rise_before_offer(
    spark: SparkSession,
    data_dir: str,
    province: str = HOME_PROVINCE,
    days_before: int = 60,
) -> DataFrame:
    """Find offers that start shortly after a price increase, and flag whether the increase cancels the savings."""
    history = read_table(spark, data_dir, "price_history")
    return find_rises_before_offers(
        _read_province_offers(spark, data_dir, province), history, days_before
    )


def find_rises_before_offers(
    offers: DataFrame, history: DataFrame, days_before: int
) -> DataFrame:
    """Return offers whose item has a higher list price on the start date than ``days_before`` days earlier.

    An item's price on a list is the minimum positive price across its barcodes.
    """
    list_price = F.struct(F.max("price_date"), F.min("wholesale").alias("price"))
    with_prices = as_of_join(
        offers.filter("price_diff > 0"),
        history.filter("wholesale > 0"),
        ["cspcid"],
        day="date_from",
        fact_day="price_date",
        earlier=look_back(list_price, days=days_before),
        at_start=look_back(list_price),
    )
    return with_prices.filter("at_start.price > earlier.price").selectExpr(
        "offer_id",
        "cspcid",
        "date_from",
        "price_diff",
        "earlier.price AS price_before",
        "at_start.price AS price_at_start",
        "at_start.price - earlier.price >= price_diff AS cancels_savings",
    )
