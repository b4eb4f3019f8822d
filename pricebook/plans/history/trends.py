"""Price and assortment changes between consecutive price lists.

The history is first deduplicated to one row per product and list, so per-product window partitions and
the table of lists are both bounded by the number of calendar days.
"""

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from pricebook.functions.columns import all_not_null
from pricebook.operators.joins import lookup_join
from pricebook.operators.scans import rank_amounts
from pricebook.schemas import PRODUCT_KEY
from pricebook.sources.tables import read_table
from pricebook.workspace import materialize


def _date_window(*keys: str) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("price_date")


def listings(history: DataFrame) -> DataFrame:
    """Return the distinct combinations of product and list date."""
    return (
        history.filter(all_not_null([*PRODUCT_KEY, "price_date"]))
        .select(*PRODUCT_KEY, "price_date")
        .distinct()
    )


def price_steps(history: DataFrame) -> DataFrame:
    """Return ``new_price``, ``product_group``, ``previous_date`` and ``old_price`` for each product and list.

    Only positive prices are used, and duplicates within a list resolve to the row loaded last.
    ``ratio`` is ``new_price / old_price``.
    """
    return (
        history.filter(all_not_null([*PRODUCT_KEY, "price_date"]))
        .filter("wholesale > 0")
        .groupBy(*PRODUCT_KEY, "price_date")
        .agg(
            F.max_by("wholesale", "history_id").alias("new_price"),
            F.max_by("product_group", "history_id").alias("product_group"),
        )
        .withColumns(
            {
                "previous_date": F.lag("price_date").over(_date_window(*PRODUCT_KEY)),
                "old_price": F.lag("new_price").over(_date_window(*PRODUCT_KEY)),
            }
        )
        .withColumn(
            "ratio",
            F.col("new_price").cast("double") / F.col("old_price").cast("double"),
        )
    )


def _index_list_dates(df: DataFrame) -> DataFrame:
    """Number the list dates and add the previous and next date. The result is broadcast: at most one row per day."""
    return F.broadcast(
        df.select("price_date")
        .distinct()
        .select(
            "price_date",
            F.row_number().over(_date_window()).alias("list_no"),
            F.lag("price_date").over(_date_window()).alias("list_before"),
            F.lead("price_date").over(_date_window()).alias("list_after"),
        )
    )


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every product price change, ranked within its list by absolute difference."""
    return rank_price_changes(read_table(spark, data_dir, "price_history"))


def rank_price_changes(history: DataFrame) -> DataFrame:
    """Rank the ``price_steps`` rows whose price changed. The largest change has ``move_rank`` 1; ties share a rank."""
    columns = [
        *PRODUCT_KEY,
        "price_date",
        "previous_date",
        "old_price",
        "new_price",
        "ratio",
    ]
    abs_change = F.abs(F.col("new_price") - F.col("old_price")).alias("move")
    changes = materialize(
        price_steps(history).select(*columns, abs_change).filter("move > 0"),
        "price-changes",
    )
    ranks = rank_amounts(changes, ["price_date"], "move")
    return lookup_join(changes, ranks, ["price_date", "move"]).selectExpr(
        *columns, "total - below - equal + 1 AS move_rank"
    )


def list_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each list's new, retained, relisted and dropped products relative to the previous list."""
    return count_turnover(read_table(spark, data_dir, "price_history"))


def count_turnover(history: DataFrame) -> DataFrame:
    """Return turnover counts per list. Products are grouped by their last-seen date to avoid a self-join."""
    list_counts = (
        listings(history)
        .withColumn("last_seen", F.lag("price_date").over(_date_window(*PRODUCT_KEY)))
        .groupBy("price_date", "last_seen")
        .agg(
            F.count("*").alias("products"),
            F.count_if(F.isnull("last_seen")).alias("newcomers"),
        )
        .groupBy("price_date")
        .agg(
            F.sum("products").alias("listed"),
            F.sum("newcomers").alias("first_listed"),
            F.max(F.struct("last_seen", "products")).alias("most_recent"),
        )
    )
    previous_list_columns = {
        "previous_date": F.lag("price_date").over(_date_window()),
        "listed_before": F.lag("listed", default=0).over(_date_window()),
    }
    return (
        list_counts.withColumns(previous_list_columns)
        .withColumn(
            "kept",
            F.expr(
                "if(most_recent.last_seen = previous_date, most_recent.products, 0)"
            ),
        )
        .selectExpr(
            "price_date",
            "previous_date",
            "listed",
            "first_listed",
            "kept",
            "listed - first_listed - kept AS returned",
            "listed_before - kept AS dropped",
        )
    )


def listing_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each product was listed and delisted; the catalog keeps delisted products and cannot show this."""
    return find_listing_spells(read_table(spark, data_dir, "price_history"))


def find_listing_spells(history: DataFrame) -> DataFrame:
    """Return one row per product and maximal run of consecutive lists containing it (gaps and islands)."""
    product_listings = listings(history)
    return (
        product_listings.join(_index_list_dates(product_listings), "price_date")
        .withColumn(
            "lists_missed",
            F.col("list_no") - F.row_number().over(_date_window(*PRODUCT_KEY)),
        )
        .groupBy(*PRODUCT_KEY, "lists_missed")
        .agg(
            F.min("price_date").alias("first_date"),
            F.max("price_date").alias("last_date"),
            F.count("*").cast("int").alias("list_count"),
            F.max_by("list_after", "price_date").alias("delisted_on"),
        )
        .drop("lists_missed")
    )


def group_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute like-for-like price inflation per product group, unaffected by added or delisted products."""
    return chained_price_index(read_table(spark, data_dir, "price_history"))


def chained_price_index(history: DataFrame) -> DataFrame:
    """Compute a chained Jevons index per product group, starting at 100.

    Each ``link`` is the geometric mean of the price ratios of products on both the current and previous list.
    """
    priced = history.filter(all_not_null(PRODUCT_KEY)).filter("wholesale > 0")
    log_ratio = F.when(F.col("previous_date") == F.col("list_before"), F.ln("ratio"))
    index = 100 * F.exp(F.sum("log_link").over(_date_window("product_group")))
    return (
        price_steps(history)
        .join(_index_list_dates(priced), "price_date")
        .groupBy("product_group", "price_date")
        .agg(
            F.count(log_ratio).alias("matched_products"),
            F.zeroifnull(F.avg(log_ratio)).alias("log_link"),
        )
        .withColumns({"link": F.exp("log_link"), "price_index": index})
        .drop("log_link")
    )
