"""Reports on the current catalog."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricebook.functions.columns import all_not_null
from pricebook.operators.scans import get_median_bounds
from pricebook.schemas import PRODUCT_KEY
from pricebook.sources.tables import read_table

HIERARCHY = ("product_group", "category")


def hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up row, supplier and discount counts and price statistics by category, by product group and overall."""
    return summarise_hierarchy(read_table(spark, data_dir, "price_catalog"))


def summarise_hierarchy(catalog: DataFrame) -> DataFrame:
    """Return one row per ``grain`` and hierarchy node. Price statistics cover positive prices only.

    The median is exact, but each task processes only a narrow range of a group's prices.
    """
    group_keys = ["grain", *HIERARCHY]
    stacked = catalog.fillna("", list(HIERARCHY)).selectExpr(
        "stack(3, 'category', product_group, category, 'group', product_group, '', 'all', '', '')"
        " AS (grain, product_group, category)",
        "nullif(supplier, '') AS supplier",
        "catalog_id",
        "lto",
        "if(wholesale > 0, wholesale, NULL) AS price",
    )
    # Guarantee a grand total row even for an empty catalog. The placeholder does not affect any aggregate.
    placeholder = catalog.sparkSession.sql(
        "SELECT 'all' AS grain, '' AS product_group, '' AS category"
    )
    totals = (
        stacked.unionByName(placeholder, allowMissingColumns=True)
        .groupBy(*group_keys)
        .agg(
            F.count("catalog_id").alias("row_count"),
            F.count_distinct("supplier").alias("supplier_count"),
            F.count_if(F.col("lto") > 0).alias("discounted"),
            F.min("price").alias("min_price"),
            F.try_divide(F.sum("price").cast("double"), F.count("price")).alias(
                "mean_price"
            ),
            F.max("price").alias("max_price"),
        )
    )
    median = ((F.col("lower_middle") + F.col("upper_middle")).cast("double") / 2).alias(
        "median_price"
    )
    return totals.join(
        get_median_bounds(stacked, group_keys, "price"), group_keys, "left"
    ).select(
        *group_keys,
        "row_count",
        "supplier_count",
        "discounted",
        "min_price",
        median,
        "mean_price",
        "max_price"
    )


def cheapest_per_litre(
    spark: SparkSession, data_dir: str, top_n: int = 10
) -> DataFrame:
    """Report the cheapest products per litre in each category, before deposit and savings."""
    return rank_by_litre_price(read_table(spark, data_dir, "price_catalog"), top_n)


def rank_by_litre_price(catalog: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` cheapest rows per litre in each category, breaking ties by lowest ``catalog_id``."""
    # Spark also applies the row_number limit before the shuffle, so no task receives all of a large category.
    price_rank = F.row_number().over(
        Window.partitionBy(*HIERARCHY).orderBy("price_per_litre", "catalog_id")
    )
    return (
        catalog.filter(all_not_null(PRODUCT_KEY))
        .filter("wholesale > 0 AND size_id > 0")
        .fillna("", list(HIERARCHY))
        .withColumn(
            "price_per_litre",
            (F.col("wholesale") * 1000 / F.col("size_id")).cast("decimal(15, 5)"),
        )
        .select(
            *HIERARCHY,
            price_rank.alias("place"),
            "catalog_id",
            *PRODUCT_KEY,
            "price_per_litre"
        )
        .filter(F.col("place") <= top_n)
    )


def catalog_history_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's catalog row with its latest history row; the tables load separately and can drift."""
    return reconcile(
        read_table(spark, data_dir, "price_catalog"),
        read_table(spark, data_dir, "price_history"),
    )


def reconcile(catalog: DataFrame, history: DataFrame) -> DataFrame:
    """Return one row per product in either table, with both sides' date and price and a comparison ``status``."""
    catalog_prices = (
        catalog.filter(all_not_null(PRODUCT_KEY))
        .groupBy(*PRODUCT_KEY)
        .agg(
            F.lit(True).alias("in_catalog"),
            F.min_by("price_date", "catalog_id").alias("catalog_date"),
            F.min_by("wholesale", "catalog_id").alias("catalog_price"),
        )
    )
    latest_history = (
        history.filter(all_not_null(PRODUCT_KEY))
        .groupBy(*PRODUCT_KEY)
        .agg(F.max(F.struct("price_date", "history_id", "wholesale")).alias("latest"))
        .selectExpr(
            "*",
            "latest.price_date AS history_date",
            "latest.wholesale AS history_price",
        )
    )
    status = (
        F.when(F.isnull("latest"), "only_catalog")
        .when(F.isnull("in_catalog"), "only_history")
        .when(
            F.isnull("catalog_date") | (F.col("catalog_date") < F.col("history_date")),
            "catalog_behind",
        )
        .when(F.col("catalog_date") > F.col("history_date"), "catalog_ahead")
        .when(
            F.isnotnull("history_price")
            & ~F.equal_null("catalog_price", "history_price"),
            "price_differs",
        )
        .otherwise("agrees")
    )
    return catalog_prices.join(latest_history, list(PRODUCT_KEY), "full").select(
        *PRODUCT_KEY,
        "catalog_date",
        "catalog_price",
        "history_date",
        "history_price",
        status.alias("status")
    )
