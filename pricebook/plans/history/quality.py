"""Data quality checks for the lists, barcodes and prices in the history."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from pricebook.functions.barcodes import barcode_status, pad_to_gtin14
from pricebook.functions.columns import all_not_null
from pricebook.operators.joins import lookup_join
from pricebook.operators.scans import rank_amounts
from pricebook.schemas import HISTORY, PRODUCT_KEY, TEXT
from pricebook.sources.tables import read_table


def list_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact counts of nulls, blanks, non-positive numbers and distinct values per list and column.

    Comparing consecutive lists reveals columns that went missing or became constant.
    """
    return profile_lists(read_table(spark, data_dir, "price_history"))


def profile_lists(history: DataFrame) -> DataFrame:
    """Profile all columns in one pass, using the frequency of each value in each list."""

    def build_value_struct(field: StructField) -> Column:
        value, null = F.col(field.name), F.lit(None)
        text, number = (
            (value, null)
            if field.dataType == TEXT
            else (null, value.cast("decimal(15, 5)"))
        )
        return F.struct(
            F.lit(field.name).alias("column_name"),
            text.alias("text"),
            number.alias("number"),
        )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("copies")).otherwise(0))

    values = F.array(
        *[build_value_struct(field) for field in HISTORY if field.name != "price_date"]
    )
    return (
        history.select("price_date", F.inline(values))
        .groupBy("price_date", "column_name", "text", "number")
        .agg(F.count("*").alias("copies"))
        .groupBy("price_date", "column_name")
        .agg(
            F.sum("copies").alias("row_count"),
            count_rows_where(F.isnull("text") & F.isnull("number")).alias("null_count"),
            count_rows_where(F.trim("text") == "").alias("blank_count"),
            count_rows_where(F.col("number") <= 0).alias("nonpositive_count"),
            (F.count("text") + F.count("number")).alias("distinct_count"),
        )
    )


def barcode_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each barcode's validation status, item count and number of leading-zero variants.

    The barcode is part of the catalog's composite key, so a corrupt one splits a product across two keys.
    """
    return audit_barcodes(read_table(spark, data_dir, "price_history"))


def audit_barcodes(df: DataFrame) -> DataFrame:
    """Return one audit row per distinct ``pid``. Malformed barcodes are not grouped with other variants."""
    barcode = F.col("pid")
    # A well-formed barcode has at most 14 digits, so a window partition holds at most 14 variants.
    gtin_window = Window.partitionBy(
        F.when(F.col("status") == "malformed", barcode).otherwise(
            pad_to_gtin14(barcode)
        )
    )
    return (
        df.filter("pid IS NOT NULL")
        .groupBy("pid")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("cspcid").alias("item_count"),
        )
        .withColumn("status", barcode_status(barcode))
        .select(
            "pid",
            "status",
            "row_count",
            "item_count",
            F.count("*").over(gtin_window).alias("spellings"),
        )
    )


def price_outliers(
    spark: SparkSession, data_dir: str, factor: int = 5, min_prices: int = 5
) -> DataFrame:
    """Report history rows whose price is non-positive, or at least ``factor`` times above or below the product median.

    This catches misplaced decimal points and per-case prices.
    """
    return find_outliers(
        read_table(spark, data_dir, "price_history"), factor, min_prices
    )


def find_outliers(history: DataFrame, factor: int, min_prices: int) -> DataFrame:
    """Return outlier rows, each with a ``reason``, for products with at least ``min_prices`` positive prices.

    ``usual_price`` is the exact median of those prices, taking the lower middle value for an even count.
    """
    history = history.filter(all_not_null([*PRODUCT_KEY, "wholesale"]))
    price = F.col("wholesale")
    median_price = F.col("usual_price")
    median_prices = (
        rank_amounts(history.filter(price > 0), PRODUCT_KEY, "wholesale")
        .filter(F.col("total") >= min_prices)
        .filter("2 * below < total AND total <= 2 * (below + equal)")
        .select(*PRODUCT_KEY, price.alias("usual_price"))
    )
    reason = (
        F.when(price <= 0, "not_positive")
        .when(price >= factor * median_price, "high")
        .when(factor * price <= median_price, "low")
    )
    return (
        lookup_join(history, median_prices, PRODUCT_KEY, "inner")
        .select(
            "history_id",
            *PRODUCT_KEY,
            "price_date",
            price,
            median_price,
            reason.alias("reason")
        )
        .filter("reason IS NOT NULL")
    )
