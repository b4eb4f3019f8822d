"""Fuzzy-match catalog rows with an incomplete key to known products."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebook.functions.columns import all_not_null
from pricebook.functions.text import word_set
from pricebook.operators.joins import lookup_join
from pricebook.operators.similarity import best_matches
from pricebook.schemas import PRODUCT_KEY
from pricebook.sources.tables import read_table


def match_keyless_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most likely product for each row that is missing an item number or barcode.

    These rows never match on the merge key, so every load inserts them again.
    """
    return suggest_products(read_table(spark, data_dir, "price_catalog"))


def suggest_products(catalog: DataFrame) -> DataFrame:
    """Match each keyless row to the product with the same supplier and size and the most similar description.

    The match columns are null unless the descriptions' word sets have a Jaccard similarity of at least 0.5.
    """
    tokenized = catalog.withColumns(
        {"id": F.col("catalog_id"), "words": word_set(F.col("description"))}
    )
    keyless = tokenized.filter(~all_not_null(PRODUCT_KEY))
    products = tokenized.filter(all_not_null(PRODUCT_KEY))
    product_keys = products.selectExpr(
        "id AS match_id", "cspcid AS match_cspcid", "pid AS match_pid"
    )
    matches = lookup_join(
        best_matches(keyless, products, ["supplier", "size_id"]),
        product_keys,
        ["match_id"],
    )
    return keyless.join(matches, "id", "left").select(
        "catalog_id", "match_id", "match_cspcid", "match_pid", "similarity"
    )
