"""Maintenance jobs for the offer table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebook.functions.columns import all_not_null
from pricebook.operators.copies import deduplication_metrics, deduplicate_by_rank
from pricebook.schemas import OFFER_COLUMNS, OFFER_KEY
from pricebook.sources.tables import JobTables


def compact_offers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate and rewrite the offer table without changing the effective offer on any day.

    Duplicates arise when a file lists a new offer twice, and because each load reinserts offers with null keys.
    """
    offers = JobTables(spark, data_dir, output_dir).stored_copy("offers")
    return offers.replace(
        deduplicate_offers(offers.read()), counts=deduplication_metrics()
    ).rows


def deduplicate_offers(offers: DataFrame) -> DataFrame:
    """Keep the offer with the highest savings per key, breaking ties by lowest ``offer_id``.

    ``copies`` is the row count before deduplication. Offers with a null key column are duplicates only if
    their amounts also match.
    """
    has_key = all_not_null(OFFER_KEY)
    precedence = F.struct("price_diff", F.bitwise_not("offer_id"))
    keyed_offers = deduplicate_by_rank(offers.filter(has_key), OFFER_KEY, precedence)
    return keyed_offers.unionByName(
        deduplicate_by_rank(offers.filter(~has_key), OFFER_COLUMNS, precedence)
    )
