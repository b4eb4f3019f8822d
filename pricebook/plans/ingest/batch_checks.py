"""Data quality checks for typed update batches before they are merged."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebook.functions.columns import all_not_null
from pricebook.operators.joins import lookup_join
from pricebook.operators.merge import OFFER_RULE, MergeRule
from pricebook.schemas import PRICE_COLUMNS
from pricebook.sources.tables import read_table
from pricebook.workspace import materialize


def resent_price_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price batches that duplicate an earlier batch, even if the file was re-sorted or re-saved.

    Merging such a batch reverts all intervening changes, and a byte-level comparison does not detect it.
    """
    return find_resent_batches(
        read_table(spark, data_dir, "price_updates"), [*PRICE_COLUMNS, "province"]
    )


def find_resent_batches(updates: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each duplicate batch with the ID of the earliest batch it matches.

    Batches are compared as multisets of rows over ``columns``, using the sums of two 64-bit row hashes as a
    fingerprint. Sums are independent of row order, and Spark partially aggregates them before the shuffle.
    """

    def sum_hashes(start_pos: int) -> Column:
        return F.sum(
            F.conv(F.substring("digest", start_pos, 16), 16, 10).cast("decimal(28, 0)")
        )

    fingerprint_columns = ["row_count", "first_sum", "second_sum"]
    batches = materialize(
        updates.withColumn("digest", F.sha2(F.to_json(F.struct(*columns)), 256))
        .groupBy("batch_id")
        .agg(F.count("*"), sum_hashes(1), sum_hashes(17))
        .toDF("batch_id", *fingerprint_columns),
        "batch-fingerprints",
    )
    originals = batches.groupBy(*fingerprint_columns).agg(
        F.min("batch_id").alias("original_batch_id")
    )
    return (
        lookup_join(batches, originals, fingerprint_columns)
        .filter("batch_id <> original_batch_id")
        .select("batch_id", "original_batch_id", "row_count")
    )


def conflicting_offer_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offers that appear more than once in a file with conflicting amounts, for the sender to resolve.

    On merge, an existing offer is updated from the last row only, while a new offer is inserted once per row.
    """
    return find_conflicts(read_table(spark, data_dir, "offer_updates"), OFFER_RULE)


def find_conflicts(updates: DataFrame, rule: MergeRule) -> DataFrame:
    """Find keys with conflicting values within a batch, ignoring keys that contain nulls.

    Returns the row count, the number of distinct value sets (``variants``) and the first and last row numbers.
    """
    return (
        updates.filter(all_not_null(rule.keys))
        .groupBy("batch_id", *rule.keys)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(F.struct(*rule.values)).alias("variants"),
            F.min("row_no").alias("first_row_no"),
            F.max("row_no").alias("last_row_no"),
        )
        .filter("variants > 1")
    )
