"""Volume and data quality metrics for incoming price updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebook.functions.columns import all_not_null
from pricebook.functions.dates import utc_day
from pricebook.schemas import PRODUCT_KEY
from pricebook.sources.tables import JobTables
from pricebook.streaming.batches import upsert_stream_aggregate

# A price list is outdated if it arrives more than this many days after its price date.
OUTDATED_AFTER_DAYS = 31

_DAILY_KEY = ("arrival_day", "province")


def stream_arrival_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Count total, missing-key, missing-price and outdated rows per UTC arrival day and province.

    The state holds only one row per day and province, so no watermark is needed and late data is never dropped.
    """
    tables = JobTables(spark, data_dir, output_dir)
    counts_df = count_arrivals(tables.stream("price_updates", files_per_batch))
    counts_table = tables.stored("arrival_counts", counts_df.schema)
    upsert_stream_aggregate(
        counts_df, tables, "arrival-counts", counts_table, _DAILY_KEY
    )
    return counts_table.read()


def count_arrivals(updates: DataFrame) -> DataFrame:
    """Compute row counts and the price date range per arrival day and province, for batch or streaming input."""
    return (
        updates.withColumn("arrival_day", utc_day(F.col("arrived_at")))
        .groupBy(*_DAILY_KEY)
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(~all_not_null(PRODUCT_KEY)).alias("keyless_rows"),
            F.count_if(F.isnull("wholesale")).alias("unpriced_rows"),
            F.count_if(
                F.datediff("arrival_day", "price_date") > OUTDATED_AFTER_DAYS
            ).alias("outdated_rows"),
            F.min("price_date").alias("oldest_list"),
            F.max("price_date").alias("newest_list"),
        )
    )
