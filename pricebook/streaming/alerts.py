"""Streaming alerts for large price changes."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebook.functions.columns import all_not_null
from pricebook.operators.joins import lookup_join
from pricebook.operators.scans import last_non_null, with_preceding
from pricebook.schemas import (
    AMOUNT,
    ID,
    INSTANT,
    INTEGER,
    PRODUCT_KEY,
    TEXT,
    UPDATE_ORDER,
    schema_of,
)
from pricebook.sources.stored import WITHDRAWN, StoredTable
from pricebook.sources.tables import JobTables
from pricebook.streaming.batches import process_available_batches
from pricebook.workspace import materialize, run_concurrently

ARRIVAL_ORDER = ("arrived_at", *UPDATE_ORDER)
# Number of product hash buckets in the price log, and number of batches between compactions.
_LOG_BUCKETS, _LOG_PARTS = 32, 64

ALERTS = schema_of(
    batch_id=ID,
    row_no=INTEGER,
    cspcid=TEXT,
    pid=TEXT,
    arrived_at=INSTANT,
    old_price=AMOUNT,
    new_price=AMOUNT,
    direction=TEXT,
)


def stream_price_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    threshold_percent: int = 20,
) -> DataFrame:
    """Emit an alert when a price differs by at least ``threshold_percent`` from the product's previous price.

    Prices are ordered by arrival time, and a batch normally needs only each product's latest price. If it contains
    an out-of-order row, the product's history is read from the price log and the affected alerts are corrected.
    State is kept in tables because per-key streaming state would send all rows of a hot key through one task.
    """
    tables = JobTables(spark, data_dir, output_dir)
    prices = (
        tables.stream("price_updates", files_per_batch)
        .filter(all_not_null(PRODUCT_KEY))
        .filter("wholesale > 0")
        .select(*PRODUCT_KEY, *ARRIVAL_ORDER, "wholesale")
    )
    alerts = tables.stored("price_alerts", ALERTS)
    last_prices = tables.stored("last_prices", prices.schema)
    log_table = tables.stored("price_log", prices.select("*", _bucket()).schema)
    price_log = replace(log_table, partition_by=["bucket"], max_parts=_LOG_PARTS)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        first_arrivals_df = batch_df.groupBy(*PRODUCT_KEY).agg(
            F.min(F.struct(*ARRIVAL_ORDER)).alias("first_arrival")
        )
        last_prices_df = last_prices.read().join(first_arrivals_df, list(PRODUCT_KEY))
        if last_prices.is_written():
            last_prices_df = materialize(last_prices_df, "last-prices")
        # Write the alerts first: they depend on the pre-batch state of the other two tables.
        if not alerts.has(label):
            alerts_df = price_alerts(
                batch_df,
                _get_prior_prices(last_prices_df, price_log),
                threshold_percent,
            )
            alerts.upsert(
                alerts_df.withColumn(WITHDRAWN, F.isnull("direction")),
                UPDATE_ORDER,
                label=label,
            )
        latest_df = _latest_prices(
            batch_df.unionByName(last_prices_df.drop("first_arrival"))
        )
        run_concurrently(
            spark,
            lambda: price_log.has(label)
            or price_log.append(
                _cluster_by_product(batch_df.select("*", _bucket())), label=label
            ),
            lambda: last_prices.has(label)
            or last_prices.upsert(latest_df, PRODUCT_KEY, label=label),
        )
        price_log.compact(_cluster_by_product)

    process_available_batches(prices, tables, "price-alerts", process_batch)
    return alerts.read()


def price_alerts(
    new_df: DataFrame, prior_df: DataFrame, threshold_percent: int
) -> DataFrame:
    """Compare each new price, and each prior price that directly follows a new one, with the preceding price.

    A new price produces a row only if it triggers an alert. A re-evaluated prior price always does, with a null
    ``direction`` if it triggers none, which retracts any alert previously emitted for it.
    """
    prices = new_df.withColumn("is_new", F.lit(True)).unionByName(
        prior_df.withColumn("is_new", F.lit(False))
    )
    prices = prices.withColumn("seen", F.struct("wholesale", "is_new"))
    old_price = F.col("before.wholesale")
    new_price = F.col("wholesale")
    meets_threshold = (
        100 * F.abs(new_price - old_price) >= threshold_percent * old_price
    )
    direction = F.when(
        meets_threshold, F.when(new_price > old_price, "up").otherwise("down")
    )
    return (
        with_preceding(prices, PRODUCT_KEY, ARRIVAL_ORDER, before=last_non_null("seen"))
        .withColumns(
            {"old_price": old_price, "new_price": new_price, "direction": direction}
        )
        .filter("if(is_new, direction IS NOT NULL, before.is_new)")
        .select(*ALERTS.names)
    )


def _latest_prices(prices: DataFrame) -> DataFrame:
    latest = F.max(F.struct(*ARRIVAL_ORDER, "wholesale"))
    return (
        prices.groupBy(*PRODUCT_KEY)
        .agg(latest.alias("latest"))
        .select(*PRODUCT_KEY, "latest.*")
    )


def _get_prior_prices(last_prices_df: DataFrame, price_log: StoredTable) -> DataFrame:
    """Return the latest price for products whose new rows are all in order, and the full history for the rest."""
    is_in_order = F.struct(*ARRIVAL_ORDER) < F.col("first_arrival")
    in_order_df = last_prices_df.filter(is_in_order).drop("first_arrival")
    late_keys_df = last_prices_df.filter(~is_in_order).select(*PRODUCT_KEY)
    buckets = [
        row.bucket for row in late_keys_df.select(_bucket()).distinct().collect()
    ]
    if not buckets:
        return in_order_df
    history_df = price_log.read().filter(F.col("bucket").isin(buckets)).drop("bucket")
    return in_order_df.unionByName(
        lookup_join(history_df, late_keys_df, PRODUCT_KEY, "left_semi")
    )


def _bucket() -> Column:
    return F.pmod(F.hash(*PRODUCT_KEY), _LOG_BUCKETS).alias("bucket")


def _cluster_by_product(prices: DataFrame) -> DataFrame:
    return prices.hint("rebalance", "bucket").sortWithinPartitions(
        "bucket", *PRODUCT_KEY
    )
