"""Roll back a price list that was loaded in error."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebook.functions.dates import date_literal
from pricebook.functions.values import last_non_empty
from pricebook.operators.joins import lookup_join
from pricebook.operators.merge import action_counts
from pricebook.operators.offers import apply_offer_savings
from pricebook.schemas import (
    AMOUNT,
    HOME_PROVINCE,
    LEGACY_PROVINCE,
    PRICE_VALUES,
    PRODUCT_KEY,
)
from pricebook.sources.tables import JobTables
from pricebook.workspace import materialize, run_concurrently


def withdraw_price_list(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    day: date = date(2026, 6, 1),
) -> DataFrame:
    """Delete the list dated ``day`` from the history, and restore the catalog rows last written by it.

    Returns every original catalog row with an ``action``. The two writes are independent, so a restart after
    a crash produces the same tables. The job is idempotent.
    """
    tables = JobTables(spark, data_dir, output_dir)
    history = tables.stored_copy("price_history")
    catalog = tables.stored_copy("price_catalog")
    remaining = history.read().filter(~F.equal_null("price_date", date_literal(day)))
    repaired = materialize(
        restore_catalog(catalog.read(), remaining, tables.read("offers"), day),
        "repaired",
    )
    run_concurrently(
        spark,
        lambda: catalog.replace(
            repaired.filter("action <> 'removed'"), counts=action_counts(["restored"])
        ),
        lambda: history.replace(remaining, counts={"remaining": F.count("*")}),
    )
    return repaired


def restore_catalog(
    catalog: DataFrame, remaining: DataFrame, offers: DataFrame, day: date
) -> DataFrame:
    """Revert the home province's list dated ``day`` in the catalog, using the ``remaining`` history.

    Rows from that list are 'restored' to their product's last history values, with offer savings reapplied.
    Those with no remaining history are marked 'removed' and keep their values. All other rows are 'untouched'.
    """
    is_home_province = F.col("province").isin(HOME_PROVINCE, LEGACY_PROVINCE)
    is_affected = F.coalesce(
        is_home_province & (F.col("price_date") == date_literal(day)), F.lit(False)
    )
    prior_values = F.struct(
        *[last_non_empty(name, F.col("history_id")) for name in PRICE_VALUES]
    ).alias("earlier")
    affected = lookup_join(
        catalog.filter(is_affected),
        remaining.groupBy(*PRODUCT_KEY).agg(prior_values),
        PRODUCT_KEY,
    )
    affected = materialize(affected, "affected-rows")
    restored_columns = {name: F.col(f"earlier.{name}") for name in PRICE_VALUES} | {
        "lto": F.lit(None).cast(AMOUNT)
    }
    restored = apply_offer_savings(
        affected.filter("earlier IS NOT NULL").withColumns(restored_columns), offers
    )

    def with_action(df: DataFrame, action: str) -> DataFrame:
        return df.select(*catalog.columns, F.lit(action).alias("action"))

    return (
        with_action(catalog.filter(~is_affected), "untouched")
        .union(with_action(restored, "restored"))
        .union(with_action(affected.filter("earlier IS NULL"), "removed"))
    )
