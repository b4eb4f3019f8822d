"""Tests for the physical plans, which determine how jobs scale to tables far larger than the test data."""

import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pricebook.operators import scans
from pricebook.operators.joins import lookup_join
from pricebook.operators.offers import apply_offer_savings
from pricebook.plans.catalog.reports import cheapest_per_litre
from pricebook.plans.offers.pricing import history_with_offers, quote_as_of
from pricebook.sources.tables import read_table
from tests.support.tables import make_dataframe, collect_row_counts


@pytest.fixture(autouse=True)
def nothing_is_small(settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10KB",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10KB",
            "spark.sql.shuffle.partitions": "32",
        }
    )


@pytest.fixture
def final_plan(capsys):
    """Return a helper that executes a DataFrame and returns its final adaptive query execution (AQE) plan."""

    def run(df):
        df.toArrow()
        df.explain("formatted")
        return capsys.readouterr().out

    return run


@pytest.mark.parametrize("hot_key", ["'99999'", "NULL"])
@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_lookup_join_uses_skew_join_for_hot_key(spark, final_plan, hot_key, how):
    key_expr = f"if(id % 3 = 0, {hot_key}, CAST(id AS STRING)) AS key"
    df = spark.range(0, 30_000, numPartitions=8).selectExpr(
        key_expr, "md5(CAST(id AS STRING)) AS payload"
    )
    assert "SortMergeJoin(skew=true)" in final_plan(
        lookup_join(df, df.groupBy("key").count(), ["key"], how)
    )


def test_window_over_hot_key_is_distributed_across_partitions(spark, settings):
    settings({scans.BLOCK_ROWS_SETTING: "200"})
    df = spark.range(20_000).withColumn("key", F.lit("hot"))
    result_df = scans.with_preceding(
        df, ["key"], ["id"], before=scans.last_non_null("id")
    )
    rows_per_partition = collect_row_counts(
        result_df.filter("before = id - 1").select(F.spark_partition_id())
    )
    assert (
        rows_per_partition.total() == 19_999
        and max(rows_per_partition.values()) < 3_000
    )


def test_hot_key_plan_size_does_not_grow_with_block_count(spark, settings, final_plan):
    df = spark.range(20_000).withColumn("key", F.lit("hot"))
    plans = []
    for block_rows in ("10000", "100"):
        settings({scans.BLOCK_ROWS_SETTING: block_rows})
        plans.append(
            final_plan(
                scans.with_preceding(
                    df, ["key"], ["id"], before=scans.last_non_null("id")
                )
            )
        )
    assert len(plans[1]) < 1.1 * len(plans[0])


def test_rank_amounts_reuses_exchange(spark, final_plan):
    df = make_dataframe(
        spark,
        [("a", Decimal(1)), (None, Decimal(2)), ("a", None)],
        "key string, amount decimal(12,5)",
    )
    assert "ReusedExchange" in final_plan(scans.rank_amounts(df, ["key"], "amount"))


def test_offer_date_lookups_use_only_equi_joins(spark, sample_dir, final_plan):
    catalog_df, offers_df = (
        read_table(spark, sample_dir, name) for name in ("price_catalog", "offers")
    )
    for df in (
        apply_offer_savings(catalog_df, offers_df),
        quote_as_of(spark, sample_dir),
    ):
        assert not re.search(
            "Cartesian|NestedLoop|Broadcast|EvalPython|SinglePartition", final_plan(df)
        )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample_dir, final_plan):
    plan = final_plan(history_with_offers(spark, sample_dir))
    read_schemas = set(re.findall("ReadSchema: struct<(.*)>", plan))
    assert "EqualNullSafe(province,SK)" in plan and len(read_schemas) == 2
    assert not any(
        unused in schema
        for schema in read_schemas
        for unused in ("description", "supplier", "new_price")
    )


def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir, final_plan):
    assert "row_number(), 10, Partial" in final_plan(
        cheapest_per_litre(spark, sample_dir)
    )
