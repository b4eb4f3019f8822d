"""Tests for sketches against exact counts and for models against held-out rows."""

import math
from collections import defaultdict
from datetime import date
from decimal import Decimal
from statistics import mean, median

import numpy
import pytest
from pricebook.models.hierarchy import predict_hierarchy
from pricebook.models.prices import estimate_wholesale
from pricebook.models.propensity import offer_propensity
from pricebook.plans.history.identity import resolve_supplier_names
from tests.support.tables import (
    assert_same_rows,
    query,
    read_rows,
    collect_rows,
    collect_row_counts,
    write_tables,
)


@pytest.fixture(scope="module")
def large_dir(sample_dir):
    """Return the path of a dataset with high enough cardinality to make the sketches approximate."""
    return sample_dir.replace("sf0.01", "sf0.1")


@pytest.fixture(params=["large_dir", "odd_dir"])
def history_dir(request):
    return request.getfixturevalue(request.param)


def by_id(rows):
    return {row["catalog_id"]: row for row in collect_rows(rows)}


def test_hierarchy_predictions_meet_accuracy_thresholds(spark, sample_dir):
    catalog = by_id(read_rows(sample_dir, "price_catalog"))
    predictions = by_id(predict_hierarchy(spark, sample_dir))
    labels = {
        id_: (row["product_group"], row["category"] or "")
        for id_, row in catalog.items()
        if row["product_group"]
    }
    predicted = {
        id_: (row["predicted_group"], row["predicted_category"])
        for id_, row in predictions.items()
    }
    assert predicted.keys() == catalog.keys() and set(predicted.values()) <= set(
        labels.values()
    )
    assert all(
        0 <= row["confidence"] <= 1 and row["labelled"] == (id_ in labels)
        for id_, row in predictions.items()
    )
    assert mean(predicted[id_][0] == label[0] for id_, label in labels.items()) >= 0.85
    assert mean(predicted[id_] == label for id_, label in labels.items()) >= 0.7


def test_hierarchy_model_handles_high_cardinality_labels(spark, tmp_path):
    labels = {n: (f"group {n % 40}", f"category {n % 800}") for n in range(4000)}
    catalog = [
        {
            "catalog_id": n,
            "description": f"kind{n % 800} sort{n % 800}",
            "product_group": group,
            "category": category,
        }
        for n, (group, category) in labels.items()
    ]
    rows = by_id(
        predict_hierarchy(spark, write_tables(tmp_path, price_catalog=catalog))
    )
    assert (
        mean(
            (rows[n]["predicted_group"], rows[n]["predicted_category"]) == labels[n]
            for n in labels
        )
        >= 0.95
    )
    assert all(0 < row["confidence"] <= 1 for row in rows.values())


@pytest.mark.parametrize(
    ("job", "column"),
    [(predict_hierarchy, "confidence"), (estimate_wholesale, "estimate")],
)
def test_predicts_when_all_ids_hash_to_same_fold(spark, tmp_path, job, column):
    ids = [2, 4, 5, 8, 12, 15, 19, 23, 25, 26, 28, 29]
    catalog = [
        {"catalog_id": n, "product_group": "Wine", "wholesale": Decimal(n)} for n in ids
    ]
    rows = collect_rows(job(spark, write_tables(tmp_path, price_catalog=catalog)))
    assert [row[column] > 0 for row in rows] == [True] * 12


def test_price_estimates_outperform_median_baseline(spark, sample_dir):
    rows = collect_rows(estimate_wholesale(spark, sample_dir))
    assert len(rows) == len(read_rows(sample_dir, "price_catalog"))
    assert all(0 < row["estimate"] < math.inf for row in rows)
    price_pairs = [
        (float(row["wholesale"]), row["estimate"])
        for row in rows
        if row["wholesale"] and row["wholesale"] > 0
    ]
    median_price = median(price for price, _ in price_pairs)
    error = median(abs(math.log(estimate / price)) for price, estimate in price_pairs)
    assert error <= 0.6 * median(
        abs(math.log(median_price / price)) for price, _ in price_pairs
    )


def test_predictions_have_no_label_leakage(spark, tmp_path):
    typical_rows = [
        {"catalog_id": n, "product_group": "Wine", "wholesale": Decimal(10)}
        for n in range(20)
    ]
    outlier = {
        "catalog_id": 99,
        "description": "one of a kind",
        "product_group": "Mead",
        "wholesale": Decimal(5000),
    }
    data_dir = write_tables(tmp_path, price_catalog=[*typical_rows, outlier])
    assert by_id(predict_hierarchy(spark, data_dir))[99]["predicted_group"] == "Wine"
    assert by_id(estimate_wholesale(spark, data_dir))[99]["estimate"] == pytest.approx(
        10
    )


def test_offer_propensity_meets_auc_threshold_without_temporal_leakage(
    spark, sample_dir, tmp_path
):
    forecast_df = offer_propensity(spark, sample_dir, str(tmp_path / "tables"))
    reference_sql = """
        SELECT province, cspcid, count(DISTINCT date_from) FILTER (date_from < '2026-05-01') AS past_starts,
               bool_or(date_from BETWEEN '2026-05-01' AND '2026-05-28') AS went_on_offer
        FROM offers WHERE province IS NOT NULL AND cspcid IS NOT NULL GROUP BY ALL HAVING past_starts > 0"""
    assert_same_rows(
        forecast_df.drop("probability"), query(sample_dir, reference_sql).to_pylist()
    )
    rows = collect_rows(forecast_df)
    positive_scores, negative_scores = (
        [row["probability"] for row in rows if row["went_on_offer"] == label]
        for label in (True, False)
    )
    auc = mean(
        (pos > neg) + (pos == neg) / 2
        for pos in positive_scores
        for neg in negative_scores
    )
    assert auc >= 0.7
    assert spark.read.parquet(
        f"{tmp_path}/tables/forecast_quality"
    ).first().area_under_roc == pytest.approx(auc)

    past_offers = [
        row
        for row in read_rows(sample_dir, "offers")
        if row["date_from"] and row["date_from"] < date(2026, 5, 1)
    ]
    past_only_forecast_df = offer_propensity(
        spark, write_tables(tmp_path, offers=past_offers)
    )
    assert_same_rows(
        past_only_forecast_df.drop("went_on_offer"), forecast_df.drop("went_on_offer")
    )


def test_supplier_spellings_resolve_to_most_frequent_name(spark, tmp_path):
    suppliers = [
        [
            "Côté & Sons Brewing Company, Ltd.",
            "CÔTÉ AND SONS BREWING CO",
            "Côté&Sons  Brwg. Limited\xa0",
        ],
        [
            "St. Anne's Vineyards Inc.",
            "The Saint Annes Vyds",
            "St Anne’s Vineyards, L.L.C.",
        ],
        ["St. Anne's Distillery Inc."],
        ["Blue Hill Cellars", "Bluehill Cellars & Co.", "blue-hill cellars"],
        ["Limited"],
        ["酒蔵"],
        ["???"],
        ["-"],
    ]
    names = [name for spellings in suppliers for name in [spellings[0], *spellings]] + [
        None,
        "",
        " ",
    ]
    data_dir = write_tables(
        tmp_path, price_history=[{"supplier": name} for name in names]
    )
    assert collect_row_counts(resolve_supplier_names(spark, data_dir)) == {
        (name, spellings[0], 2 if name == spellings[0] else 1, len(spellings)): 1
        for spellings in suppliers
        for name in spellings
    }


def test_supplier_spellings_for_same_product_resolve_to_one_name(spark, sample_dir):
    resolved = {
        row["supplier"]: row["resolved_name"]
        for row in collect_rows(resolve_supplier_names(spark, sample_dir))
    }
    spellings = defaultdict(set)
    for row in read_rows(sample_dir, "price_history"):
        if (
            (row["cspcid"] or "").isdigit()
            and (row["pid"] or "").isdigit()
            and (row["supplier"] or "").strip()
        ):
            spellings[row["cspcid"], row["pid"]].add(row["supplier"])
    variant_groups = [names for names in spellings.values() if len(names) > 1]
    assert len(variant_groups) >= 20 and all(
        len({resolved[name] for name in names}) == 1 for names in variant_groups
    )
