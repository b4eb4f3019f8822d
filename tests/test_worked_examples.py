"""Tests for audit and maintenance jobs, using small inputs with hand-computed expected results."""

from datetime import date
from decimal import Decimal

import pytest

from pricebook.plans.catalog.audits import catalog_rollbacks
from pricebook.plans.catalog.upkeep import compact_catalog
from pricebook.plans.ingest.batch_checks import (
    conflicting_offer_rows,
    resent_price_batches,
)
from pricebook.plans.offers.upkeep import compact_offers
from tests.support.tables import collect_row_counts, write_tables

APRIL, MAY, JUNE = (date(2026, month, 1) for month in (4, 5, 6))
OFFER = {"province": "SK", "cspcid": "1", "date_from": APRIL, "date_to": MAY}


def price(price_date, amount):
    return {
        "cspcid": "1",
        "pid": "7",
        "price_date": price_date,
        "wholesale": amount and Decimal(amount),
    }


def batches(*row_batches):
    return [
        {"batch_id": batch_id, "row_no": row_no, **row}
        for batch_id, rows in enumerate(row_batches, start=1)
        for row_no, row in enumerate(rows, start=1)
    ]


@pytest.mark.parametrize(
    ("steps", "rollbacks"),
    [
        ([(JUNE, 10), (APRIL, None), (MAY, 9)], [(2, 1, "1", "7", JUNE, MAY, 10, 9)]),
        ([(APRIL, 10), (JUNE, None), (MAY, 11)], []),
        ([(JUNE, None), (MAY, 9), (APRIL, 9)], []),
    ],
)
def test_rollback_detection_uses_date_of_list_that_set_the_price(
    spark, tmp_path, steps, rollbacks
):
    existing, *updates = ([price(*step)] for step in steps)
    data_dir = write_tables(
        tmp_path,
        price_catalog=[{"catalog_id": 1, **existing[0]}],
        price_updates=batches(*updates),
    )
    assert list(collect_row_counts(catalog_rollbacks(spark, data_dir))) == rollbacks


def test_resent_batch_requires_same_rows_with_same_counts(spark, tmp_path):
    row_a, row_b = price(MAY, 9), price(MAY, None)
    data_dir = write_tables(
        tmp_path,
        price_updates=batches(
            [row_a, row_b], [row_a, row_a], [row_b, row_a], [row_a, row_b, row_a]
        ),
    )
    assert collect_row_counts(resent_price_batches(spark, data_dir)) == {(3, 1, 2): 1}


def test_offers_conflict_only_when_amounts_differ_within_batch(spark, tmp_path):
    row_a = OFFER | {"price_diff": Decimal(1)}
    row_b = OFFER
    null_end_date = {"date_to": None}
    updates = batches(
        [row_a, row_a],
        [row_b],
        [row_a, row_b, row_a],
        [row_a | null_end_date, row_b | null_end_date],
    )
    conflicts_df = conflicting_offer_rows(
        spark, write_tables(tmp_path, offer_updates=updates)
    )
    assert collect_row_counts(conflicts_df) == {
        (3, "1", "SK", APRIL, MAY, 3, 2, 1, 3): 1
    }


def test_compact_catalog_deduplicates_null_key_rows_by_latest_price_date(
    spark, tmp_path
):
    null_key_rows = [
        price(price_date, 9) | {"pid": None} for price_date in (JUNE, JUNE, MAY)
    ]
    rows = [
        *null_key_rows,
        null_key_rows[0] | {"description": "another line"},
        price(MAY, 9),
        price(MAY, 9),
    ]
    data_dir = write_tables(
        tmp_path,
        price_catalog=[{"catalog_id": n, **row} for n, row in enumerate(rows, start=1)],
    )
    compacted_df = compact_catalog(spark, data_dir).select("catalog_id", "copies")
    assert sorted(collect_row_counts(compacted_df)) == [(2, 3), (4, 1), (5, 1), (6, 1)]


def test_compact_offers_deduplicates_by_largest_savings(spark, tmp_path):
    rows = [
        OFFER | {"price_diff": savings and Decimal(savings)}
        for savings in (None, 2, 2, 1)
    ]
    rows += [row | {"date_to": None} for row in rows[1:]]
    data_dir = write_tables(
        tmp_path, offers=[{"offer_id": n, **row} for n, row in enumerate(rows, start=1)]
    )
    assert sorted(
        collect_row_counts(compact_offers(spark, data_dir).select("offer_id", "copies"))
    ) == [(2, 4), (5, 2), (7, 1)]
