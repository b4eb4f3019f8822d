"""Tests for persisted job output and rerun behavior."""

from datetime import date

import pytest

from pricebook.plans.catalog.merging import merge_price_updates
from pricebook.plans.history.withdrawal import withdraw_price_list
from pricebook.plans.offers.merging import insert_missing_offers, merge_offer_updates
from pricebook.plans.offers.periods import offer_runs, offer_timeline
from pricebook.schemas import INPUT_TABLES
from pricebook.sources.stored import StoredTable
from pricebook.sources.tables import read_table
from tests.support.crashes import crash_on_writing
from tests.support.tables import (
    assert_same_rows,
    query,
    read_rows,
    collect_rows,
    sql_file,
    collect_row_counts,
    write_tables,
)


@pytest.fixture
def stored(spark, tmp_path):
    return lambda name: collect_rows(
        StoredTable(spark, f"{tmp_path}/{name}", INPUT_TABLES[name]).read()
    )


def test_merge_succeeds_on_id_overflow(spark, tmp_path):
    update = {"batch_id": 1, "row_no": 1, "cspcid": "1", "pid": "7"}
    data_dir = write_tables(
        tmp_path, price_catalog=[{"catalog_id": 2**63 - 1}], price_updates=[update]
    )
    merged_df = merge_price_updates(spark, data_dir, data_dir).select(
        "catalog_id", "action"
    )
    assert collect_row_counts(merged_df) == {
        (2**63 - 1, "untouched"): 1,
        (None, "inserted"): 1,
    }
    assert collect_row_counts(
        read_table(spark, data_dir, "price_catalog").select("catalog_id")
    ) == {(2**63 - 1,): 1, (-1,): 1}


def test_job_reads_previous_job_output_from_input_directory(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        offers=[{"offer_id": 2**62}],
        offer_updates=[{"batch_id": 1, "row_no": 1}],
    )
    with crash_on_writing("-initial"):
        insert_missing_offers(spark, data_dir, data_dir)
    assert read_table(spark, data_dir, "offers").count() == 2
    merge_offer_updates(spark, data_dir, data_dir)
    assert collect_row_counts(
        read_table(spark, data_dir, "offers").select("offer_id")
    ) == {(2**62 + n,): 1 for n in range(3)}


@pytest.mark.parametrize("crashing_table", ["price_history", "price_catalog"])
def test_withdrawal_retry_after_crash_is_idempotent(
    spark, sample_dir, tmp_path, stored, crashing_table
):
    with crash_on_writing(f"/{crashing_table}/write="):
        withdraw_price_list(spark, sample_dir, str(tmp_path))
    withdraw_price_list(spark, sample_dir, str(tmp_path))
    expected_rows = query(
        sample_dir, sql_file(withdraw_price_list).read_text()
    ).to_pylist()
    assert {row["action"] for row in expected_rows} == {
        "untouched",
        "restored",
        "removed",
    }
    assert_same_rows(
        stored("price_catalog"),
        [row for row in expected_rows if row.pop("action") != "removed"],
    )
    history = read_rows(sample_dir, "price_history")
    assert_same_rows(
        stored("price_history"),
        [row for row in history if row["price_date"] != date(2026, 6, 1)],
    )


def test_offer_periods_support_full_date_range(spark, tmp_path):
    item = {"province": "SK", "cspcid": "1"}
    day = date(2026, 4, 10)
    full_range = {"date_from": date.min, "date_to": date.max}
    one_day = {"date_from": day, "date_to": day}
    data_dir = write_tables(
        tmp_path,
        offers=[
            {"offer_id": 1, **item, **full_range},
            {"offer_id": 2, **item, **one_day},
        ],
    )
    assert sorted(
        collect_row_counts(
            offer_timeline(spark, data_dir).select("valid_from", "valid_to", "offer_id")
        )
    ) == [
        (date.min, date(2026, 4, 9), 1),
        (day, day, 2),
        (date(2026, 4, 11), date.max, 1),
    ]
    assert collect_row_counts(
        offer_runs(spark, data_dir).select("day_count", "offer_count")
    ) == {(date.max.toordinal(), 2): 1}
