"""Edge-case tests for the column expressions."""

from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pricebook.functions.barcodes import barcode_status, is_all_digits
from pricebook.functions.dates import digits_to_date, name_digits, utc_day
from pricebook.functions.text import split_hierarchy, word_set
from pricebook.functions.values import keep_on_empty, keep_on_null, update_position
from tests.support.tables import make_dataframe, collect_rows


@pytest.fixture
def evaluate(spark):
    """Return a helper that applies an expression to each input in ``cases`` and maps inputs to outputs."""

    def run(column_fn, cases, data_type="string"):
        input_df = make_dataframe(
            spark, [(case,) for case in cases], f"input {data_type}"
        )
        output_df = input_df.withColumn("output", column_fn(F.col("input")))
        return {row["input"]: row["output"] for row in collect_rows(output_df)}

    return run


def valid_result(value):
    return {"value": value, "fault": None}


def invalid_cases(error_code, *cells):
    return dict.fromkeys(cells, {"value": None, "fault": error_code})


INTEGERS = {
    None: valid_result(None),
    " +750 ": valid_result(750),
    "0000000000000000000012": valid_result(12),
    "-2147483648": valid_result(-(2**31)),
    **invalid_cases("out_of_range", "2147483648", "9" * 50),
    **invalid_cases("not_an_integer", "", " ", "12.0", "1e2", "+", "5\n", "\t5", "١٢"),
}
AMOUNTS = {
    None: valid_result(None),
    " 2.5 ": valid_result(Decimal("2.5")),
    "1.000005": valid_result(Decimal("1.00001")),
    "-1.000005": valid_result(Decimal("-1.00001")),
    "1.0000049999999999999999999999999999999999999999": valid_result(Decimal(1)),
    "+1.25E+1": valid_result(Decimal("12.5")),
    "5e-6": valid_result(Decimal("0.00001")),
    ".5": valid_result(Decimal("0.5")),
    "5.": valid_result(Decimal(5)),
    "9999999.999994": valid_result(Decimal("9999999.99999")),
    "0e999": valid_result(Decimal(0)),
    "1e-99999999999": valid_result(Decimal(0)),
    **invalid_cases(
        "out_of_range", "10000000", "-9999999.999995", "1e7", "1e99999999999", "9" * 50
    ),
    **invalid_cases(
        "not_a_number", "", ".", "1,5", "$5", "NaN", "Infinity", "1d", "1e", "0x10"
    ),
}
DAYS = {
    None: valid_result(None),
    " 2024-02-29 ": valid_result(date(2024, 2, 29)),
    "0001-01-01": valid_result(date.min),
    "1582-10-10": valid_result(date(1582, 10, 10)),
    "9999-12-31": valid_result(date.max),
    **invalid_cases(
        "not_a_date",
        "",
        "2025-02-29",
        "2025-3-1",
        "2025-03",
        "20250301",
        "2025-03-01T00",
        "0000-01-01",
    ),
}
ITEM_NUMBERS = {
    **{cell: valid_result(cell) for cell in (None, "", "\U0001f377" * 32, "\r\n" * 16)},
    **invalid_cases("too_long", " " * 33, "x" * 32 + "\n"),
}


def test_parses_date_from_first_eight_digits_of_file_name(evaluate):
    digit_cases = {
        "list 20260601.xlsx": "20260601",
        "x_202606011230.xlsx": "20260601",
        "20250101/20260601.xlsx": "20260601",
        "20261399_20260601.xlsx": "20261399",
        "20250101/202604_offers.xlsx": None,
        "٢٠٢٦٠٦٠١.xlsx": None,
    }
    assert evaluate(name_digits, digit_cases) == digit_cases
    date_cases = {
        "20260601": date(2026, 6, 1),
        "00010101": date.min,
        "20261399": None,
        "00000101": None,
        None: None,
    }
    assert evaluate(digits_to_date, date_cases) == date_cases


def test_split_hierarchy_splits_on_first_separator_and_trims(evaluate):
    cases = {
        "Wine - Red": ("Wine", "Red"),
        "Wine - Red - Dry": ("Wine", "Red - Dry"),
        "Ready-to-Drink": ("Ready-to-Drink", ""),
        "\t Wine  -  Red\xa0": ("Wine", "Red"),
        "\x1c　Wine  - \x85Red​": ("Wine", "Red​"),
        "Wine - ": ("Wine -", ""),
        " - Red": ("- Red", ""),
        "   ": ("", ""),
        None: ("", ""),
    }
    groups = evaluate(lambda text: split_hierarchy(text)["product_group"], cases)
    categories = evaluate(lambda text: split_hierarchy(text)["category"], cases)
    assert {case: (groups[case], categories[case]) for case in cases} == cases


def test_keeps_old_value_only_when_new_value_is_missing(evaluate):
    assert evaluate(lambda new: keep_on_null(new, F.lit("old")), [None, ""]) == {
        None: "old",
        "": "",
    }
    string_cases = {None: "old", "": "old", " ": " ", "0": "0"}
    assert (
        evaluate(lambda new: keep_on_empty(new, F.lit("old")), string_cases)
        == string_cases
    )
    assert evaluate(lambda new: keep_on_empty(new, F.lit(7)), [None, 0], "int") == {
        None: 7,
        0: 0,
    }


def test_update_position_preserves_batch_and_row_order_across_full_range(spark):
    updates = [
        (batch, row)
        for batch in (-(2**63), -1, 0, 1, 2**63 - 1)
        for row in (-(2**31), 0, 2**31 - 1)
    ]
    rows = collect_rows(
        make_dataframe(spark, updates, "batch_id long, row_no int").withColumn(
            "at", update_position()
        )
    )
    positions = [
        row["at"]
        for row in sorted(rows, key=lambda row: (row["batch_id"], row["row_no"]))
    ]
    assert positions == sorted(set(positions))


def test_barcode_validation(evaluate):
    status_cases = {
        **dict.fromkeys(
            ["96385074", "036000291452", "4006381333931", "00036000291452"], "valid"
        ),
        **dict.fromkeys(["36000291452", "0"], "lost_zeros"),
        "036000291453": "bad_check",
        **dict.fromkeys(["", "N/A", " 96385074", "96385074\n", "0" * 15], "malformed"),
        None: None,
    }
    assert evaluate(barcode_status, status_cases) == status_cases
    digit_cases = {"0" * 15: True, "": False, "7\n": False}
    assert evaluate(is_all_digits, digit_cases) == digit_cases


def test_word_set_splits_on_ascii_whitespace_only(evaluate):
    cases = {" Red\tred\r\nOak, a\xa0b ": ["a\xa0b", "oak,", "red"], "": [], None: []}
    assert evaluate(word_set, cases) == cases


def test_utc_day_ignores_session_time_zone(evaluate, settings):
    settings({"spark.sql.session.timeZone": "Asia/Tokyo"})
    timestamps = [
        datetime(2026, 7, 1, 23, 59, 59, 999999, UTC),
        datetime(1969, 12, 31, 23, 59, 59, 1, UTC),
    ]
    assert evaluate(utc_day, timestamps, "timestamp") == {
        ts: ts.date() for ts in timestamps
    }
