"""Validation and type casting for already decoded sheets in the ``sheet_rows`` table.

Unlike the loaders, which reject an entire file for one invalid cell, these jobs quarantine individual rows.
"""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebook.layouts import LAYOUTS, OFFER_SHEET, PRICE_SHEET, SheetLayout
from pricebook.operators.sheets import cell_faults, data_rows, judge_sheets
from pricebook.schemas import HOME_PROVINCE, OFFER_COLUMNS, PRICE_COLUMNS
from pricebook.sources.tables import JobTables, read_table
from pricebook.workspace import materialize, run_concurrently


def sheet_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the column position of each required header per sheet, and whether all headers are present."""
    sheet_rows = read_table(spark, data_dir, "sheet_rows")
    return reduce(
        DataFrame.union, [locate_headers(sheet_rows, layout) for layout in LAYOUTS]
    )


def locate_headers(sheet_rows: DataFrame, layout: SheetLayout) -> DataFrame:
    """Return one row per required header for each sheet of the layout's kind; ``col_no`` is null if missing."""
    header_positions = judge_sheets(sheet_rows, layout).select(
        "*", F.posexplode("positions").alias("place", "col_no")
    )
    return header_positions.select(
        "file_path",
        F.lit(layout.kind).alias("kind"),
        F.get(F.lit(layout.headers), "place").alias("header"),
        (F.col("place") + 1).alias("header_no"),
        "col_no",
        F.col("has_headers").alias("sheet_ok"),
    )


def sheet_cell_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every cell that would fail a load, with its file, row, header and failure reason."""
    sheet_rows = read_table(spark, data_dir, "sheet_rows")
    return reduce(
        DataFrame.union, [find_bad_cells(sheet_rows, layout) for layout in LAYOUTS]
    )


def find_bad_cells(sheet_rows: DataFrame, layout: SheetLayout) -> DataFrame:
    """Find invalid data cells in sheets that have all required headers, without validating file names."""
    rows = data_rows(sheet_rows, replace(layout, dated=False))
    return rows.select("file_path", "row_no", F.inline(cell_faults(layout)))


def price_sheet_rows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    province: str = HOME_PROVINCE,
) -> DataFrame:
    """Parse price sheets into typed rows; ``row_ok`` is false for quarantined rows. See ``stage_sheets``."""
    staged = stage_sheets(JobTables(spark, data_dir, output_dir), PRICE_SHEET, province)
    return staged.select("file_path", "row_no", *PRICE_COLUMNS, "province", "row_ok")


def offer_sheet_rows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    province: str = HOME_PROVINCE,
) -> DataFrame:
    """Parse offer sheets into typed rows; ``row_ok`` is false for quarantined rows. See ``stage_sheets``."""
    staged = stage_sheets(JobTables(spark, data_dir, output_dir), OFFER_SHEET, province)
    return staged.select("file_path", "row_no", *OFFER_COLUMNS, "row_ok")


def stage_sheets(tables: JobTables, layout: SheetLayout, province: str) -> DataFrame:
    """Parse the data rows for one sheet layout, write three staging tables and return all typed rows.

    Valid rows go to ``<kind>_rows``, the raw cells and errors of invalid rows to ``<kind>_quarantine``, and
    unreadable sheets to ``<kind>_rejected_sheets`` with the rejection reason.
    """
    sheet_rows = tables.read("sheet_rows")
    typed_columns = ["file_path", "row_no", *layout.fields, "province"]
    error_columns = {
        "cells": F.when(~F.col("row_ok"), F.col("cells")),
        "faults": cell_faults(layout),
    }
    typed_rows = data_rows(sheet_rows, layout).withColumns(
        {"province": F.lit(province), **error_columns}
    )
    staged = materialize(
        typed_rows.select(*typed_columns, "row_ok", *error_columns), "typed-rows"
    )
    valid_rows = staged.filter("row_ok").select(*typed_columns)
    quarantined = staged.filter("NOT row_ok").select(
        "file_path", "row_no", *error_columns
    )
    rejected = (
        judge_sheets(sheet_rows, layout)
        .filter("status IS NOT NULL")
        .select("file_path", "status", "detail")
    )
    run_concurrently(
        tables.spark,
        lambda: tables.publish(f"{layout.kind}_rows", valid_rows),
        lambda: tables.publish(
            f"{layout.kind}_quarantine", quarantined, counts={"rows": F.count("*")}
        ),
        lambda: tables.publish(
            f"{layout.kind}_rejected_sheets", rejected, counts={"sheets": F.count("*")}
        ),
    )
    return staged.drop(*error_columns)
