"""Streaming ingestion of price lists into the price history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pricebook.layouts import PRICE_SHEET
from pricebook.operators.admission import judge_files, stage_workbooks
from pricebook.operators.joins import lookup_join
from pricebook.plans.history.upkeep import append_to_history
from pricebook.schemas import HISTORY, ID, INTEGER, TEXT, schema_of
from pricebook.sources.stored import StoredTable
from pricebook.sources.tables import JobTables, read_initial_rows
from pricebook.sources.workbooks import (
    has_workbook_table,
    hidden_workbooks,
    stream_workbook_folder,
)
from pricebook.streaming.batches import process_available_batches
from pricebook.workspace import materialize

HISTORY_WITH_LINEAGE = StructType(
    [*schema_of(history_id=ID, file_path=TEXT, row_no=INTEGER), *HISTORY]
)
REJECTED_FILES = schema_of(file_path=TEXT, status=TEXT, detail=TEXT)


def stream_workbook_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append each incoming price list to the history, atomically and exactly once, and return the appended rows.

    Invalid files do not fail the stream. They are recorded in the ``rejected_files`` table with the reason.
    ``data_dir`` contains either the ``workbooks`` table or raw price list files. For raw files, a name starting
    with '_' or '.' may indicate an upload in progress: the file is reported as 'hidden' and loaded once renamed.
    """
    tables = JobTables(spark, data_dir, output_dir)
    history = tables.stored(
        "price_history",
        HISTORY_WITH_LINEAGE,
        read_initial_rows(spark, tables.output_dir, "price_history"),
    )
    rejects_table = tables.stored("rejected_files", REJECTED_FILES)

    def ingest_batch(workbooks: DataFrame, label: str) -> None:
        if history.has(label):
            return
        staged_df = materialize(
            stage_workbooks(workbooks, PRICE_SHEET), "staged-sheets"
        )
        rejected_df = judge_files(staged_df.filter("status IS NOT NULL")).select(
            *REJECTED_FILES.names
        )
        if not rejects_table.has(label):
            rejected_df = rejects_table.append(rejected_df, label=label).rows
        valid_df = lookup_join(
            staged_df.filter("is_data"),
            rejected_df.select("file_path"),
            ["file_path"],
            "left_anti",
        )
        append_to_history(history, valid_df, ["file_path", "row_no"], label=label)

    if has_workbook_table(spark, data_dir):
        workbook_stream = tables.stream("workbooks", files_per_batch).filter(
            "kind = 'price'"
        )
    else:
        workbook_stream = stream_workbook_folder(spark, data_dir, files_per_batch)
        _report_hidden(rejects_table, hidden_workbooks(spark, data_dir))
    process_available_batches(workbook_stream, tables, "workbook-history", ingest_batch)
    return history.read().filter("file_path IS NOT NULL").drop("history_id")


def _report_hidden(rejects_table: StoredTable, paths: list[str]) -> None:
    if paths:
        hidden_files = [
            (path, "hidden", "a name in the path starts with '_' or '.'")
            for path in paths
        ]
        unreported_df = rejects_table.spark.createDataFrame(
            hidden_files, REJECTED_FILES
        ).subtract(rejects_table.read())
        if not unreported_df.isEmpty():
            rejects_table.append(unreported_df)
