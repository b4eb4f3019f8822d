"""Batch jobs that load the delivered files (``workbooks``) for every run in the load log (``load_files``).

Stored tables have surrogate IDs. The results omit them because generated IDs depend on partitioning.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricebook.layouts import LAYOUTS, SheetLayout
from pricebook.operators.admission import (
    judge_entries,
    judge_files,
    named_workbooks,
    stage_workbooks,
)
from pricebook.plans.ingest.loader import TARGETS, Deliveries, Loader
from pricebook.schemas import HISTORY, HOME_PROVINCE, ID, INTEGER, schema_of
from pricebook.sources.stored import empty_dataframe
from pricebook.sources.tables import JobTables
from pricebook.workspace import materialize, run_concurrently


def _loader(tables: JobTables, *seeded_targets: str, **options) -> Loader:
    initial_rows = {
        name: tables.initial_rows(TARGETS[name].table) for name in seeded_targets
    }
    return Loader(tables.spark, tables.output_dir, initial=initial_rows, **options)


def _load(tables: JobTables, target: str, **options) -> DataFrame:
    loader = _loader(tables, target, **options)
    loader.load(Deliveries.from_tables(tables.spark, tables.data_dir), target)
    table = loader.tables[target]
    return table.read().drop(table.id_column)


def load_price_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the price lists from all runs to the history and return the full history.

    A path listed twice is appended twice, and rows with duplicate or null keys are kept as is.
    """
    return _load(JobTables(spark, data_dir, output_dir), "history")


def load_catalog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    province: str = HOME_PROVINCE,
) -> DataFrame:
    """Upsert the price lists from all runs into the catalog and return the full catalog.

    Empty cells never overwrite existing values, and previously applied savings (``lto``) are preserved.
    """
    return _load(JobTables(spark, data_dir, output_dir), "catalog", province=province)


def load_offers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    province: str = HOME_PROVINCE,
) -> DataFrame:
    """Upsert the offer sheets from all runs into the offer table and return the full table.

    The dates are part of the key, so an offer resent with a different date is inserted as a new offer.
    """
    return _load(JobTables(spark, data_dir, output_dir), "offers", province=province)


def load_legacy_offers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the offer sheets from all runs into the legacy offer table and return the full table."""
    return _load(JobTables(spark, data_dir, output_dir), "legacy_offers")


def full_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    province: str = HOME_PROVINCE,
) -> DataFrame:
    """Load the history, catalog and offers, then apply the updated offers to the catalog and return it."""
    tables = JobTables(spark, data_dir, output_dir)
    loader = _loader(tables, "history", "catalog", "offers", province=province)
    return (
        loader.refresh(Deliveries.from_tables(spark, data_dir))
        .written["catalog"]
        .rows.drop("catalog_id", "action")
    )


def resume_stopped_runs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the history, resume any aborted runs and return the rows appended by the retry.

    The retry uses the history's load receipts to skip files that are already loaded. It records missing and
    invalid files in the ``passed_over_files`` table and loads the valid files that follow them.
    """
    tables = JobTables(spark, data_dir, output_dir)
    deliveries = Deliveries.from_tables(spark, data_dir)
    _loader(tables).load(deliveries, "history")
    retry_result = _loader(tables, pass_over_failures=True).load(deliveries, "history")
    tables.publish("passed_over_files", retry_result.failures)
    if "history" in retry_result.written:
        return retry_result.written["history"].rows.drop("history_id")
    return empty_dataframe(
        spark, StructType([*schema_of(load_id=ID, row_no=INTEGER), *HISTORY])
    )


def load_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the loads and report the status, failure reason and row count for each path in the load log."""
    load_entries, workbooks = Deliveries.from_tables(spark, data_dir)

    def build_report(layout: SheetLayout) -> DataFrame:
        layout_entries = load_entries.filter(F.col("kind") == layout.kind)
        file_statuses = judge_files(
            stage_workbooks(named_workbooks(workbooks, layout_entries), layout)
        )
        return judge_entries(
            layout_entries, materialize(file_statuses, "file-verdicts")
        ).drop("detail")

    reports = run_concurrently(
        spark, *[partial(build_report, layout) for layout in LAYOUTS]
    )
    return reduce(DataFrame.union, reports)
