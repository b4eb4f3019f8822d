"""Pre-load checks for delivered files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebook.functions.dates import digits_to_date, name_digits
from pricebook.operators.joins import lookup_join
from pricebook.operators.scans import largest, with_preceding
from pricebook.sources.tables import read_table
from pricebook.sources.workbooks import (
    cells_of,
    has_workbook_table,
    read_workbook_folder,
)
from pricebook.workspace import materialize


def workbook_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cells of each workbook's active sheet as strings, reporting corrupt files instead of failing.

    ``data_dir`` contains either the ``workbooks`` table or the raw .xlsx files.
    """
    if has_workbook_table(spark, data_dir):
        return cells_of(read_table(spark, data_dir, "workbooks"))
    return cells_of(read_workbook_folder(spark, data_dir))


def duplicate_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that are byte-identical to an earlier delivery and would add duplicates to the history."""
    return find_duplicate_files(read_table(spark, data_dir, "workbooks"))


def find_duplicate_files(workbooks: DataFrame) -> DataFrame:
    """Return each duplicate file with the path of its original, the copy that arrived first.

    Files are compared by length and SHA-256, so their bytes are read once and never shuffled.
    """
    digest = F.unhex(F.sha2("file_bytes", 256)).alias("digest")
    size = F.length("file_bytes").cast("long").alias("size_bytes")
    digests = materialize(
        workbooks.select("file_path", "arrived_at", digest, size), "file-digests"
    )
    earliest_path = F.min_by("file_path", F.struct("arrived_at", "file_path"))
    originals = (
        digests.groupBy("digest", "size_bytes")
        .agg(earliest_path.alias("original_path"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    return (
        lookup_join(digests, originals, ["digest", "size_bytes"], "inner")
        .filter("file_path <> original_path")
        .select("file_path", "original_path", "size_bytes", "copies")
    )


def out_of_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag price lists loaded after a newer list, which would overwrite the catalog with stale data."""
    return check_load_order(read_table(spark, data_dir, "load_files"))


def check_load_order(load_entries: DataFrame) -> DataFrame:
    """Compare the date in each price file's name with the latest date loaded before it, across all runs."""
    dated_entries = (
        load_entries.filter("kind = 'price'")
        .withColumn("digits", name_digits(F.col("file_path")))
        .withColumn("price_date", digits_to_date(F.col("digits")))
    )
    status = (
        F.when(F.isnull("digits"), "no_date")
        .when(F.isnull("price_date"), "not_a_date")
        .when(F.col("price_date") < F.col("newest_before"), "late")
        .otherwise("in_order")
    )
    return with_preceding(
        dated_entries, ["kind"], ["load_id"], newest_before=largest("price_date")
    ).select(
        "load_id",
        "file_path",
        "digits",
        "price_date",
        "newest_before",
        status.alias("status"),
    )
