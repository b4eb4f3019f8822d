"""Access to a job's input and output tables."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from pricebook.schemas import INPUT_TABLES, PARTITION_COLUMNS
from pricebook.sources.files import escape_glob, exists, qualify
from pricebook.sources.stored import StoredTable
from pricebook.workspace import new_folder


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema.

    Reads the stored table ``<data_dir>/<name>``, so jobs see the output of loaders and other jobs.
    If that table has no commits yet, falls back to the file or directory ``<data_dir>/<name>.parquet``.
    """
    table = StoredTable(spark, f"{data_dir}/{name}", INPUT_TABLES[name])
    if not table.is_written():
        return _read_parquet_table(spark, data_dir, name)
    return replace(table, initial=read_initial_rows(spark, data_dir, name)).read()


def _read_parquet_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(INPUT_TABLES[name]).parquet(
        escape_glob(f"{data_dir}/{name}.parquet")
    )


def read_initial_rows(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame | None:
    """Read a stored table's initial rows from ``<data_dir>/<name>.parquet``, or return None if it is missing."""
    return (
        _read_parquet_table(spark, data_dir, name)
        if exists(spark, f"{data_dir}/{name}.parquet")
        else None
    )


class JobTables:
    """Reads a job's inputs from ``data_dir`` and writes all outputs under ``output_dir``, which may be the same path.

    ``output_dir`` defaults to a new directory under the session's shared checkpoint directory.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, output_dir: str | None = None
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.output_dir = output_dir or new_folder(spark, "tables")

    def read(self, name: str) -> DataFrame:
        """Read an input table."""
        return read_table(self.spark, self.data_dir, name)

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read an input table's Parquet files as a stream."""
        reader = self.spark.readStream.schema(INPUT_TABLES[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file source only accepts a single file as a glob pattern. The same pattern also matches a directory.
        return reader.parquet(f"{escape_glob(self.data_dir)}/{{{name}.parquet}}")

    def initial_rows(self, name: str) -> DataFrame | None:
        """Return the rows that the stored copy of an input table contains before its first write."""
        if qualify(self.spark, self.data_dir) == qualify(self.spark, self.output_dir):
            return read_initial_rows(self.spark, self.data_dir, name)
        return self.read(name)

    def stored_copy(self, name: str) -> StoredTable:
        """Return a stored table initialized from the input table of the same name, pinned for one write."""
        return self.stored(name, INPUT_TABLES[name], self.initial_rows(name)).pinned()

    def stored(
        self, name: str, schema: StructType, initial_df: DataFrame | None = None
    ) -> StoredTable:
        """Return the stored table ``name`` under this job's output directory."""
        path = f"{self.output_dir}/{name}"
        return StoredTable(
            self.spark, path, schema, initial_df, PARTITION_COLUMNS.get(name, ())
        )

    def publish(
        self, name: str, df: DataFrame, counts: Mapping[str, Column] | None = None
    ) -> DataFrame:
        """Overwrite table ``name`` with ``df`` and return the rows read back from storage."""
        return self.stored(name, df.schema).replace(df, counts=counts).rows
