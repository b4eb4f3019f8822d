"""Helpers for writing input tables and comparing results."""

import inspect
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from pricebook.schemas import INPUT_TABLES


def add_file(data_dir, table_name, rows):
    """Append one Parquet file to an input table. Columns missing from a row are null."""
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist(rows, to_arrow_schema(INPUT_TABLES[table_name]))
    pq.write_table(table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")


def write_tables(data_dir, **tables):
    for table_name, rows in tables.items():
        add_file(data_dir, table_name, rows)
    return str(data_dir)


def read_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def make_dataframe(spark, rows, schema):
    """Create a DataFrame from tuples via Arrow, bypassing Python workers."""
    arrow_schema = to_arrow_schema(spark.createDataFrame([], schema).schema)
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def collect_rows(result):
    return result.toArrow().to_pylist() if isinstance(result, DataFrame) else result


def collect_row_counts(result):
    """Return the result rows as a multiset of tuples."""
    return Counter(tuple(row.values()) for row in collect_rows(result))


def assert_same_rows(actual, expected):
    """Assert that the rows and their counts match, ignoring order and comparing floats with a relative tolerance."""

    def sort_key(row):
        return sorted(
            (name, str(value), value is None)
            for name, value in row.items()
            if not isinstance(value, float)
        )

    def with_approx_floats(row):
        return {
            name: pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for name, value in row.items()
        }

    actual, expected = (
        sorted(collect_rows(rows), key=sort_key) for rows in (actual, expected)
    )
    assert actual == [with_approx_floats(row) for row in expected]


def assert_ids_continue(table, previous_rows):
    """Assert that previous IDs (the first column) are preserved and new rows were added with unique, higher IDs."""
    ids, previous_ids = (
        sorted(next(iter(row.values())) for row in collect_rows(rows))
        for rows in (table, previous_rows)
    )
    assert (
        len(set(ids)) == len(ids) > len(previous_ids)
        and ids[: len(previous_ids)] == previous_ids
    )


def sql_file(job):
    return Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")


def query(data_dir, sql):
    """Run SQL in DuckDB against the input tables present in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for table_name in INPUT_TABLES:
            if Path(data_dir, f"{table_name}.parquet").exists():
                connection.from_arrow(
                    pq.read_table(f"{data_dir}/{table_name}.parquet")
                ).create(table_name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(job, result, data_dir):
    expected = query(data_dir, sql_file(job).read_text(encoding="utf-8"))
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(actual.to_pylist(), expected.to_pylist())
