"""Tests that writes to stored tables are atomic."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from pricebook import workspace
from pricebook.operators.numbering import DENSE_ID_THRESHOLD
from pricebook.schemas import ID, TEXT, schema_of
from pricebook.sources.files import glob_paths
from pricebook.sources.stored import WITHDRAWN, ConcurrentWriteError, StoredTable
from pricebook.workspace import new_folder, shared_folder
from tests.support.crashes import crash_on_writing
from tests.support.tables import make_dataframe, collect_row_counts

SCHEMA = schema_of(key=TEXT, value=ID)


@pytest.fixture
def rows(spark):
    return lambda *pairs: make_dataframe(spark, pairs, "key string, value long")


@pytest.fixture
def table(spark, tmp_path, rows):
    return StoredTable(spark, f"{tmp_path}/a [table]", SCHEMA, initial=rows(("a", 1)))


def read_sorted_rows(table):
    return sorted(collect_row_counts(table.read()).elements(), key=str)


def test_append_persists_initial_and_new_rows(spark, table, rows):
    assert read_sorted_rows(table) == [("a", 1)]
    assert collect_row_counts(table.append(rows(("b", 2))).rows) == {("b", 2): 1}
    table.append(rows(("b", 2)))
    assert read_sorted_rows(StoredTable(spark, table.path, SCHEMA)) == [
        ("a", 1),
        ("b", 2),
        ("b", 2),
    ]


def test_replace_can_read_from_target_table(table):
    table.replace(table.read().selectExpr("key", "value + 1 AS value"))
    snapshot_df = table.read()
    write_result = table.replace(
        table.read().selectExpr("key", "value * 10 AS value"),
        counts={"total": F.sum("value")},
    )
    assert (read_sorted_rows(table), write_result.counts) == (
        [("a", 20)],
        {"total": 20},
    )
    assert collect_row_counts(snapshot_df) == {("a", 2): 1}


@pytest.mark.parametrize("change", [StoredTable.replace, StoredTable.append])
def test_write_is_not_committed_when_last_task_fails(spark, table, rows, change):
    failing_df = spark.range(8).selectExpr(
        "'x' AS key", "if(id = 7, raise_error('task failed'), id) AS value"
    )
    with pytest.raises(Exception, match="task failed"):
        change(table, failing_df, label="attempt", receipt=rows(("file", 1)))
    assert read_sorted_rows(table) == [("a", 1)]
    assert not table.has("attempt") and table.receipts(SCHEMA).isEmpty()

    change(table, rows(("b", 2)), label="attempt", receipt=rows(("file", 2)))
    assert table.has("attempt") and collect_row_counts(table.receipts(SCHEMA)) == {
        ("file", 2): 1
    }


def test_append_is_not_committed_when_receipt_write_fails(table, rows):
    with crash_on_writing("/receipts/"):
        table.append(rows(("b", 2)), receipt=rows(("file", 1)))
    assert read_sorted_rows(table) == [("a", 1)]


def test_replace_rejects_schema_mismatch_and_unsafe_label(table, rows):
    with pytest.raises(ValueError, match="value:bigint"):
        table.replace(rows(("a", 1)).selectExpr("key", "'1' AS value"))
    with pytest.raises(ValueError, match="label"):
        table.replace(rows(), label="../elsewhere")


def test_filter_on_partition_column_prunes_partitions(spark, tmp_path, rows):
    table = StoredTable(spark, str(tmp_path), SCHEMA, partition_by=["value"])
    table.append(rows())
    table.append(rows(("a", 1), ("b", 2)))
    table.append(rows(("c", 2)))
    for pruned_file in tmp_path.glob("*/value=1/*.parquet"):
        pruned_file.write_bytes(b"unreadable on purpose")
    assert collect_row_counts(table.read().filter("value = 2")) == {
        ("b", 2): 1,
        ("c", 2): 1,
    }


def test_upsert_replaces_rows_by_key_before_and_after_compaction(spark, tmp_path, rows):
    initial_df = rows(("a", 0), ("a", 0), ("b", 0), (None, 0))
    table = StoredTable(spark, str(tmp_path), SCHEMA, initial_df, max_parts=2)
    for value in (1, 2, 3):
        table.upsert(rows(("a", value), (None, value)), ["key"], label=f"batch-{value}")
        assert read_sorted_rows(table) == [
            ("a", value),
            ("b", 0),
            *[(None, n) for n in range(value + 1)],
        ]
        assert read_sorted_rows(
            StoredTable.open(spark, table.path)
        ) == read_sorted_rows(table)
    assert len(list(tmp_path.glob("*-full-*"))) == 2 and table.has("batch-1")


def test_upsert_preserves_initial_rows_when_initial_write_fails(table, rows):
    with crash_on_writing("-initial"):
        table.upsert(rows(("b", 2)), ["key"])
    assert read_sorted_rows(table) == [("a", 1), ("b", 2)]


def test_tombstone_hides_key_until_it_is_appended_again(spark, table, rows):
    table.upsert(
        rows(("a", None), ("b", 2)).withColumn(WITHDRAWN, F.isnull("value")), ["key"]
    )
    assert read_sorted_rows(StoredTable.open(spark, table.path)) == [("b", 2)]
    table.append(rows(("a", 3), ("b", 3)))
    assert read_sorted_rows(table) == [("a", 3), ("b", 2), ("b", 3)]


def test_write_from_stale_snapshot_raises_concurrent_write_error(table, rows):
    pinned_table = table.pinned()
    stale_df = pinned_table.read().union(rows(("slow", 1)))
    table.append(rows(("fast", 1)), receipt=rows(("fast file", 1)))
    with pytest.raises(ConcurrentWriteError):
        pinned_table.replace(stale_df, label="slow", receipt=rows(("slow file", 1)))
    assert read_sorted_rows(table) == [("a", 1), ("fast", 1)] and not table.has("slow")
    assert collect_row_counts(table.receipts(SCHEMA)) == {("fast file", 1): 1}


def test_read_ignores_superseded_files(table, rows):
    table.append(rows(("b", 2)), label="old")
    table.replace(table.read())
    table.append(rows(("c", 3)))
    superseded_paths = [
        path
        for pattern in table.superseded_files()
        for path in glob_paths(table.spark, pattern)
    ]
    for path in superseded_paths:
        Path(path.removeprefix("file:")).write_bytes(b"unreadable on purpose")
    assert (
        superseded_paths
        and read_sorted_rows(table) == [("a", 1), ("b", 2), ("c", 3)]
        and table.has("old")
    )


@pytest.mark.parametrize("smallest_split", [0, 2**62])
def test_store_initial_persists_large_and_small_inputs(
    spark, tmp_path, rows, monkeypatch, smallest_split
):
    monkeypatch.setattr(workspace, "_SMALLEST_SPLIT_BYTES", smallest_split)
    StoredTable(
        spark, str(tmp_path), SCHEMA, rows(("a", 1), ("b", 2)), ["value"]
    ).store_initial()
    assert read_sorted_rows(StoredTable(spark, str(tmp_path), SCHEMA)) == [
        ("a", 1),
        ("b", 2),
    ]


@pytest.mark.parametrize("first_id", [0, DENSE_ID_THRESHOLD])
def test_new_ids_are_monotonic_and_become_contiguous_above_dense_threshold(
    spark, tmp_path, first_id
):
    table = StoredTable(spark, str(tmp_path), schema_of(row_id=ID, id=ID))
    table.append(make_dataframe(spark, [(first_id, 0)], "row_id long, id long"))
    for start in (1, 101, 201):
        table.append(table.numbered(spark.range(start, start + 100, numPartitions=7)))
    values_by_row_id = dict(sorted(collect_row_counts(table.read())))
    assert list(values_by_row_id.values()) == list(range(301))
    assert not first_id or list(values_by_row_id) == list(
        range(first_id, first_id + 301)
    )


def test_scratch_directory_is_under_session_checkpoint_directory(spark):
    assert new_folder(spark, "job").startswith(spark.conf.get("spark.checkpoint.dir"))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_directory_on_cluster(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(session)
