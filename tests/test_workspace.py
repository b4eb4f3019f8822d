"""Tests for temporary table cleanup."""

from pricebook.sources import files
from pricebook.workspace import materialize, short_lived_tables


def test_context_exit_deletes_only_short_lived_tables(spark):
    with short_lived_tables(spark) as materialize_temp:
        temp_df = materialize_temp(spark.range(5), "passing")
        temp_paths = temp_df.inputFiles()
        materialized_df = materialize(temp_df, "lasting")
    assert temp_paths and not any(files.exists(spark, path) for path in temp_paths)
    assert materialized_df.count() == 5
