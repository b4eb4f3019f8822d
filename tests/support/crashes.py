"""Fault injection helpers that crash a job at a chosen point."""

from contextlib import contextmanager
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.streaming import DataStreamWriter


@contextmanager
def crash_on_writing(path_part):
    """Fail Parquet writes to paths containing ``path_part`` and assert that the block raises."""
    original_write = DataFrameWriter.parquet

    def write_or_crash(writer, path, *args, **kwargs):
        if path_part in path:
            raise OSError("simulated crash")
        original_write(writer, path, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", write_or_crash), pytest.raises(
        Exception, match="simulated crash"
    ):
        yield


@contextmanager
def crash_after_batch(number):
    """Fail streams between processing and committing micro-batch ``number`` and assert that the block raises."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def foreach_batch_with_crash(writer, process_batch):
        def process_and_crash(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            if batch_id == number:
                raise OSError("simulated crash")

        return original_foreach_batch(writer, process_and_crash)

    with patch.object(DataStreamWriter, "foreachBatch", foreach_batch_with_crash):
        with pytest.raises(Exception, match="simulated crash"):
            yield
