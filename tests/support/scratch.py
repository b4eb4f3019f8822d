"""Helpers for tracking the disk usage of scratch tables."""

from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql import DataFrameWriter

from pricebook.workspace import shared_folder


def track_scratch_sizes(spark, monkeypatch):
    """Return a list that records the total bytes of new Parquet files in the shared folder after each later write."""
    scratch_dir = Path(urlparse(shared_folder(spark)).path)
    original_write = DataFrameWriter.parquet
    sizes = []
    existing_files = set(scratch_dir.rglob("*.parquet"))

    def write_and_record_size(*args, **kwargs):
        original_write(*args, **kwargs)
        sizes.append(
            sum(
                file.stat().st_size
                for file in set(scratch_dir.rglob("*.parquet")) - existing_files
            )
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_record_size)
    return sizes
