"""Tests that streaming results are independent of micro-batch boundaries and failure points."""

from datetime import datetime
from decimal import Decimal

import pytest
from pricebook.sources.stored import StoredTable
from pricebook.streaming.alerts import stream_price_alerts
from tests.support.crashes import crash_on_writing
from tests.support.tables import (
    add_file,
    collect_row_counts,
)


def run_with_a_crash(spark, job, data_dir, output_dir, table_name):
    """Run a streaming job with an injected write failure, then restart it and return the result.

    Rows in the edge-case tables are shuffled across files, so each micro-batch contains out-of-order rows.
    """
    with crash_on_writing(f"/{table_name}/write=00000002"):
        job(spark, data_dir, str(output_dir), files_per_batch=1)
    return job(spark, data_dir, str(output_dir), files_per_batch=1)


def test_late_arriving_price_reads_only_its_price_log_bucket(spark, tmp_path):
    def ingest_batch(batch_id, day, price, item_count):
        row = {
            "batch_id": batch_id,
            "arrived_at": datetime(2026, 6, day),
            "pid": "7",
            "wholesale": Decimal(price),
        }
        add_file(
            tmp_path,
            "price_updates",
            [row | {"row_no": n, "cspcid": str(n)} for n in range(item_count)],
        )
        return stream_price_alerts(spark, str(tmp_path), str(tmp_path))

    ingest_batch(1, day=20, price=20, item_count=50)
    bucket = (
        StoredTable.open(spark, f"{tmp_path}/price_log")
        .read()
        .filter("cspcid = '0'")
        .first()
        .bucket
    )
    for path in {*tmp_path.glob("price_log/*/*/*.parquet")} - {
        *tmp_path.glob(f"price_log/*/bucket={bucket}/*")
    }:
        path.write_bytes(b"unreadable on purpose")
    assert collect_row_counts(
        ingest_batch(2, day=10, price=10, item_count=1).select("batch_id", "direction")
    ) == {(1, "up"): 1}
