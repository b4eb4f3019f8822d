"""Helpers for writing streaming micro-batches to stored tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from pricebook.sources.stored import StoredTable
from pricebook.sources.tables import JobTables


def process_available_batches(
    stream_df: DataFrame,
    tables: JobTables,
    query_name: str,
    handle_batch: Callable[[DataFrame, str], object],
    output_mode: str = "append",
) -> None:
    """Call ``handle_batch(batch_df, label)`` for every currently available micro-batch.

    After a failure, Spark replays the uncommitted batch with the same rows and label. A handler gets exactly-once
    semantics by labeling its writes and skipping tables that already have the label. For a streaming aggregation,
    the handler must consume ``batch_df`` exactly once, even on replay, because doing so commits the state.
    """
    query = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(
            lambda batch_df, batch_id: handle_batch(
                batch_df, f"{query_name}-{batch_id}"
            )
        )
        .option("checkpointLocation", f"{tables.output_dir}/checkpoints/{query_name}")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def append_stream(
    stream_df: DataFrame,
    tables: JobTables,
    query_name: str,
    table: StoredTable,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Apply ``transform`` to each micro-batch and append the result to ``table`` exactly once."""

    def append_batch(batch_df: DataFrame, label: str) -> None:
        if not table.has(label):
            table.append(transform(batch_df), label=label)

    process_available_batches(stream_df, tables, query_name, append_batch)


def upsert_stream_aggregate(
    agg_df: DataFrame,
    tables: JobTables,
    query_name: str,
    table: StoredTable,
    keys: Sequence[str],
) -> None:
    """Upsert a streaming aggregation into ``table``, writing only the groups updated by each micro-batch.

    Rows hold totals rather than increments, so replaying a batch is idempotent.
    """
    process_available_batches(
        agg_df,
        tables,
        query_name,
        lambda df, label: table.upsert(df, keys, label=label),
        "update",
    )
