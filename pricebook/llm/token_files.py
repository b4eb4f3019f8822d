"""Store a corpus as one array of token ids in ascending ``doc_id`` order, with Elias-Fano encoded document boundaries.

The array is split into *blocks* of whole documents. The output folder contains two Parquet tables, so that Spark
handles the file commits on any file system, even after executor failures:

``blocks``
    ``part, start`` (the block's token offset within its partition), ``first_doc_id, last_doc_id, doc_ids, n_ids``,
    the binary ``ids`` (little-endian unsigned integers of ``id_bytes`` bytes) and the binary ``boundaries``: the
    ``EliasFano`` encoding of each document's start offset and the last document's end offset.
``parts``
    ``part, part_start``: the global token offset of each partition.
"""

from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pricebook.llm.batches import Batches, broadcast_object, split_batches
from pricebook.llm.chunks import TOKEN_ID_DTYPE
from pricebook.llm.documents import KEY, key, utf8
from pricebook.llm.elias_fano import EliasFano
from pricebook.llm.tokenizer import FileTokenizer
from pricebook.llm.words import to_arrow_segments
from pricebook.sources.files import escape_glob

_BLOCK_SCHEMA = pa.schema(
    dict.fromkeys(
        ["part", "start", "first_doc_id", "last_doc_id", "n_ids", "id_bytes"],
        pa.int64(),
    )
    | {"doc_ids": pa.list_(pa.int64()), "boundaries": pa.binary(), "ids": pa.binary()}
)
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_file: str, *, end_id: int = 0
) -> None:
    """Tokenize all documents, append ``end_id`` to each, and write them to a new folder.

    ``tokenizer_file`` is a local file in the ``tokenizers`` library's format; no special tokens are added. A null
    text is treated as empty and yields only the end id. Every row is written: rows with a null id come first, and
    rows that share an id are ordered deterministically.
    """
    spark = docs.sparkSession
    tokenizer = FileTokenizer(Path(tokenizer_file).read_text(encoding="utf-8"))
    id_dtype = (
        np.dtype("<u2")
        if max(end_id, tokenizer.largest_id) < 1 << 16
        else TOKEN_ID_DTYPE
    )
    broadcast_tokenizer = broadcast_object(spark, tokenizer)

    def encode_blocks(batches: Batches) -> Batches:
        encoder = broadcast_tokenizer.value.new_encoder()
        start = 0
        for batch in split_batches(batches):
            ids, offsets = encoder.encode(batch["text"].to_pylist())
            ids = np.insert(ids.astype(id_dtype), offsets[1:], end_id)
            doc_ids = batch["doc_id"].to_pylist()
            boundaries = EliasFano.encode(offsets + np.arange(len(offsets)))
            block = {
                "part": batch["part"][0].as_py(),
                "start": start,
                "n_ids": len(ids),
                "id_bytes": ids.itemsize,
            }
            block |= {
                "first_doc_id": doc_ids[0],
                "last_doc_id": doc_ids[-1],
                "doc_ids": doc_ids,
            }
            block |= {"boundaries": boundaries.to_bytes(), "ids": ids.tobytes()}
            yield pa.RecordBatch.from_pylist([block], _BLOCK_SCHEMA)
            start += len(ids)

    sorted_docs = (
        docs.select(*key(), utf8()).repartitionByRange(*KEY).sortWithinPartitions(*KEY)
    )
    blocks = sorted_docs.withColumn("part", F.spark_partition_id()).mapInArrow(
        encode_blocks, from_arrow_schema(_BLOCK_SCHEMA)
    )
    blocks.write.parquet(f"{folder}/blocks", compression="zstd")
    # There is only one row per partition, so the running total can safely use an unpartitioned window.
    part_sizes = (
        _read_table(spark, folder, "blocks")
        .groupBy("part")
        .agg(F.sum("n_ids").alias("n_ids"))
    )
    part_start = F.sum("n_ids").over(Window.orderBy("part")) - F.col("n_ids")
    part_sizes.select("part", part_start.alias("part_start")).write.parquet(
        f"{folder}/parts"
    )


def read_token_files(
    spark: SparkSession, folder: str, doc_ids: range | None = None
) -> DataFrame:
    """Read ``doc_id, start, n_tokens, ids`` for all documents, or for an id range, skipping blocks outside it.

    ``start`` is the document's global token offset. ``ids`` contains little-endian unsigned 32-bit integers,
    including the end id.
    """

    def decode_blocks(batches: Batches) -> Batches:
        for block in (
            block
            for batch in split_batches(batches, "ids")
            for block in batch.to_pylist()
        ):
            block_doc_ids = block["doc_ids"]
            if rows := [
                i
                for i, doc_id in enumerate(block_doc_ids)
                if doc_ids is None or doc_id is not None and doc_id in doc_ids
            ]:
                yield _extract_documents(block, rows[0], rows[-1] + 1).take(
                    np.array(rows) - rows[0]
                )

    blocks = _read_table(spark, folder, "blocks")
    if doc_ids:
        min_id, max_id = sorted([doc_ids[0], doc_ids[-1]])
        blocks = blocks.where(
            f"last_doc_id >= {min_id} AND (first_doc_id IS NULL OR first_doc_id <= {max_id})"
        )
    return blocks.join(
        F.broadcast(_read_table(spark, folder, "parts")), "part"
    ).mapInArrow(decode_blocks, _DOCUMENT_SCHEMA)


def _read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(escape_glob(f"{folder}/{name}"))


def _extract_documents(block: dict, start_row: int, end_row: int) -> pa.RecordBatch:
    offsets = EliasFano.from_bytes(block["boundaries"]).select(start_row, end_row + 1)
    ids = np.frombuffer(block["ids"], f"<u{block['id_bytes']}")[
        offsets[0] : offsets[-1]
    ].astype(TOKEN_ID_DTYPE)
    return pa.record_batch(
        {
            "doc_id": pa.array(block["doc_ids"][start_row:end_row], pa.int64()),
            "start": block["part_start"] + block["start"] + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids": to_arrow_segments(
                ids, (offsets - offsets[0]) * TOKEN_ID_DTYPE.itemsize
            ).cast(pa.binary()),
        }
    )
