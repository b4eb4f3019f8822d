"""Text corpus pipeline: quality filtering, deduplication, decontamination and tokenization.

Each stage is a function of ``(spark, docs, sf_dir)``. ``sf_dir`` contains the Parquet tables ``documents``,
``labels`` and ``benchmark``. Every stage except the last is a filter that returns the retained rows unchanged, with
all their columns. Empty input produces empty output.
"""

import argparse
import uuid
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pricebook.llm.byte_bpe import encode_texts, read_ranks, serialise_model
from pricebook.llm.decontamination import drop_contaminated
from pricebook.llm.exact_duplicates import drop_exact_duplicates
from pricebook.llm.near_duplicates import drop_near_duplicates
from pricebook.llm.quality import drop_low_quality
from pricebook.llm.queries import RANKS_FILE, corpus_table, trusted_ids, vocabulary_path
from pricebook.session import build_session
from pricebook.sources import files
from pricebook.workspace import materialize


def keep_fluent(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null or blank texts, and those with far higher perplexity than trusted documents in the same language."""
    return drop_low_quality(docs, trusted_ids(spark, sf_dir))


def keep_first_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping one row with the lowest id. Null-id rows are kept."""
    return drop_exact_duplicates(docs)


def keep_first_near_copy(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (80 percent similarity on five-word shingles), keeping the lowest id in each cluster.

    Rows with a null id or no words are kept.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram of a benchmark item, or an entire shorter item. Null texts are kept."""
    return drop_contaminated(docs, corpus_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``token_ids`` (empty for null text), token count and the SHA-256 of the decoded bytes."""
    encoded = encode_texts(
        docs, serialise_model(read_ranks(vocabulary_path(RANKS_FILE))), round_trip=True
    )
    return encoded.selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "token_ids",
        "sha2(decoded, 256) AS decoded_sha256",
    )


STAGES = [
    ("quality_classifier", keep_fluent),
    ("exact_dedup", keep_first_copy),
    ("minhash_near_dedup", keep_first_near_copy),
    ("benchmark_decontamination", keep_uncontaminated),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet.

    By default, outputs are kept in the shared directory until the application ends. With ``output_dir`` they persist,
    and a rerun with the same directory resumes after the last completed stage. Use a new directory for new input.
    """
    docs = corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        if output_dir is None:
            docs = materialize(stage(spark, docs, sf_dir), name)
        else:
            docs = _load_or_compute(
                spark, f"{output_dir}/{name}", partial(stage, spark, docs, sf_dir)
            )
    return docs


def _load_or_compute(
    spark: SparkSession, folder: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Read the completed output in ``folder``, computing and writing it first if there is none.

    Each attempt writes to its own subdirectory, so a failed attempt never blocks a retry.
    """
    if success_markers := files.glob_paths(
        spark, f"{files.escape_glob(folder)}/attempt-*/_SUCCESS"
    ):
        attempt_dir = min(success_markers).removesuffix("/_SUCCESS")
    else:
        attempt_dir = f"{folder}/attempt-{uuid.uuid4().hex}"
        compute().write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(attempt_dir)
    return spark.read.parquet(files.escape_glob(attempt_dir))


def main() -> None:
    """Entry point for ``spark-submit``."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument(
        "output_dir", help="where each stage's result is kept; name it again to resume"
    )
    args = parser.parse_args()
    print(
        f"{run(build_session(), args.data_dir, args.output_dir).count()} documents are encoded"
    )


if __name__ == "__main__":
    main()
