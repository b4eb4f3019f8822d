"""Jobs with the signature ``(spark, data_dir)`` that run the operators over full corpus tables.

Texts and token ids are reported as digests, so that two runs or systems can be compared row by row without
storing a second copy of the corpus. Call the operators directly to get the texts.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebook.llm.byte_bpe import encode_texts, read_ranks, serialise_model
from pricebook.llm.decontamination import find_contamination
from pricebook.llm.exact_duplicates import find_exact_duplicates
from pricebook.llm.languages import identify_languages, train_language_model
from pricebook.llm.licenses import scan_licenses
from pricebook.llm.main_text import extract_main_text
from pricebook.llm.minhash import SimilarityConfig
from pricebook.llm.near_duplicates import find_near_duplicates
from pricebook.llm.quality import classify_quality
from pricebook.llm.repeated_lines import LineRule, find_repeated_lines
from pricebook.llm.token_files import read_token_files, write_token_files
from pricebook.sources.files import escape_glob
from pricebook.workspace import new_folder

TOKENIZER_FILE = "byte_bpe_50k.json"
RANKS_FILE = "byte_bpe_50k.tiktoken"


def corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``pages`` table."""
    return spark.read.parquet(escape_glob(f"{data_dir}/{name}.parquet"))


def trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of documents labelled as high quality."""
    return (
        corpus_table(spark, data_dir, "labels").filter("quality = 1").select("doc_id")
    )


def vocabulary_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity under a model trained on the trusted documents, and whether it is kept."""
    return classify_quality(corpus_table(spark, data_dir), trusted_ids(spark, data_dir))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per document, the words covered by 10-gram matches with the benchmark and the items matched."""
    contamination = find_contamination(
        corpus_table(spark, data_dir), corpus_table(spark, data_dir, "benchmark")
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "aggregate(spans, 0L, (words, span) -> words + span.end_word - span.first_word) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "size(spans) > 0 AS contaminated",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using four-word shingles and a similarity threshold of 0.8."""
    return find_near_duplicates(
        corpus_table(spark, data_dir), SimilarityConfig(shingle_words=4)
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page as a single line."""
    articles = extract_main_text(corpus_table(spark, data_dir, "pages"))
    texts = articles.selectExpr("page_id", "url", "array_join(paragraphs, ' ') AS text")
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def token_offsets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents as token files, then read them back and return each document's offset and checksum."""
    folder = output_dir or new_folder(spark, "tokens")
    write_token_files(
        corpus_table(spark, data_dir),
        folder,
        vocabulary_path(TOKENIZER_FILE, tokenizer_dir),
    )
    return read_token_files(spark, folder).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group after whitespace normalisation."""
    groups = find_exact_duplicates(corpus_table(spark, data_dir))
    return groups.selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "lower(hex(digest)) AS text_sha256"
    )


def _is_held_out() -> Column:
    return F.equal_null(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4, F.lit(2)
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are ``held_out`` from training."""
    docs = corpus_table(spark, data_dir)
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~_is_held_out()))
    )
    return predictions.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        F.col("lang").alias("lang_pred"),
        "score",
        "spans",
    )


def repeated_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dropped lines per document when a long line shared by five or more documents is kept only in the last."""
    return find_repeated_lines(
        corpus_table(spark, data_dir), LineRule(keep="last")
    ).selectExpr(
        "doc_id",
        "n_lines",
        "bigint(size(dropped_lines)) AS n_dropped",
        "sha2(text, 256) AS kept_sha256",
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document with byte-level BPE and decode it again."""
    model = serialise_model(read_ranks(vocabulary_path(RANKS_FILE, tokenizer_dir)))
    return encode_texts(
        corpus_table(spark, data_dir), model, round_trip=True
    ).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences declared in each document."""
    return scan_licenses(corpus_table(spark, data_dir))
