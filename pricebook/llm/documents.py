"""Document keys, and helpers for joining annotations to documents without shuffling the whole corpus."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricebook.llm.bloom import build_filter_from_table
from pricebook.operators.joins import lookup_join
from pricebook.workspace import materialize

# text_hash only disambiguates rows with a duplicate or null doc_id, so that each is evaluated on its own text.
KEY = ["doc_id", "text_hash"]


def doc_id() -> Column:
    """Return ``doc_id`` cast to a 64-bit integer."""
    return F.col("doc_id").cast("long").alias("doc_id")


def text_or_empty(column: str = "text") -> Column:
    """Return the column as a string, replacing null with an empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def utf8(column: str = "text") -> Column:
    """Return the column as UTF-8 bytes, treating null as empty."""
    return text_or_empty(column).cast("binary").alias(column)


def key() -> list[Column]:
    """Return the column expressions for ``KEY``."""
    return [doc_id(), F.xxhash64(text_or_empty()).alias("text_hash")]


def packed(docs: DataFrame) -> DataFrame:
    """Select ``KEY`` and nest the input columns in a ``row`` struct to avoid name collisions with operator columns."""
    return docs.select(*key(), F.struct("*").alias("row"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def might_contain_doc_id(annotations_df: DataFrame) -> Column:
    """Return a Bloom filter predicate matching every ``doc_id`` in ``annotations_df``, with few false positives.

    ``annotations_df`` should already be materialized.
    """
    bloom_filter = build_filter_from_table(annotations_df.select(F.xxhash64(doc_id())))

    @F.arrow_udf("boolean")
    def might_contain(hashes: pa.Array) -> pa.Array:
        return pa.array(bloom_filter.value.may_hold(hashes.to_numpy()))

    return might_contain(F.xxhash64(doc_id()))


def join_annotations(df: DataFrame, annotations_df: DataFrame) -> DataFrame:
    """Left-join ``annotations_df``, which must be unique on ``KEY``. Most unmatched rows skip the shuffle."""
    annotations_df = materialize(annotations_df, "marks")
    might_match = might_contain_doc_id(annotations_df)
    joined_df = lookup_join(
        df.filter(might_match), annotations_df, KEY, nulls_match=True
    )
    return joined_df.unionByName(df.filter(~might_match), allowMissingColumns=True)


def exclude_documents(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Return the documents whose ``KEY`` is not in ``rejected_df``."""
    annotations_df = (
        rejected_df.select(*KEY).distinct().withColumn("rejected", F.lit(True))
    )
    return (
        join_annotations(packed(docs), annotations_df)
        .filter("rejected IS NULL")
        .select("row.*")
    )
