"""Filter documents by perplexity under a model trained on trusted text, using per-language quantile thresholds."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricebook.llm.documents import (
    KEY,
    doc_id,
    key,
    might_contain_doc_id,
    text_or_empty,
    exclude_documents,
)
from pricebook.llm.kneser_ney import compute_corpus_stats, train_kneser_ney
from pricebook.llm.ngrams import FOLDS, MEASURES
from pricebook.llm.perplexity import NGRAMS_PER_SHARD, perplexities
from pricebook.operators.joins import lookup_join
from pricebook.workspace import materialize, short_lived_tables

# Quantiles use all documents, with perplexities bucketed in 0.1% steps to bound the size of the aggregation state.
_STEPS_PER_NAT = 1000


@dataclass(frozen=True)
class QualityRule:
    """Model and threshold settings for the quality filter.

    A language's threshold is ``slack`` times the ``quantile`` of its trusted documents' perplexities. Perplexity is
    noisy for short texts, so for ``n`` bytes the slack is at least ``uncertainty / sqrt(n)`` nats.
    The model includes every n-gram of up to ``order`` tokens in the trusted text and is joined in shards of about
    ``grams_per_shard`` n-grams.
    Up to ``broadcast_ids`` trusted ids are broadcast to select their texts. Larger sets use a shuffle join, with the
    texts prefiltered by a Bloom filter of the ids.
    """

    quantile: float = 0.99
    slack: float = 1.5
    uncertainty: float = 10.0
    order: int = 3
    grams_per_shard: int = NGRAMS_PER_SHARD
    broadcast_ids: int = 8_000_000


def classify_quality(
    docs: DataFrame, trusted: DataFrame, rule: QualityRule = QualityRule()
) -> DataFrame:
    """Return ``doc_id, lang``, both perplexities with their thresholds, and ``tier, kept`` for every row.

    ``docs`` must have a ``lang`` column. The model is trained on all documents whose ``doc_id`` is in ``trusted``.
    A document is kept unless its ``perplexity`` exceeds ``max_perplexity``, or its ``class_perplexity``, which uses
    only symbols and word shapes, exceeds ``max_class_perplexity``. Words are harder to predict than symbols, so a
    text that is half symbols may be an outlier only in class perplexity. ``tier`` is the perplexity tercile within
    the language: 'head' (lowest), 'middle' or 'tail'. Ties go to the better tier.

    Null languages form their own group. A language without trusted documents falls back to its median perplexity
    (robust while under half of its documents are junk) times the typical quantile-to-median ratio of trusted text.
    With no trusted text at all, documents are indistinguishable and none is rejected on perplexity.
    A null or blank text has no perplexity or tier and is not kept. Every row is returned and scored on its own
    text, even if its id is null or duplicated.
    """
    return _classify_documents(docs, trusted, rule).drop("text_hash")


def drop_low_quality(
    docs: DataFrame, trusted: DataFrame, rule: QualityRule = QualityRule()
) -> DataFrame:
    """Return the documents that ``classify_quality`` marks as kept."""
    return exclude_documents(
        docs, _classify_documents(docs, trusted, rule).filter("NOT kept")
    )


def _classify_documents(
    docs: DataFrame, trusted: DataFrame, rule: QualityRule
) -> DataFrame:
    trusted_ids = materialize(
        trusted.select(doc_id(), F.lit(True).alias("trusted")).distinct(), "trusted-ids"
    )
    if trusted_ids.count() <= rule.broadcast_ids:
        trusted_ids = F.broadcast(trusted_ids)
        may_be_trusted = F.lit(True)
    else:
        may_be_trusted = might_contain_doc_id(trusted_ids)
    keyed_docs = docs.select(
        *key(), "lang", "text", F.octet_length(text_or_empty()).alias("bytes")
    )
    has_text = text_or_empty().rlike(r"(?U)\S")
    trusted_texts = keyed_docs.filter(has_text & may_be_trusted).join(
        trusted_ids, "doc_id", "left_semi"
    )
    metadata = materialize(
        keyed_docs.drop("text").join(trusted_ids, "doc_id", "left"), "documents"
    )
    text_bytes = metadata.agg(F.sum("bytes")).first()[0]
    texts = docs.filter(has_text)
    corpus_stats = compute_corpus_stats(trusted_texts, rule.order)
    scores = []
    # Each fold's model scores its half of the texts, and its tables are deleted before the next model is trained.
    for fold in range(FOLDS):
        with short_lived_tables(docs.sparkSession) as store:
            model = train_kneser_ney(
                trusted_texts,
                order=rule.order,
                store=store,
                folds=[fold],
                census=corpus_stats,
            )
            scores.append(
                perplexities(
                    texts,
                    model,
                    grams_per_shard=rule.grams_per_shard,
                    text_bytes=text_bytes,
                )
            )
    scored = materialize(
        lookup_join(metadata, reduce(DataFrame.union, scores), KEY, nulls_match=True),
        "perplexities",
    )
    slack = F.greatest(
        F.lit(rule.slack), F.exp(F.try_divide(F.lit(rule.uncertainty), F.sqrt("bytes")))
    )
    with_thresholds = lookup_join(
        scored, _compute_thresholds(scored, rule), ["lang"], nulls_match=True
    )
    return with_thresholds.withColumns(
        {f"max_{name}": F.col(f"usual_{name}") * slack for name in MEASURES}
    ).selectExpr(
        *KEY,
        "lang",
        "perplexity",
        "max_perplexity",
        "class_perplexity",
        "max_class_perplexity",
        "elt(1 + int(perplexity > head) + int(perplexity > middle), 'head', 'middle', 'tail') AS tier",
        "coalesce(perplexity <= max_perplexity AND class_perplexity <= max_class_perplexity, false) AS kept",
    )


def _compute_thresholds(scored: DataFrame, rule: QualityRule) -> DataFrame:
    """Compute, per language, each measure's base threshold and the ``head`` and ``middle`` perplexity cutoffs."""

    def quantile(values: Column, fraction: float) -> Column:
        return F.exp(
            F.percentile(F.floor(F.log(values) * _STEPS_PER_NAT) + 1, fraction)
            / _STEPS_PER_NAT
        )

    def compute_stats(name: str) -> Column:
        trusted = F.when(F.col("trusted"), F.col(name))
        limit = quantile(trusted, rule.quantile)
        median = quantile(F.col(name), 0.5)
        return F.struct(
            limit.alias("limit"),
            (limit / quantile(trusted, 0.5)).alias("ratio"),
            median.alias("median"),
        )

    def get_base_threshold(name: str) -> Column:
        return F.coalesce(
            F.col(name)["limit"],
            F.col(name)["median"] * F.coalesce(f"ratio_{name}", F.lit(1)),
        )

    language_stats = scored.groupBy("lang").agg(
        *(compute_stats(name).alias(name) for name in MEASURES),
        quantile(F.col("perplexity"), 1 / 3).alias("head"),
        quantile(F.col("perplexity"), 2 / 3).alias("middle"),
    )
    median_ratios = language_stats.agg(
        *(F.median(F.col(name)["ratio"]).alias(f"ratio_{name}") for name in MEASURES)
    )
    return language_stats.crossJoin(F.broadcast(median_ratios)).select(
        "lang",
        *(get_base_threshold(name).alias(f"usual_{name}") for name in MEASURES),
        "head",
        "middle",
    )
