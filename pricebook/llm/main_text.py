"""Main text extraction from web pages using two-pass, rule-based block classification.

Based on Pomikálek, "Removing Boilerplate and Duplicate Content from Web Corpora" (2011). The context-free pass
labels each block as good, bad, nearly good or short from its length, link density and stop-word density. The
context-sensitive pass resolves undecided blocks from their nearest good or bad neighbours. Both passes are column
expressions over a page's array of blocks, so no shuffle is needed.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pricebook.llm.batches import Batches, split_batches
from pricebook.llm.documents import let, utf8
from pricebook.llm.html_blocks import BLOCK_TYPE, parse_blocks
from pricebook.llm.html_story import ARTICLE, MAIN, PAGE, STORY

# Languages with a built-in Spark stop-word list.
STOP_WORD_LANGUAGES = (
    "danish dutch english finnish french german hungarian italian norwegian portuguese russian spanish swedish turkish"
).split()

_GOOD, _BAD, _NEARLY_GOOD, _SHORT, _NO_PROSE = "GBNSX"
_PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "blocks": pa.list_(BLOCK_TYPE)}
)


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for context-free classification.

    Lengths are in code points. Link density is a fraction of characters; stop-word density is a fraction of words.
    """

    short_length: int = 70
    long_length: int = 200
    low_stop_density: float = 0.15
    high_stop_density: float = 0.25
    max_link_density: float = 0.25
    max_link_density_in_content: float = 0.8


def extract_main_text(
    pages: DataFrame,
    rules: BlockRules = BlockRules(),
    stop_words: Iterable[str] | None = None,
) -> DataFrame:
    """Extract the main text of each ``page_id, url, html`` row as ``page_id, url, paragraphs``.

    ``paragraphs`` contains the good blocks in page order, with character references decoded and whitespace
    collapsed. Scripts, styles and hidden elements are ignored. Blocks marked up as a menu, header, footer, sidebar,
    notice, advert, form or comment are classified as bad, as are unlabelled comment threads.

    The content region is detected from the element containing the headline and its text, falling back to
    ``article`` or ``main``. If one is found, only its non-boilerplate blocks are considered: they are labelled bad
    only for high link density, and the region's boundaries count as good neighbours. If a page has no good blocks,
    its nearly good blocks are promoted to good.

    Null pages, empty pages and pages without an article yield no paragraphs. Rows are processed independently, with
    id and URL passed through. ``stop_words`` must be lowercase and defaults to all of Spark's built-in lists.
    """
    if stop_words is None:
        stop_words = (
            word
            for lang in STOP_WORD_LANGUAGES
            for word in StopWordsRemover.loadDefaultStopWords(lang)
        )
    stop_word_set = frozenset(stop_words)

    def parse_pages(batches: Batches) -> Batches:
        for batch in split_batches(batches, "html"):
            blocks = [
                parse_blocks(html.decode(errors="replace"), stop_word_set)
                for html in batch["html"].to_pylist()
            ]
            yield pa.record_batch(
                [batch["page_id"], batch["url"], blocks], schema=_PAGE_SCHEMA
            )

    typed_df = pages.select(
        F.col("page_id").cast("long"), F.col("url").cast("string"), utf8("html")
    )
    blocks = F.col("blocks")
    paragraphs = let(
        _content_region(blocks, rules),
        lambda region: _good_texts(blocks, region, rules),
    )
    return typed_df.mapInArrow(parse_pages, from_arrow_schema(_PAGE_SCHEMA)).select(
        "page_id", "url", paragraphs.alias("paragraphs")
    )


def _is_boilerplate(block: Column) -> Column:
    return block["furniture"] != 0


def _is_heading(block: Column) -> Column:
    return block["heading"] != 0


def _content_region(blocks: Column, rules: BlockRules) -> Column:
    """Return the region containing the main content.

    Prefers ``STORY``, then the narrowest region with an unlinked heading or more than 20% of the body text.
    """
    body_blocks = F.filter(
        blocks,
        lambda block: ~_is_boilerplate(block)
        & (block["link_density"] <= rules.max_link_density),
    )

    def sum_lengths(subset: Column) -> Column:
        return F.aggregate(
            subset["length"],
            F.lit(0).cast("long"),
            lambda total, length: total + length,
        )

    def has_content(region: int) -> Column:
        region_blocks = F.filter(body_blocks, lambda block: block["region"] >= region)
        return F.exists(region_blocks, _is_heading) | (
            5 * sum_lengths(region_blocks) > sum_lengths(body_blocks)
        )

    markup_region = (
        F.when(has_content(ARTICLE), ARTICLE)
        .when(has_content(MAIN), MAIN)
        .otherwise(PAGE)
    )
    return F.when(F.array_contains(blocks["region"], STORY), STORY).otherwise(
        markup_region
    )


def _good_texts(blocks: Column, region: Column, rules: BlockRules) -> Column:
    has_region = region != PAGE
    candidates = F.filter(
        blocks,
        lambda block: ~has_region
        | (~_is_boilerplate(block) & (block["region"] >= region)),
    )
    labelled = F.transform(
        candidates,
        lambda block: block.withField(
            "label", _classify_context_free(block, has_region, rules)
        ),
    )

    def select_good_texts(blocks: Column) -> Column:
        final_labels = _classify_with_context(
            blocks, border=F.when(has_region, _GOOD).otherwise(_BAD)
        )
        return F.zip_with(
            blocks["text"],
            final_labels,
            lambda text, label: F.when(label == _GOOD, text),
        )

    return F.array_compact(let(labelled, select_good_texts))


def _classify_context_free(
    block: Column, has_region: Column, rules: BlockRules
) -> Column:
    max_link_density = F.when(has_region, rules.max_link_density_in_content).otherwise(
        rules.max_link_density
    )
    is_prose = block["stop_density"] >= rules.low_stop_density
    is_long_prose = (block["length"] > rules.long_length) & (
        block["stop_density"] >= rules.high_stop_density
    )
    return (
        F.when(
            _is_boilerplate(block) | (block["link_density"] > max_link_density), _BAD
        )
        .when(_is_heading(block), _NEARLY_GOOD)
        .when(block["length"] < rules.short_length, _SHORT)
        .when(is_long_prose | (has_region & is_prose), _GOOD)
        .when(has_region | is_prose, _NEARLY_GOOD)
        .otherwise(_NO_PROSE)
    )


def _classify_with_context(blocks: Column, border: Column) -> Column:
    """Resolve each block's label to good or bad using the surrounding blocks.

    An undecided block is good if any sibling of the same kind is good. This is the only way to retain a long block
    without stop words. Other undecided blocks take the label of the nearest decided blocks on either side. If those
    disagree, the good label extends to the farthest nearly good block.
    """

    def propagate_sibling_labels(good_families: Column) -> Column:
        def resolve_label(block: Column) -> Column:
            inherits_good = (block["label"] != _BAD) & F.array_contains(
                good_families, block["family"]
            )
            return (
                F.when(inherits_good, _GOOD)
                .when(block["label"] == _NO_PROSE, _BAD)
                .otherwise(block["label"])
            )

        return F.concat(
            border, F.array_join(F.transform(blocks, resolve_label), ""), border
        )

    def promote_if_no_good(labels: Column) -> Column:
        return F.when(labels.contains(_GOOD), labels).otherwise(
            F.translate(labels, _NEARLY_GOOD, _GOOD)
        )

    def resolve_segment(segment: Column) -> Column:
        num_leading = F.length(segment) - F.length(F.ltrim(segment, F.lit(_SHORT)))
        num_good = F.when(
            segment.contains(_GOOD), F.length(F.trim(segment, F.lit(_SHORT)))
        ).otherwise(0)
        return F.rpad(
            F.concat(
                F.repeat(F.lit(_BAD), num_leading), F.repeat(F.lit(_GOOD), num_good)
            ),
            F.length(segment),
            _BAD,
        )

    good_families = F.array_distinct(
        F.filter(blocks, lambda block: block["label"] == _GOOD)["family"]
    )
    labels = let(let(good_families, propagate_sibling_labels), promote_if_no_good)
    final_labels = F.array_join(
        F.transform(F.split(labels, _BAD), resolve_segment), _BAD
    )
    return F.slice(F.split(final_labels, ""), 2, F.size(blocks))
