"""Detect licence notices and terms by the Dice coefficient of word bigrams, using only built-in Spark functions.

The templates are embedded in the query plan as a literal and matching is done per row, so there is no shuffle. Two
set-size bounds prune templates without causing false negatives. With threshold ``t``, a passage can match a
template of ``n`` bigrams only if

- the passage, and therefore its document, contains at least ``n * t / (2 - t)`` of the template's bigrams, and
- its own bigram count is between that minimum and ``n * (2 - t) / t``.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebook.llm.documents import doc_id, let, text_or_empty
from pricebook.llm.license_templates import TEMPLATES, Template

# Regex replacements that normalise equivalent licence phrasing. Applied to lowercase, space-delimited words.
_NORMALISATION_RULES = {
    " licenc": " licens",
    r" v ?(?=\d)": " version ",
    " (?:licensed|released|distributed|published|available) under(?: the terms of)?(?: the| an?)? ": " licensed under ",
}
_TEMPLATE_TYPE = "array<struct<license: string, n_words: int, bigrams: array<string>>>"
_MATCH_DISTANCES_TYPE = "array<struct<distance: double, license: string>>"
# Prevents floating-point error from pruning a passage that falls exactly on a bound.
_TOLERANCE = 1e-9


def scan_licenses(
    docs_df: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    *,
    threshold: float = 0.85
) -> DataFrame:
    """Detect licences and return ``doc_id, license, dice, matches`` for each row.

    Text is tokenised into lowercase runs of letters and digits. A document's passages are its full text, its
    paragraphs, and sliding windows with the same word count as a template. A passage matches a template if the
    Dice coefficient of their bigrams is at least ``threshold``. When a passage has several matches, or windows
    match on the same words, the match with the most shared bigrams is kept, so a licence takes precedence over one
    that it extends.
    ``matches`` holds one ``license, dice`` entry per licence, sorted by descending similarity and then by name. The
    ``license`` and ``dice`` columns hold the top match, or null if there is none.

    Null or empty text has no matches. Rows are processed independently, including those with null or duplicate ids.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold lies above 0 and at most at 1.")
    prepared_templates = _prepare_templates(docs_df.sparkSession, templates)
    templates_col = F.from_json(F.lit(json.dumps(prepared_templates)), _TEMPLATE_TYPE)
    vocabulary = sorted(
        {bigram for template in prepared_templates for bigram in template["bigrams"]}
    )

    def get_candidates(known_bigrams: Column) -> Column:
        def has_min_overlap(template: Column) -> Column:
            min_overlap = F.size(template["bigrams"]) * _min_overlap_fraction(threshold)
            return (F.size(known_bigrams) >= min_overlap) & (
                F.size(F.array_intersect(known_bigrams, template["bigrams"]))
                >= min_overlap
            )

        return F.filter(templates_col, has_min_overlap)

    def find_matches(bigrams: Column) -> Column:
        known_bigrams = F.array_distinct(
            F.filter(bigrams, lambda bigram: bigram.isin(vocabulary))
        )
        positions = F.array_compact(
            F.transform(
                bigrams, lambda bigram, pos: F.when(bigram.isin(vocabulary), pos)
            )
        )
        return let(
            let(known_bigrams, get_candidates),
            lambda candidates: F.when(
                F.size(candidates) > 0,
                _matches(bigrams, positions, candidates, threshold),
            ),
        )

    matches = F.coalesce(let(_bigrams(text_or_empty()), find_matches), F.array())
    best_match = F.get("matches", 0)
    return docs_df.select(doc_id(), matches.alias("matches")).select(
        "doc_id",
        best_match["license"].alias("license"),
        best_match["dice"].alias("dice"),
        "matches",
    )


def _bigrams(text: Column) -> Column:
    """Normalise the text and return its word bigrams in order."""
    normalised = F.regexp_replace(
        F.concat(F.lit(" "), F.lower(text), F.lit(" ")), r"[^\p{L}\p{N}]+", " "
    )
    for pattern, replacement in _NORMALISATION_RULES.items():
        normalised = F.regexp_replace(normalised, pattern, replacement)

    def to_bigrams(words: Column) -> Column:
        left_words, right_words = (
            F.slice(words, start, F.size(words) - 1) for start in (1, 2)
        )
        return F.zip_with(
            left_words,
            right_words,
            lambda left, right: F.concat(left, F.lit(" "), right),
        )

    return let(F.split(F.trim(normalised), " "), to_bigrams)


def _prepare_templates(
    spark: SparkSession, templates: Sequence[Template]
) -> list[dict]:
    """Convert templates to ``_TEMPLATE_TYPE`` values, using the same normalisation expression as for documents."""
    texts = F.lit([template.text for template in templates]).cast("array<string>")
    all_bigrams = spark.range(1).select(F.transform(texts, _bigrams)).first()[0]
    if not templates or not all(all_bigrams):
        raise ValueError("A scan needs templates, each of at least two words.")
    return [
        {
            "license": template.license,
            "n_words": len(bigrams) + 1,
            "bigrams": list(dict.fromkeys(bigrams)),
        }
        for template, bigrams in zip(templates, all_bigrams)
    ]


def _min_overlap_fraction(threshold: float) -> float:
    """Return the minimum size and overlap, as a fraction of one set's size, that another set needs to match it."""
    return threshold / (2 - threshold) - _TOLERANCE


def _match(passage: Column, template: Column, threshold: float) -> Column:
    """Score a passage's distinct bigrams against a template; null if they do not match. Better matches sort first."""
    sizes = F.size(passage), F.size(template["bigrams"])

    def score_overlap(overlap: Column) -> Column:
        dice = 2 * overlap / (sizes[0] + sizes[1])
        score = F.struct(
            (-dice).alias("distance"), template["license"].alias("license")
        )
        return F.when(dice >= threshold, F.struct(-overlap, score.alias("closeness")))

    within_size_bounds = F.least(*sizes) >= F.greatest(*sizes) * _min_overlap_fraction(
        threshold
    )
    return F.when(
        within_size_bounds,
        let(F.size(F.array_intersect(passage, template["bigrams"])), score_overlap),
    )


def _window_matches(
    bigrams: Column, positions: Column, template: Column, threshold: float
) -> Column:
    """Return each matching window's ``match`` and shared bigram positions (``places``, a subset of ``positions``)."""
    window_size = template["n_words"] - 1
    min_hits = F.greatest(
        F.ceil(F.size(template["bigrams"]) * _min_overlap_fraction(threshold)), F.lit(1)
    ).cast("int")

    def find_matching_windows(hits: Column) -> Column:
        def score_windows_for_hit(first_hit: Column, hit_idx: Column) -> Column:
            def score_window(start: Column) -> Column:
                passage = F.array_distinct(F.slice(bigrams, start + 1, window_size))
                window_hits = F.filter(
                    F.slice(hits, hit_idx + 1, window_size),
                    lambda pos: pos < start + window_size,
                )
                match = let(
                    passage,
                    lambda window_bigrams: _match(window_bigrams, template, threshold),
                )
                return F.struct(match.alias("match"), window_hits.alias("places"))

            last_required_hit = F.get(hits, hit_idx + min_hits - 1)
            min_start = F.greatest(
                F.lit(0),
                F.get(hits, hit_idx - 1) + 1,
                last_required_hit - window_size + 1,
            )
            return F.when(
                last_required_hit < first_hit + window_size,
                F.transform(F.sequence(min_start, first_hit), score_window),
            )

        windows = F.flatten(F.array_compact(F.transform(hits, score_windows_for_hit)))
        return F.filter(windows, lambda window: window["match"].isNotNull())

    return let(
        F.filter(
            positions, lambda pos: F.array_contains(template["bigrams"], bigrams[pos])
        ),
        find_matching_windows,
    )


def _select_non_overlapping_windows(windows: Column) -> Column:
    """Greedily select windows with disjoint matched positions, best first, and return their ``closeness`` structs."""

    def make_accumulator(used_positions: Column, selected: Column) -> Column:
        return F.struct(used_positions.alias("taken"), selected.alias("found"))

    def add_if_disjoint(acc: Column, window: Column) -> Column:
        used_positions = acc["taken"]
        positions = window["places"]
        selected = F.concat(acc["found"], F.array(window["match"]["closeness"]))
        return F.when(F.arrays_overlap(used_positions, positions), acc).otherwise(
            make_accumulator(F.concat(used_positions, positions), selected)
        )

    initial_acc = make_accumulator(
        F.array().cast("array<int>"), F.array().cast(_MATCH_DISTANCES_TYPE)
    )
    return F.aggregate(F.sort_array(windows), initial_acc, add_if_disjoint)["found"]


def _matches(
    bigrams: Column, positions: Column, templates: Column, threshold: float
) -> Column:
    def get_best_match(passage: Column) -> Column:
        return F.array_min(
            F.transform(
                templates, lambda template: _match(passage, template, threshold)
            )
        )

    def match_windows(known_positions: Column) -> Column:
        return F.flatten(
            F.transform(
                templates,
                lambda template: _window_matches(
                    bigrams, known_positions, template, threshold
                ),
            )
        )

    def deduplicate_by_license(ranked: Column) -> Column:
        def get_first_match(license_id: Column) -> Column:
            match = ranked[
                F.array_position(ranked["license"], license_id).cast("int") - 1
            ]
            return F.struct(
                license_id.alias("license"), (-match["distance"]).alias("dice")
            )

        return F.transform(F.array_distinct(ranked["license"]), get_first_match)

    paragraphs = let(
        F.split(text_or_empty(), r"\n\s*\n"),
        lambda parts: F.filter(parts, lambda _: F.size(parts) > 1),
    )
    sections = F.transform(
        F.concat(F.array(bigrams), F.transform(paragraphs, _bigrams)), F.array_distinct
    )
    section_matches = F.array_compact(F.transform(sections, get_best_match))[
        "closeness"
    ]
    return let(
        F.sort_array(
            F.concat(
                section_matches,
                _select_non_overlapping_windows(let(positions, match_windows)),
            )
        ),
        deduplicate_by_license,
    )
