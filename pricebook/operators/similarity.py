"""Exact top-1 Jaccard similarity join over token sets, with a threshold of 0.5.

Comparing every query with every candidate in its block is quadratic, and so is joining on shared
tokens when they are as common as 'red' or 'lager'. Five optimisations avoid both:

1. Tokens that never occur on the other side of the block are dropped but still count towards the set
   size. The reduced sets are then deduplicated.
2. Short sets, nearly all in practice, are joined on their subsets. Only the shortest candidate containing
   a subset can be the best match, so each subset has one candidate and the work is linear.
3. Pairs with a long set are found by prefix and positional filtering (Xiao, Wang, Lin and Yu, 2008): with
   the rarest tokens first, two similar sets must share a token within the first half of each.
4. Only the suffix starting at a pair's first shared token can contribute to the overlap. Candidates with
   the same suffix are deduplicated to the shortest, so a common phrase does not fan out the join.
5. Each token flips one bit of a 256-bit bitmap. Two sets differ in at least as many tokens as bits (Sandes,
   Teodoro and Melo, 2020), which prunes nearly all pairs inside the join, before any is shuffled or verified.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricebook.functions.columns import all_not_null
from pricebook.operators.joins import lookup_join
from pricebook.workspace import materialize

# A set of this size has 163 subsets large enough to reach the similarity threshold.
LONGEST_SHORT_SET = 8
LONG_SETS_PER_TASK = 256
_BITMAP = [f"bits_{part}" for part in range(4)]


def best_matches(
    queries: DataFrame, candidates: DataFrame, block: Sequence[str]
) -> DataFrame:
    """Return ``(id, match_id, similarity)`` for each query with a similar candidate, breaking ties by lowest id.

    Both inputs need a unique ``id``, distinct ``words`` without spaces, and the blocking columns in ``block``.
    Rows are compared only if their blocking columns are equal and non-null.
    """
    token_sets = materialize(
        _filter_to_shared_vocabulary(queries, candidates, block), "word-sets"
    )
    dedup_key = ["block", "words", "size"]
    long_set_counts = F.first("in_long_sets").alias("in_long_sets")
    unique_queries = (
        token_sets.filter("is_query")
        .groupBy(*dedup_key)
        .agg(F.min("id").alias("id"), long_set_counts)
    )
    unique_candidates = (
        token_sets.filter("NOT is_query")
        .groupBy("block", "words")
        .agg(*_shortest_candidate_aggs(), long_set_counts)
    )
    overlaps = _overlaps_of_short_sets(unique_queries, unique_candidates).unionByName(
        _overlaps_with_long_sets(unique_queries, unique_candidates)
    )
    top_matches = (
        overlaps.selectExpr(
            "id", "match_id", "shared / (size + match_size - shared) AS similarity"
        )
        .filter("similarity >= 0.5")
        .groupBy("id")
        .agg(
            F.min_by("match_id", F.struct(-F.col("similarity"), "match_id")).alias(
                "match_id"
            ),
            F.max("similarity").alias("similarity"),
        )
    )
    matched = unique_queries.join(top_matches, "id").select(
        *dedup_key, "match_id", "similarity"
    )
    return lookup_join(
        token_sets.filter("is_query"), matched, dedup_key, "inner"
    ).select("id", "match_id", "similarity")


def _shortest_candidate_aggs() -> list[Column]:
    """Return aggregates for the ``size`` and ``id`` of a group's shortest candidate, breaking ties by lowest id."""
    return [
        F.min("size").alias("size"),
        F.min_by("id", F.struct("size", "id")).alias("id"),
    ]


def _filter_to_shared_vocabulary(
    queries: DataFrame, candidates: DataFrame, block: Sequence[str]
) -> DataFrame:
    """Return each set's original ``size`` and its ``words`` that occur on both sides of its block, rarest first.

    Tokens are sorted primarily by ``in_long_sets``, the number of long sets that contain them.
    """

    def explode_tokens(df: DataFrame, is_query: bool) -> DataFrame:
        annotated = df.filter(all_not_null(block)).withColumns(
            {
                "is_query": F.lit(is_query),
                "block": F.to_json(F.struct(*block)),
                "size": F.size("words"),
            }
        )
        return annotated.select(
            "id", "is_query", "block", "size", F.explode_outer("words").alias("word")
        )

    tokens = explode_tokens(queries, True).union(explode_tokens(candidates, False))
    vocabulary = (
        tokens.groupBy("block", "word")
        .agg(
            F.count("*").alias("frequency"),
            F.count_if("is_query").alias("in_queries"),
            F.count_if(F.col("size") > LONGEST_SHORT_SET).alias("in_long_sets"),
        )
        .filter("in_queries BETWEEN 1 AND frequency - 1")
    )
    return (
        lookup_join(tokens, vocabulary, ["block", "word"], "inner")
        .groupBy("id", "is_query", "block", "size")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("in_long_sets", "frequency", "word"))
            ).alias("ranked")
        )
        .filter("2 * size(ranked) >= size")
        .withColumns(
            {
                "words": F.col("ranked.word"),
                "in_long_sets": F.col("ranked.in_long_sets"),
            }
        )
        .drop("ranked")
    )


def _explode_subsets(token_sets: DataFrame) -> DataFrame:
    """Explode each short set into one row per ``subset`` of at least half its tokens; ``shared`` is the subset size."""
    return (
        token_sets.filter(F.size("words") <= LONGEST_SHORT_SET)
        .selectExpr(
            "*", "explode(sequence(1, shiftleft(1, size(words)) - 1)) AS chosen"
        )
        .withColumn("shared", F.bit_count("chosen"))
        .filter("2 * shared >= size")
        .withColumn(
            "subset",
            F.array_join(
                F.filter("words", lambda _, index: F.getbit("chosen", index) == 1), " "
            ),
        )
    )


def _overlaps_of_short_sets(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Join short sets on subsets. ``shared`` is a lower bound, but the best match also has its exact overlap."""
    best_by_subset = (
        _explode_subsets(answers)
        .groupBy("block", "subset")
        .agg(F.min(F.struct("size", "id")).alias("match"))
    )
    return lookup_join(
        _explode_subsets(questions), best_by_subset, ["block", "subset"], "inner"
    ).selectExpr(
        "id", "size", "match.id AS match_id", "match.size AS match_size", "shared"
    )


def _explode_prefix_words(token_sets: DataFrame) -> DataFrame:
    """Explode each set into one row per prefix ``word``, for matching pairs in which either set is long.

    A prefix token is one that could be the first shared with a similar set. ``left`` is the length of the
    suffix starting at that token, ``ending`` is the suffix's hash and the ``_BITMAP`` columns hold its bitmap.
    """
    tokens = F.arrays_zip(
        "words", "in_long_sets", F.sequence(F.size("words"), F.lit(1), F.lit(-1))
    )
    bit_masks = {
        name: F.expr(
            f"if(pmod(hash(word), {len(_BITMAP)}) = {part}, shiftleft(1L, int(xxhash64(word) & 63)), 0L)"
        )
        for part, name in enumerate(_BITMAP)
    }
    signatures = {"ending": F.xxhash64("word"), **bit_masks}
    suffix_window = Window.partitionBy("id").orderBy("left")
    return (
        token_sets.filter(2 * F.size("words") > LONGEST_SHORT_SET)
        .withColumn("is_long", F.size("words") > LONGEST_SHORT_SET)
        .select(
            "block",
            "id",
            "size",
            "is_long",
            F.inline(tokens).alias("word", "in_long_sets", "left"),
        )
        .withColumns(
            {
                name: F.bit_xor(signature).over(suffix_window)
                for name, signature in signatures.items()
            }
        )
        .filter("2 * left >= size")
    )


def _size_band(size: Column) -> Column:
    return F.floor(F.log2(size))


def _find_candidate_pairs(long_sets: DataFrame, probe_sets: DataFrame) -> DataFrame:
    """Return ``(long_id, partner_id)`` pairs that share a prefix token and pass the positional and bitmap filters.

    Similar sets overlap by at least a third of their summed sizes. Long sets are salted to spread each token
    over several tasks, and each probe row is replicated to every salt for the size bands it could match.
    """
    num_salts = F.ceil(F.col("in_long_sets") / LONG_SETS_PER_TASK)
    salted = long_sets.withColumns(
        {"task": F.pmod(F.hash("id"), num_salts) + 1, "band": _size_band(F.col("size"))}
    )
    min_size = F.greatest(F.ceil(F.col("size") / 2), F.lit(LONGEST_SHORT_SET + 1))
    max_size = 3 * F.col("left") - F.col("size")
    replicated = (
        probe_sets.filter((num_salts > 0) & (min_size <= max_size))
        .withColumn(
            "band", F.explode(F.sequence(_size_band(min_size), _size_band(max_size)))
        )
        .withColumn("task", F.explode(F.sequence(F.lit(1), num_salts)))
    )
    join_keys = ["block", "word", "band", "task"]
    summary = F.struct("id", "size", "left", *_BITMAP)
    hamming_distance = " + ".join(
        f"bit_count(one.{name} ^ other.{name})" for name in _BITMAP
    )
    return (
        salted.select(*join_keys, summary.alias("one"))
        .join(replicated.select(*join_keys, summary.alias("other")), join_keys)
        .filter("3 * least(one.left, other.left) >= one.size + other.size")
        .filter(
            f"3 * (one.left + other.left - ({hamming_distance})) >= 2 * (one.size + other.size)"
        )
        .selectExpr("one.id AS long_id", "other.id AS partner_id")
    )


def _overlaps_with_long_sets(questions: DataFrame, answers: DataFrame) -> DataFrame:
    query_prefixes = _explode_prefix_words(questions)
    candidate_prefixes = (
        _explode_prefix_words(answers)
        .groupBy("block", "word", "in_long_sets", "left", "ending", "is_long", *_BITMAP)
        .agg(*_shortest_candidate_aggs())
    )
    long_query_pairs = _find_candidate_pairs(
        query_prefixes.filter("is_long"), candidate_prefixes
    ).toDF("id", "match_id")
    short_query_pairs = _find_candidate_pairs(
        candidate_prefixes.filter("is_long"), query_prefixes.filter("NOT is_long")
    ).toDF("match_id", "id")
    pairs = long_query_pairs.unionByName(short_query_pairs).distinct()
    pairs = lookup_join(pairs, questions.select("id", "size", "words"), ["id"], "inner")
    candidates = answers.selectExpr(
        "id AS match_id", "size AS match_size", "words AS match_words"
    )
    return lookup_join(pairs, candidates, ["match_id"], "inner").select(
        "id",
        "size",
        "match_id",
        "match_size",
        F.size(F.array_intersect("words", "match_words")).alias("shared"),
    )
