"""Compare the skew-resistant operators with brute-force reference implementations."""

import random
from datetime import date, timedelta
from decimal import Decimal
from functools import partial
from itertools import accumulate
from statistics import median_high, median_low

import pytest
from pyspark.sql import functions as F

from pricebook.operators import graphs, scans, similarity
from pricebook.operators.intervals import (
    as_of_join,
    covered_days,
    look_ahead,
    look_back,
)
from tests.support.tables import make_dataframe, collect_row_counts

EPOCH = date(1970, 1, 1)


def sample_boundary_dates(rng, count):
    """Sample dates on or adjacent to date bucket boundaries, plus ``date.min`` and ``date.max``."""
    offsets = [
        rng.choice([1, 32, 1024]) * rng.randrange(-4, 5) + rng.randrange(-1, 2)
        for _ in range(count - 2)
    ]
    return [EPOCH + timedelta(offset) for offset in offsets] + [date.min, date.max]


@pytest.mark.parametrize("day_count", [12, 400])
def test_covered_days(spark, day_count):
    rng = random.Random(day_count)
    date_pairs = zip(sample_boundary_dates(rng, 400), sample_boundary_dates(rng, 400))
    ranges = [
        (rng.choice(["a", "b", None]), *bounds, n)
        for n, bounds in enumerate(date_pairs)
    ]
    ranges += [
        ("b", date.min, date.max, -1),
        ("a", None, date.max, 999),
        ("a", date.min, None, 999),
    ]
    days = sample_boundary_dates(rng, day_count) + [
        EPOCH + timedelta(rng.randrange(-5000, 5000)) for _ in range(day_count)
    ]
    lookups = [(key, day) for key in ("a", "b", "c", None) for day in [*days, None]]
    expected = {}
    for key, day in lookups:
        key_ranges = [
            (start, end, n)
            for range_key, start, end, n in ranges
            if key and range_key == key and start and end
        ]
        matches = [n for start, end, n in key_ranges if day and start <= day <= end]
        if matches:
            expected[key, day, max(matches), len(matches)] = 1
    ranges = make_dataframe(
        spark, ranges, "key string, date_from date, date_to date, n int"
    )
    lookups = make_dataframe(spark, lookups, "key string, day date")
    assert (
        collect_row_counts(covered_days(lookups, ranges, ["key"], "day", F.col("n")))
        == expected
    )


@pytest.mark.parametrize("selective", [False, True])
def test_as_of_join(spark, selective):
    rng = random.Random(2)
    facts = [
        (rng.choice(["a", "b", None]), EPOCH + timedelta(rng.randrange(60)), n)
        for n in range(40)
    ]
    rows = [
        (rng.choice(["a", "c", None]), EPOCH + timedelta(rng.randrange(-5, 70)), n)
        for n in range(200)
    ]
    result_df = as_of_join(
        make_dataframe(spark, rows, "key string, day date, id int"),
        make_dataframe(spark, facts, "key string, since date, n int"),
        ["key"],
        day="day",
        fact_day="since",
        selective=selective,
        back=look_back(F.max("n"), days=7),
        ahead=look_ahead(F.min("n")),
    )
    assert set(collect_row_counts(result_df)) == {
        (
            key,
            day,
            row_id,
            max(
                (
                    n
                    for fact_key, since, n in facts
                    if key and fact_key == key and since <= day - timedelta(7)
                ),
                default=None,
            ),
            min(
                (
                    n
                    for fact_key, since, n in facts
                    if key and fact_key == key and since >= day
                ),
                default=None,
            ),
        )
        for key, day, row_id in rows
    }


@pytest.mark.parametrize("block_rows", ["8", "64", "100000"])
def test_with_preceding_propagates_values_across_blocks(spark, settings, block_rows):
    settings({scans.BLOCK_ROWS_SETTING: block_rows})
    rng = random.Random(3)
    rows = [
        (
            rng.choice(["hot", f"cold {n % 50}"]),
            n,
            rng.randrange(99) if rng.random() < 0.05 else None,
        )
        for n in range(2000)
    ]
    expected, values_by_key = set(), {}
    for key, n, value in rows:
        preceding = values_by_key.setdefault(key, [])
        expected.add(
            (
                key,
                n,
                value,
                *(
                    (preceding[0], preceding[-1], max(preceding))
                    if preceding
                    else (None,) * 3
                ),
            )
        )
        preceding += [] if value is None else [value]
    aggs = {
        "first": scans.first_non_null("value"),
        "last": scans.last_non_null("value"),
        "top": scans.largest("value"),
    }
    result_df = scans.with_preceding(
        make_dataframe(spark, rows, "key string, n int, value int"),
        ["key"],
        ["n"],
        **aggs,
    )
    assert collect_row_counts(result_df) == dict.fromkeys(expected, 1)


def test_get_median_bounds(spark):
    rng = random.Random(4)
    groups = {
        size: [Decimal(rng.randrange(-9, 30)) / 4 for _ in range(size)]
        for size in range(1, 40)
    }
    df = make_dataframe(
        spark,
        [(size, amount) for size in groups for amount in groups[size]],
        "key int, amount decimal(12,5)",
    )
    expected = {
        (size, size, median_low(amounts), median_high(amounts)): 1
        for size, amounts in groups.items()
    }
    assert (
        collect_row_counts(scans.get_median_bounds(df, ["key"], "amount")) == expected
    )


def test_connected_components_handles_long_chains_and_hubs_across_partitions(
    spark, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    shuffled_nodes = random.Random(5).sample(range(1000, 1300), 300)
    chain_edges = [
        *zip(range(300), range(1, 300)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
    ]
    hub_edges = [(2999, spoke) for spoke in range(2000, 2999)]
    edges_df = make_dataframe(
        spark,
        [*chain_edges, *hub_edges, *hub_edges[:5], (1, 0), (5000, 5000), (6000, None)],
        "one int, other int",
    )
    nodes = {node for edge in chain_edges + hub_edges for node in edge}
    assert collect_row_counts(graphs.connected_components(edges_df)) == {
        (n, n // 1000 * 1000): 1 for n in nodes if n % 1000
    }


def test_resolve_chains_finds_terminal_nodes(spark):
    edges = [(n, n + 1) for n in range(300)] + [(1000, 150), (2000, 2001)]
    expected = {(n, n + 1, 300, 300 - n) for n in range(300)} | {
        (1000, 150, 300, 151),
        (2000, 2001, 2001, 1),
    }
    assert (
        set(
            collect_row_counts(
                graphs.resolve_chains(
                    make_dataframe(spark, edges, "one int, other int")
                )
            )
        )
        == expected
    )


@pytest.mark.parametrize("longest_short_set", [similarity.LONGEST_SHORT_SET, 3, 0])
def test_best_matches_handles_short_and_long_word_sets(
    spark, monkeypatch, longest_short_set
):
    monkeypatch.setattr(similarity, "LONGEST_SHORT_SET", longest_short_set)
    monkeypatch.setattr(similarity, "LONG_SETS_PER_TASK", 16)
    rng = random.Random(6)
    vocabulary = [f"w{n}" for n in range(25)]
    cum_weights = list(accumulate(1 / (n + 2) for n in range(25)))
    sample_words = partial(rng.choices, vocabulary, cum_weights=cum_weights)
    rows = [
        (
            n,
            rng.choice(["a", "a", "b", None]),
            sorted(set(sample_words(k=rng.randrange(30)))),
        )
        for n in range(700)
    ]
    queries, candidates = rows[::2], rows[1::2]
    expected = {}
    for query_id, blocking_key, words in queries:
        block_candidates = [
            (n, other)
            for n, candidate_key, other in candidates
            if candidate_key == blocking_key
        ]
        scores = [
            (len({*words} & {*other}) / max(len({*words, *other}), 1), -n)
            for n, other in block_candidates
        ]
        if blocking_key and max(scores)[0] >= 0.5:
            expected[query_id, -max(scores)[1], max(scores)[0]] = 1
    schema = "id long, maker string, words array<string>"
    queries, candidates = make_dataframe(spark, queries, schema), make_dataframe(
        spark, candidates, schema
    )
    assert (
        collect_row_counts(similarity.best_matches(queries, candidates, ["maker"]))
        == expected
    )


def test_best_matches_prunes_candidate_pairs_with_small_vocabulary(spark, monkeypatch):
    rng = random.Random(7)
    pair_counts = []
    original_overlaps = similarity._overlaps_with_long_sets

    def overlaps_spy(*args):
        pair_counts.append(original_overlaps(*args).count())
        return original_overlaps(*args)

    monkeypatch.setattr(similarity, "_overlaps_with_long_sets", overlaps_spy)
    rows = [
        (n, "one maker", [f"w{word}" for word in rng.sample(range(60), 12)])
        for n in range(1000)
    ]
    expected = {}
    for query_id, _, words in rows[:500]:
        score, negated_id = max(
            (len({*words} & {*other}) / len({*words, *other}), -n)
            for n, _, other in rows[500:]
        )
        expected |= {(query_id, -negated_id, score): 1} if score >= 0.5 else {}
    input_dfs = (
        make_dataframe(spark, side, "id long, maker string, words array<string>")
        for side in (rows[:500], rows[500:])
    )
    assert (
        collect_row_counts(similarity.best_matches(*input_dfs, ["maker"]))
        == expected
        != {}
    )
    assert pair_counts[0] < 500 * 500 / 100


def test_best_matches_avoids_join_explosion_on_common_phrase(spark):
    row_count = 30_000
    common_phrase = F.lit([f"note{n}" for n in range(16)])

    def make_word_sets(name_col):
        words = F.array_append(common_phrase, name_col.cast("string"))
        return spark.range(row_count).select(
            "id", F.lit("one maker").alias("maker"), words.alias("words")
        )

    matches_df = similarity.best_matches(
        make_word_sets(2 * F.col("id")), make_word_sets(F.col("id")), ["maker"]
    )
    exact_matches = {(n, 2 * n, 1.0): 1 for n in range(row_count // 2)}
    assert collect_row_counts(matches_df) == exact_matches | {
        (n, 0, 16 / 18): 1 for n in range(row_count // 2, row_count)
    }
