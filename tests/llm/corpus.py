"""Small synthetic corpora for tests."""

import random

from pyspark.sql import functions as F

from tests.support.tables import make_dataframe, collect_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "\n",
    "x",
    "nul\x00byte and\x1cseparators\x85here  too   　 end ",
    "İstanbul STRASSE Straße ǅ é ́a",
    "日本語のテキスト、中文。\U0001f377\U0001f469‍\U0001f52c",
    "it's we'LL 'twas ''d 12,345.6e7  \n\n  indented\n\n\nlast.\n<|endoftext|>  <|endoftext|>",
    "w" * 5_000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "row text_hash kept rejected digest found line dropped_lines node perplexity trusted matches part".split()


def words(seed, count):
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghé", k=rng.randint(2, 9))) for _ in range(count)
    ]


def make_prose(seed, count):
    return " ".join(words(seed, count))


def make_sentences(language, seed, count):
    """Generate synthetic sentences that follow an article-noun-verb-article-noun pattern."""
    rng = random.Random(seed)
    lexicon = words(language, 64)
    articles = lexicon[:4]
    nouns = lexicon[4:44]
    verbs = lexicon[44:]
    return " ".join(
        " ".join(map(rng.choice, [articles, nouns, verbs, articles, nouns])) + "."
        for _ in range(count)
    )


# Exceeds the size of the batch slices that tasks process.
LONG_TEXT = make_prose("long", 200_000)


def documents(spark, rows, schema="doc_id long, text string", partitions=3):
    """Build a repartitioned DataFrame from a dict of texts or a list of rows, adding columns with conflicting names."""
    docs = make_dataframe(
        spark, list(rows.items()) if isinstance(rows, dict) else rows, schema
    )
    return docs.withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("mine"))
    ).repartition(partitions)


def by_id(result, column=None):
    return {
        row["doc_id"]: row[column] if column else row for row in collect_rows(result)
    }


def remaining(result, docs):
    """Assert that ``result`` preserves the columns of ``docs`` and return its sorted ``(doc_id, text)`` pairs."""
    rows = collect_rows(result)
    assert result.dtypes == docs.dtypes and all(
        row[name] == "mine" for row in rows for name in CONFLICTING_COLUMN_NAMES
    )
    return sorted(
        ((row["doc_id"], row["text"]) for row in rows),
        key=lambda row: (row[0] is None, row[0], str(row[1])),
    )
