"""Brute-force reference implementations of the operators, using Python lists."""

import base64
import math
import re
from collections import Counter, defaultdict
from itertools import combinations
from pathlib import Path

import tiktoken

from pricebook.llm.chunks import SPLIT_PATTERN
from pricebook.llm.vocabulary import BEGIN, END, UNKNOWN


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def shingles(text, shingle_size):
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def near_duplicates(texts, shingle_size):
    """Return ``(doc_id, n_shingles, component_id, kept)`` for a dict of texts, using all-pairs Jaccard similarity."""
    shingle_sets = {
        doc_id: shingles(text, shingle_size) for doc_id, text in texts.items()
    }
    components = {doc_id: {doc_id} for doc_id in texts}
    for left, right in combinations(texts, 2):
        min_size, max_size = sorted([len(shingle_sets[left]), len(shingle_sets[right])])
        if min_size and 5 * min_size >= 4 * max_size and right not in components[left]:
            overlap = len(shingle_sets[left] & shingle_sets[right])
            if 5 * overlap >= 4 * (min_size + max_size - overlap):
                components |= dict.fromkeys(
                    components[left] | components[right],
                    components[left] | components[right],
                )
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            min(components[doc_id]),
            doc_id == min(components[doc_id]),
        )
        for doc_id in texts
    ]


def rank_encoding(path):
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


class KneserNey:
    """Recursive implementation of interpolated modified Kneser-Ney smoothing over token ID sequences."""

    def __init__(self, sequences, order, vocab_size):
        self.order, self.predictable = order, vocab_size
        counts = {
            order: Counter(
                ngram
                for ids in sequences
                for ngram in self.grams(ids)
                if ngram[-1] != UNKNOWN
            )
        }
        for length in range(order - 1, 0, -1):
            counts[length] = Counter()
            for ngram, count in counts[length + 1].items():
                counts[length][ngram[1:]] += count if ngram[1] == BEGIN else 1
        self.discounts = {
            length: self.discounts_of(Counter(ngram_counts.values()))
            for length, ngram_counts in counts.items()
        }
        self.followers = defaultdict(dict)
        for ngram_counts in counts.values():
            for ngram, count in ngram_counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count

    @staticmethod
    def discounts_of(n):
        if n[1] and n[2] and n[3] and n[4]:
            y = n[1] / (n[1] + 2 * n[2])
            discounts = [
                0,
                1 - 2 * y * n[2] / n[1],
                2 - 3 * y * n[3] / n[2],
                3 - 4 * y * n[4] / n[3],
            ]
            if min(discounts[1:]) > 0:
                return discounts
        return [0, 0.5, 1.0, 1.5]

    def grams(self, ids):
        padded = [BEGIN] * (self.order - 1) + list(ids) + [END]
        return [
            tuple(padded[start : start + self.order]) for start in range(len(ids) + 1)
        ]

    def probability(self, ngram):
        lower_order_prob = (
            self.probability(ngram[1:]) if len(ngram) > 1 else 1 / self.predictable
        )
        successors = self.followers.get(ngram[:-1])
        discounts = self.discounts[len(ngram)]
        if not successors:
            return lower_order_prob
        count = successors.get(ngram[-1], 0)
        backoff_mass = sum(discounts[min(freq, 3)] for freq in successors.values())
        return (
            count - discounts[min(count, 3)] + backoff_mass * lower_order_prob
        ) / sum(successors.values())

    def perplexity(self, ids):
        return math.exp(
            -sum(math.log(self.probability(ngram)) for ngram in self.grams(ids))
            / (len(ids) + 1)
        )
