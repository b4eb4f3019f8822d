"""Tokenization for the n-gram models. Token ids are 64-bit hashes, so the vocabulary is neither stored nor capped."""

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple

import numpy as np

from pricebook.llm.batches import offsets_to_segment_ids
from pricebook.llm.words import Words, character_table, code_points, split_runs

_CHARACTER_CLASSES = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]",
    r"[\p{Lu}\p{Lt}]",
    r"\p{Ll}",
    r"[\p{L}\p{M}]",
    r"\p{N}",
    r"\S",
)
_UNSPACED, _UPPER, _SYMBOL = 1, 2, 6
# Indexed by character class: whitespace, scripts without spaces, the four word-character classes, and symbols.
_RUN_KINDS = np.array([0, 3, 1, 1, 1, 1, 2], np.uint8)

# Word shape ids follow these three special ids, offset by the first character's class. All other ids are hashes.
BEGIN, END, UNKNOWN = 1, 2, 3
_ALL_CAPITALS = UNKNOWN + _SYMBOL
_MAX_PROSE_REPEATS = 3


class Tokens(NamedTuple):
    """Token ids, token class ids and per-text token offsets for a batch of texts."""

    words: np.ndarray
    classes: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class Vocabulary:
    """Maps texts to token ids."""

    characters: np.ndarray = field(
        default_factory=lambda: character_table(*_CHARACTER_CLASSES)
    )

    def encode(self, texts: Sequence[bytes]) -> Tokens:
        """Tokenize a batch of texts.

        A token is a run of letters and digits, a run of symbols, or one character of a script written without
        spaces. A word's class is its shape, and each run of symbols is its own class. A token becomes ``UNKNOWN``
        from its fourth consecutive occurrence, since an n-gram model would otherwise score a text that repeats one
        word as low-perplexity prose.
        """
        tokens = _split_tokens(texts, self._run_kinds)
        word_ids = tokens.hashes().view(np.int64)
        first_class, last_class = (
            self.characters.take(tokens.data[pos])
            for pos in (tokens.starts, tokens.ends - 1)
        )
        is_all_caps = (
            (first_class == _UPPER)
            & (last_class == _UPPER)
            & (tokens.ends - tokens.starts > 1)
        )
        class_ids = np.where(
            first_class == _SYMBOL,
            word_ids,
            np.where(is_all_caps, _ALL_CAPITALS, UNKNOWN + first_class),
        )
        text_scoped_ids = word_ids + offsets_to_segment_ids(tokens.offsets)
        repeat_indices = np.arange(_MAX_PROSE_REPEATS, len(text_scoped_ids))
        for lag in range(1, _MAX_PROSE_REPEATS + 1):
            repeat_indices = repeat_indices[
                text_scoped_ids[repeat_indices] == text_scoped_ids[repeat_indices - lag]
            ]
        word_ids[repeat_indices] = class_ids[repeat_indices] = UNKNOWN
        return Tokens(word_ids, class_ids, tokens.offsets)

    @cached_property
    def _run_kinds(self) -> np.ndarray:
        return _RUN_KINDS[self.characters]


def _split_tokens(texts: Sequence[bytes], run_kinds: np.ndarray) -> Words:
    codepoints, text_starts = code_points(texts)
    kinds = run_kinds.take(codepoints)
    unspaced_indices = np.flatnonzero(kinds == _RUN_KINDS[_UNSPACED])
    kinds[unspaced_indices[unspaced_indices % 2 == 1]] += 1
    return split_runs(codepoints, kinds, text_starts)
