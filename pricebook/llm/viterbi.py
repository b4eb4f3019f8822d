"""Viterbi decoding for sequence labelling with a constant penalty for each label transition."""

import numpy as np

from pricebook.llm.batches import sizes_to_offsets, offsets_to_segment_ids

Span = tuple[int, int, int]


def best_spans(
    scores: np.ndarray, offsets: np.ndarray, penalty: float
) -> list[list[Span]]:
    """Return the ``(start, end, label)`` spans of the highest-scoring labelling of each sequence.

    ``scores`` has one row per item and one column per label; sequence ``s`` covers the rows from ``offsets[s]`` up
    to ``offsets[s + 1]``. Sequences are decoded as a batch, longest first, so the active ones at each step form a
    prefix. The best path to a label either keeps that label or switches from the best label overall, so each step is
    linear in the number of labels, and backtracking only needs the position of each path's last switch.
    """
    lengths = np.diff(offsets)
    ranks = np.argsort(np.argsort(-lengths, kind="stable"))
    active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    step_offsets = sizes_to_offsets(active_counts)
    sequence_ids = offsets_to_segment_ids(offsets)
    path_scores = np.empty_like(scores)
    path_scores[
        step_offsets[np.arange(len(scores)) - offsets[sequence_ids]]
        + ranks[sequence_ids]
    ] = scores

    switched = np.ones(scores.shape, bool)
    for prev_start, start, end in zip(
        step_offsets.tolist(), step_offsets[1:].tolist(), step_offsets[2:].tolist()
    ):
        prev_scores = path_scores[prev_start : prev_start + end - start]
        prev_scores = prev_scores - prev_scores.max(axis=1, keepdims=True)
        np.less(prev_scores, -penalty, out=switched[start:end])
        path_scores[start:end] += np.maximum(prev_scores, -penalty)

    def backtrack(offset: int, row_indices: np.ndarray) -> list[Span]:
        spans = []
        end = len(row_indices)
        switch_positions = {}
        while end:
            label = int(path_scores[row_indices[end - 1]].argmax())
            if label not in switch_positions:
                switch_positions[label] = np.flatnonzero(switched[row_indices, label])
            start = int(
                switch_positions[label][
                    np.searchsorted(switch_positions[label], end) - 1
                ]
            )
            spans.append((offset + start, offset + end, label))
            end = start
        return spans[::-1]

    return [
        backtrack(offset, step_offsets[:length] + rank)
        for offset, length, rank in zip(offsets.tolist(), lengths, ranks)
    ]
