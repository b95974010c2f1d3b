"""Vectorized byte-pair encoding (BPE) merges over a flat array of symbols from many words.

Sequential BPE repeatedly merges a word's lowest-ranked pair, breaking ties by leftmost position.
Here each round does that for all words at once: a segmented minimum finds each word's lowest rank,
the pairs with that rank are merged, and the array is compacted. Words with no mergeable pair are
removed, so the cost of a round depends only on the unfinished words.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np

from curbline.llm.arrays import counts_to_offsets, concat_ranges, run_bounds

# Longer words are speculatively split into chunks of this many symbols, which need fewer rounds.
PART_SYMBOLS = 256

_NO_MERGE_RANK = np.iinfo(np.int32).max


class MergeTable:
    """Lookup table from symbol pairs to merged symbols and their ranks. Lower ranks merge first."""

    def __init__(self, merges: Mapping[tuple[int, int], int], ranks: Sequence[int]):
        pairs = sorted(merges)
        self._keys = np.array(
            [*(a << 32 | b for a, b in pairs), np.iinfo(np.int64).max]
        )
        self._merged = np.array([*map(merges.get, pairs), -1], np.int32)
        self.ranks = np.array([*ranks, _NO_MERGE_RANK], np.int32)

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged symbol for each pair, or -1 (ranked last) if it has no merge."""
        keys = left.astype(np.int64) << 32 | right
        idx = np.searchsorted(self._keys, keys)
        return np.where(self._keys[idx] == keys, self._merged[idx], -1)


def merge_words(
    table: MergeTable, symbols: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Merge the non-empty words delimited by ``bounds`` until no mergeable pair remains.

    The result holds each final symbol at its start position, and -1 at all other positions.
    """
    result = np.full(len(symbols), -1, np.int32)
    symbols, positions, lengths = (
        symbols.copy(),
        np.arange(len(symbols)),
        np.diff(bounds),
    )
    is_last = np.zeros(len(symbols), bool)
    is_last[bounds[1:] - 1] = True
    pairs = _lookup_pairs(table, symbols, is_last, positions)
    while len(symbols):
        ranks = table.ranks[pairs]
        starts = counts_to_offsets(lengths)[:-1]
        word_min_rank = np.minimum.reduceat(ranks, starts)
        min_rank = np.repeat(word_min_rank, lengths)
        is_active = min_rank != _NO_MERGE_RANK
        result[positions[~is_active]] = symbols[~is_active]

        merge_idx = _drop_overlapping_pairs(
            np.flatnonzero(is_active & (ranks == min_rank))
        )
        word_idx = np.searchsorted(starts, merge_idx, "right") - 1
        can_merge = _are_consecutive_merges(
            table, symbols, pairs, is_last, merge_idx, word_idx
        )
        merge_idx = merge_idx[can_merge]
        word_idx = word_idx[can_merge]
        symbols[merge_idx], is_last[merge_idx], is_active[merge_idx + 1] = (
            pairs[merge_idx],
            is_last[merge_idx + 1],
            False,
        )

        is_stale = np.zeros(len(symbols), bool)
        is_stale[merge_idx] = is_stale[merge_idx - 1] = True
        active = np.flatnonzero(is_active)
        symbols = symbols[active]
        pairs = pairs[active]
        positions = positions[active]
        is_last = is_last[active]
        stale = np.flatnonzero(is_stale[active])
        pairs[stale] = _lookup_pairs(table, symbols, is_last, stale)
        lengths = (lengths - np.bincount(word_idx, minlength=len(lengths)))[
            word_min_rank != _NO_MERGE_RANK
        ]
    return result


def merge_long_words(
    table: MergeTable, symbols: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Return the same result as ``merge_words`` for words that would take it thousands of rounds.

    Words are split speculatively. A split is valid (no merge would have crossed it) if the two
    final symbols beside it stay separate when their text is merged in isolation. Invalid splits are
    removed. In periodic text that moves the failure to the next split, so each retry removes splits
    over a wider span.
    """
    split_counts = (np.diff(bounds) - 1) // PART_SYMBOLS
    splits = (
        np.repeat(bounds[:-1], split_counts)
        + concat_ranges(np.ones_like(split_counts), split_counts) * PART_SYMBOLS
    )
    removal_span = PART_SYMBOLS
    while True:
        result = merge_words(table, symbols, np.union1d(bounds, splits))
        starts = np.append(np.flatnonzero(result >= 0), len(result))
        right_idx = np.searchsorted(starts, splits)
        pair_starts = starts[right_idx - 1]
        lengths = starts[right_idx + 1] - starts[right_idx - 1]
        isolated = merge_words(
            table,
            symbols[concat_ranges(pair_starts, lengths)],
            counts_to_offsets(lengths),
        )
        is_invalid = (
            isolated[counts_to_offsets(lengths)[:-1] + splits - pair_starts] < 0
        )
        if not is_invalid.any():
            return result
        removal_ends = np.minimum(
            splits + removal_span, bounds[np.searchsorted(bounds, splits)]
        )
        splits = splits[
            splits >= np.maximum.accumulate(np.where(is_invalid, removal_ends, 0))
        ]
        removal_span *= 4


def _lookup_pairs(
    table: MergeTable, symbols: np.ndarray, is_last: np.ndarray, at: np.ndarray
) -> np.ndarray:
    """Return the merge of each symbol indexed by ``at`` with the next in its word, or -1."""
    return np.where(
        is_last[at], -1, table.merged(symbols[at], symbols.take(at + 1, mode="clip"))
    )


def _drop_overlapping_pairs(at: np.ndarray) -> np.ndarray:
    """Keep every other pair in each run of consecutive indices, starting with the first."""
    runs = run_bounds(at - np.arange(len(at)))
    return at[(np.arange(len(at)) - np.repeat(runs[:-1], np.diff(runs))) % 2 == 0]


def _are_consecutive_merges(
    table: MergeTable,
    symbols: np.ndarray,
    pairs: np.ndarray,
    is_last: np.ndarray,
    at: np.ndarray,
    words: np.ndarray,
) -> np.ndarray:
    """Return a mask of each word's tied merges that sequential BPE would apply consecutively.

    A merge may create a pair of equal or lower rank. That pair takes priority, so the merges
    further right must be deferred.
    """
    with_successor = np.flatnonzero(words[:-1] == words[1:])
    pos = at[with_successor]
    merged = pairs[pos]
    left = np.where(at[with_successor - 1] == pos - 2, pairs[pos - 2], symbols[pos - 1])
    left_merge = np.where(is_last[pos - 1], -1, table.merged(left, merged))
    right_merge = table.merged(merged, symbols[pos + 2])
    preempts = (
        np.minimum(table.ranks[left_merge], table.ranks[right_merge])
        <= table.ranks[merged]
    )
    deferred_word = np.full(len(at), -1)
    deferred_word[with_successor[preempts] + 1] = words[with_successor[preempts]]
    return np.maximum.accumulate(deferred_word) != words
