"""Chain seed matches between two texts and align each chain at the word level."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

# A passage is extended past an edit only if it gains more than this many words, unless it needs
# them to meet the length or identity threshold.
_WORDS_PER_EDIT = 3
_UNREACHABLE = 10_000


class MatchRun(NamedTuple):
    """A match of ``length`` words, starting at ``x`` in one text and at ``y`` in the other."""

    x: int
    y: int
    length: int


class Passage(NamedTuple):
    start: int
    end: int
    source_start: int
    source_end: int
    edits: int


class Extensions(NamedTuple):
    """The minimum ``edits`` and the ``source_words`` consumed to extend a chain end to a matching
    word, indexed by extension length in words. With multiple chain ends, each is one row.
    """

    edits: np.ndarray
    source_words: np.ndarray

    def of(self, row: int) -> Extensions:
        return Extensions(self.edits[row], self.source_words[row])


_NO_EXTENSION = Extensions(np.zeros(1, int), np.zeros(1, int))


class PrefixMaxTree:
    """A Fenwick tree that answers prefix maximum queries in logarithmic time."""

    def __init__(self, size: int):
        self._tree = [(-math.inf, -1)] * (size + 1)

    def raise_to(self, index: int, item: tuple[float, int]) -> None:
        index += 1
        while index < len(self._tree):
            self._tree[index] = max(self._tree[index], item)
            index += index & -index

    def among_first(self, count: int) -> tuple[float, int]:
        best = self._tree[0]
        while count:
            best = max(best, self._tree[count])
            count -= count & -count
        return best


def score_chains(
    runs: Sequence[MatchRun], gap_cost: float, overlap: int
) -> tuple[list[float], list[int]]:
    """Return the score of the best chain ending at each run, and the run's predecessor or -1.

    ``runs`` must be sorted by ``x``. A chain is increasing in both texts, and consecutive runs may
    overlap by ``overlap`` words. Its score is the total run length minus ``gap_cost`` for each word
    skipped in either text. The gap penalty separates into one term per run, so the best predecessor
    is a prefix maximum over the runs that have ended, kept in a Fenwick tree keyed by end ``y``.
    """
    ends = [
        (run.x + run.length - overlap, run.y + run.length - overlap) for run in runs
    ]
    y_ends = np.unique([y for _, y in ends])
    y_ranks = np.searchsorted(y_ends, [y for _, y in ends]).tolist()
    prefix_lengths = np.searchsorted(y_ends, [run.y for run in runs], "right").tolist()
    pending = sorted(range(len(runs)), key=ends.__getitem__, reverse=True)
    tree = PrefixMaxTree(len(y_ends))
    scores = []
    predecessors = []
    for run, prefix_length in zip(runs, prefix_lengths):
        while pending and ends[pending[-1]][0] <= run.x:
            ended = pending.pop()
            tree.raise_to(
                y_ranks[ended], (scores[ended] + gap_cost * sum(ends[ended]), ended)
            )
        value, best = tree.among_first(prefix_length)
        gain = value - gap_cost * (run.x + run.y)
        scores.append(run.length + max(gain, 0))
        predecessors.append(best if gain > 0 else -1)
    return scores, predecessors


def build_chains(
    runs: Sequence[MatchRun], gap_cost: float, overlap: int
) -> Iterator[list[MatchRun]]:
    """Partition ``runs`` into chains, yielding the highest-scoring first."""
    if len(runs) == 1:
        yield list(runs)
        return
    scores, predecessors = score_chains(runs, gap_cost, overlap)
    visited = set()
    for index in sorted(range(len(runs)), key=scores.__getitem__, reverse=True):
        chain = []
        while index >= 0 and index not in visited:
            visited.add(index)
            chain.append(runs[index])
            index = predecessors[index]
        if chain:
            yield chain[::-1]


def edit_distance(left: Sequence[int], right: Sequence[int]) -> int:
    """Return the word-level Levenshtein distance, using Myers' bit-vector algorithm (1999)."""
    if not left or not right:
        return len(left) + len(right)
    match_masks: dict[int, int] = {}
    for position, word in enumerate(left):
        match_masks[word] = match_masks.get(word, 0) | 1 << position
    all_ones = (1 << len(left)) - 1
    v_pos, v_neg = all_ones, 0
    for word in right:
        match_or_neg = match_masks.get(word, 0) | v_neg
        diag_zero = (((match_or_neg & v_pos) + v_pos) ^ v_pos) | match_or_neg
        h_pos = (v_neg | ~(diag_zero | v_pos)) << 1 | 1
        h_neg = (v_pos & diag_zero) << 1
        v_pos = (h_neg | ~(diag_zero | h_pos)) & all_ones
        v_neg = h_pos & diag_zero & all_ones
    return len(right) + v_pos.bit_count() - v_neg.bit_count()


def compute_extensions(text: np.ndarray, source: np.ndarray) -> Extensions:
    """Compute banded alignments extending outward from many chain ends at once.

    Each column holds the words beyond one chain end, nearest first, padded with non-matching
    values. ``source`` is longer than ``text`` by the band radius, the maximum diagonal offset.
    """
    (n_steps, n_ends), radius = text.shape, len(source) - len(text)
    offsets = np.arange(-radius, radius + 1, dtype=np.int16)
    costs = np.tile(np.where(offsets < 0, _UNREACHABLE, offsets)[:, None], n_ends)
    source = np.concatenate([np.zeros((radius, n_ends), source.dtype), source])
    edits = np.full((n_steps + 1, n_ends), _UNREACHABLE, np.int32)
    edits[0], source_words = 0, np.zeros_like(edits)
    for step, words in enumerate(text, start=1):
        is_mismatch = source[step - 1 : step + 2 * radius] != words
        matching = np.flatnonzero(~is_mismatch.all(axis=0))
        end_costs = np.where(is_mismatch[:, matching], _UNREACHABLE, costs[:, matching])
        edits[step, matching] = end_costs.min(axis=0)
        source_words[step, matching] = step + offsets[end_costs.argmin(axis=0)]
        prev_costs, costs = costs, costs + is_mismatch
        np.minimum(costs[:-1], prev_costs[1:] + 1, out=costs[:-1])
        for shift in (2**power for power in range((2 * radius).bit_length())):
            np.minimum(costs[shift:], costs[:-shift] + shift, out=costs[shift:])
    return Extensions(edits.T, source_words.T)


def min_edits_to_extend(
    before: Extensions, after: Extensions, n_words: np.ndarray
) -> np.ndarray:
    """Return each row's minimum edits to extend by at least ``n_words`` across both ends."""
    suffix_min = np.minimum.accumulate(after.edits[:, ::-1], axis=1)[:, ::-1]
    remaining = np.maximum(n_words[:, None] - np.arange(before.edits.shape[1]), 0)
    return (before.edits + np.take_along_axis(suffix_min, remaining, axis=1)).min(
        axis=1
    )


def align_chain(
    text: np.ndarray,
    source: np.ndarray,
    chain: Sequence[MatchRun],
    extensions: tuple[Extensions, Extensions],
    min_words: int,
    min_identity: float,
) -> Iterator[Passage]:
    """Yield the passages along a chain that meet ``min_words`` and ``min_identity``.

    The chain is reduced to its exact matches, each gap between them costs its edit distance, and
    both ends are extended using ``extensions``. If the identity is too low, the chain is split at
    its most expensive gap and each part is retried.
    """
    first, last = chain[0], chain[-1]
    end_sentinel = MatchRun(last.x + last.length, last.y + last.length, 0)
    matches = [
        first._replace(length=0),
        *_split_exact_matches(text, source, chain),
        end_sentinel,
    ]
    costs = [
        edit_distance(
            text[a.x + a.length : b.x].tolist(), source[a.y + a.length : b.y].tolist()
        )
        for a, b in pairwise(matches)
    ]
    stack = [(0, len(costs))]
    while stack:
        low, high = stack.pop()
        first, last = matches[low], matches[high]
        spans = first.x, last.x + last.length, first.y, last.y + last.length
        core = Passage(*spans, sum(costs[low:high]))
        before = extensions[0] if low == 0 else _NO_EXTENSION
        after = extensions[1] if high == len(costs) else _NO_EXTENSION
        if passage := _extend_passage(core, before, after, min_words, min_identity):
            yield passage
        elif core.edits and core.end - core.start >= min_words:
            split = max(
                range(low, high),
                key=lambda gap: (costs[gap], -abs(2 * gap - low - high)),
            )
            stack += [(split + 1, high), (low, split)]


def _extend_passage(
    core: Passage,
    before: Extensions,
    after: Extensions,
    min_words: int,
    min_identity: float,
) -> Passage | None:
    """Return the best extension of ``core`` at both ends that meets the thresholds, or None."""
    left, right = (
        np.flatnonzero(side.edits < _UNREACHABLE) for side in (before, after)
    )
    left, right = left.repeat(len(right)), np.tile(right, len(left))
    start, end = core.start - left, core.end + right
    source_start = core.source_start - before.source_words[left]
    source_end = core.source_end + after.source_words[right]
    edits = core.edits + before.edits[left] + after.edits[right]
    max_length = np.maximum(end - start, source_end - source_start).clip(min=1)
    valid = np.flatnonzero(
        (end - start >= min_words) & (1 - edits / max_length >= min_identity)
    )
    if not len(valid):
        return None
    best = valid[(end - start - _WORDS_PER_EDIT * edits)[valid].argmax()]
    return Passage(
        *(int(values[best]) for values in (start, end, source_start, source_end, edits))
    )


def _split_exact_matches(
    text: np.ndarray, source: np.ndarray, chain: Sequence[MatchRun]
) -> Iterator[MatchRun]:
    """Trim overlaps between runs and split them at mismatched words, yielding exact matches."""
    prev_x_end = prev_y_end = 0
    for x, y, length in chain:
        overlap = max(prev_x_end - x, prev_y_end - y, 0)
        x = x + overlap
        y = y + overlap
        length = length - overlap
        if length <= 0:
            continue
        mismatches = np.flatnonzero(
            text[x : x + length] != source[y : y + length]
        ).tolist()
        for left, right in pairwise([-1, *mismatches, length]):
            if right - left > 1:
                yield MatchRun(x + left + 1, y + left + 1, right - left - 1)
        prev_x_end, prev_y_end = x + length, y + length
