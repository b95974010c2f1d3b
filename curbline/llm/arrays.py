"""NumPy and Arrow helpers for code that runs inside Spark tasks."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from functools import wraps
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

Batches = Iterable[pa.RecordBatch]

# Intermediate arrays use tens of bytes per byte of text, so texts are processed in batches of
# about this size.
SLICE_BYTES = 2**20

# SplitMix64 multipliers.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def task(func: Callable[..., Batches]) -> Callable[..., Batches]:
    """Decorate a task function to release freed memory to the OS when it finishes.

    Spark reuses Python workers across tasks, so each worker would otherwise stay at its peak memory
    usage.
    """

    @wraps(func)
    def wrapper(*args) -> Batches:
        yield from func(*args)
        pa.default_memory_pool().release_unused()
        if sys.platform == "linux" and hasattr(
            libc := ctypes.CDLL(None), "malloc_trim"
        ):
            libc.malloc_trim(0)

    return wrapper


def run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal ``keys``, followed by the row count."""
    is_boundary = np.zeros(len(keys[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for key in keys:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(is_boundary)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(starts[i], starts[i] + counts[i])`` for every ``i``."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def rebatch_by_bytes(batches: Batches, column: str, size: int = SLICE_BYTES) -> Batches:
    """Split batches so that ``column`` holds about ``size`` bytes in each. No text is split."""
    for batch in batches:
        starts = counts_to_offsets(pc.binary_length(batch[column]).to_numpy())[:-1]
        for start, end in pairwise(run_bounds(starts // size)):
            yield batch.slice(start, end - start)


def rebatch_by_elements(
    batches: Batches, column: str, size: int = SLICE_BYTES // 2
) -> Batches:
    """Split batches so that the lists in ``column`` total about ``size`` elements in each."""
    for batch in batches:
        starts = flatten_lists(batch[column])[1][:-1]
        for start, end in pairwise(run_bounds(starts // size)):
            yield batch.slice(start, end - start)


def rebatch_by_key(batches: Batches, key: str) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` so no key spans batches. Each group must fit in memory."""
    buffer = None
    for batch in batches:
        if not batch.num_rows:
            continue
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        last_group_start = run_bounds(buffer[key].to_numpy())[-2]
        if last_group_start:
            yield buffer.slice(0, last_group_start)
        buffer = buffer.slice(last_group_start)
    if buffer is not None:
        yield buffer


def iter_groups(batches: Batches, key: str) -> Iterator[pa.RecordBatch]:
    """Like ``rebatch_by_key``, but yield one batch per key."""
    for batch in rebatch_by_key(batches, key):
        for start, end in pairwise(run_bounds(batch[key].to_numpy())):
            yield batch[start:end]


def flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array without nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array with one value per slice of ``data`` between consecutive ``offsets``."""
    byte_offsets = (offsets * data.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def add_prefix(texts: pa.Array, prefix: str) -> pa.Array:
    """Prepend ``prefix`` to every non-empty text."""
    return pc.if_else(
        pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, prefix)
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_lists(values: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened elements and each list's offset. Null lists are treated as empty."""
    return values.flatten(), counts_to_offsets(
        pc.list_value_length(values).fill_null(0).to_numpy()
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every word and the offset of each text's words.

    Words are split on ASCII whitespace, and only A to Z are lowercased.
    """
    tokens, offsets = flatten_lists(pc.ascii_split_whitespace(pc.ascii_lower(texts)))
    is_word = pc.binary_length(tokens).to_numpy() > 0
    words = tokens.cast(pa.binary()).dictionary_encode()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.dictionary.to_pylist()), np.uint64
    )
    return (
        hashes[words.indices.to_numpy()[is_word]],
        counts_to_offsets(is_word)[offsets],
    )


def hash_ngrams(words: np.ndarray, offsets: np.ndarray, width: int) -> np.ndarray:
    """Hash the n-gram of ``width`` words starting at each word, truncated at the end of a text."""
    remaining = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(words))
    hashes = words.copy()
    for step in range(1, width):
        hashes *= _GOLDEN_RATIO_64
        hashes[:-step] += words[step:] * (remaining[:-step] > step)
    return mix64(hashes)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each window of ``width`` values, doubling the span on each pass."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[:-step], values[step:])
        span += step
    return values


def union_components(
    root: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union the components of linked nodes. ``root`` maps each to its component's lowest index."""
    while True:
        left, right = root[left], root[right]
        is_unmerged = left != right
        if not is_unmerged.any():
            return root
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root != root[root]).any():
            root = root[root]


def spanning_edges(ids: np.ndarray, root: np.ndarray) -> pa.RecordBatch:
    """Return an edge from each non-root node to its root, preserving the connected components."""
    members = np.flatnonzero(ids != ids[root])
    return pa.record_batch({"src": ids[members], "dst": ids[root[members]]})
