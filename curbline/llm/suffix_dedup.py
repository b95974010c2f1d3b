"""Deduplicate long exact substrings across a corpus using suffix arrays.

A suffix array of the whole corpus would be too large, so the corpus is partitioned such that all
occurrences of a substring are colocated. A *window* is a substring of the minimum length, and its
key is its minimizer: the smallest hash of the short substrings inside it. Equal windows have equal
keys, and adjacent windows usually do, so a run of them is shuffled as one *piece*. A piece with a
unique key cannot repeat, so its bytes are not shuffled by key. The rest are suffix-sorted with the
two-stage method of Itoh and Tanaka (1999), and the longest common prefixes (LCP) of adjacent
suffixes identify the first occurrence of each window.
"""

from __future__ import annotations

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    inline_outer,
    length,
    lit,
    sequence,
    struct,
    substring,
)

from curbline.llm.arrays import (
    Batches,
    to_binary_array,
    flat_bytes,
    flatten_lists,
    to_list_array,
    mix64,
    counts_to_offsets,
    concat_ranges,
    run_bounds,
    sliding_minimum,
    task,
    rebatch_by_bytes,
    rebatch_by_key,
)
from curbline.llm.frames import grouped_by, select_unique_texts, working_space
from curbline.operators.joins import look_up
from curbline.sources.scratch import materialize

# Bytes hashed per key, and the approximate window limit per suffix array (keys are never split).
_KEY_BYTES = 32
_MAX_SUFFIX_ARRAY_WINDOWS = 100_000
# Appended to every piece. Its first suffix is smaller than its second, so induction stops there.
_SEPARATOR = b"\x00\xff"

_RUN_SCHEMA = "doc_id long, start int, windows int"
_SPANS_TYPE = "array<struct<start: int, end: int>>"


def find_repeated_spans(
    docs: DataFrame, min_bytes: int = 100, max_key_pieces: int = 8192
) -> DataFrame:
    """Return ``doc_id`` and the byte ``spans`` (start, end) to remove, for documents with any.

    A byte is removed if a substring of ``min_bytes`` covering it also starts earlier, either in the
    same document or in one with a smaller id. Spans are maximal and sorted. A hot key, with more
    than ``max_key_pieces`` pieces, is partitioned by window content instead, with the same result.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    with working_space(docs.sparkSession) as persist_result:
        texts = _select_text_bytes(docs)
        candidates = _find_candidate_runs(texts, min_bytes, max_key_pieces)
        runs_by_doc = candidates.groupBy("doc_id").agg(
            collect_list(struct("key", "is_hot", "start", "windows")).alias("runs")
        )
        piece = substring("bytes", col("start") + 1, col("windows") + (min_bytes - 1))
        pieces = texts.join(runs_by_doc, "doc_id").select(
            "doc_id", "bytes", inline_outer("runs")
        )
        pieces = pieces.withColumn("piece", piece).drop("bytes")
        non_hot_pieces = grouped_by(
            pieces.filter("NOT is_hot").drop("is_hot"), "key", "doc_id", "start"
        )
        first_windows = non_hot_pieces.mapInArrow(
            partial(_emit_first_windows, min_bytes), _RUN_SCHEMA
        )
        if not candidates.filter("is_hot").isEmpty():
            first_windows = first_windows.unionByName(
                _deduplicate_hot_key_windows(pieces.filter("is_hot"), min_bytes)
            )

        # Mark every candidate window as a duplicate (+1), then cancel the first occurrences (-1).
        marks = candidates.select("doc_id", "start", "windows", lit(1).alias("sign"))
        marks = marks.unionByName(
            materialize(first_windows).withColumn("sign", lit(-1))
        )
        marks = marks.groupBy("doc_id").agg(
            collect_list(struct("start", "windows", "sign")).alias("marks")
        )
        spans = marks.mapInArrow(
            partial(_merge_marks_into_spans, min_bytes),
            f"doc_id long, spans {_SPANS_TYPE}",
        )
        return persist_result(spans.filter("size(spans) > 0"))


def remove_repeats(
    docs: DataFrame, min_bytes: int = 100, max_key_pieces: int = 8192
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_bytes``, repeated ``spans`` and ``kept`` bytes.

    Texts are processed as UTF-8 bytes, so a span may end inside a character. Null texts are treated
    as empty, texts shorter than ``min_bytes`` are unchanged, and very long texts are searched in
    full. Rows with a null id are dropped, and duplicate ids keep the lexicographically greatest
    text. Other columns are ignored; empty input gives empty output.
    """
    spans = find_repeated_spans(docs, min_bytes, max_key_pieces)
    with_spans = _select_text_bytes(docs).join(spans, "doc_id", "left")
    with_spans = with_spans.withColumn(
        "spans", coalesce("spans", array().cast(_SPANS_TYPE))
    )
    return with_spans.mapInArrow(
        _remove_spans, f"doc_id long, n_bytes long, spans {_SPANS_TYPE}, kept binary"
    )


def two_stage_sort(text: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """Sort the suffix positions ``starts`` by the first ``depth`` bytes of each suffix of ``text``.

    S-type suffixes (smaller than their successor) are sorted directly. Each L-type suffix is
    induced when a scan of the first-byte buckets reaches its successor. After the last start,
    ``text`` must contain an ascending byte pair and then continue for ``depth`` bytes.
    """
    changes = np.flatnonzero(text[:-1] != text[1:])
    is_s_type = np.ones(len(text), bool)
    is_s_type[: changes[-1] + 1] = np.repeat(
        text[changes] < text[changes + 1], np.diff(changes, prepend=-1)
    )

    # Inducing a requested suffix requires its successors up to the first S-type suffix.
    is_requested = np.zeros(len(text), bool)
    is_requested[starts] = True
    is_needed, frontier = is_requested.copy(), starts
    while len(frontier):
        frontier = frontier[~is_s_type[frontier]] + 1
        frontier = frontier[~is_needed[frontier]]
        is_needed[frontier] = True
    is_induced = is_needed & ~is_s_type

    s_suffixes = np.flatnonzero(is_needed & is_s_type)
    s_suffixes = s_suffixes[
        np.argsort(
            sliding_window_view(text, depth)[s_suffixes].view(f"S{depth}").ravel()
        )
    ]
    s_bounds = np.searchsorted(text[s_suffixes], np.arange(257))
    pending, order = [[] for _ in range(256)], [starts[:0]]

    def append_and_induce(suffixes: np.ndarray) -> None:
        order.append(suffixes)
        predecessors = suffixes[is_induced[suffixes - 1]] - 1
        predecessors = predecessors[np.argsort(text[predecessors], kind="stable")]
        for low, high in pairwise(run_bounds(text[predecessors]).tolist()):
            pending[text[predecessors[low]]].append(predecessors[low:high])

    # Within a bucket, L-type suffixes sort before S-type suffixes.
    for byte in np.flatnonzero(np.bincount(text)):
        while pending[byte]:
            induced, pending[byte] = np.concatenate(pending[byte]), []
            append_and_induce(induced)
        append_and_induce(s_suffixes[s_bounds[byte] : s_bounds[byte + 1]])
    order = np.concatenate(order)
    return order[is_requested[order]]


def common_prefix_lengths(
    text: np.ndarray, order: np.ndarray, depth: int
) -> np.ndarray:
    """Return the LCP length of each adjacent pair of suffixes in ``order``, capped at ``depth``."""
    prefixes = sliding_window_view(text, depth)[order]
    mismatches = prefixes[:-1] != prefixes[1:]
    first_mismatch = mismatches.argmax(1)
    return np.where(
        mismatches[np.arange(len(first_mismatch)), first_mismatch],
        first_mismatch,
        depth,
    )


def _select_text_bytes(docs: DataFrame) -> DataFrame:
    return select_unique_texts(docs).select(
        "doc_id", col("text").cast("binary").alias("bytes")
    )


def _find_candidate_runs(
    texts: DataFrame, min_bytes: int, max_key_pieces: int
) -> DataFrame:
    """Return the runs of windows that may be duplicates because another run shares their key."""
    with working_space(texts.sparkSession) as persist_result:
        runs = texts.mapInArrow(
            partial(_emit_minimizer_runs, min_bytes), f"key long, {_RUN_SCHEMA}"
        )
        runs = materialize(runs)
        shared_keys = runs.groupBy("key").count().filter("count > 1")
        shared_keys = materialize(
            shared_keys.select("key", (col("count") > max_key_pieces).alias("is_hot"))
        )
        return persist_result(look_up(runs, shared_keys, ["key"], "inner"))


def _deduplicate_hot_key_windows(pieces: DataFrame, min_bytes: int) -> DataFrame:
    """Keep the first occurrence of each piece, then of each window; both combine map-side."""
    first_occurrence = F.min(struct("doc_id", "start")).alias("first")
    distinct_pieces = (
        pieces.groupBy("piece").agg(first_occurrence).select("piece", "first.*")
    )
    exploded = distinct_pieces.withColumn(
        "shift", explode(sequence(lit(0), length("piece") - min_bytes))
    )
    window = substring("piece", col("shift") + 1, lit(min_bytes)).alias("window")
    windows = exploded.select(window, "doc_id", expr("start + shift AS start"))
    return (
        windows.groupBy("window")
        .agg(first_occurrence)
        .select("first.*", lit(1).alias("windows"))
    )


@task
def _emit_minimizer_runs(min_bytes: int, batches: Batches) -> Batches:
    """Emit runs of consecutive windows that share a minimizer position.

    Two equal windows have their minimizer at the same relative offset, and so at different absolute
    positions: they are never in the same run. Hash ties go to the leftmost position, which is
    encoded in the low bits of the compared values.
    """
    key_words = min(_KEY_BYTES, min_bytes) // 8
    hashes_per_window = min_bytes - 8 * key_words + 1
    for batch in rebatch_by_bytes(batches, "bytes", 2**18):
        data, offsets = flat_bytes(batch["bytes"])
        for doc_id, start, key, windows in _iter_minimizer_runs(
            data, offsets, batch["doc_id"].to_numpy(), key_words, hashes_per_window
        ):
            yield pa.record_batch(
                {"key": key, "doc_id": doc_id, "start": start, "windows": windows}
            )


def _iter_minimizer_runs(
    data: np.ndarray,
    offsets: np.ndarray,
    doc_ids: np.ndarray,
    key_words: int,
    hashes_per_window: int,
):
    """Yield runs in chunks of at most 2**20 windows to bound memory use on very large texts."""
    min_bytes = hashes_per_window + 8 * key_words - 1
    chunk_size = 2**20
    for base in range(0, len(data) - min_bytes + 1, chunk_size):
        chunk = data[base : base + chunk_size + min_bytes - 1]
        uint64_view = np.ndarray(len(chunk) - 7, np.uint64, chunk, strides=(1,))
        num_hashes = len(uint64_view) - 8 * (key_words - 1)
        hashes = mix64(uint64_view[:num_hashes])
        for word in range(1, key_words):
            hashes = mix64(hashes + uint64_view[8 * word : 8 * word + num_hashes])
        sort_keys = hashes >> np.uint64(32) << np.uint64(32) | np.arange(
            num_hashes, dtype=np.uint64
        )
        minimizer_pos = sliding_minimum(sort_keys, hashes_per_window).astype(np.uint32)

        # Also split runs at the start of each document and after its last full window.
        edges = np.concatenate([offsets, offsets - min_bytes + 1]) - base
        bounds = np.union1d(
            run_bounds(minimizer_pos), edges[(edges > 0) & (edges < len(minimizer_pos))]
        )
        starts, windows = bounds[:-1], np.diff(bounds)
        doc_idx = np.searchsorted(offsets, base + starts, "right") - 1
        fits_in_doc = base + starts + min_bytes <= offsets[doc_idx + 1]
        starts = starts[fits_in_doc]
        windows = windows[fits_in_doc]
        doc_idx = doc_idx[fits_in_doc]
        start_in_doc = (base + starts - offsets[doc_idx]).astype(np.int32)
        yield doc_ids[doc_idx], start_in_doc, hashes[minimizer_pos[starts]].view(
            np.int64
        ), windows.astype(np.int32)


@task
def _emit_first_windows(min_bytes: int, batches: Batches) -> Batches:
    for batch in rebatch_by_key(batches, "key"):
        # Drop duplicate pieces before sorting, since they cannot contain a first occurrence.
        piece_codes = batch["piece"].dictionary_encode().indices.to_numpy()
        batch = batch.take(np.unique(piece_codes, return_index=True)[1])
        key_bounds = run_bounds(batch["key"].to_numpy())
        window_offsets = counts_to_offsets(batch["windows"].to_numpy())[key_bounds[:-1]]
        for low, high in pairwise(
            key_bounds[run_bounds(window_offsets // _MAX_SUFFIX_ARRAY_WINDOWS)]
        ):
            yield _find_first_windows(batch.slice(low, high - low), min_bytes)


def _find_first_windows(pieces: pa.RecordBatch, min_bytes: int) -> pa.RecordBatch:
    """Return the runs of windows that are first occurrences.

    Each key's pieces arrive in corpus order, so the lowest position among equal windows is first.
    """
    data, offsets = flat_bytes(
        pc.binary_join_element_wise(pieces["piece"], _SEPARATOR, b"")
    )
    text = np.concatenate([data, np.zeros(min_bytes, np.uint8)])
    suffix_array = two_stage_sort(
        text, concat_ranges(offsets[:-1], pieces["windows"].to_numpy()), min_bytes
    )
    is_group_start = np.append(
        True, common_prefix_lengths(text, suffix_array, min_bytes) < min_bytes
    )
    first_positions = np.sort(
        np.minimum.reduceat(suffix_array, np.flatnonzero(is_group_start))
    )

    bounds = run_bounds(first_positions - np.arange(len(first_positions)))
    starts = first_positions[bounds[:-1]]
    piece_idx = np.searchsorted(offsets, starts, "right") - 1
    return pa.record_batch(
        {
            "doc_id": pieces["doc_id"].take(piece_idx),
            "start": (
                pieces["start"].to_numpy()[piece_idx] + starts - offsets[piece_idx]
            ).astype(np.int32),
            "windows": np.diff(bounds).astype(np.int32),
        }
    )


@task
def _merge_marks_into_spans(min_bytes: int, batches: Batches) -> Batches:
    """Merge windows with a positive net mark into byte spans using a sweep line.

    Documents are offset by 2**32 from each other so that one sweep covers the whole batch.
    """
    for batch in batches:
        marks, offsets = flatten_lists(batch["marks"])
        start, windows, sign = (field.to_numpy() for field in marks.flatten())
        start = start + (np.repeat(np.arange(len(batch)), np.diff(offsets)) << 32)
        points = np.concatenate([start, start + windows])
        order = np.argsort(points)
        points = points[order]
        depth = np.cumsum(np.concatenate([sign, -sign])[order])
        duplicate_idx = np.flatnonzero((depth[:-1] > 0) & (points[:-1] < points[1:]))
        span_starts = points[duplicate_idx]
        span_ends = points[duplicate_idx + 1] + min_bytes - 1
        has_gap = span_starts[1:] > span_ends[:-1]
        span_starts = np.concatenate([span_starts[:1], span_starts[1:][has_gap]])
        span_ends = np.concatenate([span_ends[:-1][has_gap], span_ends[-1:]])
        spans = pa.StructArray.from_arrays(
            [span_starts.astype(np.int32), span_ends.astype(np.int32)], ["start", "end"]
        )
        bounds = np.searchsorted(span_starts >> 32, np.arange(len(batch) + 1))
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "spans": to_list_array(spans, bounds)}
        )


@task
def _remove_spans(batches: Batches) -> Batches:
    for batch in rebatch_by_bytes(batches, "bytes"):
        data, offsets = flat_bytes(batch["bytes"])
        spans, bounds = flatten_lists(batch["spans"])
        start, end = (field.to_numpy() for field in spans.flatten())
        keep_mask = np.ones(len(data), bool)
        keep_mask[
            concat_ranges(start + np.repeat(offsets[:-1], np.diff(bounds)), end - start)
        ] = False
        kept_bytes = to_binary_array(
            data[keep_mask], offsets - counts_to_offsets(end - start)[bounds]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "spans": batch["spans"],
                "kept": kept_bytes,
            }
        )
