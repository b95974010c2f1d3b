"""Find exact repeats that seed chaining misses.

A seed points only to the first document that contains it, which may contain just a fragment of the
surrounding passage. In that case, full windows of the minimum passage length are compared instead.
The first document with such a window contains all of it, so no exact repeat is missed.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    collect_list,
    count,
    expr,
    lit,
    min_by,
    struct,
)

from curbline.llm.arrays import (
    Batches,
    flat_bytes,
    flatten_lists,
    mix64,
    counts_to_offsets,
    concat_ranges,
    run_bounds,
    task,
    rebatch_by_bytes,
    rebatch_by_key,
)
from curbline.llm.frames import grouped_by
from curbline.operators.joins import look_up
from curbline.sources.scratch import materialize

# A bitmap filter of the uncovered windows avoids shuffling all other windows. It is capped at 8 MB;
# as it saturates, more false positives are shuffled, but there are no false negatives.
_BITS_PER_WINDOW = 64
_MAX_BITS = 2**26
# Base of the rolling hash. It is odd, and therefore invertible modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C15

_WINDOW_SCHEMA = "window long, doc_id long, x int"
_REPEAT_SCHEMA = (
    "doc_id long, source_id long, start int, end int, source_start int, source_end int"
)


def find_uncovered_repeats(
    words: DataFrame, candidate_spans: DataFrame, covered_spans: DataFrame, width: int
) -> DataFrame:
    """Return exact passages spanning the ``width``-word repeats not fully in ``covered_spans``.

    ``words`` is a materialized table of ``doc_id`` and the four-byte hashes of its ``words``. Both
    span tables have columns (doc_id, start, end). Only ``candidate_spans`` are searched.
    """
    spans = candidate_spans.withColumn("is_explained", lit(False)).unionByName(
        covered_spans.withColumn("is_explained", lit(True))
    )
    span = struct("start", "end", "is_explained")
    is_uncovered = expr("NOT is_explained AND (end <= reached) IS NOT TRUE")
    window_spec = Window.partitionBy("doc_id").orderBy("start")
    spans = spans.withColumn(
        "reached", expr("max(IF(is_explained, end, NULL))").over(window_spec)
    )
    doc_spans = spans.groupBy("doc_id").agg(
        collect_list(span).alias("spans"), bool_or(is_uncovered).alias("is_open")
    )
    doc_spans = materialize(doc_spans.filter("is_open").drop("is_open"))
    words_with_spans = look_up(
        words, doc_spans.select("doc_id"), ["doc_id"], "semi"
    ).join(doc_spans, "doc_id")
    uncovered = materialize(
        words_with_spans.mapInArrow(
            partial(_emit_uncovered_windows, width), _WINDOW_SCHEMA
        )
    )

    occurrences = words.mapInArrow(
        partial(_emit_candidate_windows, width, _build_bitmap(uncovered)),
        _WINDOW_SCHEMA,
    )
    first_occurrences = occurrences.groupBy("window").agg(
        F.min("doc_id").alias("source_id"),
        min_by("x", "doc_id").alias("y"),
        count("*").alias("n"),
    )
    repeats = look_up(
        uncovered,
        materialize(first_occurrences.filter("n > 1").drop("n")),
        ["window"],
        "inner",
    )
    repeats = grouped_by(
        repeats.filter("doc_id != source_id").drop("window"), "doc_id", "x"
    )
    return repeats.mapInArrow(partial(_select_covering_runs, width), _REPEAT_SCHEMA)


def _build_bitmap(windows: DataFrame) -> np.ndarray:
    """Build a bitmap indexed by the low bits of each ``window`` hash, packed into int64 values."""
    num_bits = min(_BITS_PER_WINDOW << windows.count().bit_length(), _MAX_BITS)
    grouped = windows.groupBy(expr(f"shiftright(window & {num_bits - 1}, 6) AS cell"))
    bitmasks = grouped.agg(
        expr("bit_or(shiftleft(1L, int(window & 63))) AS bits")
    ).toArrow()
    bitmap = np.zeros(num_bits // 64, np.int64)
    bitmap[bitmasks["cell"].to_numpy()] = bitmasks["bits"].to_numpy()
    return bitmap


def _hash_windows(
    words: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each window's hash and position in the concatenated texts, and the text offsets."""
    data, offsets = flat_bytes(words)
    hashes = mix64(data.view(np.uint32).astype(np.uint64))
    offsets = offsets // 4
    places = concat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - width + 1, 0))
    powers, inverse_powers = (
        np.cumprod(np.full(len(hashes), pow(_HASH_BASE, exponent, 2**64), np.uint64))
        for exponent in (1, -1)
    )
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers)])
    return (
        mix64(
            (prefix_sums[places + width] - prefix_sums[places]) * inverse_powers[places]
        ),
        places,
        offsets,
    )


def _rows(
    batch: pa.RecordBatch, windows: np.ndarray, places: np.ndarray, offsets: np.ndarray
) -> pa.RecordBatch:
    doc_indices = np.searchsorted(offsets, places, "right") - 1
    return pa.record_batch(
        {
            "window": windows.view(np.int64),
            "doc_id": batch["doc_id"].take(doc_indices),
            "x": (places - offsets[doc_indices]).astype(np.int32),
        }
    )


def _is_covered(
    places: np.ndarray, width: int, spans: np.ndarray, size: int
) -> np.ndarray:
    """Return a mask of the windows whose words all lie in ``spans``, given as (starts, ends)."""
    start_counts, end_counts = (
        np.bincount(endpoints, minlength=size + 1) for endpoints in spans
    )
    cumulative_coverage = counts_to_offsets(np.cumsum(start_counts - end_counts) > 0)
    return cumulative_coverage[places + width] - cumulative_coverage[places] == width


@task
def _emit_uncovered_windows(width: int, batches: Batches) -> Batches:
    for batch in rebatch_by_bytes(batches, "words"):
        windows, places, offsets = _hash_windows(batch["words"], width)
        spans, span_offsets = flatten_lists(batch["spans"])
        *endpoints, is_explained = (
            field.to_numpy(zero_copy_only=False) for field in spans.flatten()
        )
        doc_starts, doc_ends = (
            np.repeat(bounds, np.diff(span_offsets))
            for bounds in (offsets[:-1], offsets[1:])
        )
        endpoints = np.clip(doc_starts + np.array(endpoints), doc_starts, doc_ends)
        is_uncovered = _is_covered(
            places, width, endpoints[:, ~is_explained], offsets[-1]
        )
        is_uncovered &= ~_is_covered(
            places, width, endpoints[:, is_explained], offsets[-1]
        )
        yield _rows(batch, windows[is_uncovered], places[is_uncovered], offsets)


@task
def _emit_candidate_windows(
    width: int, bitmap: np.ndarray, batches: Batches
) -> Batches:
    """Yield the first occurrence per document of each window that passes the ``bitmap`` filter."""
    for batch in rebatch_by_bytes(batches, "words"):
        windows, places, offsets = _hash_windows(batch["words"], width)
        bit_indices = windows.view(np.int64) & (64 * len(bitmap) - 1)
        candidates = np.flatnonzero(bitmap[bit_indices >> 6] >> (bit_indices & 63) & 1)
        doc_indices = np.searchsorted(offsets, places[candidates], "right").astype(
            np.uint64
        )
        first_indices = candidates[
            np.unique(windows[candidates] ^ mix64(doc_indices), return_index=True)[1]
        ]
        yield _rows(batch, windows[first_indices], places[first_indices], offsets)


@task
def _select_covering_runs(width: int, batches: Batches) -> Batches:
    """Merge windows that are consecutive in both texts into runs, and keep a minimal cover."""
    for batch in rebatch_by_key(batches, "doc_id"):
        doc_ids, source_ids, x, y = (
            batch[name].to_numpy() for name in ("doc_id", "source_id", "x", "y")
        )
        bounds = run_bounds(doc_ids, source_ids, x - y, x - np.arange(len(x)))
        runs, covered_end = [], -1
        for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            is_last_in_doc = end == len(x) or doc_ids[end] != doc_ids[start]
            if is_last_in_doc or x[end] > covered_end:
                runs.append((start, end - start - 1 + width))
                covered_end = -1 if is_last_in_doc else x[end - 1] + width
        run_starts, lengths = np.array(runs, np.int32).T
        yield pa.record_batch(
            {
                "doc_id": doc_ids[run_starts],
                "source_id": source_ids[run_starts],
                "start": x[run_starts],
                "end": x[run_starts] + lengths,
                "source_start": y[run_starts],
                "source_end": y[run_starts] + lengths,
            }
        )
