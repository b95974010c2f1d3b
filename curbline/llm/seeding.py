"""Join every word n-gram (seed) to its first occurrence in the corpus.

There is one seed per word, too many to shuffle as individual rows, so documents are grouped into
batches (lots) and seeds are shuffled as packed arrays. Each lot deduplicates locally and emits each
distinct seed once, which avoids hot keys. The seed's hash bucket finds the global first occurrence
and emits anchors only for the lots that do not contain it. Seeds are processed in several passes to
bound shuffle disk usage.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

from curbline.llm import arrays
from curbline.llm.arrays import Batches, to_binary_array, flat_bytes, mix64, run_bounds
from curbline.llm.frames import grouped_by
from curbline.operators.joins import union_all
from curbline.sources.scratch import materialize

LOT_WORDS = 2**20
BUCKET_SEEDS = 2**19
NUM_PASSES = 4
# A bucket produces only 1-2 MB of anchors, so coalesce buckets to avoid small files.
_BUCKETS_PER_FILE = 64

# A seed starts at word ``x`` of a document. An anchor links it to its first occurrence, at word
# ``y`` of document ``source_id``.
_SEED_DTYPE = np.dtype([("hash", "u8"), ("doc_id", "i8"), ("x", "i4")])
ANCHOR_DTYPE = np.dtype(
    [("doc_id", "i8"), ("x", "i4"), ("source_id", "i8"), ("y", "i4")]
)


def materialize_word_hashes(texts: DataFrame) -> tuple[DataFrame, int]:
    """Return each text's ``doc_id``, ``lot`` and 32-bit hashed ``words``, plus the word total."""

    @arrays.task
    def hash_words(batches: Batches) -> Batches:
        first_lot = TaskContext.get().partitionId() << 32
        words_seen = 0
        for batch in arrays.rebatch_by_bytes(batches, "text"):
            words, offsets = arrays.hashed_words(batch["text"])
            lots = first_lot + (words_seen + offsets[:-1]) // LOT_WORDS
            words_seen = words_seen + len(words)
            hashes = to_binary_array(words.astype(np.uint32), offsets)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "lot": lots, "words": hashes}
            )

    observation = Observation()
    word_count = expr("coalesce(sum(length(words)) div 4, 0) AS words")
    hashed = texts.mapInArrow(hash_words, "doc_id long, lot long, words binary")
    return (
        materialize(hashed.observe(observation, word_count)),
        observation.get["words"],
    )


def find_first_occurrence_anchors(
    words: DataFrame, word_count: int, seed_words: int
) -> DataFrame:
    """Return packed anchors grouped by lot, as ``iter_anchors_by_lot`` expects."""
    num_passes = min(math.ceil(word_count / BUCKET_SEEDS), NUM_PASSES) or 1
    buckets = math.ceil(word_count / BUCKET_SEEDS / num_passes) or 1
    parallelism = words.sparkSession.sparkContext.defaultParallelism
    anchor_dfs = []
    num_files = max(buckets // _BUCKETS_PER_FILE, parallelism)
    for pass_index in range(num_passes):
        emit_seeds = partial(_send_seeds, seed_words, buckets, num_passes, pass_index)
        seeds = words.mapInArrow(emit_seeds, "bucket long, lot long, records binary")
        bucketed = grouped_by(seeds, "bucket").coalesce(num_files)
        anchor_dfs.append(
            materialize(bucketed.mapInArrow(_answer, "lot long, records binary"))
        )
    return grouped_by(union_all(anchor_dfs), "lot")


def iter_anchors_by_lot(batches: Batches) -> Iterator[np.ndarray]:
    """Yield each lot's anchors to earlier documents, grouped by document and sorted by position."""
    for group in arrays.iter_groups(batches, "lot"):
        anchors = flat_bytes(group["records"])[0].view(ANCHOR_DTYPE)
        position_keys = _place(anchors["doc_id"], anchors["x"])
        order = np.argsort(position_keys)
        anchors = anchors.take(order)
        position_keys = position_keys[order]
        # The first occurrence within the lot may itself point to an earlier one, so follow that link.
        source_keys = _place(anchors["source_id"], anchors["y"])
        parent_idx = np.searchsorted(position_keys, source_keys) % max(
            len(position_keys), 1
        )
        chained_idx = np.flatnonzero(position_keys[parent_idx] == source_keys)
        for field in ("source_id", "y"):
            anchors[field][chained_idx] = anchors[field][parent_idx[chained_idx]]
        yield anchors.compress(anchors["doc_id"] != anchors["source_id"])


def _place(doc_id: np.ndarray, word_index: np.ndarray) -> np.ndarray:
    return mix64(doc_id.astype(np.uint64)) + word_index.astype(np.uint64)


def _to_structured_array(kind: np.dtype, *columns: np.ndarray) -> np.ndarray:
    return np.asarray(np.rec.fromarrays(columns, kind))


@arrays.task
def _send_seeds(
    width: int, buckets: int, num_passes: int, number: int, batches: Batches
) -> Batches:
    """Emit distinct seeds by bucket for pass ``number``, and local anchors in a negative bucket."""
    for lot in arrays.iter_groups(batches, "lot"):
        lot = lot.sort_by("doc_id")
        data, offsets = flat_bytes(lot["words"])
        offsets = offsets // 4
        counts = np.maximum(np.diff(offsets) - width + 1, 0)
        positions, doc_idx = arrays.concat_ranges(offsets[:-1], counts), np.repeat(
            np.arange(len(lot)), counts
        )
        hashes = arrays.hash_ngrams(
            data.view(np.uint32).astype(np.uint64), offsets, width
        )[positions]

        selected = np.flatnonzero(hashes.astype(np.uint16) % num_passes == number)
        selected = selected[np.argsort(hashes[selected])]
        hash_bounds = run_bounds(hashes[selected])
        first_idx = np.minimum.reduceat(selected, hash_bounds[:-1])
        source_idx = np.repeat(first_idx, np.diff(hash_bounds))
        is_repeat = selected != source_idx

        def locate(seed_idx: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            return (
                lot["doc_id"].to_numpy()[doc_idx[seed_idx]],
                positions[seed_idx] - offsets[doc_idx[seed_idx]],
            )

        seeds = _to_structured_array(_SEED_DTYPE, hashes[first_idx], *locate(first_idx))
        local_anchors = _to_structured_array(
            ANCHOR_DTYPE, *locate(selected[is_repeat]), *locate(source_idx[is_repeat])
        )
        bucket_ids = ((seeds["hash"] >> 32) * buckets >> 32).astype(np.int64)
        bounds = run_bounds(bucket_ids)
        lot_id = lot["lot"][0].as_py()
        records = [
            to_binary_array(seeds, bounds),
            to_binary_array(local_anchors, np.array([0, len(local_anchors)])),
        ]
        yield pa.record_batch(
            {
                "bucket": np.append(bucket_ids[bounds[:-1]], -1 - lot_id),
                "lot": np.full(len(bounds), lot_id),
                "records": pa.concat_arrays(records),
            }
        )


@arrays.task
def _answer(batches: Batches) -> Batches:
    for group in arrays.iter_groups(batches, "bucket"):
        if group["bucket"][0].as_py() < 0:
            yield group.select(["lot", "records"])
            continue
        data, offsets = flat_bytes(group["records"])
        hashes, doc_id, x = (
            data.view(_SEED_DTYPE)[field].copy() for field in _SEED_DTYPE.names
        )
        order = np.argsort(hashes)
        hash_bounds = run_bounds(hashes[order])
        min_doc_id = np.repeat(
            np.minimum.reduceat(doc_id[order], hash_bounds[:-1]), np.diff(hash_bounds)
        )
        first_idx = np.empty_like(order)
        first_idx[order] = np.repeat(
            order[doc_id[order] == min_doc_id], np.diff(hash_bounds)
        )
        repeats = np.flatnonzero(doc_id != doc_id[first_idx])
        anchors = _to_structured_array(
            ANCHOR_DTYPE,
            doc_id[repeats],
            x[repeats],
            doc_id[first_idx[repeats]],
            x[first_idx[repeats]],
        )
        bounds = np.searchsorted(repeats, offsets // _SEED_DTYPE.itemsize)
        anchor_batch = pa.record_batch(
            {"lot": group["lot"], "records": to_binary_array(anchors, bounds)}
        )
        yield anchor_batch.filter(np.diff(bounds) > 0)
