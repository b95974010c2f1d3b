"""A bitmap inverted index from token id pairs to the documents that link them.

Each task assigns its documents to blocks of up to 2,048 slots. For every pair and block, one
postings row stores per-document link counts as bit planes: a document's bit is set in plane k if
bit k is set in its link count for that pair. The OR of the planes, ``holders``, is the bitmap of
documents containing the pair. A pair's document count is therefore a popcount, and its link count
a sum of shifted popcounts. Blocks are disjoint, so per-block counts can be summed without
shuffling the bitmaps.

Bitmaps are compressed by omitting zero bytes; ``places`` stores the indices of the remaining bytes.
A pair has at most one row per block regardless of its frequency, and every block fits in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_get, bitmap_count, coalesce, col, expr, lit
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from curbline.llm import arrays
from curbline.llm.arrays import (
    Batches,
    to_binary_array,
    flat_bytes,
    flatten_lists,
    counts_to_offsets,
    run_bounds,
)
from curbline.llm.frames import grouped_by
from curbline.operators.joins import look_up
from curbline.sources.scratch import materialize_with_count, materialize_partitions

# Blocks are sized so that any byte index into a bitmap fits in a single byte.
_SLOT_BITS = 11
BLOCK_SLOTS = 2**_SLOT_BITS
# A block is flushed early once its documents reach this many links.
_BLOCK_LINKS = 2_000_000
# Two ids and a slot are packed into one 63-bit sort key.
_ID_BITS = 26

_LINK_COLUMNS = ("link_a", "link_b")
_PAIR_KEYS = ["a_id", "b_id"]
_POSTINGS_SCHEMA = (
    "a_id int, b_id int, places binary, holders binary, planes array<binary>"
)
_SCORE_COLUMNS = ("n_links", "n_best", "count_sum", "n_private")


@dataclass(frozen=True)
class PairIndex:
    """An index with ``postings`` keyed by pair and block, and ``documents`` by block and slot."""

    postings: DataFrame
    documents: DataFrame

    @classmethod
    def build(
        cls,
        df: DataFrame,
        link_fn: Callable[[Batches], Batches],
        columns: str,
        transform_document: Callable[[Column], Column] = lambda document: document,
        block_slots: int = BLOCK_SLOTS,
    ) -> PairIndex:
        """Index the links of ``df`` in a single pass without a shuffle.

        Links are several times larger than their text, so they never leave the task: ``link_fn``
        maps input rows to documents with ``link_a`` and ``link_b`` lists plus extra ``columns``.
        The extra columns are stored as one struct, after applying ``transform_document``. Both
        tables come from the same write, so their slots stay consistent even if a task is retried.
        """
        if not 0 < block_slots <= BLOCK_SLOTS:
            raise ValueError(f"a block has 1 to {BLOCK_SLOTS} slots")
        schema = StructType.fromDDL(
            f"part string, block long, {_POSTINGS_SCHEMA}, slot int"
        )
        schema.add("document", StructType.fromDDL(columns))
        arrow_schema = to_arrow_schema(schema)

        @arrays.task
        def index_partition(batches: Batches) -> Batches:
            block_ids = count(TaskContext.get().partitionId() << 32)
            for block_id, (documents, keys) in zip(
                block_ids, _iter_blocks(link_fn(batches), block_slots)
            ):
                document_columns = {
                    "slot": np.arange(len(documents)),
                    "document": documents,
                }
                yield _pad_to_schema(
                    arrow_schema, "documents", block_id, document_columns
                )
                if len(keys):
                    yield _pad_to_schema(
                        arrow_schema, "postings", block_id, _build_postings(keys)
                    )

        indexed_df = df.mapInArrow(index_partition, schema).withColumn(
            "document", transform_document(col("document"))
        )
        partitions = materialize_partitions(
            indexed_df, "part", ["postings", "documents"]
        )
        return cls(
            partitions["postings"].drop("slot", "document"),
            partitions["documents"].select("block", "slot", "document"),
        )

    def pair_counts(self) -> DataFrame:
        """Return each pair's ``n_documents``, ``n_links`` and whether it ``is_best`` for its B id."""
        plane_counts_sql = (
            "transform(planes, (plane, k) -> shiftleft(bitmap_count(plane), k))"
        )
        counts_df = self.postings.groupBy(*_PAIR_KEYS).agg(
            F.sum(bitmap_count("holders")).alias("n_documents"),
            F.sum(
                expr(f"aggregate({plane_counts_sql}, 0L, (total, n) -> total + n)")
            ).alias("n_links"),
        )
        # Each window partition is bounded: a B id has at most one row per id in A's vocabulary.
        max_links = F.max("n_links").over(Window.partitionBy("b_id"))
        return counts_df.withColumn("is_best", col("n_links") == max_links)

    def token_documents(self, id_col: str) -> DataFrame:
        """Count the documents (``n_documents``) linking each id in ``id_col``, ``a_id`` or ``b_id``.

        An id can occur in several pairs of one document, so the pairs' bitmaps are ORed before
        counting. This is done per block, regardless of how frequent the id is.
        """
        merged_df = _union_bitmaps_by_key(self.postings, col(id_col))
        document_count = F.sum(bitmap_count("holders")).alias("n_documents")
        return merged_df.groupBy(col("key").alias(id_col)).agg(document_count)

    def documents_with(self, pairs_df: DataFrame) -> DataFrame:
        """Return each document linking any pair in ``pairs_df`` once. Unknown pairs are ignored."""
        distinct_pairs_df, pair_count = materialize_with_count(
            pairs_df.select(_PAIR_KEYS).distinct()
        )
        merged_df = _union_bitmaps_by_key(
            look_up(self.postings, distinct_pairs_df, _PAIR_KEYS, "semi", pair_count),
            lit(0),
        )

        def get_byte(column: str) -> Column:
            return expr(f"int(conv(hex(substr({column}, bit div 8 + 1, 1)), 16, 10))")

        bits_df = merged_df.selectExpr(
            "*", "explode(sequence(0, 8 * length(holders) - 1)) AS bit"
        )
        set_bits_df = bits_df.where(bit_get(get_byte("holders"), col("bit") % 8) == 1)
        slots_df = set_bits_df.select(
            "block", (get_byte("places") * 8 + col("bit") % 8).alias("slot")
        )
        return self.documents.join(slots_df, ["block", "slot"], "semi").select(
            "document.*"
        )

    def scores(self) -> DataFrame:
        """Score each document by joining the pair counts to the postings and summing per slot.

        A pair's count is the number of links with its two ids across all documents. Each document
        is returned with these columns, which are zero if its link lists were null or empty:

        - ``n_links``: the number of links;
        - ``n_best``: the number of links with the highest count for their B id, including ties;
        - ``count_sum``: the sum of the links' counts;
        - ``n_private``: the number of links whose pair occurs in no other document.
        """
        counts_df, pair_count = materialize_with_count(self.pair_counts())
        postings = look_up(
            self.postings.drop("holders"), counts_df, _PAIR_KEYS, "inner", pair_count
        )
        score_schema = ", ".join(
            f"{name} long" for name in ("block", "slot", *_SCORE_COLUMNS)
        )
        scores_df = grouped_by(postings, "block").mapInArrow(_sum_scores, score_schema)
        return self.documents.join(scores_df, ["block", "slot"], "left").select(
            "document.*",
            *(coalesce(name, lit(0)).alias(name) for name in _SCORE_COLUMNS),
        )


def _iter_blocks(
    batches: Batches, block_slots: int
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield each block's documents and one packed (pair, slot) key per link."""
    documents, keys, used_slots = [], [], 0
    for batch in arrays.rebatch_by_elements(batches, "link_a"):
        while batch.num_rows:
            chunk = batch[: block_slots - used_slots]
            batch = batch[block_slots - used_slots :]
            documents.append(chunk.drop_columns(list(_LINK_COLUMNS)).to_struct_array())
            keys.append(_pack_link_keys(chunk, used_slots))
            used_slots += chunk.num_rows
            if used_slots == block_slots or sum(map(len, keys)) >= _BLOCK_LINKS:
                block = pa.concat_arrays(documents), np.concatenate(keys)
                documents, keys, used_slots = [], [], 0
                yield block
    if used_slots:
        yield pa.concat_arrays(documents), np.concatenate(keys)


def _pack_link_keys(batch: pa.RecordBatch, first_slot: int) -> np.ndarray:
    (a_ids, a_offsets), (b_ids, b_offsets) = (
        flatten_lists(batch[name]) for name in _LINK_COLUMNS
    )
    a_ids = a_ids.fill_null(-1).to_numpy()
    b_ids = b_ids.fill_null(-1).to_numpy()
    if not np.array_equal(a_offsets, b_offsets) or ((a_ids | b_ids) >> _ID_BITS).any():
        raise ValueError(f"every link needs two ids from 0 to {2**_ID_BITS - 1}")
    slots = np.repeat(first_slot + np.arange(batch.num_rows), np.diff(a_offsets))
    return (a_ids.astype(np.int64) << _ID_BITS | b_ids) << _SLOT_BITS | slots


def _build_postings(keys: np.ndarray) -> dict[str, np.ndarray | pa.Array]:
    """Build one block's postings. A pair gets one plane per bit of its top per-document count."""
    keys.sort()
    key_bounds = run_bounds(keys)
    keys = keys[key_bounds[:-1]]
    link_counts = np.diff(key_bounds).astype(np.int32)
    slot_masks = np.uint8(1) << (keys & 7).astype(np.uint8)
    byte_starts = run_bounds(keys >> 3)[:-1]
    planes = [
        np.bitwise_or.reduceat(
            slot_masks * (link_counts >> k & 1).astype(np.uint8), byte_starts
        )
        for k in range(int(link_counts.max()).bit_length())
    ]

    keys = keys[byte_starts]
    pair_bounds = run_bounds(keys >> _SLOT_BITS)
    pairs = keys[pair_bounds[:-1]] >> _SLOT_BITS
    _, plane_counts = np.frexp(
        np.maximum.reduceat(link_counts, byte_starts[pair_bounds[:-1]])
    )
    plane_indices = arrays.concat_ranges(np.zeros_like(plane_counts), plane_counts)
    plane_sizes = np.repeat(np.diff(pair_bounds), plane_counts)
    byte_indices = arrays.concat_ranges(
        plane_indices * len(keys) + np.repeat(pair_bounds[:-1], plane_counts),
        plane_sizes,
    )
    used_planes = to_binary_array(
        np.concatenate(planes)[byte_indices], counts_to_offsets(plane_sizes)
    )
    return {
        "a_id": pairs >> _ID_BITS,
        "b_id": pairs & (2**_ID_BITS - 1),
        "places": to_binary_array((keys >> 3).astype(np.uint8), pair_bounds),
        "holders": to_binary_array(reduce(np.bitwise_or, planes), pair_bounds),
        "planes": arrays.to_list_array(used_planes, counts_to_offsets(plane_counts)),
    }


def _pad_to_schema(
    schema: pa.Schema, part: str, block_id: int, columns: dict
) -> pa.RecordBatch:
    """Build a batch for one part of the index, filling the other part's columns with nulls."""
    num_rows = len(next(iter(columns.values())))
    columns = {
        "part": pa.repeat(part, num_rows),
        "block": pa.repeat(block_id, num_rows),
        **columns,
    }
    padded = {
        field.name: columns.get(field.name, pa.nulls(num_rows, field.type))
        for field in schema
    }
    return pa.record_batch(padded).cast(schema)


def _union_bitmaps_by_key(postings: DataFrame, key: Column) -> DataFrame:
    """Union the document bitmaps of all pairs that share a ``key`` within each block."""
    bitmaps_df = postings.select(
        "block", key.cast("long").alias("key"), "places", "holders"
    )
    return grouped_by(bitmaps_df, "block").mapInArrow(_merge_bitmaps, bitmaps_df.schema)


@arrays.task
def _merge_bitmaps(batches: Batches) -> Batches:
    for bitmaps in arrays.iter_groups(batches, "block"):
        (byte_indices, bounds), (bitmap_bytes, _) = map(
            flat_bytes, (bitmaps["places"], bitmaps["holders"])
        )
        keys = np.repeat(bitmaps["key"].to_numpy(), np.diff(bounds))
        order = np.lexsort((byte_indices, keys))
        starts = run_bounds(keys[order], byte_indices[order])[:-1]
        keys = keys[order[starts]]
        byte_indices = byte_indices[order[starts]]
        bounds = run_bounds(keys)
        yield pa.record_batch(
            {
                "block": pa.repeat(bitmaps["block"][0], len(bounds) - 1),
                "key": keys[bounds[:-1]],
                "places": to_binary_array(byte_indices, bounds),
                "holders": to_binary_array(
                    np.bitwise_or.reduceat(bitmap_bytes[order], starts), bounds
                ),
            }
        )


@arrays.task
def _sum_scores(batches: Batches) -> Batches:
    yield from map(_score_block, arrays.iter_groups(batches, "block"))


def _score_block(postings: pa.RecordBatch) -> pa.RecordBatch:
    """Sum each score per slot. A set bit in plane k adds 2**k times the pair's weight."""
    weights = {
        "n_links": np.ones(postings.num_rows, np.int64),
        "n_best": postings["is_best"].cast(pa.int64()).to_numpy(),
        "count_sum": postings["n_links"].to_numpy(),
        "n_private": (postings["n_documents"].to_numpy() == 1).astype(np.int64),
    }
    sums = {name: np.zeros(BLOCK_SLOTS, np.int64) for name in weights}
    planes, plane_offsets = flatten_lists(postings["planes"])
    plane_counts = np.diff(plane_offsets)
    for k in range(plane_counts.max()):
        rows = np.flatnonzero(plane_counts > k)
        byte_indices, bounds = flat_bytes(postings["places"].take(rows))
        plane, _ = flat_bytes(planes.take(plane_offsets[rows] + k))
        set_bits = np.flatnonzero(np.unpackbits(plane, bitorder="little").view(bool))
        slots = byte_indices[set_bits >> 3].astype(np.int64) << 3 | set_bits & 7
        posting_rows = np.repeat(rows, np.diff(bounds))[set_bits >> 3]
        for name, weight in weights.items():
            np.add.at(sums[name], slots, (weight << k)[posting_rows])
    slots = np.flatnonzero(sums["n_links"])
    key_columns = {"block": pa.repeat(postings["block"][0], len(slots)), "slot": slots}
    return pa.record_batch(
        key_columns | {name: sums[name][slots] for name in _SCORE_COLUMNS}
    )
