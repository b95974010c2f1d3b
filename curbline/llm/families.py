"""Fast MinHash grouping of near-duplicates, so a heavily duplicated text is counted only once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    count,
    posexplode,
    size,
    struct,
    when,
)

from curbline.llm import arrays
from curbline.llm.arrays import Batches
from curbline.operators.joins import salted_join
from curbline.sources.scratch import materialize

# A sketch is a MinHash signature over word trigrams. Its first few values generate candidates.
_NUM_MINHASHES = 24
_NUM_LOOKUP_HASHES = 4


def assign_duplicate_families(texts: DataFrame) -> DataFrame:
    """Assign each ``doc_id`` a ``family``: the smallest id of a similar candidate, or its own id.

    Each lookup hash yields one candidate, the smallest id with the same MinHash value. It is
    accepted only if at least half of the two sketches' values match, so a boilerplate line shared
    by all texts does not merge them into one family.
    """
    sketches = materialize(texts.mapInArrow(_sketch, "doc_id long, sketch array<int>"))
    lookups = sketches.select(
        "*", posexplode(F.slice("sketch", 1, _NUM_LOOKUP_HASHES)).alias("lead", "least")
    )
    first_doc = F.min(struct("doc_id", "sketch")).alias("first")
    buckets = (
        lookups.groupBy("lead", "least")
        .agg(first_doc, count("*").alias("n"))
        .filter("n > 1")
    )
    candidates = salted_join(lookups, materialize(buckets), ["lead", "least"], "left")
    num_shared_hashes = size(array_intersect("sketch", "first.sketch"))
    family = when(
        2 * num_shared_hashes >= _NUM_MINHASHES, col("first.doc_id")
    ).otherwise(col("doc_id"))
    return candidates.groupBy("doc_id").agg(F.min(family).alias("family"))


@arrays.task
def _sketch(batches: Batches) -> Batches:
    multipliers = (
        arrays.mix64(np.arange(1, _NUM_MINHASHES + 1, dtype=np.uint64)).astype(
            np.uint32
        )
        | 1
    )
    for batch in arrays.rebatch_by_bytes(batches, "text"):
        words, offsets = arrays.hashed_words(batch["text"])
        # A text of one or two words counts as a single trigram.
        counts = np.diff(offsets)
        counts = np.where(counts > 2, counts - 2, counts > 0)
        trigrams = arrays.hash_ngrams(words, offsets, 3)[
            arrays.concat_ranges(offsets[:-1], counts)
        ]
        sketches = np.tile(multipliers, (len(batch), 1))
        has_words = counts > 0
        trigrams, starts = (
            trigrams.astype(np.uint32),
            arrays.counts_to_offsets(counts)[:-1][has_words],
        )
        minhashes = [
            np.minimum.reduceat(trigrams * multiplier, starts)
            for multiplier in multipliers
        ]
        sketches[has_words] = np.column_stack(minhashes)
        sketch_array = arrays.to_list_array(
            sketches.ravel().view(np.int32), _NUM_MINHASHES * np.arange(len(batch) + 1)
        )
        yield pa.record_batch({"doc_id": batch["doc_id"], "sketch": sketch_array})
