"""Find and remove passages that are exact or near duplicates of text in an earlier document.

Uses the seed-chain-align approach from genome alignment. Every word n-gram is a seed, short enough
that some survive the edits allowed in a passage. ``seeding`` joins each seed to its first
occurrence, which keeps the match count linear in corpus size however many documents share a
passage, and ``later_holders`` recovers the sources that this misses. Most matches are spurious and
are filtered out by their low seed count before any text is fetched. Finally, ``exact_repeats``
ensures that no exact duplicate is missed.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    element_at,
    expr,
    greatest,
    lit,
    struct,
    substring,
)

from curbline.llm.arrays import (
    Batches,
    flat_bytes,
    flatten_lists,
    to_list_array,
    mix64,
    counts_to_offsets,
    run_bounds,
    task,
    rebatch_by_bytes,
    rebatch_by_key,
)
from curbline.llm.chaining import (
    MatchRun,
    align_chain,
    build_chains,
    compute_extensions,
    min_edits_to_extend,
)
from curbline.llm.exact_repeats import find_uncovered_repeats
from curbline.llm.frames import (
    grouped_by,
    select_unique_texts,
    sanitize_text,
    working_space,
)
from curbline.llm.later_holders import find_later_source_anchors
from curbline.llm.seeding import (
    ANCHOR_DTYPE,
    iter_anchors_by_lot,
    find_first_occurrence_anchors,
    materialize_word_hashes,
)
from curbline.operators.joins import look_up, salted_join
from curbline.sources.scratch import materialize, materialize_with_count

_WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

_CHAIN_SCHEMA = pa.schema(
    [("doc_id", pa.int64()), ("source_id", pa.int64())]
    + [(name, pa.list_(pa.int32())) for name in MatchRun._fields]
)
_PASSAGE_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("doc_id", "source_id")]
    + [
        (name, pa.int32())
        for name in ("start", "end", "source_start", "source_end", "edits")
    ]
)


@dataclass(frozen=True)
class PassageSettings:
    """Thresholds for passage matching.

    Seeds default to four words because ten edits in 50 words leave seven four-word seeds intact,
    but may leave no five-word seed.
    """

    min_words: int = 50
    min_identity: float = 0.8
    seed_words: int = 4
    # Minimum seeds per chain. A passage's common seeds may be matched to other documents.
    min_seeds: int = 3
    gap_cost: float = 0.25
    # Seeds further apart than this belong to different segments of a document.
    max_gap: int = 48

    @property
    def slack(self) -> int:
        """Maximum edits in a minimum-length passage. Its source may be this many words longer."""
        return math.floor(self.min_words * (1 - self.min_identity) / self.min_identity)


def find_repeated_passages(
    docs: DataFrame, settings: PassageSettings = PassageSettings()
) -> DataFrame:
    """Return one row per passage of ``doc_id`` that repeats text from an earlier ``source_id``.

    ``start`` to ``end`` and ``source_start`` to ``source_end`` are zero-based, end-exclusive word
    ranges. ``edits`` is the number of words changed in the alignment, and ``identity`` the fraction
    unchanged. Words are split on ASCII whitespace and compared after ASCII lowercasing. A passage
    starts and ends with matching words. Every word of an exact repeat of at least ``min_words`` is
    covered by a passage. An edited copy is missed if nearly all of its intact seeds are so common
    that they first occur in documents other than its source.

    Null, empty and short texts have no passages, nor does the first of several copies. Very long
    texts are seeded and aligned whole, using memory proportional to their length. Rows with a null
    id are dropped, and rows sharing an id are deduplicated by keeping the maximum text. Other
    columns are ignored, and empty input gives empty output.
    """
    with working_space(docs.sparkSession) as persist_result:
        words_df, word_count = materialize_word_hashes(select_unique_texts(docs))
        seeded_df = _build_seed_chains(words_df, word_count, settings)
        words_df, chains_df = words_df.drop("lot"), seeded_df.filter(
            "source_id IS NOT NULL"
        )
        later_sources_df = find_later_source_anchors(
            chains_df, settings.min_words, settings.seed_words, settings.slack
        )
        later_sources_df = grouped_by(later_sources_df, "doc_id").mapInArrow(
            partial(_rechain_anchor_batches, settings), _to_ddl(_CHAIN_SCHEMA)
        )
        aligned_df = materialize(
            _align_chains(
                chains_df.unionByName(materialize(later_sources_df)), words_df, settings
            )
        )

        seed_runs_df = seeded_df.filter("source_id IS NULL")
        candidate_spans_df = seed_runs_df.selectExpr(
            "doc_id", "x[0] AS start", "x[0] + length[0] AS end"
        )
        covered_spans_df = aligned_df.select(candidate_spans_df.columns)
        exact_df = find_uncovered_repeats(
            words_df, candidate_spans_df, covered_spans_df, settings.min_words
        )
        passages_df = _drop_nested_passages(
            aligned_df.unionByName(exact_df.withColumn("edits", lit(0)))
        )
        length = expr("greatest(end - start, source_end - source_start)")
        return persist_result(
            passages_df.withColumn("identity", 1 - col("edits") / length)
        )


def remove_passages(docs: DataFrame, passages_df: DataFrame) -> DataFrame:
    """Return each ``doc_id`` and its ``text`` with the word spans in ``passages_df`` removed."""
    spans_df = passages_df.groupBy("doc_id").agg(
        collect_list(struct("start", "end")).alias("spans")
    )
    docs_with_spans = (
        select_unique_texts(docs)
        .select("doc_id", sanitize_text())
        .join(spans_df, "doc_id", "left")
    )
    return docs_with_spans.mapInArrow(_remove_spans, "doc_id long, text string")


def _build_seed_chains(
    words_df: DataFrame, word_count: int, settings: PassageSettings
) -> DataFrame:
    with working_space(words_df.sparkSession) as persist_result:
        anchors_df = find_first_occurrence_anchors(
            words_df, word_count, settings.seed_words
        )
        return persist_result(
            anchors_df.mapInArrow(
                partial(_chain_anchor_batches, settings), _to_ddl(_CHAIN_SCHEMA)
            )
        )


def _align_chains(
    chains_df: DataFrame, words_df: DataFrame, settings: PassageSettings
) -> DataFrame:
    """Align each chain with its source, passing only the words around the chain downstream.

    The source join is salted because a single source can match a very large number of chains.
    """

    def look_up_words(id_col: str) -> DataFrame:
        ids_df, id_count = materialize_with_count(chains_df.select(id_col).distinct())
        return look_up(
            words_df.withColumnRenamed("doc_id", id_col),
            ids_df,
            [id_col],
            "semi",
            id_count,
        )

    joined_df = salted_join(
        chains_df, look_up_words("source_id"), ["source_id"], "inner"
    )
    joined_df = joined_df.withColumns(
        _context_columns("y", "source", settings.min_words + settings.slack)
    )
    joined_df = joined_df.drop("words").join(look_up_words("doc_id"), "doc_id")
    joined_df = joined_df.withColumns(
        _context_columns("x", "text", settings.min_words)
    ).drop("words")
    return joined_df.mapInArrow(
        partial(_align_chain_batches, settings), _to_ddl(_PASSAGE_SCHEMA)
    )


def _drop_nested_passages(passages_df: DataFrame) -> DataFrame:
    """Drop passages contained in another, keeping the widest one from the earliest source.

    These arise because several chains can extend to the same passage.
    """
    sort_keys = (
        "start",
        desc("end"),
        "source_id",
        "source_start",
        "source_end",
        "edits",
    )
    preceding_window = (
        Window.partitionBy("doc_id")
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_max_end_df = passages_df.withColumn(
        "reached", F.max("end").over(preceding_window)
    )
    return with_max_end_df.filter("reached IS NULL OR end > reached").drop("reached")


def _context_columns(axis: str, context_col: str, margin: int) -> dict[str, Column]:
    """Build columns for a chain's word hashes, with ``margin`` more per side, and their offset."""
    start = greatest(col(axis)[0] - margin, lit(0))
    end = element_at(axis, -1) + element_at("length", -1) + margin
    return {
        context_col: substring("words", 4 * start + 1, 4 * (end - start)),
        f"{context_col}_first": start,
    }


def _to_ddl(schema: pa.Schema) -> str:
    ddl_types = {
        pa.int64(): "long",
        pa.int32(): "int",
        pa.list_(pa.int32()): "array<int>",
    }
    return ", ".join(f"{field.name} {ddl_types[field.type]}" for field in schema)


def _to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(list(zip(*rows)) or [[]] * len(schema), schema)


@task
def _chain_anchor_batches(settings: PassageSettings, batches: Batches) -> Batches:
    """Yield chains to first occurrences, plus long runs of consecutive seeds with a null source."""
    for anchors in iter_anchors_by_lot(batches):
        doc_ids, x, source_ids, y = (
            anchors[name].copy() for name in ANCHOR_DTYPE.names
        )
        yield _chain_anchors(doc_ids, x, source_ids, y, settings, settings.min_seeds)
        bounds = run_bounds(doc_ids, x - np.arange(len(x)))
        lengths = np.diff(bounds) + settings.seed_words - 1
        is_long = lengths >= settings.min_words
        run_starts, singleton_offsets = bounds[:-1][is_long], np.arange(
            is_long.sum() + 1
        )
        run_columns = (
            to_list_array(values, singleton_offsets)
            for values in (x[run_starts], y[run_starts], lengths[is_long])
        )
        columns = [doc_ids[run_starts], pa.nulls(len(run_starts)), *run_columns]
        yield pa.record_batch(columns, _CHAIN_SCHEMA.names).cast(_CHAIN_SCHEMA)


@task
def _rechain_anchor_batches(settings: PassageSettings, batches: Batches) -> Batches:
    for batch in rebatch_by_key(batches, "doc_id"):
        yield _chain_anchors(
            *(batch[name].to_numpy() for name in ANCHOR_DTYPE.names),
            settings,
            min_seeds=1,
        )


def _chain_anchors(
    doc_ids: np.ndarray,
    x: np.ndarray,
    source_ids: np.ndarray,
    y: np.ndarray,
    settings: PassageSettings,
    min_seeds: int,
) -> pa.RecordBatch:
    """Merge anchors on a diagonal into runs, then chain them per segment of each document pair."""

    def split_at_gaps(positions: np.ndarray, *keys: np.ndarray) -> np.ndarray:
        return run_bounds(
            *keys, np.cumsum(np.diff(positions, prepend=0) > settings.max_gap)
        )

    pair_hashes = mix64(mix64(doc_ids.astype(np.uint64)) + source_ids.astype(np.uint64))
    order = np.argsort(pair_hashes + x.astype(np.uint64))
    sizes = np.diff(split_at_gaps(x[order], pair_hashes[order]))
    order = order[np.repeat(sizes >= min_seeds, sizes)]
    sizes = sizes[sizes >= min_seeds]
    segment_ids = np.repeat(np.arange(len(sizes)), sizes)
    diagonals = x - y
    order = order[np.argsort((segment_ids << 32) + diagonals[order], kind="stable")]
    bounds = split_at_gaps(x[order], segment_ids, diagonals[order])
    first = order[bounds[:-1]]
    last = order[bounds[1:] - 1]
    seed_counts = np.diff(bounds)
    runs = np.column_stack(
        [x[first], y[first], x[last] - x[first] + settings.seed_words]
    )

    segment_bounds = run_bounds(segment_ids[bounds[:-1]])
    is_single_run = np.diff(segment_bounds) == 1
    chained_indices = segment_bounds[:-1][is_single_run].tolist()
    chain_lengths = [1] * len(chained_indices)
    for low, high in zip(
        segment_bounds[:-1][~is_single_run].tolist(),
        segment_bounds[1:][~is_single_run].tolist(),
    ):
        index_by_run = {
            MatchRun(*run): i
            for i, run in enumerate(runs[low:high].tolist(), start=low)
        }
        for chain in build_chains(
            sorted(index_by_run), settings.gap_cost, settings.seed_words - 1
        ):
            if sum(seed_counts[index_by_run[run]] for run in chain) >= min_seeds:
                chained_indices += map(index_by_run.get, chain)
                chain_lengths.append(len(chain))
    offsets = counts_to_offsets(chain_lengths)
    chain_heads = first[chained_indices][offsets[:-1]]
    columns = (to_list_array(values, offsets) for values in runs[chained_indices].T)
    return pa.record_batch(
        [doc_ids[chain_heads], source_ids[chain_heads], *columns], _CHAIN_SCHEMA
    )


@task
def _align_chain_batches(settings: PassageSettings, batches: Batches) -> Batches:
    """Extend all chain ends at once, then align only the chains that can reach ``min_words``."""
    thresholds = settings.min_words, settings.min_identity
    for batch in rebatch_by_bytes(batches, "text"):
        flanks = zip(
            _get_flanking_words(batch, "x", "text", settings.min_words, padding=-1),
            _get_flanking_words(
                batch, "y", "source", settings.min_words + settings.slack, padding=-2
            ),
        )
        left_extensions, right_extensions = (
            compute_extensions(*pair) for pair in flanks
        )
        start, end = _get_chain_bounds(batch, "x")
        min_edits = min_edits_to_extend(
            left_extensions, right_extensions, settings.min_words - (end - start)
        )
        candidates = np.flatnonzero(min_edits <= settings.slack)
        passages = []
        for index, row in zip(candidates, batch.take(candidates).to_pylist()):
            text, source = (
                np.frombuffer(row[name], np.uint32) for name in ("text", "source")
            )
            dx, dy = row["text_first"], row["source_first"]
            runs = zip(row["x"], row["y"], row["length"])
            chain = [MatchRun(x - dx, y - dy, length) for x, y, length in runs]
            extensions = left_extensions.of(index), right_extensions.of(index)
            for alignment in align_chain(text, source, chain, extensions, *thresholds):
                passages.append(
                    (
                        row["doc_id"],
                        row["source_id"],
                        *np.add(alignment, (dx, dx, dy, dy, 0)),
                    )
                )
        yield _to_record_batch(passages, _PASSAGE_SCHEMA)


def _get_chain_bounds(
    batch: pa.RecordBatch, axis: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return each chain's start and end in the document (``x``) or its source (``y``)."""
    (starts, offsets), (lengths, _) = flatten_lists(batch[axis]), flatten_lists(
        batch["length"]
    )
    starts = starts.to_numpy()
    lengths = lengths.to_numpy()
    return starts[offsets[:-1]], (starts + lengths)[offsets[1:] - 1]


def _get_flanking_words(
    batch: pa.RecordBatch, axis: str, context_col: str, num_words: int, padding: int
) -> list:
    """Return ``num_words`` words before and after each chain, nearest first, a column per chain."""
    data, offsets = flat_bytes(batch[context_col])
    words = data.view(np.uint32)
    low = offsets[:-1] // 4
    high = offsets[1:] // 4
    start, end = (
        pos - batch[f"{context_col}_first"].to_numpy() + low
        for pos in _get_chain_bounds(batch, axis)
    )
    steps = np.arange(num_words)[:, None]
    return [
        np.where(
            (low <= pos) & (pos < high), words.take(pos, mode="clip"), np.int64(padding)
        )
        for pos in (start - 1 - steps, end + steps)
    ]


@task
def _remove_spans(batches: Batches) -> Batches:
    for batch in rebatch_by_bytes(batches, "text"):
        texts = batch["text"].to_pylist()
        for row_index, spans in enumerate(batch["spans"].to_pylist()):
            if spans:
                text, fragments, cursor = texts[row_index], [], 0
                word_starts = [
                    word.start() for word in _WORD_PATTERN.finditer(text)
                ] + [len(text)]
                for start, end in sorted(
                    (span["start"], span["end"]) for span in spans
                ):
                    fragments.append(text[cursor : word_starts[start]])
                    cursor = max(cursor, word_starts[end])
                texts[row_index] = "".join(fragments) + text[cursor:]
        yield pa.record_batch({"doc_id": batch["doc_id"], "text": texts})
