"""Align the tokens that two tokenizers produce for the same text, using their byte spans.

Distilling one model into another, or transferring embeddings to a new vocabulary, requires a
mapping between tokens. A is a byte-level BPE from the ``tokenizers`` library and B is a
SentencePiece model. ``pair_index`` counts the resulting links across a corpus.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from curbline.llm import arrays
from curbline.llm.arrays import Batches, to_binary_array, flat_bytes, counts_to_offsets
from curbline.llm.frames import sanitize_text, working_space
from curbline.llm.pair_index import PairIndex
from curbline.llm.piece_model import PieceModel
from curbline.llm.pieces import PieceEncoder
from curbline.llm.tokenizing import Encoder

_ALIGNMENT_SCHEMA = "doc_id long, n_a long, n_b long, n_groups long, groups string"

# Separator after an ID in ``groups``: within a side, between A and B, between groups, at the end.
_SEPARATORS = (",", "|", ";", "")
_SAME_SIDE, _OTHER_SIDE, _NEXT_GROUP, _NOTHING = range(len(_SEPARATORS))


def align_tokens(docs: DataFrame, tokenizer_a: str, model_b: str) -> DataFrame:
    """Encode each ``text`` with both tokenizers and align the token sequences, without a shuffle.

    If B prepends a space to the text, A gets it too. Special token strings are treated as plain
    text. In addition to ``doc_id`` and the counts ``n_a``, ``n_b`` and ``n_groups``, each row has:

    - ``groups``: all IDs, split at shared token boundaries, formatted as ``a1,a2|b1;a3|b2,b3``.
    - ``link_a`` and ``link_b``: the two IDs of each link, a pair of tokens with overlapping bytes.

    A text that is null, empty, or does not round-trip byte for byte through both tokenizers has no
    tokens. Invalid UTF-8 is read as U+FFFD. Each text is aligned whole, using memory proportional
    to its length. Every input row is returned, including those with null or duplicate IDs, and
    empty input gives empty output. Other columns are ignored.
    """
    align = arrays.task(_make_aligner(tokenizer_a, model_b))
    return _select_texts(docs).mapInArrow(
        align, f"{_ALIGNMENT_SCHEMA}, link_a array<int>, link_b array<int>"
    )


def score_alignments(
    docs: DataFrame,
    tokenizer_a: str,
    model_b: str,
    transform_groups: Callable[[Column], Column] = lambda groups: groups,
) -> DataFrame:
    """Return the rows of ``align_tokens`` with the links replaced by their ``PairIndex.scores``.

    Each row counts as a document regardless of its ID, so duplicates are counted again. ``groups``
    is several times the size of the text; ``transform_groups`` can shrink it before it is stored.
    """

    def compact_document(document: Column) -> Column:
        return document.withField("groups", transform_groups(document["groups"]))

    with working_space(docs.sparkSession) as persist_result:
        index = PairIndex.build(
            _select_texts(docs),
            _make_aligner(tokenizer_a, model_b),
            _ALIGNMENT_SCHEMA,
            compact_document,
        )
        return persist_result(index.scores())


def map_vocabulary(docs: DataFrame, tokenizer_a: str, model_b: str) -> DataFrame:
    """Map each ``b_id`` in the corpus to its linked ``a_id`` values, with association strengths.

    In addition to ``PairIndex.pair_counts``, each pair has ``link_share``, its fraction of the B
    ID's links, and ``document_share``, its fraction of the documents containing that ID. An ID's
    link shares sum to 1, so its embedding can be computed as a weighted average of A's embeddings.
    Rows are counted as in ``score_alignments``, and texts without tokens produce no pairs.
    """

    def compact_document(document: Column) -> Column:
        return document.dropFields("groups")

    with working_space(docs.sparkSession) as persist_result:
        index = PairIndex.build(
            _select_texts(docs),
            _make_aligner(tokenizer_a, model_b),
            _ALIGNMENT_SCHEMA,
            compact_document,
        )
        doc_freq_df = index.token_documents("b_id").withColumnRenamed(
            "n_documents", "n_holders"
        )
        share_cols = {
            "link_share": col("n_links")
            / F.sum("n_links").over(Window.partitionBy("b_id")),
            "document_share": col("n_documents") / col("n_holders"),
        }
        return persist_result(
            index.pair_counts()
            .join(doc_freq_df, "b_id")
            .withColumns(share_cols)
            .drop("n_holders")
        )


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(col("doc_id").cast("long"), sanitize_text())


def _make_aligner(tokenizer_a: str, model_b: str) -> Callable[[Batches], Batches]:
    model = PieceModel.read(model_b)
    encoder_a = Encoder(tokenizer_a, special_tokens=False)
    encoder_b = PieceEncoder(model)
    vocab_a = pa.array(_load_byte_level_vocab(tokenizer_a))
    vocab_b = pa.array(model.surfaces)
    prefix = " " * model.adds_space

    def prepare_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        original = batch["text"]
        prefixed = arrays.add_prefix(original, prefix)
        return pa.record_batch(
            {"doc_id": batch["doc_id"], "text": prefixed, "plain": original}
        )

    def align(batches: Batches) -> Batches:
        token_ids = range(max(len(vocab_a), len(vocab_b)))
        labels = pa.array(
            [f"{token_id}{sep}" for token_id in token_ids for sep in _SEPARATORS]
        )
        for batch, ids, offsets in encoder_a.ids(map(prepare_batch, batches)):
            a = _TokenBatch(ids, offsets, vocab_a)
            b = _TokenBatch(*encoder_b.encode(batch["plain"]), vocab_b)
            is_lossless = a.spell(batch["text"]) & b.spell(batch["text"])
            columns = _align_token_batches(
                a.only(is_lossless), b.only(is_lossless), labels
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], **columns})

    return align


class _TokenBatch(NamedTuple):
    """Flattened token IDs for a batch of texts, per-text offsets, and the bytes of each ID."""

    ids: np.ndarray
    offsets: np.ndarray
    surfaces: pa.Array

    def spell(self, texts: pa.Array) -> np.ndarray:
        """Return a mask of the texts whose tokens decode to exactly the original bytes."""
        data, byte_offsets = flat_bytes(self.surfaces.take(self.ids))
        is_equal = pc.equal(
            to_binary_array(data, byte_offsets[self.offsets]), texts.cast(pa.binary())
        )
        return is_equal.to_numpy(zero_copy_only=False)

    def only(self, mask: np.ndarray) -> _TokenBatch:
        """Return a batch of the same texts, with no tokens for those where ``mask`` is false."""
        counts = np.diff(self.offsets)
        ids = self.ids[np.repeat(mask, counts)]
        return self._replace(ids=ids, offsets=counts_to_offsets(counts * mask))

    def ends(self) -> np.ndarray:
        """Return each token's end byte offset within the concatenated texts."""
        return np.cumsum(pc.binary_length(self.surfaces).to_numpy()[self.ids])


def _align_token_batches(
    a: _TokenBatch, b: _TokenBatch, labels: pa.Array
) -> dict[str, np.ndarray | pa.Array]:
    """Split the bytes at every token boundary of A or B; each resulting segment is one link."""
    ends_a, ends_b = a.ends(), b.ends()
    boundary_flags = np.zeros(ends_a.max(initial=0) + 1, np.uint8)
    boundary_flags[ends_a] = 1
    boundary_flags[ends_b] |= 2
    link_flags = boundary_flags[boundary_flags > 0]
    link_a = counts_to_offsets(link_flags & 1)
    link_b = counts_to_offsets(link_flags >> 1)
    link_offsets = np.searchsorted(link_a, a.offsets)
    group_bounds = np.append(0, np.flatnonzero(link_flags == 3) + 1)
    groups_a = link_a[group_bounds]
    groups_b = link_b[group_bounds]

    merged_ids = np.empty(len(a.ids) + len(b.ids), np.int32)
    merged_ids[np.arange(len(a.ids)) + np.repeat(groups_b[:-1], np.diff(groups_a))] = (
        a.ids
    )
    merged_ids[np.arange(len(b.ids)) + np.repeat(groups_a[1:], np.diff(groups_b))] = (
        b.ids
    )
    separators = np.full(len(merged_ids), _SAME_SIDE, np.int8)
    text_ends = a.offsets + b.offsets
    separators[groups_a[1:] + groups_b[:-1] - 1] = _OTHER_SIDE
    separators[groups_a[1:] + groups_b[1:] - 1] = _NEXT_GROUP
    separators[text_ends[text_ends > 0] - 1] = _NOTHING
    data, byte_offsets = flat_bytes(
        labels.take(merged_ids * len(_SEPARATORS) + separators)
    )
    return {
        "n_a": np.diff(a.offsets),
        "n_b": np.diff(b.offsets),
        "n_groups": np.diff(np.searchsorted(groups_a, a.offsets)),
        "groups": to_binary_array(data, byte_offsets[text_ends]).view(pa.string()),
        "link_a": arrays.to_list_array(a.ids[link_a[:-1]], link_offsets),
        "link_b": arrays.to_list_array(b.ids[link_b[:-1]], link_offsets),
    }


def _load_byte_level_vocab(path: str) -> list[bytes]:
    """Return the bytes of each token, indexed by token ID.

    A byte-level vocabulary represents visible Latin-1 characters as themselves and maps all other
    bytes to code points starting at U+0100.
    """
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    if (config["pre_tokenizer"] or {}).get("type") != "ByteLevel":
        raise ValueError(f"{path} is not a byte-level tokenizer")
    remapped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    byte_decoder = dict(enumerate(remapped_bytes, start=0x100))
    vocabulary = config["model"]["vocab"]
    id_to_bytes = {
        i: token.translate(byte_decoder).encode("latin-1")
        for token, i in vocabulary.items()
    }
    id_to_bytes |= {
        token["id"]: token["content"].encode() for token in config["added_tokens"]
    }
    return [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)]
