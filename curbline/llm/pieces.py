"""Encode text to SentencePiece token ids and decode it again, without the SentencePiece library.

Each direction is a single stage with no shuffle. The model is read on the driver and serialized
with the tasks. A task pre-tokenizes its texts into words by splitting at every position that no
vocabulary piece spans. It then deduplicates the words within each batch of a few megabytes and
applies the BPE merges once per distinct word, using ``merge_rounds``.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from curbline.llm import arrays
from curbline.llm.arrays import Batches, to_binary_array, flat_bytes, counts_to_offsets
from curbline.llm.frames import sanitize_text
from curbline.llm.merge_rounds import (
    PART_SYMBOLS,
    MergeTable,
    merge_long_words,
    merge_words,
)
from curbline.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    SPACE_MARK,
    UNKNOWN,
    USER_DEFINED,
    PieceModel,
)

# Larger batches have a lower fraction of distinct words, so deduplication saves more work.
BATCH_BYTES = 2 * 2**20

_ENCODED_SCHEMA = "doc_id long, ids array<int>"
_DECODED_SCHEMA = f"{_ENCODED_SCHEMA}, text string"

# surrogateescape decodes each invalid UTF-8 byte as a lone surrogate; map those to U+FFFD.
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "\ufffd")


def encode_pieces(
    docs: DataFrame, model_file: str, *, round_trip: bool = False
) -> DataFrame:
    """Tokenize each ``text`` as the SentencePiece library does, returning ``doc_id`` and ``ids``.

    No BOS or EOS token is added. All rows are preserved, including those with a null or duplicate
    ``doc_id``, and empty input gives empty output. Null and empty texts produce no ids, and invalid
    UTF-8 is read as U+FFFD. Texts of any length are encoded whole, using memory proportional to
    their length. Other columns are ignored.

    If ``round_trip`` is set, the same task also adds the ``text`` ``decode_pieces`` would return.
    """
    model = PieceModel.read(model_file)
    encoder = PieceEncoder(model)
    decoder = PieceDecoder(model) if round_trip else None

    @arrays.task
    def encode_batches(batches: Batches) -> Batches:
        for batch in arrays.rebatch_by_bytes(batches, "text", BATCH_BYTES):
            ids = arrays.to_list_array(*encoder.encode(batch["text"]))
            encoded = pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})
            yield (
                encoded.append_column("text", decoder.decode(ids))
                if decoder
                else encoded
            )

    texts_df = docs.select(col("doc_id").cast("long"), sanitize_text())
    return texts_df.mapInArrow(
        encode_batches, _DECODED_SCHEMA if round_trip else _ENCODED_SCHEMA
    )


def decode_pieces(encoded_df: DataFrame, model_file: str) -> DataFrame:
    """Decode ids as the SentencePiece library does, returning ``doc_id``, ``ids`` and ``text``.

    Control tokens produce no output, and each invalid UTF-8 byte becomes U+FFFD. The text is null
    if the list is null or contains a null or out-of-vocabulary id. All rows are preserved,
    including very long and duplicate ones, and empty input gives empty output. Other columns are
    ignored.
    """
    decoder = PieceDecoder(PieceModel.read(model_file))

    @arrays.task
    def decode_batches(batches: Batches) -> Batches:
        for batch in arrays.rebatch_by_elements(batches, "ids"):
            yield batch.append_column("text", decoder.decode(batch["ids"]))

    ids_df = encoded_df.select(
        col("doc_id").cast("long"), col("ids").try_cast("array<int>")
    )
    return ids_df.mapInArrow(decode_batches, _DECODED_SCHEMA)


class PieceEncoder:
    """Encodes arrays of text to token ids.

    Merges operate on token ids. An out-of-vocabulary character gets a temporary id above the
    vocabulary range and falls back to byte pieces if it is still unmerged at the end. A model
    without byte pieces emits one unknown id per run of such characters. Each user-defined piece is
    treated as a separate word.
    """

    def __init__(self, model: PieceModel):
        self._size = len(model.kinds)
        self._prefix = " " * model.adds_space
        vocab = {
            surface.decode(): token_id
            for surface, token_id in model.ids_of(NORMAL).items()
        }
        symbols = {char: self._size + ord(char) for char in "".join(vocab)} | vocab
        merges = {
            (symbols[piece[:split]], symbols[piece[split:]]): token_id
            for piece, token_id in vocab.items()
            for split in range(1, len(piece))
            if piece[:split] in symbols and piece[split:] in symbols
        }
        _, ranks = np.unique(np.negative(model.scores), return_inverse=True)
        self._table = MergeTable(merges, ranks)

        id_by_code_point = {
            ord(piece): token_id for piece, token_id in vocab.items() if len(piece) == 1
        }
        self._character_ids = np.full(max(id_by_code_point) + 2, -1, np.int32)
        self._character_ids[list(id_by_code_point)] = list(id_by_code_point.values())
        self._unknown = model.kinds.index(UNKNOWN)
        self._squeezes = model.squeezes_spaces
        byte_ids = [token_id for _, token_id in sorted(model.ids_of(BYTE).items())]
        self._byte_ids = np.array(byte_ids or [self._unknown] * 256, np.int32)

        user_defined = model.ids_of(USER_DEFINED)
        self._fixed_words = pa.array(list(user_defined), pa.binary())
        self._fixed_ids = pa.array(
            [np.int32(token_id).tobytes() for token_id in user_defined.values()],
            pa.binary(),
        )
        self._fixed = re.compile(
            b"|".join(map(re.escape, sorted(user_defined, key=len, reverse=True)))
        )

        # Word boundary lookup by byte pair: never split inside a UTF-8 character or any piece.
        self._parts = np.ones((256, 256), bool)
        self._parts[:, 0x80:0xC0] = False
        piece_bigrams = {
            pair for piece in model.ids_of(NORMAL) for pair in zip(piece, piece[1:])
        }
        self._parts[tuple(zip(*piece_bigrams))] = False

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null ``texts``, returning the concatenated ids and per-text offsets."""
        data, offsets = flat_bytes(self._spaced(texts))
        word_bounds = self._word_bounds(data, offsets)
        words = to_binary_array(data, word_bounds).dictionary_encode()
        ids, byte_offsets = flat_bytes(
            self._encode_words(words.dictionary).take(words.indices)
        )
        return self._one_per_unknown(
            ids.view(np.int32), byte_offsets[np.searchsorted(word_bounds, offsets)] // 4
        )

    def _spaced(self, texts: pa.Array) -> pa.Array:
        """Normalize spaces. A literal ``SPACE_MARK`` is a space, but is only removed if trailing."""
        if self._squeezes:
            texts = pc.replace_substring_regex(pc.utf8_ltrim(texts, " "), "  +", " ")
            texts = pc.utf8_rtrim(texts, f" {SPACE_MARK}")
        return arrays.add_prefix(
            pc.replace_substring(texts, SPACE_MARK, " "), self._prefix
        )

    def _word_bounds(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Find word boundaries. Overlapping user-defined pieces are matched leftmost-longest."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._parts.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[offsets] = True
        if len(self._fixed_words):
            matches_per_text = (
                self._fixed.finditer(data, *text_bounds)
                for text_bounds in pairwise(offsets)
            )
            spans = [match.span() for matches in matches_per_text for match in matches]
            starts, ends = np.array(spans, np.int64).reshape(-1, 2).T
            is_boundary[arrays.concat_ranges(starts, ends - starts)] = False
            is_boundary[starts] = is_boundary[ends] = True
        return np.flatnonzero(is_boundary)

    def _one_per_unknown(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        unknown_indices = np.flatnonzero(ids == self._unknown)
        duplicate_indices = np.setdiff1d(
            unknown_indices[1:][np.diff(unknown_indices) == 1], offsets
        )
        return np.delete(ids, duplicate_indices), offsets - np.searchsorted(
            duplicate_indices, offsets
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids packed into a binary value."""
        is_long = pc.binary_length(words).to_numpy() > PART_SYMBOLS
        short_word_ids = self._merged(words.filter(~is_long), merge_words)
        long_word_ids = self._merged(words.filter(is_long), merge_long_words)
        original_order = (
            np.where(
                is_long, len(short_word_ids) + np.cumsum(is_long), np.cumsum(~is_long)
            )
            - 1
        )
        user_defined_ids = self._fixed_ids.take(pc.index_in(words, self._fixed_words))
        return pc.coalesce(
            user_defined_ids,
            pa.concat_arrays([short_word_ids, long_word_ids]).take(original_order),
        )

    def _merged(self, words: pa.Array, merge_fn: Callable) -> pa.Array:
        data, offsets = flat_bytes(words)
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<i4")
        char_starts = np.flatnonzero(data & 0xC0 != 0x80)
        char_ids = self._character_ids.take(code_points, mode="clip")
        symbols = np.where(char_ids >= 0, char_ids, self._size + code_points)
        merged_symbols = merge_fn(
            self._table, symbols, np.searchsorted(char_starts, offsets)
        )

        ids_by_byte = np.full(len(data), -1, np.int32)
        ids_by_byte[char_starts] = merged_symbols
        is_unknown = merged_symbols >= self._size
        char_widths = np.diff(char_starts, append=len(data))
        fallback_indices = arrays.concat_ranges(
            char_starts[is_unknown], char_widths[is_unknown]
        )
        ids_by_byte[fallback_indices] = self._byte_ids[data[fallback_indices]]
        return to_binary_array(
            ids_by_byte[ids_by_byte >= 0], counts_to_offsets(ids_by_byte >= 0)[offsets]
        )


class PieceDecoder:
    """Decodes arrays of token id lists to text."""

    def __init__(self, model: PieceModel):
        self._size = len(model.kinds)
        self._kinds = np.array(model.kinds, np.int8)
        space_prefix = b" " * (model.adds_space or model.squeezes_spaces)
        stripped_surfaces = [
            (
                surface.removeprefix(space_prefix)
                if piece_type in (NORMAL, USER_DEFINED)
                else surface
            )
            for surface, piece_type in zip(model.surfaces, model.kinds)
        ]
        self._surfaces = pa.array([*model.surfaces, *stripped_surfaces])
        # Mask of the ids that start a text's content. Later pieces keep their leading space.
        self._begins = np.array(
            [*map(bool, stripped_surfaces if model.squeezes_spaces else model.surfaces)]
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list to text, or to null if the list is null or contains an invalid id."""
        values, offsets = arrays.flatten_lists(id_lists)
        ids = values.fill_null(-1).to_numpy()
        is_invalid_id = (ids < 0) | (ids >= self._size)
        ids = np.where(is_invalid_id, 0, ids)
        piece_types = self._kinds[ids]

        content_indices = np.append(np.flatnonzero(self._begins[ids]), len(ids))
        prefix_ends = np.minimum(
            content_indices[np.searchsorted(content_indices, offsets[:-1])] + 1,
            offsets[1:],
        )
        ids[
            arrays.concat_ranges(offsets[:-1], prefix_ends - offsets[:-1])
        ] += self._size
        data, byte_offsets = flat_bytes(self._surfaces.take(ids))

        # Split at control tokens so that bytes on either side are not decoded as one character.
        segment_bounds = np.union1d(offsets, np.flatnonzero(piece_types == CONTROL))
        data, byte_offsets = flat_bytes(
            _decode_utf8(to_binary_array(data, byte_offsets[segment_bounds]))
        )
        texts = to_binary_array(
            data, byte_offsets[np.searchsorted(segment_bounds, offsets)]
        ).view(pa.string())
        all_ids_valid = (
            np.diff(np.searchsorted(np.flatnonzero(is_invalid_id), offsets)) == 0
        )
        return pc.if_else(pc.and_(id_lists.is_valid(), all_ids_valid), texts, None)


def _decode_utf8(values: pa.Array) -> pa.Array:
    try:
        return values.cast(pa.string())
    except pa.ArrowInvalid:
        texts = (value.decode(errors="surrogateescape") for value in values.to_pylist())
        return pa.array(
            [text.translate(_INVALID_BYTE_REPLACEMENTS) for text in texts], pa.string()
        )
