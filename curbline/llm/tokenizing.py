"""Tokenization of full texts inside Spark tasks, using a Hugging Face ``tokenizers`` file."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from curbline.llm.arrays import (
    Batches,
    to_binary_array,
    flat_bytes,
    counts_to_offsets,
    rebatch_by_bytes,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Bytes of text a task deduplicates into pieces at a time, and pieces encoded per tokenizer call.
_BATCH_BYTES = 6 * 2**20
_PIECES_PER_CALL = 10_000
# The cache of token ids per piece is cleared once it exceeds this size.
_MAX_CACHE_BYTES = 64 * 2**20
# The library is fastest on texts of about this many words, whose working set fits in the cache.
_WORDS_PER_TEXT = 100
# The ideographic space (U+3000) is the highest whitespace code point in Unicode.
_WHITE_SPACE = [chr(code).encode() for code in range(0x3001) if chr(code).isspace()]
_PUNCTUATION = b",.:;!?"

EncodedBatches = Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]


def get_tokenizer_path(name: str = DEFAULT_TOKENIZER) -> str:
    """Return the path of a tokenizer file under the directory set in ``$TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encode full texts to the same ids as the ``tokenizers`` library, adding no special tokens.

    Byte-level BPE never merges a word with the whitespace or punctuation after it. Texts are split
    at those boundaries and each distinct piece is encoded only once, which is several times faster.
    Other tokenizer types receive the texts unsplit. The file is read on construction and serialized
    with the encoder, so executors do not need a copy. If ``special_tokens`` is false, special token
    strings are encoded as ordinary text.
    """

    def __init__(self, path: str, special_tokens: bool = True):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        config.update(truncation=None, padding=None)
        if not special_tokens:
            config["added_tokens"] = [
                t for t in config["added_tokens"] if not t["special"]
            ]
        self._config = json.dumps(config)
        self._token_bytes = (
            _token_bytes(config) if _is_plain_byte_level(config) else None
        )
        self._loaded = None
        self._forget()

    def ids(self, batches: Batches) -> EncodedBatches:
        """Yield slices of ``batches`` with the flattened token ids and row offsets of ``text``."""
        buffer, buffer_bytes = [], 0
        for batch in rebatch_by_bytes(batches, "text"):
            if self._token_bytes is None:
                yield batch, *self._encode(batch["text"].to_pylist())
                continue
            buffer.append(batch)
            buffer_bytes += batch["text"].nbytes
            if buffer_bytes >= _BATCH_BYTES:
                yield from self._ids_by_pieces(buffer)
                buffer, buffer_bytes = [], 0
        if buffer:
            yield from self._ids_by_pieces(buffer)
        self._forget()
        self._loaded = None

    def spans(self, batches: Batches) -> EncodedBatches:
        """Like ``ids``, but yield token starts and ends in code points of the concatenated texts.

        If a character is split across several tokens, each of their spans includes it.
        """
        if self._token_bytes is None:
            for batch in rebatch_by_bytes(batches, "text"):
                yield batch, *self._spans_from_library(batch["text"])
            return
        for batch, ids, offsets in self.ids(batches):
            cumulative_chars = np.cumsum((flat_bytes(batch["text"])[0] & 0xC0) != 0x80)
            byte_offsets = counts_to_offsets(self._token_bytes[ids])
            yield batch, np.array(
                [
                    cumulative_chars[byte_offsets[:-1]] - 1,
                    cumulative_chars[byte_offsets[1:] - 1],
                ]
            ), offsets

    def _spans_from_library(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer().encode_batch(
            texts.to_pylist(), add_special_tokens=False
        )
        counts = np.array([len(encoding) for encoding in encodings])
        spans = np.array(
            [span for encoding in encodings for span in encoding.offsets], np.int64
        )
        text_starts = np.repeat(
            counts_to_offsets(pc.utf8_length(texts).to_numpy())[:-1], counts
        )
        return spans.reshape(-1, 2).T + text_starts, counts_to_offsets(counts)

    def _ids_by_pieces(self, batches: list[pa.RecordBatch]) -> EncodedBatches:
        pieces, batch_piece_offsets = [], []
        for batch in batches:
            data, offsets = flat_bytes(batch["text"])
            split_points = _find_split_points(data, offsets)
            pieces.append(to_binary_array(data, split_points))
            batch_piece_offsets.append(np.searchsorted(split_points, offsets))
        dict_encoded = pa.chunked_array(pieces).dictionary_encode()
        del pieces
        piece_ids = self._recall(
            dict_encoded.chunk(0).dictionary
            if len(dict_encoded)
            else pa.array([], pa.binary())
        )
        indices = pa.chunked_array(
            [chunk.indices for chunk in dict_encoded.chunks], pa.int32()
        )
        for batch, piece_offsets in zip(batches, batch_piece_offsets):
            ids, byte_offsets = flat_bytes(
                piece_ids.take(indices[: piece_offsets[-1]].combine_chunks())
            )
            yield batch, ids.view(np.int32), byte_offsets[piece_offsets] // 4
            indices = indices[piece_offsets[-1] :]

    def _recall(self, distinct_pieces: pa.Array) -> pa.Array:
        """Return the token ids of ``distinct_pieces``, encoding only the cache misses."""
        if self._pieces.nbytes + self._piece_ids.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        input_indices = (
            pc.index_in(self._pieces, distinct_pieces).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_pieces), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        misses = distinct_pieces.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._pieces) + np.arange(len(misses))
        chunk_starts = range(0, len(misses), _PIECES_PER_CALL)
        encoded = [
            self._encode_pieces(misses[start : start + _PIECES_PER_CALL])
            for start in chunk_starts
        ]
        self._pieces = pa.concat_arrays([self._pieces, misses])
        self._piece_ids = pa.concat_arrays([self._piece_ids, *encoded])
        return self._piece_ids.take(cache_indices)

    def _forget(self) -> None:
        self._pieces = self._piece_ids = pa.array([], pa.binary())

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Return each piece's ids as binary, concatenating space-prefixed words for speed."""
        data, offsets = flat_bytes(pieces)
        starts, ends = offsets[:-1], offsets[1:]
        is_word = (data[starts] == ord(" ")) & ~_ends_in_space(data, ends)
        words, word_offsets = flat_bytes(pieces.filter(is_word))
        joined = to_binary_array(
            words, np.append(word_offsets[:-1:_WORDS_PER_TEXT], len(words))
        )
        texts = pa.concat_arrays([joined, pieces.filter(~is_word)]).cast(pa.string())
        ids, id_offsets = self._encode(texts.to_pylist())
        byte_offsets = counts_to_offsets(
            self._token_bytes[ids[: id_offsets[len(joined)]]]
        )
        ends = np.concatenate(
            [np.searchsorted(byte_offsets, word_offsets), id_offsets[len(joined) + 1 :]]
        )
        encoded = to_binary_array(ids, ends)
        return encoded.take(np.argsort(np.argsort(~is_word, kind="stable")))

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer().encode_batch_fast(texts, add_special_tokens=False)
        ids = [encoding.ids for encoding in encodings]
        return np.fromiter(chain.from_iterable(ids), np.int32), counts_to_offsets(
            list(map(len, ids))
        )

    def _tokenizer(self) -> Tokenizer:
        if self._loaded is None:
            # Spark already runs one task on each core.
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            self._loaded = Tokenizer.from_str(self._config)
        return self._loaded


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and config["normalizer"] is None
        and config["model"].get("type") == "BPE"
        and not config["model"].get("dropout")
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or set(token["content"].encode()) & set(b" \n" + _PUNCTUATION)
            for token in config["added_tokens"]
        )
    )


def _token_bytes(config: dict) -> np.ndarray:
    """Return byte lengths by token id. Byte-level vocabularies use one character per byte."""
    lengths = {
        token_id: len(token) for token, token_id in config["model"]["vocab"].items()
    }
    lengths.update(
        {
            token["id"]: len(token["content"].encode())
            for token in config["added_tokens"]
        }
    )
    table = np.zeros(max(lengths) + 1, np.int32)
    table[list(lengths)] = list(lengths.values())
    return table


def _ends_in_space(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Check whether whitespace may precede each of ``ends``, based on the previous two bytes."""
    table = np.zeros((256, 256), bool)
    for space in _WHITE_SPACE:
        table[space[-2] if len(space) > 1 else slice(None), space[-1]] = True
    return table[data[np.maximum(ends - 2, 0)], data[ends - 1]]


def _find_split_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Find text boundaries, spaces or newlines after non-whitespace, and punctuation after a-z."""
    is_split = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero((data[1:] == ord(" ")) | (data[1:] == ord("\n"))) + 1
    is_split[spaces[~_ends_in_space(data, spaces)]] = True
    is_punctuation = np.logical_or.reduce([data[1:] == byte for byte in _PUNCTUATION])
    is_split[1:-1] |= is_punctuation & (data[:-1] >= ord("a")) & (data[:-1] <= ord("z"))
    is_split[offsets] = True
    return np.flatnonzero(is_split)
