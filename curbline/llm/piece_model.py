"""Parse the vocabulary and settings from a SentencePiece model file."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

DEFAULT_MODEL = "piece_bpe_32k.model"

# The character SentencePiece uses to represent a space.
SPACE_MARK = "\u2581"

# Piece types and field numbers from the model's protobuf schema.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, _UNUSED, BYTE = range(1, 7)
_PIECES = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_TEXT, _SCORE, _TYPE = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_ADDS_SPACE = 3
_SQUEEZES_SPACES = 4
_MARKS_SPACES = 5
_BPE_MODEL_TYPE = 2


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary with the surface bytes, score and piece type of each token id.

    If ``squeezes_spaces`` is set, leading and trailing spaces are stripped and consecutive spaces
    are collapsed into one.
    """

    surfaces: list[bytes]
    scores: list[float]
    kinds: list[int]
    adds_space: bool
    squeezes_spaces: bool

    @classmethod
    def read(cls, path: str) -> PieceModel:
        """Read a BPE model, raising ``ValueError`` if it uses unsupported features."""
        model_fields = list(_fields(Path(path).read_bytes()))
        pieces = [
            dict(_fields(value))
            for field_number, value in model_fields
            if field_number == _PIECES
        ]
        trainer, normalizer, denormalizer = (
            dict(
                _fields(
                    b"".join(
                        value
                        for field_number, value in model_fields
                        if field_number == spec_field
                    )
                )
            )
            for spec_field in (_TRAINER, _NORMALIZER, _DENORMALIZER)
        )
        piece_types = [piece.get(_TYPE, NORMAL) for piece in pieces]
        unsupported_checks = {
            "is not a BPE model": trainer.get(_MODEL_TYPE) != _BPE_MODEL_TYPE,
            "has unused pieces": _UNUSED in piece_types,
            "maps characters": normalizer.get(_CHARACTER_MAP)
            or denormalizer.get(_CHARACTER_MAP),
            "puts spaces after words": trainer.get(_SPACE_AS_SUFFIX),
            "has unmarked spaces": not normalizer.get(_MARKS_SPACES, True)
            or any(b" " in piece[_TEXT] for piece in pieces),
        }
        if reasons := [
            reason for reason, applies in unsupported_checks.items() if applies
        ]:
            raise ValueError(f"{path} is not supported: it {' and '.join(reasons)}")
        unknown_surface = trainer.get(_UNKNOWN_SURFACE, " \u2047 ".encode())
        return cls(
            surfaces=[
                _piece_to_bytes(piece[_TEXT], piece_type, unknown_surface)
                for piece, piece_type in zip(pieces, piece_types)
            ],
            scores=[
                struct.unpack("<f", piece.get(_SCORE, bytes(4)))[0] for piece in pieces
            ],
            kinds=piece_types,
            adds_space=bool(normalizer.get(_ADDS_SPACE, True)),
            squeezes_spaces=bool(normalizer.get(_SQUEEZES_SPACES, True)),
        )

    def ids_of(self, piece_type: int) -> dict[bytes, int]:
        """Map surface bytes to token id for all pieces of the given type."""
        return {
            self.surfaces[token_id]: token_id
            for token_id, token_type in enumerate(self.kinds)
            if token_type == piece_type
        }


def _piece_to_bytes(text: bytes, piece_type: int, unknown_surface: bytes) -> bytes:
    if piece_type in (NORMAL, USER_DEFINED):
        return text.replace(SPACE_MARK.encode(), b" ")
    if piece_type == BYTE:
        return bytes([int(text.strip(b"<>"), 16)])
    return unknown_surface if piece_type == UNKNOWN else b""


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value of each field in a protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else (8 if wire_type == 1 else 4, offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield field_number, value


def _read_varint(message: bytes, start: int) -> tuple[int, int]:
    value = 0
    for index, byte in enumerate(message[start : start + 10]):
        value |= (byte & 0x7F) << 7 * index
        if byte < 0x80:
            return value, start + index + 1
    raise ValueError("the file is not a SentencePiece model")
