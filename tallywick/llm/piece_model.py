"""Parse a SentencePiece model file."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from typing import NamedTuple

# Protobuf field numbers used in the model file.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
_UNIGRAM, _BPE = 1, 2

SPACE_SYMBOL = "▁"


class PieceType(IntEnum):
    """Piece types, numbered as in the model file."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    """A vocabulary entry. Its index in the vocabulary is its token id."""

    text: str
    score: float
    kind: PieceType


@dataclass(frozen=True)
class SentencePieceModel:
    """The vocabulary and settings that determine a model's token ids."""

    pieces: tuple[Piece, ...]
    is_bpe: bool
    dummy_prefix: bool
    squeeze_spaces: bool
    unknown_surface: str

    @classmethod
    def parse(cls, content: bytes) -> SentencePieceModel:
        """Parse a unigram or BPE model with byte fallback. Raise ValueError if it would tokenize incorrectly."""
        entries = [
            dict(_fields(value))
            for field_number, value in _fields(content)
            if field_number == _PIECES
        ]
        pieces = tuple(
            Piece(e[_TEXT].decode(), e.get(_SCORE, 0.0), PieceType(e.get(_KIND, 1)))
            for e in entries
        )
        sections = dict(_fields(content))
        trainer, normalizer = (
            dict(_fields(sections.get(field_number, b"")))
            for field_number in (_TRAINER, _NORMALIZER)
        )
        feature_checks = {
            "a type other than unigram or BPE": trainer.get(_MODEL_TYPE, _UNIGRAM)
            not in (_UNIGRAM, _BPE),
            "no byte fallback": not trainer.get(_BYTE_FALLBACK),
            "a character map": normalizer.get(_CHARACTER_MAP),
            "spaces kept or as suffixes": not normalizer.get(_ESCAPE_SPACES, 1)
            or trainer.get(_SPACE_AS_SUFFIX),
            "user-defined or unused pieces": any(
                p.kind in (PieceType.USER_DEFINED, PieceType.UNUSED) for p in pieces
            ),
        }
        if unsupported := [name for name, present in feature_checks.items() if present]:
            raise ValueError(
                f"cannot compile a SentencePiece model with {', '.join(unsupported)}"
            )
        return cls(
            pieces,
            is_bpe=trainer.get(_MODEL_TYPE) == _BPE,
            dummy_prefix=bool(normalizer.get(_DUMMY_PREFIX, 1)),
            squeeze_spaces=bool(normalizer.get(_SQUEEZE_SPACES, 1)),
            unknown_surface=trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()).decode(),
        )


def _fields(message: bytes) -> Iterator[tuple[int, int | float | bytes]]:
    """Yield ``(field number, value)`` from a protobuf message of varints, 32-bit floats and byte strings."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        if tag & 7 == 5:
            value = struct.unpack_from("<f", message, offset)[0]
            offset = offset + 4
        else:
            value, offset = _read_varint(message, offset)
            if tag & 7 == 2:
                value, offset = message[offset : offset + value], offset + value
        yield tag >> 3, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value = value | (message[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1
