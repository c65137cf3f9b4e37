"""Load SentencePiece byte-pair encoding (BPE) model files."""

import struct
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

from tallylake.errors import DataError

# Field numbers and enum values from the published SentencePiece protobuf schema.
_PIECE, _TRAINER, _NORMALISER, _DENORMALISER = 1, 2, 3, 5
_PIECE_TEXT, _PIECE_SCORE, _PIECE_KIND = 1, 2, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX, _BYTE_FALLBACK, _UNKNOWN_SURFACE = 3, 24, 35, 44
_CHARACTER_MAP, _DUMMY_PREFIX, _COLLAPSE_SPACES, _ESCAPE_SPACES = 2, 3, 4, 5
_BPE_MODEL_TYPE = 2
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6

_DEFAULT_UNKNOWN_SURFACE = " \N{DOUBLE QUESTION MARK} ".encode()
SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"


class PieceModel(NamedTuple):
    """A BPE vocabulary indexed by token id. Merges that yield higher-scoring pieces apply first."""

    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    dummy_prefix: bool
    unknown_surface: str


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a serialised protobuf message."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while True:
            byte, offset = message[offset], offset + 1
            value, shift = value | (byte & 127) << shift, shift + 7
            if byte < 128:
                return value

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            yield field_number, message[offset : offset + size]
            offset += size


def load_piece_model(path: str | Path) -> PieceModel:
    """Load a SentencePiece model. The file only needs to exist on the driver.

    Only BPE models with identity normalisation and byte fallback are supported. Other models are
    rejected because they would produce incorrect encodings.
    """
    fields = list(_fields(Path(path).read_bytes()))
    entries = [
        dict(_fields(value)) for field_number, value in fields if field_number == _PIECE
    ]
    trainer, normaliser, denormaliser = (
        dict(_fields(dict(fields).get(spec_field, b"")))
        for spec_field in (_TRAINER, _NORMALISER, _DENORMALISER)
    )
    pieces = [entry[_PIECE_TEXT].decode() for entry in entries]
    kinds = [entry.get(_PIECE_KIND, NORMAL) for entry in entries]
    normal_pieces = {
        piece for piece, kind in zip(pieces, kinds, strict=True) if kind == NORMAL
    }
    unsupported = {
        "is not of the merge type": trainer.get(_MODEL_TYPE) != _BPE_MODEL_TYPE,
        "has no byte fallback": not trainer.get(_BYTE_FALLBACK),
        "marks the ends of words": trainer.get(_SPACE_AS_SUFFIX),
        "maps characters": normaliser.get(_CHARACTER_MAP)
        or denormaliser.get(_CHARACTER_MAP),
        "collapses spaces": normaliser.get(_COLLAPSE_SPACES, True),
        "does not escape spaces": not normaliser.get(_ESCAPE_SPACES, True),
        "has user-defined or unused pieces": not set(kinds)
        <= {NORMAL, UNKNOWN, CONTROL, BYTE},
        "lacks characters of its own pieces": not set("".join(normal_pieces))
        <= normal_pieces,
    }
    if errors := [reason for reason, failed in unsupported.items() if failed]:
        raise DataError(f"cannot use {path}: it {', '.join(errors)}")
    return PieceModel(
        pieces=pieces,
        scores=[
            struct.unpack("<f", entry.get(_PIECE_SCORE, bytes(4)))[0]
            for entry in entries
        ],
        kinds=kinds,
        dummy_prefix=bool(normaliser.get(_DUMMY_PREFIX, True)),
        unknown_surface=trainer.get(
            _UNKNOWN_SURFACE, _DEFAULT_UNKNOWN_SURFACE
        ).decode(),
    )
