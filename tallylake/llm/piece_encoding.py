"""Encode and decode full texts using SentencePiece-compatible token ids.

The vocabulary is broadcast and each task encodes its own partition, so no shuffle is required.
Every transform preserves all rows, including duplicates, and all other columns. Output columns
overwrite existing columns with the same name.
"""

import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, arrow_udf, coalesce

from tallylake.llm.batches import Fields, to_list_array, apply_text_udf, slice_by_size
from tallylake.llm.expressions import with_struct_fields
from tallylake.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    SPACE_MARKER,
    UNKNOWN,
    PieceModel,
)
from tallylake.llm.prefix_table import NO_TOKEN, PrefixTable
from tallylake.llm.words import lengths_to_offsets, ranges

_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


def _parse_byte_piece(piece: str) -> int:
    """Return the byte value of a piece such as `<0x0A>`."""
    return int(piece[1:-1], 16)


def _decode_utf8(encoded: bytes) -> str:
    """Decode UTF-8, emitting one replacement character per invalid byte."""
    try:
        return encoded.decode()
    except UnicodeDecodeError:
        escaped = encoded.decode(errors="surrogateescape")
        return _ESCAPED_BYTE.sub("\N{REPLACEMENT CHARACTER}", escaped)


class Encoder:
    """Encodes UTF-8 texts as an Arrow list array of token ids."""

    def __init__(self, model: PieceModel):
        self._table = PrefixTable(model)
        self._prefix = " " if model.dummy_prefix else ""
        self._byte_ids = np.zeros(256, np.int64)
        for token_id in np.flatnonzero(np.array(model.kinds) == BYTE):
            self._byte_ids[_parse_byte_piece(model.pieces[token_id])] = token_id

    def __call__(self, texts: list[bytes]) -> pa.Array:
        prefixed = [self._prefix + text.decode() if text else "" for text in texts]
        text_offsets = lengths_to_offsets([len(text) for text in prefixed])
        code_points = np.frombuffer(
            "".join(prefixed).encode("utf-32-le"), "<u4"
        ).astype(np.int64)
        code_points[code_points == ord(" ")] = ord(SPACE_MARKER)
        tokens, token_ends = self._table.encode(code_points, text_offsets)
        oov_indices = np.flatnonzero(tokens == NO_TOKEN)
        oov_chars = code_points[token_ends[oov_indices]]
        id_counts = np.ones(len(tokens), np.int64)
        id_counts[oov_indices] += np.searchsorted(
            [0x80, 0x800, 0x10000], oov_chars, side="right"
        )
        id_offsets = lengths_to_offsets(id_counts)
        ids = np.repeat(tokens.astype(np.int32), id_counts)
        oov_bytes = oov_chars.astype("<u4").tobytes().decode("utf-32-le").encode()
        fallback_ids = self._byte_ids[np.frombuffer(oov_bytes, np.uint8)]
        ids[ranges(id_offsets[oov_indices], id_counts[oov_indices])] = fallback_ids
        return to_list_array(id_offsets[np.searchsorted(token_ends, text_offsets)], ids)


class Decoder:
    """Decodes an Arrow list array of token ids into texts."""

    def __init__(self, model: PieceModel):
        def piece_to_bytes(piece: str, kind: int) -> bytes:
            if kind == BYTE:
                return bytes([_parse_byte_piece(piece)])
            special_surfaces = {CONTROL: "", UNKNOWN: model.unknown_surface}
            return special_surfaces.get(kind, piece.replace(SPACE_MARKER, " ")).encode()

        entries = list(zip(model.pieces, model.kinds, strict=True))
        self._surfaces = pa.array(
            [piece_to_bytes(*entry) for entry in entries], pa.binary()
        )
        self._sizes = pc.binary_length(self._surfaces).to_numpy()
        self._is_control = np.array(model.kinds) == CONTROL
        self._has_dummy = [
            model.dummy_prefix and kind == NORMAL and piece[0] == SPACE_MARKER
            for piece, kind in entries
        ]

    def _text(self, encoded: bytes, ids: np.ndarray) -> str:
        """Decode one row. Control tokens emit no text, but a character can never span one."""
        is_control, splits = self._is_control[ids], []
        if is_control.any():
            splits, ids = (
                np.cumsum(self._sizes[ids])[is_control].tolist(),
                ids[~is_control],
            )
        text = "".join(
            _decode_utf8(encoded[a:b]) for a, b in pairwise([0, *splits, len(encoded)])
        )
        return text[1:] if len(ids) and self._has_dummy[ids[0]] else text

    def __call__(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten()
        offsets = lengths_to_offsets(id_lists.value_lengths())
        row_bytes = pc.binary_join(
            to_list_array(offsets, self._surfaces.take(ids)), b""
        ).to_pylist()
        row_tokens = np.split(ids.to_numpy(), offsets[1:-1])
        return pa.array(map(self._text, row_bytes, row_tokens), pa.string())


def encode_pieces(
    docs: DataFrame, model: PieceModel, decode_again: bool = False
) -> DataFrame:
    """Add an `ids` column with the token ids of the full `text`, without BOS/EOS or sampling.

    Null and empty texts produce no ids. Out-of-vocabulary characters fall back to UTF-8 bytes.
    If `decode_again` is set, the ids are also decoded into a `decoded` column in the same pass.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def init_task():
        local_model = PieceModel(*broadcast_model.value)
        encode = Encoder(local_model)
        decode = Decoder(local_model)

        def encode_batch(texts: list[bytes]) -> Fields:
            ids = encode(texts)
            return (
                {"ids": ids, "decoded": decode(ids)} if decode_again else {"ids": ids}
            )

        return encode_batch

    schema = "ids array<int>, decoded string" if decode_again else "ids array<int>"
    return with_struct_fields(docs, apply_text_udf("text", schema, init_task))


def decode_pieces(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row's `ids` into a `decoded` text column.

    A null array is treated as empty, and null and control ids produce no text. Each invalid UTF-8
    byte becomes U+FFFD. An id outside the vocabulary fails the job.
    """
    broadcast_model = encoded.sparkSession.sparkContext.broadcast(tuple(model))

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decode = Decoder(PieceModel(*broadcast_model.value))
        for batch in batches:
            yield from map(decode, slice_by_size(batch, batch.value_lengths()))

    ids = coalesce(array_compact("ids"), array()).cast("array<int>")
    return encoded.withColumn("decoded", arrow_udf(decode_batches, "string")(ids))
