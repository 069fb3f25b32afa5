"""Byte-level BPE run by sentencepiece, on a model that is written directly from a file of token ranks.

Byte-level BPE merges the adjacent pair that makes the token of lowest rank, leftmost first.
Sentencepiece merges the pair that makes the piece of highest score, leftmost first. So with one
character for each byte, minus the rank as the score and no normalisation, the two agree.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tastegrid.llm.texts import map_texts

SLICE_BYTES = 3 << 20

# Cuts a text into the pre-tokens that are encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Printable ASCII stands for itself. Any other byte, which sentencepiece might take for space, gets a Latin letter.
BYTE_TO_CHAR = {
    byte: byte if 0x20 < byte < 0x7F else 0x100 + byte for byte in range(256)
}
CHAR_TO_BYTE = {character: byte for byte, character in BYTE_TO_CHAR.items()}
UNKNOWN_PIECE = "\N{DOUBLE QUESTION MARK}"

# Field numbers and enum values of sentencepiece's model format, by message.
MODEL_PIECE = 1
MODEL_TRAINER = 2
MODEL_NORMALIZER = 3
PIECE_TEXT = 1
PIECE_SCORE = 2
PIECE_TYPE = 3
TYPE_UNKNOWN = 2
TRAINER_MODEL_TYPE, MODEL_TYPE_BPE = 3, 2
NORMALIZER_NAME = 1
ADD_DUMMY_PREFIX = 3
REMOVE_EXTRA_WHITESPACES = 4
ESCAPE_WHITESPACES = 5


class ByteBpe:
    """Encodes and decodes columns by the ``ranks`` of a vocabulary, which are also its ids."""

    def __init__(
        self, ranks: Mapping[bytes, int], split_pattern: str = SPLIT_PATTERN
    ) -> None:
        ranks = {token: rank for token, rank in ranks.items() if token}
        if sum(len(token) == 1 for token in ranks) < len(BYTE_TO_CHAR):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._split = regex.compile(split_pattern)
        self._processor = SentencePieceProcessor(model_proto=serialise_model(ranks))
        self._ids = pa.array(ranks.values(), pa.int32())
        pieces = self._processor.id_to_piece(list(range(len(ranks))))
        self._tokens = pa.array(
            [piece.translate(CHAR_TO_BYTE).encode("latin-1") for piece in pieces]
        )

    @staticmethod
    def from_rank_file(path: str | Path, split_pattern: str = SPLIT_PATTERN) -> ByteBpe:
        """Read lines of a Base64 token and its rank. The model travels with the job, so executors need no file."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return ByteBpe(
            {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)},
            split_pattern,
        )

    def encode(self, text: Column | str) -> Column:
        """The ids of a whole text. Null is empty, no token is special, and invalid UTF-8 is read as U+FFFD."""
        return map_texts(
            self._encode_texts, "array<int>", text, slice_bytes=SLICE_BYTES, once=True
        )

    def decode(self, ids: Column | str) -> Column:
        """The bytes that ids stand for; null if the array is null or holds a null or an unknown id."""
        return F.arrow_udf(self._decode_lists, "binary")(ids)

    def round_trip(self, text: Column | str) -> Column:
        """A struct of the ``ids`` of a text and the bytes ``decoded`` from them, from one Python worker, not two."""

        def there_and_back(texts: list[bytes]) -> pa.Array:
            ids = self._encode_texts(texts)
            return pa.StructArray.from_arrays(
                [ids, self._decode_lists(ids)], ["ids", "decoded"]
            )

        return map_texts(
            there_and_back,
            "struct<ids: array<int>, decoded: binary>",
            text,
            slice_bytes=SLICE_BYTES,
        )

    def _decode_lists(self, lists: pa.Array) -> pa.Array:
        pieces = self._tokens.take(pc.index_in(lists.values, self._ids))
        joined = pc.binary_join(pa.ListArray.from_arrays(lists.offsets, pieces), b"")
        return pc.if_else(lists.is_valid(), joined, None)

    def _encode_texts(self, texts: list[bytes]) -> pa.Array:
        """Each distinct pre-token is encoded once. One that is a token itself is never split."""
        split = [
            pa.array(self._split.findall(text.decode(errors="replace")), pa.binary())
            for text in texts
        ]
        pre_tokens = pa.concat_arrays(split).dictionary_encode()
        distinct = pre_tokens.dictionary
        merged = self._processor.encode(
            list(map(_token_to_piece, distinct.to_numpy(zero_copy_only=False))),
            num_threads=1,
        )
        whole = pc.index_in(distinct, self._tokens).fill_null(-1).to_numpy().tolist()
        pieces = [
            parts if token < 0 else [token] for parts, token in zip(merged, whole)
        ]
        in_order = pa.array(pieces, pa.list_(pa.int32())).take(pre_tokens.indices)
        text_offsets = in_order.offsets.take(np.cumsum([0, *map(len, split)]))
        return pa.ListArray.from_arrays(text_offsets, self._ids.take(in_order.values))


def serialise_model(ranks: Mapping[bytes, int]) -> bytes:
    """A sentencepiece BPE model with one piece for each token, in their order, and the obligatory unknown piece."""
    pieces = [
        {PIECE_TEXT: _token_to_piece(token), PIECE_SCORE: -float(rank)}
        for token, rank in ranks.items()
    ]
    pieces.append({PIECE_TEXT: UNKNOWN_PIECE, PIECE_TYPE: TYPE_UNKNOWN})
    identity = {
        NORMALIZER_NAME: "identity",
        ADD_DUMMY_PREFIX: 0,
        REMOVE_EXTRA_WHITESPACES: 0,
        ESCAPE_WHITESPACES: 0,
    }
    settings = _encode_protobuf_field(
        MODEL_TRAINER, {TRAINER_MODEL_TYPE: MODEL_TYPE_BPE}
    ) + _encode_protobuf_field(MODEL_NORMALIZER, identity)
    return (
        b"".join(_encode_protobuf_field(MODEL_PIECE, piece) for piece in pieces)
        + settings
    )


def _token_to_piece(token: bytes) -> str:
    return token.decode("latin-1").translate(BYTE_TO_CHAR)


def _encode_protobuf_field(number: int, value: int | float | str | dict) -> bytes:
    """One field in the wire format of protocol buffers. A dict is a nested message."""
    if isinstance(value, int):
        return _encode_varint(number << 3) + _encode_varint(value)
    if isinstance(value, float):
        return _encode_varint(number << 3 | 5) + struct.pack("<f", value)
    content = (
        value.encode()
        if isinstance(value, str)
        else b"".join(map(_encode_protobuf_field, value, value.values()))
    )
    return _encode_varint(number << 3 | 2) + _encode_varint(len(content)) + content


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )
