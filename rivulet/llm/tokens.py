"""Byte-level BPE through a sentencepiece model made from the vocabulary.

A byte-level vocabulary ranks byte strings; merging always takes the pair whose
union has the lowest rank. That is a sentencepiece BPE model whose pieces are
the byte strings, written with one character per byte, and whose scores are the
negative ranks. The model is serialised here from the rank file, without
training, and encodes each pre-token of the split pattern on its own.
"""

from __future__ import annotations

import base64
import os
import struct

import numpy as np
import regex
import sentencepiece
from pyspark.sql import Column, SparkSession

from rivulet.llm.common import per_text

# The split pattern the public byte-level vocabularies were trained with.
SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Each byte becomes the character this far above it: clear of white space, of
# sentencepiece's own space mark and of characters a normaliser would touch.
BYTE_BASE = 0x4E00
# Encoded pre-tokens a task remembers, and the longest it remembers.
REMEMBERED = 200_000
REMEMBERED_CHARS = 40


def load_ranks(spark: SparkSession, path: str) -> list[bytes]:
    """The vocabulary at ``path`` (lines of base64 bytes and rank), listed by rank."""
    if "://" in path:
        lines = (row["value"].encode() for row in spark.read.text(path).collect())
    else:
        with open(path, "rb") as file:
            lines = file.read().splitlines()
    ranks = {int(rank): base64.b64decode(piece) for piece, rank in map(bytes.split, filter(None, lines))}
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError(f"{path}: ranks are not 0 to {len(ranks) - 1}")
    return [ranks[i] for i in range(len(ranks))]


def default_vocabulary() -> str:
    """The multilingual rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def _as_text(raw: bytes) -> str:
    return "".join(chr(BYTE_BASE + b) for b in raw)


def _varint(number: int) -> bytes:
    out = bytearray()
    while number > 0x7F:
        out.append(number & 0x7F | 0x80)
        number >>= 7
    return bytes([*out, number])


def _message(field: int, content: bytes) -> bytes:
    return _varint(field << 3 | 2) + _varint(len(content)) + content


def _number(field: int, value: int) -> bytes:
    return _varint(field << 3) + _varint(value)


def sentencepiece_model(pieces: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model over ``pieces``, whose ids are their ranks.

    One more piece follows the last rank, because the format asks for an
    unknown piece; no text produces it, since every single byte is a piece.
    """
    out = [
        _message(1, _message(1, _as_text(piece).encode()) + b"\x15" + struct.pack("<f", -rank))
        for rank, piece in enumerate(pieces)
    ]
    unknown = len(pieces)
    out.append(_message(1, _message(1, b"<unk>") + _number(3, 2)))
    bpe, off = 2, 0
    # Ids of the unknown, start, end and padding pieces; -1 (as 64 bits) means none.
    none = (1 << 64) - 1
    out.append(_message(2, _number(3, bpe) + _number(4, unknown + 1) + _number(40, unknown)
                        + _number(41, none) + _number(42, none) + _number(43, none)))
    out.append(_message(3, _message(1, b"identity") + _number(3, off) + _number(4, off)
                        + _number(5, off)))
    return b"".join(out)


class _Encoder(dict):
    """Ids of pre-tokens as little-endian 32-bit integers, computed when first asked for."""

    def __init__(self, pieces: list[bytes]):
        super().__init__()
        self._whole = {piece: rank for rank, piece in enumerate(pieces)}
        self._model = sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_model(pieces))
        self._split = regex.compile(SPLIT).findall
        self._letters = {b: chr(BYTE_BASE + b) for b in range(256)}

    def __missing__(self, token: str) -> bytes:
        raw = token.encode()
        rank = self._whole.get(raw)
        if rank is None:
            ids = self._model.encode(raw.decode("latin-1").translate(self._letters))
        else:
            ids = [rank]
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(token) <= REMEMBERED_CHARS:
            if len(self) >= REMEMBERED:
                self.clear()
            self[token] = packed
        return packed

    def encode(self, text: str | None) -> bytes:
        return b"".join(map(self.__getitem__, self._split(text or "")))


def encode(text: Column, pieces: list[bytes]) -> Column:
    """The token ids of ``text`` as little-endian unsigned 32-bit integers, 4 bytes each.

    No special tokens are added or recognised. Null and empty texts give no ids.
    """
    return per_text(lambda: _Encoder(pieces).encode, "binary")(text)


def decode(ids: Column, pieces: list[bytes]) -> Column:
    """The bytes that ``ids``, as :func:`encode` gives them, stand for. Null gives none."""

    def prepare():
        def decoded(packed: bytes | None) -> bytes:
            return b"".join(map(pieces.__getitem__, np.frombuffer(packed or b"", "<u4").tolist()))

        return decoded

    return per_text(prepare, "binary")(ids)
