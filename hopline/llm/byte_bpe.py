"""Byte-level BPE encoding and decoding on a sentencepiece BPE model.

The model is not trained: it is written straight from a public rank file.
Each vocabulary entry becomes a piece whose bytes are shown as printable
letters and whose score is its negative rank, and normalisation is the
identity.  Sentencepiece then merges the adjacent pair with the best score
first, which is the merge order of the ranks.  Texts are cut into pre-tokens
by the vocabulary's split pattern and each pre-token is encoded on its own;
decoding looks up each id's bytes and joins them.

A null text counts as empty and gives an empty array; null ids decode to
empty bytes.  Every text is encoded whole, however long it is.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: The split pattern published with the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Encoded pre-tokens that one Python worker remembers before it starts afresh.
REMEMBERED = 250_000

#: Texts that are encoded before their ids leave Python.
SLICE = 200

#: What ``with_tokens`` adds.
ADDED = {"token_ids": T.ArrayType(T.IntegerType()), "n_tokens": T.LongType(), "intact": T.BooleanType()}


def read_ranks(path: str) -> list[bytes]:
    """The byte strings of a rank file in id order."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError(f"{path} doesn't number its tokens from 0 without gaps")
    return [ranks[i] for i in range(len(ranks))]


def byte_letters() -> list[str]:
    """A printable letter for each byte: printable Latin-1 bytes stand for
    themselves, the others take the code points from 256 on."""
    letters, spare = [], 256
    for byte in range(256):
        if 33 <= byte <= 126 or 161 <= byte <= 172 or 174 <= byte <= 255:
            letters.append(chr(byte))
        else:
            letters.append(chr(spare))
            spare += 1
    return letters


def _varint(value: int) -> bytes:
    out = bytearray()
    while value > 127:
        out.append(value & 127 | 128)
        value >>= 7
    out.append(value)
    return bytes(out)


def _number(field: int, value: int) -> bytes:
    return _varint(field << 3) + _varint(value)


def _block(field: int, value: bytes) -> bytes:
    return _varint(field << 3 | 2) + _varint(len(value)) + value


def sentencepiece_model(ranks: list[bytes]) -> bytes:
    """A sentencepiece BPE model file in which piece i is the token of rank i.

    The unknown piece that the format requires comes after the last rank; as
    every byte is a token, it never occurs in an encoding."""
    letters = byte_letters()
    normal, unknown, bpe = 1, 2, 2
    pieces = []
    for rank, token in enumerate(ranks):
        name = "".join(letters[byte] for byte in token).encode()
        score = _varint(2 << 3 | 5) + struct.pack("<f", -float(rank))
        pieces.append(_block(1, _block(1, name) + score + _number(3, normal)))
    pieces.append(_block(1, _block(1, b"<unk>") + _number(3, unknown)))
    trainer = _number(3, bpe) + _number(4, len(pieces)) + _number(40, len(ranks))
    identity = _block(1, b"identity") + _number(3, 0) + _number(4, 0) + _number(5, 0)
    return b"".join(pieces) + _block(2, trainer) + _block(3, identity)


class ByteBPE:
    """Encoder and decoder of one vocabulary inside a Python worker."""

    def __init__(self, model: bytes, split_pattern: str = SPLIT_PATTERN):
        import regex
        import sentencepiece

        self._split = regex.compile(split_pattern).findall
        self._processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._letters = dict(enumerate(byte_letters()))
        codes = {ord(letter): byte for byte, letter in self._letters.items()}
        size = self._processor.get_piece_size() - 1
        self._tokens = [self._processor.id_to_piece(i).translate(codes).encode("latin-1") for i in range(size)]
        self._known: dict[str, bytes] = {}

    def encode(self, text: str | None) -> np.ndarray:
        parts = self._split(text or "")
        known = self._known
        if len(known) > REMEMBERED:
            known.clear()
        new = [part for part in set(parts) if part not in known]
        if new:
            shown = [part.encode().decode("latin-1").translate(self._letters) for part in new]
            ids = self._processor.encode(shown, num_threads=1)
            known.update((part, struct.pack(f"<{len(own)}I", *own)) for part, own in zip(new, ids))
        return np.frombuffer(b"".join(map(known.__getitem__, parts)), "<u4")

    def decode(self, ids: np.ndarray | None) -> bytes:
        return b"" if ids is None else b"".join(map(self._tokens.__getitem__, ids.tolist()))


@lru_cache(maxsize=2)
def coder(model: bytes, split_pattern: str = SPLIT_PATTERN) -> ByteBPE:
    """The coder of a vocabulary, made once per Python worker."""
    return ByteBPE(model, split_pattern)


def encode(text: Column, model: bytes, split_pattern: str = SPLIT_PATTERN) -> Column:
    """Token ids of ``text`` as an array of integers, without special tokens.

    ``model`` is the result of ``sentencepiece_model``; its size is that of
    the vocabulary."""

    @F.pandas_udf("array<int>")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe = coder(model, split_pattern)
        for texts in batches:
            yield pd.Series([bpe.encode(text).astype("int32") for text in texts], dtype=object)

    return encoded(text)


def decode(ids: Column, model: bytes) -> Column:
    """The bytes that ``ids`` stand for."""

    @F.pandas_udf("binary")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe = coder(model)
        for rows in batches:
            yield pd.Series([bpe.decode(row) for row in rows], dtype=object)

    return decoded(ids)


def with_tokens(docs: DataFrame, text: str, model: bytes, split_pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``docs`` with ``token_ids``, their number ``n_tokens``, and ``intact``,
    whether they decode to the text.  Columns that had these names are replaced.

    Rows go through Python a few at a time, so that long texts don't add up."""

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = coder(model, split_pattern)
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE):
                rows = batch.slice(start, SLICE)
                texts = [value or "" for value in rows.column(text).to_pylist()]
                ids = [bpe.encode(value) for value in texts]
                n = np.array([len(own) for own in ids])
                lists = pa.ListArray.from_arrays(np.concatenate([[0], n.cumsum()]).astype("int32"), np.concatenate(ids).astype("int32"))
                intact = [bpe.decode(own) == value.encode() for own, value in zip(ids, texts)]
                columns = [rows.column(name) for name in kept]
                yield pa.RecordBatch.from_arrays([*columns, lists, pa.array(n, pa.int64()), pa.array(intact)], names=[*kept, *ADDED])

    kept = [name for name in docs.columns if name not in ADDED]
    schema = T.StructType([*[docs.schema[name] for name in kept], *[T.StructField(name, kind) for name, kind in ADDED.items()]])
    return docs.mapInArrow(encoded, schema)
