"""Byte-level byte-pair encoding and decoding of whole texts."""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

#: Splits a text into the pieces that are encoded separately. \s is written out: the library's own has four control characters more.
_SPACE = r"\t-\r\x20\x85\xa0  -     　"
SPLIT = rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_SPACE}\p{{L}}\p{{N}}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
#: Encoded pieces that a Python worker keeps.
CACHED = 400_000
_NONE = 1 << 62


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks of a vocabulary file: a token in base64 and its rank in each line."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in Path(path).read_bytes().splitlines() if line)}


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of a piece: again and again its leftmost pair of lowest rank becomes one token.

    A segment tree over the byte positions holds the lowest rank of a pair that begins there, so
    a merge costs updates on the paths of the two pairs that it changes.
    """
    if piece in ranks:
        return [ranks[piece]]
    n = len(piece)
    leaves = 1 << (n - 1).bit_length()
    tree = [_NONE] * (2 * leaves)
    for i in range(n - 1):
        tree[leaves + i] = ranks.get(piece[i : i + 2], _NONE)
    for i in range(leaves - 1, 0, -1):
        left, right = tree[2 * i], tree[2 * i + 1]
        tree[i] = left if left <= right else right
    ends = list(range(1, n + 1))  # of the token that begins at each position
    begins = list(range(-1, n))  # of the token before the one that begins at each position

    def put(at: int, rank: int) -> None:
        at += leaves
        tree[at] = rank
        while at > 1:
            at >>= 1
            left, right = tree[2 * at], tree[2 * at + 1]
            low = left if left <= right else right
            if tree[at] == low:
                break
            tree[at] = low

    while (low := tree[1]) < _NONE:
        at = 1
        while at < leaves:
            at = 2 * at if tree[2 * at] == low else 2 * at + 1
        at -= leaves
        gone = ends[at]
        end = ends[at] = ends[gone]
        put(gone, _NONE)
        if end < n:
            begins[end] = at
            put(at, ranks.get(piece[at : ends[end]], _NONE))
        else:
            put(at, _NONE)
        if at:
            put(begins[at], ranks.get(piece[begins[at] : end], _NONE))
    ids, at = [], 0
    while at < n:
        ids.append(ranks[piece[at : ends[at]]])
        at = ends[at]
    return ids


class Codec:
    """Encodes texts to packed little-endian 32-bit ids, and back to bytes."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.split = regex.compile(SPLIT).findall
        self.cache: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        pieces = self.split(text)
        cache = self.cache
        try:
            return b"".join([cache[piece] for piece in pieces])
        except KeyError:
            packed = []
            for piece in pieces:
                ids = cache.get(piece)
                if ids is None:
                    ids = np.array(merge_piece(piece.encode(), self.ranks), "<u4").tobytes()
                    if len(piece) <= 64:
                        if len(cache) >= CACHED:
                            cache.clear()
                        cache[piece] = ids
                packed.append(ids)
            return b"".join(packed)

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=1)
def _codec(vocabulary: bytes) -> Codec:
    tokens = vocabulary.split(b"\n")
    return Codec({base64.b64decode(token): int(rank) for token, rank in (line.split() for line in tokens if line)})


def encode_documents(documents: DataFrame, vocabulary: str) -> DataFrame:
    """doc_id and ids (binary, little-endian 32-bit) of each text; a null text counts as empty.

    `vocabulary` is a rank file that the driver reads; it goes to the workers with the job.
    """
    lines = Path(vocabulary).read_bytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(lines)
        for batch in batches:
            for part in _parts(batch):
                ids = [codec.encode(text or "") for text in part["text"].to_pylist()]
                yield pa.record_batch({"doc_id": part["doc_id"], "ids": pa.array(ids, pa.binary())})

    return documents.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids binary")


def digest_round_trip(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Number and SHA-256 of each text's ids, and SHA-256 of what the ids decode to."""
    lines = Path(vocabulary).read_bytes()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(lines)
        for batch in batches:
            for part in _parts(batch):
                ids = part["ids"].to_pylist()
                yield pa.record_batch({
                    "doc_id": part["doc_id"],
                    "n_tokens": pa.array([len(x) // 4 for x in ids], pa.int64()),
                    "ids_sha256": pa.array([hashlib.sha256(x).hexdigest() for x in ids], pa.string()),
                    "decoded_sha256": pa.array([hashlib.sha256(codec.decode(x)).hexdigest() for x in ids], pa.string()),
                })

    return encode_documents(documents, vocabulary).mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def _parts(batch: pa.RecordBatch, rows: int = 500) -> Iterator[pa.RecordBatch]:
    for first in range(0, batch.num_rows, rows):
        yield batch.slice(first, rows)
