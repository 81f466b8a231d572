"""Pack documents into training sequences of fixed length, keeping copies and sources apart."""

from __future__ import annotations

from bisect import bisect_left, insort

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes that a sequence holds, and those between two documents.
CAPACITY = 8192
SEPARATOR = 1
#: Documents that are packed together, on average.
BLOCK_ROWS = 8000


def best_fit(sizes: list[int], conflicts: list[int], capacity: int) -> list[int]:
    """Bin of each item; items come largest first, each to the fullest bin that can take it.

    `conflicts` has a bitmap for each item; items that share a bit never share a bin. Bins are
    kept in order of the room left, with the union of their items' bitmaps: the search goes from
    the tightest bin that has the room on to the next ones, until one has none of the item's bits.
    """
    bins: list[int] = [0] * len(sizes)
    room: list[tuple[int, int]] = []
    held: list[int] = []
    for item in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        size, bits = sizes[item], conflicts[item]
        at = bisect_left(room, (size, -1))
        while at < len(room) and held[room[at][1]] & bits:
            at += 1
        if at < len(room):
            left, chosen = room.pop(at)
        else:
            left, chosen = capacity, len(held)
            held.append(0)
        held[chosen] |= bits
        bins[item] = chosen
        if left > size:
            insort(room, (left - size, chosen))
    return bins


def pack(rows: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Place of each piece: doc_id, piece, size, block, bin and start within the bin.

    `rows` has doc_id, size, source and cluster. No bin has two pieces of one source or of one
    cluster of copies; null is a source like any other. An item larger than a bin is cut: whole
    bins of its own first, then the rest, which is packed. Blocks of about BLOCK_ROWS documents,
    dealt by a hash of doc_id, are packed on their own; bins are numbered within their block.
    """
    blocks = max(1, -(-rows.count() // BLOCK_ROWS))

    def pack_block(table: pa.Table) -> pa.Table:
        ids, sizes, sources, clusters = (table[c].to_pylist() for c in ("doc_id", "size", "source", "cluster"))
        block = table["block"][0].as_py()
        copies: dict[int, int] = {}
        for c in clusters:
            copies[c] = copies.get(c, 0) + 1
        bit = {key: 1 << k for k, key in enumerate([("source", s) for s in sorted(set(sources), key=str)] + [("cluster", c) for c, n in copies.items() if n > 1])}
        bits = [bit["source", s] | bit.get(("cluster", c), 0) for s, c in zip(sources, clusters, strict=True)]
        bins = best_fit([size % capacity for size in sizes], bits, capacity)
        ends = [0] * (max(bins, default=-1) + 1)
        out = []
        for doc, size, chosen in zip(ids, sizes, bins, strict=True):
            whole = size // capacity
            for piece in range(whole):
                out.append((doc, piece, capacity, block, len(ends), 0))
                ends.append(capacity)
            if size % capacity:
                out.append((doc, whole, size % capacity, block, chosen, ends[chosen]))
                ends[chosen] += size % capacity
        return pa.Table.from_arrays([pa.array(x) for x in zip(*out, strict=True)], names=["doc_id", "piece", "size", "block", "bin", "start"])

    dealt = rows.select("doc_id", "size", "source", "cluster", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).alias("block"))
    return dealt.groupBy("block").applyInArrow(pack_block, "doc_id long, piece long, size long, block long, bin long, start long")


def pack_documents(documents: DataFrame) -> DataFrame:
    """`pack` for documents by the UTF-8 bytes of their texts; equal texts are copies.

    A null text counts as empty; it takes the separator's place only.
    """
    text = F.coalesce("text", F.lit(""))
    return pack(documents.select("doc_id", (F.octet_length(text) + SEPARATOR).cast("long").alias("size"), "source", F.xxhash64(text).alias("cluster")))
