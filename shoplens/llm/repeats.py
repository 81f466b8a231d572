"""Find and remove bytes that earlier documents have, by suffix arrays over shards of equal content."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from shoplens.llm import text as tx
from shoplens.llm.columns import using
from shoplens.llm.membership import maybe_among
from shoplens.llm.stored import stored
from shoplens.llm.suffixes import common_prefixes, suffix_array

#: Bytes of a string that counts as repeated.
LENGTH = 50
#: Each string is assigned the least hash of its substrings of so many bytes.
GRAM = 20
#: Pieces that one suffix array covers, on average. Its memory grows with them, its time for a piece does not fall.
SHARD_PIECES = 2_500
#: Bytes of text whose strings are hashed at once; this takes about a hundred times as much memory.
SLICE_BYTES = 1 << 19
#: No byte of UTF-8; stands between pieces.
_BETWEEN = 255
_WINDOWS, _STARTS = 12, 32


def _pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of strings of LENGTH bytes with the same least hash: text, start, number of strings, that hash, and a hash of the bytes."""
    none = np.zeros(0, np.int64)
    if len(data) < LENGTH:
        return none, none, none, none, none
    sums = tx.prefix_hashes(data)
    least = tx.span_hashes(sums, slice(len(data) - GRAM + 1), slice(GRAM, None))
    wide, wanted = 1, LENGTH - GRAM + 1
    while wide < wanted:
        step = min(wide, wanted - wide)
        least = np.minimum(least[:-step], least[step:])
        wide += step
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(least)]
    inside = np.arange(len(least)) + LENGTH <= offsets[1:][owner]
    begins = np.ones(len(least), bool)
    begins[1:] = (least[1:] != least[:-1]) | (owner[1:] != owner[:-1]) | ~inside[:-1]
    starts = np.flatnonzero(begins & inside)
    edges = np.append(np.flatnonzero(begins | ~inside), len(least))
    windows = edges[np.searchsorted(edges, starts, "right")] - starts
    # Very long runs are cut, so that a place fits in one number.
    parts = -(-windows >> _WINDOWS)
    if (parts > 1).any():
        part = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        starts, windows = np.repeat(starts, parts) + (part << _WINDOWS), np.repeat(windows, parts) - (part << _WINDOWS)
        windows = np.minimum(windows, 1 << _WINDOWS)
    return owner[starts], starts, windows, least[starts].view(np.int64), tx.span_hashes(sums, starts, starts + windows + LENGTH - 1).view(np.int64)


def _checks(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A short hash of each text, to tell rows with the same doc_id apart."""
    return (tx.span_hashes(tx.prefix_hashes(data), offsets[:-1], offsets[1:]) >> np.uint64(45)).astype(np.int64)


def _all_pieces(documents: DataFrame) -> DataFrame:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, data, offsets in tx.slices(batch["doc_id"], batch["text"], SLICE_BYTES):
                owner, starts, windows, anchor, piece = _pieces(data, offsets)
                place = (_checks(data, offsets)[owner] << _STARTS + _WINDOWS) | (starts - offsets[owner] << _WINDOWS) | (windows - 1)
                yield pa.record_batch({"anchor": pa.array(anchor), "piece": pa.array(piece), "doc_id": pa.array(ids[owner]), "place": pa.array(place)})

    return documents.where("doc_id is not null").select("doc_id", "text").mapInArrow(read, "anchor long, piece long, doc_id long, place long")


def _cut_out(documents: DataFrame, marks: DataFrame) -> DataFrame:
    """anchor, doc_id, place and bytes of the marked pieces."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for ids, data, offsets in tx.slices(batch["doc_id"], batch["text"], SLICE_BYTES):
                checks, raw, out = _checks(data, offsets), data.tobytes(), []
                for k, doc_id in enumerate(ids.tolist()):
                    marked = batch["marks"][row + k].values
                    anchors, places = np.array(marked.field("anchor")), np.array(marked.field("place"))
                    own = places >> _STARTS + _WINDOWS == checks[k]
                    first = offsets[k] + (places >> _WINDOWS & (1 << _STARTS) - 1)
                    last = first + (places & (1 << _WINDOWS) - 1) + LENGTH
                    out += [(a, doc_id, p, raw[f:e]) for a, p, f, e in zip(anchors[own].tolist(), places[own].tolist(), first[own].tolist(), last[own].tolist(), strict=True)]
                row += len(ids)
                if out:
                    yield pa.record_batch([pa.array(c) for c in zip(*out, strict=True)], names=["anchor", "doc_id", "place", "bytes"])

    listed = marks.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "place")).alias("marks"))
    return maybe_among(documents.select("doc_id", "text"), marks).join(listed, "doc_id").mapInArrow(read, "anchor long, doc_id long, place long, bytes binary")


def repeated_in_shard(pieces: list[bytes], doc_ids: np.ndarray) -> list[tuple[int, int, int]]:
    """(piece, start, end) of the runs of strings of LENGTH bytes that a piece of a smaller doc_id has, too."""
    between = bytes([_BETWEEN])
    data = np.frombuffer(between.join(pieces) + between, np.uint8)
    sizes = np.array([len(p) for p in pieces])
    begins = np.cumsum(sizes + 1) - sizes - 1
    hashes = tx.prefix_hashes(data)
    order = suffix_array(data, hashes, LENGTH)
    shared = common_prefixes(order, hashes, len(data), LENGTH)
    owner = np.repeat(np.arange(len(pieces)), sizes + 1)
    order = order[order + LENGTH <= (begins + sizes)[owner[order]]]
    groups = np.flatnonzero(np.append(True, shared[order[1:]] < LENGTH)) if len(order) else order
    docs = doc_ids[owner[order]]
    least = np.repeat(np.minimum.reduceat(docs, groups), np.diff(np.append(groups, len(order)))) if len(order) else docs
    found = np.sort(order[docs > least])
    edges = np.flatnonzero(np.append(True, np.diff(found) > 1)) if len(found) else found
    first, last = found[edges], found[np.append(edges[1:], len(found)) - 1] if len(found) else found
    return list(zip(owner[first].tolist(), (first - begins[owner[first]]).tolist(), (last - begins[owner[first]] + LENGTH).tolist(), strict=True))


def _search(pieces: DataFrame, shards: int) -> DataFrame:
    def search(table: pa.Table) -> pa.Table:
        docs, places = np.array(table["doc_id"]), np.array(table["place"])
        found = np.array(repeated_in_shard(table["bytes"].to_pylist(), docs), np.int64).reshape(-1, 3)
        piece, start, end = found.T
        begin = places[piece] >> _WINDOWS
        # The place of what was found: again with the text's check in its high bits.
        return pa.table({"doc_id": docs[piece], "place": begin + start << _WINDOWS | (end - start - LENGTH)})

    return pieces.groupBy(F.pmod(F.xxhash64("anchor"), F.lit(shards)).alias("shard")).applyInArrow(search, "doc_id long, place long")


def _marks(documents: DataFrame) -> DataFrame:
    """doc_id and places (array) of all strings of LENGTH bytes that start in a document with a smaller doc_id, too.

    Equal strings have the same least hash of a substring, their anchor, so they lie in pieces with
    the same anchor. A piece that a smaller doc_id has as a whole is repeated as a whole. Where an
    anchor has different pieces, suffix arrays over the first of each find what these share.
    """
    anchor, piece = Window.partitionBy("anchor"), Window.partitionBy("anchor", "piece").orderBy("doc_id")
    pieces = _all_pieces(documents).withColumn("first", F.first("doc_id").over(piece)).withColumn("several", F.min("piece").over(anchor) != F.max("piece").over(anchor))
    known = stored(pieces.where("several or doc_id > first").select("anchor", "doc_id", "place", (F.col("doc_id") > F.col("first")).alias("whole")))
    open_ = known.where("not whole").select("anchor", "doc_id", "place")
    shards = max(1, -(-open_.count() // SHARD_PIECES))
    searched = _search(_cut_out(documents, open_), shards)
    return known.where("whole").select("doc_id", "place").union(searched).groupBy("doc_id").agg(F.collect_list("place").alias("places"))


def _covered(places: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of bytes that the places cover."""
    starts = places >> _WINDOWS & (1 << _STARTS) - 1
    depth = np.zeros(size + 1, np.int64)
    np.add.at(depth, starts, 1)
    np.add.at(depth, starts + (places & (1 << _WINDOWS) - 1) + LENGTH, -1)
    change = np.diff(np.concatenate([[False], np.cumsum(depth) > 0]).astype(np.int8))
    return np.flatnonzero(change == 1), np.flatnonzero(change == -1)


def _with_spans(documents: DataFrame, finish: Callable[[pa.RecordBatch], pa.RecordBatch], schema: StructType | str) -> DataFrame:
    """What `finish` makes of batches of the documents with the columns starts and ends of `repeated_spans`."""
    names = documents.columns
    marks = stored(_marks(documents))
    marked = marks.withColumnsRenamed({"doc_id": "_id", "places": "_places"})
    joined = maybe_among(documents, marks).withColumn("_id", F.col("doc_id")).join(marked, "_id", "left").select(*names, "_places")
    # Texts without repeats, most of all, stay where they are.
    joined = joined.union(maybe_among(documents, marks, False).withColumn("_places", F.lit(None).cast("array<long>")))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.int64())
        for batch in batches:
            row = 0
            for ids, data, offsets in tx.slices(batch["doc_id"], batch["text"], SLICE_BYTES):
                checks, starts, ends = _checks(data, offsets), [], []
                for k in range(len(ids)):
                    places = batch["_places"][row + k].values
                    places = np.zeros(0, np.int64) if places is None else np.array(places)
                    first, last = _covered(places[places >> _STARTS + _WINDOWS == checks[k]], int(offsets[k + 1] - offsets[k]))
                    starts.append(first)
                    ends.append(last)
                part = batch.slice(row, len(ids))
                row += len(ids)
                yield finish(pa.record_batch([*(part[c] for c in names), pa.array(starts, kind), pa.array(ends, kind)], names=[*names, "starts", "ends"]))

    return joined.mapInArrow(read, schema)


def _spans_schema(documents: DataFrame) -> StructType:
    return StructType([*documents.schema.fields, StructField("starts", ArrayType(LongType())), StructField("ends", ArrayType(LongType()))])


def repeated_spans(documents: DataFrame) -> DataFrame:
    """The documents with `starts` and `ends` (arrays of long): maximal runs of repeated bytes of each text.

    A byte is repeated if a string of LENGTH bytes over it also starts in a document with a
    smaller doc_id. A null text is empty. Rows with the same doc_id don't count for each other, and
    those without one take no part.
    """
    return _with_spans(documents, lambda batch: batch, _spans_schema(documents))


def _kept(text: bytes, starts: list[int], ends: list[int]) -> bytes:
    return b"".join(text[a:b] for a, b in zip([0, *ends], [*starts, len(text)], strict=True))


def repeats_report(documents: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and kept_sha256 of each document without its repeated bytes."""

    def report(batch: pa.RecordBatch) -> pa.RecordBatch:
        out = []
        for doc_id, text, starts, ends in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "starts", "ends")), strict=True):
            text = (text or "").encode()
            kept = _kept(text, starts, ends)
            out.append((doc_id, len(text), len(text) - len(kept), len(starts), hashlib.sha256(kept).hexdigest()))
        return pa.record_batch([pa.array(c) for c in zip(*out, strict=True)], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return _with_spans(documents.select("doc_id", "text"), report, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


@using("doc_id", "text", "n_chars")
def without_repeats(documents: DataFrame) -> DataFrame:
    """The documents without their repeated bytes; those of which nothing is left go.

    Characters that are repeated in part only stay out, too. n_chars, if there is one, follows the text.
    """

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = zip(*(batch[c].to_pylist() for c in ("text", "starts", "ends")), strict=True)
        texts = [_kept(text.encode(), starts, ends).decode(errors="ignore") if starts else text for text, starts, ends in rows]
        return batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, batch["text"].type))

    rest = _with_spans(documents, cut, _spans_schema(documents)).where("size(starts) = 0 or text != ''").select(*documents.columns)
    return rest.withColumn("n_chars", F.coalesce(F.length("text"), F.lit(0)).cast(documents.schema["n_chars"].dataType)) if "n_chars" in documents.columns else rest
