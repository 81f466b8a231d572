"""Ranked search for whole documents by the terms of an item, with k2-treaps of term impacts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm import text as tx
from shoplens.llm.exact_search import highest
from shoplens.llm.meeting import each_with_each
from shoplens.llm.membership import FILTER_BITS, filled
from shoplens.llm.stored import stored

#: Bytes between terms: all of ASCII but letters and digits.
BETWEEN = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])
#: Documents, and items, that meet in one task.
SHARD_DOCUMENTS, BLOCK_ITEMS = 8192, 1024
#: Document ranges that a search opens at once, the most promising ones first.
OPENED = 256


def term_lists(rows: DataFrame, key: str, among: bytes | None = None) -> DataFrame:
    """`key`, length (terms with repeats), terms (hashes of the distinct ones) and counts of each text.

    With `among`, a bitmap of terms, lists leave out the others, and rows without terms are gone.
    """
    kind = rows.schema[key].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = None if among is None else np.frombuffer(among, np.uint8)
        for batch in batches:
            for places, data, offsets in tx.slices(pa.array(np.arange(batch.num_rows)), batch["text"]):
                starts, ends, first = tx.words(data, offsets, BETWEEN)
                hashes = tx.span_hashes(tx.prefix_hashes(data, lower=True), starts, ends)
                lengths = np.diff(first)
                holder = np.repeat(np.arange(len(lengths)), lengths)
                if wanted is not None:
                    slots = (hashes & np.uint64(FILTER_BITS - 1)).astype(np.int64)
                    there = (wanted[slots >> 3] >> (slots & 7) & 1).astype(bool)
                    hashes, holder = hashes[there], holder[there]
                order = np.lexsort((hashes, holder))
                hashes, holder = hashes[order], holder[order]
                new = np.ones(len(hashes), bool)
                new[1:] = (hashes[1:] != hashes[:-1]) | (holder[1:] != holder[:-1])
                begins = np.flatnonzero(new)
                counts = np.diff(np.append(begins, len(hashes)))
                bounds = np.searchsorted(holder[begins], np.arange(len(lengths) + 1)).astype(np.int32)
                made = pa.record_batch({
                    key: batch[key].take(pa.array(places)), "length": pa.array(lengths, pa.int64()),
                    "terms": pa.ListArray.from_arrays(bounds, pa.array(hashes[begins].view(np.int64))),
                    "counts": pa.ListArray.from_arrays(bounds, pa.array(counts, pa.int32())),
                })
                yield made if among is None else made.filter(pa.array(lengths > 0))

    return rows.select(key, "text").mapInArrow(read, f"{key} {kind}, length long, terms array<long>, counts array<int>")


class Treap:
    """A grid of terms (rows) and documents (columns), as a quadtree of its non-empty cells only.

    Each cell of the tree has the highest impact within it, a mask of the quarters that are not
    empty, and the place of its first quarter; the others follow in order.
    """

    def __init__(self, rows: np.ndarray, columns: np.ndarray, impacts: np.ndarray, height: int):
        self.height = height
        codes = np.zeros(len(rows), np.int64)
        for b in range(height):
            codes |= (rows >> b & 1) << (2 * b + 1) | (columns >> b & 1) << (2 * b)
        order = np.argsort(codes)
        codes, highest_within = codes[order], impacts[order]
        levels = [(highest_within, np.zeros(len(codes), np.uint8), np.zeros(len(codes), np.int64))]
        for _ in range(height):
            begins = np.flatnonzero(np.append(True, codes[1:] >> 2 != codes[:-1] >> 2))
            masks = np.bitwise_or.reduceat((1 << (codes & 3)).astype(np.uint8), begins)
            codes, highest_within = codes[begins] >> 2, np.maximum.reduceat(highest_within, begins)
            levels.append((highest_within, masks, begins))
        # All levels lie behind one another, the root first; place 0 is an empty cell, into which missing quarters lead.
        at, impacts, masks, firsts = 1, [np.zeros(1, np.int64)], [np.zeros(1, np.uint8)], [np.zeros(1, np.int64)]
        for highest_within, mask, begins in reversed(levels):
            at += len(mask)
            impacts, masks, firsts = [*impacts, highest_within], [*masks, mask], [*firsts, begins + at]
        self.impacts, self.masks, self.firsts = map(np.concatenate, (impacts, masks, firsts))

    def quarters(self, cells: np.ndarray, quarter: np.ndarray) -> np.ndarray:
        """Places of the given quarters of cells."""
        masks = self.masks[cells]
        before = np.bitwise_count(masks & ((1 << quarter) - 1).astype(np.uint8))
        return np.where(masks >> quarter & 1, self.firsts[cells] + before, 0)

    def search(self, rows: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Columns with the highest sums of impacts over `rows`, and these sums: the `count` highest and all that equal the last.

        The paths of all rows go down together, over ever shorter ranges of columns. The sum of the
        highest impacts within a range bounds what its columns reach, so ranges below the `count`
        best columns are never opened.
        """
        cells = np.ones((1, len(rows)), np.int64)
        levels, columns = np.array([self.height]), np.zeros(1, np.int64)
        bounds = self.impacts[cells].sum(1)
        found, sums, least = np.zeros(0, np.int64), np.zeros(0, np.int64), 1
        while len(bounds):
            opened = highest(bounds, OPENED)
            rest = np.ones(len(bounds), bool)
            rest[opened] = False
            level = np.tile(levels[opened] - 1, 2)
            side = np.repeat([0, 1], len(opened))
            column = np.tile(columns[opened], 2) * 2 + side
            quarter = (rows >> level[:, None] & 1) * 2 + side[:, None]
            cell = self.quarters(np.tile(cells[opened], (2, 1)), quarter)
            bound = self.impacts[cell].sum(1)
            ready = (level == 0) & (bound >= least)
            if ready.any():
                found, sums = np.concatenate([found, column[ready]]), np.concatenate([sums, bound[ready]])
                if len(sums) >= count:
                    least = max(least, np.partition(sums, -count)[-count])
                    found, sums = found[sums >= least], sums[sums >= least]
            below = (level > 0) & (bound >= least)
            rest &= bounds >= least
            cells, levels, columns, bounds = (np.concatenate([a[rest], b[below]]) for a, b in ((cells, cell), (levels, level), (columns, column), (bounds, bound)))
        return found, sums


def _flat(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The entries of all lists, and the row of each."""
    lists = column.combine_chunks()
    return np.array(lists.flatten(), np.int64), np.repeat(np.arange(len(lists)), np.array(lists.value_lengths(), np.int64))


def search_documents(documents: DataFrame, items: DataFrame, count: int = 50) -> DataFrame:
    """The `count` documents that match each item best: item_id, rank (from 1), doc_id and score, above 0.

    `documents` has doc_id and text, `items` item_id and text. Terms are runs of ASCII letters,
    digits and any characters beyond ASCII; only A-Z are lower-cased. Rare terms weigh more, and a
    term counts less the longer the document; all but the logarithm is whole numbers. Ties go to the
    smaller doc_id. Documents without a doc_id count in the statistics but are not found. Each row
    of a repeated doc_id is a document of its own; texts with the same item_id make one item, also
    those without one.
    """
    wanted = stored(term_lists(items, "item_id").select("item_id", F.explode("terms").alias("term")).distinct())
    among = filled(wanted.select(F.col("term").bitwiseAND(FILTER_BITS - 1).alias("slot")))
    documents = stored(term_lists(documents, "doc_id", among))
    total = documents.agg(F.count("*").alias("texts"), F.sum("length").alias("terms")).first()
    holders = documents.select(F.explode("terms").alias("term")).groupBy("term").count()
    weight = F.floor(1000.0 * F.log((2.0 * total.texts + 2.0) / (2.0 * F.col("count") + 1.0)))
    weighted = wanted.join(holders, "term").groupBy("item_id").agg(F.collect_list(F.struct("term", weight.alias("weight"))).alias("asked"))
    asked = weighted.select("item_id", F.col("asked.term").alias("terms"), F.col("asked.weight").alias("weights"))
    texts, terms = total.texts, total.terms or 1

    def ranked(held: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        if held.num_rows and asked.num_rows:
            # Rows by weight and columns by length, so that near cells have like impacts.
            asked_terms, item = _flat(asked["terms"])
            weights, _ = _flat(asked["weights"])
            distinct, one = np.unique(asked_terms, return_index=True)
            by_weight = np.argsort(weights[one], kind="stable")
            row_of = np.argsort(by_weight)
            held = held.sort_by([("length", "ascending"), ("doc_id", "ascending")])
            ids = np.array(held["doc_id"])
            scale = 50 + 50 * np.array(held["length"]) * texts // terms
            term, column = _flat(held["terms"])
            times, _ = _flat(held["counts"])
            at = np.minimum(np.searchsorted(distinct, term), len(distinct) - 1)
            there = distinct[at] == term
            at, column, times = at[there], column[there], times[there]
            impacts = weights[one][at] * (1_000_000_000 * times // (1000 * times + 20 * scale[column]))
            if len(at):
                grid = Treap(row_of[at], column, impacts, (max(len(distinct), len(ids), 2) - 1).bit_length())
                rows = row_of[np.searchsorted(distinct, asked_terms)]
                for i in range(asked.num_rows):
                    columns, scores = grid.search(rows[item == i], count)
                    best = np.lexsort((ids[columns], -scores))[:count]
                    found.append((np.full(len(best), i), ids[columns][best], scores[best]))
        item, ids, scores = (np.concatenate(x) for x in zip(*found, strict=True)) if found else [np.zeros(0, np.int64)] * 3
        return pa.table({"item_id": asked["item_id"].take(pa.array(item)), "doc_id": ids, "score": scores})

    kind = items.schema["item_id"].dataType.simpleString()
    found = each_with_each(
        documents.where("doc_id is not null and size(terms) > 0"), asked, "doc_id", "item_id",
        SHARD_DOCUMENTS, BLOCK_ITEMS, ranked, f"item_id {kind}, doc_id long, score long",
    )
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count).select("item_id", "rank", "doc_id", "score")
