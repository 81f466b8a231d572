"""Link documents whose sets of word shingles are nearly the same, and group them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from shoplens.llm import text as tx
from shoplens.llm.components import connected_components
from shoplens.llm.membership import maybe_among
from shoplens.llm.stored import stored

SHINGLE_WORDS = 5
#: Two sets link if they share so many hundredths of their union.
PERCENT = 75
#: Shingles in a larger share of all documents are the last by which documents are brought together.
FREQUENT_SHARE = 0.005
#: A shingle counts as maybe frequent in a slice of texts from so many documents on.
FREQUENT_IN_SLICE = 4
#: Coordinates of a point: shingles are dealt to so many groups by their hash; a multiple of 64.
GROUPS = 64
#: Points of a tree's node, and nodes of the next level's one.
FANOUT = 32
#: Points that are put into one tree; more are split into blocks, and each two blocks meet.
TREE_POINTS = 20_000
#: Shingles of a tree's sets, where whole sets are compared; with more, they are split likewise.
TREE_SHINGLES = 1 << 22
#: Bytes of text whose sets are made at once, where nothing is counted over a slice.
SLICE_BYTES = 1 << 19


def _sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text in order, each one's text, and each text's first one."""
    hashes, first = tx.shingles(*tx.word_hashes(data, offsets), SHINGLE_WORDS)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        hashes[a:b].sort()
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    hashes, owner = hashes[new], owner[new]
    return hashes, owner, np.searchsorted(owner, np.arange(len(offsets)))


def _names(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A hash of each set as a whole."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(tx.mix(hashes ^ np.uint64(0x5BD1E995)))])[first]
    return tx.mix(sums[1:] - sums[:-1] + np.diff(first).astype(np.uint64)).view(np.int64)


def _cells(hashes: np.ndarray, first: np.ndarray) -> list[bytes]:
    """Each set's counts in GROUPS groups (4 bytes each, all lowest bytes first, which compresses well), and a bit for each of 2 to 4 times as many cells as it has shingles: whether it has one there."""
    size = np.diff(first)
    cells = np.maximum(GROUPS, 2 << np.ceil(np.log2(np.maximum(size, 1))).astype(np.int64))
    starts = np.cumsum(cells) - cells
    held = np.zeros(cells.sum(), np.uint8)
    held[np.repeat(starts, size) + (hashes & np.repeat(cells - 1, size).astype(np.uint64)).astype(np.int64)] = 1
    packed = np.packbits(held, bitorder="little").tobytes()
    group = np.repeat(np.arange(len(size)) * GROUPS, size) + (hashes % np.uint64(GROUPS)).astype(np.int64)
    counts = np.bincount(group, minlength=len(size) * GROUPS).astype("<u4").view(np.uint8).reshape(-1, GROUPS, 4).swapaxes(1, 2)
    return [n.tobytes() + packed[a // 8 : (a + c) // 8] for n, a, c in zip(counts, starts.tolist(), cells.tolist(), strict=True)]


class Points:
    """Sets by their group counts and cells."""

    def __init__(self, cells: list[bytes]):
        self.bits = [np.frombuffer(c, np.uint64, offset=4 * GROUPS) for c in cells]
        counts = np.array([np.frombuffer(c, np.uint8, 4 * GROUPS) for c in cells], np.uint8).reshape(-1, 4, GROUPS)
        self.counts = np.ascontiguousarray(counts.swapaxes(1, 2)).view("<u4").astype(np.int32).reshape(-1, GROUPS)
        self.size = self.counts.sum(1)

    def share(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The largest share of their union that the sets a and b can have in common, in hundredths.

        A cell that only one of two sets has holds a shingle that the other lacks.
        """
        width = np.array([len(x) for x in self.bits])
        common = np.minimum(width[a], width[b])
        most = np.zeros(len(a), np.int64)
        for words in np.unique(common):
            own = np.flatnonzero(common == words)
            used, at = np.unique(np.concatenate([a[own], b[own]]), return_inverse=True)
            bits = np.array([np.bitwise_or.reduce(self.bits[k].reshape(-1, words)) for k in used])
            step = 1 + (1 << 21) // int(words)
            for k in range(0, len(own), step):
                part = own[k : k + step]
                x, y = bits[at[k : k + len(part)]], bits[at[len(own) + k : len(own) + k + len(part)]]
                lacks = lambda x, y: np.bitwise_count(x & ~y).sum(1, dtype=np.int64)
                most[part] = np.minimum(self.size[a[part]] - lacks(x, y), self.size[b[part]] - lacks(y, x))
        return 100 * most / np.maximum(self.size[a] + self.size[b] - most, 1)


def shingle_sets(documents: DataFrame) -> DataFrame:
    """doc_id, n_shingles, set_id and cells of each text; each slice's last row has its maybe frequent shingles, too."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, data, offsets in tx.slices(pa.array(np.arange(batch.num_rows)), batch["text"]):
                hashes, _, first = _sets(data, offsets)
                values, times = np.unique(hashes, return_counts=True)
                often = times >= FREQUENT_IN_SLICE
                none = [None] * (len(ids) - 1)
                yield pa.record_batch({
                    "doc_id": batch["doc_id"].take(pa.array(ids)), "n_shingles": pa.array(np.diff(first)), "set_id": pa.array(_names(hashes, first)),
                    "cells": pa.array(_cells(hashes, first), pa.binary()),
                    "shingles": pa.array([*none, values[often].view(np.int64)], pa.list_(pa.int64())), "times": pa.array([*none, times[often]], pa.list_(pa.int64())),
                })

    return documents.select("doc_id", "text").mapInArrow(read, "doc_id long, n_shingles long, set_id long, cells binary, shingles array<long>, times array<long>")


def _meeting_points(documents: DataFrame, frequent: np.ndarray) -> DataFrame:
    """shingle and set_id: those shingles of each set of which two linked sets have one in common.

    Of n shingles in any fixed order, the first n - ceil(0.75 n) + 1 will do. Rare ones go first.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # a task sends each set once, however many copies it has
        for batch in batches:
            for _, data, offsets in tx.slices(batch["doc_id"], batch["text"], SLICE_BYTES):
                hashes, owner, first = _sets(data, offsets)
                names = _names(hashes, first)
                fresh = np.zeros(len(names), bool)
                for k, name in enumerate(names.tolist()):
                    if name not in seen:
                        seen.add(name)
                        fresh[k] = True
                if len(frequent):
                    at = np.minimum(np.searchsorted(frequent, hashes), len(frequent) - 1)
                    last = (2 * owner + (frequent[at] == hashes)).astype(np.min_scalar_type(2 * len(names)))
                    hashes = hashes[np.argsort(last, kind="stable")]
                size = np.diff(first)
                wanted = size - -(-PERCENT * size // 100) + 1
                sent = fresh[owner] & (np.arange(len(hashes)) - first[owner] < wanted[owner])
                yield pa.record_batch({"shingle": pa.array(hashes[sent].view(np.int64)), "set_id": pa.array(names[owner[sent]])})

    return documents.select("doc_id", "text").mapInArrow(read, "shingle long, set_id long")


def _shared(points: DataFrame) -> DataFrame:
    """shingle, set_id and hub of the shingles that several sets have; hub is the first of these sets."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, hub, told = None, None, True
        for batch in batches:
            if not batch.num_rows:
                continue
            shingles, sets = np.array(batch["shingle"]), np.array(batch["set_id"])
            begins = np.ones(len(shingles), bool)
            begins[1:] = shingles[1:] != shingles[:-1]
            begins[0] = shingles[0] != last
            run = np.cumsum(begins)
            hubs = np.concatenate([[0 if hub is None else hub], sets[begins]])[run]
            other = sets != hubs
            # A hub has a row of its own once another set follows.
            meets = np.zeros(run[-1] + 1, bool)
            meets[run[other]] = True
            own = begins & meets[run]
            early = meets[0] and not told
            out = own | other
            columns = [shingles[out], sets[out], hubs[out]]
            if early:
                columns = [np.append(c, x) for c, x in zip(columns, (last, hub, hub), strict=True)]
            told = bool(meets[run[-1]]) or (run[-1] == 0 and told)
            last, hub = int(shingles[-1]), int(hubs[-1])
            yield pa.record_batch([pa.array(c) for c in columns], names=["shingle", "set_id", "hub"])

    return points.repartition("shingle").sortWithinPartitions("shingle", "set_id").mapInArrow(read, "shingle long, set_id long, hub long").distinct()


def _whole_sets(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """set_id and members (sorted hashes) of the documents whose doc_id is wanted, and of a few more."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in tx.slices(batch["doc_id"], batch["text"], SLICE_BYTES):
                hashes, _, first = _sets(data, offsets)
                yield pa.record_batch({
                    "set_id": pa.array(_names(hashes, first)),
                    "members": pa.array([hashes[a:b].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)], pa.binary()),
                })

    return maybe_among(documents.select("doc_id", "text"), wanted).mapInArrow(read, "set_id long, members binary")


def _verified(pairs: DataFrame, documents: DataFrame, points: DataFrame) -> DataFrame:
    """The pairs a and b whose sets link."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for a, b in zip(batch["of_a"], batch["of_b"], strict=True):
                x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (a, b))
                common = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(100 * common >= PERCENT * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    both = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    sets = _whole_sets(documents, points.join(both, "set_id", "left_semi").select("doc_id"))
    named = lambda k: sets.select(F.col("set_id").alias(k), F.col("members").alias(f"of_{k}"))
    return pairs.join(named("a"), "a").join(named("b"), "b").select("a", "b", "of_a", "of_b").mapInArrow(read, "a long, b long").distinct()


def _hubs(shared: DataFrame) -> DataFrame:
    """Each set b with the hub a that it shares most of its shingles with."""
    return shared.where("set_id != hub").groupBy("set_id", "hub").count().groupBy(F.col("set_id").alias("b")).agg(F.max_by("hub", F.struct("count", "hub")).alias("a")).select("a", "b")


def _near(pairs: DataFrame, points: DataFrame) -> DataFrame:
    """The pairs a and b whose cells allow a link."""

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = np.arange(batch.num_rows)
            share = Points(batch["of_a"].to_pylist() + batch["of_b"].to_pylist()).share(n, n + len(n))
            yield batch.select(["a", "b"]).filter(pa.array(share >= PERCENT))

    named = lambda k: points.select(F.col("set_id").alias(k), F.col("cells").alias(f"of_{k}"))
    return pairs.join(named("a"), "a").join(named("b"), "b").select("a", "b", "of_a", "of_b").mapInArrow(near, "a long, b long")


class CountTree:
    """R-tree over count vectors: each node has the largest counts and the smallest size below it."""

    def __init__(self, counts: np.ndarray):
        sizes = counts.sum(1)
        coarse = counts.reshape(len(counts), 4, -1).sum(2)
        self.order = np.lexsort((coarse[:, 1], coarse[:, 0], sizes // 8))
        self.levels = [(counts[self.order], sizes[self.order])]
        while len(self.levels[-1][1]) > FANOUT:
            most, least = self.levels[-1]
            starts = np.arange(0, len(least), FANOUT)
            self.levels.append((np.maximum.reduceat(most, starts), np.minimum.reduceat(least, starts)))

    def pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of points that may link, in pieces: no sets with these counts share more than the bound."""
        top = len(self.levels[-1][1])
        a, b = np.triu_indices(top)
        todo = [(len(self.levels) - 1, a, b)]
        while todo:
            level, a, b = todo.pop()
            # Each pair of nodes leads to up to FANOUT * FANOUT pairs below.
            step = 50_000 // FANOUT if level else 50_000
            if len(a) > step:
                todo += [(level, a[k : k + step], b[k : k + step]) for k in range(0, len(a), step)]
                continue
            most, least = self.levels[level]
            bound = np.minimum(most[a], most[b]).sum(1)
            # Shared s of sizes x and y needs s >= p (x + y - s).
            near = (100 + PERCENT) * bound >= PERCENT * (least[a] + least[b])
            a, b = a[near], b[near]
            if not level:
                apart = a < b
                yield self.order[a[apart]], self.order[b[apart]]
                continue
            below = len(self.levels[level - 1][1])
            step = np.arange(FANOUT)
            left = (a[:, None, None] * FANOUT + step[:, None] + 0 * step).reshape(-1)
            right = (b[:, None, None] * FANOUT + 0 * step[:, None] + step).reshape(-1)
            real = (left < below) & (right < below) & (left <= right)
            todo.append((level - 1, left[real], right[real]))


def _trees(shared: DataFrame, sets: DataFrame, roots: DataFrame, compared: DataFrame, content: str) -> GroupedData:
    """The sets that meet in a tree (shingle, low and high), with their roots and `content`, a column of `sets`.

    Trees are split by the number of sets, and by their sizes where `shared` has these.
    Shingles that only one component has are left out, and so are trees of two sets that are among
    the pairs `compared`. Of shingles that the same sets have, one will do.
    """
    placed = shared.select("shingle", "set_id", F.col("size") if "size" in shared.columns else F.lit(0).alias("size")).join(roots.select(F.col("node").alias("set_id"), "root"), "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    facts = placed.groupBy("shingle").agg(F.count("*").alias("n"), F.sum("size").alias("weight"), F.min("root").alias("low"), F.max("root").alias("high"), F.sum(F.xxhash64("set_id") % (1 << 40)).alias("sets"), F.min("set_id").alias("a"), F.max("set_id").alias("b"))
    chosen = facts.where("low != high").groupBy("n", "weight", "sets", "a", "b").agg(F.min("shingle").alias("shingle"))
    chosen = chosen.join(compared.withColumn("n", F.lit(2).cast("long")), ["n", "a", "b"], "left_anti")
    blocks = F.greatest(F.ceil(F.col("n") / TREE_POINTS), F.ceil(F.col("weight") / TREE_SHINGLES))
    own = F.pmod(F.xxhash64("set_id"), blocks)
    met = placed.join(chosen.select("shingle", "n", "weight"), "shingle").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    met = met.withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other")).join(sets.select("set_id", content), "set_id")
    return met.select("shingle", "low", "high", "set_id", "root", content).groupBy("shingle", "low", "high")


def _likeliest(shared: DataFrame, points: DataFrame, roots: DataFrame, compared: DataFrame) -> DataFrame:
    """shingle, a and b: each set with the one of another component that it most likely links with, from a tree for each shared shingle."""

    def search(table: pa.Table) -> pa.Table:
        ids, root = np.array(table["set_id"]), np.array(table["root"])
        points = Points(table["cells"].to_pylist())
        most, partner = np.full(len(ids), -1.0), np.zeros(len(ids), np.int64)
        for a, b in CountTree(points.counts).pairs():
            apart = root[a] != root[b]
            a, b = a[apart], b[apart]
            share = points.share(a, b)
            near = share >= PERCENT
            one, two, share = np.concatenate([a[near], b[near]]), np.concatenate([b[near], a[near]]), np.tile(share[near], 2)
            order = np.lexsort((two, -share, one))
            one, first = np.unique(one[order], return_index=True)
            two, share = two[order][first], share[order][first]
            better = (share > most[one]) | ((share == most[one]) & (two < partner[one]))
            most[one[better]], partner[one[better]] = share[better], two[better]
        a = np.flatnonzero(most >= 0)
        b = partner[a]
        return pa.table({"shingle": table["shingle"].combine_chunks().take(pa.array(a)), "a": np.minimum(ids[a], ids[b]), "b": np.maximum(ids[a], ids[b])})

    return _trees(shared, points, roots, compared, "cells").applyInArrow(search, "shingle long, a long, b long")


class Members:
    """Whole sets, to count what one has in common with others."""

    def __init__(self, hashes: np.ndarray, first: np.ndarray):
        self.first, self.size = first[:-1], np.diff(first)
        values, self.number = np.unique(hashes, return_inverse=True)
        self.held = np.zeros(len(values), bool)

    def linked(self, a: int, b: np.ndarray) -> np.ndarray:
        """Whether set a links with each of the sets b."""
        own = self.number[self.first[a] : self.first[a] + self.size[a]]
        size = self.size[b]
        starts = np.cumsum(size) - size
        self.held[own] = True
        found = self.held[self.number[np.repeat(self.first[b] - starts, size) + np.arange(size.sum())]]
        self.held[own] = False
        common = np.add.reduceat(found, starts, dtype=np.int64)
        return 100 * common >= PERCENT * (len(own) + size - common)


def _tree_links(shared: DataFrame, sets: DataFrame, roots: DataFrame, compared: DataFrame) -> DataFrame:
    """a and b: links that connect all components that any links between sets with a shared shingle connect.

    Whole sets are compared where they meet, so that a tree tells fewer links than it has sets,
    however many pairs of them are nearly or really linked.
    """

    def search(table: pa.Table) -> pa.Table:
        ids, root = np.array(table["set_id"]), np.unique(np.array(table["root"]), return_inverse=True)[1]
        members = [np.frombuffer(m.as_buffer(), np.uint64) for m in table["members"]]
        hashes, first = np.concatenate(members), np.append(0, np.cumsum([len(m) for m in members]))
        points, whole, links = Points(_cells(hashes, first)), Members(hashes, first), []
        for a, b in CountTree(points.counts).pairs():
            apart = root[a] != root[b]
            a, b = a[apart], b[apart]
            near = points.share(a, b) >= PERCENT
            a, b = a[near], b[near]
            order = np.argsort(a, kind="stable")
            a, b = a[order], b[order]
            for x, others in zip(a[np.flatnonzero(np.diff(a, prepend=-1))].tolist(), np.split(b, np.flatnonzero(np.diff(a)) + 1), strict=False):
                others = others[root[others] != root[x]]
                if not len(others):
                    continue
                for y in others[whole.linked(x, others)].tolist():
                    if root[x] != root[y]:
                        root[root == root[y]] = root[x]
                        links.append((x, y))
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table({"a": ids[a], "b": ids[b]})

    return _trees(shared, sets, roots, compared, "members").applyInArrow(search, "a long, b long")


def similar_groups(documents: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id of each document, the least doc_id that links lead to.

    A document's set has its distinct runs of SHINGLE_WORDS words, A-Z lower-cased; with fewer
    words, its whole sequence; without any or with a null text, nothing, and it links with none.
    Equal sets are one from the start. Sets that share a rare shingle meet: first each links to
    the hub with which it shares most, which connects most copies at a cost that grows with their
    number only. Then R-trees of group counts find pairs between what isn't connected yet whose
    summed coordinate minima allow a link: first each set's likeliest one, then all that are left.
    The whole sets decide, at last where they meet, so that only links are written. Rows with the same
    doc_id count by their texts. Rows without one link others, but lend no group its name.
    """
    rows = stored(shingle_sets(documents))
    total = rows.count()
    counted = rows.where("size(shingles) > 0").select(F.explode(F.arrays_zip("shingles", "times")).alias("s")).groupBy("s.shingles").agg(F.sum("s.times").alias("times"))
    # Each document has its share of these at most, so their number doesn't grow with the documents.
    frequent = np.array([r.shingles for r in counted.where(F.col("times") > max(FREQUENT_SHARE * total, FREQUENT_IN_SLICE)).select("shingles").collect()], np.int64)
    frequent = np.sort(frequent.view(np.uint64))
    shared = stored(_shared(_meeting_points(documents, frequent)))
    points = stored(rows.groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.first("cells").alias("cells")))
    compared = stored(_hubs(shared))
    links = stored(_verified(stored(_near(compared, points)), documents, points))
    roots = connected_components(links)
    found = stored(_likeliest(shared, points, roots, compared))
    if not found.isEmpty():
        pairs = stored(found.select("a", "b").distinct().join(compared, ["a", "b"], "left_anti"))
        links = stored(links.union(_verified(pairs, documents, points)))
        roots = connected_components(links)
        # Sets without a likely partner at a shingle have none there later, either.
        left = found.select("shingle", F.explode(F.array("a", "b")).alias("set_id")).distinct()
        sets = _whole_sets(documents, points.join(left, "set_id", "left_semi").select("doc_id"))
        sets = stored(sets.groupBy("set_id").agg(F.first("members").alias("members"), F.first(F.length("members") / 8).cast("long").alias("size")))
        shared = stored(left.join(sets.select("set_id", "size"), "set_id"))
        roots = connected_components(links.union(_tree_links(shared, sets, roots, compared.union(pairs))))
    of_set = rows.select("doc_id", "n_shingles", "set_id").join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
    of_set = of_set.withColumn("root", F.when(F.col("n_shingles") > 0, F.coalesce("root", "set_id")))
    least = of_set.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return of_set.join(least, "root", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def one_of_each_group(documents: DataFrame) -> DataFrame:
    """The document with the least doc_id of each group, with all columns; repeated rows count once.

    Documents without a doc_id stay, one of each text.
    """
    kept = similar_groups(documents).where("doc_id = component_id").select("doc_id").distinct()
    named = documents.join(kept, "doc_id", "left_semi").select(*documents.columns)
    return named.union(documents.where("doc_id is null")).dropDuplicates(["doc_id", "text"])
