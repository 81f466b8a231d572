"""Find passages that documents share, also with small changes, by chains of common word runs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm import text as tx
from shoplens.llm.stored import stored

#: Words of a seed; of so many seeds in a row, the one with the least hash is used.
SEED_WORDS = 5
EVERY = 5
#: The same for long runs, which find the document that joins words in the same way, however common their parts are. One of 47 words has at least one.
RUN_WORDS = 32
EVERY_RUN = 16
#: A chain's score: so much for each seed, less this for each word between two seeds in either text.
SEED_SCORE = 6.0
GAP_COST = 0.1
#: A chain without a long run is looked at from so many seeds over so many words on.
LEAST_SEEDS = 3
LEAST_SPAN = 18
#: Words that a passage has at least.
MIN_WORDS = 36
#: Share of a passage's words that its source has too, at least.
MIN_ALIGNED = 0.6
#: Words that differ are skipped up to so many in a row, where two equal words follow.
REACH = 16
#: Two seeds of a chain are at most so many words apart in either text: further on, the gap costs more than a seed adds, or can't be skipped.
LINK = int(SEED_SCORE / GAP_COST + REACH) // 2
#: Two seeds that come together at so many places at most are matched at all of them; other places are grouped by more seeds around them first.
FEW = 16
#: Texts are compared in pieces of so many words, with so many around each chain at first.
PIECE = 256
MARGIN = 64

_SKIPPED = np.maximum(*np.indices((REACH + 1, REACH + 1))).astype(np.int64) * 2 * REACH + np.abs(np.subtract(*np.indices((REACH + 1, REACH + 1))))


def _long_runs(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of RUN_WORDS words (a power of two), and each text's first one."""
    runs, size = hashes, 1
    while size < RUN_WORDS:
        runs = tx.mix(runs[:-size] * np.uint64(0xD6E8FEB86659FD93) + runs[size:])
        size *= 2
    keep = (np.repeat(first[1:], np.diff(first)) - np.arange(len(hashes)))[: len(runs)] >= RUN_WORDS
    made = np.append(0, np.cumsum(keep))
    return runs[keep], made[np.minimum(first, len(runs))]


def _chosen(runs: np.ndarray, starts: np.ndarray, every: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text and word number of the runs with the least hash of `every` in a row."""
    owner = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    chosen = np.zeros(0, np.int64)
    if len(runs) >= every:
        windows = np.lib.stride_tricks.sliding_window_view(runs, every)
        inside = owner[every - 1 :] == owner[: len(windows)]
        chosen = np.unique((np.arange(len(windows)) + windows.argmin(1))[inside])
    return runs[chosen], owner[chosen], chosen - starts[owner[chosen]]


def _seeds(documents: DataFrame) -> DataFrame:
    """seed, doc_id and at (word number) of each text's seeds and long runs; those of long runs are odd.

    A long run that comes again in its text has a second seed with its number, so that texts that
    repeat themselves meet place by place.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, data, offsets in tx.slices(batch["doc_id"], batch["text"]):
                hashes, first = tx.word_hashes(data, offsets)
                seeds, owner, at = _chosen(*tx.shingles(hashes, first, SEED_WORDS), EVERY)
                runs, of, place = _chosen(*_long_runs(hashes, first), EVERY_RUN)
                order = np.lexsort((place, runs, of))
                runs, of, place = runs[order], of[order], place[order]
                new = np.append(True, (np.diff(of) != 0) | (runs[1:] != runs[:-1]))[: len(runs)]
                time = np.arange(len(runs)) - np.maximum.accumulate(np.where(new, np.arange(len(runs)), 0))
                again = time > 0
                numbered = tx.mix(runs[again] + time[again].astype(np.uint64))
                one = np.uint64(1)
                seeds = np.concatenate([seeds & ~one, runs | one, numbered | one])
                owner, at = np.concatenate([owner, of, of[again]]), np.concatenate([at, place, place[again]])
                yield pa.record_batch({"seed": pa.array(seeds.view(np.int64)), "doc_id": pa.array(ids[owner]), "at": pa.array(at.astype(np.int32))})

    return documents.select("doc_id", "text").mapInArrow(read, "seed long, doc_id long, at int")


def best_chains(at: np.ndarray, there: np.ndarray) -> list[np.ndarray]:
    """Chains of matches (places in two texts), best first, each match in one chain at most.

    Places rise in both texts along a chain. A Fenwick tree over the places in the second text
    gives the best chain that a match can continue; gap costs are sums of terms of either end.
    """
    if len(at) > 1 and (np.diff(at) > 0).all() and (np.diff(there) > 0).all() and (np.diff(at) + np.diff(there)).max() * GAP_COST < SEED_SCORE:
        return [np.arange(len(at))]
    order = np.lexsort((-there, at))
    rank = np.unique(there, return_inverse=True)[1] + 1
    size = int(rank.max())
    tree = [(0.0, -1)] * (size + 1)
    score, before = [0.0] * len(at), [-1] * len(at)
    places = (at + there).tolist()
    ranks = rank.tolist()
    base = min(places)
    for i in order.tolist():
        best, k = (float("-inf"), -1), ranks[i] - 1
        while k > 0:
            if tree[k][1] >= 0 and tree[k] > best:
                best = tree[k]
            k &= k - 1
        gained = best[0] - GAP_COST * (places[i] - base)
        score[i] = SEED_SCORE + max(gained, 0.0)
        before[i] = best[1] if gained > 0 else -1
        mine, k = (score[i] + GAP_COST * (places[i] - base), i), ranks[i]
        while k <= size:
            if tree[k][1] < 0 or mine > tree[k]:
                tree[k] = mine
            k += k & -k
    used, chains = set(), []
    for i in sorted(range(len(at)), key=lambda i: -score[i]):
        chain = []
        while i >= 0 and i not in used:
            used.add(i)
            chain.append(i)
            i = before[i]
        if chain:
            chains.append(np.array(chain[::-1]))
    return chains


def _ahead(x: np.ndarray, y: np.ndarray) -> tuple[int, int, int]:
    """How far two word sequences go on alike: words of either, and how many of them are equal.

    Each equal word counts one and each skipped one costs one; the best sum is the end.
    """
    i = j = same = score = 0
    best, end = 0, (0, 0, 0)
    while True:
        size = 2 * REACH
        while True:
            n = min(size, len(x) - i, len(y) - j)
            unequal = x[i : i + n] != y[j : j + n]
            run = int(unequal.argmax()) if unequal.any() else n
            i, j, same, score = i + run, j + run, same + run, score + run
            if run < n or n < size:
                break
            size *= 2
        if score > best:
            best, end = score, (i, j, same)
        equal = x[i : i + REACH + 2, None] == y[None, j : j + REACH + 2]
        pairs = equal[:-1, :-1] & equal[1:, 1:]
        if not pairs.any():
            return end
        costs = np.where(pairs, _SKIPPED[: pairs.shape[0], : pairs.shape[1]], 1 << 40)
        a, b = divmod(int(costs.argmin()), pairs.shape[1])
        i, j, score = i + a, j + b, score - max(a, b)
        if score < best - REACH:
            return end


def aligned(x: np.ndarray, y: np.ndarray, at: int, there: int) -> tuple[int, int, int, int, int]:
    """start and end in x, start and end in y, and equal words of what the texts share around two places."""
    right, other, same = _ahead(x[at:], y[there:])
    left, before, more = _ahead(x[:at][::-1], y[:there][::-1])
    return at - left, at + right, there - before, there + other, same + more


def _pieces(documents: DataFrame) -> DataFrame:
    """The texts' words as hashes of 4 bytes, in pieces: doc_id, piece, version (of the text), total (words) and words."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, data, offsets in tx.slices(batch["doc_id"], batch["text"]):
                hashes, first = tx.word_hashes(data, offsets)
                totals = np.diff(first)
                inside = np.arange(len(hashes)) - np.repeat(first[:-1] - first[0], totals)
                sums = np.append(np.uint64(0), np.cumsum(tx.mix(hashes + inside.astype(np.uint64))))
                version = (sums[first[1:]] - sums[first[:-1]]).view(np.int64)
                counts = -(-totals // PIECE)
                owner = np.repeat(np.arange(len(ids)), counts)
                piece = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
                edges = np.append(first[owner] + piece * PIECE, len(hashes)).astype(np.int32) * 4
                # 0 and 1 stand for words that aren't at hand.
                stored_words = np.maximum(hashes.astype(np.uint32), 2)
                words = pa.Array.from_buffers(pa.binary(), len(owner), [None, pa.py_buffer(edges), pa.py_buffer(stored_words)])
                yield pa.record_batch({"doc_id": pa.array(ids[owner]), "piece": pa.array(piece.astype(np.int32)), "version": pa.array(version[owner]), "total": pa.array(totals[owner].astype(np.int32)), "words": words})

    return documents.select("doc_id", "text").mapInArrow(read, "doc_id long, piece int, version long, total int, words binary")


def _needed(spans: np.ndarray, times: int = 1) -> list[int]:
    """Pieces to compare for spans (start, end, source_start, source_end): twice the piece's number, and one more for the source's.

    So many times a span's words are taken on either side of it, so that few rounds reach the end of any passage.
    """
    needed = set()
    for start, end, low, high in spans.tolist():
        for side, a, b in ((0, start, end), (1, low, high)):
            around = MARGIN + times * (b - a)
            needed.update(2 * k + side for k in range(max(a - around, 0) // PIECE, (b + around) // PIECE + 1))
    return sorted(needed)


_PAIR = "doc_id long, source_id long, anchors array<int>, pieces array<int>"


def _places(documents: DataFrame) -> DataFrame:
    """All places of each seed but the first one, which is told beside them (doc_id and at)."""
    firsts = F.first(F.struct("doc_id", "at")).over(Window.partitionBy("seed").orderBy("doc_id", "at"))
    return _seeds(documents).withColumn("first", firsts).where("doc_id != first.doc_id or at != first.at")


def _first_matches(places: DataFrame) -> DataFrame:
    """Each place of a seed with its place in the first document that has it, and the words it stands for."""
    words = F.when(F.col("seed") % 2 != 0, RUN_WORDS).otherwise(SEED_WORDS)
    return places.where("doc_id != first.doc_id").select("doc_id", F.col("first.doc_id").alias("source_id"), "at", F.col("first.at").alias("there"), words.alias("words"))


def _open_seeds(places: DataFrame, passages: DataFrame) -> DataFrame:
    """Places of the seeds that an earlier document has too and no passage covers, or that lie near such ones.

    `open` tells the places to find sources for; the others, in any document, may be the sources.
    `following` has the seeds of up to LINK words on.
    """
    places = places.where("seed % 2 = 0")
    later = places.where("doc_id != first.doc_id").select("doc_id", "at", "seed", F.lit(None).cast("long").alias("end"))
    told = passages.select("doc_id", F.col("start").cast("int").alias("at"), F.lit(None).cast("long").alias("seed"), "end")
    in_text = Window.partitionBy("doc_id").orderBy("at")
    covered = F.coalesce(F.max("end").over(in_text) >= F.col("at") + SEED_WORDS, F.lit(False))
    later = later.union(told).withColumn("covered", covered).where("seed is not null")
    later = later.select("doc_id", "at", "seed", F.max(~F.col("covered")).over(in_text.rangeBetween(-LINK, LINK)).alias("open"))
    later = stored(later)
    wanted = later.where("open").select("seed").distinct()
    again = places.where("doc_id = first.doc_id").select("doc_id", "at", "seed", F.lit(False).alias("open"))
    first = places.select("seed", "first").join(wanted, "seed", "left_semi").distinct().select("first.doc_id", "first.at", "seed", F.lit(False).alias("open"))
    seeds = later.union(again).join(wanted, "seed", "left_semi").union(first)
    return seeds.withColumn("following", F.collect_list(F.struct("at", "seed")).over(in_text.rangeBetween(1, LINK)))


def _further_matches(seeds: DataFrame) -> DataFrame:
    """Matches of open places with all earlier documents that have the same seeds near each other.

    Any chain has two seeds that lie LEAST_SPAN to LINK words apart. Where few places have the same
    two, each is matched with all earlier ones. Places that have only common pairs are grouped by
    all seeds of these: a place is matched with the first one of its group, which shares with it
    what any other could, and the first ones of all groups with a common pair with each other.
    """
    nearest = F.expr("filter(following, (x, i) -> not exists(slice(following, 1, i), y -> y.seed = x.seed))")
    pairs = seeds.select("doc_id", "at", "open", "seed", F.explode(nearest).alias("x"))
    rows = pairs.select("doc_id", "at", "open", F.col("x.at").alias("last"), F.xxhash64("seed", "x.seed").alias("key"))
    keys = rows.groupBy("key").agg(F.count("*").alias("places"), F.min("doc_id").alias("earliest"), F.max(F.when(F.col("open"), F.col("doc_id"))).alias("latest"))
    rows = rows.join(keys.where("latest > earliest").select("key", (F.col("places") > FEW).alias("common")), "key")
    far = F.col("last") - F.col("at") >= LEAST_SPAN - SEED_WORDS
    place = Window.partitionBy("doc_id", "at")
    rows = rows.withColumn("far", far).withColumn("grouped", F.max(F.col("far") & F.col("common")).over(place))
    group = F.array_sort(F.collect_list(F.when(F.col("common"), F.struct("last", "key"))).over(place))
    rows = stored(rows.where("far or grouped").withColumn("group", F.xxhash64(F.transform(group, lambda x: x["key"]))))
    words = F.greatest(F.col("last") - F.col("at") + SEED_WORDS, F.lit(LEAST_SPAN)).alias("words")
    match = ["doc_id", "source_id", "at", "there", words]

    few = rows.where("not common")
    sources = few.select("key", F.col("doc_id").alias("source_id"), F.col("at").alias("there"))
    found = few.where("open").join(sources, "key").where("source_id < doc_id").select(*match)

    common = rows.where("common and far")
    firsts = common.groupBy("group").agg(F.min(F.struct("doc_id", "at")).alias("first")).select("group", F.col("first.doc_id").alias("source_id"), F.col("first.at").alias("there"))
    members = common.where("open").join(firsts, "group")
    found = found.union(members.where("source_id < doc_id").select(*match))
    leading = members.where("source_id = doc_id").drop("source_id", "there")
    sources = common.join(firsts.select("group", F.col("source_id").alias("doc_id"), F.col("there").alias("at")), ["group", "doc_id", "at"], "left_semi")
    sources = sources.select("key", F.col("doc_id").alias("source_id"), F.col("at").alias("there"))
    found = found.union(leading.join(sources, "key").where("source_id < doc_id").select(*match))
    return found.groupBy("doc_id", "source_id", "at", "there").agg(F.max("words").cast("int").alias("words"))


def _likely(matches: DataFrame) -> DataFrame:
    """Pairs of documents with chains of matches: places to begin at (anchors, four numbers a chain) and the pieces to compare."""
    names = ["doc_id", "source_id", "at", "there", "words"]

    def chains(rows: np.ndarray) -> Iterator[tuple[int, int, list[int], list[int]]]:
        edges = np.flatnonzero(np.append(True, (np.diff(rows[:2]) != 0).any(0)))
        for a, b in zip(edges.tolist(), [*edges[1:].tolist(), rows.shape[1]], strict=True):
            at, there, words = rows[2:, a:b]
            if words.max() < LEAST_SPAN and (b - a < LEAST_SEEDS or at[-1] - at[0] + SEED_WORDS < LEAST_SPAN):
                continue
            spans, covered = [], np.zeros(int(at[-1] - at[0] + words.max()), bool)
            for chain in best_chains(at, there):
                low, high = chain[0], chain[-1]
                size = words[chain].max()
                if size < LEAST_SPAN and (len(chain) < LEAST_SEEDS or at[high] - at[low] + size < LEAST_SPAN):
                    continue
                mine = covered[at[low] - at[0] : at[high] - at[0] + size]
                if not mine.all():
                    mine[:] = True
                    spans.append((at[low], at[high], there[low], there[high]))
            if spans:
                yield int(rows[0, a]), int(rows[1, a]), np.array(spans).ravel().tolist(), _needed(np.array(spans))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = np.zeros((len(names), 0), np.int64)
        for batch in batches:
            rows = np.concatenate([waiting, np.array([np.array(batch[c], np.int64) for c in names]).reshape(len(names), -1)], 1)
            last = int(np.searchsorted(rows[0], rows[0, -1])) if rows.shape[1] else 0
            waiting = rows[:, last:]
            if last:
                yield _batch(chains(rows[:, :last]), _PAIR)
        if waiting.shape[1]:
            yield _batch(chains(waiting), _PAIR)

    return matches.repartition("doc_id").sortWithinPartitions(*names).mapInArrow(read, _PAIR)


def _batch(rows: Iterator[tuple], schema: str) -> pa.RecordBatch:
    """Rows of whole numbers, lists of them and truth values as a batch."""
    kinds = {"long": pa.int64(), "array<int>": pa.list_(pa.int32()), "boolean": pa.bool_()}
    fields = [part.split() for part in schema.split(", ")]
    columns = list(zip(*rows, strict=True)) or [()] * len(fields)
    return pa.record_batch([pa.array(c, kinds[kind]) for c, (_, kind) in zip(columns, fields, strict=True)], names=[name for name, _ in fields])


def _side(parts: list[dict], side: int) -> list[tuple[np.ndarray, int]]:
    """The words of each version of a text, up to REACH after the last piece at hand, and the place of the first one."""
    versions = {}
    for p in parts:
        if p["side"] == side:
            versions.setdefault(p["version"], {})[p["piece"]] = p
    found = []
    for pieces in versions.values():
        total, low = next(iter(pieces.values()))["total"], min(pieces) * PIECE
        base = max(low - REACH, 0)
        words = np.full(min((max(pieces) + 1) * PIECE + REACH, total) - base, side, np.uint32)
        for k, p in pieces.items():
            here = np.frombuffer(p["words"], np.uint32)
            words[k * PIECE - base : k * PIECE - base + len(here)] = here
        found.append((words, base))
    return found


def _compared(pairs: DataFrame, pieces: DataFrame) -> DataFrame:
    """The pairs with their passages (four numbers each), and whether one may go on where no piece was at hand; pieces then has more."""
    wanted = pairs.select("doc_id", "source_id", "anchors", F.explode("pieces").alias("k"))
    side = F.col("k") % 2
    wanted = wanted.select("doc_id", "source_id", "anchors", side.alias("side"), F.when(side == 0, F.col("doc_id")).otherwise(F.col("source_id")).alias("of"), F.floor(F.col("k") / 2).cast("int").alias("piece"))
    there = wanted.join(pieces.withColumnRenamed("doc_id", "of"), ["of", "piece"])
    parts = there.groupBy("doc_id", "source_id").agg(F.first("anchors").alias("anchors"), F.collect_list(F.struct("side", "piece", "version", "total", "words")).alias("parts"))

    def passages(anchors: list[int], parts: list[dict]) -> tuple[list[int], list[int], bool]:
        found, reached, cut = [], [], False
        for x, x_base in _side(parts, 0):
            for y, y_base in _side(parts, 1):
                seen = []
                for start, end, low, high in np.array(anchors).reshape(-1, 4).tolist():
                    for at, there in ((start, low), (end, high)):
                        if any(a <= at < b and c <= there < d for a, b, c, d in seen) or not (0 <= at - x_base < len(x) and 0 <= there - y_base < len(y)):
                            continue
                        a, b, c, d, same = aligned(x, y, at - x_base, there - y_base)
                        cut |= any((w[max(p - REACH, 0) : p] == s).any() or (w[q : q + REACH] == s).any() for w, p, q, s in ((x, a, b, 0), (y, c, d, 1)))
                        seen.append((a + x_base, b + x_base, c + y_base, d + y_base))
                        if b - a >= MIN_WORDS and same >= MIN_ALIGNED * (b - a):
                            found.extend(seen[-1])
                reached += seen
        return found, _needed(np.array(reached + np.array(anchors).reshape(-1, 4).tolist()), 16) if cut else [], cut

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = ((r["doc_id"].as_py(), r["source_id"].as_py(), r["anchors"].as_py(), r["parts"].as_py()) for r in (dict(zip(batch.schema.names, v, strict=True)) for v in zip(*batch.columns, strict=True)))
            told = ((doc, source, anchors, *passages(anchors, parts)) for doc, source, anchors, parts in rows)
            yield _batch(((doc, source, anchors, more, found, cut) for doc, source, anchors, found, more, cut in told), f"{_PAIR}, passages array<int>, cut boolean")

    return parts.mapInArrow(read, f"{_PAIR}, passages array<int>, cut boolean")


def _passages(pairs: DataFrame, pieces: DataFrame) -> DataFrame:
    """The passages of likely pairs: doc_id, start, end, source_id, source_start and source_end."""
    pairs, done = stored(pairs), None
    while True:
        compared = stored(_compared(pairs, pieces))
        whole = compared.where("not cut").select("doc_id", "source_id", "passages")
        done = whole if done is None else done.union(whole)
        pairs = compared.where("cut").select("doc_id", "source_id", "anchors", "pieces")
        if pairs.isEmpty():
            break
    number = F.explode(F.expr("sequence(0, size(passages) - 4, 4)")).alias("k")
    told = done.where("size(passages) > 0").select("doc_id", "source_id", "passages", number)
    start, end, low, high = (F.col("passages")[F.col("k") + i].cast("long") for i in range(4))
    return told.select("doc_id", start.alias("start"), end.alias("end"), "source_id", low.alias("source_start"), high.alias("source_end"))


def shared_passages(documents: DataFrame) -> DataFrame:
    """Passages that a document shares with an earlier one: doc_id, start and end (words), and source_id, source_start and source_end.

    Each seed and each long run is matched with the first document that has it, so that matches
    grow with the texts, not with the square of a passage's copies. Where matches form a chain,
    the words themselves are compared from there on in both directions, as far as the texts go on
    alike. Seeds that no passage covers then are matched with all other documents that have them
    near each other. Of sources with the very same passage, the first is told. Texts that are null,
    empty or shorter than a passage have none. Rows with the same doc_id don't count for each
    other, and those without one take no part, as no passage could name them.
    """
    documents = documents.where("doc_id is not null")
    pieces, places = _pieces(documents), stored(_places(documents))
    passages = _passages(_likely(_first_matches(places)), pieces)
    further = _further_matches(stored(_open_seeds(places, passages)))
    passages = passages.union(_passages(_likely(further), pieces))
    source = F.struct("source_id", "source_start", "source_end")
    return passages.groupBy("doc_id", "start", "end").agg(F.min(source).alias("source")).select("doc_id", "start", "end", "source.*")
