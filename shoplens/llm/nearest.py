"""Approximate nearest neighbours by largest inner product, with multiprobe p-stable hashing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Hash tables, hash functions of each, and the width of a hash function's cells.
TABLES = 2
FUNCTIONS = 7
WIDTH = 2.0
#: Cells of a function are numbered -1, 0 and 1, the outer ones without end; so a table has at most 3 ** FUNCTIONS buckets.
_CELLS = 3
#: A query visits buckets, likeliest first, until they hold this share of all vectors.
VISITED = 0.6
#: Rows of one shard of a table, and queries that are compared with it at once.
SHARD_ROWS = 10_000
QUERY_ROWS = 4_000


class Hashing:
    """p-stable hash functions: a random projection, shifted and cut into cells of equal width.

    Vectors get one coordinate more, which brings all to the length of the longest; then the
    nearest by distance have the largest inner product.
    """

    def __init__(self, dimension: int, longest: float, tables: int = TABLES):
        rng = np.random.default_rng(11)
        self.longest = longest
        self.axes = rng.normal(size=(tables, dimension + 1, FUNCTIONS))
        self.shifts = rng.uniform(0, 1, (tables, FUNCTIONS)) + 0.5 * (_CELLS % 2) - 0.5

    def _projected(self, vectors: np.ndarray, lengthen: bool) -> np.ndarray:
        scaled = vectors / (self.longest if lengthen else np.linalg.norm(vectors, axis=1, keepdims=True))
        rest = np.sqrt(np.clip(1 - (scaled**2).sum(1, keepdims=True), 0, 1)) if lengthen else np.zeros((len(vectors), 1))
        return np.einsum("nd,tdk->tnk", np.hstack([scaled, rest]), self.axes) / WIDTH + self.shifts[:, None]

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Bucket of each vector (columns) in each table (rows)."""
        cells = np.clip(np.floor(self._projected(vectors, True)), -1, 1).astype(np.int64) + 1
        return cells @ _CELLS ** np.arange(FUNCTIONS)

    def distances(self, queries: np.ndarray, table: int, buckets: np.ndarray) -> np.ndarray:
        """Squared distance from each query to each bucket's cells: the less, the likelier a neighbour lies there."""
        places = self._projected(queries, False)[table]
        total = np.zeros((len(queries), len(buckets)))
        for k in range(FUNCTIONS):
            cell = buckets // _CELLS**k % _CELLS - 1
            low = np.where(cell == -1, -np.inf, cell)
            high = np.where(cell == 1, np.inf, cell + 1)
            total += np.maximum(0, np.maximum(low - places[:, k : k + 1], places[:, k : k + 1] - high)) ** 2
        return total


def _matrix(column: pa.Array) -> np.ndarray:
    return np.array(column.flatten(), np.float64).reshape(len(column), -1)


def _shards(counts: list[tuple[int, int, int]]) -> dict[tuple[int, int], tuple[int, int]]:
    """First shard and number of shards of each (table, bucket); small buckets share one, large ones have several."""
    placed, shard, filled, last = {}, -1, SHARD_ROWS, -1
    for table, bucket, n in sorted(counts):
        parts = -(-n // SHARD_ROWS)
        if parts > 1 or filled + n > SHARD_ROWS or table != last:
            shard, filled = shard + 1, 0
        placed[table, bucket] = shard, parts
        shard, filled, last = shard + parts - 1, filled + n if parts == 1 else SHARD_ROWS, table
    return placed


def _best(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, count: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Each query's nearest by exact inner products; of equal vectors only the least ids can be among them."""
    order = np.lexsort((ids, *vectors.T[:2]))
    vectors, ids = vectors[order], ids[order]
    distinct, first = np.unique(vectors, axis=0, return_inverse=True)
    members = np.lexsort((ids, first.ravel()))
    ends = np.cumsum(np.bincount(first.ravel(), minlength=len(distinct)))
    begins = np.concatenate([[0], ends[:-1]])
    for at in range(0, len(queries), 500):
        scores = queries[at : at + 500] @ distinct.T
        # All that come up to the last place stay, as ids decide between equal scores; the products above are rounded.
        place = max(len(distinct) - count - 1, 0)
        least = np.partition(scores, place, axis=1)[:, place]
        least -= 1e-9 * np.abs(scores).max(1)
        for q, own_scores, enough in zip(range(at, at + len(scores)), scores, least, strict=True):
            chosen = np.flatnonzero(own_scores >= enough)
            exact = (distinct[chosen] * queries[q]).sum(1)
            own = [ids[members[begins[c] : min(ends[c], begins[c] + count + 1)]] for c in chosen]
            each = np.repeat(exact, [len(x) for x in own])
            all_ids = np.concatenate(own)
            each, all_ids = each[all_ids != query_ids[q]], all_ids[all_ids != query_ids[q]]
            best = np.lexsort((all_ids, -each))[:count]
            yield np.full(len(best), query_ids[q]), all_ids[best], each[best]


def nearest_vectors(embeddings: DataFrame, is_query: Column, count: int = 20) -> DataFrame:
    """The `count` nearest found for each query: query_id, rank (from 1), vec_id and score.

    `embeddings` has vec_id and embedding; the rows where `is_query` holds are the queries, all
    rows but the query's own the candidates. Score is the inner product in double precision;
    ties go to the smaller vec_id. Null vectors, zero ones, ones with null or non-finite
    components, and those of another length than most take no part. Buckets are gathered in
    shards of a bounded size, and a query goes to the shards with the buckets that it visits.
    """
    vector = F.col("embedding").cast("array<double>")
    usable = embeddings.select("vec_id", vector.alias("embedding"), is_query.alias("is_query")).where(
        F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    )
    squares = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x)
    facts = usable.agg(F.mode(F.size("embedding"), True).alias("dimension"), F.max(squares).alias("longest")).first()
    schema = "query_id long, rank int, vec_id long, score double"
    if facts.dimension is None:
        return embeddings.sparkSession.createDataFrame([], schema)
    usable = usable.where(F.size("embedding") == facts.dimension)
    hashing = Hashing(facts.dimension, float(np.sqrt(facts.longest)))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                for table, buckets in enumerate(hashing.buckets(_matrix(batch["embedding"]))):
                    yield pa.record_batch({"table": pa.array(np.full(len(buckets), table, np.int32)), "bucket": pa.array(buckets)})

    counts = [tuple(r) for r in usable.select("embedding").mapInArrow(hashed, "table int, bucket long").groupBy("table", "bucket").count().collect()]
    shards = _shards(counts)
    total = sum(n for table, _, n in counts if table == 0)
    blocks = max(1, -(-usable.where("is_query").count() // QUERY_ROWS))

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            ids = np.array(batch["vec_id"])
            for table, buckets in enumerate(hashing.buckets(_matrix(batch["embedding"]))):
                values, at = np.unique(buckets, return_inverse=True)
                first = np.array([shards[table, int(b)] for b in values])[at]
                chosen = first[:, 0] + ids % first[:, 1]
                for block in range(blocks):
                    yield pa.record_batch({"shard": pa.array(chosen), "block": pa.array(np.full(len(ids), block)), "vec_id": batch["vec_id"], "embedding": batch["embedding"]})

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        directory = []
        for table in range(TABLES):
            own = [(b, n) for t, b, n in sorted(counts) if t == table]
            directory.append((np.array([b for b, _ in own]), np.array([n for _, n in own])))
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                part = batch.slice(start, 200)
                queries = _matrix(part["embedding"])
                visits = [set() for _ in range(len(queries))]
                for table, (buckets, sizes) in enumerate(directory):
                    order = np.argsort(hashing.distances(queries, table, buckets), axis=1, kind="stable")
                    held = np.cumsum(sizes[order], axis=1)
                    for q, visited in enumerate(1 + (held < VISITED * total).sum(1)):
                        for b in buckets[order[q, :visited]].tolist():
                            first, parts = shards[table, b]
                            visits[q].update(range(first, first + parts))
                rows = np.repeat(np.arange(len(queries)), [len(v) for v in visits])
                taken = part.take(pa.array(rows))
                yield pa.record_batch({"shard": pa.array([s for v in visits for s in sorted(v)], pa.int64()), "block": pa.array(np.array(taken["vec_id"]) // 20 % blocks), "vec_id": taken["vec_id"], "embedding": taken["embedding"]})

    def compared(rows: pa.Table, queries: pa.Table) -> pa.Table:
        found = []
        if rows.num_rows and queries.num_rows:
            pick = lambda t: (_matrix(t["embedding"].combine_chunks()), np.array(t["vec_id"]))
            found = list(_best(*pick(queries), *pick(rows), count))
        columns = [np.concatenate(x) for x in zip(*found, strict=True)] if found else [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))

    placed = "shard long, block long, vec_id long, embedding array<double>"
    own = ["vec_id", "embedding"]
    index = usable.select(*own).mapInArrow(dealt, placed).groupBy("shard", "block")
    queries = usable.where("is_query").select(*own).mapInArrow(asked, placed).groupBy("shard", "block")
    found = index.cogroup(queries).applyInArrow(compared, "query_id long, vec_id long, score double").dropDuplicates(["query_id", "vec_id"])
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
