"""The highest inner products of each query with all vectors, exactly, by adding up postings."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.meeting import each_with_each

#: An entry x counts as the integer floor(SCALE * x).
SCALE = 1024
#: Vectors, and queries, that meet in one task.
SHARD_ROWS, BLOCK_ROWS = 8192, 8192


def postings(vectors: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Dimension, row and weight of all entries but zeros."""
    column = vectors.combine_chunks()
    sizes = np.array(column.value_lengths(), np.int64)
    rows = np.repeat(np.arange(len(sizes)), sizes)
    dimensions = np.arange(len(rows)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    weights = np.array(column.flatten(), np.int64)
    there = weights != 0
    return dimensions[there], rows[there], weights[there]


def highest(scores: np.ndarray, count: int) -> np.ndarray:
    """Places of the `count` highest scores, of equal ones the first, in no particular order."""
    if len(scores) <= count:
        return np.arange(len(scores))
    least = np.partition(scores, -count)[-count]
    above = np.flatnonzero(scores > least)
    return np.concatenate([above, np.flatnonzero(scores == least)[: count - len(above)]])


def top_scores(vectors: DataFrame, is_query: Column, count: int = 10) -> DataFrame:
    """The `count` highest inner products of each query: query_id, rank (from 1), vec_id and score.

    `vectors` has vec_id and embedding, whose entries are scaled to integers. The rows where
    `is_query` holds are the queries, all rows but the query's own the candidates; ties go to the
    smaller vec_id. Vectors that are null or hold null or non-finite entries take no part, nor do
    rows without vec_id. A shorter vector counts as having zeros at its end. If a vec_id is
    repeated, the highest score of its rows counts. Scores have to fit in a long.

    Each dimension has the list of the vectors that are not zero there. A query adds its weight
    times each of its dimensions' lists to an array with the scores of all vectors of the shard.
    """
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    integers = F.transform("embedding", lambda x: F.floor(x * SCALE)).alias("embedding")
    asked = F.coalesce(is_query, F.lit(False)).alias("asked")
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), asked)
    rows = rows.where(whole & F.col("vec_id").isNotNull()).select("vec_id", integers, "asked")

    def added(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        candidates = candidates.sort_by("vec_id")
        ids, first = np.unique(np.array(candidates["vec_id"]), return_index=True)
        dimensions, holders, weights = postings(candidates["embedding"])
        order = np.argsort(dimensions, kind="stable")
        lists = {}
        for part in np.split(order, np.flatnonzero(np.diff(dimensions[order])) + 1) if len(order) else []:
            # A list of all vectors needs no places.
            places = slice(None) if len(part) == candidates.num_rows else holders[part]
            lists[int(dimensions[part[0]])] = places, weights[part]
        found = []
        query_ids = np.array(queries["vec_id"])
        asked, at, factors = postings(queries["embedding"])
        begins = np.searchsorted(at, np.arange(len(query_ids) + 1))
        for q, query_id in enumerate(query_ids):
            scores = np.zeros(candidates.num_rows, np.int64)
            own = slice(begins[q], begins[q + 1])
            for dimension, factor in zip(asked[own].tolist(), factors[own], strict=True):
                if dimension in lists:
                    places, values = lists[dimension]
                    scores[places] += factor * values
            if len(ids) < len(scores):
                scores = np.maximum.reduceat(scores, first)
            best = highest(scores, count + 1)  # one more, as the query itself may be among them
            best = best[ids[best] != query_id]
            found.append((np.full(len(best), query_id), ids[best], scores[best]))
        columns = [np.concatenate(x) for x in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))

    found = each_with_each(
        rows.select("vec_id", "embedding"), rows.where("asked").select("vec_id", "embedding"), "vec_id", "vec_id",
        SHARD_ROWS, BLOCK_ROWS, added, "query_id long, vec_id long, score long",
    )
    pairs = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return pairs.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
