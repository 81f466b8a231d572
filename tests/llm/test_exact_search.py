"""Exact searches, of vectors and of documents, against scoring every row in plain Python."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from shoplens.llm import exact_search, lexical_search

VECTORS = "vec_id long, embedding array<double>, score string, asked int"


def plain_scores(rows, step, count):
    """Each query's best by the definition; of a repeated vec_id, the highest score of its rows."""
    kept = [(i, [math.floor(1024 * c) for c in e]) for i, e in rows if i is not None and e is not None and all(c is not None and math.isfinite(c) for c in e)]
    found = {}
    for q, a in kept:
        if q % step == 0:
            own = found.setdefault(q, {})
            for i, b in kept:
                if i != q:
                    own[i] = max(own.get(i, -(1 << 63)), sum(x * y for x, y in zip(a, b)))
    return {(q, rank): x for q, own in found.items() for rank, x in enumerate(sorted(own.items(), key=lambda x: (-x[1], x[0]))[:count], 1)}


@pytest.fixture(params=[(8192, 8192), (7, 3)])
def sizes(request, monkeypatch):
    """Tasks that hold all rows, and ones that hold a few."""
    monkeypatch.setattr(exact_search, "SHARD_ROWS", request.param[0])
    monkeypatch.setattr(exact_search, "BLOCK_ROWS", request.param[1])


def by_rank(rows):
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in rows.collect()}
    return found


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_given_vectors(spark, folder):
    table = spark.read.parquet(f"{data_dir(folder)}/embeddings.parquet")
    got = by_rank(exact_search.top_scores(table, F.col("vec_id") % 100 == 0))
    assert got == plain_scores([(r.vec_id, r.embedding) for r in table.collect()], 100, 10)


def test_odd_vectors(spark, sizes):
    rng = np.random.default_rng(5)
    rows = [(i, [float(x) for x in rng.integers(-2, 3, 4)]) for i in range(60)] + [(i, [1.0, 0.0, 0.0, 1.0]) for i in range(60, 90)]
    rows += [(7, [9.0, 9.0, 9.0, 9.0]), (7, [0.0] * 4), (10, [-3.0, 1.0, 0.0, 0.0]), (None, [50.0] * 4), (91, None), (92, [1.0, None]), (93, [float("nan")] * 4), (94, [float("-inf")] * 4), (95, []), (96, [2.0]), (97, [0.0] * 4)]
    table = spark.createDataFrame([(i, e, "x", 1) for i, e in rows], VECTORS)
    assert by_rank(exact_search.top_scores(table, F.col("vec_id") % 10 == 0)) == plain_scores(rows, 10, 10)
    assert by_rank(exact_search.top_scores(table, F.col("vec_id") % 10 == 0, 100)) == plain_scores(rows, 10, 100)
    assert exact_search.top_scores(table.limit(0), F.col("vec_id") == 0).collect() == []


TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def plain_ranking(documents, items, count):
    held = [(i, Counter(terms(t))) for i, t in documents]
    held = [(i, c) for i, c in held if c]
    texts, length = len(held), sum(c.total() for _, c in held)
    holders = Counter(t for _, c in held for t in c)
    asked = {}
    for item, text in items:
        asked.setdefault(item, set()).update(terms(text))
    found = {}
    for item, own in asked.items():
        scores = []
        for i, c in held:
            m = 50 + 50 * c.total() * texts // length
            score = sum(math.floor(1000 * math.log((2 * texts + 2) / (2 * holders[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * m)) for t in own if t in c)
            if score > 0 and i is not None:
                scores.append((-score, i))
        for rank, (score, i) in enumerate(sorted(scores)[:count], 1):
            found[item, rank] = i, -score
    return found


def ranking(spark, documents, items, count=50):
    rows = lexical_search.search_documents(documents, items, count).collect()
    found = {(r.item_id, r["rank"]): (r.doc_id, r.score) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_given_documents(spark, folder):
    documents, items = (spark.read.parquet(f"{data_dir(folder)}/{name}.parquet") for name in ("documents", "benchmark"))
    wanted = plain_ranking([(r.doc_id, r.text) for r in documents.collect()], [(r.item_id, r.text) for r in items.collect()], 50)
    assert ranking(spark, documents, items) == wanted


@pytest.mark.parametrize("shard, block, opened", [(8192, 1024, 256), (5, 2, 1)])
def test_odd_documents(spark, monkeypatch, shard, block, opened):
    for name, value in (("SHARD_DOCUMENTS", shard), ("BLOCK_ITEMS", block), ("OPENED", opened)):
        monkeypatch.setattr(lexical_search, name, value)
    texts = [None, "", " \n", "?!", "One two", "one TWO three", "É é été", "été ÉTÉ x\x7fy", "a" * 30_000, "w one " * 4000, "x_y-z 12", "12 12 12"] + ["one copy of this text"] * 20
    documents = [(i, t) for i, t in enumerate(texts)] + [(None, "one two three"), (5, "one other two"), (4, "One two")]
    items = [(1, "one two"), (1, "three"), (2, "É nothing"), (3, None), (4, "..."), (None, "12 x"), (5, "copy this"), (5, "copy this"), (6, "absent")]
    rows = spark.createDataFrame([(i, t, 1, "x", 0) for i, t in documents], "doc_id long, text string, length int, terms string, rank int")
    asked = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, score int")
    for count in (3, 50):
        assert ranking(spark, rows, asked, count) == plain_ranking(documents, items, count)
    assert ranking(spark, rows.limit(0), asked) == ranking(spark, rows, asked.limit(0)) == {}
