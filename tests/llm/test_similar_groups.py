"""Groups of near copies against a comparison of all pairs of sets."""

import re
from itertools import combinations

import numpy as np
import pytest
from test_text_operators import documents

from shoplens.llm import components, similar
from shoplens.llm.components import connected_components
from shoplens.llm.stored import stored


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def plain_groups(rows):
    """(doc_id, set size, least linked doc_id) of (doc_id, text) rows."""
    sets = [shingles(t) for _, t in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    for a, b in combinations(range(len(rows)), 2):
        x, y = sets[a], sets[b]
        if x and y and 4 * min(len(x), len(y)) >= 3 * max(len(x), len(y)):
            common = len(x & y)
            if 100 * common >= 75 * (len(x) + len(y) - common):
                root[find(a)] = find(b)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        least[find(i)] = min(doc_id, least.get(find(i), doc_id))
    return sorted((doc_id, len(sets[i]), least[find(i)]) for i, (doc_id, _) in enumerate(rows))


def test_groups_equal_all_pairs(documents):
    got = sorted(tuple(r) for r in similar.similar_groups(documents).collect())
    assert got == plain_groups([(r.doc_id, r.text) for r in documents.select("doc_id", "text").collect()])


def drifting_texts():
    """Made-up texts: chains in which each differs a little from the last, and many that share one passage."""
    rng = np.random.default_rng(5)
    word = lambda: "w" + str(rng.integers(10**6))
    passage, out = [word() for _ in range(60)], []
    for _ in range(4):
        words = [word() for _ in range(150)]
        for _ in range(40):
            words = list(words)
            for at in rng.integers(0, len(words), rng.integers(1, 5)):
                words[at] = word()
            out.append(" ".join(words))
    out += [" ".join(passage + [word() for _ in range(rng.integers(3, 30))]) for _ in range(150)]
    return [(i, t) for i, t in enumerate(out)]


@pytest.mark.parametrize("points", [20_000, 16])
def test_chains_of_copies_and_shared_passages(spark, monkeypatch, points):
    monkeypatch.setattr(similar, "TREE_POINTS", points)
    rows = drifting_texts()
    got = sorted(tuple(r) for r in similar.similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert got == plain_groups(rows)


def test_components_of_a_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(50)] + [(99, 98), (7, 7)], "a long, b long")
    assert {r.node: r.root for r in connected_components(links).collect()} == {i: 0 for i in range(1, 51)} | {99: 98}


def test_documents_without_an_id(spark):
    text = "one two three four five six seven eight nine ten"
    rows = spark.createDataFrame([(None, text), (3, text), (5, text), (None, "other"), (None, "other"), (7, None)], "doc_id long, text string")
    groups = sorted(((r.doc_id or 0), r.n_shingles, r.component_id) for r in similar.similar_groups(rows).collect() if r.doc_id)
    assert groups == [(3, 6, 3), (5, 6, 3), (7, 0, 7)]
    kept = {(r.doc_id, r.text) for r in similar.one_of_each_group(rows).collect()}
    assert kept == {(3, text), (7, None), (None, text), (None, "other")}


def test_tables_grow_with_the_texts_that_nearly_link(spark, monkeypatch):
    """Made-up texts that all share a little less than a link takes: no step writes their pairs."""
    rng = np.random.default_rng(7)
    words = lambda n: [f"w{k}" for k in rng.integers(10**9, size=n)]
    passage, counts = words(124), []

    def counted(rows):
        kept = stored(rows)
        counts.append(kept.count())
        return kept

    for module in (similar, components):
        monkeypatch.setattr(module, "stored", counted)
    rows = [(i, " ".join(passage + words(21))) for i in range(400)]
    got = similar.similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(tuple(r) for r in got) == [(i, 141, i) for i in range(400)]
    assert max(counts) <= 20 * len(rows)
