"""Removal of repeated bytes against a plain search for every string of 50 bytes."""

import hashlib
import tracemalloc

import numpy as np
import pytest
from test_text_operators import documents

from shoplens.llm import repeats, suffixes
from shoplens.llm import text as tx


@pytest.mark.parametrize("seed", range(8))
def test_suffix_array_and_common_prefixes(seed):
    rng = np.random.default_rng(seed)
    data = np.concatenate([rng.integers(0, 1 + seed, 300), np.full(90, 7), np.tile(rng.integers(0, 3, 5), 30), rng.integers(250, 256, 200)]).astype(np.uint8)
    data = np.concatenate([data, data[100:500], np.full(seed, 255)]).astype(np.uint8)
    hashes, raw = tx.prefix_hashes(data), data.tobytes()
    order = suffixes.suffix_array(data, hashes, 50)
    assert sorted(order) == list(range(len(data)))
    heads = [raw[i : i + 50] for i in order]
    assert heads == sorted(heads)
    shared = suffixes.common_prefixes(order, hashes, len(data), 50)
    for a, b in zip(order, order[1:]):
        wanted = next((k for k in range(50) if raw[a + k : a + k + 1] != raw[b + k : b + k + 1] or a + k >= len(raw)), 50)
        assert shared[b] == wanted


def plain_report(rows):
    first = {}
    for doc_id, text in rows:
        for i in range(len(text) - 49):
            first[text[i : i + 50]] = min(doc_id, first.get(text[i : i + 50], doc_id))
    out = []
    for doc_id, text in rows:
        gone = np.zeros(len(text) + 1, bool)
        for i in range(len(text) - 49):
            if first[text[i : i + 50]] < doc_id:
                gone[i : i + 50] = True
        kept = bytes(b for b, g in zip(text, gone) if not g)
        out.append((doc_id, len(text), int(gone.sum()), int((np.diff(np.append(False, gone).astype(int)) == 1).sum()), hashlib.sha256(kept).hexdigest()))
    return sorted(out)


def test_report_equals_plain_search(documents):
    got = sorted(tuple(r) for r in repeats.repeats_report(documents).collect())
    assert got == plain_report([(r.doc_id, (r.text or "").encode()) for r in documents.select("doc_id", "text").collect()])


def test_short_overlaps_and_periodic_texts(spark):
    rng = np.random.default_rng(3)
    base = "".join(map(chr, rng.integers(97, 123, 400)))
    rows = [(5, base), (9, "é" + base[100:149] + "X" + base[200:250] + "Y" + base[300:351]), (7, "ab" * 6000), (8, "b" + "ab" * 40), (3, "z" * 49), (4, "z" * 50), (6, "z" * 9000), (9, base[:60]), (9, base[:60])]
    frame = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, n_chars int")
    assert sorted(tuple(r) for r in repeats.repeats_report(frame).collect()) == plain_report([(i, t.encode()) for i, t in rows])
    left = {(r.doc_id, r.text) for r in repeats.without_repeats(frame).collect()}
    assert (5, base) in left and (9, "é" + base[100:149] + "XY") in left and not any(i == 6 for i, _ in left)


def test_memory_of_a_shard():
    rng = np.random.default_rng(9)
    pieces = [bytes(rng.integers(97, 123, 90, np.uint8)) for _ in range(repeats.SHARD_PIECES)]
    tracemalloc.start()
    repeats.repeated_in_shard(pieces, np.arange(len(pieces)))
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 48 << 20
