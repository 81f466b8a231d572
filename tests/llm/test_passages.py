"""Shared passages: planted ones are found with small changes too, and unrelated texts stay apart."""

import numpy as np
from test_text_operators import documents

from shoplens.llm import passages


def test_chains_equal_a_plain_search():
    rng = np.random.default_rng(1)
    for _ in range(50):
        at, there = np.sort(rng.integers(0, 80, 12)), rng.integers(0, 80, 12)
        score = {}
        for i in np.lexsort((-there, at)):
            ahead = [score[j] - passages.GAP_COST * (at[i] - at[j] + there[i] - there[j]) for j in score if at[j] <= at[i] and there[j] < there[i]]
            score[i] = passages.SEED_SCORE + max([0, *ahead])
        best = passages.best_chains(at, there)[0]
        gaps = at[best[-1]] - at[best[0]] + there[best[-1]] - there[best[0]]
        assert abs(passages.SEED_SCORE * len(best) - passages.GAP_COST * gaps - max(score.values())) < 1e-9


def test_planted_passages(spark):
    rng = np.random.default_rng(2)
    words = lambda n: [f"w{k}" for k in rng.integers(0, 10**6, n)]
    passage = words(60)
    changed = [*passage[:30], "other", *passage[31:]]
    rows = [(i, " ".join(words(100) + part + words(80))) for i, part in enumerate([passage, passage, [], changed, passage[:12], passage])]
    rows += [(10, None), (11, ""), (12, " ".join(passage)), (13, "one two"), (13, "one two")]
    found = passages.shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.source_id) for r in found} == {(1, 0), (3, 0), (5, 0), (12, 0)}
    for r in found:
        low, high = (0, 60) if r.doc_id == 12 else (100, 160)
        assert low <= r.start <= low + 8 and high - 8 <= r.end <= high and 100 <= r.source_start and r.source_end <= 160


def random_words(rng, n):
    return [f"w{k}" for k in rng.integers(0, 10**6, n)]


def found_in(spark, texts):
    rows = [(i, " ".join(text)) for i, text in enumerate(texts)]
    return passages.shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()


def test_passage_of_lines_that_earlier_documents_have(spark):
    rng = np.random.default_rng(3)
    lines = [random_words(rng, 30) for _ in range(4)]
    texts = [random_words(rng, 50) + line + random_words(rng, 50) for line in lines]
    texts += [random_words(rng, 40) + sum(lines, []) + random_words(rng, 40) for _ in range(2)]
    found = found_in(spark, texts)
    assert {(r.doc_id, r.start, r.end, r.source_id, r.source_start, r.source_end) for r in found} == {(5, 40, 160, 4, 40, 160)}


def test_copies_of_texts_that_repeat_themselves(spark):
    rng = np.random.default_rng(4)
    line = random_words(rng, 12)
    text = random_words(rng, 20) + line * 40 + random_words(rng, 20)
    found = found_in(spark, [text, text])
    assert (0, len(text), 0, len(text)) in {(r.start, r.end, r.source_start, r.source_end) for r in found}


def test_long_passage_beyond_the_first_pieces(spark):
    rng = np.random.default_rng(5)
    halves = [random_words(rng, 2000) for _ in range(2)]
    texts = [*halves, random_words(rng, 40) + sum(halves, []), sum(halves, []) + random_words(rng, 40)]
    found = found_in(spark, texts)
    assert (3, 0, 4000, 2, 40, 4040) in {(r.doc_id, r.start, r.end, r.source_id, r.source_start, r.source_end) for r in found}


def test_passages_with_one_word_in_ten_changed(spark):
    rng = np.random.default_rng(6)
    texts = []
    for _ in range(100):
        passage = random_words(rng, 60)
        changed = [w if rng.random() >= 0.1 else "other" for w in passage]
        texts += [random_words(rng, 80) + part + random_words(rng, 80) for part in (passage, changed)]
    found = {r.doc_id: r for r in found_in(spark, texts)}
    assert len(found) >= 95 and all(r.source_id == r.doc_id - 1 for r in found.values())
    assert sum(r.start <= 85 and r.end >= 135 for r in found.values()) >= 90


def test_equal_gaps_with_other_words_are_no_copies(spark):
    rng = np.random.default_rng(7)
    frame = [random_words(rng, 8) for _ in range(6)]
    texts = [sum((part + random_words(rng, 10) for part in frame), []) for _ in range(2)]
    assert not found_in(spark, texts)


def test_passages_reach_to_their_ends(spark):
    rng = np.random.default_rng(8)
    parts = [random_words(rng, 50) for _ in range(20)]
    texts = [random_words(rng, 30) + part + random_words(rng, 30) for part in parts for _ in range(2)]
    found = found_in(spark, texts)
    assert len(found) == 20 and all((r.start, r.end, r.source_start, r.source_end) == (30, 80, 30, 80) for r in found)


def test_all_tables_run(documents):
    found = passages.shared_passages(documents).collect()
    assert all(r.source_id < r.doc_id and r.end - r.start >= passages.MIN_WORDS for r in found)


def test_changed_passages_of_phrases_that_other_documents_have_first(spark):
    rng = np.random.default_rng(9)
    for times in (1, passages.FEW + 4):
        phrases = [random_words(rng, 9) for _ in range(8)]
        texts = [random_words(rng, 50) + phrase + random_words(rng, 50) for phrase in phrases for _ in range(times)]
        # Between the phrases, each text has a word of its own.
        texts += [random_words(rng, 40) + sum((phrase + random_words(rng, 1) for phrase in phrases), []) + random_words(rng, 40) for _ in range(2)]
        last = len(texts) - 1
        found = found_in(spark, texts)
        assert {(r.doc_id, r.source_id) for r in found} == {(last, last - 1)}
        assert any(r.start == 40 and r.end == 119 and r.source_start == 40 for r in found)
