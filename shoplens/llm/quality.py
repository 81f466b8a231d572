"""Tell running text from junk: counts of each text and its distance from its language."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm import text as tx
from shoplens.llm.columns import using
from shoplens.llm.stored import stored

#: A text with fewer words is rejected, and isn't compared with its language.
MIN_WORDS = 50
#: Percent of words that may lie in three-word windows found again in the text.
MAX_REPEATED = 50
#: Largest Jensen-Shannon distances (0 to 1) from the language's character classes and common words.
MAX_CLASS_DISTANCE = 0.3
MAX_WORD_DISTANCE = 0.45
#: Common words of a language that the histograms tell apart, and the least share of all its words that each has.
COMMON_WORDS = 40
COMMON_SHARE = 0.001
#: Bytes of text that are read at once.
SLICE_BYTES = 1 << 19

#: Class of each byte: lower case, upper case, digit, sentence mark, symbol, white space, control, begin of a longer character; -1 within one.
_CLASSES = 8
_CLASS = np.full(256, 4, np.int64)
_CLASS[:32] = 6
_CLASS[127] = 6
_CLASS[tx.SPACE] = 5
_CLASS[97:123] = 0
_CLASS[65:91] = 1
_CLASS[48:58] = 2
_CLASS[np.frombuffer(b".,;:!?'\"()-", np.uint8)] = 3
_CLASS[128:192] = -1
_CLASS[192:] = 7
_SYMBOL = np.zeros(256, bool)
_SYMBOL[np.frombuffer(b"#*$%&|<>", np.uint8)] = True


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many flags are set within each text."""
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])


def _owners(offsets: np.ndarray) -> np.ndarray:
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def _classes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Characters of each class (columns) in each text (rows)."""
    kinds = _CLASS[data]
    whole = kinds >= 0
    cells = _owners(offsets)[whole] * _CLASSES + kinds[whole]
    return np.bincount(cells, minlength=(len(offsets) - 1) * _CLASSES).reshape(-1, _CLASSES)


def _again(owners: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Flags of values that an earlier place of the same owner has, and of those that any other has."""
    order = np.lexsort((values, owners))
    same = (values[order][1:] == values[order][:-1]) & (owners[order][1:] == owners[order][:-1])
    later, any_other = np.zeros(len(values), bool), np.zeros(len(values), bool)
    later[order[1:][same]] = True
    any_other[order[1:][same]] = True
    any_other[order[:-1][same]] = True
    return later, any_other


def text_counts(data: np.ndarray, offsets: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
    """Counts of each text by name, the hashes of all words, and each text's first word."""
    starts, ends, first = tx.words(data, offsets)
    sums = tx.prefix_hashes(data)
    words = tx.span_hashes(sums, starts, ends)
    texts = len(offsets) - 1
    # Lines end at each \n and at the end of each text.
    breaks = np.flatnonzero(data == 10)
    owner = np.searchsorted(offsets, breaks, "right") - 1
    line_starts = np.concatenate([offsets[:-1], breaks + 1])
    line_ends = np.concatenate([breaks, offsets[1:]])
    line_owner = np.concatenate([np.arange(texts), owner])
    line_starts, line_ends = np.sort(line_starts, kind="stable"), np.sort(line_ends, kind="stable")
    line_owner.sort(kind="stable")
    held = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    repeated_lines, _ = _again(line_owner[held], tx.span_hashes(sums, line_starts[held], line_ends[held]))
    # Three-word windows within one text.
    word_owner = np.repeat(np.arange(texts), np.diff(first))
    windows = np.flatnonzero(word_owner[2:] == word_owner[:-2]) if len(words) > 2 else np.zeros(0, np.int64)
    three = tx.mix(words[windows] + tx.mix(words[windows + 1] + tx.mix(words[windows + 2]))) if len(windows) else np.zeros(0, np.uint64)
    _, found = _again(word_owner[windows], three)
    covered = np.zeros(len(words) + 2, bool)
    for k in range(3):
        covered[windows[found] + k] = True
    inside = ~tx.SPACE[data] & ((data & 0xC0) != 0x80)
    counts = {
        "n_words": np.diff(first),
        "word_chars": _per_text(inside, offsets),
        "n_symbols": _per_text(_SYMBOL[data], offsets),
        "n_dup_lines": np.bincount(line_owner[held][repeated_lines], minlength=texts),
        "n_repeat_words": _per_text(covered[: len(words)], first),
    }
    return counts, words, first


def divergence(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (0 to 1) of each row's distribution from the reference."""
    p = counts / np.maximum(counts.sum(1, keepdims=True), 1)
    q = reference / max(reference.sum(), 1)
    middle = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        left = np.where(p > 0, p * np.log2(p / middle), 0).sum(1)
        right = np.where(q > 0, q * np.log2(q / middle), 0).sum(1)
    return np.sqrt(np.clip((left + right) / 2, 0, 1))


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, np.ndarray, np.ndarray, np.ndarray]]:
    """Slice by slice, each language with its texts' characters by class, and all their words with each one's share of its text.

    Texts of fewer than MIN_WORDS words are left out.
    """
    for batch in batches:
        langs = batch["lang"].fill_null("").to_numpy(zero_copy_only=False)
        for rows, data, offsets in tx.slices(pa.array(range(batch.num_rows)), batch["text"], SLICE_BYTES):
            starts, ends, first = tx.words(data, offsets)
            words = tx.span_hashes(tx.prefix_hashes(data), starts, ends).view(np.int64)
            counts = np.diff(first)
            shares = np.repeat(1 / np.maximum(counts, 1), counts)
            classes = _classes(data, offsets)
            for lang in set(langs[rows]):
                own = (langs[rows] == lang) & (counts >= MIN_WORDS)
                if own.any():
                    mine = np.repeat(own, counts)
                    yield lang, classes[own], words[mine], shares[mine]


def _noted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Weights of each language's classes, its number of texts ("all"), and the words with half of COMMON_SHARE in a slice."""
    for lang, classes, words, shares in _by_language(batches):
        values, at = np.unique(words, return_inverse=True)
        weight = np.bincount(at, shares)
        often = weight >= len(classes) * COMMON_SHARE / 2
        by_class = (classes / np.maximum(classes.sum(1, keepdims=True), 1)).sum(0)
        kinds = ["class"] * _CLASSES + ["word"] * int(often.sum()) + ["all"]
        yield pa.record_batch({
            "lang": pa.array([lang] * len(kinds)), "kind": pa.array(kinds),
            "item": pa.array(np.concatenate([np.arange(_CLASSES), values[often], [0]])), "weight": pa.array(np.concatenate([by_class, weight[often], [len(classes)]])),
        })


def language_references(documents: DataFrame) -> dict[str, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per language: its character classes, its common words' hashes, and their counts with all others' last.

    All documents of at least MIN_WORDS words count, each by its shares, so that no long text
    outweighs the others. A null language is one of its own. A word with COMMON_SHARE of a
    language has at least half of that in the slices where it is frequent. So a first pass finds
    all that may be common, 2 / COMMON_SHARE words at most, and a second one weighs them in all texts.
    """
    texts = documents.select("text", "lang")
    noted = stored(texts.mapInArrow(_noted, "lang string, kind string, item long, weight double").groupBy("lang", "kind", "item").agg(F.sum("weight").alias("weight")))
    classes: dict[str, dict[int, float]] = {}
    for r in noted.where("kind = 'class'").collect():
        classes.setdefault(r.lang, {})[r["item"]] = r.weight
    sizes = noted.where("kind = 'all'").select("lang", F.col("weight").alias("texts"))
    number = {r.lang: r.texts for r in sizes.collect()}
    maybe: dict[str, list[int]] = {}
    # Sums are rounded, so the bound is a little lower.
    for r in noted.where("kind = 'word'").join(sizes, "lang").where(F.col("weight") >= F.col("texts") * (0.499 * COMMON_SHARE)).select("lang", "item").collect():
        maybe.setdefault(r.lang, []).append(r["item"])
    candidates = {lang: np.sort(np.array(items, np.int64)) for lang, items in maybe.items()}

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {lang: np.zeros(len(items)) for lang, items in candidates.items()}
        for lang, _, words, shares in _by_language(batches):
            if lang in candidates:
                items = candidates[lang]
                at = np.minimum(np.searchsorted(items, words), len(items) - 1)
                there = items[at] == words
                totals[lang] += np.bincount(at[there], shares[there], len(items))
        for lang, weight in totals.items():
            yield pa.record_batch({"lang": pa.array([lang] * len(weight)), "item": pa.array(candidates[lang]), "weight": pa.array(weight)})

    common: dict[str, list[tuple[float, int]]] = {}
    for r in texts.mapInArrow(weighed, "lang string, item long, weight double").groupBy("lang", "item").agg(F.sum("weight").alias("weight")).collect():
        if r.weight >= COMMON_SHARE * number[r.lang]:
            common.setdefault(r.lang, []).append((-round(r.weight, 6), r["item"]))
    references = {}
    for lang, by_class in classes.items():
        chosen = sorted((item, -weight) for weight, item in sorted(common.get(lang, []))[:COMMON_WORDS])
        weights = [weight for _, weight in chosen]
        rest = max(number[lang] - sum(weights), 0)
        references[lang] = np.array([by_class[k] for k in range(_CLASSES)]), np.array([item for item, _ in chosen], np.int64), np.array([*weights, rest])
    return references


def judge_documents(documents: DataFrame) -> DataFrame:
    """Counts of each whole text, its distances from its language, and whether to keep it.

    base_failed: fewer than MIN_WORDS words, or more than MAX_REPEATED percent of them in
    three-word windows found twice or more. A text that passes is kept if both its character
    classes and its common words are near enough to its language's. A null text has no words.
    A text whose language has no reference is kept on the base rules alone.
    """
    references = language_references(documents)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch["lang"].fill_null("").to_numpy(zero_copy_only=False)
            ids = batch["doc_id"]
            for rows, data, offsets in tx.slices(pa.array(range(batch.num_rows)), batch["text"], SLICE_BYTES):
                counts, words, first = text_counts(data, offsets)
                classes = _classes(data, offsets)
                signed = words.view(np.int64)
                distances = np.zeros((2, len(rows)))
                for lang in set(langs[rows]) & set(references):
                    own = np.flatnonzero(langs[rows] == lang)
                    kinds, common, weights = references[lang]
                    distances[0, own] = divergence(classes[own], kinds)
                    if len(common):
                        at = np.minimum(np.searchsorted(common, signed), len(common) - 1)
                        at = np.where(common[at] == signed, at, len(common))
                        owner = np.repeat(np.arange(len(rows)), np.diff(first))
                        cells = np.bincount(owner * (len(common) + 1) + at, minlength=len(rows) * (len(common) + 1)).reshape(len(rows), -1)
                        distances[1, own] = divergence(cells[own], weights)
                failed = (counts["n_words"] < MIN_WORDS) | (100 * counts["n_repeat_words"] > MAX_REPEATED * counts["n_words"])
                near = (distances[0] <= MAX_CLASS_DISTANCE) & (distances[1] <= MAX_WORD_DISTANCE)
                yield pa.record_batch(
                    {"doc_id": ids.take(pa.array(rows))} | {k: pa.array(v.astype(np.int64)) for k, v in counts.items()}
                    | {"base_failed": pa.array(failed), "kept": pa.array(~failed & near), "class_distance": pa.array(distances[0]), "word_distance": pa.array(distances[1])}
                )

    schema = "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean, class_distance double, word_distance double"
    return documents.select("doc_id", "text", "lang").mapInArrow(judge, schema)


@using("doc_id", "text", "lang")
def readable(documents: DataFrame) -> DataFrame:
    """The documents that `judge_documents` keeps, with all columns; each row is judged by its own text."""
    named = F.xxhash64("doc_id", "text", "lang")
    judged = judge_documents(documents.select(named.alias("doc_id"), "text", "lang")).where("kept").select(F.col("doc_id").alias("_name")).distinct()
    return documents.withColumn("_name", named).join(judged, "_name", "left_semi").select(*documents.columns)
