"""Each operator against a plain Python version of its result, on whole tables and on odd rows."""

import hashlib
import heapq
import math
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from shoplens.llm import bpe, nearest, packing, passages, personal, quality, repeats, sharding, urls
from shoplens.llm.queries import VOCABULARY

#: Made up for these tests, the identifiers included.
ODD_TEXTS = [
    None, "", " ", "\n\n", "one", "one two\tthree", "a b c d e", "a b c d e", "A B C D E", "É é \x1c\x85 \xa0x", "😀" * 50 + " a.b@c.de",
    "mail x@y.zz and x@y.zz, call +49 (30) 1234-5678 or +1 2", "4111 1111 1111 1111 4111111111111112", "1.2.3.4 300.1.1.1 1.2.3.4.5 01.002.3.4",
    "w " * 3000, "x" * 20000, "\n".join(["same line here"] * 5 + ["", "other"]), "a@b a@b.c a@b..c @b.c", "  don't  stop   123 \r\n\t end  ",
]
DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long, size int, shard string, kind int"


def odd_documents(spark):
    rows = [(i, t, [None, "en", "de"][i % 3], None if i % 4 else "src", i, 1, "x", 2) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, DOCUMENT)


@pytest.fixture(params=["sf0.01", "odd", "made", "empty"])
def documents(spark, request):
    if request.param in ("made", "empty"):
        return odd_documents(spark).where(F.lit(request.param == "made"))
    return spark.read.parquet(f"{data_dir(request.param)}/documents.parquet")


def by_id(frame):
    """Rows by doc_id, in order, as ids can be repeated."""
    found = defaultdict(list)
    for row in frame.collect():
        found[row.doc_id].append(row.asDict())
    return found


def plain_loads(sizes, shards):
    """Loads after each item, largest first, went to the least loaded shard."""
    loads = [0] * shards
    for size in sorted(sizes, reverse=True):
        heapq.heapreplace(loads, loads[0] + size)
    return sorted(loads)


def test_many_items_of_one_size_are_placed_as_one_by_one():
    rng = np.random.default_rng(3)
    for shards in (1, 2, 7, 24):
        for _ in range(50):
            sizes = {int(s): int(n) for s, n in zip(rng.integers(1, 2000, 12), rng.integers(1, 300, 12), strict=True)}
            placed = sharding.longest_first(sizes, shards)
            assert {s: n.total() for s, n in placed.items()} == sizes
            loads = [sum(s * n[k] for s, n in placed.items()) for k in range(shards)]
            assert sorted(loads) == plain_loads([s for s, n in sizes.items() for _ in range(n)], shards)


def test_shards_are_even_and_keep_copies_together(documents):
    rows = sharding.shard_documents(documents).collect()
    texts = by_id(documents)
    assert Counter(r.doc_id for r in rows) == Counter({k: len(v) for k, v in texts.items()})
    loads, slots, homes = Counter(), defaultdict(list), defaultdict(set)
    for r in rows:
        loads[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
        assert (r["size"], r.text_crc32) in {(len((x["text"] or "").encode()) + 8, zlib.crc32((x["text"] or "").encode())) for x in texts[r.doc_id]}
        homes[r["size"], r.text_crc32].add(r.shard)
    assert all(sorted(v) == list(range(len(v))) for v in slots.values())
    assert all(len(v) == 1 for v in homes.values())
    groups = Counter()
    for text in (row["text"] or "" for own in texts.values() for row in own):
        groups[text] += len(text.encode()) + 8
    assert sorted(loads[k] for k in range(24)) == plain_loads(groups.values(), 24)


BASE = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    found = []
    for rank, (kind, form) in enumerate(BASE.items()):
        for m in re.finditer(form, text):
            digits = [int(d) for d in re.sub("[^0-9]", "", m[0])]
            luhn = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
            if kind == "ip" and max(map(int, m[0].split("."))) > 255 or kind == "card" and not (14 <= len(digits) <= 19 and luhn) or kind == "phone" and not 10 <= len(digits) <= 15:
                continue
            found.append((m.start(), rank, m.end(), kind))
    return sorted(found)


def test_personal_data_by_form(documents):
    report = by_id(personal.personal_data_report(documents))
    for doc_id, rows in by_id(documents).items():
        spans = plain_spans(rows[0]["text"] or "")
        joined = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in spans)
        got = report[doc_id][0]
        assert {k: got[f"n_{k}"] for k in BASE} == {k: sum(s[3] == k for s in spans) for k in BASE}, doc_id
        assert got["base_sha256"] == hashlib.sha256(joined.encode()).hexdigest()
        assert not joined or set(joined.split(",")) <= set(got["spans"].split(","))


def test_personal_data_of_repeated_rows_and_ids(spark):
    # Texts and addresses are made up for this test.
    texts = [(1, "write to ann@example.com or bob@example.com today"), (1, "the other text names eve@example.org"), (None, "no id but joe@example.net")]
    rows = spark.createDataFrame([texts[0], *texts], "doc_id long, text string")
    masked = sorted(r.text for r in personal.mask_personal_data(rows).collect())
    assert masked == ["no id but <email>", "the other text names <email>", *["write to <email> or <email> today"] * 2]
    report = personal.personal_data_report(rows).collect()
    assert sorted((r.doc_id or 0, r.n_email, r.spans) for r in report) == [(0, 1, "email:10:25"), (1, 1, "email:21:36"), *[(1, 2, "email:9:24,email:28:43")] * 2]


def test_contexts_reveal_identifiers_of_other_forms(spark):
    # All numbers and addresses are made up for this test.
    texts = [f"dial phone: +1 (212) 555-01{i:02d} today" for i in range(8)] + [f"contact: user{i}@example.com" for i in range(8)]
    texts += ["dial phone: 212 555 0199 today", "contact: jane [at] example [dot] org", "sold 900 100 2000 pieces", "look at example.org twice"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.spans for r in personal.personal_data_report(rows).collect()}
    assert [found[i] for i in range(16, 20)] == ["phone:12:24", "email:9:36", "", ""]
    # With too few examples, a context says nothing.
    assert not any(r.spans for r in personal.personal_data_report(rows.where("doc_id % 8 < 4 and doc_id < 16 or doc_id >= 16")).where("doc_id >= 16").collect())


def test_masked_texts_hold_no_personal_data(documents):
    masked = personal.mask_personal_data(documents)
    assert masked.columns == documents.columns
    before, after = by_id(documents), by_id(masked)
    assert before.keys() == after.keys()
    for doc_id, (row,) in after.items():
        old = before[doc_id][0]["text"]
        assert not plain_spans(row["text"] or "")
        if old is None or not plain_spans(old):
            assert (row["text"] is None) == (old is None)


def test_tokens_equal_the_library(documents):
    import tiktoken

    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    split = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    library = tiktoken.Encoding("own", pat_str=split, mergeable_ranks=bpe.read_ranks(path), special_tokens={})
    got = by_id(bpe.digest_round_trip(documents, path))
    for doc_id, rows in by_id(documents).items():
        wanted = []
        for row in rows:
            text = row["text"] or ""
            ids = np.array(library.encode_ordinary(text), "<u4")
            wanted.append((len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(text.encode()).hexdigest()))
        assert sorted(wanted) == sorted((r["n_tokens"], r["ids_sha256"], r["decoded_sha256"]) for r in got[doc_id]), doc_id


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    return {
        "n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(repeated), "base_failed": len(words) < 50 or 100 * len(repeated) > 50 * len(words),
    }


def test_quality_counts(documents):
    got = by_id(quality.judge_documents(documents))
    total = kept = 0
    for doc_id, rows in by_id(documents).items():
        wanted = [plain_counts(r["text"] or "") for r in rows]
        order = lambda rows: sorted(tuple(r[k] for k in wanted[0]) for r in rows)
        assert order(wanted) == order(got[doc_id]), doc_id
        assert not any(r["base_failed"] and r["kept"] for r in got[doc_id])
        total += sum(not r["base_failed"] for r in got[doc_id])
        kept += sum(r["kept"] for r in got[doc_id])
    assert total < 100 or kept > 0.8 * total


def plain_class(c):
    kinds = ["a" <= c <= "z", "A" <= c <= "Z", "0" <= c <= "9", c in ".,;:!?'\"()-", False, c in " \t\n\v\f\r", c < " " or c == "\x7f", c > "\x7f"]
    return kinds.index(True) if any(kinds) else 4


def plain_distance(counts, reference):
    p, q = ({k: n / sum(x.values()) for k, n in x.items()} for x in (counts, reference))
    half = lambda a, b: sum(n * math.log2(2 * n / (n + b.get(k, 0))) for k, n in a.items() if n)
    return math.sqrt(max(half(p, q) + half(q, p), 0) / 2)


@pytest.mark.parametrize("parts", [1, 40])
def test_distances_from_languages(spark, parts):
    documents = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").repartition(parts)
    texts = {r.doc_id: (r.lang, r.text or "", re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for r in documents.collect()}
    classes, words, number = defaultdict(Counter), defaultdict(Counter), Counter()
    for lang, text, own in texts.values():
        if len(own) >= 50:
            number[lang] += 1
            for counter, items in ((classes, [plain_class(c) for c in text]), (words, own)):
                for item, n in Counter(items).items():
                    counter[lang][item] += n / len(items)
    common = {}
    for lang, weights in words.items():
        common[lang] = {w: n for w, n in weights.most_common(40) if n >= number[lang] / 1000}
        common[lang][None] = number[lang] - sum(common[lang].values())
    for r in quality.judge_documents(documents).collect():
        lang, text, own = texts[r.doc_id]
        if len(own) >= 50:
            by_class = plain_distance(Counter(plain_class(c) for c in text), classes[lang])
            by_word = plain_distance(Counter(w if w in common[lang] else None for w in own), common[lang])
            assert (r.class_distance, r.word_distance) == pytest.approx((by_class, by_word), abs=1e-6), r.doc_id
            assert r.kept == (not r.base_failed and by_class <= 0.3 and by_word <= 0.45)


def plain_verdict(url):
    rest = (url or "").partition("://")[2] if "://" in (url or "") else ""
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host) :])[0]
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fit = [r for r in urls.SITE_RULES if ("." + host).endswith("." + r.host) and path.startswith(r.path)]
    rule = max(fit, key=lambda r: len(r.host + r.path), default=None)
    return host, path, rule and rule.host + rule.path, rule and rule.verdict


@pytest.mark.parametrize("table", ["sf0.01", "made", "empty"])
def test_url_verdicts(spark, table):
    made = [None, "", "no scheme", "http://", "HTTP://A.Org", "x://ORG/?q", "https://a.example.org/es/1", "https://example.org/en/12#x", "a://b.com/de/x?y://z.org/", "http://xorg/", "http://x.com/fr/\n/de", "http://É.org/a"]
    pages = spark.read.parquet(f"{data_dir('sf0.01')}/pages.parquet") if table == "sf0.01" else spark.createDataFrame([(i, u, None, "x") for i, u in enumerate(made) if table == "made"], "page_id long, url string, html string, host string")
    rows = {r.page_id: r for r in urls.judge_urls(pages).collect()}
    for page in pages.collect():
        host, path, rule, verdict = plain_verdict(page.url)
        got = rows.pop(page.page_id)
        assert (got.host, got.path, got.rule) == (host, path, rule), page
        assert got.verdict == verdict if verdict else got.verdict in ("allow", "block")
    assert not rows


def test_learned_combinations_block_unseen_urls(spark):
    rows = [(i, f"http://shop{i}.example.org/es/{i}") for i in range(50)] + [(100 + i, f"http://s{i}.example.fr/en/{i}") for i in range(50)]
    rows += [(200 + i, f"http://s{i}.example.com/fr/{i}") for i in range(50)] + [(999, "http://x.example.net/es/7")]
    got = {r.page_id: r.verdict for r in urls.judge_urls(spark.createDataFrame(rows, "page_id long, url string")).collect()}
    assert got[999] == "block" and got[100] == "allow"


@pytest.mark.parametrize("table, shard_rows", [("sf0.01", nearest.SHARD_ROWS), ("sf0.1", nearest.SHARD_ROWS), ("sf0.1", 20)])
def test_nearest_vectors_recall(spark, monkeypatch, table, shard_rows):
    monkeypatch.setattr(nearest, "SHARD_ROWS", shard_rows)  # with few rows in a shard, only visited buckets count
    embeddings = spark.read.parquet(f"{data_dir(table)}/embeddings.parquet")
    rows = [(r.vec_id, np.array(r.embedding, np.float64)) for r in embeddings.collect() if r.embedding]
    ids, vectors = np.array([i for i, _ in rows]), np.array([v for _, v in rows])
    got = defaultdict(list)
    for r in nearest.nearest_vectors(embeddings, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score, r.rank))
    found = wanted = 0
    for query in ids[ids % 20 == 0]:
        scores = vectors @ vectors[ids == query][0]
        best = [k for k in np.lexsort((ids, -scores)) if ids[k] != query][:20]
        mine = got[query]
        assert [x[2] for x in mine] == list(range(1, 21))
        assert np.allclose([x[1] for x in mine], [scores[ids == x[0]][0] for x in mine], rtol=0, atol=1e-12)
        found += len({ids[k] for k in best} & {x[0] for x in mine})
        wanted += 20
    assert found >= 0.9 * wanted


def test_nearest_vectors_of_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, None), (4, [0.0, 0.0]), (5, [nan, 1.0]), (6, [inf, 1.0]), (7, [None, 1.0]), (8, [-3.0, 1.0]), (20, [0.0, 2.0]), (40, [])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = [tuple(r) for r in nearest.nearest_vectors(frame, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect()]
    assert got == [(0, 1, 1, 1.0), (0, 2, 2, 1.0), (0, 3, 20, 0.0), (0, 4, 8, -3.0), (20, 1, 8, 2.0), (20, 2, 0, 0.0), (20, 3, 1, 0.0), (20, 4, 2, 0.0)]
    assert nearest.nearest_vectors(frame.where("vec_id = 4"), F.lit(True)).count() == 0


def test_packing_keeps_every_byte_and_no_conflicts(documents):
    documents = documents.dropDuplicates(["doc_id"])
    texts = {k: v[0] for k, v in by_id(documents).items()}
    sizes, bins = Counter(), defaultdict(list)
    for r in packing.pack_documents(documents).collect():
        sizes[r.doc_id] += r["size"]
        bins[r.block, r.bin].append(r)
    assert sizes == Counter({k: len((r["text"] or "").encode()) + packing.SEPARATOR for k, r in texts.items()})
    for rows in bins.values():
        end = 0
        for r in sorted(rows, key=lambda r: r.start):
            assert r.start == end
            end += r["size"]
        assert end <= packing.CAPACITY
        assert len({texts[r.doc_id]["source"] for r in rows}) == len(rows) == len({texts[r.doc_id]["text"] for r in rows})


def test_equal_scores_go_to_smaller_ids(spark):
    # All vectors differ, and all but the last have the product 1 with the query.
    rows = [(i, [1.0] + [float(k == i % 50) * (1 + i // 50) for k in range(50)]) for i in range(1, 200)] + [(0, [1.0] + [0.0] * 50), (200, [2.0] + [0.0] * 50)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3)
    found = {r["rank"]: (r.vec_id, r.score) for r in nearest.nearest_vectors(table, F.col("vec_id") == 0).collect()}
    assert found == {1: (200, 2.0)} | {i + 1: (i, 1.0) for i in range(1, 20)}


@pytest.mark.parametrize("step", [quality.readable, repeats.without_repeats, personal.mask_personal_data], ids=lambda step: step.__name__)
def test_columns_of_any_name_and_rows_without_id(spark, step):
    # A made-up text, long enough to pass as readable, with an invented address.
    text = " ".join(f"word{i}" for i in range(60)) + " a@b.example"
    extra = "starts string, ends int, text_hash string, _name string, kept boolean, `a.b` int, start long, kind string"
    rows = [(i, t, "en", "s", i or 0, "h", "n", None, 3, 4, "k") for i, t in [(1, text), (None, f"{text} again"), (3, None), (4, text[:300] + " other words")]]
    table = spark.createDataFrame(rows, f"doc_id long, text string, lang string, {extra}")
    found = step(table)
    assert [(f.name, f.dataType) for f in found.schema] == [(f.name, f.dataType) for f in table.schema]
    others = {tuple(r)[3:] for r in found.collect()}
    assert others and others <= {r[3:] for r in rows}


def test_passages_of_rows_without_id(spark):
    text = " ".join(f"word{i}" for i in range(80))
    rows = spark.createDataFrame([(1 << 60, text), (None, text), ((1 << 60) + 1, f"other begin {text}")], "doc_id long, text string")
    found = [tuple(r) for r in passages.shared_passages(rows).collect()]
    assert found == [((1 << 60) + 1, 2, 82, 1 << 60, 0, 80)]
