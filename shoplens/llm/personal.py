"""Find personal data in texts: by form, and by the words that usually stand before it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.columns import using

#: A context must hold identifiers in this share of its places, and for so many different ones, to find new ones.
MIN_CONFIDENCE = 0.5
MIN_INSTANCES = 5
#: Times that the scores of contexts and of identifiers are computed from each other.
ROUNDS = 3

_NAME, _HOST = "[A-Za-z0-9._%+-]", "[A-Za-z0-9-]"
# Loops are possessive and begin where a run does, so that a long run costs its length only.
_FORMS = {
    "email": rf"(?:\G|(?<!{_NAME})){_NAME}++@{_HOST}++(?:\.{_HOST}++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A text without this has none of the kind; it is cheap to look for.
_HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]++\.[0-9]", "card": r"[0-9](?:[\x20-]?[0-9]){13}", "phone": r"\+[0-9]"}
#: Other ways to write an identifier, which count only where the context speaks for them.
_LOOSE = {
    "email": rf"(?<!\S){_NAME}++(?:\x20?[\[(]at[\])]\x20?|\x20at\x20){_HOST}++(?:(?:\x20?[\[(]dot[\])]\x20?|\x20dot\x20|\.){_HOST}++)++",
    "phone": r"(?<![\w+@.-])\(?[0-9](?:[\x20().-]{0,2}[0-9]){6,14}+(?![\w@])",
}
_LOOSE_HINTS = {"email": r"[\x20\[(]at[\x20\])]", "phone": r"[0-9](?:[\x20().-]{0,2}[0-9]){6}"}
_BYTE = "(?:0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5]))"
KINDS = ("email", "ip", "card", "phone")
#: What tells texts apart, also under one doc_id.
_TEXT = ["doc_id", "text_hash"]


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether a number's check digit is right."""
    digits = F.split(F.reverse(_digits(value)), "")
    doubled = lambda d: F.when(d > 4, 2 * d - 9).otherwise(2 * d)
    each = F.transform(digits, lambda d, i: F.when(i % 2 == 1, doubled(d.cast("int"))).otherwise(d.cast("int")))
    return F.aggregate(each, F.lit(0), lambda total, d: total + F.coalesce(d, F.lit(0))) % 10 == 0


def _valid(kind: Column, value: Column) -> Column:
    length = F.length(_digits(value))
    return (
        F.when(kind == "ip", value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"))
        .when(kind == "card", F.when(length.between(14, 19), _luhn(value)).otherwise(False))
        .when(kind == "phone", length.between(10, 15))
        .otherwise(True)
    )


def _matches(text: Column, kind: str, form: str, hint: str, base: bool) -> Column:
    """Array of the form's matches, each with the length of the text since the last one and the word before it."""
    there = text.contains(hint) if hint == "@" else text.rlike(hint)
    values, gaps = F.regexp_extract_all(text, F.lit(form), F.lit(0)), F.split(text, form, -1)
    found = F.zip_with(values, F.slice(gaps, 1, F.size(values)), lambda value, gap: F.struct(
        F.lit(kind).alias("kind"), F.lit(base).alias("base"), value.alias("value"), F.length(gap).alias("gap"),
        F.lower(F.regexp_extract(F.right(gap, F.lit(60)), r"(\S++)\s*+$", 1)).alias("context"),
    ))
    return F.when(there, F.transform(found, lambda m, i: m.withField("place", i)))


def _found(documents: DataFrame) -> DataFrame:
    """All matches of both sorts of forms, with start and end in code points."""
    text = F.coalesce("text", F.lit(""))
    arrays = [_matches(text, k, form, _HINTS[k], True) for k, form in _FORMS.items()]
    arrays += [_matches(text, k, form, _LOOSE_HINTS[k], False) for k, form in _LOOSE.items()]
    # One row for each form that matched; a text with none leaves no row.
    rows = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), F.explode(F.filter(F.array(*arrays), lambda a: F.size(a) > 0)).alias("matches")).select(*_TEXT, F.inline("matches"))
    so_far = Window.partitionBy(*_TEXT, "kind", "base").orderBy("place")
    # A repeated row has the same matches again; each stays once, with their number.
    copies = F.count("*").over(so_far.rangeBetween(Window.currentRow, Window.currentRow))
    rows = rows.withColumns({"last": F.lag("place", 1, -1).over(so_far), "copies": copies}).where("place != last").drop("last")
    end = F.sum(F.col("gap") + F.length("value")).over(so_far)
    return rows.withColumn("end", end).withColumn("start", F.col("end") - F.length("value")).where(~F.col("base") | _valid(F.col("kind"), F.col("value")))


def _apart(found: DataFrame) -> DataFrame:
    """Loose matches that touch no match of the base forms."""
    within = Window.partitionBy(*_TEXT).orderBy("start")
    before = F.max(F.when(F.col("base"), F.col("end"))).over(within.rangeBetween(Window.unboundedPreceding, 0))
    after = F.min(F.when(F.col("base"), F.col("start"))).over(within.rangeBetween(0, Window.unboundedFollowing))
    ahead = found.withColumns({"before": before, "after": after}).where(~F.col("base"))
    return ahead.where((F.coalesce("before", F.lit(0)) <= F.col("start")) & (F.coalesce(F.col("after") >= F.col("end"), F.lit(True))))


def _by_context(documents: DataFrame, found: DataFrame) -> DataFrame:
    """Loose matches for which their contexts speak.

    The valid matches of the base forms are the seeds: they count as identifiers for certain. A
    context (the word before) scores the share of its places in all texts that hold identifiers,
    each weighed by its own score; an identifier scores as its best context. Contexts of fewer
    than MIN_INSTANCES different seeds have no say.
    """
    loose = _apart(found).where("context != ''").select(*_TEXT, "kind", "value", "start", "end", "context", "copies").checkpoint()
    wanted = loose.select("context").distinct()
    # Each task counts its words before any are sent, so a common word is a row for each task only.
    words = documents.select(F.explode(F.split(F.lower("text"), r"\s+")).alias("context"))
    places = words.groupBy("context").agg(F.count("*").alias("places")).join(wanted, "context")
    seeds = found.where("base").join(wanted, "context", "left_semi").groupBy("context", "kind").agg(F.sum("copies").alias("seeds"), F.countDistinct("value").alias("instances"))
    contexts = seeds.where(F.col("instances") >= MIN_INSTANCES).join(places, "context").checkpoint()
    edges = loose.groupBy("kind", "context", "value").agg(F.sum("copies").alias("times"))
    scores = edges.select("kind", "value").distinct().withColumn("score", F.lit(0.0))
    for _ in range(ROUNDS):
        gained = edges.join(scores, ["kind", "value"]).groupBy("kind", "context").agg(F.sum(F.col("times") * F.col("score")).alias("gained"))
        confidence = F.least(F.lit(1.0), (F.col("seeds") + F.coalesce("gained", F.lit(0.0))) / F.col("places"))
        scored = contexts.join(gained, ["kind", "context"], "left").select("kind", "context", confidence.alias("confidence"))
        scores = edges.join(scored, ["kind", "context"]).groupBy("kind", "value").agg(F.max("confidence").alias("score")).checkpoint()
    return loose.join(scores.where(F.col("score") >= MIN_CONFIDENCE), ["kind", "value"], "left_semi")


def personal_spans(documents: DataFrame) -> DataFrame:
    """Each piece of personal data: doc_id, text_hash (xxhash64 of the text), kind, start, end (code points, end exclusive) and base.

    base tells whether the form alone shows what it is: email, ip, card (14 to 19 digits with a
    right check digit) or phone (10 to 15 digits after a plus). Other spellings are taken where
    the word before them usually comes with such data. A null text has none. Uses SQL functions only.
    """
    found = _found(documents).checkpoint()
    columns = [*_TEXT, "kind", "start", "end"]
    learned = _by_context(documents, found)
    return found.where("base").select(*columns, F.lit(True).alias("base")).unionByName(learned.select(*columns, F.lit(False).alias("base")))


def _with_texts(documents: DataFrame, per_text: DataFrame) -> DataFrame:
    """The documents with what is known of their texts; rows without a doc_id find theirs too."""
    known = per_text.withColumnsRenamed({"doc_id": "_id", "text_hash": "_hash"})
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash"))
    return documents.join(known, same, "left").drop("_id", "_hash", "text_hash")


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", F.element_at(F.array(*map(F.lit, KINDS)), s["rank"]), s["start"], s["end"])), ",")


def personal_data_report(documents: DataFrame) -> DataFrame:
    """Per document: counts of each kind found by form, a digest of those spans, and all spans as text."""
    rank = reduce(lambda c, k: c.when(F.col("kind") == k[1], k[0] + 1), enumerate(KINDS), F)
    span = F.struct("start", rank.alias("rank"), "end")
    per_text = personal_spans(documents).groupBy(*_TEXT).agg(
        *[F.count_if(F.col("base") & (F.col("kind") == k)).alias(f"n_{k}") for k in KINDS],
        F.collect_list(F.when(F.col("base"), span)).alias("by_form"), F.collect_list(span).alias("all"),
    )
    rows = _with_texts(documents.select("doc_id", F.xxhash64("text").alias("text_hash")), per_text)
    text = lambda spans: F.coalesce(_joined(F.col(spans)), F.lit(""))
    return rows.select("doc_id", *[F.coalesce(f"n_{k}", F.lit(0)).cast("long").alias(f"n_{k}") for k in KINDS], F.sha2(text("by_form"), 256).alias("base_sha256"), text("all").alias("spans"))


@using("doc_id", "text", "n_chars")
def mask_personal_data(documents: DataFrame) -> DataFrame:
    """The documents with each piece of personal data replaced by its kind in angle brackets.

    Of overlapping pieces, the one that begins first names the place, which reaches to the end of
    the last. All columns stay; n_chars, if there is one, follows the text.
    """
    order = Window.partitionBy(*_TEXT).orderBy("start", F.desc("end"))
    spans = personal_spans(documents)
    reach = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    spans = spans.withColumn("run", F.sum(F.when(F.coalesce(reach, F.lit(-1)) < F.col("start"), 1).otherwise(0)).over(order))
    runs = spans.groupBy(*_TEXT, "run").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min_by("kind", "start").alias("kind"))
    per_text = runs.groupBy(*_TEXT).agg(F.array_sort(F.collect_list(F.struct("start", "end", "kind"))).alias("_runs"))
    text = F.col("text")
    ends = F.concat(F.array(F.lit(0).cast("long")), F.transform("_runs", lambda r: r["end"].cast("long")))
    pieces = F.zip_with("_runs", F.slice(ends, F.lit(1), F.size("_runs")), lambda r, since: F.concat(text.substr((since + 1).cast("int"), (r["start"] - since).cast("int")), F.lit("<"), r["kind"], F.lit(">")))
    rest = text.substr((F.element_at(ends, -1) + 1).cast("int"), F.length(text))
    masked = F.when(F.col("_runs").isNull(), text).otherwise(F.concat(F.array_join(pieces, ""), rest))
    out = _with_texts(documents.withColumn("text_hash", F.xxhash64("text")), per_text).withColumn("text", masked).drop("_runs").select(*documents.columns)
    return out.withColumn("n_chars", F.coalesce(F.length("text"), F.lit(0)).cast(documents.schema["n_chars"].dataType)) if "n_chars" in documents.columns else out
