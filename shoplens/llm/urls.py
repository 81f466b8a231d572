"""Allow or block URLs by given rules and by token combinations learned from what those decide."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Least share of the labelled URLs that hold a token combination, and least share of those with the label.
MIN_SUPPORT = 0.01
MIN_CONFIDENCE = 0.9

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
#: Stands for the label among a URL's tokens; no token has a space.
_BLOCKED = "label block"


class Rule(NamedTuple):
    """Holds for a host with all its subdomains, and for paths that begin with the rule's."""

    verdict: str
    host: str
    path: str


#: The longest rule that fits a URL wins.
SITE_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z lower-cased, and path; both empty for a null and without ://."""
    part = lambda k: F.coalesce(F.regexp_extract(url, _URL, k), F.lit(""))
    return F.translate(part(1), _UPPER, _UPPER.lower()), part(2)


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct parts of host and path; numbers are left out, as they tell pages apart, not sites."""
    named = lambda kind, parts: F.transform(F.filter(parts, lambda x: ~x.rlike("^[0-9]*$")), lambda x: F.concat(F.lit(kind), x))
    return F.array_distinct(F.concat(named("host:", F.split(host, r"\.")), named("path:", F.split(path, r"[/.\s]+"))))


def given_verdict(host: Column, path: Column, rules: tuple[Rule, ...]) -> tuple[Column, Column]:
    """The longest fitting rule's text and verdict; nulls where none fits."""
    text = verdict = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        text = F.when(fits, F.lit(rule.host + rule.path)).otherwise(text)
        verdict = F.when(fits, F.lit(rule.verdict)).otherwise(verdict)
    return text, verdict


def blocking_combinations(labelled: DataFrame) -> DataFrame:
    """Token combinations (column tokens) that go with blocking, mined from tokens and verdict.

    A combination that holds a shorter one is left out, as it blocks nothing more. Each token
    combination has MIN_SUPPORT of the URLs, so their number has a bound that doesn't depend on
    how many URLs there are.
    """
    items = labelled.select(F.when(F.col("verdict") == "block", F.array_append("tokens", F.lit(_BLOCKED))).otherwise(F.col("tokens")).alias("items"))
    mined = FPGrowth(minSupport=MIN_SUPPORT, minConfidence=MIN_CONFIDENCE).fit(items).associationRules
    found = mined.where(F.col("consequent")[0] == _BLOCKED).select(F.array_sort("antecedent").alias("tokens"))
    shorter = found.select(F.col("tokens").alias("fewer"))
    return found.join(shorter, (F.size("fewer") < F.size("tokens")) & (F.size(F.array_except("fewer", "tokens")) == 0), "left_anti")


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = SITE_RULES) -> DataFrame:
    """page_id, host, path, rule and verdict of each page.

    The given rules decide first. What they decide labels the URLs from which token combinations
    are mined; a URL that no given rule fits is blocked if it holds all tokens of such a
    combination, and allowed otherwise. The combinations are looked up by one of their tokens.
    """
    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule, verdict = given_verdict(F.col("host"), F.col("path"), rules)
    judged = parts.withColumns({"rule": rule, "verdict": verdict, "tokens": url_tokens(F.col("host"), F.col("path"))})
    combinations = blocking_combinations(judged.where("verdict is not null").select("tokens", "verdict"))
    by_token = combinations.groupBy(F.col("tokens")[0].alias("token")).agg(F.collect_list("tokens").alias("found"))
    index = by_token.agg(F.map_from_entries(F.collect_list(F.struct("token", "found"))).alias("index"))
    held = lambda combination: F.size(F.array_except(combination, F.col("tokens"))) == 0
    blocked = F.exists("tokens", lambda token: F.exists(F.coalesce(F.try_element_at("index", token), F.array().cast("array<array<string>>")), held))
    learned = F.when(blocked, "block").otherwise("allow")
    return judged.crossJoin(F.broadcast(index)).select("page_id", "host", "path", "rule", F.coalesce("verdict", learned).alias("verdict"))
