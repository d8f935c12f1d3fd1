"""Judge URLs by pattern rules, looking up each rule by its rarest word.

All work on URLs is done by Spark SQL expressions.  A rule names words that
every URL it fits must contain.  It is filed under the rarest of them, so a URL
runs the regular expressions of the few rules that its own words lead to.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from dataclasses import dataclass
from zlib import crc32

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm.jobs import prepare_texts
from tideline.session import table


@dataclass(frozen=True)
class Rule:
    """``pattern`` is searched in host and path together; ``words`` are whole words of any match."""

    pattern: str
    words: tuple[str, ...]
    verdict: str
    name: str | None = None


def site_rule(host: str, path: str, verdict: str) -> Rule:
    """A rule for a host and all its subdomains, below a path prefix."""
    whole = re.findall("[^/.-]+(?=[/.-])", path)
    quoted = re.sub(r"([^\w/])", r"\\\1", host + path)
    return Rule(rf"^([^/]*\.)?{quoted}", (*re.split("[.-]", host), *whole), verdict, host + path)


def word_rule(word: str, verdict: str = "block") -> Rule:
    """A rule for hosts that have a word as a whole part between dots or hyphens."""
    return Rule(rf"^([^/]*[.-])?{word}([.-]|/|$)", (word,), verdict)


#: Sites to judge one by one; the longest that fits wins.
SITES = (
    site_rule("org", "/", "allow"),
    site_rule("example.org", "/es/", "block"),
    site_rule("example.org", "/en/1", "block"),
    site_rule("com", "/fr/", "allow"),
    site_rule("com", "/de/", "block"),
)
#: Words of host names that mark spam, gambling, adult and tracking sites.
UNWANTED = tuple(word_rule(w) for w in (
    "ads", "adult", "bet", "bets", "betting", "casino", "escort", "gambling", "jackpot", "pharmacy",
    "pill", "pills", "poker", "porn", "sex", "slots", "spam", "viagra", "warez", "xxx"))


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash; A to Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to a question mark or hash."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(urls: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """``urls`` with ``host``, ``path``, ``rule`` and ``verdict``.

    Of the named rules that fit, the one with the longest name decides and is
    given in ``rule``.  Else ``rule`` is null and ``verdict`` is ``block`` if an
    unnamed rule that blocks fits, otherwise ``allow``.  A null URL or one
    without ``://`` has an empty host and path, and no rule fits it.  Columns
    of ``urls`` that are called like the added ones are replaced.

    The rules are a literal in the plan, so they should stay below some hundred
    thousand.  URLs are not shuffled or joined.
    """
    judged = urls.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    parts = F.array_distinct(F.split(F.concat("host", "path"), "[/.-]"))
    filed = _file_rules(judged.select(F.explode(parts).alias("word")), rules)
    size = len(filed)
    index = F.from_json(F.lit(json.dumps(filed)), "array<array<struct<word:string,pattern:string,verdict:string,name:string>>>")
    # A rule without words is filed under the empty one, which every URL looks up.
    looked_up = F.array_union(parts, F.array(F.lit("")))
    candidates = F.flatten(F.transform(looked_up, lambda word: F.filter(
        F.element_at(index, (F.crc32(word.cast("binary")) % size + 1).cast("int")), lambda r: r["word"] == word)))
    address = F.concat("host", "path")
    fitting = F.filter(candidates, lambda r: F.regexp_like(address, r["pattern"]))
    best = F.array_max(F.transform(
        F.filter(F.col("_fitting"), lambda r: r["name"].isNotNull()),
        lambda r: F.struct(F.length(r["name"]).alias("length"), r["name"].alias("name"), r["verdict"].alias("verdict"))))
    blocked = F.exists("_fitting", lambda r: r["name"].isNull() & (r["verdict"] == "block"))
    return judged.withColumn("_fitting", fitting).withColumn("_best", best).withColumns({
        "rule": F.col("_best.name"),
        "verdict": F.coalesce("_best.verdict", F.when(blocked, "block").otherwise("allow")),
    }).drop("_fitting", "_best")


def _file_rules(seen: DataFrame, rules: Sequence[Rule]) -> list[list[dict]]:
    """Rules in hash buckets of their rarest word, by counts over all URLs."""
    known = sorted({w for r in rules for w in r.words})
    counts = dict(seen.where(F.col("word").isin(known)).groupBy("word").count().collect())
    filed: list[list[dict]] = [[] for _ in range(2 * len(rules) + 1)]
    for rule in rules:
        word = min(rule.words, key=lambda w: (counts.get(w, 0), w), default="")
        filed[crc32(word.encode()) % len(filed)].append(
            {"word": word, "pattern": rule.pattern, "verdict": rule.verdict, "name": rule.name})
    return filed


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page by its address."""
    prepare_texts(spark)
    pages = table(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages, (*SITES, *UNWANTED)).select("page_id", "host", "path", "rule", "verdict")
