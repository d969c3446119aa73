"""URL filters: pattern rules found through their rarest literal token.

Only a few of many rules can fit a URL, and a rule that contains a whole word can only fit URLs with
that word. Each rule is therefore filed under one of its words, that which is rarest among all URLs.
The words of a URL fetch its candidate rules by a join, and only those run their regular expression.

Pattern syntax: plain text matches itself, ``*`` any text, ``^`` one character that is no letter or
digit, or an end of the URL; ``||`` at the front stands for the start of the host or of a part of it.
Patterns see the host (A-Z lower-cased) followed by the path.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankmart.sources.tables import read_table


class Rule(NamedTuple):
    """A pattern with its action; of several that fit, the highest priority wins, then the longest name."""

    name: str
    pattern: str
    action: str
    priority: int = 0


def site_rule(action: str, site: str) -> Rule:
    """A rule for ``host/path``: it fits the host, its subdomains, and all paths that start alike."""
    return Rule(site, f"||{site}", action, priority=1)


#: Decisions about single sites; they stand above the patterns.
SITES = [site_rule(*x) for x in (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/"))]
#: Sites that are not worth crawling, by the words of their addresses.
PATTERNS = [
    Rule(p, p, "block")
    for p in ("^spam-", "-spam^", "^spam^", "-pills^", "^pills-", "^viagra^", "^casino^", "-casino^", "^poker^", "^porn^", "^xxx^", "^warez^", "^torrent^", "^payday-", "^replica-", "/wp-login.php")
]


def to_regex(pattern: str) -> str:
    """The regular expression of a pattern."""
    front = pattern.startswith("||")
    parts = {"*": ".*", "^": "(?:[^A-Za-z0-9]|^|$)"}
    body = "".join(parts.get(c) or re.escape(c) for c in pattern[2 * front :])
    return ("(?s)^(?:[^/]*[.])?" if front else "(?s)") + body


def whole_words(pattern: str) -> list[str]:
    """Words that every URL with the pattern has: those with a literal border or ``^`` on both sides."""
    text = "/" + pattern[2:] if pattern.startswith("||") else "*" + pattern
    return re.findall(r"(?<![A-Za-z0-9*])[A-Za-z0-9]+(?=[^A-Za-z0-9*])", text)


def host(url: Column) -> Column:
    """The text after the first ``://`` up to a slash, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(urls: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """The rule that decides each distinct value of ``url``: ``url``, ``name``, ``action``, ``priority``.

    URLs that no rule fits, and NULL, have no row. Rules without a whole word are tried on all URLs.
    """
    spark = urls.sparkSession
    listed = [(*r, to_regex(r.pattern), whole_words(r.pattern) or [""]) for r in rules]
    table = spark.createDataFrame(listed, "name string, pattern string, action string, priority int, regex string, words array<string>")
    distinct = urls.select("url").where("url is not null").distinct().withColumn("target", F.concat(host(F.col("url")), path(F.col("url"))))
    words = distinct.select("url", "target", F.explode(F.array_distinct(F.concat(F.split("target", "[^A-Za-z0-9]+"), F.array(F.lit(""))))).alias("word"))

    filed = table.withColumn("word", F.explode("words"))
    counts = words.join(filed.select("word").distinct(), "word", "left_semi").groupBy("word").agg(F.count(F.lit(1)).alias("urls"))
    index = filed.join(counts, "word", "left").groupBy("name", "action", "priority", "regex").agg(
        F.min_by("word", F.struct(F.coalesce("urls", F.lit(0)), "word")).alias("word")
    )
    fits = words.join(index, "word").where(F.regexp_like("target", F.col("regex")))
    order = F.struct("priority", F.length("name"), F.col("action") == "block", "name")
    return fits.groupBy("url").agg(F.max_by(F.struct("name", "action", "priority"), order).alias("best")).select("url", "best.*")


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the URL of every page: allow or block, and the site rule behind it, if one fits."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    verdicts = judge_urls(pages, [*SITES, *PATTERNS])
    return pages.join(verdicts, "url", "left").select(
        "page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"),
        F.when(F.col("priority") == 1, F.col("name")).alias("rule"), F.coalesce("action", F.lit("allow")).alias("verdict"),
        F.when(F.col("priority") == 0, F.col("name")).alias("pattern"),
    )
