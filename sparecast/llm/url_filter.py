"""Allow or block URLs by lists of rules.

Two kinds of rules: a :class:`HostRule` fits a host with its subdomains and a start of
the path; a :class:`PatternRule` looks for a pattern anywhere.  Every rule is indexed
by one word that each matching URL must contain, the one that occurs in the fewest
URLs.  A URL's words fetch its candidate rules, and only those run their regular
expression.  A rule without such a word is a candidate for every URL.

The longest fitting host rule decides; without one a fitting pattern rule; without any
the URL is allowed.  Each distinct URL is judged once.  A null URL, or one without
``://``, has an empty host and path and fits no rule.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
_WORD = re.compile(r"[a-z0-9]+")


@dataclass(frozen=True)
class HostRule:
    """Fits ``host`` and its subdomains if the URL's path starts with ``path`` (from its first ``/``)."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def regex(self) -> str:
        return r"^(?:[^/?#]*\.)?" + _quoted(self.name)

    @property
    def words(self) -> list[str]:
        """Words of every URL that fits: those that end before the rule does."""
        return [m[0] for m in _WORD.finditer(self.name.lower()) if m.end() < len(self.name)]


@dataclass(frozen=True)
class PatternRule:
    """Fits a URL that contains ``pattern`` after ``://``, in either case.

    ``*`` stands for anything and ``^`` for a place where no word goes on.  A pattern that
    starts with ``|`` has to begin within the host.
    """

    verdict: str
    pattern: str

    @property
    def name(self) -> str:
        return self.pattern

    @property
    def regex(self) -> str:
        special = {"*": ".*", "^": "(?:(?<![a-z0-9])|(?![a-z0-9]))"}
        in_host, pattern = self.pattern.startswith("|"), self.pattern.removeprefix("|")
        parts = "".join(special.get(part) or _quoted(part) for part in re.split(r"([*^])", pattern) if part)
        return "(?is)" + "^[^/?#]*" * in_host + parts

    @property
    def words(self) -> list[str]:
        text = self.pattern.removeprefix("|").lower()
        found = [(m[0], text[: m.start()][-1:], text[m.end() :][:1]) for m in _WORD.finditer(text)]
        return [word for word, before, after in found if before not in ("", "*") and after not in ("", "*")]


def _quoted(text: str) -> str:
    return re.sub(r"([^A-Za-z0-9/])", r"\\\1", text)


def lower_ascii(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _after_scheme(url: str, group: int) -> Column:
    """Host (1), or all behind it (2)."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)(.*)$", group), F.lit(""))


def host_of(url: str) -> Column:
    return lower_ascii(_after_scheme(url, 1))


def path_of(url: str) -> Column:
    return F.regexp_extract(_after_scheme(url, 2), r"^([^?#]*)", 1)


def _rule_table(docs: DataFrame, rules: Sequence[HostRule | PatternRule]) -> DataFrame:
    """One row per rule and word; the word is empty if the rule needs none."""
    rows = [
        (n, word, rule.regex, rule.name, rule.verdict, isinstance(rule, HostRule))
        for n, rule in enumerate(rules)
        for word in dict.fromkeys(rule.words or [""])
    ]
    names = ["number", "word", "regex", "name", "verdict", "by_host"]
    types = [pa.int32(), pa.string(), pa.string(), pa.string(), pa.string(), pa.bool_()]
    columns = list(zip(*rows)) or [()] * len(names)
    table = pa.table([pa.array(c, t) for c, t in zip(columns, types)], names=names)
    return docs.sparkSession.createDataFrame(table)


def judge_urls(docs: DataFrame, rules: Sequence[HostRule | PatternRule], *, url: str = "url", keep: Sequence[str] | None = None) -> DataFrame:
    """``doc`` (a struct of the columns ``keep``, by default all), ``host``, ``path``, ``rule``, ``pattern`` and ``verdict``.

    ``rule`` is the host rule that decided, ``pattern`` the pattern rule.
    """
    table = _rule_table(docs, rules)
    urls = docs.select(F.col(url).alias("url")).where(F.col("url").contains("://")).distinct()
    rest = F.concat(host_of("url"), _after_scheme("url", 2))
    words = F.array_union(F.array(F.lit("")), F.regexp_extract_all(lower_ascii(F.col("rest")), F.lit("([a-z0-9]+)"), 1))
    words = urls.withColumn("rest", rest).select("url", "rest", F.explode(words).alias("word"))

    # The word of each rule that the fewest URLs have; a rule whose words none has fits none.
    frequency = words.join(table.select("word").distinct(), "word").groupBy("word").count()
    chosen = table.join(frequency, "word", "left").withColumn("urls", F.coalesce("count", F.lit(0)))
    chosen = chosen.groupBy("number").agg(F.min_by(F.struct("word", "regex", "name", "verdict", "by_host"), F.struct("urls", "word")).alias("r"))
    index = chosen.select("number", "r.*")

    fitting = words.join(index, "word").where(F.expr("rest rlike regex"))
    rank = F.struct("by_host", F.length("name"), -F.col("number"))
    best = fitting.groupBy("url").agg(F.max_by(F.struct("name", "verdict", "by_host"), rank).alias("best"))
    columns = (F.col(f"`{c}`") for c in (docs.columns if keep is None else keep))
    judged = docs.select(F.struct(*columns).alias("doc"), F.col(url).alias("url")).join(best, "url", "left")
    by_host = F.col("best.by_host")
    return judged.select(
        "doc",
        host_of("url").alias("host"),
        path_of("url").alias("path"),
        F.when(by_host, F.col("best.name")).alias("rule"),
        F.when(~by_host, F.col("best.name")).alias("pattern"),
        F.coalesce("best.verdict", F.lit(ALLOW)).alias("verdict"),
    )
