"""Quality rules with thresholds that follow each language and source.

Counts of a text are turned into rates.  For every language and source a
mergeable quantile sketch of each rate gives the usual range, from the lowest to the
highest tenth, and a document fails if a rate lies more than ``FENCE`` such ranges
above it.  Each rate has a least range, so that groups of near-equal documents do not
reject small differences.  Fewer symbols or repeats than usual are no fault; words can
be too short as well as too long, so their length counts in both directions.  Groups
with few documents use the merged sketches of their language, or of everything.

All of it runs as Spark SQL functions.  The counts are stored once, so texts are
read once; sketches are combined before the shuffle, so a large group is no hot
key.  A null text has no words and fails; a null language or source is a group of
its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparecast.llm.storage import stored

LEAST_WORDS = 20
WINDOW = 8
MOST_REPEATED_PERCENT = 30
#: Quantiles that bound the usual range, ranges above it that are allowed, and rows that a group's own thresholds need.
USUAL = (0.1, 0.9)
FENCE = 2.0
LEAST_ROWS = 50
SKETCH_SIZE = 400

#: Rates by name: the expression and the least spread that counts.
RATES = {
    "symbols": ("n_symbols / n_words", 0.02),
    "duplicate_lines": ("n_dup_lines / n_lines", 0.05),
    "repeated_words": ("n_repeat_words / n_words", 0.05),
    "word_length": ("word_chars / n_words", 0.5),
    "short_words": ("-word_chars / n_words", 0.5),
}
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

_SPACE = r"[\x20\x09-\x0D]+"
_NOT_SPACE = r"[^\x20\x09-\x0D]"


def _bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, also inside lambdas of ``use``."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(hashes: Column, window: int) -> Column:
    """Words inside windows whose hash occurs more than once; ``hashes`` has one per start."""

    def starts(ordered: Column) -> Column:
        def twice(x: Column, at: Column) -> Column:
            same = [x["hash"].eqNullSafe(F.get(ordered, at + step)["hash"]) for step in (-1, 1)]
            return F.when(same[0] | same[1], x["at"])

        return F.sort_array(F.array_compact(F.transform(ordered, twice)))

    def covered(at: Column) -> Column:
        lengths = F.transform(at, lambda x, i: F.least(F.lit(window), F.coalesce(F.get(at, i + 1) - x, F.lit(window))))
        return F.aggregate(lengths, F.lit(0).cast("long"), lambda total, n: total + n)

    ordered = F.sort_array(F.transform(hashes, lambda h, at: F.struct(h.alias("hash"), at.alias("at"))))
    return _bound(_bound(ordered, starts), covered)


def text_counts(docs: DataFrame, keep: Sequence[str], *, text: str = "text", window: int = WINDOW) -> DataFrame:
    """``doc`` (a struct of the columns ``keep``), ``n_lines`` (lines with a word) and ``COUNTS`` of each row."""
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in keep)).alias("doc"), body.alias("body"))
    rows = rows.select(
        "doc",
        F.array_remove(F.split("body", _SPACE), "").alias("words"),
        F.filter(F.split("body", "\n", -1), lambda line: line.rlike(_NOT_SPACE)).alias("lines"),
        F.regexp_count("body", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
    )
    starts = F.sequence(F.lit(1), F.size("words") - window + 1)
    hashes = F.transform(starts, lambda at: F.xxhash64(F.slice("words", at, window)))
    rows = rows.select(
        "doc",
        "n_symbols",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size("words") > window, hashes).alias("hashes"),
    )
    repeats = F.size(F.array_distinct("hashes")) < F.size("hashes")
    repeated = F.when(repeats, _repeated_words(F.col("hashes"), window)).otherwise(F.lit(0).cast("long"))
    return rows.select("doc", "n_lines", *(repeated.alias(c) if c == "n_repeat_words" else F.col(c) for c in COUNTS))


def thresholds(counts: DataFrame, group: Sequence[str] = ("lang", "source"), least_rows: int = LEAST_ROWS) -> DataFrame:
    """Upper limit of each rate (columns as in ``RATES``) for each group; ``key`` is a struct of ``group``."""
    rates = counts.where("n_words > 0").select(
        F.struct(*(F.col(f"doc.`{c}`").alias(f"k{n}") for n, c in enumerate(group))).alias("key"),
        *(F.coalesce(F.expr(e).cast("double"), F.lit(0.0)).alias(r) for r, (e, _) in RATES.items()),
    )
    sketches = rates.groupBy("key").agg(
        F.count("*").alias("n"), *(F.kll_sketch_agg_double(r, SKETCH_SIZE).alias(r) for r in RATES)
    )

    merged = [F.kll_merge_agg_double(r).alias(r) for r in RATES]

    def limit(rate: str, sketch: Column) -> Column:
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in USUAL)
        return (high + FENCE * F.greatest(high - low, F.lit(RATES[rate][1]))).alias(rate)

    # The limits over everything are a few numbers.
    overall = sketches.groupBy().agg(F.sum("n").alias("n"), *merged).where("n > 0").select(*(limit(r, F.col(r)) for r in RATES)).first()
    first = F.xxhash64(F.struct("key.k0")).alias("first")
    by_first = sketches.groupBy(first).agg(F.sum("n").alias("n"), *merged).where(F.col("n") >= least_rows)
    by_first = by_first.select("first", *(limit(r, F.col(r)).alias(f"{r}_first") for r in RATES))
    joined = sketches.select("*", first).join(by_first, "first", "left")
    limits = {r: F.when(F.col("n") >= least_rows, limit(r, F.col(r))).otherwise(F.coalesce(f"{r}_first", F.lit(overall and overall[r]))) for r in RATES}
    return joined.select("key", *(column.alias(r) for r, column in limits.items()))


def judge_quality(docs: DataFrame, *, keep: Sequence[str] = (), group: Sequence[str] = ("lang", "source"), text: str = "text") -> DataFrame:
    """Counts and verdict of each row of ``docs``.

    Returns ``doc`` (a struct of the columns ``keep`` and ``group``), ``COUNTS``,
    ``base_failed`` (too few words or too much repetition), ``failed`` (names of the
    rates above their limit) and ``kept``.
    """
    counts = stored(text_counts(docs, list(dict.fromkeys([*keep, *group])), text=text), "quality_counts")
    limits = thresholds(counts, group).select(F.xxhash64("key").alias("group_key"), F.struct("key", *RATES).alias("limit"))
    key = F.struct(*(F.col(f"doc.`{c}`").alias(f"k{n}") for n, c in enumerate(group)))
    judged = counts.withColumn("group_key", F.xxhash64(key)).join(limits, "group_key", "left")
    failed = F.array_compact(F.array(*(F.when(F.expr(e) > F.col(f"limit.{r}"), F.lit(r)) for r, (e, _) in RATES.items())))
    base_failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    failed = F.when(F.col("n_words") > 0, failed).otherwise(F.array().cast("array<string>"))
    judged = judged.select("doc", *COUNTS, base_failed.alias("base_failed"), failed.alias("failed"))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.size("failed") == 0))
