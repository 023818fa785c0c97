"""Find credentials in texts, and remember which texts were scanned with which rules.

Every distinct text is a blob, addressed by its SHA-256 digest.  A ledger (one
Parquet table that only grows) holds a row for each scan of a blob: the versions
of the rules that ran and the spans they found.  A run scans each blob only with
the rules that the ledger lacks for it, appends the results and joins the spans
of all scans back to every document with that text.  A changed pattern is a new
rule version, so old blobs are scanned again with that rule alone.

Each row of the ledger holds a scan as a whole, so an interrupted run leaves no
half-scanned blob.  Everything runs as Spark SQL functions.

Matches are leftmost and do not overlap within a rule.  Positions count code
points, end exclusive.  A null text is scanned as an empty one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparecast.llm.storage import stored

#: Stands for a secret in a redacted text.
REDACTED = "[REDACTED]"
#: Characters of a text that are redacted at once.
BLOCK = 8192


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret: a pattern, and the least length of one of its groups (0: the match)."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1

    @property
    def version(self) -> str:
        return hashlib.sha256(repr((self.kind, self.pattern, self.group, self.least)).encode()).hexdigest()[:16]


ASSIGN = SecretRule(
    "assign",
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    group=2,
    least=6,
)
#: A run of fewer characters fails as a whole, so the least lengths stand in the patterns.
ACCESS = SecretRule("access", r"AKIA[A-Z0-9]{16,}")
HEX = SecretRule("hex", r"[0-9a-f]{24,}")
#: From the BEGIN line to the END line, over header lines and escaped line breaks.  A key without an END line goes
#: on over its headers as long as base64 or line breaks follow.  Possessive loops need no stack for long keys.
PRIVATE_KEY = (
    r"-----BEGIN (?:[A-Z0-9]{1,16} ){0,3}PRIVATE KEY(?: BLOCK)?-----"
    r"(?:[^-]*+(?:-(?!----(?:BEGIN|END) )[^-]*+)*+-----END [A-Z0-9 ]{0,50}PRIVATE KEY(?: BLOCK)?-----"
    r"|(?:(?:\s|\\[nr])*+(?:Proc-Type|DEK-Info|Version|Comment|MessageID|Hash|Charset): [^\r\n\\]*+)*+[A-Za-z0-9+/=\s\\]*+)"
)
#: Credentials with a published fixed form.
KNOWN_FORMS = (
    SecretRule("private_key", PRIVATE_KEY),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    SecretRule("code_host", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    SecretRule("chat", r"xox[abeoprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("cloud_key", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule("url_login", r"(?:https?|ftp|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[^\s/:@]{1,256}:[^\s/:@]{3,256}@"),
)
RULES = (ASSIGN, ACCESS, HEX, *KNOWN_FORMS)

LEDGER_SCHEMA = "digest string, versions array<string>, spans array<struct<start:int,version:string,end:int>>"
SPANS = "array<struct<start:int,rank:int,kind:string,end:int>>"


def digest_of(text: str) -> Column:
    return F.sha2(F.coalesce(F.col(text).cast("string"), F.lit("")), 256)


def _matches(rule: SecretRule) -> Column:
    """Each match of ``rule`` in ``body`` as the text before it (since the last match), itself and its group, in lengths."""
    body, pattern = F.col("body"), F.lit(rule.pattern)
    gaps = F.split(body, rule.pattern, -1)
    matches = F.arrays_zip(
        F.transform(gaps, F.length).alias("gap"),
        F.transform(F.regexp_extract_all(body, pattern, 0), F.length).alias("size"),
        F.transform(F.regexp_extract_all(body, pattern, rule.group), F.length).alias("value"),
    )
    found = F.struct(F.lit(rule.version).alias("version"), F.lit(rule.least).alias("least"), matches.alias("matches"))
    return F.when(body.rlike(rule.pattern), found)


def scan_blobs(blobs: DataFrame, rules: Sequence[SecretRule], done: str | None = None) -> DataFrame:
    """A ledger row for each row of ``blobs`` (``digest``, ``body``) that lacks some rule.

    ``done`` names a column with the versions of the rules that have run on the blob.
    """
    versions = F.array(*(F.lit(r.version) for r in rules))
    missing = F.array_except(versions, F.coalesce(done, F.array().cast("array<string>"))) if done else versions
    found = [_matches(rule) for rule in rules]
    if done:
        found = [F.when(F.array_contains(missing, r.version), f) for r, f in zip(rules, found)]
    return blobs.select("digest", missing.alias("versions"), F.array_compact(F.array(*found)).alias("found")).where(F.size("versions") > 0)


def with_positions(scanned: DataFrame) -> DataFrame:
    """Turn the lengths of :func:`scan_blobs` into positions: one row of ``LEDGER_SCHEMA`` per blob."""
    rule = scanned.where(F.size("found") > 0).select("digest", F.explode("found").alias("f"))
    each = rule.select("digest", "f.version", "f.least", F.posexplode("f.matches").alias("at", "m"))
    # The last gap has no match after it.
    each = each.where("m.size is not null")
    before = Window.partitionBy("digest", "version").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.sum(F.col("m.gap") + F.col("m.size")).over(before).cast("int")
    each = each.withColumn("end", end).where("m.value >= least")
    span = F.struct((F.col("end") - F.col("m.size")).alias("start"), "version", "end")
    spans = each.groupBy("digest").agg(F.sort_array(F.collect_list(span)).alias("spans"))
    none = F.array().cast("array<struct<start:int,version:string,end:int>>")
    return scanned.join(spans, "digest", "left").select("digest", "versions", F.coalesce("spans", none).alias("spans"))


def read_ledger(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.schema(LEDGER_SCHEMA).parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def update_ledger(docs: DataFrame, path: str, *, text: str = "text", rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Scan what the ledger at ``path`` lacks for the texts of ``docs``, append it and return the ledger."""
    spark = docs.sparkSession
    blobs = docs.select(digest_of(text).alias("digest"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("body"))
    ledger = read_ledger(spark, path)
    if ledger is None:
        scanned = scan_blobs(blobs.dropDuplicates(["digest"]), rules)
    else:
        wanted = F.array(*(F.lit(r.version) for r in rules))
        done = ledger.groupBy("digest").agg(F.array_distinct(F.flatten(F.collect_list("versions"))).alias("done"))
        complete = done.where(F.size(F.array_except(wanted, "done")) == 0)
        unseen = blobs.join(complete, "digest", "left_anti").dropDuplicates(["digest"])
        scanned = scan_blobs(unseen.join(done, "digest", "left"), rules, "done")
    with_positions(stored(scanned, "secret_scan")).write.mode("append").parquet(path)
    return spark.read.schema(LEDGER_SCHEMA).parquet(path)


def current_findings(ledger: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """``digest`` and ``spans`` (see :func:`find_secrets`) of every text in which the present rules found something."""
    rank = F.create_map(*(F.lit(x) for n, r in enumerate(rules) for x in (r.version, n)))
    kind = F.create_map(*(F.lit(x) for r in rules for x in (r.version, r.kind)))
    # Spans of earlier versions of a rule stay in the ledger but are not reported.
    each = ledger.select("digest", F.explode("spans").alias("s")).where(F.col("s.version").isin([r.version for r in rules]))
    span = F.struct("s.start", rank[F.col("s.version")].alias("rank"), kind[F.col("s.version")].alias("kind"), "s.end")
    return each.groupBy("digest").agg(F.sort_array(F.collect_set(span)).alias("spans"))


def find_secrets(
    docs: DataFrame, path: str, *, keep: Sequence[str] | None = None, text: str = "text", rules: Sequence[SecretRule] = RULES
) -> DataFrame:
    """``doc`` (a struct of the columns ``keep``, by default all) and ``spans`` of each row of ``docs``.

    Spans are sorted by start, then by the order of ``rules``; they have fields
    ``start``, ``rank``, ``kind`` and ``end``.
    """
    found = current_findings(update_ledger(docs, path, text=text, rules=rules), rules)
    columns = (F.col(f"`{c}`") for c in (docs.columns if keep is None else keep))
    rows = docs.select(F.struct(*columns).alias("doc"), digest_of(text).alias("digest"))
    return rows.join(found, "digest", "left").select("doc", F.coalesce("spans", F.array().cast(SPANS)).alias("spans"))


def spans_by_block(found: DataFrame, size: int) -> DataFrame:
    """``cuts`` of each ``digest``: the spans that touch each block of ``size`` characters, by number of the block."""
    span = found.select("digest", F.explode("spans").alias("span"))
    blocks = F.sequence(F.floor(F.col("span.start") / size), F.floor((F.col("span.end") - 1) / size)).cast("array<int>")
    each = span.select("digest", "span", F.explode(blocks).alias("block"))
    cuts = each.groupBy("digest", "block").agg(F.sort_array(F.collect_list("span")).alias("spans"))
    return cuts.groupBy("digest").agg(F.map_from_entries(F.collect_list(F.struct("block", "spans"))).alias("cuts"))


def redact_secrets(docs: DataFrame, path: str, *, text: str = "text", rules: Sequence[SecretRule] = RULES, block: int = BLOCK) -> DataFrame:
    """``docs`` with every secret in the text replaced by ``REDACTED``; overlapping spans become one.

    Texts are cut into blocks of ``block`` characters, and each is redacted by itself,
    so the time grows with the text and not with the square of its secrets.
    """
    cuts = spans_by_block(current_findings(update_ledger(docs, path, text=text, rules=rules), rules), block)

    def redacted(body: Column, number: Column) -> Column:
        first = number * block

        def replace(done: Column, span: Column) -> Column:
            before = body.substr(done["at"] - first + 1, span["start"] - done["at"])
            # A span that began in an earlier block, or inside another span, has its mark already.
            apart = span["start"] >= done["at"]
            out = F.when(apart, F.concat(done["out"], before, F.lit(REDACTED))).otherwise(done["out"])
            return F.struct(out.alias("out"), F.greatest(done["at"], span["end"]).alias("at"))

        start = F.struct(F.lit("").alias("out"), first.alias("at"))
        spans = F.col("cuts")[number]
        clean = F.aggregate(spans, start, replace, lambda done: F.concat(done["out"], body.substr(done["at"] - first + 1, F.lit(block))))
        return F.when(spans.isNull(), body).otherwise(clean)

    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"), digest_of(text).alias("digest"))
    body = F.col(f"doc.`{text}`")
    blocks = F.regexp_extract_all(body, F.lit(f"(?s).{{1,{block}}}"), F.lit(0))
    clean = F.when(F.col("cuts").isNull(), body).otherwise(F.array_join(F.transform(blocks, redacted), ""))
    return rows.join(cuts, "digest", "left").select(*((clean if c == text else F.col(f"doc.`{c}`")).alias(c) for c in docs.columns))
