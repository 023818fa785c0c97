"""Ready-made jobs of the text operators over a folder of document tables.

Each job takes a SparkSession and the folder with ``documents``, ``pages`` and
``benchmark`` and returns a DataFrame with one row per input row (packing: per
piece).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparecast.llm import decontamination, exact_dedup, html_extract, language_id, license_scan, packing, quality_rules, ranked_search, secret_scan, simhash, token_counts, url_filter, whitening
from sparecast.llm.storage import read_table, stored
from sparecast.llm.tokens import tokenizer_path
from sparecast.llm.url_rules import category_rules
from sparecast.session import work_dir

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
MOST_TOKENS = 4096
URL_RULES = (
    url_filter.HostRule(url_filter.ALLOW, "com"),
    url_filter.HostRule(url_filter.BLOCK, "example.com", "/en/"),
    url_filter.HostRule(url_filter.ALLOW, "www.example.com", "/en/"),
    url_filter.HostRule(url_filter.BLOCK, "net", "/es/"),
    url_filter.HostRule(url_filter.BLOCK, "net", "/fr/"),
    *category_rules(),
)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document stand in passages of the benchmark, and of which items."""
    docs, items = read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    found = decontamination.match_items(docs, items, keep=["doc_id"])
    return found.select(
        "doc.doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of each document and the smallest id of its group of near duplicates."""
    groups = simhash.near_duplicate_groups(read_table(spark, folder, "documents"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select(F.col("id").alias("doc_id"), digits.alias("fingerprint"), "component_id")


def secrets_in_documents(spark: SparkSession, folder: str, ledger: str | None = None) -> DataFrame:
    """Credentials in each document: how many of the basic kinds, and where all of them stand.

    ``ledger`` is the table of what was scanned before, kept from run to run.  Without it, every text is scanned.
    """
    docs = read_table(spark, folder, "documents")
    found = secret_scan.find_secrets(docs, ledger or f"{work_dir(spark, 'secrets')}/ledger", keep=["doc_id"])
    basic = [r.kind for r in (secret_scan.ASSIGN, secret_scan.ACCESS, secret_scan.HEX)]

    def of_kinds(kinds: list[str]) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(kinds))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc.doc_id",
        *(F.size(of_kinds([kind])).cast("long").alias(f"n_{kind}") for kind in basic),
        F.sha2(listed(of_kinds(basic)), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts of each document and whether it passes the quality rules of its language and source."""
    judged = quality_rules.judge_quality(read_table(spark, folder, "documents"), keep=["doc_id"])
    return judged.select("doc.doc_id", *quality_rules.COUNTS, "base_failed", "kept", F.array_join("failed", ",").alias("failed"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    pieces = packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_path(WORD_TOKENIZER))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def document_tokens(spark: SparkSession, folder: str, cache: str | None = None) -> DataFrame:
    """Bytes and tokens of each document, and whether it is longer than a training sequence.

    ``cache`` is the table of earlier counts, kept from run to run.  Without it, every text is encoded.
    """
    docs = read_table(spark, folder, "documents")
    counts = token_counts.count_tokens(
        docs, cache or f"{work_dir(spark, 'token_counts')}/counts", tokenizer_path(PIECE_TOKENIZER), keep=["doc_id"]
    )
    return counts.select("doc.doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > MOST_TOKENS).alias("over_limit"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of each document, and whether it was held out of training."""
    docs = read_table(spark, folder, "documents")
    rows = docs.select("text", F.struct("doc_id", language_id.held_out("doc_id").alias("held_out")).alias("key"))
    found = language_id.predict_language(rows, language_id.train(docs), keep=["key"])
    return found.select("doc.key.doc_id", "doc.key.held_out", "lang_pred", "score")


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the URL of each page is allowed, and by which rule."""
    judged = url_filter.judge_urls(read_table(spark, folder, "pages"), URL_RULES, keep=["page_id"])
    return judged.select("doc.page_id", "host", "path", "rule", "verdict", "pattern")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The best covered licence notice of each document, and all licences it names."""
    found = license_scan.find_licenses(read_table(spark, folder, "documents"), keep=["doc_id"])
    # The highest coverage, then the longest notice, then the first.
    best = F.array_max(F.transform("found", lambda n: F.struct(n["coverage"], n["end"] - n["start"], -n["start"], n["license"].alias("license"), n["start"].alias("start"), n["end"].alias("end"))))
    return found.withColumn("best", best).select(
        "doc.doc_id",
        "best.license",
        F.col("best.coverage").alias("coverage"),
        F.col("best.start").cast("long").alias("start_word"),
        F.col("best.end").cast("long").alias("end_word"),
        F.array_join(F.array_sort(F.array_distinct("found.license")), ",").alias("licenses"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of each web page."""
    pages = html_extract.extract_main_text(read_table(spark, folder, "pages"), keep=["page_id", "url"])
    return pages.select("doc.page_id", "doc.url", "text", F.length("text").cast("long").alias("n_chars"))


def equal_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents have the same text but for white space, and which of them stays: the longest original."""
    groups = exact_dedup.exact_duplicate_groups(read_table(spark, folder, "documents"), keep=["doc_id"], longest=True)
    return groups.select("doc.doc_id", "keep_id", "group_size", "kept", F.col("sha256").alias("text_sha256"))


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that share most with each benchmark item, by the terms of whole texts."""
    found = ranked_search.search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(F.col("query_id").alias("item_id"), "rank", "doc_id", "score")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The main components of each embedding, uncorrelated and with variance one.

    Entries are taken in whole steps of 1/64, counted from -1,000,000 steps up.
    """
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * 64) + 1_000_000)
    rows = read_table(spark, folder, "embeddings").where(whitening.usable("embedding")).select("vec_id", steps.alias("steps"))
    rows = stored(rows, "embedding_steps")
    model = whitening.fit(rows, "steps")
    error = whitening.identity_error(model.apply(rows.select("steps"), "steps"))
    n, sums, explained = (F.lit(v) for v in (model.n, [int(s) for s in model.sums], model.explained.tolist()))
    squares = F.transform(F.arrays_zip("steps", sums.alias("sum")), lambda e: (n * e["steps"] - e["sum"]) * (n * e["steps"] - e["sum"]))
    deviation = F.aggregate(squares, F.lit(0).cast("long"), lambda total, square: total + square)
    components = model.apply(rows.select("vec_id", deviation.alias("deviation"), "steps"), "steps")
    return components.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        n.cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained.cast("array<double>"), F.col("place")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
