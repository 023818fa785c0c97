"""Count the tokens of documents, and remember the counts by content.

The cache is a Parquet table of digests: one of the text, one of the tokenizer file
and the library version, and the count.  Documents are joined to it; each distinct
text without a count is encoded once and its count appended.  A new tokenizer has a
new digest, so its counts stand beside the old ones.

A null text is an empty one and has no tokens.  Texts are counted whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparecast.llm.tokens import piece_counter

CACHE_SCHEMA = "digest string, tokenizer string, n_tokens long"


def tokenizer_digest(path: str) -> str:
    """Names a tokenizer: its file's content and the version of the library."""
    import sentencepiece

    with open(path, "rb") as file:
        return hashlib.sha256(file.read() + sentencepiece.__version__.encode()).hexdigest()[:32]


def update_cache(docs: DataFrame, cache: str, tokenizer: str, *, text: str = "text") -> DataFrame:
    """Append the counts that the table ``cache`` lacks for the texts of ``docs``; return those of this tokenizer."""
    spark, version = docs.sparkSession, tokenizer_digest(tokenizer)
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    texts = docs.select(F.sha2(body, 256).alias("digest"), body.alias("body"))
    try:
        known = spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("tokenizer") == version)
        texts = texts.join(known, "digest", "left_anti")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = piece_counter(tokenizer)
        for batch in batches:
            counts = pa.array(list(counter.count(batch.column("body").to_pylist())), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("digest"), counts], names=["digest", "n_tokens"])

    new = texts.dropDuplicates(["digest"]).mapInArrow(count, "digest string, n_tokens long")
    new.select("digest", F.lit(version).alias("tokenizer"), "n_tokens").write.mode("append").parquet(cache)
    # Two runs at once may both have added a text.
    return spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("tokenizer") == version).dropDuplicates(["digest"])


def count_tokens(
    docs: DataFrame, cache: str, tokenizer: str, *, keep: Sequence[str] | None = None, text: str = "text"
) -> DataFrame:
    """``doc`` (a struct of the columns ``keep``, by default all), ``n_bytes`` (UTF-8) and ``n_tokens`` of each row."""
    counts = update_cache(docs, cache, tokenizer, text=text).select("digest", "n_tokens")
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    columns = (F.col(f"`{c}`") for c in (docs.columns if keep is None else keep))
    rows = docs.select(F.struct(*columns).alias("doc"), F.octet_length(body).cast("long").alias("n_bytes"), F.sha2(body, 256).alias("digest"))
    return rows.join(counts, "digest").select("doc", "n_bytes", "n_tokens")
