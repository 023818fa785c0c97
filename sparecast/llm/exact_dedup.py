"""Find documents with the same text, and the one of them that stays.

Texts are grouped by a 128-bit hash of their content.  Grouping them a second time by hash
and text compares their bytes: a hash with several texts gets a number for each of them, so
a collision never joins two documents.  Only distinct texts leave a task in that step, and
afterwards only hashes and ids move, so a text with very many copies burdens no task.

White space does not count.  A null text is an empty one, and all empty texts are equal.
Of rows with equal texts, the one with the smallest id stays (a null id comes last, and of
several rows with one id, the first stays).  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparecast.llm.storage import stored
from sparecast.operators.skew import join_groups

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def content_hash(text: Column) -> Column:
    """128 bits of the text's UTF-8."""
    return F.unhex(F.md5(text))


def exact_duplicate_groups(
    docs: DataFrame,
    *,
    keep: Sequence[str] | None = None,
    doc_id: str = "doc_id",
    text: str = "text",
    longest: bool = False,
    hashed: Callable[[Column], Column] = content_hash,
) -> DataFrame:
    """Each row of ``docs`` with its group of equal texts.

    Returns ``doc`` (a struct of the columns ``keep``, by default all), ``keep_id`` (the id
    that stays), ``group_size``, ``kept`` and ``sha256`` of the text without white space.
    With ``longest``, the row with the most characters, white space included, stays; the
    smallest id decides between equally long ones.
    """
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    rows = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in (docs.columns if keep is None else keep))).alias("doc"),
        F.col(doc_id).alias("id"),
        F.length(body).alias("n_chars"),
        F.regexp_replace(body, WHITE_SPACE, "").alias("content"),
    ).withColumn("hash", hashed(F.col("content")))

    texts = rows.select("hash", "content")
    colliding = stored(texts.distinct().groupBy("hash").count().where("count > 1").select("hash"), "hash_collisions")
    number = F.row_number().over(Window.partitionBy("hash").orderBy("content"))
    variants = stored(texts.join(colliding, "hash").distinct().withColumn("variant", number), "colliding_texts")
    members = rows.join(variants, ["hash", "content"], "left").select(
        "doc", "id", "n_chars", "hash", F.coalesce("variant", F.lit(0)).alias("variant"), F.sha2("content", 256).alias("sha256")
    )
    members = stored(members.withColumn("row", F.monotonically_increasing_id()), "exact_duplicates")

    first = [-F.col("n_chars")] if longest else []
    best = F.min(F.struct(*first, F.col("id").isNull(), F.col("id").alias("id"), F.col("row").alias("row")))
    groups = members.groupBy("hash", "variant").agg(F.count("*").alias("group_size"), best.alias("best"))
    found = join_groups(members, stored(groups, "exact_duplicate_groups"), ["hash", "variant"], "group_size")
    return found.select(
        "doc", F.col("best.id").alias("keep_id"), "group_size", (F.col("row") == F.col("best.row")).alias("kept"), "sha256"
    )


def drop_exact_duplicates(docs: DataFrame, **options) -> DataFrame:
    """One row of ``docs`` for each text."""
    return exact_duplicate_groups(docs, **options).where("kept").select("doc.*")
