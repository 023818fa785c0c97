"""Predict the language of documents with a recurrent network over bytes.

The network is trained in this run from a bounded sample of labelled documents and
sent to the executors.  It labels every byte of every text; a document's score is
the mean probability of its best language over all its bytes.  Only the text is an
input.

A document is held out of training if the CRC-32 of its id (as text) is a multiple
of ``FOLDS``; rows without an id or a language are not learned from.  A text without
a letter, and every text if there is nothing to learn from, is ``UNKNOWN`` with score 0.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparecast.llm.bytegru import ByteTagger, pieces_of

FOLDS = 5
UNKNOWN = "und"
#: Labelled documents to learn from, and characters taken from each.
TRAINING_ROWS = 6000
TRAINING_CHARS = 500
#: A document whose best language is less probable than this is rejected.
LEAST_SCORE = 0.4

_TEXTS_AT_ONCE = 500
_LETTER = regex.compile(r"\p{L}")


def held_out(doc_id: str) -> Column:
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def _bytes_of(text: str) -> bytes:
    return text.lower().encode()


def train(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", lang: str = "lang", rows: int = TRAINING_ROWS) -> ByteTagger | None:
    """Learn from about ``rows`` labelled documents, as many of each language if there are enough; None if there are none.

    A rare language gets as large a share as a frequent one.  Its documents are chosen by a hash.
    """
    body, order = F.col(text), F.xxhash64(text, doc_id)
    start = F.pmod(order, F.greatest(F.length(body) - TRAINING_CHARS, F.lit(0)) + 1).cast("int") + 1
    named = docs.where(F.col(doc_id).isNotNull() & ~held_out(doc_id) & F.col(lang).isNotNull()).withColumn(lang, F.col(lang).cast("string"))
    counts = named.groupBy(lang).count().orderBy(F.desc("count"), lang).limit(rows).collect()
    if not counts:
        return None
    # A share of twice the sample goes on, so that what tasks send does not grow with their number.
    most = -(-rows // len(counts))
    shares = F.create_map(*(F.lit(x) for r in counts for x in (r[lang], min(2 * most / r["count"], 1.0) * (1 << 20))))
    usable = named.where((F.pmod(order, F.lit(1 << 20)) < F.try_element_at(shares, F.col(lang))) & body.rlike(r"\p{L}"))
    sample = usable.select(F.xxhash64(order).alias("order"), body.substr(start, F.lit(TRAINING_CHARS)).alias("text"), F.col(lang).alias("lang"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("order", "text"))
    chosen = sample.withColumn("place", place).where(F.col("place") <= most).orderBy("order", "text", "lang").collect()
    if not chosen:
        return None
    classes = sorted({row.lang for row in chosen})
    pieces, counts = pieces_of([_bytes_of(row.text) for row in chosen])
    labels = np.repeat([classes.index(row.lang) for row in chosen], counts)
    return ByteTagger(classes).fit(pieces, labels)


def predict_language(docs: DataFrame, model: ByteTagger | None, *, keep: Sequence[str] | None = None, text: str = "text") -> DataFrame:
    """``doc`` (a struct of the columns ``keep``, by default all), ``lang_pred`` and ``score`` of each row."""
    columns = (F.col(f"`{c}`") for c in (docs.columns if keep is None else keep))
    rows = docs.select(F.struct(*columns).alias("doc"), F.col(text).cast("string").alias("body"))
    schema = T.StructType([T.StructField("doc", rows.schema["doc"].dataType), T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(texts: Sequence[str | None]) -> Iterator[tuple[str, float]]:
        known = [shared.value is not None and text is not None and _LETTER.search(text) is not None for text in texts]
        if not any(known):
            yield from ((UNKNOWN, 0.0) for _ in texts)
            return
        found = iter(shared.value.probabilities([_bytes_of(text) for text, ok in zip(texts, known) if ok]))
        for ok in known:
            chances = next(found) if ok else None
            yield (shared.value.classes[chances.argmax()], min(float(chances.max()), 1.0)) if ok else (UNKNOWN, 0.0)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _TEXTS_AT_ONCE):
                part = batch.slice(at, _TEXTS_AT_ONCE)
                labels, scores = zip(*label(part.column("body").to_pylist()))
                yield pa.RecordBatch.from_arrays([part.column("doc"), pa.array(labels, pa.string()), pa.array(scores, pa.float64())], names=schema.names)

    return rows.mapInArrow(predict, schema)


def keep_known_languages(docs: DataFrame, *, least_score: float = LEAST_SCORE, **columns: str) -> DataFrame:
    """``docs`` without texts of unknown or doubtful language."""
    model = train(docs, **columns)
    found = predict_language(docs, model, text=columns.get("text", "text"))
    return found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= least_score)).select("doc.*")
