"""Rank documents for queries by the terms that they share (BM25 with whole-number scores).

Documents are indexed once for all query terms.  Each task then turns its part of the index
into one posting list per term, highest impact first, and answers every query on it by the
no-random-access algorithm (NRA): it reads on in all lists of the query and keeps for each
document the score found so far and the most it can still reach.  It stops when no other
document can enter or tie, and every score that counts is final.  The best of all tasks are
then ranked together, so the result is exact.

A task holds at most ``SHARD_POSTINGS`` postings and one document more.  Queries come in
blocks of at most ``BLOCK_TERMS`` terms (or one longer query), with one pass over the
documents each, so neither side has to fit into memory.

A null or empty text has no terms: such documents are never found, and such queries find
nothing.  Rows with the same query id are one query with the terms of all.  Rows of ``docs``
with the same id are ranked one by one.  Empty tables give an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparecast.llm.storage import stored

MOST = 10
BLOCK_TERMS = 200_000
SHARD_POSTINGS = 2_000_000
#: Tasks whose results are ranked together first.
SLICES = 1000

# A-Z in lower case; all other ASCII characters but letters and digits separate terms.
_TO_TERMS = bytes(ord(chr(c).lower()) if c > 127 or chr(c).isalnum() else 32 for c in range(128)) + bytes(range(128, 256))

Postings = tuple[np.ndarray, np.ndarray]
"""Documents and impacts of a term, highest impact first."""


def terms_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_TO_TERMS).split()


def query_blocks(queries: DataFrame, query_id: str, text: str, most_terms: int) -> Iterator[list[tuple[object, set[bytes]]]]:
    """Ids and terms of the queries; the driver holds one block and one partition of queries."""
    block: list[tuple[object, set[bytes]]] = []
    rows = queries.select(F.col(query_id), F.col(text).cast("string").cast("binary")).orderBy(query_id)
    for number, body in rows.toLocalIterator():
        terms = set(terms_of(bytes(body) if body is not None else None))
        if block and block[-1][0] == number:
            terms |= block.pop()[1]
        if block and sum(len(t) for _, t in block) + len(terms) > most_terms:
            yield block
            block = []
        block.append((number, terms))
    if block:
        yield block


def index_documents(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id``, ``length`` in terms, and the known ``terms`` with their ``counts`` of each ``body``."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)
    fields = T.StructType.fromDDL("length long, terms array<int>, counts array<int>")
    schema = T.StructType([docs.schema["doc_id"], *fields])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get, size = known.value.get, max(len(known.value), 1)
        for batch in batches:
            terms, lengths = [], []
            for body in batch.column("body").to_pylist():
                words = terms_of(body)
                lengths.append(len(words))
                terms.append(np.fromiter((get(word, -1) for word in words), np.int64, len(words)))
            flat = np.concatenate([np.empty(0, np.int64), *terms])
            place = np.repeat(np.arange(len(lengths)) * size, lengths)[flat >= 0] + flat[flat >= 0]
            place, counts = np.unique(place, return_counts=True)
            starts = pa.array(np.searchsorted(place, np.arange(len(lengths) + 1) * size), pa.int32())
            lists = [pa.ListArray.from_arrays(starts, pa.array(v, pa.int32())) for v in (place % size, counts)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(lengths, pa.int64()), *lists], names=schema.names)

    return docs.mapInArrow(index, schema)


def term_weights(found: np.ndarray, n_docs: int) -> np.ndarray:
    """Weights of terms that stand in ``found`` of the documents."""
    return np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in found.tolist()], np.int64)


def impacts(weights: np.ndarray, counts: np.ndarray, lengths: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
    """What a term that occurs ``counts`` times adds to the score of a document of ``lengths`` terms."""
    norm = 100 - 90 + (90 * lengths * n_docs) // n_terms
    return weights * ((1_000_000_000 * counts) // (1000 * counts + 8 * norm))


def best_documents(lists: Sequence[Postings], size: int, most: int = MOST) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` best of documents 0 to ``size`` - 1 and their scores; the lower number wins a tie."""
    low = np.zeros(size, np.int64)
    read = [0] * len(lists)
    rest = [int(impact[0]) if len(impact) else 0 for _, impact in lists]
    while True:
        level = max(rest, default=0) // 4
        for n, (found, impact) in enumerate(lists):
            if rest[n] > level:
                end = len(impact) - int(np.searchsorted(impact[::-1], level, "right"))
                low[found[read[n] : end]] += impact[read[n] : end]
                read[n], rest[n] = end, int(impact[end]) if end < len(impact) else 0
        # No list has more to add than its next impact, and nothing where the document was met.
        high = low + sum(rest)
        for n, (found, _) in enumerate(lists):
            if rest[n]:
                high[found[: read[n]]] -= rest[n]
        bar = max(int(np.partition(low, -most)[-most]) if size > most else 0, 1)
        open_ = np.flatnonzero(high >= bar)
        if (high[open_] == low[open_]).all():
            best = open_[np.lexsort((open_, -low[open_]))][:most]
            return best, low[best]


def search(
    docs: DataFrame,
    queries: DataFrame,
    *,
    most: int = MOST,
    doc_id: str = "doc_id",
    text: str = "text",
    query_id: str = "item_id",
    query_text: str = "text",
    block_terms: int = BLOCK_TERMS,
    shard_postings: int = SHARD_POSTINGS,
) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``doc_id`` and ``score`` of the ``most`` best documents of each query."""
    spark = docs.sparkSession
    id_type = queries.schema[query_id].dataType
    bodies = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").cast("binary").alias("body"))
    name = T.StructType([T.StructField("query", T.IntegerType()), T.StructField("query_id", id_type)])
    found = spark.createDataFrame([], T.StructType([name["query_id"], bodies.schema["doc_id"], T.StructField("score", T.LongType())]))
    for block in query_blocks(queries, query_id, query_text, block_terms):
        names = spark.createDataFrame([(n, number) for n, (number, _) in enumerate(block)], name)
        best = _best_of_parts(bodies, [terms for _, terms in block], most, shard_postings)
        found = found.unionByName(best.join(F.broadcast(names), "query").drop("query"))
    # Tasks are ranked in slices first, so no query gathers the results of all tasks at once.
    found = found.withColumn("slice", F.spark_partition_id() % SLICES)
    for together in (["query_id", "slice"], ["query_id"]):
        order = Window.partitionBy(*together).orderBy(F.desc("score"), "doc_id")
        found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return found.select("query_id", "rank", "doc_id", "score")


def _best_of_parts(docs: DataFrame, queries: Sequence[set[bytes]], most: int, shard_postings: int) -> DataFrame:
    """``query`` (its place in ``queries``), ``doc_id`` and ``score`` of the ``most`` best documents of each shard."""
    vocabulary = {term: n for n, term in enumerate(sorted(set().union(*queries)))}
    index = stored(index_documents(docs, vocabulary), "search_index")
    n_docs, n_terms = index.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first()
    counts = index.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    frequency = np.zeros(len(vocabulary), np.int64)
    frequency[counts.column("term").to_numpy()] = counts.column("count").to_numpy()
    wanted = [sorted(vocabulary[term] for term in terms) for terms in queries]
    shared = docs.sparkSession.sparkContext.broadcast((wanted, term_weights(frequency, n_docs)))
    schema = T.StructType([T.StructField("query", T.IntegerType()), index.schema["doc_id"], T.StructField("score", T.LongType())])

    def answer(shard: list[pa.RecordBatch]) -> pa.RecordBatch:
        queries, weights = shared.value
        terms, counts = (np.concatenate([b.column(c).flatten().to_numpy() for b in shard]) for c in ("terms", "counts"))
        sizes = np.concatenate([pc.list_value_length(b.column("terms")).to_numpy() for b in shard])
        lengths = np.concatenate([b.column("length").to_numpy() for b in shard])
        owner = np.repeat(np.arange(len(sizes)), sizes)
        impact = impacts(weights[terms], counts.astype(np.int64), lengths[owner], n_docs, n_terms)
        order = np.lexsort((-impact, terms))
        order = order[impact[order] > 0]
        owner, impact = owner[order], impact[order]
        bounds = np.searchsorted(terms[order], np.arange(len(weights) + 1)).tolist()
        found = []
        for of_query in queries:
            spans = [slice(bounds[t], bounds[t + 1]) for t in of_query if bounds[t] < bounds[t + 1]]
            found.append(best_documents([(owner[s], impact[s]) for s in spans], len(sizes), most))
        number = np.repeat(np.arange(len(found), dtype=np.int32), [len(best) for best, _ in found])
        best, scores = (np.concatenate(column) for column in zip(*found))
        ids = pa.concat_arrays([b.column("doc_id") for b in shard]).take(pa.array(best))
        return pa.RecordBatch.from_arrays([pa.array(number), ids, pa.array(scores)], names=schema.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard: list[pa.RecordBatch] = []
        postings = 0
        for batch in batches:
            postings += len(batch.column("terms").flatten())
            shard.append(batch)
            if postings >= shard_postings:
                yield answer(shard)
                shard, postings = [], 0
        if postings:
            yield answer(shard)

    # In the order of their ids, so that the lower number within a shard is the smaller id.
    return index.sortWithinPartitions("doc_id").mapInArrow(run, schema)
