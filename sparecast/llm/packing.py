"""Pack documents into training sequences next to related ones.

The documents are first counted: in how many does each token id occur?  Each document
is then placed by its heaviest terms under BM25 with these counts, and a range shuffle
in that order brings documents with the same heaviest term together.  If they are many,
the next terms decide, and copies are dealt out by row, so no term is a hot key.

Every task packs the documents of its partition, shard by shard.  A shard has a
BM25 inverted index over the token ids of its documents.  A seed document opens a
sequence; the index returns the unused documents nearest to it, and these fill the
sequence greedily.  A document that does not fit is cut, and its rest is the next
seed, so every sequence is full.  What is left at the end of a partition is less
than one sequence and is cut into sequences whose lengths are powers of two, which
need no padding.

A task holds one shard, so memory is bounded by ``SHARD_TOKENS`` and the longest
document; the counts are bounded by the vocabulary.  A null text is an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparecast.llm.storage import stored
from sparecast.llm.tokens import word_tokenizer

SEQUENCE = 4096
END_OF_TEXT = 2
SHARD_TOKENS = 4_000_000
#: Terms that place a document among the others.
PLACE_TERMS = 3
#: A term is common if one document in so many has it.
COMMON = 16
K1, B = 1.2, 0.75

TOKEN_SCHEMA = "row long, tokens long, ids binary"
PIECE_SCHEMA = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def count_terms(docs: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of the document, term and count of each distinct term of each document, in that order."""
    ids = np.concatenate(docs)
    bits = 16 if ids.max(initial=0) < 1 << 16 else 32
    # One sort for all documents; short keys sort faster.
    key_type = np.uint32 if bits == 16 and len(docs) <= 1 << 16 else np.uint64
    keys = np.repeat(np.arange(len(docs), dtype=key_type) << key_type(bits), [len(d) for d in docs])
    keys |= ids.astype(key_type)
    keys.sort()
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    counts = np.diff(first, append=len(keys))
    keys = keys[first]
    return (keys >> key_type(bits)).astype(np.int32), (keys & key_type((1 << bits) - 1)).astype(np.int64), counts


class TermWeights:
    """BM25 weights of terms; ``found`` has the number of documents with each term."""

    def __init__(self, found: np.ndarray, docs: int, mean_length: float):
        # A term of every document tells nothing.
        self.idf = np.where(found < docs, np.log1p((docs - found + 0.5) / (found + 0.5)), 0).astype(np.float32)
        self.shared = found > 1
        self.mean_length = max(mean_length, 1)

    @classmethod
    def of(cls, docs: Sequence[np.ndarray]) -> TermWeights:
        found = np.bincount(count_terms(docs)[1])
        return cls(found, len(docs), sum(map(len, docs)) / len(docs))

    def weigh(self, terms: np.ndarray, counts: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        norm = K1 * (1 - B + B * length / self.mean_length)
        return (self.idf[terms] * counts * (K1 + 1) / (counts + norm)).astype(np.float32)

    def places(self, docs: Sequence[np.ndarray], most: int = PLACE_TERMS) -> list[list[int]]:
        """For each document its heaviest terms that others have too, the heaviest first."""
        owners, terms, counts = count_terms(docs)
        lengths = np.array([len(ids) for ids in docs])
        weights = self.weigh(terms, counts, lengths[owners]) * self.shared[terms]
        found: list[list[int]] = [[] for _ in docs]
        for _ in range(most):
            starts = np.flatnonzero(np.diff(owners, prepend=-1))
            if not len(starts):
                break
            heaviest = np.repeat(np.maximum.reduceat(weights, starts), np.diff(starts, append=len(owners)))
            at = np.flatnonzero((weights == heaviest) & (weights > 0))
            at = at[np.diff(owners[at], prepend=-1) > 0]  # the first of equal ones
            for doc, term in zip(owners[at].tolist(), terms[at].tolist()):
                found[doc].append(term)
            weights[at] = 0
        return found


class Bm25Index:
    """Inverted index over documents given as arrays of token ids."""

    def __init__(self, docs: Sequence[np.ndarray], weights: TermWeights | None = None):
        owners, terms, counts = count_terms(docs)
        lengths = np.array([len(ids) for ids in docs], np.float32)
        order = np.argsort(terms, kind="stable")
        self.terms, first = np.unique(terms[order], return_index=True)
        self.bounds = np.append(first, len(terms))
        place = np.searchsorted(self.terms, terms)
        self.docs = owners[order]
        self.weights = (weights or TermWeights.of(docs)).weigh(terms, counts, lengths[owners])[order]
        self.of_doc = np.split(place, np.cumsum(np.bincount(owners, minlength=len(docs)))[:-1])
        self.unused = np.ones(len(docs), bool)
        # Terms of many documents have a weight for every document, which is faster to add up.
        common = np.flatnonzero(np.diff(self.bounds) * COMMON > len(docs))
        self.row = np.full(len(self.terms), -1)
        self.row[common] = np.arange(len(common))
        self.common = np.zeros((len(common), len(docs)), np.float32)
        for row, term in enumerate(common):
            at = slice(self.bounds[term], self.bounds[term + 1])
            self.common[row, self.docs[at]] = self.weights[at]

    def neighbours(self, doc: int, most: int = 16) -> list[int]:
        """Unused documents that share terms with ``doc``, the most similar first."""
        terms = self.of_doc[doc]
        rows = self.row[terms]
        scores = self.common[rows[rows >= 0]].sum(0)
        rare = terms[rows < 0]
        first, sizes = self.bounds[rare], self.bounds[rare + 1] - self.bounds[rare]
        at = np.arange(sizes.sum()) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)
        scores = (scores + np.bincount(self.docs[at], self.weights[at], minlength=len(scores))) * self.unused
        best = np.argpartition(scores, -most)[-most:] if len(scores) > most else np.arange(len(scores))
        best = best[np.lexsort((best, -scores[best]))]
        return [int(d) for d in best if scores[d] > 0]


def related_order(docs: Sequence[np.ndarray], sequence: int = SEQUENCE, filled: int = 0, weights: TermWeights | None = None) -> Iterator[int]:
    """All documents in the order in which they fill sequences; ``filled`` tokens are there already."""
    index = Bm25Index(docs, weights)
    seeds = iter(range(len(docs)))
    seed, near = None, []
    room = sequence - filled % sequence
    for _ in docs:
        while near and not index.unused[near[0]]:
            near.pop(0)
        if not near and seed is not None:
            near = index.neighbours(seed)
        doc = near.pop(0) if near else next(d for d in seeds if index.unused[d])
        index.unused[doc] = False
        yield doc
        room -= len(docs[doc])
        if seed is None or room <= 0:  # the document, or its rest, opens a sequence
            room = sequence - -room % sequence
            seed, near = doc, []


@dataclass
class Piece:
    row: int
    ids: np.ndarray
    start: int
    length: int


class SequenceWriter:
    """Cuts documents into pieces of sequences, in the order given."""

    def __init__(self, first_id: int, sequence: int = SEQUENCE):
        self.sequence, self.next_id = sequence, first_id
        self.open: list[Piece] = []
        self.filled = 0

    def add(self, row: int, ids: np.ndarray) -> Iterator[tuple]:
        start = 0
        while start < len(ids):
            length = min(len(ids) - start, self.sequence - self.filled)
            self.open.append(Piece(row, ids, start, length))
            self.filled += length
            start += length
            if self.filled == self.sequence:
                yield from self._close(self.sequence)

    def finish(self) -> Iterator[tuple]:
        while self.filled:
            yield from self._close(1 << self.filled.bit_length() - 1)

    def _close(self, size: int) -> Iterator[tuple]:
        """End a sequence after ``size`` tokens; the rest stays open."""
        offset = 0
        while offset < size:
            piece = self.open.pop(0)
            length = min(piece.length, size - offset)
            if length < piece.length:
                self.open.insert(0, Piece(piece.row, piece.ids, piece.start + length, piece.length - length))
            ids = piece.ids[piece.start : piece.start + length].astype("<u4").tobytes()
            yield piece.row, piece.start, length, ids, len(piece.ids), self.next_id, offset
            offset += length
        self.filled -= size
        self.next_id += 1


def _token_ids(batch: pa.RecordBatch) -> list[np.ndarray]:
    """Ids of each document, which has at least one; they are stored as wide as the tokenizer gives them."""
    columns = zip(batch.column("ids").to_pylist(), batch.column("tokens").to_pylist())
    return [np.frombuffer(ids, f"<u{len(ids) // tokens}") for ids, tokens in columns]


def encode_documents(rows: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """``doc_id``, a number of the row, and the token ids of ``body`` with ``end_id`` behind them."""
    schema = T.StructType([rows.schema["doc_id"], *T._parse_datatype_string(TOKEN_SCHEMA)])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokenizer(tokenizer)
        row = TaskContext.get().partitionId() << 36
        for batch in batches:
            ids = [np.append(ids, ids.dtype.type(end_id)) for ids in encoder.encode(batch.column("body").to_pylist())]
            numbers = pa.array(range(row, row + len(ids)), pa.int64())
            row += len(ids)
            columns = [batch.column("doc_id"), numbers, pa.array(map(len, ids), pa.int64()), pa.array([i.tobytes() for i in ids], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return rows.mapInArrow(encode, schema)


def term_weights(encoded: DataFrame) -> TermWeights:
    """Weights from the counts over all documents, one number for each term of the vocabulary."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(0, np.int64)
        for batch in batches:
            if batch.num_rows:
                more = np.bincount(count_terms(_token_ids(batch))[1], minlength=len(found))
                more[: len(found)] += found
                found = more
        terms = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(terms, pa.int64()), pa.array(found[terms], pa.int64())], names=["term", "docs"])

    counts = encoded.select("tokens", "ids").mapInArrow(count, "term long, docs long").groupBy("term").agg(F.sum("docs").alias("docs")).toArrow()
    docs, tokens = encoded.agg(F.count("*"), F.coalesce(F.sum("tokens"), F.lit(0))).first()
    terms = counts.column("term").to_numpy()
    found = np.zeros(terms.max(initial=-1) + 1, np.int64)
    found[terms] = counts.column("docs").to_numpy()
    return TermWeights(found, docs, tokens / max(docs, 1))


def related_together(encoded: DataFrame, weights: TermWeights) -> DataFrame:
    """``encoded`` in the order of each document's heaviest terms, over all partitions."""
    schema = T.StructType([*encoded.schema, T.StructField("place", T.ArrayType(T.IntegerType()))])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = pa.array(weights.places(_token_ids(batch)) if batch.num_rows else [], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns, places], names=schema.names)

    return encoded.mapInArrow(place, schema).repartitionByRange("place", "row").sortWithinPartitions("place", "row")


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    sequence: int = SEQUENCE,
    end_id: int = END_OF_TEXT,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Pieces of documents with their place in a sequence; each document ends with ``end_id``.

    Returns ``doc_id``, ``start`` (ids of the document before the piece), ``length``,
    ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and
    ``offset`` (ids of the sequence before the piece).  ``tokenizer`` is the path of a
    word tokenizer, readable on every executor.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("body"))
    encoded = stored(encode_documents(rows, tokenizer, end_id), "packing_tokens")
    weights = term_weights(encoded)
    schema = T.StructType([rows.schema["doc_id"], *T._parse_datatype_string(PIECE_SCHEMA)])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = SequenceWriter(TaskContext.get().partitionId() << 36, sequence)
        keys: list = []
        shard: list[np.ndarray] = []
        size = 0
        id_type = None

        def table(pieces: Iterator[tuple]) -> pa.RecordBatch:
            key, *columns = zip(*pieces) if (pieces := list(pieces)) else [()] * 7
            types = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            arrays = [pa.array(list(key), id_type), *(pa.array(c, t) for c, t in zip(columns, types))]
            return pa.RecordBatch.from_arrays(arrays, names=schema.names)

        def packed() -> Iterator[tuple]:
            for doc in related_order(shard, sequence, writer.filled, weights):
                yield from writer.add(keys[doc], shard[doc])

        for batch in batches:
            id_type = batch.column("doc_id").type
            for key, ids in zip(batch.column("doc_id").to_pylist(), _token_ids(batch)):
                keys.append(key)
                shard.append(ids)
                size += len(ids)
                if size >= shard_tokens:
                    yield table(packed())
                    keys, shard, size = [], [], 0
        if shard:
            yield table(packed())
        if writer.filled:
            yield table(writer.finish())

    return related_together(encoded, weights).select("doc_id", "tokens", "ids").mapInArrow(pack, schema)
