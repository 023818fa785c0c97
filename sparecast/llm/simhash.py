"""Near-duplicate documents by SimHash fingerprints and Golay-code hashing.

A document's fingerprint has 64 bits: a bit is set if more than half of the XXH64
hashes of its word shingles have it.  Fingerprints that differ in at most three
bits are linked, and linked documents form a group.

Links are found without comparing everything with everything.  The fingerprint
is cut into four blocks of 16 bits.  With three errors at most one block is
without error, and of the other 48 bits one half has at most one error.  The key
is the error-free block with the codewords near that half, so that both
fingerprints share a key for each choice of block and half that fits.  Equal keys
bring the candidates together and their full distance is checked.

Only different fingerprints are compared; copies share one.  A key's fingerprints
are linked by a spanning tree, not by all pairs, and a key with more than
``keys_per_task`` fingerprints is spread over tasks that each take two slices.

A null or empty text has fingerprint zero, which is linked like any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparecast.llm import golay
from sparecast.llm.components import connected_components
from sparecast.llm.storage import stored

SHINGLE = 3
MAX_BITS = 3
SEED = 42
KEYS_PER_TASK = 1_000_000

_HASHES_AT_ONCE = 1 << 16
_COMPARED_DIRECTLY = 16


def fingerprint(text: bytes | None, shingle: int = SHINGLE) -> int:
    """SimHash of a UTF-8 text over the hashes of its word shingles, repeats included."""
    words = text.lower().split() if text else []  # both treat only ASCII letters and spaces
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[at:] for at in range(shingle)))) if len(words) > shingle else [b" ".join(words)]
    digests = map(xxhash.xxh64_digest, shingles, repeat(SEED))
    ones, total = np.zeros(64, np.int64), 0
    while some := b"".join(islice(digests, _HASHES_AT_ONCE)):
        bits = np.unpackbits(np.frombuffer(some, np.uint8)).reshape(-1, 64)
        ones += bits.sum(0, dtype=np.int64)
        total += len(bits)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def with_fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """``id``, ``row`` (a hash of id and text) and ``fingerprint`` (its 64 bits as a long) for each row."""
    rows = docs.select(F.col(doc_id).alias("id"), _row_hash(doc_id, text).alias("row"), F.col(text).cast("string").alias("body"))
    schema = T.StructType([T.StructField("id", rows.schema["id"].dataType), *(T.StructField(c, T.LongType()) for c in ("row", "fingerprint"))])

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(body, shingle) for body in batch.column("body").cast(pa.binary()).to_pylist()]
            signed = pa.array(np.array(prints, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("row"), signed], names=["id", "row", "fingerprint"])

    return rows.mapInArrow(compute, schema)


def _row_hash(doc_id: str, text: str) -> Column:
    return F.xxhash64(F.col(doc_id), F.col(text))


def segment_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of each fingerprint: (row, key) arrays without repeats."""
    rows, keys = [], []
    for block in range(4):
        rest = [b for b in range(4) if b != block]
        exact = prints >> np.uint64(16 * block) & np.uint64(0xFFFF)
        parts = [prints >> np.uint64(16 * b) & np.uint64(0xFFFF) for b in rest]
        joined = parts[0] | parts[1] << np.uint64(16) | parts[2] << np.uint64(32)
        for half in range(2):
            words = joined >> np.uint64(24 * half) & np.uint64((1 << golay.BITS) - 1)
            codes = np.sort(golay.nearby_codewords(words), axis=1)
            fresh = np.concatenate([np.ones((len(codes), 1), bool), codes[:, 1:] != codes[:, :-1]], axis=1)
            row, column = np.nonzero(fresh)
            rows.append(row)
            keys.append(np.uint64(2 * block + half) << np.uint64(28) | exact[row] << np.uint64(12) | codes[row, column].astype(np.uint64))
    return np.concatenate(rows), np.concatenate(keys)


def spanning_links(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join the fingerprints exactly as all pairs within ``max_bits`` would."""
    links, rest = [], prints
    while rest.size:
        front, rest = [rest[0]], rest[1:]
        while front and rest.size:
            one = front.pop()
            near = np.bitwise_count(rest ^ one) <= max_bits
            if near.any():
                links += [(one, other) for other in rest[near]]
                front += list(rest[near])
                rest = rest[~near]
    return links


def _links_by_key(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> np.ndarray:
    """Links between fingerprints with the same key; ``keys`` is sorted."""
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    sizes = np.diff(np.append(starts, len(keys)))
    found = [np.empty((0, 2), np.uint64)]
    few = np.repeat(sizes <= _COMPARED_DIRECTLY, sizes)
    for step in range(1, _COMPARED_DIRECTLY):
        first = np.flatnonzero((keys[step:] == keys[:-step]) & few[step:])
        if not first.size:
            break
        near = first[np.bitwise_count(prints[first] ^ prints[first + step]) <= max_bits]
        found.append(np.stack([prints[near], prints[near + step]], axis=1))
    for start, size in zip(starts[sizes > _COMPARED_DIRECTLY], sizes[sizes > _COMPARED_DIRECTLY]):
        links = spanning_links(prints[start : start + size], max_bits)
        found.append(np.array(links, np.uint64).reshape(-1, 2))
    return np.unique(np.concatenate(found), axis=0)


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS, keys_per_task: int = KEYS_PER_TASK) -> DataFrame:
    """Links (``a``, ``b``) between the distinct values of ``fingerprint``.

    Two fingerprints are connected by the links exactly if a chain of steps of at
    most ``max_bits`` (3 or fewer) bits joins them.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be 0 to {MAX_BITS}")

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column("fingerprint").to_numpy(zero_copy_only=False).view(np.uint64)
            for at in range(0, len(own), _HASHES_AT_ONCE):
                part = own[at : at + _HASHES_AT_ONCE]
                row, key = segment_keys(part)
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(part[row].view(np.int64))], names=["key", "fingerprint"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, own = np.empty((0, 2), np.int64), np.empty(0, np.uint64)
        last = False
        while not last:
            batch = next(batches, None)
            last = batch is None
            if not last:
                new = [batch.column(c).to_numpy(zero_copy_only=False) for c in ("key", "task", "fingerprint")]
                keys, own = np.concatenate([keys, np.stack(new[:2], 1)]), np.concatenate([own, new[2].view(np.uint64)])
            if not len(keys):
                continue
            same = (keys[1:] == keys[:-1]).all(1)
            group = np.concatenate([[0], np.cumsum(~same)])
            done = len(keys) if last else int(np.searchsorted(group, group[-1]))  # the last key may go on
            if done:
                found = _links_by_key(group[:done], own[:done], max_bits).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], names=["a", "b"])
                keys, own = keys[done:], own[done:]

    keyed = prints.select("fingerprint").distinct().mapInArrow(emit, "key long, fingerprint long")
    # At most (all rows / keys_per_task) keys can be this frequent.
    hot = keyed.groupBy("key").count().where(F.col("count") > keys_per_task)
    slices = hot.select("key", F.ceil(F.col("count") / keys_per_task).cast("int").alias("slices"))
    keyed = keyed.join(F.broadcast(slices), "key", "left")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("slices")).cast("int")
    every = F.transform(
        F.sequence(F.lit(0), F.col("slices") - 1), lambda other: F.least(own, other) * F.col("slices") + F.greatest(own, other)
    )
    tasks = F.when(F.col("slices").isNull(), F.array(F.lit(0))).otherwise(every)
    dealt = keyed.select("key", F.explode(tasks).alias("task"), "fingerprint")
    dealt = dealt.repartition("key", "task").sortWithinPartitions("key", "task")
    return dealt.mapInArrow(link, "a long, b long")


def near_duplicate_groups(
    docs: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle: int = SHINGLE,
    max_bits: int = MAX_BITS,
    keys_per_task: int = KEYS_PER_TASK,
) -> DataFrame:
    """``id``, ``row``, ``fingerprint``, ``component`` and ``component_id`` for each row of ``docs``.

    ``component`` (a long) names the group; ``component_id`` is its smallest document
    id, null if no document of the group has one.
    """
    rows = stored(with_fingerprints(docs, doc_id, text, shingle), "simhash")
    component = connected_components(fingerprint_links(rows, max_bits, keys_per_task), "simhash_groups")
    first = rows.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    first = first.join(component.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    first = first.select("fingerprint", F.coalesce("root", "fingerprint").alias("component"), "first_id")
    smallest = first.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return rows.join(first.drop("first_id").join(smallest, "component"), "fingerprint")


def drop_near_duplicates(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id.

    Rows without an id stay only if their whole group has none.  Of several rows
    with the same id in one group, one stays.
    """
    groups = near_duplicate_groups(docs, doc_id=doc_id, text=text, **options)
    stays = groups.where(F.col("id").eqNullSafe(F.col("component_id"))).groupBy("component").agg(F.min("row").alias("row"))
    packed = docs.select(F.struct("*").alias("doc"), _row_hash(doc_id, text).alias("row"))
    return packed.join(stays.select("row"), "row", "left_semi").dropDuplicates(["row"]).select("doc.*")
