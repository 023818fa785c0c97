"""The jobs over a folder of tables, with every digest column worked out in plain Python."""

import hashlib
import re
import struct
import zlib

import pytest

from llm.rows import documents
from sparecast.llm import queries
from sparecast.llm.tokens import piece_counter, tokenizer_path, word_tokenizer

ITEM = "the quick brown fox jumps over the lazy dog and runs away"
#: Made-up documents with a made-up password and key, a benchmark passage, copies and odd rows.
TEXTS = [
    f"Before it. {ITEM.upper()} today",
    f"{ITEM} again, {ITEM}",
    "password: hunter2hunter2 and 0123456789abcdef0123456789abcdef",
    "password: hunter2hunter2 and 0123456789abcdef0123456789abcdef",
    "plain words only, nothing else in this one",
    "",
    None,
    "one more",
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("tables"))
    documents(spark, [*TEXTS, "end"]).where("doc_id is not null").write.parquet(f"{base}/documents.parquet")
    items = [(7, ITEM), (12, "one more"), (3, "never seen in any of them at all")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{base}/benchmark.parquet")
    return base


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_contaminated_documents(spark, folder):
    rows = {r.doc_id: r for r in queries.contaminated_documents(spark, folder).collect()}
    assert {n: (r.n_words, r.n_hit, r.n_items, r.contaminated) for n, r in rows.items()} == {
        0: (15, 12, 1, True), 1: (25, 24, 1, True), 2: (4, 0, 0, False), 3: (4, 0, 0, False), 4: (8, 0, 0, False), 5: (0, 0, 0, False), 6: (0, 0, 0, False), 7: (2, 2, 1, True)
    }
    assert [rows[n].items_sha256 for n in (0, 4, 7)] == [sha("7"), sha(""), sha("12")]


def test_fingerprints(spark, folder):
    import xxhash

    def fingerprint(text):
        words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[n : n + 3]) for n in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return f"{sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)):016x}"

    rows = {r.doc_id: r for r in queries.near_duplicate_documents(spark, folder).collect()}
    assert {n: r.fingerprint for n, r in rows.items()} == {n: fingerprint(text) for n, text in enumerate(TEXTS)}
    assert [rows[n].component_id for n in (2, 3, 5, 6)] == [2, 2, 5, 5]


def test_packed_ids(spark, folder):
    encode = word_tokenizer(tokenizer_path(queries.WORD_TOKENIZER)).tokenizer.encode
    for r in queries.packed_documents(spark, folder).collect():
        ids = [*encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids, 2]
        part = ids[r.start : r.start + r.length]
        assert r.doc_tokens == len(ids) and r.ids_crc32 == zlib.crc32(struct.pack(f"<{len(part)}I", *part))


def test_secrets_are_scanned_once(spark, folder, scratch):
    def run():
        return {r.doc_id: tuple(r)[1:] for r in queries.secrets_in_documents(spark, folder, f"{scratch}/ledger").collect()}

    first = run()
    scanned = spark.read.parquet(f"{scratch}/ledger").count()
    assert first[2] == first[3] == (1, 0, 1, sha("assign:0:24,hex:29:61"), first[2][4]) and "assign:0:24" in first[2][4]
    assert first[4] == first[6] == (0, 0, 0, sha(""), "")
    assert run() == first
    assert spark.read.parquet(f"{scratch}/ledger").count() == scanned


def test_tokens_are_counted_once(spark, folder, scratch):
    def run():
        return {r.doc_id: tuple(r)[1:] for r in queries.document_tokens(spark, folder, f"{scratch}/counts").collect()}

    first = run()
    counted = spark.read.parquet(f"{scratch}/counts").count()
    encode = piece_counter(tokenizer_path(queries.PIECE_TOKENIZER)).model.encode
    assert first == {n: (len((t or "").encode()), len(encode(t or "")), False) for n, t in enumerate(TEXTS)}
    assert run() == first
    assert spark.read.parquet(f"{scratch}/counts").count() == counted
