import numpy as np
import xxhash

from llm.rows import documents, empty
from sparecast.llm import golay, simhash


def components(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def near_pairs(prints, bits=3):
    return [(a, b) for i, a in enumerate(prints) for b in prints[i + 1 :] if (a ^ b).bit_count() <= bits]


def test_every_word_is_near_one_codeword():
    words = np.random.default_rng(0).integers(0, 1 << 23, 5000).astype(np.uint32)
    near = golay.nearby_codewords(words)
    flipped = golay.nearby_codewords(words ^ np.uint32(0b101))
    assert max(len(set(row)) for row in near) == 6
    assert all(set(a) & set(b) for a, b in zip(near, flipped))


def test_fingerprint_follows_its_definition():
    text = "The  Cat\tsat on the mat the cat sat on É"
    words = "the cat sat on the mat the cat sat on É".split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in range(len(words) - 2)]
    want = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text.encode()) == want
    assert simhash.fingerprint(b"One two") == xxhash.xxh64_intdigest(b"one two", 42)
    assert simhash.fingerprint(None) == simhash.fingerprint(b" \n") == 0


def test_links_join_what_all_pairs_join(spark):
    """Groups around common centres, with a limit so low that frequent keys are split."""
    rng = np.random.default_rng(3)
    prints = []
    for centre in rng.integers(0, 1 << 63, 12).tolist():
        prints += [centre ^ int(sum(1 << int(b) for b in rng.integers(0, 64, rng.integers(0, 5)))) for _ in range(40)]
    prints = sorted(set(prints))
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in prints]
    table = spark.createDataFrame(signed, "fingerprint long")
    for keys_per_task in (1_000_000, 5):
        links = [(a % (1 << 64), b % (1 << 64)) for a, b in simhash.fingerprint_links(table, keys_per_task=keys_per_task).collect()]
        assert all((a ^ b).bit_count() <= 3 for a, b in links)
        assert components(prints, links) == components(prints, near_pairs(prints))


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"word{n}" for n in range(200))
    docs = documents(spark, [text, "other text here now", text, None, "", text + " ", text])
    docs = docs.unionByName(docs.where("doc_id = 0"))
    left = simhash.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [0, 1, 3]
    assert simhash.drop_near_duplicates(empty(spark)).count() == 0
