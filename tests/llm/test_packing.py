import numpy as np

from llm.rows import documents, empty
from sparecast.llm.packing import Bm25Index, TermWeights, count_terms, pack_documents
from sparecast.llm.tokens import tokenizer_path, word_tokenizer

PATH = "word_bpe_49k.json"


def test_every_id_has_one_place(spark):
    texts = [" ".join(f"w{n * k % 97}" for k in range(n * 7)) for n in range(60)] + ["", None, "x"]
    docs = documents(spark, texts).coalesce(2)
    for shard_tokens in (10_000_000, 500):
        rows = pack_documents(docs, tokenizer_path(PATH), sequence=256, shard_tokens=shard_tokens).collect()
        got = {}
        for row in sorted(rows, key=lambda r: r.start):
            assert len(got.setdefault(row.doc_id, [])) == row.start
            got[row.doc_id] += np.frombuffer(row.ids, "<u4").tolist()
        encode = word_tokenizer(tokenizer_path(PATH)).tokenizer.encode
        want = [encode(t or "", add_special_tokens=False).ids + [2] for t in texts]
        assert got == {n if n < len(texts) - 1 else None: ids for n, ids in enumerate(want)}
        sequences = {}
        for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
            assert sequences.get(row.sequence_id, 0) == row.offset
            sequences[row.sequence_id] = row.offset + row.length
        assert all(size <= 256 and size & (size - 1) == 0 for size in sequences.values())
    assert pack_documents(empty(spark), tokenizer_path(PATH)).count() == 0


def test_neighbours_share_rare_terms():
    docs = [np.array(ids, np.uint16) for ids in ([1, 1, 5, 6], [1, 2, 3], [1, 5, 6, 7], [1, 1, 1, 5], [9])]
    index = Bm25Index(docs)
    index.unused[0] = False
    assert index.neighbours(0)[:2] == [2, 3]
    index.unused[2] = False
    assert 2 not in index.neighbours(0) and 4 not in index.neighbours(0)


def test_neighbours_are_scored_by_every_term():
    """Thirty terms that occur once count for more than the heaviest twenty-four."""
    seed = np.concatenate([np.repeat(np.arange(24), 9), np.arange(24, 60)])
    docs = [seed, np.arange(24, 60), np.array([0, 1, 2]), *(np.array([100 + n]) for n in range(20))]
    index = Bm25Index(docs)
    index.unused[0] = False
    assert index.neighbours(0)[0] == 1


def test_related_documents_meet_from_all_partitions(spark):
    """Each topic has one document in each of eight partitions, and a shard holds a small part of all."""
    topics = [f"{a}{b}" for a in ("music", "river", "engine", "doctor") for b in (" piano", " water", " train", " school")]
    texts = [f"{topic} " * 20 + f"and then there were {n} of them" for n in range(8) for topic in topics]
    docs = documents(spark, [*texts, "end"]).where("doc_id is not null").repartitionByRange(8, "doc_id")
    rows = pack_documents(docs, tokenizer_path(PATH), sequence=256, shard_tokens=1000).collect()
    together = {}
    for row in rows:
        together.setdefault(row.sequence_id, set()).add(row.doc_id % len(topics))
    assert sum(map(len, together.values())) / len(together) < 2.5


def test_terms_are_counted_and_places_chosen_like_one_document_at_a_time():
    random = np.random.default_rng(5)
    docs = [random.zipf(1.5, size).clip(max=200).astype(np.uint16) for size in random.integers(0, 60, 300)]
    for wide in (0, 70_000):  # ids that need more than 16 bits
        some = [ids.astype(np.uint32) + wide for ids in docs]
        owners, terms, counts = count_terms(some)
        want = [(n, term, ids.tolist().count(term)) for n, ids in enumerate(some) for term in sorted(set(ids.tolist()))]
        assert list(zip(owners.tolist(), terms.tolist(), counts.tolist())) == want
        weights = TermWeights.of(some)
        for ids, place in zip(some, weights.places(some)):
            terms, counts = np.unique(ids, return_counts=True)
            heavy = weights.weigh(terms, counts, len(ids)) * weights.shared[terms]
            assert place == [term for weight, term in sorted(zip((-heavy).tolist(), terms.tolist())) if weight < 0][:3]
