import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from llm.rows import documents, empty
from sparecast.llm.ranked_search import best_documents, search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def scores(docs, query):
    """Score of each document by the formula, over all of its terms."""
    counts = [Counter(terms(text)) for text in docs]
    n_docs, n_terms = sum(map(bool, counts)), sum(sum(c.values()) for c in counts)
    out = []
    for found in counts:
        score = 0
        for term in set(terms(query)) & set(found):
            weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(term in c for c in counts) + 1)))
            norm = 10 + (90 * sum(found.values()) * n_docs) // n_terms
            score += weight * ((1000000000 * found[term]) // (1000 * found[term] + 8 * norm))
        out.append(score)
    return out


@pytest.mark.parametrize("block_terms, shard_postings", [(200_000, 2_000_000), (1, 20)])
def test_best_documents_are_those_of_all_scores(spark, block_terms, shard_postings):
    rng = random.Random(5)
    words = [f"w{n}" for n in range(30)] + ["É", "é", "ß1", "A", "a"]
    texts = [rng.choice([" ", "\n", "-", "_"]).join(rng.choices(words, range(35, 0, -1), k=rng.randint(0, 30))) for _ in range(150)]
    texts += [*texts[:30], "rare " * 50_000, "W1 w2 w3", "", None, "...", "w1 end"]
    items = [" ".join(rng.choices(words, k=rng.randint(1, 12))) for _ in range(12)] + ["rare", "unknown", "", None, "a A é É"]
    queries = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs = documents(spark, texts).repartition(5)
    rows = search(docs, queries, most=7, block_terms=block_terms, shard_postings=shard_postings).collect()
    got = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r.rank)):
        got.setdefault(r.query_id, []).append((r.rank, r.doc_id, r.score))
    ids = [*range(len(texts) - 1), None]
    for n, item in enumerate(items):
        found = [(-s, i is not None, i or 0, i) for s, i in zip(scores(texts, item), ids) if s]
        assert got.get(n, []) == [(rank, i, -s) for rank, (s, _, _, i) in enumerate(sorted(found)[:7], 1)]


def test_repeated_ids_and_empty_tables(spark):
    queries = spark.createDataFrame([("q", "one"), ("q", "two"), (None, "two"), ("p", "none")], "item_id string, text string")
    rows = search(documents(spark, ["one", "two", "three", "end"]), queries).collect()
    assert sorted((r.query_id or "", r.rank, r.doc_id) for r in rows) == [("", 1, 1), ("q", 1, 0), ("q", 2, 1)]
    assert search(empty(spark), queries).count() == 0
    assert search(documents(spark, ["one"]), queries.where("false")).count() == 0


def test_reading_stops_when_the_best_are_known():
    """The documents at the end of the second list do not exist, so reading them would fail."""
    high = (np.arange(10), np.arange(1000, 990, -1))
    low = (np.array([*range(20), *range(1000, 2000)]), np.array([7] * 20 + [1] * 1000))
    best, found = best_documents([high, low], 30, 3)
    assert best.tolist() == [0, 1, 2] and found.tolist() == [1007, 1006, 1005]
    # A tie with the last place is read to the end, and the lower number wins it.
    even = (np.array([5, 3, 4]), np.array([9, 5, 5])), (np.array([4, 3, 2]), np.array([4, 4, 3]))
    assert best_documents(even, 6, 2)[0].tolist() == [3, 4]
