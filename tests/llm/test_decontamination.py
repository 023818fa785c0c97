import random

import pytest

from llm.rows import documents, empty
from sparecast.llm import decontamination as dc


def brute_force(words, items, window):
    hit, found = set(), set()
    for item, item_words in items:
        size = min(window, len(item_words))
        windows = {tuple(item_words[i : i + size]) for i in range(len(item_words) - size + 1)} if size else set()
        for at in range(len(words) - size + 1):
            if size and tuple(words[at : at + size]) in windows:
                hit |= set(range(at, at + size))
                found.add(item)
    return hit, found


def test_automaton_equals_brute_force():
    rng = random.Random(5)
    for _ in range(1500):
        letters = [b"a", b"b", b"c", b"d"][: rng.choice([2, 3, 4])]
        window = rng.choice([2, 3, 4])
        items = [(str(n), rng.choices(letters, k=rng.randint(0, 8))) for n in range(rng.randint(1, 4))]
        words = rng.choices(letters, k=rng.randint(0, 25))
        spans, found = dc.ItemAutomaton(items, window).scan(words)
        assert ({w for start, end in spans for w in range(start, end)}, found) == brute_force(words, items, window)


@pytest.mark.parametrize("words_per_pass", [250_000, 12])
def test_matches_do_not_depend_on_the_number_of_passes(spark, words_per_pass):
    long = " ".join(f"w{n}" for n in range(30))
    items = spark.createDataFrame([(1, long), (2, "Just Three words"), (3, None), (None, "no id")], "item_id long, text string")
    docs = documents(spark, [f"x {long} y", "one just, THREE words!", "w1 w2 w3", "", None, "no id", None])
    found = dc.match_items(docs, items, keep=["doc_id"], words_per_pass=words_per_pass).collect()
    assert [(r.n_words, r.n_hit, r.item_ids) for r in found] == [(32, 30, ["1"]), (4, 3, ["2"]), (3, 0, []), (0, 0, []), (0, 0, []), (2, 2, []), (0, 0, [])]


def test_removal_cuts_passages_and_drops_covered_documents(spark):
    items = spark.createDataFrame([(1, "a b c d e f g h i j k")], "item_id long, text string")
    docs = documents(spark, ["é1 é2 é3 é4 é5 é6 é7 é8 é9 é10 é11. A b c-d e f g h i j! ü", "a b c d e f g h i j k", None, "clean"])
    left = dc.remove_benchmark_text(docs, items)
    assert left.columns == docs.columns
    assert [r.text for r in left.collect()] == ["é1 é2 é3 é4 é5 é6 é7 é8 é9 é10 é11. ! ü", None, "clean"]
    assert dc.remove_benchmark_text(empty(spark), items).count() == 0
    assert dc.remove_benchmark_text(docs, items.limit(0)).count() == 4
