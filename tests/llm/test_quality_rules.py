import re
from collections import Counter

from llm.rows import documents, empty
from sparecast.llm import quality_rules as qr


def counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    repeated = {w for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for w in range(i, i + 8)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


def test_counts_equal_brute_force(spark):
    eight = "a b c d e f g h"
    texts = [f"{eight} {eight}", f"x {eight}\n{eight}\n\n{eight} z", "é# * b\x1c", "", None, "a " * 50, f"{eight} i", eight, " \n \n", "z"]
    rows = qr.judge_quality(documents(spark, texts), keep=["text"]).collect()
    assert {r.doc.text: tuple(r[c] for c in qr.COUNTS) for r in rows} == {t: counts(t) for t in texts}
    assert qr.judge_quality(empty(spark)).count() == 0


def test_limits_follow_the_group(spark):
    """Symbols are usual in one language's texts and rare in the other's."""
    plain = [" ".join(f"w{n}x{k}" for k in range(40)) for n in range(60)]
    marked = [" ".join(f"v{n}x{k}#" if k % 2 else f"v{n}x{k}" for k in range(40)) for n in range(60)]
    docs = documents(spark, [*plain, *marked, marked[0] + " end", "short"], ["en"] * 60 + ["de"] * 60 + ["en", None])
    rows = {r.doc.doc_id: r for r in qr.judge_quality(docs, keep=["doc_id"]).collect()}
    assert all(rows[n].kept for n in range(120))
    assert rows[120].failed == ["symbols"] and not rows[120].kept and not rows[120].base_failed
    assert rows[None].base_failed and not rows[None].kept


def test_each_rate_rejects_by_itself(spark):
    """Documents that pass the base rules and are unusual in one rate only."""

    def lines(words, order=range(10)):
        return "\n".join(" ".join(words[4 * n : 4 * n + 4]) for n in order)

    plain = [lines([f"{n:02}x{k:02}" for k in range(40)]) for n in range(60)]
    words = [f"aax{k:02}" for k in range(80)]
    bad = {
        "symbols": lines([w.replace("x", "#") if k < 6 else w for k, w in enumerate(words)]),
        "duplicate_lines": lines(words, (0, 1, 2, 3, 0, 4, 1, 5, 2, 6)),
        "repeated_words": " ".join(words[:72] + words[:8]),
        "word_length": lines([f"{w}yyy" for w in words]),
        "short_words": lines([w[2:] for w in words]),
    }
    rows = qr.judge_quality(documents(spark, [*plain, *bad.values(), "short"]), keep=["doc_id"]).collect()
    found = {r.doc.doc_id: r.failed for r in rows if r.doc.doc_id is not None and not r.base_failed}
    assert found == {n: [] for n in range(60)} | {60 + n: [rate] for n, rate in enumerate(bad)}
