import hashlib
import re

import pytest
from pyspark.sql import functions as F

from llm.rows import documents, empty
from sparecast.llm import queries
from sparecast.llm.exact_dedup import content_hash, drop_exact_duplicates, exact_duplicate_groups

TEXTS = ["a b", "ab", " a\tb\n", "abc", "ba", "", None, " \r\n", "a\xa0b", "x" * 300_000, "x " * 300_000, "é", " ", "AB", "a b", "end"]


def expected(rows, longest):
    """``rows`` are (id, text); gives {row number: (keep_id, size, kept)} by comparing all texts."""
    bare = [re.sub("[\x20\x09-\x0d]", "", text or "") for _, text in rows]
    out = {}
    for n, content in enumerate(bare):
        same = [m for m, other in enumerate(bare) if other == content]
        best = min(same, key=lambda m: (-len(rows[m][1] or "") if longest else 0, rows[m][0] is None, rows[m][0] or 0))
        out[n] = (rows[best][0], len(same), n == best)
    return out


@pytest.mark.parametrize("longest", [False, True])
@pytest.mark.parametrize("hashed", [content_hash, lambda text: F.length(text) % 3])
def test_groups_are_those_of_equal_texts(spark, longest, hashed):
    """The second hash gives most texts the same value, so that their bytes decide."""
    docs = documents(spark, TEXTS).withColumn("n", F.coalesce("doc_id", F.lit(len(TEXTS) - 1)))
    rows = exact_duplicate_groups(docs, longest=longest, hashed=hashed).collect()
    got = {r.doc.n: (r.keep_id, r.group_size, r.kept) for r in rows}
    assert len(rows) == len(TEXTS)
    assert got == expected([(r.doc.doc_id, r.doc.text) for r in sorted(rows, key=lambda r: r.doc.n)], longest)
    for r in rows:
        assert r.sha256 == hashlib.sha256(re.sub("[\x20\x09-\x0d]", "", r.doc.text or "").encode()).hexdigest()


def test_one_row_of_each_text_stays(spark):
    docs = documents(spark, ["a", "a", "b", None])
    again = drop_exact_duplicates(docs.unionByName(docs))
    assert again.columns == docs.columns
    assert sorted((r.doc_id is None, r.doc_id) for r in again.select("doc_id").collect()) == [(False, 0), (False, 2), (True, None)]
    assert drop_exact_duplicates(empty(spark)).count() == 0


def test_job_keeps_the_longest_original(spark, scratch):
    docs = documents(spark, ["a b", "a  b", "ab", "a\t b", None, "end"]).where("doc_id is not null")
    docs.write.parquet(f"{scratch}/documents.parquet")
    rows = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in queries.equal_documents(spark, scratch).collect()}
    assert rows == {0: (1, 4, False), 1: (1, 4, True), 2: (1, 4, False), 3: (1, 4, False), 4: (4, 1, True)}
