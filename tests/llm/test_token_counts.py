import random

from llm.rows import documents, empty
from sparecast.llm import token_counts
from sparecast.llm.tokens import piece_counter, tokenizer_path, word_tokenizer

PIECES, WORDS = "piece_bpe_32k.model", "word_bpe_49k.json"


def test_remembered_words_give_the_tokens_of_whole_texts():
    rng = random.Random(1)
    parts = [*"ab'sStTré Iİı  \n\t.,!12３Дж’“\x00\x1c\x85\xa0…", "<|endoftext|>", "'ll", "  ", "́", "<s>", "Σσς", "▁", "漢字🙂"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(5000)] + [None, ""]
    words, pieces = word_tokenizer(tokenizer_path(WORDS)), piece_counter(tokenizer_path(PIECES))
    for text, ids, count in zip(texts, words.encode(texts), pieces.count(texts)):
        assert ids.tolist() == words.tokenizer.encode(text or "", add_special_tokens=False).ids
        assert count == len(pieces.model.encode(text or ""))


def test_cache_grows_by_new_texts_only(spark, scratch):
    cache, tokenizer = f"{scratch}/counts", tokenizer_path(PIECES)
    docs = documents(spark, ["one two", "one two", "", None, "x " * 50_000, "é"])
    rows = token_counts.count_tokens(docs, cache, tokenizer, keep=["text"]).collect()
    encode = piece_counter(tokenizer).model.encode
    assert len(rows) == 6 and all(r.n_tokens == len(encode(r.doc.text or "")) and r.n_bytes == len((r.doc.text or "").encode()) for r in rows)
    assert spark.read.parquet(cache).count() == 4
    token_counts.count_tokens(docs.unionByName(documents(spark, ["new", "one two"])), cache, tokenizer)
    assert spark.read.parquet(cache).count() == 5
    assert token_counts.count_tokens(empty(spark), cache, tokenizer).count() == 0
