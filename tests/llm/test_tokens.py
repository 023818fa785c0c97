import random

from sparecast.llm import tokens
from sparecast.llm.tokens import WordTokenizer, tokenizer_path, word_tokenizer


def test_ids_equal_those_of_the_tokenizer():
    """Random texts with signs side by side, contractions, odd spaces, marks and special strings."""
    parts = [*"aabcdestmrlDSTLIİß ,.  \n\t'\"-_!?12½²\x1c\x85\xa0é€’Ж中ſ", "é", "'s", "don't", " .", ", ", ".,", "<|endoftext|>", "</w>"]
    pick = random.Random(3)
    texts = ["".join(pick.choices(parts if n % 2 else parts[:40], k=pick.randrange(40))) for n in range(5000)]
    encoder = word_tokenizer(tokenizer_path("word_bpe_49k.json"))
    for text, ids in zip(texts, encoder.encode(texts)):
        assert ids.tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids, text


class CountingDict(dict):
    lookups = 0

    def __getitem__(self, key):
        self.lookups += 1
        return super().__getitem__(key)


def test_repeated_words_are_looked_up_once():
    encoder = WordTokenizer(tokenizer_path("word_bpe_49k.json"))
    encoder.known = CountingDict(encoder.known)
    (ids,) = encoder.encode(["the part, " * 1000])
    assert len(ids) >= 3000 and encoder.known.lookups < 20


def test_groups_of_texts_do_not_change_ids(monkeypatch):
    monkeypatch.setattr(tokens, "_CHARACTERS_AT_ONCE", 12)
    encoder = word_tokenizer(tokenizer_path("word_bpe_49k.json"))
    assert list(encoder.encode([])) == []
    for texts in (["中文"], [None], ["", "one part, moved twice", "中文", "a", None, "Übrig <|endoftext|>", "two\nparts"]):
        expected = [encoder.tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts]
        assert [ids.tolist() for ids in encoder.encode(texts)] == expected
