"""Token ids and token counts of whole texts, from public tokenizer files.

Both tokenizers here split a text into words before they look for tokens, so the
tokens of a text are those of its words.  Words repeat, so each Python worker
remembers them and runs the tokenizer on new ones only.  Texts for which that
would not hold are given to the tokenizer whole.
"""

from __future__ import annotations

import os
import re
import unicodedata
from collections.abc import Collection, Iterator, Sequence
from functools import lru_cache
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

#: Words whose tokens, or only their number, a worker remembers; beyond that it starts afresh.
MOST_WORDS = 1_500_000
MOST_COUNTS = 1_000_000
_TEXTS_AT_ONCE = 250
#: Two signs in a row may be one word; single ones never are part of another.
_SIGNS_IN_A_ROW = r"[^\pL\pN\n ][^\pL\pN\n ]"
#: Characters of texts that are split into words together.
_CHARACTERS_AT_ONCE = 10_000_000
#: Byte-level models write bytes that are no visible Latin-1 sign as those from U+0100 on; a line end parts words here.
_UNSEEN = [*range(33), *range(127, 161), 173]
_BYTE_SIGNS = np.arange(256, dtype="<u2")
_BYTE_SIGNS[_UNSEEN] = np.arange(len(_UNSEEN)) + 256
_BYTE_SIGNS[ord("\n")] = ord("\n")


class WordTokenizer:
    """Ids of a ``tokenizers`` file whose model marks word ends with ``</w>``.

    Lower-casing and splitting into words are done here for scripts where both are
    plain (Latin, Cyrillic, common punctuation).  A text with other characters, or
    with the string of a special token, goes to the tokenizer as it is.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.dtype = np.dtype("<u2" if max(vocabulary.values()) < 1 << 16 else "<u4")
        self.words = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.not_plain = "|".join([r"[^\x00-\x{24f}\x{400}-\x{52f}\x{2010}-\x{2027}\x{2030}-\x{205e}\x{20ac}]", *special])
        self.model = self.tokenizer.model
        self.known: dict[str, bytes] = {"": b""}

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype)

    def _split(self, texts: Sequence[str]) -> pa.ListArray:
        """Lower-cased pieces of plain texts, most of which are words, and the others some words in a row."""
        lowered = pa.array([unicodedata.normalize("NFC", text).lower() for text in texts], pa.large_string())
        apart = pc.replace_substring(pc.replace_substring(lowered, ",", " , "), ".", " . ")
        spaced = pc.if_else(pc.match_substring_regex(lowered, _SIGNS_IN_A_ROW), lowered, apart)
        return pc.split_pattern(pc.replace_substring(spaced, "\n", " "), " ")

    def _learn(self, pieces: Collection[str]) -> None:
        """Remember the ids of ``pieces``, which hold no space, and of the words in them."""
        words = {piece for piece in pieces if piece.isalpha()}
        others = [piece for piece in pieces if piece not in words]
        split = [self.words.findall(piece) for piece in others]
        words = list(words.union(*split).difference(self.known))
        if words:
            # Words that are already lower-cased and split need only the model, which has a sign for each byte.
            of_bytes = _BYTE_SIGNS[np.frombuffer("\n".join(words).encode(), np.uint8)].tobytes().decode("utf-16-le").split("\n")
            found = [[token.id for token in tokens] for tokens in map(self.model.tokenize, of_bytes)]
            ids = np.fromiter(chain.from_iterable(found), self.dtype).tobytes()
            ends = list(accumulate(len(tokens) * self.dtype.itemsize for tokens in found))
            self.known.update(zip(words, map(ids.__getitem__, map(slice, [0, *ends], ends))))
        get = self.known.__getitem__
        self.known.update([(piece, b"".join(map(get, words))) for piece, words in zip(others, split)])

    def _plain_ids(self, texts: Sequence[str]) -> Iterator[np.ndarray]:
        """Ids of plain texts, which are those of their pieces; each different piece is looked up once."""
        split = self._split(texts)
        pieces = split.values.dictionary_encode()
        different = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._learn(set(different).difference(self.known))
        found = pa.array(map(self.known.__getitem__, different), pa.large_binary()).take(pieces.indices)
        _, starts, ids = found.buffers()
        ends = np.frombuffer(starts, np.int64)[split.offsets.to_numpy()] // self.dtype.itemsize
        return map(np.frombuffer(ids or b"", self.dtype, ends[-1]).__getitem__, map(slice, ends[:-1], ends[1:]))

    def encode(self, texts: Sequence[str | None]) -> Iterator[np.ndarray]:
        """Ids of each text, without special tokens; none for a null text."""
        some: list[str] = []
        size = 0
        for text in texts:
            some.append(text or "")
            size += len(some[-1])
            if size >= _CHARACTERS_AT_ONCE:
                yield from self._encode(some)
                some, size = [], 0
        yield from self._encode(some)

    def _encode(self, texts: Sequence[str]) -> Iterator[np.ndarray]:
        if len(self.known) > MOST_WORDS:
            self.known = {"": b""}
        whole = pc.match_substring_regex(pa.array(texts, pa.large_string()), self.not_plain).to_pylist()
        ids = self._plain_ids([text for text, is_whole in zip(texts, whole) if not is_whole])
        for text, is_whole in zip(texts, whole):
            yield self._ids(text) if is_whole else next(ids)


class PieceCounter:
    """Token counts of a ``sentencepiece`` file."""

    def __init__(self, path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.known: dict[str, int] = {}
        tokens = (self.model.id_to_piece(i) for i in range(self.model.get_piece_size()))
        #: No token goes on after a word with the mark of a space.
        self.splits_at_spaces = not any("▁" in token.lstrip("▁") for token in tokens)

    def _is_plain(self, text: str) -> bool:
        return self.splits_at_spaces and "  " not in text and "▁" not in text and text[:1] != " " and text[-1:] != " "

    def count(self, texts: Sequence[str | None]) -> Iterator[int]:
        """Tokens of each text, without begin and end; none for a null text."""
        for at in range(0, len(texts), _TEXTS_AT_ONCE):
            if len(self.known) > MOST_COUNTS:
                self.known = {}
            some = [text or "" for text in texts[at : at + _TEXTS_AT_ONCE]]
            split = [text.split(" ") if text and self._is_plain(text) else None for text in some]
            new = list(set().union(*(words for words in split if words)).difference(self.known))
            self.known.update(zip(new, map(len, self.model.encode(new, num_threads=1))))
            get = self.known.__getitem__
            for text, words in zip(some, split):
                yield len(self.model.encode(text, num_threads=1)) if words is None else sum(map(get, words))


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; ``folder`` defaults to the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=4)
def word_tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


@lru_cache(maxsize=4)
def piece_counter(path: str) -> PieceCounter:
    return PieceCounter(path)
