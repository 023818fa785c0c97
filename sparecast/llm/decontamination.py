"""Find and remove benchmark passages in training documents.

The benchmark items are normalised to words and put into a generalised suffix
automaton.  Each document streams through it once: after every word the
automaton knows the longest run of words, ending there, that occurs in some
item.  A run of ``window`` words or more (or a whole item, if the item is
shorter) is a hit.

The automaton is broadcast.  Its size is bounded by ``words_per_pass``: a larger
benchmark is split over several automata and the documents pass through each in
turn, so no item is left out.

Words are runs of ASCII letters and digits (lower-cased) and non-ASCII
characters.  A null or empty text has no words; a null or empty item matches
nothing; repeated rows are treated one by one.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

WINDOW = 10
WORDS_PER_PASS = 250_000
MAX_COVERAGE = 0.5

_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")


def words_of(text: bytes | None) -> list[bytes]:
    """Normalised words of a UTF-8 text."""
    return text.translate(_WORD_BYTES).split() if text else []


class ItemAutomaton:
    """Suffix automaton over the words of many items.

    State ``v`` stands for the runs of ``length[link[v]] + 1`` to ``length[v]``
    words that end at the same places of the items; 0 is the empty run.
    """

    def __init__(self, items: Iterable[tuple[str | None, Sequence[bytes]]], window: int = WINDOW):
        self.window = window
        self.edges: list[dict[bytes, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        #: Item ids by the state of a window, and (length, item id) of items shorter than a window.
        self.items_at: dict[int, set[str | None]] = {}
        self.short_at: dict[int, set[tuple[int, str | None]]] = {}
        items = [(item, words) for item, words in items if words]
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        for item, words in items:
            self._label(item, words)
        self._set_triggers()

    def _add(self, length: int, link: int, edges: dict[bytes, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.edges.append(edges)
        return len(self.length) - 1

    def _split(self, state: int, word: bytes, target: int) -> int:
        """Give the run ``state`` + ``word`` a state of its own, taken out of ``target``."""
        copy = self._add(self.length[state] + 1, self.link[target], dict(self.edges[target]))
        self.link[target] = copy
        while state >= 0 and self.edges[state].get(word) == target:
            self.edges[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: bytes) -> int:
        target = self.edges[last].get(word)
        if target is not None:  # an earlier item has this run
            return target if self.length[target] == self.length[last] + 1 else self._split(last, word, target)
        new = self._add(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.edges[last]:
            self.edges[last][word] = new
            last = self.link[last]
        if last >= 0:
            target = self.edges[last][word]
            self.link[new] = target if self.length[target] == self.length[last] + 1 else self._split(last, word, target)
        return new

    def _window_state(self, state: int) -> int:
        while self.length[self.link[state]] >= self.window:
            state = self.link[state]
        return state

    def _label(self, item: str | None, words: Sequence[bytes]) -> None:
        state = 0
        for at, word in enumerate(words, 1):
            state = self.edges[state][word]
            if at >= self.window:
                state = self._window_state(state)
                self.items_at.setdefault(state, set()).add(item)
        if len(words) < self.window:
            self.short_at.setdefault(state, set()).add((len(words), item))

    def _set_triggers(self) -> None:
        """``trigger[v]``: the matched length from which a window or short item ends at ``v``."""
        never = 1 << 60
        self.trigger = [never] * len(self.length)
        for state in sorted(range(1, len(self.length)), key=self.length.__getitem__):
            above = self.link[state]
            if self.trigger[above] == 0 or above in self.short_at:
                self.trigger[state] = 0
                continue
            own = min((n for n, _ in self.short_at.get(state, ())), default=never)
            self.trigger[state] = min(own, self.window if self.length[state] >= self.window else never)

    def scan(self, words: Sequence[bytes]) -> tuple[list[list[int]], set[str | None]]:
        """Hit spans ``[start, end)`` in words, merged and in order, and the ids of the items found."""
        edges, link, length, trigger = self.edges, self.link, self.length, self.trigger
        state = matched = 0
        spans: list[list[int]] = []
        windows: set[int] = set()
        found: set[str | None] = set()
        for at, word in enumerate(words):
            target = edges[state].get(word)
            if target is None:
                while target is None and state:
                    state = link[state]
                    target = edges[state].get(word)
                if target is None:
                    matched = 0
                    continue
                matched = length[state]
            state = target
            matched += 1
            if matched >= trigger[state]:
                covered = 0
                if matched >= self.window:
                    windows.add(self._window_state(state))
                    covered = matched
                if self.short_at:
                    covered = max(covered, self._short_items(state, matched, found))
                start = at + 1 - covered
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append([start, at + 1])
        for window in windows:
            found |= self.items_at[window]
        return spans, found

    def _short_items(self, state: int, matched: int, found: set[str | None]) -> int:
        """Add the short items that end here to ``found``; the length of the longest."""
        longest = 0
        while state > 0:
            for n, item in self.short_at.get(state, ()):
                if n <= matched:
                    found.add(item)
                    longest = max(longest, n)
            state = self.link[state]
        return longest


def without_spans(text: bytes, spans: Sequence[Sequence[int]]) -> bytes:
    """``text`` without the words in ``spans`` and what stands between them."""
    bounds = [m.span() for m in _WORD.finditer(text)]
    kept, at = [], 0
    for start, end in spans:
        kept.append(text[at : bounds[start][0]])
        at = bounds[end - 1][1]
    return b"".join([*kept, text[at:]])


def item_batches(
    items: DataFrame, item_id: str, text: str, window: int, words_per_pass: int
) -> Iterator[list[tuple[str | None, list[bytes]]]]:
    """Items in batches of at most ``words_per_pass`` words; longer items are cut with overlap.

    Rows arrive one partition at a time, so the driver holds a batch and a partition of items.
    """
    batch, size = [], 0
    step = max(words_per_pass - window + 1, 1)
    rows = items.select(F.col(item_id).cast("string"), F.col(text).cast("binary"))
    for item, body in rows.toLocalIterator():
        words = words_of(bytes(body)) if body is not None else []
        for at in range(0, max(len(words) - window + 1, 1), step):
            part = words[at : at + step + window - 1]
            if batch and size + len(part) > words_per_pass:
                yield batch
                batch, size = [], 0
            batch.append((item, part))
            size += len(part)
    yield batch


def match_items(
    docs: DataFrame,
    items: DataFrame,
    *,
    keep: Sequence[str] | None = None,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
    words_per_pass: int = WORDS_PER_PASS,
    cut: bool = False,
) -> DataFrame:
    """Benchmark matches of every row of ``docs``.

    Returns ``doc`` (a struct of the columns ``keep``, by default all), ``n_words``,
    ``n_hit``, ``spans`` (word positions of the hits, end exclusive), ``item_ids``
    (strings; items without an id count as hits but are not listed) and ``body``:
    with ``cut`` the text without its hits, else null.
    """
    out = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in (docs.columns if keep is None else keep))).alias("doc"),
        F.col(text).cast("string").alias("body"),
        F.lit(None).cast("long").alias("n_words"),
        F.lit(None).cast("long").alias("n_hit"),
        F.array().cast("array<array<int>>").alias("spans"),
        F.array().cast("array<string>").alias("item_ids"),
    )
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in out.schema])
    sc = docs.sparkSession.sparkContext
    automata = [sc.broadcast(ItemAutomaton(b, window)) for b in item_batches(items, item_id, item_text, window, words_per_pass)]
    for n, automaton in enumerate(automata, 1):
        last = n == len(automata)
        out = out.mapInArrow(_matcher(automaton, "cut" if cut and last else "drop" if last else "keep"), schema)
    return out


def _matcher(automaton, body_is: str):
    """A pass over the documents; ``body_is``: keep, cut or drop the text."""

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bodies = batch.column("body").cast(pa.binary()).to_pylist()
            n_words, n_hit = [], []
            spans, ids = batch.column("spans").to_pylist(), batch.column("item_ids").to_pylist()
            for row, body in enumerate(bodies):
                words = words_of(body)
                hits, found = automaton.value.scan(words)
                if hits:
                    spans[row] = merged([*spans[row], *hits])
                    ids[row] = sorted({*ids[row], *(i for i in found if i is not None)})
                n_words.append(len(words))
                n_hit.append(sum(end - start for start, end in spans[row]))
                if body_is == "cut" and spans[row]:
                    bodies[row] = without_spans(body, spans[row])
            text = {
                "keep": lambda: batch.column("body"),
                "cut": lambda: pa.array(bodies, pa.binary()).cast(batch.column("body").type),
                "drop": lambda: pa.nulls(len(bodies), batch.column("body").type),
            }[body_is]()
            columns = [
                batch.column("doc"),
                text,
                pa.array(n_words, pa.int64()),
                pa.array(n_hit, pa.int64()),
                pa.array(spans, pa.list_(pa.list_(pa.int32()))),
                pa.array(ids, pa.list_(pa.string())),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)

    return match


def merged(spans: Sequence[Sequence[int]]) -> list[list[int]]:
    out: list[list[int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return out


def remove_benchmark_text(
    docs: DataFrame, items: DataFrame, *, text: str = "text", max_coverage: float = MAX_COVERAGE, **options
) -> DataFrame:
    """``docs`` without benchmark passages: hits are cut out of the text.

    A document of which more than ``max_coverage`` of the words are hits is dropped.
    """
    matched = match_items(docs, items, text=text, cut=True, **options)
    kept = matched.where(F.col("n_hit") <= max_coverage * F.col("n_words"))
    return kept.select(*((F.col("body") if c == text else F.col(f"doc.`{c}`")).alias(c) for c in docs.columns))
