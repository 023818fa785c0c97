"""Find licence notices in documents by patience alignment with known wordings.

A stretch of text and a template are aligned on the words that occur once in both: the
longest run of them that keeps its order in both is fixed, and the gaps between are
aligned in the same way.  The share of the template's words that find a partner is its
coverage; a notice is found if that is at least ``LEAST_COVERAGE``.  Words that tell similar
licences apart, such as a version or "NonCommercial", must all agree.

Alignment is tried only where it can succeed: a stretch must contain enough of the
template's words at all.  That test rules out no match.  Documents are read whole, one
at a time.  A null or empty text has no notices.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparecast.llm.decontamination import words_of
from sparecast.llm.license_templates import NOTICES, TELLING_WORDS

LEAST_COVERAGE = 0.9
#: A notice may be so many times as long as its template.
STRETCH = 1.5

FOUND = "array<struct<license:string,coverage:double,start:int,end:int,template:int>>"


def _anchors(text: Sequence[bytes], template: Sequence[bytes]) -> list[tuple[int, int]]:
    """Positions of words that are unique in both, the longest selection with both in order."""
    in_text, in_template = Counter(text), Counter(template)
    place = {word: at for at, word in enumerate(text) if in_text[word] == 1}
    pairs = [(place[word], at) for at, word in enumerate(template) if in_template[word] == 1 and word in place]
    ends: list[int] = []  # least text position at which a run of each length ends
    last: list[int] = []
    before: list[int] = []
    for n, (at, _) in enumerate(pairs):
        length = bisect_left(ends, at)
        before.append(last[length - 1] if length else -1)
        ends[length : length + 1] = [at]
        last[length : length + 1] = [n]
    run, n = [], last[-1] if last else -1
    while n >= 0:
        run.append(pairs[n])
        n = before[n]
    return run[::-1]


def align(text: Sequence[bytes], template: Sequence[bytes]) -> list[tuple[int, int]]:
    """Pairs of positions (text, template) of equal words, increasing in both."""
    pairs, gaps = [], [(0, len(text), 0, len(template))]
    while gaps:
        a, a_end, b, b_end = gaps.pop()
        while a < a_end and b < b_end and text[a] == template[b]:
            pairs.append((a, b))
            a, b = a + 1, b + 1
        while a < a_end and b < b_end and text[a_end - 1] == template[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            pairs.append((a_end, b_end))
        a_from, b_from = a, b
        for at, of in _anchors(text[a:a_end], template[b:b_end]):
            pairs.append((a_from + at, b_from + of))
            gaps.append((a, a_from + at, b, b_from + of))
            a, b = a_from + at + 1, b_from + of + 1
        if a > a_from:
            gaps.append((a, a_end, b, b_end))
    return sorted(pairs)


class Template:
    def __init__(self, license_id: str, text: str):
        self.license = license_id
        self.words = words_of(text.encode())
        self.needs = Counter(self.words)
        # A notice without a version may number its conditions.
        versioned = any(word.isdigit() for word in self.words)
        self.telling = {word.encode() for word in TELLING_WORDS if versioned or not word.isdigit()}

    def _differs(self, text: Sequence[bytes], pairs: Sequence[tuple[int, int]]) -> bool:
        """Whether a telling word of the notice or of the text from the first to the last pair has no partner."""
        in_text, in_notice = ({pair[side] for pair in pairs} for side in (0, 1))
        left = [text[at] for at in range(pairs[0][0], pairs[-1][0]) if at not in in_text]
        left += [word for at, word in enumerate(self.words) if at not in in_notice]
        return not self.telling.isdisjoint(left)

    def occurs_in(self, words: Sequence[bytes], vocabulary: set[bytes], least: float) -> Iterator[tuple[float, int, int]]:
        """Coverage, start and end of each stretch of ``words`` that has the notice."""
        least_words = least * len(self.words)
        if sum(n for word, n in self.needs.items() if word in vocabulary) < least_words:
            return
        hits = [at for at, word in enumerate(words) if word in self.needs]
        inside: Counter[bytes] = Counter()
        common, after = 0, 0
        for first, start in enumerate(hits):
            while after < len(hits) and hits[after] < start + STRETCH * len(self.words):
                word = words[hits[after]]
                inside[word] += 1
                common += inside[word] <= self.needs[word]
                after += 1
            if common >= least_words and after > first:
                stretch = words[start : hits[after - 1] + 1]
                pairs = align(stretch, self.words)
                if len(pairs) >= least_words and pairs[0][0] == 0 and not self._differs(stretch, pairs):
                    yield len(pairs) / len(self.words), start, start + pairs[-1][0] + 1
            word = words[start]
            common -= inside[word] <= self.needs[word]
            inside[word] -= 1


def notices_in(text: bytes | None, templates: Sequence[Template], least: float = LEAST_COVERAGE) -> list[tuple[str, float, int, int, int]]:
    """Notices in a text: licence, coverage, start and end in words, and number of the template.

    Of notices that overlap, the one with the most words found stays, then the best covered.
    """
    words = words_of(text)
    vocabulary = set(words)
    found = [
        (template.license, coverage, start, end, number)
        for number, template in enumerate(templates)
        for coverage, start, end in template.occurs_in(words, vocabulary, least)
    ]
    kept: list[tuple[str, float, int, int, int]] = []
    for notice in sorted(found, key=lambda n: (-round(n[1] * len(templates[n[4]].words)), -n[1], n[3] - n[2], n[4], n[2])):
        at = bisect_left(kept, notice[2], key=lambda n: n[2])
        free = (at == 0 or kept[at - 1][3] <= notice[2]) and (at == len(kept) or kept[at][2] >= notice[3])
        if free:
            kept.insert(at, notice)
    return kept


def find_licenses(
    docs: DataFrame,
    *,
    keep: Sequence[str] | None = None,
    text: str = "text",
    notices: Sequence[tuple[str, str]] = NOTICES,
    least: float = LEAST_COVERAGE,
) -> DataFrame:
    """``doc`` (a struct of the columns ``keep``, by default all) and ``found`` for each row.

    ``found`` lists the notices with fields ``license``, ``coverage``, ``start`` and ``end``
    (in words) and ``template`` (its place in ``notices``).
    """
    columns = (F.col(f"`{c}`") for c in (docs.columns if keep is None else keep))
    rows = docs.select(F.struct(*columns).alias("doc"), F.col(text).cast("string").alias("body"), F.array().cast(FOUND).alias("found"))
    schema = T.StructType([T.StructField(c, rows.schema[c].dataType) for c in ("doc", "found")])
    templates = [Template(*notice) for notice in notices]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kind = batch.column("found").type
            names = [field.name for field in kind.value_type]
            found = [
                [dict(zip(names, notice)) for notice in notices_in(body, templates, least)]
                for body in batch.column("body").cast(pa.binary()).to_pylist()
            ]
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(found, kind)], names=["doc", "found"])

    return rows.mapInArrow(scan, schema)
