"""Extract the main text of web pages with a tree-shaped graphical model.

Every block element of a page is a node that is main text or not.  A node's potential
depends on its tag, names and text, and each pair of parent and child has a potential
for its four combinations.  Messages passed from the leaves up and back down
(sum-product) give each node's exact probability.  The weights are trained on labelled
pages with the same messages: the gradient is what the labels show less what the model
expects.

Markup, comments, scripts and styles are never text.  Character references are
decoded, white space becomes one space, and blocks are joined by one space in page
order.  A null or empty page has an empty text.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparecast.llm.labelled_pages import LABELLED_PAGES

#: Elements whose content is no text of the page.
NO_TEXT = frozenset("script style noscript template svg math iframe object title textarea select option canvas audio video".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements inside a line of text, which belong to the block around them.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var".split()
)
#: Elements that end when the next of their kind starts, and where to stop looking for the open one.
ENDS_BEFORE = {
    **dict.fromkeys(["li"], (("li",), ("ul", "ol", "menu"))),
    **dict.fromkeys(["dt", "dd"], (("dt", "dd"), ("dl",))),
    **dict.fromkeys(["td", "th"], (("td", "th"), ("tr", "table"))),
    **dict.fromkeys(["tr"], (("tr",), ("table", "tbody", "thead", "tfoot"))),
}
_HEADINGS = re.compile("h[1-6]")
_NAME = re.compile(r"[a-z]{2,}")
_TAG_START = re.compile("<[A-Za-z/!?]")


@dataclass
class Node:
    tag: str
    parent: int
    names: list[str] = field(default_factory=list)
    main: str | None = None
    chars: int = 0
    linked: int = 0
    words: int = 0


class PageTree(HTMLParser):
    """Block elements of a page in page order (parents first), and its text by element."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.nodes = [Node("page", -1)]
        self.runs: list[tuple[int, list[str]]] = []
        self.open = [0]
        self.open_tags = Counter(["page"])
        self.silent: list[str] = []
        self.links = 0
        # A tag that the page's end cuts off is no text.
        last = html.rfind(">") + 1
        self.feed(html[:last] + _TAG_START.split(html[last:], maxsplit=1)[0])
        self.close()

    def parse_html_declaration(self, i: int) -> int:
        """Sections such as ``<![if !IE]>`` are comments, whatever stands in them."""
        if self.rawdata.startswith("<![", i):
            return self.parse_bogus_comment(i)
        return super().parse_html_declaration(i)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.silent or tag in NO_TEXT:
            if tag not in VOID:
                self.silent.append(tag)
        elif tag in VOID:
            self._add_text(" ")
        elif tag in INLINE:
            self.links += tag == "a"
        else:
            ends, inside = ENDS_BEFORE.get(tag, (("p",), ()))
            self._end(ends, inside)
            names = " ".join(v.lower() for k, v in attrs if v and k in ("class", "id", "role"))
            self.nodes.append(Node(tag, self.open[-1], sorted(set(_NAME.findall(names))), dict(attrs).get("data-main")))
            self.open.append(len(self.nodes) - 1)
            self.open_tags[tag] += 1
            self.links = 0

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if self.silent and self.silent[-1] == tag:
            self.silent.pop()

    def handle_endtag(self, tag: str) -> None:
        if tag in self.silent:
            del self.silent[len(self.silent) - 1 - self.silent[::-1].index(tag) :]
            return
        if self.silent and self.open_tags[tag]:
            self.silent = []  # the element around ends, and an unclosed one such as <option> with it
        if self.silent:
            return
        if tag in INLINE:
            self.links -= tag == "a" and self.links > 0
        else:
            self._end((tag,), ())

    def handle_data(self, data: str) -> None:
        if not self.silent:
            self._add_text(data)

    def _end(self, tags: Sequence[str], inside: Sequence[str]) -> None:
        """End the innermost open element of ``tags``, with all in it, but nothing beyond ``inside``."""
        if not any(self.open_tags[tag] for tag in tags):
            return
        for depth in range(len(self.open) - 1, 0, -1):
            tag = self.nodes[self.open[depth]].tag
            if tag in tags:
                self.open_tags.subtract(self.nodes[node].tag for node in self.open[depth:])
                del self.open[depth:]
                self.links = 0
                return
            if tag in inside:
                return

    def _add_text(self, data: str) -> None:
        node = self.open[-1]
        if not self.runs or self.runs[-1][0] != node:
            self.runs.append((node, []))
        self.runs[-1][1].append(data)
        size = len(data) if not data.isspace() else 0
        self.nodes[node].chars += size
        self.nodes[node].linked += size if self.links else 0
        self.nodes[node].words += len(data.split())

    def text(self, chosen: Sequence[bool]) -> str:
        return " ".join(" ".join("".join(parts) for node, parts in self.runs if chosen[node]).split())


def _size(words: int) -> str:
    return next(name for most, name in ((0, "none"), (4, "few"), (15, "some"), (math.inf, "many")) if words <= most)


def features(nodes: Sequence[Node]) -> list[list[str]]:
    """Names of what holds for each node."""
    below = [n.words for n in nodes]
    linked = [n.linked for n in nodes]
    chars = [n.chars for n in nodes]
    for at in range(len(nodes) - 1, 0, -1):
        for sums in (below, linked, chars):
            sums[nodes[at].parent] += sums[at]
    out = []
    for at, node in enumerate(nodes):
        tag = "heading" if _HEADINGS.fullmatch(node.tag) else node.tag
        share = linked[at] / chars[at] if chars[at] else 0
        out.append(
            ["any", f"tag {tag}", f"own {_size(node.words)}", f"below {_size(below[at])}", f"links {round(2 * share)}"]
            + [f"name {name}" for name in node.names]
        )
    return out


def marginals(parents: Sequence[int], own: Sequence[float], pair: Sequence[Sequence[float]]) -> tuple[list[float], list[list[float]]]:
    """Sum-product on a tree whose nodes stand behind their parents.

    ``own`` is each node's log-odds of being main text and ``pair[p][c]`` the potential of
    parent and child.  Returns each node's probability, and for each node but the first the
    joint probabilities with its parent (p0c0, p0c1, p1c0, p1c1).
    """
    n = len(parents)
    (a, b), (c, d) = pair
    up = [(1.0, math.exp(min(w, 50.0))) for w in own]
    sent = [(1.0, 1.0)] * n
    for at in range(n - 1, 0, -1):
        no, yes = up[at]
        total = no + yes
        up[at] = no, yes = no / total, yes / total
        sent[at] = to_no, to_yes = a * no + b * yes, c * no + d * yes
        no, yes = up[parents[at]]
        no, yes = no * to_no, yes * to_yes
        up[parents[at]] = (no / (no + yes), yes / (no + yes))
    no, yes = up[0]
    belief = [(no / (no + yes), yes / (no + yes))] * n
    joint = [[0.0] * 4 for _ in range(n)]
    for at in range(1, n):
        # What the parent believes without this child.
        no, yes = belief[parents[at]][0] / sent[at][0], belief[parents[at]][1] / sent[at][1]
        both = [no * a * up[at][0], no * b * up[at][1], yes * c * up[at][0], yes * d * up[at][1]]
        total = sum(both)
        joint[at] = both = [x / total for x in both]
        belief[at] = (both[0] + both[2], both[1] + both[3])
    return [yes for _, yes in belief], joint


def labels(nodes: Sequence[Node]) -> list[int]:
    """1 for nodes marked as main text, and for those that contain such a node."""
    out = [0] * len(nodes)
    for at, node in enumerate(nodes):
        out[at] = int(node.main == "yes" or node.main is None and node.parent >= 0 and out[node.parent])
    for at in range(len(nodes) - 1, 0, -1):
        out[nodes[at].parent] |= out[at]
    return out


class PageModel:
    """Weights of node features and potentials of parent and child."""

    def __init__(self, pages: Sequence[str] = LABELLED_PAGES, *, rounds: int = 150, rate: float = 0.3, decay: float = 0.002):
        trees = [PageTree(page).nodes for page in pages]
        data = [(features(nodes), [n.parent for n in nodes], labels(nodes)) for nodes in trees]
        self.place = {f: n for n, f in enumerate(sorted({f for found, _, _ in data for node in found for f in node}))}
        self.weights = np.zeros(len(self.place))
        self.pair = np.zeros(4)
        rows = [[np.array([self.place[f] for f in node]) for node in found] for found, _, _ in data]
        steps = np.zeros(len(self.place) + 4)
        for _ in range(rounds):
            gradient, of_pair = -decay * self.weights * len(data), -decay * self.pair * len(data)
            for found, (_, parents, wanted) in zip(rows, data):
                chance, joint = marginals(parents, [self.weights[f].sum() for f in found], self._potentials())
                for at, node in enumerate(found):
                    gradient[node] += wanted[at] - chance[at]
                    if at:
                        of_pair -= joint[at]
                        of_pair[2 * wanted[parents[at]] + wanted[at]] += 1
            both = np.concatenate([gradient, of_pair])
            steps += both**2
            both *= rate / np.sqrt(steps + 1e-9)
            self.weights += both[:-4]
            self.pair += both[-4:]

    def _potentials(self) -> list[list[float]]:
        return np.exp(self.pair).reshape(2, 2).tolist()

    def main_text(self, html: str | None) -> str:
        if not html:
            return ""
        tree = PageTree(html)
        weight = {f: self.weights[n] for f, n in self.place.items()}
        own = [float(sum(weight.get(f, 0.0) for f in node)) for node in features(tree.nodes)]
        chance, _ = marginals([n.parent for n in tree.nodes], own, self._potentials())
        return tree.text([p > 0.5 for p in chance])


@lru_cache(maxsize=1)
def default_model() -> PageModel:
    return PageModel()


def extract_main_text(pages: DataFrame, *, html: str = "html", keep: Sequence[str] | None = None, model: PageModel | None = None) -> DataFrame:
    """``doc`` (a struct of the columns ``keep``, by default all) and ``text`` of each row."""
    columns = (F.col(f"`{c}`") for c in (pages.columns if keep is None else keep))
    rows = pages.select(F.struct(*columns).alias("doc"), F.col(html).cast("string").alias("html"))
    schema = T.StructType([T.StructField("doc", rows.schema["doc"].dataType), T.StructField("text", T.StringType())])
    shared = pages.sparkSession.sparkContext.broadcast(model or default_model())

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [shared.value.main_text(page) for page in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(texts, pa.string())], names=["doc", "text"])

    return rows.mapInArrow(extract, schema)
