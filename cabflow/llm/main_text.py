"""Main text of HTML pages by a tree-structured graphical model.

Every block element of a page is a node that is main text or not.  A node's own
evidence is its tag, the words of its class, id and role and of its parent's, how
much of its text is links and whether it holds a long text; a potential ties each node to its parent.  Sum-product messages
go up the tree and down again, which gives every node's exact marginal.  All
potentials are learned by counting over labelled pages.

A null or empty page has the text ``""``.  Broken markup is read leniently: open
elements end with their parent, and a paragraph ends where the next block starts.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow.llm.labelled_pages import LABELLED_PAGES

HIDDEN = "script|style|title|noscript|template|textarea|select|iframe|object|svg|math"
BLOCKS = "p|div|h[1-6]|ul|ol|li|table|tr|td|section|article|main|nav|aside|header|footer|form|body"
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark meter output q s samp small span strike strong "
                   "sub sup time tt u var wbr br input".split())
CLOSES_ITSELF = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
LONG = 150  # characters of an element outside its block elements, as running text has
HOLDS = frozenset("ul ol dl table tbody thead tfoot".split())

_ATTRIBUTES = r"(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+"
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?:svg|math)\b{_ATTRIBUTES}(?<=/)>|<button\b{_ATTRIBUTES}>.*?(?:</button\s*>|(?=</?(?:{BLOCKS})\b)|\Z)"
    rf"|<(?P<hidden>{HIDDEN})\b{_ATTRIBUTES}>.*?(?:</(?P=hidden)\s*>|\Z)"
    rf"|<(?P<end>/?)(?P<tag>[a-z][\w:-]*)(?P<attributes>{_ATTRIBUTES})>|<[/!?a-z][^>]*>", re.S | re.I)
_NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_MARK = re.compile(r"data-main=\"([01])\"")


class Page:
    """Block elements in page order, each with its parent, and the text blocks between them."""

    def __init__(self, source: str):
        self.parents, self.tags, self.attributes = [-1], ["html"], [""]
        self.chars, self.link_chars = [0], [0]
        self.blocks: list[tuple[int, list[str]]] = []
        stack, links, text, position = [(0, "html")], 0, [], 0
        opened: Counter[str] = Counter()  # elements on the stack by tag, so that a stray end tag costs no search

        def close(depth: int) -> None:
            opened.subtract(t for _, t in stack[depth:])
            del stack[depth:]

        for token in _TOKEN.finditer(source):
            if token.start() > position:
                self._add(stack[-1][0], source[position:token.start()], text, links)
            position = token.end()
            tag = token["tag"]
            if not tag:
                continue
            tag = tag.lower()
            if tag in INLINE:
                if tag == "a":
                    links = int(not token["end"])
                elif tag == "br":
                    text.append(" ")
                continue
            text, links = [], 0
            if token["end"]:
                if opened[tag]:
                    close(next(depth for depth in range(len(stack) - 1, 0, -1) if stack[depth][1] == tag))
                continue
            if stack[-1][1] == "p":
                close(len(stack) - 1)
            if any(opened[t] for t in CLOSES_ITSELF.get(tag, ())):
                for depth in range(len(stack) - 1, 0, -1):
                    if stack[depth][1] in CLOSES_ITSELF[tag]:
                        close(depth)
                        break
                    if stack[depth][1] in HOLDS:
                        break
            if tag not in VOID:
                self.parents.append(stack[-1][0])
                self.tags.append(tag)
                self.attributes.append(token["attributes"])
                self.chars.append(0)
                self.link_chars.append(0)
                stack.append((len(self.tags) - 1, tag))
                opened[tag] += 1
        if position < len(source):
            self._add(stack[-1][0], source[position:], text, links)

    def _add(self, node: int, piece: str, text: list[str], links: int) -> None:
        if not text:
            self.blocks.append((node, text))
        text.append(piece)
        size = len(piece.strip())
        self.chars[node] += size
        self.link_chars[node] += size * links

    def evidence(self) -> list[tuple[str, ...]]:
        """What is seen of each node."""
        chars, link_chars = self.chars[:], self.link_chars[:]
        for node in range(len(chars) - 1, 0, -1):
            chars[self.parents[node]] += chars[node]
            link_chars[self.parents[node]] += link_chars[node]
        return [(f"tag {tag}", *_names(attributes), *(f"under {name}" for name in _names(self.attributes[parent])), "links" if 2 * links > size else "few links" if size else "no text",
                 "long text" if own >= LONG else "short text" if own else "no own text")
                for tag, attributes, parent, size, links, own in zip(self.tags, self.attributes, [0, *self.parents[1:]], chars, link_chars, self.chars)]


_seen_names: dict[str, tuple[str, ...]] = {}


def _names(attributes: str) -> tuple[str, ...]:
    if attributes not in _seen_names:
        if len(_seen_names) > 50_000:
            _seen_names.clear()
        words = {w.lower() for m in _NAMES.finditer(attributes) for w in _WORD.findall(m[2] or m[3] or m[4] or "")}
        _seen_names[attributes] = tuple(f"name {w}" for w in sorted(words))
    return _seen_names[attributes]


class TreeModel:
    """Potentials of a node's evidence and of parent and child, learned by counting."""

    def __init__(self, pages: Iterable[str]):
        counts, pairs, totals = (Counter(), Counter()), Counter(), [0, 0]
        for source in pages:
            page = Page(re.sub(r"\{(\d+)\}", lambda m: " ".join(["words"] * int(m[1])), source))
            labels = [int("data-main" not in source)]
            for node in range(1, len(page.tags)):
                mark = _MARK.search(page.attributes[node])
                labels.append(int(mark[1]) if mark else labels[page.parents[node]])
                pairs[labels[page.parents[node]], labels[node]] += 1
            for label, seen in zip(labels, page.evidence()):
                totals[label] += 1
                counts[label].update(seen)
        known = set(counts[0]) | set(counts[1])
        self.weights = {w: math.log((counts[1][w] + 0.5) / (totals[1] + 1)) - math.log((counts[0][w] + 0.5) / (totals[0] + 1)) for w in known}
        self.step = [[(pairs[a, b] + 0.5) / (pairs[a, 0] + pairs[a, 1] + 1) for b in (0, 1)] for a in (0, 1)]

    def marginals(self, page: Page) -> list[float]:
        """Probability of being main text, by node: messages from the leaves to the root and back."""
        (aa, ab), (ba, bb) = self.step
        parents, weights = page.parents, self.weights
        own = []
        for seen in page.evidence():
            odds = sum(weights.get(w, 0.0) for w in seen)
            own.append(1 / (1 + math.exp(-max(-30.0, min(30.0, odds)))))
        size = len(own)
        no, yes, up = [1 - p for p in own], own[:], [(0.5, 0.5)] * size
        for node in range(size - 1, 0, -1):
            a, b = aa * no[node] + ab * yes[node], ba * no[node] + bb * yes[node]
            up[node] = a, b = a / (a + b), b / (a + b)
            above = parents[node]
            a, b = no[above] * a, yes[above] * b
            no[above], yes[above] = a / (a + b), b / (a + b)
        belief = [yes[0]] + [0.0] * (size - 1)
        for node in range(1, size):
            p, (a, b) = belief[parents[node]], up[node]
            p, q = p / max(b, 1e-300), (1 - p) / max(a, 1e-300)
            a, b = no[node] * (q * aa + p * ba), yes[node] * (q * ab + p * bb)
            belief[node] = b / (a + b)
        return belief

    def main_text(self, source: str | None) -> str:
        """Blocks of main text in page order, an empty line between them."""
        if not source:
            return ""
        page = Page(source)
        belief = self.marginals(page)
        blocks = (" ".join(html.unescape("".join(text)).split()) for node, text in page.blocks if belief[node] > 0.5)
        return "\n\n".join(b for b in blocks if b)


def extract_main_text(pages: DataFrame, source: str = "html", keep: tuple[str, ...] = ("page_id", "url"),
                      labelled_pages: Iterable[str] = LABELLED_PAGES) -> DataFrame:
    """``keep`` plus ``text``, the main text of each page."""
    model = TreeModel(labelled_pages)
    schema = T.StructType([*(pages.schema[c] for c in keep), T.StructField("text", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([model.main_text(s.as_py()) for s in batch.column(len(keep))], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], names=schema.names)

    return pages.select(*keep, F.col(source).alias("_html")).mapInArrow(run, schema)
