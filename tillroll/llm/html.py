"""Main text of web pages by wrapper induction.

Pages of one host share a template.  One page of each host, of middling length, is
its reference, and the block tree of every other page is aligned with it by simple
tree matching: the largest set of node pairs with equal labels that keeps parents
and order.  Blocks that are alike from the start of both lists are matched at once,
so that pages which follow their template take little work.
A node whose text is the same on nearly all pages of the host belongs to the
template and is dropped; nodes whose text varies are content.

Menus and adverts can differ from page to page, so parts that their markup names
as such (navigation, forms, footers, comments and so on) are left out first.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser
from math import isqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import stored

# elements that start a text block of their own
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# elements that are never part of the article
DROPPED = frozenset(
    "aside audio button canvas datalist dialog embed footer head iframe input menu nav noscript object script select "
    "style svg template textarea title video".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# an element of the first kind ends an open one of the second
IMPLIED_ENDS = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
    "body": {"head"},
}
SCOPES = frozenset("article aside body div footer header html main nav ol section table td th ul dl".split())
# class, id and role name a part outside the article if one of their tokens has only such words, as cookie-banner does
NAMED = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies dialog disqus footer gdpr login menu modal nav navbar navigation newsletter notice overlay pagination popup "
    "promo promotion related replies respond search share sharing sidebar signup social sponsor sponsored subscribe subscription "
    "toolbar widget".split()
)
# these can also name the heading of an article, so they count only outside one
PAGE_HEADS = frozenset("header masthead".split())
# blocks nested deeper than this become siblings; their texts stay apart
MAX_DEPTH = 100
COPY = 0.95
_WORD = re.compile(r"[a-z]+")


@dataclass
class Node:
    """A block element: its label, the texts directly inside it, and its child blocks, in page order."""

    label: str
    parts: list = field(default_factory=list)  # str or Node
    number: int = -1
    aside: bool = False  # its name says that it is outside the article

    @property
    def children(self) -> list[Node]:
        return [p for p in self.parts if isinstance(p, Node)]

    def is_text(self) -> bool:
        return self.label == "#text"


class _Tree(HTMLParser):
    """Builds the block tree of a page, without the parts that its markup names as outside the article."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Node("page")
        self.open: list[tuple[str, Node | None]] = [("#page", self.root)]  # no node: inside a dropped part
        self.text: list[str] = []
        self.title: list[str] = []

    def _end_text(self) -> None:
        if self.text:
            words = " ".join("".join(self.text).split())
            if words:
                self.open[-1][1].parts.append(Node("#text", [words]))
            self.text = []

    def _inside(self, *tags: str) -> bool:
        return any(t in tags for t, _ in self.open)

    def _outside_article(self, tag: str, attrs: dict[str, str | None]) -> bool:
        if tag in DROPPED or "hidden" in attrs or attrs.get("aria-hidden") == "true":
            return True
        return tag == "header" and not self._inside("article", "main")

    def _named_aside(self, tag: str, attrs: dict[str, str | None]) -> bool:
        if tag == "form":
            return True
        if tag in ("html", "body", "main", "article"):
            return False
        tokens = " ".join(attrs.get(a) or "" for a in ("class", "id", "role")).lower().split()
        names = [set(_WORD.findall(t)) for t in tokens]
        if any(n and n <= NAMED for n in names):
            return True
        return any(n and n <= PAGE_HEADS for n in names) and not self._inside("article", "main")

    def _close(self, upto: int) -> None:
        if self.open[-1][1] is not None:
            self._end_text()
        del self.open[upto:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        ends = IMPLIED_ENDS.get(tag, frozenset()) | ({"p"} if tag in BLOCKS else frozenset())
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] in ends:
                self._close(at)
                break
            if self.open[at][0] in SCOPES:
                break
        parent = self.open[-1][1]
        if tag in VOID:
            if parent is not None:
                if tag == "hr":
                    self._end_text()
                elif tag == "br":
                    self.text.append(" ")
            return
        deep = len(self.open) >= MAX_DEPTH
        aside = parent is not None and self._named_aside(tag, dict(attrs))
        if parent is None or self._outside_article(tag, dict(attrs)) or aside and (deep or tag not in BLOCKS):
            if parent is not None and tag in BLOCKS:
                self._end_text()
            self.open.append((tag, None))
        elif tag in BLOCKS:
            self._end_text()
            kind = " ".join(sorted((dict(attrs).get("class") or "").split()))
            if not deep:
                parent.parts.append(Node(f"{tag}.{kind}" if kind else tag, aside=aside))
                parent = parent.parts[-1]
            self.open.append((tag, parent))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] == tag:
                self._close(at)
                return
            if self.open[at][0] in SCOPES and tag not in SCOPES:
                return

    def handle_data(self, data: str) -> None:
        if self.open[-1][1] is not None:
            self.text.append(data)
        elif self.open[-1][0] == "title":
            self.title.append(data)


def _all(node: Node) -> Iterator[Node]:
    todo = [node]
    while todo:
        node = todo.pop()
        yield node
        todo += reversed(node.children)


def _articles(node: Node) -> Iterator[Node]:
    return (n for n in _all(node) if n.label.partition(".")[0] == "article")


def _wraps_page(node: Node) -> bool:
    """Whether a form has paragraphs, as one around a whole page does."""
    return node.label.partition(".")[0] == "form" and any(n.label.partition(".")[0] == "p" for n in _all(node))


def _drop_asides(root: Node) -> None:
    """Remove forms and the parts whose names say that they are outside the article.

    If no article with text is left without them, those that hold one stay, and
    only the named parts within them are looked at again.  So do forms with
    paragraphs if no text at all is left.
    """
    while True:
        asides, article, text, todo = [], False, False, [(root, False)]
        while todo:
            node, inside = todo.pop()
            inside = inside or node.label.partition(".")[0] == "article"
            for child in node.children:
                if child.aside:
                    asides.append((node, child))
                elif child.is_text():
                    article, text = article or inside, True
                else:
                    todo.append((child, inside))
        if not asides:
            return
        for _, node in asides:
            holds = any(n.is_text() for top in _articles(node) for n in _all(top))
            node.aside = article or not (holds or not text and _wraps_page(node))
        for parent in {id(p): p for p, _ in asides}.values():
            parent.parts = [p for p in parent.parts if not (isinstance(p, Node) and p.aside)]


def parse(html: str | None) -> tuple[Node, str]:
    """The block tree of a page's article, and the page's title.

    The tree has the `article` elements if there are any with text, else `main`,
    else the whole body.  Nodes are numbered in page order.
    """
    tree = _Tree()
    tree.feed(html or "")
    tree.close()
    if tree.open[-1][1] is not None:
        tree._end_text()
    root = tree.root
    _drop_asides(root)
    for tag in ("article", "main"):
        tops, todo = [], [root]
        while todo:
            node = todo.pop()
            if node.label.partition(".")[0] == tag:
                tops.append(node)
            else:
                todo += reversed(node.children)
        if any(n.is_text() for top in tops for n in _all(top)):
            root = Node("page", tops)
            break
    for i, node in enumerate(_all(root)):
        node.number = i
    return root, " ".join("".join(tree.title).split())


class _Kinds:
    """Numbers for blocks of two pages that are alike: same label, same kinds inside, and the same texts where both pages have them.

    A text that only one page has equals none on the other, so its words don't matter.
    """

    def __init__(self, page: Node, reference: Node) -> None:
        trees = [list(_all(page)), list(_all(reference))]
        shared = set.intersection(*({n.parts[0] for n in nodes if n.is_text()} for nodes in trees))
        self.known: dict[tuple, int] = {}
        self.label: list[str] = []
        self.inside: list[tuple[int, ...]] = []
        self.texts: list[frozenset[str]] = []  # those that both pages have
        self.bare: list[int] = []  # the kind without such texts
        self.of: dict[int, int] = {}
        for nodes in trees:
            for node in reversed(nodes):
                if node.is_text():
                    self.of[id(node)] = self._number("#text", (), node.parts[0] if node.parts[0] in shared else None)
                else:
                    self.of[id(node)] = self._number(node.label, tuple(self.of[id(c)] for c in node.children))

    def _number(self, label: str, inside: tuple[int, ...], text: str | None = None) -> int:
        key = label, inside, text
        if key not in self.known:
            texts = frozenset() if text is None else frozenset([text])
            texts = texts.union(*(self.texts[k] for k in inside))
            bare = self._number(label, tuple(self.bare[k] for k in inside)) if texts else len(self.label)
            self.known[key] = len(self.label)
            self.label.append(label)
            self.inside.append(inside)
            self.texts.append(texts)
            self.bare.append(bare)
        return self.known[key]


def align(page: Node, reference: Node) -> dict[int, Node]:
    """Simple tree matching: the reference node for each page node (by number) that has one.

    Roots match if their labels do.  Children are matched in order so that the
    number of matched nodes is largest; equal texts count a little more, so that
    a constant line finds itself among varying ones.
    """
    kinds = _Kinds(page, reference)

    @lru_cache(maxsize=None)
    def weight(a: int, b: int) -> float:
        if kinds.label[a] != kinds.label[b]:
            return 0.0
        if kinds.label[a] == "#text":
            return 1.5 if a == b and kinds.texts[a] else 1.0
        xs, ys = kinds.inside[a], kinds.inside[b]
        alike = same_start(xs, ys)
        total = 1.0 + sum(weight(k, k) for k in xs[:alike])
        if alike < min(len(xs), len(ys)):
            *_, last = rows(xs[alike:], weights_with(ys[alike:]), np.zeros(len(ys) - alike + 1))
            total += float(last[-1])
        return total

    def same_start(xs: Sequence[int], ys: Sequence[int]) -> int:
        """How many blocks are alike from the start; no other partners suit them better than each other."""
        return next((i for i, (a, b) in enumerate(zip(xs, ys)) if a != b), min(len(xs), len(ys)))

    def weights_with(ys: Sequence[int]) -> Callable[[int], np.ndarray]:
        """The weights of a block with all of `ys`: those of the bare kinds, and its own where they share a text."""
        distinct, place = np.unique(ys, return_inverse=True)
        bare, bare_place = np.unique([kinds.bare[k] for k in distinct], return_inverse=True)
        having: dict[str, list[int]] = {}
        for j, k in enumerate(distinct):
            for text in kinds.texts[k]:
                having.setdefault(text, []).append(j)

        @lru_cache(maxsize=16)
        def of_bare(a: int) -> np.ndarray:
            return np.array([weight(a, b) for b in bare.tolist()])[bare_place]

        @lru_cache(maxsize=16)
        def of(a: int) -> np.ndarray:
            found = of_bare(kinds.bare[a]).copy()
            for j in {j for text in kinds.texts[a] for j in having.get(text, ())}:
                found[j] = weight(a, int(distinct[j]))
            return found[place]

        return of

    def rows(xs: Sequence[int], weights: Callable[[int], np.ndarray], row: np.ndarray) -> Iterator[np.ndarray]:
        """For each further block of `xs`, the best sums with the first 0, 1, 2 and so on of the others; `row` has those before."""
        for a in xs:
            best = np.zeros(len(row))
            np.maximum.accumulate(np.maximum(row[1:], row[:-1] + weights(a)), out=best[1:])
            yield (row := best)

    def pairs(xs: Sequence[int], ys: Sequence[int]) -> Iterator[tuple[int, int]]:
        """The places of matched blocks."""
        alike = same_start(xs, ys)
        yield from ((i, i) for i in range(alike))
        xs, ys = xs[alike:], ys[alike:]
        if not (xs and ys):
            return
        # only some rows are kept; those between are made again on the way back, so that long lists need little memory
        weights, step = weights_with(ys), isqrt(len(xs)) + 1
        kept = [np.zeros(len(ys) + 1)]
        kept += (row for i, row in enumerate(rows(xs, weights, kept[0]), 1) if i % step == 0)
        i, j = len(xs), len(ys)
        while i and j:
            first = (i - 1) // step * step
            best = [kept[first // step], *rows(xs[first:i], weights, kept[first // step])]
            while i > first and j:
                here = best[i - first]
                if here[j] == best[i - first - 1][j]:
                    i -= 1
                elif here[j] == here[j - 1]:
                    j -= 1
                else:
                    i, j = i - 1, j - 1
                    yield alike + i, alike + j

    found: dict[int, Node] = {}
    todo = [(page, reference)] if page.label == reference.label else []
    while todo:
        x, y = todo.pop()
        found[x.number] = y
        if not (x.is_text() or y.is_text()):
            xs, ys = x.children, y.children
            todo += ((xs[i], ys[j]) for i, j in pairs(kinds.inside[kinds.of[id(x)]], kinds.inside[kinds.of[id(y)]]))
    return found


@lru_cache(maxsize=256)
def parse_reference(html: str) -> tuple[Node, str]:
    return parse(html)


def page_blocks(html: str | None, reference: tuple[Node, str] | None) -> tuple[list[tuple[str, int | None, bool]], bool]:
    """The page's text blocks as (text, reference node, same text there), and whether the page tells about the template.

    A copy of the reference, with at least COPY of its text the same, tells nothing.
    """
    root, _ = parse(html)
    matched = align(root, reference[0]) if reference else {}
    blocks = []
    for node in _all(root):
        if node.is_text():
            other = matched.get(node.number)
            blocks.append((node.parts[0], other and other.number, bool(other) and other.parts == node.parts))
    same = sum(len(text) for text, _, same in blocks if same)
    return blocks, bool(reference) and same < COPY * sum(len(text) for text, _, _ in blocks)


def extract(
    pages: DataFrame, constant: float = 0.8, min_pages: int = 3, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """id, url, text of every page: the blocks of its article, joined by blank lines.

    A block is left out if the reference page of its host has it in the same place
    and so do at least the share `constant` of the host's other pages; hosts with
    fewer than `min_pages` such pages have no template.  Pages without text, null
    or empty, give an empty text.  Repeated rows are each extracted; rows without
    url share one host.  Other columns are ignored.
    """
    host = F.lower(F.coalesce(F.regexp_extract(url_col, r"^[^/]*//([^/?#]*)", 1), F.lit("")))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), host.alias("host"), F.col(html_col).alias("html"))
    # the shortest page that is no shorter than half of the host's pages: no stub, and little besides the template
    # it is chosen by length and hash, so that no task gathers the pages of a large host
    filled = rows.where("html != ''").select("host", "html", F.length("html").alias("size"), F.xxhash64("html").alias("hash"))
    middle = filled.groupBy("host").agg(F.percentile_approx("size", 0.5).alias("middle"))
    lengths = filled.groupBy("host", "size").agg(F.min("hash").alias("hash"))
    chosen = lengths.join(middle, "host").where("size >= middle").groupBy("host").agg(F.min(F.struct("size", "hash")).alias("page"))
    chosen = stored(chosen.select("host", "page.*"), "html")
    references = filled.join(chosen, ["host", "size", "hash"]).groupBy("host").agg(F.first("html").alias("reference"))
    references = stored(references, "html")

    @F.pandas_udf("blocks array<struct<text: string, node: int, same: boolean>>, votes boolean")
    def blocks(htmls: pd.Series, references: pd.Series) -> pd.DataFrame:
        found = [page_blocks(h, parse_reference(r) if r else None) for h, r in zip(htmls, references)]
        return pd.DataFrame(
            {"blocks": [[dict(zip(("text", "node", "same"), b)) for b in f] for f, _ in found], "votes": [v for _, v in found]}
        )

    read = stored(
        rows.join(references, "host", "left").select("id", "url", "host", blocks("html", "reference").alias("page")), "html"
    ).select("id", "url", "host", "page.*")
    nodes = (
        read.where("votes")
        .select("host", F.explode("blocks").alias("b"))
        .where("b.node is not null")
        .groupBy("host", "b.node")
        .agg(F.sum(F.col("b.same").cast("int")).alias("same"))
    )
    voters = read.where("votes").groupBy("host").agg(F.count("*").alias("pages"))
    template = stored(
        nodes.join(voters, "host")
        .where((F.col("pages") >= min_pages) & (F.col("same") >= constant * F.col("pages")))
        .groupBy("host")
        .agg(F.collect_set("node").alias("template")),
        "html",
    )
    kept = F.filter(
        "blocks", lambda b: ~(b["same"] & F.coalesce(F.array_contains("template", F.coalesce(b["node"], F.lit(-1))), F.lit(False)))
    )
    return read.join(template, "host", "left").select(
        F.col("id").alias(id_col), F.col("url").alias(url_col), F.array_join(F.transform(kept, lambda b: b["text"]), "\n\n").alias("text")
    )
