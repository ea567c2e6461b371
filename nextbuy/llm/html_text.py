"""Main text of web pages, by boosted trees over the nodes of the page.

Every block element gets features of its text, its tag and attribute tokens,
its depth and its siblings. A gradient-boosted classifier estimates whether the
element belongs to the article. The page is then decoded as a whole: once an
element is left out, everything below it is out too, and the labelling with the
highest total likelihood under that rule is taken.
"""

from __future__ import annotations

import dataclasses
import html
import re

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier, GBTClassificationModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextbuy.workspace import cut, ship_code

#: About so many pages are read to fit the classifier.
SAMPLE_PAGES = 600
TREES, TREE_DEPTH = 12, 4

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|textarea|select|title)\b[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>|</?[a-zA-Z][^<>]*\Z"
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*)>""",
    re.S | re.I,
)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_BLOCKS = frozenset(
    "html body main article section div header footer nav aside form p ul ol dl li dt dd table thead tbody tfoot tr td th h1 h2 h3 h4 h5 h6 "
    "blockquote pre figure figcaption address details summary fieldset dialog center hr menu hgroup search".split()
)
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_OUT_OF_HEAD = frozenset("head title".split())
#: Elements that an opening tag of the key ends, if they are the innermost block.
_ENDS = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}}

#: Tag names and attribute tokens that speak for the article, and those that speak for what surrounds it.
ARTICLE_TOKENS = frozenset("article main content post entry story body text blog page prose".split())
AROUND_TOKENS = frozenset(
    "nav navigation menu header footer aside sidebar side widget ad ads advert advertisement adverts banner promo sponsor sponsored cookie cookies consent notice alert popup "
    "modal overlay form search login signup newsletter subscribe comment comments reply replies respond discussion disqus share sharing social related recommended breadcrumb "
    "breadcrumbs pagination pager tags copyright legal toolbar skip masthead".split()
)

#: What ``features`` measures, in order.
FEATURES = [
    "article_token", "around_token", "article_above", "around_above", "is_paragraph", "is_heading", "is_list", "is_wrapper", "depth", "log_chars", "log_words_own",
    "link_share", "mark_share", "chars_per_block", "place", "sibling_share", "same_tag_siblings", "siblings", "share_of_page", "around_below",
]


@dataclasses.dataclass(slots=True)
class Node:
    tag: str
    parent: int
    depth: int
    article: bool = False
    around: bool = False
    pieces: list[str | int] = dataclasses.field(default_factory=list)
    link_chars: int = 0


def parse(page: str) -> list[Node]:
    """The block elements of a page in order, the root first; ``pieces`` holds their own text and the numbers of their children."""
    nodes = [Node("html", -1, 0)]
    at, inner, link = 0, 0, False

    def add_text(raw: str) -> None:
        if raw:
            text = html.unescape(raw) if "&" in raw else raw
            nodes[inner].pieces.append(text)
            if link:
                nodes[inner].link_chars += len(text)

    def close(tags: set[str] | frozenset[str]) -> None:
        nonlocal inner
        k = inner
        while k > 0:
            if nodes[k].tag in tags:
                inner = nodes[k].parent
                return
            k = nodes[k].parent

    for m in _TAG.finditer(page):
        add_text(page[at : m.start()])
        at = m.end()
        name = m[3]
        if name is None:
            continue
        name = name.lower()
        if name == "a":
            link = not m[2]
        elif name == "br":
            nodes[inner].pieces.append(" ")
        elif name in _BLOCKS:
            if m[2]:
                close({name})
                continue
            if name in _ENDS:
                while inner and nodes[inner].tag in _ENDS[name]:
                    inner = nodes[inner].parent
            elif nodes[inner].tag == "p":
                inner = nodes[inner].parent
            node = Node(name, inner, nodes[inner].depth + 1)
            words = {name}
            for value in _NAMED.findall(m[4]) if m[4] else ():
                words.update(w.lower() for w in _TOKEN.findall(value))
            node.article, node.around = not words.isdisjoint(ARTICLE_TOKENS) and name != "body" or name == "article", not words.isdisjoint(AROUND_TOKENS)
            nodes[inner].pieces.append(len(nodes))
            nodes.append(node)
            if name not in _EMPTY:
                inner = len(nodes) - 1
    add_text(page[at:])
    return nodes


def features(nodes: list[Node]) -> np.ndarray:
    """One row of ``FEATURES`` per node."""
    n = len(nodes)
    parent = np.array([x.parent for x in nodes])
    texts = ["".join(p for p in x.pieces if isinstance(p, str)) for x in nodes]
    own = np.array([len(t) for t in texts], float)
    words = np.array([t.count(" ") for t in texts], float)
    marks = np.array([t.count(".") + t.count(",") for t in texts], float)
    links = np.array([x.link_chars for x in nodes], float)
    article, around = np.array([x.article for x in nodes], float), np.array([x.around for x in nodes], float)
    total = np.stack([own, links, marks, (own > 0).astype(float), around])
    above = np.stack([article, around])
    for i in range(n - 1, 0, -1):
        total[:, parent[i]] += total[:, i]
    for i in range(1, n):
        above[:, i] = np.maximum(above[:, i], above[:, parent[i]])
    chars, linked, marked, filled, around_below = total
    before = np.cumsum(own) - own
    tags = np.array([tag_kind(x.tag) for x in nodes])
    up = np.maximum(parent, 0)
    siblings = np.bincount(up[1:], minlength=n)[up] if n > 1 else np.zeros(n)
    same, group = np.unique(up * 64 + tags, return_inverse=True)
    alike = np.bincount(group, minlength=len(same))[group]
    page = max(chars[0], 1.0)
    return np.stack(
        [
            article, around, above[0], above[1], tags == 1, tags == 2, tags == 3, tags == 4, np.array([x.depth for x in nodes], float), np.log1p(chars), np.log1p(words),
            linked / np.maximum(chars, 1), marked / np.maximum(chars, 1), chars / np.maximum(filled, 1), before / page, chars / np.maximum(chars[up], 1), alike, siblings, chars / page,
            around_below - around,
        ],
        axis=1,
    )


def tag_kind(tag: str) -> int:
    """Kind of a tag: 1 paragraph, 2 heading, 3 list, 4 wrapper, 0 other."""
    if tag == "p":
        return 1
    if len(tag) == 2 and tag[0] == "h" and tag[1].isdigit():
        return 2
    return 3 if tag in ("ul", "ol", "li") else 4 if tag in ("div", "section", "main", "article", "body", "html") else 0


#: Columns that come from attribute tokens; half of the training rows lack them, so that pages without such tokens are decoded too.
_TOKEN_COLUMNS = [0, 1, 2, 3, 19]


def labels(nodes: list[Node], rows: np.ndarray) -> np.ndarray | None:
    """1 for elements inside a marked article or around one, 0 for others; None when the page marks no article."""
    inside = (rows[:, 2] > 0) & (rows[:, 3] == 0)
    if not inside.any():
        return None
    holds = inside.copy()
    for i in range(len(nodes) - 1, 0, -1):
        holds[nodes[i].parent] |= holds[i]
    return holds.astype(float)


@dataclasses.dataclass
class NodeClassifier:
    """Boosted trees as arrays (feature, threshold, left, right, value); a leaf leads to itself."""

    trees: list[np.ndarray]

    @classmethod
    def from_model(cls, model: GBTClassificationModel) -> NodeClassifier:
        trees = []
        for part in re.split(r"\n\s*Tree \d+ \(weight ", model.toDebugString)[1:]:
            weight, _, body = part.partition("):")
            steps = iter(line.strip() for line in body.strip().splitlines())
            rows: list[list[float]] = []

            def read(steps=steps, rows=rows, weight=float(weight)) -> int:
                line, k = next(steps), len(rows)
                if line.startswith("Predict"):
                    rows.append([0, np.inf, k, k, weight * float(line.split(":")[1])])
                    return k
                feature, threshold = re.match(r"If \(feature (\d+) <= (\S+)\)", line).groups()
                rows.append([int(feature), float(threshold), 0, 0, 0.0])
                rows[k][2] = read()
                next(steps)
                rows[k][3] = read()
                return k

            read()
            trees.append(np.array(rows))
        return cls(trees)

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        """Logarithm of the odds that each element belongs to the article."""
        if not self.trees:
            return np.where(rows[:, 3] > 0, -1.0, 1.0)
        total = np.zeros(len(rows))
        every = np.arange(len(rows))
        for tree in self.trees:
            at = np.zeros(len(rows), int)
            for _ in range(TREE_DEPTH):
                low = rows[every, tree[at, 0].astype(int)] <= tree[at, 1]
                at = np.where(low, tree[at, 2], tree[at, 3]).astype(int)
            total += tree[at, 4]
        return 2 * total


def main_text(nodes: list[Node], odds: np.ndarray) -> str:
    """Text of the labelling with the highest likelihood in which nothing below a left-out element is kept."""
    gain = odds.copy()
    for i in range(len(nodes) - 1, 0, -1):
        if gain[i] > 0:
            gain[nodes[i].parent] += gain[i]
    blocks: list[str] = []
    # Pieces still to read, the next one last; None ends a block.
    waiting: list[str | int | None] = [None, *reversed(nodes[0].pieces)]
    line: list[str] = []
    while waiting:
        piece = waiting.pop()
        if isinstance(piece, str):
            line.append(piece)
            continue
        if block := " ".join("".join(line).split()):
            blocks.append(block)
        line = []
        if piece is not None and gain[piece] > 0:
            waiting += [None, *reversed(nodes[piece].pieces)]
    return "\n\n".join(blocks)


def fit(pages: DataFrame, sample_pages: int = SAMPLE_PAGES) -> NodeClassifier:
    """Learn from about ``sample_pages`` pages (page_id, html) that mark their article by tag or attribute.

    Without such pages, elements with tokens of surroundings are left out and all others kept.
    """
    ship_code(pages.sparkSession)
    count = pages.count()
    drawn = F.pmod(F.xxhash64("page_id", "html"), F.lit(1 << 30)) < int((1 << 30) * min(1.0, sample_pages / max(count, 1)))

    def examples(batches):
        for batch in batches:
            for page in batch["html"]:
                nodes = parse(page or "")
                rows = features(nodes)
                label = labels(nodes, rows)
                if label is not None:
                    bare = rows.copy()
                    bare[:, _TOKEN_COLUMNS] = 0
                    yield pd.DataFrame({"label": np.tile(label, 2), "row": list(np.concatenate([rows, bare]))})

    found = cut(pages.filter(drawn).select("html").mapInPandas(examples, "label double, row array<double>"))
    if found.select("label").distinct().count() < 2:
        return NodeClassifier([])
    # One partition: the sample is small and bounded, and each boosting step is a job of its own.
    training = found.select("label", array_to_vector("row").alias("features")).coalesce(1).cache()
    model = GBTClassifier(maxIter=TREES, maxDepth=TREE_DEPTH, seed=1).fit(training)
    training.unpersist()
    return NodeClassifier.from_model(model)


def extract_text(pages: DataFrame, classifier: NodeClassifier) -> DataFrame:
    """Add ``text`` to ``pages``: the article's blocks in page order, two line breaks between them.

    Character references are decoded and white space within a block becomes one
    blank. A null, empty or article-less page has an empty text. An existing
    column ``text`` is replaced.
    """
    ship_code(pages.sparkSession)
    shared = pages.sparkSession.sparkContext.broadcast(classifier)

    @F.pandas_udf("string")
    def extract(page: pd.Series) -> pd.Series:
        out: list[str] = []
        for start in range(0, len(page), 256):
            parsed = [parse(p or "") for p in page.iloc[start : start + 256]]
            rows = [features(nodes) for nodes in parsed]
            odds = np.split(shared.value.log_odds(np.concatenate(rows)), np.cumsum([len(r) for r in rows])[:-1])
            out += [main_text(nodes, o) for nodes, o in zip(parsed, odds, strict=True)]
        return pd.Series(out, dtype=object)

    return pages.withColumn("text", extract("html"))
