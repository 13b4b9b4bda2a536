"""Main text of web pages by a graphical model over the DOM tree.

Every block element is a node that is either main text or not. Its tag, the words of
its class, id and role, its length and its links speak for one or the other, and
potentials between parent and child carry that evidence along the tree. Sum-product
messages, first upward, then downward, give each node's exact marginal. The weights
maximize the likelihood of labelled pages.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from html import unescape
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm import tables

#: Elements whose content is never text of the page.
SILENT = "script style title textarea template noscript iframe select svg math object xmp".split()
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that belong to the line of text around them.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var".split())
#: An open element that ends when one of these begins, up to an element that keeps it apart.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}
#: Elements that leave an open paragraph open.
WITHIN_P = INLINE | VOID - {"hr"} | {"button"}
P_SCOPE = frozenset("button td th caption table html".split())
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(?:svg|math)\b(?:[^>"']++|"[^"]*+"|'[^']*+')*+(?<=/)>"""  # empty, without an end tag
    r"|<(" + "|".join(SILENT) + r")\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*+)>|<[!?/][^>]*>""",
    re.S | re.I,
)
ATTRIBUTE = re.compile(r"""([\w-]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""")
WORD = re.compile(r"[a-z]+")
#: Steps of the fit, and the strength that holds weights near zero.
FIT_STEPS, PENALTY = 400, 0.02


class Page:
    """The block elements of one page, parents first, and its text in order."""

    def __init__(self, html: str):
        self.parent, self.depth, self.kind = [-1], [0], [("#page", "")]
        self.chars, self.linked = [0], [0]
        self.text: list[tuple[int, str]] = []
        self._read(html)

    def _read(self, html: str) -> None:
        open_tags, open_nodes, links, at = ["html"], [0], 0, 0
        text = self.text

        def say(piece: str) -> None:
            node = open_nodes[-1]
            text.append((node, unescape(piece) if "&" in piece else piece))
            size = len(piece)
            self.chars[node] += size
            if links:
                self.linked[node] += size

        def close(i: int) -> None:
            nonlocal links
            links -= open_tags[i:].count("a")
            del open_tags[i:], open_nodes[i:]
            text.append((open_nodes[-1], " "))

        for m in MARKUP.finditer(html):
            if m.start() > at:
                say(html[at : m.start()])
            at = m.end()
            tag = m[3]
            if not tag:
                continue
            tag = tag.lower()
            if m[2]:
                if tag in open_tags[1:]:
                    i = len(open_tags) - 1 - open_tags[::-1].index(tag)
                    if tag in INLINE:  # ends only inside its own block
                        if open_nodes[i] == open_nodes[-1]:
                            links -= tag == "a"
                            del open_tags[i], open_nodes[i]
                    else:
                        close(i)
                continue
            if tag in VOID:
                text.append((open_nodes[-1], " " if tag in ("br", "hr") else ""))
                continue
            if tag in INLINE:
                links += tag == "a"
                open_tags.append(tag)
                open_nodes.append(open_nodes[-1])
                continue
            if tag not in WITHIN_P:
                self._end(open_tags, {"p"}, P_SCOPE, close)
            if tag in ENDS:
                self._end(open_tags, *ENDS[tag], close)
            if tag in ("html", "body"):
                continue
            self.parent.append(open_nodes[-1])
            self.depth.append(self.depth[open_nodes[-1]] + 1)
            self.kind.append((tag, m[4]))
            self.chars.append(0)
            self.linked.append(0)
            open_tags.append(tag)
            open_nodes.append(len(self.parent) - 1)
            text.append((open_nodes[-1], " "))
        if at < len(html):
            say(html[at:])

    @staticmethod
    def _end(open_tags: list[str], tags: set[str], scope: set[str] | frozenset[str], close) -> None:
        """Close the outermost of ``tags`` that is open within ``scope``."""
        found = None
        for i in range(len(open_tags) - 1, 0, -1):
            if open_tags[i] in scope:
                break
            if open_tags[i] in tags:
                found = i
        if found is not None:
            close(found)

    def kept(self, main: np.ndarray) -> str:
        """Text of the nodes that are main text: white space as one space, blocks joined by one."""
        return " ".join("".join(t if main[n] else " " for n, t in self.text).split())


@lru_cache(maxsize=1 << 14)
def hints(tag: str, attributes: str) -> tuple[str, ...]:
    """What an element's tag and attributes say."""
    found = {f"<{tag}>"}
    if "=" in attributes or "hidden" in attributes:
        for name, a, b, c in ATTRIBUTE.findall(attributes):
            name, value = name.lower(), (a or b or c).lower()
            if name in ("class", "id"):
                found.update(WORD.findall(value))
            elif name == "role":
                found.add(f"role={value}")
            elif name == "style" and "display:none" in value.replace(" ", "") or name == "aria-hidden" and value == "true":
                found.add("hidden")
        if re.search(r"(^|\s)hidden(\s|=|/|$)", attributes, re.I):
            found.add("hidden")
    return tuple(sorted(found))


def shape(chars: int, linked: int) -> str:
    """What the length of a node's own text and its share of links say."""
    if not chars:
        return "empty"
    return ("short" if chars < 40 else "line" if chars < 200 else "long") + (" links" if 2 * linked > chars else "")


def marginals(parent: np.ndarray, depth: np.ndarray, score: np.ndarray, pair: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each node's chance to be main text, and the mean joint table of parent and child.

    ``score`` holds each node's own log odds and ``pair[a, b]`` the log potential of a
    parent in state a with a child in state b; roots have parent -1.
    """
    n = len(parent)
    own = np.zeros((n, 2))
    own[:, 1] = score
    up, message, down = np.zeros((n, 2)), np.zeros((n, 2)), np.zeros((n, 2))
    order = np.argsort(depth, kind="stable")
    levels = np.split(order, np.flatnonzero(np.diff(depth[order])) + 1)
    for nodes in levels[:0:-1]:  # leaves first
        inner = (own + up)[nodes] if len(levels) < 64 else own[nodes] + up[nodes]
        message[nodes] = np.logaddexp(pair[:, 0] + inner[:, :1], pair[:, 1] + inner[:, 1:])
        np.add.at(up, parent[nodes], message[nodes])
    for nodes in levels[1:]:
        rest = own[parent[nodes]] + up[parent[nodes]] + down[parent[nodes]] - message[nodes]
        down[nodes] = np.logaddexp(pair[0] + rest[:, :1], pair[1] + rest[:, 1:])
    belief = own + up + down
    child = np.flatnonzero(parent >= 0)
    rest = belief[parent[child]] - message[child]
    joint = rest[:, :, None] + pair + (own + up)[child][:, None, :]
    joint = np.exp(joint - joint.max(axis=(1, 2), keepdims=True))
    joint /= joint.sum(axis=(1, 2), keepdims=True)
    return 1 / (1 + np.exp(np.clip(belief[:, 0] - belief[:, 1], -700, 700))), joint.sum(axis=0)


def _forest(pages: list[Page]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Parents and depths of all pages' nodes in a row, and where each page begins."""
    sizes = np.array([len(p.parent) for p in pages])
    starts = np.cumsum(sizes) - sizes
    parent = np.concatenate([np.array(p.parent) for p in pages])
    return np.where(parent >= 0, parent + np.repeat(starts, sizes), -1), np.concatenate([np.array(p.depth) for p in pages]), starts


class ContentModel:
    """Weights of the hints, and the potentials between parent and child."""

    def __init__(self, weights: dict[str, float], pair: np.ndarray):
        self.weights, self.pair = weights, pair

    @classmethod
    def fit(cls, pages: list[Page], labels: list[np.ndarray]) -> ContentModel:
        """Fit to pages whose nodes are labelled 1 (main text) or 0."""
        parent, depth, _ = _forest(pages)
        truth = np.concatenate(labels).astype(float)
        names: dict[str, int] = {}
        node, hint = [], []
        for i, (kind, chars, linked) in enumerate((k, c, a) for p in pages for k, c, a in zip(p.kind, p.chars, p.linked, strict=True)):
            for name in (*hints(*kind), shape(chars, linked)):
                node.append(i)
                hint.append(names.setdefault(name, len(names)))
        child = np.flatnonzero(parent >= 0)
        seen = np.zeros((2, 2))
        np.add.at(seen, (truth[parent[child]].astype(int), truth[child].astype(int)), 1)
        weights, pair = np.zeros(len(names)), np.zeros((2, 2))
        slopes = [np.full(len(names), 1e-8), np.full((2, 2), 1e-8)]
        for _ in range(FIT_STEPS):
            main, joint = marginals(parent, depth, np.bincount(node, weights[hint], len(parent)), pair)
            for value, slope, total in ((weights, np.bincount(hint, (truth - main)[node]), slopes[0]), (pair, seen - joint, slopes[1])):
                slope = slope - PENALTY * value
                total += slope**2
                value += 0.5 * slope / np.sqrt(total)
        return cls(dict(zip(names, weights.tolist(), strict=True)), pair)

    def extract(self, htmls: list[str | None]) -> list[str]:
        """Main text of each page; a null or empty page has none."""
        pages = [Page(h or "") for h in htmls]
        if not pages:
            return []
        parent, depth, starts = _forest(pages)
        get, known = self.weights.get, {}
        score = []
        for p in pages:
            for kind, chars, linked in zip(p.kind, p.chars, p.linked, strict=True):
                if (s := known.get(kind)) is None:
                    s = known[kind] = sum(get(h, 0.0) for h in hints(*kind))
                score.append(s + get(shape(chars, linked), 0.0))
        main = marginals(parent, depth, np.array(score), self.pair)[0] > 0.5
        return [p.kept(main[s : s + len(p.parent)].tolist()) for p, s in zip(pages, starts.tolist(), strict=True)]


def labelled_page(html: str) -> tuple[Page, np.ndarray]:
    """A page and its nodes' labels, from the nearest ``data-main`` mark at or above each node, or on the body."""
    page = Page(html)
    labels = np.full(len(page.parent), float(bool(re.search(r'<body data-main="yes"', html))))
    for i, (_, attributes) in enumerate(page.kind):
        mark = re.search(r'data-main="(yes|no)"', attributes)
        labels[i] = mark[1] == "yes" if mark else labels[page.parent[i]] if i else labels[0]
    page.kind = [(tag, re.sub(r'\s*data-main="\w+"', "", a)) for tag, a in page.kind]
    return page, labels


def trained(source: str | None = None) -> ContentModel:
    """The model fitted to labelled layouts: those of the library, or ``source`` in the same form.

    Each layout is learned a second time with the names taken off its main elements, since
    the pages of the web name theirs in more ways than any list has.
    """
    text = source or resources.files("tickwise.llm").joinpath("labelled_pages.html").read_text(encoding="utf-8")
    filled = re.sub(r"\{(\d+)\}", lambda m: " ".join(["words"] * int(m[1])), text)
    layouts = filled.split("<!-- page -->")[1:]
    layouts += [re.sub(r'<(\w+) [^>]*data-main="yes">', r'<\1 data-main="yes">', p) for p in layouts]
    pages, labels = zip(*map(labelled_page, layouts), strict=True)
    return ContentModel.fit(list(pages), list(labels))


def extract_text(pages: DataFrame, model: ContentModel, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """One row per page: key, url, text and n_chars.

    Null markup or a page without main text gives an empty text. Rows are handled one by
    one, repeated ones alike; other columns are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = model.extract(batch.column(2).to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string()), pa.array(list(map(len, texts)), pa.int64())], names=["key", "url", "text", "n_chars"])

    kind = pages.schema[key].dataType.simpleString()
    rows = pages.select(F.col(key).alias("key"), F.col(url).cast("string").alias("url"), F.col(html).cast("string").alias("html"))
    return rows.mapInArrow(run, f"key {kind}, url string, text string, n_chars long").withColumnsRenamed({"key": key, "url": url})


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return extract_text(tables.read(spark, folder, "pages"), trained())
