"""The main text of web pages by a tree-structured graphical model.

The block elements of a page and the texts in them are the nodes of a tree. Each node is part of the
frame (menus, notices, comments), part of the main text, or an open container that may hold both.
How likely each is follows from its tag, the words in its class and id, and a text's length and
share of links. Potentials between parent and child make neighbours agree. Messages passed up and
then down the tree give every node's exact marginal. The weights are counted on labelled pages:
those that mark their article themselves, with one ``article`` or ``main`` element.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playstar.llm import words as w

#: Elements whose content is never shown as text of the page. A head needs no end tag, and all text
#: that can be in it is in one of these.
HIDDEN = set("title script style template noscript svg math iframe object select textarea button canvas audio video map".split())
#: Those that last to the end of the page if nothing ends them, and those that may end in their own tag.
RAW, DRAWN = {"script", "style"}, {"svg", "math"}
#: Elements that start and end a block.
BLOCKS = set("address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul".split())
VOID = {"hr"}
#: What an element's start closes, if it is open and nothing of the second set lies between.
CLOSES = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "option": ({"option"}, set())}
CLOSES |= dict.fromkeys(("td", "th"), ({"td", "th"}, {"table"})) | {"tr": ({"tr"}, {"table"})} | dict.fromkeys(("thead", "tbody", "tfoot"), ({"thead", "tbody", "tfoot"}, {"table"}))
ARTICLE = {"article", "main"}
#: Elements whose names speak of the page around the text.
WHOLE = {"html", "body", "main"}
#: Elements that say nothing by themselves.
PLAIN = {"div", "section", "center"}
#: Elements, and words in a class, id or role, that frame the main text or interrupt it.
FRAME = set("nav aside footer menu dialog fieldset".split())
FRAME_WORDS = set("ad ads advert advertisement banner breadcrumb breadcrumbs comment comments contentinfo cookie cookies copyright disqus footer login menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended related replies search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
#: Names with one of these tell what a page has, as in ``has-sidebar``, not what an element is.
ABOUT_PAGE = set("has with no without enabled disabled".split())
TEXT_WORDS = set("article body content entry main post story text".split())

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<[/!?a-zA-Z][^>]*(?:>|\Z)""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)


class Tree:
    """The nodes of one or more pages; a page's first node is its own parent."""

    def __init__(self) -> None:
        self.parent: list[int] = []
        self.depth: list[int] = []
        self.features: list[tuple[str, ...]] = []
        self.texts: list[str | None] = []
        self.pages: list[int] = []  # where each page begins

    def node(self, parent: int, features: tuple[str, ...], text: str | None = None) -> int:
        self.parent.append(parent if parent >= 0 else len(self.parent))
        self.depth.append(self.depth[parent] + 1 if parent >= 0 else 0)
        self.features.append(features)
        self.texts.append(text)
        return len(self.parent) - 1

    def add_page(self, html: str) -> None:
        self.pages.append(len(self.parent))
        open_ = [("", self.node(-1, ("root",)))]
        parts: list[str] = []
        linked, in_link, at = 0, False, 0
        endless: set[str] = set()  # hidden elements that have no end tag in the rest of the page

        def end_block() -> None:
            nonlocal linked
            if text := " ".join(unescape("".join(parts)).split()):
                share = "links" if 2 * linked > len(text) else "some links" if linked else "no links"
                size = next(s for s in (20, 100, 400, 1 << 62) if len(text) < s)
                self.node(open_[-1][1], (f"share {share}", f"under {size}"), text)
            parts.clear()
            linked = 0

        while True:
            tag = _TAG.search(html, at)
            piece = html[at : tag.start() if tag else len(html)]
            parts.append(piece)
            linked += len(piece) * in_link
            if tag is None:
                break
            at = tag.end()
            if not tag[2]:
                continue
            name, ends = tag[2].lower(), bool(tag[1])
            if name in HIDDEN:
                if ends or name in endless or (name in DRAWN and tag[3].endswith("/")):
                    continue
                if close := re.compile(rf"</{name}\b[^>]*>", re.I).search(html, at):
                    at = close.end()
                elif name in RAW:
                    at = len(html)
                else:
                    endless.add(name)
            elif name == "a":
                in_link = not ends
            elif name == "br":
                parts.append(" ")
            elif name in BLOCKS:
                end_block()
                in_link = False
                if ends:
                    if any(name == other for other, _ in open_):
                        while open_.pop()[0] != name:
                            pass
                    continue
                closes, within = CLOSES.get(name, ({"p"}, {"table", "td", "th"}))
                for k in range(len(open_) - 1, 0, -1):
                    if open_[k][0] in closes:
                        del open_[k:]
                        break
                    if open_[k][0] in within:
                        break
                if name not in VOID:
                    open_.append((name, self.node(open_[-1][1], _element(name, tag[3]))))
        end_block()


def _element(name: str, attributes: str) -> tuple[str, ...]:
    """A name counts by its words, and ``comment-body`` is a comment. Where one name speaks for the main
    text and another for the frame, as in ``content sidebar-right``, that says little either way."""
    hints = set()
    for name_ in " ".join(_NAMES.findall(attributes)).replace('"', " ").replace("'", " ").lower().split() if attributes else ():
        named = set(re.split(r"[^a-z]+", name_))
        hints.add("plain" if named & ABOUT_PAGE else "frame" if named & FRAME_WORDS else "text" if named & TEXT_WORDS else "head" if "header" in named else "plain")
    hint = "both" if {"frame", "text"} <= hints else next((h for h in ("frame", "text", "head") if h in hints), "plain")
    if name in WHOLE:
        return (f"tag {name}",)
    return (f"named {hint}",) if name in PLAIN else (f"tag {name}", f"named {hint}")


IN_FRAME, IN_TEXT, OPEN = range(3)


class Weights(NamedTuple):
    features: dict[str, np.ndarray]  # the evidence of each for the three states, as logarithms
    pairs: np.ndarray  # of each child's state, given the parent's; for elements and for texts


FRAMED = 200  # more than many long paragraphs, as comments have them
#: What is known before a page is seen: evidence for the frame, for the main text and for a container.
KNOWN = {f"tag {name}": (FRAMED, 0, 0) for name in FRAME} | {"named frame": (FRAMED, 0, 0), "tag form": (6, 0, 0), "tag header": (2.5, 0, 0), "named head": (2.5, 0, 0)}
KNOWN |= {f"tag {name}": (0, 6, 0) for name in ARTICLE} | {"named text": (0, 6, 3), "named both": (0, 1, 1), "root": (0, 0, 6), "tag body": (0, 0, 6), "tag html": (0, 0, 6)}
NEVER = 1e-80  # what is in a frame belongs to it
#: Pairs of states counted before the first page: rows for parents, columns for children.
START = np.array([[[200, NEVER, NEVER], [20, 200, 0.1], [20, 20, 20]], [[200, NEVER, NEVER], [1, 200, 0.1], [10, 20, 0.1]]])
SURE = 20  # nodes with a feature from which its count weighs as much as what is known before
MOST = 1  # evidence of a counted feature, either way


def count_labels(tree: Tree) -> Counter:
    """Features and pairs of states on the pages that mark their article."""
    out: Counter = Counter()
    for begin, end in zip(tree.pages, [*tree.pages[1:], len(tree.parent)]):
        marked = [k for k in range(begin, end) if tree.features[k][0][4:] in ARTICLE]
        if len(marked) != 1:
            continue
        around = marked[0]
        containers = set()
        while around != begin:
            around = tree.parent[around]
            containers.add(around)
        states = {begin: OPEN}
        for k in range(begin, end):
            above = states[tree.parent[k]]
            frame = tree.features[k][0][4:] in FRAME or "named frame" in tree.features[k]
            states[k] = OPEN if k in containers or k == begin else IN_TEXT if k == marked[0] or (above == IN_TEXT and not frame) else IN_FRAME
            out[f"pair {int(tree.texts[k] is not None)}{above}{states[k]}"] += k > begin
            out.update(f"{states[k]}{name}" for name in tree.features[k])
    return out


def weights(counts: dict[str, int]) -> Weights:
    """The potentials that counts on labelled pages and prior knowledge give.

    A feature's evidence is how much more often nodes of one state have it than those of others. The
    more nodes have it, the more that counts beside what is known before.
    """
    pairs = START.copy()
    for at in np.ndindex(pairs.shape):
        pairs[at] += min(counts.get("pair {}{}{}".format(*at), 0), 200)
    table = {}
    for name in {name[1:] for name in counts if not name.startswith("pair")} | set(KNOWN):
        seen = np.array([counts.get(f"{state}{name}", 0) for state in range(3)], float)
        alike = [other for other in counts if other[1:].split(" ")[0] == name.split(" ")[0]]
        of = np.array([sum(counts[other] for other in alike if other[0] == str(state)) for state in range(3)], float)
        share = np.log((seen + 1) / (of + 10))
        trust = (n := sum(counts.get(f"{state}{name}", 0) for state in range(3))) / (n + SURE)
        table[name] = trust * np.clip(share - share.mean(), -MOST, MOST) + (1 - trust / 2) * np.array(KNOWN.get(name, (0, 0, 0)), float)
    return Weights(table, np.log(pairs / pairs.sum(2, keepdims=True)))


def marginals(tree: Tree, model: Weights) -> np.ndarray:
    """Each node's chance of being main text, by sum-product messages in both directions."""
    nothing = np.zeros(3)
    own = np.array([sum((model.features.get(name, nothing) for name in names), nothing) for names in tree.features]).reshape(-1, 3)
    parent, depth = np.array(tree.parent, np.int64), np.array(tree.depth, np.int64)
    pairs = model.pairs[np.array([text is not None for text in tree.texts], np.int64)]
    order = np.argsort(depth, kind="stable")
    levels = np.split(order, np.cumsum(np.bincount(depth))[:-1]) if len(order) else []
    up, message = own.copy(), np.zeros_like(own)
    for at in levels[:0:-1]:
        message[at] = np.logaddexp.reduce(up[at][:, None, :] + pairs[at], axis=2)
        np.add.at(up, parent[at], message[at])
    belief = up.copy()
    for at in levels[1:]:
        others = belief[parent[at]] - message[at]
        belief[at] = up[at] + np.logaddexp.reduce(others[:, :, None] + pairs[at], axis=1)
    return np.exp(belief[:, IN_TEXT] - np.logaddexp.reduce(belief, axis=1)) if len(belief) else np.empty(0)


def _parsed(pages: list[str | None]) -> Tree:
    tree = Tree()
    for html in pages:
        tree.add_page(html or "")
    return tree


def train(pages: DataFrame, key: str = "page_id", html: str = "html", sample: int = 2000) -> Weights:
    """Weights from at most ``sample`` pages, picked by a hash of their key."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(count_labels(_parsed(batch[html].tolist())).items(), columns=["name", "n"])

    # Only keys are put in order; then the pages of those that came first are read.
    first = w.settled(pages.select(F.xxhash64(key).alias("_hash"), key).distinct().orderBy("_hash", key).limit(sample).select(key))
    picked = pages.select(key, html).join(F.broadcast(first), key, "left_semi").select(html)
    rows = picked.mapInPandas(count, "name string, n bigint").groupBy("name").agg(F.sum("n").alias("n")).collect()
    return weights({r.name: r.n for r in rows})


def with_main_text(pages: DataFrame, model: Weights, html: str = "html", into: str = "text") -> DataFrame:
    """``pages`` with the main text in the column ``into``: one line for each block, in page order.

    Character references are decoded and white space in a block becomes one space. The text is
    empty for null or empty pages and for those without main text. A page that ends early, in a
    tag or with open elements, gives what it has.
    """

    def extract(column: pa.Array) -> pa.Array:
        tree = _parsed(column.to_pylist())
        kept = marginals(tree, model) > 0.5
        out = []
        for begin, end in zip(tree.pages, [*tree.pages[1:], len(tree.parent)]):
            out.append("\n".join(text for text, keep in zip(tree.texts[begin:end], kept[begin:end]) if text and keep))
        return pa.array(out, pa.string())

    return pages.withColumn(into, w.text_function(extract, "string")(html))
