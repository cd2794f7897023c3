"""Web pages as trees of block elements, with the statistics that tell article text from the rest."""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np

INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label map mark meter nobr output "
             "picture q ruby rt rp s samp small source span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never shown as text.
MUTED = set("button canvas datalist iframe math noscript object script select style svg template textarea title".split())
CONTROLS = {"button", "input", "select", "textarea"}
#: An element that starts closes an open one of the first kind, unless one of the second lies between.
CLOSES = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr"}, {"table"}),
          "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}

TAGS = [{"nav", "menu"}, {"header"}, {"footer"}, {"aside"}, {"form", "fieldset"}, {"article", "main"}, {"section", "div", "center"}, {"p"},
        {"h1", "h2", "h3", "h4", "h5", "h6"}, {"ul", "ol", "dl"}, {"li", "dt", "dd"}, {"table", "tbody", "tr", "td", "th"},
        {"blockquote", "pre", "figure", "figcaption"}]
#: Words of class, id and role attributes, by what they are used to name.
NAMES = [set(words.split()) for words in (
    "nav navigation navbar menu breadcrumb breadcrumbs pagination pager toc tabs links",
    "ad ads adv advert adverts advertisement sponsor sponsored promo promotion banner outbrain taboola",
    "comment comments disqus reply replies respond discussion reactions",
    "cookie cookies consent notice alert newsletter subscribe subscription popup modal overlay paywall gdpr login signup",
    "sidebar side aside widget widgets related recommended recommendations share sharing social trending popular more tags rail",
    "header footer masthead copyright legal topbar bottom logo branding colophon search contentinfo",
    "article content post entry main body story text blog page single hentry")]
FRAME = {"nav", "menu", "header", "footer", "aside", "form"}
_NAME = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_SENTENCE = re.compile("[.,;:!?。、，]")


class Page(HTMLParser):
    """Block elements of one page in order, and its runs of text, each within one element."""

    def __init__(self, html: str | None):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.names, self.marked = ["html"], [-1], [frozenset()], [False]
        self.elements, self.controls, self.links = [1], [0], [0]
        self.open, self.link, self.muted, self.depth_muted = [0], None, None, 0
        self.runs: list[tuple[int, list[str]]] = [(0, [])]
        self.feed(html or "")
        self.close()
        joined = ((node, " ".join("".join(pieces).split())) for node, pieces in self.runs)
        self.texts = [(node, text) for node, text in joined if text]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        node = self.open[-1]
        if tag in CONTROLS:
            self.controls[node] += 1
        if tag in MUTED and self.muted in (None, tag):
            self.muted, self.depth_muted = tag, self.depth_muted + 1
        if self.muted or tag in ("html", "body", "head"):
            return
        if tag in INLINE or tag in VOID:
            self.elements[node] += 1
            if tag == "a":
                self.link = len(self.open)
            elif tag == "br":
                self.runs[-1][1].append(" ")
            elif tag == "hr":
                self.runs.append((node, []))
            return
        if self.tags[node] == "p":
            self._leave(len(self.open) - 1)
        closed, bounds = CLOSES.get(tag, ((), ()))
        for at in range(len(self.open) - 1, 0, -1):
            if not closed or self.tags[self.open[at]] in bounds:
                break
            if self.tags[self.open[at]] in closed:
                self._leave(at)
                break
        found = dict(attrs)
        self.parents.append(self.open[-1])
        self.open.append(len(self.tags))
        self.tags.append(tag)
        self.names.append(frozenset(w.lower() for key in ("class", "id", "role") for w in _NAME.findall(found.get(key) or "")))
        self.marked.append("data-main-text" in found)
        self.elements.append(1)
        self.controls.append(0)
        self.links.append(0)
        self.runs.append((self.open[-1], []))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in MUTED:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag == self.muted:
            self.depth_muted -= 1
            if not self.depth_muted:
                self.muted = None
        elif tag == "a":
            self.link = None
        elif self.muted is None and tag not in INLINE and tag not in VOID:
            for at in range(len(self.open) - 1, 0, -1):
                if self.tags[self.open[at]] == tag:
                    self._leave(at)
                    break

    def _leave(self, at: int) -> None:
        """Close open elements from place ``at`` on."""
        del self.open[at:]
        if self.link and self.link > at:
            self.link = None
        self.runs.append((self.open[-1], []))

    def handle_data(self, data: str) -> None:
        if self.muted is None:
            self.runs[-1][1].append(data)
            if self.link:
                self.links[self.open[-1]] += len(data.strip())


class Trees:
    """Elements of several pages as arrays; parents stand before their children."""

    def __init__(self, pages: list[Page]):
        sizes = [len(p.tags) for p in pages]
        self.first = np.concatenate(([0], np.cumsum(sizes))).astype(np.int64)
        self.page = np.repeat(np.arange(len(pages)), sizes)
        parents = np.array([at for p in pages for at in p.parents], np.int64)
        self.parent = np.where(parents < 0, -1, parents + self.first[self.page])
        self.depth = np.zeros(len(parents), np.int64)
        for page, first in zip(pages, self.first):
            own = [0] * len(page.tags)
            for node in range(1, len(own)):
                own[node] = own[page.parents[node]] + 1
            self.depth[first:first + len(own)] = own
        order = np.argsort(self.depth, kind="stable")
        self.levels = np.split(order, np.searchsorted(self.depth[order], np.arange(1, self.depth.max(initial=0) + 1)))

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sums over every element and all below it."""
        values = values.copy()
        for level in reversed(self.levels[1:]):
            np.add.at(values, self.parent[level], values[level])
        return values

    def inherited(self, flags: np.ndarray) -> np.ndarray:
        """Whether any element above has the flag."""
        above = np.zeros_like(flags)
        for level in self.levels[1:]:
            above[level] = above[self.parent[level]] | flags[self.parent[level]]
        return above

    def likeliest_selection(self, log_odds: np.ndarray) -> np.ndarray:
        """The likeliest selection in which no element stands below one left out.

        ``log_odds`` tell how likely an element is to be kept if its parent is.
        """
        kept, left_out = -np.logaddexp(0, -log_odds), -np.logaddexp(0, log_odds)
        for level in reversed(self.levels[1:]):
            np.add.at(kept, self.parent[level], np.maximum(kept[level], left_out[level]))
        chosen = self.depth == 0
        for level in self.levels[1:]:
            chosen[level] = chosen[self.parent[level]] & (kept[level] > left_out[level])
        return chosen


def features(pages: list[Page], trees: Trees) -> np.ndarray:
    """One row per element: its own tag and names, those above it, its subtree, its siblings and its place."""
    n = len(trees.page)
    chars, marks, runs = np.zeros((3, n))
    before = np.zeros(n)
    for page, first in zip(pages, trees.first):
        seen, at = 0, 0
        starts = np.zeros(len(page.tags))
        for node, text in page.texts:
            starts[at:node + 1] = seen
            at = max(at, node + 1)
            chars[first + node] += len(text)
            marks[first + node] += len(_SENTENCE.findall(text))
            runs[first + node] += 1
            seen += len(text)
        starts[at:] = seen
        before[first:first + len(starts)] = starts / max(seen, 1)
    gather = lambda name: np.array([value for page in pages for value in getattr(page, name)])
    tags, names = [t for p in pages for t in p.tags], [w for p in pages for w in p.names]
    kinds = np.array([[tag in group for group in TAGS] for tag in tags])
    named = np.array([[not group.isdisjoint(own) for group in NAMES] for own in names])
    above = trees.inherited(np.hstack([kinds[:, :6], named]))

    text, links, elements, controls, marks, runs, paragraphs = trees.totals(np.stack([
        chars, gather("links"), gather("elements"), gather("controls"), marks, runs, kinds[:, 7] * (chars > 0)], axis=1)).T
    up = np.maximum(trees.parent, 0)
    below = trees.parent >= 0
    children = np.bincount(up[below], minlength=n)
    codes = np.unique(np.array(tags), return_inverse=True)[1]
    _, kind, alike = np.unique(up * (codes.max() + 1) + codes, return_inverse=True, return_counts=True)
    place = np.zeros(n)
    order = np.argsort(up[below], kind="stable")
    nodes, parents = np.flatnonzero(below)[order], up[below][order]
    place[nodes] = np.arange(len(nodes)) - np.searchsorted(parents, parents)
    share = lambda part, whole: part / np.maximum(whole, 1)
    subtree = np.stack([np.log1p(text), share(links, text), share(text, elements), 100 * share(marks, text), share(text, runs), np.log1p(paragraphs)], axis=1)
    siblings = np.maximum(children[up], 1)
    return np.hstack([
        kinds, named, above, subtree, subtree[up],
        np.stack([trees.depth, np.log1p(chars), share(text, text[trees.first[trees.page]]), np.log1p(elements), np.minimum(controls, 9),
                  siblings, place / siblings, alike[kind] / siblings, share(text, text[up]), before], axis=1)]).astype(np.float32)
