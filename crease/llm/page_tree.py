"""Trees of web pages: their elements, what describes each of them, and the text that they hold."""

from __future__ import annotations

import html
import re

import numpy as np

# A comment, a declaration or a tag; quoted values may hold ">". Quotes left open end at the next ">".
_VALUE = r"""(?:[^>"']|"[^"]{0,5000}"|'[^']{0,5000}')*+"""
TAG = re.compile(rf"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)({_VALUE}>|[^>]*>)|<[!?/][^>]*>", re.S)
ATTRIBUTE = re.compile(r"""(?:^|\s)(class|id|role|aria-label|itemprop|hidden)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]*))?""", re.I)
TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# elements whose content is never text of the page
HIDDEN = frozenset("head script style template noscript svg iframe object select textarea button title".split())
RAW = frozenset("script style textarea title iframe noscript".split())   # their content holds no tags
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
                   "strong sub sup time tt u var".split())
IN_HEAD = frozenset("base link meta noscript script style template title".split())   # any other element ends the head
# elements that end an open paragraph, and those that end an open one of their own kind
BLOCKS = frozenset("address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
                   "header hr main menu nav ol p pre section table ul".split())
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
        "tbody": {"tr", "td", "th", "thead", "tbody"}}
HOLDS = frozenset("ul ol dl table body html article section div td th".split())   # an open element inside these is not looked for outside

TAG_GROUPS = {name: k for k, names in enumerate((
    "article", "main", "section", "div", "p", "h1", "h2 h3 h4 h5 h6", "ul ol li menu", "nav footer aside form fieldset", "header",
    "table tbody thead tr td th", "blockquote pre", "figure figcaption", "dl dt dd")) for name in names.split()}
# Words in class names and ids that tell what an element is for.
WORD_GROUPS = {word: k for k, words in enumerate((
    "article content post entry main body story text prose",
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager tabs skip toc",
    "header footer masthead topbar bottom copyright legal branding logo site",
    "sidebar aside widget widgets related recommended popular trending teaser rail more tags",
    "ad ads advert adverts advertisement sponsor sponsored banner promo promoted promotion affiliate",
    "cookie cookies consent gdpr notice alert modal popup overlay subscribe newsletter signup paywall login",
    "comment comments disqus reply replies respond discussion reader readers feedback",
    "share sharing social follow likes")) for word in words.split()}

N_TAGS, N_WORDS = max(TAG_GROUPS.values()) + 1, max(WORD_GROUPS.values()) + 1
MEASURES = ("depth", "text", "page_share", "link_density", "text_per_element", "own_text", "stops", "children", "siblings", "place",
            "parent_share", "largest_sibling", "before", "alike")
FEATURES = [*MEASURES, *[f"tag_{k}" for k in range(N_TAGS)], *[f"word_{k}" for k in range(N_WORDS)], *[f"above_{k}" for k in range(N_WORDS)]]


class Page:
    """The elements of one page in page order, each with its parent, and the page's text in pieces.

    Elements that only format words, such as links without a class, belong to
    the element around them. ``pieces`` are pairs of an element and its text;
    element -1 marks where one block ends and another begins.
    """

    def __init__(self, source: str):
        self.tags, self.parents, self.words = ["html"], [-1], [0]
        self.own, self.linked, self.stops = [0], [0], [0]
        self.pieces: list[tuple[int, str]] = []
        self._read(source)

    def _add(self, tag: str, parent: int, attributes: str) -> int:
        words = 0
        if "=" in attributes:
            for _, value in ATTRIBUTE.findall(attributes):
                for token in TOKEN.findall(value):
                    group = WORD_GROUPS.get(token.lower())
                    if group is not None:
                        words |= 1 << group
        self.tags.append(tag)
        self.parents.append(parent)
        self.words.append(words)
        self.own.append(0)
        self.linked.append(0)
        self.stops.append(0)
        return len(self.tags) - 1

    def _text(self, node: int, text: str, links: int) -> None:
        self.pieces.append((node, text))
        size = len(text) if not text.isspace() else 0
        self.own[node] += size
        self.stops[node] += text.count(".") + text.count(",")
        if links:
            self.linked[node] += size

    def _read(self, source: str) -> None:
        open_: list[tuple[str, int]] = [("html", 0)]   # names of open elements and the node each belongs to
        count = {"html": 1}
        hidden = links = 0

        def close(upto: int) -> None:
            nonlocal hidden, links
            while len(open_) > upto:
                name, _ = open_.pop()
                count[name] -= 1
                hidden -= name in HIDDEN
                links -= name == "a"

        def end_open(names: frozenset | set) -> None:
            if any(count.get(name) for name in names):
                for k in range(len(open_) - 1, 0, -1):
                    if open_[k][0] in names:
                        return close(k)
                    if open_[k][0] in HOLDS:
                        return None
            return None

        at, paragraph = 0, frozenset(["p"])
        while True:
            tag = TAG.search(source, at)
            text = source[at: tag.start() if tag else len(source)]
            if text and not hidden:
                self._text(open_[-1][1], html.unescape(text) if "&" in text else text, links)
            if not tag:
                return
            at = tag.end()
            if tag[2] is None:
                continue
            name = tag[2].lower()
            inline = name in INLINE
            if not inline:
                self.pieces.append((-1, " "))
            if tag[1]:
                if count.get(name) and name not in ("html", "body"):
                    close(next(k for k in range(len(open_) - 1, -1, -1) if open_[k][0] == name))
                continue
            if name in VOID or name == "html":
                continue
            if count.get("head") and name not in IN_HEAD:
                end_open(frozenset(["head"]))
            if name in BLOCKS:
                end_open(paragraph)
            elif name in ENDS:
                end_open(ENDS[name])
            node = open_[-1][1]
            if not inline or "class" in tag[3] or "id=" in tag[3]:
                node = self._add(name, node, tag[3])
            open_.append((name, node))
            count[name] = count.get(name, 0) + 1
            hidden += name in HIDDEN
            links += name == "a"
            if name in RAW:
                end = re.compile(rf"</{name}\b", re.I).search(source, at)
                at = end.start() if end else len(source)

    def features(self) -> np.ndarray:
        """One row for each element, with the columns of ``FEATURES``."""
        n = len(self.tags)
        parents = self.parents
        text, linked, stops, elements, children, largest, second = (
            list(self.own), list(self.linked), list(self.stops), [1] * n, [0] * n, [0] * n, [0] * n)
        for k in range(n - 1, 0, -1):
            up, size = parents[k], text[k]
            text[up] += size
            linked[up] += linked[k]
            stops[up] += stops[k]
            elements[up] += elements[k]
            children[up] += 1
            if size > largest[up]:
                largest[up], second[up] = size, largest[up]
            elif size > second[up]:
                second[up] = size
        depth, place, seen, before, inherited = [0] * n, [0] * n, [0] * n, [0] * n, [0] * n
        passed, alike, last = list(self.own), [0] * n, {}
        for k in range(1, n):
            up = parents[k]
            depth[k] = depth[up] + 1
            place[k] = seen[up]
            seen[up] += 1
            inherited[k] = inherited[up] | self.words[up]
            before[k] = before[up] + passed[up] - self.own[up]
            passed[up] += text[k]
            kind = (up, self.tags[k])
            alike[k] = last.get(kind, 0)
            last[kind] = alike[k] + 1
        up = np.maximum(np.array(parents), 0)
        text, own = np.array(text, float), np.array(self.own, float)
        whole = max(text[0], 1.0)
        rival = np.where(text == np.array(largest, float)[up], np.array(second, float)[up], np.array(largest, float)[up])
        words, above = np.array(self.words), np.array(inherited)
        columns = [
            np.array(depth, float), np.log1p(text), text / whole, np.array(linked) / np.maximum(text, 1), text / np.array(elements),
            np.log1p(own), 100 * np.array(stops) / np.maximum(text, 20), np.array(children, float), np.array(children, float)[up],
            np.array(place) / np.maximum(np.array(children)[up], 1), text / np.maximum(text[up], 1), np.log1p(rival) - np.log1p(text),
            np.array(before) / whole, np.array(alike, float)]
        tags = np.array([TAG_GROUPS.get(tag, -1) for tag in self.tags])
        columns += [(tags == k).astype(float) for k in range(N_TAGS)]
        columns += [(words >> k & 1).astype(float) for k in range(N_WORDS)]
        columns += [(above >> k & 1).astype(float) for k in range(N_WORDS)]
        return np.column_stack(columns)

    def text(self, kept: np.ndarray) -> str:
        """The text of the kept elements: blocks in page order, all white space as single spaces."""
        return " ".join("".join([text for node, text in self.pieces if node < 0 or kept[node]]).split())
