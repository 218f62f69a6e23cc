"""Labelled pages to learn from: made-up texts set in the layouts that web pages have.

Real pages come without labels. These pages are put together from the parts that
pages are made of, so it is known which of their text is the article. Names,
elements, order and lengths vary; often a part has no telling name at all, so a
model has to weigh text density, links and neighbours too.
"""

from __future__ import annotations

import random

MARK = "\ue000"   # stands in every piece of article text; a private character that pages do not use

# Kinds of parts around and inside an article: usual elements and class names, and how their text looks.
PARTS = {
    "menu": ("nav div ul", "nav menu navbar main-menu breadcrumbs", "links"),
    "header": ("header div", "header site-header masthead top-bar", "short"),
    "footer": ("footer div", "footer site-footer copyright legal", "short"),
    "sidebar": ("aside div section", "sidebar widget related-posts right-rail popular", "teasers"),
    "notice": ("div section p", "cookie-notice alert consent newsletter-signup modal", "prose"),
    "advert": ("div aside section p", "ad advert ads-top banner sponsored promo", "prose"),
    "form": ("form div", "login-form subscribe search signup", "form"),
    "comments": ("section div ol", "comments comment-list disqus reader-comments discussion", "comments"),
    "share": ("div ul", "share social-links follow-us", "links"),
}
SYLLABLES = "an ba der el fi ga hon it jo ka lim mar no or pe qua ri sol ta ur ve wo xi yen zu the of".split()


class Layout:
    """Makes pages from one random number generator."""

    def __init__(self, seed: int):
        self.draw = random.Random(seed)

    def words(self, count: int, mark: str = "") -> str:
        draw = self.draw
        out = ["".join(draw.choices(SYLLABLES, k=draw.randint(1, 3))) + draw.choice(["", "", "", "", "", ",", "."]) for _ in range(count)]
        return mark + " ".join(out).capitalize() + draw.choice([".", ".", ".", ""])

    def element(self, tag: str, name: str | None, inner: str, telling: bool = False) -> str:
        """An element; unless it must be ``telling``, its name is at times missing or meaningless."""
        kind = 1.0 if telling else self.draw.random()
        if name is None or kind < 0.25:
            attribute = ""
        elif kind < 0.35:
            attribute = f' class="c{self.draw.randrange(999)}"'
        else:
            attribute = f' {self.draw.choice(["class", "class", "id"])}="{name}"'
        return f"<{tag}{attribute}>{inner}</{tag}>"

    def part(self, kind: str) -> str:
        draw = self.draw
        tags, names, look = PARTS[kind]
        tag, name = draw.choice(tags.split()), draw.choice(names.split())
        if tag == "div" and draw.random() < 0.3 and kind != "menu":
            name = kind
        links = [f'<a href="/{k}">{self.words(draw.randint(1, 3))}</a>' for k in range(draw.randint(3, 12))]
        if look == "links":
            item = "li" if draw.random() < 0.7 or tag == "ul" else "span"
            inner = "".join(f"<{item}>{link}</{item}>" for link in links)
            inner = f"<ul>{inner}</ul>" if item == "li" and tag != "ul" else inner
        elif look == "teasers":
            inner = f"<h3>{self.words(2)}</h3>" + "".join(f"<div>{link} {self.words(draw.randint(0, 12))}</div>" for link in links)
        elif look == "comments":
            item = "li" if tag == "ol" else "div"
            inner = "".join(self.element(item, "comment", f"<b>{self.words(1)}</b><p>{self.words(draw.randint(2, 60))}</p>")
                            for _ in range(draw.randint(1, 8)))
        elif look == "form":
            inner = f'<label>{self.words(2)}</label><input type="text"><p>{self.words(draw.randint(2, 20))}</p><button>{self.words(1)}</button>'
        elif look == "short":
            inner = self.words(draw.randint(2, 30)) + (" ".join(links) if draw.random() < 0.5 else "")
        else:
            inner = self.words(draw.randint(3, 40))
        return f"<{tag}>{inner}</{tag}>" if tag in ("nav", "footer", "aside") and draw.random() < 0.6 else \
            self.element(tag, name, inner, telling=look == "prose")   # nothing else tells prose from that of the article

    def article(self) -> str:
        draw = self.draw
        blocks = [f"<h1>{self.words(draw.choice([1, 1, 3, 6, 12]), MARK)}</h1>"] if draw.random() < 0.8 else []
        if blocks and draw.random() < 0.2:
            blocks[0] = f"<header>{blocks[0]}</header>"
        size = draw.choice([2, 20, 60, 150])
        for _ in range(draw.choice([1, 1, 2, 4, 8, 20])):
            text = self.words(draw.randint(1, size), MARK)
            kind = draw.random()
            if kind < 0.1:
                text = f"<b>{text}<br>"
            elif kind < 0.2:
                text += f' <a href="/x">{self.words(2, MARK)}</a> {self.words(draw.randint(1, 9), MARK)}'
            if kind > 0.95:
                blocks.append("<ul>" + "".join(f"<li>{self.words(draw.randint(2, 15), MARK)}</li>" for _ in range(4)) + "</ul>")
            elif kind > 0.92:
                blocks.append("<table>" + "".join(f"<tr><td>{self.words(2, MARK)}</td><td>{self.words(3, MARK)}</td></tr>" for _ in range(4)) + "</table>")
            elif kind > 0.88:
                blocks.append(f"<h2>{self.words(draw.randint(1, 6), MARK)}</h2>")
            elif kind > 0.85:
                blocks.append(f"<blockquote>{text}</blockquote>")
            else:
                blocks.append(f"<p>{text}" + ("</p>" if draw.random() < 0.9 else ""))
        for kind in ("advert", "share", "sidebar", "form", "notice"):
            if draw.random() < 0.12:
                blocks.insert(draw.randint(0, len(blocks)), self.part(kind))
        if draw.random() < 0.15:
            blocks.append(self.part("comments"))
        inner = "".join(blocks)
        if draw.random() < 0.4:
            inner = self.element("div", draw.choice("content entry-content post-body article-text story".split()), inner)
        return self.element(*draw.choice([("article", None), ("article", "post"), ("main", None), ("div", "content"), ("div", "article"),
                                          ("section", "main-content"), ("div", "post"), ("div", None)]), inner)

    def page(self) -> str:
        draw = self.draw
        before = [k for k in ("header", "menu", "notice", "advert", "form", "share", "sidebar") if draw.random() < (0.6 if k in ("header", "menu") else 0.25)]
        after = [k for k in ("share", "comments", "sidebar", "advert", "form", "menu", "notice", "footer") if draw.random() < (0.7 if k == "footer" else 0.25)]
        draw.shuffle(before)
        body = "".join([*map(self.part, before), self.article(), *map(self.part, after)])
        if draw.random() < 0.3:
            body = self.element("div", draw.choice(["page", "wrapper", "container"]), body)
        return f"<html><head><title>{self.words(5)}</title></head><body>{body}</body></html>"
