"""Training pages of many layouts, filled with sentences of real pages.

Pages come without a mark of what their main text is.  These do: the text
blocks of the article carry the attribute ``data-main-text``.
"""

from __future__ import annotations

from html import escape
from random import Random

#: How sites name the parts of a page; an empty name leaves the part unnamed.
ARTICLE = ["article", "post", "entry-content", "content", "main", "story-body", "post-content", "articleBody", "text", "page-content", "", ""]
PARTS = {
    "menu": ["nav", "menu", "main-nav", "navbar", "breadcrumb", "pagination", "toc", ""],
    "advert": ["ad", "ads", "advert", "ad-slot", "sponsored", "promo", "banner", "promotion"],
    "notice": ["cookie-notice", "notice", "alert", "newsletter", "consent", "popup", "subscribe-box", "gdpr"],
    "side": ["sidebar", "related", "widget", "share", "social", "recommended", "popular-posts", "trending", "side"],
    "header": ["header", "site-header", "masthead", "topbar", "branding", ""],
    "footer": ["footer", "site-footer", "copyright", "legal", "colophon", ""],
    "comments": ["comments", "comment-list", "responses", "replies", "discussion", "disqus_thread"],
}
TAGS = {"menu": ["nav", "div", "ul"], "advert": ["div", "aside", "section"], "notice": ["div", "section", "p", "aside"], "side": ["aside", "div", "section"],
        "header": ["header", "div"], "footer": ["footer", "div"], "comments": ["section", "div", "ol"]}


class Layout:
    """One page made from ``sentences`` by the draws of ``random``."""

    def __init__(self, random: Random, sentences: list[str]):
        self.random, self.sentences = random, sentences

    def some(self, most: int) -> str:
        return escape(" ".join(self.random.choices(self.sentences, k=self.random.randint(1, most))))

    def short(self) -> str:
        words = self.random.choice(self.sentences).split()
        return escape(" ".join(words[:self.random.randint(1, 5)]))

    def links(self, most: int) -> str:
        items = [f'<a href="#">{self.short()}</a>' for _ in range(self.random.randint(1, most))]
        return self.random.choice([f"<ul>{''.join(f'<li>{i}</li>' for i in items)}</ul>", " | ".join(items), "".join(f"<div>{i}</div>" for i in items)])

    def form(self) -> str:
        return f'<form action="#"><label>{self.short()}</label><input name="q"><button>{self.short()}</button></form>'

    def part(self, kind: str) -> str:
        """A part that is not article text."""
        draw = self.random
        tag, name = draw.choice(TAGS[kind]), draw.choice(PARTS[kind])
        if not name and tag not in ("nav", "header", "footer"):
            name = PARTS[kind][0]
        if kind == "comments":
            reader = lambda: f'<{draw.choice(["p", "div"])}><b>{self.short()}</b></p><p>{self.some(4)}</p>'
            inner = f"<h3>{self.short()}</h3>" + "".join(
                f'<{t} class="{draw.choice(["comment", "reply", "comment-body", ""])}">{reader()}</{t}>'
                for t in draw.choices(["li", "div", "article"], k=draw.randint(1, 6))) + (self.form() if draw.random() < 0.4 else "")
        elif kind == "menu":
            inner = self.links(9)
        elif kind == "advert":
            inner = draw.choice([self.some(3), f"<p>{self.some(3)}</p>", f'<a href="#">{self.some(1)}</a>'])
        elif kind == "notice":
            inner = draw.choice([self.some(2), f"<p>{self.some(3)}</p><button>{self.short()}</button>", self.some(1) + self.form()])
        elif kind == "side":
            inner = f"<h3>{self.short()}</h3>" + draw.choice([self.links(7), f"<p>{self.some(3)}</p>", self.links(4) + f"<p>{self.some(2)}</p>"])
        elif kind == "header":
            inner = draw.choice(["", f"<h1>{self.short()}</h1>", f"<p>{self.short()}</p>"]) + draw.choice([self.links(6), self.form(), self.short()])
        else:
            inner = f"&copy; {self.short()} " + draw.choice(["", self.some(2), f"<p>{self.some(2)}</p>", self.links(6)])
        return f'<{tag} {draw.choice(["class", "class", "id"])}="{name}">{inner}</{tag}>' if name else f"<{tag}>{inner}</{tag}>"

    def parts(self, kinds: list[str], chance: float) -> str:
        return "".join(self.part(kind) for kind in kinds if self.random.random() < chance)

    def block(self) -> str:
        """A block of article text."""
        draw, mark = self.random, "data-main-text"
        kind = draw.choices(["p", "unclosed", "div", "heading", "list", "quote", "pre", "table", "figure"], [50, 8, 6, 10, 8, 5, 2, 4, 2])[0]
        if kind == "unclosed":
            return f"<p {mark}><b>{self.some(2)}<br>"
        if kind == "heading":
            return f"<h2 {mark}>{self.short()}</h2>"
        if kind == "list":
            return f"<ul>{''.join(f'<li {mark}>{self.some(1)}</li>' for _ in range(draw.randint(1, 6)))}</ul>"
        if kind == "quote":
            return f"<blockquote><p {mark}>{self.some(3)}</p></blockquote>"
        if kind == "table":
            return f"<table>{''.join(f'<tr><td {mark}>{self.short()}</td><td {mark}>{self.short()}</td></tr>' for _ in range(draw.randint(1, 5)))}</table>"
        if kind == "figure":
            return f'<figure><img src="#"><figcaption {mark}>{self.some(1)}</figcaption></figure>'
        tag = kind if kind in ("div", "pre") else "p"
        linked = f' <a href="#">{self.short()}</a> {self.some(1)}' if draw.random() < 0.15 else ""
        text = self.short() if draw.random() < 0.1 else self.some(draw.choice([1, 3, 8]))
        return f"<{tag} {mark}>{text}{linked}</{tag}>"

    def article(self) -> str:
        draw = self.random
        tag, name = draw.choice(["article", "article", "main", "div", "div", "section", "td"]), draw.choice(ARTICLE)
        if tag in ("div", "section", "td") and not name and draw.random() < 0.5:
            name = "content"
        title = f"<h1 data-main-text>{self.some(1) if draw.random() < 0.6 else self.short()}</h1>"
        title = f"<header>{title}</header>" if draw.random() < 0.1 else title
        length = draw.choice([0, 0, 1, 2, 5, 12, 30])
        blocks = [self.block() for _ in range(length)] or [f"<p data-main-text>{self.short()}</p>"]
        for kind in ("advert", "side", "notice", "menu"):
            if draw.random() < 0.12:
                blocks.insert(draw.randint(0, len(blocks)), self.part(kind))
        inner = (title if draw.random() < 0.9 else "") + "".join(blocks) + (self.part("comments") if draw.random() < 0.1 else "")
        if draw.random() < 0.07:
            return f'<{tag} class="{name or "content"}" data-main-text>{"<br><br>".join(self.some(5) for _ in range(length + 1))}</{tag}>'
        named = f' {draw.choice(["class", "id"])}="{name}"' if name else ""
        text = f"<{tag}{named}>{inner}</{tag}>"
        return f"<table><tr>{text}</tr></table>" if tag == "td" else text

    def page(self) -> str:
        draw = self.random
        body = self.parts(["notice", "header", "menu", "advert"], 0.5) + draw.choice(["", self.part("side")])
        body += self.article() + self.parts(["side", "comments", "notice", "advert"], 0.35)
        for _ in range(draw.choice([0, 0, 1, 2])):
            body = f'<div class="{draw.choice(["wrapper", "container", "page", "site", "row", "content", ""])}">{body}</div>'
        return f"<!DOCTYPE html><html><head><title>{self.short()}</title></head><body>{body}{self.part('footer') if draw.random() < 0.8 else ''}</body></html>"
