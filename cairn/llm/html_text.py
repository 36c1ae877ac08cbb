"""The main text of web pages, found by scoring the tree of their elements."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.corpus import read_table, text_or_empty

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"<]*"|'[^'<]*'|[^<>"'])*+)>|<[!?][^<>]*>""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"""\shidden(?=[\s=/]|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Elements without an end tag, and those whose content is not markup.
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_RAW = frozenset("script style textarea title noscript template iframe xmp".split())
# Elements that run within a line of text; all others end a block.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong"
    " sub sup time tt u var wbr".split()
)
# Elements that are not part of an article, and words that say so in a class, id or role.
_ASIDE = frozenset("nav footer aside form button select menu dialog svg canvas object audio video map head".split())
_ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner sidebar aside complementary"
    " nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar footer contentinfo comment comments disqus replies"
    " cookie cookies consent notice notices alert popup modal dialog overlay newsletter subscribe signup login search form"
    " share sharing social related recommended widget".split()
)
# Words for parts that pages don't wrap their article in, unlike sidebars or widgets.
_CERTAIN_WORDS = frozenset(
    "comment comments disqus replies cookie cookies consent notice notices newsletter subscribe related recommended ad ads advert adverts"
    " advertisement advertising".split()
)
# Words that add nothing to a name.  Inside an article, an element is named like an aside only if all other words of the name say so.
_PLAIN_WORDS = frozenset(
    "list box area section block wrapper wrap container inner outer content bar group item items row column col links link buttons button icons"
    " post posts article articles title text message body thread tool tools main top bottom left right small large".split()
)
# Names with these tell what is beside an element or missing, as has-sidebar and no-comments do.
_LAYOUT_WORDS = frozenset("has no not with without".split())
# These belong to the article when they stand inside it.
_HEAD_WORDS = frozenset("header masthead".split())
_ARTICLE = frozenset(["article", "main"])
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# An open element of these is ended by the start of one of the same group.
_SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
# Parts of a text that never hold an article on their own.
_PARTS = _INLINE | frozenset("p h1 h2 h3 h4 h5 h6 pre blockquote ul ol li dl dt dd table caption thead tbody tfoot tr td th figure figcaption".split())


# An element that is named like an aside but isn't one counts this much.
_DOUBTFUL = 0.5
# So many characters beside an element are text of an article, or for names that also wrap articles this share of what it holds.
_ARTICLE_CHARS, _ARTICLE_SHARE = 40, 0.1


class _Node:
    __slots__ = ("tag", "parent", "block", "signs", "signed", "article", "aside", "inside", "score", "plain", "chars", "linked", "good")

    def __init__(self, tag: str, parent: _Node | None, signs: frozenset[str] = frozenset()):
        self.tag, self.parent, self.signs = tag, parent, signs
        # The nearest element, itself included, that ends a block, has signs of an aside, or is an article.
        self.block = parent.block if parent and tag in _INLINE else self
        self.signed = self if signs else parent and parent.signed
        self.article = self if tag in _ARTICLE else parent and parent.article
        self.aside = self.inside = False
        self.score, self.plain, self.chars, self.linked, self.good = 0.0, 0, 0, 0, 0


def _add_up(nodes: list[_Node], *names: str) -> None:
    """Add each element's figures to those of the element around it; ``nodes`` has outer elements first."""
    for node in reversed(nodes):
        if node.parent:
            for name in names:
                setattr(node.parent, name, getattr(node.parent, name) + getattr(node, name))


def _signs(tag: str, attributes: str, parent: _Node) -> frozenset[str]:
    """What says that an element is an aside: its tag, being hidden, or words in its class, id or role."""
    found = {f"<{tag}>"} if tag in _ASIDE or tag == "header" and not parent.article else set()
    if attributes and tag not in ("html", "body"):
        if tag not in _ARTICLE and _HIDDEN.search(attributes):
            found.add("<hidden>")
        for names in _NAMES.finditer(attributes):
            for name in (names[1] or names[2] or names[3] or "").split():
                words = {w.lower() for w in _WORD.findall(name)}
                if words & _LAYOUT_WORDS:
                    continue
                telling = words & (_ASIDE_WORDS if parent.article else _ASIDE_WORDS | _HEAD_WORDS)
                if not parent.article or words <= telling | _PLAIN_WORDS:
                    found |= telling
    return frozenset(found)


def _blocks(html: str) -> tuple[list[_Node], list[tuple[_Node, list[tuple[str, _Node, bool]]]]]:
    """All elements, and the blocks of text with the element that each stands in.

    A block has pieces of text, their elements and if they are links.
    """
    node, blocks, parts = _Node("", None), [], []
    nodes, opened = [node], Counter()
    links = at = 0

    def end_block(node: _Node) -> None:
        nonlocal parts
        if parts:
            blocks.append((node, parts))
            parts = []

    def leave(node: _Node, outer: _Node) -> _Node:
        while node is not outer:
            opened[node.tag] -= 1
            node = node.parent
        return outer

    while at < len(html):
        tag = _TAG.search(html, at)
        text = html[at : tag.start() if tag else len(html)]
        if text and (parts or not text.isspace()):
            parts.append((unescape(text) if "&" in text else text, node, links > 0))
        if not tag:
            break
        at, name = tag.end(), (tag[2] or "").lower()
        if not name:
            continue
        if name not in _INLINE:
            end_block(node.block)
        elif name == "br" and parts:
            parts.append((" ", node, False))
        if tag[1]:
            found = node if opened[name] else None
            while found and found.tag != name and (name not in _INLINE or found.tag in _INLINE):
                found = found.parent
            if found and found.tag == name:
                node = leave(node, found.parent)
                links -= name == "a" and links > 0
            continue
        if name in _RAW:
            end = re.compile(f"</{re.escape(name)}[^>]*>", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        if name in _EMPTY or tag[3].endswith("/") and name in ("svg", "path", "use"):
            continue
        if name not in _INLINE:
            ends, up = _SIBLINGS.get(name, ()), node
            while up.parent and (up.tag in _INLINE or up.tag == "p" or up.tag in ends):
                up = up.parent
            node, links = leave(node, up), 0
        links += name == "a"
        node = _Node(name, node, _signs(name, tag[3], node))
        nodes.append(node)
        opened[name] += 1
    end_block(node.block)
    return nodes, blocks


def _judge(nodes: list[_Node], blocks: list[tuple[_Node, list[tuple[str, _Node, bool]]]]) -> None:
    """Mark the asides: elements with signs of one, unless the page would be left without its article.

    If the page has an article element, that is the article: what holds it is no aside, and what stands beside
    it is one.  Otherwise, and inside the article, an element is only an aside if there is text of
    an article beside it.  Elements that hold the most are judged first.  Those not judged yet don't
    count as text of an article, nor do those already found to be none if they have the same name:
    a page can be made of widgets.
    """
    plain = [sum(len(text.strip()) for text, _, link in parts if not link) for _, parts in blocks]
    for (node, _), size in zip(blocks, plain):
        node.plain += size
    _add_up(nodes, "plain")
    articles = [n for n in nodes if n.tag in _ARTICLE and n.plain and not n.signs]
    # Comments can be article elements too.
    article = max(articles, key=lambda n: (not n.signed, n.plain), default=None)
    _mark_inside(nodes, article or nodes[0])
    texts: dict[_Node | None, int] = {}  # by the nearest element with signs
    for (node, _), size in zip(blocks, plain):
        if node.inside and node.tag not in _HEADINGS:
            texts[node.signed] = texts.get(node.signed, 0) + size
    # Text of an article by how often each sign occurs around it, up to three times.
    found: dict[frozenset, int] = {frozenset(): texts.get(None, 0)}
    around: dict[_Node | None, dict[str, int]] = {None: {}}
    within: dict[_Node | None, list[_Node]] = {}
    signed = [n for n in nodes if n.signs]
    for node in signed:
        outer = node.parent and node.parent.signed
        around[node] = around[outer] | {s: min(around[outer].get(s, 0) + 1, 3) for s in node.signs}
        within.setdefault(outer, []).append(node)
        node.aside = True

    def acquit(node: _Node) -> None:
        node.aside = False
        outer = node.parent and node.parent.signed
        waiting = [node] if not outer or outer.good else []
        while waiting:
            up = waiting.pop()
            up.good = 1  # neither it nor an element around it is an aside
            key = frozenset(around[up].items())
            found[key] = found.get(key, 0) + texts.get(up, 0)
            waiting += [n for n in within.get(up, ()) if not n.aside]

    up = article and article.signed
    while up:
        up.aside, up = False, up.parent and up.parent.signed
    for node in within.get(None, ()):
        if not node.aside:
            acquit(node)
    for node in sorted((n for n in signed if n.aside and n.inside and n.plain), key=lambda n: -n.plain):
        least = _ARTICLE_CHARS if node.signs & _CERTAIN_WORDS else max(_ARTICLE_CHARS, _ARTICLE_SHARE * node.plain)
        outer, names = around[node.parent.signed], {s for s in node.signs if s[0] != "<"}
        beside = sum(size for key, size in found.items() if not any(s in names and n > outer.get(s, 0) for s, n in key))
        if beside < least:
            acquit(node)
    for node in nodes:
        node.good = 0
        node.aside = node.aside or bool(node.parent and node.parent.aside)


def _mark_inside(nodes: list[_Node], top: _Node) -> None:
    for node in nodes:
        node.inside = node is top or bool(node.parent and node.parent.inside)


def _without_asides(nodes: list[_Node], blocks: list[tuple[_Node, list[tuple[str, _Node, bool]]]]) -> list[tuple[str, _Node]]:
    """The text of the blocks outside asides with their elements, which get their characters."""
    _judge(nodes, blocks)
    found = []
    for node, parts in blocks:
        parts = [p for p in parts if not p[1].aside]
        if text := " ".join("".join(p[0] for p in parts).split()):
            found.append((text, node))
            node.chars += len(text)
            node.linked += min(sum(len(p[0]) for p in parts if p[2]), len(text))
    _add_up(nodes, "chars", "linked")
    return found


def main_text(html: str) -> str:
    """The article of a page as one line: its blocks in page order, joined by blanks.

    Each block gives its element points for length and commas, its parent half of them and that
    one's parent a third.  An element's points count less the more of its text is links, and if it
    is named like an aside.  The article element around the best element is taken.  Without one, it
    is the best element and what stands beside it, as far up as other elements score well too: all
    but blocks of links.
    """
    nodes, blocks = _blocks(html)
    blocks = _without_asides(nodes, blocks)
    if not blocks:
        return ""
    for text, node in blocks:
        points, up = 1 + text.count(",") + min(len(text) / 100, 3), node.parent if node.tag == "p" and node.parent else node
        for share in (1, 2, 3):
            if up:
                up.score += points / share
                up = up.parent
    worth = lambda n: n.score * (1 - n.linked / max(n.chars, 1)) * (_DOUBTFUL if n.signed else 1)
    best = max(nodes, key=worth)
    while best.tag in _PARTS:
        best = best.parent
    if best.article:
        _mark_inside(nodes, best.article)
        return " ".join(text for text, node in blocks if node.inside)
    # Wrappers that hold nothing else have nothing beside the best element.
    top = best
    while top.parent and top.parent.chars == top.chars:
        top = top.parent
    top = top.parent or top
    least = worth(best) / 5
    for node in nodes:
        node.good = int(node.score > 0 and worth(node) >= least)
    _add_up(nodes, "good")
    # An element's own points count too, so the outermost good one is as far as this goes.
    while top.parent and top.good < nodes[0].good:
        top = top.parent
    _mark_inside(nodes, best)
    whole = [node.inside for _, node in blocks]
    _mark_inside(nodes, top)
    return " ".join(
        text for (text, node), own in zip(blocks, whole) if own or node.inside and (node.tag in _HEADINGS or node.linked * 2 < node.chars)
    )


def extract_text(html: Column) -> Column:
    """The main text of an HTML column; NULL and pages without text give the empty text."""

    @F.pandas_udf("string")
    def of(pages: pd.Series) -> pd.Series:
        return pages.map(main_text)

    return of(text_or_empty(html))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page: its url, main text and the text's length in characters."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", extract_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))
