"""Main text of web pages by tree scoring.

A page becomes a tree of elements. Every text block earns points for its length and
commas, discounted by the share of its text that is links, and passes them to its
ancestors, halved at each step. The element with the most points is the best container;
if it lies in an article, the whole article is. It is kept with those siblings, of its own
or of its ancestors, that hold real text too. Inside what is kept, only adverts, form
controls, comments and the like are left out. A class or id that sounds unwanted is not
believed on the elements around the best article.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources.tables import read_table

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attrs>(?:[^>\"']|\"[^\"]*\"|'[^']*'|[\"'])*+)>", re.DOTALL
)
ATTRIBUTE = re.compile(r"([^\s=/]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")
#: Elements whose content is not markup.
RAW = {"script", "style", "title", "textarea", "noscript", "template", "iframe", "xmp", "noembed", "noframes"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
BREAKS = {"br", "wbr", "hr", "img"}
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd",
    "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var",
}
#: Elements that hold text blocks of their own and so pass their points to their parent.
PARAGRAPHS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "pre", "blockquote", "li", "dt", "dd", "td", "th", "figcaption"}
#: An element of the key ends an open element of the value.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
SCOPES = {"ul", "ol", "dl", "table", "article", "section", "div", "body", "main", "aside", "blockquote"}
UNWANTED_TAGS = {"head", "nav", "footer", "aside", "button", "select", "dialog", "menu", "svg", "canvas", "object", "audio", "video"} | RAW
UNWANTED_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "alertdialog", "menu", "menubar"}
UNWANTED_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisements?|advertising|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|gdpr|masthead|"
    r"menu|modal|nav|navbar|navigation|newsletter|notices?|outbrain|pager|pagination|popup|promo|promoted|promotion|related|replies|respond|"
    r"share|sharing|sidebar|social|sponsor|sponsored|subscribe|taboola|toolbar|widget)(?:$|[\s_-])",
    re.IGNORECASE,
)
#: Names that tell how a page is laid out, not what the element holds.
LAYOUT_NAMES = re.compile(r"^(?:has|no|with|without)[_-]|[_-](?:open|closed)$", re.IGNORECASE)
MAIN_TAGS = {"article", "main"}
#: Siblings of the best container that count as text of their own, however short.
TEXT_TAGS = PARAGRAPHS | {"ul", "ol", "dl", "table", "figure"}
HEADLINES = {"h1", "h2"}
LISTS = {"ul", "ol", "dl", "table"}
#: Share of the best container's points from which any sibling is kept.
SIBLING_SHARE = 0.2


class Node:
    """An element: its text blocks and child elements in page order.

    ``named`` marks one that is unwanted by its class, id or being a form, unless the main
    text lies in it. ``own`` and ``own_links`` are the points and the length of links of its
    own blocks. Of all that is in it, ``held`` counts the text, ``links`` that of links,
    ``points`` the points, and ``score`` those that are passed on to it.
    """

    __slots__ = ("children", "drop", "held", "label", "links", "named", "own", "own_links", "parent", "points", "score", "tag")

    def __init__(self, tag: str, parent: Node | None, drop: bool, named: bool = False, label: str = "") -> None:
        self.tag, self.parent, self.drop, self.named, self.label = tag, parent, drop, named, label
        self.children: list[Node | str] = []
        self.own, self.own_links = 0.0, 0


def _attributes(attrs: str) -> dict[str, str]:
    return {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(attrs)}


def _named_unwanted(tag: str, attrs: str) -> bool:
    if tag == "form":
        return True
    if not attrs.strip() or tag in ("body", "html", "article", "main"):
        return False
    found = _attributes(attrs)
    names = f"{found.get('class', '')} {found.get('id', '')}".split()
    return any(UNWANTED_NAMES.search(name) and not LAYOUT_NAMES.search(name) for name in names)


def _unwanted(tag: str, attrs: str, in_article: bool) -> bool:
    # A page's header is unwanted, not the one that holds an article's own headline.
    if tag in UNWANTED_TAGS or (tag == "header" and not in_article):
        return True
    if not attrs.strip() or tag in ("body", "html", "article", "main"):
        return False
    found = _attributes(attrs)
    return bool(
        "hidden" in found
        or found.get("aria-hidden", "").lower() == "true"
        or found.get("role", "").lower() in UNWANTED_ROLES
        or re.search(r"display\s*:\s*none", found.get("style", ""), re.IGNORECASE)
    )


def parse(page: str) -> list[Node]:
    """All elements of the page in the order of their start tags; the first is the root.

    Takes time in proportion to the page, also if tags are cut off or never closed.
    """
    root = here = Node("root", None, False)
    nodes, text, linked, inline = [root], [], 0, []
    open_tags: Counter[str] = Counter()
    never_closed: set[str] = set()

    def end_block() -> None:
        nonlocal linked
        block = " ".join("".join(text).split())
        if block and not here.drop:
            here.children.append(block)
            here.own_links += min(linked, len(block))
            here.own += (1 + block.count(",") + min(len(block) / 100, 3)) * (1 - min(1.0, linked / len(block)))
        text.clear()
        linked = 0

    def leave(node: Node) -> None:
        nonlocal here
        while here is not node.parent:
            open_tags[here.tag] -= 1
            here = here.parent

    def skip(tag: str, otherwise: int) -> int:
        close = None if tag in never_closed else re.compile(rf"</{re.escape(tag)}\s*>", re.IGNORECASE).search(page, at)
        if close is None:
            never_closed.add(tag)
        return close.end() if close else otherwise

    # Behind the last > nothing can be a tag, so no search runs on from there.
    at, stop, last = 0, len(page), page.rfind(">") + 1
    while at < stop:
        token = TOKEN.search(page, at, last) if at < last else None
        plain = html.unescape(page[at : token.start()] if token else page[at:].partition("<!--")[0])
        text.append(plain)
        if "a" in inline:
            linked += len(plain)
        if token is None:
            break
        at = token.end()
        if token["tag"] is None:
            continue
        tag, ending, in_article = token["tag"].lower(), bool(token["end"]), any(open_tags[t] for t in MAIN_TAGS)
        if tag in RAW and not ending:
            at = skip(tag, stop)
            continue
        if tag in BREAKS:
            text.append(" ")
            continue
        if tag in VOID:
            continue
        if tag in INLINE:
            if not ending:
                if _unwanted(tag, token["attrs"], in_article) or _named_unwanted(tag, token["attrs"]):
                    at = skip(tag, at)
                elif len(inline) < 100:
                    inline.append(tag)
            elif tag in inline:
                del inline[len(inline) - 1 - inline[::-1].index(tag)]
            continue
        end_block()
        inline.clear()
        up = here
        if ending:
            if open_tags[tag]:
                while up.tag != tag:
                    up = up.parent
                leave(up)
            continue
        ends = ENDS.get(tag, set()) | {"p"}
        if any(open_tags[t] for t in ends):
            while up is not root and up.tag not in SCOPES - ends:
                above = up.parent
                if up.tag in ends:
                    leave(up)
                up = above
        drop = here.drop or _unwanted(tag, token["attrs"], in_article)
        here = Node(tag, here, drop, _named_unwanted(tag, token["attrs"]), _attributes(token["attrs"]).get("class", ""))
        open_tags[tag] += 1
        here.parent.children.append(here)
        nodes.append(here)
    end_block()
    return nodes


def _blocks(node: Node, lists_are_menus: bool) -> Iterator[str]:
    """Text blocks of a node in page order, without recursion so that deep pages are no problem.

    Lists of links before the first block of text can be taken for menus.
    """
    stack: list[Node | str] = [node]
    while stack:
        item = stack.pop()
        if isinstance(item, str):
            lists_are_menus = False
            yield item
        elif not item.drop and not (lists_are_menus and _is_menu(item)):
            stack.extend(reversed(item.children))


def _is_menu(node: Node) -> bool:
    return node.tag in LISTS and node.links > 0.6 * node.held


def _drop_named(nodes: list[Node]) -> None:
    """Drop the elements with unwanted names, save those around the page's main text.

    That is the best article, and what holds most of the text in it; without an article,
    what holds most of the page's text.
    """
    articles = [n for n in nodes if n.tag in MAIN_TAGS and n.held]
    best = max(articles or nodes[:1], key=lambda n: n.score)
    inside, around = {best}, {best}
    for node in nodes[1:]:
        if node.parent in inside:
            inside.add(node)
            if node.named and 2 * node.held > best.held and (node.score > best.score or not articles):
                around.add(node)
    for node in reversed(nodes[1:]):
        if node in around:
            node.named = False
            around.add(node.parent)
    for node in nodes[1:]:
        node.drop = node.drop or node.named or node.parent.drop


def _add_up(nodes: list[Node]) -> None:
    """Pass text and points of every element that is not dropped to its ancestors.

    Points pass whole from a paragraph to the element around it, then by half at each step.
    """
    for node in nodes:
        node.score = node.points = node.own
        node.links, node.held = node.own_links, sum(len(c) for c in node.children if isinstance(c, str))
    for node in reversed(nodes[1:]):
        if not node.drop:
            up = node.parent
            up.held += node.held
            up.links += node.links
            up.points += node.points
            if not node.named:
                up.score += node.score if node.tag in PARAGRAPHS else node.score / 2


def _kept_siblings(best: Node) -> dict[Node, list[Node | str]]:
    """Children to keep of each ancestor of the best container."""
    kept, whole, here = {}, best.points, best
    while here.parent is not None:
        siblings = []
        for other in here.parent.children:
            if other is here:
                keep = True
            elif isinstance(other, str):
                keep = here is best and best.tag not in MAIN_TAGS
            elif other.drop or _is_menu(other):
                keep = False
            elif here is best and best.tag not in MAIN_TAGS:
                keep = other.tag in TEXT_TAGS or (other.tag, other.label) == (best.tag, best.label) or other.points >= SIBLING_SHARE * whole
            else:
                keep = (other.tag in HEADLINES and here is best) or other.points >= SIBLING_SHARE * whole
            if keep:
                siblings.append(other)
        kept[here.parent] = siblings
        here = here.parent
    return kept


def main_text(page: str) -> str:
    """The page's main text: blocks in page order, one per line; empty if there is none."""
    nodes = parse(page)
    _add_up(nodes)
    _drop_named(nodes)
    _add_up(nodes)
    best = max((n for n in nodes if not n.drop and n.tag not in PARAGRAPHS and n.tag not in LISTS), key=lambda n: n.score)
    around: Node | None = best
    while around is not None and around.tag not in MAIN_TAGS:
        around = around.parent
    best = around or best
    kept = _kept_siblings(best)
    out: list[str] = []
    stack: list[Node | str] = [nodes[0]]
    while stack:
        item = stack.pop()
        if isinstance(item, str):
            out.append(item)
        elif item in kept:
            stack.extend(reversed(kept[item]))
        else:
            out.extend(_blocks(item, item.tag not in MAIN_TAGS and not out))
    return "\n".join(out)


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per input row: page_id, url, text, n_chars (code points of the text).

    A null or empty page has an empty text. Character references are decoded, white
    space inside a block becomes one space, and blocks are joined by a line feed.
    """

    @F.pandas_udf("string")
    def extracted(markup: pd.Series) -> pd.Series:
        return markup.map(main_text)

    return pages.select(
        F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), extracted(F.coalesce(F.col(html_col), F.lit(""))).alias("text")
    ).withColumn("n_chars", F.char_length("text").cast("long"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """:func:`extract_main_text` over the whole pages table."""
    return extract_main_text(read_table(spark, root, "pages"))
