"""The main text of web pages, by composite text density.

Every element of a page gets its characters per tag, lowered where the characters or
tags belong to links. Adding up the densities of an element's children singles out the
element that holds the article: its paragraphs are dense, while the page around it is
diluted by menus. Elements that are as dense as the thinnest one between that element
and the body belong to the article too. Parts that are marked as something else, such
as menus, forms or comments, are taken out first.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>|<[!?/][^>]*(?:>|\Z)|<[a-zA-Z][^>]*(?:>|\Z)""",
                  re.S)
_MARKS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none""", re.I)

# Elements whose content is not text of the page.
_RAW = {"script", "style", "title", "textarea", "noscript", "template", "iframe", "svg", "noframes", "xmp"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Elements that start and end a block of text.
_BLOCKS = {"address", "article", "aside", "blockquote", "body", "center", "dd", "details", "dialog", "div", "dl", "dt",
           "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr",
           "html", "li", "main", "nav", "ol", "p", "pre", "section", "summary", "table", "tr", "ul", "head", "caption",
           "tbody", "thead", "tfoot", "menu", "hgroup"}
# Elements that end an open one of the same kind, and where the search for it stops.
_SIBLINGS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
             "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}),
             "th": ({"td", "th"}, {"tr", "table"}), "option": ({"option"}, {"select"})}
_ASIDE = {"nav", "footer", "aside", "form", "select", "button", "dialog", "menu"}
# Words in an element's class, id or role that mark it as no part of an article.
_ASIDE_WORDS = set("""ad ads advert adverts advertisement advertisements advertising adbox adslot banner sponsor
    sponsored promo promos promotion menu menus nav navbar navigation breadcrumb breadcrumbs sidebar sidebars footer
    footers masthead cookie cookies consent gdpr notice notices notification notifications alert popup modal overlay
    newsletter subscribe subscription signup login comment comments commentlist disqus respond reply replies share
    sharing social related recommended recommendations widget widgets pagination pager toolbar search form forms
    disclaimer complementary contentinfo""".split())
_HEADERS = {"header", "headers"}
_COMMENT_WORDS = {"comment", "comments", "commentlist", "disqus", "respond", "replies"}
# "has-sidebar" or "comments-open" describe what is elsewhere in or beside an element.
_DESCRIBING = {"has", "with", "no", "open", "closed"}


class _Node:
    __slots__ = ("tag", "parent", "children", "chars", "link_chars", "tags", "link_tags", "aside", "density", "total")

    def __init__(self, tag: str, parent: _Node | None, aside: str = ""):
        self.tag, self.parent, self.aside = tag, parent, aside
        self.children: list[_Node | str] = []
        self.chars = self.link_chars = self.tags = self.link_tags = 0
        self.density = self.total = 0.0


def _kind(tag: str, attributes: str) -> str:
    """Whether an element is no part of an article: "surely", "marked" (by its words),
    "header" (unless it is the article's own), or ""."""
    if tag in _ASIDE and tag != "form" or attributes and _HIDDEN.search(attributes):
        return "surely"
    words = {w.lower() for m in _MARKS.finditer(attributes) for w in _WORD.findall(m[1] or m[2] or m[3] or "")}
    if tag in ("article", "main") or words & _DESCRIBING:
        words = set()
    if words & _COMMENT_WORDS:
        return "surely"
    if tag == "form" or words & _ASIDE_WORDS:
        return "marked"
    return "header" if tag == "header" or words & _HEADERS else ""


def _parse(page: str) -> _Node:
    """The page as a tree; end tags may be missing or misplaced. Counts of the open elements,
    of all and of those since the last open block, spare a search for what isn't open."""
    root = node = _Node("html", None)
    every, inner = Counter(["html"]), [Counter()]

    def leave(stop: _Node) -> _Node:
        """Close everything up to and with ``stop``."""
        last = node
        while True:
            every[last.tag] -= 1
            if last.tag in _BLOCKS:
                inner.pop()
            else:
                inner[-1][last.tag] -= 1
            if last is stop:
                return last.parent
            last = last.parent

    at, lowered = 0, None
    while at < len(page):
        match = _TAG.search(page, at)
        text = page[at:match.start() if match else len(page)]
        if text:
            node.children.append(text)
        if not match:
            break
        at = match.end()
        closing, tag, attributes = match[1], (match[2] or "").lower(), match[3] or ""
        if not tag or tag in ("html", "body"):
            if tag == "body" and not closing:
                root.aside = ""
            continue
        if closing:
            # an inline end tag does not close the block around it
            if (every if tag in _BLOCKS else inner[-1])[tag] > 0:
                found = node
                while found.tag != tag:
                    found = found.parent
                node = leave(found)
        elif tag in _RAW:
            if lowered is None:
                lowered = page.lower() if len(page.lower()) == len(page) else re.sub(
                    "[A-Z]+", lambda m: m[0].lower(), page)
            end = lowered.find(f"</{tag}", at)
            at = len(page) if end < 0 else end
        elif tag in _VOID:
            node.children.append(_Node(tag, node))
        else:
            same, stop = _SIBLINGS.get(tag, ({"p"}, _BLOCKS - {"p"}) if tag in _BLOCKS else ((), ()))
            if any(every[s] > 0 for s in same):
                found = node
                while found.parent and found.tag not in same and found.tag not in stop:
                    found = found.parent
                if found.tag in same:
                    node = leave(found)
            every[tag] += 1
            if tag in _BLOCKS:
                inner.append(Counter())
            else:
                inner[-1][tag] += 1
            child = _Node(tag, node, _kind(tag, attributes))
            node.children.append(child)
            node = child
    return root


def _in_order(root: _Node) -> list[_Node]:
    """All elements, parents first; without recursion, since pages nest deeply."""
    found, stack = [], [root]
    while stack:
        node = stack.pop()
        found.append(node)
        stack += [c for c in reversed(node.children) if isinstance(c, _Node)]
    return found


def _count(nodes: list[_Node]) -> None:
    for node in nodes:
        node.chars = node.link_chars = node.tags = node.link_tags = 0
    for node in reversed(nodes):
        node.chars += sum(len("".join(c.split())) for c in node.children if isinstance(c, str))
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, node.tags + 1
        if node.parent:
            for name, more in (("chars", 0), ("link_chars", 0), ("tags", 1), ("link_tags", 0)):
                setattr(node.parent, name, getattr(node.parent, name) + getattr(node, name) + more)


def _measure(nodes: list[_Node]) -> None:
    """Composite text density of every element, and the sum over its children."""
    body = nodes[0]
    linked = body.link_chars / max(body.chars, 1)
    for node in nodes:
        chars, tags = node.chars, max(node.tags, 1)
        if chars:
            links, link_tags = max(node.link_chars, 1), max(node.link_tags, 1)
            base = math.log(chars / max(chars - node.link_chars, 1) * node.link_chars + linked * chars + math.e)
            node.density = chars / tags * math.log(max(chars / links * tags / link_tags, 1.0) + 1e-9) / \
                max(math.log(base + 1), 1e-9)
    for node in nodes:
        node.total = sum(c.density for c in node.children if isinstance(c, _Node))


def _article(nodes: list[_Node]) -> _Node:
    """The element that holds all of the article."""
    body = nodes[0]
    best = max(nodes, key=lambda n: n.total)
    if not best.total:
        return body
    path, node = [], best
    while node.parent:
        path.append(node)
        node = node.parent
    for node in path:
        if node.tag in ("article", "main"):
            return node
    least = min(n.density for n in [*path, body])
    # every element beside the path that is as dense widens the article to what holds both
    for node in reversed(path):
        around = node.parent
        if any(isinstance(c, _Node) and c is not node and c.tag in _BLOCKS and c.density >= least
               for c in around.children):
            return around
    return best


def _blocks(root: _Node) -> Iterator[str]:
    """The text of each block below an element, in page order."""
    parts: list[str] = []
    stack: list[_Node | str | None] = [root]
    while stack:
        item = stack.pop()
        if isinstance(item, str):
            parts.append(html.unescape(item))
        elif item is None or item.tag in _BLOCKS:
            block = " ".join("".join(parts).split())
            if block:
                yield block
            parts = []
        elif item.tag in ("br", "td", "th"):
            parts.append(" ")
        if isinstance(item, _Node):
            if item.tag in _BLOCKS:
                stack.append(None)
            stack += reversed(item.children)
    block = " ".join("".join(parts).split())
    if block:
        yield block


def _without_asides(nodes: list[_Node]) -> list[_Node]:
    """The elements that remain when everything marked as no part of an article is taken out.

    Two kinds of wrappers stay, whatever they are called: those around an ``article`` or
    ``main`` element, and, where nothing but marked elements has text, the outermost ones."""
    holding, inside = set(), set()
    for node in reversed(nodes):
        if node.tag in ("article", "main") or node in holding:
            holding.add(node.parent)
    for node in nodes[1:]:
        if node.parent in inside or node.parent.tag in ("article", "main"):
            inside.add(node)
        if node in holding and node.aside != "surely" or node in inside and node.aside == "header":
            node.aside = ""
        if node.aside == "surely":
            node.children = []
    while True:
        stack, rest, wrappers = [nodes[0]], False, []
        while stack and not rest:
            for child in stack.pop().children:
                if isinstance(child, str):
                    rest = rest or bool(child.strip())
                else:
                    (wrappers if child.aside else stack).append(child)
        wrappers = [] if rest else [w for w in wrappers if w.children]
        if not wrappers:
            break
        for node in wrappers:
            node.aside = ""
    for node in nodes[1:]:
        if node.aside:
            node.children = []
    return _in_order(nodes[0])


def main_text(page: str) -> str:
    """The article of one page, one line per block of text; empty if it has none."""
    nodes = _without_asides(_in_order(_parse(page)))
    _count(nodes)
    _measure(nodes)
    return "\n".join(_blocks(_article(nodes)))


def main_texts(pages: DataFrame) -> DataFrame:
    """The main text of every page: page_id, url, text, n_chars (its code points).

    ``pages`` needs page_id, url and html; other columns are ignored. Null and empty
    pages, and pages without an article, give an empty text. Each input row gives one
    result row, also where rows repeat; an empty table gives an empty result.
    """
    def run(batches):
        for batch in batches:
            texts = [main_text(x.as_py() or "") for x in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id").cast(pa.int64()), batch.column("url").cast(pa.string()),
                 pa.array(texts, pa.string()), pa.array(list(map(len, texts)), pa.int64())],
                names=["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(
        run, "page_id long, url string, text string, n_chars long")
