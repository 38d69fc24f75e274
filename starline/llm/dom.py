"""A forgiving reader of web pages: nested blocks of text with their tags and roles."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field
from zlib import crc32

# Elements whose content is no text of the page.
_SILENT = "script|style|noscript|template|textarea|title|iframe|svg|select|button|object|canvas"
_TOKEN = re.compile(
    rf"""<!--.*?(?:-->|\Z)|<(?P<silent>{_SILENT})\b.*?(?:</(?P=silent)\s*>|\Z)"""
    r"""|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<rest>(?:[^>"']|"[^"]*"|'[^']*')*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)|<[a-z][^>]*(?:>|\Z)""",
    re.I | re.S)
_ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img input ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_ENDS_PARAGRAPH = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())
_PROSE = frozenset("h1 h2 h3 h4 h5 h6 p blockquote pre".split())
_NOISE_TAGS = frozenset("nav footer aside form head dialog menu".split())
# Words in the names of classes, ids and roles that mark what surrounds an article.
_NOISE_WORDS = frozenset("""ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments contentinfo
    cookie cookies consent disqus footer masthead menu modal nav navbar navigation newsletter notice notices popup promo
    promoted related respond search share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget""".split())
# Names like has-sidebar or comments-open say what a page has, not what the element is.
_STATE = re.compile(r"(?:has|is|no|with|without)[-_]|.*[-_](?:open|closed|enabled|disabled|on|off)$")


@dataclass
class Node:
    tag: str
    noise: bool = False
    named: bool = False  # noise only by the name of this element or one above it
    article: bool = False
    text: str = ""  # for text nodes, which have the tag ''
    prose: bool = False  # text nodes: stands in a heading, paragraph or quotation
    linked: int = 0  # characters of the text inside links
    places: tuple[int, int] = (0, 0)  # hashes of the tags from the root to here, without and with their classes
    children: list["Node"] = field(default_factory=list)


def _names(rest: str) -> list[str]:
    return " ".join(m[2].strip("\"'") for m in _ATTRIBUTE.finditer(rest)).lower().split() if "=" in rest else []


def _words(names: list[str]) -> list[str]:
    return re.split(r"[^a-z0-9]+", " ".join(names)) if names else []


def _named_noise(tag: str, names: list[str]) -> bool:
    """Whether an element's names mark it as noise; an article must bear such a word as a whole name."""
    if tag in ("html", "body", "main"):
        return False
    return not _NOISE_WORDS.isdisjoint(names if tag == "article" else _words([n for n in names if not _STATE.match(n)]))


def _places(above: tuple[int, int], tag: str, words: list[str]) -> tuple[int, int]:
    # Words with digits number single pages or elements.
    styled = " ".join([tag, *(w for w in words if w.isalpha())])
    return tuple((place * 0x9E3779B97F4A7C15 + crc32(name.encode()) + 1) % 2**64 for place, name in zip(above, (tag, styled)))


def parse(page: str | None) -> Node:
    """The page's blocks as a tree; every run of text between block boundaries is a text node."""
    root = Node("html")
    stack, run, linked, links, at = [root], [], 0, 0, 0

    def close_text() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(run)).split())
        if text:
            top = stack[-1]
            top.children.append(Node("", top.noise, top.named, top.article, text, top.tag in _PROSE, linked, top.places))
        run.clear()
        linked = 0

    page = (page or "").replace("\0", "")
    for token in _TOKEN.finditer(page):
        if token.start() > at:
            part = page[at : token.start()]
            run.append(part)
            linked += len(part.strip()) if links else 0
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if tag in _INLINE:
            if tag == "a":
                links = max(0, links - 1) if token["end"] else links + 1
            continue
        close_text()
        if tag in _VOID:
            continue
        if token["end"]:
            if any(n.tag == tag for n in stack[1:]):
                while stack.pop().tag != tag:
                    pass
            continue
        if stack[-1].tag == "p" and tag in _ENDS_PARAGRAPH or stack[-1].tag == tag and tag in ("li", "tr", "td", "th", "dt", "dd", "option"):
            stack.pop()
        above = stack[-1]
        article = above.article or tag in ("article", "main")
        names = _names(token["rest"] or "")
        if tag == "h1" and above.article and above.named:
            # The headline of an article: whatever the elements around it are called, they hold the article.
            for n in stack:
                n.noise, n.named = n.noise and not n.named, False
        by_tag = tag in _NOISE_TAGS or tag == "header" and not above.article or above.noise and not above.named
        named = not by_tag and (above.named or _named_noise(tag, names))
        node = Node(tag, by_tag or named, named, article, places=_places(above.places, tag, _words(names)))
        above.children.append(node)
        stack.append(node)
    run.append(page[at:])
    close_text()
    return root


def texts(node: Node):
    """All text nodes below a node, in page order."""
    stack = [node]
    while stack:
        node = stack.pop()
        if node.tag == "":
            yield node
        stack.extend(reversed(node.children))


def match_trees(a: Node, b: Node) -> list[tuple[Node, Node]]:
    """Pairs of text nodes that simple tree matching aligns.

    Roots must have one tag; their children are aligned in order so that the number of
    matched nodes is greatest, and children are matched the same way.
    """
    sizes: dict[tuple[int, int], int] = {}

    def table(x: Node, y: Node) -> list[list[int]]:
        m = [[0] * (len(y.children) + 1) for _ in range(len(x.children) + 1)]
        for i, c in enumerate(x.children):
            for j, d in enumerate(y.children):
                m[i + 1][j + 1] = max(m[i][j + 1], m[i + 1][j], m[i][j] + size(c, d))
        return m

    def size(x: Node, y: Node) -> int:
        if x.tag != y.tag:
            return 0
        key = (id(x), id(y))
        if key not in sizes:
            # Equal text makes a better partner than other text.
            sizes[key] = 2 * table(x, y)[-1][-1] + 2 if x.children and y.children else 2 + (x.text == y.text)
        return sizes[key]

    pairs, todo = [], [(a, b)]
    while todo:
        x, y = todo.pop()
        if x.tag == "":
            pairs.append((x, y))
            continue
        m, i, j = table(x, y), len(x.children), len(y.children)
        while i and j:
            if m[i][j] == m[i - 1][j]:
                i -= 1
            elif m[i][j] == m[i][j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                todo.append((x.children[i], y.children[j]))
    return pairs
