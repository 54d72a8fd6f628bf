"""Read an HTML page as blocks of text, each with the elements around it."""

from __future__ import annotations

import re
from html import unescape
from typing import NamedTuple

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|textarea|title|iframe|noembed|noframes|xmp)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attrs>(?>[^>\"']+|\"[^\"]*\"|'[^']*')*)>|</?[a-z][^>]*(?:>|\Z)|<[!?/][^>]*>|(?P<text>[^<]+|<)", re.I | re.S)
ATTRIBUTE = re.compile(r"""([^\s=/"']+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"']+))""")

NUMBER = re.compile(r"\d{2,}")

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
          "label", "mark", "nobr", "q", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
# Elements whose end tag may be left out, and those within which a new one closes them.
SAME_CLOSES = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"tr", "table"}, "th": {"tr", "table"}, "option": {"select"}}

# Elements that never hold an article's own text.
ASIDE_TAGS = {"head", "nav", "footer", "aside", "form", "button", "select", "noscript", "template", "svg", "object", "canvas", "dialog", "menu"}
ASIDE_ROLES = {"navigation", "contentinfo", "complementary", "search", "form", "dialog", "alert", "alertdialog", "menu", "menubar", "toolbar"}
# Words in classes and ids that mark such elements.
ASIDE_WORDS = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "sponsor", "sponsored", "promo", "promotion", "banner",
    "cookie", "cookies", "consent", "gdpr", "notice", "notices", "popup", "modal", "newsletter", "subscribe", "subscription", "signup", "login",
    "comment", "comments", "disqus", "respond", "replies", "nav", "navbar", "navigation", "menu", "breadcrumb", "breadcrumbs", "pagination",
    "pager", "sidebar", "widget", "widgets", "footer", "masthead", "toolbar", "share", "sharing", "social", "related", "recommended", "search"}
HEADER_WORDS = {"header", "topbar"}  # of the page, but titles if they lie within an article


class Block(NamedTuple):
    path: str  # the elements around the text, from the outermost, each followed by a slash
    text: str
    links: int  # characters of the text in links


class Element(NamedTuple):
    tag: str
    path: str
    aside: bool
    article: bool
    link: bool


def _words(value: str) -> list[str]:
    return re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", value).lower())


def _opened(tag: str, written: str, above: Element) -> Element:
    found = {name.lower(): a or b or c for name, a, b, c in ATTRIBUTE.findall(written)} if written else {}
    given = f"{found.get('class', '')} {found.get('id', '')}"
    names = _words(given)
    role = found.get("role", "").lower()
    hidden = written and (re.search(r"(?:^|\s)hidden(?:[\s=/]|$)", written) or re.search(r"display\s*:\s*none", found.get("style", "")))
    article = above.article or tag in ("article", "main") or role == "main" or found.get("itemprop") == "articleBody"
    header = not article and (tag == "header" or role == "banner" or not HEADER_WORDS.isdisjoint(names))
    root = tag in ("html", "body")
    aside = above.aside or tag in ASIDE_TAGS or role in ASIDE_ROLES or bool(hidden) or not root and (header or not ASIDE_WORDS.isdisjoint(names))
    # Numbers as in post-1234 differ from page to page, those as in col2 do not.
    path = above.path if tag in INLINE else f"{above.path}{'.'.join([tag, *NUMBER.sub('#', given.replace('/', '-')).split()])}/"
    return Element(tag, path, aside, article, above.link or tag == "a")


def read_blocks(html: str) -> tuple[list[Block], dict[str, int]]:
    """The text blocks outside menus, forms and the like, in order, and how often each path of elements occurs.

    Scripts, styles and comments are left out. Character references are
    decoded and white space within a block becomes one blank.
    """
    stack = [Element("", "", False, False, False)]
    blocks: list[Block] = []
    paths: dict[str, int] = {"": 1}
    runs: list[str] = []
    links = 0

    def end_block():
        nonlocal links
        text = " ".join("".join(runs).split())
        if text:
            blocks.append(Block(stack[-1].path, text, min(links, len(text))))
        runs.clear()
        links = 0

    def close(tag: str, within: frozenset | set = frozenset()):
        for i in range(len(stack) - 1, 0, -1):
            if stack[i].tag == tag:
                del stack[i:]
                return
            if stack[i].tag in within:
                return

    for token in TOKEN.finditer(html):
        text, tag = token["text"], token["tag"]
        if text:
            if not stack[-1].aside:
                text = unescape(text) if "&" in text else text
                runs.append(text)
                links += len(text) if stack[-1].link else 0
        elif tag:
            tag = tag.lower()
            if tag not in INLINE:
                end_block()
            if token["end"]:
                close(tag)
            elif tag not in VOID:
                if tag not in INLINE:
                    close("p", {"article", "aside", "body", "button", "div", "section", "table", "td", "th"})
                if tag in SAME_CLOSES:
                    close(tag, SAME_CLOSES[tag])
                stack.append(_opened(tag, token["attrs"], stack[-1]))
                if tag not in INLINE:
                    paths[stack[-1].path] = paths.get(stack[-1].path, 0) + 1
    end_block()
    return blocks, paths
