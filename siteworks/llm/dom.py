"""Web pages as flat node tables: one row for each element and each piece of text.

Nodes stand in page order and each knows where its subtree ends, so sums over
subtrees are differences of running sums, for all pages of a batch at once.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from html import unescape

import numpy as np

TEXT = "#text"

_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*>?"
                  # A quote without its partner is an ordinary sign, so a tag always ends and is read once.
                  r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*'|[\"'])*+)>?", re.S)
_NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Elements whose content is no text of the page.
SILENT = {"script", "style", "title", "textarea", "noscript", "template", "iframe", "svg", "object", "select", "button"}
# Those of them that browsers read up to their closing tag even if the opening one ends in "/>".
RAW = {"script", "style", "title", "textarea", "noscript", "iframe"}
# A new element of these kinds ends an open one of the listed kinds.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}}
ENDS_PARAGRAPH = {"address", "article", "aside", "blockquote", "div", "dl", "fieldset", "footer", "form", "h1", "h2",
                  "h3", "h4", "h5", "h6", "header", "hr", "main", "nav", "ol", "p", "pre", "section", "table", "ul"}
# Elements that stand apart from the text around them; all others are part of its lines.
BLOCKS = ENDS_PARAGRAPH | {"body", "br", "caption", "center", "dd", "details", "dialog", "dir", "dt", "figcaption", "figure",
                           "head", "hgroup", "html", "legend", "li", "menu", "optgroup", "option", "search", "summary",
                           "tbody", "td", "tfoot", "th", "thead", "title", "tr"}
SCOPES = {"table", "ul", "ol", "dl", "div", "section", "article", "main", "aside", "td", "th", "li", "body"}


@dataclass
class Page:
    """Nodes of a page in order: tag, parent, end of subtree, depth, words of class and id, text, block number."""

    tags: list[str]
    parents: list[int]
    ends: list[int]
    depths: list[int]
    names: list[str]
    texts: list[str]
    blocks: list[int]


def parse(html: str) -> Page:
    """Node table of a page; unclosed, crossing and cut-off tags are mended as browsers do, roughly."""
    page = Page(["html"], [-1], [0], [0], [""], [""], [0])
    stack, block, at = [0], 0, 0
    open_at = {"html": [0]}  # heights in the stack of each open kind, the scopes together under ""
    never_closed: set[str] = set()

    def add(tag: str, names: str, text: str) -> int:
        page.tags.append(tag)
        page.parents.append(stack[-1])
        page.ends.append(len(page.tags))
        page.depths.append(len(stack))
        page.names.append(names)
        page.texts.append(text)
        page.blocks.append(block)
        return len(page.tags) - 1

    def close(height: int) -> None:
        while len(stack) > height:
            node = stack.pop()
            page.ends[node] = len(page.tags)
            for kind in (page.tags[node], "") if page.tags[node] in SCOPES else (page.tags[node],):
                open_at[kind].pop()

    def highest(kinds: set[str]) -> int:
        return max((open_at[kind][-1] for kind in kinds if open_at.get(kind)), default=0)

    while at < len(html):
        found = _TAG.search(html, at)
        start = found.start() if found else len(html)
        if start > at:
            text = unescape(html[at:start])
            if text and not text.isspace():
                add(TEXT, "", text)
            elif text and page.tags[-1] == TEXT:
                if not page.texts[-1].endswith(" "):
                    page.texts[-1] += " "
            elif text:
                block += 1
        if not found:
            break
        at = found.end()
        if found[2] is None:
            continue
        tag = found[2].lower()
        if tag in BLOCKS:
            block += 1
        if found[1]:
            if height := highest({tag}):
                close(height)
            continue
        if tag in SILENT:
            if found[3].endswith("/") and tag not in RAW:
                continue
            end = None if tag in never_closed else re.compile(f"</{re.escape(tag)}\\s*>", re.I).search(html, at)
            if end is None:
                never_closed.add(tag)
            at = end.end() if end else len(html) if tag in ("script", "style") else at
            continue
        ends = {"p"} if tag in ENDS_PARAGRAPH else ENDS.get(tag, set())
        height = highest(ends)
        if height and height >= highest({""}):
            close(height)
        names = " ".join(a or b or c for a, b, c in _NAMES.findall(found[3])) if "=" in found[3] else ""
        node = add(tag, names, "")
        if tag not in VOID and not found[3].endswith("/"):
            for kind in (tag, "") if tag in SCOPES else (tag,):
                open_at.setdefault(kind, []).append(len(stack))
            stack.append(node)
    close(0)
    return page


def name_words(names: str) -> list[str]:
    """Lower-case words of class and id values: ``postBody side-bar`` gives post, body, side, bar."""
    return [w.lower() for w in _NAME_WORD.findall(names)]


# Words in class and id values, and elements, that speak for or against the main text.
FOR = {"article", "body", "content", "entry", "main", "post", "story", "text"}
AGAINST = {"ad", "ads", "advert", "advertisement", "aside", "banner", "bar", "breadcrumb", "breadcrumbs", "comment",
           "comments", "consent", "cookie", "cookies", "copyright", "disclaimer", "discussion", "footer", "form", "gdpr",
           "header", "legal", "links", "login", "masthead", "menu", "modal", "nav", "navigation", "newsletter", "notice",
           "outbrain", "popup", "promo", "promoted", "recommended", "related", "replies", "reply", "respond", "search",
           "share", "sharing", "side", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "tags",
           "toolbar", "widget"}
AROUND = {"for": {"article", "main"}, "against": {"aside", "footer", "form", "header", "nav", "dialog"},
          "list": {"ul", "ol", "dl", "table"}, "link": {"a"}}
OWN = {"paragraph": {"p", "blockquote", "pre"}, "heading": {"h1", "h2", "h3", "h4", "h5", "h6"}, "text": {TEXT}}

FEATURES = ["chars", "nodes", "chars_a_text", "link_share", "stops", "page_share", "parent_share", "sibling_chars",
            "siblings", "place", "depth", "start", *OWN, *(f"in_{k}" for k in AROUND), "name_for", "name_against",
            "in_name_for", "in_name_against"]


def node_features(pages: list[Page]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(features, parent, depth, chars in subtree) of the nodes of all pages, one after another."""
    sizes = np.array([len(p.tags) for p in pages])
    base = np.repeat(np.cumsum(sizes) - sizes, sizes)
    tags = [t for p in pages for t in p.tags]
    parent = np.array([x for p in pages for x in p.parents]) + base
    root = np.concatenate([p.depths for p in pages]) == 0
    parent[root] = np.flatnonzero(root)
    end = np.array([x for p in pages for x in p.ends]) + base
    depth = np.array([x for p in pages for x in p.depths])
    texts = [t for p in pages for t in p.texts]
    n = len(tags)
    here = np.arange(n)

    def below(values: np.ndarray) -> np.ndarray:
        run = np.concatenate([[0], np.cumsum(values)])
        return run[end] - run[here]

    def inside(marked: np.ndarray) -> np.ndarray:
        change = np.zeros(n + 1, np.int64)
        np.add.at(change, here[marked], 1)
        np.add.at(change, end[marked], -1)
        return np.cumsum(change)[:n] > 0

    def tagged(kinds: set[str]) -> np.ndarray:
        return np.fromiter((t in kinds for t in tags), bool, n)

    length = np.fromiter(map(len, texts), np.int64, n)
    stops = np.fromiter((t.count(".") + t.count(",") for t in texts), np.int64, n)
    names: dict[str, tuple[bool, bool]] = {"": (False, False)}
    for value in {v for p in pages for v in p.names} - {""}:
        words = set(name_words(value))
        names[value] = (not words.isdisjoint(FOR), not words.isdisjoint(AGAINST))
    speaks = np.array([names[v] for p in pages for v in p.names])
    around = {k: inside(tagged(kinds)) for k, kinds in AROUND.items()}
    chars, is_text = below(length), tagged({TEXT})
    children = np.bincount(parent[~root], minlength=n)
    first_child = np.full(n, n)
    np.minimum.at(first_child, parent[~root], here[~root])
    total = np.maximum(chars[base], 1)
    run = np.concatenate([[0], np.cumsum(length)])
    columns = {
        "chars": np.log1p(chars), "nodes": np.log1p(end - here),
        "chars_a_text": np.log1p(chars / np.maximum(below(is_text), 1)),
        "link_share": below(length * around["link"]) / np.maximum(chars, 1),
        "stops": below(stops) / np.maximum(chars, 1),
        "page_share": chars / total, "parent_share": chars / np.maximum(chars[parent], 1),
        "sibling_chars": np.log1p((chars[parent] - chars) / np.maximum(children[parent] - 1, 1)),
        "siblings": np.log1p(children[parent]),
        "place": (here - first_child[parent]) / np.maximum(end[parent] - parent, 1),
        "depth": depth, "start": (run[here] - run[base]) / total,
        **{k: tagged(kinds) for k, kinds in OWN.items()}, **{f"in_{k}": v for k, v in around.items()},
        "name_for": speaks[:, 0], "name_against": speaks[:, 1],
        "in_name_for": inside(speaks[:, 0]), "in_name_against": inside(speaks[:, 1]),
    }
    return np.column_stack([columns[name] for name in FEATURES]).astype(np.float32), parent, depth, chars
