"""The main text of web pages, by the distribution of line blocks.

Markup is stripped to lines, one for each block of the page. Menus, headers,
footers, notices, adverts, forms, comments and lists of links leave lines of
length zero. The lengths are summed over a sliding window of lines: where the sum
surges from zero a stretch of text begins, and where it dives back to zero it
ends. The longest stretch is the article, and all its text is kept, together with
the other stretches in the same parent element and those with whole paragraphs:
an advert or a list of links between paragraphs doesn't end the article.

Parts are taken for adverts, comments and so on by their element or by a word in
its class or id. The word can also describe a wrapper of the whole page, as in
"has-sidebar", so an element that holds the article is never left out for it.

Marked parts inside an article element leave no line. A null or empty page, and one without
any text, gives the empty string.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

WINDOW = 3  # lines
PARAGRAPH = 80  # characters from which a line is a paragraph and not a label

# Elements whose text isn't shown. The first run to the page's end where they have no end tag, of the others only the tag goes.
_RAW = frozenset(["script", "style", "textarea", "iframe", "title"])
_UNSEEN = _RAW | {"noscript", "template", "svg", "object", "select", "annotation", "annotation-xml"}
_END_TAG = {name: re.compile(rf"</{name}\s*+>", re.I) for name in _UNSEEN}
# A tag, a comment's start, a declaration, or a tag that the page's end cuts off. None reaches over the next "<" outside of quotes.
_TAG = re.compile(r"""<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)((?:[^<>"']++|"[^"]*+"|'[^']*+')*+)>|<!--|<[!?/][^<>]*+>|<[a-zA-Z!?/][^<>]*+\Z""")
_BESIDE = frozenset(["nav", "header", "footer", "aside", "form", "button", "menu", "dialog"])
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark meter q rp rt ruby s samp small span strike strong sub sup td th time tt u var wbr"
    " math maction menclose merror mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover semantics".split()
)
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_NAMED = re.compile(r"""\b(?:class|id|role)\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s>]++))""", re.I)
_BESIDE_NAME = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert(?:s|isement|ising)?|banner|breadcrumbs?|comment(?:s|list)?|consent|cookies?|disqus|footer|login|menu|modal|nav(?:bar|igation)?"
    r"|newsletter|notice|popup|promo|related|replies|respond|share|sidebar|signup|social|sponsor(?:ed)?|subscribe|toolbar|complementary|contentinfo)(?:$|[\s_-])",
    re.I,
)


# Elements whose end tag may be omitted: which of them a new one ends, and the elements beyond which it ends none.
_ENDS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "tr": (("tr",), ("table",)),
    "tbody": (("tr", "thead", "tbody", "tfoot"), ("table",)),
    "tfoot": (("tr", "thead", "tbody", "tfoot"), ("table",)),
    "option": (("option",), ("datalist",)),
    "optgroup": (("option", "optgroup"), ("datalist",)),
}
_ENDS_P = frozenset(
    "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre search section summary table ul".split()
)


@dataclass
class Element:
    name: str
    parent: int
    article: bool = False  # is or lies in an article or main element
    beside: bool = False  # left out with all it contains
    named: bool = False  # left out for its name only, or for being a form
    links: int = 0  # whether a link was open before it


def _blocks(page: str) -> tuple[list[Element], list[tuple[str, int, int]]]:
    """The block elements of a page, parents first, and its lines: text, length outside of links, element."""
    elements = [Element("", 0)]
    stack = [0]
    opened: Counter[str] = Counter()
    found: list[tuple[str, int, int]] = []
    text: list[str] = []
    own = at = links = 0

    def end() -> None:
        nonlocal own
        line = " ".join(html.unescape("".join(text)).split())
        if line:
            found.append((line, own, stack[-1]))
        text.clear()
        own = 0

    def add(part: str) -> None:
        nonlocal own
        text.append(part)
        own += 0 if links else len(part.strip())

    def close(names: tuple[str, ...], within: tuple[str, ...]) -> None:
        """End the outermost open element of these names that lies within the innermost of the others."""
        nonlocal links
        if not any(opened[name] for name in names):
            return
        last, table = 0, False
        for i in range(len(stack) - 1, 0, -1):
            name = elements[stack[i]].name
            if name in names:
                # an end tag in a table ends nothing around the table, unless that is left out
                if not table or elements[stack[i]].beside:
                    last = i
                if not within:
                    break
            elif name in within or within and name == "table":
                break
            table |= name == "table"
        if last:
            for i in stack[last:]:
                if elements[i].beside:
                    links = elements[i].links
                    break
            opened.subtract(elements[i].name for i in stack[last:])
            del stack[last:]

    endless: set[str] = set()  # elements without an end tag from here on: looked for once
    while tag := _TAG.search(page, at):
        if tag.start() > at:
            add(page[at : tag.start()])
        at = tag.end()
        name = (tag[2] or "").lower()
        if tag[0] == "<!--":
            end_of = page.find("-->", at)
            at = end_of + 3 if end_of >= 0 else len(page)
        if not name:
            continue
        closing = bool(tag[1])
        if name in _UNSEEN:
            if closing or name not in _RAW and (name in endless or tag[3].endswith("/")):
                continue
            last = _END_TAG[name].search(page, at)
            if last:
                at = last.end()
            elif name in _RAW:
                at = len(page)
            else:
                endless.add(name)
            continue
        # elements of a page's own kind are as transparent as a span, but for their name
        if name in _INLINE or "-" in name and not _BESIDE_NAME.search(name):
            if name in ("br", "td", "th"):
                text.append(" ")
            elif name == "a":
                links = 0 if closing else 1
            continue
        end()
        if name in ("html", "body"):
            continue
        if closing:
            close((name,), ())
            continue
        if name in _ENDS_P and elements[stack[-1]].name == "p":
            close(("p",), ())
        if name in _ENDS:
            close(*_ENDS[name])
        if name in _EMPTY:
            continue
        element = Element(name, stack[-1], elements[stack[-1]].article, links=links)
        if name in ("article", "main"):
            element.article = True
        else:
            names = " ".join(a or b or c for a, b, c in _NAMED.findall(tag[3])) if tag[3] else ""
            always = name in _BESIDE and name != "form" and not (name == "header" and element.article)
            element.named = not always and (name == "form" or bool(names and _BESIDE_NAME.search(names)))
            element.beside = always or element.named
        opened[name] += 1
        stack.append(len(elements))
        elements.append(element)
    add(page[at:])
    end()
    return elements, found


def _outermost(elements: list[Element]) -> list[int]:
    """For every element the outermost one around it that is left out, or 0."""
    outer = [0] * len(elements)
    for i, e in enumerate(elements[1:], 1):
        outer[i] = outer[e.parent] or (i if e.beside else 0)
    return outer


def _keep_wrappers(elements: list[Element], found: list[tuple[str, int, int]]) -> None:
    """Take back the mark of elements that are left out for their name but hold the article."""
    if not any(e.named for e in elements):
        return
    size = [0] * len(elements)
    for _, n, i in found:
        size[i] += n
    mains = [e.name == "main" for e in elements]
    article = [0] * len(elements)  # length of the longest article inside
    for i in range(len(elements) - 1, 0, -1):
        e = elements[i]
        if e.name == "article":
            article[i] = max(article[i], size[i])
        size[e.parent] += size[i]
        mains[e.parent] |= mains[i]
        article[e.parent] = max(article[e.parent], article[i])
    for i, e in enumerate(elements):
        if not e.named or elements[e.parent].article or not (mains[i] or article[i] or 2 * size[i] > size[0]):
            continue
        outer = _outermost(elements)
        if outer[i] != i:
            continue
        # what is left of the page without this element
        rest = [(n, elements[at].article) for _, n, at in found if not outer[at]]
        holds_article = article[i] > sum(n for n, _ in rest) and not any(inside for _, inside in rest)
        holds_most = 2 * size[i] > size[0] and all(n < PARAGRAPH for n, _ in rest)
        if mains[i] or holds_article or holds_most:
            e.beside = e.named = False


def main_text(page: str | None) -> str:
    """The text between the surge and the dive around most of a page's text, one block a line."""
    elements, found = _blocks(page or "")
    _keep_wrappers(elements, found)
    outer = _outermost(elements)
    # parts beside the article have length 0, and leave no line inside of it
    blocks = [
        (line, 0 if outer[i] else max(n, int(elements[i].article)), i) for line, n, i in found if not (outer[i] and elements[elements[outer[i]].parent].article)
    ]
    sums = [sum(n for _, n, _ in blocks[i : i + WINDOW]) for i in range(len(blocks))]
    stretches, start = [], None
    for i in range(len(blocks) + 1):
        if start is None and i < len(blocks) and blocks[i][1]:
            start = i  # surge: the first line with text of its own
        elif start is not None and (i == len(blocks) or not sums[i]):
            stretches.append(blocks[start:i])
            start = None
    if len(stretches) > 1:
        best = max(stretches, key=lambda lines: sum(n for _, n, _ in lines))
        inside = _around(elements, blocks, best)
        stretches = [
            lines if lines is best or any(n >= PARAGRAPH for _, n, _ in lines) else [x for x in lines if inside[x[2]]] for lines in stretches
        ]
    return "\n".join(line for lines in stretches for line, n, _ in lines if n)


def _around(elements: list[Element], blocks: list[tuple[str, int, int]], best: list[tuple[str, int, int]]) -> list[bool]:
    """Which elements lie in the one that is the parent of most of a stretch's text."""
    direct = Counter(i for _, _, i in blocks)
    sizes: Counter[int] = Counter()
    for _, n, i in best:
        # an element with one line is a paragraph, one with more holds text between its blocks
        sizes[i if direct[i] > 1 else elements[i].parent] += n
    parent = sizes.most_common(1)[0][0]
    while elements[parent].name == "section" and elements[parent].parent:
        parent = elements[parent].parent
    inside = [i == parent for i in range(len(elements))]
    for i, e in enumerate(elements[1:], 1):
        # all that lies in it, but of the page's body only what lies directly in it
        inside[i] |= inside[e.parent] if parent else e.parent == 0
    return inside


def extract(page: Column | str) -> Column:
    """``main_text`` as a column expression."""

    def run(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py()) for p in pages], pa.string())

    run.__annotations__ = {"pages": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, "string")(page)
