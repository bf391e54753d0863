"""Main text of web pages: paragraphs give points to the elements around them."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache, partial

import pyarrow as pa
from pyspark.sql import DataFrame

from tremora.llm.shipping import ship_package

# Comments, scripts and the like go as a whole; else a tag: its slash, name and attributes. As in
# browsers, a quote opens a value only right after an equals sign.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<svg\b[^<>]*/>|<(script|style|noscript|template|svg|iframe|textarea|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9-]*)((?:[^>=]|=\s*+(?:\"[^\"]*\"|'[^']*'|[^\s>\"'][^\s>]*)?+)*+)>|<[!?/][^>]*>",
    re.S | re.I,
)
# Elements that begin a new block of text.
BLOCKS = frozenset(
    "address article aside blockquote body button center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol option p pre section select summary table tbody td tfoot th thead tr ul".split()
)
HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
# Elements that never belong to the main text.
BOILERPLATE = frozenset("aside button dialog footer form head header menu nav option select".split())
# Class, id and role names of such elements consist of these words, of which one is in the first
# group. Names with any other word, as has-sidebar or comments-open, tell an element's state.
_BOILERPLATE_WORD = re.compile(
    r"ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disclaimer|disqus|footer|gdpr|masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|popup|"
    r"promo\w*|related|share|sharing|sidebar|social|sponsor\w*|subscribe|widgets?|contentinfo|complementary|respond|replies"
)
_PLAIN_WORD = re.compile(
    r"\d*|area|articles?|bar|block|body|bottom|box|buttons?|container|entry|form|global|header|icons?|inner|items?|left|legal|links?|list|main|messages?|mobile|"
    r"outer|overlay|page|policy|posts?|primary|readers?|right|secondary|section|signup|site|slot|stories|text|thread|top|trail|unit|users?|wrap|wrapper"
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
# A start tag that ends an open element of the given names.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_EMPTY = frozenset("hr".split())


class Element:
    """A block element: the text in it, its points, and whether it looks like boilerplate."""

    __slots__ = ("name", "above", "depth", "dropped", "in_article", "titled", "points", "letters", "linked", "all_letters", "all_linked", "beside")

    def __init__(self, name: str, above: Element | None, dropped: bool):
        self.name, self.above, self.dropped = name, above, dropped
        self.depth = above.depth + 1 if above else 0
        self.in_article = name == "article" or bool(above and above.in_article)
        self.titled = name in ("h1", "main")
        self.points = self.letters = self.linked = self.all_letters = self.all_linked = 0.0
        self.beside = None


def _sum_up(elements: list[Element], ignored: tuple[str, ...] = ()) -> None:
    """Add up the text in and below each element. Elements come after those that they are in."""
    for element in elements:
        element.all_letters, element.all_linked = element.letters, element.linked
    for element in reversed(elements):
        if element.name in ignored:
            element.all_letters = element.all_linked = 0.0
        if element.above:
            element.above.all_letters += element.all_letters
            element.above.all_linked += element.all_linked
            element.above.titled |= element.titled


@lru_cache(1 << 16)
def _boilerplate_name(name: str) -> bool:
    words = re.split("[_-]+", name.lower())
    named = [bool(_BOILERPLATE_WORD.fullmatch(w)) for w in words]
    return any(named) and all(known or _PLAIN_WORD.fullmatch(w) for known, w in zip(named, words))


def _dropped(name: str, attributes: str, above: Element) -> bool:
    if name in BOILERPLATE and not (name == "header" and above.in_article):  # there it holds the headline
        return True
    if "=" not in attributes or name in ("html", "body", "article", "main"):
        return False
    return any(_boilerplate_name(n) for m in _NAMES.findall(attributes) for n in "".join(m).split())


def _without_boilerplate(blocks: list[tuple[Element, str]], elements: list[Element]) -> list[tuple[Element, str]]:
    """The blocks outside boilerplate.

    Forms and widgets can be around a whole page. So an element that holds most of the page's text
    outside links is no boilerplate if it also holds the page's title, or nearly all text there is.
    """
    _sum_up(elements, ignored=("button", "option", "select"))
    root = elements[0]
    total = root.all_letters - root.all_linked
    for element in elements:
        letters = element.all_letters - element.all_linked
        if element.dropped and letters > total / 2:
            element.dropped = not (element.titled or not root.titled and letters > 0.95 * total)
        element.dropped |= bool(element.above and element.above.dropped)
    return [(element, text) for element, text in blocks if not element.dropped]


def _holder(element: Element) -> Element:
    """The element around a paragraph or heading; any other element itself."""
    return element.above if element.name in ("p", "pre", *HEADINGS) and element.above else element


def text_blocks(page: str) -> tuple[list[tuple[Element, str]], list[Element]]:
    """The page's blocks in order, each with its element, without boilerplate; and all elements."""
    at = root = Element("", None, False)
    found, elements, parts, linked, link, last = [], [root], [], 0, None, 0
    open_names = Counter()

    def close() -> None:
        nonlocal parts, linked
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                found.append((at, text))
                at.letters += len(text)
                at.linked += min(linked, len(text))
        parts, linked = [], 0

    def leave() -> None:
        """Close the innermost element, and a link that began in it."""
        nonlocal at, link
        open_names[at.name] -= 1
        at = at.above
        if link and at.depth < link.depth:
            link = None

    for tag in _MARKUP.finditer(page, 0, page.rfind(">") + 1):
        if tag.start() > last:
            parts.append(page[last : tag.start()])
            linked += bool(link) * (tag.start() - last)
        last = tag.end()
        if not tag[3]:
            continue
        name, ends = tag[3].lower(), bool(tag[2])
        if name in BLOCKS:
            close()
            if ends:
                if open_names[name]:
                    while at.name != name:
                        leave()
                    leave()
                continue
            while at.name == "p" or at.name in _ENDS.get(name, ()):
                leave()
            if name not in _EMPTY:
                at = Element(name, at, _dropped(name, tag[4], at))
                elements.append(at)
                open_names[name] += 1
        elif name == "a":
            link = at if not ends and "href" in tag[4].lower() else None
        elif name == "br" and parts:
            parts.append(" ")
    if last < len(page):
        parts.append(page[last:])
    close()
    return _without_boilerplate(found, elements), elements


def main_text(page: str) -> str:
    """The page's main text, a line per block.

    Each block gives 1 point, 1 per comma and up to 3 for its length to the element around its
    paragraph, half to the next and a third to the one above. An element's points count by the
    share of its text outside links. The best element is kept whole. What stands beside it, or
    beside an element around it, belongs to the text as well, however short: only lists of links
    are left out there. Time and memory grow in proportion to the page.
    """
    blocks, elements = text_blocks(page)
    if not blocks:
        return ""
    for element in elements:
        if element.dropped:
            element.letters = element.linked = 0.0
    _sum_up(elements)
    for element, text in blocks:
        points, around = 1 + text.count(",") + min(len(text) / 100, 3), _holder(element)
        for i in range(1, 4):
            if around:
                around.points += points / i
                around = around.above
    best = max((e for e in elements if e.all_letters), key=lambda e: e.points * (1 - e.all_linked / e.all_letters))
    path, around = {best}, best
    while around := around.above:
        path.add(around)
    for element in elements[1:]:  # the outermost element that holds it beside the best one's path
        if element not in path and element.above is not best:
            element.beside = element.above.beside or (element if element.above in path else None)

    def listed(element: Element) -> bool:
        """Whether the block is one of a list of links, or its heading, outside the best element."""
        if element.beside is None and element not in path or element is best:
            return False
        letters, linked = (element.beside.all_letters, element.beside.all_linked) if element.beside else (element.letters, element.linked)
        if linked <= letters / 2:
            return False
        if element.name in HEADINGS:
            holder = _holder(element)
            return holder.all_linked > holder.all_letters / 2
        return element.linked > element.letters / 2

    return "\n".join(text for element, text in blocks if not listed(element))


def _extract(batches: Iterator[pa.RecordBatch], html_col: str, kept: list[str]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(page or "") for page in batch[html_col].to_pylist()]
        yield pa.record_batch({c: batch[c] for c in kept} | {"text": pa.array(texts, pa.string())})


def extract_main_text(pages: DataFrame, html_col: str) -> DataFrame:
    """Replace the HTML column by ``text``, the main text of the whole page (see ``main_text``).

    A null or empty page has an empty text. Other columns are kept, but for a column named text.
    """
    ship_package(pages.sparkSession)
    kept = [c for c in pages.columns if c not in (html_col, "text")]
    fields = [f"`{c}` {pages.schema[c].dataType.simpleString()}" for c in kept]
    return pages.select(*[f"`{c}`" for c in kept], html_col).mapInArrow(partial(_extract, html_col=html_col, kept=kept), ", ".join([*fields, "text string"]))
