"""Parse a web page into text blocks in a single pass, tolerating malformed HTML."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# Each alternative consumes the rest of the page if it is unterminated, so nothing is scanned twice.
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+"""
_MARKUP = re.compile(
    rf"""<(?:
        !--(?:-?>|.*?(?:--!?>|\Z))
      | (?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]){_ATTRIBUTES}
            (?:(?<=/)>|.*?(?:</(?P=raw)(?=[\s/>])[^>]*+>?|\Z))
      | (?P<closing>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})>?
      | [!?/][^>]*+>?
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Overlong decimal character references, which `unescape` would fail to convert.
_LONG_NUMERIC_ENTITY = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that start a new block of text.
BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr legend li main menu nav ol p pre section summary
    table tbody td tfoot th thead tr ul""".split()
)
# Void elements, and elements whose attributes don't describe a specific part of the page.
UNTRACKED_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
# Elements that are implicitly closed by the next start tag of the same name.
IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li option td th tr".split())
# Elements whose text is excluded from extraction.
NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)

# Tags, ARIA roles and class/id keywords that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
BOILERPLATE_ROLES = frozenset(
    """alert alertdialog banner complementary contentinfo dialog menu menubar navigation
    search""".split()
)
ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts promo sponsor sponsored".split()
)
BOILERPLATE_WORDS = ADVERT_WORDS | frozenset(
    """alert aside banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright
    disclaimer disqus foot footer gdpr header login masthead menu modal nav navbar navigation
    newsletter notice pager pagination popup related replies reply respond share sharing side
    sidebar signup social subscribe toolbar topbar widget""".split()
)
CONTENT_WORDS = frozenset("article content entry main post story".split())
# Class names with one of these prefixes describe a state or a topic, not a part of the page.
QUALIFIERS = frozenset("category has is no tag with without".split())

UNMARKED, CONTENT_AREA, ARTICLE = range(3)
# Score multiplier for text in the same container as a headline when locating the main content.
HEADLINE_WEIGHT = 4

BLOCK_TYPE = "struct<text:string,words:int,link_density:double,heading:int,furniture:int,standing:int>"


class Block(NamedTuple):
    text: str
    words: int
    # Fraction of the block's characters that are inside links.
    link_density: float
    # 2 for a headline (h1), 1 for any other heading, otherwise 0.
    heading: int
    # 1 if the enclosing markup indicates boilerplate, such as a menu, advert or comment.
    furniture: int
    # -1 outside the main content. Inside it, 2 if the page has an article element, 1 if it only
    # marks a content area, otherwise 0.
    standing: int


@dataclass(slots=True, eq=False)
class _Element:
    name: str
    parent: _Element | None = None
    marker: int = UNMARKED
    heading: int = 0
    link: bool = False
    silent: bool = False
    furniture: bool = False
    # Possible boilerplate: a form or an element with a boilerplate class may also wrap the page.
    suspect: bool = False
    holds_headline: bool = False
    characters: int = 0
    in_core: bool = False

    def lineage(self) -> Iterator[_Element]:
        element = self
        while element:
            yield element
            element = element.parent


def text_blocks(html: str) -> list[Block]:
    """Extract the visible text blocks, decoding entities and collapsing whitespace."""
    page, position = _Page(), 0
    for tag in _MARKUP.finditer(html):
        if tag.start() > position:
            page.add_text(html[position : tag.start()])
        position = tag.end()
        if name := (tag["name"] or "").lower():
            if name in BLOCK_TAGS:
                page.end_block()
            if tag["closing"]:
                page.close(name)
            elif name not in UNTRACKED_TAGS:
                page.open(name, tag["attributes"])
    page.add_text(html[position:])
    page.end_block()
    return page.blocks()


class _Page:
    def __init__(self) -> None:
        self.current = _Element("")
        self.elements = [self.current]
        self.open_names: Counter[str] = Counter()
        self.pieces: list[tuple[str, _Element]] = []
        self.found: list[tuple[str, float, _Element]] = []

    def add_text(self, raw: str) -> None:
        if not self.current.silent:
            text = (
                unescape(_LONG_NUMERIC_ENTITY.sub(r"&#\1", raw)) if "&" in raw else raw
            )
            self.pieces.append((text.replace("\N{BYTE ORDER MARK}", ""), self.current))

    def end_block(self) -> None:
        if text := " ".join("".join(part for part, _ in self.pieces).split()):
            link_chars = sum(
                len(" ".join(part.split())) for part, node in self.pieces if node.link
            )
            element = next(node for part, node in self.pieces if part.strip())
            element.characters += len(text)
            self.found.append((text, link_chars / len(text), element))
        self.pieces = []

    def open(self, name: str, attributes: str) -> None:
        if name in BLOCK_TAGS:
            self.close("p")
        if name in IMPLICITLY_CLOSED_TAGS and name == self.current.name:
            self.close(name)
        parent = self.current
        element = _Element(
            name, parent, parent.marker, parent.heading, parent.link, parent.silent
        )
        _annotate_element(element, attributes)
        self.elements.append(element)
        if not attributes.endswith((" /", '"/', "'/")) and attributes != "/":
            self.current = element
            self.open_names[name] += 1

    def close(self, name: str) -> None:
        open_count = self.open_names[name]
        while open_count and self.open_names[name] == open_count:
            self.open_names[self.current.name] -= 1
            self.current = self.current.parent

    def blocks(self) -> list[Block]:
        root, *descendants = self.elements
        for element in reversed(descendants):
            element.parent.characters += element.characters
            element.parent.holds_headline |= element.holds_headline
        for element in descendants:
            is_large = (
                element.name in ("article", "main")
                or 2 * element.characters > root.characters
            )
            is_wrapper = element.holds_headline and is_large
            element.furniture |= element.parent.furniture or (
                element.suspect and not is_wrapper
            )
        best_marker = max(
            (node.marker for _, _, node in self.found if not node.furniture),
            default=UNMARKED,
        )
        self._core(best_marker).in_core = True
        for element in descendants:
            element.in_core |= element.parent.in_core
        return [
            Block(
                text,
                # Estimate the word count from byte length for scripts written without spaces.
                max(text.count(" ") + 1, len(text.encode()) // 16),
                link_density,
                node.heading,
                int(node.furniture),
                (
                    best_marker
                    if node.in_core
                    and (node.marker >= best_marker or node.heading == 2)
                    else -1
                ),
            )
            for text, link_density, node in self.found
        ]

    def _core(self, marker: int) -> _Element:
        """Find the element enclosing the sibling blocks with the most text, and their headline.

        Falls back to the page root if there is no headline or article element.
        """
        root = self.elements[0]
        scores = Counter()
        headlines = {}
        headline = None
        for text, link_density, node in self.found:
            container = node
            while (
                container.parent
                and container.characters == len(text)
                and container.name != "article"
            ):
                container = container.parent
            if node.heading == 2 and (node.marker or not node.furniture):
                headline = container
            elif node.marker == marker and not node.furniture:
                weight = HEADLINE_WEIGHT if container is headline else 1
                scores[container] += len(text) * (1 - link_density) * weight
                headlines[container] = headlines.get(container) or headline
        best_container = max(scores, key=scores.get, default=root)
        article = next(
            (node for node in best_container.lineage() if node.name == "article"), None
        )
        ancestors = set((headlines.get(best_container) or article or root).lineage())
        candidates = (
            node
            for node in (article or best_container).lineage()
            if node.name != "section"
        )
        return next(node for node in candidates if node in ancestors)


def _annotate_element(element: _Element, attribute_text: str) -> None:
    """Set an element's classification flags from its tag name and attributes."""
    name = element.name
    attributes = {
        key.lower(): "".join(value)
        for key, *value in _ATTRIBUTE.findall(attribute_text)
    }
    role, keywords = attributes.get("role"), set()
    for (
        class_or_id
    ) in f"{attributes.get('class', '')} {attributes.get('id', '')}".split():
        parts = [part.lower() for part in _NAME_PART.findall(class_or_id)]
        if parts and parts[0] not in QUALIFIERS:
            keywords.update(parts)

    element.link |= name == "a" and "href" in attributes
    element.silent |= (
        name in NON_TEXT_TAGS
        or "hidden" in attributes
        or "display:none" in attributes.get("style", "").replace(" ", "").lower()
        or (name not in BLOCK_TAGS and not ADVERT_WORDS.isdisjoint(keywords))
    )
    element.furniture = name in BOILERPLATE_TAGS or role in BOILERPLATE_ROLES
    element.holds_headline = name in ("h1", "main")
    if name in HEADINGS:
        element.heading = 2 if name == "h1" else 1
    elif name in BLOCK_TAGS:
        element.suspect = name == "form" or not BOILERPLATE_WORDS.isdisjoint(keywords)
        if name == "article" or attributes.get("itemprop") == "articleBody":
            # Treat a nested article as a comment or a teaser.
            element.suspect |= name == "article" and element.marker == ARTICLE
            element.marker = ARTICLE
        elif "main" in (name, role) or not CONTENT_WORDS.isdisjoint(keywords):
            element.marker = max(element.marker, CONTENT_AREA)
