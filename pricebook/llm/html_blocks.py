"""Split an HTML page into text blocks and compute the features used by the ``main_text`` rules."""

import re
from collections import Counter
from collections.abc import Set
from html.parser import HTMLParser
from itertools import count
from operator import attrgetter
from string import punctuation
from typing import NamedTuple

import pyarrow as pa

from pricebook.llm.html_story import (
    ARTICLE,
    IN_HEADER,
    MAIN,
    PAGE,
    Block,
    Container,
    mark_article,
)

BLOCK_TYPE = pa.struct(
    {
        "text": pa.string(),
        "length": pa.int32(),
        "link_density": pa.float64(),
        "stop_density": pa.float64(),
        "heading": pa.int32(),
        "furniture": pa.int32(),
        "region": pa.int32(),
        "family": pa.string(),
    }
)

# HTML tags grouped by role.
_ROOT_TAGS = {"html", "body"}
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "header", "menu", "nav"}
_BLOCK_TAGS = _HEADING_TAGS | _BOILERPLATE_TAGS
_BLOCK_TAGS |= set(
    "address article blockquote body caption center dd details div dl dt fieldset figcaption figure hr legend li "
    "main ol p pre section summary table td th tr ul".split()
)
_INVISIBLE_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Map each start tag to the open elements it implicitly closes.
_CELLS, _TERMS = {"td", "th"}, {"dd", "dt"}
_IMPLICIT_END_TAGS = {
    "dd": _TERMS,
    "dt": _TERMS,
    "li": {"li"},
    "td": _CELLS,
    "th": _CELLS,
    "tr": {"tr", *_CELLS},
}

# Words in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_NAMES = set(
    "ad ads advert adverts advertisement advertising aside banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog footer gdpr header login masthead menu modal "
    "nav navbar navigation newsletter notice pagination popup promo recommended related replies reply respond share "
    "sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
# Names containing these words describe the content or its layout, e.g. 'tag-social' and 'has-sidebar'.
_LAYOUT_NAMES = {"category", "has", "layout", "no", "tag", "with"}
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class _Element(NamedTuple):
    """An open HTML element and the properties that apply to its text."""

    tag: str = "html"
    number: int = 0
    family: str | None = None
    unseen: bool = False
    link: bool = False
    heading: int = 0
    furniture: int = 0
    header: int = 0
    region: int = PAGE
    classes: str = ""
    first_block: int = 0


def parse_blocks(html: str, stop_words: Set[str]) -> list[tuple]:
    """Return the non-empty blocks in page order as ``BLOCK_TYPE`` tuples. Malformed HTML is parsed best-effort."""
    parser = _BlockParser(stop_words)
    # HTMLParser rejects unknown marked sections, which browsers treat as comments.
    parser.feed(html.replace("<![", "<! ["))
    parser.close()
    parser.end_page()
    mark_article(parser.blocks, parser.boxes, parser.title)
    return list(map(attrgetter(*BLOCK_TYPE.names), parser.blocks))


class _BlockParser(HTMLParser):
    def __init__(self, stop_words: Set[str]):
        super().__init__()
        self.stop_words = stop_words
        self.blocks: list[Block] = []
        self.boxes: list[Container] = []
        self.title = ""
        self.open = [_Element()]
        self.open_tags = Counter()
        self.numbers = count(1)
        self.texts: list[tuple[str, _Element]] = []
        self.line_is_empty = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._close("p")
            self.end_block()
        if tag == "a":
            self._close(tag)
        while self.open[-1].tag in _IMPLICIT_END_TAGS.get(tag, ()):
            self._close(self.open[-1].tag)
        if tag == "br":
            self._break_line()
        if tag not in _VOID_TAGS:
            self.open.append(
                _create_child_element(
                    self.open[-1],
                    tag,
                    next(self.numbers),
                    dict(attrs),
                    len(self.blocks),
                )
            )
            self.open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self.open[-1].unseen:
            self.texts.append((data, self.open[-1]))
            self.line_is_empty &= data.isspace()
        elif self.open[-1].tag == "title" and not self.title:
            self.title = " ".join(data.split())

    def _break_line(self) -> None:
        """Treat a single line break as whitespace and two consecutive breaks as a block boundary."""
        if self.line_is_empty:
            self.end_block()
        self.handle_data(" ")
        self.line_is_empty = True

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with its unclosed descendants."""
        closed_tag = None
        while self.open_tags[tag] and closed_tag != tag:
            element = self.open.pop()
            closed_tag = element.tag
            self.open_tags[closed_tag] -= 1
            if closed_tag in _BLOCK_TAGS and element.first_block < len(self.blocks):
                kind = self.open[-1].number, closed_tag, element.classes
                self.boxes.append(
                    Container(closed_tag, kind, element.first_block, len(self.blocks))
                )

    def end_page(self) -> None:
        """Flush the final block and close any remaining open elements."""
        self.end_block()
        while len(self.open) > 1:
            self._close(self.open[-1].tag)

    def end_block(self) -> None:
        """Flush buffered text as a block and compute its features. Boilerplate inline with other text is dropped."""
        fragments, self.texts = self.texts, []
        elements = [element for text, element in fragments if not text.isspace()]
        if not elements:
            return
        primary = min(elements, key=lambda element: element.furniture)
        fragments = [
            (text, element.link)
            for text, element in fragments
            if element.furniture == primary.furniture
        ]
        block_text = " ".join("".join(text for text, _ in fragments).split())
        if words := block_text.lower().split():
            link_density = sum(
                len(" ".join(text.split())) for text, is_link in fragments if is_link
            ) / len(block_text)
            stop_density = sum(
                word.strip(punctuation) in self.stop_words for word in words
            ) / len(words)
            dom_features = (
                primary.heading,
                primary.furniture or _header_boilerplate_id(primary),
                primary.region,
                primary.family,
            )
            self.blocks.append(
                Block(
                    block_text,
                    len(block_text),
                    link_density,
                    stop_density,
                    *dom_features,
                )
            )


def _header_boilerplate_id(element: _Element) -> int:
    """Return the boilerplate id for text inside a header.

    Only the heading can belong to the article, and it always does inside an explicitly marked content region.
    """
    if element.header and element.heading:
        return IN_HEADER if element.region == PAGE else 0
    return element.header


def _create_child_element(
    parent: _Element,
    tag: str,
    element_id: int,
    attributes: dict[str, str | None],
    first_block: int,
) -> _Element:
    region = PAGE
    if tag == "article" or attributes.get("itemprop") == "articleBody":
        region = ARTICLE
    elif tag == "main" or attributes.get("role") == "main":
        region = MAIN
    boilerplate_hints = {tag} & _BOILERPLATE_TAGS
    if attributes and tag not in (*_ROOT_TAGS, "main"):
        boilerplate_hints |= _find_boilerplate_names(attributes)
    # A header nested below the top level may belong to the content and contain its headline.
    is_nested_header = boilerplate_hints == {"header"} and parent.tag not in _ROOT_TAGS
    is_hidden = (
        "hidden" in attributes
        or _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "") is not None
    )
    return _Element(
        tag,
        element_id,
        family=(
            f"{parent.number} {tag}"
            if tag in _BLOCK_TAGS and parent.tag not in _ROOT_TAGS
            else parent.family
        ),
        unseen=parent.unseen or is_hidden or tag in _INVISIBLE_TAGS,
        link=parent.link or (tag == "a" and "href" in attributes),
        heading=(
            int(tag[1])
            if tag in _HEADING_TAGS
            else parent.heading * (tag not in _BLOCK_TAGS)
        ),
        furniture=(
            element_id
            if boilerplate_hints and not is_nested_header
            else parent.furniture * (tag != "main")
        ),
        header=element_id if is_nested_header else parent.header * (tag != "main"),
        region=max(parent.region, region),
        classes=attributes.get("class") or "",
        first_block=first_block,
    )


def _find_boilerplate_names(attributes: dict[str, str | None]) -> set[str]:
    names = " ".join(
        attributes.get(attribute) or "" for attribute in ("class", "id", "role")
    ).split()
    split_names = (
        {word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", name)}
        for name in names
    )
    return {
        word
        for words in split_names
        if not words & _LAYOUT_NAMES
        for word in words & _BOILERPLATE_NAMES
    }
