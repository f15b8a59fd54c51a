"""Parse an HTML page into text blocks, each linked to its node in the tree of block-level elements."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}

# Tags grouped by their effect on text extraction: block-level, void (no content), or never rendered as text.
_BLOCK_TAGS = HEADING_TAGS | set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form header hgroup hr legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr "
    "ul".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)

# The open elements that each start tag implicitly closes, in addition to <p>.
_TERMS, _CELLS = {"dd", "dt"}, {"td", "th"}
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": _TERMS,
    "dt": _TERMS,
    "td": _CELLS,
    "th": _CELLS,
    "tr": {"tr", *_CELLS},
}

# Tags and class, id or role keywords that commonly indicate boilerplate or main content.
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "menu", "nav"}
_BOILERPLATE_WORDS = set(
    "ad ads advert advertisement advertising adverts alert alertdialog banner breadcrumb breadcrumbs byline comment "
    "comments complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion foot footer gdpr "
    "login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended "
    "related replies reply respond responses search share sharing side sidebar signup social sponsor sponsored "
    "subscribe tags teaser toolbar topbar widget".split()
)
_CONTENT_WORDS = {"article", "content", "entry", "main", "post", "story"}

# Modifier classes such as "has-sidebar" or "tag-social" do not indicate the element's own role.
_QUALIFIER_PATTERN = re.compile(
    r"(?<!\S)(?:category|tag)-\S*|\b(?:has|no|with|without)[-_]\S*"
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element.

    ``role`` is inferred from the markup: ``"furniture"`` (boilerplate), ``"header"``, ``"article"``, ``"content"``, or
    empty if unclassified.
    """

    tag: str
    parent: "Element | None"
    depth: int
    role: str = ""


@dataclass(slots=True)
class TextBlock:
    """The text between two block boundaries. ``link_share`` is its link density, the fraction of text inside links."""

    text: str
    link_share: float
    element: Element


def parse_blocks(html: str) -> tuple[list[TextBlock], list[Element]]:
    """Return the text blocks in document order and all block-level elements, parents before children.

    Malformed markup is parsed on a best-effort basis.
    """
    parser = _BlockParser()
    # Unlike browsers, HTMLParser fails on unknown marked sections and overlong numeric character references.
    parser.feed(
        re.sub(
            r"&#0*[1-9][0-9]{8,}|(?<=&#)0+(?=[0-9])",
            _shorten_char_reference,
            html.replace("<![", "<! ["),
        )
    )
    parser.close()
    parser.end_block()
    return parser.blocks, parser.elements


def _shorten_char_reference(match: re.Match) -> str:
    return "&#65533" if match[0].startswith("&") else ""


def _classify_element(tag: str, attributes: dict[str, str | None]) -> str:
    if tag in _BOILERPLATE_TAGS:
        return "furniture"
    words = set()
    if attributes and tag not in ("body", "html"):
        attribute_text = " ".join(
            attributes.get(name) or "" for name in ("class", "id", "role", "itemprop")
        )
        words = {
            word.lower()
            for word in _NAME_WORD_PATTERN.findall(
                _QUALIFIER_PATTERN.sub("", attribute_text)
            )
        }
    if words & _BOILERPLATE_WORDS:
        return "furniture"
    if tag == "header" or "header" in words:
        return "header"
    if tag == "article":
        return "article"
    return "content" if tag == "main" or words & _CONTENT_WORDS else ""


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[TextBlock] = []
        self.elements = [Element("", None, 0)]
        # Stack of open tags as (tag, innermost block-level element, whether its text is hidden).
        self._open = [("", self.elements[0], False)]
        self._open_tags = Counter()
        self._pieces = []
        self._linked = 0
        self._after_break = False

    def end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(
                    TextBlock(
                        text, min(self._linked / len(text), 1.0), self._open[-1][1]
                    )
                )
            self._pieces, self._linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS and not self._open[-1][2]:
            self.end_block()
            while self._open[-1][1].tag == "p" or self._open[-1][
                1
            ].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(self._open[-1][1].tag)
        elif tag == self._open[-1][0] and tag in ("a", "p", *_IMPLIED_END_TAGS):
            self.handle_endtag(tag)
        _, element, is_hidden = self._open[-1]
        if tag == "br" and not is_hidden:
            # Treat a single <br> as whitespace and two consecutive ones as a paragraph break.
            self._pieces.append(" ")
            if self._after_break:
                self.end_block()
            self._after_break = True
        if tag in _VOID_TAGS:
            return
        attributes = dict(attrs)
        hidden_by_attribute = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
            attributes.get("style") or ""
        )
        is_hidden = is_hidden or tag in _NON_TEXT_TAGS or bool(hidden_by_attribute)
        if tag in _BLOCK_TAGS and not is_hidden:
            element = Element(
                tag, element, element.depth + 1, _classify_element(tag, attributes)
            )
            self.elements.append(element)
        self._open.append((tag, element, is_hidden))
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if not self._open_tags[tag]:
            return
        while True:
            closed_tag, _, is_hidden = self._open[-1]
            if closed_tag in _BLOCK_TAGS and not is_hidden:
                self.end_block()
            self._open.pop()
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                return

    def handle_data(self, data: str) -> None:
        if not self._open[-1][2]:
            self._pieces.append(data)
            self._after_break = self._after_break and data.isspace()
            if self._open_tags["a"]:
                self._linked += len(data.strip())
