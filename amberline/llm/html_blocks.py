"""Split an HTML page into blocks of visible text, annotated with hints from the markup.

Parsing is a single pass in linear time. Unclosed and unmatched tags are handled much as a browser
handles them, and malformed HTML never raises an error.
"""

import html
import re
from collections import defaultdict
from enum import Enum, IntEnum, auto
from typing import NamedTuple

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that end a block. Body text elements count as part of their enclosing container.
BODY_TEXT_TAGS = HEADINGS | set(
    "p pre blockquote ul ol li dl dt dd section hgroup figure figcaption address".split()
)
_BLOCK_TAGS = BODY_TEXT_TAGS | set(
    "html body div main article header footer nav aside menu dialog form fieldset center details"
    " summary table caption thead tbody tfoot tr td th hr".split()
)
# Void elements, raw text elements (not parsed as markup), and elements with no readable text.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE)
    for tag in "script style title textarea noscript noframes iframe".split()
}
_SKIPPED_TAGS = set(
    "template svg canvas object audio video select datalist button label rp".split()
)
# Open elements that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(("dt", "dd"), {"dt", "dd"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    "tr": {"tr", "td", "th"},
    **dict.fromkeys((*HEADINGS, "p"), HEADINGS),
}

# Tags, ARIA roles, and words in classes and ids that indicate boilerplate.
_BOILERPLATE_TAGS_AND_ROLES = set(
    "nav aside footer menu dialog navigation banner complementary contentinfo search alert"
    " alertdialog".split()
)
_BOILERPLATE_WORDS = set(
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager masthead topbar footer"
    " sidebar widget related recommended cookie cookies consent notice popup modal ad ads advert"
    " adverts advertisement advertising banner promo sponsor sponsored newsletter subscribe signup"
    " login share sharing social byline meta tags comment comments reply replies respond".split()
)
# Boilerplate stems inside concatenated words, plus French, German and Spanish equivalents.
_BOILERPLATE_STEM_PATTERN = re.compile(
    "breadcrumb|footer|sidebar|(?:main|site|sub|top)(?:menu|nav)|cookie(?:ba|consent|notice)"
    "|comment(?:aire|box|form|list|section)|kommentar|comentario|publicite|publicidad|werbung"
)
# Words in classes and ids that indicate main content.
_CONTENT_WORDS = set("article content entry main post story".split())
# Modifier classes describe an element's topic or surroundings rather than its role.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:category|has|no|tag|topic|with|without)-\S+"
)
# Classes of ads and screen reader labels that can appear inline.
_AD_AND_HIDDEN_CLASSES = set(
    "ad ads adsbygoogle advert advertisement screen-reader-text sr-only visually-hidden".split()
)

_MARKUP_PATTERN = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))|[!?][^>]*+>?"""
    r"""|(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?)""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/"']++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_IDENTIFIER_WORD_PATTERN = re.compile("[A-Z]?[a-z]++|[A-Z]++")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Nine digits already exceed the Unicode range, and Python rejects ints with thousands of digits.
_OVERLONG_CHARREF_PATTERN = re.compile("&#(?=[0-9]{10})0*([0-9]{1,9})[0-9]*")


class Hint(Enum):
    """Boilerplate signal: definite (by tag or role), suspected (e.g. by class), or a header."""

    NONE = auto()
    FURNITURE = auto()
    SUSPECT = auto()
    HEADER = auto()


class ContentMarker(IntEnum):
    """How strongly an element's markup indicates that it contains the main content."""

    NONE = 0
    NAMED = 1
    MAIN = 2
    ARTICLE = 3


class Element(NamedTuple):
    """A block-level element. `parent` indexes `Page.elements`, where parents precede children."""

    tag: str
    parent: int
    hint: Hint = Hint.NONE
    mark: ContentMarker = ContentMarker.NONE


class Block(NamedTuple):
    """Whitespace-normalized text, its number of link characters, and the index of its element."""

    text: str
    link_chars: int
    element: int


class Page(NamedTuple):
    elements: list[Element]
    blocks: list[Block]


def split_blocks(source: str) -> Page:
    """Parse HTML into blocks in document order. One `<br>` is a space; two in a row end a block."""
    parser, position = _BlockParser(), 0
    while markup := _MARKUP_PATTERN.search(source, position):
        parser.add_text(source[position : markup.start()])
        position, (closing_slash, tag, attributes) = markup.end(), markup.groups("")
        tag = tag.lower()
        if closing_slash:
            parser.end(tag)
        elif tag in _RAW_TEXT_END_PATTERNS and not attributes.endswith("/"):
            position = _RAW_TEXT_END_PATTERNS[tag].search(source, position).start()
        elif tag:
            parser.start(tag, attributes)
    parser.add_text(source[position:])
    parser.end_block()
    return parser.page


class _OpenElement(NamedTuple):
    tag: str
    element: int
    in_link: bool
    is_unread: bool


class _BlockParser:
    def __init__(self) -> None:
        self.page = Page([Element("", 0)], [])
        self._stack = [_OpenElement("", 0, False, False)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._parts: list[str] = []
        self._link_chars = 0
        self._after_break = False

    def add_text(self, text: str) -> None:
        if not text or self._stack[-1].is_unread:
            return
        if "&" in text:
            text = html.unescape(_OVERLONG_CHARREF_PATTERN.sub(r"&#\1", text))
        self._parts.append(text)
        self._after_break &= text.isspace()
        if self._stack[-1].in_link:
            self._link_chars += len(" ".join(text.split()))

    def start(self, tag: str, attribute_text: str) -> None:
        top = self._stack[-1]
        pairs = _ATTRIBUTE_PATTERN.findall(attribute_text)
        attributes = {name.lower(): value.strip("\"'") for name, value in pairs}
        is_block = tag in _BLOCK_TAGS or (
            not top.is_unread and self._is_component(tag, attributes)
        )
        if tag in _BLOCK_TAGS and (top.tag in _BLOCK_TAGS or not top.is_unread):
            if not top.is_unread:
                self.end_block()
            while (
                innermost := self._innermost()
            ) == "p" or innermost in _IMPLIED_END_TAGS.get(tag, ()):
                self.end(innermost)
        elif is_block and not top.is_unread:
            self.end_block()
        elif tag == "br" and not top.is_unread:
            self._break_line()
        elif tag == "a" == top.tag:
            self.end(tag)
        is_self_closing = attribute_text.endswith("/") and (
            tag in _SKIPPED_TAGS or "-" in tag
        )
        if tag not in _VOID_TAGS and not is_self_closing:
            self._open(tag, attributes, is_block)

    def end(self, tag: str) -> None:
        if not self._depths[tag]:
            if tag == "p":
                self.end_block()
            return
        depth = self._depths[tag][-1]
        top = self._stack[-1]
        closing = self._stack[depth]
        parent = self._stack[depth - 1]
        # Closing an inline formatting tag inside a block opened after it does not end that block.
        if closing.element != top.element and closing[1:] == parent[1:]:
            return
        if top.element != parent.element and not closing.is_unread:
            self.end_block()
        while len(self._stack) > depth:
            self._depths[self._stack.pop().tag].pop()

    def end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.page.blocks.append(
                Block(text, self._link_chars, self._stack[-1].element)
            )
        self._parts, self._link_chars = [], 0

    def _break_line(self) -> None:
        if self._after_break:
            self.end_block()
        self._parts.append(" ")
        self._after_break = True

    def _innermost(self) -> str:
        return self.page.elements[self._stack[-1].element].tag

    def _is_component(self, tag: str, attributes: dict[str, str]) -> bool:
        """Check for a custom element (e.g. `site-footer`) outside body text with a hint or marker."""
        if "-" not in tag or self._innermost() in BODY_TEXT_TAGS - {"section"}:
            return False
        return _classify_element(tag, attributes, False) != (
            Hint.NONE,
            ContentMarker.NONE,
        )

    def _open(self, tag: str, attributes: dict[str, str], is_block: bool) -> None:
        _, element_idx, in_link, is_skipped = self._stack[-1]
        if not is_block:
            is_skipped |= not _AD_AND_HIDDEN_CLASSES.isdisjoint(
                attributes.get("class", "").split()
            )
        else:
            is_nested = tag == "article" and bool(self._depths[tag])
            self.page.elements.append(
                Element(
                    tag, element_idx, *_classify_element(tag, attributes, is_nested)
                )
            )
            element_idx = len(self.page.elements) - 1
        is_hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
            attributes.get("style", "")
        )
        in_link |= tag == "a" and "href" in attributes
        is_skipped |= tag in _SKIPPED_TAGS or bool(is_hidden)
        self._depths[tag].append(len(self._stack))
        self._stack.append(_OpenElement(tag, element_idx, in_link, is_skipped))


def _classify_element(
    tag: str, attributes: dict[str, str], is_nested_article: bool
) -> tuple[Hint, ContentMarker]:
    """Return an element's boilerplate hint and content marker.

    Nested articles are suspect because they are the HTML convention for user comments. Heading ids
    are ignored because they are generated from the heading text, as in "related-work".
    """
    classes = _MODIFIER_CLASS_PATTERN.sub("", attributes.get("class", ""))
    element_id = "" if tag in HEADINGS else attributes.get("id", "")
    names = f"{classes} {element_id} {tag if '-' in tag else ''}"
    words = (
        set()
        if tag in ("html", "body")
        else set(map(str.lower, _IDENTIFIER_WORD_PATTERN.findall(names)))
    )
    tag_and_role = {tag, attributes.get("role", "").lower()}
    has_boilerplate_name = words & _BOILERPLATE_WORDS or any(
        map(_BOILERPLATE_STEM_PATTERN.search, words)
    )
    if tag_and_role & _BOILERPLATE_TAGS_AND_ROLES:
        hint = Hint.FURNITURE
    elif has_boilerplate_name or tag == "form" or is_nested_article:
        hint = Hint.SUSPECT
    else:
        hint = Hint.HEADER if "header" in tag_and_role | words else Hint.NONE
    if "article" in tag_and_role:
        return hint, ContentMarker.ARTICLE
    if "main" in tag_and_role:
        return hint, ContentMarker.MAIN
    return hint, ContentMarker.NAMED if words & _CONTENT_WORDS else ContentMarker.NONE
