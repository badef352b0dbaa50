"""Parse HTML into a list of text blocks and a tree of their enclosing elements, tolerating malformed nesting."""

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML tags grouped by their role in text extraction.
HEADING_LEVELS = {f"h{level}": level for level in range(1, 7)}
CONTAINER_TAGS = {
    "article",
    "aside",
    "center",
    "div",
    "footer",
    "form",
    "main",
    "nav",
    "section",
    "td",
    "th",
}
_BLOCK_TAGS = {*HEADING_LEVELS, *CONTAINER_TAGS} | set(
    "address blockquote body caption dd details dialog dl dt fieldset figcaption figure header hgroup hr legend li "
    "menu ol p pre summary table tbody tfoot thead tr ul".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = set(
    "audio button canvas iframe label noscript object script select style svg template textarea title video".split()
)
_FORM_FIELD_TAGS = {"input", "select", "textarea"}
# Input types that also appear in regular articles, e.g. in task lists.
_IGNORED_INPUT_TYPES = {"checkbox", "hidden", "radio"}
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS |= {"tr": {"td", "th", "tr"}} | dict.fromkeys(
    [*HEADING_LEVELS, "p"], HEADING_LEVELS
)

# Tokens in a class, id or role attribute that identify an ad.
AD_KEYWORDS = set(
    "ad ads adsbygoogle advert advertisement advertising adverts promo sponsor sponsored".split()
)
# Classes such as "has-sidebar" or "tag-social" do not identify the element's own role.
_DESCRIPTIVE_CLASS_RE = re.compile(
    r"(?<!\S)(?:category|has|no|tag|with|without)[-_]\S*"
)
_NAME_TOKEN_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_GENERATED_NAME_RE = re.compile(r"(?<![A-Za-z0-9])[A-Za-z]*[0-9]+[A-Za-z][A-Za-z0-9]*")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True, eq=False)
class Element:
    """A block-level element spanning blocks ``[first, end)``. ``words`` holds its class, id and role tokens.

    Form fields and buttons are attributed only to the nearest enclosing block-level element.
    """

    tag: str
    classes: str
    words: frozenset[str]
    parent: "Element | None"
    first: int
    end: int = 0
    has_field: bool = False
    has_button: bool = False


@dataclass(slots=True)
class Block:
    """Text delimited by block-level tags or two consecutive line breaks. ``link_chars`` counts characters in links."""

    text: str
    link_chars: int
    element: Element


def parse_page(html: str) -> tuple[list[Block], list[Element]]:
    """Return a page's text blocks and non-empty elements in document order. The first element is the page root.

    Character references are decoded and whitespace runs are collapsed to one space. Inline markup is flattened into
    its block, except that an inline element whose class, id or role marks it as an ad becomes a separate element.
    """
    parser = _PageParser()
    # Browsers treat "<![" as the start of a comment, but HTMLParser may reject it as an invalid marked section.
    parser.feed(html.replace("<![", "<! ["))
    parser.close()
    return parser.blocks, [
        element for element in parser.elements if element.first < element.end
    ]


@dataclass(slots=True)
class _OpenTag:
    """Stack entry. ``element`` is the nearest block-level element (possibly this tag), at stack index ``depth``."""

    tag: str
    element: Element
    depth: int
    in_link: bool = False
    is_silent: bool = False
    interrupted: tuple[list[str], int] | None = None


class _PageParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks = []
        self.elements = [Element("", "", frozenset(), None, 0)]
        self._stack = [_OpenTag("", self.elements[0], 0)]
        self._open = defaultdict(list, {"": [0]})
        self._pieces = []
        self._link_chars = 0
        self._after_break = False

    def handle_starttag(self, tag, attrs):
        if tag in _BLOCK_TAGS or (tag == "br" and self._after_break):
            self._end_block()
        elif tag == "br":
            self._pieces.append(" ")
            self._after_break = True
        if tag in _BLOCK_TAGS:
            while (
                parent := self._stack[-1]
            ).element.tag == "p" or parent.element.tag in _IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self._close_from(parent.depth)
        elif tag == "button" and not (parent := self._stack[-1]).is_silent:
            parent.element.has_button = True
        elif tag in _FORM_FIELD_TAGS and not (parent := self._stack[-1]).is_silent:
            parent.element.has_field |= (
                dict(attrs).get("type") or ""
            ).lower() not in _IGNORED_INPUT_TYPES
        if tag not in _VOID_TAGS:
            self._open[tag].append(len(self._stack))
            self._stack.append(self._opened(tag, dict(attrs)))

    def handle_endtag(self, tag):
        if tag in _BLOCK_TAGS:
            self._end_block()
        open_depths = self._open[tag]
        if open_depths and (
            tag in _BLOCK_TAGS
            or tag in _NON_TEXT_TAGS
            or open_depths[-1] >= self._stack[-1].depth
        ):
            self._close_from(open_depths[-1])

    def handle_data(self, data):
        if not (parent := self._stack[-1]).is_silent:
            self._pieces.append(data)
            self._link_chars += len(" ".join(data.split())) if parent.in_link else 0
            self._after_break &= data.isspace()

    def close(self):
        super().close()
        self._close_from(0)

    def _opened(self, tag: str, attrs: dict) -> _OpenTag:
        parent = self._stack[-1]
        is_hidden = (
            "hidden" in attrs
            or _HIDDEN_STYLE_RE.search(attrs.get("style") or "") is not None
        )
        open_tag = _OpenTag(
            tag,
            parent.element,
            parent.depth,
            parent.in_link or (tag == "a" and "href" in attrs),
        )
        open_tag.is_silent = (
            parent.is_silent
            or tag in _NON_TEXT_TAGS
            or (is_hidden and tag not in ("html", "body"))
        )
        name_tokens = (
            frozenset()
            if tag in ("html", "body", "main")
            else _extract_name_tokens(attrs)
        )
        if tag not in _BLOCK_TAGS:
            if name_tokens.isdisjoint(AD_KEYWORDS):
                return open_tag
            open_tag.interrupted, self._pieces, self._link_chars = (
                (self._pieces, self._link_chars),
                [],
                0,
            )
        open_tag.element = Element(
            tag, attrs.get("class") or "", name_tokens, parent.element, len(self.blocks)
        )
        open_tag.depth = len(self._stack)
        self.elements.append(open_tag.element)
        return open_tag

    def _close_from(self, depth: int) -> None:
        while len(self._stack) > depth:
            open_tag = self._stack[-1]
            if open_tag.depth == len(self._stack) - 1:
                self._end_block()
                open_tag.element.end = len(self.blocks)
                self._pieces, self._link_chars = open_tag.interrupted or ([], 0)
            self._open[self._stack.pop().tag].pop()

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            self.blocks.append(Block(text, self._link_chars, self._stack[-1].element))
        self._pieces, self._link_chars, self._after_break = [], 0, False


def _extract_name_tokens(attrs: dict) -> frozenset[str]:
    if not (names := " ".join(filter(None, map(attrs.get, ("class", "id", "role"))))):
        return frozenset()
    semantic_names = _GENERATED_NAME_RE.sub("", _DESCRIPTIVE_CLASS_RE.sub("", names))
    return frozenset(token.lower() for token in _NAME_TOKEN_RE.findall(semantic_names))
