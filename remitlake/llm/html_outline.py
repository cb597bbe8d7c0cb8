"""Parse an HTML page into a list of text blocks and a tree of the elements that contain them."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS.union(
    "address blockquote caption dd dt figcaption li p pre summary td th".split()
)
_CONTAINER_TAGS = frozenset(
    "article aside body center details dialog div dl fieldset figure footer form header hgroup main menu nav "
    "ol section table tbody tfoot thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe label noscript object script select style svg template textarea title "
    "video".split()
)
# Open elements that a start tag implicitly closes, since their end tags may be omitted.
_LEAF_BLOCK_TAGS = HEADING_TAGS | {"p"}
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

# Tags and class, id or role keywords that indicate boilerplate or main content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_NAME = re.compile(
    r"(?<!has )(?<!with )(?<!\bno )(?<!tag )(?<!category )"
    r"\b(ads?|advert\w*|alert|banner|breadcrumbs?|comments?|commentlist|complementary|consent|contentinfo|"
    r"cookies?|dialog|discussion|disqus|foot|footer|gdpr|header|masthead|menu|modal|nav|navbar|navigation|"
    r"newsletter|notices?|pager|pagination|popup|promo\w*|related|replies|reply|respond|search|share|sharing|"
    r"side|sidebar|signup|social|sponsor\w*|subscribe|toolbar|topbar|widget)\b"
)
_CONTENT_NAME = re.compile(
    r"\b(article|blog|body|content|entry|main|post|story|text)\b"
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass(eq=False)
class Element:
    """A block-level element spanning the page's text blocks from ``first`` to ``last`` (exclusive)."""

    tag: str
    parent: "Element | None" = None
    names: str = ""
    first: int = 0
    last: int = 0
    children: list["Element"] = field(default_factory=list)

    def is_furniture(self) -> bool:
        name_match = self.tag not in (
            "body",
            "main",
            *HEADING_TAGS,
        ) and _BOILERPLATE_NAME.search(self.names)
        return self.tag in _BOILERPLATE_TAGS or bool(name_match)

    def is_content(self) -> bool:
        return self.tag in ("article", "main") or bool(_CONTENT_NAME.search(self.names))


@dataclass
class Block:
    """Contiguous text between block-level tags, with whitespace collapsed."""

    text: str
    link_chars: int
    owner: Element


@dataclass
class _OpenElement:
    tag: str
    element: Element
    muted: bool = False
    linked: bool = False


class OutlineParser(HTMLParser):
    """HTML parser that tolerates malformed markup. ``elements`` and ``blocks`` are in document order."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.elements, self.blocks = [Element("page")], []
        self._stack = [_OpenElement("", self.elements[0])]
        self._open_tags = Counter()
        self._texts = []
        self._link_chars = 0
        self._after_break = False
        # Oversized numeric character references are not valid code points and can exceed Python's int digit limit.
        self.feed(re.sub(r"&#[0-9]{100,};?", "\ufffd", html))
        # Any input still buffered is either a truncated tag or text. Flush it only if it is text.
        if not re.match("<[!/?a-zA-Z]", self.rawdata):
            self.close()
        self._end_block()
        for entry in self._stack:
            entry.element.last = len(self.blocks)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i, report)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "hr" or (tag == "br" and self._after_break):
            self._end_block()
        elif tag == "br":
            self._texts.append(" ")
            self._after_break = True
        if tag in _VOID_TAGS or tag in ("html", "head"):
            return
        attributes = dict(attrs)
        raw_names = " ".join(
            attributes.get(name) or "" for name in ("class", "id", "role", "itemprop")
        )
        names = " ".join(_NAME_WORD.findall(raw_names)).lower()
        skip_text = (
            tag in _NON_TEXT_TAGS
            or "hidden" in attributes
            or _HIDDEN_STYLE.search(attributes.get("style") or "")
        )
        if tag in PARAGRAPH_TAGS or tag in _CONTAINER_TAGS:
            element = self._start_element(tag, names)
        else:
            element = self._stack[-1].element
            # Inside <pre>, names such as "comment" are syntax highlighting classes, not boilerplate.
            skip_text = skip_text or (
                not self._open_tags["pre"] and _BOILERPLATE_NAME.search(names)
            )
        parent = self._stack[-1]
        in_link = "href" in attributes if tag == "a" else parent.linked
        self._stack.append(
            _OpenElement(tag, element, bool(skip_text) or parent.muted, in_link)
        )
        self._open_tags[tag] += 1

    def _start_element(self, tag: str, names: str) -> Element:
        self._end_block()
        while (current_tag := self._stack[-1].element.tag) in _LEAF_BLOCK_TAGS.union(
            _IMPLIED_END_TAGS.get(tag, ())
        ):
            self.handle_endtag(current_tag)
        element = Element(tag, self._stack[-1].element, names, len(self.blocks))
        element.parent.children.append(element)
        self.elements.append(element)
        return element

    def handle_endtag(self, tag: str) -> None:
        is_block_level = tag in PARAGRAPH_TAGS or tag in _CONTAINER_TAGS
        current = self._stack[-1]
        if is_block_level:
            self._end_block()
        elif not (current.muted or current.linked) and current.tag != tag:
            # A misnested formatting tag does not close the block it overlaps, e.g. "<b><p>one</b> two".
            return
        while self._open_tags[tag]:
            closed = self._stack.pop()
            self._open_tags[closed.tag] -= 1
            if closed.tag == closed.element.tag:
                self._end_block(closed.element)
                closed.element.last = len(self.blocks)
            if closed.tag == tag:
                break

    def handle_data(self, data: str) -> None:
        parent = self._stack[-1]
        if not parent.muted:
            self._texts.append(data)
            self._link_chars += len(data.strip()) * parent.linked
            self._after_break &= data.isspace()

    def _end_block(self, owner: Element | None = None) -> None:
        if text := " ".join("".join(self._texts).split()):
            owner = owner or self._stack[-1].element
            self.blocks.append(Block(text, min(self._link_chars, len(text)), owner))
        self._texts, self._link_chars, self._after_break = [], 0, False
