"""Parse real-world HTML into an element tree and a list of text blocks, excluding boilerplate text."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser

# Standard HTML tags, grouped by how the parser treats them.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEAD_TAGS = frozenset("base link meta noscript script style template title".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "address caption dd dt figcaption li p pre summary".split()
)
BLOCK_TAGS = PARAGRAPH_TAGS | frozenset(
    "article aside blockquote body center details dialog div dl fieldset figure footer form header hgroup hr html "
    "main menu nav ol section table tbody td tfoot th thead tr ul".split()
)
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas datalist dialog footer head iframe label legend menu nav noscript object option "
    "script select style svg template textarea title video".split()
)
# Maps a start tag to (tags it implicitly closes, scope tags that stop the search for them).
IMPLIED_END_TAGS = {
    "a": (("a",), ()),
    "li": (("li",), ("ul", "ol", "menu")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}
# ARIA roles and class/id keywords that identify boilerplate or main content.
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation search toolbar".split()
)
COMMENT_WORDS = frozenset(
    "comment commentlist comments discussion replies reply respond responses".split()
)
BOILERPLATE_WORDS = COMMENT_WORDS | frozenset(
    "ad ads advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs consent cookie "
    "cookies copyright disclaimer foot footer gdpr login masthead menu modal nav navbar navigation newsletter "
    "notice pager pagination popup promo recommended related share sharing side sidebar signup social sponsor "
    "sponsored subscribe tags toolbar topbar widget".split()
)
CONTENT_WORDS = frozenset("article body content entry main post story text".split())
STATE_WORDS = frozenset(
    "category closed enabled has is no open tag with without".split()
)

HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Truncate numeric references: eight digits already exceed the Unicode range, and int() rejects thousands of digits.
NUMERIC_REFERENCE_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
INCOMPLETE_MARKUP_PATTERN = re.compile(r"<[a-zA-Z/!?]")


@dataclass(eq=False, slots=True)
class Element:
    """A node in the HTML tree.

    `furniture` marks definite boilerplate. `suspect` marks likely boilerplate, such as a form or an element with
    a boilerplate keyword in its class or id.
    """

    tag: str
    parent: Element | None = None
    furniture: bool = False
    suspect: bool = False
    named_content: bool = False


@dataclass(slots=True)
class Block:
    """A run of text between block boundaries, with its innermost enclosing block element."""

    text: str
    link_chars: int
    element: Element


def parse_page(html: str) -> tuple[list[Element], list[Block]]:
    """Return all elements in pre-order, starting with the root, and the visible text blocks in page order."""
    builder = _TreeBuilder()
    builder.feed(NUMERIC_REFERENCE_PATTERN.sub(r"&#\1", html.removeprefix("\ufeff")))
    builder.close()
    return builder.elements, builder.blocks


class _TreeBuilder(HTMLParser):
    """HTML parser that closes unclosed elements and takes constant time per tag at any nesting depth."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.elements = [Element("")]
        self.blocks: list[Block] = []
        self._open = [self.elements[0]]
        self._open_blocks = [self.elements[0]]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._pieces: list[str] = []
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag not in HEAD_TAGS:
            self._end("head")
        if tag in IMPLIED_END_TAGS:
            end_tags, scope_tags = IMPLIED_END_TAGS[tag]
            for end_tag in end_tags:
                if self._depth(end_tag) > max(map(self._depth, scope_tags), default=0):
                    self._end(end_tag)
        if tag in BLOCK_TAGS and not self._inside_inline_furniture():
            self._end("p")
        if (tag in BLOCK_TAGS or tag == "br") and not self._open[-1].furniture:
            self._finish_block()
        if tag not in VOID_TAGS:
            element = self._classify(tag, {name: value or "" for name, value in attrs})
            self._depths[tag].append(len(self._open))
            self._open.append(element)
            self.elements.append(element)
            if tag in BLOCK_TAGS:
                self._open_blocks.append(element)

    def handle_endtag(self, tag: str) -> None:
        if tag in HEADING_TAGS:
            self._end(max(HEADING_TAGS, key=self._depth))
        elif (
            tag in BLOCK_TAGS
            or tag in BOILERPLATE_TAGS
            or self._depth(tag) > self._depth(self._open_blocks[-1].tag)
        ):
            self._end(tag)
        elif self._depths[tag]:
            # Misnested markup: an inline element ends inside a block that it wraps, so leave the block open.
            self._depths[tag].pop()

    def handle_data(self, data: str) -> None:
        if self._open[-1].tag == "head" and data.strip():
            self._end("head")
        if not self._open[-1].furniture:
            self._pieces.append(data)
            if self._depths["a"]:
                self._link_chars += len(" ".join(data.split()))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse `<![...]>` as a comment, as browsers do. The standard parser would fail on unknown keywords."""
        return self.parse_bogus_comment(i)

    def close(self) -> None:
        if INCOMPLETE_MARKUP_PATTERN.match(self.rawdata):
            self.rawdata = ""
        super().close()
        self._finish_block()

    def _classify(self, tag: str, attrs: dict[str, str]) -> Element:
        parent = self._open[-1]
        in_article = bool(self._depths["article"] or self._depths["main"])
        element = Element(tag, parent, parent.furniture or tag in BOILERPLATE_TAGS)
        element.suspect = tag == "form" or (tag == "header" and not in_article)
        element.named_content = tag in ("article", "main")
        if attrs and tag not in ("html", "body"):
            hidden = "hidden" in attrs or attrs.get("aria-hidden") == "true"
            hidden = hidden or bool(HIDDEN_STYLE_PATTERN.search(attrs.get("style", "")))
            element.furniture |= hidden or attrs.get("role") in BOILERPLATE_ROLES
            words = _extract_name_words(
                f"{attrs.get('class', '')} {'' if tag in HEADING_TAGS else attrs.get('id', '')}"
            )
            if words & BOILERPLATE_WORDS or (
                "header" in words and not in_article and not words & CONTENT_WORDS
            ):
                element.suspect, element.named_content = True, False
                element.furniture |= tag not in BLOCK_TAGS or bool(
                    words & COMMENT_WORDS
                )
            elif words & CONTENT_WORDS or attrs.get("role") == "main":
                element.named_content = True
        return element

    def _inside_inline_furniture(self) -> bool:
        """Return whether the current element is boilerplate but its enclosing paragraph, if any, is not.

        A block inside an element such as a button or object must not close the surrounding paragraph.
        """
        return self._open[-1].furniture and not self._open[self._depth("p")].furniture

    def _depth(self, tag: str) -> int:
        """Return the stack index of the innermost open element with this tag, or 0 if there is none."""
        depths = self._depths[tag]
        return depths[-1] if depths else 0

    def _end(self, tag: str) -> None:
        depth = self._depth(tag)
        while depth and len(self._open) > depth:
            element = self._open.pop()
            if self._depth(element.tag) == len(self._open):
                self._depths[element.tag].pop()
            if element.tag in BLOCK_TAGS:
                if not element.furniture:
                    self._finish_block()
                self._open_blocks.pop()

    def _finish_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(
                Block(text, min(self._link_chars, len(text)), self._open_blocks[-1])
            )
        self._pieces, self._link_chars = [], 0


def _extract_name_words(names: str) -> set[str]:
    """Split class names and ids into lowercase words.

    Modifiers such as `has-sidebar` are skipped because they do not describe the element's own role.
    """
    words = set()
    for name in names.split():
        parts = [part.lower() for part in NAME_WORD_PATTERN.findall(name)]
        if not STATE_WORDS.intersection(parts):
            words.update(parts)
    return words
