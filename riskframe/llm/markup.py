"""Linear-time parsing of possibly malformed HTML into an element tree and a list of text blocks."""

import html
import re
from collections import defaultdict
from dataclasses import dataclass, field

# Tag names grouped by their role in the HTML standard.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form header hgroup hr legend li main menu nav ol p pre search section summary table tbody td tfoot th thead tr
    ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
_FOREIGN_TAGS = frozenset(["math", "svg"])
_PAGE_TAGS = frozenset(["body", "head", "html"])

# Maps a start tag to (tags it implicitly closes, scope boundary tags that stop it from closing outer elements).
_IMPLIED_END_TAGS = {
    "a": (["a"], []),
    "li": (["li"], ["menu", "ol", "ul"]),
    "dd": (["dd", "dt"], ["dl"]),
    "dt": (["dd", "dt"], ["dl"]),
    "td": (["td", "th"], ["table"]),
    "th": (["td", "th"], ["table"]),
    "tr": (["tr"], ["table"]),
}

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_TOKEN = re.compile(
    rf"""(?P<text>[^<]++|<(?![a-z!?/]))
    | <!--(?:-?>|.*?(?:--!?>|\Z))
    | <(?P<raw>{"|".join(_RAW_TEXT_TAGS)})(?=[\s/>]){_ATTRIBUTES}(?:(?<=/)>|.*?(?:</(?P=raw)(?=[\s/>])[^>]*+>?|\Z))
    | <(?P<end>/)?(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})>?
    | <[^>]*+>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
# Python's int() rejects strings with thousands of digits. Truncate to eight, which is still outside the Unicode range.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element and its attributes. The root element represents the page and has no parent."""

    tag: str
    attributes: dict[str, str]
    parent: "Element | None" = field(repr=False)
    depth: int


@dataclass(slots=True)
class TextBlock:
    """A run of text between block boundaries, stored as its nearest block element and (text, parent) pairs."""

    element: Element
    pieces: list[tuple[str, Element]]


def parse_html(page: str) -> tuple[list[Element], list[TextBlock]]:
    """Return a page's elements (parents first) and text blocks in document order, decoding character references.

    Comments, scripts, styles and the title are skipped. One ``<br>`` becomes a space; two in a row end the block.
    """
    builder = _TreeBuilder()
    for text, _, is_end_tag, tag, attributes in _TOKEN.findall(page):
        if text:
            builder.add_text(
                html.unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", text))
                if "&" in text
                else text
            )
        elif tag and (tag := tag.lower()) not in _PAGE_TAGS:
            if tag == "br":
                builder.break_line()
            elif is_end_tag:
                builder.end(tag)
            else:
                builder.start(tag, attributes)
    builder.end_block()
    return builder.elements, builder.blocks


class _TreeBuilder:
    """Incremental tree builder. Indexes the depths of open elements by tag to avoid scanning the stack."""

    def __init__(self):
        root = Element("body", {}, None, 0)
        self.elements, self.blocks = [root], []
        self.open = [root]
        self.open_blocks = [root]
        self.depths = defaultdict(list)
        self.pieces, self.after_break = [], False

    def add_text(self, text: str) -> None:
        self.pieces.append((text, self.open[-1]))
        self.after_break = self.after_break and text.isspace()

    def break_line(self) -> None:
        if self.after_break:
            self.end_block()
        self.add_text(" ")
        self.after_break = True

    def end_block(self) -> None:
        if self.pieces:
            self.blocks.append(TextBlock(self.open_blocks[-1], self.pieces))
            self.pieces = []

    def start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
            self._close(self._innermost(["p"]))
        if tag in _IMPLIED_END_TAGS:
            close_depth, scope_depth = map(self._innermost, _IMPLIED_END_TAGS[tag])
            if close_depth > (
                scope_depth if tag in BLOCK_TAGS else self.open_blocks[-1].depth
            ):
                self._close(close_depth)
        if tag in _VOID_TAGS or tag in _FOREIGN_TAGS and attributes.endswith("/"):
            return

        parsed_attributes = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(attributes)
        }
        element = Element(tag, parsed_attributes, self.open[-1], len(self.open))
        self.elements.append(element)
        self.open.append(element)
        self.depths[tag].append(element.depth)
        if tag in BLOCK_TAGS:
            self.open_blocks.append(element)

    def end(self, tag: str) -> None:
        depth = self._innermost(HEADINGS if tag in HEADINGS else [tag])
        if tag in BLOCK_TAGS:
            self.end_block()
        if tag in BLOCK_TAGS or depth > self.open_blocks[-1].depth:
            self._close(depth)

    def _innermost(self, tags) -> int:
        """Return the depth of the innermost open element matching any of ``tags``, or 0 if there is none."""
        return max(
            [depths[-1] for tag in tags if (depths := self.depths[tag])], default=0
        )

    def _close(self, depth: int) -> None:
        """Close the element at ``depth`` and its open descendants. Do nothing if ``depth`` is 0."""
        while depth and len(self.open) > depth:
            element = self.open.pop()
            self.depths[element.tag].pop()
            if element.tag in BLOCK_TAGS:
                self.open_blocks.pop()
