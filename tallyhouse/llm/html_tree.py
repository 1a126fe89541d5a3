"""Parse possibly malformed HTML into text blocks and a tree of hashed elements."""

import html
import re
from collections import defaultdict
from dataclasses import dataclass, field

from xxhash import xxh3_64

# Standard HTML tags, grouped by how they are parsed and rendered.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p "
    "pre section summary table tbody td tfoot th thead tr ul".split()
)
BREAK_TAGS = frozenset(["br", "hr"])
VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
IGNORED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

MARKUP_PATTERN = re.compile(
    r"""<(?: (/?) ([a-zA-Z][^\s/>]*) ((?: [^>=]+ | =\s*"[^"]*" | =\s*'[^']*' | = )*+) >?
           | !--.*?(?:-->|\Z) | [!?][^>]*>? )""",
    re.DOTALL | re.VERBOSE,
)
SELF_CLOSING_SUFFIXES = ("/", " /", '"/', "'/")
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}\b[^>]*>?|\Z", re.IGNORECASE) for name in RAW_TEXT_TAGS
}
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Numeric references with thousands of digits exceed Python's integer string conversion limit.
OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#\d{100,};?")


@dataclass(eq=False)
class Element:
    """A block-level element spanning the page's text blocks in the range ``[start, stop)``.

    ``subtree`` is a hash of its tag, its ancestors' tags and all nested tags and text. Attributes
    are excluded because templates vary them between pages.
    """

    name: str
    attributes: dict[str, str]
    start: int
    stop: int = 0
    subtree: int = 0
    children: list["Element"] = field(default_factory=list)


class Page:
    """A parsed page: visible text ``blocks`` in order and non-empty ``elements`` in post-order.

    Character references are decoded and whitespace is collapsed. Unclosed elements are closed with
    their parent, and unmatched end tags are ignored. Nesting depth is unlimited.
    """

    def __init__(self, source: str):
        self.blocks: list[str] = []
        self.linked_chars: list[int] = []
        self.elements: list[Element] = []
        self.root = Element("html", {}, 0)
        self._text: list[str] = []
        self._linked = 0
        self._open: list[str] = []
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._hidden_from: int | None = None
        # Stack of open block-level elements as (depth, element, path hash, subtree hasher).
        self._holders = [(-1, self.root, 0, xxh3_64())]
        self._read(source)

    def _read(self, source: str) -> None:
        position = 0
        while markup := MARKUP_PATTERN.search(source, position):
            self._add_text(source[position : markup.start()])
            position = markup.end()
            is_end_tag, tag, attributes = markup.groups("")
            tag = tag.lower()
            if tag in BREAK_TAGS:
                self._end_block()
            elif is_end_tag:
                self._end_tag(tag)
            elif (
                not tag
                or tag in VOID_TAGS
                or attributes[-2:] in SELF_CLOSING_SUFFIXES
                and tag not in BLOCK_TAGS
            ):
                continue
            elif tag in RAW_TEXT_END_PATTERNS:
                position = RAW_TEXT_END_PATTERNS[tag].search(source, position).end()
            else:
                self._start_tag(tag, attributes)
        self._add_text(source[position:])
        self._close_from(0)
        self._end_block()
        self.root.stop = len(self.blocks)

    def _add_text(self, text: str) -> None:
        if text and self._hidden_from is None:
            if "&" in text:
                text = html.unescape(OVERLONG_CHAR_REF_PATTERN.sub("\ufffd", text))
            self._text.append(text)
            self._linked += len(text.strip()) if self._depths["a"] else 0

    def _end_block(self) -> None:
        if self._text and self._hidden_from is None:
            if block := " ".join("".join(self._text).split()):
                self.blocks.append(block)
                self.linked_chars.append(min(self._linked, len(block)))
                self._holders[-1][3].update(f"{block}\n".encode())
            self._text, self._linked = [], 0

    def _start_tag(self, tag: str, raw_attributes: str) -> None:
        matches = ATTRIBUTE_PATTERN.findall(raw_attributes) if raw_attributes else ()
        attributes = {key.lower(): "".join(values) for key, *values in matches}
        if tag in BLOCK_TAGS:
            self._end_block()
            while (
                open_tag := self._holders[-1][1].name
            ) == "p" or open_tag in IMPLIED_END_TAGS.get(tag, ()):
                self._close_from(self._holders[-1][0])
            hasher = xxh3_64(tag.encode(), seed=self._holders[-1][2])
            element = Element(tag, attributes, len(self.blocks))
            self._holders.append((len(self._open), element, hasher.intdigest(), hasher))
        if self._hidden_from is None and (
            tag in IGNORED_TAGS or attributes and _is_hidden(attributes)
        ):
            self._hidden_from = len(self._open)
        self._depths[tag].append(len(self._open))
        self._open.append(tag)

    def _end_tag(self, tag: str) -> None:
        if not (depths := self._depths[tag]):
            return
        # Closing a formatting tag opened outside the current block must not close that block.
        is_inside_block = depths[-1] >= self._holders[-1][0]
        if (
            is_inside_block
            or tag in BLOCK_TAGS
            or tag == "a"
            or depths[-1] == self._hidden_from
        ):
            self._close_from(depths[-1])

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            closed_depth = self._depths[self._open.pop()].pop()
            if closed_depth == self._hidden_from:
                self._hidden_from = None
            if closed_depth == self._holders[-1][0]:
                self._close_holder()

    def _close_holder(self) -> None:
        self._end_block()
        _, element, _, hasher = self._holders.pop()
        element.stop = len(self.blocks)
        if element.stop > element.start:
            _, parent, _, parent_hasher = self._holders[-1]
            element.subtree = hasher.intdigest() >> 1
            parent_hasher.update(hasher.digest())
            parent.children.append(element)
            self.elements.append(element)


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )
