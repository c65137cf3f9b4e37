"""A lenient, linear-time parser that converts an HTML page into elements and text runs."""

import re
from collections import defaultdict
from dataclasses import dataclass
from html import unescape

# Block-level elements: single text blocks, and containers of other blocks.
_TEXT_BLOCK_TAGS = frozenset(
    "address caption dd dt figcaption h1 h2 h3 h4 h5 h6 legend li p pre summary".split()
)
CONTAINER_TAGS = frozenset(
    "article aside blockquote body center details dialog div dl fieldset figure footer form header "
    "hgroup main menu nav ol section table tbody td tfoot th thead tr ul".split()
)
BLOCK_TAGS = _TEXT_BLOCK_TAGS | CONTAINER_TAGS
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_DOCUMENT_TAGS = frozenset({"html", "head", "body"})
# Start tag -> (tags it implicitly closes, scope tags that prevent this if opened more recently).
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr", "td", "th"), ("table",)),
}

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"""<(?:
        !--(?:-?>|.*?(?:--!?>|\Z))
      | (?P<raw>script|style|title|textarea|iframe|noscript|noembed|noframes)(?=[\s/>])
        {_ATTRIBUTES}(?<!/)>.*?(?:</(?P=raw)(?=[\s/>])[^>]*+>?|\Z)
      | (?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})>?
      | [!?/][^>]*+>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
# Python rejects very long integer strings; any eight-digit value is already outside Unicode.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True)
class Element:
    """An HTML element, indexed in document order. `end` is the exclusive end of its subtree."""

    tag: str
    attributes: str
    parent: int
    end: int = 0


class PageTree:
    """A parsed page rooted at the body, `elements[0]`.

    Each entry in `runs` is (element index, block index, decoded text).
    """

    def __init__(self, html: str):
        self.elements = [Element("body", "", -1)]
        self.runs: list[tuple[int, int, str]] = []
        self._block = 0
        self._open = [0]
        self._open_blocks = [0]
        self._open_by_tag: dict[str, list[int]] = defaultdict(list)
        offset = int(html.startswith("\ufeff"))
        for markup in _MARKUP.finditer(html):
            if markup.start() > offset:
                self._text(html[offset : markup.start()])
            offset = markup.end()
            if (tag := (markup["tag"] or "").lower()) and tag not in _DOCUMENT_TAGS:
                if markup["end"]:
                    self._end_tag(tag)
                else:
                    self._start_tag(tag, markup["attributes"])
        self._text(html[offset:])
        self._close(1)
        self.elements[0].end = len(self.elements)

    def _text(self, text: str) -> None:
        if "&" in text:
            text = unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", text))
        self.runs.append((self._open[-1], self._block, text))

    def _innermost(self, *tags: str) -> int:
        """Return the index of the innermost open element matching any of `tags`, or 0 if none."""
        return max(
            [stack[-1] for tag in tags if (stack := self._open_by_tag[tag])], default=0
        )

    def _close(self, index: int) -> None:
        """Close the element at `index` and all of its open descendants."""
        while self._open[-1] >= index:
            element = self.elements[self._open.pop()]
            element.end = len(self.elements)
            self._open_by_tag[element.tag].pop()
            if element.tag in BLOCK_TAGS:
                self._open_blocks.pop()

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS or tag in ("br", "hr"):
            self._block += 1
            if tag != "br" and self._open_by_tag["p"]:
                self._close(self._innermost("p"))
        if tag in _IMPLIED_END_TAGS:
            tags_to_close, scope_tags = _IMPLIED_END_TAGS[tag]
            while (unclosed := self._innermost(*tags_to_close)) > self._innermost(
                *scope_tags
            ):
                self._close(unclosed)
        elif tag == "a":
            self._end_tag(tag)
        index = len(self.elements)
        self.elements.append(Element(tag, attributes, self._open[-1], index + 1))
        self_closing = attributes == "/" or attributes.endswith((" /", '"/', "'/"))
        if tag not in _VOID_TAGS and not self_closing:
            self._open.append(index)
            self._open_by_tag[tag].append(index)
            if tag in BLOCK_TAGS:
                self._open_blocks.append(index)

    def _end_tag(self, tag: str) -> None:
        """Close the matching open element, if any. An inline end tag never closes a block."""
        self._block += tag in BLOCK_TAGS or tag == "br"
        if stack := self._open_by_tag[tag]:
            if tag in BLOCK_TAGS or stack[-1] > self._open_blocks[-1]:
                self._close(stack[-1])
