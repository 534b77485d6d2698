"""Parses HTML, including malformed markup, into a tree of block elements with visible text nodes as leaves."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field

from rollbook.llm.naming import is_boilerplate, is_hidden

TEXT, ROOT = "#text", "#root"
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Block-level elements and form controls. All other elements are treated as inline.
BLOCKS = HEADINGS | frozenset(
    """address article aside blockquote button caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup hr legend li main menu nav ol p pre section select summary table td th tr ul""".split()
)
_TEXT_BLOCKS = HEADINGS | {"p", "pre"}
# Elements whose content is not rendered as text.
_NON_TEXT_TAGS = "audio canvas datalist iframe noscript object script style svg template textarea title video".split()
# Void elements and document-level elements.
_NON_CONTAINER_TAGS = frozenset(
    "area base body br col embed head html img input link meta source track wbr".split()
)
# Open elements that each start tag implicitly closes, in addition to paragraphs and headings.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

_ATTRIBUTES = r"""(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+"""
_MARKUP = re.compile(
    rf"""<(?: !(?=--).*?(?:--!?>|\Z)
            | (?P<unseen>{"|".join(_NON_TEXT_TAGS)})(?![\w-]) {_ATTRIBUTES} (?:(?<=/)>|.*?(?:</(?P=unseen)\s*>|\Z))
            | (?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})(?:>|\Z)
            | [!?/][^>]*+(?:>|\Z)
            | \Z )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
# Used to truncate numeric references: eight digits already exceed the Unicode range, and int() rejects thousands.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True)
class Node:
    """A block element or text node. Character counts include all descendants."""

    tag: str
    parent: int
    attributes: str = ""
    text: str = ""
    chars: int = 0
    link_chars: int = 0


def parse(page_html: str) -> list[Node]:
    """Return the root and all nodes that contain text, in document order (parents before children).

    Inline elements are merged into the surrounding text node, and hidden ones contribute no text. An inline element
    between blocks that looks like boilerplate is treated as a block so it can be classified separately.
    """
    builder, position = _TreeBuilder(), 0
    for match in _MARKUP.finditer(page_html):
        if match.start() > position:
            builder.add_text(page_html[position : match.start()])
        position = match.end()
        if match["end"]:
            builder.close(match["tag"].lower())
        elif match["tag"]:
            builder.open(match["tag"].lower(), match["attributes"])
    builder.add_text(page_html[position:])
    return builder.finish()


@dataclass(slots=True)
class _TreeBuilder:
    nodes: list[Node] = field(default_factory=lambda: [Node(ROOT, -1)])
    path: list[int] = field(default_factory=lambda: [0])
    open_tags: Counter = field(default_factory=Counter)
    run: list[str] = field(default_factory=list)
    hidden_inline: list[str] = field(default_factory=list)
    has_text: bool = False
    in_link: bool = False
    link_chars: int = 0

    def add_text(self, raw_text: str) -> None:
        if self.hidden_inline:
            return
        self.run.append(html.unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", raw_text)))
        visible_chars = len(self.run[-1].strip())
        self.has_text |= visible_chars > 0
        if self.in_link:
            self.link_chars += visible_chars

    def open(self, tag: str, attributes: str) -> None:
        if tag in BLOCKS or self._stands_apart(tag, attributes):
            self._end_run()
            while (
                (current_tag := self.nodes[self.path[-1]].tag) == "p"
                or current_tag in HEADINGS
                or current_tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self._pop()
            if tag != "hr":
                self.nodes.append(Node(tag, self.path[-1], attributes))
                self.path.append(len(self.nodes) - 1)
                self.open_tags[tag] += 1
        elif self._hides(tag, attributes):
            self.hidden_inline.append(tag)
        elif tag == "br":
            self.add_text(" ")
        if tag == "a":
            self.in_link = "href" in attributes.lower()

    def close(self, tag: str) -> None:
        if tag in self.hidden_inline[-1:]:
            self.hidden_inline.pop()
        elif tag in BLOCKS or self.open_tags[tag]:
            self._end_run()
            while self.open_tags[tag] and self._pop() != tag:
                pass
        if tag in BLOCKS or tag == "a":
            self.in_link = False

    def finish(self) -> list[Node]:
        self._end_run()
        for node in reversed(self.nodes[1:]):
            self.nodes[node.parent].chars += node.chars
            self.nodes[node.parent].link_chars += node.link_chars
        retained_nodes, index_map = self.nodes[:1], {0: 0}
        for index, node in enumerate(self.nodes[1:], 1):
            if node.chars:
                index_map[index], node.parent = (
                    len(retained_nodes),
                    index_map[node.parent],
                )
                retained_nodes.append(node)
        return retained_nodes

    def _stands_apart(self, tag: str, attributes: str) -> bool:
        """Return whether to treat an inline element as a block.

        Nested elements with the same tag also become blocks, so their end tags do not close the outer element.
        """
        if not _has_content(tag, attributes):
            return False
        current_tag = self.nodes[self.path[-1]].tag
        in_text = current_tag in _TEXT_BLOCKS or self.has_text
        return self.open_tags[tag] > 0 or (
            not in_text and is_boilerplate(tag, attributes)
        )

    def _hides(self, tag: str, attributes: str) -> bool:
        hidden = (
            tag == self.hidden_inline[0]
            if self.hidden_inline
            else is_hidden(attributes)
        )
        return hidden and _has_content(tag, attributes)

    def _pop(self) -> str:
        tag = self.nodes[self.path.pop()].tag
        self.open_tags[tag] -= 1
        return tag

    def _end_run(self) -> None:
        self.hidden_inline.clear()
        if self.run:
            if text := " ".join("".join(self.run).split()):
                self.nodes.append(
                    Node(
                        TEXT,
                        self.path[-1],
                        "",
                        text,
                        len(text),
                        min(self.link_chars, len(text)),
                    )
                )
            self.run, self.has_text, self.link_chars = [], False, 0


def _has_content(tag: str, attributes: str) -> bool:
    return tag not in _NON_CONTAINER_TAGS and not attributes.endswith("/")
