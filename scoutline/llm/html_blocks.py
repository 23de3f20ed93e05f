"""Parse an HTML page into visible text blocks, each with its tag path."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from functools import cached_property

MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<raw>script|style|title|textarea)(?![\w-])(?!\s*/>).*?(?:</(?P=raw)\b[^>]*+>?|\Z)
      | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)
            (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | <[!?/][^>]*+>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")

# Class name modifiers that describe an element's contents or topic, not its role: "has-sidebar".
QUALIFIER = re.compile(
    r"(?<![^\W_])(?:has|with|without|no|tag|category)(?:[-_]|(?=[A-Z]))\S*"
)

# Element categories from the HTML standard: void, inline, and never rendered as text.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INLINE_TAGS = frozenset(
    """a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q s samp
    small span strike strong sub sup time tt u var wbr""".split()
)
NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object select svg template video".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Non-semantic containers. Those without a class, id or role are distinguished by position.
CONTAINER_TAGS = frozenset({"div", "td"})

# The open elements that each start tag implicitly closes. Any block also closes an open <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "body": {"head"},
}


@dataclass(eq=False)
class TagPath:
    """A path of block elements from the root to a text node, distinguished by class, id and role."""

    parent: TagPath | None
    tag: str
    naming: str = ""
    elements: int = 0
    children: dict[tuple, TagPath] = field(default_factory=dict, repr=False)

    @cached_property
    def names(self) -> frozenset[str]:
        """The class, id and role tokens, excluding qualifiers and generated ones like ``c3ad7f``."""
        unqualified = QUALIFIER.sub("", self.naming)
        cleaned = " ".join(
            re.findall(r"(?<![^\W_])[A-Za-z]++(?=\d?(?![^\W_]))", unqualified)
        )
        return frozenset(
            word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", cleaned)
        )


@dataclass
class Block:
    path: TagPath
    text: str
    link_chars: int


def parse_blocks(page: str) -> tuple[list[TagPath], list[Block]]:
    """Return a page's tag paths (parents first) and blocks (in order). Tolerates malformed HTML."""
    parser, position = _BlockParser(), 0
    for markup in MARKUP.finditer(page):
        parser.add_text(page[position : markup.start()])
        position = markup.end()
        if markup["closing"]:
            parser.close(markup["tag"].lower())
        elif markup["tag"]:
            parser.open(markup["tag"].lower(), markup["attributes"])
    parser.add_text(page[position:])
    parser.end_block()

    # Anonymous text-only containers act as paragraphs, so merge such siblings into one path.
    canonical_paths: dict[tuple, TagPath] = {}
    for block in parser.blocks:
        if not block.path.children and not block.path.naming:
            block.path = canonical_paths.setdefault(
                (block.path.parent, block.path.tag), block.path
            )
    return parser.paths, parser.blocks


def _parse_attributes(attributes: str) -> tuple[str, bool]:
    """Return an element's class, id and role as one string, and whether the element is hidden."""
    values = {name.lower(): value for name, value in ATTRIBUTE.findall(attributes)}
    identifiers = " ".join(values.get(name, "") for name in ("class", "id", "role"))
    style = "".join(values.get("style", "").lower().split())
    hidden = (
        "hidden" in values or "display:none" in style or "visibility:hidden" in style
    )
    return identifiers.strip(), hidden


class _BlockParser:
    def __init__(self):
        self.paths = [TagPath(None, "", elements=1)]
        self.blocks: list[Block] = []
        self.path = self.paths[0]
        self.in_link = False
        self.hidden = False
        self.outer: list[tuple[str, TagPath, bool, bool]] = []
        self.open_tags: Counter[str] = Counter()
        self.pieces: list[str] = []
        self.link_chars, self.after_break = 0, False

    def add_text(self, raw: str) -> None:
        if raw and not self.hidden:
            text = (
                html.unescape(OVERLONG_REFERENCE.sub("\ufffd", raw))
                if "&" in raw
                else raw
            )
            self.pieces.append(text)
            self.after_break &= text.isspace()
            self.link_chars += len(text.strip()) if self.in_link else 0

    def end_block(self) -> None:
        if text := " ".join("".join(self.pieces).split()):
            self.blocks.append(Block(self.path, text, min(self.link_chars, len(text))))
        self.pieces, self.link_chars = [], 0

    def open(self, tag: str, attributes: str) -> None:
        identifiers, hidden = (
            _parse_attributes(attributes) if attributes else ("", False)
        )
        in_non_text = self.hidden and any(
            self.open_tags[name] for name in NON_TEXT_TAGS
        )
        is_block = not (
            in_non_text
            or tag in INLINE_TAGS
            or tag in NON_TEXT_TAGS
            or tag in VOID_TAGS
        )
        is_double_break = tag == "br" and self.after_break
        if (is_block or tag == "hr" or is_double_break) and not self.hidden:
            self.end_block()
        if tag == "br":
            self.add_text(" ")
            self.after_break = True
        if (
            tag in VOID_TAGS
            or attributes.endswith(('"/', "'/", " /"))
            or attributes == "/"
        ):
            return
        while is_block and self._is_ended_by(tag):
            self.close(self.path.tag)

        self.outer.append((tag, self.path, self.in_link, self.hidden))
        self.open_tags[tag] += 1
        self.in_link |= tag == "a" and "href" in attributes.lower()
        self.hidden |= hidden or tag in NON_TEXT_TAGS
        if is_block:
            child_key = (
                tag,
                (
                    len(self.paths)
                    if tag in CONTAINER_TAGS and not identifiers
                    else identifiers
                ),
            )
            if child_key not in self.path.children:
                self.paths.append(TagPath(self.path, tag, identifiers))
                self.path.children[child_key] = self.paths[-1]
            self.path = self.path.children[child_key]
            self.path.elements += 1

    def close(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with any unclosed descendants."""
        closed_tag = None
        while self.open_tags[tag] and closed_tag != tag:
            closed_tag, outer_path, outer_link, outer_hidden = self.outer[-1]
            if outer_path is not self.path:
                if tag in INLINE_TAGS and tag != "a":
                    return
                if not self.hidden or not outer_hidden:
                    self.end_block()
            self.outer.pop()
            self.open_tags[closed_tag] -= 1
            self.path, self.in_link, self.hidden = outer_path, outer_link, outer_hidden

    def _is_ended_by(self, tag: str) -> bool:
        return self.path.tag == "p" or self.path.tag in IMPLIED_END_TAGS.get(tag, ())
