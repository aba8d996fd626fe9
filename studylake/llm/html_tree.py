"""Parse possibly malformed HTML into a tree of layout elements and a list of text blocks.

Inline markup is dropped. Plain paragraphs, headings and list items end a block but don't create nodes, so an article's
text belongs to a single node regardless of how many paragraphs it has.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# HTML tags grouped by how the parser treats them, and class, role and id keywords that usually indicate boilerplate.
TEXT_TAGS = frozenset(
    "address blockquote caption dd dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup legend li p pre summary tbody tfoot "
    "th thead tr".split()
)
LIST_TAGS = frozenset("dl ol table ul".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
_LAYOUT_TAGS = (
    frozenset("article center details div fieldset main section td".split())
    | LIST_TAGS
    | _BOILERPLATE_TAGS
)
_BLOCK_TAGS = TEXT_TAGS | _LAYOUT_TAGS
_CONTROL_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog disqus foot footer gdpr header login masthead "
    "menu modal nav navbar navigation newsletter notice pager pagination popup promo related replies reply search "
    "share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript|iframe)(?=[\s/>]) .*? (?:</\1\s*>|\Z)
           | (/?) ([a-z][^\s/>]*) ((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*) >?
           | [!?][^>]*>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_STATE_CLASS = re.compile(r"(?<!\S)(?:has|with|without|no|is|tag|category)[-_]\S*")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")
_DIGITS = re.compile("[0-9]+")
_SERIAL_NUMBER = re.compile("(?<=[-_])[0-9]+")


def stable_hash(text: str, seed: int = 0) -> int:
    """Return a 63-bit hash that is stable across processes."""
    return xxh3_64_intdigest(text.encode(), seed) >> 1


class Block(NamedTuple):
    text: str
    node: Node
    tag: str

    @property
    def feature(self) -> int:
        """Hash of the text. Numbers such as dates and counters are normalized in short blocks other than ``td``."""
        return stable_hash(
            _DIGITS.sub("0", self.text)
            if len(self.text) < 100 and self.tag != "td"
            else self.text
        )


@dataclass(eq=False, slots=True)
class Node:
    """A layout element. ``key`` hashes its path of labels and positions; ``kind`` hashes its path of tags and classes.

    ``chars`` and ``link_chars`` exclude descendant nodes. ``first:end`` is the range of blocks in its entire subtree.
    """

    parent: Node | None
    tag: str
    label: str
    classes: str = ""
    is_furniture: bool = False
    key: int = 0
    kind: int = 0
    depth: int = 0
    first: int = 0
    end: int = 0
    chars: int = 0
    link_chars: int = 0
    n_blocks: int = 0
    style: list[str] = field(default_factory=list)
    children: dict[str, int] = field(default_factory=dict)


class Page(NamedTuple):
    """A parsed page. ``nodes`` are in pre-order, so the root comes first and parents precede their children."""

    nodes: list[Node]
    blocks: list[Block]

    def headlines(self) -> list[Block]:
        return [block for block in self.blocks if block.tag == "h1"]


class _Element(NamedTuple):
    """A parsed start tag. ``label`` omits page-specific numbers from ids and class names."""

    label: str
    classes: str
    furniture_words: frozenset[str]
    is_hidden: bool


@lru_cache(maxsize=4096)
def _parse_start_tag(tag: str, raw_attrs: str) -> _Element:
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(raw_attrs)
    }
    classes = _STATE_CLASS.sub("", f"{attrs.get('class', '')} {attrs.get('role', '')}")
    id_attr = attrs.get("id", "")
    words = {word.lower() for word in _NAME_WORD.findall(f"{classes} {id_attr}")}
    boilerplate_hints = (words & _BOILERPLATE_WORDS) | ({tag} & _BOILERPLATE_TAGS)
    if words & {"article", "entry", "post"}:
        boilerplate_hints -= {"header"}
    hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _INVISIBLE.search(attrs.get("style", ""))
    )
    names = {
        *_SERIAL_NUMBER.sub("", classes).split(),
        *_DIGITS.sub("", id_attr).split(),
    }
    return _Element(
        ".".join([tag, *sorted(names)]),
        " ".join(classes.split()),
        frozenset(boilerplate_hints),
        bool(hidden),
    )


class _PageParser:
    def __init__(self) -> None:
        self.node = Node(None, "body", "body")
        self.page = Page([self.node], [])
        # Stack of open elements: (tag, enclosing node, enclosing hidden state).
        self.open: list[tuple[str, Node, bool]] = [("body", self.node, False)]
        self.open_tags: Counter[str] = Counter()
        self.pieces: list[str] = []
        self.link_chars = 0
        self.in_link = self.hidden = False

    def end_block(self) -> None:
        if self.hidden or not self.pieces:
            return
        text = "".join(self.pieces)
        if text := " ".join(
            (
                unescape(_OVERLONG_REFERENCE.sub("\ufffd", text))
                if "&" in text
                else text
            ).split()
        ):
            self.page.blocks.append(Block(text, self.node, self.open[-1][0]))
            self.node.chars += len(text)
            self.node.link_chars += min(self.link_chars, len(text))
            self.node.n_blocks += 1
        self.pieces, self.link_chars = [], 0

    def close_innermost(self) -> str:
        self.end_block()
        self.node.end = len(self.page.blocks)
        tag, self.node, self.hidden = self.open.pop()
        self.open_tags[tag] -= 1
        return tag

    def start(self, tag: str, raw_attrs: str) -> None:
        label, classes, boilerplate_hints, hidden = _parse_start_tag(tag, raw_attrs)
        if tag in _BLOCK_TAGS:
            self.end_block()
            while self.open[-1][0] == "p" or self.open[-1][0] in _IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self.close_innermost()
        parent = self.node
        self.open.append((tag, parent, self.hidden))
        self.open_tags[tag] += 1
        self.hidden = self.hidden or hidden or tag in _CONTROL_TAGS
        if self.hidden:
            return
        if label in TEXT_TAGS:
            label = "p"
        if parent.style[-1:] != [label]:
            parent.style.append(label)
        if label != "p":
            position = parent.children[label] = parent.children.get(label, 0) + 1
            in_article = self.open_tags["article"] or self.open_tags["main"]
            self.node = Node(
                parent,
                tag,
                label,
                classes,
                is_furniture=bool(
                    boilerplate_hints - {"header"} if in_article else boilerplate_hints
                ),
                key=stable_hash(f"{label} {position}", parent.key),
                kind=stable_hash(f"{tag} {classes}", parent.kind),
                depth=parent.depth + 1,
                first=len(self.page.blocks),
            )
            self.page.nodes.append(self.node)


def parse_page(html: str) -> Page:
    """Parse HTML in linear time, dropping scripts, styles, comments, form controls and hidden elements."""
    parser = _PageParser()
    tokens = _MARKUP.split(html.removeprefix("\ufeff"))
    parser.pieces.append(tokens[0])
    for is_end_tag, tag, raw_attrs, text in zip(
        tokens[2::5], tokens[3::5], tokens[4::5], tokens[5::5]
    ):
        tag = tag and tag.lower()
        if tag == "a":
            parser.in_link = not is_end_tag and "href" in raw_attrs.lower()
        elif tag in ("br", "hr"):
            parser.end_block()
        elif is_end_tag and parser.open_tags[tag]:
            while parser.close_innermost() != tag:
                pass
            parser.in_link = False
        elif is_end_tag and tag == "p":
            parser.end_block()
        elif not is_end_tag and (
            tag in _BLOCK_TAGS or tag in _CONTROL_TAGS and not raw_attrs.endswith("/")
        ):
            parser.start(tag, raw_attrs)
        if text and not parser.hidden:
            parser.pieces.append(text)
            parser.link_chars += parser.in_link and len(text)
    while parser.open:
        parser.close_innermost()
    return parser.page
