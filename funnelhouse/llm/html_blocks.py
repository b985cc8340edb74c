"""Parse possibly malformed HTML into text blocks with their root-to-leaf tag paths."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass, field
from html.parser import HTMLParser

# Element categories from the HTML standard.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup legend li main menu nav ol p pre section summary
    table td th tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_CONTENT_TAGS = frozenset(
    """audio button canvas datalist iframe label noembed noframes noscript object script select
    style svg template textarea title video""".split()
)
LAYOUT_TAGS = frozenset("center div form main table td tr".split())
# Optional tags that a page may omit entirely.
IMPLIED_TAGS = frozenset("html head body thead tbody tfoot".split())
# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
IMPLICITLY_CLOSED_TAGS = {"li": {"li"}, "tr": {"tr", "td", "th"}} | {
    tag: set(pair) for pair in (("dd", "dt"), ("td", "th")) for tag in pair
}

# State and taxonomy classes such as "has-sidebar" or "tag-social" don't describe an element's role.
_STATE_CLASS = re.compile(
    r"(?<!\S)(?:(?:has|no|with|tag|category)[-_]\S*|\S*-(?:open|closed)(?!\S))"
)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_NUMBER = re.compile(r"\d+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False)
class TagPath:
    """A path from the root to an element, shared by siblings with the same tag and names.

    Containers share a path only if the numbers in their names also match, so "col-8" and "col-4"
    stay separate. A path `is_bare` if it has no names or semantic tags. Page sections on such a
    path differ only by position, so each container gets its own path. `id_names` holds the names
    found only in the id attribute, which is often just an anchor generated from a heading.
    """

    tag: str
    names: frozenset[str]
    parent: TagPath | None = field(repr=False)
    is_bare: bool = True
    id_names: frozenset[str] = frozenset()
    elements: int = 0


@dataclass(frozen=True)
class Block:
    """A text block. `opens` holds the paths of the elements in which it is the first block."""

    path: TagPath
    text: str
    link_chars: int
    opens: tuple[TagPath, ...]


@dataclass(frozen=True)
class _OpenElement:
    tag: str
    path: TagPath
    is_hidden: bool = False
    is_link: bool = False


def parse_blocks(
    html: str, excluded_names: frozenset[str]
) -> tuple[list[TagPath], list[Block]]:
    """Return all tag paths (parents before children) and the non-empty blocks in document order.

    An element's names are the tokens in its class, id and role attributes. Inline elements are not
    part of a path, and their text is dropped if they have names and all are in `excluded_names`.
    """
    parser = _BlockParser(excluded_names)
    parser.feed(html)
    parser.close()
    parser.end_block()
    return [parser.stack[0].path, *parser.paths.values()], parser.blocks


def sum_by_subtree(
    paths: list[TagPath], blocks: list[Block], value_fn: Callable[[Block], int]
) -> Counter[TagPath]:
    """Sum `value_fn` over the blocks of each path and all of its descendants."""
    totals = Counter()
    for block in blocks:
        totals[block.path] += value_fn(block)
    for path in reversed(paths[1:]):
        totals[path.parent] += totals[path]
    return totals


def _tokenize_names(attr_text: str) -> frozenset[str]:
    return frozenset(
        token.lower() for token in _NAME_PART.findall(_STATE_CLASS.sub("", attr_text))
    )


class _BlockParser(HTMLParser):
    def __init__(self, excluded_names: frozenset[str]):
        super().__init__()
        self.hiding_names = excluded_names
        self.stack = [_OpenElement("body", TagPath("body", frozenset(), None))]
        self.open_tags: Counter[str] = Counter()
        self.paths: dict[tuple, TagPath] = {}
        self.blocks: list[Block] = []
        self.pieces: list[str] = []
        self.link_chars = 0
        self.first_empty = 1

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self.handle_endtag("p")
            while self.stack[-1].tag in IMPLICITLY_CLOSED_TAGS.get(tag, ()):
                self.handle_endtag(self.stack[-1].tag)
        elif tag in ("br", "hr") and not self.stack[-1].is_hidden:
            self.end_block()
        if tag in VOID_TAGS or tag in IMPLIED_TAGS:
            return

        parent = self.stack[-1]
        attr_map = {name: value or "" for name, value in attrs}
        attr_text = " ".join(attr_map.get(name, "") for name in ("class", "id", "role"))
        names = _tokenize_names(attr_text)
        is_hidden = (
            tag in NON_CONTENT_TAGS
            or "hidden" in attr_map
            or attr_map.get("aria-hidden") == "true"
        )
        is_hidden |= bool(_HIDDEN_STYLE.search(attr_map.get("style", "")))
        path = parent.path
        if tag in BLOCK_TAGS:
            numbers = (
                tuple(_NUMBER.findall(attr_text))
                if tag in LAYOUT_TAGS | {"section"}
                else ()
            )
            path = self.path_below(path, tag, names, numbers)
            if "id" in attr_map:
                path.id_names = names - _tokenize_names(
                    f"{attr_map.get('class', '')} {attr_map.get('role', '')}"
                )
            self.first_empty = min(self.first_empty, len(self.stack))
        elif names and not (self.open_tags["pre"] or self.open_tags["code"]):
            is_hidden |= names <= self.hiding_names
        is_link = parent.is_link or (tag == "a" and "href" in attr_map)
        self.stack.append(
            _OpenElement(tag, path, parent.is_hidden or is_hidden, is_link)
        )
        self.open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in HEADINGS and self.stack[-1].path.tag in HEADINGS:
            tag = self.stack[-1].path.tag
        open_count = self.open_tags[tag]
        if tag in BLOCK_TAGS and (
            open_count or tag == "p" and not self.stack[-1].is_hidden
        ):
            self.end_block()
        # Only block and non-content end tags can close blocks; inline end tags stop at the boundary.
        closes_blocks = tag in BLOCK_TAGS or tag in NON_CONTENT_TAGS
        while open_count and self.open_tags[tag] == open_count:
            if not closes_blocks and self.stack[-1].tag in BLOCK_TAGS:
                break
            self.open_tags[self.stack.pop().tag] -= 1

    def handle_data(self, data: str) -> None:
        if not self.stack[-1].is_hidden:
            self.pieces.append(data)
            self.link_chars += len(data.strip()) * self.stack[-1].is_link

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        # Browsers parse `<![...` as a comment, whereas the base class raises on unknown keywords.
        return self.parse_bogus_comment(start, report)

    def path_below(
        self, parent: TagPath, tag: str, names: frozenset[str], numbers: tuple[str, ...]
    ) -> TagPath:
        is_bare = parent.is_bare and not names and tag in LAYOUT_TAGS
        key = (parent, tag, names, len(self.paths) if is_bare else numbers)
        path = self.paths.setdefault(key, TagPath(tag, names, parent, is_bare))
        path.elements += 1
        return path

    def end_block(self) -> None:
        if text := " ".join("".join(self.pieces).split()):
            new_elements = self.stack[self.first_empty :]
            link_chars = min(self.link_chars, len(text))
            opened_paths = tuple(
                element.path for element in new_elements if element.tag in BLOCK_TAGS
            )
            self.blocks.append(
                Block(self.stack[-1].path, text, link_chars, opened_paths)
            )
            self.first_empty = len(self.stack)
        self.pieces, self.link_chars = [], 0
