"""Parse an HTML page into blocks of text runs, each with its path of ancestor elements."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass

# HTML tags, grouped by how they split text. All other tags are treated as inline.
_CONTAINER_TAGS = frozenset(
    "article aside center details dialog div fieldset footer form header main menu nav section "
    "table".split()
)
_PARAGRAPH_TAGS = frozenset(
    "address blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre summary "
    "td th tr ul".split()
)
_BREAK_TAGS = frozenset("body br head hr html".split())
_VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = (
    "iframe noembed noframes noscript script style template textarea title".split()
)

# Limit the nesting depth, as browsers do. Deeper elements still split blocks.
_MAX_DEPTH = 256

# Unterminated markup matches through to the end of the page, so the input is never rescanned.
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"""<(?:
        !--(?:-?>|.*?(?:--!?>|\Z))
      | (?P<raw>{"|".join(_NON_TEXT_TAGS)})(?=[\s/>]){_ATTRIBUTES}
        (?:(?<=/)>|.*?(?:</(?P=raw)(?=[\s/>])[^>]*+>?|\Z))
      | (?P<closes>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})>?
      | [!?/][^>]*+>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)

# Python rejects integer strings with thousands of digits, so long references are truncated.
# Eight digits already exceed the Unicode range.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False, slots=True)
class Element:
    """A single HTML element with its raw attribute string."""

    tag: str
    attributes: str

    @property
    def is_container(self) -> bool:
        """Whether this is a layout container rather than a paragraph or inline element."""
        return self.tag in _CONTAINER_TAGS

    @property
    def is_block(self) -> bool:
        """Whether this is a block-level element, which splits text at its start and end."""
        return self.is_container or self.tag in _PARAGRAPH_TAGS


@dataclass(slots=True)
class TextRun:
    """Decoded text between two tags, with its ancestor elements, outermost first."""

    text: str
    path: tuple[Element, ...]


def parse_text_runs(page: str) -> list[list[TextRun]]:
    """Parse a page into ordered blocks, skipping comments, scripts and styles. Accepts any text."""
    blocks: list[list[TextRun]] = [[]]
    path: tuple[Element, ...] = ()
    overflow_counts, position = Counter(), 0
    for match in _MARKUP.finditer(page):
        if match.start() > position:
            blocks[-1].append(_decode_text_run(page[position : match.start()], path))
        position = match.end()
        tag = (match["tag"] or "").lower()
        is_block = tag in _PARAGRAPH_TAGS or tag in _CONTAINER_TAGS
        if blocks[-1] and (is_block or tag in _BREAK_TAGS):
            blocks.append([])
        if not tag or tag in _BREAK_TAGS or tag in _VOID_TAGS:
            continue
        if match["closes"] and overflow_counts[tag]:
            overflow_counts[tag] -= 1
        elif match["closes"]:
            path = _apply_end_tag(path, tag, is_block)
        elif len(path) >= _MAX_DEPTH:
            overflow_counts[tag] += 1
        elif is_block:
            path = (
                *_apply_implied_end_tags(path, tag),
                Element(tag, match["attributes"]),
            )
        elif tag == "a" or not match["attributes"].endswith("/"):
            path = (*path, Element(tag, match["attributes"]))
    blocks[-1].append(_decode_text_run(page[position:], path))
    return blocks


def _decode_text_run(raw_text: str, path: tuple[Element, ...]) -> TextRun:
    return TextRun(html.unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", raw_text)), path)


def _apply_end_tag(
    path: tuple[Element, ...], tag: str, is_block: bool
) -> tuple[Element, ...]:
    """Return the path after an end tag.

    An unmatched end tag is ignored, and an inline end tag closes only its own element.
    """
    for depth in reversed(range(len(path))):
        if path[depth].tag == tag:
            return path[:depth] if is_block else path[:depth] + path[depth + 1 :]
    return path


def _apply_implied_end_tags(path: tuple[Element, ...], tag: str) -> tuple[Element, ...]:
    """Close an open paragraph before a new block, or the previous item or cell before a new one."""
    for depth in reversed(range(len(path))):
        if path[depth].tag == "p" or path[depth].tag == tag in (
            "li",
            "dd",
            "dt",
            "td",
            "th",
        ):
            return path[:depth]
        if path[depth].is_block:
            break
    return path
