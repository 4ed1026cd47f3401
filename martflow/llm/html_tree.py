"""A lenient HTML tree builder that infers omitted optional tags."""

from __future__ import annotations

import re
from collections.abc import Collection
from html import unescape
from typing import NamedTuple

MAX_DEPTH = 128

# Element categories, as defined by the HTML standard.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LIST_TAGS = frozenset("dir menu ol ul".split())
CELL_TAGS = frozenset("td th".split())
ROW_GROUP_TAGS = frozenset("tbody tfoot thead".split())
TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | {"caption", "tr"}
BLOCK_TAGS = (HEADING_TAGS | LIST_TAGS).union(
    """address article aside blockquote center dd details dialog div dl dt fieldset figcaption
    figure footer form header hgroup hr legend li listing main nav p pre search section summary
    table xmp""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
_IMPLIED_TAGS = frozenset("body head html".split())

# Scope boundaries that an implied end tag never crosses.
_SCOPE_TAGS = CELL_TAGS | {"caption", "object", "table", "template"}

# Start tag -> (open tags it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "a": ({"a"}, _SCOPE_TAGS | BLOCK_TAGS),
    "li": ({"li"}, _SCOPE_TAGS | LIST_TAGS),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, _SCOPE_TAGS | {"dl"})),
    **dict.fromkeys(("rp", "rt"), ({"rp", "rt"}, {"ruby"})),
    "option": ({"option"}, {"select"}),
    "optgroup": ({"optgroup", "option"}, {"select"}),
    **dict.fromkeys(
        CELL_TAGS, (CELL_TAGS | {"caption", "colgroup"}, {"table", "template"})
    ),
    "tr": (CELL_TAGS | {"caption", "colgroup", "tr"}, {"table", "template"}),
    **dict.fromkeys(
        ROW_GROUP_TAGS, (TABLE_PART_TAGS | {"colgroup"}, {"table", "template"})
    ),
}

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
    | <(?P<slash>/?)(?P<tag>[a-z][^\s/>]*+)
      (?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)(?:>|\Z)
    | <[!?/][^>]*+(?:>|\Z)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_OVERLONG_NUMBER = re.compile(r"&#0*+([0-9]{8})[0-9]*+|&#0++(?=[0-9])")


class Element(NamedTuple):
    """An HTML element with its tag, attributes and child nodes (text or elements)."""

    tag: str
    attributes: dict[str, str]
    children: list[Element | str]


def parse_html(markup: str) -> Element:
    """Parse any string into an element tree in linear time, dropping comments and declarations."""
    stack, position = [root := Element("body", {}, [])], 0
    while match := _MARKUP.search(markup, position):
        if match.start() > position:
            stack[-1].children.append(
                _decode_entities(markup[position : match.start()])
            )
        tag = (match["tag"] or "").lower()
        position = match.end()
        if not tag or tag in _IMPLIED_TAGS:
            continue
        if match["slash"] and tag != "br":
            _close_element(stack, tag)
            continue
        element = _open_element(stack, tag, match["attributes"])
        if tag in _RAW_TEXT_TAGS and stack[-1] is element:
            end = re.compile(rf"(?ai)</{tag}[\s/>]|\Z").search(markup, position).start()
            content, position = markup[position:end], end
            element.children.append(
                _decode_entities(content) if tag in ("textarea", "title") else content
            )
    stack[-1].children.append(_decode_entities(markup[position:]))
    return root


def _decode_entities(text: str) -> str:
    """Decode HTML entities, first truncating numeric references that are too long to convert."""
    return unescape(_OVERLONG_NUMBER.sub(r"&#\1", text)) if "&" in text else text


def _open_element(stack: list[Element], tag: str, attributes: str = "") -> Element:
    """Push a new element onto the open-element stack. At ``MAX_DEPTH``, add it as a sibling."""
    if tag in BLOCK_TAGS:
        _close_outermost(stack, {"p"}, _SCOPE_TAGS)
    if tag in _IMPLIED_END_TAGS:
        _close_outermost(stack, *_IMPLIED_END_TAGS[tag])
    if tag in CELL_TAGS and (
        stack[-1].tag == "table" or stack[-1].tag in ROW_GROUP_TAGS
    ):
        _open_element(stack, "tr")
    if len(stack) == MAX_DEPTH or (
        tag in HEADING_TAGS and stack[-1].tag in HEADING_TAGS
    ):
        stack.pop()
    attribute_matches = reversed(_ATTRIBUTE.findall(attributes))
    element = Element(
        tag, {name.lower(): "".join(value) for name, *value in attribute_matches}, []
    )
    stack[-1].children.append(element)
    stack.append(element)
    is_self_closing = attributes.endswith("/") and any(
        e.tag in ("math", "svg") for e in stack
    )
    if tag in _VOID_TAGS or is_self_closing:
        stack.pop()
    return element


def _close_outermost(
    stack: list[Element], tags: Collection[str], boundary_tags: Collection[str]
) -> None:
    for depth in range(len(stack) - 1, 0, -1):
        if stack[depth].tag in tags:
            del stack[depth:]
        elif stack[depth].tag in boundary_tags:
            return


def _close_element(stack: list[Element], tag: str) -> None:
    """Close the innermost matching element. Closing an inline element leaves nested blocks open."""
    boundary_tags = (
        {"table", "template"}
        if tag in TABLE_PART_TAGS or tag == "table"
        else _SCOPE_TAGS
    )
    for depth in range(len(stack) - 1, 0, -1):
        if stack[depth].tag == tag or (
            tag in HEADING_TAGS and stack[depth].tag in HEADING_TAGS
        ):
            is_inline = (
                tag not in BLOCK_TAGS
                and tag not in TABLE_PART_TAGS
                and tag not in _SCOPE_TAGS
            )
            stack[depth:] = [
                inner
                for inner in stack[depth + 1 :]
                if is_inline and inner.tag in BLOCK_TAGS
            ]
            return
        if stack[depth].tag in boundary_tags and tag != "template":
            break
    if tag == "p":
        stack[-1].children.append(Element("p", {}, []))
