"""Resolve CSS properties for HTML elements from embedded style sheets and attributes."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain

from martflow.llm.html_tree import Element

# CSS properties that affect text extraction, and the values that hide an element.
_SUPPORTED_PROPERTIES = frozenset("display visibility white-space".split())
_HIDDEN_VALUES = frozenset("collapse hidden none".split())

# Specificity by selector prefix (a tag name adds one), and for the hidden and style attributes.
_SPECIFICITY = {"": 0, ".": 2, "#": 4}
_HIDDEN_ATTRIBUTE, _STYLE_ATTRIBUTE = 6, 7

_COMMENT_OR_STRING = re.compile(
    r"""(?s)/\*.*?(?:\*/|\Z)|<!--|-->|"[^"\n]*+"?|'[^'\n]*+'?"""
)
_UP_TO_BRACE = re.compile(r"([^{}]*+)([{}]|\Z)")
_PLAIN_SELECTOR = re.compile(r"([\w-]*+)(?:([.#])([\w-]++))?")
_ARGUMENTS = re.compile(r"\([^()]*+\)|\[[^\[\]]*+\]")
_COMBINATORS = re.compile(r"[\s>+~]+")
_NAME = re.compile(r"[.#]?[\w-]+")


class StyleSheet:
    """CSS cascade for ``tag``, ``.class``, ``#id``, ``tag.class`` and ``tag#id`` selectors.

    Other selectors and conditional rules such as ``@media`` aren't evaluated. If one of them could
    make an element visible, style sheet rules that hide it are ignored to avoid losing visible text.
    """

    def __init__(self, sheets: Iterable[str]) -> None:
        self._ranked: dict[str, dict[str, tuple]] = defaultdict(dict)
        self._contested: set[str] = set()
        for order, (selectors, body, is_top_level) in enumerate(
            chain.from_iterable(map(_parse_rules, sheets))
        ):
            if declarations := _parse_declarations(body):
                for selector in _ARGUMENTS.sub(":", selectors).split(","):
                    self._add(selector.strip(), declarations, order, is_top_level)

    def properties(self, element: Element) -> dict[str, str]:
        """Return the cascaded value of each property declared for the element, without inheritance."""
        candidates = self._from_sheets(element) if self._ranked else []
        if "hidden" in element.attributes:
            candidates.append(("display", (False, _HIDDEN_ATTRIBUTE, 0, "none")))
        for name, (important, value) in _parse_declarations(
            element.attributes.get("style", "")
        ).items():
            candidates.append((name, (important, _STYLE_ATTRIBUTE, 0, value)))
        return {name: value for name, (*_, value) in sorted(candidates)}

    def _add(
        self,
        selector: str,
        declarations: dict[str, tuple],
        order: int,
        is_top_level: bool,
    ) -> None:
        if is_top_level and (match := _PLAIN_SELECTOR.fullmatch(selector)):
            tag, prefix, identifier = match.groups("")
            cascaded = self._ranked[tag.lower() + prefix + identifier]
            specificity = _SPECIFICITY[prefix] + bool(tag)
            for name, (important, value) in declarations.items():
                cascaded[name] = max(
                    cascaded.get(name, ()), (important, specificity, order, value)
                )
        elif any(value not in _HIDDEN_VALUES for _, value in declarations.values()):
            self._contested.add(_get_selector_key(selector))

    def _from_sheets(self, element: Element) -> list[tuple[str, tuple]]:
        qualifiers = [
            f".{class_name}"
            for class_name in element.attributes.get("class", "").split()
        ]
        qualifiers.append(f"#{element.attributes.get('id', '')}")
        selectors = [
            element.tag,
            *qualifiers,
            *(element.tag + qualifier for qualifier in qualifiers),
        ]
        candidates = [
            entry
            for selector in selectors
            for entry in self._ranked.get(selector, {}).items()
        ]
        if self._contested.isdisjoint(map(str.lower, ["*", *selectors])):
            return candidates
        return [
            (name, declaration)
            for name, declaration in candidates
            if declaration[-1] not in _HIDDEN_VALUES
        ]


def _parse_rules(sheet: str) -> Iterator[tuple[str, str, bool]]:
    """Yield ``(selectors, body, is_top_level)`` for each rule in a style sheet."""
    depth, selectors = 0, ""
    for text, brace in _UP_TO_BRACE.findall(_COMMENT_OR_STRING.sub("", sheet)):
        if brace == "{":
            depth = depth + 1
            selectors = text.rpartition(";")[2]
            continue
        if selectors:
            yield selectors, text, depth == 1
        depth, selectors = max(depth - 1, 0), ""


def _parse_declarations(body: str) -> dict[str, tuple[bool, str]]:
    """Map each supported property in a declaration block to ``(important, value)``."""
    declarations = {}
    for declaration in body.lower().split(";"):
        name, _, raw_value = declaration.partition(":")
        if name.strip() in _SUPPORTED_PROPERTIES:
            value, important, _ = raw_value.partition("!")
            declarations[name.strip()] = bool(important), value.strip()
    return declarations


def _get_selector_key(selector: str) -> str:
    """Return a lowercase tag, class or id shared by all matching elements, falling back to ``*``."""
    subject = _COMBINATORS.split(selector.lower())[-1].partition(":")[0]
    return ["*", *_NAME.findall(subject)][-1] if "\\" not in selector else "*"
