"""Parse the CSS rules that affect a page's visible text and resolve their cascade.

Supports tag, class and id selectors with child and descendant combinators. Rules that depend on anything else, such
as ``:hover`` or ``@media``, are ignored.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

from docketry.llm.html_tree import Element

# The simple selectors that match an element: "*", its tag, ".class" and "#id".
SimpleSelectors = frozenset[str]

_COMMENT_PATTERN = re.compile(r"/\*.*?(?:\*/|\Z)", re.S)
_DECLARATION_PATTERN = re.compile(
    r"(?<![\w-])(display|visibility|white-space)\s*+:\s*+([a-z-]++)(\s*+!\s*+important)?"
)
_SELECTOR_PATTERN = re.compile(r"(?:(?:\*|[.#]?[\w-]++)(?:\s*+>)?\s*+)++")
_STEP_PATTERN = re.compile(r"([^\s>]++)\s*+(>?)")
_SIMPLE_SELECTOR_PATTERN = re.compile(r"\*|[.#]?[\w-]+")

# Precedence is inline styles first, then selector specificity (ids, classes, tags), then source order.
_INLINE_SPECIFICITY = (1, 0, 0, 0, 0)


class _SelectorStep(NamedTuple):
    """A compound selector. If ``direct``, the next step must match a child. Only the last step has ``declared``."""

    names: SimpleSelectors
    direct: bool
    rank: tuple[int, ...]
    declared: list[tuple[str, str, str]] | None


class PendingSteps(NamedTuple):
    """The next steps of selectors partially matched by ancestors, for any descendant and for direct children only."""

    anywhere: frozenset[int] = frozenset()
    directly: tuple[int, ...] = ()


def get_simple_selectors(element: Element) -> SimpleSelectors:
    """Return the simple selectors that match the element."""
    classes, ids = (
        element.attributes.get(attribute, "").split() for attribute in ("class", "id")
    )
    return frozenset(
        [
            "*",
            element.tag,
            *(f".{name}" for name in classes),
            *(f"#{name}" for name in ids),
        ]
    )


def _parse_selectors(
    sheets: list[str],
) -> Iterator[tuple[str, list[tuple[str, str, str]]]]:
    """Yield each top-level selector with its layout-related declarations."""
    depth, selectors = 0, ""
    parts = re.split("([{}])", _COMMENT_PATTERN.sub("", "\n".join(sheets)))
    for segment, brace in zip(parts[::2], parts[1::2]):
        if brace == "{" and depth == 0:
            selectors = segment.rpartition(";")[2]
        elif (
            brace == "}"
            and depth == 1
            and (declarations := _DECLARATION_PATTERN.findall(segment.lower()))
        ):
            yield from (
                (selector.strip(), declarations) for selector in selectors.split(",")
            )
        depth = max(depth + (1 if brace == "{" else -1), 0)


def _steps(
    selector: str, source_order: int, declarations: list[tuple[str, str, str]]
) -> list[_SelectorStep]:
    parts = [
        (
            frozenset(
                name if name[0] in ".#" else name.lower()
                for name in _SIMPLE_SELECTOR_PATTERN.findall(step)
            ),
            bool(direct),
        )
        for step, direct in _STEP_PATTERN.findall(selector)
    ]
    prefixes = [name[0] for names, _ in parts for name in names if name != "*"]
    rank = 0, prefixes.count("#"), prefixes.count("."), len(prefixes), source_order
    return [
        *(_SelectorStep(*part, rank, None) for part in parts[:-1]),
        _SelectorStep(*parts[-1], rank, declarations),
    ]


class StyleSheets:
    """A page's CSS rules. Selectors are matched incrementally from the root down, so nesting depth adds no cost."""

    def __init__(self, sheets: list[str]):
        self._steps: list[_SelectorStep] = []
        self._first_steps: dict[str, list[int]] = {}
        for source_order, (selector, declarations) in enumerate(
            _parse_selectors(sheets)
        ):
            if _SELECTOR_PATTERN.fullmatch(selector):
                steps = _steps(selector, source_order, declarations)
                index_key = max(
                    steps[0].names,
                    key=lambda name: (name[0] == "#", name[0] == ".", name),
                )
                self._first_steps.setdefault(index_key, []).append(len(self._steps))
                self._steps += steps

    def enter(
        self, element: Element, pending: PendingSteps
    ) -> tuple[dict[str, str], PendingSteps]:
        """Return the element's cascaded style values and the pending selector steps for its descendants."""
        inline_style = element.attributes.get("style", "")
        if not (self._steps or inline_style):
            return {}, pending
        names = get_simple_selectors(element)
        descendant_steps = pending.anywhere
        child_steps = []
        blocks = [
            (_INLINE_SPECIFICITY, _DECLARATION_PATTERN.findall(inline_style.lower()))
        ]
        first_steps = (
            step_index
            for name in names
            for step_index in self._first_steps.get(name, ())
        )
        for step_index in (*pending.anywhere, *pending.directly, *first_steps):
            if (step := self._steps[step_index]).names <= names:
                if step.declared:
                    blocks.append((step.rank, step.declared))
                elif step.direct:
                    child_steps.append(step_index + 1)
                elif step_index + 1 not in descendant_steps:
                    descendant_steps |= {step_index + 1}
        ranked = sorted(
            (bool(important), rank, source_order, name, value)
            for rank, declarations in blocks
            for source_order, (name, value, important) in enumerate(declarations)
        )
        return {name: value for *_, name, value in ranked}, PendingSteps(
            descendant_steps, tuple(child_steps)
        )
