"""Find the classes and ids that a page's embedded stylesheets hide unconditionally."""

import re
from collections.abc import Iterator

# Also match comments and scripts so that any stylesheet inside them is skipped.
_STYLESHEET_RE = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|noscript|template|textarea|style)(?=[\s>])([^>]*+)>?(.*?)(?:</\1|\Z)",
    re.DOTALL | re.IGNORECASE,
)
_COMMENT_RE = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
_UP_TO_BRACE_RE = re.compile(r"([^{}]*+)([{}]|\Z)")
_DISPLAY_RE = re.compile(r"(?:^|;)\s*+display\s*+:\s*+([a-z-]+)")
_CLASS_OR_ID_RE = re.compile(r"[.#][\w-]+")


def find_hidden_selectors(html: str) -> frozenset[str]:
    """Return the simple ``.class`` and ``#id`` selectors that have an unconditional ``display: none``.

    The cascade is not computed. A class or id used in any rule with another ``display`` value is treated as visible.
    """
    hidden, visible = set(), set()
    for tag, attributes, stylesheet in _STYLESHEET_RE.findall(html):
        for selectors, declarations, is_nested in _iter_css_rules(
            stylesheet if tag.lower() == "style" else ""
        ):
            display_values = set(_DISPLAY_RE.findall(declarations.lower()))
            if display_values - {"none"}:
                visible.update(_CLASS_OR_ID_RE.findall(selectors))
            elif display_values and not is_nested and "media" not in attributes.lower():
                hidden.update(
                    filter(
                        _CLASS_OR_ID_RE.fullmatch, map(str.strip, selectors.split(","))
                    )
                )
    return frozenset(hidden - visible)


def get_element_selectors(attributes: dict[str, str]) -> list[str]:
    """Return the simple id and class selectors that match an element with these attributes."""
    return [
        f"#{attributes.get('id', '')}",
        *(f".{name}" for name in attributes.get("class", "").split()),
    ]


def _iter_css_rules(stylesheet: str) -> Iterator[tuple[str, str, bool]]:
    """Yield each rule's selectors, declarations, and whether it is nested in another rule such as a media query."""
    selector_stack = []
    for text, brace in _UP_TO_BRACE_RE.findall(_COMMENT_RE.sub("", stylesheet)):
        if brace == "{":
            selector_stack.append(text.rpartition(";")[2])
        elif selector_stack:
            yield selector_stack.pop(), text, bool(selector_stack)
