"""Parse HTML into a tree of visible content, tolerating missing and misnested tags."""

import re
from dataclasses import dataclass, field
from html import unescape

from marketloom.llm.html_styles import find_hidden_selectors, get_element_selectors

# Tag names grouped by their role in the HTML standard's parsing and rendering rules.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LIST_TAGS = frozenset("ul ol menu dir".split())
CELL_TAGS = frozenset("td th".split())
ROW_GROUP_TAGS = frozenset("thead tbody tfoot".split())
TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | {"tr", "caption"}
BLOCK_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | frozenset(
        """address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form
    header hgroup hr legend li main nav p pre section summary table xmp""".split()
    )
)
SELECT_TAGS = frozenset("select optgroup option".split())
PREFORMATTED_TAGS = frozenset("pre textarea xmp".split())
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
NON_RENDERED_TAGS = RAW_TEXT_TAGS - PREFORMATTED_TAGS | frozenset(
    "audio canvas datalist rp template video".split()
)
# Root tags of foreign content (embedded XML, which allows self-closing tags), and its non-rendered elements.
FOREIGN_TAGS = frozenset("math svg".split())
NON_RENDERED_FOREIGN_TAGS = frozenset(
    "annotation annotation-xml defs desc metadata symbol".split()
)

# As in browsers, elements nested beyond this depth become siblings. No text is lost.
MAX_DEPTH = 128
# Inline tags are often left unclosed. Stop pushing them at this depth to reserve stack space for layout elements.
MAX_INLINE_DEPTH = 96

_LAYOUT_TAGS = BLOCK_TAGS | TABLE_PART_TAGS | SELECT_TAGS | PREFORMATTED_TAGS | {"br"}
_SCOPE_TAGS = CELL_TAGS | {"table", "caption", "template"}
_TABLE_SCOPE_TAGS = frozenset({"table", "template"})
_VISIBILITY = {"visible": True, "hidden": False, "collapse": False}
# Maps a start tag to (tags it implicitly closes, scope boundary tags that stop the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, _SCOPE_TAGS | LIST_TAGS),
    **dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, _SCOPE_TAGS | {"dl"})),
    **dict.fromkeys(HEADING_TAGS, (HEADING_TAGS, _SCOPE_TAGS | BLOCK_TAGS)),
    **dict.fromkeys(CELL_TAGS, (CELL_TAGS | {"caption"}, _TABLE_SCOPE_TAGS)),
    "tr": ({"tr", "caption"}, _TABLE_SCOPE_TAGS),
    **dict.fromkeys(ROW_GROUP_TAGS | {"caption"}, (TABLE_PART_TAGS, _TABLE_SCOPE_TAGS)),
    "option": ({"option"}, _SCOPE_TAGS | {"select"}),
    "optgroup": ({"option", "optgroup"}, _SCOPE_TAGS | {"select"}),
}

# Matches a comment, tag or declaration. Unclosed markup matches to the end of the input to keep parsing time linear.
_MARKUP_RE = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?
      | <[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_RE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_STYLE_RE = re.compile(r"(?:^|;)\s*+(display|visibility)\s*+:\s*+([a-z-]+)")
_RAW_TEXT_END_RE_BY_TAG = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}
_LONG_CHAR_REF_RE = re.compile(r"&#([0-9]{9,})")


@dataclass(slots=True)
class Element:
    """An HTML element. ``visible`` is the inherited CSS visibility, which a descendant can override.

    A ``plain`` element affects neither layout nor visibility, so its end tag does not close the blocks inside it.
    """

    tag: str
    attributes: dict[str, str]
    visible: bool = True
    children: list["Element | str"] = field(default_factory=list)
    plain: bool = False


def parse(html: str) -> Element:
    """Parse HTML into a tree of rendered layout elements and visible text. Never raises on malformed input."""
    builder = _TreeBuilder(find_hidden_selectors(html))
    position = 0
    while markup := _MARKUP_RE.search(html, position):
        builder.text(html[position : markup.start()])
        position = markup.end()
        closing_slash, tag, attributes = markup.groups("")
        tag = tag.lower()
        if closing_slash:
            builder.end(tag)
        elif tag:
            builder.start(tag, _parse_attributes(attributes))
            if attributes.endswith("/") and builder.in_foreign_content():
                builder.end_empty(tag)
            elif tag in RAW_TEXT_TAGS:
                position = _RAW_TEXT_END_RE_BY_TAG[tag].search(html, position).start()
                builder.text(html[markup.end() : position])
    builder.text(html[position:])
    return builder.open[0]


def _parse_attributes(source: str) -> dict[str, str]:
    """Parse a tag's attributes, keeping the first value when a name is duplicated."""
    return {
        name.lower(): "".join(value)
        for name, *value in reversed(_ATTRIBUTE_RE.findall(source))
    }


class _TreeBuilder:
    """Build the element tree. ``html``, ``head`` and ``body`` are always implied; head content is hidden anywhere."""

    def __init__(self, hidden: frozenset[str]):
        self.open = [Element("body", {})]
        self._hidden = hidden

    def in_foreign_content(self) -> bool:
        return bool(self._find(FOREIGN_TAGS, _LAYOUT_TAGS))

    def text(self, source: str) -> None:
        if "&" in source:
            # Python rejects integers with thousands of digits. Truncate to eight, which is already outside Unicode.
            source = unescape(
                _LONG_CHAR_REF_RE.sub(
                    lambda match: f"&#0{match[1].lstrip('0')[:8]}", source
                )
            )
        if source and self.open[-1].visible:
            self.open[-1].children.append(source)

    def start(self, tag: str, attributes: dict[str, str]) -> None:
        if (
            tag in ("html", "head", "body")
            or tag in TABLE_PART_TAGS
            and not self._find({"table"}, {"template"})
        ):
            return
        if tag in _IMPLIED_END_TAGS:
            self._close_all(*_IMPLIED_END_TAGS[tag])
        if tag in BLOCK_TAGS:
            self._close_all({"p"}, _SCOPE_TAGS)
        if tag in TABLE_PART_TAGS:
            del self.open[self._find(TABLE_PART_TAGS | {"table"}, ()) + 1 :]
        if tag in CELL_TAGS and self.open[-1].tag != "tr":
            self.start("tr", {})

        style = dict(_STYLE_RE.findall(attributes.get("style", "").lower()))
        is_rendered = (
            style["display"] != "none"
            if "display" in style
            else not self._hidden_by_sheet(attributes)
        )
        is_rendered = is_rendered and not self._hidden_by_default(tag, attributes)
        if tag in _LAYOUT_TAGS or not is_rendered or "visibility" in style:
            self._add_node(tag, attributes, is_rendered, style.get("visibility"))
        elif tag not in VOID_TAGS and len(self.open) < MAX_INLINE_DEPTH:
            # Share the parent's child list. The element is pushed only so that its end tag closes the right elements.
            self.open.append(
                Element(
                    tag,
                    attributes,
                    self.open[-1].visible,
                    self.open[-1].children,
                    plain=True,
                )
            )

    def end(self, tag: str) -> None:
        scope = (
            _TABLE_SCOPE_TAGS
            if tag == "table" or tag in TABLE_PART_TAGS
            else _SCOPE_TAGS | LIST_TAGS if tag == "li" else _SCOPE_TAGS
        )
        if depth := self._find(
            HEADING_TAGS if tag in HEADING_TAGS else {tag},
            () if tag == "template" else scope,
        ):
            if self.open[depth].plain and self._find(_LAYOUT_TAGS, {tag}):
                del self.open[depth]
            else:
                del self.open[depth:]
        elif tag in ("p", "br"):
            self.open[-1].children.append(Element(tag, {}))

    def end_empty(self, tag: str) -> None:
        if len(self.open) > 1 and self.open[-1].tag == tag:
            self.open.pop()

    def _hidden_by_default(self, tag: str, attributes: dict[str, str]) -> bool:
        is_closed_dialog = tag == "dialog" and "open" not in attributes
        is_non_rendered_foreign = (
            tag in NON_RENDERED_FOREIGN_TAGS and self.in_foreign_content()
        )
        return (
            tag in NON_RENDERED_TAGS
            or "hidden" in attributes
            or is_closed_dialog
            or is_non_rendered_foreign
        )

    def _hidden_by_sheet(self, attributes: dict[str, str]) -> bool:
        return bool(self._hidden) and not self._hidden.isdisjoint(
            get_element_selectors(attributes)
        )

    def _add_node(
        self,
        tag: str,
        attributes: dict[str, str],
        is_rendered: bool,
        visibility: str | None,
    ) -> None:
        del self.open[MAX_DEPTH:]
        parent = self.open[-1]
        element = Element(tag, attributes, _VISIBILITY.get(visibility, parent.visible))
        if is_rendered:
            parent.children.append(element)
        if tag not in VOID_TAGS:
            self.open.append(element)

    def _close_all(self, tags, scope) -> None:
        while depth := self._find(tags, scope):
            del self.open[depth:]

    def _find(self, tags, scope) -> int:
        """Return the depth of the innermost open element in ``tags``, or 0 if none is found before a ``scope`` tag."""
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag in tags:
                return depth
            if self.open[depth].tag in scope:
                break
        return 0
