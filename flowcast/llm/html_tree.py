"""Parse HTML into a tree of its visible content, tolerating missing or misplaced tags."""

import html
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

# Groups of element names from the HTML standard.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LISTS = frozenset("dir menu ol ul".split())
CELLS = frozenset(("td", "th"))
BLOCKS = (
    HEADINGS
    | LISTS
    | frozenset(
        "address article aside blockquote center dd details dialog div dl dt fieldset figcaption "
        "figure footer form header hgroup hr legend li listing main nav p pre search section "
        "summary table xmp".split()
    )
)
_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT = frozenset(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
_HIDDEN_TAGS = (_RAW_TEXT - {"textarea", "xmp"}) | frozenset(
    "audio canvas datalist defs desc metadata rp template video".split()
)
_ROW_GROUPS = frozenset("caption colgroup tbody tfoot thead".split())
_TABLE_PARTS = CELLS | _ROW_GROUPS | {"tr"}
_SCOPES = ("td", "th", "table", "caption", "template", "button", "object")

# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "li": (("li",), (*LISTS, *_SCOPES)),
    "option": (("option",), ("select",)),
    "optgroup": (("optgroup", "option"), ("select",)),
    **dict.fromkeys(("dd", "dt"), (("dd", "dt"), ("dl", *_SCOPES))),
    **dict.fromkeys(("rp", "rt"), (("rp", "rt"), ("ruby",))),
}

# Matches a tag, comment or declaration, even if unterminated, so no input is scanned twice.
_MARKUP = re.compile(
    r"""<(?:(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
_CSS_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
_STYLE_PROPERTIES = ("display", "text-align", "visibility", "white-space")

Style = dict[str, str]


@dataclass
class Element:
    """An HTML element.

    ``is_laid_out=False`` hides its whole subtree; ``is_visible=False`` hides only its own text.
    """

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    style: Style = field(default_factory=dict)
    is_laid_out: bool = True
    is_visible: bool = True
    children: list["Element | str"] = field(default_factory=list)


def _parse_declarations(text: str) -> Style:
    """Parse CSS declarations, keeping only the properties that affect text extraction."""
    parts = (declaration.partition(":") for declaration in text.split(";"))
    style = {name.strip(): value.partition("!")[0].strip() for name, _, value in parts}
    return {name: style[name] for name in _STYLE_PROPERTIES if name in style}


def _parse_stylesheet(css: str) -> Iterator[tuple[str, Style]]:
    """Yield (selector, style) pairs, skipping rules nested in at-rules such as ``@media``."""
    depth, selectors = 0, ""
    for text, brace in re.findall(
        r"([^{}]*+)([{}]?)", _CSS_COMMENT.sub("", css.lower())
    ):
        if brace == "{" and depth == 0:
            selectors = text.rpartition(";")[2]
        elif brace == "}" and depth == 1 and (style := _parse_declarations(text)):
            yield from ((selector.strip(), style) for selector in selectors.split(","))
        depth = max(depth + (1 if brace == "{" else -1), 0)


def _create_element(
    tag: str, raw_attrs: str, parent: Element, stylesheet: dict[str, Style]
) -> Element:
    """Create an element, resolving its visibility from its tag, attributes, styles and parent."""
    if not raw_attrs and tag != "dialog" and tag not in stylesheet:
        return Element(
            tag,
            {},
            {},
            parent.is_laid_out and tag not in _HIDDEN_TAGS,
            parent.is_visible,
        )
    matches = reversed(_ATTRIBUTE.findall(raw_attrs.lower()))
    attributes = {
        name: double_quoted or single_quoted or unquoted
        for name, double_quoted, single_quoted, unquoted in matches
    }
    class_selectors = (f".{name}" for name in attributes.get("class", "").split())
    style = {}
    for selector in (tag, *class_selectors, f"#{attributes.get('id')}"):
        style |= stylesheet.get(selector, {})
    style |= _parse_declarations(attributes.get("style", ""))
    is_removed = (
        tag in _HIDDEN_TAGS
        or "hidden" in attributes
        or style.get("display") == "none"
        or (tag == "dialog" and "open" not in attributes)
    )
    visibility_map = {"visible": True, "hidden": False, "collapse": False}
    is_visible = visibility_map.get(style.get("visibility"), parent.is_visible)
    return Element(
        tag, attributes, style, parent.is_laid_out and not is_removed, is_visible
    )


class _TreeBuilder:
    """Tree builder that indexes open-element depths by tag to avoid scanning the whole stack."""

    def __init__(self):
        self.open = [Element("body")]
        self.depths: dict[str, list[int]] = defaultdict(list)
        self.block_depths = [0]
        self.sheet: dict[str, Style] = defaultdict(dict)

    def innermost(self, tags: Iterable[str]) -> int:
        """Return the depth of the innermost open element with one of these tags, or 0 if none."""
        return max(
            [depths[-1] for depths in map(self.depths.get, tags) if depths], default=0
        )

    def close_from(self, depth: int) -> None:
        while len(self.open) > depth:
            if self.depths[self.open.pop().tag].pop() == self.block_depths[-1]:
                self.block_depths.pop()

    def close(self, tags: Iterable[str], scopes: Iterable[str]) -> bool:
        depth = self.innermost(tags)
        is_in_scope = depth > 0 and depth >= self.innermost(scopes)
        if is_in_scope:
            self.close_from(depth)
        return is_in_scope

    def start(self, tag: str, raw_attrs: str = "") -> None:
        if tag in _TABLE_PARTS:
            if not self.depths["table"]:
                return self.text(" ")
            parent_tags = (
                ["table"]
                if tag in _ROW_GROUPS
                else ["table", "tbody", "tfoot", "thead"]
            )
            self.close_from(
                self.innermost([*parent_tags, "tr"] if tag in CELLS else parent_tags)
                + 1
            )
            if tag in CELLS and self.open[-1].tag != "tr":
                self.start("tr")
        elif tag in _IMPLIED_END_TAGS:
            self.close(*_IMPLIED_END_TAGS[tag])
        if tag in BLOCKS:
            self.close(("p",), _SCOPES)
            if tag in HEADINGS and self.open[-1].tag in HEADINGS:
                self.close_from(len(self.open) - 1)

        element = _create_element(tag, raw_attrs, self.open[-1], self.sheet)
        if element.is_laid_out:
            self.open[-1].children.append(element)
        is_self_closing = raw_attrs.endswith("/") and (
            tag == "svg" or self.innermost(("svg", "math"))
        )
        if tag not in _VOID and not is_self_closing:
            self.depths[tag].append(len(self.open))
            if tag in BLOCKS or tag in _SCOPES:
                self.block_depths.append(len(self.open))
            self.open.append(element)

    def end(self, tag: str) -> None:
        if tag == self.open[-1].tag:
            self.close_from(len(self.open) - 1)
        elif tag == "br":
            self.start(tag)
        elif tag == "template":
            self.close((tag,), ())
        elif tag == "table" or tag in _TABLE_PARTS:
            self.close((tag,), ("table", "template"))
        elif tag in BLOCKS or tag in _SCOPES or tag in _HIDDEN_TAGS:
            scopes = _IMPLIED_END_TAGS[tag][1] if tag in _IMPLIED_END_TAGS else _SCOPES
            if (
                not self.close(HEADINGS if tag in HEADINGS else (tag,), scopes)
                and tag == "p"
            ):
                self.start(tag)
                self.end(tag)
        elif (depth := self.innermost((tag,))) > self.block_depths[-1]:
            self.close_from(depth)

    def add_sheet(self, css: str) -> None:
        media = self.open[-1].attributes.get("media", "all")
        if media in ("all", "screen") and not self.depths["template"]:
            for selector, style in _parse_stylesheet(css):
                self.sheet[selector] |= style

    def text(self, text: str) -> None:
        if self.open[-1].tag == "style":
            self.add_sheet(text)
        elif text and self.open[-1].is_visible:
            self.open[-1].children.append(text)


def _decode_entities(text: str) -> str:
    """Decode HTML entities, truncating decimal ones because Python rejects thousands of digits."""
    if "&" not in text:
        return text
    return html.unescape(re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text))


def build_tree(page: str) -> Element:
    """Parse a page and return its body. Head content is never visible, so no head is created."""
    builder, position = _TreeBuilder(), 0
    while match := _MARKUP.search(page, position):
        if match.start() > position:
            builder.text(_decode_entities(page[position : match.start()]))
        position = match.end()
        is_end_tag, tag, raw_attrs = match.groups("")
        tag = tag.lower()
        if tag in ("", "html", "head", "body"):
            continue
        if is_end_tag:
            builder.end(tag)
            continue
        builder.start(tag, raw_attrs)
        if tag in _RAW_TEXT and builder.open[-1].tag == tag:
            end = (
                re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE)
                .search(page, position)
                .start()
            )
            builder.text(
                _decode_entities(page[position:end])
                if tag == "textarea"
                else page[position:end]
            )
            position = end
    builder.text(_decode_entities(page[position:]))
    return builder.open[0]
