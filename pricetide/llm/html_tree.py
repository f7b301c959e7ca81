"""Parse an HTML page into an element tree, inferring omitted optional tags."""

import re
from collections import Counter
from html import unescape

# Element categories from the HTML standard.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LIST_TAGS = frozenset("dir menu ol ul".split())
CELL_TAGS = frozenset({"td", "th"})
ROW_GROUP_TAGS = frozenset({"tbody", "tfoot", "thead"})
BLOCK_TAGS = HEADING_TAGS.union(
    LIST_TAGS,
    """address article aside blockquote center dd details dialog div dl dt fieldset figcaption
    figure footer form header hgroup hr legend li main nav p pre section summary table
    xmp""".split(),
)
FORMATTING_TAGS = frozenset(
    "a b big code em font i nobr s small strike strong tt u".split()
)
TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | {"caption", "tr"}

# Limit the tree depth, as browsers do. Deeper elements become siblings of their parents.
MAX_DEPTH = 150

_SCOPE_TAGS = CELL_TAGS | {"caption", "object", "table", "template"}
_TABLE_SCOPE_TAGS = frozenset({"table", "template"})
# Start tag -> (tags it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "a": ({"a"}, _SCOPE_TAGS | BLOCK_TAGS),
    "li": ({"li"}, _SCOPE_TAGS | LIST_TAGS),
    "option": ({"option"}, _SCOPE_TAGS | {"select"}),
    "tr": ({"tr", "caption"}, _TABLE_SCOPE_TAGS),
    **dict.fromkeys(["dd", "dt"], ({"dd", "dt"}, _SCOPE_TAGS | {"dl"})),
    **dict.fromkeys(HEADING_TAGS, (HEADING_TAGS, _SCOPE_TAGS | BLOCK_TAGS)),
    **dict.fromkeys(CELL_TAGS, (CELL_TAGS | {"caption"}, _TABLE_SCOPE_TAGS)),
    **dict.fromkeys(ROW_GROUP_TAGS, (ROW_GROUP_TAGS | {"caption"}, _TABLE_SCOPE_TAGS)),
}
_IGNORED_TAGS = frozenset({"body", "colgroup", "head", "html"})

_MARKUP_PATTERN = re.compile(
    r"""<(?: (/?)([a-zA-Z][^\s/>]*+) ((?:[^>=]++ | =\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+) >?
           | !--(?:-?>|.*?(?:--!?>|\Z)) | [!?/][^>]*+>? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,}")


class Element:
    """An HTML element with a tag, attributes and children (elements or text nodes)."""

    __slots__ = ("attributes", "children", "tag")

    def __init__(self, tag: str, attributes: dict[str, str]):
        self.tag, self.attributes = tag, attributes
        self.children: list[Element | str] = []


class Page:
    """A parsed page: its ``root`` element and the text of its ``style_sheets``."""

    def __init__(self, html: str):
        self.root = Element("body", {})
        self.style_sheets: list[str] = []
        self._open = [self.root]
        self._open_tags = Counter()
        position = 0
        while markup := _MARKUP_PATTERN.search(html, position):
            if markup.start() > position:
                self._add_text(html[position : markup.start()])
            position = markup.end()
            closing_slash, tag, attributes = markup.groups()
            if tag and (tag := tag.lower()) not in _IGNORED_TAGS:
                if closing_slash:
                    self._end(tag)
                else:
                    self._start(tag, attributes)
                    if tag in RAW_TEXT_TAGS:
                        position = self._add_raw_text(tag, html, position)
        self._add_text(html[position:])

    def _add_text(self, text: str) -> None:
        if "&" in text:
            text = unescape(_OVERLONG_CHARREF_PATTERN.sub("&#0", text))
        self._open[-1].children.append(text)

    def _add_raw_text(self, tag: str, html: str, start: int) -> int:
        end = _RAW_TEXT_END_PATTERNS[tag].search(html, start).start()
        if tag == "style":
            self.style_sheets.append(html[start:end])
        elif tag == "textarea":
            self._add_text(html[start:end])
        elif tag == "xmp":
            self._open[-1].children.append(html[start:end])
        return end

    def _start(self, tag: str, attribute_text: str = "") -> None:
        if tag in TABLE_PART_TAGS and not self._open_tags["table"]:
            return
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if tag in BLOCK_TAGS and self._open_tags["p"]:
            self._close({"p"}, _SCOPE_TAGS)
        if tag in CELL_TAGS and self._nearest({"tr"}, _TABLE_SCOPE_TAGS) is None:
            self._start("tr")
        elif tag == "tr" and self._nearest(ROW_GROUP_TAGS, _TABLE_SCOPE_TAGS) is None:
            self._start("tbody")

        attribute_matches = (
            reversed(_ATTRIBUTE_PATTERN.findall(attribute_text))
            if attribute_text
            else ()
        )
        element = Element(
            tag, {name.lower(): a or b or c for name, a, b, c in attribute_matches}
        )
        if len(self._open) > MAX_DEPTH:
            self._open_tags[self._open.pop().tag] -= 1
        self._open[-1].children.append(element)
        is_self_closing = attribute_text.endswith("/") and (
            tag == "svg" or self._open_tags["svg"]
        )
        if tag not in VOID_TAGS and not is_self_closing:
            self._open.append(element)
            self._open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        if tag == "br" or tag == "p" and not self._open_tags["p"]:
            self._start(tag)
        if tag in HEADING_TAGS:
            self._close(HEADING_TAGS, _SCOPE_TAGS)
        elif tag in FORMATTING_TAGS:
            # A formatting end tag closes only its own element, so an overlapping block stays intact.
            if depth := self._nearest({tag}, _SCOPE_TAGS):
                self._open_tags[self._open.pop(depth).tag] -= 1
        elif self._open_tags[tag]:
            self._close(
                {tag},
                (
                    _TABLE_SCOPE_TAGS
                    if tag in TABLE_PART_TAGS or tag == "table"
                    else _SCOPE_TAGS
                ),
            )

    def _nearest(self, tags: set[str], scope_tags: frozenset[str]) -> int | None:
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag in tags:
                return depth
            if self._open[depth].tag in scope_tags:
                break
        return None

    def _close(self, tags: set[str], scope_tags: frozenset[str]) -> None:
        """Close the innermost matching element in scope, if any, and its open descendants."""
        depth = self._nearest(tags, scope_tags)
        while depth and len(self._open) > depth:
            self._open_tags[self._open.pop().tag] -= 1
