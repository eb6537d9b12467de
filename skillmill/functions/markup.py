"""Pick elements out of captured web pages.

Where an element ends depends on nesting and on the end tags that HTML lets a page leave out, which
no built-in expression can follow. Pages therefore go through the standard library's HTML parser in
Arrow batches, once for all the elements wanted. That parser knows no implied ends; they are here.
Its tolerance of odd spellings makes it slow, so runs of plainly written tags take a shorter way.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from html import unescape
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from skillmill.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# Element categories of the HTML standard's tree construction rules.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _HEADING_TAGS | frozenset(
    "address article aside blockquote center dd details dialog div dl dt fieldset figcaption "
    "figure footer form header hgroup hr li main menu nav ol p pre section summary table ul".split()
)
_SCOPE_TAGS = frozenset("caption object table td template th".split())
_TABLE_SCOPE_TAGS = frozenset({"table", "template"})
_ROW_GROUP_TAGS = frozenset({"tbody", "tfoot", "thead"})
_ITEM_SCOPE_TAGS = (_BLOCK_TAGS | _SCOPE_TAGS) - {"address", "div", "p"}
_INLINE_SCOPE_TAGS = _BLOCK_TAGS | _SCOPE_TAGS
_FORMATTING_TAGS = frozenset(
    "a b big code em font i nobr s small strike strong tt u".split()
)
_FOREIGN_TAGS = ("math", "svg")
_CODE_TAGS = ("script", "style")
_RAW_TEXT_TAGS = (*_CODE_TAGS, "textarea", "title")

# Some releases of the parser miss the end of a tagless element if its end tag has attributes.
_PADDED_END_TAG_RE = re.compile(
    rf"</({'|'.join(_RAW_TEXT_TAGS)})[\s/][^<>]*>", re.ASCII | re.IGNORECASE
)

# A tag that can be read in only one way, and the text after it: names are in lower case, values in
# double quotes and free of entities, and the element does not change how its content is read.
_SIMPLE_TAG_RE = re.compile(
    rf"""<(?: /([a-z][a-z0-9]*)
            | (?!{"|".join(_RAW_TEXT_TAGS)}|plaintext) ([a-z][a-z0-9]*) ((?:[ \t\n]+[a-z-]+="[^"&]*")*)
         )>([^<]*)""",
    re.VERBOSE,
)
_SIMPLE_ATTRIBUTE_RE = re.compile(r'([a-z-]+)="([^"]*)"')

# Start tag -> the open elements that it ends, and the elements that it cannot reach beyond.
_CLOSED_BY_START_TAG = {
    "a": ({"a"}, _SCOPE_TAGS),
    "li": ({"li"}, _ITEM_SCOPE_TAGS),
    "option": ({"option"}, _INLINE_SCOPE_TAGS),
    "tr": ({"tr"}, _TABLE_SCOPE_TAGS),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, _ITEM_SCOPE_TAGS)),
    **dict.fromkeys(("td", "th"), ({"td", "th"}, _TABLE_SCOPE_TAGS)),
    **dict.fromkeys(_ROW_GROUP_TAGS, (_ROW_GROUP_TAGS, _TABLE_SCOPE_TAGS)),
    **dict.fromkeys(_HEADING_TAGS, (_HEADING_TAGS, _INLINE_SCOPE_TAGS)),
}
# End tag -> the same; any other end tag ends its own element within the nearest block.
_CLOSED_BY_END_TAG = {
    **{
        name: ({name}, _SCOPE_TAGS)
        for name in _BLOCK_TAGS | _FORMATTING_TAGS | {"button"}
    },
    **{
        name: ({name}, _TABLE_SCOPE_TAGS)
        for name in _SCOPE_TAGS | _ROW_GROUP_TAGS | {"tr"}
    },
    **dict.fromkeys(_HEADING_TAGS, (_HEADING_TAGS, _SCOPE_TAGS)),
    "li": ({"li"}, _SCOPE_TAGS | {"ol", "ul"}),
}


class ElementSelector(NamedTuple):
    """Which elements to take from a page, and what to take from them."""

    css_class: str | None = None
    tag: str | None = None
    element_id: str | None = None
    every: bool = False
    """Take all matching elements rather than the first."""
    inside: str | None = None
    """Look only within the elements taken by the pick of this name."""
    attribute: str | None = None
    """Take this attribute, skipping elements without it, rather than the text."""

    def fits(self, tag: str, attributes: dict[str, str]) -> bool:
        """Whether an element with this tag name and these attributes is one to take."""
        return (
            self.tag in (None, tag)
            and self.element_id in (None, attributes.get("id"))
            and (self.attribute is None or self.attribute in attributes)
            and (
                self.css_class is None
                or self.css_class in attributes.get("class", "").split()
            )
        )


def extract_elements(html: Column | str, **picks: ElementSelector) -> Column:
    """A struct holding, for each pick, the list of its values in document order."""
    layout = pa.struct(dict.fromkeys(picks, pa.list_(pa.string())))

    @arrow_udf(", ".join(f"`{name}` array<string>" for name in picks))
    def page_elements(pages: pa.Array) -> pa.Array:
        return pa.array(
            [_ParsedPage(page or "", picks).found for page in pages.to_pylist()], layout
        )

    return page_elements(html)


def markup_to_text(markup: Column | str) -> Column:
    """The text of a piece of markup: no tags, comments or code, and entities decoded."""

    @arrow_udf("string")
    def markup_text(values: pa.Array) -> pa.Array:
        texts = [
            value and "".join(_ParsedPage(value, {}).texts)
            for value in values.to_pylist()
        ]
        return pa.array(texts, pa.string())

    return markup_text(markup)


class _ParsedPage(HTMLParser):
    """A parsed page: its ``texts`` in order, and the values ``found`` for each pick."""

    CDATA_CONTENT_ELEMENTS = _RAW_TEXT_TAGS

    def __init__(self, markup: str, picks: dict[str, ElementSelector]):
        super().__init__()
        self.texts: list[str] = []
        self.found: dict[str, list[str]] = {name: [] for name in picks}
        self._picks = picks
        # Unless a pick names no class, an element that mentions none of theirs is of no interest.
        classes = [pick.css_class or "" for pick in picks.values()]
        self._picked_class = re.compile("|".join(map(re.escape, classes)))
        self._needs_class = all(classes)
        # Each open element's tag and readings: the pick, its place in found and the first text.
        self._open: list[tuple[str, list[tuple[str, int, int]]] | None] = []
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._reading = dict.fromkeys(picks, 0)
        # The added "<" flushes the last text. Closing would also turn a cut-off tag into text.
        self.feed(_PADDED_END_TAG_RE.sub(r"</\1>", markup) + "<")
        self._close_from(0)

    def parse_starttag(self, i: int) -> int:
        """Read on from ``i`` for as long as the tags are plain; returns where that ends."""
        end = i
        while plain := _SIMPLE_TAG_RE.match(self.rawdata, end):
            closing, opening, attributes, text = plain.groups()
            if closing:
                self.handle_endtag(closing)
            elif attributes and self._picked_class.search(attributes):
                self.handle_starttag(opening, _SIMPLE_ATTRIBUTE_RE.findall(attributes))
            else:
                self.handle_starttag(opening, [])
            if text:
                self.texts.append(unescape(text))
            end = plain.end()
        return end if end > i else super().parse_starttag(i)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS and self._depths["p"]:
            self._end({"p"}, _INLINE_SCOPE_TAGS)
        if tag in _CLOSED_BY_START_TAG:
            self._end(*_CLOSED_BY_START_TAG[tag])
        readings = self._take(tag, attrs) if attrs or not self._needs_class else []
        if tag not in _VOID_TAGS:
            self._depths[tag].append(len(self._open))
            self._open.append((tag, readings))
            for name, _, _ in readings:
                self._reading[name] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag in _RAW_TEXT_TAGS or self._innermost(_FOREIGN_TAGS) >= 0:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if self._open and self._open[-1] and self._open[-1][0] == tag:
            self._close(-1)
            self._open.pop()
        else:
            self._end(*_CLOSED_BY_END_TAG.get(tag, ([tag], _INLINE_SCOPE_TAGS)))

    def handle_data(self, data: str) -> None:
        if self.cdata_elem not in _CODE_TAGS:
            self.texts.append(unescape(data) if self.cdata_elem else data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """In HTML, ``<![...>`` is a comment; the inherited method fails on most of them."""
        return self.parse_bogus_comment(i, report)

    def _take(
        self, tag: str, attrs: list[tuple[str, str | None]]
    ) -> list[tuple[str, int, int]]:
        """Add an element to the picks that want it; returns the readings that wait for its text."""
        attributes = {name: value or "" for name, value in reversed(attrs)}
        readings = []
        for name, pick in self._picks.items():
            is_due = pick.every or not self.found[name]
            if (
                is_due
                and self._reading.get(pick.inside, True)
                and pick.fits(tag, attributes)
            ):
                if not pick.attribute:
                    readings.append((name, len(self.found[name]), len(self.texts)))
                self.found[name].append(attributes.get(pick.attribute, ""))
        return readings

    def _innermost(self, tags: Iterable[str]) -> int:
        innermost = -1
        for tag in tags:
            if (depths := self._depths.get(tag)) and depths[-1] > innermost:
                innermost = depths[-1]
        return innermost

    def _end(self, tags: Iterable[str], bounds: Iterable[str]) -> None:
        """End the innermost of ``tags``, unless one of ``bounds`` is open inside it."""
        depth = self._innermost(tags)
        if depth < 0:
            return
        if depth == len(self._open) - 1:
            self._close_from(depth)
        elif self._innermost(bounds) <= depth:
            outlived = (
                self._open[depth][0] in _FORMATTING_TAGS
                and self._innermost(_BLOCK_TAGS) > depth
            )
            (self._close if outlived else self._close_from)(depth)

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            if self._open[-1]:
                self._close(-1)
            self._open.pop()

    def _close(self, depth: int) -> None:
        (tag, readings), self._open[depth] = self._open[depth], None
        self._depths[tag].pop()
        for name, place, first_text in readings:
            self.found[name][place] = "".join(self.texts[first_text:])
            self._reading[name] -= 1
