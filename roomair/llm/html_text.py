"""Extract the main text of web pages using line-based text density.

Stripping the markup leaves one line per block, with blank lines in place of menus, scripts and other
boilerplate and at layout boundaries. Summed over a sliding window of lines, the text length rises sharply
where the article starts and drops to zero where it ends. The lines in between are kept. Lines are derived
from tags rather than from line breaks, so minified pages need no special handling.
"""

import html
import re
from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from roomair.llm.workers import make_text_udf, sanitized_text

# Matches a comment, a raw-text element, a tag or a declaration. Any may be truncated at the end of the input.
_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
      | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s>]).*?(?:</(?P=raw)\s*+>|\Z)
      | <(?P<closing>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | <[!?/][^>]*+>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# A decimal character reference too long to be valid, which Python would refuse to convert.
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# HTML elements grouped by layout role.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CONTAINERS = frozenset(
    "article aside body center div footer form header main nav section td".split()
)
_BLOCKS = (_HEADINGS | _CONTAINERS).union(
    "address blockquote caption dd details dialog dl dt fieldset figcaption figure hr li menu ol p pre".split(),
    "summary table th tr ul".split(),
)
_CLOSED_BY_SIBLING = frozenset("dd dt li option td th tr".split())
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav object select svg template video".split()
)
# Keywords in class names, ids and roles that commonly indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies copyright foot footer masthead menu modal nav navbar navigation newsletter
    notice pager pagination popup promo related replies reply share sharing side sidebar signup social sponsor
    sponsored subscribe toolbar widget""".split()
)
# A class such as "has-sidebar" or "tag-cookies" describes an element without marking it as boilerplate.
_QUALIFIERS = frozenset("category has is no tag with without".split())

# A line's scope records whether it is inside a main or article element.
# A scope is only used if it contains at least _MIN_SCOPE_RATIO of the text.
_SCOPES = {"main": 1, "article": 2}
_MIN_SCOPE_RATIO = 0.1
_LINK_DENSITY_THRESHOLD = 0.7
# An h1 followed by this many paragraphs is an article; with only one it may be a site name and tagline.
_MIN_ARTICLE_PARAGRAPHS = 2


@dataclass(slots=True)
class _Element:
    name: str = ""
    furniture: bool = False
    link: bool = False
    heading: bool = False
    scope: int = 0
    first_line: int = 0
    # Offset of the start tag, if the element is boilerplate only because it is a form or because of its attributes.
    suspect_position: int | None = None


@dataclass(slots=True)
class _Line:
    text: str
    scope: int
    heading: bool
    mostly_links: bool
    after_furniture: bool


class _HtmlTextParser:
    """Parse HTML into text lines in one pass, tolerating unclosed and unmatched tags as browsers do.

    A form, or an element with a class such as "sidebar-layout", may wrap the whole article. The offsets of
    such elements are recorded in ``wrappers``. Pass them as ``exempt_positions`` to a second pass so that
    they are not treated as boilerplate.
    """

    def __init__(self, page: str, exempt_positions: Collection[int] = ()):
        self.wrappers: set[int] = set()
        self._spared = exempt_positions
        # Offset of the last h1, the paragraph count since then, and offset of the last h1 with enough paragraphs.
        self._title_position = -1
        self._paragraphs = 0
        self._story_position = -1
        self.lines: list[_Line] = []
        # Start and end boundaries of multi-line containers, as (index of the next line, enclosing scope).
        self.edges: set[tuple[int, int]] = set()
        self._open = [_Element()]
        self._open_names = Counter()
        self._parts: list[tuple[str, bool]] = []
        self._after_furniture = False
        position = 0
        for match in _MARKUP.finditer(page):
            self._add_text(page[position : match.start()])
            position = match.end()
            if match["closing"]:
                self._close(match["name"].lower())
            elif match["name"]:
                self._start(match["name"].lower(), match["attributes"], match.start())
        self._add_text(page[position:])
        self._end_line()
        while len(self._open) > 1:
            self._pop()

    def _add_text(self, text: str) -> None:
        if text and not self._open[-1].furniture:
            self._parts.append(
                (
                    html.unescape(_OVERLONG_REFERENCE.sub("\ufffd", text)),
                    self._open[-1].link,
                )
            )

    def _end_line(self) -> None:
        parts, self._parts = self._parts, []
        if parts and (text := " ".join("".join(part for part, _ in parts).split())):
            element = self._open[-1]
            link_chars = sum(len(part.strip()) for part, in_link in parts if in_link)
            mostly_links = (
                link_chars > _LINK_DENSITY_THRESHOLD * sum(map(str.isalnum, text))
                if link_chars
                else False
            )
            self.lines.append(
                _Line(
                    text,
                    element.scope,
                    element.heading,
                    mostly_links,
                    self._after_furniture,
                )
            )
            self._after_furniture = False

    def _start(self, name: str, attributes: str, position: int) -> None:
        if name in _BLOCKS:
            self._close("p")
        elif name == "br":
            self._end_line()
        if name in _CLOSED_BY_SIBLING and self._open[-1].name == name:
            self._pop()
        if name in _VOID_TAGS or (
            name not in _BLOCKS and name != "a" and attributes.endswith("/")
        ):
            return
        parent = self._open[-1]
        scope = max(parent.scope, _SCOPES.get(name, 0))
        is_boilerplate_tag = name in _BOILERPLATE_TAGS or (
            name == "header" and not scope
        )
        maybe_boilerplate = position not in self._spared and (
            name == "form"
            or bool(attributes and _has_boilerplate_attributes(attributes))
        )
        is_boilerplate = name not in ("html", "body", "main") and (
            parent.furniture or is_boilerplate_tag or maybe_boilerplate
        )
        if name == "h1":
            self._title_position, self._paragraphs = position, 0
        elif name == "p":
            self._paragraphs += 1
            if self._paragraphs == _MIN_ARTICLE_PARAGRAPHS:
                self._story_position = self._title_position
        self._after_furniture |= is_boilerplate and name in _BLOCKS
        in_link = parent.link or name == "a"
        in_heading = parent.heading or name in _HEADINGS
        suspect_position = (
            position
            if maybe_boilerplate and is_boilerplate and not is_boilerplate_tag
            else None
        )
        self._open.append(
            _Element(
                name,
                is_boilerplate,
                in_link,
                in_heading,
                scope,
                len(self.lines),
                suspect_position,
            )
        )
        self._open_names[name] += 1

    def _close(self, name: str) -> None:
        if name in _BLOCKS:
            self._end_line()
        if self._open_names[name]:
            while self._pop() != name:
                pass

    def _pop(self) -> str:
        element = self._open.pop()
        self._open_names[element.name] -= 1
        if (
            element.suspect_position is not None
            and element.suspect_position < self._story_position
        ):
            self.wrappers.add(element.suspect_position)
        if element.name in _SCOPES or (
            element.name in _CONTAINERS and len(self.lines) - element.first_line > 1
        ):
            self.edges.update(
                (line, self._open[-1].scope)
                for line in (element.first_line, len(self.lines))
            )
        return element.name


def _has_boilerplate_attributes(attributes: str) -> bool:
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    if (
        "hidden" in values
        or values.get("aria-hidden") == "true"
        or _HIDING_STYLE.search(values.get("style", ""))
    ):
        return True
    labels = (
        label
        for name in ("class", "id", "role")
        for label in values.get(name, "").split()
    )
    label_words = (
        [part.lower() for part in _NAME_PART.findall(label)] for label in labels
    )
    return any(
        _QUALIFIERS.isdisjoint(words) and not _BOILERPLATE_WORDS.isdisjoint(words)
        for words in label_words
    )


def extract_lines(page: str, gap_lines: int) -> list[str]:
    """Return the text of each block, with blank lines for boilerplate and ``gap_lines`` blanks at layout boundaries."""
    parser = _HtmlTextParser(page)
    if parser.wrappers:
        parser = _HtmlTextParser(page, parser.wrappers)
    lines, chars_by_scope = parser.lines, Counter()
    for line in lines:
        chars_by_scope[line.scope] += 0 if line.mostly_links else len(line.text)
    scope = max(
        (
            scope
            for scope, size in chars_by_scope.items()
            if size >= _MIN_SCOPE_RATIO * chars_by_scope.total()
        ),
        default=0,
    )

    is_link_line = [
        False,
        *(line.mostly_links and not line.heading for line in lines),
        False,
    ]
    result = []
    for i, line in enumerate(lines):
        # Inside a main or article element, nested sections and ads between paragraphs do not end the text.
        at_boundary = any(
            (i, outer_scope) in parser.edges for outer_scope in range(max(scope, 1))
        )
        follows_heading = i and lines[i - 1].heading and not line.heading
        if at_boundary and not follows_heading:
            result += [""] * gap_lines
        elif line.after_furniture and not scope:
            result.append("")
        in_menu = is_link_line[i + 1] and (
            is_link_line[i] or is_link_line[i + 2] or not scope
        )
        result.append("" if in_menu or line.scope < scope else line.text)
    return result


def extract_page_text(
    page: str, window_lines: int = 3, surge_share: float = 0.4
) -> str:
    """Return the lines of the page's main text, joined by newlines.

    A window is dense if its text length is at least ``surge_share`` of the maximum, so even the shortest
    article has one. The text runs from the blank window before the first dense window to the blank
    window after the last, which preserves the heading and short opening paragraphs.
    """
    lines = extract_lines(page, window_lines)
    if not any(lines):
        return ""
    # Window n ends at line n. The last window is past the end of the page and is always blank.
    densities = np.convolve([*map(len, lines), 0], np.ones(window_lines, np.int64))
    dense_indexes = np.flatnonzero(densities >= surge_share * densities.max())
    blank_indexes = np.flatnonzero(densities == 0)
    start = blank_indexes[blank_indexes < dense_indexes[0]].max(initial=0)
    end = blank_indexes[blank_indexes > dense_indexes[-1]].min()
    return "\n".join(filter(None, lines[start:end]))


def _extract_page_texts(
    pages: pa.Array, window_lines: int, surge_share: float
) -> pa.Array:
    return pa.array(
        [
            extract_page_text(page, window_lines, surge_share)
            for page in pages.to_pylist()
        ],
        pa.string(),
    )


def extract_main_text(
    pages: DataFrame, window_lines: int = 3, surge_share: float = 0.4
) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` extracted from each row's full ``html``, without a shuffle.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are
    joined by newlines. The text is empty for null, empty or boilerplate-only pages. Malformed markup never
    raises, and run time scales with page length. Duplicate rows are preserved; other columns are ignored.
    """
    if window_lines < 1 or not 0 < surge_share <= 1:
        raise ValueError(
            "A window needs a line, and surge_share must be above 0 and at most 1"
        )
    extract_fn = partial(
        _extract_page_texts, window_lines=window_lines, surge_share=surge_share
    )
    text = make_text_udf(pages.sparkSession, extract_fn, "string")(
        sanitized_text("html")
    )
    return pages.select("page_id", "url", text.alias("text"))
