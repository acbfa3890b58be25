"""Extract the main text of a web page using line-block text density.

Stripping the markup leaves one line per block element, and blank lines in place of containers and boilerplate.
Lines are derived from the markup rather than source line breaks, so minification doesn't affect the result.
Text lengths are summed over a sliding window of lines. The main content starts where that sum rises to a
threshold and ends where it drops to zero.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass
from itertools import accumulate, groupby
from typing import NamedTuple

from pyspark.sql import Column

from tillbook.llm.batches import make_text_udf

# Every alternative can terminate at end of input, so malformed markup isn't rescanned from each "<".
_ATTRIBUTES_PATTERN = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*"""
_MARKUP_RE = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|<(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s>])(?:[^<>]*/>|.*?(?:</(?P=raw)\b[^>]*>?|\Z))"
    rf"|<(?P<closing>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>{_ATTRIBUTES_PATTERN})(?:>|\Z)"
    r"|<[!?/][^>]*>?",
    re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE_RE = re.compile(r"""([\w-]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S+)))?""")
_NAME_PART_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_LONG_CHAR_REF_RE = re.compile(r"&#([0-9]{9,})")

# HTML tags grouped by their role in the page.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCK_TAGS = set(
    "address blockquote br caption dd details dl dt figcaption figure h1 h2 h3 h4 h5 h6 hr li ol p pre summary "
    "table tbody td tfoot th thead tr ul".split()
)
_CONTAINER_TAGS = set(
    "article aside body center dialog div fieldset footer form header html main menu nav section".split()
)
_IMPLICITLY_CLOSED_TAGS = set("a dd dt li option p td th tr".split())
_LAYOUT_TAGS = set("form header menu nav".split())
_BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer label object select svg template video".split()
)

# Class, id and role keywords that mark boilerplate, and modifiers showing that a name only describes a layout or topic.
_BOILERPLATE_KEYWORDS = set(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright disqus footer masthead menu modal nav navbar "
    "navigation newsletter notice pager pagination popup promo related replies reply share sharing sidebar "
    "social sponsor sponsored subscribe toolbar widget".split()
)
_MODIFIER_KEYWORDS = set("category has no tag with without".split())


@dataclass(frozen=True)
class LineBlockConfig:
    """Window size and density thresholds for line-block extraction."""

    window: int = 3
    """Sliding window size in lines. This many consecutive blank lines end a content range."""
    surge_chars: int = 240
    """Absolute threshold: a window with at least this many characters counts as content on any page."""
    surge_share: float = 0.6
    """Relative threshold, as a fraction of the densest window. Used when lower, so short articles are detected."""
    link_share: float = 0.7
    """Maximum link density. Lines above it count as blank unless they are marked up as article content."""


class _ElementContext(NamedTuple):
    """An open element and the flags that classify its text, including those inherited from ancestors."""

    tag: str = ""
    in_article: bool = False
    in_link: bool = False
    in_frame: bool = False
    in_furniture: bool = False


class _Line(NamedTuple):
    text: str = ""
    link_chars: int = 0
    in_article: bool = False


def extract_main_text(
    page: Column | str, config: LineBlockConfig = LineBlockConfig()
) -> Column:
    """Extract the main text from HTML of any length, with one line per block, entities decoded and whitespace collapsed.

    Null, empty and boilerplate-only pages return an empty string. Unclosed and unmatched tags are tolerated.
    Content ranges that tie on text density are all kept.
    """
    return make_text_udf(
        lambda: lambda pages: [extract(page, config) for page in pages], "string"
    )(page)


def extract(page: str, config: LineBlockConfig = LineBlockConfig()) -> str:
    """Extract the main text from a single page. See ``extract_main_text``."""
    lines = _LineExtractor().strip(page)
    if any(line.in_article for line in lines):
        lines = [line if line.in_article else _Line() for line in lines]
    lengths = [
        len(text) if in_article or link_chars <= config.link_share * len(text) else 0
        for text, link_chars, in_article in lines
    ]
    max_window_chars = max(_window_sums(lengths, config.window), default=0)
    threshold = min(config.surge_chars, config.surge_share * max_window_chars)
    content_lines = []
    for content_range in _find_content_ranges(lengths, config.window, threshold):
        # Rescan with a smaller window to trim short blocks next to the article, such as adverts.
        subranges = _find_content_ranges(
            lengths[content_range], max(config.window - 1, 1), threshold
        ) or [slice(None)]
        content_lines += lines[content_range][subranges[0].start : subranges[-1].stop]
    return "\n".join(line.text for line in content_lines if line.text)


def _window_sums(lengths: list[int], window_size: int) -> list[int]:
    """Return the rolling sum of line lengths. Window i ends at line i."""
    prefix_sums = list(
        accumulate([0] * window_size + lengths + [0] * (window_size - 1))
    )
    return [high - low for low, high in zip(prefix_sums, prefix_sums[window_size:])]


def _find_content_ranges(
    lengths: list[int], window_size: int, threshold: float
) -> list[slice]:
    """Return the line range of each run of non-empty windows whose peak reaches ``threshold``."""
    ranges, start = [], 0
    for has_text, run in groupby(_window_sums(lengths, window_size), key=bool):
        sums = list(run)
        if has_text and max(sums) >= threshold:
            ranges.append(slice(start, start + len(sums) - window_size + 1))
        start += len(sums)
    return ranges


class _LineExtractor:
    """Parses a single HTML page into lines of text."""

    def __init__(self):
        self._lines: list[_Line] = []
        self._open = [_ElementContext()]
        self._open_tags = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0

    def strip(self, page: str) -> list[_Line]:
        position = int(page.startswith("\N{BYTE ORDER MARK}"))
        for markup in _MARKUP_RE.finditer(page):
            if markup.start() > position:
                self._add_text(page[position : markup.start()])
            position = markup.end()
            if markup["tag"]:
                self._add_tag(
                    markup["tag"].lower(), markup["closing"], markup["attributes"]
                )
        self._add_text(page[position:])
        self._end_line()
        return self._lines

    def _add_text(self, text: str) -> None:
        context = self._open[-1]
        if not (context.in_frame or context.in_furniture):
            self._pieces.append(_decode_references(text))
            self._link_chars += len(self._pieces[-1]) if context.in_link else 0

    def _add_tag(self, tag: str, closing: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS or tag in _CONTAINER_TAGS:
            self._end_line()
        was_in_article = self._open[-1].in_article
        if closing:
            self._close(tag)
        elif tag not in _VOID_TAGS and not (attributes.endswith("/") and tag != "a"):
            innermost = self._open[-1].tag
            if (
                innermost == tag in _IMPLICITLY_CLOSED_TAGS
                or innermost == "p"
                and (tag in _BLOCK_TAGS or tag in _CONTAINER_TAGS)
            ):
                self._close(innermost)
            self._open.append(_build_child_context(self._open[-1], tag, attributes))
            self._open_tags[tag] += 1
        if tag in _CONTAINER_TAGS and not (
            was_in_article and self._open[-1].in_article
        ):
            self._lines.append(_Line())

    def _close(self, tag: str) -> None:
        closed_tag = None
        while self._open_tags[tag] and closed_tag != tag:
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1

    def _end_line(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self._lines.append(
                    _Line(text, self._link_chars, self._open[-1].in_article)
                )
            self._pieces, self._link_chars = [], 0


def _build_child_context(
    parent: _ElementContext, tag: str, attributes: str
) -> _ElementContext:
    """Build a child element's context. An article counts as content even inside a page-wide form or unclosed menu."""
    if tag in ("html", "body", "main"):
        return _ElementContext(tag, in_article=tag == "main")
    attr_values = (
        {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE_RE.findall(attributes)
        }
        if attributes
        else {}
    )
    tokens = _tokenize_attribute_values(attr_values) if attr_values else set()
    is_hidden = (
        "hidden" in attr_values
        or "style" in attr_values
        and bool(_HIDDEN_STYLE_RE.search(attr_values["style"]))
    )
    is_boilerplate = (
        parent.in_furniture
        or is_hidden
        or tag in _BOILERPLATE_TAGS
        or not tokens.isdisjoint(_BOILERPLATE_KEYWORDS)
    )
    if tag == "article" or tag in _CONTAINER_TAGS and attr_values.get("role") == "main":
        return _ElementContext(tag, in_article=True, in_furniture=is_boilerplate)
    # Keep a header inside the article, since it contains the title.
    is_layout = (
        not parent.in_article
        if tag == "header" or "header" in tokens
        else tag in _LAYOUT_TAGS
    )
    return _ElementContext(
        tag,
        parent.in_article,
        parent.in_link or tag == "a",
        parent.in_frame or is_layout,
        is_boilerplate,
    )


def _tokenize_attribute_values(attr_values: dict[str, str]) -> set[str]:
    tokens = set()
    for (
        name
    ) in f"{attr_values.get('class', '')} {attr_values.get('id', '')} {attr_values.get('role', '')}".split():
        parts = [part.lower() for part in _NAME_PART_RE.findall(name)]
        if _MODIFIER_KEYWORDS.isdisjoint(parts[:-1]):
            tokens.update(parts)
    return tokens


def _decode_references(text: str) -> str:
    if "&" not in text:
        return text
    # Python rejects integers with thousands of digits. Truncate to eight, which is already outside the Unicode range.
    return html.unescape(
        _LONG_CHAR_REF_RE.sub(lambda match: "&#0" + match[1].lstrip("0")[:8], text)
    )
