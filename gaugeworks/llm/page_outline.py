"""Parse a web page into text lines and the hashed DOM subtrees that contain them."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import accumulate

from xxhash import xxh3_64_intdigest

# Subtree roles: layout container; prose or a container in the main region; part of an article.
BOX, PROSE, IN_ARTICLE = 0, 1, 2

# HTML element categories: void, never rendered as text, prose, and layout containers.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title"
    " video".split()
)
_PROSE_TAGS = set(
    "blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre table tbody td"
    " tfoot th thead tr ul".split()
)
_CONTAINER_TAGS = set(
    "address article aside body center details dialog div fieldset footer form header hgroup html"
    " main menu nav section summary".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _PROSE_TAGS | _CONTAINER_TAGS | {"hr"}
# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {"li": {"li"}, "tr": {"tr", "td", "th"}}
_IMPLIED_END_TAGS |= dict.fromkeys(("dd", "dt"), {"dd", "dt"}) | dict.fromkeys(
    ("td", "th"), {"td", "th"}
)

# Tags, and keywords in class, id and role attributes, that mark an element as boilerplate.
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "menu", "nav"}
_ADVERT_WORDS = set(
    "ad ads adsbygoogle advert advertisement advertising adverts sponsored".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | set(
    "alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie"
    " cookies dialog disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice"
    " pager pagination popup promo related replies reply share sharing sidebar signup social"
    " sponsor subscribe toolbar topbar widget".split()
)
_HEADER_WORDS = {"banner", "header", "masthead"}
_ARTICLE_WORDS = {"article", "entry", "post", "story"}
# Words that only describe the position or layout of boilerplate. A name containing an unknown word,
# such as "related-work" or "comments-open", may mean something else and is ignored.
_LAYOUT_WORDS = _ARTICLE_WORDS | set(
    "area articles bar block bottom box buttons column container content form global header icons"
    " inline inner item items left link links list main media mobile outer page panel posts primary"
    " rail reader right secondary section side site slot sticky stories thread top unit user wrap"
    " wrapper zone".split()
)
_KNOWN_WORDS = _BOILERPLATE_WORDS | _LAYOUT_WORDS
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_DECIMAL_CHARREF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_MARKUP_START_PATTERN = re.compile(r"<[A-Za-z/!?]")


def outline(
    html: str,
) -> tuple[list[tuple[str, bool]], list[tuple[int, int, int, int]]]:
    """Parse a page into ``(text, is_content)`` lines and ``(digest, role, start, stop)`` subtrees.

    A line is content unless the markup indicates otherwise; no length or density heuristic is used.
    A digest covers the tags and text of a block element's subtree, but not its attributes. The
    subtree spans lines ``[start, stop)``. Malformed markup is repaired and never raises.
    """
    parser = _OutlineParser()
    # The parser would raise on unknown marked sections and on charrefs with thousands of digits.
    parser.feed(_DECIMAL_CHARREF_PATTERN.sub(r"&#\1", html.replace("<![", "<! [")))
    parser.close()
    lines, blocks = parser.lines, parser.blocks
    content_mask = _main_content_mask(
        lines, blocks, _non_boilerplate_mask(lines, blocks)
    )
    subtrees = [(block.digest, block.role, block.start, block.stop) for block in blocks]
    return [
        (line.text, is_content) for line, is_content in zip(lines, content_mask)
    ], subtrees


def _non_boilerplate_mask(lines: list[_Line], blocks: list[_Element]) -> list[bool]:
    """Flag the lines that are not boilerplate.

    Blocks that wrap the main content are exempt, because some pages put everything inside a form
    or an element named like a sidebar.
    """
    boilerplate = [block for block in blocks if block.is_furniture]
    covered = _coverage_mask(boilerplate, len(lines))
    has_title = any(
        line.block.tag in _HEADING_TAGS and not excluded
        for line, excluded in zip(lines, covered)
    )

    def wraps_main_content(block: _Element) -> bool:
        if block.is_site_header or block.tag in _BOILERPLATE_TAGS - {"form"}:
            return False
        has_content_tag = (
            "main" in block.holds or block.tag == "form" and "article" in block.holds
        )
        title_tags = _HEADING_TAGS if block.tag in ("form", "article") else {"h1"}
        is_titled = (
            not title_tags.isdisjoint(block.holds) and block.stop - block.start > 1
        )
        return has_content_tag or (is_titled and not has_title)

    covered = _coverage_mask(
        [block for block in boilerplate if not wraps_main_content(block)], len(lines)
    )
    return [not (excluded or line.is_menu) for line, excluded in zip(lines, covered)]


def _main_content_mask(
    lines: list[_Line], blocks: list[_Element], keep_mask: list[bool]
) -> list[bool]:
    """Restrict the mask to the articles containing all headlines, else the main region, if any."""
    headlines = {
        i for i, line in enumerate(lines) if keep_mask[i] and line.block.tag == "h1"
    }
    n_headlines_before = [0, *accumulate(i in headlines for i in range(len(lines)))]
    articles = [b for b in blocks if b.tag == "article" and b.stop - b.start > 1]
    titled_articles = [
        b for b in articles if n_headlines_before[b.start] < n_headlines_before[b.stop]
    ]
    in_content = _coverage_mask(titled_articles, len(lines))
    if not titled_articles or not all(in_content[i] for i in headlines):
        in_content = _coverage_mask(
            [*titled_articles, *(b for b in blocks if b.is_main)], len(lines)
        )
        if not any(line.block.in_main and keep for line, keep in zip(lines, keep_mask)):
            in_content = [True] * len(lines)
        # If the page has its own headline, treat articles with a linked title as teasers.
        teasers = {
            b for b in articles if headlines and lines[b.start].is_linked_heading
        }
        teasers -= {*titled_articles}
        in_content = [
            a and not b for a, b in zip(in_content, _coverage_mask(teasers, len(lines)))
        ]
    return [
        keep_mask[i] and (in_content[i] or i in headlines) for i in range(len(lines))
    ]


def _coverage_mask(blocks: Iterable[_Element], n_lines: int) -> list[bool]:
    deltas = [0] * (n_lines + 1)
    for block in blocks:
        deltas[block.start] += 1
        deltas[block.stop] -= 1
    return [depth > 0 for depth in accumulate(deltas[:-1])]


@dataclass
class _Line:
    text: str
    block: _Element
    is_link: bool

    @property
    def is_linked_heading(self) -> bool:
        return self.is_link and self.block.tag in _HEADING_TAGS

    @property
    def is_menu(self) -> bool:
        """Whether the line is link-only and not in a paragraph, heading, article or main region."""
        is_prose = self.block.tag == "p" or self.block.tag in _HEADING_TAGS
        in_content = self.block.in_main or self.block.role == IN_ARTICLE
        return self.is_link and not (is_prose or in_content)


@dataclass(eq=False)
class _Element:
    tag: str
    in_main: bool = False
    article_start: int | None = None
    is_muted: bool = False
    in_link: bool = False
    is_main: bool = False
    is_site_header: bool = False
    is_furniture: bool = False
    start: int = 0
    stop: int = 0
    digest: int = 0
    content: list[str] = field(default_factory=list)
    holds: set[str] = field(default_factory=set)

    @property
    def role(self) -> int:
        if self.article_start is not None:
            return IN_ARTICLE
        return BOX if self.tag in _CONTAINER_TAGS and not self.in_main else PROSE


class _OutlineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.lines: list[_Line] = []
        self.blocks: list[_Element] = []
        root = _Element("")
        self._open = [root]
        self._open_blocks = [root]
        self._n_open = Counter()
        self._pieces: list[str] = []
        self._has_link = self._has_own_words = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            while (
                open_tag := self._open_blocks[-1].tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(open_tag)
        if tag in _BLOCK_TAGS or tag == "br":
            self._end_line()
        if tag not in _VOID_TAGS:
            element = self._describe(tag, {name: value or "" for name, value in attrs})
            self._open.append(element)
            self._n_open[tag] += 1
            if tag in _BLOCK_TAGS:
                self._open_blocks.append(element)

    def handle_endtag(self, tag: str) -> None:
        # An inline end tag does not close a block element that was opened inside it.
        closes_blocks = tag in _BLOCK_TAGS or tag in _IGNORED_TAGS
        while self._n_open[tag] and (
            closes_blocks or self._open[-1].tag not in _BLOCK_TAGS
        ):
            if self._end_element() == tag:
                return

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_muted:
            self._pieces.append(data)
            self._has_link |= self._open[-1].in_link
            self._has_own_words |= not self._open[-1].in_link and any(
                map(str.isalnum, data)
            )

    def close(self) -> None:
        # A truncated tag or comment at the end of the page must not be emitted as text.
        if not _MARKUP_START_PATTERN.match(self.rawdata):
            super().close()
        while len(self._open) > 1:
            self._end_element()
        self._end_line()

    def _describe(self, tag: str, attrs: dict[str, str]) -> _Element:
        parent = self._open[-1]
        is_hidden = "hidden" in attrs or bool(
            _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
        )
        is_ignored = parent.is_muted or is_hidden or tag in _IGNORED_TAGS
        element = _Element(tag, parent.in_main, parent.article_start, is_ignored)
        is_anchor = "name" in attrs or attrs.get("href", "").startswith("#")
        element.in_link = parent.in_link or (tag == "a" and not is_anchor)
        # Skip heading ids, which are usually derived from the heading text.
        name_attrs = (
            ("class", "role") if tag in _HEADING_TAGS else ("class", "id", "role")
        )
        names = " ".join([attrs[name] for name in name_attrs if name in attrs]).split()
        word_sets = (
            {word.lower() for word in _NAME_WORD_PATTERN.findall(name)}
            for name in names
        )
        words = {
            word
            for word_set in word_sets
            if word_set <= _KNOWN_WORDS
            for word in word_set
        }
        if tag not in _BLOCK_TAGS:
            element.is_muted |= not words.isdisjoint(_ADVERT_WORDS)
            return element
        element.start, element.is_main = len(self.lines), "main" in (
            tag,
            attrs.get("role"),
        )
        element.in_main |= element.is_main
        element.holds.add("main" if element.is_main else tag)
        in_article = parent.article_start is not None
        if tag == "article" and not in_article:
            element.article_start = element.start
        is_outside_content = not (parent.in_main or in_article) and words.isdisjoint(
            _ARTICLE_WORDS
        )
        element.is_site_header = is_outside_content and not _HEADER_WORDS.isdisjoint(
            {tag, *words}
        )
        has_boilerplate_marker = tag in _BOILERPLATE_TAGS or not words.isdisjoint(
            _BOILERPLATE_WORDS
        )
        is_reply = (
            tag == "article" and in_article and parent.article_start < element.start
        )
        is_non_root = tag not in ("html", "body")
        element.is_furniture = is_non_root and (
            element.is_site_header or has_boilerplate_marker or is_reply
        )
        return element

    def _end_element(self) -> str:
        element = self._open.pop()
        self._n_open[element.tag] -= 1
        if element.tag in _BLOCK_TAGS:
            self._end_line()
            self._open_blocks.pop()
        if element.content:
            element.digest = (
                xxh3_64_intdigest("\n".join([element.tag, *element.content])) >> 1
            )
            element.stop = len(self.lines)
            self.blocks.append(element)
            self._open_blocks[-1].content.append(f"<{element.digest}>")
            self._open_blocks[-1].holds |= element.holds
        return element.tag

    def _end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            block = self._open_blocks[-1]
            block.content.append(text)
            self.lines.append(
                _Line(text, block, self._has_link and not self._has_own_words)
            )
        self._pieces, self._has_link, self._has_own_words = [], False, False
