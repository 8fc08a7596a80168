"""Parse HTML pages into blocks of visible text and compute numeric features for each block and its neighbours."""

from __future__ import annotations

import html
import re
from array import array
from collections import defaultdict
from collections.abc import Iterable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from airstrata.llm.arrays import unflatten_bytes, lengths_to_offsets

FEATURES = (
    *(
        "words",
        "link_density",
        "previous_words",
        "previous_link_density",
        "next_words",
        "next_link_density",
    ),
    *("kind", "standing", "group_share", "with_headline"),
)

# HTML tags grouped by how they render: prose elements, block containers, void elements and non-text elements.
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | frozenset(
    "p ul ol li dl dt dd pre blockquote figure figcaption hgroup".split()
)
_BLOCK_TAGS = _PROSE_TAGS | frozenset(
    """address article aside body caption center details dialog div fieldset footer form header hr html legend main
    menu nav search section summary table tbody td tfoot th thead tr""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_HEADLINE = 2
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

# Marks classify an element's content by its tag name or by keywords in its class, id or role.
_BOILERPLATE = -1
_UNMARKED = 0
_MAIN = 1
_ARTICLE = 2
_SET_ASIDE, _OUTRANKED = -2, -1
_CREDIBLE_SHARE, _WORDS_OF_A_STORY = 0.4, 20
_MARKS_BY_KEYWORD = {
    **dict.fromkeys("article entry post story".split(), _ARTICLE),
    **dict.fromkeys("content main".split(), _MAIN),
    **dict.fromkeys(
        """ad ads adsbygoogle advert advertisement advertising alert aside banner breadcrumb breadcrumbs comment
        commentlist comments complementary consent contentinfo cookie cookies copyright dialog disclaimer disqus footer
        form gdpr header login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo
        recommended related replies reply respond search share sharing sidebar signup social sponsor sponsored subscribe
        toolbar widget""".split(),
        _BOILERPLATE,
    ),
}
# Words that accompany those keywords in region names, and CSS classes for screen-reader-only text.
_LAYOUT_WORDS = _MARKS_BY_KEYWORD.keys() | set(
    "area articles block bottom box container links list posts reader section stories thread top user wrapper".split()
)
_SCREEN_READER_CLASSES = frozenset(
    "screen-reader-text sr-only visually-hidden visuallyhidden".split()
)

# As in a browser, unterminated markup extends to the end of the page, so no character is scanned twice.
_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+"""
_MARKUP_RE = re.compile(
    rf"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
            | (?P<raw>script|style|title|textarea|noscript|noframes|iframe)(?![^\s/>]){_ATTRIBUTES_PATTERN}
              (?:(?<=/)>|.*?(?:</(?P=raw)(?![^\s/>])[^>]*+>?|\Z))
            | (?P<closes>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES_PATTERN})>?
            | [!?/][^>]*+>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s/=]++)(?:\s*+=\s*+("[^"]*+"?|'[^']*+'?|\S*+))?""")
_NAME_WORD_RE = re.compile(
    r"\b(?:has|with|no|tag|category)[-_]\S*+|([A-Z]?[a-z]++|[A-Z]++)"
)
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*+:\s*+none|visibility\s*+:\s*+hidden", re.IGNORECASE
)
_LONG_CHAR_REF_RE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
# Characters per word, used to estimate word counts for writing systems without spaces.
_MAX_MEAN_WORD_LENGTH = 16


class Blocks(NamedTuple):
    texts: pa.Array
    pages: np.ndarray  # page index of each block
    features: np.ndarray  # one row per block, one column per entry in `FEATURES`


def extract_blocks(pages: Iterable[str]) -> Blocks:
    """Extract the non-empty text blocks from HTML pages, in document order.

    A block ends at a block-level element or at two consecutive line breaks; a single line break becomes a space.
    Scripts, styles, comments, controls and hidden elements are skipped. Character references are decoded, and Unicode
    whitespace is then collapsed.

    The features are the word count and link density of a block and its neighbours, plus four derived from the markup:
    `kind` (2 for an `h1`, 1 for other prose, else 0), `standing` (the resolved mark), `group_share` (the fraction of
    the page's unlinked words in blocks with the same container) and `with_headline` (whether those blocks include an
    `h1`). The last two are 0 for blocks explicitly marked as article content or boilerplate.
    """
    parser = _BlockParser()
    block_counts = [parser.read(page) for page in pages]
    (
        byte_lengths,
        word_counts,
        link_density,
        kind,
        mark,
        boilerplate_depth,
        *containers,
    ) = np.reshape(parser.facts, (-1, 10)).T
    texts = unflatten_bytes(
        np.frombuffer(parser.texts, np.uint8),
        lengths_to_offsets(byte_lengths.astype(np.int64)),
    ).view(pa.large_string())
    page, (inner_id, outer_id, region_id, article_id) = np.repeat(
        np.arange(len(block_counts)), block_counts
    ), np.array(containers, np.intp)
    # Treat a container whose only block is its own direct text as a paragraph of the enclosing container.
    group_id = np.where(
        (np.bincount(inner_id)[inner_id] == 1) & (kind == 0), outer_id, inner_id
    )
    unlinked_words = word_counts * (1 - link_density)
    is_headline = kind == _HEADLINE
    is_boilerplate = _refine_boilerplate_flags(
        page,
        _flag_marked_boilerplate(page, mark, boilerplate_depth, is_headline),
        region_id,
        article_id,
        is_headline,
        unlinked_words,
    )
    resolved_mark = _resolve_block_marks(
        page, np.maximum(mark, _UNMARKED), is_boilerplate, is_headline, unlinked_words
    )
    is_ambiguous = (resolved_mark > _SET_ASIDE) & (resolved_mark < _ARTICLE)
    group_id = group_id * is_ambiguous
    page_words = np.bincount(page, unlinked_words * (resolved_mark > _SET_ASIDE))[page]

    features = np.empty((len(FEATURES), len(page)), np.float32)
    for row, shift in ((0, 0), (2, 1), (4, -1)):
        is_same_page = (
            np.pad(page, 1, constant_values=-1)[1 - shift : len(page) + 1 - shift]
            == page
        )
        features[row], features[row + 1] = (
            np.roll(word_counts, shift) * is_same_page,
            np.roll(link_density, shift) * is_same_page,
        )
    features[6], features[7] = kind, resolved_mark
    features[8] = np.bincount(group_id, unlinked_words * is_ambiguous)[
        group_id
    ] / np.maximum(page_words, 1)
    features[9] = np.bincount(group_id, is_headline & is_ambiguous)[group_id] > 0
    return Blocks(texts, page, features.T)


def _aggregate_per_page(
    page: np.ndarray, total: np.ufunc, values: np.ndarray
) -> np.ndarray:
    _, start_indices, block_counts = np.unique(
        page, return_index=True, return_counts=True
    )
    return np.repeat(total.reduceat(values, start_indices), block_counts)


def _flag_marked_boilerplate(
    page: np.ndarray,
    mark: np.ndarray,
    boilerplate_depth: np.ndarray,
    is_headline: np.ndarray,
) -> np.ndarray:
    """Flag blocks inside elements marked as boilerplate, ignoring wrappers around a whole page or a marked article."""
    wrapper_depth = _aggregate_per_page(
        page,
        np.minimum,
        np.where(is_headline & (mark > _UNMARKED), boilerplate_depth, np.inf),
    )
    wrapper_depth = np.where(
        np.isfinite(wrapper_depth),
        wrapper_depth,
        _aggregate_per_page(page, np.minimum, boilerplate_depth),
    )
    return (mark == _BOILERPLATE) | (boilerplate_depth > wrapper_depth)


def _refine_boilerplate_flags(
    page: np.ndarray,
    is_boilerplate: np.ndarray,
    region_id: np.ndarray,
    article_id: np.ndarray,
    is_headline: np.ndarray,
    unlinked_words: np.ndarray,
) -> np.ndarray:
    """Correct the boilerplate flags by locating the main content: an unlinked headline and body text in one element.

    A boilerplate region is a false positive (from a class such as `comments-open` or `sidebar-right`) if it contains
    the main content and has more body words than all the page's non-boilerplate blocks. If an `article` element
    contains the main content, other or nested `article` elements without a headline are flagged as teasers or comments.
    """
    is_title = is_headline & (unlinked_words > 0)
    body_words = unlinked_words * ~is_headline

    def has_title(element_id: np.ndarray, mask: np.ndarray) -> np.ndarray:
        return (element_id > 0) & (
            np.bincount(element_id, is_title & mask)[element_id] > 0
        )

    def count_content_words(element_id: np.ndarray, mask: np.ndarray) -> np.ndarray:
        word_counts = np.bincount(element_id, body_words * mask)[element_id]
        return word_counts * (
            has_title(element_id, mask) & (word_counts >= _WORDS_OF_A_STORY)
        )

    is_dominant_region = count_content_words(
        region_id, is_boilerplate
    ) > _aggregate_per_page(page, np.add, body_words * ~is_boilerplate)
    is_boilerplate = is_boilerplate & ~(
        is_dominant_region
        & ~_aggregate_per_page(page, np.maximum, is_title & ~is_boilerplate)
    )
    has_main_article = (
        _aggregate_per_page(
            page, np.maximum, count_content_words(article_id, ~is_boilerplate)
        )
        > 0
    )
    return is_boilerplate | (
        has_main_article & (article_id > 0) & ~has_title(article_id, ~is_boilerplate)
    )


def _resolve_block_marks(
    page: np.ndarray,
    mark: np.ndarray,
    is_boilerplate: np.ndarray,
    is_headline: np.ndarray,
    unlinked_words: np.ndarray,
) -> np.ndarray:
    """Return `_SET_ASIDE` for boilerplate, `_OUTRANKED` if the page has a higher mark, or else the block's own mark.

    A mark is demoted if it covers neither a large enough fraction of the page's words nor a headline with body text,
    as is typical of bylines and teasers.
    """
    per_page = partial(_aggregate_per_page, page)
    body_words = unlinked_words * ~is_boilerplate * ~is_headline
    for level in (_ARTICLE, _MAIN):
        covered_words = per_page(np.add, body_words * (mark == level))
        has_titled_content = per_page(
            np.maximum, is_headline & ~is_boilerplate & (mark == level)
        ) & (covered_words >= _WORDS_OF_A_STORY)
        mark = mark - (
            (mark == level)
            & ~has_titled_content
            & (covered_words < _CREDIBLE_SHARE * per_page(np.add, body_words))
        )
    return np.select(
        [is_boilerplate, mark < per_page(np.maximum, mark * ~is_boilerplate)],
        [_SET_ASIDE, _OUTRANKED],
        mark,
    )


class _Element(NamedTuple):
    """An open element on the parser stack, with the state its text inherits."""

    name: str
    block: int  # stack depth of the innermost block element
    groups: tuple[int, int]  # ids of the innermost container and its parent container
    mark: int = _UNMARKED
    buried: int = 0  # number of enclosing block elements marked as boilerplate
    region: int = 0  # id of the innermost boilerplate block element
    article: int = 0  # id of the innermost `article` element
    stray: bool = (
        False  # whether an enclosing inline element within the block is marked as boilerplate
    )
    linked: bool = False
    unseen: bool = False


class _BlockParser:
    """Parses pages in sequence, appending each block's text to `texts` and its ten numeric properties to `facts`."""

    def __init__(self):
        self.texts = bytearray()
        self.facts = array("d")
        self._number = 0

    def read(self, page: str) -> int:
        """Parse one page and return its number of blocks."""
        self._number += 1
        self._open = [_Element("", 0, (self._number, self._number))]
        self._depths = defaultdict(list)
        self._pieces, self._linked, self._stray, self._after_break, self._count = (
            [],
            0,
            True,
            False,
            0,
        )
        position = int(page.startswith("\ufeff"))
        for tag in _MARKUP_RE.finditer(page):
            if position < tag.start():
                self._text(page[position : tag.start()])
            position = tag.end()
            if tag["name"]:
                self._tag(tag["name"].lower(), tag["attributes"], bool(tag["closes"]))
        self._text(page[position:])
        self._end_block()
        return self._count

    def _text(self, raw_text: str) -> None:
        if not self._open[-1].unseen:
            text = html.unescape(
                _LONG_CHAR_REF_RE.sub(r"&#\1", raw_text)
                if "&#" in raw_text
                else raw_text
            )
            self._pieces.append(text)
            self._linked += len(text.strip()) if self._open[-1].linked else 0
            self._stray &= self._open[-1].stray or text.isspace()
            self._after_break &= text.isspace()

    def _tag(self, name: str, attributes: str, is_end_tag: bool) -> None:
        """Handle a tag, treating a custom boilerplate element such as `site-footer` as a `div` with that class."""
        if "-" in name and _BOILERPLATE in map(_MARKS_BY_KEYWORD.get, name.split("-")):
            if attributes.endswith("/"):
                return
            name, attributes = "div", f"class={name}"
        if is_end_tag:
            self._end(name)
        else:
            self._start(name, attributes)

    def _start(self, name: str, attributes: str) -> None:
        if name == "br":
            if self._after_break:
                self._end_block()
            self._pieces.append(" ")
            self._after_break = True
        elif name in _BLOCK_TAGS:
            self._end("p")
            while (
                enclosing_tag := self._open[self._open[-1].block].name
            ) in _IMPLIED_END_TAGS.get(name, ()):
                self._end(enclosing_tag)
        elif name == "a":
            self._end("a")
        if name not in _VOID_TAGS and not (
            name in _NON_TEXT_TAGS and attributes.endswith("/")
        ):
            self._depths[name].append(len(self._open))
            self._open.append(
                self._element(
                    name, {k.lower(): v for k, v in _ATTRIBUTE_RE.findall(attributes)}
                )
            )

    def _element(self, name: str, attributes: dict[str, str]) -> _Element:
        (
            _,
            block_depth,
            group_ids,
            mark,
            boilerplate_depth,
            region_id,
            article_id,
            in_inline_boilerplate,
            in_link,
            is_hidden,
        ) = self._open[-1]
        self._number += 1
        if name not in ("html", "body"):
            is_hidden = (
                is_hidden
                or name in _NON_TEXT_TAGS
                or bool(attributes and _is_hidden(name, attributes))
            )
            in_main_content = mark == _ARTICLE or (
                mark == _MAIN and bool(self._depths["main"])
            )
            if name not in _BLOCK_TAGS:
                # Skip code blocks, where a "comment" class comes from syntax highlighting and is not boilerplate.
                if (
                    not in_inline_boilerplate
                    and "class" in attributes
                    and not (self._depths["pre"] or self._depths["code"])
                ):
                    in_inline_boilerplate = (
                        _classify_element(
                            name, {"class": attributes["class"]}, in_main_content
                        )
                        == _BOILERPLATE
                    )
            elif (
                element_mark := _classify_element(name, attributes, in_main_content)
            ) == _BOILERPLATE:
                mark = element_mark
                boilerplate_depth = boilerplate_depth + 1
                region_id = self._number
            elif element_mark:
                mark = max(mark, element_mark)
        if name in _BLOCK_TAGS:
            block_depth = len(self._open)
            in_inline_boilerplate = False
            group_ids = (
                group_ids if name in _PROSE_TAGS else (self._number, group_ids[0])
            )
            article_id = self._number if name == "article" else article_id
        in_link = in_link or (name == "a" and "href" in attributes)
        return _Element(
            name,
            block_depth,
            group_ids,
            mark,
            boilerplate_depth,
            region_id,
            article_id,
            in_inline_boilerplate,
            in_link,
            is_hidden,
        )

    def _end(self, name: str) -> None:
        """Close an element and its open descendants. An inline end tag never closes a block element."""
        if name in _BLOCK_TAGS:
            self._end_block()
        depths = self._depths.get(name)
        if depths and (
            name in _BLOCK_TAGS
            or name in _NON_TEXT_TAGS
            or depths[-1] > self._open[-1].block
        ):
            for _ in range(len(self._open) - depths[-1]):
                self._depths[self._open.pop().name].pop()

    def _end_block(self) -> None:
        if not self._pieces:
            return
        if text := _collapse_whitespace("".join(self._pieces)):
            encoded = text.encode()
            element = self._open[self._open[-1].block]
            word_count = max(text.count(" ") + 1, len(text) // _MAX_MEAN_WORD_LENGTH)
            link_density = min(self._linked / len(text), 1)
            kind = _HEADLINE if element.name == "h1" else element.name in _PROSE_TAGS
            if self._stray and element.name not in _HEADING_TAGS:
                element = element._replace(mark=_BOILERPLATE, region=0)
            containers = (*element.groups, element.region, element.article)
            self.texts += encoded
            self.facts.extend(
                (
                    len(encoded),
                    word_count,
                    link_density,
                    kind,
                    element.mark,
                    element.buried,
                    *containers,
                )
            )
            self._count += 1
        self._pieces, self._linked, self._stray = [], 0, True


def _is_hidden(name: str, attributes: dict[str, str]) -> bool:
    """Return whether an element is hidden or is a decorative link, such as a heading's permalink anchor."""
    return (
        "hidden" in attributes
        or (
            "style" in attributes and bool(_HIDDEN_STYLE_RE.search(attributes["style"]))
        )
        or (
            "class" in attributes
            and not _SCREEN_READER_CLASSES.isdisjoint(
                attributes["class"].strip("\"'").split()
            )
        )
        or (name == "a" and "true" in attributes.get("aria-hidden", ""))
    )


def _classify_element(
    name: str, attributes: dict[str, str], in_main_content: bool
) -> int:
    words = {name}
    # The id of a heading or a main-content section is usually a slug of the heading text, such as "related-work".
    if attributes and name not in _HEADING_TAGS:
        for key in attributes.keys() & {"class", "id", "role", "itemprop"}:
            attribute_words = {
                word.lower() for word in _NAME_WORD_RE.findall(attributes[key]) if word
            }
            if (
                not (in_main_content and (name, key) == ("section", "id"))
                or attribute_words <= _LAYOUT_WORDS
            ):
                words |= attribute_words
    marks = {
        word: _MARKS_BY_KEYWORD[word] for word in words if word in _MARKS_BY_KEYWORD
    }
    if in_main_content or _ARTICLE in marks.values():
        # An article's header contains its headline, so it is not boilerplate.
        marks.pop("header", None)
    if _BOILERPLATE in marks.values() and name != "main":
        return _BOILERPLATE
    return max(marks.values(), default=_UNMARKED)


def _collapse_whitespace(text: str, chunk_size: int = 1 << 16) -> str:
    """Collapse whitespace runs to single spaces and trim the ends. Long texts are split in chunks to limit memory."""
    if len(text) <= chunk_size:
        return " ".join(text.split())
    parts = []
    for start in range(0, len(text), chunk_size):
        if collapsed := " ".join(text[start : start + chunk_size].split()):
            needs_space = parts and (text[start - 1].isspace() or text[start].isspace())
            parts.append(f" {collapsed}" if needs_space else collapsed)
    return "".join(parts)
