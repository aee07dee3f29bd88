"""Extract the main text of web pages by scoring the DOM tree.

Each paragraph is scored by its length and comma count, and the score is propagated to its nearest ancestors with a
weight that decays at each level. A container's score is penalized by its link density. The highest-scoring container
is selected, along with any siblings that appear to continue the article. Elements identified as boilerplate by their
tag, role, class or id are excluded.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendloom.llm.documents import make_text_udf

# HTML tags grouped by their effect on text flow.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = _HEADING_TAGS | frozenset(
    "p pre li dt dd caption figcaption address summary".split()
)
_GROUP_TAGS = frozenset(
    "ul ol dl blockquote figure hgroup table thead tbody tfoot tr".split()
)
_ARTICLE_TAGS = frozenset("article main".split())
_CONTAINER_TAGS = _ARTICLE_TAGS | frozenset(
    "section div td th details center fieldset form".split()
)
_BOILERPLATE_TAGS = frozenset("nav menu header footer aside dialog".split())
_NON_CONTENT_TAGS = frozenset(
    "title script style noscript template svg iframe object canvas button select textarea".split()
)
_BLOCK_TAGS = _PARAGRAPH_TAGS | _GROUP_TAGS | _CONTAINER_TAGS | _BOILERPLATE_TAGS

# Maps a start tag to the open tags it implicitly closes and the scope boundary tags that stop the search for them.
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    **dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, {"dl"})),
    **dict.fromkeys(("td", "th"), ({"td", "th"}, {"tr", "table"})),
    "tr": ({"tr"}, {"table"}),
}
_MAX_IMPLIED_END_DEPTH = 32

# Keywords in a class, id or role that indicate boilerplate, layout (a weak boilerplate signal) or article content.
_BOILERPLATE_NAMES = frozenset(
    """ad ads advert adverts advertisement advertising sponsor sponsored promo banner breadcrumb breadcrumbs comment
    comments replies disqus cookie cookies consent gdpr notice alert popup modal dialog newsletter subscribe related
    recommended share sharing social pagination pager navigation navbar complementary contentinfo""".split()
)
_LAYOUT_NAMES = frozenset(
    "nav menu header masthead footer foot sidebar side aside widget toolbar search".split()
)
_ARTICLE_NAMES = frozenset("article content entry main post story text".split())
_MODIFIER_NAMES = frozenset("has with no category tag".split())
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_ARTICLE_BONUS = 2
_SIBLING_SCORE_RATIO = 0.2
_MAX_LINK_DENSITY = 0.5


@dataclass(eq=False)
class _Element:
    """A DOM element spanning the page's `blocks[first:last]`. `holder` is its nearest block-level ancestor."""

    tag: str
    holder: _Element | None
    first: int
    last: int = 0
    dropped: bool = False
    in_article: bool = False
    is_article: bool = False
    points: float = 0
    chars: int = 0
    link_chars: int = 0

    @property
    def link_density(self) -> float:
        return self.link_chars / max(self.chars, 1)

    @property
    def score(self) -> float:
        return (
            self.points
            * (1 - self.link_density)
            * (_ARTICLE_BONUS if self.is_article else 1)
        )


class _Block(NamedTuple):
    text: str
    element: _Element


def _classify_element(
    tag: str, attributes: dict[str, str | None], in_article: bool, take_hints: bool
) -> tuple[bool, bool]:
    """Return whether the element should be dropped and whether it is marked as article content."""
    dropped = tag in _NON_CONTENT_TAGS or tag in _BOILERPLATE_TAGS
    is_article = tag in _ARTICLE_TAGS
    if tag == "header" and in_article:
        return False, False
    if not attributes:
        return dropped, is_article
    is_hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true"
    dropped |= is_hidden or bool(_HIDDEN_STYLE.search(attributes.get("style") or ""))
    is_layout = False
    for name in " ".join(
        attributes.get(key) or "" for key in ("class", "id", "role")
    ).split():
        words = {word.lower() for word in _NAME_WORD.findall(name)}
        if words & _MODIFIER_NAMES:
            continue
        if words & _BOILERPLATE_NAMES:
            dropped = True
        elif words & _LAYOUT_NAMES:
            is_layout = True
        elif words & _ARTICLE_NAMES:
            is_article = True
    return dropped or take_hints and is_layout and not is_article, is_article


class _Page(HTMLParser):
    """A page parsed into an element tree and text blocks. Parsing is iterative, so any nesting depth is safe."""

    def __init__(self, html: str, take_hints: bool) -> None:
        super().__init__()
        self._take_hints = take_hints
        self.root = _Element("body", None, 0)
        self.elements, self.blocks = [self.root], []
        self._open = [self.root]
        self._open_tags = Counter()
        self._pieces, self._link_chars = [], 0
        # Unlike browsers, HTMLParser rejects unknown marked sections and overlong numeric character references.
        self.feed(_LONG_CHAR_REFERENCE.sub(r"&#\1", html.replace("<![", "<! [")))
        self.close()
        self._close_down_to(0)

    def updatepos(self, start: int, end: int) -> int:
        """Skip line number tracking, which is not needed."""
        return end

    def _holder(self) -> _Element:
        top = self._open[-1]
        return top if top.tag in _BLOCK_TAGS or top is self.root else top.holder

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                block_element = self._holder()
                block_element.chars += len(text)
                block_element.link_chars += min(self._link_chars, len(text))
                self.blocks.append(_Block(text, block_element))
            self._pieces, self._link_chars = [], 0

    def _close_down_to(self, depth: int) -> None:
        while len(self._open) > depth:
            element = self._open[-1]
            if element.tag in _BLOCK_TAGS or element is self.root:
                self._end_block()
                element.last = len(self.blocks)
                if element.holder:
                    element.holder.chars += element.chars
                    element.holder.link_chars += element.link_chars
            self._open_tags[element.tag] -= 1
            self._open.pop()

    def _end_implied(self, tags_to_close: set[str], boundary_tags: set[str]) -> None:
        for depth in range(
            len(self._open) - 1, max(0, len(self._open) - _MAX_IMPLIED_END_DEPTH), -1
        ):
            if self._open[depth].tag in boundary_tags:
                return
            if self._open[depth].tag in tags_to_close:
                self._close_down_to(depth)
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            if tag in ("br", "hr"):
                self._end_block()
            return
        if tag in _BLOCK_TAGS:
            self._end_block()
            if (
                (enclosing_tag := self._holder().tag) == "p"
                or enclosing_tag in _HEADING_TAGS
                and tag in _PARAGRAPH_TAGS
            ):
                self.handle_endtag(enclosing_tag)
            if tag in _IMPLIED_END_TAGS:
                self._end_implied(*_IMPLIED_END_TAGS[tag])
        elif tag == "a":
            self.handle_endtag("a")
        parent = self._open[-1]
        dropped, is_article = _classify_element(
            tag, dict(attrs), parent.in_article, self._take_hints
        )
        element = _Element(tag, self._holder(), len(self.blocks), is_article=is_article)
        element.dropped, element.in_article = (
            parent.dropped or dropped,
            parent.in_article or tag == "article",
        )
        if tag in _BLOCK_TAGS and not element.dropped:
            self.elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags.get(tag):
            depth = len(self._open) - 1
            while self._open[depth].tag != tag:
                depth -= 1
            self._close_down_to(depth)

    def handle_data(self, data: str) -> None:
        # Inside an article's header, keep only the heading text.
        if (
            self._open[-1].dropped
            or self._open_tags.get("header")
            and self._holder().tag not in _HEADING_TAGS
        ):
            return
        self._pieces.append(data)
        if self._open_tags.get("a"):
            self._link_chars += len(data.strip())


def _find_best_container(page: _Page) -> _Element | None:
    for text, element in page.blocks:
        block_score = 1 + sum(map(text.count, ",，、،")) + min(len(text) / 100, 3)
        for _ in _ANCESTOR_WEIGHTS:
            if element.tag in _CONTAINER_TAGS or element is page.root:
                break
            element = element.holder
        # Treat a container with a single text block as a paragraph and start scoring at its parent.
        if element.holder and element.chars == len(text) and not element.is_article:
            element = element.holder
        for weight in _ANCESTOR_WEIGHTS:
            element.points += block_score * weight
            if (element := element.holder) is None:
                break
    best = max(page.elements, key=lambda element: element.score)
    if not best.score:
        return None
    # Move up to the enclosing article, or the outermost wrapper with no other text, so siblings are checked there.
    while (
        best.holder
        and (best.in_article or best.holder.chars == best.chars)
        and best.tag not in _ARTICLE_TAGS
    ):
        best = best.holder
    return best


def _is_article_continuation(sibling: _Element, best: _Element) -> bool:
    """Return whether a sibling of the best container continues the article."""
    if sibling.link_density >= _MAX_LINK_DENSITY:
        return False
    if best.tag in _ARTICLE_TAGS:
        return (
            sibling.tag == best.tag
            and sibling.score >= _SIBLING_SCORE_RATIO * best.score
        )
    return (
        sibling.tag in _PARAGRAPH_TAGS
        or sibling.is_article
        or sibling.score >= _SIBLING_SCORE_RATIO * best.score
    )


def extract_article_text(html: str) -> str:
    """Return the text blocks of a page's article, joined by newlines."""
    best = _find_best_container(page := _Page(html, take_hints=True))
    if best is None:
        # Retry without layout hints, which may have dropped a wrapper that contains the article.
        best = _find_best_container(page := _Page(html, take_hints=False))
        if best is None or best.tag not in _ARTICLE_TAGS:
            return ""
    keep_mask = [False] * len(page.blocks)
    for element in page.elements:
        if (
            element is best
            or element.holder is best.holder
            and _is_article_continuation(element, best)
        ):
            keep_mask[element.first : element.last] = [True] * (
                element.last - element.first
            )
    excluded_end = 0
    for element in page.elements:
        is_link_list = (
            element.tag not in _PARAGRAPH_TAGS
            and element.link_density >= _MAX_LINK_DENSITY
        )
        contains_best = element.first <= best.first and best.last <= element.last
        if (
            (is_link_list or element.tag == "form")
            and not contains_best
            and element.last > excluded_end
        ):
            keep_mask[element.first : element.last] = [False] * (
                element.last - element.first
            )
            excluded_end = element.last
    return "\n".join(block.text for block, keep in zip(page.blocks, keep_mask) if keep)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return each row's `page_id`, `url`, extracted article `text` and its length in code points as `n_chars`.

    Character references are decoded, whitespace within a block is collapsed, and `<br>` ends a block. Pages that are
    null, empty or contain only links and boilerplate yield an empty string. Malformed HTML is parsed on a best-effort
    basis, and long pages are not truncated. Score ties go to the first container. Rows are processed independently,
    regardless of id. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    extract_udf = make_text_udf(
        lambda html: extract_article_text(html.decode(errors="replace")), "string"
    )
    texts = pages.select("page_id", "url", extract_udf("html").alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
