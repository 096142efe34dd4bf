"""Main text extraction from web pages by scoring the DOM tree.

Each paragraph is scored by length and comma count, and the score propagates to its ancestors with
decreasing weight. A container's score is discounted by its link density. The highest-scoring
container is kept, along with any siblings that appear to belong to the same article.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm import arrays
from tripmart.llm.cluster import distribute_library


def _name_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# HTML tags, grouped by their role in extraction.
_HEADING_TAGS = _name_set("h1 h2 h3 h4 h5 h6")
_PARAGRAPH_TAGS = _HEADING_TAGS | _name_set(
    "address caption dd dt figcaption li p pre summary th"
)
_GROUPING_TAGS = _name_set(
    "blockquote details dl figure hgroup ol table tbody tfoot thead tr ul"
)
_CONTAINER_TAGS = _name_set(
    "article aside center div fieldset footer form header main nav section td"
)
_BLOCK_TAGS = (
    _PARAGRAPH_TAGS | _GROUPING_TAGS | _CONTAINER_TAGS | _name_set("dialog hr menu")
)
_LAYOUT_TAGS = _name_set("center div ol section table ul")
_VOID_TAGS = _name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_DOCUMENT_TAGS = _name_set("body head html")
_BOILERPLATE_TAGS = _name_set(
    "aside audio button canvas datalist dialog fieldset footer iframe label menu nav noscript "
    "object script select style svg template textarea title video"
)
# Open elements that each start tag implicitly closes, where HTML makes the end tag optional.
_IMPLIED_END_TAGS = {
    "li": _name_set("li"),
    "dd": _name_set("dd dt"),
    "dt": _name_set("dd dt"),
    "td": _name_set("td th"),
    "th": _name_set("td th"),
    "tr": _name_set("td th tr"),
}
# Keywords in class, id and role attributes that indicate boilerplate or content.
_BOILERPLATE_KEYWORDS = _name_set(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog disclaimer footer gdpr masthead menu "
    "modal nav navbar navigation newsletter notice pager pagination popup promo related replies "
    "reply share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget"
)
_CONTENT_KEYWORDS = _name_set("article body content entry main post story text")
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes such as "has-sidebar" or "tag-social" describe the page, not the element's role.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?:^|(?<=[\s_-]))(?:and|category|has|no|tag|with)[-_]\S+"
)
# Leading headings that mark their container as boilerplate, regardless of its attributes.
_BOILERPLATE_HEADING_PATTERN = re.compile(
    r"(?:(?:reader |user )?comments|\d+ (?:comments?|repl(?:y|ies)|responses?)|advertisement"
    r"|leave a (?:comment|reply)|related (?:articles|posts|stories))(?: ?\(\d+\))?:?",
    re.IGNORECASE,
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_MIN_PARAGRAPH_CHARS = 25
_CONTENT_BONUS = 25
_SIBLING_SCORE_RATIO = 0.2
# Text around a headline must outscore the rest by this factor to override a boilerplate keyword.
_WRAPPER_SCORE_RATIO = 2
_PROSE_LINK_DENSITY = 0.25
_MENU_LINK_DENSITY = 0.5


def extract_main_text(
    pages_df: DataFrame, *, html_col: str = "html", output_col: str = "text"
) -> DataFrame:
    """Add a column with each page's article text blocks, in order and separated by blank lines.

    Character references are decoded, and whitespace within a block is collapsed. Null or empty
    pages, and pages without an article, produce an empty string. Malformed HTML is parsed on a
    best-effort basis, with no length or depth limit. An existing `output_col` is replaced.
    """
    distribute_library(pages_df.sparkSession)

    @F.arrow_udf("string")
    def extract_articles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in arrays.chunk_texts(batches, 1 << 20):
            yield pa.array(map(main_text, chunk.to_pylist()), pa.string())

    return pages_df.withColumn(
        output_col, extract_articles(F.col(html_col).cast("string"))
    )


def main_text(html: str) -> str:
    page = _Page(html)
    best = _find_best_container(page)
    # A class or id such as "sidebar-left" or "comments-open" may belong to an article wrapper.
    if wrapper_indices := page.headline_wrappers():
        reparsed_page = _Page(html, wrapper_indices)
        candidate = _find_best_container(reparsed_page)
        if (
            candidate.has_prose
            and candidate.score() > _WRAPPER_SCORE_RATIO * best.score()
        ):
            page, best = reparsed_page, candidate
    if not best.score():
        return ""
    for article_element in _select_article_elements(page, best):
        article_element.kept = True
    for element in page.elements[1:]:
        element.kept |= element.parent.kept and not element.is_clutter()
    return "\n\n".join(block.text for block in page.blocks if block.owner.kept)


@dataclass(slots=True, eq=False)
class _Element:
    tag: str
    parent: "_Element | None" = None
    number: int = 0
    # The nearest enclosing block-level element and article; either may be this element itself.
    block: "_Element | None" = field(default=None, repr=False)
    article: "_Element | None" = field(default=None, repr=False)
    is_furniture: bool = False
    # Boilerplate for a reason other than a keyword match on this element or an ancestor.
    is_surely_furniture: bool = False
    is_content: bool = False
    in_content: bool = False
    in_link: bool = False
    # Totals over all text in the element's subtree.
    chars: int = 0
    link_chars: int = 0
    heading_chars: int = 0
    has_prose: bool = False
    points: float = 0.0
    kept: bool = False

    def link_density(self) -> float:
        return min(self.link_chars / self.chars, 1.0) if self.chars else 0.0

    def earned(self) -> float:
        return self.points * (1 - self.link_density())

    def score(self) -> float:
        """Return the score discounted by link density, with a bonus for content markup."""
        if not self.points:
            return 0.0
        return (self.points + _CONTENT_BONUS * self.is_content) * (
            1 - self.link_density()
        )

    def is_clutter(self) -> bool:
        """Return whether this is a form or link menu, which is excluded even inside the article."""
        is_menu = not self.has_prose and self.link_density() > _MENU_LINK_DENSITY
        return self.tag == "form" or (is_menu and self.tag in _LAYOUT_TAGS)


@dataclass(slots=True)
class _Block:
    owner: _Element
    text: str
    link_chars: int

    def visible_chars(self) -> int:
        return len(self.text) - self.text.count(" ")

    def is_prose(self) -> bool:
        return self.visible_chars() - 2 * self.link_chars > 2 * _MIN_PARAGRAPH_CHARS


class _Page(HTMLParser):
    """A parsed page: its elements in pre-order and its non-boilerplate text blocks.

    Elements listed in `wrapper_indices` are exempt from boilerplate keyword matching.
    """

    def __init__(
        self, html: str, wrapper_indices: frozenset[int] = frozenset()
    ) -> None:
        super().__init__()
        root = _Element("body")
        root.block = root
        self.elements, self.blocks = [root], []
        self._open = [root]
        self._open_tags = Counter()
        self._wrappers = wrapper_indices
        # Open elements with indices below these already contain text and prose, respectively.
        self._text_below = self._prose_below = 0
        self._pieces = []
        self._link_chars = 0
        self._after_break = False
        # Browsers treat marked sections as comments, but HTMLParser may fail on them.
        self.feed(html.replace("<![", "<!-["))
        self.close()
        self._end_block()

    def headline_wrappers(self) -> frozenset[int]:
        """Return the indices of the last candidate h1 and its boilerplate ancestors.

        The result is empty unless every candidate h1 is excluded by keyword matches alone.
        """
        headlines = [
            e for e in self.elements if e.tag == "h1" and not e.is_surely_furniture
        ]
        indices = []
        if headlines and all(headline.is_furniture for headline in headlines):
            element = headlines[-1]
            while element.is_furniture:
                indices.append(element.number)
                element = element.parent
        return frozenset(indices)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            if self._after_break:
                self._end_block()
            self._pieces.append(" ")
            self._after_break = True
        elif tag == "a" and self._open[-1].tag == "a":
            self.handle_endtag("a")
        elif tag in _BLOCK_TAGS:
            self._end_block()
            tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
            while (
                open_tag := self._open[-1].block.tag
            ) == "p" or open_tag in tags_to_close:
                self.handle_endtag(open_tag)
        if tag not in _VOID_TAGS and tag not in _DOCUMENT_TAGS:
            parent = self._open[-1]
            element = _Element(tag, parent, len(self.elements))
            # By HTML convention, a nested article after prose is a comment on the outer article.
            follows_prose = (
                bool(parent.article) and parent.article.number < self._prose_below
            )
            is_comment = tag == "article" and follows_prose
            _classify_element(
                element, dict(attrs), is_comment, element.number in self._wrappers
            )
            self.elements.append(element)
            self._open.append(element)
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        while self._open_tags[tag]:
            element = self._open[-1]
            if element.block is element:
                # A misnested inline end tag does not close the blocks opened inside its element.
                if (
                    tag not in _BLOCK_TAGS
                    and tag not in _BOILERPLATE_TAGS
                    and tag != "a"
                ):
                    return
                self._end_block()
            self._open_tags[self._open.pop().tag] -= 1
            if element.tag == tag:
                return

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.is_furniture:
            self._pieces.append(data)
            self._after_break &= data.isspace()
            if element.in_link:
                self._link_chars += len("".join(data.split()))

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self._add_block(_Block(self._open[-1].block, text, self._link_chars))
        self._pieces, self._link_chars, self._after_break = [], 0, False

    def _add_block(self, block: _Block) -> None:
        is_heading = block.owner.tag in _HEADING_TAGS
        container = block.owner.parent
        is_leading_heading = (
            is_heading
            and container.tag in _LAYOUT_TAGS
            and container.number >= self._text_below
        )
        if (
            is_leading_heading
            and block.owner.tag != "h1"
            and _BOILERPLATE_HEADING_PATTERN.fullmatch(block.text)
        ):
            container.is_furniture = container.is_surely_furniture = True
            return
        self.blocks.append(block)
        self._text_below = len(self.elements)
        if not is_heading and block.is_prose():
            self._prose_below = len(self.elements)


def _classify_element(
    element: _Element,
    attributes: dict[str, str | None],
    is_comment: bool,
    is_wrapper: bool,
) -> None:
    tag, parent = element.tag, element.parent
    words = set()
    is_hidden = False
    is_main = tag == "main"
    if attributes:
        # Ignore heading ids, which are usually generated from the heading text.
        if tag in _HEADING_TAGS:
            attributes.pop("id", None)
        is_main |= (
            attributes.get("role") == "main"
            or attributes.get("itemprop") == "articleBody"
        )
        attr_text = " ".join(
            attributes.get(name) or "" for name in ("class", "id", "role", "itemprop")
        )
        words = {
            word.lower()
            for word in _NAME_TOKEN_PATTERN.findall(
                _MODIFIER_CLASS_PATTERN.sub("", attr_text)
            )
        }
        is_hidden = (
            "hidden" in attributes
            or attributes.get("aria-hidden") == "true"
            or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style") or ""))
        )
    # A header inside the content holds the article's headline; any other is a site header.
    is_site_header = (tag == "header" or "header" in words) and not parent.in_content
    has_boilerplate_keyword = not is_wrapper and not words.isdisjoint(
        _BOILERPLATE_KEYWORDS
    )
    in_code = parent.block.tag == "pre" or parent.tag == "code"
    element.block = element if tag in _BLOCK_TAGS else parent.block
    element.article = element if tag == "article" else parent.article
    # The main element counts as content even inside a wrapper with a keyword such as "sidebar".
    excluded_by_position = not is_main and (
        parent.is_surely_furniture or (is_site_header and not in_code)
    )
    excluded_by_keyword = not is_main and (
        parent.is_furniture or (has_boilerplate_keyword and not in_code)
    )
    element.is_surely_furniture = (
        is_hidden or is_comment or tag in _BOILERPLATE_TAGS or excluded_by_position
    )
    element.is_furniture = element.is_surely_furniture or excluded_by_keyword
    element.is_content = tag in ("article", "main") or not words.isdisjoint(
        _CONTENT_KEYWORDS
    )
    element.in_content = parent.in_content or element.is_content
    element.in_link = parent.in_link or (tag == "a" and "href" in attributes)


def _find_best_container(page: _Page) -> _Element:
    """Score all elements and return the highest-scoring one, breaking ties by document order."""
    for block in page.blocks:
        owner = block.owner
        text_length = len(block.text)
        visible_chars = block.visible_chars()
        owner.chars += visible_chars
        owner.link_chars += block.link_chars
        owner.heading_chars += visible_chars * (owner.tag in _HEADING_TAGS)
        owner.has_prose |= block.is_prose()
        comma_count = sum(map(block.text.count, ",،、，"))
        block_score = (1 + comma_count + min(text_length / 100, 3)) * min(
            text_length / _MIN_PARAGRAPH_CHARS, 1
        ) ** 2
        ancestor = owner.parent if owner.tag in _PARAGRAPH_TAGS else owner
        for weight in _ANCESTOR_WEIGHTS:
            ancestor.points += block_score * weight
            if (ancestor := ancestor.parent) is None:
                break
    for element in reversed(page.elements[1:]):
        element.parent.chars += element.chars
        element.parent.link_chars += element.link_chars
        element.parent.heading_chars += element.heading_chars
        element.parent.has_prose |= element.has_prose
    return max(page.elements, key=_Element.score)


def _select_article_elements(page: _Page, best: _Element) -> list[_Element]:
    """Return the best container and any siblings that belong to the same article."""
    # A list, table or quotation is only part of an article, so move up to its container.
    while best.parent and (best.tag in _GROUPING_TAGS or best.tag in _PARAGRAPH_TAGS):
        best = best.parent
    min_score = max(_SIBLING_SCORE_RATIO * best.score(), 1.0)
    # An enclosing <article> element defines the article's boundaries.
    if best.article:
        return [best.article]
    # Move up through wrappers that add no text, and score each element by the best in its subtree.
    while best.parent and best.parent.chars == best.chars and best.parent.tag != "form":
        best = best.parent
    subtree_scores = {element: element.earned() for element in page.elements}
    for element in reversed(page.elements[1:]):
        subtree_scores[element.parent] = max(
            subtree_scores[element.parent], subtree_scores[element]
        )

    def belongs_to_article(sibling: _Element) -> bool:
        if sibling.is_clutter() or sibling.link_density() >= _PROSE_LINK_DENSITY:
            return False
        is_prose = sibling.tag in _PARAGRAPH_TAGS or sibling.tag in _GROUPING_TAGS
        return (
            is_prose
            or sibling.heading_chars == sibling.chars
            or subtree_scores[sibling] >= min_score
        )

    siblings = (element for element in page.elements if element.parent is best.parent)
    return [
        element
        for element in siblings
        if element is best or belongs_to_article(element)
    ]
