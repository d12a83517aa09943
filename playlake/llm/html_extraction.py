"""Extract a web page's main text by scoring the containers in its element tree."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, length

from playlake.llm.html_tree import HEADING_TAGS, Block, Element, parse_page

# Elements and ARIA roles that contain no article text.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer iframe label menu nav noscript object script select style svg "
    "template textarea title video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split()
)
# Class or id tokens that usually indicate boilerplate, and modifiers that only describe layout state.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "footer header masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo "
    "related replies share sharing sidebar social sponsor sponsored subscribe toolbar".split()
)
_MODIFIER_WORDS = frozenset("and category has no tag with without".split())
_NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_COMMAS = ",\N{ARABIC COMMA}\N{IDEOGRAPHIC COMMA}\N{FULLWIDTH COMMA}"

_CONTAINER_TAGS = frozenset("article body center div form main section td".split())
_LINK_LIST_TAGS = frozenset("div ol section table ul".split())
# The fraction of a paragraph's points added to each ancestor container, nearest first.
_ANCESTOR_WEIGHTS = (1.0, 0.6, 0.4, 0.25)
_CHARACTERS_PER_POINT = 40
_MAX_MASTHEAD_CHARS = 150
_MAIN_BONUS = 3.0
_MIN_SIBLING_SCORE_RATIO = 0.2
_LINK_LIST_DENSITY = 0.5


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add the ``text`` that ``extract_article_text`` finds in each row's ``html``, and its length as ``n_chars``.

    Rows are processed independently, without a shuffle. Null or empty HTML yields an empty string,
    and invalid UTF-8 bytes are decoded as the replacement character.
    """

    @arrow_udf("string")
    def extract_text_udf(html_batch: pa.Array) -> pa.Array:
        html_bytes = html_batch.cast(pa.large_binary()).fill_null(b"")
        return pa.array(
            [
                extract_article_text(html.as_py().decode("utf-8-sig", "replace"))
                for html in html_bytes
            ],
            pa.string(),
        )

    return pages.withColumn("text", extract_text_udf("html")).withColumn(
        "n_chars", length("text").cast("long")
    )


def extract_article_text(html: str) -> str:
    """Return the article text in document order, with character references decoded and whitespace collapsed.

    Boilerplate such as menus, notices and comments is removed first. Each remaining paragraph is scored
    by length and comma count. Scores propagate to ancestor containers, whose totals are discounted by
    link density. The top container is selected along with its qualifying siblings and the rest of any
    enclosing ``<article>``. Within that selection, only link lists are dropped.
    """
    elements, blocks = parse_page(html)
    paragraphs = _build_paragraphs(elements, blocks)
    stats = _score_elements(elements, paragraphs)
    if not stats:
        return ""
    selected = _expand_to_siblings(
        _select_best_container(elements, stats), elements, stats
    )
    link_lists = _find_link_lists(elements, stats)
    for element in elements:
        if element.parent in selected and element not in link_lists:
            selected.add(element)
    return " ".join(
        paragraph.text for paragraph in paragraphs if paragraph.holder in selected
    )


@dataclass(frozen=True)
class _Paragraph:
    holder: Element
    text: str
    linked: int

    def points(self) -> float:
        return len(self.text) / _CHARACTERS_PER_POINT + sum(
            map(self.text.count, _COMMAS)
        )


@dataclass
class _ElementStats:
    points: float = 0.0
    characters: int = 0
    linked: int = 0

    def link_density(self) -> float:
        return self.linked / max(self.characters, 1)

    def score(self) -> float:
        return self.points * (1 - self.link_density())


def _is_main(element: Element) -> bool:
    return (
        element.tag in ("article", "main") or element.attributes.get("role") == "main"
    )


def _is_boilerplate(element: Element) -> bool:
    attributes = element.attributes
    if element.tag in _BOILERPLATE_TAGS or attributes.get("role") in _BOILERPLATE_ROLES:
        return True
    style = (attributes.get("style") or "").replace(" ", "").lower()
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or "display:none" in style
    )


def _is_likely_boilerplate(element: Element) -> bool:
    if element.tag == "form":
        return True
    if not element.attributes or element.tag in HEADING_TAGS:
        return False
    names = f"{element.attributes.get('class') or ''} {element.attributes.get('id') or ''}".split()
    token_sets = (
        {token.lower() for token in _NAME_TOKEN_PATTERN.findall(name)} for name in names
    )
    return any(
        tokens & _BOILERPLATE_WORDS and not tokens & _MODIFIER_WORDS
        for tokens in token_sets
    )


def _find_content_wrappers(
    elements: list[Element], blocks: list[Block]
) -> set[Element | None]:
    """Find the elements that wrap the main content. Some sites use a form, or a container named after its sidebar."""
    h1_ancestors: set[Element | None] = set()
    text_lengths: Counter[Element | None] = Counter()
    for block in blocks:
        text_lengths[block.holder] += sum(
            len(text)
            for element, text in block.pieces
            if element.tag not in _BOILERPLATE_TAGS
        )
    for element in reversed(elements):
        text_lengths[element.parent] += text_lengths[element]
        if element.tag == "h1" or element in h1_ancestors:
            h1_ancestors.add(element.parent)

    main_elements = {element for element in elements if _is_main(element)}
    wrappers: set[Element | None] = {
        element
        for element in main_elements
        if element.tag != "article" or element in h1_ancestors
    }
    if not main_elements:
        wrappers = {
            element
            for element in h1_ancestors
            if text_lengths[element] > max(text_lengths[None] / 2, _MAX_MASTHEAD_CHARS)
        }
    for element in reversed(elements):
        if element in wrappers:
            wrappers.add(element.parent)
    return wrappers


def _find_boilerplate(
    elements: list[Element], wrappers: set[Element | None]
) -> set[Element]:
    """Find the elements whose text should be excluded. Headings in an article's own header are kept."""
    dropped = set()
    in_main = set()
    in_code = set()
    bylines = set()
    for element in elements:
        if _is_main(element) or element.parent in in_main:
            in_main.add(element)
        if element.tag in ("pre", "code") or element.parent in in_code:
            in_code.add(element)
        likely_boilerplate = (
            element not in wrappers
            and element not in in_code
            and _is_likely_boilerplate(element)
        )
        if likely_boilerplate or element.parent in dropped or _is_boilerplate(element):
            dropped.add(element)
        elif element.tag == "header" or (
            element.parent in bylines and element.tag not in HEADING_TAGS
        ):
            (bylines if element in in_main else dropped).add(element)
    return dropped | bylines


def _build_paragraphs(elements: list[Element], blocks: list[Block]) -> list[_Paragraph]:
    boilerplate = _find_boilerplate(elements, _find_content_wrappers(elements, blocks))
    links = set()
    for element in elements:
        if element.parent in links or (
            element.tag == "a" and "href" in element.attributes
        ):
            links.add(element)
    paragraphs = []
    for block in blocks:
        fragments = [
            (element, text)
            for element, text in block.pieces
            if element not in boilerplate
        ]
        if text := " ".join("".join(text for _, text in fragments).split()):
            link_text = " ".join(
                " ".join(
                    text for element, text in fragments if element in links
                ).split()
            )
            paragraphs.append(
                _Paragraph(block.holder, text, min(len(link_text), len(text)))
            )
    return paragraphs


def _score_elements(
    elements: list[Element], paragraphs: list[_Paragraph]
) -> defaultdict[Element, _ElementStats]:
    nearest_container: dict[Element | None, Element | None] = {None: None}
    for element in elements:
        nearest_container[element] = (
            element
            if element.tag in _CONTAINER_TAGS
            else nearest_container[element.parent]
        )

    stats: defaultdict[Element, _ElementStats] = defaultdict(_ElementStats)
    for paragraph in paragraphs:
        stats[paragraph.holder].characters += len(paragraph.text)
        stats[paragraph.holder].linked += paragraph.linked
        container = nearest_container[paragraph.holder]
        points = paragraph.points()
        for weight in _ANCESTOR_WEIGHTS:
            if container:
                stats[container].points += weight * points
                container = nearest_container[container.parent]
    for element in reversed(elements):
        if element.parent and element in stats:
            stats[element.parent].characters += stats[element].characters
            stats[element.parent].linked += stats[element].linked
    return stats


def _select_best_container(
    elements: list[Element], stats: defaultdict[Element, _ElementStats]
) -> Element:
    best = max(
        elements,
        key=lambda element: stats[element].score()
        * (_MAIN_BONUS if _is_main(element) else 1),
    )
    article = best
    while article and article.tag != "article":
        article = article.parent
    best = article or best
    # Move up through wrappers that contain no other text, since the relevant siblings are outside them.
    while (
        best.parent
        and not _is_main(best)
        and stats[best.parent].characters == stats[best].characters
    ):
        best = best.parent
    return best


def _expand_to_siblings(
    best: Element, elements: list[Element], stats: defaultdict[Element, _ElementStats]
) -> set[Element]:
    def should_include(sibling: Element) -> bool:
        if stats[sibling].link_density() > _LINK_LIST_DENSITY:
            return False
        meets_threshold = (
            stats[sibling].score() >= _MIN_SIBLING_SCORE_RATIO * stats[best].score()
        )
        if _is_main(best):
            return meets_threshold and sibling.tag == best.tag
        css_class = best.attributes.get("class")
        same_tag_and_class = bool(css_class) and (
            sibling.tag,
            sibling.attributes.get("class"),
        ) == (best.tag, css_class)
        return (
            meets_threshold or same_tag_and_class or sibling.tag not in _CONTAINER_TAGS
        )

    return {
        best,
        *(
            element
            for element in elements
            if element.parent is best.parent and should_include(element)
        ),
    }


def _find_link_lists(
    elements: list[Element], stats: defaultdict[Element, _ElementStats]
) -> set[Element]:
    """Find containers that are mostly links. Nested link lists do not count toward an ancestor's link density."""
    link_lists: set[Element] = set()
    link_list_stats: defaultdict[Element | None, _ElementStats] = defaultdict(
        _ElementStats
    )
    for element in reversed(elements):
        total = stats[element]
        excluded = link_list_stats[element]
        remaining = _ElementStats(
            characters=total.characters - excluded.characters,
            linked=total.linked - excluded.linked,
        )
        if (
            element.tag in _LINK_LIST_TAGS
            and remaining.link_density() > _LINK_LIST_DENSITY
        ):
            link_lists.add(element)
            excluded = total
        link_list_stats[element.parent].characters += excluded.characters
        link_list_stats[element.parent].linked += excluded.linked
    return link_lists
