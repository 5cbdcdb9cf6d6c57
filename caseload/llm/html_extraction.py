"""Main content extraction from web pages using tag-path ratios.

Based on Wu et al., "Web News Extraction via Path Ratios" (2013). Article blocks share a few
root-to-leaf tag paths, and those paths contain long, heavily punctuated text. For each page:

1. Aggregate text length and punctuation count by path, and compute ratios per block and per
   parent element.
2. Smooth each ratio over the path tree, so that a headline or a short list is boosted by
   adjacent paragraphs.
3. Combine the ratios into a single score.
4. Return the blocks of all paths that score above a threshold.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.llm.documents import sanitize_text
from caseload.llm.markup import HEADING_TAGS, Element, Page, is_hidden, parse_page

# Tags and ARIA roles that indicate boilerplate rather than article content.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
# Class or id words that indicate boilerplate, unless paired with a layout word ("has-sidebar").
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb"
    " breadcrumbs comment commentlist comments consent cookie cookies copyright disqus foot footer"
    " gdpr header masthead menu modal nav navbar navigation newsletter notice pagination popup"
    " promo recommended related replies reply share sharing side sidebar signup social sponsor"
    " sponsored subscribe toolbar widget".split()
)
_LAYOUT_WORDS = frozenset("and category has no tag with without".split())
# Tags, roles and class or id words that indicate the main content.
_ARTICLE_WORDS = frozenset("article entry post story".split())
_CONTENT_WORDS = _ARTICLE_WORDS | {"content", "main"}
# Tags that structure prose rather than page layout.
_PROSE_TAGS = HEADING_TAGS | frozenset(
    "blockquote caption dd details dl dt figcaption figure hgroup li ol p pre summary ul".split()
)
_TABLE_TAGS = frozenset("table tbody td tfoot th thead tr".split())
_PUNCTUATION = re.compile(
    "[.,;:!?\u060c\u061f\u0964\u2026\u3001\u3002\uff01\uff0c\uff1f]"
)

# Smoothing decay factors per edge of the path tree: within prose, between the containers of an
# article, and between page regions.
_WITHIN_PROSE = 0.97
_WITHIN_ARTICLE = 0.9
_BETWEEN_REGIONS = 0.3
# Prior weights for a path's ratios: inside the page's only article, inside a container marked as
# content, near a headline, and near a headline that matches the page title.
_IN_ARTICLE = 100
_IN_CONTENT = 4
_BY_HEADLINE = 4
_BY_TITLE = 32
# Fraction of the headline weight that propagates into repeated containers below it.
_SERIES_DECAY = 0.1


def extract_main_text(pages: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Add a ``text`` column with the article blocks from ``html``, separated by blank lines.

    A path is kept if its score is at least ``threshold`` times the highest score. Character
    references are decoded and whitespace is collapsed. Pages that are null, empty or have no
    article yield an empty string. Rows are processed independently, without a shuffle.
    """

    @F.arrow_udf("string")
    def extract(htmls: pa.Array) -> pa.Array:
        return pa.array(
            (extract_page_text(html.as_py(), threshold) for html in htmls), pa.string()
        )

    return pages.withColumn("text", extract(sanitize_text("html")))


def extract_page_text(html: str, threshold: float = 0.5) -> str:
    """Extract the article text from a single page."""
    page = parse_page(html, _looks_like_boilerplate)
    paths, path_ids = _build_tag_paths(page)
    length_ratios = _smooth_ratios(paths, [path.ratio(path.chars) for path in paths])
    punct_ratios = _smooth_ratios(
        paths, [path.ratio(path.marks + path.chars / 200) for path in paths]
    )
    scores = [
        math.sqrt(length * punct) for length, punct in zip(length_ratios, punct_ratios)
    ]
    min_score = threshold * max(scores)
    is_content = [path.passes(score, min_score) for path, score in zip(paths, scores)]
    return "\n\n".join(
        block.text for block in page.blocks if is_content[path_ids[block.element]]
    )


@dataclass
class _TagPath:
    """Text statistics for the elements that share a tag path from the body."""

    parent: int
    tag: str
    is_furniture: bool = False
    in_article: bool = False
    is_marked: bool = False
    is_headline: bool = False
    prior: float = 1.0
    elements: int = 0
    blocks: int = 0
    chars: int = 0
    link_chars: int = 0
    marks: int = 0
    holders: set[int] = field(default_factory=set)

    @property
    def is_eligible(self) -> bool:
        return not self.is_furniture and (
            self.chars >= self.link_chars or self.tag in HEADING_TAGS
        )

    def ratio(self, total: float) -> float:
        """Return the geometric mean of ``total`` per block and per parent, scaled by the prior.

        Articles have many long blocks per parent, whereas teasers and comments have only one.
        """
        if not (self.blocks and self.is_eligible):
            return 0.0
        return self.prior * total / math.sqrt(self.blocks * len(self.holders))

    def passes(self, score: float, min_score: float) -> bool:
        """Return whether the path is content. The headline may be two regions from its text."""
        discount = _BETWEEN_REGIONS**2 if self.is_headline else 1
        return self.is_eligible and score > 0 and score >= min_score * discount


def _build_tag_paths(page: Page) -> tuple[list[_TagPath], list[int]]:
    """Return the page's tag paths (parents first) and the path index of each element."""
    is_boilerplate = _flag_boilerplate(page)
    regions = _find_anonymous_regions(page)
    headline_idx, headline_weight = _find_headline(page, is_boilerplate)
    is_boilerplate = _flag_secondary_articles(page, is_boilerplate, headline_idx)
    container_idx = _find_headline_container(page, is_boilerplate, headline_idx)
    paths = [_TagPath(-1, "body")]
    path_ids = [0]
    path_id_by_key = {}
    for idx, element in enumerate(page.elements[1:], 1):
        parent = path_ids[element.parent]
        has_content_hint = _looks_like_content(element)
        is_article = _is_article(element) or (has_content_hint and idx == container_idx)
        in_article = paths[parent].in_article or is_article
        signature = (
            idx if idx in regions and not in_article else _element_signature(element)
        )
        key = (parent, element.tag, signature, is_boilerplate[idx], in_article)
        if key not in path_id_by_key:
            path_id_by_key[key] = len(paths)
            paths.append(
                _TagPath(
                    parent,
                    element.tag,
                    is_boilerplate[idx],
                    in_article,
                    has_content_hint,
                )
            )
        path_ids.append(path_id_by_key[key])
        paths[path_id_by_key[key]].elements += 1
    for block in page.blocks:
        path = paths[path_ids[block.element]]
        path.blocks += 1
        path.chars += len(block.text) - block.link_chars
        path.link_chars += block.link_chars
        path.marks += len(_PUNCTUATION.findall(block.text))
        path.holders.add(page.elements[block.element].parent)
    _set_priors(paths, path_ids[container_idx], headline_weight)
    paths[path_ids[headline_idx]].is_headline = (
        container_idx > 0 or headline_weight == _BY_TITLE
    )
    return paths, path_ids


def _find_headline(page: Page, is_boilerplate: list[bool]) -> tuple[int, float]:
    """Return the headline's element index and the prior weight for paths near it.

    Prefer a heading that matches most of the title, then the longest ``h1``, then the body.
    """
    title = page.properties.get("title", "")
    candidates = []
    for element_idx, text, _ in page.blocks:
        tag = page.elements[element_idx].tag
        if tag in HEADING_TAGS and not is_boilerplate[element_idx]:
            if 2 * len(text) > len(title) and text in title:
                candidates.append((_BY_TITLE, tag == "h1", len(text), -element_idx))
            elif tag == "h1":
                candidates.append((_BY_HEADLINE, True, len(text), -element_idx))
    weight, *_, negated_idx = max(candidates, default=(1, 0))
    return -negated_idx, weight


def _find_text_elements(page: Page, is_boilerplate: list[bool]) -> set[int]:
    """Return the indices of elements with a text block, excluding headings and boilerplate."""
    indices = {block.element for block in page.blocks}
    return {
        idx
        for idx in indices
        if not is_boilerplate[idx] and page.elements[idx].tag not in HEADING_TAGS
    }


def _find_headline_container(
    page: Page, is_boilerplate: list[bool], headline_idx: int
) -> int:
    """Return the index of the headline's nearest ancestor that also contains other text."""
    text_counts = _subtree_totals(
        page, [(idx, 1) for idx in _find_text_elements(page, is_boilerplate)]
    )
    ancestor = max(page.elements[headline_idx].parent, 0)
    while ancestor and not text_counts[ancestor]:
        ancestor = page.elements[ancestor].parent
    return ancestor


def _flag_secondary_articles(
    page: Page, is_boilerplate: list[bool], headline_idx: int
) -> list[bool]:
    """Flag all articles except the headline's as boilerplate, as they are comments or teasers.

    Skipped if the headline's article has no text of its own, as in a live blog.
    """
    article_ids = [0]
    for idx, element in enumerate(page.elements[1:], 1):
        article_ids.append(
            idx if element.tag == "article" else article_ids[element.parent]
        )
    main_article = article_ids[headline_idx]
    if not main_article or main_article not in {
        article_ids[idx] for idx in _find_text_elements(page, is_boilerplate)
    }:
        return is_boilerplate
    return [
        flagged or article not in (0, main_article)
        for flagged, article in zip(is_boilerplate, article_ids)
    ]


def _set_priors(
    paths: list[_TagPath], container_path_id: int, headline_weight: float
) -> None:
    """Set priors that boost paths marked up as content and paths near the headline.

    Content markup is ignored on repeated containers, such as teasers and comments.
    """
    markup_weights = [1.0] * len(paths)
    proximity_weights = [0.0] * len(paths)
    proximity_weights[container_path_id] = headline_weight
    for idx, path in enumerate(paths[1:], 1):
        weight = (
            _IN_ARTICLE if path.in_article else _IN_CONTENT if path.is_marked else 1
        )
        markup_weights[idx] = max(
            markup_weights[path.parent], weight if path.elements == 1 else 1
        )
        is_repeated = path.elements > 1 and path.tag not in _PROSE_TAGS
        proximity_weights[idx] += proximity_weights[path.parent] * (
            _SERIES_DECAY if is_repeated else 1
        )
    for path, markup_weight, proximity_weight in zip(
        paths, markup_weights, proximity_weights
    ):
        path.prior = (
            markup_weight
            if path.tag in HEADING_TAGS
            else markup_weight * max(proximity_weight, 1)
        )


def _smooth_ratios(paths: list[_TagPath], ratios: list[float]) -> list[float]:
    """Propagate ratios through the path tree with per-edge decay, keeping each path's maximum."""
    smoothed = list(ratios)
    for idx in range(len(paths) - 1, 0, -1):
        parent = paths[idx].parent
        smoothed[parent] = max(
            smoothed[parent], smoothed[idx] * _decay_factor(paths, idx, upward=True)
        )
    for idx in range(1, len(paths)):
        inherited = smoothed[paths[idx].parent] * _decay_factor(
            paths, idx, upward=False
        )
        smoothed[idx] = max(smoothed[idx], inherited)
    return smoothed


def _decay_factor(paths: list[_TagPath], path_id: int, upward: bool) -> float:
    """Return the decay factor for the edge between a path and its parent.

    Tables count as prose only downward: a table belongs to the surrounding text, but text in one
    cell says little about the other cells.
    """
    path = paths[path_id]
    if path.tag in _PROSE_TAGS or (path.tag in _TABLE_TAGS and not upward):
        return _WITHIN_PROSE
    if paths[path.parent].in_article or (upward and path.elements > 1):
        return _WITHIN_ARTICLE
    return _BETWEEN_REGIONS


def _is_article(element: Element) -> bool:
    return (
        element.tag == "article" or element.attributes.get("itemprop") == "articleBody"
    )


def _element_signature(element: Element) -> str:
    """Return the element's classes and id, stripping id digits so that repeated elements match."""
    if not element.attributes:
        return ""
    normalized_id = re.sub(r"\d+", "", element.attributes.get("id", ""))
    return f"{element.attributes.get('class', '')} {normalized_id}".strip()


def _split_identifier(name: str) -> set[str]:
    return {word.lower() for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", name)}


def _looks_like_content(element: Element) -> bool:
    hints = {
        element.tag,
        element.attributes.get("role"),
        *_split_identifier(_element_signature(element)),
    }
    return not _CONTENT_WORDS.isdisjoint(hints)


def _looks_like_boilerplate(element: Element) -> bool:
    if (
        element.tag in _BOILERPLATE_TAGS
        or element.attributes.get("role") in _BOILERPLATE_ROLES
    ):
        return True
    custom_tag = [element.tag] if "-" in element.tag else []
    for words in map(
        _split_identifier, custom_tag + _element_signature(element).split()
    ):
        if words & _BOILERPLATE_WORDS and not words & _LAYOUT_WORDS:
            return element.tag not in HEADING_TAGS or "class" in element.attributes
    return False


def _is_article_header(element: Element, parent: Element) -> bool:
    hints = {element.tag, *_split_identifier(_element_signature(element))} & (
        _BOILERPLATE_WORDS | _BOILERPLATE_TAGS
    )
    if hints != {"header"} or is_hidden(element.attributes):
        return False
    return not _ARTICLE_WORDS.isdisjoint(
        {parent.tag, *_split_identifier(_element_signature(parent))}
    )


def _flag_boilerplate(page: Page) -> list[bool]:
    """Flag boilerplate elements (menus, footers, comments, etc.) and their descendants.

    An element containing ``main``, or a headline and most of the text, is treated as a wrapper
    regardless of its name. Headings in an article's own header are not flagged.
    """
    elements = page.elements
    char_counts = _subtree_totals(
        page, [(block.element, len(block.text)) for block in page.blocks]
    )
    main_counts, h1_counts = (
        _subtree_totals(
            page,
            [(idx, 1) for idx, element in enumerate(elements) if element.tag == tag],
        )
        for tag in ("main", "h1")
    )
    is_boilerplate, in_header = [False], [False]
    for idx, element in enumerate(elements[1:], 1):
        parent = elements[element.parent]
        is_wrapper = main_counts[idx] or (
            h1_counts[idx]
            and 2 * char_counts[idx] > char_counts[0]
            and element.tag != "header"
        )
        parent_flagged = is_boilerplate[element.parent]
        flagged = is_hidden(element.attributes) or (
            not is_wrapper and _looks_like_boilerplate(element)
        )
        opens_header = (
            flagged and not parent_flagged and _is_article_header(element, parent)
        )
        in_header.append(opens_header or (in_header[element.parent] and not flagged))
        is_boilerplate.append(
            (parent_flagged or flagged)
            and not (in_header[idx] and element.tag in HEADING_TAGS)
        )
    return is_boilerplate


def _find_anonymous_regions(page: Page) -> set[int]:
    """Find classless sibling containers where at least one contains multiple blocks.

    These regions are distinguished by position rather than by signature.
    """
    block_counts = _subtree_totals(page, [(block.element, 1) for block in page.blocks])
    container_parents = {
        idx: element.parent
        for idx, element in enumerate(page.elements)
        if element.tag in ("div", "td") and "class" not in element.attributes
    }
    multi_block_counts = Counter(
        parent for idx, parent in container_parents.items() if block_counts[idx] > 1
    )
    return {
        idx for idx, parent in container_parents.items() if multi_block_counts[parent]
    }


def _subtree_totals(page: Page, element_counts: list[tuple[int, int]]) -> list[int]:
    totals = [0] * len(page.elements)
    for element_idx, count in element_counts:
        totals[element_idx] += count
    for idx in range(len(totals) - 1, 0, -1):
        totals[page.elements[idx].parent] += totals[idx]
    return totals
