"""Extract the article text from a parsed page by removing site templates and boilerplate."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping

from tastemill.llm.kernels.outline import (
    HEADING_TAGS,
    HINT,
    PROSE_TAGS,
    Block,
    Element,
    Page,
    text_hash,
)

# Tags that hold article content, and those whose text may legitimately repeat across articles.
_CONTENT_TAGS = PROSE_TAGS | {"td", "th"}
_LABEL_TAGS = HEADING_TAGS | {"caption", "dd", "dt", "li", "td", "th", "tr"}

# Boilerplate markers that sites also put on the element wrapping the whole article.
_WRAPPER_MARKS = {HINT, "form", "share", "social", "widget"}

# When locating the article, text found on every page of a host is down-weighted by this factor.
_RECURRENCE_PENALTY = 1000
_BESIDE_TITLE_WEIGHT, _HINTED_WEIGHT = 3, 0.25

# A sibling with no CSS class must exceed this fraction of the best score to join the article.
_PLAIN_SIBLING_SHARE = 0.1

# Link density thresholds for treating a block as navigation, outside and inside the article.
_LINKED_OUTSIDE, _LINKED_INSIDE = 0.5, 0.9

_Weights = dict[Element, float]


def hash_subtrees(page: Page) -> tuple[int, list[int]]:
    """Return a content hash for deduplication and the distinct hashes of subtrees with text."""
    boilerplate = _find_boilerplate(page, _weights(page, {}))
    content = "\n".join(
        block.text for block in page.blocks if block.element not in boilerplate
    )
    return text_hash(content), sorted(
        {node.subtree for node in page.elements[1:] if node.n_parts}
    )


def extract_article_text(
    page: Page, frequencies: Mapping[int, float], prose_threshold: float
) -> tuple[str, int]:
    """Return the article text, one block per line, and the number of template blocks removed.

    ``frequencies`` maps each recurring subtree hash to the fraction of the host's pages it is on.
    """
    weights = _weights(page, frequencies)
    boilerplate = _find_boilerplate(page, weights)
    blocks = [block for block in page.blocks if block.element not in boilerplate]
    roots = _find_article_roots(page, blocks, weights)
    article = _select_subtrees(page, roots.__contains__)
    wrappers = roots | _ancestors(next(iter(roots)))
    has_paragraphs = any(
        block.element.tag == "p" and block.element in article for block in blocks
    )

    def is_template(element: Element) -> bool:
        frequency = frequencies.get(element.subtree, 0)
        if not frequency or element in wrappers:
            return False
        is_layout = element.tag in ("div", "section") and (
            element.style or has_paragraphs
        )
        return (
            element not in article
            or is_layout
            or element.tag not in _LABEL_TAGS
            and frequency > prose_threshold
        )

    template = _select_subtrees(page, is_template)
    if all(block.element in template for block in blocks if block.element in article):
        template -= article
    content = [block for block in blocks if block.element not in template]
    content = _with_lead(
        _drop_navigation_links(content, roots, article), roots, article
    )
    # A recurring heading with no content left below it belongs to a removed template section.
    while (
        len(content) > 1
        and (last := content[-1].element).tag in HEADING_TAGS
        and frequencies.get(last.subtree)
    ):
        template.add(content.pop().element)
    return "\n".join(block.text for block in content), sum(
        b.element in template for b in page.blocks
    )


def _weights(page: Page, frequencies: Mapping[int, float]) -> _Weights:
    """Compute each element's weight for article detection, penalizing recurring subtrees."""
    weights = {None: 1.0}
    for element in page.elements:
        weight = 1 / (1 + _RECURRENCE_PENALTY * frequencies.get(element.subtree, 0))
        weights[element] = min(weights[element.parent], weight)
    return weights


def _find_boilerplate(page: Page, weights: _Weights) -> set[Element]:
    """Return the elements marked up as boilerplate, except those that look like main content."""
    in_article = _select_subtrees(page, lambda element: element.tag == "article")
    text_scores, prose_counts = Counter(), Counter()
    for block in page.blocks:
        text_scores[block.element] += (
            len(block.text) * (1 - block.linked) * weights[block.element]
        )
        prose_counts[block.element] += (
            block.element.tag in _CONTENT_TAGS and block.linked < _LINKED_OUTSIDE
        )
    text_scores, prose_counts = _subtree_totals(page, text_scores), _subtree_totals(
        page, prose_counts
    )
    half_page_score = text_scores[page.elements[0]] / 2

    def is_boilerplate(element: Element) -> bool:
        if not element.marks:
            return False
        marks = element.marks - {"header"} if element in in_article else element.marks
        marks -= {HINT} if prose_counts[element] else set()
        if text_scores[element] > half_page_score:
            return bool(marks - _WRAPPER_MARKS) and not element.has_title
        return bool(marks) and not (
            element.has_title and element.tag in ("article", "main")
        )

    return _select_subtrees(page, is_boilerplate)


def _find_article_roots(
    page: Page, blocks: list[Block], weights: _Weights
) -> set[Element]:
    """Find the ``article`` or ``main`` element, or else the best container and similar siblings."""
    scores = _score_containers(page, blocks, weights)
    subtree_scores = _subtree_totals(page, scores)
    for tag in ("article", "main"):
        candidates = [
            element
            for element in page.elements
            if element.tag == tag and subtree_scores[element]
        ]
        best = max(
            candidates,
            key=lambda element: (element.has_title, subtree_scores[element]),
            default=None,
        )
        if best and (
            best.has_title
            or 4 * subtree_scores[best] >= subtree_scores[page.elements[0]]
        ):
            return {best}
    best = max(scores, key=scores.get, default=page.elements[0])
    # An article may span siblings with the same tag and style, but not adjacent table cells.
    min_score = (
        0
        if best.style or best.tag == "section"
        else scores[best] * _PLAIN_SIBLING_SHARE
    )
    sibling_key = (best.parent, best.tag, best.style) if best.tag != "td" else None
    siblings = (
        other
        for other in scores
        if (other.parent, other.tag, other.style) == sibling_key
    )
    return {best, *(other for other in siblings if scores[other] > min_score)}


def _score_containers(
    page: Page, blocks: list[Block], weights: _Weights
) -> Counter[Element]:
    """Score each container by the weighted length of the non-link text it directly contains."""
    hinted = _select_subtrees(page, lambda element: HINT in element.marks)
    title_parents = {
        block.element.parent for block in blocks if block.element.tag == "h1"
    }
    scores: Counter[Element] = Counter()
    for block in blocks:
        container = _find_container(block.element)
        weight = weights[block.element]
        if container in title_parents and block.element.tag != "h1":
            weight *= _BESIDE_TITLE_WEIGHT
        if block.element in hinted:
            weight *= _HINTED_WEIGHT
        scores[container] += len(block.text) * (1 - block.linked) * weight
    return scores


def _with_lead(
    blocks: list[Block], roots: set[Element], article: set[Element]
) -> list[Block]:
    """Return the article's blocks, plus the preceding title and lead if it has no title."""
    end = max(
        (i + 1 for i, block in enumerate(blocks) if block.element in article), default=0
    )
    root = max(roots, key=lambda element: element.has_title)

    def is_lead(block: Block) -> bool:
        is_missing_title = block.element.tag == "h1" and not root.has_title
        return is_missing_title or not (
            root.has_title or root.tag in ("article", "main")
        )

    return [
        block for block in blocks[:end] if block.element in article or is_lead(block)
    ]


def _drop_navigation_links(
    blocks: list[Block], roots: set[Element], article: set[Element]
) -> list[Block]:
    """Drop link-heavy blocks, except the article's paragraphs, headings, list items and cells.

    Without an ``article`` or ``main`` root, linked items and cells are kept only between the
    article's first and last plain-text blocks.
    """
    text_indices = [
        i
        for i, b in enumerate(blocks)
        if b.element in article and b.linked < _LINKED_INSIDE
    ]
    has_semantic_root = any(root.tag in ("article", "main") for root in roots)
    body = (
        range(len(blocks))
        if has_semantic_root
        else range(min(text_indices, default=0), max(text_indices, default=0))
    )

    def is_navigation(index: int, block: Block) -> bool:
        if block.element not in article:
            return block.linked >= _LINKED_OUTSIDE
        tag = block.element.tag
        is_content = (
            tag == "p" or tag in HEADING_TAGS or tag in _CONTENT_TAGS and index in body
        )
        return block.linked >= _LINKED_INSIDE and not is_content

    return [block for i, block in enumerate(blocks) if not is_navigation(i, block)]


def _subtree_totals(page: Page, values: Counter[Element]) -> Counter[Element]:
    """Sum the values of each element and all its descendants."""
    totals = values.copy()
    for element in reversed(page.elements[1:]):
        totals[element.parent] += totals[element]
    return totals


def _find_container(element: Element) -> Element:
    """Return the container that groups a paragraph with its siblings."""
    if element.n_parts == 1 and element.tag not in ("article", "body", "main", "td"):
        element = element.parent
    while element.tag in PROSE_TAGS:
        element = element.parent
    return element


def _select_subtrees(page: Page, predicate: Callable[[Element], bool]) -> set[Element]:
    """Return the elements that match ``predicate`` and all their descendants."""
    selected: set[Element] = set()
    for element in page.elements:
        if element.parent in selected or predicate(element):
            selected.add(element)
    return selected


def _ancestors(element: Element) -> set[Element]:
    ancestors = set()
    while element := element.parent:
        ancestors.add(element)
    return ancestors
