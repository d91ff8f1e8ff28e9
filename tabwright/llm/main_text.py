"""Main content extraction: select a page's article blocks, given its site's template."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping
from itertools import accumulate, chain

from tabwright.llm.page_outline import (
    BOILERPLATE_TAGS,
    HEADING_TAGS,
    Element,
    PageOutline,
)

# Comment section headings in English, German, French and Spanish.
_COMMENT_HEADING_PATTERN = re.compile(
    r"(\d+ )?((reader |user )?comments?|replies|leave a (comment|reply)"
    r"|kommentare?|commentaires?|comentarios?)\W*\d*\W*",
    re.IGNORECASE,
)
_MAX_BYLINE_LENGTH = 60


def get_subtree_digests(page: PageOutline) -> list[int]:
    """Return the distinct digests of elements that contain text outside known boilerplate."""
    offsets = _compute_cumulative_lengths(page, _find_boilerplate(page))
    return sorted(
        {
            element.digest
            for element in page.elements
            if offsets[element.end] > offsets[element.start]
        }
    )


def extract_article_text(page: PageOutline, template: Mapping[int, bool]) -> str:
    """Return the text of the article's blocks, given the digests of the site's recurring subtrees.

    ``template`` maps each digest to whether the subtree appears on nearly every page. If it does
    not, a plain paragraph inside the article is kept, since articles may quote the same sentence.
    Link blocks are kept only inside an ``article`` element.
    """
    recurring = [element for element in page.elements if element.digest in template]
    removed = _find_boilerplate(page) + [
        element for element in recurring if template[element.digest]
    ]
    heading_starts = {
        element.start for element in recurring if element.tag in HEADING_TAGS
    }
    threads = _find_comment_threads(page)
    offsets = _compute_cumulative_lengths(page, removed, count_links=False)
    for first, *rest in threads:
        # A thread that follows some prose and a recurring heading is the site's comment section.
        if first.start - 1 in heading_starts and offsets[first.start - 1]:
            removed += [first, *rest]
    widgets = [
        *(element for element in page.elements if element.start in heading_starts),
        *chain(*threads),
    ]
    ignored = removed + [element for element in widgets if not element.holds_content]
    containers = _find_semantic_containers(page, removed) or _infer_content_container(
        page, ignored
    )
    content_mask = _build_block_mask(page, containers)
    for element in recurring:
        is_quoted = (
            not element.attributes
            and element.tag != "div"
            and content_mask[element.start]
        )
        if not is_quoted and not element.holds_content:
            removed.append(element)
    removed_mask = _build_block_mask(page, removed)
    keep_links = any(container.tag == "article" for container in containers)
    return "\n\n".join(
        block.text
        for i, block in enumerate(page.blocks)
        if (content_mask[i] or not containers)
        and not removed_mask[i]
        and (keep_links or not block.is_links)
    )


def _find_boilerplate(page: PageOutline) -> list[Element]:
    """Return comment sections and elements marked as boilerplate, except article wrappers."""
    offsets = _compute_cumulative_lengths(page, [])

    def is_wrapper(element: Element) -> bool:
        has_most_text = (
            2 * (offsets[element.end] - offsets[element.start]) > offsets[-1]
        )
        may_wrap = element.tag == "form" or element.tag not in BOILERPLATE_TAGS
        return element.holds_content and (
            element.tag in ("article", "main") or (may_wrap and has_most_text)
        )

    def is_comment_section(element: Element) -> bool:
        first_block = page.blocks[element.start]
        return (
            first_block.tag in HEADING_TAGS
            and not element.holds_content
            and _COMMENT_HEADING_PATTERN.fullmatch(first_block.text)
        )

    return [
        element
        for element in page.elements
        if (element.is_furniture and not is_wrapper(element))
        or is_comment_section(element)
    ]


def _find_semantic_containers(
    page: PageOutline, removed: list[Element]
) -> list[Element]:
    """Return ``article`` elements with a headline, falling back to large ones, then to ``main``."""
    offsets = _compute_cumulative_lengths(page, removed)
    lengths = {
        element: offsets[element.end] - offsets[element.start]
        for element in page.elements
    }
    if articles := [
        element
        for element in page.elements
        if element.tag == "article" and lengths[element]
    ]:
        max_length = max(map(lengths.get, articles))
        with_headline = [element for element in articles if element.holds_content]
        return with_headline or [
            element for element in articles if 3 * lengths[element] >= max_length
        ]
    return [
        element
        for element in page.elements
        if element.tag == "main" and lengths[element]
    ]


def _infer_content_container(
    page: PageOutline, ignored: list[Element]
) -> list[Element]:
    """Return the smallest element containing the headline and half of the page's prose, if any.

    Without a headline, the search starts from the element with the most paragraph text and
    requires 90% of the prose. Links and ``ignored`` elements do not count as prose.
    """
    offsets = _compute_cumulative_lengths(page, ignored, count_links=False)

    def prose_length(element: Element) -> int:
        return offsets[element.end] - offsets[element.start]

    paragraph_lengths = Counter()
    for element in page.elements:
        paragraph_lengths[element.parent] += prose_length(element) * (
            element.tag == "p"
        )
    if headline := next(
        (
            element
            for element in page.elements
            if element.tag == "h1" and prose_length(element)
        ),
        None,
    ):
        container = headline.parent
        min_length = (offsets[-1] + prose_length(headline) + 1) / 2
    else:
        container = max(paragraph_lengths, key=paragraph_lengths.get, default=None)
        min_length = 0.9 * offsets[-1] + 1
    while container and container.parent and prose_length(container) < min_length:
        container = container.parent
    return [container] if container and container.parent else []


def _find_comment_threads(page: PageOutline) -> list[list[Element]]:
    """Return groups of same-tag, same-class siblings that start with a short non-heading line."""
    sibling_groups = defaultdict(list)
    for element in page.elements:
        first_block = page.blocks[element.start]
        has_byline = (
            first_block.tag not in HEADING_TAGS
            and len(first_block.text) <= _MAX_BYLINE_LENGTH
        )
        if (
            has_byline
            and element.end - element.start > 1
            and element.tag != "tr"
            and not element.holds_content
        ):
            sibling_groups[
                element.parent, element.tag, element.attributes.get("class")
            ].append(element)
    return [siblings for siblings in sibling_groups.values() if len(siblings) > 1]


def _build_block_mask(page: PageOutline, elements: Iterable[Element]) -> list[bool]:
    """Return a boolean mask of the blocks that lie inside any of the elements."""
    mask, max_end = [False] * len(page.blocks), 0
    for start, end in sorted((element.start, element.end) for element in elements):
        start = max(start, max_end)
        max_end = max(end, max_end)
        mask[start:max_end] = [True] * (max_end - start)
    return mask


def _compute_cumulative_lengths(
    page: PageOutline, removed: Iterable[Element], count_links: bool = True
) -> list[int]:
    """Return the cumulative character count of the page's blocks, excluding removed blocks."""
    lengths = (
        0 if is_removed or (block.is_links and not count_links) else len(block.text)
        for block, is_removed in zip(
            page.blocks, _build_block_mask(page, removed), strict=True
        )
    )
    return list(accumulate(lengths, initial=0))
