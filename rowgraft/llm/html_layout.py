"""Derive per-block features and boilerplate signals from a page's markup and structure."""

import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from itertools import accumulate
from math import log1p

import numpy as np

from rowgraft.llm.html_blocks import (
    ARTICLE,
    FURNITURE,
    HEADER,
    HEADING_TAGS,
    HINTED,
    MAIN,
    NAMED,
    PROSE_TAGS,
    SENTENCE_ENDS,
    TextBlock,
    Element,
    Page,
)

# The body is the marked-up article, falling back to the most text-dense part of the page. On pages
# without article markup, "stray" flags blocks whose tag is neither a text tag nor the tag holding
# the most body text.
FEATURES = tuple(
    "bias length link_share ends_sentence prose_tag headline in_body stray".split()
)
# Per-block signals from markup and structure. All but the first two are boilerplate signals.
IN_ARTICLE = "in_article"
OUTSIDE_ARTICLE = "outside_article"
LABELLED = "labelled"
BYLINE = "byline"
APPENDED = "appended"
SIGNALS = (
    IN_ARTICLE,
    OUTSIDE_ARTICLE,
    FURNITURE,
    NAMED,
    HINTED,
    LABELLED,
    BYLINE,
    APPENDED,
)

# Weight of a block's text when locating the body, keyed by its boilerplate signal.
_PROSE_WEIGHTS = {None: 1, HINTED: 0.25}
_SHORT_LINE_CHARS = 40
_DIGIT_PATTERN = re.compile(r"\d")
_OPENING_QUOTES = tuple("\"'\u201c\u2018\u201e\u00ab")
_PLAIN_TAGS = {"div", "li", "p"}
_TEXT_TAGS = PROSE_TAGS | {"caption", "dd", "dt", "figcaption", "li", "td", "th"}
# Per-level decay applied when propagating text scores to ancestors above the parent.
_DEPTH_DECAY = 0.6
_HEADLINE_BONUS = 3
# Matches whole blocks that introduce reader comments, teasers or adverts.
_BOILERPLATE_LABEL_PATTERN = re.compile(
    r"(?:(?:\d+ |readers?'? |user )?(?:comments|comentarios|commentaires|kommentare)"
    r"|\d+ (?:comment|repl(?:y|ies)|responses?)|(?:add|leave|post) a (?:comment|reply)"
    r"|(?:more|popular|recommended|related) (?:articles|posts|stories)|you (?:may|might) also like"
    r"|advertisements?|anzeige|publicidad|publicité|sponsored(?: content| links)?"
    r")(?: \(\d+\))?:?",
    re.IGNORECASE,
)


@dataclass(frozen=True)
class PageLayout:
    """Per-block ``FEATURES`` and ``SIGNALS`` matrices, and whether the page has article markup."""

    features: np.ndarray
    signs: np.ndarray
    marks_article: bool


def analyze_layout(page: Page) -> PageLayout:
    """Compute features and signals for every block, in linear time regardless of nesting depth."""
    section_headings = _find_section_headings(page)
    block_signals = _mark_appended_content(
        page, _get_boilerplate_signals(page, section_headings), section_headings
    )
    prose_lengths = [
        (len(block.text) - block.link_chars) * _PROSE_WEIGHTS.get(signal, 0)
        for block, signal in zip(page.blocks, block_signals, strict=True)
    ]
    h1_indices = (
        index for index, block in enumerate(page.blocks) if block.element.tag == "h1"
    )
    headline_index = next((index for index in h1_indices if prose_lengths[index]), -1)
    article = _find_marked_article(page, prose_lengths, headline_index)
    in_body = np.zeros(len(page.blocks), bool)
    length_by_tag = Counter()
    for body_element in (
        [article]
        if article
        else _expand_to_similar_siblings(
            page, _find_densest_element(page, prose_lengths, headline_index)
        )
    ):
        in_body[body_element.first : body_element.end] = True
    for index in np.flatnonzero(in_body):
        length_by_tag[page.blocks[index].element.tag] += prose_lengths[index]
    content_tags = _TEXT_TAGS | {tag for tag, _ in length_by_tag.most_common(1)}
    features = [
        (
            1.0,
            log1p(min(len(block.text), 1000)) / 5,
            block.link_chars / len(block.text),
            block.text.endswith(SENTENCE_ENDS),
            block.element.tag in PROSE_TAGS,
            index == headline_index,
            in_body[index],
            not article and block.element.tag not in content_tags,
        )
        for index, block in enumerate(page.blocks)
    ]
    for container in _find_trailing_boilerplate(
        page, [bool(length) for length in in_body * np.array(prose_lengths)]
    ):
        block_signals[container.first : container.end] = [APPENDED] * (
            container.end - container.first
        )
    # A HINTED signal counts once per element, so split its weight across the element's blocks.
    signal_matrix = np.zeros((len(page.blocks), len(SIGNALS)))
    hint_weights = np.zeros(len(page.blocks))
    for container in (
        el for el in page.elements if el.mark == HINTED and el.first < el.end
    ):
        hint_weights[container.first : container.end] = 1 / (
            container.end - container.first
        )
    for index, signal in enumerate(block_signals):
        in_article = in_body[index] or index == headline_index
        if signal:
            signal_matrix[index, SIGNALS.index(signal)] = (
                hint_weights[index] if signal == HINTED else 1
            )
        if article and not (in_article and signal):
            signal_matrix[
                index, SIGNALS.index(IN_ARTICLE if in_article else OUTSIDE_ARTICLE)
            ] = 1
    return PageLayout(
        np.array(features, float).reshape(-1, len(FEATURES)),
        signal_matrix,
        bool(article),
    )


def _find_section_headings(page: Page) -> set[int]:
    """Return the block indices of article section headings, even if they resemble boilerplate.

    A heading without digits qualifies if a regular heading follows in the same sibling group, or if
    the next block is long enough and mentions the heading text.
    """
    heading_groups = defaultdict(list)
    for index, block in enumerate(page.blocks[:-1]):
        tag = block.element.tag
        parent = block.element.parent
        if tag in HEADING_TAGS and page.blocks[index + 1].element.parent is parent:
            is_first_block = parent.first == index
            group_key = (
                (parent.parent, parent.tag, parent.tag != "section" and parent.classes)
                if is_first_block
                else parent
            )
            is_boilerplate = is_first_block and parent.mark in (NAMED, FURNITURE)
            heading_groups[tag, group_key].append(
                (
                    index,
                    not (
                        is_boilerplate
                        or _BOILERPLATE_LABEL_PATTERN.fullmatch(block.text)
                    ),
                )
            )

    def is_section_heading(index: int, last_regular_index: int) -> bool:
        title, next_text = (
            block.text.lower() for block in page.blocks[index : index + 2]
        )
        is_topic = (
            len(next_text) > _SHORT_LINE_CHARS and title.removesuffix("s") in next_text
        )
        return not _DIGIT_PATTERN.search(title) and (
            index < last_regular_index or is_topic
        )

    section_headings = set()
    for headings in heading_groups.values():
        last_regular_index = max(
            (index for index, is_regular in headings if is_regular), default=0
        )
        section_headings.update(
            index
            for index, _ in headings
            if is_section_heading(index, last_regular_index)
        )
    return section_headings


def _get_boilerplate_signals(
    page: Page, section_headings: set[int]
) -> list[str | None]:
    """Return the strongest boilerplate signal each block inherits from its enclosing elements.

    Article sections and wrappers around the whole article are exempt, whatever their class or id.
    """
    prefix_sums = [
        0,
        *accumulate(len(block.text) - block.link_chars for block in page.blocks),
    ]
    landmarks = (
        el for el in page.elements if el.mark in (ARTICLE, MAIN) or el.tag == "h1"
    )
    first_landmarks = {el.mark or el.tag: el for el in reversed(list(landmarks))}
    if "h1" in first_landmarks and ARTICLE in first_landmarks:
        del first_landmarks[ARTICLE]

    def is_content_container(element: Element) -> bool:
        has_most_text = (
            2 * (prefix_sums[element.end] - prefix_sums[element.first])
            > prefix_sums[-1]
        )
        has_landmark = any(
            element.first <= landmark.first < element.end
            for landmark in first_landmarks.values()
        )
        if element.mark == FURNITURE:
            return (
                element.tag in ("div", "form", "article")
                and has_most_text
                and has_landmark
            )
        section = (
            element.first in section_headings
            and page.blocks[element.first].element.parent
        )
        return section is element or (
            has_landmark and (has_most_text or element.mark == HINTED)
        )

    effective_marks: dict[Element | None, str | None] = {None: None}
    for element in page.elements:
        parent_mark = effective_marks[element.parent]
        mark = element.mark
        if mark in (FURNITURE, NAMED, HINTED) and is_content_container(element):
            mark = None
        if mark == HEADER and parent_mark is None:
            mark = FURNITURE
        effective_marks[element] = (
            parent_mark if parent_mark in (FURNITURE, NAMED) else mark or parent_mark
        )

    def get_signal(block: TextBlock) -> str | None:
        block_mark = effective_marks[block.element]
        tag = block.element.tag
        if block_mark == HEADER:
            is_lead_paragraph = tag == "p" and block.text.endswith(SENTENCE_ENDS)
            return None if is_lead_paragraph or tag in HEADING_TAGS else BYLINE
        return block_mark if block_mark in SIGNALS else None

    return list(map(get_signal, page.blocks))


def _mark_appended_content(
    page: Page, block_signals: list[str | None], section_headings: set[int]
) -> list[str | None]:
    """Also mark what is added to a story that has begun: labelled parts, and inner articles."""
    enclosing_article: dict[Element | None, Element | None] = {None: None}
    for element in page.elements:
        enclosing_article[element] = (
            element if element.tag == "article" else enclosing_article[element.parent]
        )

    updated_signals = block_signals.copy()
    sibling_articles = _find_sibling_articles(page)
    index = 0
    headline = ""
    body_started = False
    main_article = None
    while index < len(page.blocks):
        block, end = page.blocks[index], index
        article = enclosing_article[block.element]
        if updated_signals[index] not in (None, HINTED):
            index += 1
            continue
        if block.element.tag == "h1" and not headline:
            headline, body_started = block.text, False
        elif (
            _BOILERPLATE_LABEL_PATTERN.fullmatch(block.text)
            and index not in section_headings
        ) or _references_headline(block, headline):
            end = _find_labelled_section_end(page, index) if body_started else index + 1
        elif not body_started:
            body_started = (
                block.element.tag not in HEADING_TAGS
                and block.text.endswith(SENTENCE_ENDS)
            )
            main_article = article
        elif (
            main_article
            and article in sibling_articles
            and enclosing_article[article.parent] is main_article
        ):
            end = article.end
        updated_signals[index:end] = [LABELLED] * (end - index)
        index = max(end, index + 1)
    return updated_signals


def _references_headline(block: TextBlock, headline: str) -> bool:
    """Check whether a heading repeats the headline after a count or an opening quote.

    Such a heading, like "3 replies to <headline>", refers to the article but is not part of it.
    """
    if not headline or block.element.tag not in HEADING_TAGS:
        return False
    prefix, match, suffix = block.text.rpartition(headline)
    return (
        bool(match)
        and len(suffix) < 3
        and (prefix[:1].isdigit() or prefix.endswith(_OPENING_QUOTES))
    )


def _find_trailing_boilerplate(page: Page, is_prose: list[bool]) -> list[Element]:
    """Find boilerplate containers at the end of the body by structure rather than by name.

    Matches either a series of similar siblings that each start with an author line, or a single
    container with an id, no heading and only plain paragraphs, with less text than precedes it.
    """
    prose_indices = [index for index, flag in enumerate(is_prose) if flag]
    sentence_indices = [
        index
        for index in prose_indices
        if page.blocks[index].text.endswith(SENTENCE_ENDS)
    ]
    if not sentence_indices:
        return []
    children = defaultdict(list)
    for element in page.elements:
        if element.first < element.end:
            children[element.parent].append(element)
    lengths = (
        len(block.text) * flag
        for block, flag in zip(page.blocks, is_prose, strict=True)
    )
    prefix_sums = [0, *accumulate(lengths)]
    structured_indices = (
        index
        for index in prose_indices
        if page.blocks[index].element.tag not in _PLAIN_TAGS
    )
    plain_start = max(structured_indices, default=-1) + 1

    def starts_with_author(container: Element) -> bool:
        first_block = page.blocks[container.first]
        remaining_length = prefix_sums[container.end] - prefix_sums[container.first + 1]
        is_short = len(first_block.text) < min(
            _SHORT_LINE_CHARS, remaining_length
        ) and not first_block.text.endswith(SENTENCE_ENDS)
        return is_short and container.first >= plain_start

    boilerplate, container = [], page.blocks[prose_indices[-1]].element
    while container.first > sentence_indices[0]:
        siblings = [
            el
            for el in children[container.parent]
            if el.tag == container.tag and starts_with_author(el)
        ]
        if (
            container.tag in ("div", "li")
            and container in siblings
            and len(siblings) > 1
            and siblings[0].first > sentence_indices[0]
        ):
            boilerplate = siblings
        is_shorter = (
            prefix_sums[container.end] - prefix_sums[container.first]
            < prefix_sums[container.first]
        )
        if (
            container.anchor
            and container.tag in ("div", "section")
            and container.first >= plain_start
            and is_shorter
        ):
            boilerplate = [container]
        container = container.parent
    return boilerplate


def _find_sibling_articles(page: Page) -> set[Element]:
    """Return the ``<article>`` elements that share a parent with another ``<article>``.

    Comments and teasers come in groups, whereas a single nested article may be the main content.
    """
    articles = [element for element in page.elements if element.tag == "article"]
    count_by_parent = Counter(article.parent for article in articles)
    return {article for article in articles if count_by_parent[article.parent] > 1}


def _find_labelled_section_end(page: Page, label_index: int) -> int:
    """Return the exclusive end index of the blocks covered by a boilerplate label.

    A heading covers its whole section. Any other label covers at most one more block in the same
    container.
    """
    label = container = page.blocks[label_index].element
    while container.parent is not None and container.end - container.first == 1:
        container = container.parent
    if label.tag not in HEADING_TAGS:
        return (
            container.end
            if (container.first, container.end) == (label_index, label_index + 2)
            else label_index + 1
        )
    stop_tags = {tag for tag in HEADING_TAGS if tag <= label.tag}
    following_indices = range(label_index + 1, container.end)
    return next(
        (i for i in following_indices if page.blocks[i].element.tag in stop_tags),
        container.end,
    )


def _find_marked_article(
    page: Page, prose_lengths: list[float], headline_index: int
) -> Element | None:
    """Return the article with the headline or else the most text, falling back to ``MAIN``."""
    prefix_sums = [0, *accumulate(prose_lengths)]

    def rank_key(element: Element) -> tuple[bool, int]:
        length = prefix_sums[element.end] - prefix_sums[element.first]
        return element.first <= headline_index < element.end, length

    for mark in (ARTICLE, MAIN):
        best = max(
            (el for el in page.elements if el.mark == mark), key=rank_key, default=None
        )
        if best is not None:
            has_headline, length = rank_key(best)
            is_teaser = (
                headline_index >= 0
                and not has_headline
                and 4 * length < prefix_sums[-1]
            )
            if length and not is_teaser:
                return best
    return None


def _find_densest_element(
    page: Page, prose_lengths: list[float], headline_index: int
) -> Element:
    """Return the element with the most prose, discounting text by its nesting depth."""
    scores = dict.fromkeys(page.elements, 0.0)
    for block, length in zip(page.blocks, prose_lengths, strict=True):
        block_element = block.element
        is_paragraph = (
            block_element.end - block_element.first == 1
            and block_element.parent is not None
        )
        scores[block_element.parent if is_paragraph else block_element] += length
    for element in reversed(page.elements[1:]):
        scores[element.parent] += _DEPTH_DECAY * scores[element]
    if headline_index >= 0:
        # Boost the lowest common ancestor of the headline and the next prose block.
        next_prose_index = next(
            (
                i
                for i in range(headline_index + 1, len(prose_lengths))
                if prose_lengths[i]
            ),
            headline_index,
        )
        ancestor = page.blocks[headline_index].element
        while ancestor.end <= next_prose_index:
            ancestor = ancestor.parent
        scores[ancestor] *= _HEADLINE_BONUS
    return max(reversed(page.elements), key=scores.__getitem__)


def _expand_to_similar_siblings(page: Page, element: Element) -> list[Element]:
    """Return the element and its siblings with the same tag and classes.

    An article may continue across such siblings. Elements without a class are only expanded if they
    are sections.
    """
    if not element.classes and element.tag != "section":
        return [element]
    sibling_key = element.parent, element.tag, element.classes
    return [
        el for el in page.elements if (el.parent, el.tag, el.classes) == sibling_key
    ]
