"""Parse possibly malformed HTML into blocks of visible text with their position in the DOM."""

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML tag categories.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup html legend li main menu nav ol "
    "p pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg "
    "template textarea title video".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | {"p", "pre", "blockquote"}
SENTENCE_ENDS = tuple('.!?\u2026\u3002\u201d"')
# Open elements that each start tag implicitly closes, in addition to paragraphs and headings.
_IMPLICIT_CLOSE_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Element categories inferred from tags, roles and class/id tokens. FURNITURE is the structural
# boilerplate around an article, such as navigation and footers.
FURNITURE = "furniture"
HEADER = "header"
ARTICLE = "article"
MAIN = "main"
_STRUCTURAL_SIGNALS = {
    **dict.fromkeys("aside dialog footer form menu nav".split(), FURNITURE),
    **dict.fromkeys(
        "alert banner complementary contentinfo navigation search".split(), FURNITURE
    ),
    "header": HEADER,
    "article": ARTICLE,
    "articlebody": ARTICLE,
    "main": MAIN,
}
# Class/id tokens matching the strong pattern mark an element as boilerplate (NAMED). The weak
# pattern only suggests it (HINTED), since those tokens also occur within articles.
NAMED, HINTED = "named", "hinted"
_STRONG_BOILERPLATE_PATTERN = re.compile(
    r"ads?|adv|ad(?:box|sby\w+|slot|unit|vert\w*)|banner|breadcrumbs?|comment(?:s|list)?|consent"
    r"|cookies?|copyright|crumbs?|disclaimer|footer|gdpr|login|masthead|menu|modal"
    r"|nav(?:bar|igation)?|newsletter|notices?|overlay|pager|pagination|popup|promo(?:tion)?"
    r"|related|repl(?:y|ies)|shar(?:e|ing)|sidebar|signup|social|sponsor(?:ed|s)?|subscribe|toolbar"
    r"|topbar|widgets?"
)
_WEAK_BOILERPLATE_PATTERN = re.compile(
    "discussion|foot|legal|recommended|responses?|side"
)
# Classes such as "has-sidebar" or "tag-social" describe a state or a topic, not the element.
_STATE_CLASS_PATTERN = re.compile(r"(?<!\S)(?:has|with|no|is|tag|category)[-_]\S*")
_CLASS_WORD_PATTERN = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
# HTMLParser raises on numeric character references with thousands of digits. Truncating to eight
# is safe because eight significant digits already exceed the Unicode range.
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]+)")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True, eq=False)
class Element:
    """A block-level element spanning the text blocks in the index range ``[first, end)``.

    ``anchor`` is the element's id, or empty if its tag or other attributes already give it a mark.
    """

    tag: str
    classes: str
    parent: "Element | None"
    depth: int
    mark: str | None
    first: int
    end: int = 0
    anchor: str = ""


@dataclass(slots=True)
class TextBlock:
    """A contiguous run of text, with its DOM tree distance from the previous block."""

    text: str
    link_chars: int
    element: Element
    distance: int


@dataclass(slots=True)
class Page:
    """A parsed page: text blocks in document order, and elements in pre-order."""

    blocks: list[TextBlock]
    elements: list[Element]


@dataclass(slots=True)
class _OpenTag:
    name: str
    element: Element
    is_block: bool
    is_hidden: bool
    is_link: bool


def parse_page(html: str) -> Page:
    """Parse HTML into text blocks, decoding character references and collapsing whitespace."""
    parser = _BlockParser()
    parser.feed(_OVERLONG_CHAR_REF_PATTERN.sub(lambda match: f"&#{match[1][:8]}", html))
    parser.close()
    return parser.page


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        root = Element("", "", None, 0, None, 0)
        self.page = Page([], [root])
        self._open = [_OpenTag("", root, True, False, False)]
        self._places: dict[str, list[int]] = defaultdict(list, {"": [0]})
        self._texts: list[str] = []
        self._link_chars = self._last_depth = self._least_depth = 0
        self._is_in_sentence = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS:
            if tag in ("br", "hr"):
                self.handle_data(" ")
            return
        attributes = {name: value or "" for name, value in attrs}
        if tag in _BLOCK_TAGS and not any(
            self._places[name] for name in ("noscript", "template")
        ):
            self._end_implied(tag)
        parent = self._open[-1]
        mark = _mark(tag, attributes)
        is_hidden = parent.is_hidden or _is_hidden(tag, attributes)
        is_in_prose = self._is_in_sentence or parent.element.tag in PROSE_TAGS
        is_block = tag in _BLOCK_TAGS or (mark is not None and not is_in_prose)
        element = parent.element
        if is_block:
            self._end_block()
            classes = attributes.get("class", "")
            first = len(self.page.blocks)
            element = Element(tag, classes, element, element.depth + 1, mark, first)
            if "id" in attributes and _mark(tag, attributes | {"id": ""}) is None:
                element.anchor = attributes["id"]
            self.page.elements.append(element)
        is_link = parent.is_link or (tag == "a" and "href" in attributes)
        self._places[tag].append(len(self._open))
        self._open.append(_OpenTag(tag, element, is_block, is_hidden, is_link))

    def handle_endtag(self, tag: str) -> None:
        if self._places[tag]:
            open_tag = self._open[self._places[tag][-1]]
            # A misnested inline formatting tag that ends inside a later block must not close it.
            is_formatting = not (open_tag.is_block or open_tag.is_hidden or tag == "a")
            if not is_formatting or open_tag.element is self._open[-1].element:
                self._close_from(self._places[tag][-1])
        elif tag in ("p", "br"):
            self.handle_data(" ")

    def handle_data(self, data: str) -> None:
        current = self._open[-1]
        if not current.is_hidden:
            self._texts.append(data)
            if visible_text := data.strip():
                self._link_chars += len(visible_text) if current.is_link else 0
                self._is_in_sentence = not visible_text.endswith(SENTENCE_ENDS)

    def parse_html_declaration(self, i: int) -> int:
        """Skip ``<![...>`` as browsers do; the standard parser raises on some of these."""
        if self.rawdata.startswith("<![", i):
            return self.parse_bogus_comment(i)
        return super().parse_html_declaration(i)

    def close(self) -> None:
        super().close()
        self._close_from(0)

    def _end_implied(self, tag: str) -> None:
        while True:
            current = self._open[-1].element.tag
            closes_heading = current in HEADING_TAGS and tag in PROSE_TAGS
            if not (
                current == "p"
                or closes_heading
                or current in _IMPLICIT_CLOSE_TAGS.get(tag, ())
            ):
                return
            self._close_from(self._places[current][-1])

    def _close_from(self, stack_index: int) -> None:
        while len(self._open) > stack_index:
            current = self._open[-1]
            if current.is_block:
                self._end_block()
                current.element.end = len(self.page.blocks)
                if self._is_named_after_heading(current.element):
                    current.element.mark = None
                self._least_depth = min(self._least_depth, current.element.depth - 1)
            self._places[self._open.pop().name].pop()

    def _is_named_after_heading(self, element: Element) -> bool:
        """Check whether the element's id is a multi-word slug of its heading.

        Such an id, for example "side-effects", does not indicate boilerplate.
        """
        tokens = _tokenize_class_names(element.anchor)
        if len(tokens) < 2 or element.first == element.end:
            return False
        first_block = self.page.blocks[element.first]
        is_self_or_child = element in (first_block.element, first_block.element.parent)
        return (
            is_self_or_child
            and first_block.element.tag in HEADING_TAGS
            and _tokenize_class_names(first_block.text) == tokens
        )

    def _end_block(self) -> None:
        text = " ".join("".join(self._texts).split())
        if text:
            element = self._open[-1].element
            distance = self._last_depth + element.depth - 2 * self._least_depth
            link_chars = min(self._link_chars, len(text))
            self.page.blocks.append(TextBlock(text, link_chars, element, distance))
            self._last_depth = self._least_depth = element.depth
        self._texts, self._link_chars, self._is_in_sentence = [], 0, False


def _mark(tag: str, attributes: dict[str, str]) -> str | None:
    if not attributes or tag in ("html", "body"):
        return _STRUCTURAL_SIGNALS.get(tag)
    names = _STATE_CLASS_PATTERN.sub(
        "", f"{attributes.get('class', '')} {attributes.get('id', '')}"
    )
    tokens = _tokenize_class_names(names)
    keys = (attributes.get("role", ""), attributes.get("itemprop", ""), tag)
    signal = next(
        filter(None, (_STRUCTURAL_SIGNALS.get(key.lower()) for key in keys)), None
    )
    if (
        signal != FURNITURE
        and tag != "main"
        and any(map(_STRONG_BOILERPLATE_PATTERN.fullmatch, tokens))
    ):
        return NAMED
    if signal or "header" in tokens:
        return signal or HEADER
    return HINTED if any(map(_WEAK_BOILERPLATE_PATTERN.fullmatch, tokens)) else None


def _tokenize_class_names(names: str) -> list[str]:
    return [word.lower() for word in _CLASS_WORD_PATTERN.findall(names)]


def _is_hidden(tag: str, attributes: dict[str, str]) -> bool:
    return (
        tag in _NON_TEXT_TAGS
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
    )
