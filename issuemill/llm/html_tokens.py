"""Tokenize HTML, including malformed markup, into a sequence of tags and text runs in linear time.

Scripts, styles and HTML comments produce no tokens. An element whose markup identifies it as boilerplate ("furniture"),
such as a menu, an advert or a comment section, is collapsed into a single placeholder tag with no text.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from itertools import accumulate, compress
from typing import NamedTuple

BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer"
    " form h1 h2 h3 h4 h5 h6 head header hgroup hr html li main menu nav ol p pre section summary table tbody td tfoot"
    " th thead tr ul".split()
)
SUBHEADING_TAGS = frozenset("h2 h3 h4 h5 h6".split())
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav object select svg template video".split()
)
# Keywords that indicate boilerplate when they occur in a class, an id or an ARIA role.
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts comment commentlist comments consent contentinfo"
    " cookie cookies copyright disqus gdpr promo replies reply respond signup sponsor sponsored subscribe".split()
)
# These also indicate boilerplate, but can appear on wrappers around the main content, as in "layout sidebar-left".
LAYOUT_TAGS = frozenset(("form", "header"))
LAYOUT_KEYWORDS = frozenset(
    "alert banner breadcrumb breadcrumbs complementary dialog foot footer header masthead menu modal nav navbar"
    " navigation newsletter notice pager pagination popup recommended related share sharing side sidebar social"
    " toolbar topbar widget".split()
)
CONTENT_KEYWORDS = frozenset(
    "article articlebody content entry main post story".split()
)

FURNITURE, LINK_WORDS, LINE_BREAK = "<furniture>", "link words", "<br>"

# An element that exceeds either limit contains more than a title block (headline, byline and teaser).
(
    _MOST_TITLE_WORDS,
    _MOST_TITLE_PARAGRAPHS,
) = (
    70,
    2,
)
# A layout element is a content wrapper if it exceeds this fraction of the page's prose. The higher threshold applies
# when there is explicitly marked content outside it.
_WRAPPER_SHARE, _CONTESTED_WRAPPER_SHARE = 0.5, 0.9

# Maps each start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {name: {"p"} for name in BLOCK_TAGS} | {
    "li": {"p", "li"},
    "dd": {"p", "dd", "dt"},
    "dt": {"p", "dd", "dt"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}
_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z) | [!?][^>]*+>?
           | (script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Skip classes such as "has-sidebar" or "tag-social", which describe the page rather than the element.
_CLASS_WORD = re.compile(
    r"\b(?:has|with|no|tag|category)[-_]\S*|([A-Z]+(?![a-z])|[A-Z]?[a-z]+)"
)
_DISCUSSION_HEADING = re.compile(
    r"[\W\d]*+(?:comments?|reply|replies|responses)[\W\d]*+", re.IGNORECASE
)
# Python rejects integer strings with thousands of digits, and no valid code point needs more than seven.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Token(NamedTuple):
    """A tag, with a kind such as ``<p>``, or a text run, whose kind names its enclosing block."""

    kind: str
    text: str = ""
    word_count: int = 0
    ends_block: bool = False


class Page(NamedTuple):
    """A tokenized page.

    ``zones`` maps each zone type to a token range that likely contains the article, ordered most reliable first.
    ``furniture`` contains the boilerplate tokens removed from the sequence.
    """

    tokens: list[Token]
    zones: dict[str, range]
    furniture: list[Token]


@dataclass(slots=True)
class _Element:
    name: str
    start: int
    parent: "_Element | None"
    block: "_Element | None"
    role: str | None
    end: int = 0


def parse_page(html: str) -> Page:
    tokens, elements = _parse(html)
    retained, boilerplate = _separate_boilerplate(tokens, elements, set())
    if wrapper_starts := _find_content_wrappers(tokens, elements, retained):
        retained, boilerplate = _separate_boilerplate(tokens, elements, wrapper_starts)

    keep_mask = [True] * len(tokens)
    for element in boilerplate:
        tokens[element.start] = Token(FURNITURE, ends_block=element.name in BLOCK_TAGS)
        keep_mask[element.start + 1 : element.end] = [False] * (
            element.end - element.start - 1
        )
    new_indices = list(accumulate(keep_mask, initial=0))
    for element in retained:
        element.start, element.end = (
            new_indices[element.start],
            new_indices[element.end],
        )
    filtered_tokens = list(compress(tokens, keep_mask))
    zones = _find_content_zones(filtered_tokens, retained)
    if zones:
        _mask_comment_sections(filtered_tokens, retained, next(iter(zones.values())))
    return Page(
        filtered_tokens,
        zones,
        [token for token, keep in zip(tokens, keep_mask) if not keep],
    )


def _separate_boilerplate(
    tokens: list[Token], elements: list[_Element], wrapper_starts: set[int]
) -> tuple[list[_Element], list[_Element]]:
    """Return the retained elements and the outermost boilerplate elements.

    ``wrapper_starts`` contains the start indices of content wrappers, which are not treated as boilerplate.
    """
    words_before = list(accumulate((token.word_count for token in tokens), initial=0))
    headlines_before = list(
        accumulate((token.kind == "<h1>" for token in tokens), initial=0)
    )

    retained = []
    boilerplate = []
    skip_until = 0
    article_end = 0
    for element in elements:
        if element.start < skip_until:
            continue
        has_headline = headlines_before[element.end] > headlines_before[element.start]
        has_most_words = (
            2 * (words_before[element.end] - words_before[element.start])
            > words_before[-1]
        )
        in_article = element.name == "article" or element.start < article_end
        # A form or wrapper around the whole article is not boilerplate, and neither is the article's own header.
        is_exempt = element.start in wrapper_starts or (
            has_headline and (has_most_words or in_article)
        )
        if element.role in ("furniture", "frame") and not is_exempt:
            boilerplate.append(element)
            skip_until = element.end
        else:
            retained.append(element)
            if element.name in ("article", "main"):
                article_end = max(article_end, element.end)
    return retained, boilerplate


def _find_content_wrappers(
    tokens: list[Token], elements: list[_Element], retained: list[_Element]
) -> set[int]:
    """Return the start indices of layout elements that wrap the main content, with or without a headline."""
    layout_elements = [element for element in elements if element.role == "frame"]
    if not layout_elements:
        return set()
    counts = list(map(_count_prose_words, tokens))
    retained_starts = {element.start for element in retained}
    skip_until = 0
    for element in elements:
        if (
            element.role == "furniture"
            and element.start >= skip_until
            and element.start not in retained_starts
        ):
            counts[element.start : element.end], skip_until = [0] * (
                element.end - element.start
            ), element.end
    prose_before = list(accumulate(counts, initial=0))
    paragraphs_before = list(
        accumulate((token.kind == "<p>" for token in tokens), initial=0)
    )

    def count_prose(element: _Element) -> int:
        return prose_before[element.end] - prose_before[element.start]

    content_elements = [
        element
        for element in filter(count_prose, retained)
        if element.name in ("article", "main", "h1") or element.role == "content"
    ]
    first_end = min((element.end for element in content_elements), default=len(tokens))
    last_start = max((element.start for element in content_elements), default=0)

    def is_content_wrapper(element: _Element) -> bool:
        has_text = (
            paragraphs_before[element.end] > paragraphs_before[element.start]
            or count_prose(element) > _MOST_TITLE_WORDS
        )
        has_competing_content = element.name != "form" and (
            first_end <= element.start or last_start >= element.end
        )
        threshold = (
            _CONTESTED_WRAPPER_SHARE if has_competing_content else _WRAPPER_SHARE
        )
        return has_text and count_prose(element) > threshold * prose_before[-1]

    return {element.start for element in layout_elements if is_content_wrapper(element)}


def _mask_comment_sections(
    tokens: list[Token], elements: list[_Element], zone: range
) -> None:
    """Blank out, in place, the text of sections after ``zone`` that start with a heading such as "3 comments"."""
    for element in elements:
        if (
            element.start < zone.stop
            or element.parent.start >= zone.start
            or element.name in SUBHEADING_TAGS
        ):
            continue
        text_indices = [
            i for i in range(element.start, element.end) if tokens[i].word_count
        ]
        first_token = tokens[text_indices[0]] if text_indices else None
        if (
            first_token
            and first_token.kind.split()[0] in SUBHEADING_TAGS
            and _DISCUSSION_HEADING.fullmatch(first_token.text)
        ):
            for i in text_indices:
                tokens[i] = Token(tokens[i].kind, " ")


def _count_prose_words(token: Token) -> int:
    return token.word_count * (token.kind != LINK_WORDS)


def _parse(html: str) -> tuple[list[Token], list[_Element]]:
    """Return all tokens and all elements in document order."""
    root = _Element("body", 0, None, None, None)
    root.block = current = root
    tokens, elements, open_tag_counts, position = [], [], Counter(), 0

    def add_text(raw: str) -> None:
        text = unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", raw)) if "&" in raw else raw
        kind = LINK_WORDS if open_tag_counts["a"] else f"{current.block.name} words"
        tokens.append(Token(kind, text, len(text.split())))

    def close_through(name: str | None) -> None:
        nonlocal current
        while current is not root:
            closed, current = current, current.parent
            closed.end = len(tokens)
            open_tag_counts[closed.name] -= 1
            if closed.name == name:
                return

    for match in _MARKUP.finditer(html):
        if match.start() > position:
            add_text(html[position : match.start()])
        position = match.end()
        _, slash, name, attributes = match.groups()
        if not name:
            continue
        name = name.lower()
        while not slash and current.block.name in _IMPLIED_END_TAGS.get(name, ()):
            close_through(current.block.name)
        tokens.append(Token(f"<{slash}{name}>", ends_block=name in BLOCK_TAGS))
        if slash:
            if open_tag_counts[name]:
                close_through(name)
        elif name not in VOID_TAGS and not (
            attributes == "/" or attributes.endswith((" /", '"/', "'/"))
        ):
            role = (
                None
                if open_tag_counts["pre"] or open_tag_counts["code"]
                else _classify_element(name, attributes)
            )
            current = _Element(name, len(tokens) - 1, current, current.block, role)
            if name in BLOCK_TAGS:
                current.block = current
            elements.append(current)
            open_tag_counts[name] += 1
    if position < len(html):
        add_text(html[position:])
    close_through(None)
    return tokens, elements


def _classify_element(name: str, attributes: str) -> str | None:
    """Classify an element by its markup as ``furniture`` (boilerplate), ``frame`` (layout), ``content`` or None."""
    if name in BOILERPLATE_TAGS:
        return "furniture"
    if not attributes or name in ("html", "body", "main"):
        return "frame" if name in LAYOUT_TAGS else None
    values = {
        key.lower(): value.strip("\"'") for key, value in _ATTRIBUTE.findall(attributes)
    }
    if (
        "hidden" in values
        or values.get("aria-hidden") == "true"
        or _INVISIBLE.search(values.get("style", "").lower())
    ):
        return "furniture"
    # Ignore heading ids, which are usually slugs of the heading text.
    keyword_attributes = (
        ("class", "role", "itemprop")
        if name in ("h1", "h2", "h3", "h4")
        else ("class", "role", "itemprop", "id")
    )
    keywords = {
        word.lower()
        for key in keyword_attributes
        if key in values
        for word in _CLASS_WORD.findall(values[key])
    }
    if keywords & BOILERPLATE_KEYWORDS:
        return "frame" if keywords & CONTENT_KEYWORDS else "furniture"
    if name in LAYOUT_TAGS or keywords & LAYOUT_KEYWORDS:
        return "frame"
    return "content" if keywords & CONTENT_KEYWORDS else None


def _find_content_zones(
    tokens: list[Token], elements: list[_Element]
) -> dict[str, range]:
    prose_before = list(accumulate(map(_count_prose_words, tokens), initial=0))
    paragraphs_before = list(
        accumulate((token.kind == "<p>" for token in tokens), initial=0)
    )

    def count_prose(element: _Element) -> int:
        return prose_before[element.end] - prose_before[element.start]

    def is_substantial(element: _Element) -> bool:
        return 3 * count_prose(element) >= prose_before[-1] > 0

    def has_body(element: _Element) -> bool:
        paragraph_count = (
            paragraphs_before[element.end] - paragraphs_before[element.start]
        )
        return (
            count_prose(element) > _MOST_TITLE_WORDS
            or paragraph_count > _MOST_TITLE_PARAGRAPHS
        )

    headline = next(
        (
            element
            for element in elements
            if element.name == "h1" and count_prose(element)
        ),
        None,
    )
    headline_ancestors = []
    ancestor = headline and headline.parent
    while ancestor and ancestor.name not in ("body", "html"):
        if count_prose(ancestor) > count_prose(headline):
            headline_ancestors.append(ancestor)
        ancestor = ancestor.parent

    substantial = sorted(
        filter(is_substantial, elements), key=count_prose, reverse=True
    )
    candidates = {
        "article": [
            element
            for element in (*headline_ancestors, *substantial)
            if element.name == "article"
        ],
        "headline": [
            element
            for element in headline_ancestors
            if is_substantial(element) or has_body(element)
        ],
        "name": [
            element
            for element in reversed(substantial)
            if element.name == "main" or element.role == "content"
        ],
    }
    return {
        zone_type: range(matches[0].start + 1, matches[0].end)
        for zone_type, matches in candidates.items()
        if matches
    }
