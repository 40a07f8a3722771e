"""Extract the main text of web pages by scoring their DOM trees.

Each paragraph is scored by length and comma count, and its score is propagated to its ancestors. Element scores
are then penalized by link density. The top-scoring container is kept along with its related siblings. Pages are
independent, so extraction runs in a single pass without a shuffle.
"""

import re
from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from riskframe.llm.frames import Columns, add_text_annotations
from riskframe.llm.markup import BLOCK_TAGS, HEADINGS, TextBlock, Element, parse_html

# Tags, ARIA roles, and class/id keywords that indicate boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav object search select svg template video".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads adsense advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent
    cookie cookies copyright disclaimer discussion footer gdpr header login masthead menu modal nav navbar navigation
    newsletter notice pager pagination popup promo recommended related replies reply share sharing sidebar signup
    social sponsor sponsored subscribe toolbar topbar widget""".split()
)
# Classes such as "has-sidebar" or "comments-open" describe an element's context or topic, not its role.
MODIFIER_KEYWORDS = frozenset(
    "category closed disabled enabled has layout no open tag with without".split()
)
# Tags and class/id keywords that indicate main content.
CONTENT_TAGS = frozenset(["article", "main"])
CONTENT_KEYWORDS = frozenset("article body content entry main post story text".split())
# Elements treated as paragraphs, or as parts of a single list or table, rather than as containers.
PARAGRAPH_TAGS = HEADINGS | frozenset(
    "address caption dd dt figcaption li p pre summary tbody th thead tr".split()
)
CONTAINER_TAGS = BLOCK_TAGS - PARAGRAPH_TAGS
# Siblings with these tags count as part of the adjacent text regardless of their length.
BODY_TEXT_TAGS = PARAGRAPH_TAGS | frozenset("blockquote dl figure ol ul".split())
# Generic containers, for which a matching tag alone does not imply similar content.
LAYOUT_TAGS = frozenset(["div", "td"])

MIN_PARAGRAPH_CHARS = 25
CHARS_PER_POINT = 100
MAX_LENGTH_SCORE = 3
# Fraction of a paragraph's score added to each ancestor, starting with its immediate container.
ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
CONTENT_BONUS = 25
SIBLING_SCORE_RATIO = 0.2
MAX_LINK_DENSITY = 0.5

# Matches common comment section headings.
_COMMENTS_HEADING_PATTERN = re.compile(
    r"(\d+ (comments?|repl(y|ies)|responses?)|(reader |user )?comments( \(\d+\))?|leave a (comment|reply)):?",
    re.IGNORECASE,
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


def extract_main_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """Add a ``text`` column with each page's main content, without menus, notices, ads, forms, comments or markup.

    Blocks are trimmed and joined with ``\\n`` in document order, and whitespace runs are collapsed to one space.
    All rows are returned, including duplicates. Null, empty and boilerplate-only pages produce an empty string.
    Ties between containers go to the first one. Other columns are preserved; an existing ``text`` is overwritten.
    """
    return add_text_annotations(pages, html_column, _extract_text_batch, "text string")


def extract_page_text(html: str) -> str:
    """Return the main text of a single HTML page."""
    elements, blocks = parse_html(html.removeprefix("\N{BYTE ORDER MARK}"))
    paragraphs = _extract_paragraphs(elements, blocks, set()) or _extract_paragraphs(
        elements, blocks, _find_content_forms(elements)
    )
    if not paragraphs:
        return ""
    paragraphs = _drop_comment_sections(elements, paragraphs)
    density = _compute_link_densities(elements, paragraphs)
    scores = _score_containers(paragraphs)
    best = max(
        scores,
        key=lambda element: (scores[element] + _get_content_bonus(element))
        * (1 - density[element]),
    )

    selected = _expand_to_siblings(best, elements, paragraphs, scores, density)
    for element in elements:
        is_link_list = (
            density.get(element, 0) > MAX_LINK_DENSITY
            and element.tag not in PARAGRAPH_TAGS
        )
        if element.parent in selected and not is_link_list:
            selected.add(element)
    return "\n".join(
        paragraph.text
        for paragraph in paragraphs
        if paragraph.element in selected and paragraph.is_prose
    )


def _extract_text_batch(pages: pa.Array) -> Columns:
    return [[extract_page_text(page) for page in pages.to_pylist()]]


@dataclass(slots=True)
class _Paragraph:
    element: Element
    text: str
    link_chars: int

    @property
    def is_prose(self) -> bool:
        """Whether this is a heading or contains non-link text, unlike a bare link such as "Read more"."""
        return self.link_chars < len(self.text) or self.element.tag in HEADINGS


def _extract_paragraphs(
    elements: list[Element], blocks: list[TextBlock], wrappers: set[Element]
) -> list[_Paragraph]:
    """Return a paragraph for each block with non-boilerplate text, treating ``wrappers`` as layout elements."""
    # Ancestors of explicitly marked main content are layout, not boilerplate, regardless of their tag, class or id.
    content_ancestors = set(wrappers)
    for element in reversed(elements):
        is_article_title = (
            element.tag == "h1"
            and _get_content_bonus(element.parent)
            and not _is_boilerplate(element.parent)
        )
        if element in content_ancestors or element.tag == "main" or is_article_title:
            content_ancestors.add(element.parent)

    boilerplate, links = set(), set()
    for element in elements:
        if (
            element.parent in boilerplate
            or element not in content_ancestors
            and _is_boilerplate(element)
        ):
            boilerplate.add(element)
        elif (
            element.parent in links
            or element.tag == "a"
            and "href" in element.attributes
        ):
            links.add(element)

    paragraphs = []
    for block in blocks:
        pieces = [
            (text, element in links)
            for text, element in block.pieces
            if element not in boilerplate
        ]
        if text := " ".join("".join(text for text, _ in pieces).split()):
            link_chars = sum(len(text.strip()) for text, is_link in pieces if is_link)
            link_ratio = link_chars / sum(len(text.strip()) for text, _ in pieces)
            paragraphs.append(
                _Paragraph(block.element, text, int(link_ratio * len(text)))
            )
    return paragraphs


def _find_content_forms(elements: list[Element]) -> set[Element]:
    """Return the forms that enclose a content container. Some sites wrap the entire page in a form."""
    ancestors = set()
    for element in reversed(elements):
        if (
            element in ancestors
            or element.tag in CONTAINER_TAGS
            and _get_content_bonus(element)
        ):
            ancestors.add(element.parent)
    return {
        element
        for element in elements
        if element.tag == "form" and element in ancestors
    }


def _drop_comment_sections(
    elements: list[Element], paragraphs: list[_Paragraph]
) -> list[_Paragraph]:
    """Drop unmarked containers that follow other text and start with a heading such as "3 comments"."""
    visited, comments = set(), set()
    for paragraph in paragraphs:
        element = paragraph.element
        starts_container = (
            element.tag in HEADINGS and visited and element.parent not in visited
        )
        if (
            starts_container
            and _COMMENTS_HEADING_PATTERN.fullmatch(paragraph.text)
            and not _get_content_bonus(element.parent)
        ):
            comments.add(element.parent)
        while element and element not in visited:
            visited.add(element)
            element = element.parent
    for element in elements:
        if element.parent in comments:
            comments.add(element)
    return [paragraph for paragraph in paragraphs if paragraph.element not in comments]


def _compute_link_densities(
    elements: list[Element], paragraphs: list[_Paragraph]
) -> dict[Element, float]:
    """Return the ratio of link characters to total characters for each element that contains text."""
    chars, link_chars = Counter(), Counter()
    for paragraph in paragraphs:
        chars[paragraph.element] += len(paragraph.text)
        link_chars[paragraph.element] += paragraph.link_chars
    for element in reversed(elements[1:]):
        if element in chars:
            chars[element.parent] += chars[element]
            link_chars[element.parent] += link_chars[element]
    return {element: link_chars[element] / count for element, count in chars.items()}


def _score_containers(paragraphs: list[_Paragraph]) -> Counter:
    """Propagate each paragraph's score to its enclosing containers, down-weighting very short paragraphs."""
    scores = Counter()
    for paragraph in paragraphs:
        length = len(paragraph.text)
        commas = sum(
            map(
                paragraph.text.count,
                ",\N{ARABIC COMMA}\N{IDEOGRAPHIC COMMA}\N{FULLWIDTH COMMA}",
            )
        )
        score = (1 + commas + min(length / CHARS_PER_POINT, MAX_LENGTH_SCORE)) * min(
            length / MIN_PARAGRAPH_CHARS, 1
        )
        element = (
            paragraph.element.parent
            if paragraph.element.tag in PARAGRAPH_TAGS
            else paragraph.element
        )
        for weight in ANCESTOR_WEIGHTS[: element.depth + 1]:
            scores[element] += weight * score
            element = element.parent
    return scores


def _expand_to_siblings(
    best: Element,
    elements: list[Element],
    paragraphs: list[_Paragraph],
    scores: Counter,
    density: dict[Element, float],
) -> set[Element]:
    """Return the top-scoring container and the siblings that belong to the same content.

    Inside an ``article`` element, the whole article is selected. Otherwise, a sibling must be body text, match the
    container's tag and class/id tokens, or reach ``SIBLING_SCORE_RATIO`` of its score.
    """
    ancestor = best
    while ancestor.parent and ancestor.tag != "article":
        ancestor = ancestor.parent
    if ancestor.parent:
        return {ancestor}

    # Walk up through wrappers that contain no other text, and use the outermost wrapper's siblings.
    child_counts = Counter(element.parent for element in density) + Counter(
        paragraph.element for paragraph in paragraphs
    )
    min_score = SIBLING_SCORE_RATIO * (scores[best] + _get_content_bonus(best))
    while best.parent and child_counts[best.parent] == 1 and best.tag != "main":
        best = best.parent
    is_distinctive = _get_class_and_id_tokens(best) or best.tag not in LAYOUT_TAGS

    def should_include(sibling: Element) -> bool:
        if density.get(sibling, 1) > MAX_LINK_DENSITY or best.tag == "main":
            return False
        is_similar = (sibling.tag, _get_class_and_id_tokens(sibling)) == (
            best.tag,
            _get_class_and_id_tokens(best),
        ) and is_distinctive
        meets_min_score = scores[sibling] * (1 - density[sibling]) >= min_score
        return sibling.tag in BODY_TEXT_TAGS or is_similar or meets_min_score

    return {
        best,
        *(
            element
            for element in elements
            if element.parent is best.parent and should_include(element)
        ),
    }


def _get_class_and_id_tokens(element: Element) -> set[str]:
    """Return lowercase tokens from an element's classes and id, skipping names that contain a modifier keyword."""
    names = f"{element.attributes.get('class', '')} {element.attributes.get('id', '')}".split()
    token_sets = (
        {token.lower() for token in _NAME_TOKEN_PATTERN.findall(name)} for name in names
    )
    return {
        token
        for tokens in token_sets
        if not tokens & MODIFIER_KEYWORDS
        for token in tokens
    }


def _is_boilerplate(element: Element) -> bool:
    attributes = element.attributes
    if element.tag in BOILERPLATE_TAGS or not attributes:
        return element.tag in BOILERPLATE_TAGS
    is_hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
        attributes.get("style", "")
    )
    has_boilerplate_keyword = (
        element.tag != "main"
        and _get_class_and_id_tokens(element) & BOILERPLATE_KEYWORDS
    )
    return bool(
        is_hidden
        or has_boilerplate_keyword
        or attributes.get("role") in BOILERPLATE_ROLES
    )


def _get_content_bonus(element: Element) -> int:
    return (
        CONTENT_BONUS
        if element.tag in CONTENT_TAGS
        or _get_class_and_id_tokens(element) & CONTENT_KEYWORDS
        else 0
    )
