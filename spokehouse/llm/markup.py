"""Tokenize HTML into tags and text, assigning each token a class for which a weight can be learned.

A class is a (zone, kind) pair. The `declared` zone is the element that the page marks as its article. A page without
one has a `likely` zone, the container whose paragraphs have the most words, and other containers inside it are
`nested`. Everything else is `elsewhere`. An element that the markup identifies as boilerplate, such as a menu or an
advert, becomes a single `furniture` token, as does a link-dense container in the article with only one link. Link-dense
containers with several links also produce no text, but all their tags lower a span's score. Scripts, styles and
comments are skipped. Malformed HTML is parsed on a best-effort basis, in linear time.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Container, Iterator
from dataclasses import dataclass
from html import unescape
from itertools import pairwise
from typing import NamedTuple

from spokehouse.session import register_pickle_by_value

register_pickle_by_value(__name__)

_MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:-->|\Z))|<[!?][^>]*+>?"
    r"|<(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)"
    r"""|<(?P<closes>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?""",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_PAGE_TITLE = re.compile(r"<title>([^<]{1,300}+)<", re.IGNORECASE)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# HTML tags grouped by layout role.
_CONTAINER_TAGS = frozenset(
    "article aside body center dialog div footer form header html main nav section td".split()
)
_PARAGRAPH_TAGS = frozenset(
    "address blockquote br caption dd details dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr legend "
    "li menu ol p pre summary table tbody tfoot th thead tr ul".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | _PARAGRAPH_TAGS
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_VOID_TAGS = frozenset(
    "area base br col embed head hr img input link meta param source track wbr".split()
)
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "tr": {"tr"},
}
_IMPLICITLY_CLOSED_BY |= dict.fromkeys(("td", "th"), {"td", "th", "tr"}) | {
    "p": _BLOCK_TAGS - {"br"}
}

# Tags, ARIA roles and class/id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav select svg template video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment commentlist comments "
    "consent cookie cookies copyright disqus feedback foot footer gdpr masthead menu modal nav navbar navigation "
    "newsletter notice overlay pager pagination popup promo recommended related replies reply respond responses share "
    "sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
_ARTICLE_WORDS = frozenset("article entry post story".split())
# A CSS class containing one of these words, such as `has-sidebar`, is a modifier rather than the element's role.
_QUALIFIERS = frozenset("category has no tag with without".split())

_MAX_WORDS_AFTER_TITLE = 30
_TITLE_ADVANTAGE = 4


class Token(NamedTuple):
    """A sequence of `count` words, or a single tag. A tag's `text` is a space if it separates blocks."""

    zone: str
    kind: str
    count: int
    text: str


@dataclass(slots=True, eq=False)
class _Element:
    tag: str
    parent: "_Element | None"
    start: int
    end: int = 0
    style: tuple[str, str] = ("", "")  # (tag, class attribute)
    block: "_Element | None" = (
        None  # nearest block-level ancestor, or self if block-level
    )
    is_furniture: bool = False
    is_article: bool = False
    in_article: bool = False
    in_code: bool = False
    in_link: bool = False
    in_link_box: bool = False
    has_blocks: bool = False
    has_title: bool = False
    has_own_link: bool = False
    words: int = 0  # non-link word count, including descendants
    links: int = 0
    link_words: int = 0
    link_excess: int = (
        0  # positive if over two thirds of a block's own words are link text
    )


# (element, text, word count) for a text node, or (element, None, 0) for a tag.
_Piece = tuple[_Element, str | None, int]
# (zone name, start piece index, exclusive end piece index).
_Zone = tuple[str, int, int]


def read_tokens(html: str, trust_markup: bool = True) -> list[Token]:
    """Return a page's tokens in document order. If `trust_markup` is false, ignore article and boilerplate hints."""
    elements, pieces = _parse_html(html, trust_markup)
    _propagate_boilerplate(elements)
    content_elements = [element for element in elements if not element.is_furniture]
    sibling_counts = Counter(
        (element.parent, element.style) for element in content_elements if element.words
    )
    articles = [
        el
        for el in content_elements
        if el.is_article and (el.has_title or 3 * el.words >= elements[0].words)
    ]
    zones = ["elsewhere"] * len(pieces)
    for zone, start, end in (
        _find_declared_zone(articles)
        if articles
        else _find_likely_zones(html, content_elements, pieces, sibling_counts)
    ):
        zones[start:end] = [zone] * (end - start)
    _mark_link_dense_containers(content_elements, zones, sibling_counts)

    tokens = []
    for position, (element, text, n_words) in enumerate(pieces):
        token_zone = zones[position]
        is_link = element.block.link_excess > 0
        separator = " " if element.tag in _BLOCK_TAGS else ""
        if element.is_furniture:
            if position == element.start and not element.parent.is_furniture:
                tokens.append(Token(token_zone, "furniture", 1, separator))
        elif text is not None:
            tokens.append(
                Token(
                    token_zone,
                    "link word" if is_link else "word",
                    n_words,
                    " " if element.in_link_box else text,
                )
            )
        elif is_link or not separator:
            tokens.append(
                Token(token_zone, "link tag" if is_link else "inline tag", 1, separator)
            )
        else:
            is_container = (
                element.tag in _CONTAINER_TAGS
                and not _is_repeated_container(element, sibling_counts)
            )
            tokens.append(
                Token(
                    token_zone,
                    "box tag" if is_container else "paragraph tag",
                    1,
                    separator,
                )
            )
    return tokens


def _parse_html(html: str, trust_markup: bool) -> tuple[list[_Element], list[_Piece]]:
    """Parse HTML into elements and pieces (tags and text nodes), both in document order."""
    root = current = _Element("html", None, -1, has_blocks=True)
    root.block = root
    elements, pieces, open_by_tag, offset = [root], [], defaultdict(list), 0

    def add_text(raw: str) -> None:
        text = unescape(raw)
        n_words = len(text.split())
        if current.in_link:
            current.link_words += n_words
            current.block.has_own_link = True
        else:
            current.words += n_words
        current.block.link_excess += n_words if current.in_link else -2 * n_words
        pieces.append((current, text, n_words))

    def close_element(element: _Element) -> None:
        nonlocal current
        pieces.append((element, None, 0))
        while current is not element.parent:
            open_by_tag[current.tag].pop().end = len(pieces) - 1
            current = current.parent

    for match in _MARKUP.finditer(html):
        if match.start() > offset:
            add_text(html[offset : match.start()])
        offset = match.end()
        if not match["name"]:
            continue
        tag = match["name"].lower()
        if match["closes"] and open_by_tag[tag]:
            if (
                tag in _BLOCK_TAGS
                or tag in _BOILERPLATE_TAGS
                or tag == "a"
                or open_by_tag[tag][-1].block is current.block
            ):
                close_element(open_by_tag[tag][-1])
        elif not match["closes"] or tag in ("p", "br"):
            while tag in _IMPLICITLY_CLOSED_BY.get(current.block.tag, ()):
                close_element(current.block)
            element = _create_element(
                tag, match["attributes"], current, len(pieces), trust_markup
            )
            elements.append(element)
            pieces.append((element, None, 0))
            if not (
                tag in _VOID_TAGS
                or match["closes"]
                or tag not in _BLOCK_TAGS
                and match["attributes"].endswith("/")
            ):
                open_by_tag[tag].append(current := element)
    if offset < len(html):
        add_text(html[offset:])
    while current:
        current.end, current = len(pieces), current.parent
    return elements, pieces


def _create_element(
    tag: str, attribute_text: str, parent: _Element, position: int, trust_markup: bool
) -> _Element:
    attributes = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attribute_text)
    }
    element = _Element(
        tag,
        parent,
        position,
        position,
        (tag, attributes.get("class", "")),
        has_title=tag in ("h1", "main"),
    )
    element.block = element if tag in _BLOCK_TAGS else parent.block
    element.in_link = parent.in_link or tag == "a" and "href" in attributes
    element.in_code = parent.in_code or tag in ("pre", "code")
    parent.block.has_blocks |= tag in _BLOCK_TAGS
    if trust_markup:
        element.is_article = (
            "article" in (tag, attributes.get("role"))
            or attributes.get("itemprop") == "articleBody"
        )
        element.in_article = parent.in_article or element.is_article
        # Exempt spans in code blocks, since syntax highlighters also use classes such as `comment`.
        element.is_furniture = not (
            element.in_code and tag == "span"
        ) and _is_boilerplate(element, attributes)
    return element


def _is_boilerplate(element: _Element, attributes: dict[str, str]) -> bool:
    keywords = set()
    for name in f"{attributes.get('class', '')} {attributes.get('id', '')}".split():
        parts = {part.lower() for part in _NAME_PART.findall(name)}
        keywords |= set() if parts & _QUALIFIERS else parts
    if element.tag in ("html", "body", "main") or element.tag in _HEADING_TAGS:
        return False
    if element.tag == "header" or "header" in keywords:
        return not (
            element.in_article
            or element.parent.tag == "main"
            or keywords & _ARTICLE_WORDS
        )
    return (
        element.tag in _BOILERPLATE_TAGS
        or attributes.get("role") in _BOILERPLATE_ROLES
        or not keywords.isdisjoint(_BOILERPLATE_WORDS)
        or "hidden" in attributes
        or "display:none" in attributes.get("style", "").replace(" ", "")
    )


def _propagate_boilerplate(elements: list[_Element]) -> None:
    """Propagate the boilerplate flag to descendants, then roll up word and link counts excluding boilerplate.

    An element containing the title and most of the words is treated as a page wrapper, regardless of its class or id.
    """
    subtree_words = Counter()
    for element in reversed(elements[1:]):
        subtree_words[element] += element.words
        subtree_words[element.parent] += subtree_words[element]
        element.parent.has_title |= element.has_title
    page_words = subtree_words[elements[0]] + elements[0].words
    titles = [element for element in elements if element.tag in ("h1", "main")]
    for element in elements[1:]:
        wraps_page = (
            element.has_title
            and titles[-1].start < element.end
            and 2 * subtree_words[element] > page_words
        )
        is_boilerplate = element.is_furniture and not (
            wraps_page and element.tag in ("div", "form", "section", "article")
        )
        element.is_furniture = element.parent.is_furniture or is_boilerplate
    for element in reversed(elements[1:]):
        if not element.is_furniture:
            element.parent.words += element.words
            element.parent.links += element.links + (element.tag == "a")
            element.parent.link_words += element.link_words


def _find_declared_zone(articles: list[_Element]) -> Iterator[_Zone]:
    article = max(articles, key=lambda element: (element.has_title, element.words))
    yield "declared", article.start + 1, article.end


def _is_repeated_container(container: _Element, sibling_counts: Counter) -> bool:
    """Return whether a container is one of several same-style paragraphs or sections, excluding plain layout wrappers."""
    is_layout = container.has_blocks and container.style in (("div", ""), ("td", ""))
    return sibling_counts[container.parent, container.style] > 1 and not is_layout


def _is_link_dense(element: _Element, sibling_counts: Counter) -> bool:
    """Return whether a container's link density exceeds two thirds. Titles, cells and styled paragraphs are exempt."""
    is_paragraph = (
        element.style[1] != "" and sibling_counts[element.parent, element.style] > 1
    )
    is_container = element.tag in ("div", "section", "center") and not (
        element.has_title or is_paragraph
    )
    return (
        is_container and not element.in_link and element.link_words > 2 * element.words
    )


def _mark_link_dense_containers(
    content_elements: list[_Element], zones: list[str], sibling_counts: Counter
) -> None:
    """Flag the article's link-dense containers and their descendants. Single-link containers become boilerplate."""
    for element in content_elements[1:]:
        if element.parent.in_link_box:
            element.in_link_box, element.is_furniture = (
                True,
                element.parent.is_furniture,
            )
        elif zones[element.start] != "elsewhere" and _is_link_dense(
            element, sibling_counts
        ):
            element.in_link_box, element.is_furniture = True, element.links == 1


def _find_titles(
    html: str, content_elements: list[_Element], pieces: list[_Piece]
) -> list[_Element]:
    """Return the `h1` elements and the first heading of any level that matches at least half of the page title."""
    match = _PAGE_TITLE.search(html)
    page_title = unescape(match[1]).strip() if match else ""
    headings = (
        (el.block, text.strip())
        for el, text, n_words in pieces
        if n_words and el.block.tag in _HEADING_TAGS
    )
    title_heading = next(
        (
            block
            for block, text in headings
            if text in page_title and 2 * len(text) >= len(page_title)
        ),
        None,
    )
    return [
        element
        for element in content_elements
        if element.tag == "h1" or element is title_heading
    ]


def _find_nearest_containers(
    content_elements: list[_Element], excluded: Container[_Element] = ()
) -> dict[_Element, _Element]:
    """Map each element to the nearest container (possibly itself) that has child blocks and is not in `excluded`.

    A list item counts as a container if it has a link alongside its blocks, such as a comment with an author link.
    """
    container_of = {}
    for element in content_elements:
        is_container = (
            element.tag in _CONTAINER_TAGS
            or element.tag == "li"
            and element.has_own_link
        )
        container_of[element] = (
            element
            if is_container and element.has_blocks and element not in excluded
            else container_of[element.parent]
        )
    return container_of


def _find_article_parts(
    titles: list[_Element], content_elements: list[_Element], pieces: list[_Piece]
) -> set[_Element]:
    """Return the containers that an article is split across.

    These are the container directly after the title and its same-style siblings, excluding any with nested containers.
    A title whose own container extends to the end of the page is skipped, since that container includes the footer.
    """
    container_of = _find_nearest_containers(content_elements)
    headings = set(titles)
    last_text_position = max(
        (position for position, (_, _, n_words) in enumerate(pieces) if n_words),
        default=0,
    )
    part_keys = {
        (container_of[previous], container_of[current].style)
        for previous, current in pairwise(
            element
            for element, _, n_words in pieces
            if n_words and not element.is_furniture
        )
        if previous.block in headings
        and not current.in_link
        and container_of[current].parent is container_of[previous]
    }
    outer_containers = {
        container_of[container.parent]
        for container in container_of.values()
        if container.parent
    }
    return {
        el
        for el in content_elements
        if (el.parent, el.style) in part_keys and el.parent.end < last_text_position
    } - outer_containers


def _find_likely_zones(
    html: str,
    content_elements: list[_Element],
    pieces: list[_Piece],
    sibling_counts: Counter,
) -> Iterator[_Zone]:
    """Yield the `likely` zone, followed by the `nested` zones inside it.

    The `likely` zone is the container whose own paragraphs have the most words, extended to cover its same-style
    siblings and a closely preceding title.
    """
    titles = _find_titles(html, content_elements, pieces)
    container_of = _find_nearest_containers(
        content_elements, _find_article_parts(titles, content_elements, pieces)
    )
    word_counts = Counter({content_elements[0]: 0})
    for element, _, n_words in pieces:
        if not (element.is_furniture or element.in_link or element.block.tag == "h1"):
            word_counts[container_of[element]] += n_words
    # Boost containers with a title: reader comments and teasers can be longer than a short article, but have no title.
    title_containers = {container_of[title] for title in titles}
    best = max(
        word_counts,
        key=lambda element: word_counts[element]
        * (_TITLE_ADVANTAGE if element in title_containers else 1),
    )
    container = (
        best.parent
        if best not in title_containers and _is_repeated_container(best, sibling_counts)
        else best
    )

    start, preceding_titles = container.start + 1, [
        title for title in titles if title.end <= container.start
    ]
    if preceding_titles and not (container.has_title or container in title_containers):
        gap_words = sum(
            n_words
            for element, _, n_words in pieces[preceding_titles[-1].end : start]
            if not element.is_furniture
        )
        start = (
            preceding_titles[-1].start if gap_words <= _MAX_WORDS_AFTER_TITLE else start
        )
    yield "likely", start, container.end
    for inner in content_elements[1:]:
        is_section = (
            inner.tag == "section" or inner.style == best.style
        ) and _is_repeated_container(inner, sibling_counts)
        if (
            container_of[inner] is inner
            and container_of[inner.parent] is container
            and not (is_section or inner.has_title)
        ):
            yield "nested", inner.start + 1, inner.end
