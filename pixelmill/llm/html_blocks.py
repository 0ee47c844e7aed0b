"""Split an HTML page into a flat list of text blocks and compute numeric features for each.

The base features are the word counts and link densities of a block and its neighbours
(Kohlschütter et al., 2010). These cannot distinguish a user comment or a long advert from an
article paragraph, so each block also gets features for its markup and its position relative to the
main content.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from operator import attrgetter
from typing import NamedTuple

FEATURES = (
    *("words", "link_density"),
    *("previous_words", "previous_link_density", "next_words", "next_link_density"),
    *("is_heading", "is_headline", "furniture", "zone", "is_stray", "clutter"),
)
# Boilerplate levels inferred from markup, and block zones relative to the main content.
UNMARKED, ARTICLE_HEADER, FURNITURE = 0, 1, 2
OUTSIDE, BOXED, LEAD, BODY = 0, 1, 2, 3
# Container scoring: the share of words credited to the parent, and the multipliers for being
# marked up as an article and for following the headline.
PARENT_SHARE = 1 / 3
NAMED_ARTICLE_FACTOR = 2
AFTER_HEADLINE_FACTOR = 5

# HTML tags grouped by their effect on text flow.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template "
    "textarea title video".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = frozenset(
    "article aside body center dialog div footer form header html main nav section td".split()
)
BLOCK_TAGS = CONTAINER_TAGS.union(
    HEADING_TAGS,
    "address blockquote br caption dd details dl dt fieldset figcaption figure hgroup hr legend li "
    "menu ol p pre summary table tbody tfoot th thead tr ul".split(),
)
# Maps a start tag to the open elements it implicitly closes.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Tags, and tokens in class, id and role attributes, that indicate an element's purpose.
BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads adsense advert advertisement advertising adverts alert aside banner breadcrumb "
    "breadcrumbs byline comment commentlist comments complementary consent contentinfo cookie "
    "cookies copyright dialog disclaimer discussion foot footer form gdpr legal login masthead "
    "menu menubar modal nav navbar navigation newsletter notice pager pagination popup promo "
    "promotion recommended related replies reply respond responses search share sharing side "
    "sidebar signup social sponsor sponsored subscribe tags teaser toolbar topbar widget".split()
)
HEADER_WORDS = frozenset("head header meta".split())
ARTICLE_WORDS = frozenset("article content entry main post story".split())

_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element, with properties derived from its ancestors and its content.

    ``box`` is the nearest block-level element, ``holder`` the nearest multi-block container and
    ``article`` the nearest ``article``; each may be the element itself. ``furniture`` is the
    boilerplate level.
    """

    tag: str
    parent: "Element | None" = None
    names: frozenset[str] = frozenset()
    classes: str | None = None
    depth: int = 0
    box: "Element | None" = None
    holder: "Element | None" = None
    article: "Element | None" = None
    is_unseen: bool = False
    is_link: bool = False
    in_article: bool = False
    zone: int = OUTSIDE
    furniture: int = UNMARKED
    has_title: bool = False
    n_blocks: int = 0
    prose_words: float = 0


class Block(NamedTuple):
    """The text between two block boundaries, and the outermost element that contributes to it."""

    text: str
    words: int
    link_density: float
    element: Element


def extract_block_features(html: str) -> tuple[list[str], list[tuple]]:
    """Return a page's block texts in document order, and the ``FEATURES`` values of each block."""
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    blocks = parser.blocks
    _accumulate_element_counts(parser.elements, blocks)
    _mark_boilerplate(parser.elements)
    headline_idx = _find_headline_index(blocks, " ".join("".join(parser.title).split()))
    zones = _assign_zones(parser.elements, blocks, headline_idx)
    stats = [
        (0, 0.0),
        *((block.words, block.link_density) for block in blocks),
        (0, 0.0),
    ]
    features = [
        (
            *(*stats[i + 1], *stats[i], *stats[i + 2]),
            *(
                block.element.box.tag in HEADING_TAGS,
                i == headline_idx,
                block.element.furniture,
            ),
            *context,
        )
        for i, (block, *context) in enumerate(
            zip(blocks, zones, *_compute_noise_features(blocks, zones))
        )
    ]
    return [block.text for block in blocks], features


class _BlockParser(HTMLParser):
    """Single-pass block parser that tolerates missing and unmatched end tags, as browsers do."""

    def __init__(self):
        super().__init__()
        root = Element("html")
        root.box = root.holder = root
        self.elements = [root]
        self.blocks = []
        self.title = []
        self._current = root
        self._open = Counter()
        self._pieces = []

    def handle_starttag(self, tag, attrs):
        if tag in BLOCK_TAGS and not self._current.is_unseen:
            self._end_block()
        if tag in VOID_TAGS:
            return
        if tag == "a":
            self.handle_endtag("a")
        while tag in BLOCK_TAGS and self._current.box.tag in (
            "p",
            *IMPLIED_END_TAGS.get(tag, ()),
        ):
            self.handle_endtag(self._current.box.tag)
        parent, attributes = self._current, dict(attrs)
        tokens = _attribute_tokens(attributes)
        classes = attributes.get("class")
        element = Element(tag, parent, tokens, classes, parent.depth + 1)
        element.box = (
            element if tag in BLOCK_TAGS or tag in NON_TEXT_TAGS else parent.box
        )
        element.is_unseen = (
            parent.is_unseen or tag in NON_TEXT_TAGS or _is_hidden(tag, attributes)
        )
        element.is_link = parent.is_link or (tag == "a" and "href" in attributes)
        self.elements.append(element)
        self._current = element
        self._open[tag] += 1

    def handle_endtag(self, tag):
        if tag in BLOCK_TAGS and not self._current.is_unseen:
            self._end_block()
        closed_tag = None
        while self._open[tag] and closed_tag != tag:
            closed_tag, self._current = self._current.tag, self._current.parent
            self._open[closed_tag] -= 1

    def handle_data(self, data):
        if not self._current.is_unseen:
            self._pieces.append((data, self._current))
        elif self._current.tag == "title":
            self.title.append(data)

    def parse_marked_section(self, i, report=1):
        # The base method raises on "<![" with an unknown keyword; browsers treat it as a comment.
        return self.parse_bogus_comment(i, report)

    def close(self):
        super().close()
        self._end_block()

    def _end_block(self):
        fragments, self._pieces = self._pieces, []
        if words := "".join(data for data, _ in fragments).split():
            sizes = [(len(data.strip()), element) for data, element in fragments]
            link_chars = sum(size for size, element in sizes if element.is_link)
            outermost = min(
                (elem for size, elem in sizes if size), key=lambda elem: elem.depth
            )
            link_density = link_chars / sum(size for size, _ in sizes)
            self.blocks.append(
                Block(" ".join(words), len(words), link_density, outermost)
            )


def _attribute_tokens(attributes):
    attr_text = " ".join(
        attributes.get(key) or "" for key in ("class", "id", "role", "itemprop")
    )
    return frozenset(token.lower() for token in _NAME_PART.findall(attr_text))


def _is_hidden(tag, attributes):
    style = attributes.get("style") or ""
    is_hidden = "hidden" in attributes or bool(_HIDDEN_STYLE.search(style))
    return is_hidden and tag not in (
        "html",
        "body",
    )  # scripts reveal a page that starts hidden


def _accumulate_element_counts(elements, blocks):
    """Count the blocks and non-link words in each element's subtree."""
    for block in blocks:
        block.element.n_blocks += 1
        if block.element.box.tag not in HEADING_TAGS:
            block.element.prose_words += block.words * (1 - block.link_density)
    for element in reversed(elements[1:]):
        element.parent.n_blocks += element.n_blocks
        element.parent.prose_words += element.prose_words
        element.parent.has_title |= element.has_title or element.tag in ("h1", "main")


def _mark_boilerplate(elements):
    page_words = max(elements[0].prose_words, 1)
    for element in elements[1:]:
        parent = element.parent
        tokens = element.names | {element.tag}
        share = element.prose_words / page_words
        # Layout wrappers (a "has-sidebar" div, a page-wide form) contain the article itself.
        is_layout = element.tag in ("html", "body", "main") or (
            element.has_title and share >= 0.25
        )
        if element.tag in BOILERPLATE_TAGS or (
            tokens & BOILERPLATE_WORDS and not is_layout
        ):
            element.furniture = FURNITURE
        elif tokens & HEADER_WORDS and (element.tag == "header" or not is_layout):
            is_document_head = element.tag == "head"
            level = ARTICLE_HEADER if parent.in_article else FURNITURE
            element.furniture = UNMARKED if is_document_head else level
        element.furniture = max(element.furniture, parent.furniture)
        element.in_article = parent.in_article or (
            element.tag != "body" and not tokens.isdisjoint(ARTICLE_WORDS)
        )


def _find_headline_index(blocks, title):
    """Return the index of the most likely headline block, or None if there is no candidate."""

    def score(i):
        text, _, _, element = blocks[i]
        return (
            element.in_article,
            len(text) * (text in title),
            element.box.tag == "h1",
            -i,
        )

    def is_candidate(text, words, link_density, element):
        is_title_prefix = title.startswith(text) and (
            element.box.tag in HEADING_TAGS or words > 2
        )
        is_site_name = link_density == 1 and not element.in_article
        looks_like_headline = element.box.tag == "h1" or is_title_prefix
        return (
            looks_like_headline and not is_site_name and element.furniture < FURNITURE
        )

    return max(
        (i for i, block in enumerate(blocks) if is_candidate(*block)),
        key=score,
        default=None,
    )


def _assign_zones(elements, blocks, headline_idx):
    """Return the zone of each block.

    ``BODY`` covers the main container, its siblings with the same tag and classes, and the
    enclosing ``article``. A multi-block ``div`` nested in the body is ``BOXED``, and ``LEAD`` runs
    from the headline to the body.
    """
    main = _find_main_container(elements, blocks, headline_idx)
    include_siblings = main.tag == "section" or (
        main.tag != "article" and bool(main.classes)
    )
    sibling_key = attrgetter("parent", "tag", "classes")
    for element in elements:
        is_matching_sibling = include_siblings and sibling_key(element) == sibling_key(
            main
        )
        if element in (main, main.article) or is_matching_sibling:
            element.zone = BODY
        elif element.parent and element.parent.zone != OUTSIDE:
            is_container_div = element.holder is element and element.tag == "div"
            element.zone = BOXED if is_container_div else element.parent.zone
    zones = [block.element.zone for block in blocks]
    if headline_idx is not None and BODY in zones[headline_idx:]:
        body_start = zones.index(BODY, headline_idx)
        zones[headline_idx:body_start] = [LEAD] * (body_start - headline_idx)
        if not main.article:
            zones[:headline_idx] = [OUTSIDE] * headline_idx
    return zones


def _find_main_container(elements, blocks, headline_idx):
    """Return the container with the top prose score, within the headline's ``article`` if any."""
    for element in elements[1:]:
        is_multi_block = element.tag in CONTAINER_TAGS and element.n_blocks > 1
        is_container = is_multi_block or element.tag in ("article", "main")
        element.holder = element if is_container else element.parent.holder
        element.article = (
            element if element.tag == "article" else element.parent.article
        )

    weights = Counter()
    for block in blocks:
        if block.element.furniture == UNMARKED:
            container = block.element.holder
            words = block.words * (1 - block.link_density)
            weights[container] += words
            weights[(container.parent or container).holder] += words * PARENT_SHARE
    after_headline = blocks[headline_idx + 1 :] if headline_idx is not None else []
    prose_blocks = (
        b for b in after_headline if not b.element.furniture and b.link_density < 0.5
    )
    first_prose = next((block.element.holder for block in prose_blocks), None)
    article = blocks[headline_idx].element.article if headline_idx is not None else None

    def score(element):
        boost = NAMED_ARTICLE_FACTOR if element.in_article else 1
        return (
            weights[element]
            * boost
            * (AFTER_HEADLINE_FACTOR if element is first_prose else 1)
        )

    candidates = (elem for elem in weights if article in (None, elem.article))
    return max(candidates, key=score, default=article or elements[0])


def _compute_noise_features(blocks, zones):
    """Return the ``is_stray`` and ``clutter`` features of each block.

    Bare text in its own container is stray if most of the body's words are in paragraphs.
    ``clutter`` is the fraction of a ``BOXED`` block's container that is stray text or links.
    """
    is_bare = [block.element.box.tag in CONTAINER_TAGS for block in blocks]
    body_words = Counter()
    for block, zone, bare in zip(blocks, zones, is_bare):
        body_words[bare] += block.words * (zone == BODY and not block.element.furniture)
    is_stray = [
        bare
        and body_words[False] > body_words[True]
        and (zone < LEAD or box.holder is not box)
        for bare, zone, box in zip(
            is_bare, zones, (block.element.box for block in blocks)
        )
    ]
    containers = [block.element.holder for block in blocks]
    block_counts = Counter(containers)
    noise = Counter()
    for block, container, stray in zip(blocks, containers, is_stray):
        noise[container] += max(stray, block.link_density)
    clutter = [
        noise[c] / block_counts[c] * (zone == BOXED)
        for c, zone in zip(containers, zones)
    ]
    return is_stray, clutter
