"""Extract the main text of web pages by block rules in two passes (after Pomikálek, 2011).

The first pass judges each block alone: running text is long, rich in stop words and poor in links.
Most short blocks cannot be judged so, and in the second pass take their label from the nearest
decided blocks. Where the markup shows which element is the article, its borders count as good
neighbours, so that its headline and closing line stay and what surrounds it does not. An article
may go on beside that element, and its borders are then those of all its parts.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, zip_longest

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from paystar.llm.frames import prepare_for_arrow, utf8_bytes
from paystar.llm.html_blocks import Block, Element, Page

# The commonest function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be but by for from had has have he her his i in is it its not of on or she
    that the their they this to was we were which will with you
    als am auch auf aus bei das dem den der des die ein eine einen er es für hat ich im ist mit nach
    nicht sich sie sind und von wie wird zu
    au avec ce dans de du elle en est et il je la le les ne nous par pas plus pour que qui se sont
    sur un une vous
    al como con del el la las lo los más no para pero por su sus una y
    """.split())
# Headings that announce what readers wrote, in the same languages.
_COMMENT_HEADING_PATTERN = re.compile(
    r"(\d+ |reader |leave a )?(comments?|repl(y|ies)|responses|kommentare?|commentaires?"
    r"|comentarios?)( \(\d+\))?:?",
    re.IGNORECASE,
)
_HEADING_TAGS = frozenset(["h1", "h2", "h3", "h4", "h5", "h6"])
_POST_TAGS = frozenset(["article", "div", "li"])
_CONTAINER_TAGS = frozenset(["div", "table", "tbody", "td", "tr"])
_BYLINE_CHARS = 50
_MENU_LINKS = 3
_PUNCTUATION = ".,;:!?¡¿\"'()«»“”„"

_GOOD = "good"
_NEARLY_GOOD = "nearly good"
_UNDECIDED = "undecided"
_BAD = "bad"
_PROSE_LABELS = (_GOOD, _NEARLY_GOOD)


@dataclass(frozen=True)
class BlockThresholds:
    """The thresholds of the first pass.

    Attributes:
        short_chars: A shorter block is left to its neighbours.
        long_chars: A block needs this length to be good on its own.
        min_stop_density: With a smaller share of stop words, a block is no running text.
        good_stop_density: A block needs this share to be good on its own.
        max_link_density: With more of its text in links, a block is bad; in an article, twice that.
        stop_words: In lower case, for all languages of the corpus.
    """

    short_chars: int = 70
    long_chars: int = 150
    min_stop_density: float = 0.08
    good_stop_density: float = 0.15
    max_link_density: float = 0.33
    stop_words: frozenset[str] = STOP_WORDS

    def classify(self, block: Block) -> str:
        """The label that a block earns by itself."""
        if block.link_density > self.max_link_density:
            return _BAD
        if len(block.text) < self.short_chars:
            return _UNDECIDED
        words = [word.strip(_PUNCTUATION) for word in block.text.lower().split()]
        density = sum(map(self.stop_words.__contains__, words)) / len(words)
        if density >= self.good_stop_density and len(block.text) >= self.long_chars:
            return _GOOD
        return _NEARLY_GOOD if density >= self.min_stop_density else _BAD


def extract_main_text(
    pages: DataFrame,
    rules: BlockThresholds = BlockThresholds(),
    *,
    html_col: str = "html",
) -> DataFrame:
    """Every row with its :func:`main_text` as ``text``, which replaces a column of that name.

    The whole page is read, in one stage without a shuffle. A page that is null or has no main text
    gives an empty text. Broken markup is read as far as it goes, and never fails.
    """

    @arrow_udf("string")
    def extract(htmls: pa.Array) -> pa.Array:
        texts = [
            main_text(html.as_py().decode("utf-8-sig", "replace"), rules)
            for html in htmls
        ]
        return pa.array(texts, pa.string())

    # Marked so, the function is not run again for each later use of its result.
    return prepare_for_arrow(pages).withColumn(
        "text", extract.asNondeterministic()(utf8_bytes(html_col))
    )


def main_text(html: str, rules: BlockThresholds = BlockThresholds()) -> str:
    """The good blocks of a page, one on each line, with references decoded and spaces collapsed."""
    page = Page(html)
    labels = [rules.classify(block) for block in page.blocks]
    furniture = _boilerplate_mask(page, labels)
    article = _find_article_element(page, labels, furniture)
    if article is None:
        blocks, border = page.blocks, _BAD
        labels = [_BAD if marked else label for label, marked in zip(labels, furniture)]
    else:
        extent = _find_article_range(article, page, labels, furniture)
        places = [place for place in extent if not furniture[place]]
        blocks, border = [page.blocks[place] for place in places], _GOOD
        labels = [
            _relabel_article_block(page.blocks[place], labels[place], rules)
            for place in places
        ]
    return "\n".join(
        block.text for block in _select_blocks_by_context(blocks, labels, border)
    )


def _relabel_article_block(block: Block, label: str, rules: BlockThresholds) -> str:
    """Lists, code and other languages lack stop words, so here only links make a block bad."""
    if block.container.tag == "h1":
        return _GOOD
    if label == _BAD and block.link_density <= 2 * rules.max_link_density:
        return _NEARLY_GOOD
    return label


def _select_blocks_by_context(
    blocks: Sequence[Block], labels: Sequence[str], border: str
) -> list[Block]:
    """The second pass: the blocks that are good, by themselves or by their decided neighbours.

    Between a good and a bad neighbour, a heading goes with what follows it. Another block stays if
    it is in the article or is set like the good one, with its tag, class and parent.
    """
    before = _nearest_classified_blocks(blocks, labels, border)
    after = _nearest_classified_blocks(blocks[::-1], labels[::-1], border)[::-1]
    kept = []
    for block, label, *sides in zip(blocks, labels, before, after):
        good = [neighbour for side, neighbour in sides if side == _GOOD]
        if len(good) != 1:
            stays = bool(good) or (label == _NEARLY_GOOD and border == _GOOD)
        elif block.container.tag in _HEADING_TAGS:
            stays = sides[1][0] == _GOOD
        else:
            stays = border == _GOOD or _has_same_markup(
                block.container, good[0].container
            )
        if stays:
            kept.append(block)
    return kept


def _nearest_classified_blocks(
    blocks: Sequence[Block], labels: Sequence[str], border: str
) -> list[tuple[str, Block | None]]:
    """For each block, the last good or bad one up to and including itself."""
    found, last = [], (border, None)
    for block, label in zip(blocks, labels):
        last = (label, block) if label in (_GOOD, _BAD) else last
        found.append(last)
    return found


def _has_same_markup(first: Element, second: Element) -> bool:
    return (first.tag, first.names, first.parent) == (
        second.tag,
        second.names,
        second.parent,
    )


class _PrefixSum:
    """The sum of a number for each block, over the page and over any run of blocks."""

    def __init__(self, numbers: Iterable[float], ignored: Sequence[bool] = ()) -> None:
        counted = (
            0 if skip else number for number, skip in zip_longest(numbers, ignored)
        )
        self._before = [0, *accumulate(counted)]
        self.total = self._before[-1]

    def within(self, element: Element) -> float:
        return self._before[element.end] - self._before[element.first]

    def before(self, place: int) -> float:
        return self._before[place]


def _prose_lengths(page: Page, labels: Sequence[str]) -> list[int]:
    return [
        len(block.text) * (label in _PROSE_LABELS)
        for block, label in zip(page.blocks, labels)
    ]


def _boilerplate_mask(page: Page, labels: Sequence[str]) -> list[bool]:
    """For each block, whether the markup puts it in a menu, advert, comment or the like.

    A mark is not believed on what wraps the headline and most of the prose, such as a form around
    the whole page. The header of an article is part of that article.
    """
    prose = _PrefixSum(_prose_lengths(page, labels))
    headlines = _PrefixSum(block.container.tag == "h1" for block in page.blocks)

    def is_believed(element: Element) -> bool:
        if element.tag == "header":
            is_title = element.parent.is_content and headlines.within(element)
            return not (is_title or element.parent.tag == "article")
        wraps_content = (
            2 * prose.within(element) > prose.total or element.parent.is_content
        )
        return not (headlines.within(element) and wraps_content)

    marked = [
        each.places for each in page.elements if each.is_furniture and is_believed(each)
    ]
    rest = _PrefixSum(
        _prose_lengths(page, labels), _ranges_to_mask(marked, len(labels))
    )
    threads = [
        places
        for places in _find_comment_threads(page, labels)
        if rest.before(places.start)
    ]
    return _ranges_to_mask([*marked, *threads], len(labels))


def _find_comment_threads(page: Page, labels: Sequence[str]) -> Iterator[range]:
    """What looks like comments, though nothing marks it so.

    That is the rest of an element after a heading that announces them, or an element filled with
    posts, each a short line that names a writer and then running text.
    """
    for place, block in enumerate(page.blocks):
        if block.container.tag in _HEADING_TAGS and _COMMENT_HEADING_PATTERN.fullmatch(
            block.text
        ):
            yield range(place, block.container.parent.end or len(labels))
    prose = _PrefixSum(_prose_lengths(page, labels))
    posts = defaultdict(list)
    for element in page.elements:
        if (
            element.tag in _POST_TAGS
            and len(element.places) > 1
            and prose.within(element)
        ):
            byline, body = page.blocks[element.first : element.first + 2]
            is_set_apart = byline.links or not _has_same_markup(
                byline.container, body.container
            )
            is_section = element.in_article or byline.container.tag in _HEADING_TAGS
            if len(byline.text) < _BYLINE_CHARS and is_set_apart and not is_section:
                posts[element.parent].append(len(element.places))
    for parent, sizes in posts.items():
        if len(sizes) > 1 and 2 * sum(sizes) > len(parent.places):
            yield parent.places


def _ranges_to_mask(runs: Iterable[range], count: int) -> list[bool]:
    depth = [0] * (count + 1)
    for run in runs:
        depth[run.start] += 1
        depth[run.stop] -= 1
    return [marks > 0 for marks in accumulate(depth[:-1])]


def _find_article_element(
    page: Page, labels: Sequence[str], furniture: Sequence[bool]
) -> Element | None:
    """The element at the heart of the main text: the smallest that shows the first of these signs.

    1. It is the only ``article`` with a headline.
    2. It holds the headline and a fair part of the prose.
    3. It is marked as content and holds much of the text.
    4. Its own paragraphs are most of the prose.

    An unmarked element around the whole page shows nothing.
    """
    lengths = _prose_lengths(page, labels)
    prose = _PrefixSum(lengths, furniture)
    own_prose = Counter()
    for block, length, skip in zip(page.blocks, lengths, furniture):
        owner = (
            block.container.parent
            if len(block.container.places) == 1
            else block.container
        )
        own_prose[owner] += 0 if skip else length
    text = _PrefixSum(
        (len(each.text) * (1 - each.link_density) for each in page.blocks), furniture
    )
    titles = _PrefixSum(
        (block.container.tag == "h1" for block in page.blocks), furniture
    )
    headlines = _PrefixSum(_headline_mask(page, labels), furniture)

    parts = [
        each
        for each in page.elements
        if each.is_content or len(each.places) < len(labels)
    ]
    articles = [each for each in parts if each.tag == "article" and titles.within(each)]
    signs = (
        lambda each: len(articles) == 1 and each is articles[0],
        lambda each: 0 < headlines.within(each) == headlines.total
        and 4 * prose.within(each) > prose.total,
        lambda each: each.is_content and 3 * text.within(each) > 2 * text.total,
        lambda each: 5 * own_prose[each] > 3 * prose.total,
    )
    for shows_sign in signs:
        if found := list(filter(shows_sign, parts)):
            return min(found, key=lambda each: len(each.places))
    return None


def _find_article_range(
    article: Element, page: Page, labels: Sequence[str], furniture: Sequence[bool]
) -> range:
    """The places from the first to the last part of an article, within any ``article`` or ``main``.

    What stands beside the element, or beside one around it, is a part if it has a good block, or if
    it is marked as content or is a like section and has prose or a heading. A box with one block
    may be a teaser, so it has to be marked as content or be set like the box with the headline.
    """
    wrapped, inner = {}, article
    while inner.parent and inner.tag not in ("article", "main"):
        wrapped[inner.parent.container] = inner
        inner = inner.parent.container
    if not wrapped:
        return article.places
    beside = [
        each
        for each in page.elements
        if wrapped.get(each.parent.container, each) != each
    ]
    beside += [
        Element("p", block.container, place, place + 1)
        for place, block in enumerate(page.blocks)
        if block.container in wrapped
    ]
    beside = [each for each in beside if each.places]
    good = _PrefixSum((label == _GOOD for label in labels), furniture)
    prose = _PrefixSum(_prose_lengths(page, labels), furniture)
    headings = _PrefixSum(
        (block.container.tag in _HEADING_TAGS for block in page.blocks), furniture
    )
    has_headline = (
        _PrefixSum(_headline_mask(page, labels), furniture).within(article) > 0
    )
    in_content = _ranges_to_mask(
        (each.places for each in page.elements if each.is_content), len(labels)
    )

    def is_part(element: Element) -> bool:
        sibling = wrapped[element.parent.container]
        is_marked = in_content[element.first]
        is_alike = _has_same_markup(element, sibling)
        if element.tag in _CONTAINER_TAGS and len(element.places) == 1:
            return prose.within(element) > 0 and (
                is_marked or (is_alike and has_headline)
            )
        belongs = is_marked or element.tag == sibling.tag == "section"
        if prose.within(element):
            return belongs or is_alike or good.within(element) > 0
        return belongs and headings.within(element) > 0

    parts = list(filter(is_part, beside))
    # Short lines, lists and code go with the loose paragraphs or the marked content around them.
    loose = {each.parent for each in parts if each.tag == "p"}
    continued = {each.parent for each in parts}
    parts += [
        each
        for each in beside
        if each.parent in loose and each.tag not in _CONTAINER_TAGS
    ]
    parts += [
        each for each in beside if each.parent in continued and in_content[each.first]
    ]
    parts.append(article)
    return range(min(each.first for each in parts), max(each.end for each in parts))


def _headline_mask(page: Page, labels: Sequence[str]) -> list[bool]:
    """The ``h1`` blocks that lead into prose.

    One names the site instead if a menu comes between, or any link and then another heading.
    """
    found, links, headed = [], _MENU_LINKS, False
    for block, label in zip(reversed(page.blocks), reversed(labels)):
        found.append(
            block.container.tag == "h1" and links < (1 if headed else _MENU_LINKS)
        )
        links = 0 if label in _PROSE_LABELS else links + block.links
        headed = label not in _PROSE_LABELS and (
            headed or block.container.tag in _HEADING_TAGS
        )
    return found[::-1]
