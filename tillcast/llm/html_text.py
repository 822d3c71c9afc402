"""Extract the main text of web pages with two-pass, rule-based block classification; see Pomikálek (2011).

The first pass classifies each block independently by link density, length and stop-word density. The second
resolves short or ambiguous blocks using the labels of their nearest classified neighbours.
"""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import takewhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.corpus import map_rows, sanitize_utf8
from tillcast.llm.html_blocks import Block, Region, extract_blocks
from tillcast.llm.wording import tokenize_words, stop_word_ratio
from tillcast.session import ensure_parallelism

GOOD = "good"
BAD = "bad"
LIKELY = "likely"
UNCLEAR = "unclear"

# Site notice phrases and comment section headings in English, Spanish, French and German.
_NOTICE_PHRASES = (
    *(
        "use cookies",
        "uses cookies",
        "all rights reserved",
        "our newsletter",
        "enable javascript",
    ),
    *("utiliza cookies", "utilizamos cookies", "todos los derechos reservados"),
    *("utilise des cookies", "utilisons des cookies", "tous droits réservés"),
    *("verwendet cookies", "verwenden cookies", "alle rechte vorbehalten"),
)
_COMMENTS_HEADING = re.compile(
    r"(?:[0-9]+ |reader |user )?(?:comments?|comentarios?|commentaires?|kommentare?)(?: \([0-9]+\))?:?"
    r"|[0-9]+ (?:replies|responses)|leave a (?:comment|reply)",
    re.IGNORECASE,
)


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for first-pass classification. Lengths are in characters."""

    max_link_density: float = 0.5
    short: int = 70
    long: int = 200
    min_stop_words: float = 0.15

    def classify(self, block: Block) -> str:
        """Classify a block independently of its neighbours.

        Titles and sentences in an article can legitimately have a high link density. Site notices resemble prose,
        so outside a marked article they are labelled ``UNCLEAR`` and resolved in the second pass.
        """
        is_prose = stop_word_ratio(tokenize_words(block.text)) >= self.min_stop_words
        if block.link_density > self.max_link_density:
            is_sentence = (
                is_prose
                and block.tag == "p"
                and block.link_density < 1
                and block.text.endswith(".")
            )
            return (
                UNCLEAR
                if block.region > Region.PAGE and (block.tag == "h1" or is_sentence)
                else BAD
            )
        if len(block.text) < self.short or self._is_notice(block):
            return UNCLEAR
        if len(block.text) < self.long:
            return LIKELY if is_prose else UNCLEAR
        return GOOD if is_prose else LIKELY

    def _is_notice(self, block: Block) -> bool:
        is_candidate = block.region == Region.PAGE and len(block.text) < 2 * self.long
        return is_candidate and any(
            map(block.text.lower().__contains__, _NOTICE_PHRASES)
        )


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Return ``page_id, url`` and the :func:`main_text` of every row, regardless of id. Null HTML yields empty text."""

    def extract_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
        return ((page_id, url, main_text(html, rules)) for page_id, url, html in rows)

    input_df = pages.select(
        F.col("page_id").cast("long"), F.make_valid_utf8("url"), sanitize_utf8("html")
    )
    return map_rows(
        ensure_parallelism(input_df),
        extract_rows,
        "page_id long, url string, text string",
    )


def main_text(html: str, rules: BlockRules = BlockRules()) -> str:
    """Return a page's article text, with blocks in document order and separated by blank lines."""
    blocks, is_marked = _select_article_blocks(
        _remove_teasers(_remove_boilerplate(extract_blocks(html)))
    )
    blocks = _strip_trailing_comments(blocks)
    labels = [rules.classify(block) for block in blocks]
    if not is_marked and GOOD not in labels:
        # A short article has no GOOD block, so promote the best candidate to seed the second pass.
        title_indices = [
            i
            for i, label in enumerate(labels)
            if label == UNCLEAR and blocks[i].tag == "h1"
        ]
        if (
            candidates := [i for i, label in enumerate(labels) if label == LIKELY]
            or title_indices
        ):
            labels[max(candidates, key=lambda i: len(blocks[i].text))] = GOOD
    return "\n\n".join(
        block.text
        for block, keep in zip(blocks, _classify_by_context(blocks, labels, is_marked))
        if keep
    )


def _remove_boilerplate(blocks: list[Block]) -> list[Block]:
    """Drop blocks that the markup identifies as boilerplate.

    On a page with no other article, a boilerplate element may be just a layout wrapper. It is kept if it contains
    the title and more text than all non-boilerplate blocks combined, or if it is a form with a heading and most of
    the page's text.
    """
    char_counts: Counter[int] = Counter()
    for block in blocks:
        char_counts[block.furniture] += 0 if block.tag == "h1" else block.own_chars
    titled_ids = {block.furniture for block in blocks if block.tag == "h1"}
    has_article = 0 in titled_ids or any(
        block.region > Region.PAGE and not block.furniture for block in blocks
    )
    form_ids = {
        block.furniture for block in blocks if block.in_form and block.is_heading
    }
    allowed_ids = {0}
    total_chars = char_counts.total()
    if not has_article:
        allowed_ids.update(
            element_id
            for element_id in titled_ids
            if char_counts[element_id] > char_counts[0]
        )
        allowed_ids.update(
            form_id for form_id in form_ids if 2 * char_counts[form_id] > total_chars
        )
    return [block for block in blocks if block.furniture in allowed_ids]


def _remove_teasers(blocks: list[Block]) -> list[Block]:
    """Drop untitled article elements shorter than the longest titled one, as they are teasers for other articles."""
    char_counts: Counter[int] = Counter()
    for block in blocks:
        char_counts[block.story] += block.own_chars
    titled_ids = {block.story for block in blocks if block.story and block.tag == "h1"}
    max_chars = max((char_counts[article_id] for article_id in titled_ids), default=0)
    return [
        block
        for block in blocks
        if not block.story
        or block.story in titled_ids
        or char_counts[block.story] >= max_chars
    ]


def _select_article_blocks(blocks: list[Block]) -> tuple[list[Block], bool]:
    """Return the candidate article blocks and whether the markup explicitly marks them as content.

    An untitled region with under a quarter of the non-link text is treated as a teaser. A larger one is returned
    with the nearest preceding title.
    """
    total_chars = sum(block.own_chars for block in blocks)
    for region in (Region.ARTICLE, Region.MAIN):
        region_blocks = [block for block in blocks if block.region >= region]
        if any(block.tag == "h1" for block in region_blocks):
            return region_blocks, True
        if (
            region_blocks
            and 4 * sum(block.own_chars for block in region_blocks) >= total_chars
        ):
            preceding = takewhile(lambda block: block is not region_blocks[0], blocks)
            return [block for block in preceding if block.tag == "h1"][
                -1:
            ] + region_blocks, True
    return blocks, False


def _strip_trailing_comments(blocks: list[Block]) -> list[Block]:
    """Drop trailing comment sections, identified by heading. A section is kept if the article continues after it."""
    end, next_heading_tag = len(blocks), None
    for i in range(len(blocks) - 1, 0, -1):
        block = blocks[i]
        if block.is_heading and (
            next_heading_tag is None or block.tag < next_heading_tag
        ):
            if block.tag != "h1" and _COMMENTS_HEADING.fullmatch(block.text):
                end, next_heading_tag = i, None
            else:
                next_heading_tag = block.tag
    return blocks[:end]


def _find_nearest_classified(
    labels: Sequence[str], indices: range
) -> dict[int, int | None]:
    """Map each block index to the nearest ``GOOD`` or ``BAD`` block before it in ``indices``, or ``None``."""
    nearest, last_classified = {}, None
    for i in indices:
        nearest[i] = last_classified
        if labels[i] in (GOOD, BAD):
            last_classified = i
    return nearest


def _classify_by_context(
    blocks: Sequence[Block], labels: Sequence[str], is_marked: bool
) -> Iterator[bool]:
    """Yield whether to keep each block. Marked article boundaries count as good neighbours, page boundaries as bad.

    Between a good and a bad neighbour, a heading is classified with the content that follows it. Any other block
    is kept if it is likely prose or has the same parent as the good neighbour.
    """
    preceding = _find_nearest_classified(labels, range(len(labels)))
    following = _find_nearest_classified(labels, range(len(labels))[::-1])

    def is_good(neighbour: int | None) -> bool:
        return is_marked if neighbour is None else labels[neighbour] == GOOD

    for i, (block, label) in enumerate(zip(blocks, labels)):
        good_neighbours = [
            neighbour
            for neighbour in (preceding[i], following[i])
            if is_good(neighbour)
        ]
        if label in (GOOD, BAD):
            yield label == GOOD
        elif len(good_neighbours) != 1:
            yield bool(good_neighbours) or is_marked and (
                label == LIKELY or block.tag in ("h1", "p")
            )
        elif block.is_heading and is_good(following[i]):
            yield True
        elif block.is_heading and block.tag != "h1" and following[i] == i + 1:
            yield False
        else:
            yield is_marked or label == LIKELY or blocks[
                good_neighbours[0]
            ].parent == block.parent
