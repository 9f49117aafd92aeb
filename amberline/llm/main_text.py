"""Extract the main text of web pages with a two-pass, rule-based block classifier.

Blocks that the markup identifies as boilerplate are dropped up front, such as a `nav`, anything
outside a marked article, or anything under a heading like "3 comments". The first pass classifies
each remaining block independently by link density, length and stop word density, which separates
prose from keyword lists. Short blocks remain undecided, and in the second pass they inherit the
labels of their nearest decided neighbours (Pomikalek, "Removing boilerplate and duplicate content
from web corpora", 2011).
"""

import re
from bisect import bisect
from collections import defaultdict
from collections.abc import Sequence
from enum import Enum, auto
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amberline.llm.columns import restore_columns, stash_columns, sanitize_text
from amberline.llm.html_blocks import (
    HEADINGS,
    BODY_TEXT_TAGS,
    Block,
    Hint,
    ContentMarker,
    Page,
    split_blocks,
)
from amberline.llm.workers import make_arrow_udf

# Common function words of English, French, German and Spanish, each in alphabetical order.
STOP_WORDS = frozenset("""
    a about after all an and are as at be been but by can for from had has have he her his if in is
    it its not of on or she that the their there they this to was we were which who will with you

    à au aux avec ce cette dans de des du elle en est et il la le les mais ne nous ont ou par pas
    plus pour que qui sa se son sont sur un une vous

    aber als am auch auf aus bei das dass dem den der des die ein eine er es für hat im in ist mit
    nach nicht sich sie sind und von war wie wird zu

    al como con de del el en es este ha la las lo los más no para pero por que se su sus un una y
    """.split())

_WORD_PATTERN = re.compile(r"\w+")
# Comment section headings, in the same four languages.
_COMMENTS_HEADING_PATTERN = re.compile(
    r"(?:\d+ |one |readers?['’]? |user )?"
    r"(?:comments?|commentaires?|(?:leser)?kommentare?|comentarios?)(?: ?\(\d+\))? ?:?"
    r"|(?:\d+|one) (?:comments?|repl(?:y|ies)|responses?|thoughts?)(?: (?:on|to) [\"“].*)?"
    r"|leave a (?:comment|reply)",
    re.IGNORECASE,
)
# Fraction of a page's text that marked elements must exceed for each content marker to be trusted.
_MIN_SHARE_BY_MARKER = {
    ContentMarker.ARTICLE: 0.25,
    ContentMarker.MAIN: 0.25,
    ContentMarker.NAMED: 0.5,
}


class Label(Enum):
    """Block label. `GOOD` and `BAD` are final; `SHORT` means too little evidence to classify."""

    GOOD = auto()
    BAD = auto()
    NEAR_GOOD = auto()
    SHORT = auto()


class BlockRules(NamedTuple):
    """Block classification thresholds.

    Lengths are in characters. `good_density` is the minimum fraction of `stop_words` in prose.
    """

    stop_words: frozenset[str] = STOP_WORDS
    short_length: int = 70
    good_length: int = 150
    low_density: float = 0.1
    good_density: float = 0.2
    max_link_density: float = 0.33
    max_link_density_in_article: float = 0.7


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Add the main `text` extracted from each page's full `html`, and `n_chars` in code points.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines in document order. Null, empty and boilerplate-only pages produce an empty text.
    All rows are returned, including duplicates. Other columns are preserved, unless an added column
    of the same name overwrites them. No shuffle is required.
    """
    extract_udf = make_arrow_udf(
        pages.sparkSession, partial(_extract_batch, rules), "string"
    )
    extracted = stash_columns(pages, text=extract_udf(sanitize_text("html")))
    return restore_columns(
        extracted, pages, "text", n_chars=F.length("text").cast("bigint")
    )


def extract_page_text(source: str, rules: BlockRules = BlockRules()) -> str:
    """Extract the main text from a single HTML page."""
    page, in_article = _select_candidate_blocks(split_blocks(source), rules)
    tags = [page.elements[block.element].tag for block in page.blocks]
    labels = [
        classify_block(block, tag, in_article, rules)
        for block, tag in zip(page.blocks, tags)
    ]
    labels = _propagate_labels(
        page, _ensure_good_block(page.blocks, labels), in_article
    )
    return "\n".join(
        block.text for block, label in zip(page.blocks, labels) if label is Label.GOOD
    )


def classify_block(
    block: Block, tag: str, in_article: bool, rules: BlockRules = BlockRules()
) -> Label:
    """Classify a block independently of its neighbours (first pass).

    In an article or paragraph, text without stop words stays undecided, as it may be data or code.
    """
    length = len(block.text)
    max_link_density = (
        rules.max_link_density_in_article if in_article else rules.max_link_density
    )
    if block.link_chars > max_link_density * length and not (
        in_article and tag == "h1"
    ):
        return Label.BAD
    if length < rules.short_length:
        return Label.BAD if "©" in block.text and not in_article else Label.SHORT
    words = _WORD_PATTERN.findall(block.text.lower())
    stop_word_density = sum(map(rules.stop_words.__contains__, words)) / max(
        len(words), 1
    )
    if stop_word_density >= rules.good_density and length >= rules.good_length:
        return Label.GOOD
    if stop_word_density >= rules.low_density:
        return Label.NEAR_GOOD
    return Label.SHORT if in_article or tag in BODY_TEXT_TAGS else Label.BAD


def _extract_batch(rules: BlockRules, sources: pa.Array) -> pa.StringArray:
    return pa.array(
        [extract_page_text(source, rules) for source in sources.to_pylist()],
        pa.string(),
    )


def _select_candidate_blocks(page: Page, rules: BlockRules) -> tuple[Page, bool]:
    """Filter blocks by markup. Return the filtered page and whether it is marked as the article."""
    is_wrapper = _flag_article_wrappers(page)
    markers = [ContentMarker.NONE]
    is_excluded = [False]
    in_header = [False]
    for idx, (_, parent, hint, marker) in enumerate(page.elements[1:], 1):
        is_boilerplate = hint is Hint.FURNITURE or (
            hint is Hint.SUSPECT and not is_wrapper[idx]
        )
        is_excluded.append(
            is_excluded[parent]
            or is_boilerplate
            or (hint is Hint.HEADER and not markers[parent])
        )
        in_header.append(in_header[parent] or hint is Hint.HEADER)
        markers.append(max(markers[parent], marker))

    def get_tag(block: Block) -> str:
        return page.elements[block.element].tag

    # Keep only the headings from an article's own header.
    blocks = [block for block in page.blocks if not is_excluded[block.element]]
    blocks = [
        block
        for block in blocks
        if get_tag(block) in HEADINGS or not in_header[block.element]
    ]
    blocks = _drop_comment_blocks(page._replace(blocks=blocks), rules)
    for marker, min_share in _MIN_SHARE_BY_MARKER.items():
        marked = [block for block in blocks if markers[block.element] >= marker]
        has_title = marker > ContentMarker.NAMED and any(
            get_tag(b) == "h1" and not b.link_chars for b in marked
        )
        if has_title or _count_non_link_chars(
            marked
        ) > min_share * _count_non_link_chars(blocks):
            return page._replace(blocks=marked), True
    return page._replace(blocks=blocks), False


def _drop_comment_blocks(page: Page, rules: BlockRules) -> list[Block]:
    """Drop user comments, which are also prose and can only be detected by their heading.

    A comment section must follow some text. It ends at the next heading of equal or higher rank, or
    at the end of the element containing both its heading and the first comment.
    """
    content_blocks = []
    n_chars = 0
    heading_tag = ""
    comment_range = range(0)
    subtree_ends = _find_subtree_ends(page)
    for block, next_block in zip(page.blocks, [*page.blocks[1:], None]):
        tag = page.elements[block.element].tag
        if block.element in comment_range and not (
            tag in HEADINGS and tag <= heading_tag
        ):
            continue
        is_heading_after_text = (
            tag in HEADINGS and tag != "h1" and n_chars >= rules.good_length
        )
        if is_heading_after_text and _COMMENTS_HEADING_PATTERN.fullmatch(block.text):
            ancestor = block.element
            while (
                next_block
                and not ancestor <= next_block.element < subtree_ends[ancestor]
            ):
                ancestor = page.elements[ancestor].parent
            heading_tag = tag
            comment_range = range(ancestor, subtree_ends[ancestor])
        else:
            content_blocks.append(block)
            n_chars = n_chars + _count_non_link_chars([block])
            comment_range = range(0)
    return content_blocks


def _find_subtree_ends(page: Page) -> list[int]:
    """Return the exclusive end index of each element's subtree."""
    ends = list(range(1, len(page.elements) + 1))
    for idx in range(len(page.elements) - 1, 0, -1):
        parent = page.elements[idx].parent
        ends[parent] = max(ends[parent], ends[idx])
    return ends


def _flag_article_wrappers(page: Page) -> list[bool]:
    """Flag elements that wrap the article, so a name like "ad-page" does not exclude them."""
    sizes = [0] * len(page.elements)
    for block in page.blocks:
        sizes[block.element] += len(block.text)
    has_title = [element.tag == "h1" for element in page.elements]
    has_main = [element.mark is ContentMarker.MAIN for element in page.elements]
    for idx in range(len(page.elements) - 1, 0, -1):
        _, parent, _, marker = page.elements[idx]
        has_main[idx] |= marker is ContentMarker.ARTICLE and has_title[idx]
        has_main[parent] |= has_main[idx]
        has_title[parent] |= has_title[idx]
        sizes[parent] += sizes[idx]
    return [
        m or (titled and 2 * n > sizes[0])
        for m, titled, n in zip(has_main, has_title, sizes)
    ]


def _count_non_link_chars(blocks: Sequence[Block]) -> int:
    return sum(len(block.text) - block.link_chars for block in blocks)


def _ensure_good_block(blocks: Sequence[Block], labels: list[Label]) -> list[Label]:
    """If no block is `GOOD`, promote the best undecided one, taking the first in a tie."""
    undecided = [idx for idx, label in enumerate(labels) if label is not Label.BAD]
    if Label.GOOD in labels or not undecided:
        return labels
    best = max(
        undecided,
        key=lambda idx: (labels[idx] is Label.NEAR_GOOD, len(blocks[idx].text)),
    )
    return [*labels[:best], Label.GOOD, *labels[best + 1 :]]


def _propagate_labels(page: Page, labels: list[Label], in_article: bool) -> list[Label]:
    """Label each undecided block from its nearest decided neighbours (second pass).

    A block between two `GOOD` blocks is `GOOD`. Otherwise only neighbours in its innermost container
    count, which separates an article's last line from the first line after it. If they disagree, the
    block is `GOOD` when it is in an article or was `NEAR_GOOD`. A heading takes the next block's
    label, except that an `h1` only inherits `GOOD` this way.
    """
    decided = [
        idx for idx, label in enumerate(labels) if label in (Label.GOOD, Label.BAD)
    ]
    containers, decided_by_container = _find_enclosing_containers(page, decided)
    good_containers = {containers[idx] for idx in decided if labels[idx] is Label.GOOD}

    def get_neighbour_labels(candidates: Sequence[int], idx: int) -> list[Label]:
        position = bisect(candidates, idx)
        return [labels[i] for i in candidates[max(position - 1, 0) : position + 1]]

    def is_good(idx: int, next_label: Label | None) -> bool:
        tag = page.elements[page.blocks[idx].element].tag
        if tag in HEADINGS and next_label and (next_label is Label.GOOD or tag != "h1"):
            return next_label is Label.GOOD
        if get_neighbour_labels(decided, idx) == [Label.GOOD, Label.GOOD]:
            return True
        neighbours = get_neighbour_labels(
            decided_by_container.get(containers[idx], ()), idx
        )
        if in_article:
            return (
                Label.GOOD in neighbours
                or not neighbours
                or (len(neighbours) == 1 and containers[idx] in good_containers)
            )
        return Label.GOOD in neighbours and (
            Label.BAD not in neighbours or labels[idx] is Label.NEAR_GOOD
        )

    resolved = [*labels, None]
    for idx in reversed(range(len(labels))):
        if labels[idx] in (Label.NEAR_GOOD, Label.SHORT):
            resolved[idx] = Label.GOOD if is_good(idx, resolved[idx + 1]) else Label.BAD
    return resolved[:-1]


def _find_enclosing_containers(
    page: Page, decided: Sequence[int]
) -> tuple[list[int], dict[int, list[int]]]:
    """Find each block's innermost container that directly holds decided blocks.

    Returns the container index for each block, and the decided block indices for each container.
    """
    element_containers = [0]
    decided_by_container = defaultdict(list)
    for idx, element in enumerate(page.elements[1:], 1):
        element_containers.append(
            element_containers[element.parent] if element.tag in BODY_TEXT_TAGS else idx
        )
    for block_idx in decided:
        decided_by_container[element_containers[page.blocks[block_idx].element]].append(
            block_idx
        )
    nearest = [0]
    for idx, element in enumerate(page.elements[1:], 1):
        nearest.append(idx if idx in decided_by_container else nearest[element.parent])
    return [nearest[block.element] for block in page.blocks], decided_by_container
