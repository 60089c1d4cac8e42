"""Extract the main text of web pages with a two-pass, rule-based block classifier.

The first pass classifies each block independently by link density, length and stop-word density,
leaving short blocks undecided. The second pass labels those from their nearest decided neighbours,
since main text and boilerplate both tend to be contiguous. See Pomikálek, "Removing boilerplate
and duplicate content from web corpora" (2011).
"""

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import compress

import pyarrow as pa
from pyspark.sql import DataFrame

from firstlook.llm.html_blocks import (
    ARTICLE,
    HEADING_TAGS,
    MAIN,
    PAGE,
    Block,
    ElementContext,
    split_blocks,
)
from firstlook.llm.tables import limit_arrow_batch_size
from firstlook.llm.words import STOP_WORDS

BAD, SHORT, NEARLY_GOOD, GOOD = range(4)

# Weight given to text following the main heading when selecting the main container.
_TITLE_WEIGHT = 10


@dataclass(frozen=True)
class BlockThresholds:
    """Thresholds for first-pass block classification. Lengths are in characters."""

    max_link_density: float = 0.33
    max_link_density_in_article: float = 0.8
    short_length: int = 70
    long_length: int = 200
    low_stop_density: float = 0.1
    high_stop_density: float = 0.2
    stop_words: frozenset[str] = STOP_WORDS


def extract_main_text(
    pages: DataFrame, rules: BlockThresholds = BlockThresholds()
) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` and its ``n_chars`` for each input row.

    Blocks are joined by newlines, with character references decoded and whitespace collapsed.
    Scripts, styles, forms, hidden elements and anything marked up as a menu, footer, sidebar,
    notice, advert or comment are removed, unless such a container holds the page's only titled
    prose. If the markup identifies an article, everything outside it is dropped.

    The full ``html`` is parsed, however long or malformed. Null or empty HTML yields empty text.
    Null and duplicate ids pass through, other columns are ignored, and nothing is shuffled.
    """
    return (
        limit_arrow_batch_size(pages)
        .selectExpr("bigint(page_id) AS page_id", "url", "coalesce(html, '') AS html")
        .mapInArrow(
            partial(_extract_text_batches, rules),
            "page_id bigint, url string, text string",
        )
        .selectExpr("*", "bigint(length(text)) AS n_chars")
    )


def extract_page_text(html: str, rules: BlockThresholds = BlockThresholds()) -> str:
    """Extract the main text of a single page."""
    blocks = _remove_boilerplate(split_blocks(html), rules)
    labels = [_classify_block(block, rules) for block in blocks]
    zone = _find_main_zone(blocks, labels)
    zone_mask = _in_zone(blocks, zone)
    blocks, labels = list(compress(blocks, zone_mask)), list(
        compress(labels, zone_mask)
    )
    if zone < ARTICLE:
        labels = _relabel_by_main_container(blocks, labels)
    content_blocks = compress(
        blocks, _classify_by_neighbours(blocks, labels, zone == ARTICLE)
    )
    return "\n".join(block.text for block in content_blocks)


def _remove_boilerplate(blocks: list[Block], rules: BlockThresholds) -> list[Block]:
    """Drop blocks in suspected boilerplate containers, such as a form or a "content-sidebar".

    A suspect container that holds the page's title and prose is kept as a layout wrapper.
    """
    groups = defaultdict(list)
    for block in blocks:
        groups[block.context.suspect].append(block)

    def has_title(group: list[Block]) -> bool:
        return any(
            ctx.block_tag == "h1" and (ctx.zone or not ctx.is_header)
            for ctx in _get_contexts(group)
        )

    def has_prose(group: list[Block]) -> bool:
        min_labels = (NEARLY_GOOD if ctx.zone else GOOD for ctx in _get_contexts(group))
        return any(
            _classify_block(block, rules) >= label
            for block, label in zip(group, min_labels)
        )

    unflagged_blocks = groups.pop(0, [])
    wrappers = [
        group for group in groups.values() if has_title(group) and has_prose(group)
    ]
    if wrappers and not has_title(unflagged_blocks) and not has_prose(unflagged_blocks):
        return wrappers[0]
    return unflagged_blocks


def _get_contexts(blocks: list[Block]) -> list[ElementContext]:
    return [block.context for block in blocks]


def _classify_block(block: Block, rules: BlockThresholds) -> int:
    context = block.context
    link_limit = (
        rules.max_link_density_in_article if context.zone else rules.max_link_density
    )
    is_title = context.zone > PAGE and context.block_tag in HEADING_TAGS
    if (block.link_density > link_limit or context.is_header) and not is_title:
        return BAD
    if (
        context.zone == PAGE
        and "©" in block.text
        and len(block.text) <= rules.long_length
    ):
        return BAD
    if len(block.text) < rules.short_length:
        return (
            NEARLY_GOOD
            if context.zone == ARTICLE and context.block_tag == "p"
            else SHORT
        )
    words = block.text.lower().replace(",", "").replace(".", "").split(" ")
    stop_density = sum(map(rules.stop_words.__contains__, words)) / len(words)
    if stop_density >= rules.high_stop_density and len(block.text) > rules.long_length:
        return GOOD
    is_marked_as_prose = context.zone > PAGE or context.block_tag in HEADING_TAGS | {
        "p"
    }
    return (
        NEARLY_GOOD
        if stop_density >= rules.low_stop_density or is_marked_as_prose
        else BAD
    )


def _find_main_zone(blocks: list[Block], labels: list[int]) -> int:
    """Return the narrowest zone with the main text, ignoring teasers if better text exists."""
    for zone in (ARTICLE, MAIN):
        for block, label in zip(blocks, labels):
            if block.context.zone >= zone and (
                label == GOOD or block.context.block_tag == "h1"
            ):
                return zone
    if GOOD in labels:
        return PAGE
    zones = (block.context.zone for block, label in zip(blocks, labels) if label != BAD)
    return max(zones, default=PAGE)


def _in_zone(blocks: list[Block], zone: int) -> list[bool]:
    """Return a mask of the blocks in ``zone``.

    If any articles have a main heading, only those are selected; the rest are teasers or comments.
    """
    contexts = _get_contexts(blocks)
    titled_articles = {
        ctx.article for ctx in contexts if ctx.zone == ARTICLE and ctx.block_tag == "h1"
    }
    return [
        ctx.article in titled_articles if titled_articles else ctx.zone >= zone
        for ctx in contexts
    ]


def _relabel_by_main_container(blocks: list[Block], labels: list[int]) -> list[int]:
    """Promote blocks in the main container, for pages without article markup.

    The main container has the most text, with extra weight if it follows a title. Good blocks in
    containers of another style, such as notices or comments, are demoted to undecided.
    """
    sizes = Counter()
    titled_containers = set()
    is_below_title = False
    for block in compress(blocks, (label != BAD for label in labels)):
        sizes[block.context.container, block.context.style] += len(block.text)
        if is_below_title:
            titled_containers.add(block.context.container)
        is_below_title = block.context.block_tag == "h1"
    if not sizes:
        return labels
    main_container, main_style = max(
        sizes,
        key=lambda key: sizes[key] * _TITLE_WEIGHT ** (key[0] in titled_containers),
    )
    best_label = max(
        label
        for block, label in zip(blocks, labels)
        if block.context.container == main_container
    )

    def relabel(context: ElementContext, label: int) -> int:
        if context.container == main_container and label >= min(
            best_label, NEARLY_GOOD
        ):
            return GOOD
        return label if context.style == main_style else min(label, NEARLY_GOOD)

    return [relabel(block.context, label) for block, label in zip(blocks, labels)]


def _classify_by_neighbours(
    blocks: list[Block], labels: list[int], is_article: bool
) -> Iterator[bool]:
    """Yield whether to keep each block, resolving undecided blocks from their neighbours.

    An undecided block is kept between good blocks and dropped between bad ones. With one good
    neighbour, it is kept if it is in a marked article, shares that neighbour's container, or is a
    heading above it. Article boundaries count as good and page boundaries as bad.
    """
    labelled_blocks = list(zip(blocks, labels))
    boundary = (GOOD if is_article else BAD, None)
    preceding = _forward_fill_labels(labelled_blocks, boundary)
    following = _forward_fill_labels(reversed(labelled_blocks), boundary)[::-1]
    for (block, label), *neighbours in zip(labelled_blocks, preceding, following):
        good_containers = [
            container
            for neighbour_label, container in neighbours
            if neighbour_label == GOOD
        ]
        if label in (BAD, GOOD):
            yield label == GOOD
        elif len(good_containers) == 1:
            is_heading = (
                block.context.block_tag in HEADING_TAGS and neighbours[1][0] == GOOD
            )
            yield is_article or block.context.container in good_containers or is_heading
        else:
            yield bool(good_containers) or is_article and label == NEARLY_GOOD


def _forward_fill_labels(
    labelled_blocks: Iterable[tuple[Block, int]], initial: tuple[int, int | None]
) -> list[tuple[int, int | None]]:
    """Return the label and container of the nearest preceding decided block, for each block."""
    nearest, last_decided = [], initial
    for block, label in labelled_blocks:
        nearest.append(last_decided)
        if label in (BAD, GOOD):
            last_decided = label, block.context.container
    return nearest


def _extract_text_batches(
    rules: BlockThresholds, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = pa.array(
            (extract_page_text(html.as_py(), rules) for html in batch["html"]),
            pa.string(),
        )
        yield batch.select(["page_id", "url"]).append_column("text", texts)
