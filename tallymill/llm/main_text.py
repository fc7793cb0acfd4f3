"""Extract the main content of web pages using tag-path ratios (based on Wu et al., 2013).

An article's blocks share a few tag paths with high text length and punctuation counts, both in total
and per block. These four features are combined into one score per path. Scores are smoothed over
neighbouring paths so that headings, lists and short lines stay with the surrounding prose, and paths
that reach a fraction of the top score are selected. Pages are independent, so there is no shuffle.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from tallymill.llm.batches import map_arrow_batches
from tallymill.llm.page_blocks import HEADING_TAGS, Block, TagPath, parse_page_blocks
from tallymill.llm.tables import sanitise_text

THRESHOLD = 0.5

# Fraction of a region's score that propagates to its parent and child regions.
_NEIGHBOUR_WEIGHT = 0.3
# Weights for paths away from the title, and for paths outside the page's article or main element.
_UNTITLED_WEIGHT, _OUTSIDE_WEIGHT = 0.35, 0.05
# Additional multiplier for paths that are outside an article and precede its title.
_EARLY_WEIGHT = 0.05
# A path with a lower fraction of non-link text is treated as navigation, unless it is article prose.
_MIN_UNLINKED_RATIO = 0.25

_PUNCTUATION = re.compile("[.,;:!?…。，、；：！？،؟।]")


def extract_main_text(
    pages: DataFrame, keep: Sequence[str] = ("page_id",), threshold: float = THRESHOLD
) -> DataFrame:
    """Return each row's `keep` columns and the main `text` extracted from its `html`.

    Selected blocks are joined with single spaces in document order. Pages are parsed in full,
    regardless of length or malformed markup. Null, empty and boilerplate-only pages yield an empty
    string. Duplicate rows are preserved, a `keep` column named `text` is overwritten, and empty
    input produces empty output.
    """

    def extract_batch(html_batch: pa.Array) -> list[list[str]]:
        return [[extract_page_text(html, threshold) for html in html_batch.to_pylist()]]

    return map_arrow_batches(
        pages, keep, [sanitise_text("html")], extract_batch, "text string"
    )


def extract_page_text(html: str, threshold: float = THRESHOLD) -> str:
    """Extract a page's text from the paths that score at least `threshold` times the top score."""
    blocks = _remove_boilerplate(parse_page_blocks(html))
    scores = _smooth_scores(_apply_semantic_weights(_score_paths(blocks)))
    cutoff = threshold * max(scores.values(), default=0)
    selected = {path for path, score in scores.items() if score >= cutoff}
    texts, before_content = [], False
    for block in reversed(blocks):
        is_content_heading = (
            before_content and block.path.tag in HEADING_TAGS and block.path in scores
        )
        before_content = block.path in selected or is_content_heading
        if before_content:
            texts.append(block.text)
    return " ".join(reversed(texts))


def _remove_boilerplate(blocks: list[Block]) -> list[Block]:
    """Drop blocks that the markup flags as boilerplate, except the title in an article's header.

    Markers that cover both a title and most of the page's prose belong to a wrapper and are ignored.
    """
    prose_lengths = Counter()
    for block in blocks:
        if block.path.tag not in HEADING_TAGS:
            prose_lengths[block.path.marks] += len(block.text) * block.unlinked
    title_marks = {block.path.marks for block in blocks if block.path.tag == "h1"}
    allowed = {
        frozenset(),
        *(
            marks
            for marks in title_marks
            if 2 * prose_lengths[marks] > prose_lengths.total()
        ),
    }

    def should_keep(path: TagPath) -> bool:
        is_title = path.in_article and path.tag in HEADING_TAGS
        return path.marks in allowed or (
            is_title and path.marks - {"header"} in allowed
        )

    return [block for block in blocks if should_keep(block.path)]


def _score_paths(blocks: list[Block]) -> dict[TagPath, float]:
    """Score paths by the geometric mean of total and per-block text length and punctuation count."""
    blocks_by_path = defaultdict(list)
    for block in blocks:
        blocks_by_path[block.path].append(block)
    scores = {}
    for path, path_blocks in blocks_by_path.items():
        length = sum(len(block.text) * block.unlinked for block in path_blocks)
        punctuation = sum(
            len(_PUNCTUATION.findall(block.text)) * block.unlinked
            for block in path_blocks
        )
        is_prose = path.in_article and (path.tag == "p" or path.tag in HEADING_TAGS)
        if is_prose or length >= _MIN_UNLINKED_RATIO * sum(
            len(block.text) for block in path_blocks
        ):
            totals = (1 + length) * (1 + punctuation)
            ratios = (1 + length / len(path_blocks)) * (
                1 + punctuation / len(path_blocks)
            )
            scores[path] = (totals * ratios) ** 0.25
    return scores


def _apply_semantic_weights(scores: dict[TagPath, float]) -> dict[TagPath, float]:
    """Weight scores using the page's semantic markup: its `article`, `main` and `h1` elements."""
    title_regions = {path.region for path in scores if path.tag == "h1"}
    if any(region.in_article for region in title_regions):
        return _downweight_outside_article(scores)
    has_semantic_markup = any(path.in_article or path.in_main for path in scores)

    def get_weight(path: TagPath) -> float:
        if has_semantic_markup and not (path.in_article or path.in_main):
            return _OUTSIDE_WEIGHT
        return (
            1 if title_regions & {path.region, path.region.region} else _UNTITLED_WEIGHT
        )

    return {path: score * get_weight(path) for path, score in scores.items()}


def _downweight_outside_article(scores: dict[TagPath, float]) -> dict[TagPath, float]:
    """Downweight paths outside a titled article, so they can be selected but never outrank its body.

    If the article contains only headings, its body comes later, so subsequent paths keep full weight.
    """
    article_scores = {path: score for path, score in scores.items() if path.in_article}
    max_score = max(article_scores.values())
    has_body = any(path.tag not in HEADING_TAGS for path in article_scores)
    weighted, after_title = {}, False
    for path, score in scores.items():
        after_title = after_title or (path.in_article and path.tag == "h1")
        if path.in_article or (after_title and not has_body):
            weighted[path] = score
        else:
            weight = _OUTSIDE_WEIGHT * (1 if after_title else _EARLY_WEIGHT)
            weighted[path] = min(score * weight, max_score)
    return (
        weighted
        if has_body
        else weighted | dict.fromkeys(article_scores, max(weighted.values()))
    )


def _smooth_scores(scores: dict[TagPath, float]) -> dict[TagPath, float]:
    """Assign each path its region's top score plus a fraction of the top score in adjacent regions.

    A side container within an article is treated as a region adjacent to that article.
    """
    region_scores = defaultdict(float)
    neighbour_scores = defaultdict(float)
    for path, score in scores.items():
        region_scores[path.region] = max(region_scores[path.region], score)
    for region, score in region_scores.items():
        parent = region.region
        neighbour_scores[parent] = max(neighbour_scores[parent], score)
        neighbour_scores[region] = max(
            neighbour_scores[region], region_scores.get(parent, 0)
        )
    side_scores = _score_side_containers(scores, region_scores)

    def smooth_score(path: TagPath) -> float:
        if path.division in side_scores:
            return (
                side_scores[path.division]
                + _NEIGHBOUR_WEIGHT * region_scores[path.region]
            )
        return (
            region_scores[path.region]
            + _NEIGHBOUR_WEIGHT * neighbour_scores[path.region]
        )

    return {path: smooth_score(path) for path in scores}


def _score_side_containers(
    scores: dict[TagPath, float], region_scores: dict[TagPath, float]
) -> dict[TagPath, float]:
    """Return the top score of each container that starts after its article's highest-scoring path.

    The other containers hold the title, lead or body. `scores` must be in document order.
    """
    side_scores = defaultdict(float)
    main_containers = {None}
    regions_past_peak = set()
    for path, score in scores.items():
        container = path.division
        if path.region not in regions_past_peak:
            while container not in main_containers:
                main_containers.add(container)
                container = container.outer_division
        elif container not in main_containers:
            side_scores[container] = max(side_scores[container], score)
        if score == region_scores[path.region]:
            regions_past_peak.add(path.region)
    return side_scores
