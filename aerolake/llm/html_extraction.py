"""Main-text extraction from web pages by minimum-cut labelling.

A classifier scores each text block's log-odds of being content from its shape features, link
density and surrounding markup. These scores become the block's source and sink capacities.
Smoothness edges between adjacent blocks and between siblings, weighted by DOM proximity, penalise
giving them different labels. The minimum cut therefore keeps a short line inside an article and
drops a long one inside a menu. Pages are processed independently, so no shuffle is required.
"""

from collections import Counter
from collections.abc import Iterator
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.llm import html_blocks
from aerolake.llm.batches import map_chunks
from aerolake.llm.frames import sample_by_id, text_or_empty
from aerolake.llm.html_blocks import HEADING_TAGS, Block, Element, parse_blocks
from aerolake.llm.logistic import Design, LinearModel, fit_logistic
from aerolake.llm.min_cut import minimum_cut

# Prior model of content log-odds from shape features. In order, the features are: log(word count
# / 10), ends with sentence punctuation, is a paragraph, is a heading, is a list item, and the
# fraction of the page's text in the block and its siblings.
PRIOR_SHAPE_MODEL = LinearModel(-2.5, np.array([0.8, 0.5, 1.0, 1.5, -0.3, 4.0]))

# Log-odds for blocks inside the page's marked content region, outside it, or in boilerplate.
_REGION_LOG_ODDS = {
    html_blocks.ARTICLE: 5.0,
    html_blocks.MAIN: 2.0,
    html_blocks.UNMARKED: 0.0,
}
_OUTSIDE_REGION, _IN_FURNITURE = -4.0, -12.0
# Shape features alone never override the markup, but the link density penalty can. Link-only
# paragraphs are penalised less because they are less likely to be menus than other blocks.
_SHAPE_LIMIT = 3.0
_ALL_LINKS = -7.0
_LINKED_PARAGRAPH = -3.0
# A marked region with a smaller fraction of the page's text is treated as a teaser and ignored.
_MIN_REGION_SHARE = 0.2

# Cut penalties for adjacent siblings and for siblings separated by other blocks.
_NEIGHBOUR_BOND, _SIBLING_BOND = 2.0, 0.5
_CAPACITY_SCALE = 100


def extract_main_text(
    pages: DataFrame, model: LinearModel = PRIOR_SHAPE_MODEL
) -> DataFrame:
    """Return ``page_id``, ``url``, ``text`` and ``n_chars`` for each page's full ``html``.

    ``text`` holds the content blocks in document order, one per line. It is empty if the HTML is
    null, empty or has no content. Ties between labellings go to the one with less content. Rows are
    processed independently, so null and duplicate ids and URLs pass through and empty input gives
    empty output. Other columns are dropped.
    """

    def extract_chunk(chunk: pa.RecordBatch) -> list:
        texts = [extract_page_text(html, model) for html in chunk["html"].to_pylist()]
        return [chunk["page_id"], chunk["url"], texts, [len(text) for text in texts]]

    df = pages.select("page_id", "url", text_or_empty("html"))
    return map_chunks(
        df, extract_chunk, "page_id long, url string, text string, n_chars long", "html"
    )


def fit_shape_model(
    pages: DataFrame, max_pages: int = 2_000, max_blocks: int = 20_000
) -> LinearModel:
    """Train the shape classifier on pages with article markup, for use on pages without it.

    Samples at most ``max_blocks`` blocks from ``max_pages`` pages by hash. Falls back to the prior
    model unless the sample contains both content and boilerplate.
    """

    def build_examples(chunk: pa.RecordBatch) -> list:
        features, labels = [], []
        for blocks in map(parse_blocks, chunk["html"].to_pylist()):
            markup_scores = _markup_log_odds(blocks)
            if _REGION_LOG_ODDS[html_blocks.ARTICLE] in markup_scores:
                features += _extract_shape_features(blocks)
                labels += [log_odds > 0 for log_odds in markup_scores]
        return [features, labels]

    sample = sample_by_id(pages, "page_id", max_pages).select(text_or_empty("html"))
    blocks = map_chunks(
        sample, build_examples, "shape array<double>, is_content boolean", "html"
    )
    training_rows = (
        blocks.orderBy(F.xxhash64("shape", "is_content")).limit(max_blocks).collect()
    )
    labels = np.array([row.is_content for row in training_rows], float)
    if len(set(labels)) < 2:
        return PRIOR_SHAPE_MODEL
    design = Design.of_matrix(np.array([row.shape for row in training_rows]))
    return fit_logistic(
        design, labels, ridge=1 + len(labels) / 100, prior=PRIOR_SHAPE_MODEL
    )


def extract_page_text(html: str, model: LinearModel = PRIOR_SHAPE_MODEL) -> str:
    """Return the text of the blocks that the minimum cut labels as content, one per line."""
    blocks = parse_blocks(html)
    if not blocks:
        return ""
    log_odds = model.log_odds(np.array(_extract_shape_features(blocks))).clip(
        -_SHAPE_LIMIT, _SHAPE_LIMIT
    )
    log_odds += _markup_log_odds(blocks)
    log_odds += [
        (_LINKED_PARAGRAPH if element.tag == "p" else _ALL_LINKS) * link_share**2
        for _, element, link_share in blocks
    ]
    gains = (log_odds * _CAPACITY_SCALE).astype(int).tolist()
    is_content = minimum_cut(gains, _smoothness_edges(blocks))
    return "\n".join(
        block.text for block, selected in zip(blocks, is_content) if selected
    )


def _get_block_role(block: Block) -> int:
    if block.element.role != html_blocks.ARTICLE_HEADER:
        return block.element.role
    return (
        html_blocks.ARTICLE
        if block.element.tag in HEADING_TAGS
        else html_blocks.FURNITURE
    )


def _count_prose_chars(block: Block) -> float:
    is_boilerplate = block.element.role == html_blocks.FURNITURE
    return 0.0 if is_boilerplate else len(block.text) * (1 - block.link_share)


def _extract_shape_features(blocks: list[Block]) -> list[list[float]]:
    chars_by_parent = Counter()
    for block in blocks:
        chars_by_parent[id(block.element.parent)] += _count_prose_chars(block)
    total_chars = chars_by_parent.total() or 1.0
    return [
        [
            log((text.count(" ") + 1) / 10),
            float(text[-1] in ".!?。"),
            float(element.tag == "p"),
            float(element.tag in HEADING_TAGS),
            float(element.tag == "li"),
            chars_by_parent[id(element.parent)] / total_chars,
        ]
        for text, element, _ in blocks
    ]


def _markup_log_odds(blocks: list[Block]) -> list[float]:
    """Return log-odds for each block's role relative to the page's highest-ranked content region."""
    roles = [_get_block_role(block) for block in blocks]
    chars = Counter()
    for role, block in zip(roles, blocks):
        chars[role] += _count_prose_chars(block)
    threshold = _MIN_REGION_SHARE * chars.total()
    region = max(
        [html_blocks.UNMARKED, *(role for role in chars if chars[role] > threshold)]
    )
    scores = {
        role: _OUTSIDE_REGION if role < region else _REGION_LOG_ODDS[region]
        for role in chars
    }
    scores[html_blocks.FURNITURE] = _IN_FURNITURE
    return [scores[role] for role in roles]


def _smoothness_edges(blocks: list[Block]) -> Iterator[tuple[int, int, int]]:
    last_child = {}
    for index, (_, element, _) in enumerate(blocks):
        if index:
            distance = _tree_distance(blocks[index - 1].element, element)
            yield index - 1, index, int(
                _CAPACITY_SCALE * _NEIGHBOUR_BOND / max(distance - 1, 1)
            )
        sibling = last_child.get(id(element.parent), index - 1)
        if sibling < index - 1:
            yield sibling, index, int(_CAPACITY_SCALE * _SIBLING_BOND)
        last_child[id(element.parent)] = index


def _tree_distance(left: Element, right: Element) -> int:
    distance = 0
    while left is not right:
        left, right = (
            (left.parent, right) if left.depth >= right.depth else (left, right.parent)
        )
        distance += 1
    return distance
