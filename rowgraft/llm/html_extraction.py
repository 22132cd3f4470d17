"""Extract the main text of web pages using a minimum cut. Extraction requires no shuffle.

A logistic classifier scores each text block with the log-odds of being content, and markup signals
adjust that score. The scores become the source and sink capacities of a graph whose remaining edges
connect adjacent and sibling blocks. The cut therefore keeps a short line or link in the middle of
an article, and drops a long line in the middle of a menu.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowgraft.llm.arrays import from_list_array
from rowgraft.llm.html_blocks import TextBlock, parse_page
from rowgraft.llm.html_layout import FEATURES, IN_ARTICLE, SIGNALS, analyze_layout
from rowgraft.llm.min_cut import min_cut_labels
from rowgraft.llm.tasks import Batches, Columns, add_columns, map_batches
from rowgraft.llm.texts import sanitize_text

# Default feature weights. Training regularizes towards these values.
PRIOR_WEIGHTS = (-4.0, 1.5, -7.0, 0.5, 0.5, 3.5, 4.5, -6.0)
# Cap on the effective sample size against the prior, since pages from one site are correlated.
EXAMPLE_WEIGHT = 50
MAX_PAGES = 2000
BLOCKS_PER_PAGE = 64

# Log-odds that each signal adds to a block. "hinted" pushes a paragraph only just past the decision
# boundary, so that its neighbours determine the label.
SIGNAL_LOG_ODDS = {
    "in_article": 4.0,
    "outside_article": -6.0,
    "furniture": -14.0,
    "named": -10.0,
    "hinted": -3.2,
    "labelled": -11.0,
    "byline": -10.0,
    "appended": -10.0,
}
# Cut penalties for separating adjacent siblings, and siblings with the same tag and classes.
NEIGHBOUR_COST, SIBLING_COST = 2.0, 1.0
_DECAY_PER_STEP = 0.4
# Scale factor for quantizing log-odds to integer capacities.
_RESOLUTION = 16


def learn_block_weights(
    pages: DataFrame, *, html: str = "html", max_pages: int = MAX_PAGES
) -> tuple[float, ...]:
    """Train the block classifier on pages with article markup, for use on pages without it.

    Samples at most ``max_pages`` distinct pages by hash, and up to ``BLOCKS_PER_PAGE`` evenly
    spaced blocks from each. Only features and labels are collected to the driver. Returns the prior
    weights if no sampled page has article markup.
    """
    page_hash = F.xxhash64("html")
    sample_df = pages.select(sanitize_text(html).alias("html")).withColumn(
        "draw", page_hash
    )
    sample_df = sample_df.filter(
        F.pmod("draw", F.lit(max(pages.count() // max_pages, 1))) == 0
    )
    examples_df = map_batches(
        sample_df.dropDuplicates(["draw"]), _examples, "draw long, blocks array<double>"
    )
    blocks = (
        examples_df.orderBy("draw")
        .limit(max_pages)
        .toArrow()["blocks"]
        .combine_chunks()
    )
    examples = from_list_array(blocks)[0].reshape(-1, len(FEATURES) + 1)
    return (
        _fit_logistic_regression(examples[:, :-1], examples[:, -1])
        if len(examples)
        else PRIOR_WEIGHTS
    )


def extract_main_text(
    pages: DataFrame, weights: Sequence[float] = PRIOR_WEIGHTS, *, html: str = "html"
) -> DataFrame:
    """Replace the HTML column with a ``text`` column of content blocks joined by spaces.

    Null, empty and boilerplate-only pages produce an empty string. Malformed HTML is parsed much as
    in a browser, and pages are never truncated. Returns one row per input row, including
    duplicates, so empty input gives empty output. Other columns are preserved, except that an
    existing ``text`` column is overwritten.
    """

    def extract_batch(html_array: pa.Array) -> Columns:
        return [
            [
                " ".join(extract_content_blocks(page, weights))
                for page in html_array.to_pylist()
            ]
        ]

    return add_columns(
        pages, sanitize_text(html), extract_batch, "text string", drop=[html]
    )


def extract_content_blocks(
    html: str, weights: Sequence[float] = PRIOR_WEIGHTS
) -> list[str]:
    """Return the text of each block that the minimum cut labels as content, in document order."""
    page = parse_page(html)
    layout = analyze_layout(page)
    log_odds = layout.features @ np.asarray(weights) + layout.signs @ [
        SIGNAL_LOG_ODDS[signal] for signal in SIGNALS
    ]
    scores = np.rint(log_odds * _RESOLUTION).astype(int).tolist()
    labels = min_cut_labels(scores, _smoothness_edges(page.blocks))
    return [
        block.text
        for block, is_content in zip(page.blocks, labels, strict=True)
        if is_content
    ]


def _smoothness_edges(blocks: Sequence[TextBlock]) -> Iterator[tuple[int, int, int]]:
    """Yield weighted edges from each block to the previous block and previous similar sibling.

    The weight of the edge to the previous block decays with DOM tree distance.
    """
    last_index_by_key = {}
    for index, block in enumerate(blocks):
        if index:
            decay = _DECAY_PER_STEP ** max(block.distance - 2, 0)
            yield index - 1, index, round(_RESOLUTION * NEIGHBOUR_COST * decay)
        sibling_key = block.element.parent, block.element.tag, block.element.classes
        if sibling_key in last_index_by_key:
            yield last_index_by_key[sibling_key], index, round(
                _RESOLUTION * SIBLING_COST
            )
        last_index_by_key[sibling_key] = index


def _examples(batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        for page_hash, html in zip(batch["draw"], batch["html"], strict=True):
            layout = analyze_layout(parse_page(html.as_py()))
            if layout.marks_article:
                is_content = layout.signs[:, SIGNALS.index(IN_ARTICLE)]
                examples = np.column_stack([layout.features, is_content])
                yield [
                    [page_hash.as_py()],
                    [examples[:: -(-len(examples) // BLOCKS_PER_PAGE)].ravel()],
                ]


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray
) -> tuple[float, ...]:
    """Fit a logistic regression with a Gaussian prior.

    Uses a fixed bound on the Hessian so that updates cannot overshoot (Böhning, 1992).
    """
    prior = np.array(PRIOR_WEIGHTS)
    sample_weight = min(EXAMPLE_WEIGHT / len(labels), 1)
    inverse_hessian = np.linalg.inv(
        sample_weight * features.T @ features / 4 + np.eye(len(prior))
    )
    weights = prior.copy()
    for _ in range(100):
        predicted = 1 / (1 + np.exp(-features @ weights))
        weights += inverse_hessian @ (
            sample_weight * features.T @ (labels - predicted) - (weights - prior)
        )
    return tuple(weights.tolist())
