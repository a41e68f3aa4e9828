"""Main text extraction from web pages, using boosted trees to classify DOM nodes.

The model scores how likely each node is to contain main text. Decoding then selects the
highest-scoring set of nodes per page, such that no text is retained inside a dropped element.
"""

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.llm.boosting import BoostedTrees, fit_trees
from loadwright.llm.chunks import Batches, iter_chunks, map_partitions, chunked_text_udf
from loadwright.llm.page_features import Forest
from loadwright.llm.page_layouts import MAIN_CONTENT_ATTRIBUTE, generate_synthetic_pages

MAX_TRAINING_NODES = 200_000
NUM_SYNTHETIC_PAGES = 1_500


def main_text(html: Column | str = "html", model: BoostedTrees | None = None) -> Column:
    """Extract a page's article text, removing menus, notices, ads, forms, comments and markup.

    Character references are decoded, whitespace is collapsed, and blocks are joined by a space in
    document order. Each page is parsed in full and independently, without a shuffle. Returns '' for
    null pages and pages with no main text. Ids, duplicate rows and other columns have no effect.
    Each page is processed in a single task and needs about 3 KB of memory per element. `model`
    defaults to `general_model()`.
    """
    classifier = model or general_model()

    def extract_main_text(pages: pa.Array) -> pa.Array:
        if not len(pages):
            return pages
        forest = Forest(pages.to_pylist())
        content_nodes = np.flatnonzero(
            forest.decode(classifier.log_odds(forest.features())) & (forest.chars > 0)
        )
        nodes_by_page = np.split(
            content_nodes, np.searchsorted(content_nodes, forest.offsets[1:-1])
        )
        return pa.array(
            [" ".join(forest.texts[node] for node in nodes) for nodes in nodes_by_page]
        )

    return chunked_text_udf(extract_main_text, "string")(F.make_valid_utf8(html))


def fit_extraction(
    pages: DataFrame, max_nodes: int = MAX_TRAINING_NODES
) -> BoostedTrees:
    """Train a model on pages whose `html` labels main text elements with a `data-main` attribute.

    Training uses at most `max_nodes` nodes, sampled by a hash of their features.
    """

    def featurize_nodes(batches: Batches) -> Iterator[tuple]:
        for chunk in iter_chunks(batches, "html"):
            features, labels = _training_examples(Forest(chunk["html"].to_pylist()))
            yield list(features), labels

    html_df = pages.select(F.make_valid_utf8("html").alias("html"))
    nodes_df = map_partitions(
        html_df, featurize_nodes, "features array<float>, label boolean"
    )
    features, labels = (
        nodes_df.orderBy(F.xxhash64("features")).limit(max_nodes).toArrow().columns
    )
    if not len(labels):
        raise ValueError("there are no pages to learn from")
    return fit_trees(np.stack(features.to_numpy()), labels.to_numpy())


@functools.cache
def general_model() -> BoostedTrees:
    """Fit the default model on common synthetic layouts. Deterministic and takes seconds."""
    return fit_trees(
        *_training_examples(Forest(generate_synthetic_pages(NUM_SYNTHETIC_PAGES)))
    )


def _training_examples(forest: Forest) -> tuple[np.ndarray, np.ndarray]:
    is_main_content = np.array(
        [MAIN_CONTENT_ATTRIBUTE in attributes for attributes in forest.attributes]
    )
    return (
        forest.features(),
        forest.subtree_sums(forest.path_sums(is_main_content) * forest.chars) > 0,
    )
