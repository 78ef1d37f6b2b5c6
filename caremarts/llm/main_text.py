"""Extract the main text of web pages with gradient-boosted trees over their DOM nodes.

The model predicts the log-odds that each node contains main text. Nodes are then selected jointly,
so that a node is kept only if all its ancestors are.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from caremarts.llm.boosting import BoostedTrees, fit_boosted_trees
from caremarts.llm.corpus import bounded_sample, sanitize_text
from caremarts.llm.page_features import in_boilerplate, compute_node_features
from caremarts.llm.page_layouts import example_page
from caremarts.llm.page_trees import ElementFlag, PageTrees
from caremarts.llm.workers import prepare_workers, with_computed_columns
from caremarts.sources.scratch import ScratchTable


def extract_main_text(pages: DataFrame, model: BoostedTrees) -> DataFrame:
    """Add the main ``text`` of each page's ``html``: one content block per line, in page order.

    Character references are decoded, whitespace within a block collapses to one space, and a line
    break element ends a block. Null or empty HTML gives empty text. There is no limit on length or
    nesting depth, and malformed markup is tolerated. Rows map one-to-one without a shuffle:
    duplicate rows get identical results, nulls in other columns have no effect, and empty input
    gives empty output. An existing ``text`` column is overwritten and all others are preserved.
    """

    def extract_batch(html: pa.Array) -> dict[str, list[str]]:
        trees = PageTrees(html.to_pylist())
        content_mask = select_content_nodes(
            trees, model.log_odds(compute_node_features(trees))
        )
        return {"text": trees.join_blocks(content_mask)}

    return with_computed_columns(
        pages, sanitize_text("html"), extract_batch, "text string"
    )


def select_content_nodes(trees: PageTrees, log_odds: np.ndarray) -> np.ndarray:
    """Return the most likely node mask in which every selected node has a selected parent.

    Scores are computed bottom-up: a node's score is its own log-odds plus the positive scores of
    its children. On a tie (a score of 0), the node is dropped.
    """
    scores = log_odds.tolist()
    parents = trees.parent.tolist()
    for node in reversed(range(len(scores))):
        if scores[node] > 0 and parents[node] != node:
            scores[parents[node]] += scores[node]
    return trees.above(np.array(scores) <= 0) == 0


def sample_weakly_labelled_examples(
    pages: DataFrame, max_pages: int = 200
) -> DataFrame:
    """Return ``html`` and main ``text`` for sampled pages with exactly one article element."""

    def label_batch(html: pa.Array) -> dict[str, list[str]]:
        trees = PageTrees(html.to_pylist())
        is_boilerplate = in_boilerplate(trees)
        is_article = (trees.marks & ElementFlag.ARTICLE > 0) & ~is_boilerplate
        has_one_article = trees.below(is_article)[trees.roots[trees.page]] == 1
        return {
            "text": trees.join_blocks(
                has_one_article & (trees.above(is_article) > 0) & ~is_boilerplate
            )
        }

    sample = bounded_sample(
        pages.select("page_id", "url", "html"), ["page_id", "url"], max_pages
    )
    labelled = with_computed_columns(
        sample, sanitize_text("html"), label_batch, "text string"
    )
    return labelled.filter("text != ''").select("html", "text")


def generate_synthetic_examples(spark: SparkSession, n_pages: int = 1200) -> DataFrame:
    """Generate ``html`` and main ``text`` for synthetic pages, many without semantic markup."""

    def generate_batch(seeds: pa.Array) -> dict[str, tuple]:
        return dict(zip(("html", "text"), zip(*map(example_page, seeds.to_pylist()))))

    seeds = spark.range(n_pages, numPartitions=1 + n_pages // 500)
    return with_computed_columns(
        seeds, col("id"), generate_batch, "html string, text string"
    ).drop("id")


def fit_extractor(examples: DataFrame, max_nodes: int = 60_000) -> BoostedTrees:
    """Fit the extractor on pages with ``html`` and their main ``text``, one block per line.

    The model is trained on a deterministic sample of at most ``max_nodes`` nodes from these pages.
    """

    def featurize_nodes(batches):
        for batch in batches:
            trees = PageTrees(batch["html"].to_pylist())
            main_blocks = [
                set(text.split("\n")) - {""} for text in batch["text"].to_pylist()
            ]
            is_main = np.array(
                [
                    text in main_blocks[page]
                    for text, page in zip(trees.text, trees.page)
                ]
            )
            features = compute_node_features(trees).T
            yield pa.record_batch(
                {
                    "page": batch["page"].take(trees.page),
                    "node": np.arange(len(features)) - trees.roots[trees.page],
                    "holds_main": trees.below(is_main) > 0,
                    "features": pa.array(list(features), pa.list_(pa.float32())),
                }
            )

    prepare_workers(examples.sparkSession)
    keyed_pages = examples.select(
        xxhash64("html").alias("page"),
        sanitize_text("html").alias("html"),
        sanitize_text().alias("text"),
    )
    node_schema = "page long, node long, holds_main boolean, features array<float>"
    nodes = ScratchTable(keyed_pages.mapInArrow(featurize_nodes, node_schema))
    sample = bounded_sample(nodes.rows, ["page", "node"], max_nodes).toArrow()
    nodes.discard()
    if not len(sample):
        raise ValueError("the extractor needs at least one example page")
    features = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(sample), -1)
    )
    return fit_boosted_trees(features.T.copy(), sample["holds_main"].to_numpy())
