"""Extract the main text of web pages by classifying their text blocks with a decision tree."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelmill.llm import decision_tree
from pixelmill.llm.decision_tree import Tree
from pixelmill.llm.frames import text_or_empty, slice_text_batches
from pixelmill.llm.html_blocks import FEATURES, extract_block_features
from pixelmill.llm.html_examples import generate_example_pages
from pixelmill.session import create_small_dataframe
from pixelmill.tasks import arrow_udf, map_in_arrow

MAX_TRAINING_BLOCKS = 100_000
MAX_DEPTH = 8
MIN_LEAF_BLOCKS = 20


def label_blocks(pages: DataFrame) -> DataFrame:
    """Return one training row per block, with its features and an ``is_main`` label.

    ``pages`` must have ``html`` and ``main_text`` columns. A block is labelled as main text if it
    matches a whole line of ``main_text``.
    """

    def label_batches(batches):
        for batch in slice_text_batches(batches, "html"):
            rows, labels = [], []
            for html, main_text in zip(*batch.to_pydict().values()):
                (texts, features), lines = extract_block_features(html), set(
                    main_text.split("\n")
                )
                rows += features
                labels += (text in lines for text in texts)
            columns = np.array(rows, float).reshape(-1, len(FEATURES)).T
            yield pa.record_batch(
                [*columns, np.array(labels, bool)], names=[*FEATURES, "is_main"]
            )

    inputs = pages.select(
        *(text_or_empty(name).alias(name) for name in ("html", "main_text"))
    )
    return map_in_arrow(
        inputs, label_batches, f"{' DOUBLE, '.join(FEATURES)} DOUBLE, is_main BOOLEAN"
    )


def fit_tree(blocks: DataFrame, max_blocks: int = MAX_TRAINING_BLOCKS) -> Tree:
    """Train a tree on a deterministic sample of up to ``max_blocks`` rows from ``label_blocks``."""
    sample = (
        blocks.orderBy(F.xxhash64(*FEATURES, "is_main")).limit(max_blocks).toArrow()
    )
    features = np.column_stack([sample[name].to_numpy() for name in FEATURES])
    return decision_tree.build_tree(
        features, sample["is_main"].to_numpy(), MAX_DEPTH, MIN_LEAF_BLOCKS
    )


def fit_default_tree(spark: SparkSession) -> Tree:
    """Train a tree on pages from ``generate_example_pages``, for callers without labelled data."""
    pages = create_small_dataframe(
        spark, generate_example_pages(), "html STRING, main_text STRING"
    )
    return fit_tree(label_blocks(pages))


def main_text(html: Column | str, tree: Tree) -> Column:
    """Return the blocks of a page that ``tree`` classifies as main text, in order, one per line.

    Character references are decoded and whitespace within a block is collapsed. Scripts, styles,
    form controls and hidden elements are always excluded. Malformed HTML is parsed on a best-effort
    basis. A page that is null, empty or has no main text returns an empty string.
    """

    def extract_page(page):
        blocks = zip(*extract_block_features(page))
        return "\n".join(
            text for text, features in blocks if decision_tree.predict(tree, features)
        )

    @arrow_udf("STRING")
    def extract_all(pages: pa.Array) -> pa.Array:
        return pa.array(
            (extract_page(page.as_py()) for page in pages), pa.string(), size=len(pages)
        )

    return extract_all(text_or_empty(html))


def extract_main_text(
    pages: DataFrame, tree: Tree, html_column: str = "html"
) -> DataFrame:
    """Add or replace the ``text`` (extracted main text) and ``n_chars`` (its length) columns."""
    extracted = pages.withColumn("text", main_text(html_column, tree))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))
