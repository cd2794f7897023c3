"""Main text of web pages, by boosted trees over their elements.

Trees score each block element by its tag, names, subtree, siblings and place:
the log odds that it holds main text if its parent does.  The elements kept are
the likeliest selection in which nothing is kept below an element left out, so a
menu never yields a paragraph and an article never loses its frame.  The trees learn from layouts
filled with sentences of the pages themselves.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from random import Random
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.llm.layouts import Layout
from lakeforge.llm.pages import Page, Trees, features
from lakeforge.session import materialize, run_dir, ship_package, table

#: Training layouts are filled from at most so many pages, drawn by hash.
SAMPLED_PAGES = 400
LAYOUTS_PER_PAGE = 8
SENTENCES_PER_PAGE = 200
PAGES_AT_ONCE = 200
_SENTENCE_END = re.compile(r"(?<=[.!?。])\s*")


class Forest(NamedTuple):
    """Nodes of all trees: the feature and threshold to go left by, or a leaf's share of the score."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Log odds of each row."""
        total, every = np.zeros(len(rows)), np.arange(len(rows))
        for root in self.roots:
            at = np.full(len(rows), root)
            while (inner := self.feature[at] >= 0).any():
                goes_left = rows[every, np.maximum(self.feature[at], 0)] <= self.threshold[at]
                at = np.where(inner, np.where(goes_left, self.left[at], self.right[at]), at)
            total += self.value[at]
        return 2 * total


def _layouts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Features and labels of elements in layouts filled from each page."""
    for batch in batches:
        for html, key in zip(batch.column("html").to_pylist(), batch.column("key").to_pylist(), strict=True):
            random = Random(key)
            sentences = [s for _, text in Page(html).texts for s in _SENTENCE_END.split(text) if s] or ["Text."]
            sentences = random.sample(sentences, min(len(sentences), SENTENCES_PER_PAGE))
            pages = [Page(Layout(random, sentences).page()) for _ in range(LAYOUTS_PER_PAGE)]
            trees = Trees(pages)
            label = trees.totals(np.array([mark for page in pages for mark in page.marked], np.int64)) > 0
            # What stands below an element left out is settled; the question is where text and the rest part.
            asked = (trees.depth > 0) & label[trees.parent]
            rows = features(pages, trees)[asked].astype(np.float64)
            yield pa.record_batch({"features": pa.array(list(rows), pa.list_(pa.float64())), "label": label[asked].astype(np.float64)})


def fit(pages: DataFrame, trees: int = 25, depth: int = 5) -> Forest | None:
    """Boosted trees from layouts filled by at most SAMPLED_PAGES of ``pages``; None without pages."""
    spark = pages.sparkSession
    ship_package(spark)
    keyed = pages.select("html", F.xxhash64("page_id", "html").alias("key"))
    count = pages.count()
    if not count:
        return None
    # A share of the hashes goes first, so few rows meet in one task to be sorted.
    drawn = keyed.where(F.pmod("key", F.lit(1 << 40)) < (1 << 40) * 4 * SAMPLED_PAGES / count).orderBy("key").limit(SAMPLED_PAGES)
    rows = materialize(drawn.repartition(8, "key").mapInArrow(_layouts, "features array<double>, label double"), run_dir(spark, "layouts"))
    model = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, seed=1).fit(
        rows.select(array_to_vector("features").alias("features"), "label"))
    roots, nodes = [], []

    def add(node, weight: float) -> int:
        at = len(nodes)
        nodes.append(None)
        if node.subtreeDepth():
            split = node.split()
            nodes[at] = split.featureIndex(), split.threshold(), add(node.leftChild(), weight), add(node.rightChild(), weight), 0.0
        else:
            nodes[at] = -1, 0.0, at, at, weight * node.prediction()
        return at

    for tree, weight in zip(model.trees, model.treeWeights, strict=True):
        roots.append(add(tree._call_java("rootNode"), weight))
    columns = [np.array(column) for column in zip(*nodes, strict=True)]
    return Forest(np.array(roots), *columns)


def main_texts(pages: list[Page], forest: Forest) -> list[str]:
    """The kept blocks of each page, one a line."""
    trees = Trees(pages)
    kept = trees.likeliest_selection(forest.score(features(pages, trees)))
    # Text that lies outside all elements is kept if nothing else is.
    lines = [[text for node, text in page.texts if node and kept[first + node]] for page, first in zip(pages, trees.first)]
    return ["\n".join(own or [text for node, text in page.texts if not node]) for own, page in zip(lines, pages, strict=True)]


def _extract(batches: Iterator[pa.RecordBatch], forest: Forest) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, PAGES_AT_ONCE):
            part = batch.slice(at, PAGES_AT_ONCE)
            texts = main_texts([Page(html) for html in part.column("html").to_pylist()], forest)
            yield pa.record_batch({"page_id": part.column("page_id"), "url": part.column("url"), "text": pa.array(texts, pa.string()),
                                   "n_chars": pa.array([len(t) for t in texts], pa.int64())})


def extract_text(pages: DataFrame, forest: Forest | None) -> DataFrame:
    """The main text of ``pages`` (``page_id``, ``url``, ``html``): ``page_id``, ``url``, ``text`` and ``n_chars``.

    Blocks stand in page order, one a line, with white space inside them
    reduced to single spaces.  Null and empty pages, and those without an
    article, have an empty text.  Repeated rows are repeated.
    """
    spark = pages.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(forest)
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
    return rows.mapInArrow(lambda b: _extract(b, shared.value), "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of all pages."""
    pages = table(spark, tables_dir, "pages")
    return extract_text(pages, fit(pages))
