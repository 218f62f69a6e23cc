"""The main text of web pages, found with gradient-boosted trees over the elements of each page.

Every element is described by its name, the words in its attributes, its depth,
the density of text and links in it, and how it compares with its siblings. The
trees give the odds that it holds main text. They are learned from pages set in
known layouts (:mod:`crease.llm.page_layouts`).

Elements are not judged one by one: no text can be kept inside an element that
is dropped. From the leaves upwards, each element's odds are added to those of
the children worth keeping; a part of the page stays if its sum speaks for it
and all parts around it stay. This is the most likely choice without
contradictions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.page_layouts import MARK, Layout
from crease.llm.page_tree import Page
from crease.llm.tables import stored

LAYOUTS = 3000      # pages to learn from
TASKS = 8
SLICE_CHARS = 1 << 21   # HTML worked on at a time


@dataclass(frozen=True)
class Trees:
    """Boosted regression trees as arrays with one row for each tree; a leaf is its own child."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    depth: int

    def odds(self, rows: np.ndarray) -> np.ndarray:
        """Logarithm of the odds that each row is of class 1."""
        total, every = np.zeros(len(rows)), np.arange(len(rows))
        for feature, threshold, left, right, value in zip(self.feature, self.threshold, self.left, self.right, self.value):
            at = np.zeros(len(rows), np.int64)
            for _ in range(self.depth):
                at = np.where(rows[every, feature[at]] <= threshold[at], left[at], right[at])
            total += value[at]
        return 2 * total


def _learning_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The elements of made-up pages; an element is of class 1 if it holds any text of the article."""
    for batch in batches:
        for seed in batch.column("id").to_pylist():
            page = Page(Layout(seed).page())
            held = np.zeros(len(page.tags), bool)
            held[[node for node, text in page.pieces if node >= 0 and MARK in text]] = True
            for k in range(len(held) - 1, 0, -1):
                held[page.parents[k]] |= held[k]
            rows = page.features()[1:]
            yield pa.record_batch({"label": held[1:].astype(float), "row": pa.array(list(rows), pa.list_(pa.float64()))})


def _flat(tree, weight: float) -> list[tuple[int, float, int, int, float]]:
    """The nodes of one fitted tree, the root first."""
    nodes, todo = [], [(tree.rootNode(), None, None)]
    while todo:
        node, parent, side = todo.pop()
        at = len(nodes)
        if parent is not None:
            nodes[parent][side] = at
        nodes.append([0, 0.0, at, at, weight * node.prediction()])
        if node.subtreeDepth():
            split = node.split()
            nodes[at][:2] = split.featureIndex(), split.threshold()
            todo += [(node.leftChild(), at, 2), (node.rightChild(), at, 3)]
    return nodes


def fit_page_model(spark: SparkSession, pages: int = LAYOUTS, rounds: int = 20, depth: int = 5) -> Trees:
    """Learn from ``pages`` made-up pages which elements hold main text; the same for every table of pages."""
    rows = spark.range(0, pages, 1, TASKS).mapInArrow(_learning_rows, "label double, row array<double>")
    rows = stored(rows, "layouts").select("label", array_to_vector("row").alias("features"))
    fitted = GBTClassifier(maxIter=rounds, maxDepth=depth, stepSize=0.3, seed=1).fit(rows)
    # the nodes are read once, so that tasks need no JVM to apply them
    trees = [_flat(tree._java_obj, weight) for tree, weight in zip(fitted.trees, fitted.treeWeights)]
    size = max(map(len, trees))
    columns = zip(*[zip(*(tree + [[0, 0.0, 0, 0, 0.0]] * (size - len(tree)))) for tree in trees])
    return Trees(*map(np.array, columns), depth=depth)


def kept_elements(parents: list[int], odds: np.ndarray) -> np.ndarray:
    """The most likely choice of elements in which every kept one lies in kept ones only; the first one is the page."""
    gain = odds.tolist()
    for k in range(len(gain) - 1, 0, -1):
        if gain[k] > 0:
            gain[parents[k]] += gain[k]
    kept = np.zeros(len(gain), bool)
    kept[0] = True
    for k in range(1, len(gain)):
        kept[k] = gain[k] > 0 and kept[parents[k]]
    return kept


def _extractor(trees: Trees):
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sources, first = batch.column("html"), 0
            sizes = sources.cast(pa.large_string())
            sizes = np.cumsum(pc.fill_null(pc.binary_length(sizes), 0).to_numpy(zero_copy_only=False))
            while first < batch.num_rows:
                before = sizes[first - 1] if first else 0
                last = max(first + 1, int(np.searchsorted(sizes, before + SLICE_CHARS)))
                pages = [Page(source or "") for source in sources.slice(first, last - first).to_pylist()]
                odds = np.split(trees.odds(np.concatenate([page.features() for page in pages])), np.cumsum([len(page.tags) for page in pages])[:-1])
                texts = [page.text(kept_elements(page.parents, found)) for page, found in zip(pages, odds)]
                part = batch.slice(first, last - first)
                yield pa.record_batch({"page_id": part.column("page_id"), "url": part.column("url"), "text": pa.array(texts, pa.string())})
                first = last
    return extract


def main_texts(pages: DataFrame, trees: Trees) -> DataFrame:
    """The main text of every page.

    ``pages`` needs ``page_id`` (integer), ``url`` and ``html``; other columns
    are ignored. Returns ``page_id``, ``url`` and ``text``: the blocks of the
    article in page order, joined by spaces, with character references decoded
    and all white space as single spaces. Null and empty pages, and pages
    without an article, have an empty text. Repeated rows give repeated rows, an
    empty table an empty one.
    """
    return (pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), "html")
            .mapInArrow(_extractor(trees), "page_id long, url string, text string"))


def texts_of_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of all ``pages`` and its length."""
    found = main_texts(spark.read.parquet(f"{data_dir}/pages.parquet"), fit_page_model(spark))
    return found.withColumn("n_chars", F.length("text").cast("long"))
