"""Main text of web pages by boosted trees over their nodes.

Gradient-boosted trees give every element and every piece of text a probability
that it holds main text, from the text density of its subtree, its depth, its
siblings and the words in its class and id. Single choices may contradict each
other (a kept paragraph in a dropped sidebar), so the page is decoded as a whole:
of all ways to keep nodes in which whatever lies in a dropped node is dropped,
the likeliest is taken.

The trees are learned from made-up pages with known main text. NULL and empty
pages, and pages without main text, give empty text. Broken and cut-off markup is
read as far as it goes.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from siteworks.llm import page_layouts
from siteworks.llm.dom import TEXT, Page, node_features, parse

PAGES_AT_ONCE = 500


@dataclass
class Tree:
    """A regression tree as arrays; leaves point to themselves."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    depth: int

    def predict(self, rows: np.ndarray) -> np.ndarray:
        at = np.zeros(len(rows), np.int64)
        every = np.arange(len(rows))
        for _ in range(self.depth):
            at = np.where(rows[every, self.feature[at]] <= self.threshold[at], self.left[at], self.right[at])
        return self.value[at]


def read_trees(description: str, weights: list[float]) -> list[Tree]:
    """Trees from the printed form of a tree ensemble, scaled by their weights."""
    trees = []
    for text, weight in zip(re.split(r"\n\s*Tree \d+ .*\n", description)[1:], weights):
        nodes: list[list[float]] = []
        open_nodes: list[int] = []
        deepest = 0
        for line in text.splitlines():
            if condition := re.match(r"\s*If \(feature (\d+) <= (\S+)\)", line):
                new = [int(condition[1]), float(condition[2]), -1, -1, 0.0]
            elif leaf := re.match(r"\s*Predict: (\S+)", line):
                new = [0, 0.0, len(nodes), len(nodes), float(leaf[1]) * weight]
            else:
                continue
            while open_nodes and nodes[open_nodes[-1]][3] >= 0:
                open_nodes.pop()
            if open_nodes:
                above = nodes[open_nodes[-1]]
                above[2 if above[2] < 0 else 3] = len(nodes)
            if new[2] < 0:
                open_nodes.append(len(nodes))
                deepest = max(deepest, len(open_nodes))
            nodes.append(new)
        columns = np.array(nodes).T
        trees.append(Tree(columns[0].astype(int), columns[1].astype(np.float32), columns[2].astype(int),
                          columns[3].astype(int), columns[4], deepest))
    return trees


def train_main_text(spark: SparkSession, pages: int = 600, trees: int = 15, depth: int = 4) -> list[Tree]:
    """Boosted trees learned from ``pages`` made-up pages."""
    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parsed = [parse(page_layouts.page(seed)) for seed in batch.column(0).to_pylist()]
            if not parsed:
                continue
            rows, _, _, chars = node_features(parsed)
            labels = np.concatenate([holds_main_text(page) for page in parsed])
            yield pa.record_batch([pa.array(list(rows[chars > 0].astype(float))), pa.array(labels[chars > 0])],
                                  names=["values", "label"])

    rows = (spark.range(pages, numPartitions=4).mapInArrow(examples, "values array<double>, label double")
            .select(array_to_vector("values").alias("features"), "label"))
    model = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.4, seed=1, checkpointInterval=-1).fit(rows)
    return read_trees(model.toDebugString, model.treeWeights)


def holds_main_text(page: Page) -> np.ndarray:
    """1 for the nodes of a made-up page that hold any of its main text."""
    run = np.concatenate([[0], np.cumsum([page_layouts.MARK in text for text in page.texts])])
    return (run[page.ends] > run[np.arange(len(page.tags))]).astype(float)


def decode(odds: np.ndarray, parent: np.ndarray, depth: np.ndarray) -> np.ndarray:
    """The likeliest nodes to keep such that the parent of a kept node is kept.

    ``odds`` are log odds of keeping a node; the gain of a subtree is its own odds
    plus the positive gains below it.
    """
    gain = odds.astype(float).copy()
    levels = np.split(np.argsort(depth, kind="stable"), np.cumsum(np.bincount(depth))[:-1])
    for nodes in reversed(levels[1:]):
        np.add.at(gain, parent[nodes], np.maximum(gain[nodes], 0))
    keep = gain > 0
    for nodes in levels[1:]:
        keep[nodes] &= keep[parent[nodes]]
    return keep


def kept_text(page: Page, keep: np.ndarray) -> str:
    """Kept text in page order: one space for white space and between blocks."""
    parts, block = [], None
    for i in np.flatnonzero(keep):
        if page.tags[i] == TEXT:
            if page.blocks[i] != block:
                parts.append(" ")
            block = page.blocks[i]
            parts.append(page.texts[i])
    return " ".join("".join(parts).split())


def extract(pages: list[str | None], trees: list[Tree]) -> list[str]:
    """Main text of each page."""
    texts = []
    for low in range(0, len(pages), PAGES_AT_ONCE):
        parsed = [parse(html or "") for html in pages[low:low + PAGES_AT_ONCE]]
        rows, parent, depth, chars = node_features(parsed)
        margin = np.zeros(len(rows))
        for tree in trees:
            margin += tree.predict(rows)
        keep = decode(np.where(chars > 0, 2 * margin, 0), parent, depth)
        at = 0
        for page in parsed:
            texts.append(kept_text(page, keep[at:at + len(page.tags)]))
            at += len(page.tags)
    return texts


def main_text(trees: list[Tree]) -> Callable[[Column], Column]:
    """A column function: page to its main text."""
    @F.arrow_udf("string")
    def text(pages: pa.Array) -> pa.Array:
        return pa.array(extract(pages.to_pylist(), trees), pa.string())

    return text
