"""Connected components of a graph whose links are rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.common import materialise

#: A node's links are dealt over this many keys, so that one with very many links is split.
SALTS = 8


def star_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same nodes with one link fewer than each component
    has nodes: every node to the smallest of its component."""
    nodes, index = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = index[:len(a)], index[len(a):]
    label = np.arange(len(nodes))
    while len(left):
        x, y = label[left], label[right]
        low = np.minimum(x, y)
        np.minimum.at(label, x, low)
        np.minimum.at(label, y, low)
        while (label[label] != label).any():
            label = label[label]
        open_links = label[left] != label[right]
        left, right = left[open_links], right[open_links]
    moved = label != np.arange(len(nodes))
    return nodes[moved], nodes[label[moved]]


def _toward_minimum(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest node among them and it:
    its larger neighbours, or it and its smaller ones."""
    both = links if not larger_only else links.union(links.select("b", "a"))
    least = (both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
             .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))))
    joined = both.withColumn("salt", F.pmod(F.hash("b"), F.lit(SALTS))).join(least, ["a", "salt"])
    if larger_only:
        return joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    own = least.where("salt = 0 and a > least").select("a", F.col("least").alias("b"))
    return joined.where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b")).union(own)


def component_roots(links: DataFrame) -> DataFrame:
    """(node, root) for every node that differs from its root, the smallest
    node of its component.  ``links`` has two columns of one ordered type;
    repeated links, loops and empty input are fine.

    Alternates linking larger and smaller neighbours to the local minimum until
    nothing changes; the number of passes grows with the logarithm of the
    longest path, and each pass is written to shared storage."""
    x, y = links.columns
    links = materialise(links.where(F.col(x) != F.col(y)).select(F.greatest(x, y).alias("a"), F.least(x, y).alias("b")).distinct(), "links")
    state = None
    while True:
        mark = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.hash("a", "b").cast("long"))).first()
        if mark == state or not mark[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = mark
        links = materialise(_toward_minimum(_toward_minimum(links, True), False).distinct(), "links")
