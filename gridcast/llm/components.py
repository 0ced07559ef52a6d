"""Connected components of links too many for one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.shared import settled


def local_components(n: int, a: np.ndarray, b: np.ndarray, labels: np.ndarray | None = None) -> np.ndarray:
    """The smallest index of each of ``n`` nodes' components; ``labels`` holds what is known so far."""
    parent = np.arange(n) if labels is None else labels.copy()
    while len(a):
        x, y = parent[a], parent[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(parent, np.maximum(x, y), np.minimum(x, y))
        while True:
            above = parent[parent]
            if np.array_equal(above, parent):
                break
            parent = above
    return parent


def components(links: DataFrame) -> DataFrame:
    """Each linked node with its component's smallest node: ``node``, ``component``.

    ``links`` has two columns of one orderable type, in any order and with repeats. Nodes
    without links to others are absent. Every round links each node's larger neighbours, then
    its smaller ones, to its smallest neighbour; rounds stop when nothing changes, after a
    number logarithmic in the longest chain. A node with very many links is pre-aggregated to
    its smallest neighbour and joined back by a join that Spark splits when skewed.
    """
    a, b = links.columns
    edges = settled(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).filter("u <> v").distinct())
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = state
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.join(least, "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").filter("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = settled(smaller.unionByName(least.select("u", F.col("m").alias("v"))).distinct())
