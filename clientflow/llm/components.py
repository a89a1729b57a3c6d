"""Connected components of a link table: links merge within tasks first, then across them by joins."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Links that a task merges at once.
LINKS_PER_TASK = 1_000_000


def merge_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same nodes in as few steps: each node to the smallest one that it is connected with."""
    nodes, places = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = places[: len(a)], places[len(a) :]
    root = np.arange(len(nodes))
    while len(a):
        above = root[a], root[b]
        np.minimum.at(root, np.maximum(*above), np.minimum(*above))
        while np.any(root[root] != root):
            root = root[root]
        apart = root[a] != root[b]
        a, b = a[apart], b[apart]
    moved = root != np.arange(len(nodes))
    return nodes[moved], nodes[root[moved]]


def _merged(links: DataFrame) -> DataFrame:
    """The links of each task merged, which leaves fewer of them and shortens chains."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for part in batches:
            a, b = (np.concatenate([x, part.column(c).to_numpy()]) for x, c in ((a, "a"), (b, "b")))
            if len(a) >= LINKS_PER_TASK:
                a, b = merge_links(a, b)
                if len(a) >= LINKS_PER_TASK // 2:  # merging no longer helps
                    yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])
                    a, b = a[:0], b[:0]
        a, b = merge_links(a, b)
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return links.coalesce(links.count() // LINKS_PER_TASK + 1).mapInArrow(merge, "a long, b long")


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node: columns ``node``, ``component``.

    ``links`` has the columns ``a`` and ``b``, in any direction, repeats and
    nulls allowed (a link with a null is none). Nodes linked only with
    themselves may be left out. Links that meet in a task are merged there
    first, so that few rounds remain. In each round every node takes
    the smallest label among its neighbours' and then its label's own label, so
    that long chains shrink by half. Labels are checkpointed between rounds:
    the plan stays short, and a lost executor costs one round at most.
    """
    given = links.where("a IS NOT NULL AND b IS NOT NULL").select(F.col("a").cast("long").alias("a"), F.col("b").cast("long").alias("b"))
    links = _merged(given.checkpoint())
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")).checkpoint()
    while True:
        heard = both.join(labels, both["b"] == labels["node"]).select(both["a"].alias("node"), "component")
        near = labels.unionByName(heard).groupBy("node").agg(F.min("component").alias("component"))
        above = near.select(F.col("node").alias("component"), F.col("component").alias("top"))
        found = near.join(above, "component").select("node", F.col("top").alias("component")).checkpoint()
        moved = found.join(labels.withColumnRenamed("component", "before"), "node").where("component < before")
        labels = found
        if moved.isEmpty():
            return labels
