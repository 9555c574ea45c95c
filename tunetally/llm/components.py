"""Connected components of a link table by union-find in tasks and star rounds between them."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunetally.llm.tables import prepare_workers, written

LINK = "a long, b long"


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the links of a task by one link from each node to the smallest node it reaches."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        top = x
        while (up := parent.setdefault(top, top)) != top:
            top = up
        while parent[x] != top:
            parent[x], x = top, parent[x]
        return top

    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    pairs = [(x, r) for x in list(parent) if (r := root(x)) != x]
    yield pa.RecordBatch.from_arrays(
        [pa.array([x for x, _ in pairs], pa.int64()), pa.array([r for _, r in pairs], pa.int64())], names=["a", "b"]
    )


def _toward_smallest(links: DataFrame, by: str, other: str) -> DataFrame:
    """Each link (by, other) with the smallest node next to ``by``, itself included."""
    lowest = links.groupBy(by).agg(F.min(other).alias("low"))
    return links.join(lowest, by).withColumn("low", F.least(by, "low"))


def _finished(stars: DataFrame) -> bool:
    """Whether every node hangs on one root and no root hangs on anything."""
    ends = stars.select(F.col("a").alias("node"), F.lit(1).alias("hangs"), F.lit(0).alias("holds"))
    ends = ends.union(stars.select("b", F.lit(0), F.lit(1)))
    loose = ends.groupBy("node").agg(F.sum("hangs").alias("hangs"), F.max("holds").alias("holds"))
    return loose.filter("hangs > 1 or (hangs = 1 and holds = 1)").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node.

    ``links`` has two long columns ``a`` and ``b``; direction, repeats, self links
    and nulls do not matter. Returns ``node, component`` for nodes with a link to
    another node. Each round hangs a node's larger neighbours on its smallest
    neighbour, then its smaller ones, until nothing changes; the number of rounds
    grows with the logarithm of the longest chain. A node with very many links is
    an ordinary skewed join key, never one group in one task.
    """
    prepare_workers(links.sparkSession)
    links = links.select(F.col("a").cast("long"), F.col("b").cast("long")).filter("a <> b")
    stars = written(links.mapInArrow(_forest, LINK), "links")
    while not _finished(stars):
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _toward_smallest(both, "a", "b").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        pulled = _toward_smallest(large.filter("a <> b").distinct(), "a", "b")
        small = pulled.select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        stars = written(small.filter("a <> b").distinct(), "links")
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
