"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm.shared import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node it can reach: (node, component).

    ``links`` has two long columns ``a`` and ``b``. Alternating star
    contraction: every round hangs larger neighbours under the smallest one,
    first from the side of each node, then from the side of its smaller
    neighbours, so long chains shrink by a constant factor and hubs are only
    ever met through their minimum. Rounds end when nothing moves.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).where("hi > lo").distinct(), "links")
    seen = None
    while True:
        mark = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo"))).first()
        if mark == seen or not mark[0]:
            return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(edges.select("lo", "lo").distinct())
        seen = mark
        both = edges.union(edges.select("lo", "hi")).toDF("node", "near")
        least = both.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("top"))
        large = both.join(least, "node").where("near > node").select(F.col("near").alias("hi"), F.col("top").alias("lo")).distinct()
        smallest = large.groupBy("hi").agg(F.min("lo").alias("top"))
        moved = large.join(smallest, "hi").select(F.explode(F.array(F.struct("hi", "top"), F.struct(F.col("lo").alias("hi"), "top"))).alias("e"))
        edges = stored(moved.select(F.col("e.hi").alias("hi"), F.col("e.top").alias("lo")).where("hi > lo").distinct(), "links")
