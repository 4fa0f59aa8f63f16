"""Connected components of a graph whose links are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimweave.sources.workspace import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """For each ``id`` that the links (``a``, ``b``) name, the smallest id reachable from it, as ``root``.

    Each step hangs every node's larger neighbours below its smallest one, and
    then its smaller neighbours likewise, until the links are stars.  Steps
    grow with the logarithm of the longest path.  Each step's links are
    written, so a lost executor costs a reread.
    """
    pairs = lambda a, b: F.struct(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    edges = links.where("a <> b").select(pairs("a", "b").alias("p")).select("p.*").distinct()
    before = None
    while True:
        both = edges.union(edges.select("low", "high")).toDF("node", "next")
        lowest = both.groupBy("node").agg(F.min("next").alias("least")).select("node", F.least("node", "least").alias("least"))
        up = both.where("next > node").join(lowest, "node").select(F.col("next").alias("high"), F.col("least").alias("low")).distinct()
        lowest = up.groupBy("high").agg(F.min("low").alias("least"))
        down = up.join(lowest, "high").where("low <> least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        edges = materialize(down.union(lowest).distinct(), "components")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("low").alias("id"), F.col("low").alias("root")).distinct()
    return edges.select(F.col("high").alias("id"), F.col("low").alias("root")).union(roots)
