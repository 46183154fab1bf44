"""Connected components of an undirected edge list, for graphs of any size and shape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.session import ensure_checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` (smallest node of the component) for every node of ``a, b`` edges.

    Alternates two steps until all edges are stars: every node hands its larger neighbours
    to its smallest neighbour, then its smaller ones.  Edges never outnumber the
    input, rounds grow with the logarithm of the longest path, and each round is cut off
    by a checkpoint.  Edges with a null end are ignored; a loop (a = b) makes its node a
    component of its own unless other edges join it.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    known = edges.filter("a is not null and b is not null")
    links = known.select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("m")).distinct().checkpoint()
    alone = links.filter("v = m").select(F.col("v").alias("node"))
    links = links.filter("v > m")
    while True:
        both = links.select(F.col("v").alias("u"), F.col("m").alias("w")).unionByName(
            links.select(F.col("m").alias("u"), F.col("v").alias("w")))
        lowest = both.groupBy("u").agg(F.min("w").alias("low")).select("u", F.least("u", "low").alias("low"))
        larger = (both.join(lowest, "u").filter("w > u")
                  .select(F.col("w").alias("v"), F.col("low").alias("m")).distinct())
        lowest = larger.groupBy("v").agg(F.min("m").alias("low"))
        smaller = larger.join(lowest, "v")
        links = (smaller.filter("m > low").select(F.col("m").alias("v"), F.col("low").alias("m"))
                 .unionByName(lowest.select("v", F.col("low").alias("m"))).distinct().checkpoint())
        ends = links.select(F.col("v").alias("n"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
            links.select(F.col("m").alias("n"), F.lit(0).alias("up"), F.lit(1).alias("down")))
        if ends.groupBy("n").agg(F.sum("up").alias("up"), F.max("down").alias("down")).filter("up + down > 1").isEmpty():
            break  # every node hangs on exactly one root
    members = links.select(F.col("v").alias("node"), F.col("m").alias("component"))
    roots = links.select(F.col("m").alias("node")).unionByName(alone).distinct()
    return members.unionByName(roots.join(members, "node", "left_anti").select("node", F.col("node").alias("component")))
