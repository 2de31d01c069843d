"""Connected components of a large graph, by repeated contraction.

In each round every vertex joins the least of itself and its neighbours in a fixed random
order, and links are redrawn between the joined vertices. Stars collapse in two rounds and
chains shrink by a constant factor, so rounds grow with the logarithm of the longest path.
Links stay in distributed tables; each round ends in a written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuvee.llm.storage import Scratch


def connected_components(links: DataFrame) -> DataFrame:
    """(vertex, root) for every vertex of the undirected links (a, b).

    All vertices of a component have the same root, one of its vertices. Links of a vertex
    to itself and repeated links change nothing.
    """
    scratch = Scratch(links.sparkSession, "components")
    links = scratch.keep(links.where("a <> b").distinct(), "links")
    roots = None
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        order = F.struct(F.xxhash64("b").alias("h"), F.col("b").alias("v"))
        own = F.struct(F.xxhash64("a").alias("h"), F.col("a").alias("v"))
        joined = scratch.keep(both.groupBy("a").agg(F.min(order).alias("least"))
                              .select(F.col("a").alias("v"), F.least("least", own)["v"].alias("to")),
                              "joined")
        if roots is None:
            roots = joined.select(F.col("v").alias("vertex"), F.col("to").alias("root"))
        else:
            roots = (roots.join(joined, roots["root"] == joined["v"], "left")
                     .select("vertex", F.coalesce("to", "root").alias("root")))
        roots = scratch.keep(roots, "roots")
        left, right = joined.toDF("a", "to_a"), joined.toDF("b", "to_b")
        links = scratch.keep(links.join(left, "a").join(right, "b")
                             .select(F.col("to_a").alias("a"), F.col("to_b").alias("b"))
                             .where("a <> b").distinct(), "links")
        scratch.drop_before(2)
    if roots is None:
        return links.select(F.col("a").alias("vertex"), F.col("b").alias("root"))
    return roots
