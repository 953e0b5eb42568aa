"""Connected components of an undirected graph held as a table of edges.

Randomised contraction: in every round each node picks the neighbour (or
itself) with the least hash as its representative, and the edges are rewritten
between representatives.  The expected number of nodes shrinks by a constant
factor each round, also along a chain, and a node with very many edges costs one
partially aggregated minimum.  The node of greatest hash is never picked, so every
round makes progress.  Rounds are checkpointed to the shared checkpoint folder: lost
executors cost no earlier round, and plans stay short and alike.  Tables of nodes are
joined by shuffles only: a broadcast would gather one on the driver in every round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, label)`` for every node with an edge to another; label is the least member.

    ``edges`` has columns ``a`` and ``b`` of one orderable type.  Loops and
    repeated or reversed edges are allowed and rows with a NULL end are ignored.
    """
    links = edges.select("a", "b").where(F.col("a") != F.col("b"))
    links = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) \
        .distinct().checkpoint()
    ranked = lambda name: F.struct(F.xxhash64(name).alias("p"), F.col(name).alias("v"))
    found = None
    while found is None or not links.isEmpty():
        chosen = links.groupBy("a").agg(F.min(ranked("b")).alias("near")) \
            .select("a", F.least("near", ranked("a"))["v"].alias("rep")).checkpoint().hint("merge")
        if found is None:
            found = chosen.select(F.col("a").alias("node"), F.col("rep").alias("top"))
        else:
            found = found.join(chosen.withColumnRenamed("a", "top"), "top", "left") \
                .select("node", F.coalesce("rep", "top").alias("top")).checkpoint()
        links = links.join(chosen, "a").select("b", F.col("rep").alias("ra")) \
            .join(chosen.withColumnRenamed("a", "b"), "b") \
            .where(F.col("ra") != F.col("rep")) \
            .select(F.col("ra").alias("a"), F.col("rep").alias("b")).distinct().checkpoint()
    least = found.groupBy("top").agg(F.min("node").alias("label"))
    return found.join(least.hint("merge"), "top").select("node", "label")
