"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeweave.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the links ``a, b``.

    The component is its smallest node.  Nodes are hung alternately under the
    smallest neighbour of each larger node and of each smaller one until every
    component is a star, which takes about log(n) rounds even for long chains.
    Nulls and links of a node with itself are ignored; no links give no rows.
    """
    tree = cut_lineage(
        links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    )
    before = None
    while True:
        state = tree.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38)"))).first()
        if state == before:
            return tree.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                tree.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            )
        before = state
        both = tree.unionByName(tree.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        joined = large.join(least, "u")
        tree = cut_lineage(
            joined.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
            .unionByName(least.select("u", F.col("m").alias("v")))
            .distinct()
        )
