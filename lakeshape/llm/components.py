"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshape.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the links ``a, b`` (bigints): the smallest node that it is linked to.

    Each pass first joins every node's larger neighbours to its smallest one,
    then every node and its smaller neighbours likewise, until each component is
    a star around its smallest node. Passes grow with the logarithm of the
    longest chain. Only smallest neighbours are grouped by node, which combines
    before the shuffle, so a node with very many links is no task of its own.
    """
    checkpoint_root(links.sparkSession)
    pairs = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        both = pairs.union(pairs.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        joined = larger.join(least, "a")
        pairs = (
            joined.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
            .union(least.select("a", "least"))
            .distinct()
            .checkpoint()
        )
        found = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state:
            break
        state = found
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
