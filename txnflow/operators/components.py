"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnflow.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Label each node of the links (a, b) with its component's smallest node.

    ``a`` and ``b`` are non-null bigints; returns node and label. Each round
    every node hands the smallest node it knows to its larger neighbours, then
    to its smaller ones. Links turn into stars around the smallest nodes in a
    few rounds, however long the paths are, and their number does not grow. The
    minima are written before they are joined back, so a node with very many
    links can be split over tasks.
    """
    stars = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        both = stars.union(stars.select("b", "a"))
        least = stored(both.groupBy("a").agg(F.min("b").alias("m"), F.count("*").alias("n")))
        # done when every node with a smaller neighbour has no other
        if least.where("m < a AND n > 1").isEmpty():
            break
        least = least.select("a", F.least("a", "m").alias("m"))
        wide = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b").distinct()
        wide = stored(wide)
        least = stored(wide.groupBy("a").agg(F.min("b").alias("m")))
        near = wide.join(least, "a").select(F.when(F.col("b") != F.col("m"), F.col("b")).otherwise(F.col("a")).alias("a"), F.col("m").alias("b"))
        stars = stored(near.where("a != b").distinct())
    return stars.select(F.col("a").alias("node"), F.col("b").alias("label")).union(stars.select(F.col("b"), F.col("b")).distinct())
