"""Connected components of a graph whose links are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gale.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (``a, b``) that is not the smallest of its component, its ``root``.

    Alternates two steps until nothing changes: each node's larger neighbours are linked to its
    smallest neighbour, then its smaller ones are. Both are aggregates and joins on one node, so a
    node with very many links is spread over tasks; the number of rounds grows with the logarithm of
    a component's size. Each round is written to the checkpoint folder.
    """
    stars = (links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
             .where("node <> root").distinct())
    before = None
    while True:
        stars = cut_lineage(stars)
        # Equal counts and hashes: the last round changed nothing.
        now = tuple(stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "root")), F.sum(F.hash("node", "root").cast("long"))).first())
        if now == before or not now[0]:
            return stars
        before = now
        both = stars.unionByName(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("least"))
        large = (both.join(least, "node").where(F.col("root") > F.col("node"))
                 .select(F.col("root").alias("node"), F.least("node", "least").alias("root"))).distinct()
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(least, "node").where("root <> least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        stars = small.unionByName(least.withColumnRenamed("least", "root")).distinct()
