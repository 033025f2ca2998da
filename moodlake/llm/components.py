"""Connected components of a large link table, by joins and grouping only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodlake.llm.common import save


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node in ``links`` (columns ``a``, ``b``); the root is the component's smallest node.

    Alternates two steps until nothing changes: every node tells its larger
    neighbours, then its smaller ones, of the smallest node it knows. Each round
    is a grouping and a join that adaptive execution can split on a hot node,
    and is written out, so lineage stays one round long. An empty table gives
    an empty result; self links and repeated links are harmless.
    """
    links = save(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                 "links")
    before = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        before = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        down = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = down.groupBy("a").agg(F.min("b").alias("m"))
        links = save(down.join(least, "a").where("b <> m").select("b", "m")
                     .unionByName(least.select(F.col("a").alias("b"), "m"))
                     .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct(), "links")
