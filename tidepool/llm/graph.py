"""Connected components of an edge table, in a few rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tidepool.llm.corpus import settle


def components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (a, b) can reach, as (node, component).

    Each round hangs a node's larger neighbours, then its smaller ones, under the smallest node that
    it knows, until the edges form stars.  Minima are combined before rows are exchanged, and each
    round is written to the checkpoint folder.  Nodes that are the smallest of their component are
    not returned; neither are loops.
    """
    def star(e: DataFrame) -> DataFrame:
        return settle(e.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())

    def signature(e: DataFrame):
        return e.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()

    e = star(edges)
    last = signature(e)
    while last[0]:
        both = e.union(e.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("_m")).select("a", F.least("a", "_m").alias("_m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("_m").alias("b"))
        larger = larger.where("a != b").distinct()
        low = larger.groupBy("a").agg(F.min("b").alias("_m"))
        e = star(larger.join(low, "a").select(F.col("b").alias("a"), F.col("_m").alias("b")).union(low.select("a", F.col("_m").alias("b"))))
        now = signature(e)
        if now == last:
            break
        last = now
    return e.select(F.col("a").alias("node"), F.col("b").alias("component"))
