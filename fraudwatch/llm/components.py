"""Connected components of a link table, kept distributed throughout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudwatch.session import shared_dir


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of (a, b) links; the component is its smallest node.

    Alternates the large-star and small-star steps of Kiveris et al. (2014): each
    hangs nodes on smaller neighbours until all links point at the roots. Every
    round is checkpointed, so plans stay short and lost executors cost one round.
    """
    shared_dir(links.sparkSession)
    down = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    down = down.distinct().checkpoint()
    before = None
    while (state := _fingerprint(down)) != before:
        before = state
        both = down.union(down.select("b", "a"))
        roots = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        large = both.join(roots, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        roots = large.groupBy("a").agg(F.min("b").alias("root"))
        small = large.join(roots, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).union(roots)
        down = small.where("a <> b").distinct().checkpoint()
    return down.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        down.select("b", "b").distinct()
    )


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
