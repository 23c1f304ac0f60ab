"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.session import stored

# A node's links are spread over up to this many groups, so no task gathers those of a hub.
SHARES = 4096


def _with_least(links: DataFrame) -> DataFrame:
    """Links (a, b) with ``m``, the least ``b`` of their ``a``.

    The least neighbour goes to every share of a node's links that exists, which
    is at most one row for each link.
    """
    shared = links.withColumn("share", F.pmod(F.xxhash64("b"), F.lit(SHARES)).cast("int"))
    least = shared.groupBy("a").agg(F.min("b").alias("m"), F.collect_set("share").alias("shares"))
    return shared.join(least.select("a", "m", F.explode("shares").alias("share")), ["a", "share"]).drop("share")


def connected_components(links: DataFrame, label: str) -> DataFrame:
    """(node, component) for every node of ``links`` (left, right); the component is its smallest node.

    Alternates large-star and small-star steps (Kiveris et al., 2014) until the
    links form stars. Links with a null end or of a node to itself are ignored.
    """
    links = stored(links.where("left <> right").select(
        F.greatest("left", "right").alias("a"), F.least("left", "right").alias("b")).distinct(), label)
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _with_least(both).where("b > a").select(F.col("b").alias("a"), F.least("a", "m").alias("b"))
        large = stored(large.distinct(), label)
        small = _with_least(large).select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(
            F.col("b").alias("a"), F.col("m").alias("b")))).alias("link")).select("link.*").where("a <> b")
        links = stored(small.distinct(), label)
        # Stars: every node has one link, and no centre has a link of its own.
        counts = links.agg(F.count(F.lit(1)), F.countDistinct("a")).first()
        if counts[0] == counts[1] and links.join(links.select(F.col("b").alias("a")), "a", "left_semi").isEmpty():
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
