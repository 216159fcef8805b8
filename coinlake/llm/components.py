"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinlake.session import cut_lineage


def connected_components(links: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Give every end of ``links (a, b)`` the smallest id that links lead to: (node, component).

    Every round replaces the links of each node by links to its smallest neighbour, first for
    its larger neighbours and then for its smaller ones, until only stars are left. The number of
    rounds grows with the logarithm of the longest chain. Each round's links are written to the
    shared folder, so a lost executor costs no earlier round. A link from a node to itself
    gives it a component of its own.

    ``known``, the components from earlier links, is continued: only links between two of its components,
    or with new nodes, are then worked on.
    """
    if known is not None:
        own, other = (known.select(F.col("node").alias(c), F.col("component").alias(f"{c}_of")) for c in "ab")
        links = links.join(own, "a", "left").join(other, "b", "left")
        links = links.select(F.coalesce("a_of", "a").alias("a"), F.coalesce("b_of", "b").alias("b"))
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).repartition("a").distinct()
    links = cut_lineage(links, "links")
    while not _only_stars(links):
        # each of the three steps needs all links of a node together, and shares them out once
        both = links.union(links.select(F.col("b"), F.col("a"))).repartition("a")
        least = both.groupBy("a").agg(F.min(F.least("a", "b")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.union(least.select("a", F.col("least").alias("b"))).repartition("a").distinct()
        least = large.where("a >= b").groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        small = small.union(least.select("a", F.col("least").alias("b"))).where("a >= b")
        links = cut_lineage(small.repartition("a").distinct(), "links")
    ends = links.union(links.select(F.col("b"), F.col("b")))
    found = ends.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
    if known is None:
        return found
    moved = found.select(F.col("node").alias("component"), F.col("component").alias("smaller"))
    joined = known.join(moved, "component", "left").select("node", F.coalesce("smaller", "component").alias("component"))
    return cut_lineage(joined.union(found).groupBy("node").agg(F.min("component").alias("component")), "components")


def _only_stars(links: DataFrame) -> bool:
    """Whether every node links either to one smaller node or to larger ones only."""
    proper = links.where("a <> b")
    nodes = proper.select("a", F.lit(1).alias("up"), F.lit(0).alias("down")).union(proper.select("b", F.lit(0), F.lit(1)))
    nodes = nodes.groupBy("a").agg(F.sum("up").alias("up"), F.sum("down").alias("down"))
    return not nodes.agg(F.count_if((F.col("up") > 1) | ((F.col("up") > 0) & (F.col("down") > 0)))).first()[0]
