"""Connected components of a link table, by contraction.

Every node points at its smallest neighbour, pointers are followed to their
roots by doubling, and the links are rewritten between roots.  This repeats
until no link joins two different roots, so long chains take a logarithmic
number of steps and no component is ever held in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderyard.llm.stash import stash


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``root`` for every node in ``links`` (a, b).

    The root is the smallest node of the component.  Repeated links, links
    given in either or both directions and links of a node to itself are
    fine; rows with a null end are ignored.
    """
    links = links.select("a", "b").dropna()
    links = stash(links.union(links.select("b", "a")).distinct(), "links")
    roots = None
    while True:
        up = stash(links.groupBy(F.col("a").alias("node"))
                   .agg(F.min(F.least("a", "b")).alias("root")), "parents")
        while True:
            above = up.select(F.col("node").alias("root"),
                              F.col("root").alias("next"))
            higher = stash(up.join(above, "root")
                           .select("node", F.col("next").alias("root"),
                                   (F.col("next") != F.col("root"))
                                   .alias("moved")), "parents")
            up = higher.select("node", "root")
            if not higher.filter("moved").take(1):
                break
        if roots is None:
            roots = up
        else:
            roots = stash(
                roots.join(up.select(F.col("node").alias("root"),
                                     F.col("root").alias("next")),
                           "root", "left")
                .select("node", F.coalesce("next", "root").alias("root")),
                "roots")
        ends = [up.select(F.col("node").alias(c), F.col("root").alias("to_" + c))
                for c in "ab"]
        links = stash(links.join(ends[0], "a").join(ends[1], "b")
                      .select(F.col("to_a").alias("a"), F.col("to_b").alias("b"))
                      .filter("a != b").distinct(), "links")
        if not links.take(1):
            return roots
