"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.shared import give_back, saved


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component`` for every node linked to a smaller one.

    ``links`` has columns ``a`` and ``b`` of a sortable type; ``component`` is the
    smallest node that can be reached. The smallest node of each component has no row. Each
    round hangs every node's neighbours on the smallest of them, first the
    larger neighbours and then the smaller ones, until only stars are left;
    the number of rounds grows with the logarithm of the longest chain.
    """
    stars = saved(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component"))
                  .where("node <> component").distinct())
    before = None
    while (now := _summary(stars)) != before:
        before = now
        stars = saved(_hang_smaller(_hang_larger(stars)))
    return stars


def _summary(links: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "component"))).first())


def _hang_larger(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node among it and its neighbours."""
    both = links.toDF("u", "v").unionByName(links.toDF("v", "u"))
    least = give_back(both, "u", F.col("v"), least=F.min("v"))
    return (least.where("v > u").select(F.col("v").alias("node"), F.least("u", "least").alias("component"))
            .distinct())


def _hang_smaller(links: DataFrame) -> DataFrame:
    """Link each node, and its smaller neighbours, to the smallest of these neighbours."""
    least = give_back(links, "node", F.col("component"), least=F.min("component"))
    return (least.select(F.explode(F.array("node", "component")).alias("node"), F.col("least").alias("component"))
            .where("node <> component").distinct())
