"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _to_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of each node ``u`` to the smallest node among them and ``u``.

    ``larger_only`` moves only neighbours above ``u`` (the large star).
    The smallest neighbour comes from a partial aggregate, so that a node with
    very many neighbours never gathers them in one task.
    """
    smallest = edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    linked = edges.join(smallest, "u")
    if larger_only:
        return linked.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    own = smallest.select("u", F.col("m").alias("v"))
    return linked.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(own)


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Label every node but the smallest of each component with that smallest node.

    ``links`` holds one row per link between two integer nodes; direction,
    repeats, loops and links with a null end do not matter.  Returns ``node``
    and ``component``; a node without a row is the smallest of its own.

    Each pass contracts stars (Kiveris et al., 2014) and is written to the
    shared checkpoint folder; the number of passes grows with the logarithm of
    the component size, and links are never gathered on the driver.
    """
    edges = links.where(F.col(left).isNotNull() & F.col(right).isNotNull())
    edges = edges.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v"))
    edges = edges.where("u > v").distinct().checkpoint()
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = state
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _to_smallest(both, larger_only=True).where("u > v").distinct()
        edges = _to_smallest(large, larger_only=False).where("u > v").distinct().checkpoint()
