"""Connected components of a link table, by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portfolio_metrics.operators.joins import materialize


def _state(links: DataFrame) -> tuple:
    """A digest of a set of links: its size and two sums over its rows."""
    mixed = F.xxhash64("a", "b")
    return tuple(links.agg(F.count("*"), F.sum(mixed.bitwiseAND(0xFFFFFFFF)), F.sum(F.shiftright(mixed, 32))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node that ``links(a, b)`` mentions; the root is the component's smallest node.

    Every round moves links towards the smallest neighbour: first the links to
    larger neighbours, then those to smaller ones.  Both keep components as
    they are, and the table never holds more than the links it began with plus
    one a node.  It ends as one star a component, after a number of rounds that
    grows with the logarithm of the longest path.  Each round is stored in the
    shared checkpoint folder, so lost executors cost one round at most.  A node
    with very many links is met by joins that adaptive execution can split.
    """
    links = materialize(
        links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    state = _state(links)
    while state[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        up = both.join(lowest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = up.groupBy("a").agg(F.min("b").alias("low"))
        down = up.join(lowest, "a").filter("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = materialize(down.unionByName(lowest.withColumnRenamed("low", "b")).distinct(), "links")
        before, state = state, _state(links)
        if state == before:
            break
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
