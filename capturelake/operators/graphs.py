"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); a component is named by its smallest node.

    Alternates two steps: each node links its larger neighbours to its smallest neighbour, then
    its smaller neighbours to the smallest of them.  Every round is a grouped minimum and a join,
    the number of links never grows, and long chains shrink by a constant factor a round.  Links
    with a null end are ignored; a link from a node to itself makes it a component of its own.
    """
    nodes = edges.select("a", "b").where("a is not null and b is not null")
    alone = nodes.where("a = b").select(F.col("a").alias("node"))
    links = nodes.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = _fingerprint(links)
    while state[0]:
        both = links.union(links.select("b", "a"))
        nearest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        links = both.where("b > a").join(nearest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        nearest = links.groupBy("a").agg(F.min("b").alias("low"))
        joined = links.join(nearest, "a")
        links = (joined.select("a", F.col("low").alias("b"))
                 .union(joined.where("b != low").select("b", "low")).distinct().checkpoint())
        before, state = state, _fingerprint(links)
        if state == before:
            break
    found = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = links.select(F.col("b").alias("node")).union(alone).distinct().join(found.select("node"), "node", "left_anti")
    return found.union(roots.select("node", F.col("node").alias("component")))


def _fingerprint(links: DataFrame) -> tuple:
    row = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
    return row[0], row[1]
