"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.session import checkpoint_root


def cut(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and go on from there."""
    checkpoint_root(df.sparkSession)  # names a folder where none is set
    return df.checkpoint()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links(a, b)``; a component is named by its smallest node.

    Alternates between hooking each node's larger neighbours and its smaller
    neighbours to the smallest one.  Both steps keep components as they are,
    and chains shrink to stars in a number of rounds that grows with the
    logarithm of their length.  Links may repeat or join a node to itself;
    links with a null end are ignored.  An empty table gives an empty one.
    """
    # What finds the links may be costly; it runs once.
    links = cut(links.where("a is not null and b is not null").distinct())
    alone = links.where("a = b").select(F.col("a").alias("node"), F.col("a").alias("component"))
    pairs = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    state = None
    for _ in count():
        before, state = state, pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.least("m", "u").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array(
            F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("p"))
        pairs = cut(small.select("p.u", "p.v").where("u <> v").distinct())
    found = pairs.select(F.col("u").alias("node"), F.col("v").alias("component"))
    roots = pairs.select(F.col("v").alias("node"), F.col("v").alias("component"))
    return found.unionByName(roots).unionByName(alone).groupBy("node").agg(F.min("component").alias("component"))
