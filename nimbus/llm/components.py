"""Connected components of a link table too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nimbus.llm.exchange import saved


def _flattened(parents: DataFrame) -> DataFrame:
    """Let every node point at the top of its chain; the distance covered doubles with each pass."""
    while True:
        up = parents.select(F.col("node").alias("parent"), F.col("parent").alias("above"))
        parents = saved(parents.join(up, "parent", "left").select("node", F.coalesce("above", "parent").alias("parent"), F.col("above").isNotNull().alias("moved")))
        if parents.where("moved").isEmpty():
            return parents.drop("moved")


def components(links: DataFrame) -> DataFrame:
    """Every linked node with the smallest node it can reach.

    links has two columns of node ids; repeated rows, both directions and loops may occur. Returns node and
    component. Each pass hooks a node to its smallest neighbour and contracts the links, so a centre with very
    many neighbours is only ever a minimum with map-side combining, never a gathered list.
    """
    a, b = links.columns
    edges = saved(links.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).where("a < b").distinct())
    found = None
    while not edges.isEmpty():
        hooked = edges.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("parent"))
        step = _flattened(hooked)
        left, right = (step.select(F.col("node").alias(c), F.col("parent").alias(f"{c}_top")) for c in "ab")
        tops = edges.join(left, "a", "left").join(right, "b", "left").select(F.coalesce("a_top", "a").alias("a"), F.coalesce("b_top", "b").alias("b"))
        edges = saved(tops.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct())
        if found is None:
            found = step
        else:
            above = step.select(F.col("node").alias("parent"), F.col("parent").alias("top"))
            found = found.join(above, "parent", "left").select("node", F.coalesce("top", "parent").alias("parent")).unionByName(step.join(found, "node", "left_anti"))
    if found is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    tops = found.select(F.col("parent").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return found.select("node", F.col("parent").alias("component")).unionByName(tops).distinct()
