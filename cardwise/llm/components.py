"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwise.llm.text import stored


def components(links: DataFrame) -> DataFrame:
    """``node``, ``component`` for every node of ``links`` (columns ``a`` and ``b``).

    A component is named after its smallest node. Each pass gives every node the smallest name among its
    neighbours' and then the name that this node has itself, so long chains take few passes. Nothing but
    the number of changes comes to the driver.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    named = both.groupBy(F.col("a").alias("node")).agg(F.least(F.col("a"), F.min("b")).alias("component"))
    while True:
        named = stored(named, "components")
        names = named.select(F.col("node").alias("b"), F.col("component").alias("other"))
        nearest = both.join(names, "b").groupBy(F.col("a").alias("node")).agg(F.min("other").alias("nearest"))
        better = named.join(nearest, "node").select("node", "component", F.least("component", "nearest").alias("nearest"))
        ends = named.select(F.col("node").alias("nearest"), F.col("component").alias("end"))
        moved = stored(
            better.join(ends, "nearest").select("node", "component", F.least("nearest", "end").alias("next")), "components"
        )
        if moved.where("next < component").isEmpty():
            return named
        named = moved.select("node", F.col("next").alias("component"))
