"""Connected components of a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servicelens.llm.tables import stored


def components(edges: DataFrame) -> DataFrame:
    """(``node``, ``component``) for each node of the edges (``a``, ``b``); a component is named by its least node.

    Alternates two steps until nothing changes: every node hands its larger neighbours
    to its least one, then its smaller ones. Hubs cost joined rows, not a task's memory,
    and the number of turns grows with the logarithm of the edges. An edge with a null
    end or with equal ends is ignored.
    """
    ends = F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")
    now, before = stored(edges.where("a <> b").select(*ends).distinct(), "edges"), None
    while (state := now.agg(F.count("*"), F.sum(F.xxhash64("low", "high").cast("decimal(20,0)"))).first()) != before:
        before = state
        both = now.select(F.col("low").alias("node"), F.col("high").alias("other")).union(now.select("high", "low"))
        # Stored, so that both sides of the join are shuffled anew and Spark can split a hub's rows.
        least = both.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
        least = stored(least, "edges")
        up = both.where("other > node").join(least, "node").select(F.col("least").alias("low"), F.col("other").alias("high")).distinct()
        least = stored(up.groupBy("high").agg(F.min("low").alias("least")), "edges")
        down = up.join(least, "high").where("low <> least").select(F.col("least").alias("low"), F.col("low").alias("high"))
        now = stored(down.union(least.select("least", "high")).distinct(), "edges")
    return now.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        now.select("low", "low").distinct()
    )
