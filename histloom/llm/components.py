"""Connected components of a large graph, without gathering any of it in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from histloom.llm.common import Steps


def connected(links: DataFrame, steps: Steps | None = None) -> DataFrame:
    """(node, root) for each node of ``links`` (a, b); the root is the smallest node it reaches.

    Each step gives a node the smallest root among its neighbours, then follows
    the roots once more, so long chains shorten quickly.  The result is a table of
    ``steps`` and lasts until the next call with them.
    """
    steps = steps or Steps()
    both = steps.stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    roots = steps.stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near"))
                   .select("node", F.least("node", "near").alias("root")), "roots")
    while True:
        near = (both.join(roots, F.col("b") == F.col("node")).groupBy(F.col("a").alias("node"))
                .agg(F.min("root").alias("near")))
        lower = roots.join(near, "node").select("node", F.col("root").alias("old"), F.least("root", "near").alias("via"))
        above = roots.select(F.col("node").alias("via"), "root")
        step = steps.stored(lower.join(above, "via").select("node", "old", F.least("root", "via").alias("root")), "roots")
        roots = step.select("node", "root")
        if step.where("root < old").isEmpty():
            return roots
