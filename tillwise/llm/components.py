"""Connected components of a table of links, without gathering links anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node of its component.

    ``links`` has long columns ``node`` and ``parent`` with parent < node.  Two steps repeat:
    a node keeps only its smallest parent and hands its other parents on as links between
    themselves, until every node has one parent; then parents are replaced by their own
    parents until only roots are left.  Each step aggregates before it shuffles, so a node
    with very many links costs one partial row per task.  Returns ``node`` and ``component``
    for all nodes but the roots, which are their own component.
    """
    links = stored(links.select("node", "parent").distinct(), "components")
    while True:
        least = stored(links.groupBy("node").agg(F.min("parent").alias("least")), "components")
        extra = (
            links.join(least, "node")
            .where(F.col("parent") > F.col("least"))
            .select(F.col("parent").alias("node"), F.col("least").alias("parent"))
        )
        extra = stored(extra.distinct(), "components")
        if extra.isEmpty():
            break
        links = least.select("node", F.col("least").alias("parent")).unionByName(extra).distinct()
    tree = least.select("node", F.col("least").alias("component"))
    while True:
        above = tree.select(F.col("node").alias("component"), F.col("component").alias("higher"))
        climbed = stored(tree.join(above, "component", "left").select("node", "component", "higher"), "components")
        tree = climbed.select("node", F.coalesce("higher", "component").alias("component"))
        if climbed.where(F.col("higher").isNotNull()).isEmpty():
            return tree
