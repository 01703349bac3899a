"""Connected components of a link table, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurekit.llm.storage import store


def _to_least(links: DataFrame) -> DataFrame:
    """Each node's least neighbour or itself, from links in both directions."""
    return links.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))


def _contract(links: DataFrame) -> DataFrame:
    """One round: larger neighbours, then smaller ones, are tied to the least of their star."""
    both = links.union(links.select("other", "node")).toDF("node", "other")
    large = both.filter("other > node").join(_to_least(both), "node") \
        .select(F.col("other").alias("node"), F.col("least").alias("other"))
    large = store(large.filter("node <> other").distinct(), "component-links")
    least = _to_least(large)
    small = large.join(least, "node").select(F.col("other").alias("node"), F.col("least").alias("other"))
    return small.union(least).toDF("node", "other").filter("node <> other").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of links (two long columns), except the components themselves.

    A component is named by its smallest node, which has no row of its own.
    Each round stores its links in the shared folder; their number never grows
    by more than the nodes, and the rounds grow with the logarithm of the nodes.
    """
    a, b = links.columns
    current = store(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"))
                    .filter("node <> other").distinct(), "component-links")
    state = None
    while True:
        new_state = current.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if new_state == state or not new_state[0]:
            return current.select("node", F.col("other").alias("component"))
        state = new_state
        current = store(_contract(current), "component-links")
