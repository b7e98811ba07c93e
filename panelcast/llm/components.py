"""Connected components of an edge table, by Spark joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.common import durable, per_key


def _point_to_smallest(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of every node to the smallest node next to it (or to the node itself)."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = per_key(both, ["a"], F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _smaller_neighbours_together(edges: DataFrame) -> DataFrame:
    """Link the smaller neighbours of every node, and the node, to the smallest of them; each edge has ``b < a``."""
    least = per_key(edges, ["a"], F.min("b").alias("m"))
    return edges.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b")).where("a > b")


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable id of every node: ``id, component_id``.

    ``edges`` has two columns of ids; direction, repeats, loops and nulls do not
    matter.  Nodes without a link to another node are left out.  The edges are
    rewired in turns until each component is a star around its smallest id.
    No task sees a whole component: minima are summed up before they are
    shuffled, and Spark splits the joins on nodes with very many edges.
    """
    a, b = edges.columns
    links = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(f"`{a}` <> `{b}`").distinct()
    links, before = durable(links), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state[0] == 0 or state == before:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component_id")).union(links.select("b", "b").distinct())
        before = state
        links = durable(_smaller_neighbours_together(_point_to_smallest(links).distinct()).distinct())
