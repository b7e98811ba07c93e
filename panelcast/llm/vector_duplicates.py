"""Near-duplicate embeddings: a forest of random-projection trees, comparison within leaves, and grouping."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.common import dealt_in_blocks, durable, spanning_links
from panelcast.llm.components import connected_components

#: Distinct vectors that the trees are grown from, at most.
GROWN_FROM = 20_000
TREES, LEAF = 4, 200
#: Vectors this close to a split go to both sides, as a share of the distance that two linked vectors can have.
SPILL = 0.12
#: Vectors that one task holds of either side when it compares a large leaf.
BLOCK = 2048


@dataclass
class Node:
    """A split by the projection on a random direction, or a leaf if it has no direction."""

    leaf: int = -1
    direction: np.ndarray | None = None
    split: float = 0.0
    sides: list[Node] = field(default_factory=list)


@dataclass
class Forest:
    """Trees by label and vector length; leaves are numbered across all trees."""

    trees: dict[tuple[int, int], list[Node]]
    spill: float

    def leaves(self, key: tuple[int, int], unit: np.ndarray) -> list[list[int]]:
        """For each vector the leaves that it falls into, of all trees; unknown keys have one leaf, minus one."""
        found: list[list[int]] = [[] for _ in unit]

        def descend(node: Node, rows: np.ndarray) -> None:
            if node.direction is None:
                for row in rows.tolist():
                    found[row].append(node.leaf)
                return
            offset = unit[rows] @ node.direction - node.split
            descend(node.sides[0], rows[offset <= self.spill])
            descend(node.sides[1], rows[offset >= -self.spill])

        for tree in self.trees.get(key, [Node()]):
            descend(tree, np.arange(len(unit)))
        return found


def _unit(vectors) -> np.ndarray:
    table = np.array(vectors.tolist(), np.float64)
    table /= np.abs(table).max(axis=1, keepdims=True)
    return table / np.linalg.norm(table, axis=1, keepdims=True)


def grow_forest(vectors: DataFrame, reach: float) -> Forest:
    """Random trees over a bounded sample, picked by a hash of the vectors.

    Each node splits its part of the sample at the median of the projections on
    a random direction, until a part has at most ``LEAF`` vectors.
    """
    sample = vectors.select("label", "vector").orderBy(F.xxhash64("vector"), "label").limit(GROWN_FROM).toPandas()
    sample["size"] = sample["vector"].map(len)
    random, count = np.random.default_rng(7), 0

    def grow(unit: np.ndarray) -> Node:
        nonlocal count
        if len(unit) > LEAF:
            direction = random.standard_normal(unit.shape[1])
            direction /= np.linalg.norm(direction)
            places = unit @ direction
            split = float(np.median(places))
            if 0 < (low := places <= split).sum() < len(unit):
                return Node(direction=direction, split=split, sides=[grow(unit[low]), grow(unit[~low])])
        count += 1
        return Node(leaf=count - 1)

    trees = {}
    for key, part in sample.groupby(["label", "size"]):
        unit = _unit(part["vector"])
        trees[key] = [grow(unit) for _ in range(TREES)]
    return Forest(trees, SPILL * reach)


def _memberships(leaves: list, below: int) -> np.ndarray:
    """One column per leaf with a number under ``below``, marking its vectors."""
    rows = np.repeat(np.arange(len(leaves)), [len(x) for x in leaves])
    numbers = np.concatenate(leaves)
    rows, numbers = rows[numbers < below], numbers[numbers < below]
    kinds, column = np.unique(numbers, return_inverse=True)
    table = np.zeros((len(leaves), len(kinds)), np.float32)
    table[rows, column] = 1
    return table


def link_vectors(vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """Group close vectors of equal labels: ``vec_id, n_links, component_id, kept``.

    Two vectors are linked if their cosine, in double precision, is at least
    ``cosine``.  ``n_links`` counts the other ids linked directly,
    ``component_id`` is the smallest id reachable over links, and ``kept``
    marks it.  Vectors that are null, zero or have null or non-finite
    components, and rows with a null label or id, have no links and are kept.
    Rows that repeat an id, label and vector count once but all return.

    Equal vectors are reduced to one first.  Vectors that share a leaf of any
    tree are compared in full; a pair counts in the first leaf it shares, so
    counts need no list of pairs.  A pair is missed only if every tree parts it.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<double>"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0)).distinct()
    distinct = durable(usable.groupBy("label", "vector").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies")))
    forest = grow_forest(distinct, float(np.sqrt(max(0.0, 2 - 2 * cosine))))

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for (label, _), part in batch.groupby(["label", batch["vector"].map(len)]):
                leaves = forest.leaves((label, len(part["vector"].iloc[0])), _unit(part["vector"]))
                yield part.assign(leaves=leaves)

    in_leaves = durable(
        distinct.mapInPandas(placed, "label long, vector array<double>, first_id long, copies long, leaves array<int>")
        .withColumn("leaf", F.explode("leaves"))
        .withColumn("size", F.size("vector"))
    )
    place = ["label", "size", "leaf"]
    blocks = in_leaves.groupBy(*place).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")).where("blocks > 0")

    def compared(part: pd.DataFrame) -> pd.DataFrame:
        sides = [part[part["block"] == b] for b in sorted(part["block"].unique())]
        left, right = sides[0], sides[-1]
        near = _unit(left["vector"]) @ _unit(right["vector"]).T >= cosine
        leaf = int(part["leaf"].iloc[0])
        near &= _memberships(list(left["leaves"]), leaf) @ _memberships_like(left, right, leaf) == 0
        a, b = left["first_id"].to_numpy(), right["first_id"].to_numpy()
        near &= a[:, None] != b[None, :]
        x, y = np.nonzero(near)
        links = spanning_links(a[x], b[y])
        counts = [(i, n) for i, n in zip(a.tolist(), (near @ right["copies"].to_numpy()).tolist()) if n]
        if len(sides) == 2:
            counts += [(i, n) for i, n in zip(b.tolist(), (left["copies"].to_numpy() @ near).tolist()) if n]
        return pd.DataFrame([(i, None, n) for i, n in counts] + [(i, j, 0) for i, j in links], columns=["a", "b", "n"]).astype({"a": "int64", "b": "Int64", "n": "int64"})

    found = durable(
        dealt_in_blocks(in_leaves.join(blocks, place), "first_id").groupBy(*place, "low", "high").applyInPandas(compared, "a long, b long, n long")
    )
    groups = connected_components(found.where("b is not null").select("a", "b"))
    counts = found.where("b is null").groupBy("a").agg(F.sum("n").alias("n"))
    firsts = distinct.join(counts, F.col("first_id") == F.col("a"), "left").join(groups, F.col("first_id") == F.col("id"), "left")
    firsts = firsts.select("label", "vector", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "first_id").alias("component_id"))
    return (
        rows.withColumn("usable", F.col("vec_id").isNotNull())
        .join(firsts.withColumn("usable", F.lit(True)), ["label", "vector", "usable"], "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
    )


def _memberships_like(left: pd.DataFrame, right: pd.DataFrame, below: int) -> np.ndarray:
    """Leaf marks of ``right``, transposed, with the columns of those of ``left``."""
    both = _memberships([*left["leaves"], *right["leaves"]], below)
    kinds = both[: len(left)].any(axis=0)
    return both[len(left) :, kinds].T


def near_duplicate_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Close vectors of ``embeddings`` within each label, at a cosine of 0.98 or more."""
    return link_vectors(spark.read.parquet(f"{base_dir}/embeddings.parquet").withColumnRenamed("embedding", "vector"))
