"""Merkle trees over a document table: digests that vouch for every row, proofs, and their verification.

Rows are leaves.  Each group of rows, such as a language, has a tree of its own,
and the roots of these trees are the leaves of one last tree.  Nodes are
processed time-forward: a priority queue ordered by node label delivers the
children's digests to their parent, and in a second sweep, in reverse, the rest
of the proof to the children.  A task holds the queue of one block of
consecutive nodes; what goes to other blocks waits in Spark's shuffle.
"""

from __future__ import annotations

from hashlib import sha256
from heapq import heapify, heappop, heappush

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.llm.common import stored

#: Levels of a tree that one task works on, and so the power of two of the nodes that it holds.
BLOCK_LEVELS = 14
#: Steps of a proof start with the side of the sibling; a node without one is hashed alone.
LEFT, RIGHT, ALONE = "<", ">", "-"
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def joined_digest(parts: list[str]) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def row_digest(*fields: Column | str) -> Column:
    """SHA-256 of a row; sizes in front of the values keep neighbouring fields apart, and a null is a dash."""
    written = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(w).cast("string"), F.lit(":"), w), F.lit("-")) for w in written)), 256)


class Block:
    """Consecutive nodes of one level and everything above them, up to ``levels`` higher.

    Labels count the nodes from the lowest level up and from left to right, so a
    node's label is greater than those of its children.
    """

    def __init__(self, digests: list[str], levels: int):
        self.bounds, width = [0, len(digests)], len(digests)
        for _ in range(levels):
            width = (width + 1) // 2
            self.bounds.append(self.bounds[-1] + width)
        self.digests = digests + [""] * (self.bounds[-1] - len(digests))
        self.children: dict[int, list[int]] = {}
        self._climb()

    def _parents(self):
        for level in range(len(self.bounds) - 2):
            first, last = self.bounds[level], self.bounds[level + 1]
            yield from (last + (label - first) // 2 for label in range(first, last))

    def _climb(self) -> None:
        parents = list(self._parents())
        queue = list(zip(parents, range(self.bounds[1])))
        heapify(queue)
        for label in range(self.bounds[1], self.bounds[-1]):
            below = self.children[label] = []
            while queue and queue[0][0] == label:
                below.append(heappop(queue)[1])
            self.digests[label] = joined_digest([self.digests[child] for child in below])
            if label < len(parents):
                heappush(queue, (parents[label], label))

    @property
    def top(self) -> str:
        return self.digests[-1]

    def proofs(self, rest: str) -> list[str]:
        """Steps from each of the lowest nodes up to the top, followed by ``rest``, the steps from there on."""
        queue, found = [(1 - len(self.digests), rest)], [""] * self.bounds[1]
        while queue:
            label, steps = heappop(queue)
            if -label < len(found):
                found[-label] = steps
                continue
            below = self.children[-label]
            for child, sibling, side in zip(below, below[::-1], (RIGHT, LEFT)):
                step = f"{side}{self.digests[sibling]}" if len(below) > 1 else ALONE
                heappush(queue, (-child, f"{step} {steps}" if steps else step))
        return found


def _block_of(nodes: pd.DataFrame, height: int) -> tuple[pd.DataFrame, Block]:
    nodes = nodes.sort_values("at")
    return nodes, Block(nodes["digest"].tolist(), min(height, (int(nodes["size"].iloc[0]) - 1).bit_length()))


def numbered(rows: DataFrame, tree: str, *order: str) -> DataFrame:
    """``rows`` with their place ``at`` in their tree and its ``size``, without bringing a tree into one task."""
    placed = stored(rows.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order).withColumn("place", F.monotonically_increasing_id()))
    part = F.shiftright("place", 33)
    parts = placed.groupBy(F.col(tree).alias("of"), part.alias("part")).agg(F.min("place").alias("first"), F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("of").orderBy("part")) - F.col("n")
    parts = parts.select("of", "part", "first", before.alias("before"), F.sum("n").over(Window.partitionBy("of")).alias("size"))
    return placed.join(parts, F.col(tree).eqNullSafe(F.col("of")) & (part == F.col("part"))).select(
        *rows.columns, (F.col("place") - F.col("first") + F.col("before")).alias("at"), "size"
    )


def _blocks(nodes: DataFrame, height: int) -> DataFrame:
    return nodes.withColumn("block", F.shiftright("at", height))


def climb(nodes: DataFrame, height: int) -> list[DataFrame]:
    """The nodes of all trees at every ``height``-th level, from the leaves (``tree, at, size, digest``) to the roots."""
    kind, levels = nodes.schema["tree"].dataType.simpleString(), [nodes]

    def tops(block: pd.DataFrame) -> pd.DataFrame:
        first = block.iloc[:1]
        size = -(-first["size"] // (1 << height))
        return pd.DataFrame({"tree": first["tree"], "at": first["block"], "size": size, "digest": _block_of(block, height)[1].top})

    left = nodes.agg(F.max("size")).first()[0] or 0
    while left > 1 or len(levels) == 1:
        below = _blocks(levels[-1].select("tree", "at", "size", "digest"), height)
        levels.append(stored(below.groupBy("tree", "block").applyInPandas(tops, f"tree {kind}, at long, size long, digest string")))
        left = -(-left // (1 << height))
    return levels


def descend(levels: list[DataFrame], roots: DataFrame, height: int) -> DataFrame:
    """The leaves of ``climb`` with their proofs; ``roots`` has ``tree``, the ``proof`` from the tree's root on, ``subroot`` and ``root``."""
    above = roots.withColumn("block", F.lit(0).cast("long"))
    for nodes in reversed(levels[:-1]):
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema)

        def proven(block: pd.DataFrame, top: pd.DataFrame) -> pd.DataFrame:
            nodes, tree = _block_of(block, height)
            top = top.iloc[0]
            return nodes.drop(columns="block").assign(proof=tree.proofs(top["proof"]), subroot=top["subroot"], root=top["root"])

        both = _blocks(nodes, height).groupBy("tree", "block").cogroup(above.groupBy("tree", "block"))
        found = both.applyInPandas(proven, f"{schema}, proof string, subroot string, root string")
        above = found.select("tree", F.col("at").alias("block"), "proof", "subroot", "root")
    return found


def prove_rows(leaves: DataFrame, tree: str = "lang", order: str = "doc_id", height: int = BLOCK_LEVELS) -> DataFrame:
    """``leaves`` with ``subroot``, ``root`` and ``proof``, from rows with their digest in ``leaf``.

    Rows with the same value of ``tree``, null included, form a tree, ordered by
    ``order``, nulls first; equal ones are ordered by digest.  The trees' roots
    form the last tree, ordered by that value.  Two neighbouring nodes have one
    parent, and a last node without a neighbour has a parent of its own.
    An empty table has no root and gives no rows.  ``height`` is the number of
    levels that one task works on.
    """
    names = [f"c{i}" for i in range(len(leaves.columns))]
    own = dict(zip(leaves.columns, names))
    keys = leaves.toDF(*names).withColumns({"tree": F.col(own[tree]), "digest": F.col(own["leaf"])})
    levels = climb(numbered(keys, "tree", own[order], "digest"), height)
    subroots = levels[-1].select(F.lit(0).alias("tree"), F.col("tree").alias("name"), "digest")
    last = climb(numbered(subroots, "tree", "name"), height)
    root = last[-1].select("tree", F.lit("").alias("proof"), F.lit("").alias("subroot"), F.col("digest").alias("root"))
    roots = stored(descend(last, root, height)).select(F.col("name").alias("tree"), "proof", F.col("digest").alias("subroot"), "root")
    return descend(levels, roots, height).select(*names, "subroot", "root", "proof").toDF(*leaves.columns, "subroot", "root", "proof")


def proof_digest(proof: Column | str) -> Column:
    """SHA-256 of a proof's siblings."""

    @F.pandas_udf("string")
    def digest(proofs: pd.Series) -> pd.Series:
        return pd.Series([joined_digest([step[1:] for step in p.split()]) for p in proofs], dtype=object)

    return digest(proof)


def folded_root(leaf: Column | str, proof: Column | str) -> Column:
    """The root that a row's digest and a proof lead to; it is the manifest's root only if the row is unchanged."""

    def fold(digest: str, steps: list[str]) -> str:
        for step in steps:
            digest = joined_digest([step[1:], digest] if step[0] == LEFT else [digest, step[1:]])
        return digest

    @F.pandas_udf("string")
    def folded(leaves: pd.Series, proofs: pd.Series) -> pd.Series:
        return pd.Series([fold(leaf, steps.split()) for leaf, steps in zip(leaves, proofs)], dtype=object)

    return folded(leaf, proof)


def audit_documents(docs: DataFrame, tampered: Column, height: int = BLOCK_LEVELS) -> DataFrame:
    """Prove every row of ``docs`` and test whether a change of ``n_chars`` is found out.

    Returns ``doc_id, leaf, subroot, root, proof_sha256, folded_root,
    verified``.  Where ``tampered`` holds, the row shown to the verification has
    one more in ``n_chars``, unless that is null.  Repeated rows are leaves of
    their own, rows with a null ``doc_id`` or text take part, and other columns
    are ignored.
    """
    changed = row_digest("doc_id", "source", "lang", F.col("n_chars").cast("decimal(38,0)") + 1, "text")
    leaves = docs.select("doc_id", "lang", row_digest(*FIELDS).alias("leaf"), F.when(tampered & F.col("n_chars").isNotNull(), changed).alias("shown"))
    return prove_rows(stored(leaves), height=height).select(
        F.col("doc_id").cast("long"),
        "leaf",
        "subroot",
        "root",
        proof_digest("proof").alias("proof_sha256"),
        folded_root(F.coalesce("shown", "leaf"), "proof").alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def document_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merkle manifest of the table ``documents``, audited with changes to every seventh row or so."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return audit_documents(docs, F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0, F.lit(False)))
