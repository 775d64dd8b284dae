"""A dataset manifest: one Merkle tree over all rows, with a proof for each of them.

Rows are leaves of their source's tree, in the order of their ids; the sources'
roots are the leaves of the tree above.  A node is the digest of up to three
consecutive nodes, so a proof names the other nodes of each run from the leaf up
to the root.  Whoever holds the root can check a received row with its proof alone.

Trees are built in superblocks of 3^8 nodes.  A pass upwards turns each
superblock into its one top node, until a tree has a single node left.  The way
back hands every superblock the nodes outside it that its proofs need: they are
cogrouped with its own nodes, and one function finishes the reduction inside,
joins the proofs and folds the received leaves up to the root.  No task holds
more than a superblock, however large a source is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Mapping

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usagelens.llm.ordering import numbered
from usagelens.llm.storage import written

ARITY = 3
#: Levels of a superblock.
BLOCK_LEVELS = 8
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_STEPS = "steps array<struct<before: string, after: string>>"
_OUTER = f"tree bigint, block bigint, {_STEPS}, subroot string, root string"


def digest(text: str) -> str:
    """Lower-case hex SHA-256."""
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_digest(*values: Column) -> Column:
    """The digest of a row: each value as ``-`` if null, else its UTF-8 byte count, a colon and its text."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def levels_of(nodes: list[str], levels: int | None) -> list[list[str]]:
    """``nodes`` and the levels above them: so many, or up to a single node if None."""
    out = [nodes]
    while len(out) <= levels if levels is not None else len(out[-1]) > 1:
        below = out[-1]
        out.append([digest("".join(below[i:i + ARITY])) for i in range(0, len(below), ARITY)])
    return out


def proofs_of(levels: list[list[str]], outer: tuple[tuple[str, str], ...]) -> list[tuple[tuple[str, str], ...]]:
    """For each node of the lowest level, the siblings before and after it at every level up to the root."""
    above = [outer]
    for nodes in reversed(levels[:-1]):
        steps = []
        for i in range(len(nodes)):
            run = i - i % ARITY
            steps.append((("".join(nodes[run:i]), "".join(nodes[i + 1:run + ARITY])), *above[i // ARITY]))
        above = steps
    return above


def folded(leaf: str, steps: tuple[tuple[str, str], ...]) -> str:
    """The root that follows from a leaf and its proof."""
    for before, after in steps:
        leaf = digest(before + leaf + after)
    return leaf


def _block_levels(part: pd.DataFrame, levels: int) -> list[list[str]]:
    """The levels of one superblock, in order of position; one that is its whole tree goes up to a single node."""
    alone = part["n"].iloc[0] <= ARITY**levels
    return levels_of(part["node"].tolist(), None if alone else levels)


def _tops(nodes: DataFrame, levels: int) -> DataFrame:
    """The top node of each superblock, as the nodes of the next stage."""
    size = ARITY**levels

    def top(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("position")
        first = part.iloc[0]
        node = _block_levels(part, levels)[-1][0]
        return pd.DataFrame({"tree": [first["tree"]], "position": [first["block"]], "n": [-(-first["n"] // size)], "node": [node]})

    blocks = nodes.select("tree", "position", "n", "node", F.floor(F.col("position") / size).alias("block"))
    out = blocks.groupBy("tree", "block").applyInPandas(top, "tree bigint, position bigint, n bigint, node string")
    return written(out, "merkle-nodes")


def _exchanged(nodes: DataFrame, outer: DataFrame, finish: Callable, schema: str, levels: int) -> DataFrame:
    """Superblocks cogrouped with the outer nodes that their proofs need.

    ``finish`` gets the nodes of a superblock in order, the proof of each, and the roots.
    """

    def join(part: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("position", ignore_index=True)
        above = above.iloc[0]
        steps = tuple((s["before"], s["after"]) for s in above["steps"])
        return finish(part, proofs_of(_block_levels(part, levels), steps), above["subroot"], above["root"])

    blocks = nodes.withColumn("block", F.floor(F.col("position") / ARITY**levels))
    return blocks.groupBy("tree", "block").cogroup(outer.groupBy("tree", "block")).applyInPandas(join, schema)


def _outer_rows(part: pd.DataFrame, proofs: list, subroot: str | None, root: str) -> pd.DataFrame:
    steps = [[{"before": b, "after": a} for b, a in proof] for proof in proofs]
    return pd.DataFrame({"tree": part["tree"], "block": part["position"], "steps": steps, "subroot": subroot, "root": root})


def _stages(nodes: DataFrame, most: int, levels: int) -> list[DataFrame]:
    """The nodes, and the top nodes of their superblocks until no tree has more than one."""
    stages = [nodes]
    while len(stages) == 1 or most > 1:
        stages.append(_tops(stages[-1], levels))
        most = -(-most // ARITY**levels)
    return stages


def proven_rows(
    docs: DataFrame,
    received: Mapping[str, str] | None = None,
    fields: tuple[str, ...] = FIELDS,
    tree: str = "source",
    key: str = "doc_id",
    levels: int = BLOCK_LEVELS,
) -> DataFrame:
    """The place of every row in the manifest, and whether the row as received is proven by it.

    ``received`` names, for a field, the column that holds it as it was received;
    other fields arrived as they are.  Per row: ``key``, leaf, subroot (its
    source's root), root, proof_sha256 (the digest of its siblings on all levels
    up to the root), folded_root (what the received row and those siblings
    give) and verified (whether that is the root).

    Null values count as such, in the key and the source too: they come first.
    Rows with equal keys are ordered by their digests, and equal rows are a leaf
    each.  An empty table gives an empty result.  Other columns are ignored.
    """
    own = leaf_digest(*(F.col(f) for f in fields))
    columns = {f: F.col((received or {}).get(f, f)) for f in fields}
    same = F.lit(True)
    for f, column in columns.items():
        same = same & column.eqNullSafe(F.col(f))
    leaves = docs.select(
        F.col(key).alias("key"), F.col(tree).alias("source"), own.alias("node"), F.when(~same, leaf_digest(*columns.values())).alias("changed")
    )
    ordered = numbered(written(leaves, "leaves"), "source", "key", "node", "changed", name="merkle-leaves")

    sources = ordered.groupBy("source").agg(F.min("number").alias("first"), F.count("*").alias("n"))
    sources = numbered(written(sources, "sources"), "source", name="merkle-sources").withColumnRenamed("number", "tree")
    count, most = sources.agg(F.count("*"), F.coalesce(F.max("n"), F.lit(0))).first()
    placed = ordered.join(sources.withColumnRenamed("source", "of"), ordered["source"].eqNullSafe(F.col("of"))).select(
        "tree", (F.col("number") - F.col("first")).alias("position"), "n", "node", "key", "changed"
    )

    inner = _stages(placed, most, levels)
    subroots = inner.pop().select(F.lit(0).cast("bigint").alias("tree"), F.col("tree").alias("position"), F.lit(count).alias("n"), "node")
    upper = _stages(subroots, count, levels)

    # Down from the root, whose proof is empty, to the superblocks of leaves.
    no_steps = F.array().cast(_STEPS.split(" ", 1)[1]).alias("steps")
    outer = upper.pop().select("tree", F.col("position").alias("block"), no_steps, F.lit(None).cast("string").alias("subroot"), F.col("node").alias("root"))
    for nodes in reversed(upper):
        outer = written(_exchanged(nodes, outer, _outer_rows, _OUTER, levels), "merkle-outer")
    # A source's place in the upper tree is the number of its own tree.
    roots = subroots.select(F.col("position").alias("of"), F.col("node").alias("own"))
    outer = outer.join(roots, F.col("block") == F.col("of")).select(
        F.col("block").alias("tree"), F.lit(0).cast("bigint").alias("block"), "steps", F.col("own").alias("subroot"), "root"
    )
    for nodes in reversed(inner[1:]):
        outer = written(_exchanged(nodes, outer, _outer_rows, _OUTER, levels), "merkle-outer")

    def rows(part: pd.DataFrame, proofs: list, subroot: str, root: str) -> pd.DataFrame:
        as_received = part["changed"].where(part["changed"].notna(), part["node"])
        found = [folded(leaf, steps) for leaf, steps in zip(as_received, proofs)]
        return pd.DataFrame({
            "key": part["key"],
            "leaf": part["node"],
            "subroot": subroot,
            "root": root,
            "proof_sha256": [digest("".join(before + after for before, after in steps)) for steps in proofs],
            "folded_root": found,
            "verified": [f == root for f in found],
        })

    key_type = docs.schema[key].dataType.simpleString()
    # Keys travel as text: pandas would turn whole numbers beside nulls into floats.
    schema = "key string, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    out = _exchanged(inner[0].withColumn("key", F.col("key").cast("string")), outer, rows, schema, levels)
    return out.select(F.col("key").cast(key_type).alias(key), "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified")
