"""Mixing sources to target weights by a budget that flows down a tree.

The tree's levels are domain, language and source.  A node's budget of tokens
goes to its children by weight.  A child that can't use its share, because all
its texts would be repeated too often, leaves the shortage to its siblings;
only what all siblings together can't use has gone to another branch further
up.  Each leaf then takes its texts in a seeded order, one epoch after the
other, until its budget is spent.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from usagelens.llm.storage import written

#: Slots that a leaf's order is counted in, so that no task needs a whole leaf.
SLOTS = 4096
#: Characters of scripts that put no spaces between words.
UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"


def word_count(text: str = "text") -> Column:
    """Words of a text, as a measure of its tokens; null and empty texts count as one, as their end is a token.

    Each character of a script without spaces counts as a word.
    """
    text = F.coalesce(F.col(text), F.lit(""))
    unspaced = F.char_length(F.regexp_replace(text, f"[^{UNSPACED}]+", ""))
    return (F.char_length(text) - F.char_length(F.translate(text, " \n\t", "")) + unspaced + 1).cast("bigint")


def _share_out(nodes: DataFrame, parent: Sequence[str], weight: Column) -> DataFrame:
    """``nodes`` (capacity, given: the parent's budget) with ``budget``.

    Siblings are filled in the order of capacity by weight.  A sibling is full
    if the level at which it fills up costs no more than the parent's budget.
    """
    nodes = nodes.withColumn("weight", weight)
    ratio = F.when(F.col("weight") > 0, F.col("capacity") / F.col("weight")).otherwise(F.lit(float("inf")))
    nodes = nodes.withColumn("ratio", ratio)
    siblings = Window.partitionBy(*parent) if parent else Window.partitionBy(F.lit(0))
    before = siblings.orderBy("ratio").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    whole = F.sum("weight").over(siblings)
    nodes = nodes.withColumn("spent", F.sum("capacity").over(before)).withColumn("left", whole - F.sum("weight").over(before))
    fills = (F.col("weight") > 0) & (F.col("spent") + F.greatest("left", F.lit(0.0)) * F.col("ratio") <= F.col("given"))
    nodes = nodes.withColumn("full", fills)
    free_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(siblings)
    rest = F.col("given") - F.coalesce(F.sum(F.when(F.col("full"), F.col("capacity"))).over(siblings), F.lit(0.0))
    share = F.least("capacity", rest * F.col("weight") / free_weight)
    budget = F.when(F.col("full"), F.col("capacity")).when(F.col("weight") > 0, share).otherwise(0.0)
    return nodes.withColumn("budget", budget).drop("weight", "ratio", "spent", "left", "full")


def leaf_budgets(
    leaves: DataFrame, levels: Sequence[str], weights: Mapping[str, Mapping[str, float]], tokens: float, max_epochs: int
) -> DataFrame:
    """``leaves`` (the levels and ``available`` tokens) with each leaf's ``budget``.

    ``weights`` gives, for each level, the weights of its values; values
    without one, nulls among them, weigh 1.
    """
    leaves = leaves.withColumn("capacity", F.col("available").cast("double") * max_epochs)
    budgets = leaves.groupBy().agg(F.least(F.sum("capacity"), F.lit(float(tokens))).alias("given"))
    for depth, level in enumerate(levels):
        path, parent = list(levels[:depth + 1]), list(levels[:depth])
        nodes = leaves.groupBy(*path).agg(F.sum("capacity").alias("capacity"))
        if parent:
            above = budgets.select(*(F.col(p).alias(f"up_{p}") for p in parent), "given")
            same = [F.col(p).eqNullSafe(F.col(f"up_{p}")) for p in parent]
            nodes = nodes.join(above, same).drop(*(f"up_{p}" for p in parent))
        else:
            nodes = nodes.crossJoin(budgets)  # one row
        weight = F.lit(1.0)
        for value, own in weights.get(level, {}).items():
            weight = F.when(F.col(level) == value, float(own)).otherwise(weight)
        budgets = written(_share_out(nodes, parent, weight).select(*path, F.col("budget").alias("given")), "budgets")
    keys = budgets.select(*(F.col(p).alias(f"up_{p}") for p in levels), F.col("given").alias("budget"))
    same = [F.col(p).eqNullSafe(F.col(f"up_{p}")) for p in levels]
    return leaves.join(keys, same).drop("capacity", *(f"up_{p}" for p in levels))


def _in_order(epoch: Column, seed: int) -> Column:
    """A document's place in its leaf's order of an epoch."""
    return F.xxhash64(F.lit(seed), epoch.cast("int"), F.col("doc_id"))


def _slot(place: Column) -> Column:
    """Places are spread over all 64-bit numbers; slots part them evenly, in order."""
    return (F.shiftright(place, 64 - SLOTS.bit_length() + 1) + SLOTS // 2).cast("int")


def selection(
    docs: DataFrame, levels: Mapping[str, str], weights: Mapping[str, Mapping[str, float]], share: float,
    max_epochs: int, seed: int,
) -> tuple[DataFrame, DataFrame]:
    """(leaves, counted documents) of a mix of ``share`` times the available tokens.

    A leaf has its ``budget``, the ``epochs`` that take all its documents, and
    the place (``last_place``, ``last_doc``) up to which the next epoch takes them.
    """
    names = list(levels)
    counted = docs.select("doc_id", *(F.expr(level).alias(name) for name, level in levels.items()), word_count().alias("tokens"))
    counted = written(counted, "counted")
    leaves = written(counted.groupBy(*names).agg(F.sum("tokens").alias("available")), "leaves")
    total = leaves.agg(F.sum("available")).first()[0] or 0
    leaves = leaf_budgets(leaves, names, weights, share * total, max_epochs)
    leaves = leaves.withColumn("epochs", F.floor(F.col("budget") / F.col("available") + 1e-9).cast("int"))
    leaves = leaves.withColumn("rest", F.col("budget") - F.col("epochs") * F.col("available"))
    leaves = written(leaves.withColumn("leaf", F.xxhash64(F.to_json(F.struct(*names)))), "leaves")
    placed = counted.withColumn("leaf", F.xxhash64(F.to_json(F.struct(*names)))).join(leaves.select("leaf", "epochs", "rest"), "leaf")
    placed = placed.withColumn("place", _in_order(F.col("epochs"), seed)).withColumn("slot", _slot(F.col("place")))
    # The slot in which the rest of the budget runs out, then the last document in it.
    slots = placed.groupBy("leaf", "slot").agg(F.sum("tokens").alias("tokens"), F.first("rest").alias("rest"))
    running = F.sum("tokens").over(Window.partitionBy("leaf").orderBy("slot"))
    reached = slots.withColumn("spent", running - F.col("tokens")).where("spent < rest")
    last = written(reached.groupBy("leaf").agg(F.max(F.struct("slot", "spent")).alias("last")).select("leaf", "last.*"), "last-slots")
    final = placed.join(last, ["leaf", "slot"])
    running = F.sum("tokens").over(Window.partitionBy("leaf").orderBy("place", "doc_id").rowsBetween(Window.unboundedPreceding, -1))
    final = final.where(F.col("rest") > 0).withColumn("spent", F.col("spent") + F.coalesce(running, F.lit(0)))
    ends = final.where("spent < rest").groupBy("leaf").agg(F.max(F.struct("place", "doc_id")).alias("end"))
    ends = ends.select("leaf", F.col("end.place").alias("last_place"), F.col("end.doc_id").alias("last_doc"))
    return written(leaves.join(ends, "leaf", "left"), "leaves"), counted


def mix(
    docs: DataFrame, levels: Mapping[str, str], weights: Mapping[str, Mapping[str, float]], share: float = 0.8,
    max_epochs: int = 2, seed: int = 11, from_counts: bool = False,
) -> DataFrame:
    """The rows of ``docs`` that the mix takes, once for each epoch that takes them, with ``epoch`` from 0.

    ``levels`` names the tree's levels from the top and gives the SQL
    expression of each.  The mix has ``share`` times the tokens available, less
    if ``max_epochs`` runs over the texts can't give as many.  A leaf's last
    document may exceed its budget; rows with the same doc_id are taken together,
    and a column ``epoch`` of ``docs`` is replaced.  With ``from_counts``
    the rows hold doc_id, levels and tokens only.
    """
    leaves, counted = selection(docs, levels, weights, share, max_epochs, seed)
    if from_counts:
        rows, own = counted, F.struct(*levels)
    else:
        rows, own = docs, F.struct(*(F.expr(level).alias(name) for name, level in levels.items()))
    columns = [F.col(f"`{name}`") for name in rows.columns if name != "epoch"]
    ends = leaves.select(*(F.col(c).alias(f"mix_{c}") for c in ("leaf", "epochs", "last_place", "last_doc")))
    rows = rows.withColumn("mix_leaf", F.xxhash64(F.to_json(own))).join(ends, "mix_leaf")
    place = _in_order(F.col("mix_epochs"), seed)
    further = (place < F.col("mix_last_place")) | ((place == F.col("mix_last_place")) & (F.col("doc_id") <= F.col("mix_last_doc")))
    times = F.col("mix_epochs") + F.coalesce(further, F.lit(False)).cast("int")
    rows = rows.withColumn("mix_times", times).where("mix_times > 0")
    return rows.select(*columns, F.explode(F.sequence(F.lit(0), F.col("mix_times") - 1)).alias("epoch"))
