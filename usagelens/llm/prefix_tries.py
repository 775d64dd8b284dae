"""The prefix tree of conversations: which turns many of them begin with, and what sharing these saves.

Conversations are sequences of turns.  Equal ones are counted first, so that
copies are one sequence however many there are.  The distinct sequences are
sorted and dealt to shards in that order, each of which thus holds a range of
prefixes.  A shard numbers its turns densely and packs its prefixes into a
double-array trie: the child of node ``s`` by turn ``t`` is ``BASE[s] + t``, if
``CHECK`` of that place is ``s``.  All sequences walk the trie together, level by
level, which gives the nodes and their aggregates.

Only nodes on a shard's first or last sequence can reach into the next shard.
Their aggregates are additive, and are merged over all shards.  A shard that
isn't the first to see a node doesn't count it again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.llm.ordering import numbered
from usagelens.llm.storage import written

#: Turns of distinct sequences in a shard, about.
SHARD_TURNS = 50_000
#: Places before the end of the arrays that are searched for room.
ROOM = 4096

_NO_ENDS = hashlib.sha256(b"").hexdigest()
_NODES = (
    "node string, parent string, conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint,"
    " n_children bigint, n_leaves bigint, saved_tokens bigint, ends_sha256 string"
)


class DoubleArrayTrie:
    """Sequences of dense numbers from 1, packed into the arrays ``base`` and ``check``; the root is place 0."""

    def __init__(self):
        self.base = np.zeros(ROOM, np.int64)
        self.check = np.full(ROOM, -1, np.int64)
        self.check[0] = 0
        self.end = 1  # all places from here on are free

    def _reserve(self, places: int) -> None:
        more = places - len(self.check)
        if more > 0:
            more = max(more, len(self.check))
            self.base = np.concatenate([self.base, np.zeros(more, np.int64)])
            self.check = np.concatenate([self.check, np.full(more, -1, np.int64)])

    def _rooms(self) -> np.ndarray:
        low = max(1, self.end - ROOM)
        return low + np.flatnonzero(self.check[low:self.end] < 0)

    def _set(self, parents: np.ndarray, base: np.ndarray, turns: np.ndarray) -> None:
        places = base + turns
        self.check[places] = parents
        self.base[parents] = base
        self.end = max(self.end, int(places.max()) + 1)

    def add_level(self, parents: np.ndarray, turns: np.ndarray) -> None:
        """Adds the distinct children of one level: sorted by parent, then by turn."""
        firsts = np.flatnonzero(np.r_[True, parents[1:] != parents[:-1]])
        counts = np.diff(np.r_[firsts, len(parents)])
        for first, count in zip(firsts[counts > 1].tolist(), counts[counts > 1].tolist()):
            own = turns[first:first + count]
            self._reserve(self.end + int(own[-1] - own[0]) + 1)
            # The least base that has room for all children, else the end of the arrays.
            bases = self._rooms() - own[0]
            within = bases[bases + own[-1] < self.end]
            fits = (self.check[within[:, None] + own[None, :]] < 0).all(axis=1) if count <= 64 else np.zeros(0, bool)
            base = within[int(fits.argmax())] if fits.any() else self.end - own[0]
            self._set(parents[first:first + count], np.full(count, base), own)
        single = firsts[counts == 1]
        if len(single):
            rooms = self._rooms()[:len(single)]
            self._reserve(self.end + len(single))
            places = np.r_[rooms, self.end + np.arange(len(single) - len(rooms))]
            self._set(parents[single], places - turns[single], turns[single])

    def step(self, nodes: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """The children of ``nodes`` by ``turns``; -1 where there is none."""
        places = self.base[nodes] + turns
        inside = (places > 0) & (places < len(self.check))
        found = np.where(inside, places, 0)
        return np.where(inside & (self.check[found] == nodes), found, -1)


def _levels(lengths: np.ndarray, starts: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequences that have a turn at ``depth``, and where it stands in the joined turns."""
    there = np.flatnonzero(lengths > depth)
    return there, starts[there] + depth


def pack(turns: np.ndarray, lengths: np.ndarray) -> DoubleArrayTrie:
    """The trie of sorted sequences, given their joined dense turns and their lengths."""
    trie = DoubleArrayTrie()
    starts = np.cumsum(lengths) - lengths
    at = np.zeros(len(lengths), np.int64)
    for depth in range(int(lengths.max(initial=0))):
        there, places = _levels(lengths, starts, depth)
        pairs = np.stack([at[there], turns[places]], axis=1)
        new = np.unique(pairs, axis=0)
        trie.add_level(new[:, 0], new[:, 1])
        at[there] = trie.step(pairs[:, 0], pairs[:, 1])
    return trie


def dense_turns(keys: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Numbers from 1 for the turns of joined sequences; siblings get near ones, which keeps the arrays short."""
    starts = np.cumsum(lengths) - lengths
    depths = np.arange(len(keys)) - np.repeat(starts, lengths)
    order = np.argsort(depths, kind="stable")
    out = np.empty(len(keys), np.int64)
    out[order] = pd.factorize(keys[order])[0] + 1
    return out


def _prefix_keys(turns: np.ndarray, upto: int) -> list[str]:
    """The digests of a sequence's prefixes with 0 to ``upto`` turns."""
    so_far, out = hashlib.sha256(), []
    for depth in range(upto + 1):
        if depth:
            so_far.update(turns[depth - 1].encode())
        out.append(so_far.hexdigest())
    return out


def shard_nodes(part: pd.DataFrame) -> pd.DataFrame:
    """The nodes of one shard; those shared with other shards have a ``node`` key and partial aggregates.

    ``before`` and ``after`` say how many turns the first and the last sequence
    share with the neighbouring shard; -1 where there is no such shard.
    """
    part = part.sort_values("number", ignore_index=True)
    lengths = part["turns"].map(len).to_numpy(np.int64)
    keys = np.concatenate([np.asarray(t, object) for t in part["turns"]])
    chars = np.concatenate([np.asarray(c, np.int64) for c in part["chars"]])
    turns = dense_turns(keys, lengths)
    trie = pack(turns, lengths)
    before, after = int(part["before"].iloc[0]), int(part["after"].iloc[0])
    edges = [
        (row, flag, _prefix_keys(part["turns"].iloc[row], upto))
        for row, flag, upto in ((0, "seen", before), (len(part) - 1, "more", after))
    ]

    copies, least, ends = (part[c].to_numpy() for c in ("n_convs", "conv_id", "ends_sha256"))
    starts = np.cumsum(lengths) - lengths
    at = np.zeros(len(part), np.int64)
    levels = []
    for depth in range(int(lengths.max()) + 1):
        if depth:
            there, places = _levels(lengths, starts, depth - 1)
            at[there] = trie.step(at[there], turns[places])
            last_chars = chars[places]
        else:
            there, last_chars = np.arange(len(part)), np.zeros(len(part), np.int64)
        # Sequences of one node stand side by side, and the one that ends there comes first.
        here = at[there]
        firsts = np.flatnonzero(np.r_[True, here[1:] != here[:-1]])
        level = {
            "place": here[firsts],
            "depth": np.full(len(firsts), depth),
            "conv_id": np.minimum.reduceat(least[there], firsts),
            "n_convs": np.add.reduceat(copies[there], firsts),
            "chars": last_chars[firsts],
            "ends_sha256": np.where(lengths[there[firsts]] == depth, ends[there[firsts]], None),
            "node": np.full(len(firsts), None, object),
            "seen": np.zeros(len(firsts), bool),
            "more": np.zeros(len(firsts), bool),
        }
        for row, flag, prefixes in edges:
            if depth < len(prefixes):
                k = int(np.flatnonzero(level["place"] == at[row])[0])
                level["node"][k], level[flag][k] = prefixes[depth], True
        levels.append(pd.DataFrame(level))

    nodes = pd.concat(levels, ignore_index=True)
    row_of = np.zeros(len(trie.check), np.int64)
    row_of[nodes["place"]] = np.arange(len(nodes))
    parent = row_of[trie.check[nodes["place"]]]
    new = ~nodes["seen"].to_numpy()
    is_child = nodes["depth"].to_numpy() > 0
    children = np.bincount(parent[is_child & new], minlength=len(nodes))
    childless = np.bincount(parent[is_child], minlength=len(nodes)) == 0
    leaves = (childless & ~nodes["more"].to_numpy()).astype(np.int64)
    saved = ((nodes["n_convs"] - new) * nodes["chars"]).to_numpy(np.int64)
    bounds = np.cumsum([0] + [len(level) for level in levels])
    for low, high in zip(bounds[-2:0:-1].tolist(), bounds[:1:-1].tolist()):
        np.add.at(leaves, parent[low:high], leaves[low:high])
        np.add.at(saved, parent[low:high], saved[low:high])

    keyed = nodes["node"].to_numpy()
    parent_key = np.where(is_child, keyed[parent], None)
    own_parent = pd.Series(nodes["conv_id"].to_numpy()[parent], dtype="Int64").where(is_child & pd.isna(parent_key))
    return pd.DataFrame({
        "node": keyed, "parent": parent_key, "conv_id": nodes["conv_id"], "depth": nodes["depth"], "parent_conv_id": own_parent,
        "n_convs": nodes["n_convs"], "n_children": children, "n_leaves": leaves, "saved_tokens": saved, "ends_sha256": nodes["ends_sha256"],
    })


def _ends(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per sequence from rows sorted by sequence and conv_id: its conversations, read once and not kept."""
    columns = ["sequence", "conv_id", "n_convs", "ends_sha256"]
    now, least, count, so_far = None, 0, 0, None
    for batch in batches:
        done = []
        sequences, ids = batch["sequence"].to_numpy(), batch["conv_id"].to_numpy()
        firsts = np.flatnonzero(np.r_[True, sequences[1:] != sequences[:-1]]).tolist() if len(batch) else []
        for first, last in zip(firsts, [*firsts[1:], len(batch)]):
            own = ids[first:last].tolist()
            text = ",".join(map(str, own))
            if sequences[first] == now:
                so_far.update(b"," + text.encode())
                count += len(own)
            else:
                if now is not None:
                    done.append((now, least, count, so_far.hexdigest()))
                now, least, count, so_far = sequences[first], own[0], len(own), hashlib.sha256(text.encode())
        yield pd.DataFrame(done, columns=columns)
    if now is not None:
        yield pd.DataFrame([(now, least, count, so_far.hexdigest())], columns=columns)


def _sequences(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """The distinct sequences: conv_id (the least), n_convs, ends_sha256, turns (digests) and chars."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    key = F.substring(F.sha2(F.concat(F.length(role), F.lit(":"), role, text), 256), 1, 32)
    steps = turns.where("conv_id is not null").select("conv_id", F.struct("turn", key.alias("key"), F.length(text).alias("chars")).alias("step"))
    whole = steps.groupBy("conv_id").agg(F.sort_array(F.collect_list("step")).alias("steps"))
    if conversations is not None:
        whole = conversations.select("conv_id").where("conv_id is not null").distinct().join(whole, "conv_id", "left")
    none = F.array()
    whole = whole.select(
        "conv_id",
        F.coalesce("steps.key", none.cast("array<string>")).alias("turns"),
        F.coalesce("steps.chars", none.cast("array<int>")).alias("chars"),
    )
    whole = written(whole.withColumn("sequence", F.sha2(F.array_join("turns", ""), 256)), "conversations")
    members = whole.select("sequence", "conv_id").repartition("sequence").sortWithinPartitions("sequence", "conv_id")
    ends = members.mapInPandas(_ends, "sequence string, conv_id bigint, n_convs bigint, ends_sha256 string")
    return written(ends.drop("sequence").join(whole.drop("sequence"), "conv_id"), "sequences")


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row for each distinct beginning of the conversations, from the root (no turns) on.

    ``turns`` has conv_id, turn, role and text.  ``conversations`` names the
    conv_ids that count even if they have no turns.  Per node: conv_id (the least
    among the conversations that begin so, its members), depth, parent_conv_id,
    n_convs (members), n_children, n_leaves (childless nodes at or below it),
    saved_tokens (characters that needn't be stored or computed again if each
    node below it, and itself, is kept once), and ends_sha256 (a digest of the
    members without a further turn: their conv_ids in order, joined by commas).

    A null role or text counts as empty.  Turns are ordered by ``turn``, null
    first; equal ones by their contents' digest.  Repeated rows are turns of
    their own.  Rows without a conv_id belong to no conversation and are left
    out.  Without conversations, the result is empty.  Other columns are ignored.
    A task holds the digests of a whole conversation, but never its texts.
    """
    sequences = _sequences(turns, conversations)
    count, total = sequences.agg(F.count("*"), F.sum(F.size("turns"))).first()
    size = max(1, round(shard_turns * count / max(1, total or 0)))
    placed = numbered(sequences, "turns", name="sorted-sequences").withColumn("shard", F.floor(F.col("number") / size))

    lasts = placed.where(F.col("number") % size == size - 1).select((F.col("shard") + 1).alias("shard"), F.col("turns").alias("last"))
    firsts = placed.where(F.col("number") % size == 0).select("shard", F.col("turns").alias("first"))
    same = F.zip_with("first", "last", lambda a, b: F.coalesce(a == b, F.lit(False)))
    shared = written(firsts.join(lasts, "shard").select("shard", (F.array_position(same, False) - 1).alias("shared")), "shard-edges")
    edges = shared.select("shard", F.col("shared").alias("before"), F.lit(None).cast("bigint").alias("after")).unionByName(
        shared.select((F.col("shard") - 1).alias("shard"), F.lit(None).cast("bigint").alias("before"), F.col("shared").alias("after"))
    )
    edges = edges.groupBy("shard").agg(F.max("before").alias("before"), F.max("after").alias("after"))
    sharded = placed.join(edges, "shard", "left").fillna(-1, ["before", "after"])
    nodes = written(sharded.groupBy("shard").applyInPandas(shard_nodes, _NODES), "trie-nodes")

    sums = ("n_convs", "n_children", "n_leaves", "saved_tokens")
    upper = nodes.where("node is not null").groupBy("node", "parent", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.max("ends_sha256").alias("ends_sha256"), *(F.sum(c).alias(c) for c in sums)
    )
    upper = written(upper.withColumn("parent_conv_id", F.lit(None).cast("bigint")).select(*nodes.columns), "upper-nodes")
    every = nodes.where("node is null").unionByName(upper)
    parents = upper.select(F.col("node").alias("parent"), F.col("conv_id").alias("of_parent"))
    below = every.where("parent is not null").join(parents, "parent").withColumn("parent_conv_id", F.col("of_parent"))
    columns = ["conv_id", "depth", "parent_conv_id", *sums, F.coalesce("ends_sha256", F.lit(_NO_ENDS)).alias("ends_sha256")]
    return every.where("parent is null").select(*columns).unionByName(below.select(*columns))
