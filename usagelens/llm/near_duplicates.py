"""Near-duplicate documents by SetSketch registers.

Each text's set of shingles is summarised by registers: the least of as many
hash functions over the set, kept as an exponent.  Registers of a union are the
maxima of both parts' registers, and two sets agree in a register about as
often as their Jaccard similarity says.  Documents that agree in a band of
registers are compared: the likelihood of the registers estimates their
similarity, and pairs that may reach the threshold are verified on their full
sets.

Texts with equal sets count as one class from the start.  Within a band's
bucket, members are compared with the one that meets most others, not with each
other.  Only those that this leaves apart are then compared with the rest, in
blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.llm.components import connected_components
from usagelens.llm.shingles import shingle_sets
from usagelens.llm.storage import without, written
from usagelens.session import in_small_batches

#: Registers, those in a band, and the ratio of neighbouring exponents. Of pairs just at a similarity of 0.75, all but
#: about five in a million agree in a band.
REGISTERS = 128
BAND = 4
RATIO = 1.001
#: Similarity in per cent from which documents are linked, and the least estimate that is worth verifying.
LINKED_PERCENT = 75
ESTIMATE = 0.6
#: Texts that are compared with as many others at once, and the shingles that are counted together.
BLOCK = 256
COLUMNS = 8192

_SEEDS = np.random.default_rng(20).integers(1, 1 << 32, (REGISTERS, 2), np.uint32) | np.uint32(1)


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """The registers of each set, one row for each; sets must not be empty."""
    flat = np.concatenate(sets)
    flat = (flat ^ (flat >> np.uint64(32))).astype(np.uint32)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    least = np.empty((len(sets), REGISTERS), np.uint32)
    for k, (change, factor) in enumerate(_SEEDS):
        hashed = (flat ^ change) * factor
        hashed ^= hashed >> np.uint32(15)
        hashed *= np.uint32(0x2C1B3C6D)
        least[:, k] = np.minimum.reduceat(hashed, starts)
    exponential = -np.log1p(-(least + 0.5) / 2.0**32)
    return np.clip(np.floor(1 - np.log(exponential) / np.log(RATIO)) + 4000, 0, 65535).astype(np.uint16)


def likely_similarity(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """The Jaccard similarity that makes the registers of two sets of known sizes most likely."""
    more, less = (a > b).sum(axis=-1), (a < b).sum(axis=-1)
    same = REGISTERS - more - less
    u = n_a / (n_a + n_b)
    v = 1 - u
    linear = same * (u * u + v * v) + more * v * v + less * u * u
    inside = np.maximum(linear * linear - 4 * REGISTERS * same * (u * v) ** 2, 0)
    return (linear - np.sqrt(inside)) / (2 * REGISTERS * u * v)


def _sketches(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, and for texts with words the fingerprint of their set and its registers.

    A null doc_id travels as a flag: pandas would turn all ids beside it into floats.
    """

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 400):
                part = batch.iloc[start:start + 400]
                sets = list(shingle_sets(part["text"]))
                filled = [s for s in sets if len(s)]
                rows = iter(registers(filled)) if filled else iter(())
                yield pd.DataFrame({
                    "doc_id": part["doc_id"].to_numpy(),
                    "unnamed": part["unnamed"].to_numpy(),
                    "n_shingles": [len(s) for s in sets],
                    "fingerprint": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets],
                    "registers": [next(rows).tobytes() if len(s) else None for s in sets],
                })

    flagged = docs.select(F.coalesce("doc_id", F.lit(0)).alias("doc_id"), F.isnull("doc_id").alias("unnamed"), "text")
    sketches = flagged.mapInPandas(
        sketch, "doc_id bigint, unnamed boolean, n_shingles bigint, fingerprint binary, registers binary"
    )
    return sketches.withColumn("doc_id", F.when(~F.col("unnamed"), F.col("doc_id"))).drop("unnamed")


def _bands(classes: DataFrame) -> DataFrame:
    """A row for each class and band, whose key two classes share if they agree in all its registers."""
    keys = F.transform(
        F.sequence(F.lit(0), F.lit(REGISTERS // BAND - 1)),
        lambda k: F.xxhash64(F.substring("registers", k * 2 * BAND + 1, F.lit(2 * BAND)), k),
    )
    return classes.select("doc_id", F.explode(keys).alias("band"))


def _members(classes: DataFrame) -> DataFrame:
    """Bands that two or more classes share: doc_id, band, size and leader.

    The leader is the member that meets the most others over all its bands: in
    a group of edited copies, the text they were made from.
    """
    bands = _bands(classes)
    sizes = bands.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    shared = written(bands.join(sizes, "band"), "shared-bands")
    met = shared.groupBy("doc_id").agg(F.sum("size").alias("met"))
    leaders = shared.join(met, "doc_id").groupBy("band").agg(F.max(F.struct("met", -F.col("doc_id"))).alias("top"))
    return written(shared.join(leaders.select("band", (-F.col("top.col2")).alias("leader")), "band"), "members")


def _likely(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """The pairs (a, b) whose registers leave a similarity of the threshold possible."""
    known = classes.select("doc_id", "n_shingles", "registers")
    for side in "ab":
        pairs = pairs.join(known.toDF(side, f"n_{side}", f"registers_{side}"), side)

    def estimate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                a, b = (np.frombuffer(b"".join(batch[f"registers_{s}"]), np.uint16).reshape(-1, REGISTERS) for s in "ab")
                near = likely_similarity(a, b, batch["n_a"].to_numpy(), batch["n_b"].to_numpy()) >= ESTIMATE
                yield batch.loc[near, ["a", "b"]]

    return pairs.mapInPandas(estimate, "a bigint, b bigint")


def _texts_of(doc_ids: DataFrame, docs: DataFrame) -> DataFrame:
    """doc_id and text of the documents that ``doc_ids`` names."""
    needed = written(doc_ids.distinct(), "needed")
    return written(docs.select("doc_id", "text").join(needed, "doc_id", "left_semi"), "texts")


def _verified(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (a, b) that reach the threshold on the full sets of their texts."""
    texts = _texts_of(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")), docs)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            linked = []
            sets = zip(shingle_sets(batch["text_a"]), shingle_sets(batch["text_b"]))
            for a, b in sets:
                both = len(np.intersect1d(a, b, assume_unique=True))
                linked.append(100 * both >= LINKED_PERCENT * (len(a) + len(b) - both))
            yield batch.loc[np.array(linked, bool), ["a", "b"]]

    both = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    return both.mapInPandas(compare, "a bigint, b bigint")


def _common_shingles(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """The number of shingles that each set of ``a`` shares with each of ``b``."""
    sets = a + b
    found, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    repeated = times > 1  # a shingle of one set only is shared with none
    place = np.cumsum(repeated) - 1
    kept = repeated[column]
    row, column = row[kept], place[column[kept]]
    common = np.zeros((len(a), len(b)), np.float32)
    for start in range(0, int(repeated.sum()), COLUMNS):
        part = (column >= start) & (column < start + COLUMNS)
        holds = np.zeros((len(sets), COLUMNS), np.float32)
        holds[row[part], column[part] - start] = 1
        common += holds[:len(a)] @ holds[len(a):].T
    return common.astype(np.int64)


def _links_across(group: pd.DataFrame) -> pd.DataFrame | None:
    """A link from each asking text to each other component of the block that holds a near-duplicate of it."""
    asks = group["asks"].to_numpy()
    sets = list(shingle_sets(group["text"]))
    one, other = np.flatnonzero(asks), np.flatnonzero(~asks)
    common = _common_shingles([sets[k] for k in one], [sets[k] for k in other])
    sizes = np.array([len(s) for s in sets])
    ids, components = group["doc_id"].to_numpy(), group["component"].to_numpy()
    linked = 100 * common >= LINKED_PERCENT * (sizes[one][:, None] + sizes[other] - common)
    linked &= components[one][:, None] != components[other]
    a, b = np.nonzero(linked)
    if not len(a):
        return None
    found = pd.DataFrame({"a": ids[one[a]], "b": ids[other[b]], "component": components[other[b]]})
    return found.drop_duplicates(["a", "component"])[["a", "b"]]


def _links_beyond_leaders(members: DataFrame, components: DataFrame, docs: DataFrame) -> DataFrame:
    """Links between members of a bucket that their leader doesn't join.

    Members outside their leader's component are compared on their full sets
    with all others that meet this component in a bucket, block by block.
    """
    labels = components.toDF("doc_id", "component")
    met = members.where("size > 2").select("leader", "doc_id").distinct()
    met = met.join(labels, "doc_id", "left").join(labels.toDF("leader", "hub"), "leader", "left")
    met = met.select(F.coalesce("hub", "leader").alias("hub"), "doc_id", F.coalesce("component", "doc_id").alias("component"))
    met = written(met.distinct().withColumn("open", F.col("component") != F.col("hub")), "met")
    sizes = met.groupBy("hub").agg(F.count_if("open").alias("n_open"), F.count("*").alias("n")).where("n_open > 0 and n > 2")
    placed = written(met.join(sizes, "hub"), "beyond-leaders")
    texts = _texts_of(placed.select("doc_id"), docs)
    columns = ["hub", "open_block", "block", "asks", "doc_id", "component"]
    open_blocks, blocks = (F.ceil(F.col(c) / BLOCK).cast("int") for c in ("n_open", "n"))
    own = F.xxhash64("doc_id")
    asking = placed.where("open").select(
        "*", F.pmod(own, open_blocks).cast("int").alias("open_block"),
        F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"), F.lit(True).alias("asks"),
    )
    asked = placed.select(
        "*", F.pmod(own, blocks).cast("int").alias("block"),
        F.explode(F.sequence(F.lit(0), open_blocks - 1)).alias("open_block"), F.lit(False).alias("asks"),
    )
    rows = asking.select(*columns).unionByName(asked.select(*columns)).join(texts, "doc_id")
    key = columns[:3]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None  # rows of a group that goes on in the next batch
        for batch in batches:
            batch = batch if held is None else pd.concat([held, batch], ignore_index=True)
            if not len(batch):
                continue
            last = (batch[key] == batch[key].iloc[-1]).all(axis=1)
            held = batch[last]
            for _, group in batch[~last].groupby(key, sort=False):
                if group["asks"].nunique() == 2 and (links := _links_across(group)) is not None:
                    yield links
        if held is not None and held["asks"].nunique() == 2 and (links := _links_across(held)) is not None:
            yield links

    return rows.repartition(*key).sortWithinPartitions(*key).mapInPandas(compare, "a bigint, b bigint")


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id (the least doc_id that links lead to) of each document.

    Null texts and texts without words have no shingles and no links.  Rows
    without a doc_id take no part in the search; their component_id is null.
    """
    sketches = written(_sketches(in_small_batches(docs)), "sketches")
    classes = written(
        sketches.where("fingerprint is not null and doc_id is not null").groupBy("fingerprint")
        .agg(F.min(F.struct("doc_id", "n_shingles", "registers")).alias("first")).select("fingerprint", "first.*"),
        "classes",
    )
    members = _members(classes)
    pairs = members.where("doc_id <> leader").select(F.col("leader").alias("a"), F.col("doc_id").alias("b")).distinct()
    links = written(_verified(written(_likely(pairs, classes), "pairs"), docs), "links")
    components = connected_components(links)
    beyond = written(_links_beyond_leaders(members, components, docs), "links")
    if not beyond.isEmpty():
        # The components found so far stand for their links.
        components = connected_components(beyond.unionByName(components.toDF("a", "b")))
    of_class = classes.select("fingerprint", F.col("doc_id").alias("first_doc")).join(
        components.toDF("first_doc", "component"), "first_doc", "left"
    ).select("fingerprint", F.coalesce("component", "first_doc").alias("component"))
    return sketches.select("doc_id", "n_shingles", "fingerprint").join(of_class, "fingerprint", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"),
    )


def first_of_each_class(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose document has the least doc_id of its class of near-duplicates.

    Rows without a doc_id are kept.
    """
    others = near_duplicate_classes(docs).where("doc_id <> component_id").select("doc_id")
    return without(docs, others)
