"""Exact top-k search by inner product over a bit-sliced index.

Components become integers.  The index holds blocks of vectors by attribute
and bit: one bitmap says which vectors of the block have that bit.  For a query
the slices of all attributes are added with bitmap arithmetic, which gives the
bits of every vector's rough score at once.  The best vectors are then selected
from the most significant slice of the scores downward.  Rough scores use the
high bits only, so vectors near the boundary are resolved with exact products.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from usagelens.llm.storage import written

#: Component values per unit.
SCALE = 256
#: Vectors in a block of the index, and queries that are sent to a block together.
BLOCK_VECTORS = 32_768
BLOCK_QUERIES = 512
#: High bits of each attribute that the rough score is made of.
SLICES = 7


def _integers(embedding: pd.Series) -> np.ndarray:
    """floor(SCALE * x) of each component; vectors of fewer components are filled up with zeros."""
    widest = max(map(len, embedding))
    out = np.zeros((len(embedding), widest), np.int64)
    for row, vector in zip(out, embedding):
        row[:len(vector)] = np.floor(SCALE * np.asarray(vector, np.float64))
    return out


def _blocks(vectors: DataFrame, size: int, name: str) -> DataFrame:
    """Rows of at most ``size`` vectors each: their number, ids and integer components."""

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= size:
                rows = pd.concat(held, ignore_index=True)
                whole = len(rows) // size * size
                yield blocks(rows[:whole])
                held = [rows[whole:]]
        rows = pd.concat(held, ignore_index=True) if held else pd.DataFrame()
        if len(rows):
            yield blocks(rows)

    def blocks(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for start in range(0, len(rows), size):
            part = rows.iloc[start:start + size]
            out.append((len(part), part["vec_id"].to_numpy("<i8").tobytes(), _integers(part["embedding"]).astype("<i8").tobytes()))
        return pd.DataFrame(out, columns=["n", f"{name}_ids", f"{name}_values"])

    schema = f"n int, {name}_ids binary, {name}_values binary"
    return vectors.mapInPandas(gather, schema).withColumnRenamed("n", f"{name}_n")


def _sums(columns: list[list[np.ndarray]], zero: np.ndarray) -> list[np.ndarray]:
    """One bitmap for each power of two, from any number of them, by carry-save addition.

    Three bitmaps of one power become one of the same and one of the next.
    """
    out = []
    for at, column in enumerate(columns):
        carried = []
        while len(column) > 1:
            a, b = column.pop(), column.pop()
            either = a ^ b
            if column:
                c = column.pop()
                carried.append(a & b | either & c)
                column.insert(0, either ^ c)
            else:
                carried.append(a & b)
                column.append(either)
        if carried:
            if at + 1 == len(columns):
                columns.append([])
            columns[at + 1].extend(carried)
        out.append(column[0] if column else zero)
    return out


class BitSlices:
    """The index of one block: for each attribute, its high bits as bitmaps over the vectors."""

    def __init__(self, values: np.ndarray):
        self.values = values
        self.low = values.min(axis=0)
        span = int((values.max(axis=0) - self.low).max())
        self.shift = max(0, span.bit_length() - SLICES)
        high = (values - self.low) >> self.shift
        self.words = -(-len(values) // 64)
        padded = np.zeros((self.words * 64, values.shape[1]), np.uint8)
        padded[:len(values)] = high
        bits = [np.packbits(np.ascontiguousarray((padded >> b & 1).T), axis=1, bitorder="little").view("<u8") for b in range(SLICES)]
        self.slices = np.stack(bits, axis=1)  # attribute, bit, word
        self.all = np.packbits(np.arange(self.words * 64) < len(values), bitorder="little").view("<u8")

    def rough_scores(self, query: np.ndarray) -> tuple[list[np.ndarray], int]:
        """Bits of each vector's rough score, least significant first, and the difference of two rough scores from
        which on the exact scores must differ likewise, whatever the low bits are.
        """
        weights = np.abs(query)
        # All slices of an attribute are added at once, for each bit of its weight.
        by_bit: list[list[np.ndarray]] = [[] for _ in range(int(weights.max()).bit_length())]
        for attribute in np.flatnonzero(weights):
            slices = self.slices[attribute]
            if query[attribute] < 0:  # -w * x is w * (largest - x) but for a constant
                slices = ~slices
            for bit, addends in enumerate(by_bit):
                if weights[attribute] >> bit & 1:
                    addends.append(slices)
        columns: list[list[np.ndarray]] = []
        for bit, slices in enumerate(_sums(by_bit, np.zeros_like(self.slices[0]))):
            for k, bitmap in enumerate(slices):
                columns += [[] for _ in range(bit + k + 1 - len(columns))]
                columns[bit + k].append(bitmap)
        zero = np.zeros(self.words, "<u8")
        scores = _sums(columns, zero) or [zero]
        lost = int(weights.sum()) * ((1 << self.shift) - 1)
        return scores, -(-lost >> self.shift)

    def best(self, query: np.ndarray, k: int, skip: np.ndarray) -> np.ndarray:
        """Numbers of all vectors that may be among the ``k`` best; ``skip`` is a bitmap of those that take no part."""
        scores, slack = self.rough_scores(query)
        candidates = self.all & ~skip
        sure = np.zeros_like(candidates)
        least, tied = 0, candidates
        for bit in reversed(range(len(scores))):  # the k-th best rough score, from the top bit down
            ones = tied & scores[bit]
            if int(np.bitwise_count(sure | ones).sum()) >= k:
                tied, least = ones, least | 1 << bit
            else:
                sure, tied = sure | ones, tied & ~scores[bit]
        bound = least - slack
        if bound <= 0:
            kept = candidates
        else:  # all with a rough score of at least the bound
            kept, equal = np.zeros_like(candidates), candidates
            for bit in reversed(range(len(scores))):
                if bound >> bit & 1:
                    equal = equal & scores[bit]
                else:
                    kept, equal = kept | equal & scores[bit], equal & ~scores[bit]
            kept = kept | equal
        return np.flatnonzero(np.unpackbits(kept.view(np.uint8), bitorder="little"))


def _search(k: int):
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                ids = np.frombuffer(row.row_ids, "<i8")
                values = np.frombuffer(row.row_values, "<i8").reshape(len(ids), -1)
                query_ids = np.frombuffer(row.query_ids, "<i8")
                queries = np.frombuffer(row.query_values, "<i8").reshape(len(query_ids), -1)
                width = max(values.shape[1], queries.shape[1])
                index = BitSlices(np.pad(values, ((0, 0), (0, width - values.shape[1]))))
                queries = np.pad(queries, ((0, 0), (0, width - queries.shape[1])))
                places = np.argsort(ids, kind="stable")
                out = []
                for query_id, query in zip(query_ids, queries):
                    own = places[np.searchsorted(ids, query_id, "left", places):np.searchsorted(ids, query_id, "right", places)]
                    skip = np.zeros(index.words * 64, np.uint8)
                    skip[own] = 1
                    near = index.best(query, k, np.packbits(skip, bitorder="little").view("<u8"))
                    exact = index.values[near] @ query
                    first = np.lexsort((ids[near], -exact))[:k]
                    out.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[near[first]], "score": exact[first]}))
                yield pd.concat(out)

    return search


def top_products(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """query_id, rank, vec_id and score of the ``k`` other vectors with the highest integer inner product.

    Ties go to the smaller vec_id; a query with fewer than ``k`` other vectors
    has all of them.  Vectors that are null, empty, or hold null or non-finite components
    take no part, nor do those without a vec_id.  Every block of queries meets every block of vectors, and
    only ``k`` rows for each query leave a block.
    """
    value = F.col("embedding")
    finite = F.forall(value, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    usable = vectors.select("vec_id", F.col("embedding")).where(F.col("vec_id").isNotNull() & value.isNotNull() & (F.size(value) > 0) & finite)
    queries = _blocks(usable.where(is_query).repartition(1 + usable.where(is_query).count() // BLOCK_QUERIES), BLOCK_QUERIES, "query")
    rows = _blocks(usable, BLOCK_VECTORS, "row")
    pairs = written(rows, "index").crossJoin(written(queries, "queries"))
    found = pairs.repartition(F.xxhash64("row_ids", "query_ids")).mapInPandas(_search(k), "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
