"""Packing documents into token sequences of one length, with as few sequences as can be.

Documents longer than a sequence are cut into pieces; nothing else is.  Pieces
are dealt to partitions of bounded size, and each partition packs its own by
best-fit decreasing.  A dual-feasible function gives a lower bound of the
sequences a partition needs.  If it used no more than that, its packing is
certified as the best.  Partitions with a gap release the documents of their
unfilled sequences, exchange them by being dealt anew, and pack again.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.llm.storage import written
from usagelens.llm.tokens import word_encoder
from usagelens.session import in_small_batches

#: Pieces in a partition, about.
PARTITION_PIECES = 4000
#: Times that partitions with a gap exchange documents.
EXCHANGES = 3


def token_pieces(docs: DataFrame, spec: str, end_id: int, capacity: int) -> DataFrame:
    """The pieces of each document: doc_id, piece, start, length and ids_crc32.

    A document is its ids followed by ``end_id``; a null text counts as empty.
    ``ids_crc32`` is the checksum of the piece's ids as little-endian unsigned
    32-bit integers.  ``doc_id`` stays as it is, null too.
    """
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = word_encoder(spec)
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"], encoder.encode(batch["text"])):
                ids += end
                for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                    piece = ids[at:at + 4 * capacity]
                    rows.append((doc_id, k, at // 4, len(piece) // 4, zlib.crc32(piece)))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
        encoder.forget()

    schema = "doc_id string, piece int, start bigint, length bigint, ids_crc32 bigint"
    # Ids travel as text: pandas would turn whole numbers beside nulls into floats.
    pieces = in_small_batches(docs).select(F.col("doc_id").cast("string"), "text").mapInPandas(cut, schema)
    return pieces.withColumn("doc_id", F.col("doc_id").cast("bigint"))


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[int]:
    """The number of the bin that each piece goes to: the longest first, each to the fullest bin that holds it."""
    bins_with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if a bin has r tokens of room
    out = [0] * len(lengths)
    bins = 0
    for k in sorted(range(len(lengths)), key=lambda k: (-lengths[k], k)):
        length = lengths[k]
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            own = bins_with_room[room].pop()
            if not bins_with_room[room]:
                rooms &= ~(1 << room)
        else:
            own, room = bins, capacity
            bins += 1
        out[k] = own
        left = room - length
        if left:
            bins_with_room[left].append(own)
            rooms |= 1 << left
    return out


def least_bins(lengths: list[int], capacity: int) -> int:
    """A lower bound of the bins any packing needs.

    For each e up to half the capacity, the function that counts lengths above
    capacity - e as whole bins, lengths below e as nothing and others as they
    are is dual feasible: no bin holds more than one bin's worth of it.
    """
    counts = [0] * (capacity + 1)
    for length in lengths:
        counts[length] += 1
    small = sum(length * n for length, n in enumerate(counts))
    large = 0
    best = -(-small // capacity)
    for e in range(1, capacity // 2 + 1):
        small -= (e - 1) * counts[e - 1] + (capacity - e + 1) * counts[capacity - e + 1]
        large += counts[capacity - e + 1]
        best = max(best, large + -(-small // capacity))
    return best


def _packed(capacity: int, last: bool):
    """Packs one partition; its unfilled bins stay open if it has a gap and isn't the last round."""

    def pack(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("row", ignore_index=True)
        lengths = part["length"].tolist()
        own = pd.Series(best_fit_decreasing(lengths, capacity))
        filled = part["length"].groupby(own).transform("sum")
        gap = int(own.max()) + 1 - least_bins(lengths, capacity)
        part["bin"] = own
        part["offset"] = part["length"].groupby(own).cumsum() - part["length"]
        part["certified"] = gap == 0
        part["open"] = bool(gap and not last) & (filled < capacity)
        return part

    return pack


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces``, a stored table, with sequence_id, offset and certified.

    Every piece is placed once, sequences have no gaps before their end, and
    no piece is longer than ``capacity``.  ``certified`` says that the piece's
    partition used as few sequences as its lower bound.
    """
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    schema = (
        "doc_id string, piece int, start bigint, length bigint, ids_crc32 bigint, row bigint, part bigint,"
        " bin bigint, offset bigint, certified boolean, open boolean"
    )
    # Partitions are dealt by row, so that pieces of a repeated doc_id spread like all others.
    rest = pieces.select(*columns, F.monotonically_increasing_id().alias("row"))
    rest, done = rest.withColumn("doc_id", F.col("doc_id").cast("string")), []
    for turn in range(EXCHANGES + 1):
        n = rest.count()
        parts = max(1, round(n / PARTITION_PIECES))
        last = turn == EXCHANGES or (turn > 0 and parts == 1)
        dealt = rest.withColumn("part", F.pmod(F.xxhash64("row", F.lit(turn)), F.lit(parts)))
        packed = written(dealt.groupBy("part").applyInPandas(_packed(capacity, last), schema), "packing")
        sequence = (F.lit(turn) + (EXCHANGES + 1) * (F.col("part") + parts * F.col("bin"))).alias("sequence_id")
        done.append(packed.where("not open").select(*columns, sequence, "offset", "certified"))
        if last:
            break
        rest = packed.where("open").select(*columns, "row")
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out.withColumn("doc_id", F.col("doc_id").cast("bigint"))


def pack_documents(docs: DataFrame, spec: str, end_id: int = 0, capacity: int = 2048) -> DataFrame:
    """Where each piece of each document's tokens goes; see ``token_pieces`` and ``pack_pieces``.

    An empty table gives an empty result; repeated documents are packed as often as they occur,
    and those with a null doc_id like all others.
    """
    return pack_pieces(written(token_pieces(docs, spec, end_id, capacity), "pieces"), capacity)
