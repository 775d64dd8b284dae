"""Token ids of a corpus as compact binary blocks in document order.

A block holds the ids of consecutive documents.  Ids are replaced by their
frequency rank in the block, so that frequent ids are small numbers, and each
rank takes as few whole bytes as it needs.  How many is kept apart from the
data: two bits a rank, four ranks to a control byte.  A reader turns control
bytes into lengths and offsets by numpy table lookup, without a loop over ids.

Blocks are rows of Parquet files, whose writer commits whole tasks only, so a
lost executor leaves no half-written block.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from usagelens.llm.storage import shared_folder
from usagelens.llm.tokens import word_encoder
from usagelens.session import in_small_batches

#: A block is closed once it holds so many ids.
BLOCK_IDS = 1_000_000

#: Bytes that each of the four ranks of a control byte takes.
_LENGTHS = np.array([[(control >> (2 * k) & 3) + 1 for k in range(4)] for control in range(256)], np.uint8)
_BLOCK = "block bigint, null_docs bigint, doc_ids binary, n_tokens binary, ranked_ids binary, control binary, data binary"


def encode_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control and data bytes of unsigned 32-bit numbers."""
    ranks = ranks.astype("<u4")
    sizes = 1 + (ranks >= 1 << 8).astype(np.uint8) + (ranks >= 1 << 16) + (ranks >= 1 << 24)
    codes = np.zeros(-(-len(ranks) // 4) * 4, np.uint8)
    codes[:len(ranks)] = sizes - 1
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    used = np.arange(4, dtype=np.uint8) < sizes[:, None]
    return control.tobytes(), ranks.view(np.uint8).reshape(-1, 4)[used].tobytes()


def decode_ranks(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The numbers that ``encode_ranks`` wrote."""
    sizes = _LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:count]
    out = np.zeros((count, 4), np.uint8)
    out[np.arange(4, dtype=np.uint8) < sizes[:, None]] = np.frombuffer(data, np.uint8)
    return out.view("<u4").reshape(-1)


def encode_block(doc_ids: list[str | None], ids: list[bytes]) -> tuple[int, bytes, bytes, bytes, bytes, bytes]:
    """A block: its documents, their numbers of ids, the ids by rank, control and data bytes.

    Null doc_ids come first, so their number says which they are.
    """
    flat = np.frombuffer(b"".join(ids), "<u4")
    counts = np.bincount(flat)
    by_rank = np.argsort(-counts, kind="stable")[:np.count_nonzero(counts)].astype("<u4")
    rank = np.empty(len(counts), np.uint32)
    rank[by_rank] = np.arange(len(by_rank))
    control, data = encode_ranks(rank[flat])
    sizes = np.array([len(i) // 4 for i in ids], "<i8")
    numbers = np.array([int(i or 0) for i in doc_ids], "<i8")
    return doc_ids.count(None), numbers.tobytes(), sizes.tobytes(), by_rank.tobytes(), control, data


def decode_block(null_docs: int, doc_ids: bytes, n_tokens: bytes, ranked_ids: bytes, control: bytes, data: bytes):
    """(document, its ids) of each document of a block."""
    sizes = np.frombuffer(n_tokens, "<i8")
    flat = np.frombuffer(ranked_ids, "<u4")[decode_ranks(control, data, int(sizes.sum()))]
    numbers = [None] * null_docs + np.frombuffer(doc_ids, "<i8")[null_docs:].tolist()
    return zip(numbers, np.split(flat, np.cumsum(sizes)[:-1]))


def write_token_files(docs: DataFrame, path: str, spec: str, end_id: int) -> None:
    """Writes the ids of every document, each followed by ``end_id``, in ascending doc_id order, null first.

    A null text counts as empty, and rows with the same doc_id are kept one after
    another.  Texts are put in order before they become ids, so the order costs
    one shuffle and no document is encoded twice.
    """
    end = end_id.to_bytes(4, "little")

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = word_encoder(spec)
        # Tasks hold ascending ranges, so their numbers put the blocks in order.
        block = TaskContext.get().partitionId() << 32
        doc_ids, ids, held = [], [], 0
        for batch in batches:
            for doc_id, encoded in zip(batch["doc_id"], encoder.encode(batch["text"])):
                doc_ids.append(doc_id)
                ids.append(encoded + end)
                held += len(encoded) // 4 + 1
                if held >= BLOCK_IDS:
                    yield pd.DataFrame([(block, *encode_block(doc_ids, ids))], columns=names)
                    block += 1
                    doc_ids, ids, held = [], [], 0
        encoder.forget()
        if doc_ids:
            yield pd.DataFrame([(block, *encode_block(doc_ids, ids))], columns=names)

    names = [column.split()[0] for column in _BLOCK.split(", ")]
    ordered = in_small_batches(docs).select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    # Ids travel as text: pandas would turn whole numbers beside nulls into floats.
    ordered = ordered.select(F.col("doc_id").cast("string"), "text")
    ordered.mapInPandas(blocks, _BLOCK).write.option("compression", "zstd").parquet(path)


def read_token_files(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """Per document from the files: doc_id, start, n_tokens, ids_crc32 and, if asked for, its ids.

    ``start`` counts the ids of all documents before it.
    """
    stored = spark.read.schema(_BLOCK).parquet(path)

    def lengths(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({
                "block": batch["block"],
                "block_ids": [int(np.frombuffer(n, "<i8").sum()) for n in batch["n_tokens"]],
            })

    # One narrow row for each million ids: few enough to be summed in order by one task.
    sizes = stored.select("block", "n_tokens").mapInPandas(lengths, "block bigint, block_ids bigint")
    before = F.sum("block_ids").over(Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("block", F.coalesce(before, F.lit(0)).alias("block_start"))

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block in batch.itertuples(index=False):
                at, rows = block.block_start, []
                for doc_id, ids in decode_block(
                    block.null_docs, block.doc_ids, block.n_tokens, block.ranked_ids, block.control, block.data
                ):
                    own = (None if doc_id is None else str(doc_id), at, len(ids), zlib.crc32(ids))
                    rows.append((*own, ids) if with_ids else own)
                    at += len(ids)
                yield pd.DataFrame(rows, columns=columns)

    schema = "doc_id string, start bigint, n_tokens bigint, ids_crc32 bigint" + ", ids array<bigint>" * with_ids
    columns = [column.split()[0] for column in schema.split(", ")]
    return stored.join(starts, "block").mapInPandas(documents, schema).withColumn("doc_id", F.col("doc_id").cast("bigint"))


def store_and_read(docs: DataFrame, spec: str, end_id: int = 2) -> DataFrame:
    """Writes the documents to new files in the shared folder and reads them back."""
    path = shared_folder(docs.sparkSession, "tokens")
    write_token_files(docs, path, spec, end_id)
    return read_token_files(docs.sparkSession, path)
