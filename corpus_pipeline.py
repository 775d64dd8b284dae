"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes the documents that the stage before kept and returns the
documents it keeps, as it changed them; the last returns the packed sequences.
Results are written as Parquet between stages, so a stage can be run again
without those before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from usagelens.llm import mixing, near_duplicates, packing, personal_data, quality_rules
from usagelens.llm.queries import MIX_LEVELS, MIX_WEIGHTS
from usagelens.llm.storage import shared_folder
from usagelens.llm.tokens import tokenizer_spec

#: Part of the deduplicated tokens that the training mix takes. No document is repeated.
MIX_SHARE = 0.9


def reject_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.kept_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    return near_duplicates.first_of_each_class(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with personal data replaced by its kind."""
    return personal_data.redact_documents(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents drawn from each source up to its budget."""
    return mixing.mix(docs, MIX_LEVELS, MIX_WEIGHTS, share=MIX_SHARE, max_epochs=1).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document's tokens goes in sequences of 2,048."""
    return packing.pack_documents(docs, tokenizer_spec("word_bpe_49k.json"))


STAGES = [
    ("quality rules", reject_junk),
    ("near-duplicates", drop_near_duplicates),
    ("personal data", redact),
    ("source mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's table ``documents``; each result is kept in the shared checkpoint folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = shared_folder(spark, "corpus-" + name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
