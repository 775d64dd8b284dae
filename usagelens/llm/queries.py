"""Corpus queries over a folder of tables, with their production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.llm import (
    digest_index,
    main_text,
    mixing,
    near_duplicates,
    packing,
    personal_data,
    quality_ranking,
    quality_rules,
    token_files,
    url_filter,
    vector_search,
)
from usagelens.llm.storage import shared_folder
from usagelens.llm.tokens import tokenizer_spec

#: Verdicts for hosts and paths that hold whatever the blocklist says.
URL_RULES = (
    url_filter.Rule("allow", "org", "/"),
    url_filter.Rule("block", "example.org", "/es/"),
    url_filter.Rule("block", "example.org", "/en/1"),
    url_filter.Rule("allow", "com", "/fr/"),
    url_filter.Rule("block", "com", "/de/"),
)
#: Hosts whose names say that they serve adverts, track visitors, or offer gambling, pills or adult content.
UNWANTED_HOSTS = (
    r"(^|[.-])(ads?|adserver|banners?|clicks?|popads?|track(er|ing)?|bets?|betting|casinos?|gambling|poker|adult|porn|xxx|pills|spam)([.-]|$)"
)

#: The tree that sources are mixed by. Sources with a number of two digits are partners'.
MIX_LEVELS = {
    "domain": "if(source rlike '[0-9]{2}$', 'partners', 'crawl')",
    "lang": "lang",
    "source": "source",
}
#: Weights of the tree's nodes among their siblings; the others weigh 1.
MIX_WEIGHTS = {"domain": {"crawl": 2.0}, "lang": {"en": 4.0, "de": 2.0, "fr": 2.0}}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return main_text.extract_main_text(_table(spark, folder, "pages"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts of the certain kinds, their digest, and all spans as text."""
    found = personal_data.find_personal_data(_table(spark, folder, "documents"))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds):
        return F.filter("found", lambda s: s["kind"].isin(*kinds))

    return found.select(
        "doc_id",
        *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in personal_data.CERTAIN),
        F.sha2(joined(of(*personal_data.CERTAIN)), 256).alias("base_sha256"),
        joined(F.col("found")).alias("spans"),
        F.coalesce(F.array_max(F.transform("found", lambda s: s["score"])), F.lit(0.0)).alias("top_score"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in sequences of 2,048 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), tokenizer_spec("word_bpe_49k.json"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place, length and checksum, from the token files written for the corpus."""
    return token_files.store_and_read(_table(spark, folder, "documents"), tokenizer_spec("byte_bpe_50k.json"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality statistics and verdict of every document."""
    return quality_rules.judge_documents(_table(spark, folder, "documents"))


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's url is allowed: by rule, else by the blocklist of unwanted hosts."""
    return url_filter.judge_urls(_table(spark, folder, "pages"), URL_RULES, F.col("host").rlike(UNWANTED_HOSTS))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth vector."""
    vectors = _table(spark, folder, "embeddings")
    return vector_search.top_products(vectors, F.col("vec_id") % 50 == 0, k=5)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates of every document, and whether it is the one to keep."""
    classes = near_duplicates.near_duplicate_classes(_table(spark, folder, "documents"))
    return classes.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from two thirds of the labels; the others are held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = _table(spark, folder, "labels").where(~held_out)
    scores = quality_ranking.score_documents(_table(spark, folder, "documents"), labels)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of a training mix with four fifths of the corpus's tokens, once for each epoch that takes them."""
    return mixing.mix(_table(spark, folder, "documents"), MIX_LEVELS, MIX_WEIGHTS, from_counts=True)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of those with equal texts, by an index of digests that this run starts."""
    index = digest_index.DigestIndex(spark, shared_folder(spark, "digest-index"))
    return digest_index.deduplicate(_table(spark, folder, "documents"), index)
