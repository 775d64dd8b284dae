"""Exact deduplication in one load and over several."""

import collections
import hashlib

from pyspark.sql import functions as F

from usagelens.llm.digest_index import DigestIndex, deduplicate
from usagelens.llm.storage import shared_folder

SCHEMA = "doc_id bigint, text string"
LARGE = 2**60 + 1  # no float holds it


def new_index(spark):
    return DigestIndex(spark, shared_folder(spark, "index"))


def test_the_largest_doc_id_of_equal_texts_stays(spark):
    rows = [(1, "A b"), (LARGE, "a B"), (2, "a b "), (3, "Ä"), (4, "ä"), (5, None), (6, ""), (None, "a b"), (7, "x" * 200_000), (8, "X" * 200_000)]
    rows += [(100 + k, "copied " * 9) for k in range(500)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("digest", F.lit("clash")).withColumn("load", F.lit(1))
    groups = collections.defaultdict(list)
    for doc_id, text in rows:
        lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
        groups[hashlib.sha256(lowered.encode()).hexdigest()].append(doc_id)
    keep = {digest: max(i for i in ids if i is not None) for digest, ids in groups.items()}
    want = {(i, keep[d], len(ids), i == keep[d], d) for d, ids in groups.items() for i in ids}
    got = deduplicate(docs, new_index(spark)).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(rows)


def test_later_loads_lose_to_stored_texts(spark):
    index = new_index(spark)

    def load(*rows):
        return sorted((r.doc_id, r.keep_id, r.kept) for r in deduplicate(spark.createDataFrame(rows, SCHEMA), index).collect())

    assert load((1, "one"), (2, "two"), (3, "ONE")) == [(1, 3, False), (2, 2, True), (3, 3, True)]
    assert load((9, "one"), (10, "three")) == [(9, 3, False), (10, 10, True)]
    # Another session finds the stored table by its folder.
    spark.sql(f"DROP TABLE {index.name}")
    assert load((9, "one"), (10, "three"), (11, "four")) == [(9, 3, False), (10, 10, False), (11, 11, True)]


def test_of_rows_with_the_same_id_and_text_one_stays(spark):
    table = spark.createDataFrame([(5, "same")] * 3 + [(None, "no id")] * 2, SCHEMA)
    got = deduplicate(table, new_index(spark)).collect()
    assert collections.Counter((r.doc_id, r.keep_id, r.kept) for r in got) == {
        (5, 5, True): 1, (5, 5, False): 2, (None, None, True): 1, (None, None, False): 1,
    }
    assert deduplicate(table.limit(0), new_index(spark)).count() == 0


def test_only_new_documents_are_shuffled_to_the_index(spark):
    index = new_index(spark)
    deduplicate(spark.createDataFrame([(1, "one")], SCHEMA), index).count()
    stored = spark.table(index.name)
    plan = stored.join(stored.select("digest").hint("merge"), "digest", "left_anti")._jdf.queryExecution().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan
