"""The corpus pipeline over a small given table."""

import os

import pandas as pd
from pyspark.sql import functions as F

import corpus_pipeline
from usagelens.session import in_small_batches


def test_pipeline_packs_what_its_stages_keep(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    packed = corpus_pipeline.run(spark, folder)
    doc_ids = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    assert 0 < len(doc_ids) < docs.count()
    assert packed.count() == packed.select("doc_id", "piece").distinct().count()


def test_texts_reach_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pd.DataFrame({"size": [int(batch["text"].str.len().sum())]})

    docs = spark.range(0, 9000, 1, 1).select(F.repeat(F.lit("text "), 1000).alias("text"))
    found = [row["size"] for row in in_small_batches(docs).mapInPandas(sizes, "size bigint").collect()]
    assert sum(found) == 45_000_000 and max(found) < 10_000_000
