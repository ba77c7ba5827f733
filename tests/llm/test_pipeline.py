"""The whole corpus pipeline, and columns of documents that share names with its own."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

import corpus_pipeline
from clickwise.llm import mixing


def test_pipeline_shards_clean_documents(spark, scratch, tables, odd_docs):
    docs = tables["documents"].unionByName(odd_docs.withColumn("doc_id", F.col("doc_id") + 1_000_000))
    docs.write.parquet(f"{scratch}/documents.parquet")
    tables["benchmark"].write.parquet(f"{scratch}/benchmark.parquet")
    rows = corpus_pipeline.run(spark, scratch).collect()
    known = {(r.doc_id, r.text) for r in docs.collect()}
    assert rows and {(r.doc_id, r.text) for r in rows} <= known
    slots, shards = defaultdict(list), defaultdict(set)
    for r in rows:
        slots[r.shard].append(r.slot)
        shards[r.text].add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in shards.values())


def test_the_mix_keeps_the_columns_of_documents(spark, tables):
    own = {"size": F.lit(-7), "quality": F.lit("good"), "draw": F.lit("x"), "times": F.lit(0), "target": F.lit(1.5), "source_size": F.lit(None)}
    docs = tables["documents"].withColumns(own)
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() > 0 and mixed.select(*own).distinct().count() == 1
    assert mixed.select(*own).first().asDict() == docs.select(*own).first().asDict()
