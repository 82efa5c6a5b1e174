"""Shuffled shards: nothing lost, even, gapless, and random."""

import numpy as np
from pyspark.sql import functions as F

from tests.llm.test_operators import documents, prose
from vitrina.llm import sharding
from vitrina.llm.common import scratch_path


def check_places(rows, shards):
    """Shards differ by one row at most and have no gaps."""
    slots = {k: sorted(r["slot"] for r in rows if r["shard"] == k) for k in range(shards)}
    assert sum(map(len, slots.values())) == len(rows) and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(x == list(range(len(x))) for x in slots.values())


def test_every_row_has_one_place(spark):
    texts = [(k, prose(k, k % 50) if k % 9 else None) for k in range(1003)] + [(5, "twice")] * 300 + [(None, "")] * 7
    docs = documents(spark, texts).withColumn("slot", F.lit("own"))
    for shards, size in ((7, 1 << 12), (40, 1 << 30), (2000, 1 << 14)):
        rows = sharding.shuffled(docs, shards, bucket_bytes=size).collect()
        check_places(rows, shards)
        assert sorted((r["doc_id"] or 0, r["text"] or "") for r in rows) == sorted((k or 0, t or "") for k, t in texts)


def test_order_is_random_and_the_same_each_time(spark):
    docs = documents(spark, [(k, prose(k, 30)) for k in range(2000)])
    order = lambda df, **other: [r["doc_id"] for r in sharding.shuffled(df, 1, bucket_bytes=1 << 15, **other).orderBy("slot").collect()]
    first = order(docs)
    assert first == order(docs.repartition(3)) != order(docs, seed=5)
    assert abs(np.corrcoef(first, range(2000))[0, 1]) < 0.1 and abs(np.corrcoef(first[1:], first[:-1])[0, 1]) < 0.1


def test_written_shards(spark):
    """Equal rows of a file are told apart by their place there, and so spread over the buckets."""
    folder = scratch_path(spark, "test-documents")
    documents(spark, [(1, "same text")] * 500 + [(2, "é" * 10)]).write.parquet(folder)
    docs = spark.read.parquet(folder)
    spread = docs.select(F.pmod(F.xxhash64(*sharding.record_place()), F.lit(10))).distinct().count()
    rows = sharding.write_shards(sharding.shuffled(docs, 40, sharding.record_place(), bucket_bytes=1000), scratch_path(spark, "test-shards")).collect()
    check_places(rows, 40)
    assert spread == 10 and len(rows) == 501
    empty = sharding.write_shards(sharding.shuffled(documents(spark, []), 40), scratch_path(spark, "test-shards"))
    assert empty.count() == 0
