"""Shuffling of a corpus into shards in two passes, however large it is.

The first pass scatters the rows over buckets that fit into memory, by a seeded hash. The second
shuffles each bucket and writes it. The buckets one after the other are then a random order of the
whole corpus, and shards are equal stretches of it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.llm.common import prepare, read_table, scratch_path

BUCKET_BYTES = 64 << 20    # texts of a bucket
SEED = 20


def record_place() -> list[Column]:
    """What tells a row of a file table from all others: its file and its number there."""
    return [F.col("_metadata.file_path"), F.col("_metadata.row_index")]


def stored_size(text: Column) -> Column:
    """Bytes that a document takes in a shard: its text in UTF-8 and a header of 16."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint") + 16


def _shuffle(table: pa.Table, seed: int, starts: dict[int, int], total: int, shards: int) -> pa.Table:
    """One bucket in random order, with each row's shard and its place there."""
    bucket = table.column("_bucket")[0].as_py()
    # The rows may arrive in any order; sorted, they are shuffled in the same way if a task runs again.
    order = np.argsort(table.column("_scatter").to_numpy(), kind="stable")
    np.random.default_rng([seed, bucket]).shuffle(order)  # Fisher-Yates
    place = starts[bucket] + np.arange(len(order), dtype=np.int64)
    shard = ((place + 1) * shards - 1) // total
    slot = place - shard * total // shards
    return (table.drop_columns(["_bucket", "_scatter"]).take(pa.array(order))
            .append_column("shard", pa.array(shard, pa.int32())).append_column("slot", pa.array(slot, pa.int64())))


def shuffled(docs: DataFrame, shards: int, row_key: list[Column] | None = None, seed: int = SEED, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """``docs`` (with a column text) dealt at random to ``shards`` shards whose rows differ by one at most.

    Adds shard (from 0) and slot (place in it, without gaps from 0), in place of columns of these names. ``row_key`` tells rows apart and
    decides with ``seed`` where they go; by default it is all columns, and then rows repeated in full
    share a bucket. Fewer rows than shards leave some shards empty. Only the number of rows in each
    bucket comes to the driver: one for every ``bucket_bytes`` of text.
    """
    spark = docs.sparkSession
    prepare(spark)
    scatter = F.xxhash64(F.lit(seed), *(row_key or [F.col(f"`{x}`") for x in docs.columns]))
    keyed = docs.select("*", scatter.alias("_scatter")).drop("shard", "slot")
    buckets = 1 + (docs.agg(F.sum(stored_size(F.col("text")))).first()[0] or 0) // bucket_bytes
    keyed = keyed.withColumn("_bucket", F.pmod("_scatter", F.lit(buckets)))
    sizes = dict(map(tuple, keyed.groupBy("_bucket").count().toLocalIterator()))
    starts, total = {}, 0
    for bucket in sorted(sizes):
        starts[bucket] = total
        total += sizes[bucket]
    kinds = ", ".join(f"`{x.name}` {x.dataType.simpleString()}" for x in docs.drop("shard", "slot").schema)
    return keyed.groupBy("_bucket").applyInArrow(lambda bucket: _shuffle(bucket, seed, starts, total, shards), f"{kinds}, shard int, slot bigint")


def write_shards(rows: DataFrame, path: str) -> DataFrame:
    """Writes ``rows`` of ``shuffled`` to one folder for each shard, by slot within a file, and returns the written table."""
    rows.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def sharded_documents(spark: SparkSession, folder: str, shards: int = 40) -> DataFrame:
    """Writes the corpus' documents to shuffled shards, and says what lies where in them."""
    rows = shuffled(read_table(spark, folder, "documents"), shards, record_place())
    return write_shards(rows, scratch_path(spark, "shards")).select(
        "doc_id", stored_size(F.col("text")).alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
