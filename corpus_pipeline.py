"""From crawled documents to packed training sequences, stage by stage.

Each stage takes what the one before has kept: low-quality documents go, one of each group of near
duplicates stays, passages found in an earlier document go, documents that hold a benchmark item go,
and the rest is cut into tokens and packed.

Decisions are brought back to the documents by doc_id and text together. So documents without doc_id
take part like others, and texts that share a doc_id are told apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.llm.common import read_table, scratch_path, written
from vitrina.llm.decontaminate import contaminated
from vitrina.llm.packing import pack, token_pieces
from vitrina.llm.quality import quality_verdicts
from vitrina.llm.repeats import WORDS, remove_repeats
from vitrina.llm.simhash import near_duplicates


def _with_own_ids(docs: DataFrame) -> DataFrame:
    """``docs`` whose doc_id is a pair of doc_id and a hash of the text."""
    return docs.withColumn("doc_id", F.struct("doc_id", F.xxhash64("text", F.col("text").isNull()).alias("twin")))


def _with_old_ids(docs: DataFrame) -> DataFrame:
    return docs.withColumn("doc_id", F.col("doc_id.doc_id"))


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the quality rules keep."""
    own = _with_own_ids(docs)
    return _with_old_ids(own.join(quality_verdicts(own).where("kept").select("doc_id"), "doc_id", "left_semi")).select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest doc_id of each group of near duplicates; of rows given twice, one."""
    own = _with_own_ids(docs)
    found = near_duplicates(own, shingle_words=3, max_bits=2)
    kept = own.join(found.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi")
    if not found.groupBy("doc_id").count().where("count > 1").isEmpty():
        kept = kept.dropDuplicates(["doc_id"])
    return _with_old_ids(kept).select(docs.columns)


def new_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents without passages of 20 words or more that were there before.

    Documents of which nothing is left go. Texts that lose nothing stay as they are.
    """
    left = remove_repeats(docs, WORDS, keep_first=True).where("n_removed < n_symbols OR n_symbols = 0").select(
        F.col("doc_id").alias("_id"), F.col("twin").alias("_twin"), F.col("text").alias("_rest")).distinct()
    others = docs.withColumn("_own", F.hash("text")).drop("text")  # old texts take no part in the join
    columns = {"text": F.col("_rest").alias("text"), "n_chars": F.length("_rest").cast("bigint").alias("n_chars")}
    return others.join(left, others["doc_id"].eqNullSafe(left["_id"]) & (F.col("_own") == F.col("_twin"))).select([columns.get(x, F.col(x)) for x in docs.columns])


def no_benchmark_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that hold no benchmark item, exact or edited."""
    own = _with_own_ids(docs)
    found = written(contaminated(own, read_table(spark, folder, "benchmark")), "items")
    return _with_old_ids(own.join(found.select("doc_id").distinct(), "doc_id", "left_anti")).select(docs.columns)


def training_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' token ids, with the sequence and the place there of each piece."""
    return pack(written(token_pieces(docs), "pieces"))


STAGES = [
    ("quality rules", good_quality),
    ("near duplicates", one_of_each),
    ("repeated passages", new_passages),
    ("benchmark items", no_benchmark_items),
    ("packing", training_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``, each written before the next one starts."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
