"""Helpers shared by the corpus jobs: reading, written intermediate tables, components of a graph."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.session import shared_dir, ship_package

# White space that separates words: blank, tab, line feed, vertical tab, form feed, carriage return.
SPACES = " \t\n\x0b\x0c\r"

# Texts per Arrow batch sent to a Python worker; keeps a batch of long texts within its memory.
TEXTS_PER_BATCH = 1000

# Setting that deletes a query's shuffle files as soon as it has ended.
_TIDY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Folders written by this process, by the table that reads them.
_MADE: dict[int, tuple[str, DataFrame]] = {}


def prepare(spark: SparkSession) -> None:
    """Make Python tasks of the corpus jobs runnable on ``spark``'s executors."""
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(TEXTS_PER_BATCH))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new path in the folder that all executors share."""
    return f"{shared_dir(spark)}/vitrina-{label}-{uuid.uuid4().hex}"


def written(df: DataFrame, label: str, instead_of: DataFrame | None = None) -> DataFrame:
    """``df`` written once as Parquet to the shared folder and read back.

    Later steps start from the files: they repeat no earlier work and survive lost executors. The
    shuffle files behind ``df`` are deleted once it is written.
    ``instead_of`` names an earlier result of this function that nothing but ``df`` still needs; its
    files are deleted once ``df`` is written.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    before = spark.conf.get(_TIDY, "false")
    spark.conf.set(_TIDY, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_TIDY, before)
    if instead_of is not None and (old := _MADE.pop(id(instead_of), None)):
        folder = spark._jvm.org.apache.hadoop.fs.Path(old[0])
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
    df = spark.read.schema(df.schema).parquet(path)
    _MADE[id(df)] = path, df
    return df


def reading_tasks(spark: SparkSession, size: int, each: int = 64 << 20) -> int:
    """How many tasks should read ``size`` bytes that the rows of a table only name.

    Spark merges tasks by the bytes of their rows, which say nothing here; it leaves a given number alone.
    """
    return max(-(-size // each), min(spark.sparkContext.defaultParallelism, -(-size // (1 << 20))), 1)


def word_array(text: Column) -> Column:
    """The words of a text in order; a null text has none."""
    blanks = F.translate(F.coalesce(text, F.lit("")), SPACES, " " * len(SPACES))
    return F.filter(F.split(blanks, " "), lambda word: word != "")


def _mark(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("low", "high"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for each node of ``edges`` (a, b); the component is its smallest node.

    Every round links each node's larger neighbours, then its smaller ones, to the smallest node
    around it, until only stars are left. Chains halve in length each round. A row is one link, so
    no task has to hold the links of a node, however many it has. Links to null are ignored.
    """
    links = (edges.select(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high"))
             .where("a IS NOT NULL AND b IS NOT NULL AND a <> b").distinct())
    links = written(links, "links")
    mark = _mark(links)
    while mark[0]:
        around = links.select(F.col("low").alias("node"), F.col("high").alias("other")).unionAll(
            links.select(F.col("high").alias("node"), F.col("low").alias("other")))
        centre = around.groupBy("node").agg(F.min("other").alias("least"))
        up = (around.where("other > node").join(centre, "node")
              .select(F.least("least", "node").alias("low"), F.col("other").alias("high"))
              .distinct())
        centre = up.groupBy("high").agg(F.min("low").alias("least"))
        down = (up.join(centre, "high").where("low <> least")
                .select(F.col("least").alias("low"), F.col("low").alias("high")))
        links = written(down.unionAll(centre.select(F.col("least").alias("low"), "high")).distinct(), "links", instead_of=links)
        before, mark = mark, _mark(links)
        if mark == before:
            break
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).unionAll(
        links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
