"""Near-duplicate documents by SimHash fingerprints, searched with a table of pivot distances."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.llm.common import connected_components, prepare, read_table, written

SEED = 42
SHINGLE_WORDS = 3
MAX_BITS = 2
PIVOTS = 16  # reference fingerprints
PAIRED = 64  # fingerprints that agree in a key are compared pair by pair up to this many
_ROWS = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of the text's word shingles; 0 if it has no word."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles, n = [b" ".join(words)], 1
    else:
        n = len(words) - shingle_words + 1
        shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle_words)), strict=False))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, n)
    votes = np.zeros(64, np.int64)
    for k in range(0, n, _ROWS):
        bits = np.unpackbits(hashes[k:k + _ROWS].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > n, bitorder="little").view("<u8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = np.array([fingerprint(x.as_py(), shingle_words) for x in batch.column(1)], np.uint64)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "bits"])


def _quarter(k: int) -> Column:
    return F.shiftrightunsigned("bits", 16 * k).bitwiseAND(F.lit(0xFFFF))


def _pivot_distances() -> Column:
    """Bits that differ from each reference fingerprint; the references are hashes of 0, 1, 2, ..."""
    pivots = np.array([xxhash.xxh64_intdigest(str(k), SEED) for k in range(PIVOTS)], np.uint64).view(np.int64)
    return F.array(*(F.bit_count(F.col("bits").bitwiseXOR(F.lit(int(p)))) for p in pivots))


def _similar_pairs(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that join every two of the distinct ``prints`` (bits, doc_id) within ``max_bits``.

    With at most two differing bits, two of four 16-bit quarters agree, so fingerprints meet under
    the six pairs of quarters. Those under one key are compared: a pair whose distances to any pivot
    differ by more than ``max_bits`` is out, and the rest are verified. Where more than ``PAIRED``
    fingerprints share a key, as in large groups of near copies, pairs would grow with the square of
    the group. There, each fingerprint is listed under itself and its 64 one-bit changes instead:
    two fingerprints within two bits share such a value, and no value has more than 65 of them.
    """
    keys = F.array(*(F.shiftleft((_quarter(i) * 65536 + _quarter(j)), 3) + k
                     for k, (i, j) in enumerate(combinations(range(4), 2))))
    table = prints.withColumn("distances", _pivot_distances()).withColumn("key", F.explode(keys))
    shared = table.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    table = written(table.join(shared, "key"), "keys")

    few = table.where(F.col("n") <= PAIRED)
    a, b = few.alias("a"), few.alias("b")
    apart = F.greatest(*(F.abs(F.col("a.distances")[k] - F.col("b.distances")[k]) for k in range(PIVOTS)))
    pairs = (a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.bits") < F.col("b.bits")))
             .where(apart <= max_bits)
             .where(F.bit_count(F.col("a.bits").bitwiseXOR(F.col("b.bits"))) <= max_bits)
             .select(F.col("a.doc_id").alias("a"), F.col("b.doc_id").alias("b")))

    changes = [0, *(1 << k for k in range(63)), -(1 << 63)]
    near = F.transform(F.array(*map(F.lit, changes)), lambda bit: F.col("bits").bitwiseXOR(bit))
    crowded = (table.where(F.col("n") > PAIRED).select("bits", "doc_id").distinct()
               .select("bits", "doc_id", F.explode(near).alias("value"))
               .groupBy("value").agg(F.collect_list(F.struct("bits", "doc_id")).alias("found"))
               .where(F.size("found") > 1))
    if max_bits == 2:
        first = F.element_at("found", 1)["doc_id"]
        stars = crowded.select(first.alias("a"), F.explode(F.slice("found", 2, 64)).alias("x")).select("a", F.col("x.doc_id").alias("b"))
    else:
        both = crowded.select("found", F.explode("found").alias("x")).select("x", F.explode("found").alias("y"))
        stars = (both.where(F.col("x.bits") < F.col("y.bits"))
                 .where(F.bit_count(F.col("x.bits").bitwiseXOR(F.col("y.bits"))) <= max_bits)
                 .select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")))
    return pairs.unionAll(stars)


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Fingerprint and near-duplicate component of every document.

    ``docs`` needs doc_id and text; other columns are ignored. Texts whose fingerprints differ in at
    most ``max_bits`` (0 to 2) are linked, and a component is all that links connect. Returns doc_id,
    fingerprint (16 hex digits), component_id (smallest doc_id in the component). Null, empty and
    blank texts have fingerprint zero and are linked with each other. Repeated rows stay, each with
    its result; rows without doc_id get one too, but never name a component that has another id.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits must be 0, 1 or 2")
    prepare(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", "text")
    prints = written(texts.mapInArrow(partial(_fingerprints, shingle_words=shingle_words), f"doc_id {kind}, bits bigint"), "prints")
    classes = written(prints.groupBy("bits").agg(F.min("doc_id").alias("doc_id")), "classes")
    parts = connected_components(_similar_pairs(classes, max_bits))
    named = (classes.join(parts, classes["doc_id"] == parts["node"], "left")
             .select("bits", F.coalesce("component", "doc_id").alias("component_id")))
    return prints.join(named, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate component of each of the corpus' documents."""
    return near_duplicates(read_table(spark, folder, "documents"))
