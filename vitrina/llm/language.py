"""Language of each document by rank-order profiles of its n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.llm.common import prepare, read_table

SAMPLE_PER_LANGUAGE = 2000  # most labelled documents read for a language's profile
PROFILE = 400               # n-grams in a profile, most frequent first
UNKNOWN = "und"
FOLDS = 5

_BITS = 21                  # a code point fits in 21 bits, three fit in one integer
_CHUNK = 1 << 20


def _letters() -> np.ndarray:
    """For each code point, its lower-case form if it is a letter, else 0."""
    table = np.zeros(0x110000, np.uint32)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            table[code] = ord(low) if len(low := char.lower()) == 1 else code
    return table


_TABLE: list[np.ndarray] = []


def ngram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of one to three characters in a text, as integers, with their counts.

    Letters are lower-cased; every run of other characters counts as one blank, which n-grams may
    begin or end with but not hold in the middle.
    """
    if not _TABLE:
        _TABLE.append(_letters())
    found: list[tuple[np.ndarray, np.ndarray]] = []
    text = text or ""
    for k in range(0, len(text), _CHUNK):
        raw = np.frombuffer(text[k:k + _CHUNK].encode("utf-32-le", "replace"), np.uint32)
        codes = np.concatenate(([0], _TABLE[0][np.minimum(raw, 0x10FFFF)], [0])).astype(np.int64)
        codes = codes[np.concatenate(([True], (codes[1:] > 0) | (codes[:-1] > 0)))]
        if len(codes) < 3:
            continue
        two = (codes[:-1] << _BITS) | codes[1:]
        three = (two[:-1] << _BITS) | codes[2:]
        # Marks keep n-grams of different lengths apart where they begin with a blank.
        grams = np.concatenate((codes[codes > 0], two | (1 << 62), three[codes[1:-1] > 0]))
        found.append(np.unique(grams, return_counts=True))
    if len(found) == 1:
        return found[0]
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    grams, where = np.unique(np.concatenate([g for g, _ in found]), return_inverse=True)
    return grams, np.bincount(where, np.concatenate([c for _, c in found])).astype(np.int64)


def ranked(grams: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` most frequent n-grams, most frequent first; ties by the n-gram itself."""
    return grams[np.argsort(-counts, kind="stable")[:size]]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, gram, n) for the texts of each batch."""
    for batch in batches:
        table = pa.Table.from_batches([batch])
        for lang in table.column("lang").unique():
            texts = table.filter(pa.compute.equal(table.column("lang"), lang)).column("text")
            parts = [ngram_counts(x.as_py()) for x in texts]
            grams, where = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
            n = np.bincount(where, np.concatenate([c for _, c in parts]), len(grams)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array([lang.as_py()] * len(grams), pa.string()), pa.array(grams), pa.array(n)],
                                             ["lang", "gram", "n"])


def learn_profiles(docs: DataFrame, sample: int = SAMPLE_PER_LANGUAGE, size: int = PROFILE) -> dict[str, np.ndarray]:
    """Most frequent n-grams of each language in ``docs`` (doc_id, text, lang), in order.

    Reads at most ``sample`` whole texts of each language, picked by a hash of doc_id.
    """
    prepare(docs.sparkSession)
    from pyspark.sql import Window

    labelled = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "lang", F.xxhash64("doc_id").alias("hash"))
    # Twice the sample, by the lowest hashes: what is ranked stays small, however common a language is.
    shares = labelled.groupBy("lang").agg((2 * sample / F.count("*")).alias("share"))
    picked = (labelled.join(F.broadcast(shares), "lang").where(F.col("hash") / 2.0 ** 64 + 0.5 <= F.col("share"))
              .withColumn("at", F.row_number().over(Window.partitionBy("lang").orderBy("hash", "doc_id")))
              .where(F.col("at") <= sample).select("doc_id").distinct())
    texts = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "text", "lang").join(picked, "doc_id", "left_semi")
    counts = texts.select("lang", "text").mapInArrow(_count, "lang string, gram bigint, n bigint")
    best = (counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
            .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram")))
            .where(F.col("rank") <= size).toPandas())
    return {lang: rows.sort_values("rank")["gram"].to_numpy() for lang, rows in best.groupby("lang")}


class Profiles:
    """Out-of-place distances from a text's profile to those of the languages."""

    def __init__(self, profiles: dict[str, np.ndarray], size: int = PROFILE):
        self.langs, self.size = sorted(profiles), size
        self.grams = np.unique(np.concatenate([*profiles.values(), np.zeros(0, np.int64)]))
        self.ranks = np.full((len(self.grams) + 1, len(self.langs)), -1, np.int64)
        for k, lang in enumerate(self.langs):
            self.ranks[np.searchsorted(self.grams, profiles[lang]), k] = np.arange(len(profiles[lang]))

    def predict(self, text: str | None) -> tuple[str, float]:
        """The nearest language, and how near it is: 1 for the same order, 0 for nothing shared."""
        grams = ranked(*ngram_counts(text), self.size)
        if not len(grams) or not self.langs:
            return UNKNOWN, 0.0
        at = np.minimum(np.searchsorted(self.grams, grams), len(self.grams) - 1)
        ranks = self.ranks[np.where(self.grams[at] == grams, at, len(self.grams))]
        places = np.where(ranks < 0, self.size, np.abs(ranks - np.arange(len(grams))[:, None]))
        far = places.sum(axis=0)
        best = int(far.argmin())
        return self.langs[best], float(1 - far[best] / (self.size * len(grams)))


def _predict(batches: Iterator[pa.RecordBatch], profiles: Profiles) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [profiles.predict(x.as_py()) for x in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([x for x, _ in found], pa.string()),
                                          pa.array([x for _, x in found], pa.float64())], ["doc_id", "lang_pred", "score"])


def identify(docs: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) of every document, from its whole text alone.

    A null text, or one without a letter, is ``und`` with score 0. Every row gets its own result.
    """
    prepare(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(partial(_predict, profiles=Profiles(profiles)),
                                                    f"doc_id {kind}, lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each of the corpus' documents, learned from four fifths of the labelled ones."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0, F.lit(False))
    found = identify(docs, learn_profiles(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
