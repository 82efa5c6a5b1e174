"""Packing of tokenized documents into training sequences by minimum bin slack."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrina.llm.common import prepare, read_table, written
from vitrina.llm.tokens import default_tokenizer, shared_tokenizer

CAPACITY = 2048
END = 0                 # id that ends each document
ROWS_PER_GROUP = 1000   # pieces of one length that are numbered together


def _cut(batches: Iterator[pa.RecordBatch], path: str, capacity: int, kind: pa.DataType) -> Iterator[pa.RecordBatch]:
    tokenizer, end = shared_tokenizer(path, special=True), np.array([END], "<u4").tobytes()
    for batch in batches:
        rows: list[tuple] = []
        for doc_id, ids in zip(batch.column(0), tokenizer.encode(batch.column(1).to_pylist()), strict=True):
            ids += end
            for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                part = ids[at:at + 4 * capacity]
                rows.append((doc_id.as_py(), piece, at // 4, len(part) // 4, zlib.crc32(part), part))
        kinds = [kind, pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        columns = zip(*rows, strict=True) if rows else [[]] * 6
        yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(columns, kinds, strict=True)],
                                         ["doc_id", "piece", "start", "length", "ids_crc32", "ids"])


def token_pieces(docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """The documents' token ids, each ended by id 0, cut only where longer than ``capacity``.

    Returns doc_id, piece, start, length, ids_crc32 and ids (little-endian 32-bit). A null or empty
    text is the one id 0. The name of a special token in a text is that token. Every row of ``docs`` (doc_id, text) gives its own pieces.
    """
    from pyspark.sql.pandas.types import to_arrow_type

    prepare(docs.sparkSession)
    field = docs.schema["doc_id"].dataType
    cut = partial(_cut, path=tokenizer or default_tokenizer(), capacity=capacity, kind=to_arrow_type(field))
    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {field.simpleString()}, piece int, start bigint, length bigint, ids_crc32 bigint, ids binary")


def fullest(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """The lengths, with their numbers, that leave the least of ``capacity`` free.

    The longest length always takes part, so that no long piece is left to the end. ``reach`` has a
    bit for each sum that the lengths so far can make; the search stops once a sum fills the bin.
    """
    longest = max(counts)
    room = capacity - longest
    reach, steps = 1, []
    for length in sorted(counts, reverse=True):
        left = counts[length] - (length == longest)
        take = 1
        while left > 0 and take * length <= room and not reach >> room & 1:
            n = min(take, left)
            steps.append((length, n, reach))
            reach |= (reach << n * length) & ((2 << room) - 1)
            left -= n
            take *= 2
    total = reach.bit_length() - 1
    used = {longest: 1}
    for length, n, before in reversed(steps):
        if not before >> total & 1:
            used[length] = used.get(length, 0) + n
            total -= n * length
    return used


def fill_bins(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[dict[int, int], int]]:
    """Fillings of a bin, each with the number of bins that get it, until no piece is left.

    Works on the number of pieces of each length, so the time taken depends on the lengths only. A
    filling is used again for as long as the pieces last: the fullest one stays the fullest.
    """
    counts = {length: n for length, n in counts.items() if n}
    bins = []
    while counts:
        used = fullest(counts, capacity)
        times = min(counts[length] // n for length, n in used.items())
        bins.append((used, times))
        for length, n in used.items():
            counts[length] -= n * times
            if not counts[length]:
                del counts[length]
    return bins


def _places(bins: list[tuple[dict[int, int], int]]) -> list[tuple]:
    """For each length, which of its pieces (first to last) go to which sequences and where there."""
    places, taken, sequence = [], {}, 0
    for used, times in bins:
        offset = 0
        for length, n in used.items():
            first = taken.get(length, 0)
            taken[length] = first + n * times
            places.append((length, first, taken[length], n, sequence, offset))
            offset += n * length
        sequence += times
    return places


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with sequence_id and offset: where each goes, in as few sequences as found.

    Needs doc_id, piece and length (1 to ``capacity``); other columns stay. Pieces of one length are
    numbered in groups of bounded size, each number belongs to a place in a filling, and so no task
    holds all pieces of a length. The places are a few for each length, however many pieces there
    are, and are broadcast. An empty table gives an empty one.
    """
    spark = pieces.sparkSession
    groups = 1 + pieces.count() // ROWS_PER_GROUP
    pieces = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    sizes = written(pieces.groupBy("length", "_group").agg(F.count("*").alias("n")), "lengths")
    counts = {x["length"]: x["n"] for x in sizes.groupBy("length").agg(F.sum("n").alias("n")).toLocalIterator()}
    if any(not 1 <= x <= capacity for x in counts):
        raise ValueError(f"pieces must have 1 to {capacity} tokens")
    places = spark.createDataFrame(_places(fill_bins(counts, capacity)),
                                   "_length bigint, _first bigint, _end bigint, _each bigint, _sequence bigint, _offset bigint")
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("length", "_group", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_base"))
    order = Window.partitionBy("length", "_group").orderBy("doc_id", "piece")
    numbered = (pieces.withColumn("_number", F.row_number().over(order) - 1).join(bases, ["length", "_group"])
                .withColumn("_number", F.col("_number") + F.col("_base")))
    placed = numbered.join(F.broadcast(places), F.expr("length = _length AND _number >= _first AND _number < _end"))
    return placed.select(*(x for x in pieces.columns if x != "_group"),
                         F.expr("_sequence + (_number - _first) div _each").alias("sequence_id"),
                         F.expr("_offset + (_number - _first) % _each * length").alias("offset"))


def packed_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Place of each of the corpus' documents in training sequences of 2048 tokens."""
    pieces = token_pieces(read_table(spark, folder, "documents"), tokenizer)
    return pack(written(pieces.drop("ids"), "pieces"))
