"""Text that a corpus holds more than once: every window of a fixed length that also starts elsewhere.

Sorting the suffixes of a corpus by their first ``depth`` symbols puts equal windows next to each
other. Here the sort is a radix sort whose groups are all that matters: in each pass, suffixes are
dealt by one more digit, and those alone in their group leave. Neighbouring suffixes go through the
first passes together, as a run:

1. The digit is a short gram that the window holds, the one with the smallest hash. Windows with
   equal symbols pick the same gram, and a run is the suffixes in a row that share theirs.
2. The digit is the whole run. Copies of a run share all their windows.
3. Runs that share the gram but differ elsewhere, one of each kind, are cut into smaller and smaller
   blocks of windows, down to single ones. Equal blocks share all their windows, and one of them goes
   on. A block leaves if no other has the stretch that all its windows cover: they are unique then.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.llm.common import prepare, read_table, written

_CHUNK = 1 << 21          # windows looked at together
_BASE = 0x9E3779B97F4A7C15
_U = np.uint64


@dataclass(frozen=True)
class Windows:
    """What a window is: ``depth`` bytes or words, dealt first by a gram of ``gram`` of them.

    ``blocks`` are the numbers of windows that runs are cut into, down to 1 and below ``depth``.
    """
    depth: int
    gram: int
    words: bool
    blocks: tuple[int, ...]


BYTES = Windows(depth=400, gram=32, words=False, blocks=(64, 8, 1))
WORDS = Windows(depth=20, gram=5, words=True, blocks=(1,))

_BYTE_VALUES = np.array([xxhash.xxh64_intdigest(bytes([b])) for b in range(256)], np.uint64)


def symbols(text: str | None, kind: Windows) -> np.ndarray:
    """A 64-bit value for every byte or word of a text."""
    raw = (text or "").encode("utf-8", "replace")
    if kind.words:
        words = raw.split()
        return np.fromiter(map(xxhash.xxh64_intdigest, words, repeat(0)), np.uint64, len(words))
    return _BYTE_VALUES[np.frombuffer(raw, np.uint8)]


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> _U(31))) * _U(0xBF58476D1CE4E5B9)
    return x ^ (x >> _U(29))


class Hashes:
    """Hashes of any stretch of a sequence, from sums over its beginnings."""

    _powers = np.ones(1, np.uint64)
    _inverses = np.ones(1, np.uint64)

    def __init__(self, values: np.ndarray):
        if len(Hashes._powers) <= len(values):
            n = len(values) + 1 + len(values) // 2
            for name, base in (("_powers", _BASE), ("_inverses", pow(_BASE, -1, 1 << 64))):
                factors = np.full(n, base, np.uint64)
                factors[0] = 1
                setattr(Hashes, name, np.cumprod(factors))
        self.sums = np.concatenate(([_U(0)], np.cumsum(values * self._powers[:len(values)], dtype=np.uint64)))

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mix((self.sums[end] - self.sums[start]) * self._inverses[start])


def runs(values: np.ndarray, kind: Windows) -> Iterator[tuple[np.ndarray, ...]]:
    """start, number of windows, place of the gram, and hashes of gram and run, for every run."""
    for begin in range(0, len(values) - kind.depth + 1, _CHUNK):
        part = values[begin:begin + _CHUNK + kind.depth - 1]
        hashes = Hashes(part)
        grams = np.arange(len(part) - kind.gram + 1)
        hashed = hashes.of(grams, grams + kind.gram)
        # The smallest hash, and the first of equal ones, in each window: by doubling.
        least, width, wanted = (hashed & _U(0xFFFFFFFF00000000)) | grams.astype(np.uint64), 1, kind.depth - kind.gram + 1
        while width < wanted:
            step = min(width, wanted - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        place = (least & _U(0xFFFFFFFF)).astype(np.int64)
        starts = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1])))
        n = np.diff(np.append(starts, len(place)))
        at = place[starts]
        yield starts + begin, n, at - starts, hashed[at], hashes.of(starts, starts + n - 1 + kind.depth)


def _runs(batches: Iterator[pa.RecordBatch], kind: Windows) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "twin", "start", "n", "place", "gram", "run"]
    types = [None, None, pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64()]
    for batch in batches:
        rows, found = [], []
        for k, text in enumerate(batch.column(2)):
            for run in runs(symbols(text.as_py(), kind), kind):
                rows.append(np.full(len(run[0]), k))
                found.append((*run[:3], run[3].view(np.int64), run[4].view(np.int64)))
        if rows:
            rows = pa.array(np.concatenate(rows))
            columns = [batch.column(0).take(rows), batch.column(1).take(rows),
                       *(pa.array(np.concatenate(x), t) for x, t in zip(zip(*found, strict=True), types[2:], strict=True))]
            yield pa.RecordBatch.from_arrays(columns, names)


def _hashed(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the stretches of ``values`` from each ``start`` up to its ``end``."""
    out, order = np.empty(len(start), np.uint64), np.argsort(start, kind="stable")
    longest = int((end - start).max(initial=0))
    for k in range(0, len(values), _CHUNK):
        mine = order[np.searchsorted(start[order], k):np.searchsorted(start[order], k + _CHUNK)]
        if len(mine):
            out[mine] = Hashes(values[k:k + _CHUNK + longest]).of(start[mine] - k, end[mine] - k)
    return out


def _blocks(batches: Iterator[pa.RecordBatch], kind: Windows, size: int) -> Iterator[pa.RecordBatch]:
    """The runs listed beside each text, cut into blocks of up to ``size`` windows.

    Cuts are where the gram's place in the window is a multiple of ``size``, so that they agree in
    all runs of a gram. ``whole`` is a hash of all that a block's windows cover, and ``core`` one of
    the stretch that every window of such a block covers, also where the run has only some of them.
    """
    for batch in batches:
        rows, found = [], []
        for k, (text, listed) in enumerate(zip(batch.column(2), batch.column(3), strict=True)):
            values, listed = symbols(text.as_py(), kind), listed.values
            start, n, place, gram, run = (listed.field(x).to_numpy().astype(np.int64) for x in ("start", "n", "place", "gram", "run"))
            last = place - n + 1  # place of the gram in the run's last window
            cuts = place // size - last // size + 1
            which = np.repeat(np.arange(len(start)), cuts)
            block = (place // size)[which] - np.arange(len(which)) + np.repeat(np.cumsum(cuts) - cuts, cuts)
            high, low = np.minimum(place[which], block * size + size - 1), np.maximum(last[which], block * size)
            at_gram = (start + place)[which]
            whole = _hashed(values, at_gram - high, at_gram - low + kind.depth) ^ _mix((high * kind.depth + low).astype(np.uint64))
            core = whole if size == 1 else _hashed(
                values, at_gram - block * size, at_gram - block * size - size + 1 + kind.depth) ^ _mix(block.astype(np.uint64))
            rows.append(np.full(len(which), k))
            found.append((at_gram - high, high - low + 1, high, gram[which], run[which], whole.view(np.int64), core.view(np.int64)))
        if rows:
            rows = pa.array(np.concatenate(rows))
            columns = [batch.column(0).take(rows), batch.column(1).take(rows), *(pa.array(np.concatenate(x)) for x in zip(*found, strict=True))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "twin", "start", "n", "place", "gram", "run", "whole", "core"])


def _shared(df: DataFrame, *keys: str) -> DataFrame:
    """The rows of ``df`` whose ``keys`` another row has too.

    The keys are written first. The join then reads both sides as they are, and adaptive execution
    can split the rows of a frequent key over many tasks.
    """
    several = df.groupBy(*keys).agg(F.count("*").alias("rows")).where("rows > 1").select(*keys)
    return df.join(written(several, "shared"), list(keys), "left_semi")


def _repeated_blocks(docs: DataFrame, different: DataFrame, kind: Windows, keep_first: bool) -> DataFrame:
    """gram, run and blocks (place, n): windows of ``different`` runs that another of them has too."""
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    left = _shared(different, "gram").select("gram", "run", "n", "place", "first.*")
    repeated = None
    for size in kind.blocks:
        listed = left.groupBy(F.col("doc_id").alias("id"), F.col("twin").alias("its_twin")).agg(
            F.collect_list(F.struct("start", "n", "place", "gram", "run")).alias("listed"))
        blocks = docs.join(listed, docs["doc_id"].eqNullSafe(listed["id"]) & (docs["twin"] == listed["its_twin"])).select(
            "doc_id", "twin", "text", "listed").mapInArrow(
                partial(_blocks, kind=kind, size=size),
                f"doc_id {doc_id}, twin int, start bigint, n bigint, place bigint, gram bigint, run bigint, whole bigint, core bigint")
        blocks = written(blocks if size > 1 else blocks.drop("core"), "blocks")
        one = ["doc_id", "start", "twin"] + ["n", "place", "run"] * (size > 1)
        groups = blocks.groupBy("gram", "whole").agg(
            F.count("*").alias("equal"), F.min(F.struct(*one)).alias("one"), *[F.first("core").alias("core")] * (size > 1))
        groups = written(groups if size > 1 else groups.where("equal > 1"), "equal")
        again = blocks.join(groups.where("equal > 1").select("gram", "whole", "one"), ["gram", "whole"])
        if keep_first:
            again = again.where("NOT (doc_id <=> one.doc_id AND start = one.start)")
        again = again.select("gram", "run", "place", "n")
        repeated = again if repeated is None else repeated.unionAll(again)
        if size > 1:
            left = _shared(groups, "gram", "core").select("gram", "one.*")
    return repeated.groupBy("gram", "run").agg(F.collect_set(F.struct("place", "n")).alias("blocks"))


def repeated_spans(docs: DataFrame, kind: Windows, keep_first: bool) -> DataFrame:
    """doc_id, twin and spans (start, end) of the windows in ``docs`` (doc_id, twin, text) found elsewhere too.

    With ``keep_first``, the first occurrence of a window (smallest doc_id, then start) doesn't count
    as repeated. Spans are symbols from start up to end; they may overlap.
    """
    identity = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, twin int"
    found = written(docs.select("doc_id", "twin", "text").mapInArrow(
        partial(_runs, kind=kind), f"{identity}, start bigint, n int, place int, gram bigint, run bigint"), "runs")
    found = written(_shared(found, "gram"), "runs", instead_of=found)

    first = F.min(F.struct("doc_id", "start", "twin"))
    different = written(found.groupBy("gram", "run", "n", "place").agg(F.count("*").alias("copies"), first.alias("first")), "different")
    blocks = _repeated_blocks(docs, different, kind, keep_first)
    known = written(different.join(blocks, ["gram", "run"], "left").where("copies > 1 OR blocks IS NOT NULL").select(
        "gram", "run", "copies", "first", "blocks"), "known", instead_of=different)

    own = F.struct("doc_id", "start", "twin").eqNullSafe(F.col("first")) if keep_first else F.col("copies") == 1
    whole = F.array(F.struct(F.col("start"), (F.col("start") + F.col("n") - 1 + kind.depth).alias("end")))
    begin = F.col("start") + F.col("place")
    some = F.transform("blocks", lambda x: F.struct(
        (begin - x["place"]).alias("start"), (begin - x["place"] + x["n"] - 1 + kind.depth).alias("end")))
    spans = found.join(known, ["gram", "run"]).select("doc_id", "twin", F.when(own, some).otherwise(whole).alias("spans"))
    return spans.where("spans IS NOT NULL").groupBy("doc_id", "twin").agg(F.flatten(F.collect_list("spans")).alias("spans"))


def _covered(spans: pa.Scalar, n: int) -> np.ndarray:
    """For each of n symbols, whether a span covers it."""
    change = np.zeros(n + 1, np.int64)
    if spans.is_valid:
        np.add.at(change, np.minimum(spans.values.field("start").to_numpy(), n), 1)
        np.add.at(change, np.minimum(spans.values.field("end").to_numpy(), n), -1)
    return np.cumsum(change[:-1]) > 0


def _cut(batches: Iterator[pa.RecordBatch], words: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, spans in zip(batch.column(2), batch.column(3), strict=True):
            text = text.as_py()
            raw = (text or "").encode("utf-8", "replace")
            parts = raw.split() if words else np.frombuffer(raw, np.uint8)
            gone = _covered(spans, len(parts))
            n = int(gone.sum())
            if words:
                kept = b" ".join(x for x, y in zip(parts, gone.tolist(), strict=True) if not y) if n else b" ".join(parts)
            else:
                kept = parts[~gone].tobytes() if n else raw
            rest = text if not n else kept.decode("utf-8", "ignore")
            runs_ = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
            rows.append((len(parts), n, runs_, hashlib.sha256(kept).hexdigest(), rest))
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()]
        columns = zip(*rows, strict=True) if rows else [[]] * 5
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *(pa.array(x, k) for x, k in zip(columns, kinds, strict=True))],
                                         ["doc_id", "twin", "n_symbols", "n_removed", "n_spans", "kept_sha256", "text"])


def remove_repeats(docs: DataFrame, kind: Windows, keep_first: bool) -> DataFrame:
    """``docs`` (doc_id, text) without the windows that the corpus holds elsewhere, or earlier, too.

    Returns doc_id, twin (a hash of the text it had), n_symbols (bytes or words before), n_removed, n_spans (removed stretches),
    kept_sha256 (of the kept bytes, or of the kept words joined by one space) and text: as it was if
    nothing went, else what is left. Null, empty and short texts lose nothing. Rows repeated in full
    are copies of each other; with ``keep_first`` neither is earlier, and both stay. Rows without
    doc_id stay whole, but their text counts for the others.
    """
    prepare(docs.sparkSession)
    docs = docs.select("doc_id", "text", F.hash("text").alias("twin"))
    spans = repeated_spans(docs, kind, keep_first)
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.join(spans, ["doc_id", "twin"], "left").select("doc_id", "twin", "text", "spans").mapInArrow(
        partial(_cut, words=kind.words),
        f"doc_id {doc_id}, twin int, n_symbols bigint, n_removed bigint, n_spans bigint, kept_sha256 string, text string")


def without_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each of the corpus' documents without 400-byte strings found twice."""
    return remove_repeats(read_table(spark, folder, "documents"), BYTES, keep_first=False).select(
        "doc_id", F.col("n_symbols").alias("n_bytes"), "n_removed", "n_spans", "kept_sha256")


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each of the corpus' documents without 20-word passages found earlier."""
    return remove_repeats(read_table(spark, folder, "documents"), WORDS, keep_first=True).select(
        "doc_id", F.col("n_symbols").alias("n_words"), "n_removed", "kept_sha256")
