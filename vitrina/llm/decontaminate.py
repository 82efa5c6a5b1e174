"""Documents that hold benchmark items, exact or edited, found by embedding edit distance in Hamming space."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from vitrina.llm.common import prepare, read_table

MAX_EDITS = 0.2         # of the item's words: inserted, removed or replaced
WALKS = 2               # independent embeddings
SAMPLES = 24            # bit samples of each embedding
SAMPLED = 3             # symbols in a sample
ITEMS_PER_PASS = 20_000
_PAD = np.int64(-1)
_EDIT = 1 << 32
_WINDOWS = 1 << 15       # embedded at once

# ASCII letters in lower case, digits as they are, all else in ASCII as a blank.
_PLAIN = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in bytes(range(256)).lower())


def plain_words(text: str | None) -> list[bytes]:
    """The text's words without case and ASCII punctuation."""
    return (text or "").lower().encode("utf-8", "replace").translate(_PLAIN).split()


def _ids(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(hash, words), np.int64, len(words))


def _pairs(ids: np.ndarray) -> np.ndarray:
    """A slot from 0 to 2**20 - 1 for every two words in a row."""
    mixed = (ids[:-1].view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) ^ ids[1:].view(np.uint64)
    return ((mixed * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(44)).astype(np.int64)


def edits_allowed(n: int) -> int:
    return int(MAX_EDITS * n)


def embed(symbols: np.ndarray, starts: np.ndarray, steps: int, walk: int) -> np.ndarray:
    """Random-walk embedding of the runs of ``symbols`` that begin at ``starts``, a row of each.

    At each step the current symbol is written, and a random function of step and symbol decides
    whether to go on to the next one. Two runs a few edits apart fall into step again after each
    edit, and so differ in few places: their edit distance has become a Hamming distance.
    """
    at, out = starts.copy(), np.empty((steps, len(starts)), np.uint64)
    factors = np.random.default_rng(walk).integers(1 << 62, size=steps, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    for j, factor in enumerate(factors):
        out[j] = symbols[at]
        mixed = (out[j] ^ factor) * np.uint64(0x9E3779B97F4A7C15)
        at += ((mixed ^ (mixed >> np.uint64(32))) * factor >> np.uint64(63)).astype(np.int64)
    return out


def signatures(symbols: np.ndarray, starts: np.ndarray, n: int) -> Iterator[np.ndarray]:
    """For each bit sample, a hash of the sampled symbols of every run of ``n`` symbols.

    A walk takes two steps a symbol on average, so most of its first 1.5 n steps are within the run.
    """
    for walk in range(WALKS):
        steps = n + n // 2
        rows = embed(symbols, starts, steps, walk)
        for sample in np.random.default_rng((walk, n)).integers(0, steps, (SAMPLES, SAMPLED)):
            mixed = np.zeros(len(starts), np.uint64)
            for place in sample:
                mixed = (mixed ^ rows[place]) * np.uint64(0xD6E8FEB86659FD93)
                mixed ^= mixed >> np.uint64(29)
            yield mixed


def closest(item: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """Fewest edits from ``item`` to any run of words in ``text``, and where the run begins and ends."""
    columns = np.arange(len(text) + 1)
    best = columns.copy()  # an edit counts _EDIT, and the run's begin is added
    for word in item:
        row = best + _EDIT
        row[1:] = np.minimum(row[1:], best[:-1] + _EDIT * (text != word))
        best = np.minimum.accumulate(row - _EDIT * columns) + _EDIT * columns
    end = int((best // _EDIT).argmin())
    return int(best[end] // _EDIT), int(best[end] % _EDIT), end


def window_size(n: int) -> int:
    """Words in the windows that are held against items of ``n`` words: 1, 2, 3, ... in steps of a quarter."""
    size = 1
    while (more := max(size + 1, size * 5 // 4)) <= n:
        size = more
    return size


@dataclass
class Sized:
    """Items with windows of one size."""
    shared: int                # pairs of words that a window within the edits shares with its item
    items: list[int]
    known: list[tuple[np.ndarray, np.ndarray]]  # for each bit sample, sorted signatures and their items


class Items:
    """Search for a set of items in texts."""

    def __init__(self, items: list[tuple[int, str]]):
        self.keys = [key for key, _ in items]
        self.words = [_ids(plain_words(text)) for _, text in items]
        self.marks = np.zeros(1 << 20, bool)
        self.sizes: dict[int, Sized] = {}
        by_size: dict[int, list[int]] = {}
        for item, ids in enumerate(self.words):
            if len(ids):
                self.marks[_pairs(ids)] = True
                by_size.setdefault(window_size(len(ids)), []).append(item)
        for n, found in sorted(by_size.items()):
            # Each edit breaks two pairs at most, and all may be in the window.
            shared = min(n - 1 - 2 * edits_allowed(len(self.words[k])) for k in found)
            runs = np.concatenate([np.append(self.words[k], np.full(2 * n, _PAD)) for k in found]).view(np.uint64)
            starts = np.cumsum([0, *(len(self.words[k]) + 2 * n for k in found[:-1])])
            known = []
            for column in signatures(runs, starts, n):
                order = np.argsort(column, kind="stable")
                known.append((column[order], np.array(found)[order]))
            self.sizes[n] = Sized(shared, found, known)

    def _alike(self, ids: np.ndarray, starts: np.ndarray, item: int) -> list[int]:
        """The ``starts`` around which enough words are the item's: all but the edited ones."""
        sought = self.words[item]
        more = edits_allowed(len(sought))
        own = np.concatenate(([0], np.cumsum(np.isin(ids, sought)))) if len(starts) * len(sought) > len(ids) else None
        first, end = np.maximum(starts - more, 0), np.minimum(starts + len(sought) + more, len(ids))
        if own is None:
            around = ids[np.minimum(first[:, None] + np.arange(len(sought) + 2 * more), len(ids) - 1)]
            return starts[np.isin(around, sought).sum(axis=1) >= len(sought) - more].tolist()
        return starts[own[end] - own[first] >= len(sought) - more].tolist()

    def search(self, texts: list[str | None]) -> list[tuple[int, int, int, int, int]]:
        """(text, item, first word, words, edits) for every item that a text holds, at its best place."""
        words = [_ids(plain_words(text)) for text in texts]
        bounds = np.cumsum([0, *(len(x) + 1 for x in words)])
        tail = np.full(2 * max(self.sizes, default=0) + 2, _PAD)
        ids = np.concatenate([y for x in words for y in (x, [_PAD])] + [tail])
        sums = np.concatenate(([0], np.cumsum(self.marks[_pairs(ids)])))
        met: dict[int, set[int]] = {}
        for n, size in self.sizes.items():
            last = bounds[-1]
            starts = np.flatnonzero(sums[n - 1:last + n - 1] - sums[:last] >= size.shared)
            for k in range(0, len(starts), _WINDOWS):
                part = starts[k:k + _WINDOWS]
                for column, (known, items) in zip(signatures(ids.view(np.uint64), part, n), size.known, strict=True):
                    low, high = np.searchsorted(known, column, "left"), np.searchsorted(known, column, "right")
                    for w in np.flatnonzero(high > low):
                        for item in items[low[w]:high[w]]:
                            met.setdefault(int(item), set()).add(int(part[w]))
        pairs = [(start, item) for item, starts in met.items() for start in self._alike(ids, np.array(sorted(starts)), item)]
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for start, item in sorted(pairs):
            text = int(np.searchsorted(bounds, start, "right")) - 1
            sought, at = self.words[item], start - int(bounds[text])
            more = edits_allowed(len(sought))
            edits, begin, _ = best.get((text, item), (more + 1, -1, 0))
            if edits == 0 or edits <= more and begin < at <= begin + more:
                continue
            if np.array_equal(words[text][at:at + len(sought)], sought):
                best[text, item] = (0, at, len(sought))
                continue
            first = max(0, at - more)
            near = words[text][first:at + len(sought) + more]
            there = set(near.tolist())
            if sum(word not in there for word in sought.tolist()) > more:  # each missing word is an edit
                continue
            found, begin, end = closest(sought, near)
            if found < edits:
                best[text, item] = (found, first + begin, end - begin)
        return [(text, self.keys[item], begin, n, edits) for (text, item), (edits, begin, n) in sorted(best.items())]


def _search(batches: Iterator[pa.RecordBatch], items: list[tuple[int, str]], kind: pa.DataType) -> Iterator[pa.RecordBatch]:
    search = Items(items)  # word ids are hashes of this process
    for batch in batches:
        rows = [(batch.column(0)[text].as_py(), *found) for text, *found in search.search(batch.column(1).to_pylist())]
        kinds = [kind, pa.int64(), pa.int64(), pa.int64(), pa.int64()]
        columns = zip(*rows, strict=True) if rows else [[]] * 5
        yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(columns, kinds, strict=True)],
                                         ["doc_id", "item_id", "first_word", "n_words", "edits"])


def contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The benchmark items that documents hold, with at most a fifth of the item's words edited.

    ``docs`` needs doc_id and text, ``items`` item_id and text. Case and punctuation don't count. A
    window of an item's length is looked at if it has enough word pairs of the items to be within
    the edits; it meets an item if their embeddings agree in one of the bit samples, and the exact
    edit distance decides. Returns doc_id, item_id, first_word, n_words and edits, one row for each
    document and item. Null and empty texts hold nothing and are held by nothing. The items go to
    every task, ``ITEMS_PER_PASS`` in each pass over the documents.
    """
    from pyspark.sql.pandas.types import to_arrow_type

    prepare(docs.sparkSession)
    field = docs.schema["doc_id"].dataType
    schema = f"doc_id {field.simpleString()}, item_id bigint, first_word bigint, n_words bigint, edits bigint"
    rows = ((x["item_id"], x["text"]) for x in items.where("text IS NOT NULL").select("item_id", "text").toLocalIterator())
    found = None
    while part := list(islice(rows, ITEMS_PER_PASS)):
        held = docs.select("doc_id", "text").mapInArrow(partial(_search, items=part, kind=to_arrow_type(field)), schema)
        found = held if found is None else found.unionAll(held)
    return docs.sparkSession.createDataFrame([], schema) if found is None else found


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items held by the corpus' documents."""
    return contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
