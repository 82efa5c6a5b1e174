"""Alignment of two tokenizers: which tokens of one cover the same bytes as which of the other.

Character offsets of the first tokenizer and spans of the second cut a text into tokens wherever a
token ends with a whole character. Tokens that share a character, as halves of a multibyte one or as
fallback bytes, are told apart by their own decoded bytes.
"""

from __future__ import annotations

import hashlib
import os
import re
import string
from collections.abc import Iterator
from functools import cache, partial
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.llm.common import prepare, read_table, written

BYTE_FILE = "byte_bpe_50k.json"       # byte-level tokenizer
PIECE_FILE = "piece_bpe_32k.model"    # piece tokenizer, which puts a blank before a text
KEPT_PARTS = 500_000                  # aligned parts that a process remembers at most
_BLANK = "▁"                     # stands for a blank in pieces

# Neither tokenizer has a token that reaches over a blank which follows something else than white space.
_CUT = re.compile(r"(?<=\S) (?!\Z)")
_OTHER_BLANKS = re.compile(r"\s ")
_MARKS = "".join(x for x in string.punctuation if x != "'")


def byte_level() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves, the other bytes for characters from 256 on.
    """
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


def _is_split(token: bytes) -> bool:
    """Whether a token holds only a part of a character."""
    try:
        token.decode()
    except UnicodeDecodeError:
        return True
    return False


def token_ends(spans: list[tuple[int, int]], tokens: list[bytes]) -> list[int]:
    """Byte at which each token ends, from ``spans`` (in bytes) that hold whole characters."""
    ends, at = [], 0
    for k, (begin, end) in enumerate(spans):
        shared = begin == end or k + 1 < len(spans) and spans[k + 1][0] < end
        at = at + len(tokens[k]) if shared else end
        ends.append(at)
    return ends


class Aligner:
    """Aligns texts part by part; parts between blanks come again and again and are remembered."""

    def __init__(self, byte_file: str, piece_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.first, self.second = Tokenizer.from_file(byte_file), SentencePieceProcessor(model_file=piece_file)
        self.first.encode_special_tokens = True
        values, shown = byte_level(), self.first.get_vocab(with_added_tokens=True)
        first = [b""] * (1 + max(shown.values()))
        for token, i in shown.items():
            first[i] = bytes(values.get(c, 0) for c in token)
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        second = [bytes([int(x[3:5], 16)]) if self.second.is_byte(i) else x.replace(_BLANK, " ").encode() for i, x in enumerate(pieces)]
        self.tokens = first, second
        self.sizes = [np.fromiter(map(len, x), np.int64, len(x)) for x in self.tokens]
        self.names = [b"%d%c" % (i, mark) for mark in b",|;" for x in self.tokens for i in range(len(x))]
        self.split = np.concatenate([[_is_split(x) for x in own] for own in self.tokens])
        self.whole = any(re.search(f"[^{_BLANK}]{_BLANK}", x) for x in pieces)  # a piece reaches over blanks
        self.letters = {b: c for c, b in values.items()}
        cut = self.first.pre_tokenizer
        # Whether a word and the marks after it each reach the tokenizer's model in one piece.
        self.direct = self.first.normalizer is None and cut is not None and (
            [x for x, _ in cut.pre_tokenize_str(" ab,.")] == [self.letters[32] + "ab", ",."])
        self.known: dict[str, int] = {}
        self.counts = np.zeros((0, 5), np.int64)  # tokens of both, groups, overlaps; 1 if the tokens give the part back
        self.groups: list[bytes] = []
        self.pairs: list[bytes] = []

    def _first_ids(self, texts: list[str]) -> list[list[int]]:
        """Ids by the first tokenizer; words of Latin letters skip all steps before the model."""
        found, rest, tokenize = [], [], self.first.model.tokenize
        for k, text in enumerate(texts):
            stem = text.rstrip(_MARKS)
            if self.direct and stem.isalpha() and (stem.isascii() or max(stem) < "\u0250"):
                word = " " + stem
                word = word.replace(" ", self.letters[32]) if stem.isascii() else word.encode().decode("latin-1").translate(self.letters)
                found.append([x.id for x in tokenize(word)] + [x.id for x in (tokenize(text[len(stem):]) if len(text) > len(stem) else ())])
            else:
                rest.append(k)
                found.append([])
        for k, x in zip(rest, self.first.encode_batch_fast([" " + texts[k] for k in rest], add_special_tokens=False), strict=True):
            found[k] = x.ids
        return found

    def _ends(self, texts: list[str]) -> Iterator[tuple[list[int], list[int]]]:
        """Ends of both tokenizers' tokens in each text, from character offsets and spans."""
        first = self.first.encode_batch([" " + x for x in texts], add_special_tokens=False)
        for text, a, b in zip(texts, first, self.second.encode(texts, return_type="proto", num_threads=1), strict=True):
            at = [0, *accumulate(len(c.encode()) for c in " " + text)]
            yield (token_ends([(at[x], at[y]) for x, y in a.offsets], [self.tokens[0][x] for x in a.ids]),
                   token_ends([(x.begin + 1, x.end + 1) for x in b.pieces], [self.tokens[1][x.id] for x in b.pieces]))

    def align(self, texts: list[str]) -> tuple[np.ndarray, list[bytes], list[bytes]]:
        """For each text: counts, groups, and pairs of ids with one entry for each overlap.

        A blank is put before each text. Texts are laid end to end. Every stretch between two ends of
        tokens then belongs to one token of each tokenizer, and is their overlap. The bytes of a token
        of whole characters are its span; spans are looked up for texts with other tokens.
        """
        encoded = [self._first_ids(texts), self.second.encode(texts, num_threads=1)]
        raw = [b" " + x.encode() for x in texts]
        whole = b"".join(raw)
        good = np.ones(len(texts), bool)
        for attempt in range(2):
            starts = np.concatenate(([0], np.cumsum(np.fromiter(map(len, raw), np.int64, len(raw)) * good))).astype(np.int64)
            bounds = [np.concatenate(([0], np.cumsum(np.fromiter(map(len, x), np.int64, len(x))))).astype(np.int64) for x in encoded]
            ids = [np.fromiter(chain.from_iterable(x), np.int64, y[-1]) for x, y in zip(encoded, bounds, strict=True)]
            ends = [np.cumsum(sizes[x]) for sizes, x in zip(self.sizes, ids, strict=True)]
            if attempt or all(np.array_equal(np.append(0, end)[first], starts) and b"".join(map(own.__getitem__, x.tolist())) == whole
                              for own, x, end, first in zip(self.tokens, ids, ends, bounds, strict=True)):
                break
            for k, x in enumerate(raw):  # some text isn't given back
                good[k] = all(b"".join(map(own.__getitem__, found[k])) == x for own, found in zip(self.tokens, encoded, strict=True))
            encoded = [[x if y else [] for x, y in zip(found, good.tolist(), strict=True)] for found in encoded]
        split = np.concatenate([np.searchsorted(first, np.flatnonzero(self.split[x + shift]), "right") - 1
                                for first, x, shift in zip(bounds, ids, (0, len(self.tokens[0])), strict=True)])
        split = np.unique(split).tolist()
        for k, found in zip(split, self._ends([texts[k] for k in split]), strict=True):
            for end, first, x in zip(ends, bounds, found, strict=True):
                end[first[k]:first[k + 1]] = starts[k] + np.array(x)
        stretches = np.union1d(*ends)
        a, b = (np.searchsorted(x, stretches) for x in ends)
        cuts = stretches[(ends[0][a] == stretches) & (ends[1][b] == stretches)]
        pairs = (ids[0][a] << 32 | ids[1][b]).astype("<i8").tobytes()
        own_cuts, own_stretches = np.searchsorted(cuts, starts, "right"), np.searchsorted(stretches, starts, "right")
        # Tokens by group, those of the first tokenizer before those of the second, each with the mark after it.
        group = np.concatenate([2 * np.searchsorted(cuts, x) + k for k, x in enumerate(ends)])
        order = np.argsort(group, kind="stable")
        group = group[order]
        last = np.append(group[1:] != group[:-1], True)[:len(group)]
        name = np.concatenate([ids[0], ids[1] + len(self.tokens[0])])[order] + np.where(last, 1 + group % 2, 0) * len(self.split)
        names = list(map(self.names.__getitem__, name.tolist()))
        counts = np.column_stack([np.diff(bounds[0]), np.diff(bounds[1]), np.diff(own_cuts), np.diff(own_stretches), good])
        return (counts, [b"".join(names[x:y]) for x, y in pairwise((bounds[0] + bounds[1]).tolist())],
                [pairs[x:y] for x, y in pairwise((8 * own_stretches).tolist())])

    def _parts(self, text: str) -> list[str]:
        if self.whole:
            return [text]
        plain = text[0] != " " and text[-1] != " " and not _OTHER_BLANKS.search(text)
        return text.split(" ") if plain else _CUT.split(text)

    def rows(self, texts: list[str | None]) -> Iterator[tuple]:
        """For each text: tokens of both, groups, overlaps, hash of the groups, pairs, overlaps of each pair."""
        parts = [self._parts(x) if x else [] for x in texts]
        new = list(set().union(*parts).difference(self.known))
        counts, groups, pairs = self.align(new)
        self.known.update(zip(new, range(len(self.groups), len(self.groups) + len(new)), strict=True))
        self.counts = np.concatenate([self.counts, counts])
        self.groups += groups
        self.pairs += pairs
        for text, own in zip(texts, parts, strict=True):
            which = list(map(self.known.__getitem__, own))
            counts = self.counts[which].sum(0) if own else self.counts[:0].sum(0)
            if counts[4] == len(own):
                groups, pairs = (b"".join(map(x.__getitem__, which)) for x in (self.groups, self.pairs))
            else:
                (counts,), (groups,), (pairs,) = self.align([text])
            pairs = np.sort(np.frombuffer(pairs, "<i8"))
            first = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1])[:len(pairs)])
            yield *counts[:4].tolist(), hashlib.sha256(groups[:-1]).hexdigest() if groups else "", pairs[first], np.diff(first, append=len(pairs))
        for part in new[max(KEPT_PARTS - len(self.groups) + len(new), 0):]:  # later, frequent parts are in
            del self.known[part]
        del self.groups[KEPT_PARTS:], self.pairs[KEPT_PARTS:]
        self.counts = self.counts[:KEPT_PARTS]


@cache
def _shared_aligner(byte_file: str, piece_file: str) -> Aligner:
    """The aligner of two files, kept with its parts for the next tasks of this process."""
    return Aligner(byte_file, piece_file)


def _align(batches: Iterator[pa.RecordBatch], byte_file: str, piece_file: str) -> Iterator[pa.RecordBatch]:
    aligner = _shared_aligner(byte_file, piece_file)
    kinds = [*[pa.int64()] * 4, pa.string(), pa.list_(pa.int64()), pa.list_(pa.int64())]
    for batch in batches:
        columns = list(zip(*aligner.rows(batch.column(1).to_pylist()), strict=True)) or [[]] * 7
        yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(x, k) for x, k in zip(columns, kinds, strict=True))],
                                         ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "links"])


def align_tokens(docs: DataFrame, byte_file: str | None = None, piece_file: str | None = None) -> DataFrame:
    """Both tokenizers' tokens of each of ``docs`` (doc_id, text), aligned by the bytes they cover.

    Groups are the shortest stretches at whose ends tokens of both end; links are pairs of tokens that
    share bytes. Returns doc_id, n_a, n_b, n_groups, n_links, groups_sha256 (of ``a1,a2|b1;a3|b2``, in
    order), pairs (the different pairs of ids that are linked, first id in the upper 32 bits) and links
    (how often each is). A text that is null or empty, or that the tokens of one tokenizer don't give
    back, has no tokens, no pairs and an empty hash. Every row gives one, also where rows are repeated.
    """
    prepare(docs.sparkSession)
    folder = "" if byte_file and piece_file else os.environ["TOKENIZER_DIR"]
    align = partial(_align, byte_file=byte_file or os.path.join(folder, BYTE_FILE), piece_file=piece_file or os.path.join(folder, PIECE_FILE))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        align, f"doc_id {kind}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, pairs array<bigint>, links array<bigint>")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """pair, documents that hold it linked, and whether no other pair of its first id is in more."""
    counts = written(aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("documents")), "pairs")
    first = F.shiftright("pair", 32).alias("first")
    most = counts.groupBy(first).agg(F.max("documents").alias("most"))
    return counts.select("pair", "documents", first).join(most, "first").select("pair", "documents", (F.col("documents") == F.col("most")).alias("best"))


def with_translations(aligned: DataFrame) -> DataFrame:
    """``aligned`` with how well its links agree with those of the whole corpus.

    n_best counts the links whose pair is in as many documents as any of its first id; count_sum adds
    up the documents of all links' pairs. Links meet the counts by pair, sorted on both sides, in a
    corpus of any size; adaptive execution splits pairs that very many documents have.
    """
    aligned = written(aligned.withColumn("_row", F.monotonically_increasing_id()), "aligned")
    counts = written(pair_counts(aligned), "counts")
    links = aligned.select("_row", F.explode(F.arrays_zip("pairs", "links")).alias("x")).select("_row", F.col("x.pairs").alias("pair"), "x.links")
    sums = links.join(counts.hint("merge"), "pair").groupBy("_row").agg(
        F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("n_best"), F.sum(F.col("links") * F.col("documents")).alias("count_sum"))
    return aligned.join(sums, "_row", "left").drop("_row").fillna(0, ["n_best", "count_sum"])


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two public tokenizers match in each of the corpus' documents."""
    return with_translations(align_tokens(read_table(spark, folder, "documents"))).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
