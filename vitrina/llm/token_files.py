"""Flat token files: written from documents, and measured again by a scan for separators."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrina.llm.common import prepare, read_table, reading_tasks, scratch_path, written
from vitrina.llm.tokens import WordTokenizer, default_tokenizer

SEPARATOR = 49407        # <|endoftext|>; no text gives this id
BLOCK = 4 << 20          # bytes of a file that are searched at once


def id_bytes(tokenizer: str | None = None) -> int:
    """Bytes of an id in a file: two, or four for a vocabulary that needs them."""
    from tokenizers import Tokenizer

    ids = Tokenizer.from_file(tokenizer or default_tokenizer()).get_vocab(with_added_tokens=True).values()
    return 2 if max(ids) < 1 << 16 else 4


def _write(batches: Iterator[pa.RecordBatch], folder: str, path: str, separator: int, width: int) -> Iterator[pa.RecordBatch]:
    tokenizer, store, out = WordTokenizer(path), None, None
    end, position = np.array([separator], f"<u{width}").tobytes(), 0
    try:
        for batch in batches:
            if out is None and len(batch):
                store, root = fs.FileSystem.from_uri(folder)
                store.create_dir(root)
                name = f"{uuid.uuid4().hex}.bin"  # a task that runs again writes a new file
                out = store.open_output_stream(f"{root}/{name}")
            for ids in tokenizer.encode(batch.column(1).to_pylist()):
                out.write(np.frombuffer(ids, "<u4").astype(f"<u{width}").tobytes() + end)
            n = len(batch)
            if n:
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([f"{folder}/{name}"] * n),
                                                  pa.array(np.arange(position, position + n))], ["doc_id", "file", "position"])
            position += n
    finally:
        if out is not None:
            out.close()


def write_token_files(docs: DataFrame, folder: str, tokenizer: str | None = None, separator: int = SEPARATOR) -> DataFrame:
    """Writes the token ids of ``docs`` (doc_id, text) to flat files in ``folder``, a URI.

    Each document is followed by ``separator``. A file has nothing else. Ids are little-endian, of
    ``id_bytes`` each. Returns where each row went:
    doc_id, file, and position among the file's documents. A null text is an empty document.
    """
    prepare(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()
    write = partial(_write, folder=folder, path=tokenizer or default_tokenizer(), separator=separator, width=id_bytes(tokenizer))
    return written(docs.select("doc_id", "text").mapInArrow(write, f"doc_id {kind}, file string, position bigint"), "positions")


def _blocks(batches: Iterator[pa.RecordBatch], block: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file in batch.column(0).to_pylist():
            store, path = fs.FileSystem.from_uri(file)
            size = store.get_file_info(path).size
            starts = np.arange(0, size, block)
            yield pa.RecordBatch.from_arrays([pa.array([file] * len(starts), pa.string()), pa.array(starts, pa.int64()),
                                              pa.array([size] * len(starts), pa.int64())], ["file", "start", "size"])


def _search(batches: Iterator[pa.RecordBatch], block: int, separator: int, width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file, start, size in zip(*(x.to_pylist() for x in batch.columns), strict=True):
            store, path = fs.FileSystem.from_uri(file)
            with store.open_input_file(path) as source:
                ids = np.frombuffer(source.read_at(min(block, size - start), start), f"<u{width}")
            ends = np.flatnonzero(ids == separator) + start // width
            if start + block >= size and ids[-1] != separator:
                ends = np.append(ends, size // width)
            yield pa.RecordBatch.from_arrays([pa.array([file]), pa.array([start]), pa.array([ends], pa.list_(pa.int64()))],
                                             ["file", "start", "ends"])


def token_counts(files: DataFrame, separator: int = SEPARATOR, block: int = BLOCK, width: int = 2) -> DataFrame:
    """Tokens of every document in flat token ``files`` (a column of URIs) with ids of ``width`` bytes.

    Blocks of the files are searched for separators on their own. A prefix scan over the blocks of a
    file then tells each how many documents end before it, and where the last one does, which gives
    the length of the document that reaches into it. Returns file, position, first_token and
    n_tokens, without separators. Tokens after the last separator are a document too. Files named
    twice count once; an empty file has no document.
    """
    if block % width:
        raise ValueError("a block must hold whole ids")
    prepare(files.sparkSession)
    starts = written(files.select(F.col(files.columns[0]).alias("file")).where("file IS NOT NULL").distinct()
              .mapInArrow(partial(_blocks, block=block), "file string, start bigint, size bigint"), "blocks")
    size = starts.agg(F.sum(F.least(F.col("size") - F.col("start"), F.lit(block)))).first()[0] or 0
    found = written(starts.repartition(reading_tasks(files.sparkSession, size), "file", "start").mapInArrow(
        partial(_search, block=block, separator=separator, width=width), "file string, start bigint, ends array<bigint>"), "separators")
    before = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    sums = found.select("file", "start", F.size("ends").alias("n"), F.try_element_at("ends", F.lit(-1)).alias("last")).select(
        "file", "start", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"),
        F.coalesce(F.max("last").over(before), F.lit(-1)).alias("previous"))
    lengths = found.join(sums, ["file", "start"]).select(
        "file", "base", F.posexplode(F.arrays_zip(
            F.col("ends").alias("end"), F.concat(F.array("previous"), F.slice("ends", 1, F.greatest(F.size("ends") - 1, F.lit(0)))).alias("previous"))).alias("k", "x"),
        F.size("ends").alias("n")).where("k < n")
    return lengths.select("file", (F.col("base") + F.col("k")).alias("position"), (F.col("x.previous") + 1).alias("first_token"),
                          (F.col("x.end") - F.col("x.previous") - 1).alias("n_tokens"))


def document_token_counts(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Tokens of each of the corpus' documents, counted in the flat files that training reads."""
    docs = write_token_files(read_table(spark, folder, "documents"), scratch_path(spark, "tokens"), tokenizer)
    counts = token_counts(docs.select("file").distinct(), width=id_bytes(tokenizer))
    return docs.join(counts, ["file", "position"]).select("doc_id", "n_tokens")
