"""Streaming reads of source tables and the run-to-completion helper."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from vitrina.sources.reader import source_path
from vitrina.sources.schemas import SOURCE_SCHEMAS


def read_feed(spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """A source table read as an unbounded stream of files (declared schema).

    A table stored as a folder of files is streamed from that folder; a table stored as
    one file is picked out of its extract folder with a file-name filter. A batch takes all
    files that are there, or at most ``files_per_batch``.
    """
    path = source_path(folder, table)
    reader = spark.readStream.schema(SOURCE_SCHEMAS[table])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    local = path.replace("file:", "")
    if "://" not in path and os.path.isfile(local):
        return reader.option("pathGlobFilter", os.path.basename(local)).parquet(os.path.dirname(local))
    return reader.parquet(path)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to consume what is there, re-raising failures."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
