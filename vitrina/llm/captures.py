"""WARC archives of pages, with a two-level index to find a capture by its address."""

from __future__ import annotations

import base64
import hashlib
import json
import struct
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.llm.common import prepare, read_table, reading_tasks, scratch_path, written

LINES = 1000                       # captures in an index block
DATE = "1970-01-01T00:00:00Z"      # for pages without a capture time
LINE_BYTES = 500                   # about what a look-up reads of the index
_FOOTER = struct.Struct("<QQ")
_ADDRESS = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#:]*)(?::[0-9]*)?([^#]*)"
_KINDS = {"page_id": ("bigint", pa.int64()), "url": ("string", pa.string()), "payload": ("binary", pa.binary()),
          "payload_bytes": ("bigint", pa.int64()), "payload_digest": ("string", pa.string()),
          "record_type": ("string", pa.string()), "refers_to": ("bigint", pa.int64())}


def address_key(url: Column) -> Column:
    """Sort key of an address: its host's parts from the last to the first, then the path.

    Pages of a host, and hosts of a domain, are next to each other. Scheme, port, fragment and case
    don't count. A null address has the key of an empty one.
    """
    whole = F.lower(F.coalesce(url, F.lit("")))
    host = F.regexp_extract(whole, _ADDRESS, 1)
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), F.regexp_extract(whole, _ADDRESS, 2))


def _roles(pages: DataFrame, least_bytes: int) -> DataFrame:
    """For each page, the page that holds its payload: itself, or the largest id with an equal one."""
    payload = F.coalesce("html", F.lit(""))
    sums = pages.select("page_id", F.sha1(payload).alias("sum"), F.octet_length(payload).alias("size")).distinct()
    holders = sums.where(F.col("size") >= least_bytes).groupBy("sum").agg(F.max("page_id").alias("holder"))
    return sums.join(holders, "sum").where("page_id < holder").select("page_id", "sum", "holder")


def _record(page_id: int | None, url: str | None, payload: bytes, holder: int | None) -> bytes:
    """One compressed record; a revisit has the HTTP header only."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    head = ["WARC/1.1", f"WARC-Type: {'response' if holder is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {DATE}",
            f"WARC-Target-URI: {' '.join((url or '').split())}", f"WARC-Payload-Digest: sha1:{digest}"]
    if holder is None:
        block += payload
    else:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{holder}>"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return zlib.compress("\r\n".join(head).encode("utf-8", "replace") + block + b"\r\n\r\n", 3, 31)


def _write(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    out, at = None, 0
    try:
        for batch in batches:
            if out is None and len(batch):
                store, root = fs.FileSystem.from_uri(folder)
                store.create_dir(root)
                name = f"{uuid.uuid4().hex}.warc.gz"  # a task that runs again writes a new file
                out = store.open_output_stream(f"{root}/{name}", compression=None)
            places = []
            for page_id, url, html, holder in zip(*batch.columns[:4], strict=True):
                record = _record(page_id.as_py(), url.as_py(), (html.as_py() or "").encode(), holder.as_py())
                out.write(record)
                places.append((at, len(record)))
                at += len(record)
            if places:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(4), batch.column(0), pa.array([f"{folder}/{name}"] * len(places)),
                     pa.array([x for x, _ in places]), pa.array([x for _, x in places])], ["key", "page_id", "file", "offset", "length"])
    finally:
        if out is not None:
            out.close()


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Writes a WARC record for every row of ``pages`` (page_id, url, html) to files in ``folder``, a URI.

    Of equal payloads of at least ``least_bytes``, the largest page_id's is kept, and the others'
    records refer to it. Returns each record's key, page_id, file, offset and length. A null page is
    an empty one. Rows repeated in full are each written in the same way.
    """
    prepare(pages.sparkSession)
    kind = pages.schema["page_id"].dataType.simpleString()
    pages = pages.select("page_id", "url", "html")
    sums = pages.withColumn("sum", F.sha1(F.coalesce("html", F.lit(""))))
    rows = sums.join(_roles(pages, least_bytes), ["page_id", "sum"], "left").select(
        "page_id", "url", "html", "holder", address_key(F.col("url")).alias("key"))
    return written(rows.mapInArrow(partial(_write, folder=folder),
                                   f"key string, page_id {kind}, file string, offset bigint, length bigint"), "captures")


def _order(key: str, page_id: int | None) -> tuple[bytes, int]:
    """Order of captures, as Spark sorts them; a capture without page_id comes first."""
    return key.encode(), -(1 << 63) if page_id is None else page_id


def _write_index(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    """Blocks of sorted captures, then the directory of the blocks, then where that is."""
    out, at, first, lines, directory = None, 0, None, [], []

    def flush() -> int:
        block = zlib.compress("\n".join(map(json.dumps, lines)).encode(), 6)
        out.write(block)
        directory.append((*lines[0][:2], at, len(block)))
        lines.clear()
        return len(block)

    for batch in batches:
        for row in zip(*(x.to_pylist() for x in batch.columns), strict=True):
            if out is None:
                store, root = fs.FileSystem.from_uri(folder)
                store.create_dir(root)
                name, first = f"{uuid.uuid4().hex}.idx", row[:2]
                out = store.open_output_stream(f"{root}/{name}", compression=None)
            lines.append(row)
            if len(lines) == LINES:
                at += flush()
    if out is not None:
        if lines:
            at += flush()
        block = zlib.compress(json.dumps(directory).encode(), 6)
        out.write(block + _FOOTER.pack(at, len(block)))
        out.close()
        yield pa.RecordBatch.from_arrays([pa.array([first[0]]), pa.array([first[1]], pa.int64()), pa.array([f"{folder}/{name}"])],
                                         ["key", "page_id", "file"])


def write_index(captures: DataFrame, folder: str) -> DataFrame:
    """Writes the index of ``captures`` (as from ``write_archives``) to files in ``folder``, a URI.

    The captures are sorted by key over all files and cut into compressed blocks; a file ends with
    the directory of its blocks. Returns the first key and page_id of each file.
    """
    prepare(captures.sparkSession)
    ordered = (captures.select("key", F.col("page_id").cast("bigint").alias("page_id"), "file", "offset", "length")
               .repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id"))
    return written(ordered.mapInArrow(partial(_write_index, folder=folder), "key string, page_id bigint, file string"), "index")


class IndexReader:
    """Finds captures by binary search: the file, in its directory the block, in the block the line."""

    def __init__(self, files: list[tuple[str, int | None, str]]):
        self.files = sorted(((_order(key, page_id), file) for key, page_id, file in files), key=lambda x: x[0])
        self.starts = [x for x, _ in self.files]
        self.file = self.block = None

    def _open(self, file: str) -> None:
        store, path = fs.FileSystem.from_uri(file)
        self.source = store.open_input_file(path)
        size = self.source.size()
        at, length = _FOOTER.unpack(self.source.read_at(_FOOTER.size, size - _FOOTER.size))
        self.directory = json.loads(zlib.decompress(self.source.read_at(length, at)))
        self.blocks = [_order(*x[:2]) for x in self.directory]
        self.file, self.block = file, None

    def find(self, key: str, page_id: int | None) -> list[tuple[str, int, int]]:
        """Archive, offset and length of every capture under a key and page_id; they may fill several blocks."""
        wanted = _order(key, page_id)
        if (k := bisect_right(self.starts, wanted)) == 0:
            return []
        if self.files[k - 1][1] != self.file:
            self._open(self.files[k - 1][1])
        found = []
        for k in range(max(bisect_left(self.blocks, wanted) - 1, 0), bisect_right(self.blocks, wanted)):
            if k != self.block:
                at, length = self.directory[k][2:]
                self.block, self.lines = k, {}
                for x in map(json.loads, zlib.decompress(self.source.read_at(length, at)).split(b"\n")):
                    self.lines.setdefault(_order(*x[:2]), []).append(tuple(x[2:]))
            found += self.lines.get(wanted, [])
        return found


def _find(batches: Iterator[pa.RecordBatch], files: list[tuple[str, int | None, str]]) -> Iterator[pa.RecordBatch]:
    reader = IndexReader(files)
    for batch in batches:
        found = [x for row in zip(*(x.to_pylist() for x in batch.columns), strict=True) for x in reader.find(*row)]
        yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], kind) for k, kind in enumerate((pa.string(), pa.int64(), pa.int64()))],
                                         ["file", "offset", "length"])


def find_captures(wanted: DataFrame, index: DataFrame) -> DataFrame:
    """file, offset and length of all captures that the index has of the ``wanted`` pages (url, page_id).

    The names of the index files, one for each task that wrote it, go to every task; directories and
    blocks are read when needed, and each once, as the captures are looked up in order.
    """
    prepare(wanted.sparkSession)
    files = [tuple(x) for x in index.select("key", "page_id", "file").toLocalIterator()]
    keys = wanted.select(address_key(F.col("url")).alias("key"), F.col("page_id").cast("bigint").alias("page_id")).distinct()
    keys = written(keys, "wanted")
    return (keys.repartitionByRange(reading_tasks(wanted.sparkSession, LINE_BYTES * keys.count()), "key", "page_id").sortWithinPartitions("key", "page_id")
            .mapInArrow(partial(_find, files=files), "file string, offset bigint, length bigint"))


def parse_record(record: bytes) -> dict:
    """Fields and payload of one compressed record; a response's payload is checked by its digest."""
    head, _, rest = zlib.decompress(record, 31).partition(b"\r\n\r\n")
    fields = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    kind = fields["WARC-Type"]
    if kind == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"damaged payload of {fields['WARC-Record-ID']}")
    number = lambda name: int(x) if (x := fields.get(name, "").removeprefix("<urn:page:").removesuffix(">")) else None
    return {"page_id": number("WARC-Record-ID"), "url": fields["WARC-Target-URI"], "payload": payload if kind == "response" else None,
            "payload_bytes": int(http.rpartition(b": ")[2]), "payload_digest": digest, "record_type": kind, "refers_to": number("WARC-Refers-To")}


def _read(batches: Iterator[pa.RecordBatch], columns: list[str]) -> Iterator[pa.RecordBatch]:
    name = source = None
    for batch in batches:
        rows = []
        for file, offset, length in zip(*(x.to_pylist() for x in batch.columns), strict=True):
            if file != name:
                store, path = fs.FileSystem.from_uri(file)
                name, source = file, store.open_input_file(path)
            rows.append(parse_record(source.read_at(length, offset)))
        yield pa.RecordBatch.from_arrays([pa.array([x[c] for x in rows], _KINDS[c][1]) for c in columns], columns)


def read_records(captures: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The records at ``captures`` (file, offset, length): page_id, url, payload and its description.

    ``columns`` names the ones to return. Records are read in the order in which they lie in a file.
    """
    prepare(captures.sparkSession)
    columns = columns or list(_KINDS)
    captures = written(captures.select("file", "offset", "length"), "places")
    tasks = reading_tasks(captures.sparkSession, captures.agg(F.sum("length")).first()[0] or 0)
    return (captures.repartitionByRange(tasks, "file", "offset").sortWithinPartitions("file", "offset")
            .mapInArrow(partial(_read, columns=columns), ", ".join(f"{c} {_KINDS[c][0]}" for c in columns)))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all crawled pages to archives, and reads each back by way of the index."""
    pages, target = read_table(spark, folder, "pages"), scratch_path(spark, "archives")
    index = write_index(write_archives(pages, target), target)
    return read_records(find_captures(pages, index), ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])
