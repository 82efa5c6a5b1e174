"""Manifest of a dataset: a tree of hashes that tells whether a record is still what it was.

A record's digest is a leaf. Sixteen neighbours make a parent, within each source up to one digest,
and then over all sources up to the root. While a parent is built, a copy of its hash state is kept
before each child. A changed child is then folded in from the copy: only what lies to its right is
hashed again.

The tree is cut into parts of two levels. A task holds one part at a time, however large a source is.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrina.llm.common import prepare, written

RUN = 16          # children of a parent
LEVELS = 2        # levels in a part of the tree
PART = RUN ** LEVELS


def record_digest(*columns: Column | str) -> Column:
    """SHA-256 (lower-case hex) of a record's values, each as ``bytes:value``, or ``-`` where null."""
    values = [(F.col(x) if isinstance(x, str) else x).cast("string") for x in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in values)), 256)


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with ``at``, their place in their ``tree`` by ``order``, and ``n``, the rows of the tree.

    All rows are sorted together and cut into ranges, so that a large tree is spread over many tasks.
    """
    rows = written(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                   .withColumn("_id", F.monotonically_increasing_id()), "sorted")
    ranges = rows.groupBy("tree", F.shiftright("_id", 33).alias("_range")).agg(F.min("_id").alias("_first"), F.count("*").alias("_rows"))
    tree = Window.partitionBy("tree")
    before = tree.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = written(ranges.select(F.col("tree").alias("_tree"), "_range", "_first", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"),
                                   F.sum("_rows").over(tree).alias("n")), "ranges")
    same = rows["tree"].eqNullSafe(ranges["_tree"]) & (F.shiftright("_id", 33) == F.col("_range"))
    return rows.join(ranges, same).select(*(x for x in rows.columns if x != "_id"), (F.col("_id") - F.col("_first") + F.col("_before")).alias("at"), "n")


class Part:
    """Up to two levels over some neighbours, with the hash states before each child."""

    def __init__(self, nodes: list[bytes], levels: int):
        self.levels = []
        for _ in range(levels):
            states, parents = [], []
            for run in batched(nodes, RUN):
                state = sha256()
                for child in run:
                    states.append(state.copy())
                    state.update(child)
                parents.append(state.hexdigest().encode())
            self.levels.append((nodes, states))
            nodes = parents
        self.top, = nodes

    def siblings(self, k: int) -> Iterator[tuple[bytes, bytes]]:
        """What lies left and right of node ``k`` and of its ancestors in their runs."""
        for nodes, _ in self.levels:
            first = k - k % RUN
            yield b"".join(nodes[first:k]), b"".join(nodes[k + 1:first + RUN])
            k //= RUN

    def fold(self, k: int, node: bytes) -> bytes:
        """The top of the part if node ``k`` were ``node``."""
        for nodes, states in self.levels:
            state = states[k].copy()
            state.update(node)
            state.update(b"".join(nodes[k + 1:k - k % RUN + RUN]))
            node, k = state.hexdigest().encode(), k // RUN
        return node


def _levels(n: int) -> int:
    """Levels that a part has in a tree of ``n`` nodes: just enough, if it is the only part."""
    return next(x for x in range(LEVELS + 1) if x == LEVELS or RUN ** x >= n)


def _part(nodes: pa.ListScalar, n: int) -> Part:
    return Part([x.encode() for x in nodes.values.field("digest").to_pylist()], _levels(n))


def _tops(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n = batch.column("n").to_pylist()
        tops = [_part(nodes, x).top.decode() for nodes, x in zip(batch.column("nodes"), n, strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column("tree"), batch.column("part"), pa.array([-(-x // PART) for x in n], pa.int64()),
                                          pa.array(tops, pa.string())], ["tree", "at", "n", "digest"])


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each node of a part, all siblings from it up to the root."""
    for batch in batches:
        rows, places, paths = [], [], []
        for k, (nodes, n, above) in enumerate(zip(batch.column("nodes"), batch.column("n").to_pylist(), batch.column("path").to_pylist(), strict=True)):
            part = _part(nodes, n)
            for i, at in enumerate(nodes.values.field("at").to_pylist()):
                rows.append(k)
                places.append(at)
                paths.append([x for both in part.siblings(i) for x in both] + above)
        yield pa.RecordBatch.from_arrays([batch.column("tree").take(pa.array(rows, pa.int64())), pa.array(places, pa.int64()),
                                          pa.array(paths, pa.list_(pa.binary()))], ["tree", "at", "path"])


def _folded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each record of a part, the hash of its siblings, and the root with the record as it is now."""
    for batch in batches:
        for k, (nodes, n, path) in enumerate(zip(batch.column("nodes"), batch.column("n").to_pylist(), batch.column("path").to_pylist(), strict=True)):
            part = _part(nodes, n)
            above = [(sha256(left), right, left + right) for left, right in batched(path, 2)]
            proofs, roots = [], []
            for i, found in enumerate(nodes.values.field("found").to_pylist()):
                proof, node = sha256(), part.fold(i, found.encode())
                for left, right in part.siblings(i):
                    proof.update(left + right)
                for before, right, both in above:
                    proof.update(both)
                    state = before.copy()
                    state.update(node)
                    state.update(right)
                    node = state.hexdigest().encode()
                proofs.append(proof.hexdigest())
                roots.append(node.decode())
            yield pa.RecordBatch.from_arrays(
                [nodes.values.field("doc_id"), nodes.values.field("digest"), batch.column("tree").take(pa.array([k] * len(roots), pa.int64())),
                 pa.array(proofs), pa.array(roots)], ["doc_id", "leaf", "tree", "proof_sha256", "folded_root"])


def _parts(nodes: DataFrame, *others: str) -> DataFrame:
    """The ``nodes`` (tree, at, n, digest and ``others``) of each part of a tree, in one row."""
    return written(nodes.groupBy("tree", "n", F.expr(f"at div {PART}").alias("part")).agg(
        F.sort_array(F.collect_list(F.struct("at", "digest", *others))).alias("nodes")), "parts")


def _grown(nodes: DataFrame, *others: str) -> tuple[list[DataFrame], DataFrame]:
    """The parts of all trees over ``nodes``, from the leaves up, and each tree's top (tree, digest, layer)."""
    layers, tops = [], None
    while not layers or not nodes.isEmpty():
        layers.append(_parts(nodes, *(others if not layers else ())))
        above = written(layers[-1].mapInArrow(_tops, "tree string, at bigint, n bigint, digest string"), "tops")
        ended = above.where("n = 1").select("tree", "digest", F.lit(len(layers) - 1).alias("layer"))
        tops = ended if tops is None else tops.unionAll(ended)
        nodes = above.where("n > 1")
    return layers, tops


def _with_paths(layers: list[DataFrame], ends: DataFrame) -> DataFrame:
    """The lowest of ``layers`` with each part's siblings up to the root; ``ends`` has those of the trees' tops."""
    below = None
    for k in reversed(range(len(layers))):
        paths = ends.where(F.col("layer") == k).select("tree", F.lit(0).cast("bigint").alias("at"), "path")
        if below is not None:
            paths = paths.unionAll(written(below.mapInArrow(_paths, "tree string, at bigint, path array<binary>"), "paths"))
        paths = paths.withColumnRenamed("tree", "_tree")
        below = layers[k].join(paths, layers[k]["tree"].eqNullSafe(paths["_tree"]) & (F.col("part") == F.col("at"))).select("tree", "part", "n", "nodes", "path")
    return below


def verify_records(records: DataFrame) -> DataFrame:
    """Holds each of ``records`` (doc_id, source, leaf, found) against the tree over all leaves.

    ``leaf`` is the digest that the record had when the manifest was made, ``found`` the one it has
    now. Leaves are in the order of doc_id within a source (null first), sources in that of their
    bytes (null first); of a doc_id given twice, the smaller leaf comes first. Returns doc_id, leaf,
    subroot (of the source), root, proof_sha256 (of all siblings up to the root), folded_root (with
    what was found) and verified. An empty table gives an empty one.
    """
    prepare(records.sparkSession)
    leaves = records.select("doc_id", F.col("source").cast("string").alias("tree"), F.col("leaf").alias("digest"), "found")
    layers, subroots = _grown(numbered(leaves, "doc_id", "digest", "found"), "found", "doc_id")
    subroots = written(subroots, "subroots")
    sources, top = _grown(numbered(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("source"), "digest", "layer"), "source"), "source", "layer")
    root = top.select("digest").first()
    ends = _with_paths(sources, top.withColumn("path", F.array().cast("array<binary>")))
    ends = written(ends.mapInArrow(_source_paths, "tree string, layer int, path array<binary>"), "sources")
    doc_id = records.schema["doc_id"].dataType.simpleString()
    folded = _with_paths(layers, ends).mapInArrow(_folded, f"doc_id {doc_id}, leaf string, tree string, proof_sha256 string, folded_root string")
    subroots = subroots.select(F.col("tree").alias("_tree"), F.col("digest").alias("subroot"))
    return folded.join(subroots, folded["tree"].eqNullSafe(subroots["_tree"])).select(
        "doc_id", "leaf", "subroot", F.lit(root and root[0]).alias("root"), "proof_sha256", "folded_root").withColumn("verified", F.col("folded_root") == F.col("root"))


def _source_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The siblings of each source's top up to the root, with the source and the layer where its tree ends."""
    for batch in batches:
        for nodes, paths in zip(batch.column("nodes"), _paths(iter([batch.slice(k, 1) for k in range(len(batch))])), strict=True):
            yield pa.RecordBatch.from_arrays([nodes.values.field("source"), nodes.values.field("layer"), paths.column("path")], ["tree", "layer", "path"])
