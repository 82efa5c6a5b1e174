"""Records held against their manifest, compared with a tree built from strings."""

import hashlib

import pytest
from pyspark.sql import functions as F

from vitrina.llm.manifest import record_digest, verify_records


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def levels(nodes):
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([digest("".join(out[-1][k:k + 16])) for k in range(0, len(out[-1]), 16)])
    return out


def slow_check(records):
    """(doc_id, leaf, subroot, root, proof, folded root, verified) of (source, doc_id, leaf, found)."""
    by_source = {}
    for record in sorted(records, key=lambda x: (x[1] is not None, x[1] or 0, *x[2:])):
        by_source.setdefault(record[0], []).append(record)
    sources = sorted(by_source, key=lambda x: (x is not None, (x or "").encode()))
    trees = [levels([x[2] for x in by_source[s]]) for s in sources]
    top = levels([x[-1][0] for x in trees])
    for place, source in enumerate(sources):
        for k, (_, doc_id, leaf, found) in enumerate(by_source[source]):
            node, proof = found, ""
            for tree, at in ((trees[place], k), (top, place)):
                for nodes in tree[:-1]:
                    left, right = "".join(nodes[at - at % 16:at]), "".join(nodes[at + 1:at - at % 16 + 16])
                    node, proof, at = digest(left + node + right), proof + left + right, at // 16
            yield doc_id, leaf, trees[place][-1][0], top[-1][0], digest(proof), node, node == top[-1][0]


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 16, None: 17, "É": 1}, {"a": 5000, "b": 257, "": 256, **{f"s{k}": 1 + k % 3 for k in range(300)}}])
def test_changed_records_are_found(spark, sizes):
    records = [(s, k, digest(f"{s} {k}"), digest(f"{s} {k}" + " changed" * (k % 5 == 3))) for s, n in sizes.items() for k in range(n)]
    records += [(s, None, digest("x"), digest("x")) for s in list(sizes)[:1] * 2]  # repeated rows without doc_id
    found = verify_records(spark.createDataFrame(records, "source string, doc_id bigint, leaf string, found string").withColumn("tree", F.lit(1)))
    key = lambda x: (x[0] is not None, x[0] or 0, *x[1:])
    assert sorted(map(tuple, found.collect()), key=key) == sorted(slow_check(records), key=key)


def test_digests_of_odd_values(spark):
    rows = spark.createDataFrame([(1, "é"), (None, ""), (-5, None)], "doc_id bigint, text string").select(record_digest("doc_id", "text")).collect()
    assert [r[0] for r in rows] == [digest("1:12:é"), digest("-0:"), digest("2:-5-")]


def test_no_records(spark):
    assert verify_records(spark.createDataFrame([], "source string, doc_id bigint, leaf string, found string")).count() == 0
