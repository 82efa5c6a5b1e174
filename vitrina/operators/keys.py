"""Stable surrogate keys for lookup dimensions.

A key is a deterministic function of the member's natural key (a positive 31-bit
xxhash64 of the values, nulls marked), so it is the same in every run, on every
machine and in any arrival order: a streaming load started before a member first
appears gives it the same key the batch load gives. Facts compute their keys from
their own columns and need no join to the dimension.

Two members may get the same key, about two pairs among 100,000 members. The load then
moves one of them to a free key and stores that in the warehouse's key map, which facts,
later loads and streams apply too (``moved``). The map stays small: it grows with the
square of the members, divided by four billion.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Keys are in 1..KEY_SPACE; 0 stays free for "unknown".
KEY_SPACE = 2147483646


def member_hash(*cols: Column | str) -> Column:
    """64-bit hash of the natural-key values (null distinct from every string)."""
    parts = [F.coalesce(F.concat(F.lit("v"), F.col(c) if isinstance(c, str) else c), F.lit("n")) for c in cols]
    return F.xxhash64(F.concat_ws("\u0001", *parts))


def _in_key_space(hashed: Column) -> Column:
    return (F.pmod(hashed, F.lit(KEY_SPACE)) + 1).cast("int")


def stable_key(*cols: Column | str, moved: dict[int, int] | None = None) -> Column:
    """Positive int key of the natural-key values; ``moved`` has the keys of members that couldn't keep theirs."""
    member = member_hash(*cols)
    if not moved:
        return _in_key_space(member)
    keys = F.map_from_arrays(F.lit(list(moved)).cast("array<bigint>"), F.lit(list(moved.values())).cast("array<int>"))
    return F.coalesce(F.try_element_at(keys, member), _in_key_space(member))


def with_key(df: DataFrame, key_name: str, natural: list[str], moved: dict[int, int] | None = None) -> DataFrame:
    """Prepend the stable key of ``natural`` as ``key_name``."""
    return df.select(stable_key(*natural, moved=moved).alias(key_name), *df.columns)


def move_clashes(members: DataFrame, natural: list[str], moved: dict[int, int], holders: DataFrame | None = None) -> dict[int, int]:
    """``moved``, and a free key for each of ``members`` whose key another one has.

    Members of ``holders``, an earlier state of the dimension, keep their keys; among others the
    smallest hash does.
    """
    moved = dict(moved)
    rows = members.select(member_hash(*natural).alias("member"), *natural, F.lit(1).alias("new"))
    if holders is not None:
        rows = rows.unionByName(holders.select(member_hash(*natural).alias("member"), *natural, F.lit(0).alias("new")))
        rows = rows.groupBy("member", *natural).agg(F.min("new").alias("new"))
    for attempt in count(1):
        keyed = rows.select("member", "new", stable_key(*natural, moved=moved).alias("key"))
        place = F.row_number().over(Window.partitionBy("key").orderBy("new", "member"))
        clashing = keyed.withColumn("place", place).where("place > 1")
        found = {r[0]: r[1] for r in clashing.select("member", _in_key_space(F.xxhash64("member", F.lit(attempt)))).toLocalIterator()}
        if not found:
            return moved
        moved |= found


def key_collisions(dim: DataFrame, key_name: str) -> DataFrame:
    """One-row count of keys shared by more than one member (0 for a valid dimension)."""
    return dim.groupBy(key_name).count().agg(F.count(F.when(F.col("count") > 1, 1)).alias("colisiones"))
