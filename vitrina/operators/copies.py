"""Removal of repeated copies of a row.

Feeds re-send rows: copies share their id and are identical. Keeping one row per id
is a hash aggregate on the id (partial aggregation before the shuffle), so a hot id
never lands whole in one task; all other columns are equal within the id anyway.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def one_per_id(df: DataFrame, *id_columns: str) -> DataFrame:
    """One row per id, for tables whose rows equal in the id are copies."""
    return df.dropDuplicates(list(id_columns))
