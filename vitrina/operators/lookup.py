"""Joins to dimensions whose size has a proven bound.

Only tables bounded by construction are broadcast explicitly: the calendar (one row
per day), the geography (districts of a country), categories and stores. Growing
dimensions (products, clients) and derived lookups are left to the optimizer: with
adaptive execution on, Spark measures the materialised side at run time and
broadcasts it only under ``spark.sql.adaptive.autoBroadcastJoinThreshold``, falling
back to a sort-merge join (with skew splitting) beyond it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded(df: DataFrame) -> DataFrame:
    """Mark a dimension of proven bounded size for broadcast."""
    return F.broadcast(df)
