"""Order-grain pre-aggregation.

Sales reports first sum order lines per order and the dimension keys in play, then
join the (few) dimensions and aggregate. Averages are therefore per order group, not
per line, and the dimension joins see one row per group instead of one per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def order_groups(lines: DataFrame, keys: list[str], measures: tuple[str, ...] = ("cantidad", "monto_total", "margen")) -> DataFrame:
    """Sum ``measures`` per (venta_id, *keys); sums keep their exact decimal type."""
    group = ["venta_id"] + [k for k in keys if k != "venta_id"]
    return lines.groupBy(*group).agg(*[F.sum(m).alias(m) for m in measures])


def group_mean(c: str) -> F.Column:
    """Mean of exact group sums as double: sum/count, bit-stable across engines."""
    return F.try_divide(F.sum(c).cast("double"), F.count(c).cast("double"))
