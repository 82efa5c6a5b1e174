"""Funnels: one wide row of stage counts turned into ordered stage rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrina.functions import pct_half_up


def stage_rows(wide: DataFrame, stages: list[tuple[str, str]]) -> DataFrame:
    """Unpivot a one-row DataFrame of counts into (orden, etapa, cantidad).

    ``stages`` lists (etapa label, column of ``wide``) in funnel order.
    """
    parts = [
        F.struct(F.lit(i + 1).alias("orden"), F.lit(label).alias("etapa"), F.col(col).cast("bigint").alias("cantidad"))
        for i, (label, col) in enumerate(stages)
    ]
    return wide.select(F.explode(F.array(*parts)).alias("s")).select("s.*")


def with_stage_percents(rows: DataFrame, first_name: str = "porcentaje_del_total",
                        previous_name: str | None = "porcentaje_anterior") -> DataFrame:
    """Add percent of the first stage and of the previous stage (over a handful of rows)."""
    w = Window.orderBy("orden")
    out = rows.withColumn(first_name, pct_half_up(F.col("cantidad"), F.first("cantidad").over(w)))
    if previous_name:
        out = out.withColumn(previous_name, pct_half_up(F.col("cantidad"), F.lag("cantidad").over(w)))
    return out
