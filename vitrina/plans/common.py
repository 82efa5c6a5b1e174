"""Helpers shared by the sales reports: valid lines, calendar, names, filters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.functions import member
from vitrina.operators.lookup import bounded
from vitrina.plans.star import Star

# Default cut-off month of the period reports (last month of business activity).
DEFAULT_CUTOFF = (2025, 10)


def valid_lines(star: Star) -> DataFrame:
    """Sales lines of orders that were not cancelled."""
    return star.fact_ventas.where(F.col("venta_cancelada") == 0)


def calendar(star: Star) -> DataFrame:
    """The calendar with report-ready names (upper case, no trailing blanks)."""
    t = star.dim_tiempo
    return t.select(
        F.col("ID_FECHA").alias("tiempo_key"),
        F.col("FECHA_CAL").alias("fecha"),
        F.col("ANIO_CAL").alias("anio"),
        F.col("MES_CAL").alias("mes"),
        F.col("TRIMESTRE").alias("trimestre"),
        F.col("SEM_CAL_NUM").alias("semana"),
        F.col("DIA_SEM_NUM").alias("dia_semana_num"),
        member("MES_NOMBRE").alias("mes_nombre"),
        member("DIA_SEM_NOMBRE").alias("dia_semana"),
    )


def with_calendar(df: DataFrame, star: Star, *cols: str) -> DataFrame:
    """Attach calendar attributes by ``tiempo_key`` (inner: keys must be calendar days)."""
    cal = calendar(star).select("tiempo_key", *cols)
    return df.join(bounded(cal), "tiempo_key")


def geography_names(star: Star) -> DataFrame:
    g = star.dim_geografia
    return g.select(
        "provincia_id", "canton_id", "distrito_id",
        member("provincia").alias("provincia"),
        member("canton").alias("canton"),
        member("distrito").alias("distrito"),
    )


def with_geography(df: DataFrame, star: Star, *cols: str) -> DataFrame:
    """Attach the client's geography names, matched on all three ids."""
    geo = geography_names(star).select("provincia_id", "canton_id", "distrito_id", *cols)
    return df.join(bounded(geo), ["provincia_id", "canton_id", "distrito_id"])


def product_names(star: Star) -> DataFrame:
    p = star.dim_producto
    return p.select("producto_id", member("categoria").alias("categoria"),
                    member("nombre_producto").alias("producto"))


def with_category(df: DataFrame, star: Star) -> DataFrame:
    """Attach the product's category name (sized at run time by adaptive execution)."""
    return df.join(product_names(star).select("producto_id", "categoria"), "producto_id")


def store_names(star: Star) -> DataFrame:
    a = star.dim_almacen
    return a.select("almacen_id", member("nombre_almacen").alias("almacen"),
                    member("tipo_almacen").alias("tipo_almacen"))


def month_key(anio: int, mes: int) -> int:
    return anio * 100 + mes


def up_to_month(df: DataFrame, anio: int, mes: int) -> DataFrame:
    """Rows dated in or before the given month (by ``tiempo_key``)."""
    return df.where(F.col("tiempo_key") < (month_key(anio, mes) + 1) * 100)


def next_month(anio: int, mes: int) -> dt.date:
    """The first day after a month."""
    return dt.date(anio + mes // 12, mes % 12 + 1, 1)


def until_month(star: Star, anio: int, mes: int) -> Star:
    """The star with the orders, events and searches in or before the given month."""
    return star.dated(end=next_month(anio, mes))


def between(star: Star, inicio=None, fin=None) -> Star:
    """The star with the orders, events and searches from ``inicio`` to ``fin``; a missing bound is open."""
    end = as_date(fin)
    return star.dated(as_date(inicio), end and end + dt.timedelta(days=1))


def as_date(value: str | dt.date | None) -> dt.date | None:
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def date_to_key(value: dt.date) -> int:
    return value.year * 10000 + value.month * 100 + value.day


def in_range(df: DataFrame, inicio=None, fin=None) -> DataFrame:
    """Rows whose calendar date lies in [inicio, fin]; a missing bound is open."""
    start, end = as_date(inicio), as_date(fin)
    if start is not None:
        df = df.where(F.col("tiempo_key") >= date_to_key(start))
    if end is not None:
        df = df.where(F.col("tiempo_key") <= date_to_key(end))
    return df


def apply_member_filters(lines: DataFrame, star: Star, categoria: str | None = None,
                         provincia: str | None = None, almacen: str | None = None) -> DataFrame:
    """Keep lines whose category, client province or store name equals the given member.

    Each filter is applied as a semi-join against the (filtered) dimension, so only
    the matching keys travel to the join and the fact keeps its own columns.
    """
    if categoria is not None:
        keys = product_names(star).where(F.col("categoria") == member(F.lit(categoria))).select("producto_id")
        lines = lines.join(keys, "producto_id", "left_semi")
    if provincia is not None:
        keys = geography_names(star).where(F.col("provincia") == member(F.lit(provincia))).select(
            "provincia_id", "canton_id", "distrito_id")
        lines = lines.join(bounded(keys), ["provincia_id", "canton_id", "distrito_id"], "left_semi")
    if almacen is not None:
        keys = store_names(star).where(F.col("almacen") == member(F.lit(almacen))).select("almacen_id")
        lines = lines.join(bounded(keys), "almacen_id", "left_semi")
    return lines


def calendar_years(star: Star) -> list[int]:
    """Years of the calendar (a handful of values; they name output columns)."""
    rows = star.dim_tiempo.select("ANIO_CAL").distinct().orderBy("ANIO_CAL").collect()
    return [int(r[0]) for r in rows]


def combine_rows(*frames: DataFrame) -> DataFrame:
    """Collapse one-row frames with disjoint columns into one row (no join needed)."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    cols = []
    for f in frames:
        cols.extend(c for c in f.columns if c not in cols)
    return out.agg(*[F.first(c, ignorenulls=True).alias(c) for c in cols])


def year_columns(years: list[int], value: str, year_col: str = "anio", prefix: str = "ventas_") -> list:
    """Conditional sums, one per year, 0 where none (exact, as double)."""
    return [
        F.coalesce(F.sum(F.when(F.col(year_col) == y, F.col(value))), F.lit(0)).cast("double").alias(f"{prefix}{y}")
        for y in years
    ]
