"""Cross-tabs of sales over any two axes of the cube, computed together in one pass."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.functions import money
from vitrina.plans.common import valid_lines, with_calendar, with_category, with_geography
from vitrina.plans.star import Star, star_sql

AXES = ("provincia", "canton", "distrito", "categoria", "anio", "mes")
MEASURES = ("monto_total", "margen", "transacciones", "ordenes", "cantidad")


def _axis_rows(star: Star) -> DataFrame:
    """One row for each order and category, with all axes; ``primera`` is 1 on one row of each order."""
    lines = valid_lines(star).groupBy("venta_id", "tiempo_key", "producto_id", "provincia_id", "canton_id", "distrito_id").agg(
        F.sum("monto_total").alias("v"), F.sum("margen").alias("m"), F.sum("cantidad").alias("q"))
    named = with_geography(with_calendar(with_category(lines, star), star, "anio", "mes_nombre"), star, "provincia", "canton", "distrito")
    named = named.withColumn("anio", F.col("anio").cast("string")).withColumn("mes", F.col("mes_nombre"))
    others = [x for x in AXES if x != "categoria"]
    rows = named.groupBy("venta_id", *AXES).agg(*(F.sum(x).alias(x) for x in "vmq"))
    orders = rows.groupBy("venta_id", *others).agg(F.collect_list(F.struct("categoria", "v", "m", "q")).alias("x"))
    return orders.select(*others, F.posexplode("x").alias("k", "x")).select(
        *others, "x.*", F.when(F.col("k") == 0, 1).otherwise(0).alias("primera"))


def cross_tabs(star: Star) -> DataFrame:
    """Sales for every ordered pair of different axes and every two of their members, 0 where there are none.

    An order has one place and one date, so that its rows differ in category only. They are counted as
    transactions, and the marked one of each as an order, which needs no distinct counts.
    """
    pairs = list(combinations(AXES, 2))
    rows = _axis_rows(star)
    cells = rows.groupingSets([[F.col(a), F.col(b)] for a, b in pairs], *map(F.col, AXES)).agg(
        F.grouping_id().alias("g"), F.sum("v").alias("v"), F.sum("m").alias("m"), F.count("*").alias("t"), F.sum("primera").alias("o"), F.sum("q").alias("q"))
    # In the grouping id, the bit of an axis is 0 where it takes part; the first axis has the highest.
    bits = {x: 1 << len(AXES) - 1 - k for k, x in enumerate(AXES)}
    all_bits = sum(bits.values())
    sets = F.array(*(F.struct(F.lit(all_bits - bits[a] - bits[b]).cast("bigint").alias("g"), F.lit(a).alias("a"), F.lit(b).alias("b"), F.col(a).alias("x"),
                              F.col(b).alias("y")) for a, b in pairs))
    own = F.filter(sets, lambda s: s["g"] == F.col("g"))[0]
    # Orders with several categories: where category is no axis, each order counts once.
    orders = F.when(own["a"].eqNullSafe("categoria") | own["b"].eqNullSafe("categoria"), F.col("t")).otherwise(F.col("o"))
    values = [money("v").alias("monto_total"), money("m").alias("margen"), F.col("t").alias("transacciones"), orders.alias("ordenes"), F.col("q").cast("bigint").alias("cantidad")]
    one = cells.select(own.alias("s"), *values)
    turned = F.array(*(F.struct(F.col(f"s.{a}").alias("eje_filas"), F.col(f"s.{b}").alias("eje_columnas"), F.col(f"s.{x}").alias("fila"),
                                F.col(f"s.{y}").alias("columna")) for a, b, x, y in ("abxy", "bayx")))
    found = one.select(F.explode(turned).alias("e"), *MEASURES).select("e.*", *MEASURES)
    # Members are bounded by the dimensions; their combinations are the grid of each table.
    members = found.select(F.col("eje_filas").alias("eje"), F.col("fila").alias("miembro")).distinct().agg(F.collect_list(F.struct("eje", "miembro")).alias("todos"))
    grid = members.select("todos", F.explode("todos").alias("f")).select("f", F.explode(F.filter("todos", lambda x: x["eje"] != F.col("f.eje"))).alias("c")).select(
        F.col("f.eje").alias("eje_filas"), F.col("c.eje").alias("eje_columnas"), F.col("f.miembro").alias("fila"), F.col("c.miembro").alias("columna"))
    return grid.join(found, ["eje_filas", "eje_columnas", "fila", "columna"], "left").fillna(0, list(MEASURES))


def wide_table(cells: DataFrame, filas: str, columnas: str, medida: str = "monto_total") -> DataFrame:
    """One of ``cross_tabs`` with a row for each member of ``filas`` and a column for each of ``columnas``."""
    if filas not in AXES or columnas not in AXES or filas == columnas:
        raise ValueError(f"unknown or equal axes {filas!r} and {columnas!r}; expected two of {AXES}")
    if medida not in MEASURES:
        raise ValueError(f"unknown measure {medida!r}; expected one of {MEASURES}")
    own = cells.where((F.col("eje_filas") == filas) & (F.col("eje_columnas") == columnas))
    return own.groupBy(F.col("fila").alias(filas)).pivot("columna").agg(F.first(medida))


def pivot_cubo_job(spark, folder):
    return cross_tabs(Star.from_sources(spark, folder))


def _cross_tabs_sql() -> str:
    tables = "\nUNION ALL ".join(
        f"""SELECT '{a}' AS ef, '{b}' AS ec, f.m AS fila, c.m AS columna, coalesce(v, 0), coalesce(g, 0), coalesce(t, 0), coalesce(o, 0), coalesce(q, 0)
        FROM (SELECT DISTINCT {a} AS m FROM l) f CROSS JOIN (SELECT DISTINCT {b} AS m FROM l) c LEFT JOIN (
          SELECT {a} AS x, {b} AS y, CAST(sum(monto_total) AS DOUBLE) AS v, CAST(sum(margen) AS DOUBLE) AS g, count(DISTINCT (venta_id, categoria)) AS t,
                 count(DISTINCT venta_id) AS o, CAST(sum(cantidad) AS BIGINT) AS q FROM l GROUP BY ALL) z ON z.x = f.m AND z.y = c.m"""
        for a in AXES for b in AXES if a != b)
    return star_sql(f"""
, l AS (SELECT f.venta_id, f.monto_total, f.margen, f.cantidad, rtrim(g.provincia) AS provincia, rtrim(g.canton) AS canton, rtrim(g.distrito) AS distrito,
               rtrim(p.categoria) AS categoria, CAST(t.ANIO_CAL AS VARCHAR) AS anio, rtrim(t.MES_NOMBRE) AS mes
        FROM fact_ventas f JOIN dim_tiempo t ON f.tiempo_key = t.ID_FECHA JOIN dim_producto p USING (producto_id)
        JOIN dim_geografia g USING (provincia_id, canton_id, distrito_id) WHERE f.venta_cancelada = 0)
{tables}""")


CROSS_TABS_SQL = _cross_tabs_sql()
