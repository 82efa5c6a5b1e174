"""Web-behaviour and search analytics: activity per type, device, browser, product and
day; conversion funnels; session metrics; searched-versus-sold products.

Ids that are unknown stay null (never 0), so "distinct users" counts non-null
client ids. Session-level measures pre-reduce events to one row per session before
counting, which avoids expanding rows for several distinct counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrina.functions import int_mean, pct_half_up, ratio_half_up
from vitrina.operators.keys import stable_key
from vitrina.operators.stages import stage_rows, with_stage_percents
from vitrina.plans.common import (
    DEFAULT_CUTOFF, between, combine_rows, in_range, until_month, up_to_month, valid_lines, with_calendar,
)
from vitrina.plans.star import BROWSER_KIND, Star, build_fact_comportamiento_web, event_category


def _events(star: Star) -> DataFrame:
    return star.fact_comportamiento_web


def _searches(star: Star) -> DataFrame:
    return star.fact_busquedas


def _activity(total_name: str = "total_eventos", users: bool = True) -> list:
    out = [F.count(F.lit(1)).alias(total_name)]
    if users:
        out.append(F.countDistinct("cliente_id").alias("usuarios_unicos"))
    return out


def _conversions(name: str = "conversiones") -> F.Column:
    return F.coalesce(F.sum("genero_venta"), F.lit(0)).cast("bigint").alias(name)


def events_by_type(star: Star) -> DataFrame:
    """Per event type: events, users, integer mean time on page, conversions, rate."""
    out = star.events_with("tipo_evento").groupBy("tipo_evento").agg(
        *_activity(), int_mean("tiempo_pagina_segundos").alias("tiempo_promedio_segundos"), _conversions())
    return out.select("tipo_evento", event_category(F.col("tipo_evento")).alias("categoria_evento"), "total_eventos", "usuarios_unicos",
                      "tiempo_promedio_segundos", "conversiones",
                      pct_half_up("conversiones", "total_eventos").alias("tasa_conversion")).orderBy(
        F.col("total_eventos").desc(), "tipo_evento")


def _events_per(star: Star, *texts: str) -> DataFrame:
    """Events, users and conversions per device or browser; clients are counted one row each."""
    per_client = star.events_with(*texts).groupBy(*texts, "cliente_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("genero_venta").alias("c"))
    return per_client.groupBy(*texts).agg(
        F.sum("n").cast("bigint").alias("total_eventos"), F.count("cliente_id").alias("usuarios_unicos"),
        F.coalesce(F.sum("c"), F.lit(0)).cast("bigint").alias("conversiones"))


def events_by_device(star: Star) -> DataFrame:
    out = _events_per(star, "tipo_dispositivo", "dispositivo", "sistema_operativo")
    return out.withColumn("tasa_conversion", pct_half_up("conversiones", "total_eventos")).orderBy(
        F.col("total_eventos").desc(), "tipo_dispositivo", "dispositivo", "sistema_operativo")


def events_by_browser(star: Star) -> DataFrame:
    out = _events_per(star, "navegador").select(
        "navegador", F.lit(BROWSER_KIND).alias("tipo_navegador"), "total_eventos", "usuarios_unicos", "conversiones")
    return out.withColumn("tasa_conversion", pct_half_up("conversiones", "total_eventos")).orderBy(
        F.col("total_eventos").desc(), "navegador")


def _product_attrs(star: Star) -> DataFrame:
    return star.dim_producto.select(
        "producto_id", F.col("nombre_producto").alias("producto"), "categoria",
        F.col("precio_unitario").cast("double").alias("precio_unitario"))


def viewed_products(star: Star, top_n: int = 20) -> DataFrame:
    """Top products by web events that reference them, with buyers and conversion."""
    per_id = _events(star).where(F.col("producto_id").isNotNull()).groupBy("producto_id", "cliente_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("genero_venta").alias("c"))
    e = per_id.join(_product_attrs(star), "producto_id")
    out = e.groupBy("producto", "categoria", "precio_unitario").agg(
        F.sum("n").cast("bigint").alias("total_visualizaciones"),
        F.countDistinct("cliente_id").alias("usuarios_unicos"),
        F.coalesce(F.sum("c"), F.lit(0)).cast("bigint").alias("veces_comprado"))
    out = out.withColumn("tasa_conversion", pct_half_up("veces_comprado", "total_visualizaciones"))
    return out.orderBy(F.col("total_visualizaciones").desc(), "producto", "categoria").limit(top_n)


def events_by_day(star: Star) -> DataFrame:
    per_day = _events(star).groupBy("tiempo_key").agg(
        *_activity(), _conversions(), int_mean("tiempo_pagina_segundos").alias("tiempo_promedio_segundos"))
    out = with_calendar(per_day, star, "fecha", "dia_semana")
    return out.select("fecha", "dia_semana", "total_eventos", "usuarios_unicos", "conversiones",
                      "tiempo_promedio_segundos").orderBy(F.col("fecha").desc())


def web_totals(star: Star) -> DataFrame:
    """Headline totals over the per-type rows."""
    t = events_by_type(star).agg(
        F.coalesce(F.sum("total_eventos"), F.lit(0)).cast("bigint").alias("total_eventos"),
        F.max("usuarios_unicos").alias("usuarios_max"),
        F.coalesce(F.sum("conversiones"), F.lit(0)).cast("bigint").alias("conversiones"))
    return t.withColumn("tasa_conversion_global", pct_half_up("conversiones", "total_eventos"))


def _search_measures(total: str = "total_busquedas", conv: str = "conversiones") -> list:
    return [F.count(F.lit(1)).alias(total), F.countDistinct("cliente_id").alias("usuarios_unicos"),
            int_mean("cantidad_resultados").alias("promedio_resultados"), _conversions(conv)]


def searches_by_device(star: Star) -> DataFrame:
    out = star.searches_with("tipo_dispositivo", "dispositivo").groupBy("tipo_dispositivo", "dispositivo").agg(*_search_measures())
    return out.withColumn("tasa_conversion", pct_half_up("conversiones", "total_busquedas")).orderBy(
        F.col("total_busquedas").desc(), "tipo_dispositivo", "dispositivo")


def searches_by_browser(star: Star) -> DataFrame:
    out = star.searches_with("navegador").groupBy("navegador").agg(*_search_measures())
    return out.withColumn("tasa_conversion", pct_half_up("conversiones", "total_busquedas")).orderBy(
        F.col("total_busquedas").desc(), "navegador")


def searched_products(star: Star, top_n: int = 20) -> DataFrame:
    s = _searches(star).where(F.col("producto_id").isNotNull()).join(_product_attrs(star), "producto_id")
    out = s.groupBy("producto", "categoria", "precio_unitario").agg(*_search_measures(conv="veces_comprado"))
    out = out.withColumn("tasa_conversion", pct_half_up("veces_comprado", "total_busquedas"))
    return out.orderBy(F.col("total_busquedas").desc(), "producto", "categoria").limit(top_n)


def searches_by_day(star: Star) -> DataFrame:
    per_day = _searches(star).groupBy("tiempo_key").agg(*_search_measures())
    out = with_calendar(per_day, star, "fecha", "dia_semana")
    return out.select("fecha", "dia_semana", "total_busquedas", "usuarios_unicos", "promedio_resultados",
                      "conversiones").orderBy(F.col("fecha").desc())


def search_summary(star: Star) -> DataFrame:
    s = _searches(star).agg(
        F.count(F.lit(1)).alias("total_busquedas"), F.countDistinct("cliente_id").alias("usuarios_unicos"),
        int_mean("cantidad_resultados").alias("promedio_resultados"), _conversions("conversiones_totales"),
        F.count(F.when(F.col("cantidad_resultados") == 0, 1)).alias("busquedas_sin_resultado"))
    return s.select(
        "total_busquedas", "usuarios_unicos", "promedio_resultados", "conversiones_totales",
        pct_half_up("conversiones_totales", "total_busquedas").alias("tasa_conversion_global"),
        "busquedas_sin_resultado",
        pct_half_up("busquedas_sin_resultado", "total_busquedas").alias("porcentaje_sin_resultado"))


def event_funnel(star: Star) -> DataFrame:
    """Five stages of the event funnel with percent of the first and previous stage."""
    e = _events(star)
    wide = e.agg(
        F.count(F.lit(1)).alias("total"),
        F.count(F.when(F.col("cliente_reconocido") == 1, 1)).alias("identificados"),
        F.count("producto_id").alias("con_producto"),
        F.count(F.when(F.col("genero_venta") == 1, 1)).alias("con_venta"),
        F.countDistinct(F.when(F.col("genero_venta") == 1, F.col("venta_id"))).alias("ventas"))
    rows = stage_rows(wide, [
        ("Total Eventos", "total"), ("Eventos con Cliente Identificado", "identificados"),
        ("Eventos con Producto", "con_producto"), ("Eventos que Generaron Venta", "con_venta"),
        ("Ventas Completadas", "ventas")])
    return with_stage_percents(rows).orderBy("orden").select(
        "etapa", "cantidad", "porcentaje_del_total", "porcentaje_anterior")


def event_funnel_by_date(star: Star, inicio=None, fin=None) -> DataFrame:
    """Five stages mixing events and searches over a date range."""
    e = in_range(_events(between(star, inicio, fin)), inicio, fin).agg(
        F.count(F.lit(1)).alias("total"),
        F.count(F.when(F.col("cliente_reconocido") == 1, 1)).alias("identificados"),
        F.count("producto_id").alias("con_producto"),
        F.count(F.when(F.col("genero_venta") == 1, 1)).alias("conversiones"))
    s = in_range(_searches(between(star, inicio, fin)), inicio, fin).agg(F.count(F.lit(1)).alias("busquedas"))
    wide = combine_rows(e, s)
    rows = stage_rows(wide, [
        ("Total Eventos", "total"), ("Clientes Identificados", "identificados"),
        ("Visualización de Productos", "con_producto"), ("Búsquedas Realizadas", "busquedas"),
        ("Conversiones (Ventas)", "conversiones")])
    return with_stage_percents(rows, "porcentaje_total", None).orderBy("orden").select(
        "etapa", "cantidad", "porcentaje_total")


def session_events(star: Star, *texts: str) -> DataFrame:
    """Events with their session code: from the event itself, or from the written session dimension."""
    if star.sources is not None:
        return build_fact_comportamiento_web(star.src.eventos_web, keep=("codigo_sesion",), texts=texts)
    return star.events_with(*texts).join(star.dim_sesion.select("evento_id", "codigo_sesion"), "evento_id")


SESSION_STAGES = (
    ("Total Sesiones", None),
    ("Clientes Identificados", "identificado"),
    ("Añadir al Carrito", "ANADIR_CARRITO"),
    ("Vista de Ofertas", "VISTA_OFERTAS"),
    ("Iniciar Checkout", "INICIAR_CHECKOUT"),
    ("Conversión de Ventas", "venta"),
)


def session_flags(events: DataFrame) -> DataFrame:
    """One row per session with a 0/1 flag per funnel stage (pre-reduced, skew-safe)."""
    flags = [F.max(F.when(F.col("cliente_reconocido") == 1, 1).otherwise(0)).alias("identificado")]
    for _, code in SESSION_STAGES[2:5]:
        flags.append(F.max(F.when(F.col("tipo_evento_id") == stable_key(F.lit(code)), 1).otherwise(0)).alias(code))
    flags.append(F.max(F.when(F.col("genero_venta") == 1, 1).otherwise(0)).alias("venta"))
    return events.groupBy("codigo_sesion").agg(*flags)


def funnel_from_flags(flags: DataFrame) -> DataFrame:
    wide = flags.agg(F.count(F.lit(1)).alias("sesiones"),
                     *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for _, c in SESSION_STAGES[1:]])
    rows = stage_rows(wide, [(label, c or "sesiones") for label, c in SESSION_STAGES])
    return rows.orderBy("orden").select("etapa", "cantidad")


def session_funnel(star: Star, anio: int = DEFAULT_CUTOFF[0], mes: int = DEFAULT_CUTOFF[1]) -> DataFrame:
    """Distinct sessions reaching each stage, events up to a cut-off month."""
    events = up_to_month(session_events(until_month(star, anio, mes)), anio, mes)
    return funnel_from_flags(session_flags(events))


def web_session_metrics(star: Star, anio: int = DEFAULT_CUTOFF[0], mes: int = DEFAULT_CUTOFF[1]) -> DataFrame:
    events = up_to_month(session_events(until_month(star, anio, mes), "navegador"), anio, mes)
    groups = events.groupingSets([["codigo_sesion"], ["navegador"]], "codigo_sesion", "navegador").agg(
        F.count("*").alias("n"), F.max("genero_venta").alias("venta"), F.grouping("codigo_sesion").alias("sin_sesion"))
    session = F.col("sin_sesion") == 0
    row = groups.agg(
        F.count(F.when(session, 1)).alias("usuarios_unicos"), F.coalesce(F.sum(F.when(session, F.col("venta"))), F.lit(0)).alias("_conv"),
        F.count("navegador").alias("navegadores_diferentes"), F.coalesce(F.sum(F.when(session, F.col("n"))), F.lit(0)).alias("total_eventos"))
    return row.select(
        F.coalesce(pct_half_up("_conv", "usuarios_unicos"), F.lit(0.0)).alias("tasa_conversion"),
        "usuarios_unicos", "navegadores_diferentes", "total_eventos")


def conversion_rate(star: Star, inicio=None, fin=None) -> DataFrame:
    """Session conversion over a date range; an empty range gives zeros."""
    events = in_range(session_events(between(star, inicio, fin)), inicio, fin)
    per_session = events.groupBy("codigo_sesion").agg(
        F.count(F.lit(1)).alias("n"), F.max("genero_venta").alias("venta"))
    out = per_session.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_eventos"),
        F.coalesce(F.sum("venta"), F.lit(0)).cast("bigint").alias("conversiones"),
        F.count(F.lit(1)).alias("usuarios_unicos"))
    return out.select("total_eventos", "conversiones",
                      F.coalesce(pct_half_up("conversiones", "usuarios_unicos"), F.lit(0.0)).alias("tasa_conversion"),
                      "usuarios_unicos")


def device_metrics(star: Star, inicio=None, fin=None) -> DataFrame:
    out = in_range(between(star, inicio, fin).events_with("tipo_dispositivo"), inicio, fin).groupBy("tipo_dispositivo").agg(
        *_activity(), _conversions(), int_mean("tiempo_pagina_segundos").alias("tiempo_promedio_segundos"))
    return out.select("tipo_dispositivo", "total_eventos", "usuarios_unicos", "conversiones",
                      pct_half_up("conversiones", "total_eventos").alias("tasa_conversion"),
                      "tiempo_promedio_segundos").orderBy(F.col("total_eventos").desc(), "tipo_dispositivo")


def searched_vs_sold(star: Star, top_n: int = 20, inicio=None, fin=None) -> DataFrame:
    """Most searched products against their sales; both one-sided cases kept."""
    searched = in_range(_searches(between(star, inicio, fin)), inicio, fin).where(F.col("producto_id").isNotNull()).groupBy(
        "producto_id").agg(F.count(F.lit(1)).alias("num_busquedas"))
    searched = searched.join(star.dim_producto.select("producto_id", "nombre_producto", "categoria"), "producto_id")
    sold = in_range(valid_lines(between(star, inicio, fin)), inicio, fin).groupBy("producto_id").agg(
        F.countDistinct("venta_id").alias("num_ventas"), F.sum("cantidad").cast("bigint").alias("unidades_vendidas"))
    both = searched.join(sold, "producto_id", "full_outer")
    out = both.select(
        "producto_id",
        F.coalesce("nombre_producto", F.lit("")).alias("nombre_producto"),
        F.coalesce("categoria", F.lit("")).alias("categoria"),
        F.coalesce("num_busquedas", F.lit(0)).cast("bigint").alias("num_busquedas"),
        F.coalesce("num_ventas", F.lit(0)).cast("bigint").alias("num_ventas"),
        F.coalesce("unidades_vendidas", F.lit(0)).cast("bigint").alias("unidades_vendidas"),
        F.when(F.col("num_busquedas").isNull(), F.lit(0.0))
        .otherwise(pct_half_up(F.col("num_ventas"), F.col("num_busquedas"))).alias("tasa_conversion_busqueda"),
    )
    return out.orderBy(F.col("num_busquedas").desc(), F.col("producto_id").asc()).limit(top_n)


def search_counts(star: Star, top_n: int = 10) -> DataFrame:
    """Search counts per device model, browser, operating system and device type."""
    texts = ("tipo_dispositivo", "dispositivo", "sistema_operativo", "navegador")
    keyed = star.searches_with(*texts).groupBy(*texts).agg(F.count(F.lit(1)).alias("n"))

    def counts(name: str, col: str) -> DataFrame:
        return keyed.groupBy(F.col(col).alias("valor")).agg(F.sum("n").cast("bigint").alias("total_busquedas")) \
            .select(F.lit(name).alias("agrupacion"), "valor", "total_busquedas")

    ranked = counts("dispositivo", "dispositivo").unionByName(counts("tipo_dispositivo", "tipo_dispositivo"))
    w = Window.partitionBy("agrupacion").orderBy(F.col("total_busquedas").desc(), F.col("valor").asc_nulls_last())
    ranked = ranked.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= top_n).drop("_r")
    return counts("navegador", "navegador").unionByName(counts("sistema_operativo", "sistema_operativo")) \
        .unionByName(ranked).orderBy("agrupacion", F.col("total_busquedas").desc(), F.col("valor").asc_nulls_last())


def search_metrics(star: Star) -> DataFrame:
    s = _searches(star).agg(
        F.count(F.lit(1)).alias("total_busquedas"),
        F.countDistinct("producto_id").alias("productos_buscados"),
        F.countDistinct(F.when(F.col("genero_venta") == 1, F.col("busqueda_id"))).alias("busquedas_con_venta"),
        F.sum("cantidad_resultados").alias("_s"), F.count("cantidad_resultados").alias("_n"))
    return s.select("total_busquedas", "productos_buscados", "busquedas_con_venta",
                    ratio_half_up("_s", "_n", 1).alias("promedio_resultados"))


def warehouse_web_metrics(star: Star) -> DataFrame:
    return _events(star).agg(
        F.count(F.lit(1)).alias("total_eventos"), _conversions(),
        int_mean("tiempo_pagina_segundos").alias("tiempo_promedio"))


# Jobs over an extract folder.

def _star(spark: SparkSession, folder: str) -> Star:
    return Star.from_sources(spark, folder)


def web_eventos_tipo_job(spark, folder):
    return events_by_type(_star(spark, folder))


def web_dispositivos_job(spark, folder):
    return events_by_device(_star(spark, folder))


def web_navegadores_job(spark, folder):
    return events_by_browser(_star(spark, folder))


def web_productos_vistos_job(spark, folder, top_n=20):
    return viewed_products(_star(spark, folder), top_n)


def web_eventos_tiempo_job(spark, folder):
    return events_by_day(_star(spark, folder))


def web_totales_job(spark, folder):
    return web_totals(_star(spark, folder))


def busq_dispositivo_job(spark, folder):
    return searches_by_device(_star(spark, folder))


def busq_navegador_job(spark, folder):
    return searches_by_browser(_star(spark, folder))


def busq_productos_job(spark, folder, top_n=20):
    return searched_products(_star(spark, folder), top_n)


def busq_tiempo_job(spark, folder):
    return searches_by_day(_star(spark, folder))


def busq_resumen_job(spark, folder):
    return search_summary(_star(spark, folder))


def funnel_eventos_job(spark, folder):
    return event_funnel(_star(spark, folder))


def funnel_eventos_fecha_job(spark, folder, inicio=None, fin=None):
    return event_funnel_by_date(_star(spark, folder), inicio, fin)


def funnel_sesiones_job(spark, folder, anio=DEFAULT_CUTOFF[0], mes=DEFAULT_CUTOFF[1]):
    return session_funnel(_star(spark, folder), anio, mes)


def web_metricas_job(spark, folder, anio=DEFAULT_CUTOFF[0], mes=DEFAULT_CUTOFF[1]):
    return web_session_metrics(_star(spark, folder), anio, mes)


def tasa_conversion_job(spark, folder, inicio=None, fin=None):
    return conversion_rate(_star(spark, folder), inicio, fin)


def metricas_dispositivos_job(spark, folder, inicio=None, fin=None):
    return device_metrics(_star(spark, folder), inicio, fin)


def buscados_vs_vendidos_job(spark, folder, top_n=20, inicio=None, fin=None):
    return searched_vs_sold(_star(spark, folder), top_n, inicio, fin)


def busq_conteos_job(spark, folder):
    return search_counts(_star(spark, folder))


def busq_metricas_job(spark, folder):
    return search_metrics(_star(spark, folder))


def dw_web_metricas_job(spark, folder):
    return warehouse_web_metrics(_star(spark, folder))


# Reference SQL (DuckDB dialect, over the star CTEs).

def _pct_sql(a: str, b: str) -> str:
    return (f"CAST(round(CAST(100 * CAST({a} AS DOUBLE) / NULLIF(CAST({b} AS DOUBLE), 0) AS DECIMAL(28,8)), 2)"
            " AS DOUBLE)")


def _events_by_type_sql() -> str:
    from vitrina.plans.star import star_sql
    return star_sql(f"""
SELECT t.tipo_evento, t.categoria_evento, count(*) AS n, count(DISTINCT f.cliente_id),
       CAST(trunc(sum(f.tiempo_pagina_segundos) / count(f.tiempo_pagina_segundos)) AS BIGINT),
       sum(f.genero_venta), {_pct_sql('sum(f.genero_venta)', 'count(*)')}
FROM fact_comportamiento_web f JOIN dim_tipo_evento t USING (tipo_evento_id)
GROUP BY t.tipo_evento, t.categoria_evento""")


EVENTS_BY_TYPE_SQL = _events_by_type_sql()


def _search_summary_sql() -> str:
    from vitrina.plans.star import star_sql
    return star_sql(f"""
SELECT count(*), count(DISTINCT cliente_id),
       CAST(trunc(sum(cantidad_resultados) / count(cantidad_resultados)) AS BIGINT), sum(genero_venta),
       {_pct_sql('sum(genero_venta)', 'count(*)')}, count(*) FILTER (WHERE cantidad_resultados = 0),
       {_pct_sql('count(*) FILTER (WHERE cantidad_resultados = 0)', 'count(*)')}
FROM fact_busquedas""")


SEARCH_SUMMARY_SQL = _search_summary_sql()


def _session_funnel_sql(anio: int = DEFAULT_CUTOFF[0], mes: int = DEFAULT_CUTOFF[1]) -> str:
    from vitrina.plans.star import star_sql
    return star_sql(f"""
, e AS (SELECT s.codigo_sesion, f.*, t.tipo_evento
        FROM fact_comportamiento_web f JOIN dim_sesion s USING (evento_id) JOIN dim_tipo_evento t USING (tipo_evento_id)
        WHERE f.tiempo_key // 100 <= {anio * 100 + mes})
SELECT 'Total Sesiones', count(DISTINCT codigo_sesion) FROM e
UNION ALL SELECT 'Clientes Identificados', count(DISTINCT codigo_sesion) FILTER (WHERE cliente_reconocido = 1) FROM e
UNION ALL SELECT 'Añadir al Carrito', count(DISTINCT codigo_sesion) FILTER (WHERE tipo_evento = 'ANADIR_CARRITO') FROM e
UNION ALL SELECT 'Vista de Ofertas', count(DISTINCT codigo_sesion) FILTER (WHERE tipo_evento = 'VISTA_OFERTAS') FROM e
UNION ALL SELECT 'Iniciar Checkout', count(DISTINCT codigo_sesion) FILTER (WHERE tipo_evento = 'INICIAR_CHECKOUT') FROM e
UNION ALL SELECT 'Conversión de Ventas', count(DISTINCT codigo_sesion) FILTER (WHERE genero_venta = 1) FROM e""")


SESSION_FUNNEL_SQL = _session_funnel_sql()


def approx_users_by_day(star: Star, rsd: float = 0.01) -> DataFrame:
    """Per day: exact events and HyperLogLog++ estimates of distinct identified users and
    sessions (mergeable sketches: no exact distinct set is shuffled or held per day)."""
    events = session_events(star)
    per_day = events.groupBy("tiempo_key").agg(
        F.count(F.lit(1)).alias("total_eventos"),
        F.approx_count_distinct("cliente_id", rsd).cast("bigint").alias("usuarios_aprox"),
        F.approx_count_distinct("codigo_sesion", rsd).cast("bigint").alias("sesiones_aprox"))
    return with_calendar(per_day, star, "fecha").select(
        "fecha", "total_eventos", "usuarios_aprox", "sesiones_aprox").orderBy(F.col("fecha").desc())


def approx_usuarios_web_dia_job(spark, folder):
    return approx_users_by_day(_star(spark, folder))


_IMEAN = "CAST(trunc(sum({0}) / count({0})) AS BIGINT)"


def _web_sql(body: str) -> str:
    from vitrina.plans.star import star_sql
    return star_sql(body)


def _pct(a: str, b: str) -> str:
    from vitrina.plans.star import pct_sql
    return pct_sql(a, b)


EVENTS_BY_DEVICE_SQL = _web_sql(f"""
SELECT d.tipo_dispositivo, d.dispositivo, d.sistema_operativo, count(*), count(DISTINCT f.cliente_id),
       sum(f.genero_venta), {_pct('sum(f.genero_venta)', 'count(*)')}
FROM fact_comportamiento_web f JOIN dim_dispositivo d USING (dispositivo_id)
GROUP BY d.tipo_dispositivo, d.dispositivo, d.sistema_operativo""")

EVENTS_BY_BROWSER_SQL = _web_sql(f"""
SELECT n.navegador, n.tipo_navegador, count(*), count(DISTINCT f.cliente_id), sum(f.genero_venta),
       {_pct('sum(f.genero_venta)', 'count(*)')}
FROM fact_comportamiento_web f JOIN dim_navegador n USING (navegador_id) GROUP BY n.navegador, n.tipo_navegador""")

VIEWED_PRODUCTS_SQL = _web_sql(f"""
SELECT p.nombre_producto AS producto, p.categoria, CAST(p.precio_unitario AS DOUBLE), count(*) AS n,
       count(DISTINCT f.cliente_id), sum(f.genero_venta), {_pct('sum(f.genero_venta)', 'count(*)')}
FROM fact_comportamiento_web f JOIN dim_producto p USING (producto_id) WHERE f.producto_id IS NOT NULL
GROUP BY p.nombre_producto, p.categoria, CAST(p.precio_unitario AS DOUBLE)
ORDER BY n DESC, producto, p.categoria LIMIT 20""")

EVENTS_BY_DAY_SQL = _web_sql(f"""
SELECT t.FECHA_CAL, rtrim(t.DIA_SEM_NOMBRE), count(*), count(DISTINCT f.cliente_id), sum(f.genero_venta),
       {_IMEAN.format('f.tiempo_pagina_segundos')}
FROM fact_comportamiento_web f JOIN dim_tiempo t ON f.tiempo_key = t.ID_FECHA GROUP BY t.FECHA_CAL, t.DIA_SEM_NOMBRE""")

WEB_TOTALS_SQL = _web_sql(f"""
, per AS (SELECT t.tipo_evento, count(*) AS n, count(DISTINCT f.cliente_id) AS u, sum(f.genero_venta) AS c
          FROM fact_comportamiento_web f JOIN dim_tipo_evento t USING (tipo_evento_id) GROUP BY t.tipo_evento)
SELECT CAST(COALESCE(sum(n), 0) AS BIGINT), max(u), CAST(COALESCE(sum(c), 0) AS BIGINT), {_pct('sum(c)', 'sum(n)')}
FROM per""")

SEARCHES_BY_DEVICE_SQL = _web_sql(f"""
SELECT d.tipo_dispositivo, d.dispositivo, count(*), count(DISTINCT b.cliente_id),
       {_IMEAN.format('b.cantidad_resultados')}, sum(b.genero_venta), {_pct('sum(b.genero_venta)', 'count(*)')}
FROM fact_busquedas b JOIN dim_dispositivo d USING (dispositivo_id) GROUP BY d.tipo_dispositivo, d.dispositivo""")

SEARCHES_BY_BROWSER_SQL = _web_sql(f"""
SELECT n.navegador, count(*), count(DISTINCT b.cliente_id), {_IMEAN.format('b.cantidad_resultados')},
       sum(b.genero_venta), {_pct('sum(b.genero_venta)', 'count(*)')}
FROM fact_busquedas b JOIN dim_navegador n USING (navegador_id) GROUP BY n.navegador""")

SEARCHED_PRODUCTS_SQL = _web_sql(f"""
SELECT p.nombre_producto AS producto, p.categoria, CAST(p.precio_unitario AS DOUBLE), count(*) AS n,
       count(DISTINCT b.cliente_id), {_IMEAN.format('b.cantidad_resultados')}, sum(b.genero_venta),
       {_pct('sum(b.genero_venta)', 'count(*)')}
FROM fact_busquedas b JOIN dim_producto p USING (producto_id) WHERE b.producto_id IS NOT NULL
GROUP BY p.nombre_producto, p.categoria, CAST(p.precio_unitario AS DOUBLE)
ORDER BY n DESC, producto, p.categoria LIMIT 20""")

SEARCHES_BY_DAY_SQL = _web_sql(f"""
SELECT t.FECHA_CAL, rtrim(t.DIA_SEM_NOMBRE), count(*), count(DISTINCT b.cliente_id),
       {_IMEAN.format('b.cantidad_resultados')}, sum(b.genero_venta)
FROM fact_busquedas b JOIN dim_tiempo t ON b.tiempo_key = t.ID_FECHA GROUP BY t.FECHA_CAL, t.DIA_SEM_NOMBRE""")

EVENT_FUNNEL_SQL = _web_sql("""
, s AS (SELECT 1 AS o, 'Total Eventos' AS etapa, count(*) AS n FROM fact_comportamiento_web
        UNION ALL SELECT 2, 'Eventos con Cliente Identificado', count(*) FILTER (WHERE cliente_reconocido = 1)
                  FROM fact_comportamiento_web
        UNION ALL SELECT 3, 'Eventos con Producto', count(producto_id) FROM fact_comportamiento_web
        UNION ALL SELECT 4, 'Eventos que Generaron Venta', count(*) FILTER (WHERE genero_venta = 1)
                  FROM fact_comportamiento_web
        UNION ALL SELECT 5, 'Ventas Completadas', count(DISTINCT venta_id) FILTER (WHERE genero_venta = 1)
                  FROM fact_comportamiento_web)
SELECT etapa, n,
  CAST(round(CAST(100.0 * n / NULLIF(first_value(n) OVER (ORDER BY o), 0) AS DECIMAL(28,8)), 2) AS DOUBLE),
  CAST(round(CAST(100.0 * n / NULLIF(lag(n) OVER (ORDER BY o), 0) AS DECIMAL(28,8)), 2) AS DOUBLE)
FROM s""")

EVENT_FUNNEL_BY_DATE_SQL = _web_sql("""
, s AS (SELECT 1 AS o, 'Total Eventos' AS etapa, count(*) AS n FROM fact_comportamiento_web
        UNION ALL SELECT 2, 'Clientes Identificados', count(*) FILTER (WHERE cliente_reconocido = 1)
                  FROM fact_comportamiento_web
        UNION ALL SELECT 3, 'Visualización de Productos', count(producto_id) FROM fact_comportamiento_web
        UNION ALL SELECT 4, 'Búsquedas Realizadas', count(*) FROM fact_busquedas
        UNION ALL SELECT 5, 'Conversiones (Ventas)', count(*) FILTER (WHERE genero_venta = 1)
                  FROM fact_comportamiento_web)
SELECT etapa, n,
  CAST(round(CAST(100.0 * n / NULLIF(first_value(n) OVER (ORDER BY o), 0) AS DECIMAL(28,8)), 2) AS DOUBLE)
FROM s""")

_SESSION_EVENTS_SQL = """
, e AS (SELECT f.*, s.codigo_sesion FROM fact_comportamiento_web f JOIN dim_sesion s USING (evento_id))"""

WEB_SESSION_METRICS_SQL = _web_sql(_SESSION_EVENTS_SQL + f"""
, k AS (SELECT * FROM e WHERE tiempo_key // 100 <= 202510)
SELECT COALESCE({_pct('count(DISTINCT codigo_sesion) FILTER (WHERE genero_venta = 1)', 'count(DISTINCT codigo_sesion)')},
                0.0),
       count(DISTINCT codigo_sesion), (SELECT count(DISTINCT n.navegador) FROM k JOIN dim_navegador n USING
       (navegador_id)), count(*)
FROM k""")

CONVERSION_RATE_SQL = _web_sql(_SESSION_EVENTS_SQL + f"""
SELECT count(*), count(DISTINCT codigo_sesion) FILTER (WHERE genero_venta = 1),
       COALESCE({_pct('count(DISTINCT codigo_sesion) FILTER (WHERE genero_venta = 1)', 'count(DISTINCT codigo_sesion)')},
                0.0),
       count(DISTINCT codigo_sesion)
FROM e""")

DEVICE_METRICS_SQL = _web_sql(f"""
SELECT d.tipo_dispositivo, count(*), count(DISTINCT f.cliente_id), sum(f.genero_venta),
       {_pct('sum(f.genero_venta)', 'count(*)')}, {_IMEAN.format('f.tiempo_pagina_segundos')}
FROM fact_comportamiento_web f JOIN dim_dispositivo d USING (dispositivo_id) GROUP BY d.tipo_dispositivo""")

SEARCHED_VS_SOLD_SQL = _web_sql(f"""
, s AS (SELECT producto_id, count(*) AS nb FROM fact_busquedas WHERE producto_id IS NOT NULL GROUP BY producto_id),
sn AS (SELECT s.*, p.nombre_producto, p.categoria FROM s JOIN dim_producto p USING (producto_id)),
v AS (SELECT producto_id, count(DISTINCT venta_id) AS nv, sum(cantidad) AS u FROM fact_ventas
      WHERE venta_cancelada = 0 GROUP BY producto_id)
SELECT COALESCE(sn.producto_id, v.producto_id) AS pid, COALESCE(sn.nombre_producto, ''), COALESCE(sn.categoria, ''),
       COALESCE(sn.nb, 0) AS nb, COALESCE(v.nv, 0), CAST(COALESCE(v.u, 0) AS BIGINT),
       CASE WHEN sn.nb IS NULL THEN 0.0 ELSE {_pct('v.nv', 'sn.nb')} END
FROM sn FULL OUTER JOIN v ON sn.producto_id = v.producto_id
ORDER BY nb DESC, pid LIMIT 20""")

SEARCH_COUNTS_SQL = _web_sql("""
, b AS (SELECT d.dispositivo, d.sistema_operativo, d.tipo_dispositivo, n.navegador
        FROM fact_busquedas f JOIN dim_dispositivo d USING (dispositivo_id) JOIN dim_navegador n USING (navegador_id)),
c AS (SELECT 'dispositivo' AS a, dispositivo AS valor, count(*) AS n FROM b GROUP BY dispositivo
      UNION ALL SELECT 'tipo_dispositivo', tipo_dispositivo, count(*) FROM b GROUP BY tipo_dispositivo),
r AS (SELECT *, row_number() OVER (PARTITION BY a ORDER BY n DESC, valor ASC NULLS LAST) AS k FROM c)
SELECT 'navegador', navegador, count(*) FROM b GROUP BY navegador
UNION ALL SELECT 'sistema_operativo', sistema_operativo, count(*) FROM b GROUP BY sistema_operativo
UNION ALL SELECT a, valor, n FROM r WHERE k <= 10""")

SEARCH_METRICS_SQL = _web_sql("""
SELECT count(*), count(DISTINCT producto_id), count(DISTINCT busqueda_id) FILTER (WHERE genero_venta = 1),
       CAST(round(CAST(CAST(sum(cantidad_resultados) AS DOUBLE) / NULLIF(count(cantidad_resultados), 0)
                  AS DECIMAL(28,8)), 1) AS DOUBLE)
FROM fact_busquedas""")

WAREHOUSE_WEB_METRICS_SQL = _web_sql(f"""
SELECT count(*), COALESCE(sum(genero_venta), 0), {_IMEAN.format('tiempo_pagina_segundos')}
FROM fact_comportamiento_web""")
