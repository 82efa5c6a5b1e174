"""What customers search for, and whether the catalogue has it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.functions import money, pct_half_up
from vitrina.plans.common import valid_lines
from vitrina.plans.star import Star, build_fact_busquedas, pct_sql, star_sql


def search_terms(star: Star) -> DataFrame:
    """Volume, empty results, most clicked product and resulting sales of each search term.

    Terms are compared in upper case, with runs of white space as one blank. Products and orders are
    first counted on their own, so that a very common term reaches its last step as few rows.
    """
    term = F.trim(F.regexp_replace("termino_busqueda", r"(?U)\s+", " "))
    searches = build_fact_busquedas(star.src.busquedas_web, texts=("termino_busqueda",)).withColumn("termino", term)
    volume = searches.groupBy("termino", "cliente_id").agg(
        F.count("*").alias("busquedas"), F.count(F.when(F.col("cantidad_resultados") == 0, 1)).alias("sin_resultado"),
        F.count("producto_id").alias("con_producto"), F.count(F.when(F.col("genero_venta") == 1, 1)).alias("con_venta"),
    ).withColumn("clientes", F.col("cliente_id").isNotNull().cast("int")).drop("cliente_id")
    clicked = searches.where("producto_id IS NOT NULL").groupBy("termino", "producto_id").agg(F.count("*").alias("n")).select(
        "termino", F.struct("n", (-F.col("producto_id")).alias("menos_id")).alias("principal"))
    orders = searches.where("venta_id IS NOT NULL").select("termino", "venta_id").distinct()
    totals = valid_lines(star).groupBy("venta_id").agg(F.sum("monto_total").alias("ventas"))
    sales = orders.join(totals, "venta_id").groupBy("termino").agg(F.sum("ventas").alias("ventas"))
    parts = volume.unionByName(clicked, allowMissingColumns=True).unionByName(sales, allowMissingColumns=True)
    total = lambda name: F.coalesce(F.sum(name), F.lit(0)).cast("bigint").alias(name)
    return parts.groupBy("termino").agg(
        *map(total, ("busquedas", "clientes", "sin_resultado", "con_producto", "con_venta")),
        F.max("principal").alias("principal"), F.coalesce(F.sum("ventas"), F.lit(0)).alias("ventas"),
    ).select("termino", "busquedas", "clientes", "sin_resultado", pct_half_up("sin_resultado", "busquedas").alias("porcentaje_sin_resultado"),
             "con_producto", (-F.col("principal.menos_id")).alias("producto_principal"), "con_venta", money("ventas").alias("total_ventas"))


def terminos_busqueda_job(spark, folder):
    return search_terms(Star.from_sources(spark, folder))


SEARCH_TERMS_SQL = star_sql(rf"""
, b AS (SELECT f.*, trim(regexp_replace(upper(t.termino_busqueda), '\s+', ' ', 'g')) AS termino
        FROM fact_busquedas f JOIN (SELECT DISTINCT busqueda_id, termino_busqueda FROM busquedas_web) t USING (busqueda_id)),
k AS (SELECT termino, arg_max(producto_id, (n, -producto_id)) AS principal
      FROM (SELECT termino, producto_id, count(*) AS n FROM b WHERE producto_id IS NOT NULL GROUP BY ALL) GROUP BY termino),
o AS (SELECT termino, sum(monto_total) AS v FROM (SELECT DISTINCT termino, venta_id FROM b) JOIN fact_ventas USING (venta_id)
      WHERE venta_cancelada = 0 GROUP BY termino),
r AS (SELECT termino, count(*) AS n, count(DISTINCT cliente_id) AS c, count(*) FILTER (WHERE cantidad_resultados = 0) AS s,
             count(producto_id) AS p, count(*) FILTER (WHERE genero_venta = 1) AS g FROM b GROUP BY termino)
SELECT r.termino, n, c, s, {pct_sql("s", "n")}, p, principal, g, CAST(COALESCE(v, 0) AS DOUBLE)
FROM r LEFT JOIN k ON k.termino IS NOT DISTINCT FROM r.termino LEFT JOIN o ON o.termino IS NOT DISTINCT FROM r.termino""")
