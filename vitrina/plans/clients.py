"""Clients over time and across registrations: purchase cohorts, and one record for each person."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.functions import money, pct_half_up
from vitrina.plans.common import DEFAULT_CUTOFF, until_month, up_to_month, valid_lines
from vitrina.plans.star import Star, pct_sql, star_sql


def _day(key: str) -> F.Column:
    return F.make_date(F.expr(f"{key} div 10000"), F.expr(f"{key} div 100 % 100"), F.expr(f"{key} % 100"))


def cohort_retention(star: Star, anio_corte: int = DEFAULT_CUTOFF[0], mes_corte: int = DEFAULT_CUTOFF[1]) -> DataFrame:
    """Of the clients of each month of first purchase, how many buy in each later month, also where none does.

    A client's purchases are reduced to the months with any before they are counted.
    """
    bought = up_to_month(valid_lines(until_month(star, anio_corte, mes_corte)), anio_corte, mes_corte).groupBy("cliente_id", F.expr("tiempo_key div 100 * 100 + 1").alias("mes")).agg(F.lit(1))
    clients = bought.groupBy("cliente_id").agg(F.array_sort(F.collect_list("mes")).alias("meses"))
    active = clients.select(F.col("meses")[0].alias("c"), F.explode("meses").alias("m")).groupBy("c", "m").agg(F.count("*").alias("activos"))
    active = active.select(_day("c").alias("cohorte"), _day("m").alias("mes"), "activos")
    last = active.agg(F.max("mes")).scalar()
    grid = active.where("cohorte = mes").select("cohorte", F.col("activos").alias("clientes_cohorte")).withColumn("ultimo", last).select(
        "cohorte", "clientes_cohorte", F.explode(F.sequence("cohorte", "ultimo", F.expr("INTERVAL 1 MONTH"))).alias("mes"))
    n = F.coalesce("activos", F.lit(0))
    return grid.join(active, ["cohorte", "mes"], "left").select(
        "cohorte", "mes", F.months_between("mes", "cohorte").cast("int").alias("meses_desde"), "clientes_cohorte",
        n.cast("bigint").alias("clientes_activos"), pct_half_up(n, "clientes_cohorte").alias("retencion_porcentaje"))


def person_map(clientes: DataFrame) -> DataFrame:
    """cliente_id and persona_id, the smallest id with the same address; without an address, a client is a person.

    The address counts in upper case without outer blanks.
    """
    address = F.trim(F.upper("correo_electronico"))
    known = clientes.select("cliente_id", F.when(address != "", address).alias("correo"))
    people = known.where("correo IS NOT NULL").groupBy("correo").agg(F.min("cliente_id").alias("persona_id"))
    return known.join(people, "correo", "left").select("cliente_id", F.coalesce("persona_id", "cliente_id").alias("persona_id"))


def people(star: Star, persons: DataFrame) -> DataFrame:
    """Registrations and purchases of each person of ``persons``, as made by ``person_map``."""
    orders = valid_lines(star).groupBy("cliente_id", "venta_id").agg(
        F.sum("monto_total").alias("v"), F.min("tiempo_key").alias("a"), F.max("tiempo_key").alias("b"))
    clients = orders.groupBy("cliente_id").agg(F.count("*").alias("n"), F.sum("v").alias("v"), F.min("a").alias("a"), F.max("b").alias("b"))
    rows = persons.join(clients, "cliente_id", "left").groupBy("persona_id").agg(
        F.count("*").alias("registros"), F.coalesce(F.sum("n"), F.lit(0)).alias("ordenes"),
        money(F.coalesce(F.sum("v"), F.lit(0))).alias("total_ventas"), F.min("a").alias("a"), F.max("b").alias("b"))
    return rows.select("persona_id", "registros", "ordenes", "total_ventas", _day("a").alias("primera_compra"), _day("b").alias("ultima_compra"))


# Jobs over an extract folder.

def cohort_retention_job(spark, folder, anio_corte=DEFAULT_CUTOFF[0], mes_corte=DEFAULT_CUTOFF[1]):
    return cohort_retention(Star.from_sources(spark, folder), anio_corte, mes_corte)


def clientes_unificados_job(spark, folder):
    """Writes the map from clients to persons under the shared folder, and reports each person."""
    from vitrina.session import shared_dir
    star, path = Star.from_sources(spark, folder), f"{shared_dir(spark)}/vitrina-persons-{uuid.uuid4().hex}"
    person_map(star.src.clientes).write.parquet(path)
    return people(star, spark.read.parquet(path))


COHORT_RETENTION_SQL = star_sql(f"""
, m AS (SELECT DISTINCT cliente_id, make_date(tiempo_key // 10000, tiempo_key // 100 % 100, 1) AS mes
        FROM fact_ventas WHERE venta_cancelada = 0 AND tiempo_key < 20251100),
c AS (SELECT cliente_id, min(mes) AS cohorte FROM m GROUP BY cliente_id),
n AS (SELECT cohorte, count(*) AS n FROM c GROUP BY cohorte),
g AS (SELECT cohorte, n, CAST(unnest(generate_series(cohorte, (SELECT max(mes) FROM m), INTERVAL 1 MONTH)) AS DATE) AS mes FROM n),
a AS (SELECT cohorte, mes, count(*) AS a FROM m JOIN c USING (cliente_id) GROUP BY ALL)
SELECT cohorte, mes, CAST(datediff('month', cohorte, mes) AS INTEGER), n, coalesce(a, 0), {pct_sql("coalesce(a, 0)", "n")}
FROM g LEFT JOIN a USING (cohorte, mes)""")

PEOPLE_SQL = star_sql("""
, k AS (SELECT cliente_id, CASE WHEN trim(upper(correo_electronico)) <> '' THEN trim(upper(correo_electronico))
                                ELSE '#' || cliente_id END AS k FROM clientes),
p AS (SELECT cliente_id, min(cliente_id) OVER (PARTITION BY k) AS persona_id FROM k),
v AS (SELECT * FROM fact_ventas WHERE venta_cancelada = 0),
r AS (SELECT persona_id, count(*) AS n FROM p GROUP BY persona_id),
s AS (SELECT persona_id, count(DISTINCT venta_id) AS o, sum(monto_total) AS t, min(tiempo_key) AS a, max(tiempo_key) AS b
      FROM v JOIN p USING (cliente_id) GROUP BY persona_id)
SELECT persona_id, n, coalesce(o, 0), CAST(coalesce(t, 0) AS DOUBLE),
       make_date(a // 10000, a // 100 % 100, a % 100), make_date(b // 10000, b // 100 % 100, b % 100)
FROM r LEFT JOIN s USING (persona_id)""")
