"""Which web contact led to a sale: the client's last event or search on the product before buying it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrina.functions import money, upper_keep
from vitrina.plans.star import Star, build_fact_busquedas, build_fact_comportamiento_web, build_fact_ventas, sales_lines, star_sql

PAIR = ("cliente_id", "producto_id")
_HOUR = 3_600_000_000  # microseconds


def contacts(star: Star) -> DataFrame:
    """Events and searches of known clients on a product; of two at the same time, the greater ``contacto`` counts."""
    events = build_fact_comportamiento_web(star.src.eventos_web, keep=("fecha_hora_evento",), texts=("tipo_evento", "tipo_dispositivo"))
    searches = build_fact_busquedas(star.src.busquedas_web, keep=("fecha_hora_busqueda",), texts=("tipo_dispositivo",))
    parts = ((events, "fecha_hora_evento", 0, "evento_id", F.col("tipo_evento")),
             (searches, "fecha_hora_busqueda", 1, "busqueda_id", F.lit("BUSQUEDA")))
    rows = [df.where("cliente_id IS NOT NULL AND producto_id IS NOT NULL").select(*PAIR, F.unix_micros(moment).alias("momento"), F.struct(
        F.unix_micros(moment).alias("momento"), F.lit(search).alias("busqueda"), F.col(key).alias("id"), kind.alias("tipo"), "tipo_dispositivo").alias("contacto"))
        for df, moment, search, key, kind in parts]
    return rows[0].unionAll(rows[1])


def last_contacts(lines: DataFrame, found: DataFrame) -> DataFrame:
    """``lines`` (cliente_id, producto_id, momento, ...) with the latest contact that isn't after them.

    A client may have a large part of all contacts with a product. So only the rows of one hour are
    put in order together; what was before that hour comes from one row for each hour.
    """
    hour = F.floor(F.col("momento") / _HOUR).alias("hora")
    rows = lines.withColumn("linea", F.lit(True)).unionByName(found, allowMissingColumns=True).withColumn("hora", hour)
    same = Window.partitionBy(*PAIR, "hora").orderBy("momento")  # rows of equal time are peers, and included
    lines = rows.withColumn("contacto", F.max("contacto").over(same)).where("linea").drop("linea")
    earlier = Window.partitionBy(*PAIR).orderBy("hora").rowsBetween(Window.unboundedPreceding, -1)
    hours = rows.groupBy(*PAIR, "hora").agg(F.max("contacto").alias("ultimo"), F.max("linea").alias("linea"))
    before = hours.withColumn("anterior", F.max("ultimo").over(earlier)).where("linea AND anterior IS NOT NULL")
    return lines.join(before.select(*PAIR, "hora", "anterior"), [*PAIR, "hora"], "left").withColumn(
        "contacto", F.coalesce("contacto", "anterior")).drop("anterior", "hora")


def attributed_sales(star: Star, dias: int = 30) -> DataFrame:
    """Valid lines, orders and sales by the kind and device of the contact in the ``dias`` days before the sale.

    Lines without such a contact form a row of nulls, so that the rows add up to all sales.
    """
    src = star.src
    fact = build_fact_ventas(sales_lines(src.detalles_venta, src.ventas, src.clientes), keep=("fecha_venta",)).where("venta_cancelada = 0")
    lines = fact.select(*PAIR, "venta_id", "monto_total", "margen", F.unix_micros("fecha_venta").alias("momento"))
    credited = last_contacts(lines, contacts(star)).withColumn("espera", F.col("momento") - F.col("contacto.momento"))
    near = F.col("espera") <= dias * 24 * _HOUR
    by = ["contacto", "tipo_dispositivo"]
    orders = credited.select(
        F.when(near, F.col("contacto.tipo")).alias("contacto"), F.when(near, F.col("contacto.tipo_dispositivo")).alias("tipo_dispositivo"),
        "venta_id", "monto_total", "margen", F.when(near, F.col("espera") / _HOUR).alias("horas"),
    ).groupBy(*by, "venta_id").agg(
        F.count("*").alias("lineas"), F.sum("monto_total").alias("v"), F.sum("margen").alias("m"), F.sum("horas").alias("h"))
    return orders.groupBy(*by).agg(
        F.sum("lineas").alias("lineas"), F.count("*").alias("ordenes"), money(F.sum("v")).alias("total_ventas"),
        money(F.sum("m")).alias("total_margen"), (F.sum("h") / F.sum("lineas")).alias("horas_promedio"))


def atribucion_ventas_job(spark, folder, dias=30):
    return attributed_sales(Star.from_sources(spark, folder), dias)


ATTRIBUTED_SALES_SQL = star_sql("""
, c AS (SELECT f.cliente_id, f.producto_id, s.fecha_hora_evento AS t, 0 AS b, f.evento_id AS id, upper(e.tipo_evento) AS tipo, d.tipo_dispositivo AS disp
        FROM fact_comportamiento_web f JOIN dim_sesion s USING (evento_id) JOIN dim_tipo_evento e USING (tipo_evento_id)
        JOIN dim_dispositivo d USING (dispositivo_id)
        UNION ALL
        SELECT f.cliente_id, f.producto_id, s.t, 1, f.busqueda_id, 'BUSQUEDA', d.tipo_dispositivo
        FROM fact_busquedas f JOIN (SELECT DISTINCT busqueda_id, fecha_hora_busqueda AS t FROM busquedas_web) s USING (busqueda_id)
        JOIN dim_dispositivo d USING (dispositivo_id)),
l AS (SELECT row_number() OVER () AS n, f.*, v.fecha_venta FROM fact_ventas f JOIN (SELECT DISTINCT venta_id, fecha_venta FROM ventas) v USING (venta_id)
      WHERE venta_cancelada = 0),
p AS (SELECT n, max((t, b, id, tipo, disp)) AS x FROM l JOIN c ON l.cliente_id = c.cliente_id AND l.producto_id = c.producto_id
      AND t <= fecha_venta AND t >= fecha_venta - INTERVAL 720 HOUR GROUP BY n)
SELECT x[4] AS tipo, x[5] AS disp, count(*), count(DISTINCT venta_id), CAST(sum(monto_total) AS DOUBLE), CAST(sum(margen) AS DOUBLE),
       avg(epoch_us(fecha_venta) - epoch_us(x[1])) / 3600000000
FROM l LEFT JOIN p USING (n) GROUP BY ALL""")
