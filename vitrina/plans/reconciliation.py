"""Reconciliation of stored facts with their sources, month by month.

The source side is counted from the sources alone, by rules written here and not by the code that
builds the facts: every row is loaded, a repetition, or rejected, and so is every amount.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.functions import money, utc_date
from vitrina.plans.etl import AuditLog, _now, full_reload
from vitrina.plans.star import Star
from vitrina.session import shared_dir
from vitrina.sources import Sources

STEP = "CONCILIACION_HECHOS"
AMOUNTS = ("monto_origen", "monto_repetido", "monto_rechazado", "monto_cancelado", "monto_valido")
COUNTS = ("filas_origen", "filas_repetidas", "filas_rechazadas", "filas_hecho")


def _month(date: F.Column) -> F.Column:
    return F.trunc(date, "month")


def _rows_of(ids: DataFrame, rejected: str, name: str) -> DataFrame:
    """Counts by month from one row for each id: mes, n (its rows), v (its amount or null)."""
    amount = lambda x: F.sum(x) if "v" in ids.columns else F.lit(None).cast("decimal(38,2)")
    return ids.groupBy("mes").agg(
        F.sum("n").alias("filas_origen"), F.sum(F.col("n") - 1).alias("filas_repetidas"), F.count(F.when(F.expr(rejected), 1)).alias("filas_rechazadas"),
        amount(F.expr("v * n") if "v" in ids.columns else None).alias("monto_origen"), amount(F.expr("v * (n - 1)") if "v" in ids.columns else None).alias("monto_repetido"),
        amount(F.when(F.expr(rejected), F.col("v")) if "v" in ids.columns else None).alias("monto_rechazado")).withColumn("hecho", F.lit(name))


def source_side(sources: Sources) -> DataFrame:
    """For each fact and month, rows and amounts of the sources, and what the load leaves out of them."""
    lines = sources.detalles_venta.groupBy("venta_id", "detalle_venta_id").agg(F.count("*").alias("n"), F.first("monto_total").alias("v"))
    orders = sources.ventas.select("venta_id", "cliente_id", _month(utc_date("fecha_venta")).alias("mes"))
    clients = sources.clientes.select("cliente_id", F.lit(1).alias("conocido"))
    # Orders meet their clients first: they are fewer than their lines.
    orders = orders.join(clients, "cliente_id", "left").select("venta_id", "mes", "conocido")
    lines = lines.join(orders, "venta_id", "left")
    sides = [_rows_of(lines, "conocido IS NULL", "fact_ventas")]
    for table, key, date, needed, name in (
            ("eventos_web", "evento_id", "fecha_hora_evento", ("tipo_dispositivo", "navegador", "tipo_evento"), "fact_comportamiento_web"),
            ("busquedas_web", "busqueda_id", "fecha_hora_busqueda", ("tipo_dispositivo", "navegador"), "fact_busquedas")):
        unknown = " OR ".join(f"{x} IS NULL" for x in needed)
        ids = sources.table(table).groupBy(key).agg(F.count("*").alias("n"), F.min(_month(utc_date(date))).alias("mes"), F.max(F.expr(unknown)).alias("falta"))
        sides.append(_rows_of(ids, "falta", name))
    return sides[0].unionByName(sides[1]).unionByName(sides[2])


def stored_side(star: Star) -> DataFrame:
    """For each fact and month, the stored rows and their amounts, cancelled and valid."""
    out = None
    for name in ("fact_ventas", "fact_comportamiento_web", "fact_busquedas"):
        sales = name == "fact_ventas"
        amount = lambda flag: F.sum(F.when(F.col("venta_cancelada") == flag, F.col("monto_total"))) if sales else F.lit(None).cast("decimal(22,2)")
        month = F.make_date(F.expr("tiempo_key div 10000"), F.expr("tiempo_key div 100 % 100"), F.lit(1))
        side = star.table(name).groupBy(month.alias("mes")).agg(F.count("*").alias("filas_hecho"), amount(1).alias("monto_cancelado"), amount(0).alias("monto_valido"))
        side = side.withColumn("hecho", F.lit(name))
        out = side if out is None else out.unionByName(side)
    return out


def reconcile(sources: Sources, star: Star) -> DataFrame:
    """Months of every fact, with ``cuadra`` true where the stored rows and amounts account for all of the sources'."""
    sides = source_side(sources).unionByName(stored_side(star), allowMissingColumns=True)
    rows = sides.groupBy("hecho", "mes").agg(*(F.coalesce(F.sum(x), F.lit(0)).alias(x) for x in (*COUNTS, *AMOUNTS)))
    same = F.expr("filas_origen = filas_repetidas + filas_rechazadas + filas_hecho AND monto_origen = monto_repetido + monto_rechazado + monto_cancelado + monto_valido")
    sales = F.col("hecho") == "fact_ventas"
    return rows.select("hecho", "mes", *COUNTS, *(F.when(sales, money(x)).alias(x) for x in AMOUNTS), same.alias("cuadra"))


def reconcile_warehouse(spark: SparkSession, source: str | Sources, warehouse: str, audit_folder: str | None = None) -> DataFrame:
    """``reconcile`` for the facts stored in ``warehouse``; each month that doesn't match is a warning in the audit log."""
    warehouse, started = warehouse.rstrip("/"), _now()
    sources = source if isinstance(source, Sources) else Sources(spark, source)
    path = f"{shared_dir(spark)}/vitrina-reconciliation-{uuid.uuid4().hex}"
    reconcile(sources, Star.from_warehouse(spark, warehouse)).write.parquet(path)
    found, audit = spark.read.parquet(path), AuditLog(spark, audit_folder or f"{warehouse}/_etl_logs")
    for row in found.where("NOT cuadra").orderBy("hecho", "mes").toLocalIterator():
        audit.write(STEP, row["hecho"], started, row["filas_origen"], row["filas_hecho"], 1, "ADVERTENCIA", f"{row['mes'] or 'sin fecha'} does not match its sources")
    return found


def conciliacion_hechos_job(spark, folder):
    """Reloads into a fresh warehouse and reconciles what was stored there."""
    warehouse = f"{shared_dir(spark)}/vitrina-reconciled-{uuid.uuid4().hex}"
    full_reload(spark, folder, warehouse)
    return reconcile_warehouse(spark, folder, warehouse)
