"""Daily sales kept current as order lines arrive, late lines included.

Lines are de-duplicated on ``detalle_venta_id`` in the stream state, joined to the
orders and clients (static tables), and each micro-batch writes its per-order partial
sums partitioned by (month, batch) with dynamic partition overwrite: a replayed batch
replaces exactly its own parts and never counts twice. The months touched by the
batch are then recomputed from their parts only (partition pruning on the month) and
replaced in the day table, again by dynamic partition overwrite; other months stay as
they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.functions import money, pct_half_up
from vitrina.plans.common import calendar
from vitrina.plans.star import Star, build_fact_ventas
from vitrina.streaming.feeds import read_feed, run_to_end

def day_rows(parts: DataFrame, star: Star) -> DataFrame:
    orders = parts.groupBy("tiempo_key", "venta_id").agg(F.sum("v").alias("v"), F.sum("m").alias("m"),
                                                        F.sum("q").alias("q"))
    days = orders.groupBy("tiempo_key").agg(
        F.count(F.lit(1)).alias("transacciones"), F.sum("v").alias("_v"),
        (F.sum("v").cast("double") / F.count(F.lit(1))).alias("promedio_venta"),
        F.sum("m").alias("_m"), F.sum("q").cast("bigint").alias("total_unidades"))
    cal = F.broadcast(calendar(star).select("tiempo_key", "fecha", "dia_semana"))
    return days.join(cal, "tiempo_key").select(
        "fecha", "dia_semana", "transacciones", money("_v").alias("total_ventas"), "promedio_venta",
        money("_m").alias("total_margen"), "total_unidades", pct_half_up("_m", "_v").alias("margen_porcentaje"),
        "tiempo_key")


def start_sales_day(spark: SparkSession, source_folder: str, work: str, once: bool = True):
    star = Star.from_sources(spark, source_folder)
    src = star.src
    lines = read_feed(spark, source_folder, "detalles_venta").dropDuplicates(["detalle_venta_id"])
    orders = src.ventas.select("venta_id", "almacen_id", F.col("cliente_id").alias("v_cliente_id"), "fecha_venta",
                               "metodo_pago", "estado_venta")
    clients = src.clientes.select(F.col("cliente_id").alias("c_cliente_id"), "provincia_id", "canton_id",
                                  "distrito_id", F.col("fecha_primer_compra").alias("c_primer_compra"))
    joined = lines.join(orders, "venta_id").join(clients, F.col("v_cliente_id") == F.col("c_cliente_id"))
    fact = build_fact_ventas(joined)
    valid = fact.where(F.col("venta_cancelada") == 0)
    parts_root, days_root = f"{work}/parts", f"{work}/days"

    def apply(batch: DataFrame, batch_id: int) -> None:
        part = batch.groupBy("venta_id", "tiempo_key").agg(
            F.sum("monto_total").alias("v"), F.sum("margen").alias("m"), F.sum("cantidad").cast("bigint").alias("q")).persist()
        month = F.floor(F.col("tiempo_key") / 100).cast("int")
        touched = [r[0] for r in part.select(month).distinct().collect()]
        if not touched:  # no valid line, as in an empty file
            part.unpersist()
            return
        (part.withColumn("mes_key", month).withColumn("batch", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("mes_key", "batch").parquet(parts_root))
        part.unpersist()
        months = spark.read.parquet(parts_root).where(F.col("mes_key").isin(touched)).drop("batch", "mes_key")
        recomputed = day_rows(months, star).withColumn("mes_key", month)
        (recomputed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("mes_key").parquet(days_root))

    writer = valid.writeStream.foreachBatch(apply).option("checkpointLocation", f"{work}/checkpoint")
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return writer.start()


def sales_day_from_stream(spark: SparkSession, source_folder: str, work: str) -> DataFrame:
    run_to_end(start_sales_day(spark, source_folder, work))
    return spark.read.parquet(f"{work}/days").drop("tiempo_key", "mes_key").orderBy(F.col("fecha").desc())
