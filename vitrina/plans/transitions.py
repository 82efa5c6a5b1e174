"""Clients moving between segments from one month's end to the next.

One pass over the sales gives each client's figures of every month with purchases. Running sums over
these few rows are the client's features at any month's end, and hold until its next purchase. The
segmentation fitted at the last month's end is applied to all of them.
"""

from __future__ import annotations

import uuid

from pyspark.ml.clustering import KMeansModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrina.plans.common import valid_lines, with_calendar, with_category
from vitrina.plans.segmentation import FEATURES, Segmentation, _vectors, apply_scaling
from vitrina.plans.star import Star


def monthly_features(star: Star) -> DataFrame:
    """Each client's segmentation features at every month's end (fecha_corte) from its second order on."""
    groups = valid_lines(star).groupBy("venta_id", "cliente_id", "tiempo_key", "producto_id").agg(
        F.sum("cantidad").alias("q"), F.sum("monto_total").alias("v"), F.sum("margen").alias("m"))
    groups = with_category(with_calendar(groups, star, "fecha"), star).withColumn("mes", F.last_day("fecha"))
    orders = groups.groupBy("cliente_id", "mes", "venta_id").agg(
        F.sum("v").alias("v"), F.count("*").alias("n"), F.sum("q").alias("q"), F.sum("m").alias("m"), F.max("fecha").alias("fecha"))
    parts = orders.groupBy("cliente_id", "mes").agg(
        F.count("*").alias("o"), *(F.sum(x).alias(x) for x in "vnqm"), F.max("fecha").alias("ultima"))
    # A product or category counts in the month in which the client first buys it.
    for name, column in (("p", "producto_id"), ("c", "categoria")):
        new = groups.groupBy("cliente_id", column).agg(F.min("mes").alias("mes"))
        parts = parts.unionByName(new.groupBy("cliente_id", "mes").agg(F.count(column).alias(name)), allowMissingColumns=True)
    months = parts.groupBy("cliente_id", "mes").agg(*(F.coalesce(F.sum(x), F.lit(0)).alias(x) for x in "ovnqmpc"), F.max("ultima").alias("ultima"))
    client = Window.partitionBy("cliente_id").orderBy("mes")
    running = months.select("cliente_id", "mes", "ultima", *(F.sum(x).over(client).alias(x) for x in "ovnqmpc"), F.lead("mes").over(client).alias("siguiente"))
    last = months.agg(F.max("mes")).scalar()
    held = running.withColumn("final", last).where("o >= 2").withColumn("hasta", F.coalesce(F.add_months("siguiente", -1), "final"))
    first_days = F.sequence(F.trunc("mes", "month"), F.trunc("hasta", "month"), F.expr("INTERVAL 1 MONTH"))
    ends = held.select("*", F.explode(F.transform(first_days, F.last_day)).alias("fecha_corte"))
    total = F.col("v").cast("double")
    return ends.select(
        "cliente_id", "fecha_corte", F.datediff("fecha_corte", "ultima").alias("recencia_dias"), F.col("o").alias("frecuencia_compras"), total.alias("monto_total"),
        (total / F.col("n")).alias("monto_promedio"), F.col("p").alias("productos_diferentes"), F.col("q").cast("bigint").alias("unidades_totales"),
        F.col("m").cast("double").alias("margen_total"), F.col("c").alias("categorias_diferentes"))


def transitions(segments: DataFrame) -> DataFrame:
    """Moves between the segments that clients (cliente_id, fecha_corte, segmento) have at successive month's ends."""
    client = Window.partitionBy("cliente_id").orderBy("fecha_corte")
    moves = segments.select("fecha_corte", F.lag("segmento").over(client).alias("segmento_anterior"), "segmento")
    counts = moves.groupBy("fecha_corte", "segmento_anterior", "segmento").agg(F.count("*").alias("num_clientes"))
    origin = F.sum("num_clientes").over(Window.partitionBy("fecha_corte", "segmento_anterior"))
    return counts.select("*", (F.col("num_clientes") * 100.0 / origin).alias("porcentaje"))


def segment_transitions(star: Star, folder: str, k: int | None = None) -> DataFrame:
    """Fits the segmentation at the last month's end, writes every client's segment at each, and counts the moves."""
    spark = star.spark
    monthly_features(star).write.parquet(f"{folder}/mensual")
    monthly = spark.read.parquet(f"{folder}/mensual")
    segmentation = Segmentation(star, folder, k, monthly.agg(F.max("fecha_corte")).first()[0])
    names = segmentation.run().select("cluster", F.col("nombre_segmento").alias("segmento"))
    # Scaling keeps one column beside the features: here it names client and month.
    keyed = monthly.select(F.struct("cliente_id", "fecha_corte").alias("cliente_id"), *FEATURES)
    scaled = apply_scaling(keyed, spark.read.parquet(segmentation.scaling_path))
    found = KMeansModel.load(segmentation.model_path).transform(_vectors(scaled)).select("cliente_id.*", "cluster")
    found.join(F.broadcast(names), "cluster").select("cliente_id", "fecha_corte", "segmento").write.parquet(f"{folder}/segmentos")
    return transitions(spark.read.parquet(f"{folder}/segmentos"))


def segment_transitions_job(spark, folder, k=None):
    from vitrina.session import shared_dir
    return segment_transitions(Star.from_sources(spark, folder), f"{shared_dir(spark)}/vitrina-transitions-{uuid.uuid4().hex}", k)
