"""Chance that a client buys again soon, learned from what clients did before.

The model learns from the clients as they were one period before the cut-off date, and from who
bought in that period. Nothing dated after the cut-off is used. A saved model scores other dates.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.functions import money
from vitrina.plans.common import as_date, valid_lines
from vitrina.plans.star import Star
from vitrina.session import shared_dir

PERIOD = 90  # days
INPUTS = ("x_recencia", "x_antiguedad", "x_compras", "x_recientes", "x_monto", "x_ritmo")


def client_orders(star: Star) -> DataFrame:
    """Date and amount of each client's valid orders."""
    day = F.to_date(F.col("tiempo_key").cast("string"), "yyyyMMdd")
    return valid_lines(star).groupBy("cliente_id", "venta_id", day.alias("fecha")).agg(F.sum("monto_total").alias("monto"))


def features_at(orders: DataFrame, fecha_corte: dt.date, dias: int = PERIOD) -> DataFrame:
    """Each client's past at ``fecha_corte``, and whether it buys in the ``dias`` days after that."""
    cut = F.lit(fecha_corte)
    past, age = F.col("fecha") <= cut, F.datediff(cut, "fecha")
    known = orders.where(F.col("fecha") <= F.date_add(cut, dias)).groupBy("cliente_id").agg(
        F.min(F.when(past, age)).alias("recencia_dias"), F.max(F.when(past, age)).alias("antiguedad"),
        F.countDistinct(F.when(past, F.col("venta_id"))).alias("frecuencia_compras"), money(F.sum(F.when(past, F.col("monto")))).alias("monto_total"),
        F.count(F.when(past & (age < dias), 1)).alias("recientes"), F.max(~past).alias("compro")).where("recencia_dias IS NOT NULL")
    log = lambda x: F.log1p(F.greatest(x.cast("double"), F.lit(0.0)))
    rate = F.col("frecuencia_compras") / (F.col("antiguedad") + dias)
    values = (log(F.col("recencia_dias")), log(F.col("antiguedad")), log(F.col("frecuencia_compras")), log(F.col("recientes")), log(F.col("monto_total")), log(rate * dias))
    return known.select("cliente_id", "recencia_dias", "frecuencia_compras", "monto_total", "compro",
                        *(x.alias(name) for name, x in zip(INPUTS, values, strict=True)))


def fit(orders: DataFrame, fecha_corte: dt.date, folder: str, dias: int = PERIOD) -> str | None:
    """Learns from the last ``dias`` days up to ``fecha_corte`` and saves the model; its path, or None without earlier orders."""
    spark = orders.sparkSession
    past = features_at(orders, fecha_corte - dt.timedelta(days=dias), dias)
    past.select(*INPUTS, F.col("compro").cast("double").alias("y")).write.parquet(f"{folder}/entrenamiento")
    past = spark.read.parquet(f"{folder}/entrenamiento")
    if past.isEmpty():
        return None
    model = LogisticRegression(labelCol="y", regParam=1e-4, family="binomial")
    Pipeline(stages=[VectorAssembler(inputCols=list(INPUTS), outputCol="features"), model]).fit(past).save(f"{folder}/modelo")
    return f"{folder}/modelo"


def score(orders: DataFrame, fecha_corte: dt.date, model: str | None, dias: int = PERIOD) -> DataFrame:
    """Every client with orders up to ``fecha_corte`` and its chance to buy in the next ``dias`` days, by a saved model.

    ``compro`` says whether it did, and is null where the orders don't reach that far.
    """
    rows = features_at(orders, fecha_corte, dias)
    if model is None:
        rows = rows.withColumn("probabilidad", F.lit(None).cast("double"))
    else:
        rows = PipelineModel.load(model).transform(rows).withColumn("probabilidad", vector_to_array("probability")[1])
    complete = orders.agg(F.max("fecha") >= F.date_add(F.lit(fecha_corte), dias)).scalar()
    return rows.select("cliente_id", "recencia_dias", "frecuencia_compras", "monto_total", "probabilidad", F.when(complete, F.col("compro")).alias("compro"))


def repurchase_chances(star: Star, folder: str, fecha_corte: str | dt.date | None = None, dias: int = PERIOD) -> DataFrame:
    """Fits and saves a model for ``fecha_corte`` (by default ``dias`` before the last sale) and scores all clients."""
    client_orders(star).write.parquet(f"{folder}/ordenes")
    orders = star.spark.read.parquet(f"{folder}/ordenes")
    cut = as_date(fecha_corte)
    if cut is None:
        last = orders.agg(F.max("fecha")).first()[0]
        cut = (last or dt.date(1970, 1, 1) + dt.timedelta(days=dias)) - dt.timedelta(days=dias)
    return score(orders, cut, fit(orders, cut, folder, dias), dias)


def prediccion_recompra_job(spark, folder, fecha_corte=None, dias=PERIOD):
    return repurchase_chances(Star.from_sources(spark, folder), f"{shared_dir(spark)}/vitrina-repurchase-{uuid.uuid4().hex}", fecha_corte, dias)
