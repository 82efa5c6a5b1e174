"""Sales history and projection for every combination of category, province and store.

A series is a row with its months in an array. Candidate smoothing parameters are rows beside it; a
small function gives the error of each, and the least one is kept. The models are saved with what a
projection needs, so that projecting is plain arithmetic on the saved table.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.plans.common import geography_names, product_names, store_names, valid_lines
from vitrina.plans.forecast import TEST_SIZE
from vitrina.plans.star import Star, star_sql
from vitrina.session import ship_package

AXES = ("categoria", "provincia", "almacen")
SERIES = (*AXES, "medida")
SEASON = 12
ROUNDS = (0.45, 0.15, 0.05)      # how far candidates lie around the best so far
STEPS = np.linspace(-1, 1, 7)
Z = 1.96                         # of limits that hold 95 % of the values

FITTED = "error double, alfa double, beta double, gamma double, nivel double, tendencia double, estacion array<double>, desviacion double"


def sales_cells(star: Star) -> DataFrame:
    """Each combination's months with sales: fecha, total, promedio (of its orders), cantidad; null is all members."""
    lines = valid_lines(star).groupBy("venta_id", "tiempo_key", "producto_id", "provincia_id", "canton_id", "distrito_id", "almacen_id").agg(
        F.sum("monto_total").alias("v"), F.sum("cantidad").alias("q"))
    geo = geography_names(star).select("provincia_id", "canton_id", "distrito_id", "provincia")
    lines = (lines.join(product_names(star).select("producto_id", "categoria"), "producto_id", "left")
             .join(F.broadcast(geo), ["provincia_id", "canton_id", "distrito_id"], "left")
             .join(F.broadcast(store_names(star).select("almacen_id", "almacen")), "almacen_id", "left"))
    lines = lines.withColumn("fecha", F.make_date(F.expr("tiempo_key div 10000"), F.expr("tiempo_key div 100 % 100"), F.lit(1)))
    # An order has one province and store, but several categories: it counts once for each, and once for all.
    order = [F.col(x) for x in ("venta_id", "fecha", "provincia", "almacen")]
    category = F.col("categoria")
    orders = lines.groupingSets([[*order, category], order], *order, category).agg(
        F.grouping("categoria").alias("todas"), F.sum("v").alias("v"), F.sum("q").alias("q")).where("todas = 1 OR categoria IS NOT NULL")
    base, provincia, almacen = [F.col(x) for x in ("fecha", "categoria", "todas")], F.col("provincia"), F.col("almacen")
    cells = orders.groupingSets([[*base, provincia, almacen], [*base, provincia], [*base, almacen], base], *base, provincia, almacen).agg(
        F.grouping("provincia").alias("p"), F.grouping("almacen").alias("a"), F.sum("v").cast("double").alias("total"), F.count("*").alias("n"),
        F.sum("q").cast("double").alias("cantidad"))
    return cells.where("(p = 1 OR provincia IS NOT NULL) AND (a = 1 OR almacen IS NOT NULL)").select(
        *AXES, "fecha", "total", (F.col("total") / F.col("n")).alias("promedio"), "cantidad")


def history(cells: DataFrame) -> DataFrame:
    """The cells with a row for each measure (medida, real)."""
    return cells.unpivot([*AXES, "fecha"], ["total", "promedio", "cantidad"], "medida", "real").select(*SERIES, "fecha", "real")


def smoothing(y: np.ndarray, alpha: np.ndarray, beta: np.ndarray, gamma: np.ndarray) -> tuple[np.ndarray, ...]:
    """Errors (by month), level, trend and season of additive smoothing of one series, for many parameters at once."""
    first = y[:SEASON].mean()
    trend = np.full(len(alpha), (y[SEASON:2 * SEASON].mean() - first) / SEASON)
    line = first + trend[0] * (np.arange(SEASON) - (SEASON - 1) / 2)
    season = np.tile(y[:SEASON] - line, (len(alpha), 1))
    level, errors = np.full(len(alpha), line[-1]), []
    for t in range(SEASON, len(y)):
        own = season[:, t % SEASON].copy()
        errors.append(y[t] - level - trend - own)
        new = alpha * (y[t] - own) + (1 - alpha) * (level + trend)
        trend = beta * (new - level) + (1 - beta) * trend
        season[:, t % SEASON] = gamma * (y[t] - new) + (1 - gamma) * own
        level = new
    return np.array(errors), level, trend, np.roll(season, -(len(y) % SEASON), axis=1)


def _judge(batches: Iterator[pd.DataFrame], width: float) -> Iterator[pd.DataFrame]:
    """The best beta and gamma for each row's series and alpha."""
    for batch in batches:
        rows = []
        for y, alpha, b, g in zip(batch["valores"], batch["alfa"], batch["beta"], batch["gamma"], strict=True):
            beta, gamma = (x.ravel() for x in np.meshgrid(*(np.clip(x + width * STEPS, 0, 1) for x in (b, g))))
            errors, level, trend, season = smoothing(np.array(y), np.full(len(beta), alpha), beta, gamma)
            k = int((errors ** 2).sum(0).argmin())
            rows.append((float((errors[:, k] ** 2).sum()), alpha, beta[k], gamma[k], level[k], trend[k], season[k].tolist(), float(errors[:, k].std())))
        fitted = pd.DataFrame(rows, columns=[x.split()[0] for x in FITTED.split(", ")])
        yield pd.concat([batch.drop(columns=["alfa", "beta", "gamma"]), fitted], axis=1)


def forecast(model: str, step: str) -> str:
    """SQL for the forecast ``step`` months after a model's training part."""
    return f"({model}nivel + {step} * {model}tendencia + {model}estacion[({step} - 1) % {SEASON}])"


def fit_models(rows: DataFrame, test_size: int = TEST_SIZE) -> DataFrame:
    """A smoothing model for each series with two seasons before its last ``test_size`` months.

    Has the parameters, the state at the end of the training part, the deviation of its residuals, the
    series' last month, and rmse and mae over the months held out.
    """
    ship_package(rows.sparkSession)
    series = rows.groupBy(*SERIES).agg(F.sort_array(F.collect_list(F.struct("fecha", "real"))).alias("meses"))
    series = series.where(F.size("meses") >= 2 * SEASON + test_size).select(
        *SERIES, F.element_at("meses", -1)["fecha"].alias("ultima"), F.expr(f"transform(slice(meses, 1, size(meses) - {test_size}), x -> x.real)").alias("valores"),
        F.expr(f"transform(slice(meses, -{test_size}, {test_size}), x -> x.real)").alias("prueba"))
    own = [*SERIES, "ultima", "valores", "prueba"]
    kinds = ", ".join(f"{x} {series.schema[x].dataType.simpleString()}" for x in own)
    best = series.select(*own, *(F.lit(0.5).alias(x) for x in ("alfa", "beta", "gamma")))
    for width in ROUNDS:
        steps = F.array(*(F.lit(float(x * width)) for x in STEPS))
        candidates = best.select(*own, F.explode(F.array_distinct(F.transform(steps, lambda x: F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col("alfa") + x))))).alias("alfa"),
                                 "beta", "gamma")
        judged = candidates.mapInPandas(lambda batches, width=width: _judge(batches, width), f"{kinds}, {FITTED}")
        fitted = F.struct(*(x.split()[0] for x in FITTED.split(", ")))
        best = judged.groupBy(*own).agg(F.min(fitted).alias("m")).select(*own, "m.*")
    off = f"transform(prueba, (x, i) -> x - {forecast('', '(i + 1)')})"
    mean = lambda x: F.expr(f"aggregate({off}, 0D, (s, x) -> s + {x}) / size(prueba)")
    return best.select(*SERIES, "ultima", "alfa", "beta", "gamma", "nivel", "tendencia", "estacion", "desviacion",
                       F.sqrt(mean("x * x")).alias("rmse"), mean("abs(x)").alias("mae"))


def project(models: DataFrame, periodos: int = 12) -> DataFrame:
    """The ``periodos`` months after each series' last one, with limits, from saved models alone."""
    steps = models.select("*", F.explode(F.sequence(F.lit(1), F.lit(periodos))).alias("paso"))
    value, spread = F.expr(forecast("", "paso")), F.lit(Z) * F.col("desviacion")
    return steps.select(*SERIES, F.add_months("ultima", F.col("paso")).alias("fecha"), value.alias("proyeccion"),
                        (value - spread).alias("limite_inferior"), (value + spread).alias("limite_superior"))


class ForecastCube:
    """History and models of all series, kept as tables under one folder."""

    def __init__(self, spark, folder: str):
        self.spark, self.folder = spark, folder

    def fit(self, star: Star) -> "ForecastCube":
        history(sales_cells(star)).write.parquet(f"{self.folder}/historia")
        fit_models(self.spark.read.parquet(f"{self.folder}/historia")).write.parquet(f"{self.folder}/modelos")
        return self

    def table(self, periodos: int = 12) -> DataFrame:
        """All series' months: with sales first (real), then projected."""
        past = self.spark.read.parquet(f"{self.folder}/historia")
        return past.unionByName(project(self.spark.read.parquet(f"{self.folder}/modelos"), periodos), allowMissingColumns=True)


def forecast_cubo_job(spark, folder):
    """Fits and saves the models of all series in a fresh folder, and projects from what was saved."""
    from vitrina.session import shared_dir
    return ForecastCube(spark, f"{shared_dir(spark)}/vitrina-forecast-cube-{uuid.uuid4().hex}").fit(Star.from_sources(spark, folder)).table()


SALES_CELLS_SQL = star_sql("""
, l AS (SELECT f.venta_id, f.monto_total, f.cantidad, make_date(tiempo_key // 10000, tiempo_key // 100 % 100, 1) AS fecha,
               rtrim(p.categoria) AS categoria, rtrim(g.provincia) AS provincia, rtrim(a.nombre_almacen) AS almacen
        FROM fact_ventas f LEFT JOIN dim_producto p USING (producto_id) LEFT JOIN dim_geografia g USING (provincia_id, canton_id, distrito_id)
        LEFT JOIN dim_almacen a ON f.almacen_id = a.almacen_id WHERE f.venta_cancelada = 0)
SELECT categoria, provincia, almacen, fecha, CAST(sum(monto_total) AS DOUBLE), CAST(sum(monto_total) AS DOUBLE) / count(DISTINCT venta_id), CAST(sum(cantidad) AS DOUBLE)
FROM l GROUP BY fecha, CUBE (categoria, provincia, almacen)
HAVING (grouping(categoria) = 1 OR categoria IS NOT NULL) AND (grouping(provincia) = 1 OR provincia IS NOT NULL) AND (grouping(almacen) = 1 OR almacen IS NOT NULL)""")
