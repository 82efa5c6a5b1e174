"""Session funnel kept current from the web-event stream.

A session reaches a stage once, however many of its events do. Streaming ``dropDuplicates`` on
session and stage lets the first such event through, so each micro-batch only counts what passes
and writes one small table to ``deltas/batch=<id>`` (overwritten on a retry). The funnel is the sum
of those. Late events still count toward their session, and repeated events change nothing. The
state keeps one small row for each session and stage as long as sessions can receive events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.operators.stages import stage_rows
from vitrina.plans.common import DEFAULT_CUTOFF, up_to_month
from vitrina.plans.star import build_fact_comportamiento_web
from vitrina.plans.web import SESSION_STAGES
from vitrina.streaming.feeds import read_feed, run_to_end

SESSIONS = "sesiones"
FLAGS = [code for _, code in SESSION_STAGES[1:]]


def _stages_reached(events: DataFrame) -> DataFrame:
    """codigo_sesion and each stage (etapa) that an event reaches; every event makes its session count."""
    kind = F.upper("tipo_evento")
    reached = [F.lit(SESSIONS), F.when(F.col("cliente_reconocido") == 1, FLAGS[0]), *(F.when(kind == x, x) for x in FLAGS[1:4]),
               F.when(F.col("genero_venta") == 1, FLAGS[4])]
    return events.select("codigo_sesion", F.explode(F.array_compact(F.array(*reached))).alias("etapa"))


def start_session_funnel(spark: SparkSession, source_folder: str, work: str, anio: int = DEFAULT_CUTOFF[0],
                         mes: int = DEFAULT_CUTOFF[1], once: bool = True):
    raw = read_feed(spark, source_folder, "eventos_web")
    events = build_fact_comportamiento_web(raw, deduplicate=False, keep=("codigo_sesion", "tipo_evento"))
    new = _stages_reached(up_to_month(events, anio, mes)).dropDuplicates(["codigo_sesion", "etapa"])

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.groupBy("etapa").agg(F.count("*").alias("n")).coalesce(1).write.mode("overwrite").parquet(f"{work}/deltas/batch={batch_id}")

    writer = new.writeStream.foreachBatch(apply).option("checkpointLocation", f"{work}/checkpoint")
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return writer.start()


def stage_table(spark: SparkSession, work: str) -> DataFrame:
    """The current six-row funnel: the sum of what each batch has counted."""
    deltas = spark.read.schema("etapa string, n bigint").parquet(f"{work}/deltas")
    wide = deltas.agg(*[F.coalesce(F.sum(F.when(F.col("etapa") == c, F.col("n"))), F.lit(0)).alias(c) for c in [SESSIONS, *FLAGS]])
    return stage_rows(wide, [(label, code or SESSIONS) for label, code in SESSION_STAGES]).orderBy("orden").select(
        "etapa", "cantidad")


def session_funnel_from_stream(spark: SparkSession, source_folder: str, work: str, anio: int = DEFAULT_CUTOFF[0],
                               mes: int = DEFAULT_CUTOFF[1]) -> DataFrame:
    run_to_end(start_session_funnel(spark, source_folder, work, anio, mes))
    return stage_table(spark, work)
