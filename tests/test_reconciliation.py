"""Stored facts against their sources: a right load matches, and any loss or change of a row shows."""

import datetime as dt
import re
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tests import micro
from tests.conftest import data_dir
from vitrina.plans.etl import AuditLog, full_reload
from vitrina.plans.reconciliation import AMOUNTS, COUNTS, STEP, reconcile, reconcile_warehouse, source_side
from vitrina.plans.star import Star
from vitrina.sources import SOURCE_SCHEMAS, Sources


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_a_right_load_matches(spark, scale):
    sources = Sources(spark, data_dir(scale))
    rows = reconcile(sources, Star(spark, sources)).collect()
    assert all(r["cuadra"] for r in rows) and sum(r["filas_repetidas"] for r in rows) > 0
    for fact, table in (("fact_ventas", "detalles_venta"), ("fact_comportamiento_web", "eventos_web"), ("fact_busquedas", "busquedas_web")):
        assert sum(r["filas_origen"] for r in rows if r["hecho"] == fact) == sources.table(table).count()
    assert {r["monto_valido"] is None for r in rows if r["hecho"] != "fact_ventas"} == {True}


def test_lost_and_changed_rows_are_found(spark, tmp_path):
    sources = Sources(spark, data_dir("sf0.001"))
    full_reload(spark, sources, f"{tmp_path}/right")
    star = Star.from_warehouse(spark, f"{tmp_path}/right")
    lost, changed = (star.fact_ventas.where(f"tiempo_key div 100 = {month}").first() for month in (202405, 202408))
    same = F.col("detalle_venta_id") == changed["detalle_venta_id"]
    sales = star.fact_ventas.where(F.col("detalle_venta_id") != lost["detalle_venta_id"]).withColumn(
        "monto_total", F.when(same, F.col("monto_total") + F.lit(1)).otherwise(F.col("monto_total")).cast("decimal(12,2)"))
    for name in ("fact_comportamiento_web", "fact_busquedas"):
        star.table(name).write.parquet(f"{tmp_path}/wrong/{name}")
    sales.write.parquet(f"{tmp_path}/wrong/fact_ventas")
    found = reconcile_warehouse(spark, sources, f"{tmp_path}/wrong").where("NOT cuadra").collect()
    assert {(r["hecho"], str(r["mes"])) for r in found} == {("fact_ventas", "2024-05-01"), ("fact_ventas", "2024-08-01")}
    warnings = AuditLog(spark, f"{tmp_path}/wrong/_etl_logs").read().where(F.col("proceso") == STEP).collect()
    assert len(warnings) == 2 and {r["estado"] for r in warnings} == {"ADVERTENCIA"}
    assert reconcile_warehouse(spark, sources, f"{tmp_path}/right").where("NOT cuadra").isEmpty()


def test_rows_without_an_order_a_client_or_a_time_are_counted(spark, tmp_path):
    micro.build(spark, str(tmp_path))
    sources = Sources(spark, str(tmp_path))
    made_up = {  # invented for the test
        "ventas": [(8, 1, None, dt.datetime(2025, 1, 9), None, None)],
        "detalles_venta": [micro.line(9, 77, 1, 1, D("10.00")), micro.line(10, 8, 1, 1, D("10.00")), micro.line(11, None, 1, 1, D("10.00"))],
        "eventos_web": [(7, "s4", 1, None, None, False, "VISTA_PRODUCTO", None, None, "MOVIL", None, None, "Edge", False, None)],
    }
    sources = sources.replace(**{name: sources.table(name).unionAll(spark.createDataFrame(rows, SOURCE_SCHEMAS[name])) for name, rows in made_up.items()})
    found = {(r["hecho"], str(r["mes"])): tuple(r[x] if r[x] is None else int(r[x]) for x in (*COUNTS[:3], *AMOUNTS[:3])) for r in source_side(sources).collect()}
    assert found == {
        ("fact_ventas", "2024-12-01"): (3, 1, 0, 40, 10, None),
        ("fact_ventas", "2025-01-01"): (4, 0, 1, 70, 0, 10),
        ("fact_ventas", "2025-02-01"): (3, 0, 1, 35, 0, 10),
        ("fact_ventas", "None"): (2, 0, 2, 20, 0, 20),
        ("fact_comportamiento_web", "2025-01-01"): (7, 1, 2, None, None, None),
        ("fact_comportamiento_web", "None"): (1, 0, 0, None, None, None),
        ("fact_busquedas", "2025-01-01"): (5, 1, 1, None, None, None),
    }


def test_clients_are_looked_up_by_order_and_not_by_line(spark):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        plan = source_side(Sources(spark, data_dir("sf0.001")))._jdf.queryExecution().executedPlan().toString().split("\n")
    finally:
        spark.conf.set(threshold, before)
    dealt = [below for row, below in zip(plan, plan[1:]) if "Exchange hashpartitioning(cliente_id" in row]
    assert len(dealt) == 2 and not any(re.search(r"\bv#", x) for x in dealt)
