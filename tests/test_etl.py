"""Full reload: counts equal the builds, a rerun gives identical tables, a failed
prerequisite stops the run before anything is written."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from vitrina.plans import etl
from vitrina.plans.star import STAR_TABLES, Star, read_written
from vitrina.sources import SOURCE_TABLES


def test_reload_counts_rerun_and_audit(spark, tmp_path):
    folder = data_dir("sf0.001")
    warehouse = str(tmp_path / "warehouse")
    counts = {r["tabla"]: r["filas"] for r in etl.full_reload(spark, folder, warehouse).collect()}
    star = Star.from_sources(spark, folder)
    assert counts == {t: star.table(t).count() for t in STAR_TABLES}
    first = {t: sorted(map(tuple, read_written(spark, warehouse, t).collect()), key=repr) for t in STAR_TABLES}
    etl.full_reload(spark, folder, warehouse)
    second = {t: sorted(map(tuple, read_written(spark, warehouse, t).collect()), key=repr) for t in STAR_TABLES}
    assert first == second
    audit = etl.AuditLog(spark, f"{warehouse}/_etl_logs").read()
    runs = audit.where(F.col("proceso") == etl.FULL_RUN).collect()
    assert len(runs) == 2 and all(r["estado"] == "EXITOSO" for r in runs)
    summary = etl.run_summary(audit, 5)
    assert summary.where(F.col("vista") == "paso").count() == len(STAR_TABLES) + 2
    post = {r["chequeo"]: r["ok"] for r in etl.validate_post(star.src, Star.from_warehouse(spark, warehouse).fact_ventas)
            .collect()}
    assert post["filas_fact_ventas"] and post["monto_total_todas"]


def test_missing_table_stops_before_writing(spark, tmp_path):
    src = tmp_path / "extract"
    src.mkdir()
    for t in SOURCE_TABLES:
        if t != "ventas":
            shutil.copy(os.path.join(data_dir("sf0.001"), f"{t}.parquet"), src / f"{t}.parquet")
    warehouse = tmp_path / "warehouse"
    with pytest.raises(etl.PrerequisiteError):
        etl.full_reload(spark, str(src), str(warehouse))
    assert not any((warehouse / t).exists() for t in STAR_TABLES)
    checks = {r["tabla"]: (r["presente"], r["ok"]) for r in etl.validate_pre(etl.Sources(spark, str(src))).collect()}
    assert checks["ventas"] == (False, False) and checks["tiempo"] == (True, True)


def test_build_job_writes_table_and_audit_row(spark):
    df = etl.build_fact_comportamiento_web_job(spark, data_dir("sf0.001"))
    star = Star.from_sources(spark, data_dir("sf0.001"))
    assert df.count() == star.fact_comportamiento_web.count()
    run = df.inputFiles()[0].split("/warehouse/")[0].replace("file:", "")
    row = etl.AuditLog(spark, f"{run}/etl_logs").read().first()
    assert row["tabla_destino"] == "fact_comportamiento_web" and row["registros_insertados"] == df.count()
    raw = star.src.eventos_web
    unkeyable = raw.where(F.col("tipo_dispositivo").isNull() | F.col("navegador").isNull()
                          | F.col("tipo_evento").isNull()).select("evento_id").distinct().count()
    assert row["registros_error"] == unkeyable


def test_dice_export_has_header_and_all_rows(spark, tmp_path):
    from vitrina.plans import cube
    star = Star.from_sources(spark, data_dir("sf0.001"))
    result = cube.dice(star, {"anio": 2024})
    cube.export_csv(result, str(tmp_path / "dice"))
    back = spark.read.option("header", True).csv(str(tmp_path / "dice"))
    assert back.columns == result.columns and back.count() == result.count()
