"""Orphan references: the rows set aside, and none once the missing members are there."""

import datetime as dt

from pyspark.sql import functions as F

from tests import micro
from tests.conftest import data_dir
from vitrina.plans.references import REFERENCES, orphan_references, references
from vitrina.sources import SOURCE_SCHEMAS, Sources


def test_orphans_are_set_aside_until_their_members_exist(spark, tmp_path):
    sources = Sources(spark, data_dir("sf0.01"))
    found = orphan_references(sources, f"{tmp_path}/antes").collect()
    kept = spark.read.parquet(f"{tmp_path}/antes")
    assert len(found) == 23 and kept.count() == sum(r["huerfanas"] for r in found) > 0
    missing = kept.where("destino = 'clientes'").select(F.col("valor").cast("bigint").alias("cliente_id")).distinct()
    whole = sources.replace(clientes=sources.clientes.unionByName(missing, allowMissingColumns=True))
    after = {(r["tabla"], r["columna"]): r for r in orphan_references(whole, f"{tmp_path}/despues").collect()}
    for r in found:
        expected = 0 if r["destino"] == "clientes" else r["huerfanas"]
        assert after[r["tabla"], r["columna"]]["huerfanas"] == expected
    assert spark.read.parquet(f"{tmp_path}/despues").where("destino = 'clientes'").isEmpty()


def test_only_equal_rows_are_copies(spark, tmp_path):
    micro.build(spark, str(tmp_path))
    day = dt.datetime(2025, 1, 9)
    orders = [(50, 1, None, day, "PayPal", None)] * 2 + [(50, 1, None, day, None, "PayPal"), (50, 1, 3, None, None, None), (None, 1, 3, day, None, None)]  # invented for the test
    sources = Sources(spark, str(tmp_path)).replace(ventas=spark.createDataFrame(orders, SOURCE_SCHEMAS["ventas"]))
    held = sorted(((r["id"], r["columna"], r["destino"], r["valor"]) for r in references(sources, "ventas").collect()), key=str)
    expected = [(i, *x) for i, client, date in ((50, None, "2025-01-09"), (50, None, "2025-01-09"), (50, "3", None), (None, "3", "2025-01-09"))
                for x in (("almacen_id", "almacenes", "1"), ("cliente_id", "clientes", client), ("fecha_venta", "tiempo", date))]
    assert held == sorted(expected, key=str)


def test_copies_are_removed_without_sorting(spark):
    sources = Sources(spark, data_dir("sf0.001"))
    for table in REFERENCES:
        plan = references(sources, table)._jdf.queryExecution().executedPlan().toString()
        assert "HashAggregate" in plan and "SortAggregate" not in plan and "Sort [" not in plan
