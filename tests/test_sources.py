"""Source reading: declared schemas, conforming foreign column names and types, and
reading the star back from a written warehouse."""

import pytest

from tests.conftest import data_dir
from tests.oracle import rows_equal
from vitrina.plans import cube, etl, kpis, web
from vitrina.plans.star import Star
from vitrina.session import bound_tasks
from vitrina.sources import SOURCE_SCHEMAS
from vitrina.sources.reader import conform


def test_conform_casts_and_orders_declared_columns(spark):
    # made-up rows for the test, shaped as a database would return them
    raw = spark.createDataFrame([("7", "San Norte", "x")], "PROVINCIA_ID string, Nombre_Provincia string, extra string")
    out = conform(raw, "provincias")
    assert out.schema == SOURCE_SCHEMAS["provincias"]
    assert out.first() == (7, "San Norte")
    with pytest.raises(ValueError):
        conform(raw.drop("Nombre_Provincia"), "provincias")


def test_reports_from_the_written_warehouse_equal_the_source_builds(spark, tmp_path):
    folder = data_dir("sf0.001")
    warehouse = str(tmp_path / "warehouse")
    etl.full_reload(spark, folder, warehouse).collect()
    built, written = Star.from_sources(spark, folder), Star.from_warehouse(spark, warehouse)
    for report in (cube.business_summary, cube.dice, kpis.annual_comparison, web.session_funnel,
                   lambda s: cube.sales_by_region(s, "distrito")):
        ok, msg = rows_equal(report(written).collect(), report(built).collect())
        assert ok, msg


def test_star_bounds_what_a_task_reads_and_keeps_smaller_bounds(spark):
    setting = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(setting)
    try:
        for size, bound in (("64MB", str(8 << 20)), ("1m", "1m")):
            spark.conf.set(setting, size)
            Star.from_sources(spark, data_dir("sf0.001"))
            assert spark.conf.get(setting) == bound
    finally:
        spark.conf.set(setting, before)


def test_larger_sources_are_shuffled_in_more_partitions(spark):
    setting = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    before = spark.conf.get(setting, None)
    try:
        Star.from_sources(spark, data_dir("sf0.001"))
        assert spark.conf.get(setting, None) == before
        bound_tasks(spark, 1 << 30)
        assert int(spark.conf.get(setting)) == 512
        bound_tasks(spark, 1 << 20)
        assert int(spark.conf.get(setting)) == 512
    finally:
        spark.conf.unset(setting) if before is None else spark.conf.set(setting, before)
