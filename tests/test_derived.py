"""Jobs without reference SQL, checked against brute force, round trips or laws."""

import pytest

from tests.conftest import data_dir
from vitrina.plans import cube, etl, kpis, web
from vitrina.plans.star import STAR_TABLES, Star


@pytest.fixture(scope="module")
def star(spark):
    return Star.from_sources(spark, data_dir("sf0.01"))


def test_approximate_distinct_counts_within_tolerance(star):
    users = web.approx_users_by_day(star).join(web.events_by_day(star).select("fecha", "usuarios_unicos"), "fecha")
    rel = [abs(r["usuarios_aprox"] - r["usuarios_unicos"]) / max(r["usuarios_unicos"], 1) for r in users.collect()]
    assert sum(e <= 0.05 for e in rel) >= 0.95 * len(rel) and max(rel) <= 0.10
    months = kpis.clients_by_month(star, approximate=True).join(kpis.clients_by_month(star), ["ANIO_CAL", "MES_CAL"])
    rel = [abs(r["clientes_aprox"] - r["clientes_activos"]) / r["clientes_activos"] for r in months.collect()]
    assert sum(e <= 0.05 for e in rel) >= 0.95 * len(rel) and max(rel) <= 0.10


def test_scorecard_repeats_its_components(star):
    card = {(r["perspectiva"], r["indicador"]): r["valor"] for r in kpis.scorecard(star).collect()}
    sales = kpis.total_sales(star).first()
    assert card[("financiera", "ventas_totales")] == sales["ventas_totales"]
    assert card[("clientes", "tasa_retencion")] == kpis.retention(star).first()["tasa_retencion"]


def test_geography_rollup_levels_add_up(star):
    rows = cube.geography_rollup(star).collect()
    total = [r for r in rows if r["provincia"] is None][0]
    provinces = [r for r in rows if r["provincia"] is not None and r["canton"] is None]
    assert sum(r["transacciones"] for r in provinces) == total["transacciones"]
    assert total["transacciones"] == star.fact_ventas.count()


def test_month_by_year_pivot_matches_monthly_rows(star):
    pivot = {r["mes"]: r for r in cube.dice_month_by_year(star).collect()}
    for r in cube.dice_monthly(star).collect():
        assert pivot[r["mes"]][str(r["anio"])] == pytest.approx(r["total_ventas"])


def test_table_counts_match_the_builds(spark, star):
    counts = {r["tabla"]: r["filas"] for r in etl.table_counts_job(spark, data_dir("sf0.01")).collect()}
    assert counts == {t: star.table(t).count() for t in STAR_TABLES}
