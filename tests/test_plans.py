"""Physical-plan properties the jobs rely on for scale."""

import contextlib
import io

import pytest

from tests.conftest import data_dir
from vitrina.plans import cube, kpis, web
from vitrina.plans.star import Star


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.fixture(scope="module")
def star(spark, small_folder):
    return Star.from_sources(spark, small_folder)


def test_bounded_dimensions_are_broadcast(star):
    text = plan(cube.sales_by_region(star, "provincia"))
    assert "BroadcastHashJoin" in text and "BroadcastExchange" in text


def test_rankings_use_partial_top_k(star):
    assert "TakeOrderedAndProject" in plan(cube.top_products(star))
    assert "TakeOrderedAndProject" in plan(kpis.customer_lifetime_value(star))


def test_one_pass_reports_scan_the_lines_once(star):
    for df in (kpis.annual_comparison(star), kpis.total_sales(star)):
        assert plan(df).count("detalles_venta.parquet") == 1


def test_session_funnel_reduces_sessions_before_counting(star):
    text = plan(web.session_funnel(star))
    assert "Expand" not in text


def test_order_lines_are_shuffled_once_before_the_order_join(star):
    text = plan(star.fact_ventas)
    assert text.count("detalles_venta.parquet") == 1
    assert "hashpartitioning(venta_id" in text


@pytest.mark.parametrize("report", [web.events_by_type, web.events_by_device, web.events_by_browser, web.device_metrics])
def test_device_browser_and_type_reports_read_only_the_events_and_once(star, report):
    text = plan(report(star))
    assert text.count("eventos_web.parquet") == 1 and "busquedas_web.parquet" not in text
    assert "SortAggregate" not in text and "Join" not in text


def test_search_reports_do_not_read_the_events(star):
    for report in (web.searches_by_device, web.searches_by_browser, web.search_counts):
        assert "eventos_web.parquet" not in plan(report(star))


@pytest.mark.parametrize("job, column", [
    (lambda s, f: kpis.kpi_ventas_mensual_job(s, f), "fecha_venta"), (lambda s, f: web.funnel_sesiones_job(s, f), "fecha_hora_evento")])
def test_month_bounds_reach_the_files(spark, job, column):
    plan = job(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert f"LessThan({column}" in plan
