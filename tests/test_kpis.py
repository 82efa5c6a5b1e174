"""KPI rules: empty ranges give zeros, previous windows, laws between reports."""

from pyspark.sql import functions as F

from vitrina.plans import cube, kpis, web
from vitrina.plans.star import Star


def test_empty_ranges_give_zeros(spark, small_folder):
    star = Star.from_sources(spark, small_folder)
    sales = kpis.total_sales(star, "1990-01-01", "1990-01-31").first()
    assert (sales["ventas_totales"], sales["ventas_anterior"], sales["variacion_porcentaje"],
            sales["num_transacciones"], sales["ticket_promedio"]) == (0.0, 0.0, 0.0, 0, 0.0)
    conv = web.conversion_rate(star, "1990-01-01", "1990-01-31").first()
    assert tuple(conv) == (0, 0, 0.0, 0)
    clients = kpis.active_clients(star, "1990-01-01", "1990-01-31").first()
    assert tuple(clients) == (0, 0, 0.0, 0)
    margin = kpis.margin(star, "1990-01-01", "1990-01-31").first()
    assert tuple(margin) == (0.0, 0.0)


def test_previous_window_is_the_same_length_before_the_start(spark, small_folder):
    star = Star.from_sources(spark, small_folder)
    a = kpis.total_sales(star, "2025-09-01", "2025-09-30").first()["ventas_totales"]
    b = kpis.total_sales(star, "2025-10-01", "2025-10-30").first()["ventas_anterior"]
    assert a == b


def test_roll_up_equals_sum_of_drill_down(spark, small_folder):
    star = Star.from_sources(spark, small_folder)
    years = {r["anio"]: (r["transacciones"], r["total_ventas"]) for r in cube.roll_up(star, "tiempo", "anio").collect()}
    months = cube.drill_down(star, "tiempo", "mes").groupBy("anio").agg(
        F.sum("transacciones").alias("t"), F.sum("total_ventas").alias("v")).collect()
    for r in months:
        assert years[r["anio"]][0] == r["t"]
        assert abs(years[r["anio"]][1] - r["v"]) < 1e-3


def test_pivot_rows_sum_to_province_totals(spark, small_folder):
    star = Star.from_sources(spark, small_folder)
    pivot = cube.pivot(star)
    years = [c for c in pivot.columns if c != "provincia"]
    totals = {r["provincia"]: r["total_ventas"] for r in cube.sales_by_region(star, "provincia").collect()}
    for r in pivot.collect():
        assert abs(sum(r[y] for y in years) - totals[r["provincia"]]) < 1e-3


def test_category_shares_sum_to_hundred(spark, small_folder):
    shares = kpis.category_share(Star.from_sources(spark, small_folder)).groupBy("periodo").agg(
        F.sum("participacion").alias("s")).collect()
    assert all(abs(r["s"] - 100.0) < 1e-9 for r in shares if r["s"] is not None)


def test_range_summary_repeats_the_range_kpis(spark, small_folder):
    star = Star.from_sources(spark, small_folder)
    for span in (kpis.DEFAULT_RANGE, ("2024-02-05", "2024-03-09"), ("2030-01-01", "2030-01-02")):
        row, sales, clients = (f(star, *span).first() for f in (kpis.range_summary, kpis.total_sales, kpis.active_clients))
        assert (row["ventas_totales"], row["ventas_anterior"], row["num_transacciones"], row["ticket_promedio"]) == (
            sales["ventas_totales"], sales["ventas_anterior"], sales["num_transacciones"], sales["ticket_promedio"])
        assert (row["clientes_activos"], row["clientes_anterior"], row["clientes_nuevos"]) == tuple(clients[x] for x in (0, 1, 3))
        assert (row["variacion_ventas"], row["variacion_clientes"]) == (sales["variacion_porcentaje"], clients["variacion_porcentaje"])
