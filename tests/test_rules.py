"""Business rules on the tiny made-up extract, with expected values worked out by hand."""

import pytest

from tests.micro import build
from vitrina.plans import cube, kpis, web
from vitrina.plans.star import Star


@pytest.fixture(scope="module")
def star(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("micro") / "extract")
    build(spark, folder)
    return Star.from_sources(spark, folder)


def test_cancellation_and_success_flags(star):
    states = {r["estado_venta"]: r["es_exitosa"] for r in star.dim_estado_venta.collect()}
    assert states == {"COMPLETADA": 1, "COMPLETADA ": 1, "CANCELADA": 0, "CANCELADO POR CLIENTE": 1, "ANULADA": 0}
    cancelled = {r["venta_id"]: r["venta_cancelada"] for r in star.fact_ventas.select("venta_id", "venta_cancelada")
                 .distinct().collect()}
    # order 6 has no existing client and is not loaded; order 7 has no status and is valid
    assert cancelled == {1: 0, 2: 0, 3: 1, 4: 1, 5: 1, 7: 0}


def test_fact_rows_copies_keys_and_first_purchase(star):
    fact = {r["detalle_venta_id"]: r for r in star.fact_ventas.collect()}
    assert sorted(fact) == [1, 2, 3, 4, 5, 6, 8]
    assert fact[8]["metodo_pago_id"] != 0 and fact[5]["metodo_pago_id"] == 0
    assert fact[8]["estado_venta_id"] == 0
    assert fact[1]["es_primera_compra"] == 1 and fact[3]["es_primera_compra"] == 0
    assert (fact[3]["provincia_id"], fact[3]["distrito_id"]) == (1, 100)


def test_placeholder_purchase_dates_become_null(star):
    first = {r["cliente_id"]: r["fecha_primer_compra"] for r in star.dim_cliente.collect()}
    assert first[2] is None and first[3] is None and first[1] is not None


def test_unkeyable_events_and_searches_are_dropped_once(star):
    assert sorted(r[0] for r in star.fact_comportamiento_web.select("evento_id").collect()) == [1, 2, 3, 4]
    assert sorted(r[0] for r in star.fact_busquedas.select("busqueda_id").collect()) == [1, 2, 3]
    types = {r[0] for r in star.dim_dispositivo.select("tipo_dispositivo").collect()}
    assert types == {"MOVIL", "MÓVIL", "ESCRITORIO"}
    browsers = {r[0] for r in star.dim_navegador.select("navegador").collect()}
    assert browsers == {"CHROME", "SAFARI", "EDGE"}


def test_same_category_names_are_one_member_and_averages_are_per_order_group(star):
    rows = {r["categoria"]: r for r in cube.sales_by_category(star).collect()}
    # 'Hogar' and 'hogar ' are one category; order 1 has two lines in it (one group of 30.00),
    # order 2 has one line in 'Juegos' (product 3), order 7 one line of 20.00 in 'HOGAR'
    assert set(rows) == {"HOGAR", "JUEGOS"}
    hogar = rows["HOGAR"]
    assert hogar["total_ventas"] == 50.0 and hogar["transacciones"] == 2
    assert hogar["venta_minima"] == 10.0 and hogar["venta_maxima"] == 20.0
    assert hogar["promedio_venta"] == pytest.approx(50.0 / 3)


def test_drill_down_includes_cancelled_lines(star):
    months = {(r["anio"], r["mes"]): r["transacciones"] for r in cube.drill_down(star, "tiempo", "mes").collect()}
    # December: lines 1 and 2 (the copy of line 2 counts once); order 6 has no client
    assert months == {(2024, 12): 2, (2025, 1): 3, (2025, 2): 2}


def test_top_products_break_ties_by_id(star):
    top = [r["producto_id"] for r in cube.top_products(star, 2).collect()]
    # products 1 (20.00), 2 (30.00: two lines of 10 in order 1 dedup -> 10, plus 20 in order 7), 3 (30.00)
    assert top == [2, 3]


def test_searched_never_sold_and_sold_never_searched(star):
    rows = {r["producto_id"]: r for r in web.searched_vs_sold(star, 10).collect()}
    assert rows[4]["num_ventas"] == 0 and rows[4]["tasa_conversion_busqueda"] is None
    assert rows[2]["nombre_producto"] == "" and rows[2]["tasa_conversion_busqueda"] == 0.0
    assert rows[1]["tasa_conversion_busqueda"] == 100.0


def test_session_funnel_counts_sessions_once(star):
    stages = {r["etapa"]: r["cantidad"] for r in web.session_funnel(star, 2025, 2).collect()}
    assert stages == {"Total Sesiones": 2, "Clientes Identificados": 1, "Añadir al Carrito": 1,
                      "Vista de Ofertas": 1, "Iniciar Checkout": 0, "Conversión de Ventas": 1}


def test_days_between_purchases_by_telescoping(star):
    row = kpis.days_between_purchases(star).first()
    # client 1: valid orders on 2024-12-02, 2025-01-05 and 2025-02-10 -> gaps 34 and 36
    assert (row["dias_promedio"], row["total_intervalos"], row["clientes_recurrentes"]) == (35.0, 2, 1)


def test_pivot_over_other_axes(star):
    cells = {r["categoria"]: (r["2024"], r["2025"]) for r in cube.pivot(star, "categoria", "anio", "cantidad").collect()}
    assert cells == {"HOGAR": (3, 2), "JUEGOS": (0, 3)}
