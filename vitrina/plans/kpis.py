"""Balanced-scorecard KPIs: sales, margin, growth, clients, retention, lifetime value,
frequency, product and category rankings, year-to-month comparisons.

Period comparisons scan the fact once: the current and the previous window are
tagged in the same pass and aggregated conditionally. Parameters that the reports
take from "today" (cut-off date, year) are explicit arguments; nothing reads the
clock.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrina.functions import money, pct_half_up, ratio_pct
from vitrina.plans.common import (
    between,
    until_month,
    DEFAULT_CUTOFF,
    apply_member_filters,
    as_date,
    calendar,
    date_to_key,
    in_range,
    store_names,
    up_to_month,
    valid_lines,
    with_calendar,
    with_category,
    with_geography,
)
from vitrina.plans.star import Star

# Default window of the range KPIs: the last month of business activity.
DEFAULT_RANGE = (dt.date(2025, 10, 1), dt.date(2025, 10, 31))


def _filtered(star: Star, filtros: dict | None) -> DataFrame:
    filtros = dict(filtros or {})
    unknown = set(filtros) - {"categoria", "provincia", "almacen"}
    if unknown:
        raise ValueError(f"unknown filters {sorted(unknown)}; expected categoria, provincia, almacen")
    return apply_member_filters(valid_lines(star), star, **filtros)


def _windows(inicio, fin) -> tuple[int, int, int, int]:
    start, end = as_date(inicio), as_date(fin)
    if start is None or end is None:
        raise ValueError("inicio and fin are required")
    days = (end - start).days + 1
    prev_start = start - dt.timedelta(days=days)
    prev_end = start - dt.timedelta(days=1)
    return date_to_key(start), date_to_key(end), date_to_key(prev_start), date_to_key(prev_end)


def _variation(current: F.Column, previous: F.Column) -> F.Column:
    """100*(a-p)/p when p > 0, else 0 (unrounded)."""
    return F.when(previous > 0, (current.cast("double") - previous.cast("double")) * 100.0
                  / previous.cast("double")).otherwise(F.lit(0.0))


def total_sales(star: Star, inicio=DEFAULT_RANGE[0], fin=DEFAULT_RANGE[1], filtros: dict | None = None) -> DataFrame:
    """Sales, orders and ticket in [inicio, fin] against the preceding equal window."""
    start, end, prev_start, prev_end = _windows(inicio, fin)
    lines = _filtered(star, filtros).where(F.col("tiempo_key").between(prev_start, end))
    lines = lines.withColumn("_actual", F.col("tiempo_key") >= start)
    orders = lines.groupBy("venta_id", "_actual").agg(F.sum("monto_total").alias("s"))
    out = orders.agg(
        F.coalesce(F.sum(F.when(F.col("_actual"), F.col("s"))), F.lit(0)).alias("_a"),
        F.coalesce(F.sum(F.when(~F.col("_actual"), F.col("s"))), F.lit(0)).alias("_p"),
        F.count(F.when(F.col("_actual"), 1)).alias("num_transacciones"))
    return out.select(
        money("_a").alias("ventas_totales"), money("_p").alias("ventas_anterior"),
        _variation(F.col("_a"), F.col("_p")).alias("variacion_porcentaje"),
        "num_transacciones",
        F.coalesce(F.col("_a").cast("double") / F.nullif(F.col("num_transacciones"), F.lit(0)),
                   F.lit(0.0)).alias("ticket_promedio"))


def margin(star: Star, inicio=None, fin=None, filtros: dict | None = None) -> DataFrame:
    lines = in_range(_filtered(between(star, inicio, fin), filtros), inicio, fin)
    out = lines.agg(F.coalesce(F.sum("margen"), F.lit(0)).alias("_m"),
                    F.coalesce(F.sum("monto_total"), F.lit(0)).alias("_v"))
    return out.select(money("_m").alias("margen_total"),
                      F.coalesce(ratio_pct("_m", "_v"), F.lit(0.0)).alias("margen_porcentaje"))


GROWTH_PERIODS = ("mes", "trimestre", "anio")


def sales_growth(star: Star, periodo: str = "mes", anio_corte: int = DEFAULT_CUTOFF[0],
                 mes_corte: int = DEFAULT_CUTOFF[1]) -> DataFrame:
    """Sales and margin per period with growth over the preceding period (no gap filling)."""
    if periodo not in GROWTH_PERIODS:
        raise ValueError(f"unknown period {periodo!r}; expected one of {GROWTH_PERIODS}")
    lines = up_to_month(valid_lines(until_month(star, anio_corte, mes_corte)), anio_corte, mes_corte)
    per_day = lines.groupBy("tiempo_key").agg(F.sum("monto_total").alias("v"), F.sum("margen").alias("m"))
    if periodo == "mes":
        keys, label = ["ANIO_CAL", "MES_CAL"], F.format_string("%d-%02d", "ANIO_CAL", "MES_CAL")
    elif periodo == "trimestre":
        keys, label = ["ANIO_CAL", "TRIMESTRE"], F.format_string("%d-T%d", "ANIO_CAL", "TRIMESTRE")
    else:
        keys, label = ["ANIO_CAL"], F.col("ANIO_CAL").cast("string")
    cal = calendar(star).select("tiempo_key", F.col("anio").alias("ANIO_CAL"), F.col("mes").alias("MES_CAL"),
                                F.col("trimestre").alias("TRIMESTRE"))
    g = per_day.join(F.broadcast(cal), "tiempo_key").groupBy(*keys).agg(
        F.sum("v").alias("_v"), F.sum("m").alias("_m"))
    w = Window.orderBy(*keys)
    out = g.select(*keys, money("_v").alias("ventas"), money("_m").alias("margen"), label.alias("periodo"),
                   "_v", "_m")
    out = out.withColumn("ventas_anterior", F.lag("ventas").over(w))
    out = out.withColumn("crecimiento_porcentaje",
                         F.try_divide((F.col("ventas") - F.col("ventas_anterior")) * 100.0, F.col("ventas_anterior")))
    out = out.withColumn("margen_porcentaje", F.coalesce(ratio_pct("_m", "_v"), F.lit(0.0)))
    return out.select(*keys, "ventas", "margen", "periodo", "ventas_anterior", "crecimiento_porcentaje",
                      "margen_porcentaje").orderBy(*keys)


def active_clients(star: Star, inicio=DEFAULT_RANGE[0], fin=DEFAULT_RANGE[1], filtros: dict | None = None) -> DataFrame:
    start, end, prev_start, prev_end = _windows(inicio, fin)
    lines = _filtered(star, filtros).where(F.col("tiempo_key").between(prev_start, end))
    per_client = lines.groupBy("cliente_id").agg(
        F.max(F.when(F.col("tiempo_key") >= start, 1).otherwise(0)).alias("actual"),
        F.max(F.when(F.col("tiempo_key") < start, 1).otherwise(0)).alias("anterior"),
        F.max(F.when((F.col("tiempo_key") >= start) & (F.col("es_primera_compra") == 1), 1).otherwise(0)).alias("nuevo"))
    out = per_client.agg(
        F.coalesce(F.sum("actual"), F.lit(0)).cast("bigint").alias("clientes_activos"),
        F.coalesce(F.sum("anterior"), F.lit(0)).cast("bigint").alias("clientes_anterior"),
        F.coalesce(F.sum("nuevo"), F.lit(0)).cast("bigint").alias("clientes_nuevos"))
    return out.select("clientes_activos", "clientes_anterior",
                      _variation(F.col("clientes_activos"), F.col("clientes_anterior")).alias("variacion_porcentaje"),
                      "clientes_nuevos")


def range_summary(star: Star, inicio=DEFAULT_RANGE[0], fin=DEFAULT_RANGE[1]) -> DataFrame:
    """Sales and clients of [inicio, fin] against the preceding equal window, from one pass over the lines of both."""
    start, end, prev_start, _ = _windows(inicio, fin)
    inicio, fin = as_date(inicio), as_date(fin)
    star = between(star, inicio - (fin - inicio) - dt.timedelta(days=1), fin)
    lines = valid_lines(star).where(F.col("tiempo_key").between(prev_start, end))
    orders = lines.groupBy("venta_id", "cliente_id", (F.col("tiempo_key") >= start).alias("actual")).agg(
        F.sum("monto_total").alias("s"), F.max("es_primera_compra").alias("nuevo"))
    now, zero = F.col("actual"), F.lit(0)
    clients = lambda condition: F.countDistinct(F.when(condition, F.col("cliente_id")))
    out = orders.agg(
        F.coalesce(F.sum(F.when(now, F.col("s"))), zero).alias("a"), F.coalesce(F.sum(F.when(~now, F.col("s"))), zero).alias("p"),
        F.countDistinct(F.when(now, F.col("venta_id"))).alias("num_transacciones"), clients(now).alias("clientes_activos"),
        clients(~now).alias("clientes_anterior"), clients(now & (F.col("nuevo") == 1)).alias("clientes_nuevos"))
    return out.select(
        F.lit(inicio).alias("inicio"), F.lit(fin).alias("fin"), money("a").alias("ventas_totales"), money("p").alias("ventas_anterior"),
        _variation(F.col("a"), F.col("p")).alias("variacion_ventas"), "num_transacciones",
        F.coalesce(F.try_divide(money("a"), F.col("num_transacciones")), F.lit(0.0)).alias("ticket_promedio"),
        "clientes_activos", "clientes_anterior", _variation(F.col("clientes_activos"), F.col("clientes_anterior")).alias("variacion_clientes"), "clientes_nuevos")


def last_sales_date(star: Star) -> F.Column:
    """The last calendar date with valid sales, as a scalar subquery."""
    return with_calendar(valid_lines(star).select("tiempo_key").distinct(), star, "fecha").agg(
        F.max("fecha")).scalar()


def retention(star: Star, fecha_corte=None, meses: int = 3, filtros: dict | None = None) -> DataFrame:
    """Share of clients active in the last 30*meses days who bought more than once."""
    cutoff = F.lit(as_date(fecha_corte)) if fecha_corte is not None else last_sales_date(star)
    lines = with_calendar(_filtered(star, filtros), star, "fecha")
    lines = lines.where((F.col("fecha") >= F.date_sub(cutoff, 30 * meses)) & (F.col("fecha") <= cutoff))
    per_client = lines.groupBy("cliente_id").agg(F.countDistinct("venta_id").alias("n"))
    out = per_client.agg(F.count(F.lit(1)).alias("total_clientes"),
                         F.count(F.when(F.col("n") > 1, 1)).alias("clientes_retenidos"))
    return out.select("total_clientes", "clientes_retenidos",
                      F.coalesce(pct_half_up("clientes_retenidos", "total_clientes"), F.lit(0.0)).alias("tasa_retencion"))


def customer_lifetime_value(star: Star, top_n: int = 100) -> DataFrame:
    lines = with_calendar(valid_lines(star), star, "fecha")
    per_client = lines.groupBy("cliente_id").agg(
        F.countDistinct("venta_id").alias("num_compras"),
        F.sum("monto_total").alias("_v"),
        (F.sum("monto_total").cast("double") / F.count(F.lit(1))).alias("ticket_promedio"),
        F.datediff(F.max("fecha"), F.min("fecha")).alias("dias_cliente"),
        F.sum("margen").alias("_m"))
    clients = star.dim_cliente.select(
        "cliente_id", F.concat(F.col("nombre_cliente"), F.lit(" "), F.col("apellido_cliente")).alias("nombre_completo"))
    out = per_client.join(clients, "cliente_id").select(
        "cliente_id", "nombre_completo", "num_compras", money("_v").alias("valor_total"), "ticket_promedio",
        "dias_cliente", money("_m").alias("margen_total"))
    return out.orderBy(F.col("valor_total").desc(), F.col("cliente_id").asc()).limit(top_n)


def purchase_frequency(star: Star, inicio=None, fin=None, filtros: dict | None = None) -> DataFrame:
    per_client = in_range(_filtered(between(star, inicio, fin), filtros), inicio, fin).groupBy("cliente_id").agg(
        F.countDistinct("venta_id").alias("n"))
    out = per_client.agg(F.avg(F.col("n").cast("double")).alias("f"), F.max("n").alias("mx"), F.min("n").alias("mn"))
    return out.select(F.coalesce("f", F.lit(0.0)).alias("frecuencia_promedio"),
                      F.coalesce("mx", F.lit(0)).cast("bigint").alias("max_compras"),
                      F.coalesce("mn", F.lit(0)).cast("bigint").alias("min_compras"))


def best_selling_products(star: Star, top_n: int = 10, inicio=None, fin=None,
                          filtros: dict | None = None) -> DataFrame:
    lines = in_range(_filtered(between(star, inicio, fin), filtros), inicio, fin)
    per_product = lines.groupBy("producto_id").agg(
        F.sum("cantidad").cast("bigint").alias("unidades_vendidas"), F.sum("monto_total").alias("_v"),
        F.sum("margen").alias("_m"), F.countDistinct("venta_id").alias("num_transacciones"))
    p = star.dim_producto.select("producto_id", "nombre_producto", "categoria")
    out = per_product.join(p, "producto_id").select(
        "producto_id", "nombre_producto", "categoria", "unidades_vendidas", money("_v").alias("valor_total"),
        money("_m").alias("margen_total"), "num_transacciones")
    return out.orderBy(F.col("valor_total").desc(), F.col("producto_id").asc()).limit(top_n)


def category_margin_ranking(star: Star, inicio=None, fin=None, filtros: dict | None = None) -> DataFrame:
    lines = in_range(_filtered(between(star, inicio, fin), filtros), inicio, fin)
    per_product = lines.groupBy("producto_id").agg(
        F.sum("margen").alias("m"), F.sum("monto_total").alias("v"), F.sum("cantidad").alias("q"))
    g = with_category(per_product, star).groupBy("categoria").agg(
        F.sum("m").alias("_m"), F.sum("v").alias("_v"), F.sum("q").cast("bigint").alias("unidades_vendidas"))
    return g.select("categoria", money("_m").alias("margen_total"), money("_v").alias("ventas_totales"),
                    pct_half_up("_m", "_v").alias("margen_porcentaje"), "unidades_vendidas").orderBy(
        F.col("margen_porcentaje").desc_nulls_last(), "categoria")


def _monthly_category(star: Star, anio_corte: int, mes_corte: int) -> DataFrame:
    lines = up_to_month(valid_lines(until_month(star, anio_corte, mes_corte)), anio_corte, mes_corte)
    per_key = lines.groupBy("tiempo_key", "producto_id").agg(F.sum("monto_total").alias("v"))
    keyed = with_category(with_calendar(per_key, star, "anio", "mes"), star)
    return keyed.groupBy(F.col("anio").alias("ANIO_CAL"), F.col("mes").alias("MES_CAL"), "categoria").agg(
        F.sum("v").alias("_v"))


def category_by_month(star: Star, anio_corte: int = DEFAULT_CUTOFF[0], mes_corte: int = DEFAULT_CUTOFF[1]) -> DataFrame:
    g = _monthly_category(star, anio_corte, mes_corte)
    return g.select("ANIO_CAL", "MES_CAL", "categoria", money("_v").alias("ventas"),
                    F.format_string("%d-%02d", "ANIO_CAL", "MES_CAL").alias("periodo")).orderBy(
        "ANIO_CAL", "MES_CAL", "categoria")


def category_share(star: Star, anio_corte: int = DEFAULT_CUTOFF[0], mes_corte: int = DEFAULT_CUTOFF[1]) -> DataFrame:
    """Each category's share of its month's sales (rows per month are few: window is cheap)."""
    g = _monthly_category(star, anio_corte, mes_corte)
    periodo = F.format_string("%d-%02d", "ANIO_CAL", "MES_CAL")
    w = Window.partitionBy("periodo")
    out = g.select(periodo.alias("periodo"), "categoria", money("_v").alias("ventas"), "_v")
    out = out.withColumn("_t", F.sum("_v").over(w))
    return out.select("periodo", "categoria", "ventas", ratio_pct("_v", "_t").alias("participacion")).orderBy(
        "periodo", "categoria")


def days_between_purchases(star: Star) -> DataFrame:
    """Mean days between a client's consecutive purchases.

    The gaps of one client telescope: their sum is last date minus first date and
    their number is purchases minus one. So the mean needs only a per-client
    aggregate (min, max, count), with no ordering of a client's purchases; a client
    holding a third of all orders is still reduced map-side.
    """
    purchases = with_calendar(valid_lines(star).select("venta_id", "cliente_id", "tiempo_key").distinct(),
                              star, "fecha")
    per_client = purchases.groupBy("cliente_id").agg(
        F.count(F.lit(1)).alias("n"), F.datediff(F.max("fecha"), F.min("fecha")).alias("span"))
    out = per_client.agg(F.sum(F.col("n") - 1).alias("gaps"), F.sum("span").alias("days"),
                         F.count(F.when(F.col("n") > 1, 1)).alias("clientes_recurrentes"))
    return out.select(
        F.coalesce(F.col("days").cast("double") / F.nullif(F.col("gaps"), F.lit(0)), F.lit(0.0)).alias("dias_promedio"),
        F.coalesce("gaps", F.lit(0)).cast("bigint").alias("total_intervalos"),
        "clientes_recurrentes")


def clients_by_month(star: Star, anio_corte: int = DEFAULT_CUTOFF[0], mes_corte: int = DEFAULT_CUTOFF[1],
                     approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    """Distinct buying clients per month; ``approximate`` uses HyperLogLog++ sketches."""
    lines = up_to_month(valid_lines(until_month(star, anio_corte, mes_corte)), anio_corte, mes_corte)
    keyed = with_calendar(lines.select("tiempo_key", "cliente_id"), star, "anio", "mes")
    if approximate:
        measure = F.approx_count_distinct("cliente_id", rsd).cast("bigint").alias("clientes_aprox")
    else:
        measure = F.countDistinct("cliente_id").alias("clientes_activos")
    out = keyed.groupBy(F.col("anio").alias("ANIO_CAL"), F.col("mes").alias("MES_CAL")).agg(measure)
    return out.withColumn("periodo", F.format_string("%d-%02d", "ANIO_CAL", "MES_CAL")).orderBy("ANIO_CAL", "MES_CAL")


def _best_by(df: DataFrame, name_col: str, value_col: str) -> DataFrame:
    """The row with the largest value, ties to the smallest name (an aggregate, no sort)."""
    best = df.agg(F.min(F.struct((-F.col(value_col)).alias("k"), F.col(name_col).alias("n"), F.col(value_col).alias("v"))).alias("b"))
    return best.where(F.col("b").isNotNull()).select(F.col("b.n").alias("nombre"), F.col("b.v").alias("valor"))


def top_product_names(star: Star, anio_corte: int = DEFAULT_CUTOFF[0], mes_corte: int = DEFAULT_CUTOFF[1]) -> DataFrame:
    lines = up_to_month(valid_lines(until_month(star, anio_corte, mes_corte)), anio_corte, mes_corte)
    per_product = lines.groupBy("producto_id").agg(F.sum("cantidad").alias("u"), F.sum("margen").alias("m"))
    names = per_product.join(star.dim_producto.select("producto_id", "nombre_producto"), "producto_id").groupBy(
        "nombre_producto").agg(F.sum("u").alias("u"), F.sum("m").alias("m"))
    # The largest value, ties to the smallest name; both criteria from one pass.
    best = {name: F.min(F.struct((-F.col(x)).alias("k"), F.col("nombre_producto").alias("n"), F.col(x).cast("double").alias("v")))
            for name, x in (("unidades", "u"), ("margen", "m"))}
    found = names.agg(*(x.alias(name) for name, x in best.items()))
    rows = [F.struct(F.lit(x).alias("criterio"), F.col(f"{x}.n").alias("producto_nombre"), F.col(f"{x}.v").alias("valor")) for x in best]
    return found.where("unidades IS NOT NULL").select(F.inline(F.array(*rows)))


def member_counts(star: Star, anio_corte: int = DEFAULT_CUTOFF[0], mes_corte: int = DEFAULT_CUTOFF[1]) -> DataFrame:
    lines = up_to_month(valid_lines(until_month(star, anio_corte, mes_corte)), anio_corte, mes_corte)
    geo = with_geography(lines.groupBy("provincia_id", "canton_id", "distrito_id", "venta_id", "cliente_id").count(),
                         star, "provincia")
    prov = geo.groupBy(F.col("provincia").alias("miembro")).agg(
        F.countDistinct("venta_id").alias("ventas"), F.countDistinct("cliente_id").alias("clientes"))
    stores = lines.select("almacen_id", "venta_id").distinct().join(
        F.broadcast(store_names(star)), "almacen_id").groupBy(F.col("almacen").alias("miembro"), "tipo_almacen").agg(
        F.countDistinct("venta_id").alias("valor"))
    none = F.lit(None).cast("string")
    return (
        prov.select(F.lit("ventas_provincia").alias("agrupacion"), "miembro", none.alias("tipo_almacen"),
                    F.col("ventas").alias("valor"))
        .unionByName(stores.select(F.lit("ventas_almacen").alias("agrupacion"), "miembro", "tipo_almacen", "valor"))
        .unionByName(prov.select(F.lit("clientes_provincia").alias("agrupacion"), "miembro",
                                 none.alias("tipo_almacen"), F.col("clientes").alias("valor")))
    )


def top_canton_district(star: Star, anio_corte: int = DEFAULT_CUTOFF[0], mes_corte: int = DEFAULT_CUTOFF[1]) -> DataFrame:
    lines = up_to_month(valid_lines(until_month(star, anio_corte, mes_corte)), anio_corte, mes_corte)
    orders = lines.select("provincia_id", "canton_id", "distrito_id", "venta_id").distinct()
    named = with_geography(orders, star, "canton", "distrito")
    out = []
    for level in ("canton", "distrito"):
        counts = named.groupBy(level).agg(F.countDistinct("venta_id").alias("n"))
        out.append(_best_by(counts, level, "n").select(
            F.lit(level).alias("nivel"), "nombre", F.col("valor").cast("bigint").alias("num_ventas")))
    return out[0].unionByName(out[1])


ANNUAL_INDICATORS = (
    "ventas_totales", "margen_total", "margen_porcentaje", "ticket_promedio", "clientes_activos",
    "ventas_completadas", "tasa_completadas", "ventas_canceladas", "tasa_canceladas", "productos_vendidos",
    "promedio_productos",
)


def annual_comparison(star: Star, anio: int = DEFAULT_CUTOFF[0], mes: int = DEFAULT_CUTOFF[1]) -> DataFrame:
    """Year-to-month of ``anio`` against the same span of the previous year, in one scan."""
    lines = star.fact_ventas.where(
        ((F.col("tiempo_key") >= anio * 10000 + 101) & (F.floor(F.col("tiempo_key") / 100) <= anio * 100 + mes))
        | ((F.col("tiempo_key") >= (anio - 1) * 10000 + 101)
           & (F.floor(F.col("tiempo_key") / 100) <= (anio - 1) * 100 + mes)))
    lines = lines.withColumn("_y", F.floor(F.col("tiempo_key") / 10000).cast("int"))
    orders = lines.groupBy("_y", "venta_id", "venta_cancelada", "cliente_id").agg(
        F.sum("monto_total").alias("v"), F.sum("margen").alias("m"), F.sum("cantidad").alias("q"))
    ok = F.col("venta_cancelada") == 0
    per_year = orders.groupBy("_y").agg(
        F.sum(F.when(ok, F.col("v"))).alias("v"), F.sum(F.when(ok, F.col("m"))).alias("m"),
        F.countDistinct(F.when(ok, F.col("cliente_id"))).alias("c"),
        F.count(F.when(ok, 1)).alias("done"), F.count(F.when(~ok, 1)).alias("cancel"),
        F.sum(F.when(ok, F.col("q"))).alias("q"))
    zero = F.lit(0.0)
    v, m, q = (F.coalesce(F.col(c).cast("double"), zero) for c in ("v", "m", "q"))
    done, cancel = F.col("done").cast("double"), F.col("cancel").cast("double")
    values = per_year.select(
        "_y",
        v.alias("ventas_totales"), m.alias("margen_total"),
        F.coalesce(ratio_pct(m, v), zero).alias("margen_porcentaje"),
        F.coalesce(v / F.nullif(done, zero), zero).alias("ticket_promedio"),
        F.col("c").cast("double").alias("clientes_activos"),
        done.alias("ventas_completadas"),
        F.coalesce(ratio_pct(done, done + cancel), zero).alias("tasa_completadas"),
        cancel.alias("ventas_canceladas"),
        F.coalesce(ratio_pct(cancel, done + cancel), zero).alias("tasa_canceladas"),
        q.alias("productos_vendidos"),
        F.coalesce(q / F.nullif(done, zero), zero).alias("promedio_productos"))
    both = values.agg(*[
        F.coalesce(F.max(F.when(F.col("_y") == y, F.col(i))), zero).alias(f"{i}__{tag}")
        for i in ANNUAL_INDICATORS for y, tag in ((anio, "a"), (anio - 1, "p"))])
    rows = []
    for i in ANNUAL_INDICATORS:
        a, p = F.col(f"{i}__a"), F.col(f"{i}__p")
        if i in ("tasa_completadas", "tasa_canceladas"):
            var = a - p
        elif i in ("margen_total", "ventas_completadas", "ventas_canceladas"):
            var = F.lit(None).cast("double")
        else:
            var = F.when(p > 0, (a - p) * 100.0 / p).when(a == 0, zero).otherwise(F.lit(100.0))
        rows.append(F.struct(F.lit(i).alias("indicador"), a.alias("valor_actual"), p.alias("valor_anterior"),
                             var.alias("variacion")))
    return both.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def monthly_sales(star: Star, anio_corte: int = DEFAULT_CUTOFF[0], mes_corte: int = DEFAULT_CUTOFF[1]) -> DataFrame:
    lines = up_to_month(valid_lines(until_month(star, anio_corte, mes_corte)), anio_corte, mes_corte)
    per_day = lines.groupBy("tiempo_key").agg(F.sum("monto_total").alias("v"))
    g = with_calendar(per_day, star, "anio", "mes").groupBy(F.col("anio").alias("ANIO_CAL"),
                                                             F.col("mes").alias("MES_CAL")).agg(F.sum("v").alias("_v"))
    return g.select("ANIO_CAL", "MES_CAL", money("_v").alias("ventas_totales"),
                    F.format_string("%d-%02d", "ANIO_CAL", "MES_CAL").alias("periodo")).orderBy("ANIO_CAL", "MES_CAL")


def margin_vs_goal(star: Star, meta: float = 39.0, anio_corte: int = DEFAULT_CUTOFF[0],
                   mes_corte: int = DEFAULT_CUTOFF[1]) -> DataFrame:
    g = sales_growth(star, "mes", anio_corte, mes_corte).agg(F.avg("margen_porcentaje").alias("margen_promedio"))
    return g.select("margen_promedio", F.lit(float(meta)).alias("meta"),
                    (F.col("margen_promedio") - F.lit(float(meta))).alias("diferencia"),
                    (F.col("margen_promedio") >= F.lit(float(meta))).alias("cumple"))


def top_margin_pct_names(star: Star, top_n: int = 10, anio_corte: int = DEFAULT_CUTOFF[0],
                         mes_corte: int = DEFAULT_CUTOFF[1]) -> DataFrame:
    lines = up_to_month(valid_lines(until_month(star, anio_corte, mes_corte)), anio_corte, mes_corte)
    per_product = lines.groupBy("producto_id").agg(F.sum("margen").alias("m"), F.sum("monto_total").alias("v"))
    names = per_product.join(star.dim_producto.select("producto_id", "nombre_producto"), "producto_id").groupBy(
        "nombre_producto").agg(F.sum("m").alias("_m"), F.sum("v").alias("_v"))
    out = names.select("nombre_producto", money("_m").alias("margen_total"), money("_v").alias("ventas_totales"),
                       ratio_pct("_m", "_v").alias("margen_porcentaje"))
    return out.orderBy(F.col("margen_porcentaje").desc_nulls_last(), "nombre_producto").limit(top_n)


def orders_per_client(star: Star) -> DataFrame:
    per_client = valid_lines(star).groupBy("cliente_id").agg(F.countDistinct("venta_id").alias("n"))
    return per_client.agg(F.coalesce(F.avg(F.col("n").cast("double")), F.lit(0.0)).alias("promedio_compras_cliente"))


def province_amounts(star: Star) -> DataFrame:
    per_geo = valid_lines(star).groupBy("provincia_id", "canton_id", "distrito_id", "venta_id").agg(
        F.sum("monto_total").alias("v"))
    g = with_geography(per_geo, star, "provincia").groupBy("provincia").agg(
        F.countDistinct("venta_id").alias("num_ventas"), F.sum("v").alias("_v"))
    return g.select("provincia", "num_ventas", money("_v").alias("monto_total")).orderBy(
        F.col("num_ventas").desc(), "provincia")


def warehouse_sales_metrics(star: Star) -> DataFrame:
    out = valid_lines(star).agg(
        F.countDistinct("venta_id").alias("total_ventas"), F.sum("monto_total").alias("_v"),
        F.count(F.lit(1)).alias("_n"))
    return out.select("total_ventas", F.coalesce(money("_v"), F.lit(0.0)).alias("monto_total"),
                      (F.col("_v").cast("double") / F.nullif(F.col("_n"), F.lit(0))).alias("promedio"))


def scorecard(star: Star, inicio=DEFAULT_RANGE[0], fin=DEFAULT_RANGE[1], filtros: dict | None = None) -> DataFrame:
    """Balanced scorecard: finance, clients, process and product indicators in long form
    (perspectiva, indicador, valor), composed of the KPI results for one range. Indicators of
    devices, categories and products carry the member's name after a colon."""
    def long(df: DataFrame, perspective: str, cols: list[str], member_: str | None = None) -> DataFrame:
        label = F.concat(F.lit(": "), F.coalesce(member_, F.lit(""))) if member_ else F.lit("")
        rows = [F.struct(F.lit(perspective).alias("perspectiva"), F.concat(F.lit(c), label).alias("indicador"),
                         F.col(c).cast("double").alias("valor")) for c in cols]
        return df.select(F.explode(F.array(*rows)).alias("r")).select("r.*")

    from vitrina.plans.web import conversion_rate, device_metrics
    parts = [
        long(total_sales(star, inicio, fin, filtros), "financiera",
             ["ventas_totales", "ventas_anterior", "variacion_porcentaje", "num_transacciones", "ticket_promedio"]),
        long(margin(star, inicio, fin, filtros), "financiera", ["margen_total", "margen_porcentaje"]),
        long(active_clients(star, inicio, fin, filtros), "clientes",
             ["clientes_activos", "clientes_anterior", "variacion_porcentaje", "clientes_nuevos"]),
        long(retention(star, fin, filtros=filtros), "clientes", ["total_clientes", "clientes_retenidos", "tasa_retencion"]),
        long(purchase_frequency(star, inicio, fin, filtros), "clientes", ["frecuencia_promedio", "max_compras", "min_compras"]),
        long(conversion_rate(star, inicio, fin), "procesos",
             ["total_eventos", "conversiones", "tasa_conversion", "usuarios_unicos"]),
        long(device_metrics(star, inicio, fin), "procesos",
             ["total_eventos", "conversiones", "tasa_conversion"], "tipo_dispositivo"),
        long(category_margin_ranking(star, inicio, fin, filtros), "productos", ["margen_total", "margen_porcentaje"], "categoria"),
        long(best_selling_products(star, 10, inicio, fin, filtros), "productos",
             ["unidades_vendidas", "valor_total", "margen_total"], "nombre_producto"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Jobs over an extract folder.

def _star(spark: SparkSession, folder: str) -> Star:
    return Star.from_sources(spark, folder)


def kpi_ventas_totales_job(spark, folder, inicio=DEFAULT_RANGE[0], fin=DEFAULT_RANGE[1], filtros=None):
    return total_sales(_star(spark, folder), inicio, fin, filtros)


def kpi_ventas_totales_default_job(spark, folder):
    return range_summary(_star(spark, folder))


def kpi_margen_job(spark, folder, inicio=None, fin=None, filtros=None):
    return margin(_star(spark, folder), inicio, fin, filtros)


def kpi_crecimiento_mes_job(spark, folder, anio_corte=DEFAULT_CUTOFF[0], mes_corte=DEFAULT_CUTOFF[1]):
    return sales_growth(_star(spark, folder), "mes", anio_corte, mes_corte)


def kpi_crecimiento_trimestre_job(spark, folder, anio_corte=DEFAULT_CUTOFF[0], mes_corte=DEFAULT_CUTOFF[1]):
    return sales_growth(_star(spark, folder), "trimestre", anio_corte, mes_corte)


def kpi_crecimiento_anio_job(spark, folder, anio_corte=DEFAULT_CUTOFF[0], mes_corte=DEFAULT_CUTOFF[1]):
    return sales_growth(_star(spark, folder), "anio", anio_corte, mes_corte)


def kpi_clientes_activos_job(spark, folder, inicio=DEFAULT_RANGE[0], fin=DEFAULT_RANGE[1], filtros=None):
    return active_clients(_star(spark, folder), inicio, fin, filtros)


def kpi_retencion_job(spark, folder, fecha_corte=None, meses=3):
    return retention(_star(spark, folder), fecha_corte, meses)


def kpi_clv_job(spark, folder, top_n=100):
    return customer_lifetime_value(_star(spark, folder), top_n)


def kpi_frecuencia_job(spark, folder, inicio=None, fin=None):
    return purchase_frequency(_star(spark, folder), inicio, fin)


def kpi_productos_mas_vendidos_job(spark, folder, top_n=10, inicio=None, fin=None, filtros=None):
    return best_selling_products(_star(spark, folder), top_n, inicio, fin, filtros)


def kpi_categorias_margen_job(spark, folder, inicio=None, fin=None, filtros=None):
    return category_margin_ranking(_star(spark, folder), inicio, fin, filtros)


def kpi_categoria_tiempo_job(spark, folder, anio_corte=DEFAULT_CUTOFF[0], mes_corte=DEFAULT_CUTOFF[1]):
    return category_by_month(_star(spark, folder), anio_corte, mes_corte)


def kpi_categoria_share_job(spark, folder, anio_corte=DEFAULT_CUTOFF[0], mes_corte=DEFAULT_CUTOFF[1]):
    return category_share(_star(spark, folder), anio_corte, mes_corte)


def kpi_dias_entre_compras_job(spark, folder):
    return days_between_purchases(_star(spark, folder))


def kpi_clientes_mes_job(spark, folder, anio_corte=DEFAULT_CUTOFF[0], mes_corte=DEFAULT_CUTOFF[1]):
    return clients_by_month(_star(spark, folder), anio_corte, mes_corte)


def approx_clientes_mes_job(spark, folder, anio_corte=DEFAULT_CUTOFF[0], mes_corte=DEFAULT_CUTOFF[1]):
    return clients_by_month(_star(spark, folder), anio_corte, mes_corte, approximate=True).select(
        "ANIO_CAL", "MES_CAL", "clientes_aprox", "periodo")


def kpi_top_producto_job(spark, folder, anio_corte=DEFAULT_CUTOFF[0], mes_corte=DEFAULT_CUTOFF[1]):
    return top_product_names(_star(spark, folder), anio_corte, mes_corte)


def kpi_conteos_miembro_job(spark, folder, anio_corte=DEFAULT_CUTOFF[0], mes_corte=DEFAULT_CUTOFF[1]):
    return member_counts(_star(spark, folder), anio_corte, mes_corte)


def kpi_top_canton_distrito_job(spark, folder, anio_corte=DEFAULT_CUTOFF[0], mes_corte=DEFAULT_CUTOFF[1]):
    return top_canton_district(_star(spark, folder), anio_corte, mes_corte)


def kpi_anual_job(spark, folder, anio=DEFAULT_CUTOFF[0], mes=DEFAULT_CUTOFF[1]):
    return annual_comparison(_star(spark, folder), anio, mes)


def scorecard_job(spark, folder, inicio=DEFAULT_RANGE[0], fin=DEFAULT_RANGE[1], filtros=None):
    return scorecard(_star(spark, folder), inicio, fin, filtros)


def kpi_ventas_mensual_job(spark, folder, anio_corte=DEFAULT_CUTOFF[0], mes_corte=DEFAULT_CUTOFF[1]):
    return monthly_sales(_star(spark, folder), anio_corte, mes_corte)


def kpi_margen_vs_meta_job(spark, folder, meta=39.0, anio_corte=DEFAULT_CUTOFF[0], mes_corte=DEFAULT_CUTOFF[1]):
    return margin_vs_goal(_star(spark, folder), meta, anio_corte, mes_corte)


def kpi_top10_margen_pct_job(spark, folder, anio_corte=DEFAULT_CUTOFF[0], mes_corte=DEFAULT_CUTOFF[1]):
    return top_margin_pct_names(_star(spark, folder), 10, anio_corte, mes_corte)


def kpi_compras_por_cliente_job(spark, folder):
    return orders_per_client(_star(spark, folder))


def kpi_provincia_monto_job(spark, folder):
    return province_amounts(_star(spark, folder))


def dw_ventas_metricas_job(spark, folder):
    return warehouse_sales_metrics(_star(spark, folder))


# Reference SQL (DuckDB dialect, over the star CTEs).

def _days_between_sql() -> str:
    from vitrina.plans.star import star_sql
    return star_sql("""
, p AS (SELECT DISTINCT f.venta_id, f.cliente_id, t.FECHA_CAL AS fecha
        FROM fact_ventas f JOIN dim_tiempo t ON f.tiempo_key = t.ID_FECHA WHERE f.venta_cancelada = 0),
r AS (SELECT cliente_id, fecha, row_number() OVER (PARTITION BY cliente_id ORDER BY fecha, venta_id) AS n FROM p),
gaps AS (SELECT a.cliente_id, datediff('day', a.fecha, b.fecha) AS d
         FROM r a JOIN r b ON a.cliente_id = b.cliente_id AND b.n = a.n + 1)
SELECT COALESCE(avg(d), 0.0), count(*), count(DISTINCT cliente_id) FROM gaps""")


DAYS_BETWEEN_PURCHASES_SQL = _days_between_sql()


def _retention_sql(meses: int = 3) -> str:
    from vitrina.plans.star import star_sql
    return star_sql(f"""
, l AS (SELECT f.*, t.FECHA_CAL AS fecha FROM fact_ventas f JOIN dim_tiempo t ON f.tiempo_key = t.ID_FECHA
        WHERE f.venta_cancelada = 0),
c AS (SELECT max(fecha) AS corte FROM l),
w AS (SELECT cliente_id, count(DISTINCT venta_id) AS n FROM l, c
      WHERE fecha BETWEEN c.corte - INTERVAL {30 * meses} DAY AND c.corte GROUP BY cliente_id)
SELECT count(*), count(*) FILTER (WHERE n > 1),
       COALESCE(CAST(round(CAST(100.0 * count(*) FILTER (WHERE n > 1) / NULLIF(count(*), 0) AS DECIMAL(28,8)), 2)
                AS DOUBLE), 0.0)
FROM w""")


RETENTION_SQL = _retention_sql()


def _kpi_sql(body: str) -> str:
    from vitrina.plans.star import star_sql
    return star_sql(body)


def _pct(a: str, b: str) -> str:
    from vitrina.plans.star import pct_sql
    return pct_sql(a, b)


_VALID_DATED = """
, l AS (SELECT f.*, t.FECHA_CAL AS fecha, t.ANIO_CAL AS anio, t.MES_CAL AS mes, t.TRIMESTRE AS trimestre
        FROM fact_ventas f JOIN dim_tiempo t ON f.tiempo_key = t.ID_FECHA WHERE f.venta_cancelada = 0)"""

TOTAL_SALES_SQL = _kpi_sql(_VALID_DATED + """
, o AS (SELECT venta_id, fecha, sum(monto_total) AS s FROM l
        WHERE fecha BETWEEN DATE '2025-08-31' AND DATE '2025-10-31' GROUP BY venta_id, fecha),
a AS (SELECT COALESCE(sum(s), 0) AS v, count(*) AS n FROM o WHERE fecha >= DATE '2025-10-01'),
p AS (SELECT COALESCE(sum(s), 0) AS v FROM o WHERE fecha < DATE '2025-10-01')
SELECT CAST(a.v AS DOUBLE), CAST(p.v AS DOUBLE),
       CASE WHEN p.v > 0 THEN (CAST(a.v AS DOUBLE) - CAST(p.v AS DOUBLE)) * 100 / CAST(p.v AS DOUBLE) ELSE 0.0 END,
       a.n, COALESCE(CAST(a.v AS DOUBLE) / NULLIF(a.n, 0), 0.0)
FROM a, p""")

MARGIN_SQL = _kpi_sql(_VALID_DATED + """
SELECT CAST(COALESCE(sum(margen), 0) AS DOUBLE),
       COALESCE(100 * CAST(sum(margen) AS DOUBLE) / NULLIF(CAST(sum(monto_total) AS DOUBLE), 0), 0.0) FROM l""")


def _growth_sql(keys: str, label: str) -> str:
    return _kpi_sql(_VALID_DATED + f"""
, g AS (SELECT {keys}, sum(monto_total) AS v, sum(margen) AS m FROM l WHERE anio * 100 + mes <= 202510
        GROUP BY {keys})
SELECT {keys}, CAST(v AS DOUBLE), CAST(m AS DOUBLE), {label},
       CAST(lag(v) OVER (ORDER BY {keys}) AS DOUBLE),
       (CAST(v AS DOUBLE) - CAST(lag(v) OVER (ORDER BY {keys}) AS DOUBLE)) * 100
         / NULLIF(CAST(lag(v) OVER (ORDER BY {keys}) AS DOUBLE), 0),
       COALESCE(100 * CAST(m AS DOUBLE) / NULLIF(CAST(v AS DOUBLE), 0), 0.0)
FROM g""")


GROWTH_MONTH_SQL = _growth_sql("anio, mes", "anio || '-' || lpad(CAST(mes AS VARCHAR), 2, '0')")
GROWTH_QUARTER_SQL = _growth_sql("anio, trimestre", "anio || '-T' || trimestre")
GROWTH_YEAR_SQL = _growth_sql("anio", "CAST(anio AS VARCHAR)")

ACTIVE_CLIENTS_SQL = _kpi_sql(_VALID_DATED + """
, a AS (SELECT count(DISTINCT cliente_id) AS n,
               count(DISTINCT cliente_id) FILTER (WHERE es_primera_compra = 1) AS nuevos
        FROM l WHERE fecha BETWEEN DATE '2025-10-01' AND DATE '2025-10-31'),
p AS (SELECT count(DISTINCT cliente_id) AS n FROM l WHERE fecha BETWEEN DATE '2025-08-31' AND DATE '2025-09-30')
SELECT a.n, p.n, CASE WHEN p.n > 0 THEN (a.n - p.n) * 100.0 / p.n ELSE 0.0 END, a.nuevos FROM a, p""")

CLV_SQL = _kpi_sql(_VALID_DATED + """
SELECT cliente_id, c.nombre_cliente || ' ' || c.apellido_cliente, count(DISTINCT venta_id),
       CAST(sum(monto_total) AS DOUBLE) AS vt, CAST(sum(monto_total) AS DOUBLE) / count(*),
       CAST(datediff('day', min(fecha), max(fecha)) AS INTEGER), CAST(sum(margen) AS DOUBLE)
FROM l JOIN dim_cliente c USING (cliente_id) GROUP BY cliente_id, c.nombre_cliente, c.apellido_cliente
ORDER BY vt DESC, cliente_id LIMIT 100""")

FREQUENCY_SQL = _kpi_sql(_VALID_DATED + """
, n AS (SELECT cliente_id, count(DISTINCT venta_id) AS n FROM l GROUP BY cliente_id)
SELECT COALESCE(avg(n), 0.0), COALESCE(max(n), 0), COALESCE(min(n), 0) FROM n""")

BEST_SELLING_SQL = _kpi_sql(_VALID_DATED + """
SELECT producto_id, p.nombre_producto, p.categoria, CAST(sum(cantidad) AS BIGINT), CAST(sum(monto_total) AS DOUBLE) AS vt,
       CAST(sum(margen) AS DOUBLE), count(DISTINCT venta_id)
FROM l JOIN dim_producto p USING (producto_id) GROUP BY producto_id, p.nombre_producto, p.categoria
ORDER BY vt DESC, producto_id LIMIT 10""")

CATEGORY_MARGIN_SQL = _kpi_sql(_VALID_DATED + f"""
SELECT rtrim(p.categoria), CAST(sum(margen) AS DOUBLE), CAST(sum(monto_total) AS DOUBLE),
       {_pct('sum(margen)', 'sum(monto_total)')}, CAST(sum(cantidad) AS BIGINT)
FROM l JOIN dim_producto p USING (producto_id) GROUP BY rtrim(p.categoria)""")

_CATEGORY_MONTH = _VALID_DATED + """
, cm AS (SELECT anio, mes, rtrim(p.categoria) AS categoria, sum(monto_total) AS v
         FROM l JOIN dim_producto p USING (producto_id) WHERE anio * 100 + mes <= 202510 GROUP BY ALL)"""

CATEGORY_MONTH_SQL = _kpi_sql(_CATEGORY_MONTH + """
SELECT anio, mes, categoria, CAST(v AS DOUBLE), anio || '-' || lpad(CAST(mes AS VARCHAR), 2, '0') FROM cm""")

CATEGORY_SHARE_SQL = _kpi_sql(_CATEGORY_MONTH + """
SELECT anio || '-' || lpad(CAST(mes AS VARCHAR), 2, '0'), categoria, CAST(v AS DOUBLE),
       100 * CAST(v AS DOUBLE) / NULLIF(CAST(sum(v) OVER (PARTITION BY anio, mes) AS DOUBLE), 0) FROM cm""")

CLIENTS_BY_MONTH_SQL = _kpi_sql(_VALID_DATED + """
SELECT anio, mes, count(DISTINCT cliente_id), anio || '-' || lpad(CAST(mes AS VARCHAR), 2, '0')
FROM l WHERE anio * 100 + mes <= 202510 GROUP BY anio, mes""")

TOP_PRODUCT_NAMES_SQL = _kpi_sql(_VALID_DATED + """
, n AS (SELECT p.nombre_producto AS nombre, sum(cantidad) AS u, sum(margen) AS m
        FROM l JOIN dim_producto p USING (producto_id) WHERE anio * 100 + mes <= 202510 GROUP BY p.nombre_producto)
SELECT * FROM (SELECT 'unidades', nombre, CAST(u AS DOUBLE) FROM n ORDER BY u DESC, nombre LIMIT 1)
UNION ALL SELECT * FROM (SELECT 'margen', nombre, CAST(m AS DOUBLE) FROM n ORDER BY m DESC, nombre LIMIT 1)""")

MEMBER_COUNTS_SQL = _kpi_sql(_VALID_DATED + """
, k AS (SELECT l.*, rtrim(d.provincia) AS provincia FROM l JOIN dim_geografia d USING (provincia_id, canton_id, distrito_id)
        WHERE anio * 100 + mes <= 202510),
s AS (SELECT l.*, rtrim(a.nombre_almacen) AS almacen, rtrim(a.tipo_almacen) AS tipo FROM l JOIN dim_almacen a
      USING (almacen_id) WHERE anio * 100 + mes <= 202510)
SELECT 'ventas_provincia', provincia, CAST(NULL AS VARCHAR), count(DISTINCT venta_id) FROM k GROUP BY provincia
UNION ALL SELECT 'ventas_almacen', almacen, tipo, count(DISTINCT venta_id) FROM s GROUP BY almacen, tipo
UNION ALL SELECT 'clientes_provincia', provincia, CAST(NULL AS VARCHAR), count(DISTINCT cliente_id) FROM k
GROUP BY provincia""")

TOP_CANTON_DISTRICT_SQL = _kpi_sql(_VALID_DATED + """
, k AS (SELECT l.*, rtrim(d.canton) AS canton, rtrim(d.distrito) AS distrito
        FROM l JOIN dim_geografia d USING (provincia_id, canton_id, distrito_id) WHERE anio * 100 + mes <= 202510)
SELECT * FROM (SELECT 'canton', canton, count(DISTINCT venta_id) AS n FROM k GROUP BY canton ORDER BY n DESC, canton
               LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'distrito', distrito, count(DISTINCT venta_id) AS n FROM k GROUP BY distrito
               ORDER BY n DESC, distrito LIMIT 1)""")

ANNUAL_SQL = _kpi_sql("""
, a AS (SELECT f.*, t.ANIO_CAL AS anio FROM fact_ventas f JOIN dim_tiempo t ON f.tiempo_key = t.ID_FECHA
        WHERE t.ANIO_CAL IN (2024, 2025) AND t.MES_CAL <= 10),
o AS (SELECT anio, venta_id, venta_cancelada, cliente_id, sum(monto_total) AS v, sum(margen) AS m,
             sum(cantidad) AS q FROM a GROUP BY ALL),
y AS (SELECT x.anio,
        CAST(COALESCE(sum(v) FILTER (WHERE venta_cancelada = 0), 0) AS DOUBLE) AS ventas,
        CAST(COALESCE(sum(m) FILTER (WHERE venta_cancelada = 0), 0) AS DOUBLE) AS margen,
        CAST(count(DISTINCT cliente_id) FILTER (WHERE venta_cancelada = 0) AS DOUBLE) AS clientes,
        CAST(count(*) FILTER (WHERE venta_cancelada = 0) AS DOUBLE) AS done,
        CAST(count(*) FILTER (WHERE venta_cancelada = 1) AS DOUBLE) AS cancel,
        CAST(COALESCE(sum(q) FILTER (WHERE venta_cancelada = 0), 0) AS DOUBLE) AS q
      FROM (SELECT 2024 AS anio UNION ALL SELECT 2025) x LEFT JOIN o ON o.anio = x.anio GROUP BY x.anio),
v AS (SELECT anio, ventas, margen, COALESCE(100 * margen / NULLIF(ventas, 0), 0) AS mp,
             COALESCE(ventas / NULLIF(done, 0), 0) AS ticket, clientes, done,
             COALESCE(100 * done / NULLIF(done + cancel, 0), 0) AS tc, cancel,
             COALESCE(100 * cancel / NULLIF(done + cancel, 0), 0) AS tx, q, COALESCE(q / NULLIF(done, 0), 0) AS pp
      FROM y),
u AS (UNPIVOT v ON ventas AS 'ventas_totales', margen AS 'margen_total', mp AS 'margen_porcentaje',
      ticket AS 'ticket_promedio', clientes AS 'clientes_activos', done AS 'ventas_completadas',
      tc AS 'tasa_completadas', cancel AS 'ventas_canceladas', tx AS 'tasa_canceladas', q AS 'productos_vendidos',
      pp AS 'promedio_productos' INTO NAME indicador VALUE valor),
w AS (SELECT indicador, max(valor) FILTER (WHERE anio = 2025) AS a, max(valor) FILTER (WHERE anio = 2024) AS p
      FROM u GROUP BY indicador)
SELECT indicador, a, p,
       CASE WHEN indicador IN ('tasa_completadas', 'tasa_canceladas') THEN a - p
            WHEN indicador IN ('margen_total', 'ventas_completadas', 'ventas_canceladas') THEN NULL
            WHEN p > 0 THEN (a - p) * 100 / p WHEN a = 0 THEN 0.0 ELSE 100.0 END
FROM w""")

MONTHLY_SALES_SQL = _kpi_sql(_VALID_DATED + """
SELECT anio, mes, CAST(sum(monto_total) AS DOUBLE), anio || '-' || lpad(CAST(mes AS VARCHAR), 2, '0')
FROM l WHERE anio * 100 + mes <= 202510 GROUP BY anio, mes""")

MARGIN_VS_GOAL_SQL = _kpi_sql(_VALID_DATED + """
, g AS (SELECT anio, mes, COALESCE(100 * CAST(sum(margen) AS DOUBLE) / NULLIF(CAST(sum(monto_total) AS DOUBLE), 0), 0.0)
               AS mp FROM l WHERE anio * 100 + mes <= 202510 GROUP BY anio, mes)
SELECT avg(mp), 39.0, avg(mp) - 39.0, avg(mp) >= 39.0 FROM g""")

TOP_MARGIN_PCT_SQL = _kpi_sql(_VALID_DATED + """
, n AS (SELECT p.nombre_producto AS nombre, sum(margen) AS m, sum(monto_total) AS v
        FROM l JOIN dim_producto p USING (producto_id) WHERE anio * 100 + mes <= 202510 GROUP BY p.nombre_producto)
SELECT nombre, CAST(m AS DOUBLE), CAST(v AS DOUBLE), 100 * CAST(m AS DOUBLE) / NULLIF(CAST(v AS DOUBLE), 0) AS pct
FROM n ORDER BY pct DESC NULLS LAST, nombre LIMIT 10""")

ORDERS_PER_CLIENT_SQL = _kpi_sql(_VALID_DATED + """
, n AS (SELECT cliente_id, count(DISTINCT venta_id) AS n FROM l GROUP BY cliente_id)
SELECT COALESCE(avg(n), 0.0) FROM n""")

PROVINCE_AMOUNTS_SQL = _kpi_sql(_VALID_DATED + """
SELECT rtrim(d.provincia), count(DISTINCT venta_id), CAST(sum(monto_total) AS DOUBLE)
FROM l JOIN dim_geografia d USING (provincia_id, canton_id, distrito_id) GROUP BY rtrim(d.provincia)""")

WAREHOUSE_SALES_SQL = _kpi_sql("""
SELECT count(DISTINCT venta_id), CAST(COALESCE(sum(monto_total), 0) AS DOUBLE),
       CAST(sum(monto_total) AS DOUBLE) / NULLIF(count(*), 0)
FROM fact_ventas WHERE venta_cancelada = 0""")
