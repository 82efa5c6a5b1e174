"""Cube operations on the sales fact: slice, slice drill-down, dice, drill-down,
roll-up, pivot, period series, rankings and the business summary.

Sales reports pre-aggregate valid lines to order groups (order x the dimension keys
in play) before joining dimensions, so averages are per order group and the joins see
one row per group. Drill-down and roll-up count lines and include cancelled orders.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrina.functions import member, money, pct_half_up, ratio_pct
from vitrina.operators.grain import group_mean, order_groups
from vitrina.operators.lookup import bounded
from vitrina.plans.common import (
    calendar,
    calendar_years,
    geography_names,
    product_names,
    store_names,
    valid_lines,
    with_calendar,
    with_geography,
)
from vitrina.plans.star import Star

SLICE_DIMENSIONS = ("provincia", "categoria", "almacen", "anio")


def _slice_members(star: Star, dimension: str) -> tuple[DataFrame, list[str], str]:
    """(member table, fact keys it joins on, member column) for a slice dimension."""
    if dimension == "provincia":
        return geography_names(star), ["provincia_id", "canton_id", "distrito_id"], "provincia"
    if dimension == "categoria":
        return product_names(star), ["producto_id"], "categoria"
    if dimension == "almacen":
        return store_names(star), ["almacen_id"], "almacen"
    if dimension == "anio":
        cal = calendar(star).select("tiempo_key", F.col("anio").cast("string").alias("anio"))
        return cal, ["tiempo_key"], "anio"
    raise ValueError(f"unknown slice dimension {dimension!r}; expected one of {SLICE_DIMENSIONS}")


def _default_member(members: DataFrame, column: str, dimension: str) -> F.Column:
    """The member a picker offers first: the smallest name, or the latest year."""
    agg = F.max(column) if dimension == "anio" else F.min(column)
    return members.agg(agg).scalar()


def _matching_keys(star: Star, dimension: str, value) -> tuple[DataFrame, list[str]]:
    members, keys, column = _slice_members(star, dimension)
    target = _default_member(members, column, dimension) if value is None else member(F.lit(str(value)))
    chosen = members.where(F.col(column) == target).select(*keys, F.col(column).alias("dimension_value"))
    return chosen, keys


def _slice_measures(groups: DataFrame, by: str) -> DataFrame:
    out = groups.groupBy(by).agg(
        F.countDistinct("venta_id").alias("cantidad_ordenes"),
        F.countDistinct("cliente_id").alias("clientes_unicos"),
        F.sum("cantidad").cast("bigint").alias("total_unidades"),
        F.sum("monto_total").alias("_ventas"),
        group_mean("monto_total").alias("promedio_por_orden"),
        F.sum("margen").alias("_margen"),
        F.sum("impuesto").alias("_impuesto"),
    )
    return out.select(
        by, "cantidad_ordenes", "clientes_unicos", "total_unidades",
        money("_ventas").alias("total_ventas"), "promedio_por_orden",
        money("_margen").alias("total_margen"), pct_half_up("_margen", "_ventas").alias("margen_porcentaje"),
        money("_impuesto").alias("total_impuesto"),
    )


def slice_(star: Star, dimension: str, value=None) -> DataFrame:
    """Nine sales measures for one member of a dimension (no row if nothing matches).

    Order groups are (order, the dimension's keys, client); the member filter is a
    join with the filtered dimension, applied before the grouping.
    """
    chosen, keys = _matching_keys(star, dimension, value)
    chosen = chosen if dimension == "categoria" else bounded(chosen)
    lines = valid_lines(star).join(chosen, keys)
    groups = lines.groupBy("venta_id", "cliente_id", "dimension_value", *keys).agg(
        F.sum("cantidad").alias("cantidad"), F.sum("monto_total").alias("monto_total"),
        F.sum("margen").alias("margen"), F.sum("impuesto").alias("impuesto"))
    return _slice_measures(groups, "dimension_value")


def default_slices(star: Star) -> DataFrame:
    """The member that each slice takes when none is named, with its measures, from one pass over the lines.

    A line goes to each dimension whose default member it belongs to. Members without sales count 0.
    """
    lines, defaults, own = valid_lines(star), [], {}
    for dimension in SLICE_DIMENSIONS:
        members, _, column = _slice_members(star, dimension)
        defaults.append(star.spark.range(1).select(F.lit(dimension).alias("dimension"), _default_member(members, column, dimension).alias("miembro")))
        chosen, keys = _matching_keys(star, dimension, None)
        chosen = chosen.groupBy(*keys).agg(F.count("*").cast("int").alias(dimension))
        lines = lines.join(chosen if dimension == "categoria" else bounded(chosen), keys, "left")
        own |= dict.fromkeys(keys, dimension)
    times = [F.array_repeat(F.lit(x), F.coalesce(x, F.lit(0))) for x in SLICE_DIMENSIONS]
    lines = lines.withColumn("dimension", F.explode(F.flatten(F.array(*times))))
    groups = lines.groupBy("dimension", "venta_id", "cliente_id", *(F.when(F.col("dimension") == x, F.col(key)).alias(key) for key, x in own.items())).agg(
        *(F.sum(x).alias(x) for x in ("cantidad", "monto_total", "margen", "impuesto")))
    found = reduce(DataFrame.unionAll, defaults).join(_slice_measures(groups, "dimension"), "dimension", "left")
    return found.fillna(0, ["cantidad_ordenes", "clientes_unicos", "total_unidades", "total_ventas", "total_margen", "total_impuesto"])


def _ranked(df: DataFrame, top: int | None, order: list) -> DataFrame:
    df = df.orderBy(*order)
    return df.limit(top) if top is not None else df


def slice_drill_down(star: Star, dimension: str, value=None, top: int = 15) -> DataFrame:
    """The next level inside one member: cantons of a province, products of a category,
    categories of a store (15 best by sales) or the months of a year (all, in order)."""
    chosen, keys = _matching_keys(star, dimension, value)
    lines = valid_lines(star)
    if dimension == "provincia":
        groups = lines.groupBy("venta_id", "provincia_id", "canton_id", "distrito_id").agg(
            F.sum("monto_total").alias("monto_total"), F.sum("margen").alias("margen"))
        groups = groups.join(bounded(chosen), keys)
        groups = with_geography(groups, star, "canton")
        level, extra = "canton", []
    elif dimension == "categoria":
        groups = lines.groupBy("venta_id", "producto_id").agg(
            F.sum("monto_total").alias("monto_total"), F.sum("margen").alias("margen"),
            F.sum("cantidad").alias("cantidad"))
        groups = groups.join(chosen, keys).join(product_names(star).select("producto_id", "producto"), "producto_id")
        level, extra = "producto", [F.sum("cantidad").cast("bigint").alias("unidades_vendidas")]
    elif dimension == "almacen":
        groups = lines.groupBy("venta_id", "almacen_id", "producto_id").agg(
            F.sum("monto_total").alias("monto_total"), F.sum("margen").alias("margen"))
        groups = groups.join(bounded(chosen), keys).join(
            product_names(star).select("producto_id", "categoria"), "producto_id")
        level, extra = "categoria", []
    elif dimension == "anio":
        groups = lines.groupBy("venta_id", "tiempo_key").agg(
            F.sum("monto_total").alias("monto_total"), F.sum("margen").alias("margen"))
        groups = with_calendar(groups.join(bounded(chosen), keys), star, "mes_nombre", "mes")
        out = groups.groupBy(F.col("mes_nombre").alias("mes"), F.col("mes").alias("mes_numero")).agg(
            F.countDistinct("venta_id").alias("cantidad_ordenes"),
            F.sum("monto_total").alias("_v"), F.sum("margen").alias("_m"))
        return out.select(
            "mes", "mes_numero", "cantidad_ordenes", money("_v").alias("total_ventas"),
            money("_m").alias("total_margen"), pct_half_up("_m", "_v").alias("margen_porcentaje"),
        ).orderBy("mes_numero")
    else:
        raise ValueError(f"unknown slice dimension {dimension!r}; expected one of {SLICE_DIMENSIONS}")
    out = groups.groupBy(level).agg(
        F.countDistinct("venta_id").alias("cantidad_ordenes"), *extra,
        F.sum("monto_total").alias("_v"), F.sum("margen").alias("_m"))
    out = out.select(
        level, "cantidad_ordenes", *[e for e in ["unidades_vendidas"] if extra],
        money("_v").alias("total_ventas"), money("_m").alias("total_margen"),
        pct_half_up("_m", "_v").alias("margen_porcentaje"))
    return _ranked(out, top, [F.col("total_ventas").desc(), F.col(level).asc()])


DICE_FILTERS = ("provincia", "canton", "categoria", "anio", "mes")


def _name_codes(df: DataFrame, id_col: str, names: list[str], code: str) -> DataFrame:
    """(id_col, code) where ``code`` is the smallest id sharing the row's name tuple.

    Rows of one name tuple get one code, so grouping by the code groups by the names
    exactly, while the shuffled rows carry one integer instead of the name strings. A name that
    many ids share is reduced before it is shuffled.
    """
    first = df.groupBy(*(F.col(x).alias(f"_{x}") for x in names)).agg(F.min(id_col).alias(code))
    return df.join(first, reduce(and_, (F.col(x).eqNullSafe(F.col(f"_{x}")) for x in names))).select(id_col, code)


def _dice_groups(star: Star, filters: dict | None) -> DataFrame:
    """Dice rows with exact decimal measures (shared by dice, dice_monthly, dice_kpis).

    Grouping runs on integer codes of the name tuples; names are attached to the
    (much smaller) grouped result.
    """
    filters = dict(filters or {})
    unknown = set(filters) - set(DICE_FILTERS)
    if unknown:
        raise ValueError(f"unknown dice filters {sorted(unknown)}; expected {DICE_FILTERS}")
    lines = valid_lines(star)
    cal = calendar(star).select("tiempo_key", "anio", "mes", "mes_nombre")
    if "anio" in filters:
        cal = cal.where(F.col("anio") == int(filters["anio"]))
    if "mes" in filters:
        cal = cal.where(F.col("mes") == int(filters["mes"]))
    geo = geography_names(star)
    if "provincia" in filters:
        geo = geo.where(F.col("provincia") == member(F.lit(filters["provincia"])))
    if "canton" in filters:
        geo = geo.where(F.col("canton") == member(F.lit(filters["canton"])))
    products = product_names(star).select("producto_id", "categoria")
    if "categoria" in filters:
        products = products.where(F.col("categoria") == member(F.lit(filters["categoria"])))
    keys = ["venta_id", "tiempo_key", "producto_id", "cliente_id", "provincia_id", "canton_id", "distrito_id",
            "almacen_id"]
    # Filters on bounded dimensions first (broadcast semi-joins), then the order groups.
    lines = lines.join(bounded(cal.select("tiempo_key")), "tiempo_key", "left_semi")
    lines = lines.join(bounded(geo.select("provincia_id", "canton_id", "distrito_id")),
                       ["provincia_id", "canton_id", "distrito_id"], "left_semi")
    if "categoria" in filters:
        lines = lines.join(products.select("producto_id"), "producto_id", "left_semi")
    groups = order_groups(lines, keys, ("cantidad", "monto_total", "margen", "impuesto"))

    clients = star.dim_cliente.select(
        "cliente_id", F.concat(member("nombre_cliente"), F.lit(" "), member("apellido_cliente")).alias("cliente"))
    stores = store_names(star).select("almacen_id", "almacen")
    geo_coded = geo.withColumn("geo_id", F.col("distrito_id"))
    time_codes = _name_codes(cal, "tiempo_key", ["anio", "mes", "mes_nombre"], "c_tiempo")
    geo_codes = _name_codes(geo_coded, "geo_id", ["provincia", "canton", "distrito"], "c_geo").join(
        geo_coded.select("geo_id", "provincia_id", "canton_id", "distrito_id"), "geo_id").drop("geo_id")
    product_codes = _name_codes(products, "producto_id", ["categoria"], "c_categoria")
    client_codes = _name_codes(clients, "cliente_id", ["cliente"], "c_cliente")
    store_codes = _name_codes(stores, "almacen_id", ["almacen"], "c_almacen")
    coded = (
        groups.join(bounded(time_codes), "tiempo_key")
        .join(bounded(geo_codes), ["provincia_id", "canton_id", "distrito_id"])
        .join(product_codes, "producto_id")
        .join(client_codes, "cliente_id")
        .join(bounded(store_codes), "almacen_id")
    )
    codes = ["c_tiempo", "c_categoria", "c_geo", "c_cliente", "c_almacen"]
    grouped = coded.groupBy(*codes).agg(
        F.countDistinct("venta_id").alias("cantidad_ordenes"),
        F.sum("cantidad").cast("bigint").alias("total_unidades"),
        F.sum("monto_total").alias("_v"),
        group_mean("monto_total").alias("promedio_por_orden"),
        F.sum("margen").alias("_m"),
        F.sum("impuesto").alias("_i"),
    )
    names = (
        grouped.join(bounded(cal.select(F.col("tiempo_key").alias("c_tiempo"), "anio", "mes", "mes_nombre")),
                     "c_tiempo")
        .join(bounded(geo.select(F.col("distrito_id").alias("c_geo"), "provincia", "canton", "distrito")), "c_geo")
        .join(products.select(F.col("producto_id").alias("c_categoria"), "categoria"), "c_categoria")
        .join(clients.select(F.col("cliente_id").alias("c_cliente"), "cliente"), "c_cliente")
        .join(bounded(stores.select(F.col("almacen_id").alias("c_almacen"), "almacen")), "c_almacen")
    )
    return names.drop(*codes)


def _dice_rows(star: Star, filters: dict | None = None) -> DataFrame:
    g = _dice_groups(star, filters)
    return g.select(
        "anio", "mes", "mes_nombre", "categoria", "provincia", "canton", "distrito", "cliente", "almacen",
        "cantidad_ordenes", "total_unidades", money("_v").alias("total_ventas"), "promedio_por_orden",
        money("_m").alias("total_margen"), pct_half_up("_m", "_v").alias("margen_porcentaje"),
        money("_i").alias("total_impuesto"),
    )


def _dice_order() -> list:
    return [F.col("anio").desc(), F.col("mes").desc(), F.col("total_ventas").desc()]


def dice(star: Star, filters: dict | None = None) -> DataFrame:
    """Any conjunction of province, canton, category, year and month filters, measured
    at month x category x geography x client x store grain (latest month, biggest sales first)."""
    return _dice_rows(star, filters).orderBy(*_dice_order())


def export_csv(df: DataFrame, path: str, replace: bool = False) -> None:
    """Write a full result as CSV files with a header row.

    An existing folder at ``path`` is an error unless ``replace`` is set explicitly.
    """
    df.write.mode("overwrite" if replace else "errorifexists").option("header", True).csv(path)


def dice_monthly(star: Star, filters: dict | None = None) -> DataFrame:
    """A dice result re-aggregated per year and month."""
    g = _dice_groups(star, filters)
    out = g.groupBy("anio", "mes").agg(
        F.sum("cantidad_ordenes").cast("bigint").alias("cantidad_ordenes"),
        F.sum("total_unidades").cast("bigint").alias("total_unidades"),
        F.sum("_v").alias("_v"), F.sum("_m").alias("_m"))
    return out.select("anio", "mes", "cantidad_ordenes", "total_unidades",
                      money("_v").alias("total_ventas"), money("_m").alias("total_margen")).orderBy("anio", "mes")


def dice_kpis(star: Star, filters: dict | None = None) -> DataFrame:
    """Headline figures of a dice selection; an empty selection gives zeros."""
    g = _dice_groups(star, filters)
    out = g.agg(
        F.coalesce(F.sum("cantidad_ordenes"), F.lit(0)).cast("bigint").alias("ordenes_totales"),
        F.coalesce(F.sum("_v"), F.lit(0)).alias("_v"),
        F.coalesce(F.sum("_m"), F.lit(0)).alias("_m"),
        F.count(F.lit(1)).alias("registros"))
    return out.select(
        "ordenes_totales", money("_v").alias("ingresos_totales"),
        F.coalesce(ratio_pct("_m", "_v"), F.lit(0.0)).alias("margen_promedio"), "registros")


def _line_totals(df: DataFrame, *extra) -> list:
    return [
        F.count(F.lit(1)).alias("transacciones"),
        F.sum("monto_total").cast("double").alias("total_ventas"),
        F.sum("margen").cast("double").alias("total_margen"),
        *extra,
    ]


def drill_down(star: Star, dimension: str, level: str | None = None, filters: dict | None = None) -> DataFrame:
    """Line-level drill-down, cancelled lines included: time (month, day), geography
    (canton, district) or product. ``filters`` narrows by anio/mes/provincia/categoria."""
    lines = star.fact_ventas
    filters = dict(filters or {})
    if filters:
        cal = calendar(star)
        if "anio" in filters:
            cal = cal.where(F.col("anio") == int(filters["anio"]))
        if "mes" in filters:
            cal = cal.where(F.col("mes") == int(filters["mes"]))
        lines = lines.join(bounded(cal.select("tiempo_key")), "tiempo_key", "left_semi")
        if "provincia" in filters:
            geo = geography_names(star).where(F.col("provincia") == member(F.lit(filters["provincia"])))
            lines = lines.join(bounded(geo.select("provincia_id", "canton_id", "distrito_id")),
                               ["provincia_id", "canton_id", "distrito_id"], "left_semi")
        if "categoria" in filters:
            prods = product_names(star).where(F.col("categoria") == member(F.lit(filters["categoria"])))
            lines = lines.join(prods.select("producto_id"), "producto_id", "left_semi")
    if dimension == "tiempo":
        if level in (None, "mes"):
            keyed = lines.groupBy("tiempo_key").agg(
                F.count(F.lit(1)).alias("n"), F.sum("monto_total").alias("v"), F.sum("margen").alias("m"))
            keyed = with_calendar(keyed, star, "anio", "mes", "mes_nombre")
            out = keyed.groupBy("anio", "mes", "mes_nombre").agg(
                F.sum("n").cast("bigint").alias("transacciones"), F.sum("v").cast("double").alias("total_ventas"),
                F.sum("m").cast("double").alias("total_margen"))
            return out.orderBy(F.col("anio").desc(), F.col("mes").desc())
        if level == "dia":
            keyed = lines.groupBy("tiempo_key").agg(*_line_totals(lines))
            keyed = with_calendar(keyed, star, "fecha", "dia_semana")
            return keyed.select("fecha", "dia_semana", "transacciones", "total_ventas", "total_margen").orderBy(
                F.col("fecha").desc())
        raise ValueError(f"unknown time level {level!r}; expected 'mes' or 'dia'")
    if dimension == "geografia":
        if level not in (None, "canton", "distrito"):
            raise ValueError(f"unknown geography level {level!r}; expected 'canton' or 'distrito'")
        names = ["provincia", "canton"] + (["distrito"] if level == "distrito" else [])
        return _geo_totals(star, lines, names)
    if dimension == "producto":
        keyed = lines.groupBy("producto_id").agg(
            F.count(F.lit(1)).alias("transacciones"),
            F.sum("cantidad").cast("bigint").alias("total_cantidad"),
            F.sum("monto_total").alias("_v"), F.sum("margen").alias("_m"), F.sum("precio_unitario").alias("_p"))
        p = star.dim_producto.select(
            "producto_id", "categoria", F.col("nombre_producto").alias("producto"), "codigo_producto", F.col("precio_unitario").cast("double").alias("precio_unitario"),
            F.col("costo_unitario").cast("double").alias("costo_unitario"))
        keyed = keyed.join(p, "producto_id")
        out = keyed.groupBy("categoria", "producto", "codigo_producto", "precio_unitario", "costo_unitario").agg(
            F.sum("transacciones").cast("bigint").alias("transacciones"),
            F.sum("total_cantidad").cast("bigint").alias("total_cantidad"),
            money(F.sum("_v")).alias("total_ventas"),
            money(F.sum("_m")).alias("total_margen"),
            (F.sum("_p").cast("double") / F.sum("transacciones")).alias("precio_promedio"))
        return out.orderBy(F.col("total_ventas").desc(), F.col("codigo_producto").asc())
    raise ValueError(f"unknown drill-down dimension {dimension!r}; expected tiempo, geografia or producto")


def _geo_totals(star: Star, lines: DataFrame, names: list[str]) -> DataFrame:
    keyed = lines.groupBy("provincia_id", "canton_id", "distrito_id", "cliente_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("monto_total").alias("v"), F.sum("margen").alias("m"))
    keyed = with_geography(keyed, star, *names)
    out = keyed.groupBy(*names).agg(
        F.sum("n").cast("bigint").alias("transacciones"),
        F.sum("v").cast("double").alias("total_ventas"),
        F.sum("m").cast("double").alias("total_margen"),
        F.countDistinct("cliente_id").alias("clientes_unicos"))
    return out.orderBy(F.col("total_ventas").desc(), *[F.col(n).asc() for n in names])


def roll_up(star: Star, dimension: str, target_level: str) -> DataFrame:
    """Coarser levels, cancelled lines included: geography to province or canton, time to year."""
    lines = star.fact_ventas
    if dimension == "geografia":
        if target_level == "provincia":
            return _geo_totals(star, lines, ["provincia"])
        if target_level == "canton":
            return _geo_totals(star, lines, ["provincia", "canton"])
        raise ValueError(f"cannot roll geography up to {target_level!r}; expected 'provincia' or 'canton'")
    if dimension == "tiempo":
        if target_level != "anio":
            raise ValueError(f"cannot roll time up to {target_level!r}; expected 'anio'")
        keyed = lines.groupBy("tiempo_key").agg(
            F.count(F.lit(1)).alias("n"), F.sum("monto_total").alias("v"), F.sum("margen").alias("m"))
        keyed = with_calendar(keyed, star, "anio")
        out = keyed.groupBy("anio").agg(
            F.sum("n").cast("bigint").alias("transacciones"), F.sum("v").cast("double").alias("total_ventas"),
            F.sum("m").cast("double").alias("total_margen"))
        return out.orderBy(F.col("anio").desc())
    raise ValueError(f"unknown roll-up dimension {dimension!r}; expected geografia or tiempo")


def geography_rollup(star: Star) -> DataFrame:
    """All geography levels at once with ``grouping_id`` (province, canton, district, total)."""
    lines = star.fact_ventas.groupBy("provincia_id", "canton_id", "distrito_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("monto_total").alias("v"), F.sum("margen").alias("m"))
    named = with_geography(lines, star, "provincia", "canton", "distrito")
    return named.rollup("provincia", "canton", "distrito").agg(
        F.grouping_id().alias("nivel"),
        F.sum("n").cast("bigint").alias("transacciones"),
        F.sum("v").cast("double").alias("total_ventas"),
        F.sum("m").cast("double").alias("total_margen"))


PIVOT_AXES = ("provincia", "canton", "distrito", "categoria", "anio", "mes")
PIVOT_VALUES = ("monto_total", "margen", "transacciones", "cantidad")


def pivot(star: Star, rows: str = "provincia", columns: str = "anio", values: str = "monto_total",
          members: list | None = None) -> DataFrame:
    """Cross-tab of valid sales: one row per ``rows`` member, one column per ``columns``
    member, cells summed and zero-filled. Year columns come from the calendar."""
    if rows not in PIVOT_AXES or columns not in PIVOT_AXES or rows == columns:
        raise ValueError(f"pivot axes must be two different members of {PIVOT_AXES}")
    if values not in PIVOT_VALUES:
        raise ValueError(f"unknown pivot value {values!r}; expected one of {PIVOT_VALUES}")
    needed = {rows, columns}
    keys = ["venta_id", "tiempo_key", "producto_id", "provincia_id", "canton_id", "distrito_id"]
    groups = order_groups(valid_lines(star), keys, ("cantidad", "monto_total", "margen"))
    if needed & {"anio", "mes"}:
        groups = with_calendar(groups, star, *sorted(needed & {"anio", "mes"}))
    if needed & {"provincia", "canton", "distrito"}:
        groups = with_geography(groups, star, *sorted(needed & {"provincia", "canton", "distrito"}))
    if "categoria" in needed:
        groups = groups.join(product_names(star).select("producto_id", "categoria"), "producto_id")
    if members is None and columns == "anio":
        members = calendar_years(star)
    if values == "transacciones":
        agg = F.countDistinct("venta_id")
    elif values == "cantidad":
        agg = F.sum("cantidad")
    else:
        agg = F.sum("monto_total" if values == "monto_total" else "margen")
    table = groups.groupBy(rows).pivot(columns, members).agg(agg)
    value_cols = [c for c in table.columns if c != rows]
    cast = "bigint" if values in ("transacciones", "cantidad") else "double"
    return table.select(rows, *[F.coalesce(F.col(f"`{c}`"), F.lit(0)).cast(cast).alias(str(c)) for c in value_cols])


def _series_measures() -> list:
    return [
        F.countDistinct("venta_id").alias("transacciones"),
        F.sum("monto_total").alias("_v"),
        group_mean("monto_total").alias("promedio_venta"),
        F.sum("margen").alias("_m"),
        F.sum("cantidad").cast("bigint").alias("total_unidades"),
    ]


def _series_select(*lead: str) -> list:
    return [*lead, "transacciones", money("_v").alias("total_ventas"), "promedio_venta",
            money("_m").alias("total_margen"), "total_unidades", pct_half_up("_m", "_v").alias("margen_porcentaje")]


def sales_over_time(star: Star, granularidad: str = "mes") -> DataFrame:
    """Sales series per year, quarter, month or day with order-level averages."""
    groups = order_groups(valid_lines(star), ["tiempo_key"])
    if granularidad == "anio":
        g = with_calendar(groups, star, "anio")
        out = g.groupBy("anio").agg(*_series_measures())
        return out.select(*_series_select(F.col("anio").cast("string").alias("periodo"))).orderBy(
            F.col("periodo").desc())
    if granularidad == "trimestre":
        g = with_calendar(groups, star, "anio", "trimestre")
        out = g.groupBy("anio", "trimestre").agg(*_series_measures())
        periodo = F.format_string("%d-T%d", "anio", "trimestre").alias("periodo")
        return out.select(*_series_select("anio", "trimestre", periodo)).orderBy(
            F.col("anio").desc(), F.col("trimestre").desc())
    if granularidad == "mes":
        g = with_calendar(groups, star, "anio", "mes", "mes_nombre")
        out = g.groupBy("anio", "mes", "mes_nombre").agg(*_series_measures())
        periodo = F.format_string("%d-%02d", "anio", "mes").alias("periodo")
        return out.select(*_series_select("anio", "mes", "mes_nombre", periodo)).orderBy(
            F.col("anio").desc(), F.col("mes").desc())
    if granularidad == "dia":
        g = with_calendar(groups, star, "fecha", "dia_semana")
        out = g.groupBy("fecha", "dia_semana").agg(*_series_measures())
        return out.select(*_series_select("fecha", "dia_semana")).orderBy(F.col("fecha").desc())
    raise ValueError(f"unknown granularity {granularidad!r}; expected anio, trimestre, mes or dia")


def sales_by_category(star: Star) -> DataFrame:
    """Per category: order-group min, max and mean, and distinct clients."""
    groups = order_groups(valid_lines(star), ["producto_id", "cliente_id"])
    g = groups.join(product_names(star).select("producto_id", "categoria"), "producto_id")
    out = g.groupBy("categoria").agg(
        F.countDistinct("venta_id").alias("transacciones"),
        F.sum("cantidad").cast("bigint").alias("total_unidades"),
        F.sum("monto_total").alias("_v"),
        group_mean("monto_total").alias("promedio_venta"),
        F.min("monto_total").cast("double").alias("venta_minima"),
        F.max("monto_total").cast("double").alias("venta_maxima"),
        F.sum("margen").alias("_m"),
        F.countDistinct("cliente_id").alias("clientes_unicos"))
    return out.select(
        "categoria", "transacciones", "total_unidades", money("_v").alias("total_ventas"), "promedio_venta",
        "venta_minima", "venta_maxima", money("_m").alias("total_margen"),
        pct_half_up("_m", "_v").alias("margen_porcentaje"), "clientes_unicos",
    ).orderBy(F.col("total_ventas").desc(), F.col("categoria").asc())


REGION_LEVELS = {"provincia": ["provincia"], "canton": ["provincia", "canton"],
                 "distrito": ["provincia", "canton", "distrito"]}


def sales_by_region(star: Star, nivel: str = "provincia") -> DataFrame:
    """Per province, canton or district of the client: order-level average and clients."""
    if nivel not in REGION_LEVELS:
        raise ValueError(f"unknown region level {nivel!r}; expected one of {tuple(REGION_LEVELS)}")
    names = REGION_LEVELS[nivel]
    groups = order_groups(valid_lines(star), ["provincia_id", "canton_id", "distrito_id", "cliente_id"])
    g = with_geography(groups, star, *names)
    out = g.groupBy(*names).agg(
        F.countDistinct("venta_id").alias("transacciones"),
        F.sum("cantidad").cast("bigint").alias("total_unidades"),
        F.sum("monto_total").alias("_v"),
        group_mean("monto_total").alias("promedio_venta"),
        F.sum("margen").alias("_m"),
        F.countDistinct("cliente_id").alias("clientes_unicos"))
    return out.select(
        *names, "transacciones", "total_unidades", money("_v").alias("total_ventas"), "promedio_venta",
        money("_m").alias("total_margen"), pct_half_up("_m", "_v").alias("margen_porcentaje"), "clientes_unicos",
    ).orderBy(F.col("total_ventas").desc(), *[F.col(n).asc() for n in names])


def top_clients(star: Star, top_n: int = 20) -> DataFrame:
    """Top N clients by valid spend, with order statistics and margin."""
    groups = order_groups(valid_lines(star), ["cliente_id"])
    per_client = groups.groupBy("cliente_id").agg(
        F.countDistinct("venta_id").alias("transacciones"),
        F.sum("cantidad").cast("bigint").alias("total_unidades"),
        F.sum("monto_total").alias("_v"),
        group_mean("monto_total").alias("promedio_compra"),
        F.max("monto_total").cast("double").alias("compra_maxima"),
        F.sum("margen").alias("_m"))
    clients = star.dim_cliente.select(
        "cliente_id", F.concat(F.col("nombre_cliente"), F.lit(" "), F.col("apellido_cliente")).alias("cliente"),
        F.upper("correo_electronico").alias("email"))
    out = per_client.join(clients, "cliente_id").select(
        "cliente_id", "cliente", "email", "transacciones", "total_unidades", money("_v").alias("total_gasto"),
        "promedio_compra", "compra_maxima", money("_m").alias("margen_generado"),
        pct_half_up("_m", "_v").alias("margen_porcentaje"))
    return out.orderBy(F.col("total_gasto").desc(), F.col("cliente_id").asc()).limit(top_n)


def top_products(star: Star, top_n: int = 10) -> DataFrame:
    """Top N products by valid sales, with catalog price and margin."""
    per_product = valid_lines(star).groupBy("producto_id").agg(
        F.countDistinct("venta_id").alias("transacciones"),
        F.sum("cantidad").cast("bigint").alias("total_unidades"),
        F.sum("monto_total").alias("_v"), F.sum("margen").alias("_m"))
    p = star.dim_producto.select(
        "producto_id", F.col("nombre_producto").alias("producto"), "categoria",
        F.col("precio_unitario").cast("double").alias("precio_unitario"),
        F.col("costo_unitario").cast("double").alias("costo_unitario"))
    out = per_product.join(p, "producto_id").select(
        "producto_id", "producto", "categoria", "precio_unitario", "costo_unitario", "transacciones",
        "total_unidades", money("_v").alias("total_ventas"), pct_half_up("_m", "_v").alias("margen_porcentaje"),
        money("_m").alias("total_margen"))
    return out.orderBy(F.col("total_ventas").desc(), F.col("producto_id").asc()).limit(top_n)


def business_summary(star: Star) -> DataFrame:
    """Fifteen global measures, with and without cancelled sales, in one row."""
    # One pass: sums for each order, and which clients, products and stores have valid lines.
    keys = ("venta_id", "cliente_id", "producto_id", "almacen_id")
    valid = F.col("venta_cancelada") == 0
    groups = star.fact_ventas.groupingSets([[k, "venta_cancelada"] for k in keys], *keys, "venta_cancelada").agg(
        F.sum("cantidad").alias("u"), F.sum("monto_total").alias("s"), F.sum("margen").alias("m"), F.grouping("venta_id").alias("sin_venta"))
    order = F.col("sin_venta") == 0
    sold = lambda name: F.sum(F.when(order & valid, F.col(name)))
    members = lambda key, condition: F.count(F.when(condition, F.col(key)))
    row = groups.agg(
        F.count(F.when(order & valid, 1)).alias("total_transacciones"), sold("u").cast("bigint").alias("total_unidades"),
        sold("s").alias("_v"), sold("m").alias("_m"),
        F.try_divide(sold("s").cast("double"), F.count(F.when(order & valid, F.col("s"))).cast("double")).alias("promedio_venta"),
        F.min(F.when(order & valid, F.col("s"))).cast("double").alias("venta_minima"),
        F.max(F.when(order & valid, F.col("s"))).cast("double").alias("venta_maxima"),
        members("cliente_id", valid).alias("clientes_unicos"), members("producto_id", valid).alias("productos_vendidos"),
        members("almacen_id", valid).alias("almacenes_activos"), members("venta_id", ~valid).alias("cantidad_canceladas"),
        F.sum(F.when(order & ~valid, F.col("s"))).alias("_c"), F.sum(F.when(order, F.col("s"))).alias("_all"))
    zero = F.lit(0)
    v = F.coalesce(F.col("_v"), zero)
    m = F.coalesce(F.col("_m"), zero)
    return row.select(
        "total_transacciones", F.coalesce("total_unidades", zero.cast("bigint")).alias("total_unidades"),
        money(v).alias("total_ventas_sin_canceladas"), money(m).alias("total_ganancia"),
        "promedio_venta", "venta_minima", "venta_maxima", money(m).alias("total_margen"),
        pct_half_up(m, v).alias("margen_porcentaje"), "clientes_unicos", "productos_vendidos", "almacenes_activos",
        "cantidad_canceladas", money(F.coalesce("_c", zero)).alias("monto_canceladas"),
        money(F.coalesce("_all", zero)).alias("total_ventas_con_canceladas"),
    )


def dice_month_by_year(star: Star, filters: dict | None = None, value: str = "total_ventas") -> DataFrame:
    """A dice selection as a month x year table of sales (or margin), zero-filled."""
    column = {"total_ventas": "_v", "total_margen": "_m"}[value]
    years = calendar_years(star)
    g = _dice_groups(star, filters).groupBy("mes").pivot("anio", years).agg(F.sum(column))
    return g.select("mes", *[F.coalesce(F.col(f"`{y}`"), F.lit(0)).cast("double").alias(str(y)) for y in years]) \
        .orderBy("mes")


def dimension_members(star: Star) -> DataFrame:
    """Distinct member lists for filter pickers: province, category, store, year, month."""
    def members(df: DataFrame, name: str, col) -> DataFrame:
        return df.select(F.lit(name).alias("dimension"), col.alias("miembro")).where(
            F.col("miembro").isNotNull()).distinct()

    cal = star.dim_tiempo
    parts = [
        members(star.dim_geografia, "provincia", member("provincia")),
        members(star.dim_producto, "categoria", member("categoria")),
        members(star.dim_almacen, "almacen", member("nombre_almacen")),
        members(cal, "anio", F.col("ANIO_CAL").cast("string")),
        members(cal, "mes", F.col("MES_CAL").cast("string")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("dimension", "miembro")


# Jobs over an extract folder, with the defaults a first screen shows.

def _star(spark: SparkSession, folder: str) -> Star:
    return Star.from_sources(spark, folder)


def slice_provincia_job(spark, folder, provincia=None):
    return slice_(_star(spark, folder), "provincia", provincia)


def slice_categoria_job(spark, folder, categoria=None):
    return slice_(_star(spark, folder), "categoria", categoria)


def slice_almacen_job(spark, folder, almacen=None):
    return slice_(_star(spark, folder), "almacen", almacen)


def slice_anio_job(spark, folder, anio=None):
    return slice_(_star(spark, folder), "anio", anio)


def slice_defaults_job(spark, folder):
    return default_slices(_star(spark, folder))


def slice_drill_provincia_job(spark, folder, provincia=None):
    return slice_drill_down(_star(spark, folder), "provincia", provincia)


def slice_drill_categoria_job(spark, folder, categoria=None):
    return slice_drill_down(_star(spark, folder), "categoria", categoria)


def slice_drill_almacen_job(spark, folder, almacen=None):
    return slice_drill_down(_star(spark, folder), "almacen", almacen)


def slice_drill_anio_job(spark, folder, anio=None):
    return slice_drill_down(_star(spark, folder), "anio", anio)


def dice_job(spark, folder, filters=None):
    """The dice result, computed once into a table under the shared folder, exported whole
    from there as CSV (header row) and returned."""
    import uuid

    from vitrina.session import shared_dir
    run = f"{shared_dir(spark)}/vitrina-dice-{uuid.uuid4().hex}"
    _dice_rows(_star(spark, folder), filters).write.parquet(f"{run}/result")
    result = spark.read.parquet(f"{run}/result")
    export_csv(result, f"{run}/csv")
    return result


def dice_monthly_job(spark, folder, filters=None):
    return dice_monthly(_star(spark, folder), filters)


def dice_kpis_job(spark, folder, filters=None):
    return dice_kpis(_star(spark, folder), filters)


def drill_tiempo_mes_job(spark, folder):
    return drill_down(_star(spark, folder), "tiempo", "mes")


def drill_tiempo_dia_job(spark, folder):
    return drill_down(_star(spark, folder), "tiempo", "dia")


def drill_geo_canton_job(spark, folder):
    return drill_down(_star(spark, folder), "geografia", "canton")


def drill_geo_distrito_job(spark, folder):
    return drill_down(_star(spark, folder), "geografia", "distrito")


def drill_producto_job(spark, folder):
    return drill_down(_star(spark, folder), "producto")


def rollup_geo_provincia_job(spark, folder):
    return roll_up(_star(spark, folder), "geografia", "provincia")


def rollup_geo_canton_job(spark, folder):
    return roll_up(_star(spark, folder), "geografia", "canton")


def rollup_anio_job(spark, folder):
    return roll_up(_star(spark, folder), "tiempo", "anio")


def pivot_ventas_job(spark, folder, filas="provincia", columnas="anio", valores="monto_total"):
    return pivot(_star(spark, folder), filas, columnas, valores)


def ventas_tiempo_anio_job(spark, folder):
    return sales_over_time(_star(spark, folder), "anio")


def ventas_tiempo_trimestre_job(spark, folder):
    return sales_over_time(_star(spark, folder), "trimestre")


def ventas_tiempo_mes_job(spark, folder):
    return sales_over_time(_star(spark, folder), "mes")


def ventas_tiempo_dia_job(spark, folder):
    return sales_over_time(_star(spark, folder), "dia")


def ventas_categoria_job(spark, folder):
    return sales_by_category(_star(spark, folder))


def ventas_region_provincia_job(spark, folder):
    return sales_by_region(_star(spark, folder), "provincia")


def ventas_region_canton_job(spark, folder):
    return sales_by_region(_star(spark, folder), "canton")


def ventas_region_distrito_job(spark, folder):
    return sales_by_region(_star(spark, folder), "distrito")


def top_clientes_job(spark, folder, top_n=20):
    return top_clients(_star(spark, folder), top_n)


def top_productos_job(spark, folder, top_n=10):
    return top_products(_star(spark, folder), top_n)


def resumen_negocio_job(spark, folder):
    return business_summary(_star(spark, folder))


def geography_rollup_job(spark, folder):
    return geography_rollup(_star(spark, folder))


def dice_month_by_year_job(spark, folder, filters=None):
    return dice_month_by_year(_star(spark, folder), filters)


def dim_members_job(spark, folder):
    return dimension_members(_star(spark, folder))


# Reference SQL (DuckDB dialect, over the star CTEs) of the reports above.

def _pct_sql(a: str, b: str) -> str:
    return (f"CAST(round(CAST(100 * CAST({a} AS DOUBLE) / NULLIF(CAST({b} AS DOUBLE), 0) AS DECIMAL(28,8)), 2)"
            " AS DOUBLE)")


_VALID_GEO_GROUPS_SQL = """
, g AS (
  SELECT f.venta_id, f.provincia_id, f.canton_id, f.distrito_id, f.cliente_id, sum(f.cantidad) AS q,
         sum(f.monto_total) AS v, sum(f.margen) AS m
  FROM fact_ventas f WHERE f.venta_cancelada = 0
  GROUP BY f.venta_id, f.provincia_id, f.canton_id, f.distrito_id, f.cliente_id),
gn AS (
  SELECT g.*, rtrim(d.provincia) AS provincia, rtrim(d.canton) AS canton, rtrim(d.distrito) AS distrito
  FROM g JOIN dim_geografia d USING (provincia_id, canton_id, distrito_id))
"""


def _region_sql(names: str) -> str:
    from vitrina.plans.star import star_sql
    return star_sql(_VALID_GEO_GROUPS_SQL + f"""
SELECT {names}, count(DISTINCT venta_id) AS transacciones, CAST(sum(q) AS BIGINT) AS total_unidades,
       CAST(sum(v) AS DOUBLE) AS total_ventas, CAST(sum(v) AS DOUBLE) / count(*) AS promedio_venta,
       CAST(sum(m) AS DOUBLE) AS total_margen, {_pct_sql('sum(m)', 'sum(v)')} AS margen_porcentaje,
       count(DISTINCT cliente_id) AS clientes_unicos
FROM gn GROUP BY {names}""")


SALES_BY_PROVINCE_SQL = _region_sql("provincia")
SALES_BY_CANTON_SQL = _region_sql("provincia, canton")
SALES_BY_DISTRICT_SQL = _region_sql("provincia, canton, distrito")


def _series_sql(select_keys: str, group_keys: str) -> str:
    from vitrina.plans.star import star_sql
    return star_sql(f"""
, g AS (SELECT venta_id, tiempo_key, sum(cantidad) AS q, sum(monto_total) AS v, sum(margen) AS m
        FROM fact_ventas WHERE venta_cancelada = 0 GROUP BY venta_id, tiempo_key),
gt AS (SELECT g.*, t.ANIO_CAL AS anio, t.TRIMESTRE AS trimestre, t.MES_CAL AS mes, rtrim(t.MES_NOMBRE) AS mes_nombre,
              t.FECHA_CAL AS fecha, rtrim(t.DIA_SEM_NOMBRE) AS dia_semana
       FROM g JOIN dim_tiempo t ON g.tiempo_key = t.ID_FECHA)
SELECT {select_keys}, count(DISTINCT venta_id) AS transacciones, CAST(sum(v) AS DOUBLE) AS total_ventas,
       CAST(sum(v) AS DOUBLE) / count(*) AS promedio_venta, CAST(sum(m) AS DOUBLE) AS total_margen,
       CAST(sum(q) AS BIGINT) AS total_unidades, {_pct_sql('sum(m)', 'sum(v)')} AS margen_porcentaje
FROM gt GROUP BY {group_keys}""")


SALES_BY_YEAR_SQL = _series_sql("CAST(anio AS VARCHAR) AS periodo", "anio")
SALES_BY_QUARTER_SQL = _series_sql("anio, trimestre, anio || '-T' || trimestre AS periodo", "anio, trimestre")
SALES_BY_MONTH_SQL = _series_sql("anio, mes, mes_nombre, anio || '-' || lpad(CAST(mes AS VARCHAR), 2, '0') AS periodo",
                                 "anio, mes, mes_nombre")
SALES_BY_DAY_SQL = _series_sql("fecha, dia_semana", "fecha, dia_semana")


def _sales_by_category_sql() -> str:
    from vitrina.plans.star import star_sql
    return star_sql(f"""
, g AS (SELECT venta_id, producto_id, cliente_id, sum(cantidad) AS q, sum(monto_total) AS v, sum(margen) AS m
        FROM fact_ventas WHERE venta_cancelada = 0 GROUP BY venta_id, producto_id, cliente_id)
SELECT rtrim(p.categoria) AS categoria, count(DISTINCT venta_id) AS transacciones, CAST(sum(q) AS BIGINT),
       CAST(sum(v) AS DOUBLE), CAST(sum(v) AS DOUBLE) / count(*), CAST(min(v) AS DOUBLE), CAST(max(v) AS DOUBLE),
       CAST(sum(m) AS DOUBLE), {_pct_sql('sum(m)', 'sum(v)')}, count(DISTINCT cliente_id)
FROM g JOIN dim_producto p USING (producto_id) GROUP BY rtrim(p.categoria)""")


SALES_BY_CATEGORY_SQL = _sales_by_category_sql()


def _line_drill_sql(names: str) -> str:
    from vitrina.plans.star import star_sql
    return star_sql(f"""
SELECT {names}, count(*) AS transacciones, CAST(sum(f.monto_total) AS DOUBLE), CAST(sum(f.margen) AS DOUBLE),
       count(DISTINCT f.cliente_id)
FROM fact_ventas f JOIN (SELECT provincia_id, canton_id, distrito_id, rtrim(provincia) AS provincia,
                                rtrim(canton) AS canton, rtrim(distrito) AS distrito FROM dim_geografia) d
     USING (provincia_id, canton_id, distrito_id)
GROUP BY {names}""")


DRILL_CANTON_SQL = _line_drill_sql("provincia, canton")
DRILL_DISTRICT_SQL = _line_drill_sql("provincia, canton, distrito")
ROLLUP_PROVINCE_SQL = _line_drill_sql("provincia")


def _summary_sql() -> str:
    from vitrina.plans.star import star_sql
    return star_sql(f"""
, o AS (SELECT venta_id, sum(monto_total) AS s FROM fact_ventas WHERE venta_cancelada = 0 GROUP BY venta_id),
os AS (SELECT count(*) AS n, CAST(sum(s) AS DOUBLE) / count(*) AS avg_s, CAST(min(s) AS DOUBLE) AS min_s,
              CAST(max(s) AS DOUBLE) AS max_s FROM o),
l AS (SELECT CAST(sum(cantidad) FILTER (WHERE venta_cancelada = 0) AS BIGINT) AS q,
             COALESCE(sum(monto_total) FILTER (WHERE venta_cancelada = 0), 0) AS v,
             COALESCE(sum(margen) FILTER (WHERE venta_cancelada = 0), 0) AS m,
             count(DISTINCT cliente_id) FILTER (WHERE venta_cancelada = 0) AS c,
             count(DISTINCT producto_id) FILTER (WHERE venta_cancelada = 0) AS p,
             count(DISTINCT almacen_id) FILTER (WHERE venta_cancelada = 0) AS a,
             count(DISTINCT venta_id) FILTER (WHERE venta_cancelada = 1) AS nc,
             COALESCE(sum(monto_total) FILTER (WHERE venta_cancelada = 1), 0) AS vc,
             COALESCE(sum(monto_total), 0) AS vall FROM fact_ventas)
SELECT os.n, l.q, CAST(l.v AS DOUBLE), CAST(l.m AS DOUBLE), os.avg_s, os.min_s, os.max_s, CAST(l.m AS DOUBLE),
       {_pct_sql('l.m', 'l.v')}, l.c, l.p, l.a, l.nc, CAST(l.vc AS DOUBLE), CAST(l.vall AS DOUBLE)
FROM os, l""")


BUSINESS_SUMMARY_SQL = _summary_sql()


def _top_clients_sql() -> str:
    from vitrina.plans.star import star_sql
    return star_sql(f"""
, g AS (SELECT venta_id, cliente_id, sum(cantidad) AS q, sum(monto_total) AS v, sum(margen) AS m
        FROM fact_ventas WHERE venta_cancelada = 0 GROUP BY venta_id, cliente_id)
SELECT cliente_id, c.nombre_cliente || ' ' || c.apellido_cliente, upper(c.correo_electronico),
       count(DISTINCT venta_id), CAST(sum(q) AS BIGINT), CAST(sum(v) AS DOUBLE) AS gasto,
       CAST(sum(v) AS DOUBLE) / count(*), CAST(max(v) AS DOUBLE), CAST(sum(m) AS DOUBLE), {_pct_sql('sum(m)', 'sum(v)')}
FROM g JOIN dim_cliente c USING (cliente_id)
GROUP BY cliente_id, c.nombre_cliente, c.apellido_cliente, c.correo_electronico
ORDER BY gasto DESC, cliente_id LIMIT 20""")


TOP_CLIENTS_SQL = _top_clients_sql()


def _slice_sql(dimension: str) -> str:
    from vitrina.plans.star import pct_sql, star_sql
    if dimension == "provincia":
        keys, member_sql = "provincia_id, canton_id, distrito_id", (
            "JOIN dim_geografia d USING (provincia_id, canton_id, distrito_id)", "rtrim(d.provincia)",
            "SELECT min(rtrim(provincia)) FROM dim_geografia")
    elif dimension == "categoria":
        keys, member_sql = "producto_id", ("JOIN dim_producto d USING (producto_id)", "rtrim(d.categoria)",
                                           "SELECT min(rtrim(categoria)) FROM dim_producto")
    elif dimension == "almacen":
        keys, member_sql = "almacen_id", ("JOIN dim_almacen d USING (almacen_id)", "rtrim(d.nombre_almacen)",
                                          "SELECT min(rtrim(nombre_almacen)) FROM dim_almacen")
    else:
        keys, member_sql = "tiempo_key", ("JOIN dim_tiempo d ON g.tiempo_key = d.ID_FECHA",
                                          "CAST(d.ANIO_CAL AS VARCHAR)",
                                          "SELECT CAST(max(ANIO_CAL) AS VARCHAR) FROM dim_tiempo")
    join, name, default = member_sql
    return star_sql(f"""
, g AS (SELECT venta_id, {keys}, cliente_id, sum(cantidad) q, sum(monto_total) v, sum(margen) m, sum(impuesto) i
        FROM fact_ventas WHERE venta_cancelada = 0 GROUP BY venta_id, {keys}, cliente_id),
gm AS (SELECT g.*, {name} AS dv FROM g {join} WHERE {name} = ({default}))
SELECT dv, count(DISTINCT venta_id), count(DISTINCT cliente_id), CAST(sum(q) AS BIGINT), CAST(sum(v) AS DOUBLE),
       CAST(sum(v) AS DOUBLE) / count(*), CAST(sum(m) AS DOUBLE), {pct_sql('sum(m)', 'sum(v)')}, CAST(sum(i) AS DOUBLE)
FROM gm GROUP BY dv""")


SLICE_PROVINCE_SQL = _slice_sql("provincia")
SLICE_CATEGORY_SQL = _slice_sql("categoria")
SLICE_STORE_SQL = _slice_sql("almacen")
SLICE_YEAR_SQL = _slice_sql("anio")
DEFAULT_SLICES_SQL = "\nUNION ALL ".join(f"SELECT '{x}', * FROM ({_slice_sql(x)})" for x in SLICE_DIMENSIONS)


def _slice_drill_sql(dimension: str) -> str:
    from vitrina.plans.star import pct_sql, star_sql
    if dimension == "provincia":
        body = """
, g AS (SELECT venta_id, provincia_id, canton_id, distrito_id, sum(monto_total) v, sum(margen) m
        FROM fact_ventas WHERE venta_cancelada = 0 GROUP BY ALL),
r AS (SELECT g.*, rtrim(d.canton) AS nivel FROM g JOIN dim_geografia d USING (provincia_id, canton_id, distrito_id)
      WHERE rtrim(d.provincia) = (SELECT min(rtrim(provincia)) FROM dim_geografia))"""
        extra = ""
    elif dimension == "categoria":
        body = """
, g AS (SELECT venta_id, producto_id, sum(monto_total) v, sum(margen) m, sum(cantidad) q
        FROM fact_ventas WHERE venta_cancelada = 0 GROUP BY ALL),
r AS (SELECT g.*, rtrim(d.nombre_producto) AS nivel FROM g JOIN dim_producto d USING (producto_id)
      WHERE rtrim(d.categoria) = (SELECT min(rtrim(categoria)) FROM dim_producto))"""
        extra = ", CAST(sum(q) AS BIGINT)"
    else:
        body = """
, g AS (SELECT venta_id, almacen_id, producto_id, sum(monto_total) v, sum(margen) m
        FROM fact_ventas WHERE venta_cancelada = 0 GROUP BY ALL),
r AS (SELECT g.*, rtrim(p.categoria) AS nivel FROM g JOIN dim_almacen a USING (almacen_id)
      JOIN dim_producto p USING (producto_id)
      WHERE rtrim(a.nombre_almacen) = (SELECT min(rtrim(nombre_almacen)) FROM dim_almacen))"""
        extra = ""
    return star_sql(body + f"""
SELECT nivel, count(DISTINCT venta_id){extra}, CAST(sum(v) AS DOUBLE) AS tv, CAST(sum(m) AS DOUBLE),
       {pct_sql('sum(m)', 'sum(v)')}
FROM r GROUP BY nivel ORDER BY tv DESC, nivel LIMIT 15""")


SLICE_DRILL_PROVINCE_SQL = _slice_drill_sql("provincia")
SLICE_DRILL_CATEGORY_SQL = _slice_drill_sql("categoria")
SLICE_DRILL_STORE_SQL = _slice_drill_sql("almacen")


def _slice_drill_year_sql() -> str:
    from vitrina.plans.star import pct_sql, star_sql
    return star_sql(f"""
, g AS (SELECT venta_id, tiempo_key, sum(monto_total) v, sum(margen) m FROM fact_ventas WHERE venta_cancelada = 0
        GROUP BY ALL),
r AS (SELECT g.*, rtrim(t.MES_NOMBRE) AS mes, t.MES_CAL AS mes_numero FROM g JOIN dim_tiempo t ON g.tiempo_key = t.ID_FECHA
      WHERE t.ANIO_CAL = (SELECT max(ANIO_CAL) FROM dim_tiempo))
SELECT mes, mes_numero, count(DISTINCT venta_id), CAST(sum(v) AS DOUBLE), CAST(sum(m) AS DOUBLE),
       {pct_sql('sum(m)', 'sum(v)')}
FROM r GROUP BY mes, mes_numero""")


SLICE_DRILL_YEAR_SQL = _slice_drill_year_sql()


_DICE_ROWS_SQL = """
, g AS (SELECT venta_id, tiempo_key, producto_id, cliente_id, provincia_id, canton_id, distrito_id, almacen_id,
               sum(cantidad) q, sum(monto_total) v, sum(margen) m, sum(impuesto) i
        FROM fact_ventas WHERE venta_cancelada = 0 GROUP BY ALL),
r AS (SELECT t.ANIO_CAL AS anio, t.MES_CAL AS mes, rtrim(t.MES_NOMBRE) AS mes_nombre, rtrim(p.categoria) AS categoria,
             rtrim(d.provincia) AS provincia, rtrim(d.canton) AS canton, rtrim(d.distrito) AS distrito,
             rtrim(c.nombre_cliente) || ' ' || rtrim(c.apellido_cliente) AS cliente, rtrim(a.nombre_almacen) AS almacen,
             g.*
      FROM g JOIN dim_tiempo t ON g.tiempo_key = t.ID_FECHA JOIN dim_producto p USING (producto_id)
      JOIN dim_geografia d USING (provincia_id, canton_id, distrito_id) JOIN dim_cliente c USING (cliente_id)
      JOIN dim_almacen a USING (almacen_id)),
rows AS (SELECT anio, mes, mes_nombre, categoria, provincia, canton, distrito, cliente, almacen,
                count(DISTINCT venta_id) AS ordenes, CAST(sum(q) AS BIGINT) AS unidades, sum(v) AS v,
                CAST(sum(v) AS DOUBLE) / count(*) AS prom, sum(m) AS m, sum(i) AS i
         FROM r GROUP BY anio, mes, mes_nombre, categoria, provincia, canton, distrito, cliente, almacen)
"""


def _dice_sql() -> str:
    from vitrina.plans.star import pct_sql, star_sql
    return star_sql(_DICE_ROWS_SQL + f"""
SELECT anio, mes, mes_nombre, categoria, provincia, canton, distrito, cliente, almacen, ordenes, unidades,
       CAST(v AS DOUBLE), prom, CAST(m AS DOUBLE), {pct_sql('m', 'v')}, CAST(i AS DOUBLE) FROM rows""")


DICE_SQL = _dice_sql()


def _dice_monthly_sql() -> str:
    from vitrina.plans.star import star_sql
    return star_sql(_DICE_ROWS_SQL + """
SELECT anio, mes, CAST(sum(ordenes) AS BIGINT), CAST(sum(unidades) AS BIGINT), CAST(sum(v) AS DOUBLE),
       CAST(sum(m) AS DOUBLE) FROM rows GROUP BY anio, mes""")


DICE_MONTHLY_SQL = _dice_monthly_sql()


def _dice_kpis_sql() -> str:
    from vitrina.plans.star import star_sql
    return star_sql(_DICE_ROWS_SQL + """
SELECT CAST(COALESCE(sum(ordenes), 0) AS BIGINT), CAST(COALESCE(sum(v), 0) AS DOUBLE),
       COALESCE(100 * CAST(sum(m) AS DOUBLE) / NULLIF(CAST(sum(v) AS DOUBLE), 0), 0.0), count(*) FROM rows""")


DICE_KPIS_SQL = _dice_kpis_sql()


def _drill_time_sql(level: str) -> str:
    from vitrina.plans.star import star_sql
    if level == "mes":
        keys, sel = "t.ANIO_CAL, t.MES_CAL, rtrim(t.MES_NOMBRE)", "t.ANIO_CAL, t.MES_CAL, rtrim(t.MES_NOMBRE)"
    elif level == "dia":
        keys, sel = "t.FECHA_CAL, rtrim(t.DIA_SEM_NOMBRE)", "t.FECHA_CAL, rtrim(t.DIA_SEM_NOMBRE)"
    else:
        keys, sel = "t.ANIO_CAL", "t.ANIO_CAL"
    return star_sql(f"""
SELECT {sel}, count(*), CAST(sum(f.monto_total) AS DOUBLE), CAST(sum(f.margen) AS DOUBLE)
FROM fact_ventas f JOIN dim_tiempo t ON f.tiempo_key = t.ID_FECHA GROUP BY {keys}""")


DRILL_MONTH_SQL = _drill_time_sql("mes")
DRILL_DAY_SQL = _drill_time_sql("dia")
ROLLUP_YEAR_SQL = _drill_time_sql("anio")


def _drill_product_sql() -> str:
    from vitrina.plans.star import star_sql
    return star_sql("""
SELECT p.categoria, p.nombre_producto, p.codigo_producto, CAST(p.precio_unitario AS DOUBLE),
       CAST(p.costo_unitario AS DOUBLE), count(*), CAST(sum(f.cantidad) AS BIGINT), CAST(sum(f.monto_total) AS DOUBLE),
       CAST(sum(f.margen) AS DOUBLE), CAST(sum(f.precio_unitario) AS DOUBLE) / count(*)
FROM fact_ventas f JOIN dim_producto p USING (producto_id)
GROUP BY p.categoria, p.nombre_producto, p.codigo_producto, p.precio_unitario, p.costo_unitario""")


DRILL_PRODUCT_SQL = _drill_product_sql()


def _top_products_sql() -> str:
    from vitrina.plans.star import pct_sql, star_sql
    return star_sql(f"""
SELECT producto_id, p.nombre_producto, p.categoria, CAST(p.precio_unitario AS DOUBLE), CAST(p.costo_unitario AS DOUBLE),
       count(DISTINCT f.venta_id), CAST(sum(f.cantidad) AS BIGINT), CAST(sum(f.monto_total) AS DOUBLE) AS tv,
       {pct_sql('sum(f.margen)', 'sum(f.monto_total)')}, CAST(sum(f.margen) AS DOUBLE)
FROM fact_ventas f JOIN dim_producto p USING (producto_id) WHERE f.venta_cancelada = 0
GROUP BY producto_id, p.nombre_producto, p.categoria, p.precio_unitario, p.costo_unitario
ORDER BY tv DESC, producto_id LIMIT 10""")


TOP_PRODUCTS_SQL = _top_products_sql()


def _members_sql() -> str:
    from vitrina.plans.star import star_sql
    return star_sql("""
SELECT DISTINCT 'provincia', rtrim(provincia) FROM dim_geografia WHERE provincia IS NOT NULL
UNION SELECT DISTINCT 'categoria', rtrim(categoria) FROM dim_producto WHERE categoria IS NOT NULL
UNION SELECT DISTINCT 'almacen', rtrim(nombre_almacen) FROM dim_almacen WHERE nombre_almacen IS NOT NULL
UNION SELECT DISTINCT 'anio', CAST(ANIO_CAL AS VARCHAR) FROM dim_tiempo
UNION SELECT DISTINCT 'mes', CAST(MES_CAL AS VARCHAR) FROM dim_tiempo""")


MEMBERS_SQL = _members_sql()
