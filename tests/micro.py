"""A tiny made-up extract (all twelve tables) for rule-by-rule tests.

Everything here is invented for the tests: names, ids, amounts and dates.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import SparkSession

from vitrina.sources.schemas import SOURCE_SCHEMAS


def _ts(y, m, d, h=10):
    return dt.datetime(y, m, d, h, 0, 0)


def calendar_rows(start=dt.date(2024, 12, 1), end=dt.date(2025, 2, 28)):
    names = ["Lunes", "Martes", "Miércoles", "Jueves", "Viernes", "Sábado", "Domingo"]
    months = {12: "Diciembre", 1: "Enero", 2: "Febrero"}
    rows, d = [], start
    while d <= end:
        month_end = (d.replace(day=28) + dt.timedelta(days=4)).replace(day=1) - dt.timedelta(days=1)
        monday = d - dt.timedelta(days=d.weekday())
        rows.append((d.year * 10000 + d.month * 100 + d.day, d, d.day, d.isoweekday(), names[d.weekday()][:3],
                     names[d.weekday()], d.month, months[d.month], months[d.month][:3], d.replace(day=1), month_end,
                     d.year, dt.date(d.year, 1, 1), dt.date(d.year, 12, 31), f"{d.year}-{d.month:02d}",
                     f"{months[d.month]} {d.year}", (d.month - 1) // 3 + 1, d.isocalendar()[1], monday,
                     monday + dt.timedelta(days=6)))
        d += dt.timedelta(days=1)
    return rows


def line(i, venta, prod, qty, price, cost=D("6.00"), margin=None):
    subtotal = D(qty) * price
    total = subtotal
    return (i, venta, prod, qty, price, cost, D("0"), D("0"), subtotal, D("0"), total,
            margin if margin is not None else subtotal - D(qty) * cost)


def build(spark: SparkSession, folder: str) -> None:
    tables = {
        "tiempo": calendar_rows(),
        "provincias": [(1, "San Norte "), (2, "lago sur")],
        "cantones": [(10, 1, "Centro"), (20, 2, "Orilla")],
        "distritos": [(100, 1, 10, "Uno"), (200, 2, 20, "Dos"), (201, 2, 20, "Uno")],
        "categorias": [(1, "Hogar"), (2, "hogar "), (3, "Juegos")],
        "productos": [
            (1, "P-1", "Silla", 1, None, "Marca", D("10.00"), D("6.00"), True, None, None),
            (2, "P-2", "Mesa", 2, None, None, D("10.00"), D("6.00"), True, None, None),
            (3, "P-3", "Silla", 3, None, "Otra", D("10.00"), D("6.00"), True, None, None),
            (4, "P-4", "Trompo", 3, None, None, D("5.00"), D("2.00"), True, None, None),
        ],
        "clientes": [
            (1, "ana", "soto", "ana@x", None, None, 1, 10, 100, None, dt.date(2024, 1, 1), _ts(2024, 12, 2), None, True),
            (2, "luis", "mora", "luis@x", None, None, 2, 20, 200, None, dt.date(2024, 1, 1), _ts(1601, 1, 1), None,
             True),
            (3, "eva", "rojas", "eva@x", None, None, 2, 20, 201, None, dt.date(2024, 1, 1), None, None, False),
        ],
        "almacenes": [
            (1, "A-1", "Tienda en línea", "Virtual", "R", 1, 10, 100, "d", "t", None, None, None, True, None),
            (2, "A-2", "Sucursal", "TIENDA", "R", 2, 20, 200, "d", "t", None, None, None, True, None),
        ],
        "ventas": [
            (1, 1, 1, _ts(2024, 12, 2), "Tarjeta de Crédito", "Completada"),
            (2, 2, 1, _ts(2025, 1, 5), "SINPE Móvil", "completada "),
            (3, 1, 2, _ts(2025, 1, 6), "Efectivo", "Cancelada"),
            (4, 1, 2, _ts(2025, 1, 20), None, "Cancelado por cliente"),
            (5, 2, 3, _ts(2025, 2, 1), "PayPal", "ANULADA"),
            (6, 2, 99, _ts(2025, 2, 2), "PayPal", "Completada"),
            (7, 1, 1, _ts(2025, 2, 10), "Transferencia", None),
        ],
        "detalles_venta": [
            line(1, 1, 1, 2, D("10.00")),
            line(2, 1, 2, 1, D("10.00")),
            line(2, 1, 2, 1, D("10.00")),
            line(3, 2, 3, 3, D("10.00")),
            line(4, 3, 1, 1, D("10.00")),
            line(5, 4, 4, 4, D("5.00"), D("2.00")),
            line(6, 5, 4, 1, D("5.00"), D("2.00")),
            line(7, 6, 1, 1, D("10.00")),
            line(8, 7, 2, 2, D("10.00"), margin=None),
        ],
        "eventos_web": [
            (1, "s1", 1, _ts(2025, 1, 5), 1, True, "vista_ofertas", None, 10, "MOVIL", "X", "ANDROID", "Chrome",
             False, None),
            (2, "s1", 2, _ts(2025, 1, 5), 1, True, "ANADIR_CARRITO", 1, 20, "MOVIL", "X", "ANDROID", "CHROME",
             False, None),
            (2, "s1", 2, _ts(2025, 1, 5), 1, True, "ANADIR_CARRITO", 1, 20, "MOVIL", "X", "ANDROID", "CHROME",
             False, None),
            (3, "s1", 3, _ts(2025, 1, 5), 1, True, "VENTA_COMPLETADA", 1, None, "MOVIL", "X", "ANDROID", "Chrome",
             True, 2),
            (4, "s2", 1, _ts(2025, 1, 6), None, False, "VISTA_PRODUCTO", 3, 5, "Móvil", None, None, "Safari",
             False, None),
            (5, "s3", 1, _ts(2025, 1, 7), None, False, "VISTA_PRODUCTO", 3, 7, None, None, None, "Safari",
             False, None),
            (6, "s3", 2, _ts(2025, 1, 7), None, False, "INICIAR_CHECKOUT", None, 8, "ESCRITORIO", "PC", None, None,
             False, None),
        ],
        "busquedas_web": [
            (1, _ts(2025, 1, 5), 1, "silla", 1, "MOVIL", "X", "ANDROID", "Chrome", 5, True, True, 2),
            (2, _ts(2025, 1, 6), None, "mesa", None, "Móvil", None, None, "Safari", 0, False, False, None),
            (2, _ts(2025, 1, 6), None, "mesa", None, "Móvil", None, None, "Safari", 0, False, False, None),
            (3, _ts(2025, 1, 6), None, "trompo", 4, "ESCRITORIO", "PC", None, "Edge", None, False, False, None),
            (4, _ts(2025, 1, 7), None, "x", 3, None, None, None, "Edge", 3, False, False, None),
        ],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SOURCE_SCHEMAS[name]).coalesce(1).write.mode("errorifexists").parquet(
            f"{folder}/{name}.parquet")
