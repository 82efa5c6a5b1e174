"""Sales credited to web contacts: nearest contact, ties, hour limits, and laws."""

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from vitrina.plans.attribution import attributed_sales, last_contacts
from vitrina.plans.common import valid_lines
from vitrina.plans.star import Star

HOUR = 3_600_000_000
CONTACT = "struct<momento: bigint, busqueda: int, id: bigint, tipo: string, tipo_dispositivo: string>"


def test_latest_contact_counts(spark):
    found = [(t, search, i) for t, search, i in (
        (10, 0, 1), (10, 1, 0), (HOUR - 1, 0, 3), (HOUR - 1, 0, 4), (5 * HOUR, 0, 5), (5 * HOUR + 9, 0, 6))]
    contacts = spark.createDataFrame([(1, 1, t, (t, s, i, "x", None)) for t, s, i in found] + [(2, 1, 0, (0, 0, 9, "x", None))],
                                     f"cliente_id bigint, producto_id bigint, momento bigint, contacto {CONTACT}")
    times = [9, 10, 11, HOUR - 1, HOUR, 4 * HOUR, 5 * HOUR, 5 * HOUR + 8, 9 * HOUR]
    lines = spark.createDataFrame([(c, 1, t) for t in times for c in (1, 3)] + [(1, 1, 10)], "cliente_id bigint, producto_id bigint, momento bigint")
    got = sorted((r["cliente_id"], r["momento"], r["contacto"] and r["contacto"]["id"]) for r in last_contacts(lines, contacts).collect() if r["cliente_id"] == 1)
    expected = [(1, t, max((x for x in found if x[0] <= t), default=(None,) * 3)[2]) for t in sorted([*times, 10])]
    assert got == expected
    assert last_contacts(lines, contacts).where("cliente_id = 3 AND contacto IS NOT NULL").isEmpty()


def test_rows_add_up_to_all_sales_whatever_the_days(spark):
    star = Star.from_sources(spark, data_dir("sf0.01"))
    total = valid_lines(star).agg(F.count("*"), F.sum("monto_total").cast("double")).first()
    without = []
    for days in (0, 1, 30, 400):
        rows = attributed_sales(star, days).collect()
        assert sum(r["lineas"] for r in rows) == total[0] and sum(r["total_ventas"] for r in rows) == pytest.approx(total[1])
        without += [r["lineas"] for r in rows if r["contacto"] is None]
    assert without == sorted(without, reverse=True) and without[0] > without[-1]
