"""Chance to buy again: only the past counts, clients that come back score higher, saved models score other dates."""

import datetime as dt

import pytest

from tests.conftest import data_dir
from vitrina.plans import repurchase
from vitrina.plans.star import Star

CUT = dt.date(2025, 6, 30)


@pytest.fixture(scope="module")
def orders(spark):
    return repurchase.client_orders(Star.from_sources(spark, data_dir("sf0.01"))).cache()


def test_later_orders_change_nothing_but_the_outcome(spark, orders, tmp_path):
    past = orders.where(f"fecha <= DATE'{CUT}'")
    rows = [{r["cliente_id"]: r for r in repurchase.score(x, CUT, repurchase.fit(x, CUT, f"{tmp_path}/{k}")).collect()} for k, x in enumerate((orders, past))]
    assert rows[0].keys() == rows[1].keys() and rows[0]
    for client, row in rows[0].items():
        assert tuple(row)[1:4] == tuple(rows[1][client])[1:4] and row["probabilidad"] == pytest.approx(rows[1][client]["probabilidad"])
        assert rows[1][client]["compro"] is None and row["compro"] is not None


def test_a_saved_model_tells_returning_clients_at_another_date(orders, tmp_path):
    model = repurchase.fit(orders, dt.date(2025, 1, 31), str(tmp_path))
    rows = repurchase.score(orders, CUT, model).collect()
    chance = {x: [r["probabilidad"] for r in rows if r["compro"] is x] for x in (True, False)}
    assert all(0 <= x <= 1 for own in chance.values() for x in own)
    assert sum(chance[True]) / len(chance[True]) > 1.3 * sum(chance[False]) / len(chance[False])


def test_without_earlier_orders_there_is_no_chance(spark, tmp_path):
    few = spark.createDataFrame([(1, 1, CUT, 5.0)], "cliente_id bigint, venta_id bigint, fecha date, monto double")
    rows = repurchase.score(few, CUT, repurchase.fit(few, CUT, str(tmp_path))).collect()
    assert [tuple(r) for r in rows] == [(1, 0, 1, 5.0, None, None)]
