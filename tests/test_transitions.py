"""Features at every month's end, and the moves of clients between segments."""

import pytest

from tests.conftest import data_dir
from vitrina.plans.star import Star
from vitrina.plans.transitions import segment_transitions, transitions


def test_moves(spark):
    rows = [(1, "2024-01-31", "a"), (1, "2024-02-29", "b"), (2, "2024-01-31", "a"), (2, "2024-02-29", "a"), (3, "2024-02-29", "a")]
    table = spark.createDataFrame(rows, "cliente_id bigint, fecha_corte string, segmento string")
    assert {tuple(r) for r in transitions(table).collect()} == {
        ("2024-01-31", None, "a", 2, 100.0), ("2024-02-29", "a", "b", 1, 50.0), ("2024-02-29", "a", "a", 1, 50.0), ("2024-02-29", None, "a", 1, 100.0)}


def test_clients_of_a_segment_are_found_at_the_next_month(spark, tmp_path):
    found = segment_transitions(Star.from_sources(spark, data_dir("sf0.001")), str(tmp_path), k=3).collect()
    ends = sorted({r["fecha_corte"] for r in found})
    total = lambda key, end, name: sum(r["num_clientes"] for r in found if r["fecha_corte"] == end and r[key] == name)
    for before, after in zip(ends, ends[1:], strict=False):
        assert all(total("segmento", before, x) == total("segmento_anterior", after, x) for x in {r["segmento"] for r in found})
