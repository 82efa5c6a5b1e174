"""Series over all subsets of three axes, and projections from saved models."""

import datetime as dt

import numpy as np
import pytest

from tests.conftest import data_dir
from tests.oracle import duck, rows_equal
from vitrina.plans import forecast_cube
from vitrina.plans.star import Star


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_history_of_all_combinations(spark, scale):
    cells = forecast_cube.sales_cells(Star.from_sources(spark, data_dir(scale)))
    ok, message = rows_equal(cells.collect(), duck(data_dir(scale)).execute(forecast_cube.SALES_CELLS_SQL).fetchall())
    assert ok, message


def series(name, values):
    return [(name, None, None, "total", dt.date(2022 + k // 12, 1 + k % 12, 1), float(x)) for k, x in enumerate(values)]


def test_projections_from_saved_models(spark, tmp_path, monkeypatch):
    cube = forecast_cube.ForecastCube(spark, str(tmp_path)).fit(Star.from_sources(spark, data_dir("sf0.001")))
    first = sorted(map(tuple, cube.table().where("real IS NULL").collect()), key=repr)
    monkeypatch.setattr(forecast_cube, "_judge", None)  # nothing is fitted again
    assert first == sorted(map(tuple, forecast_cube.ForecastCube(spark, str(tmp_path)).table().where("real IS NULL").collect()), key=repr)
    assert first and all(abs(low + high - 2 * value) < 1e-6 * max(abs(value), 1) for *_, value, low, high in first)
