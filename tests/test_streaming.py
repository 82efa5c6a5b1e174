"""Streams consumed to their end equal the batch jobs; a restart adds nothing."""

import pytest

from tests.conftest import data_dir
from vitrina.plans import cube, web
from vitrina.plans.star import Star
from vitrina.streaming.feeds import run_to_end
from vitrina.streaming.sales_day import sales_day_from_stream
from vitrina.streaming.session_funnel import session_funnel_from_stream
from vitrina.streaming.web_fact import start_web_fact, web_fact_from_stream


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda row: tuple((x is None, x if x is not None else 0)
                                                                          for x in row))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_web_fact_stream_equals_batch_and_restart_is_idempotent(spark, scale, tmp_path):
    small_folder = data_dir(scale)
    work = str(tmp_path / "webfact")
    streamed = web_fact_from_stream(spark, small_folder, work)
    batch = Star.from_sources(spark, small_folder).fact_comportamiento_web
    assert _rows(streamed) == _rows(batch.select(*streamed.columns))
    run_to_end(start_web_fact(spark, small_folder, f"{work}/fact", f"{work}/checkpoint"))
    assert spark.read.parquet(f"{work}/fact").count() == batch.count()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_daily_sales_stream_equals_batch(spark, scale, tmp_path):
    small_folder = data_dir(scale)
    streamed = sales_day_from_stream(spark, small_folder, str(tmp_path / "days"))
    batch = cube.sales_over_time(Star.from_sources(spark, small_folder), "dia")
    assert _rows(streamed) == _rows(batch.select(*streamed.columns))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_session_funnel_stream_equals_batch(spark, scale, tmp_path):
    small_folder = data_dir(scale)
    streamed = session_funnel_from_stream(spark, small_folder, str(tmp_path / "funnel"))
    batch = web.session_funnel(Star.from_sources(spark, small_folder))
    assert _rows(streamed) == _rows(batch)
