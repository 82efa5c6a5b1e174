"""Feeds arriving in two waves with a restart in between (and re-sent rows in the
second wave) end in the same tables as the batch jobs over all the data."""

import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq

from tests.conftest import data_dir
from vitrina.plans import cube, web
from vitrina.plans.star import Star
from vitrina.sources import SOURCE_TABLES
from vitrina.streaming.feeds import run_to_end
from vitrina.streaming.sales_day import start_sales_day
from vitrina.streaming.session_funnel import stage_table, start_session_funnel
from vitrina.streaming.web_fact import start_web_fact


def _split_feed(src: str, dst: str, table: str, parts: int = 4) -> list:
    """Write ``table`` as a folder of ``parts`` files; return the file paths in arrival order."""
    t = pq.read_table(os.path.join(src, f"{table}.parquet"))
    os.makedirs(os.path.join(dst, f"{table}.parquet"))
    n = t.num_rows
    files = []
    for i in range(parts):
        chunk = t.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        if i == parts - 1:
            # re-sent copies of rows of the first file arrive with the last one
            chunk = pa.concat_tables([chunk, t.slice(0, min(50, n))])
        files.append((os.path.join(dst, f"{table}.parquet", f"part-{i}.parquet"), chunk))
    return files


def _extract(tmp_path, feed: str):
    src, dst = data_dir("sf0.01"), str(tmp_path / "extract")
    os.makedirs(dst)
    for t in SOURCE_TABLES:
        if t != feed:
            shutil.copy(os.path.join(src, f"{t}.parquet"), os.path.join(dst, f"{t}.parquet"))
    return dst, _split_feed(src, dst, feed)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda row: tuple((x is None, x if x is not None else 0)
                                                                          for x in row))


def _two_waves(files, start):
    for path, chunk in files[:2]:
        pq.write_table(chunk, path)
    run_to_end(start())
    for path, chunk in files[2:]:
        pq.write_table(chunk, path)
    run_to_end(start())


def test_web_fact_survives_restart_and_late_copies(spark, tmp_path):
    folder, files = _extract(tmp_path, "eventos_web")
    work = str(tmp_path / "work")
    _two_waves(files, lambda: start_web_fact(spark, folder, f"{work}/fact", f"{work}/checkpoint"))
    streamed = spark.read.parquet(f"{work}/fact")
    batch = Star.from_sources(spark, folder).fact_comportamiento_web
    assert _rows(streamed) == _rows(batch.select(*streamed.columns))


def test_session_funnel_survives_restart(spark, tmp_path):
    folder, files = _extract(tmp_path, "eventos_web")
    work = str(tmp_path / "work")
    _two_waves(files, lambda: start_session_funnel(spark, folder, work))
    assert _rows(stage_table(spark, work)) == _rows(web.session_funnel(Star.from_sources(spark, folder)))


def test_daily_sales_survive_restart_and_late_lines(spark, tmp_path):
    folder, files = _extract(tmp_path, "detalles_venta")
    work = str(tmp_path / "work")
    _two_waves(files, lambda: start_sales_day(spark, folder, work))
    streamed = spark.read.parquet(f"{work}/days").drop("tiempo_key", "mes_key")
    batch = cube.sales_over_time(Star.from_sources(spark, folder), "dia")
    assert _rows(streamed) == _rows(batch.select(*streamed.columns))


def test_daily_sales_start_with_an_empty_file(spark, tmp_path):
    folder, files = _extract(tmp_path, "detalles_venta")
    files[0] = (files[0][0], files[0][1].slice(0, 0))
    work = str(tmp_path / "work")
    pq.write_table(files[0][1], files[0][0])
    run_to_end(start_sales_day(spark, folder, work))
    pq.write_table(files[1][1], files[1][0])
    run_to_end(start_sales_day(spark, folder, work))
    streamed = spark.read.parquet(f"{work}/days").drop("tiempo_key", "mes_key")
    assert _rows(streamed) == _rows(cube.sales_over_time(Star.from_sources(spark, folder), "dia").select(*streamed.columns))
