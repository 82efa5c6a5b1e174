"""Star tables and reports against DuckDB reference SQL, on the shared extract and on
the extract with nulls, copies and repeated keys."""

import pytest

from tests.conftest import data_dir
from tests.oracle import duck, rows_equal
from vitrina.operators.keys import key_collisions
from vitrina.plans.star import STAR_TABLES, SURROGATE_KEYS, Star, natural_view, natural_view_sql


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("table", STAR_TABLES)
def test_star_table_matches_reference(spark, scale, table):
    folder = data_dir(scale)
    star = Star.from_sources(spark, folder)
    ok, msg = rows_equal(natural_view(star, table).collect(), duck(folder).execute(natural_view_sql(table)).fetchall())
    assert ok, msg


@pytest.mark.parametrize("table", sorted(SURROGATE_KEYS))
def test_lookup_keys_are_unique_and_stable(spark, table):
    a = Star.from_sources(spark, data_dir("sf0.01")).table(table)
    b = Star.from_sources(spark, data_dir("sf0.001")).table(table)
    assert key_collisions(a, SURROGATE_KEYS[table]).first()[0] == 0
    key = SURROGATE_KEYS[table]
    natural = [c for c in a.columns if c != key]
    cond = [a[c].eqNullSafe(b[c]) for c in natural]
    shared = a.join(b, cond, "inner").select(a[key].alias("x"), b[key].alias("y")).collect()
    assert shared and all(r["x"] == r["y"] for r in shared)
