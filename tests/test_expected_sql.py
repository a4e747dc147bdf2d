"""Every query with an expected-result statement returns the same rows as DuckDB over the
same tables, on the sf0.01 tables and on the small tables with NULLs,
repeated rows and repeated keys."""

import os

import pytest

from mostrador import jobs
from mostrador.plans.sql import available, expected_sql

from .compare import assert_same_rows, duck_over

ORDERED = {"monthly_sales_trend", "top_products_by_margin"}
FOLDERS = ["sf0.01", "odd"]

_duck = {}


def duck_for(folder):
    if folder not in _duck:
        _duck[folder] = duck_over(folder)
    return _duck[folder]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", available())
def test_matches_expected_sql(spark, data_root, folder, name):
    path = os.path.join(data_root, folder)
    df = getattr(jobs, f"{name}_job")(spark, path)
    got = df.collect()
    duck = duck_for(path)
    want = duck.execute(expected_sql(name)).fetchall()
    cols = [d[0] for d in duck.description]
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    assert_same_rows(got, want, ordered=name in ORDERED)
