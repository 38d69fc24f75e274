"""Each query against its reference SQL, evaluated by DuckDB over the same tables."""

import os

import pytest
from helpers import duck

from starline.plans import approx, reports, silver


@pytest.fixture(scope="module")
def odd_dir(data_root):
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no folder of odd rows beside the scales")
    return path


def test_units_report_order(spark, small_dir):
    got = [tuple(r) for r in reports.units_by_year_branch_query(spark, small_dir).collect()]
    keys = [((y is not None, y or 0), -(t if t is not None else -1)) for y, _, t in got]
    assert keys == sorted(keys)


def test_estimates_within_bounds(spark, small_dir):
    con = duck(small_dir)
    exact = dict(con.execute(
        "SELECT Branch_ID, count(DISTINCT Dealer_ID) FROM bronze_car_sales "
        "WHERE Branch_ID IS NOT NULL GROUP BY 1").fetchall())
    for branch, est in approx.approx_dealers_per_branch_query(spark, small_dir).collect():
        n = exact[branch]
        assert abs(est - n) <= (2 if n < 20 else 0.1 * n)
    units = dict(con.execute(
        "SELECT Model_ID, sum(coalesce(Units_Sold, 0)) FROM bronze_car_sales "
        "WHERE Model_ID IS NOT NULL GROUP BY 1").fetchall())
    total = sum(units.values())
    hitters = dict(approx.approx_model_heavy_hitters_query(spark, small_dir).collect())
    assert {m for m, u in units.items() if u >= 0.02 * total} <= set(hitters)
    assert all(units[m] >= 0.005 * total for m in hitters)
