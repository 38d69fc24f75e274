"""The two-batch golden star: every expected row after an initial and an
incremental load, and a repeated batch that changes nothing."""

import datetime as dt

from helpers import bronze_df, rows_of, ts
from pyspark.sql import functions as F

from starline.plans.reports import units_by_year_branch
from starline.plans.silver import build_silver
from starline.plans.star import load_star
from starline.sources.warehouse import Warehouse

# Made-up sales rows: a quoted-comma dealer name, one Date_ID on two days and
# a model ID without a hyphen.
INITIAL = [
    ("BR01", "DLR01", "Alp-M1", 900, 3, "DT001", 4, 3, 2021, "North Cars", "Hill, Dale Autos", "Alpha"),
    ("BR02", "DLR02", "Alp-M2", 1000, 4, "DT001", 6, 3, 2021, "South Cars", "Coast Autos", "Alpha"),
    ("BR02", "DLR01", "BETAM7", 700, 1, "DT002", 7, 3, 2021, "South Cars", "Hill, Dale Autos", "Beta"),
]
# A restated sale with a renamed branch, new members with zero units (one sorting
# before the existing keys) and a sale without a branch.
INCREMENT = [
    ("BR01", "DLR01", "Alp-M1", 1200, 4, "DT001", 4, 3, 2021, "North Cars Ltd", "Hill, Dale Autos", "Alpha"),
    ("BR00", "DLR03", "Gam-X-2", 500, 0, "DT003", 1, 1, 2022, "East Cars", "Lake Autos", "Gamma"),
    (None, "DLR02", "Alp-M2", 300, 2, "DT002", 7, 3, 2021, None, "Coast Autos", "Alpha"),
]


def _tables(spark, wh):
    return {t: rows_of(wh.read(t)) for t in
            ["dim_branch", "dim_dealer", "dim_model", "dim_date", "factsales"]}


def test_report_on_initial_batch(spark):
    silver = build_silver(bronze_df(spark, INITIAL, 1, ts(1)))
    got = [tuple(r) for r in units_by_year_branch(silver).collect()]
    assert got == [(2021, "South Cars", 5), (2021, "North Cars", 3)]


def test_two_batches_then_repeat(spark, tmp_root):
    wh = Warehouse(spark, tmp_root, silver="golden_silver", gold="golden_gold")
    load_star(wh, bronze_df(spark, INITIAL, 1, ts(1)), incremental=False)
    step = load_star(wh, bronze_df(spark, INCREMENT, 2, ts(2)), incremental=True)
    got = _tables(spark, wh)
    d = dt.date
    assert got["dim_branch"] == [(1, "BR01", "North Cars Ltd"), (2, "BR02", "South Cars"),
                                 (3, "BR00", "East Cars")]
    assert got["dim_dealer"] == [(1, "DLR01", "Hill, Dale Autos"), (2, "DLR02", "Coast Autos"),
                                 (3, "DLR03", "Lake Autos")]
    assert got["dim_model"] == [(1, "Alp-M1", "Alp"), (2, "Alp-M2", "Alp"), (3, "BETAM7", "BETAM7"),
                                (4, "Gam-X-2", "Gam")]
    assert got["dim_date"] == [(1, "DT001", d(2021, 3, 4), 4), (2, "DT002", d(2021, 3, 7), 7),
                               (3, "DT003", d(2022, 1, 1), 6)]
    assert got["factsales"] == sorted([
        (1200, 4, 300.0, 1, 1, 1, 1), (1000, 4, 250.0, 2, 2, 2, 1), (700, 1, 700.0, 2, 1, 3, 2),
        (500, 0, None, 3, 3, 4, 3), (300, 2, 150.0, None, 2, 2, 2)], key=repr)
    assert step.changes["factsales"] == (2, 1, 2)
    assert step.changes["dim_branch"] == (1, 1, 1)

    again = load_star(wh, bronze_df(spark, INCREMENT, 2, ts(2)), incremental=True)
    assert _tables(spark, wh) == got
    assert again.changes["factsales"][2] == 0


def test_flag_off_rebuilds_from_batch_alone(spark, tmp_root):
    wh = Warehouse(spark, tmp_root, silver="rebuild_silver", gold="rebuild_gold")
    load_star(wh, bronze_df(spark, INITIAL, 1, ts(1)), incremental=False)
    load_star(wh, bronze_df(spark, INCREMENT, 2, ts(2)), incremental=False)
    branches = rows_of(wh.read("dim_branch"))
    assert branches == [(1, "BR00", "East Cars"), (2, "BR01", "North Cars Ltd")]
    assert wh.read("factsales").count() == 3


def test_empty_batch_changes_nothing(spark, tmp_root):
    wh = Warehouse(spark, tmp_root, silver="empty_silver", gold="empty_gold")
    load_star(wh, bronze_df(spark, INITIAL, 1, ts(1)), incremental=False)
    before = _tables(spark, wh)
    empty = bronze_df(spark, INITIAL, 9, ts(3)).filter(F.lit(False))
    load_star(wh, empty, incremental=True)
    assert _tables(spark, wh) == before
