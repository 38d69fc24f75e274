"""A merge writes only the parts of the fact table that its batch touches."""

import os

import pytest
from helpers import bronze_df, rows_of, ts

from starline.plans.star import load_star, load_star_initial
from starline.schema import FACT_COLUMNS, FACT_TABLE
from starline.sources.parts import parts_of
from starline.sources.warehouse import Warehouse


def sale(branch, day, revenue, units=1):
    date = None if day is None else f"DT{day:03}"
    return (branch, "D1", "Kia-M1", revenue, units, date, 1, 4, 2021, branch, "Dealer", "Kia")


def files_of(wh):
    """The files of each part of the current version."""
    version = wh.location(FACT_TABLE)
    folder = version[: version.index("/{")].removeprefix("file:")
    return {part: sorted(os.listdir(f"{folder}/{path}")) for part, path in parts_of(version).items()}


@pytest.mark.parametrize("buckets", [1, 3])
def test_untouched_parts_keep_their_files(spark, tmp_root, buckets):
    wh = Warehouse.for_run(spark, tmp_root)
    wh.fact_buckets = buckets
    load_star_initial(wh, bronze_df(spark, [sale(f"BR{d % 7}", d, d) for d in range(1, 101)] + [sale("BR1", None, 5)], 1, ts(1)))
    before, seen = files_of(wh), wh.read(FACT_TABLE)
    assert len(before) == 5 if buckets == 1 else len(before) > 8
    step = load_star(wh, bronze_df(spark, [sale("BR5", 40, 1000), sale("BR9", 101, 7), sale("BR9", 101, 7)], 2, ts(2)))
    after = files_of(wh)
    changed = {p for p in after if after[p] != before.get(p)}
    assert changed and len(changed) <= 2 < len(before)
    assert step.changes[FACT_TABLE] == (100, 1, 2)
    revenue = sorted(r[0] for r in wh.read(FACT_TABLE).select("Revenue").collect())
    assert revenue == sorted([d for d in range(1, 101) if d != 40] + [1000, 5, 7, 7])
    # A reader that began before the merge still sees the whole version it began with.
    assert sorted(r[0] for r in seen.select("Revenue").collect()) == sorted([*range(1, 101), 5])
    assert wh.read(FACT_TABLE).columns == FACT_COLUMNS


def test_a_failed_write_changes_nothing(spark, tmp_root, monkeypatch):
    wh = Warehouse.for_run(spark, tmp_root)
    load_star_initial(wh, bronze_df(spark, [sale("BR1", 1, 1), sale("BR1", 50, 2)], 1, ts(1)))
    before, rows = wh.location(FACT_TABLE), rows_of(wh.read(FACT_TABLE))

    def fail(*_):
        raise OSError("disk full")

    monkeypatch.setattr(wh, "stage_changed_parts", fail)
    with pytest.raises(OSError):
        load_star(wh, bronze_df(spark, [sale("BR1", 1, 9)], 2, ts(2)))
    assert wh.location(FACT_TABLE) == before and rows_of(wh.read(FACT_TABLE)) == rows


def test_empty_fact_table(spark, tmp_root):
    wh = Warehouse.for_run(spark, tmp_root)
    load_star_initial(wh, bronze_df(spark, [], 1, ts(1)))
    assert rows_of(wh.read(FACT_TABLE)) == []
    load_star(wh, bronze_df(spark, [sale("BR1", 1, 9)], 2, ts(2)))
    assert rows_of(wh.read(FACT_TABLE).select("Revenue")) == [(9,)]
